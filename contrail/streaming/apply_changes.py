"""Merging a flight change feed into the gold flights table, in batch or as a stream.

Each batch is reduced to the greatest change per flight and appended, with
``IsDeleted`` marking a delete; reading the table reduces what all batches left
for a flight in the same way, under one total order: number of the log, position in
it, then delivery time, then operation and image.  A change log that restarts at
lower positions counts as the next log.  Because that is a maximum, the result is the
same for any batching, any order of arrival and any re-delivery, and a late or
replayed insert of a deleted flight loses to the delete (it has an older
position).

A batch costs what it holds, however large the table is.  ``compact`` folds the
batches together from time to time and can drop delete markers whose retention
has passed.  It rewrites the table by hash buckets of the flight id; readers
don't rely on them, so their number may change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.cdc import DELIVERED_OPS, FLIGHT_IMAGE, STAGING_NAMES
from contrail.sources import sinks

IMAGE = [STAGING_NAMES[c] for c in FLIGHT_IMAGE]
GOLD_COLUMNS = ["FlightID", "StartLSN", "SeqVal", *IMAGE]
ORDER = ["LogNo", "StartLSN", "SeqVal", "_ExtractedAt", "_Operation"]
STORED = ["FlightID", *ORDER, "_CommitAt", *IMAGE, "IsDeleted", "FlightBucket"]
DEFAULT_BUCKETS = 16

# Declared schema of the stored gold table (a table emptied by a purge has no
# data files to infer it from).
IMAGE_TYPES = {"Year": "int", "Month": "int", "FlightDate": "date", "CarrierCode": "string",
               "OriginAirportID": "int", "OriginCode": "string", "OriginCity": "string",
               "DestAirportID": "int", "DestCode": "string", "DestCity": "string", "DepTime": "int",
               "DepDelay": "int", "ArrTime": "int", "ArrDelay": "int", "Cancelled": "int",
               "CancellationCode": "string", "Diverted": "int", "Distance": "int"}
GOLD_SCHEMA = ", ".join(
    ["FlightID bigint", "LogNo int", "StartLSN binary", "SeqVal binary", "_ExtractedAt timestamp", "_Operation int",
     "_CommitAt timestamp"] + [f"{c} {IMAGE_TYPES[c]}" for c in IMAGE] + ["IsDeleted boolean",
                                                                         "FlightBucket int"])


def _stored(spark: SparkSession, gold_path: str) -> DataFrame | None:
    if not sinks.path_exists(spark, gold_path):
        return None
    return spark.read.schema(GOLD_SCHEMA).parquet(gold_path).fillna(1, "LogNo")


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame | None:
    """One row per flight, delete markers included; None before the first write."""
    stored = _stored(spark, gold_path)
    return None if stored is None else reduce_latest(stored)


def flight_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("FlightID")), F.lit(buckets)).cast("int")


def feed_to_gold_rows(feed: DataFrame, buckets: int, log_no: int = 1) -> DataFrame:
    """Delivered changes (operations 1, 2, 4) in the stored gold layout."""
    rows = feed.where(F.col("operation").isin(*DELIVERED_OPS)).select(
        F.col("flight_id").alias("FlightID"), F.lit(log_no).alias("LogNo"), F.col("start_lsn").alias("StartLSN"),
        F.col("seq_val").alias("SeqVal"), F.col("extracted_at").alias("_ExtractedAt"),
        F.col("operation").alias("_Operation"), F.col("commit_at").alias("_CommitAt"),
        *[F.col(c).alias(STAGING_NAMES[c]) for c in FLIGHT_IMAGE])
    return rows.withColumn("IsDeleted", F.col("_Operation") == 1).withColumn("FlightBucket", flight_bucket(buckets))


def reduce_latest(rows: DataFrame) -> DataFrame:
    """The greatest row per flight under the merge order (one aggregate)."""
    rest = [c for c in STORED if c not in ("FlightID", *ORDER)]
    best = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in rest])).alias("_r")
    return rows.groupBy("FlightID").agg(best).select(
        "FlightID", *[F.col("_r." + c).alias(c) for c in ORDER + rest]).select(*STORED)


def apply_change_batch(spark: SparkSession, feed_batch: DataFrame, gold_path: str,
                       buckets: int = DEFAULT_BUCKETS, retention_minutes: int | None = None, log_no: int = 1) -> None:
    """Merge one batch of raw feed rows into the gold table at ``gold_path``.

    All rows of a batch come from the change log with number ``log_no``.

    With ``retention_minutes``, the table is compacted afterwards without the
    delete markers committed more than that long before the newest change of the
    batch.  A change arriving later than the retention could then revive a
    flight, so choose a retention beyond the latest expected arrival (the feed's
    own retention).
    """
    incoming = feed_to_gold_rows(feed_batch, buckets, log_no)
    sinks.append_batch(reduce_latest(incoming), gold_path, ["FlightBucket"])
    if retention_minutes is not None:
        newest = incoming.agg(F.max("_CommitAt")).first()[0]
        if newest is not None:
            compact(spark, gold_path, newest - dt.timedelta(minutes=int(retention_minutes)), buckets)


def gold_flights(spark: SparkSession, gold_path: str) -> DataFrame:
    """Visible gold rows: flights whose winning change is not a delete."""
    return read_gold(spark, gold_path).where(~F.col("IsDeleted")).select(*GOLD_COLUMNS)


def compact(spark: SparkSession, gold_path: str, deleted_before: dt.datetime | None = None,
            buckets: int = DEFAULT_BUCKETS) -> None:
    """Rewrite the table with one row per flight, without the delete markers
    committed before ``deleted_before``.  No batch may be applied meanwhile."""
    rows = read_gold(spark, gold_path)
    if rows is None:
        return
    if deleted_before is not None:
        rows = rows.where(~(F.col("IsDeleted") & F.coalesce(F.col("_CommitAt") < F.lit(deleted_before), F.lit(False))))
    rows = rows.withColumn("FlightBucket", flight_bucket(buckets))
    written = sinks._touched_values(_stored(spark, gold_path), ["FlightBucket"])
    sinks._rewrite_partitions(spark, rows, gold_path, ["FlightBucket"], written)


def purge_deleted(spark: SparkSession, gold_path: str, older_than: dt.datetime) -> None:
    """Drop delete markers committed before ``older_than`` (retention passed)."""
    compact(spark, gold_path, older_than)


def stream_apply_changes(spark: SparkSession, source_path: str, schema, gold_path: str,
                         checkpoint: str, buckets: int = DEFAULT_BUCKETS,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         retention_minutes: int | None = None) -> StreamingQuery:
    """Merge the feed files under ``source_path`` into gold as they arrive.

    A ``foreachBatch`` sink runs ``apply_change_batch``.  The checkpoint records
    committed batches, so a restart resumes after the last one; a batch that is
    delivered again after a crash merges to the same table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_change_batch(batch.sparkSession, batch, gold_path, buckets, retention_minutes)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
