"""Repairing the gold flights table when the change log lost changes.

After an outage longer than the log's retention, changes have expired before they were
pulled, and no later pull brings them back.  The gold table is then compared with the
source table itself, and the flights that differ are written anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import cdc as C
from contrail.operators.audit import log_run
from contrail.operators.differences import BUCKETS, differing_buckets, in_buckets
from contrail.plans.cdc import PullWindow, advance_watermark, read_positions, reset_watermark
from contrail.sources import sinks
from contrail.sources.tables import materialize
from contrail.streaming import apply_changes as AC

#: Comes after every change of its transaction.
LAST_IN_TRANSACTION = b"\xff" * 10
_MONTH = "FlightMonth"


def find_faults(gold: DataFrame, source: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Flights on which two tables with one row per ``FlightID`` disagree, NULL equal to NULL.

    ``Fault`` is ``MISSING`` (only in ``source``), ``EXTRA`` (only in ``gold``) or ``STALE``; the other
    columns are those of ``source``, or of ``gold`` for an extra flight.  Checksums by month
    and bucket come first, so only rows near a difference are compared one by one.
    """
    columns = ["FlightID", *AC.IMAGE]
    month = (F.col("Year") * 100 + F.col("Month")).alias(_MONTH)
    gold, source = (df.select(*columns, month) for df in (gold, source))
    # A flight whose month changed makes both of its buckets differ.
    parts = materialize(differing_buckets(gold, source, _MONTH, ["FlightID"], columns, buckets))
    image = F.struct(*AC.IMAGE)
    both = [in_buckets(df, parts, _MONTH, ["FlightID"], buckets).select("FlightID", F.lit(side).alias("_side"), image.alias("_image"))
            for side, df in (("gold", gold), ("source", source))]
    of = lambda side: F.max(F.when(F.col("_side") == side, F.col("_image"))).alias("_" + side)
    flights = both[0].unionByName(both[1]).groupBy("FlightID").agg(of("gold"), of("source"))
    fault = (F.when(F.col("_gold").isNull(), "MISSING").when(F.col("_source").isNull(), "EXTRA")
             .when(~F.col("_gold").eqNullSafe(F.col("_source")), "STALE"))
    return flights.select("FlightID", fault.alias("Fault"), F.coalesce("_source", "_gold").alias("_r")).where(
        F.col("Fault").isNotNull()).select("FlightID", "Fault", "_r.*")


def repair_gold(spark: SparkSession, source: DataFrame, feed: DataFrame, gold_path: str, positions_path: str,
                table_name: str, run_log_path: str, repairs_path: str, now, buckets: int = AC.DEFAULT_BUCKETS) -> DataFrame:
    """Make the gold flights equal to ``source`` and return the repaired ones (see ``find_faults``).

    ``source`` is the flights table as it is now, ``feed`` what the change log still holds.
    Repaired flights stand at the end of the log: they win over every change up to there,
    late ones too, and lose to every later change.  The watermark moves there once gold is
    written, so the next pull goes on with the first change after it.  Flights that are
    right are not written.  A run that was stopped can be repeated; a second run finds
    nothing.  Each run adds its repairs to ``repairs_path`` and the outage to the run log.
    """
    # Read first: what the source receives from here on comes with the next pull.
    top = feed.agg(F.max("start_lsn")).first()[0]
    log_no, last = C.read_position(read_positions(spark, positions_path), table_name)
    if last is not None and top is not None and bytes(top) < last:
        log_no, last = reset_watermark(spark, positions_path, table_name, now, run_log_path), None
    gold = AC.read_gold(spark, gold_path)
    if gold is None:
        gold = spark.createDataFrame([], AC.GOLD_SCHEMA)
    applied = gold.where(F.col("LogNo") == log_no).agg(F.max("StartLSN")).first()[0]
    end = max(bytes(p) for p in (top, last, applied, b"") if p is not None)

    run_id = str(uuid.uuid4())
    path = f"{repairs_path}/Run={run_id}"
    find_faults(gold.where(~F.col("IsDeleted")), source).write.parquet(path)
    repairs = spark.read.parquet(path)
    rows = repairs.withColumns({
        "LogNo": F.lit(log_no), "StartLSN": F.lit(end), "SeqVal": F.lit(LAST_IN_TRANSACTION), "_ExtractedAt": F.lit(now),
        "_CommitAt": F.lit(now), "IsDeleted": F.col("Fault") == "EXTRA", "_Operation": F.when(F.col("Fault") == "EXTRA", 1).otherwise(4),
        "FlightBucket": AC.flight_bucket(buckets)})
    sinks.append_batch(rows.select(*AC.STORED), gold_path, ["FlightBucket"])

    repaired = repairs.count()
    if end and end != last:
        advance_watermark(spark, positions_path, table_name, PullWindow(log_no, last, end), now, repaired)
    since = "the start" if last is None else last.hex()
    log_run(spark, run_log_path, run_id, "repair_gold", "lake", now, now, "SUCCEEDED", rows_out=repaired,
            error=f"{table_name}: changes after {since} may have expired unread; gold was compared with the source up to {end.hex() or 'the start'}")
    return repairs.select("FlightID", "Fault", *AC.IMAGE)
