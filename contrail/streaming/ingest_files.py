"""Loading landed files into bronze as they arrive.

The stream carries landing records (one per delivery of a file).  Each batch
keeps, per file name, its latest landing in the batch, and applies it only if
it is newer than the landing already applied to bronze for that file; the
file's previous rows are then replaced by the parsed lines of that landing.
Applied landings are appended to a small control table, so the result after
all landings is each file's latest landing whatever the batching, and a batch
replayed after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.clean import bronze_parse
from contrail.sources import sinks
from contrail.sources.landings import landing_lines, pick_landing

PARTITIONS = ["Year", "Month"]
# Rows are ordered by source file within each written file (see medallion.BRONZE_SORT).
SORT = ["_source_file"]


def apply_landing_batch(spark: SparkSession, landings: DataFrame, flight_rows: DataFrame,
                        bronze_path: str, control_path: str, now) -> None:
    """Apply one batch of landing records to bronze."""
    candidates = pick_landing(landings, "latest")
    applied = sinks.read_parquet(spark, control_path)
    if applied is not None:
        current = pick_landing(applied, "latest").select(
            "file_name", F.struct("landed_at", "landing_id").alias("_cur"))
        candidates = (candidates.join(current, "file_name", "left")
                      .where(F.col("_cur").isNull()
                             | (F.struct("landed_at", "landing_id") > F.col("_cur")))
                      .drop("_cur"))
    chosen = [tuple(r) for r in candidates.select("file_name", "landing_id", "landed_at").collect()]
    if not chosen:
        return
    chosen_df = spark.createDataFrame(chosen, "file_name string, landing_id bigint, landed_at timestamp")
    new_rows = bronze_parse(landing_lines(flight_rows, chosen_df), now)
    names = [c[0] for c in chosen]
    bronze = sinks.read_parquet(spark, bronze_path)
    if bronze is None:
        sinks.append_batch(new_rows, bronze_path, PARTITIONS, SORT)
    else:
        old = bronze.where(F.col("_source_file").isin(*names))
        touched = sorted(set(sinks._touched_values(old, PARTITIONS))
                         | set(sinks._touched_values(new_rows, PARTITIONS)), key=str)
        kept = bronze.where(sinks._partition_filter(PARTITIONS, touched)
                            & ~F.coalesce(F.col("_source_file").isin(*names), F.lit(False)))
        rows = kept.unionByName(new_rows.select(*bronze.columns))
        sinks._rewrite_partitions(spark, rows, bronze_path, PARTITIONS, touched, SORT)
    chosen_df.write.mode("append").parquet(control_path)


def stream_ingest_files(spark: SparkSession, landings_path: str, schema, flight_rows: DataFrame,
                        bronze_path: str, checkpoint: str, now,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest landing records under ``landings_path`` (a folder or glob) into bronze.

    The schema is declared, never inferred.  Runs until the available records
    are processed (``availableNow``); the checkpoint makes a restart resume
    without losing or repeating a landing.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landings_path)
    control_path = bronze_path.rstrip("/") + "_landings"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        apply_landing_batch(batch.sparkSession, batch, flight_rows, bronze_path, control_path, now)

    return (stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
