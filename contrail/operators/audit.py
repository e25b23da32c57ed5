"""Run logging, lineage and audit reports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.parsing import US_DATE_TIME, ISO_DATE, parse_date
from contrail.sources.landings import file_month

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("RunId", T.StringType(), False),
    T.StructField("PipelineName", T.StringType(), False),
    T.StructField("SystemName", T.StringType(), False),
    T.StructField("StartedAt", T.TimestampType(), False),
    T.StructField("EndedAt", T.TimestampType(), True),
    T.StructField("Status", T.StringType(), False),
    T.StructField("RowsIn", T.LongType(), True),
    T.StructField("RowsOut", T.LongType(), True),
    T.StructField("RowsRejected", T.LongType(), True),
    T.StructField("ErrorMessage", T.StringType(), True),
    T.StructField("SourceFile", T.StringType(), True),
])


def log_run(spark: SparkSession, path: str, run_id: str, pipeline: str, system: str,
            started_at: dt.datetime, ended_at: dt.datetime | None, status: str,
            rows_in: int | None = None, rows_out: int | None = None,
            rows_rejected: int | None = None, error: str | None = None,
            source_file: str | None = None) -> None:
    """Append one run record to the run log table at ``path``."""
    row = (run_id, pipeline, system, started_at, ended_at, status,
           None if rows_in is None else int(rows_in), None if rows_out is None else int(rows_out),
           None if rows_rejected is None else int(rows_rejected), error, source_file)
    spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(path)


@contextmanager
def logged_step(spark: SparkSession, path: str, pipeline: str, system: str) -> Iterator[dict]:
    """Log one step of a load: a RUNNING record when it starts, and a complete one when it ends.

    The step puts ``rows_in``, ``rows_out`` and ``rows_rejected`` into the yielded dict.  If
    it fails, that is recorded before the error goes on.
    """
    now = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id, started, counts = str(uuid.uuid4()), now(), {}
    log_run(spark, path, run_id, pipeline, system, started, None, "RUNNING")
    try:
        yield counts
    except Exception as error:
        log_run(spark, path, run_id, pipeline, system, started, now(), "FAILED", error=str(error))
        raise
    log_run(spark, path, run_id, pipeline, system, started, now(), "SUCCEEDED", **counts)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """One record per run: the complete one where the run has ended."""
    names = RUN_LOG_SCHEMA.names
    latest = F.max_by(F.struct(*names), F.col("EndedAt").isNotNull())
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path).groupBy(F.col("RunId").alias("_run")).agg(latest.alias("_r")).select(
        *[F.col("_r." + c).alias(c) for c in names])


def run_ledger(events: DataFrame) -> DataFrame:
    """Fold start and end events into one row per run.

    Names and file come from the earliest START (or the earliest event without
    one); the deciding END is the latest by time, then event id.  A run without
    an END is ``RUNNING``.  One aggregate by run id with ``min_by``/``max_by``,
    so a run with many events combines map-side.
    """
    is_start = F.col("event_type") == "START"
    is_end = F.col("event_type") == "END"
    first = F.struct((~is_start).alias("_not_start"), "event_at", "event_id")
    ends = F.when(is_end, F.struct("event_at", "event_id"))
    info = F.struct("pipeline_name", "system_name", "source_file")
    end_info = F.struct("event_at", "status", "rows_in", "rows_out", "rows_rejected", "error_message")
    agg = events.groupBy("run_id").agg(
        F.min_by(info, first).alias("_s"),
        F.min(F.when(is_start, F.col("event_at"))).alias("StartedAt"),
        F.max_by(end_info, ends).alias("_e"),
        F.max(ends).alias("_end"))
    has_end = F.col("_end").isNotNull()
    return agg.select(
        F.col("run_id").alias("RunId"), F.col("_s.pipeline_name").alias("PipelineName"),
        F.col("_s.system_name").alias("SystemName"), "StartedAt",
        F.when(has_end, F.col("_e.event_at")).alias("EndedAt"),
        F.when(has_end, F.col("_e.status")).otherwise(F.lit("RUNNING")).alias("Status"),
        F.when(has_end, F.col("_e.rows_in")).alias("RowsIn"),
        F.when(has_end, F.col("_e.rows_out")).alias("RowsOut"),
        F.when(has_end, F.col("_e.rows_rejected")).alias("RowsRejected"),
        F.when(has_end, F.col("_e.error_message")).alias("ErrorMessage"),
        F.col("_s.source_file").alias("SourceFile"))


def recent_runs(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest runs by start, newest first (ties by run id; runs without
    a start last).  A top-k: ``orderBy().limit(k)`` keeps k rows per task."""
    order = [F.desc_nulls_last("StartedAt"), F.asc("RunId")]
    top = ledger.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
                      "RunId", "PipelineName", "StartedAt", "EndedAt", "Status")


def source_file_audit(landed_files: DataFrame, flight_rows: DataFrame) -> DataFrame:
    """Per landed file name: landings, first and last landing time, lines of the
    latest landing, verbatim repeats over all landings, late lines (a date in
    another month than the name states) and unparsable dates.

    Line figures come from one aggregate over the lines grouped by landing, so
    no landing is ever gathered in one task; they are then joined to the small
    per-file summary.
    """
    per_file = landed_files.groupBy(F.col("file_name").alias("FileName")).agg(
        F.count(F.lit(1)).alias("Landings"),
        F.min("landed_at").alias("FirstLandedAt"),
        F.max("landed_at").alias("LastLandedAt"),
        F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("_latest"),
        F.first("file_name").alias("_name"))
    stored = flight_rows.groupBy("landing_id").agg(F.count(F.lit(1)).alias("_stored"))
    distinct_lines = flight_rows.dropDuplicates(["landing_id", "line_no"])
    d = parse_date(F.trim("fl_date"), (ISO_DATE, US_DATE_TIME))
    per_landing = (distinct_lines
                   .join(landed_files.select("landing_id", F.col("file_name").alias("_fn")), "landing_id")
                   .groupBy("landing_id").agg(
                       F.count(F.lit(1)).alias("_lines"),
                       F.count_if(d.isNull()).alias("_bad"),
                       F.count_if(d.isNotNull() & (F.trunc(d, "month") != file_month(F.col("_fn"))))
                       .alias("_late")))
    repeats = (landed_files.select("file_name", "landing_id")
               .join(stored, "landing_id", "left")
               .join(per_landing.select("landing_id", "_lines"), "landing_id", "left")
               .groupBy("file_name").agg(
                   (F.coalesce(F.sum("_stored"), F.lit(0)) - F.coalesce(F.sum("_lines"), F.lit(0)))
                   .alias("VerbatimRepeats")))
    latest = per_landing.select(F.col("landing_id").alias("_latest"), "_lines", "_bad", "_late")
    out = (per_file.join(latest, "_latest", "left")
           .join(repeats, per_file["FileName"] == repeats["file_name"], "left"))
    return out.select(
        "FileName", F.col("Landings").cast("bigint").alias("Landings"), "FirstLandedAt", "LastLandedAt",
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("Lines"),
        F.coalesce("VerbatimRepeats", F.lit(0)).cast("bigint").alias("VerbatimRepeats"),
        F.coalesce("_late", F.lit(0)).cast("bigint").alias("LateLines"),
        F.coalesce("_bad", F.lit(0)).cast("bigint").alias("BadDates"))
