"""Corrected files in the warehouse, and finishing loads that stopped.

A file that lands again brings all its lines, some corrected.  Its staging and fact
rows are replaced by those of the latest landing, and every published flight that
this changes is listed.  Staging ids contain the landing, so the fact rows of a file
are found by their id, whatever their date was before or is now.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.audit import log_run
from contrail.operators.facts import FACT_COLUMNS, build_warehouse_fact
from contrail.operators.joins import broadcast_if_small
from contrail.plans import warehouse as W
from contrail.plans.reports import DEFAULT_HUBS
from contrail.plans.staging import LINES_PER_LANDING, STAGING_COLUMNS, STAGING_PARTITION, now_utc, staging_of, staging_rows, staging_table
from contrail.sources import sinks
from contrail.sources.landings import LANDINGS_BROADCAST_MAX_ROWS, pick_landing
from contrail.sources.tables import materialize

# What a reader of the fact sees of a flight.
PUBLISHED = [c for c in FACT_COLUMNS if c != "FlightHK"] + ["RecordSource"]


def relanded_files(spark: SparkSession, landed_files: DataFrame, out_dir: str) -> DataFrame:
    """The latest landing of each loaded file, where it is newer than the loaded one."""
    order = F.struct("landed_at", "landing_id")
    loaded = spark.read.parquet(f"{out_dir}/loaded_files").groupBy("file_name").agg(F.max(order).alias("_loaded"))
    return (pick_landing(landed_files, "latest").join(loaded, "file_name").where(order > F.col("_loaded"))
            .select("file_name", "landing_id", "landed_at"))


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per file and line whose published values differ between two sets of fact rows."""
    sides = [df.select(F.col("SourceFile").alias(f"_f{n}"), F.col("LineNo").alias(f"_l{n}"), F.struct(*PUBLISHED).alias(f"_v{n}"))
             for n, df in enumerate((old, new))]
    joined = sides[0].join(sides[1], (F.col("_f0") == F.col("_f1")) & (F.col("_l0") == F.col("_l1")), "full_outer")
    change = F.when(F.col("_f0").isNull(), "ADDED").when(F.col("_f1").isNull(), "REMOVED").otherwise("CHANGED")
    latest = lambda c: F.when(F.col("_f1").isNull(), F.col("_v0." + c)).otherwise(F.col("_v1." + c)).alias(c)
    return joined.where(~F.col("_v0").eqNullSafe(F.col("_v1"))).select(
        F.coalesce("_f0", "_f1").alias("SourceFile"), F.coalesce("_l0", "_l1").alias("LineNo"), change.alias("Change"),
        latest("DateKey"), latest("CarrierHK"),
        F.col("_v0.ArrDelayMin").alias("OldArrDelayMin"), F.col("_v1.ArrDelayMin").alias("NewArrDelayMin"),
        F.col("_v0.IsOnTime").alias("OldIsOnTime"), F.col("_v1.IsOnTime").alias("NewIsOnTime"))


def replace_relanded(spark: SparkSession, flight_rows: DataFrame, landed_files: DataFrame, airport_lookup: DataFrame,
                     carrier_snapshots: DataFrame, out_dir: str, now, run_id: str) -> DataFrame | None:
    """Replace the rows of re-landed files; returns the list of changed flights, None without such files.

    Only the months that hold rows of these files are rewritten.  The list is written
    before anything is replaced and kept under the landings it is about, so a stopped
    run can be repeated and still returns all of it.
    """
    started = now_utc()
    landings = materialize(relanded_files(spark, landed_files, out_dir))
    count, batch = landings.agg(F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64("file_name", "landing_id")))).first()
    if not count:
        return None
    folder = f"{out_dir}/relanded/Batch={batch}"
    parsed = staging_rows(flight_rows, landings, now)
    parsed.write.mode("overwrite").parquet(f"{folder}/staging")
    parsed = spark.read.schema(parsed.schema).parquet(f"{folder}/staging")
    staging = parsed.where(~F.col("_rejected")).drop("_rejected")
    loadable, unlisted = W.split_by_carrier(staging.select(*STAGING_COLUMNS), carrier_snapshots)
    fact = W.with_fact_month(build_warehouse_fact(loadable, now, run_id))

    # Every landing of these files, so that a repeated run replaces its own rows too.
    of_files = landed_files.join(landings.select("file_name"), "file_name", "left_semi")
    ids = broadcast_if_small(of_files.select(F.col("landing_id").alias("_landing")), LANDINGS_BROADCAST_MAX_ROWS)
    by_landing = lambda df, id_col, how: df.withColumn("_landing", F.expr(f"{id_col} div {LINES_PER_LANDING}")).join(
        ids, "_landing", how).drop("_landing")
    stored = spark.read.parquet(f"{out_dir}/fact_flight")
    old = by_landing(stored, "StagingFlightID", "left_semi")
    if not sinks.table_exists(spark, f"{folder}/changes"):
        changes = fact_changes(W.with_line(old, of_files), W.with_line(fact, of_files))
        changes.write.mode("overwrite").parquet(f"{folder}/changes")

    W.load_dimensions(spark, staging, airport_lookup, carrier_snapshots, out_dir, now, DEFAULT_HUBS)
    months = sorted(set(sinks._touched_values(old, ["FactMonth"])) | set(sinks._touched_values(fact, ["FactMonth"])), key=str)
    # Stored rows are read by month and parsed lines by file, so neither has to be moved.
    others = by_landing(stored.where(sinks._partition_filter(["FactMonth"], months)), "StagingFlightID", "left_anti")
    sinks._rewrite_partitions(spark, others.unionByName(fact), f"{out_dir}/fact_flight", ["FactMonth"], months, arranged=True)

    W.replace_held(spark, by_landing(W.held_flights(spark, out_dir), "FlightID", "left_anti").unionByName(unlisted), out_dir)
    staged = spark.read.parquet(f"{out_dir}/staging_flights")
    months = sinks._touched_values(staging_of(spark, out_dir, landings).unionByName(staging), STAGING_PARTITION)
    others = by_landing(staged.where(sinks._partition_filter(STAGING_PARTITION, months)), "FlightID", "left_anti")
    sinks._rewrite_partitions(spark, others.unionByName(staging), f"{out_dir}/staging_flights", STAGING_PARTITION, months,
                              arranged=True)

    rows_in, rejected = parsed.agg(F.count(F.lit(1)), F.count_if("_rejected")).first()
    log_run(spark, f"{out_dir}/run_log", run_id, "relanded_files", "onprem", started, now_utc(), "SUCCEEDED",
            rows_in, fact.count(), rejected)
    landings.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out_dir}/loaded_files")
    return spark.read.parquet(f"{folder}/changes")


CHANGE_SCHEMA = ("SourceFile string, LineNo int, Change string, DateKey int, CarrierHK string, OldArrDelayMin int, "
                 "NewArrDelayMin int, OldIsOnTime boolean, NewIsOnTime boolean")


def apply_relanded_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now=None,
                         run_id: str | None = None) -> DataFrame:
    """Apply re-landed files to a warehouse that holds each file's earliest landing, and
    return every published flight that was added, removed or changed."""
    now, run_id = now or now_utc(), run_id or str(uuid.uuid4())
    if out_dir is None or not sinks.path_exists(spark, f"{out_dir}/loaded_files"):
        out_dir = W.load_star(spark, tables_dir, out_dir, now, "prior-" + run_id, check=False)
    changes = replace_relanded(spark, *W._sources(spark, tables_dir), out_dir, now, run_id)
    return spark.createDataFrame([], CHANGE_SCHEMA) if changes is None else changes


def catch_up(spark: SparkSession, flight_rows: DataFrame, landed_files: DataFrame, airport_lookup: DataFrame,
             carrier_snapshots: DataFrame, out_dir: str, now, run_id: str) -> DataFrame:
    """Complete files that a stopped load left half done, load new ones, and report on every file.

    ``Outcome`` is SKIPPED for files loaded before, COMPLETED for files that were staged
    already, and LOADED for new ones.
    """
    files = pick_landing(landed_files, "earliest")
    todo = W.unfinished_landings(spark, landed_files, out_dir)
    begun = staging_of(spark, out_dir, todo)
    begun = todo.limit(0).select("file_name") if begun is None else begun.select(F.col("SourceFile").alias("file_name")).distinct()
    # Settled before the load changes both.
    outcome = materialize(
        files.join(todo.select("file_name", F.lit(True).alias("_todo")), "file_name", "left")
        .join(begun.withColumn("_begun", F.lit(True)), "file_name", "left")
        .select("landing_id", "file_name", F.when(F.col("_todo").isNull(), "SKIPPED").when(F.col("_begun"), "COMPLETED")
                .otherwise("LOADED").alias("Outcome")))
    W.run_warehouse_load(spark, flight_rows, landed_files, airport_lookup, carrier_snapshots, out_dir, now, run_id, check=False)
    staged = staging_table(spark, out_dir).groupBy(F.col("SourceFile").alias("file_name")).agg(F.count(F.lit(1)).alias("_staged"))
    facts = W.with_line(W.fact_table(spark, out_dir), files).groupBy(F.col("SourceFile").alias("file_name")).agg(
        F.count(F.lit(1)).alias("_facts"), F.count_if(F.col("RunId") == run_id).alias("_new"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return outcome.join(staged, "file_name", "left").join(facts, "file_name", "left").select(
        F.col("file_name").alias("SourceFile"), "Outcome",
        F.when(F.col("Outcome") == "LOADED", count("_staged")).otherwise(F.lit(0)).alias("StagedRows"),
        count("_new").alias("FactRows"), count("_facts").alias("TotalFactRows"),
        (count("_staged") - count("_facts")).alias("UnloadedRows"))


def _relanded_sql() -> str:
    """Old and new fact rows of re-landed files compared line by line (DuckDB dialect)."""
    latest = W.WAREHOUSE_LOAD_SQL.replace("arg_min(landing_id, (landed_at, landing_id))", "arg_max(landing_id, (landed_at, landing_id))")
    side = lambda sql: f"""
  SELECT f.*, l.file_name AS SourceFile, CAST(f.StagingFlightID % {LINES_PER_LANDING} AS INT) AS LineNo,
    ROW({", ".join("f." + c for c in PUBLISHED)}) AS published
  FROM ({sql}) f JOIN landed_files l ON l.landing_id = f.StagingFlightID // {LINES_PER_LANDING}
  WHERE l.file_name IN (SELECT file_name FROM landed_files GROUP BY 1 HAVING count(*) > 1)"""
    return f"""
WITH o AS ({side(W.WAREHOUSE_LOAD_SQL)}),
n AS ({side(latest)})
SELECT coalesce(n.SourceFile, o.SourceFile) AS SourceFile, coalesce(n.LineNo, o.LineNo) AS LineNo,
  CASE WHEN o.LineNo IS NULL THEN 'ADDED' WHEN n.LineNo IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS Change,
  CASE WHEN n.LineNo IS NULL THEN o.DateKey ELSE n.DateKey END AS DateKey,
  CASE WHEN n.LineNo IS NULL THEN o.CarrierHK ELSE n.CarrierHK END AS CarrierHK,
  o.ArrDelayMin AS OldArrDelayMin, n.ArrDelayMin AS NewArrDelayMin, o.IsOnTime AS OldIsOnTime, n.IsOnTime AS NewIsOnTime
FROM o FULL OUTER JOIN n ON n.SourceFile = o.SourceFile AND n.LineNo = o.LineNo
WHERE o.LineNo IS NULL OR n.LineNo IS NULL OR o.published IS DISTINCT FROM n.published
"""


APPLY_RELANDED_FILES_SQL = _relanded_sql()
