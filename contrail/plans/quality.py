"""Quality, reconciliation and run-log jobs over the warehouse.

Rule jobs evaluate the declared rules for ``staging_flights`` over the staging
rows.  Reconciliation compares staging with the loaded fact.  Run-log jobs
fold the run events.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import audit as A
from contrail.operators import quality as Q
from contrail.operators.dimensions import normalized_code
from contrail.plans.staging import now_utc, stage_files, staging_table
from contrail.plans.warehouse import fact_table, load_star, reconcile_statement
from contrail.sources.tables import new_output_dir, read_table


def _staged(spark: SparkSession, tables_dir: str, out_dir: str | None, now) -> tuple[str, DataFrame]:
    out_dir = out_dir or new_output_dir(spark, "staging")
    stage_files(spark, read_table(spark, tables_dir, "flight_rows"),
                read_table(spark, tables_dir, "landed_files"), out_dir, now, str(uuid.uuid4()))
    return out_dir, staging_table(spark, out_dir)


def dq_rule_run(spark: SparkSession, tables_dir: str, run_id: str | None = None, now=None,
                out_dir: str | None = None) -> DataFrame:
    """Evaluate every active staging rule in one scan and append the results."""
    now = now or now_utc()
    run_id = run_id or str(uuid.uuid4())
    out_dir, staging = _staged(spark, tables_dir, out_dir, now)
    rules = Q.active_rules(read_table(spark, tables_dir, "quality_rules"))
    path = f"{out_dir}/rule_results"
    prior = spark.read.parquet(path) if _exists(spark, path) else None
    first = 1 if prior is None else int(prior.agg(F.max("ResultId")).first()[0] or 0) + 1
    results = Q.run_expectations(spark, staging, rules, run_id, now, first)
    results.write.mode("append").parquet(path)
    A.log_run(spark, f"{out_dir}/run_log", run_id, "dq_rule_run", "onprem", now, now_utc(), "SUCCEEDED",
              None, len(rules), None)
    return spark.read.parquet(path).where(F.col("RunId") == run_id)


def _exists(spark, path):
    from contrail.sources.tables import table_exists
    return table_exists(spark, path)


def quarantine_by_rule(spark: SparkSession, tables_dir: str, now=None,
                       out_dir: str | None = None) -> DataFrame:
    """Divert staging rows failing ERROR rules to the quarantine table (replaced
    per load) and return it."""
    now = now or now_utc()
    out_dir, staging = _staged(spark, tables_dir, out_dir, now)
    rules = Q.active_rules(read_table(spark, tables_dir, "quality_rules"))
    q = Q.quarantine_by_rule(staging, rules, "FlightID", now)
    q.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def flag_soft_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that pass every ERROR rule, tagged with their failed WARN rules."""
    _, staging = _staged(spark, tables_dir, None, now_utc())
    rules = Q.active_rules(read_table(spark, tables_dir, "quality_rules"))
    return Q.flag_soft_failures(staging, rules, ["FlightID", "SourceFile", "LineNo"])


def lookup_expectation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging carrier codes unknown to every carrier snapshot, with row counts."""
    _, staging = _staged(spark, tables_dir, None, now_utc())
    known = read_table(spark, tables_dir, "carrier_snapshots").select(
        normalized_code("carrier_code").alias("code"))
    return Q.lookup_expectation(staging, "CarrierCode", known, "code")


def rule_results_by_file(staging: DataFrame, rules: list[Q.Rule]) -> DataFrame:
    """Failing rows per source file (``RunId``) and rule, -1 where a rule can't be evaluated.

    One aggregate grouped by file with a count per rule, unpivoted to one row per
    (file, rule).  Only a rule that raises an error on some row is tried file by file, so
    that it is marked -1 for the files with such rows alone.
    """
    good = Q.runnable(staging, rules)
    raising = [r for r in rules if r not in good and Q.evaluable(staging, r)]
    counts = [F.count_if(Q.fails(r)).alias(f"r{r.rule_id}") for r in good]
    per_file = staging.groupBy(F.col("SourceFile").alias("RunId")).agg(F.count(F.lit(1)).alias("_n"), *counts)
    results = F.array(*[F.struct(F.lit(r.rule_id).cast("int").alias("RuleId"),
                                 (F.col(f"r{r.rule_id}") if r in good else F.lit(-1)).cast("bigint").alias("FailingRowCount"))
                        for r in rules if r not in raising])
    long = per_file.select("RunId", F.inline(results.cast("array<struct<RuleId:int,FailingRowCount:bigint>>")))
    if not raising:
        return long
    names = [r.SourceFile for r in staging.select("SourceFile").distinct().collect()]
    tried = [(name, rule, n) for name in names
             for rule, n in Q.failing_counts(staging.where(F.col("SourceFile") == name), raising).items()]
    return long.unionByName(staging.sparkSession.createDataFrame(tried, long.schema))


def failed_rule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule results per source file with failures, newest first."""
    _, staging = _staged(spark, tables_dir, None, now_utc())
    results = rule_results_by_file(staging, Q.active_rules(read_table(spark, tables_dir, "quality_rules")))
    files = read_table(spark, tables_dir, "landed_files").groupBy(
        F.col("file_name").alias("RunId")).agg(F.min("landed_at").alias("EvaluatedAt"))
    return results.where("FailingRowCount != 0").join(files, "RunId", "left").select(
        "RunId", "RuleId", "EvaluatedAt", "FailingRowCount").orderBy(F.desc("EvaluatedAt"), "RunId", "RuleId")


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly staging against fact counts with variance and status."""
    out_dir = load_star(spark, tables_dir, check=False)
    return Q.reconcile_counts(staging_table(spark, out_dir), fact_table(spark, out_dir))


def diagnose_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely cause of each drifting month."""
    return Q.diagnose_drift(reconcile_counts(spark, tables_dir))


def clean_day_streak(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Runs of consecutive days on which staging and fact counts agree.

    Counts are taken per day on each side (two small aggregates), laid over the
    calendar between the first and last staging date, and consecutive clean days
    are grouped by the gaps-and-islands rule (date minus its rank among clean
    days).  The window runs over one row per calendar day, which is bounded by
    the date span, not by the data.
    """
    out_dir = load_star(spark, tables_dir, check=False)
    staging = staging_table(spark, out_dir)
    fact = fact_table(spark, out_dir)
    s = staging.where(F.col("FlightDate").isNotNull()).groupBy(F.col("FlightDate").alias("d")).agg(
        F.count(F.lit(1)).alias("s"))
    f = fact.groupBy(F.try_to_date(F.col("DateKey").cast("string"), "yyyyMMdd").alias("d")).agg(
        F.count(F.lit(1)).alias("f"))
    lo, hi = s.agg(F.min("d"), F.max("d")).first()
    if lo is None:
        return spark.createDataFrame([], "StreakStart date, StreakEnd date, Days int, MeetsTarget boolean")
    span = (hi - lo).days + 1
    cal = spark.range(0, span).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("d"))
    daily = cal.join(s, "d", "left").join(f, "d", "left")
    clean = daily.where(F.coalesce("s", F.lit(0)) == F.coalesce("f", F.lit(0)))
    island = F.date_sub(F.col("d"), F.row_number().over(Window.orderBy("d")).cast("int"))
    streaks = clean.withColumn("_g", island).groupBy("_g").agg(
        F.min("d").alias("StreakStart"), F.max("d").alias("StreakEnd"), F.count(F.lit(1)).alias("Days"))
    return streaks.select("StreakStart", "StreakEnd", F.col("Days").cast("int").alias("Days"),
                          (F.col("Days") >= days).alias("MeetsTarget"))


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load run folded from its start and end events."""
    return A.run_ledger(read_table(spark, tables_dir, "run_events"))


def recent_runs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The latest ``k`` runs, newest first."""
    return A.recent_runs(run_ledger(spark, tables_dir), k)


def source_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings, lines, verbatim repeats, late lines and bad dates per file."""
    return A.source_file_audit(read_table(spark, tables_dir, "landed_files"),
                               read_table(spark, tables_dir, "flight_rows"))


def load_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drifting months, run outcomes and quarantined rows as seven metrics."""
    out_dir = load_star(spark, tables_dir, check=False)
    recon = Q.reconcile_counts(staging_table(spark, out_dir), fact_table(spark, out_dir))
    ledger = run_ledger(spark, tables_dir)
    quarantine = quarantine_by_rule(spark, tables_dir, out_dir=out_dir)
    status = F.col("Status")
    parts = [
        recon.agg(F.count_if(status == "DRIFT").alias("drift_months")),
        ledger.agg(F.count_if(status == "SUCCEEDED").alias("runs_succeeded"),
                   F.count_if(status == "FAILED").alias("runs_failed"),
                   F.count_if(status == "RUNNING").alias("runs_running"),
                   F.count_if(~F.coalesce(status.isin("SUCCEEDED", "FAILED", "RUNNING"), F.lit(False)))
                   .alias("runs_other")),
        quarantine.agg(F.count(F.lit(1)).alias("quarantined_rows"),
                       F.count_distinct("StagingFlightID").alias("quarantined_flights")),
    ]
    out = None
    for p in parts:
        rows = p.select(F.explode(F.array(*[F.struct(F.lit(c).alias("Metric"),
                                                     F.col(c).cast("bigint").alias("Value"))
                                            for c in p.columns])).alias("_m")).select("_m.*")
        out = rows if out is None else out.unionByName(rows)
    return out


# The run ledger as plain SQL over run_events (DuckDB dialect).
RUN_LEDGER_SQL = """
WITH firsts AS (
  SELECT run_id, pipeline_name, system_name, source_file,
    row_number() OVER (PARTITION BY run_id
                       ORDER BY event_type <> 'START', event_at, event_id) AS rn
  FROM run_events),
ends AS (
  SELECT run_id, event_at, status, rows_in, rows_out, rows_rejected, error_message,
    row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) AS rn
  FROM run_events WHERE event_type = 'END'),
starts AS (SELECT run_id, min(event_at) AS started FROM run_events WHERE event_type = 'START' GROUP BY 1)
SELECT f.run_id AS RunId, f.pipeline_name AS PipelineName, f.system_name AS SystemName,
  s.started AS StartedAt, e.event_at AS EndedAt, coalesce(e.status, 'RUNNING') AS Status,
  e.rows_in AS RowsIn, e.rows_out AS RowsOut, e.rows_rejected AS RowsRejected,
  e.error_message AS ErrorMessage, f.source_file AS SourceFile
FROM firsts f LEFT JOIN ends e ON e.run_id = f.run_id AND e.rn = 1
LEFT JOIN starts s ON s.run_id = f.run_id
WHERE f.rn = 1
"""

# The file audit as plain SQL over landed_files and flight_rows (DuckDB dialect).
SOURCE_FILE_AUDIT_SQL = """
WITH files AS (
  SELECT file_name, count(*) AS landings, min(landed_at) AS first_at, max(landed_at) AS last_at,
    arg_max(landing_id, (landed_at, landing_id)) AS latest
  FROM landed_files GROUP BY 1),
stored AS (
  SELECT l.file_name, count(r.landing_id) AS stored_rows,
    count(DISTINCT (r.landing_id, r.line_no)) AS distinct_rows
  FROM landed_files l LEFT JOIN flight_rows r ON r.landing_id = l.landing_id GROUP BY 1),
lines AS (
  SELECT DISTINCT ON (r.landing_id, r.line_no) r.landing_id, r.line_no,
    coalesce(CASE WHEN regexp_full_match(trim(r.fl_date), '\\d{4}-\\d{2}-\\d{2}')
                  THEN CAST(try_strptime(trim(r.fl_date), '%Y-%m-%d') AS DATE) END,
             CASE WHEN regexp_matches(trim(r.fl_date), '^\\d{1,2}/\\d{1,2}/\\d{4} ')
                  THEN CAST(try_strptime(trim(r.fl_date), '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS d
  FROM flight_rows r),
latest AS (
  SELECT f.file_name, count(x.line_no) AS n,
    count(*) FILTER (WHERE x.d IS NULL AND x.line_no IS NOT NULL) AS bad,
    count(*) FILTER (WHERE x.d IS NOT NULL AND (year(x.d) <> CAST(substr(f.file_name, 8, 4) AS INT)
                     OR month(x.d) <> CAST(substr(f.file_name, 13, 2) AS INT))) AS late
  FROM files f LEFT JOIN lines x ON x.landing_id = f.latest GROUP BY 1)
SELECT f.file_name AS FileName, CAST(f.landings AS BIGINT) AS Landings, f.first_at AS FirstLandedAt,
  f.last_at AS LastLandedAt, CAST(l.n AS BIGINT) AS Lines,
  CAST(s.stored_rows - s.distinct_rows AS BIGINT) AS VerbatimRepeats,
  CAST(l.late AS BIGINT) AS LateLines, CAST(l.bad AS BIGINT) AS BadDates
FROM files f JOIN stored s USING (file_name) JOIN latest l USING (file_name)
"""


def _lookup_sql() -> str:
    from contrail.plans.staging import STAGING_ROWS_SQL

    return STAGING_ROWS_SQL + """
SELECT CarrierCode, CAST(count(*) AS BIGINT) AS FailingRows FROM staging
WHERE CarrierCode IS NOT NULL
  AND CarrierCode NOT IN (SELECT upper(trim(carrier_code)) FROM carrier_snapshots
                          WHERE carrier_code IS NOT NULL)
GROUP BY 1
"""


LOOKUP_EXPECTATION_SQL = _lookup_sql()


# The five latest runs as plain SQL (DuckDB dialect).
RECENT_RUNS_SQL = f"""
WITH l AS ({RUN_LEDGER_SQL})
SELECT CAST(row_number() OVER (ORDER BY StartedAt DESC NULLS LAST, RunId) AS INT) AS Rank, RunId,
  PipelineName, StartedAt, EndedAt, Status
FROM l ORDER BY StartedAt DESC NULLS LAST, RunId LIMIT 5
"""


def _streak_sql() -> str:
    from contrail.plans.staging import STAGING_ROWS_SQL
    from contrail.plans.warehouse import WAREHOUSE_LOAD_SQL

    return f"""
WITH s AS ({STAGING_ROWS_SQL} SELECT FlightDate AS d, count(*) AS n FROM staging
           WHERE FlightDate IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS d, count(*) AS n
      FROM ({WAREHOUSE_LOAD_SQL}) GROUP BY 1),
days AS (SELECT CAST(range AS DATE) AS d FROM range((SELECT min(d) FROM s), (SELECT max(d) FROM s) + INTERVAL 1 DAY,
                                                     INTERVAL 1 DAY)),
clean AS (SELECT days.d FROM days LEFT JOIN s ON s.d = days.d LEFT JOIN f ON f.d = days.d
          WHERE coalesce(s.n, 0) = coalesce(f.n, 0)),
g AS (SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INT) AS grp FROM clean)
SELECT min(d) AS StreakStart, max(d) AS StreakEnd, CAST(count(*) AS INT) AS Days, count(*) >= 30 AS MeetsTarget
FROM g GROUP BY grp
"""


# Runs of clean days as plain SQL (DuckDB dialect).
CLEAN_DAY_STREAK_SQL = _streak_sql()




# Monthly staging against fact counts as plain SQL (DuckDB dialect).
RECONCILE_COUNTS_SQL = reconcile_statement()

# Drifting months with their likely cause as plain SQL (DuckDB dialect).
DIAGNOSE_DRIFT_SQL = f"""
WITH r AS ({RECONCILE_COUNTS_SQL}),
t AS (SELECT count(*) = count(*) FILTER (WHERE Status = 'DRIFT' AND StagingRows > CuratedRows)
             AND min(Variance) = max(Variance) AND count(*) > 0 AS trunc FROM r)
SELECT Year, Month, Variance,
  CASE WHEN CuratedRows > StagingRows THEN 'DUPLICATE_INSERT' WHEN t.trunc THEN 'TRUNCATION'
       ELSE 'PARTIAL_LOAD' END AS Cause
FROM r, t WHERE Status = 'DRIFT'
"""
