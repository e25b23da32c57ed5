"""Warehouse load: idempotent re-runs, invariant checks on planted defects,
the flat view, monthly loads and lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import quality as Q
from contrail.operators.dimensions import generate_date_dim
from contrail.plans import warehouse as W
from contrail.plans.staging import staging_table
from contrail.sources.landings import file_month
from contrail.sources.tables import read_table

NOW = dt.datetime(2025, 1, 1)


def test_second_load_adds_nothing_and_logs(spark, sf001, tmp_dir):
    W.load_star(spark, sf001, tmp_dir, NOW, "run-1")
    n = W.fact_table(spark, tmp_dir).count()
    dims = [spark.read.parquet(f"{tmp_dir}/{d}").count() for d in ("dim_date", "dim_carrier", "dim_airport")]
    W.load_star(spark, sf001, tmp_dir, NOW, "run-2")
    assert W.fact_table(spark, tmp_dir).count() == n
    assert [spark.read.parquet(f"{tmp_dir}/{d}").count() for d in ("dim_date", "dim_carrier", "dim_airport")] == dims
    assert dims[0] == 4018
    log = spark.read.parquet(f"{tmp_dir}/run_log").where("PipelineName = 'warehouse_load'")
    runs = {r.RunId: r for r in log.collect()}
    assert runs["run-1"].RowsOut == n and runs["run-2"].RowsOut == 0


def test_checks_pass_on_clean_star_and_catch_each_planted_defect(spark, sf001, tmp_dir):
    out = W.load_star(spark, sf001, tmp_dir, NOW, "r", check=False)
    staging = staging_table(spark, out)
    fact = W.fact_table(spark, out)
    dd, dc, da = (spark.read.parquet(f"{out}/{n}") for n in ("dim_date", "dim_carrier", "dim_airport"))
    # A staging table holding exactly the loaded rows reconciles with the fact.
    clean_staging = staging.join(fact.select(F.col("StagingFlightID").alias("FlightID")), "FlightID", "left_semi")
    checks = {r.CheckName: r.Violations for r in Q.star_invariants(spark, clean_staging, fact, dd, dc, da).collect()}
    assert checks == {"row_count": 0, "orphan_keys": 0, "hash_uniqueness": 0, "date_coverage": 0,
                      "cancelled_arrival": 0}
    Q.assert_invariants(Q.star_invariants(spark, clean_staging, fact, dd, dc, da))
    # Planted defects, one per check, chosen by a prime modulus of the staging id.
    pick = (F.col("StagingFlightID") % 97) == 0
    bad_fact = (fact.withColumn("OriginHK", F.when(pick, F.lit("0" * 64)).otherwise(F.col("OriginHK")))
                .withColumn("ArrTime", F.when(pick, F.lit("10:00:00")).otherwise(F.col("ArrTime")))
                .withColumn("Cancelled", F.col("Cancelled") | pick))
    dup_airports = da.unionByName(da.limit(1))
    short_calendar = dd.where(F.col("DateKey") != fact.agg(F.min("DateKey")).first()[0])
    got = {r.CheckName: r.Violations for r in
           Q.star_invariants(spark, clean_staging, bad_fact, short_calendar, dc, dup_airports).collect()}
    planted = fact.where(pick).count()
    assert planted > 0
    assert got["orphan_keys"] >= planted and got["hash_uniqueness"] == 1
    assert got["date_coverage"] == 1 and got["cancelled_arrival"] == planted
    assert got["row_count"] == 0
    extra = clean_staging.unionByName(clean_staging.limit(3))
    assert {r.CheckName: r.Violations for r in
            Q.star_invariants(spark, extra, fact, dd, dc, da).collect()}["row_count"] >= 1


def test_flat_view_drops_unresolved_rows(spark, sf001, tmp_dir):
    out = W.load_star(spark, sf001, tmp_dir, NOW, "r", check=False)
    fact = W.fact_table(spark, out)
    dd, dc, da = (spark.read.parquet(f"{out}/{n}") for n in ("dim_date", "dim_carrier", "dim_airport"))
    orphan = fact.limit(1).withColumn("CarrierHK", F.lit("f" * 64)).withColumn("StagingFlightID", F.lit(-1).cast("bigint"))
    from contrail.operators.joins import flatten_star
    flat = flatten_star(fact.unionByName(orphan), dd, dc, da)
    assert flat.count() == fact.count()
    assert flat.where("StagingFlightID = -1").count() == 0
    assert len(flat.columns) == 21


def test_monthly_load_returns_only_new_rows_and_repeats_nothing(spark, sf001, tmp_dir):
    files = read_table(spark, sf001, "landed_files")
    month = W.latest_file_month(files)
    first = W.monthly_file_load(spark, sf001, month.strftime("%Y-%m"), tmp_dir, NOW, "m1")
    n = first.count()
    assert n > 0 and first.where("RunId <> 'm1'").count() == 0
    staged = staging_table(spark, tmp_dir)
    ids = first.select(F.col("StagingFlightID").alias("FlightID"))
    months = staged.join(ids, "FlightID", "left_semi").select(file_month("SourceFile").alias("m")).distinct().collect()
    assert [r.m for r in months] == [month]
    again = W.monthly_file_load(spark, sf001, month.strftime("%Y-%m"), tmp_dir, NOW, "m2")
    assert again.count() == 0
    total = W.fact_table(spark, tmp_dir).count()
    fresh = W.fact_table(spark, W.load_star(spark, sf001, None, NOW, "all", check=False)).count()
    assert total == fresh


def test_every_fact_row_traces_to_one_file(spark, sf001):
    traced = W.trace_lineage(spark, sf001)
    assert traced.where(F.col("SourceFile").isNull() | F.col("LandingId").isNull()).count() == 0
    assert traced.groupBy("StagingFlightID").count().where("count > 1").count() == 0


def test_calendar_fiscal_year_and_weekdays(spark):
    cal = {r.DateValue: r for r in generate_date_dim(spark, dt.date(2024, 6, 29), dt.date(2024, 7, 1)).collect()}
    june30, july1 = cal[dt.date(2024, 6, 30)], cal[dt.date(2024, 7, 1)]
    assert (june30.FiscalYear, june30.FiscalQuarter, june30.IsWeekend, june30.DayOfWeek) == (2024, 4, True, 1)
    assert (july1.FiscalYear, july1.FiscalQuarter, july1.IsWeekend, july1.DateKey) == (2025, 1, False, 20240701)
    assert july1.MonthName == "July" and july1.DayName == "Monday"


def test_rows_failing_a_declared_error_rule_stay_out_of_the_fact(spark, sf001, tmp_dir):
    now = dt.datetime(2025, 1, 1)
    # A rule made up for the test: short flights are not allowed.
    rules = spark.createDataFrame([(1, "staging_flights", "Distance", "custom", "Distance > 500", "error", True)],
                                  "rule_id int, table_name string, column_name string, rule_type string, "
                                  "rule_definition string, severity string, is_active boolean")
    W.run_warehouse_load(spark, *W._sources(spark, sf001), tmp_dir, now, "r1", check=False, rules=rules)
    staging = staging_table(spark, tmp_dir)
    barred = staging.where("Distance <= 500").select(F.col("FlightID").alias("StagingFlightID"))
    fact = W.fact_table(spark, tmp_dir)
    assert barred.count() > 0 and fact.count() > 0
    assert fact.join(barred, "StagingFlightID", "left_semi").count() == 0
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == barred.count()
    # Staging has more rows than the fact, so the count check fails and so does the run.
    checks = W.verify_star(spark, tmp_dir)
    assert checks.where("not Passed").count() > 0
    log = spark.read.parquet(f"{tmp_dir}/run_log").where("PipelineName = 'star_checks'").collect()
    assert [r.Status for r in log] == ["FAILED"]
