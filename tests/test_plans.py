"""Physical plans: no Python UDFs, pruned scans, partition pruning and
broadcast dimensions."""

from __future__ import annotations

import datetime as dt

from contrail.operators.joins import flatten_star
from contrail.plans import reports, warehouse

NOW = dt.datetime(2025, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use_and_run_no_python(spark, sf001):
    plan = _plan(reports.monthly_carrier_kpis(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("origin_city", "dest_city", "distance", "dep_delay"):
        assert unused not in scan
    assert "operation" in scan
    assert "PushedFilters: [IsNotNull(operation), In(operation" in plan or "PushedFilters: [In(operation" in plan


def test_staging_and_silver_plans_have_no_python(spark, sf001, tmp_dir):
    from contrail.operators.clean import staging_parse
    from contrail.sources.landings import landing_lines, pick_landing
    from contrail.sources.tables import read_table

    lines = landing_lines(read_table(spark, sf001, "flight_rows"),
                          pick_landing(read_table(spark, sf001, "landed_files"), "earliest"))
    plan = _plan(staging_parse(lines))
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_flat_star_broadcasts_checked_dimensions(spark, sf001, tmp_dir):
    out = warehouse.load_star(spark, sf001, tmp_dir, NOW, "r", check=False)
    flat = flatten_star(warehouse.fact_table(spark, out), spark.read.parquet(f"{out}/dim_date"),
                        spark.read.parquet(f"{out}/dim_carrier"), spark.read.parquet(f"{out}/dim_airport"))
    plan = _plan(flat)
    assert plan.count("BroadcastHashJoin") >= 4 and "SortMergeJoin" not in plan
