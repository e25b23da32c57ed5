"""Row-by-row evidence behind monthly differences: between staging and the warehouse
fact, and between the warehouse and the lakehouse during the parallel run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.differences import compare_by_key, trace_differences
from contrail.operators.facts import WAREHOUSE_FACT_COLUMNS, build_warehouse_fact
from contrail.plans.medallion import MEDALLION_LOAD_SQL, lake_fact, load_lake
from contrail.plans.staging import now_utc
from contrail.plans.warehouse import WAREHOUSE_LOAD_SQL, fact_table, load_star, loadable_rows, with_fact_month

FLIGHT_KEY = ["DateKey", "CarrierHK", "OriginHK", "DestHK", "DepTime"]
FLIGHT_VALUES = ["ArrTime", "DepDelayMin", "ArrDelayMin", "Cancelled", "Diverted", "DistanceMiles", "IsOnTime"]
#: A repeated load stamps these anew, so they are no alteration.
LOAD_STAMPS = ("LoadedAt", "RunId")


def explain_differences(staging: DataFrame, fact: DataFrame, carrier_snapshots: DataFrame) -> DataFrame:
    """Every staging row whose fact row is absent or wrong, and what is wrong.

    ``fact`` has its partition column ``FactMonth``.  ``Finding`` is LEFT_OUT (the load rules give
    the row no place in the fact), LOST, DOUBLED or ALTERED; ``FoundRows`` counts its fact
    rows.  A month that lost one line and doubled another has the right number of rows;
    both lines are named all the same.
    """
    loadable = loadable_rows(staging, carrier_snapshots)
    expected = with_fact_month(build_warehouse_fact(loadable, now_utc(), ""))
    left_out = staging.join(loadable.select("FlightID"), "FlightID", "left_anti").select(F.col("FlightID").alias("StagingFlightID"))
    values = [c for c in WAREHOUSE_FACT_COLUMNS if c not in LOAD_STAMPS]
    findings = trace_differences(expected, fact, "FactMonth", "StagingFlightID", values, left_out)
    return staging.join(findings, F.col("FlightID") == F.col("StagingFlightID")).select(
        "SourceFile", "LineNo", "FlightDate", "Finding", "FoundRows")


def cutover_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights on which the warehouse and the lakehouse disagree.

    Flights are matched by date, carrier, both airports and departure time: each system
    hashes its own flight key, so those can't be compared.
    """
    warehouse = with_fact_month(fact_table(spark, load_star(spark, tables_dir, check=False)))
    lake = with_fact_month(lake_fact(spark, load_lake(spark, tables_dir)))
    return compare_by_key(warehouse, lake, "FactMonth", FLIGHT_KEY, FLIGHT_VALUES, ("Warehouse", "Lake"))


# Flights on which both facts disagree as plain SQL (DuckDB dialect).
CUTOVER_DIFFERENCES_SQL = f"""
WITH w AS ({WAREHOUSE_LOAD_SQL}), l AS ({MEDALLION_LOAD_SQL}),
both_facts AS (SELECT {", ".join(FLIGHT_KEY + FLIGHT_VALUES)}, 1 AS w, 0 AS l FROM w
               UNION ALL SELECT {", ".join(FLIGHT_KEY + FLIGHT_VALUES)}, 0, 1 FROM l),
counted AS (SELECT {", ".join(FLIGHT_KEY + FLIGHT_VALUES)}, sum(w) AS w, sum(l) AS l FROM both_facts GROUP BY ALL),
keys AS (SELECT {", ".join(FLIGHT_KEY)}, sum(w) AS w, sum(l) AS l, bool_or(w <> l) AS differs FROM counted
         GROUP BY {", ".join(FLIGHT_KEY)})
SELECT {", ".join(FLIGHT_KEY)}, CAST(w AS BIGINT) AS WarehouseFlights, CAST(l AS BIGINT) AS LakeFlights,
  CASE WHEN l = 0 THEN 'WAREHOUSE_ONLY' WHEN w = 0 THEN 'LAKE_ONLY' WHEN w <> l THEN 'COUNT' ELSE 'VALUES' END AS Difference
FROM keys WHERE differs
"""
