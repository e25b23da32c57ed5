"""Publishing the lakehouse star that reports and dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dimensions import current_rows, generate_date_dim
from contrail.operators.joins import broadcast_if_small
from contrail.plans.cdc import CARRIER_SCD2_LOAD_SQL, carrier_scd2_load
from contrail.plans.medallion import GOLD_DIMENSIONS_BUILD_SQL, MEDALLION_LOAD_SQL, lake_fact, load_lake
from contrail.plans.reports import DEFAULT_HUBS
from contrail.plans.staging import now_utc
from contrail.plans.warehouse import describe_airports
from contrail.sources.sinks import overwrite_partitioned
from contrail.sources.tables import new_output_dir, read_table

#: The key of each dimension, and the fact columns that refer to it.
RELATIONSHIPS = {"DimDate": ("DateKey", ["DateKey"]), "DimCarrier": ("CarrierHK", ["CarrierHK"]),
                 "DimAirport": ("AirportHK", ["OriginHK", "DestHK"])}


def publish_model(spark: SparkSession, fact: DataFrame, airports: DataFrame, carriers: DataFrame, airport_lookup: DataFrame,
                  out_dir: str, now, hubs: list[str] = DEFAULT_HUBS) -> DataFrame:
    """Write ``FactFlight`` and its dimensions below ``out_dir`` and report on each table.

    The calendar has fiscal columns, ``carriers`` is a history of which the current rows are
    published, and ``airports`` gain name, state, country, position and hub flag.  Publishing
    again overwrites all four.  ``fact`` is read from a table partitioned by date, so its rows
    lie together already.  See ``count_unmatched`` for the report.
    """
    overwrite_partitioned(fact, f"{out_dir}/FactFlight", ["DateKey"], arranged=True)
    overwrite_partitioned(generate_date_dim(spark, now=now), f"{out_dir}/DimDate")
    overwrite_partitioned(current_rows(carriers), f"{out_dir}/DimCarrier")
    overwrite_partitioned(describe_airports(airports, airport_lookup, now, hubs), f"{out_dir}/DimAirport")
    return count_unmatched(spark, out_dir)


def count_unmatched(spark: SparkSession, model_dir: str) -> DataFrame:
    """Rows of each published table, and the flights without a partner in it.

    A flight counts once for a table, even if both its airports are absent there.  A NULL key
    has no partner.  Flights are counted by their keys to a dimension before they meet it.
    """
    table = lambda name: spark.read.parquet(f"{model_dir}/{name}")
    none = F.lit(0).cast("bigint")
    report = table("FactFlight").agg(F.lit("FactFlight").alias("TableName"), F.count(F.lit(1)).alias("RowCount"), none.alias("UnmatchedFlights"))
    for name, (key, columns) in RELATIONSHIPS.items():
        flights = table("FactFlight").groupBy(*columns).agg(F.count(F.lit(1)).alias("flights"))
        complete = F.lit(True)
        for c in columns:
            members = broadcast_if_small(table(name).select(F.col(key).alias(c), F.lit(True).alias(f"has_{c}")))
            flights = flights.join(members, c, "left")
            complete = complete & F.col(f"has_{c}").isNotNull()
        report = report.union(flights.where(~complete).agg(F.lit(name), none, F.coalesce(F.sum("flights"), none)))
        report = report.union(table(name).agg(F.lit(name), F.count(F.lit(1)), none))
    return report.groupBy("TableName").agg(F.sum("RowCount").alias("RowCount"), F.sum("UnmatchedFlights").alias("UnmatchedFlights"))


def publish_lakehouse_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Load the lakehouse and the carrier history, publish both as a star and report on its tables."""
    out_dir, now = out_dir or new_output_dir(spark, "semantic_model"), now or now_utc()
    lake = load_lake(spark, tables_dir, f"{out_dir}/lake", now)
    carriers = carrier_scd2_load(spark, tables_dir, f"{out_dir}/carriers")
    airports = spark.read.parquet(f"{lake}/gold_dim_airport")
    return publish_model(spark, lake_fact(spark, lake), airports, carriers, read_table(spark, tables_dir, "airport_lookup"),
                         f"{out_dir}/model", now)


# Rows and unmatched flights of the published star as plain SQL (DuckDB dialect).
PUBLISH_LAKEHOUSE_MODEL_SQL = f"""
WITH fact AS ({MEDALLION_LOAD_SQL}), airport AS ({GOLD_DIMENSIONS_BUILD_SQL}),
carrier AS (SELECT * FROM ({CARRIER_SCD2_LOAD_SQL}) WHERE IsCurrent),
calendar AS (SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS DateKey
             FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d))
SELECT 'FactFlight' AS TableName, count(*) AS RowCount, CAST(0 AS BIGINT) AS UnmatchedFlights FROM fact
UNION ALL SELECT 'DimDate', (SELECT count(*) FROM calendar),
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM calendar c WHERE c.DateKey = f.DateKey))
UNION ALL SELECT 'DimCarrier', (SELECT count(*) FROM carrier),
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM carrier c WHERE c.CarrierHK = f.CarrierHK))
UNION ALL SELECT 'DimAirport', (SELECT count(*) FROM airport),
  (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM airport a WHERE a.AirportHK = f.OriginHK)
                                  OR NOT EXISTS (SELECT 1 FROM airport a WHERE a.AirportHK = f.DestHK))
"""
