"""Fact builders.

Keys are computed, not looked up: each dimension key is the hash of its code,
so building the fact is one projection over the cleaned rows, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.hashing import code_key, composite_key, fingerprint
from contrail.functions.parsing import date_key, decode_hhmm
from contrail.operators.clean import derive_on_time

FACT_COLUMNS = ["FlightHK", "DateKey", "CarrierHK", "OriginHK", "DestHK", "DepTime", "ArrTime",
                "DepDelayMin", "ArrDelayMin", "Cancelled", "CancellationCode", "Diverted",
                "DistanceMiles", "IsOnTime"]
WAREHOUSE_FACT_COLUMNS = FACT_COLUMNS + ["StagingFlightID", "LoadedAt", "RecordSource", "RunId"]
LAKE_FACT_COLUMNS = FACT_COLUMNS + ["LoadedAt", "RecordSource"]
CODE_FACT_COLUMNS = ["LineageID", "DateKey", "CarrierCode", "OriginCode", "DestCode", "DepTime",
                     "ArrTime", "DepDelayMin", "ArrDelayMin", "Cancelled", "Diverted", "DistanceMiles"]

# Columns of the staging key, the natural key and the lineage fingerprint.
STAGING_KEY = ["FlightID", "_yyyymmdd", "CarrierCode", "OriginCode", "DestCode", "DepTime"]
NATURAL_KEY = ["FlightDate", "CarrierCode", "OriginCode", "DestCode", "DepTime"]
LINEAGE_COLUMNS = ["FlightDate", "CarrierCode", "OriginCode", "DestCode", "DepTime", "ArrTime",
                   "Distance", "Cancelled", "Diverted"]


def _common(df: DataFrame, on_time) -> list:
    return [
        date_key("FlightDate").alias("DateKey"),
        code_key("CarrierCode").alias("CarrierHK"),
        code_key("OriginCode").alias("OriginHK"),
        code_key("DestCode").alias("DestHK"),
        decode_hhmm("DepTime").alias("DepTime"),
        decode_hhmm("ArrTime").alias("ArrTime"),
        F.col("DepDelay").alias("DepDelayMin"),
        F.col("ArrDelay").alias("ArrDelayMin"),
        F.coalesce(F.col("Cancelled") == 1, F.lit(False)).alias("Cancelled"),
        F.col("CancellationCode"),
        F.coalesce(F.col("Diverted") == 1, F.lit(False)).alias("Diverted"),
        F.col("Distance").alias("DistanceMiles"),
        on_time.alias("IsOnTime"),
    ]


def build_warehouse_fact(staging: DataFrame, now, run_id: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse fact from staging rows, keyed by the staging identity.

    ``FlightHK`` hashes the staging id, the date as ``yyyyMMdd``, the codes and
    the departure clock; a NULL arrival delay on a flight that was not
    cancelled counts as on time.  Columns to ``keep`` come first.
    """
    df = staging.withColumn("_yyyymmdd", F.date_format("FlightDate", "yyyyMMdd"))
    return df.select(
        *keep,
        composite_key(STAGING_KEY).alias("FlightHK"),
        *_common(df, derive_on_time(null_is_on_time=True)),
        F.col("FlightID").alias("StagingFlightID"),
        F.lit(now).cast("timestamp").alias("LoadedAt"),
        F.lit("SSIS").alias("RecordSource"),
        F.lit(run_id).alias("RunId"))


def build_lake_fact(silver: DataFrame, now, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lakehouse fact from silver rows, keyed by the natural flight identity.

    ``FlightHK`` hashes the ISO date, the codes and the departure clock; clocks
    and the on-time flag come from silver.  Columns to ``keep`` come first.
    """
    return silver.select(
        *keep,
        composite_key(NATURAL_KEY).alias("FlightHK"),
        date_key("FlightDate").alias("DateKey"),
        code_key("CarrierCode").alias("CarrierHK"),
        code_key("OriginCode").alias("OriginHK"),
        code_key("DestCode").alias("DestHK"),
        F.col("DepTimeT").alias("DepTime"), F.col("ArrTimeT").alias("ArrTime"),
        F.col("DepDelay").alias("DepDelayMin"), F.col("ArrDelay").alias("ArrDelayMin"),
        (F.col("Cancelled") == 1).alias("Cancelled"), F.col("CancellationCode"),
        (F.col("Diverted") == 1).alias("Diverted"), F.col("Distance").alias("DistanceMiles"),
        (F.col("IsOnTime") == 1).alias("IsOnTime"),
        F.lit(now).cast("timestamp").alias("LoadedAt"), F.lit("FABRIC").alias("RecordSource"))


def add_lineage_id(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Row fingerprint over the lineage columns, NULL kept as an empty slot."""
    return df.withColumn("LineageID", fingerprint(cols or LINEAGE_COLUMNS, sep="||"))


def build_code_fact(df: DataFrame) -> DataFrame:
    """Fact that keeps natural codes, keyed by ``LineageID``."""
    return df.select(
        "LineageID", date_key("FlightDate").alias("DateKey"), "CarrierCode", "OriginCode", "DestCode",
        decode_hhmm("DepTime").alias("DepTime"), decode_hhmm("ArrTime").alias("ArrTime"),
        F.col("DepDelay").alias("DepDelayMin"), F.col("ArrDelay").alias("ArrDelayMin"),
        "Cancelled", "Diverted", F.col("Distance").alias("DistanceMiles"))
