"""Staging load: landed raw lines into the typed staging table.

Each source file is staged once, from its earliest landing; files already in
the staging table are skipped, so a re-run adds nothing.  Lines with over-long
codes or cities are rejected and counted.  Rows in, out and rejected are
counted by ``observe`` during the single write, not by extra passes, and the
run is logged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.operators.audit import log_run
from contrail.operators.clean import FLIGHT_COLUMNS, INT_COLUMNS, staging_parse
from contrail.operators.joins import broadcast_if_small
from contrail.sources.landings import LANDINGS_BROADCAST_MAX_ROWS, file_month_key, landing_lines, pick_landing
from contrail.sources.sinks import _partition_filter, append_batch, read_parquet
from contrail.sources.tables import new_output_dir, observed, read_table

STAGING_COLUMNS = ["FlightID", "SourceFile", "LineNo", *FLIGHT_COLUMNS, "LoadedAt"]
STAGING_SCHEMA = ", ".join(
    ["FlightID bigint", "SourceFile string", "LineNo int",
     *[f"{c} {'int' if c in INT_COLUMNS else 'date' if c == 'FlightDate' else 'string'}" for c in FLIGHT_COLUMNS],
     "LoadedAt timestamp", "FileMonth int"])

# Staged row ids pack the landing id and the line number: id = landing * 10^9 + line.
LINES_PER_LANDING = 1_000_000_000


def now_utc() -> dt.datetime:
    """Current UTC time to the second, as a naive timestamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def assign_row_ids(df: DataFrame, group_col: str = "landing_id", line_col: str = "LineNo",
                   id_col: str = "FlightID") -> DataFrame:
    """A unique, increasing row id from the landing and the line number.

    The id is computed from the row itself, with no global window, no ordering
    job and no driver round trip; recomputing a lost partition gives the same
    ids.  A line number beyond the packing range raises instead of colliding.
    """
    line = F.col(line_col).cast("bigint")
    packed = F.col(group_col).cast("bigint") * LINES_PER_LANDING + line
    ok = line.between(0, LINES_PER_LANDING - 1)
    return df.withColumn(id_col, F.when(ok, packed).otherwise(
        F.raise_error(F.lit("line number out of range for row ids")).cast("bigint")))


# The staging table is partitioned by the month that file names state, so that loading
# or replacing files reads and writes their months only.
STAGING_PARTITION = ["FileMonth"]


def staging_of(spark: SparkSession, out_dir: str, landings: DataFrame) -> DataFrame | None:
    """The staged rows of the files in ``landings``; None before the first load."""
    staged = read_parquet(spark, f"{out_dir}/staging_flights")
    if staged is None:
        return None
    months = [tuple(r) for r in landings.select(file_month_key().alias("FileMonth")).distinct().collect()]
    files = broadcast_if_small(landings.select(F.col("file_name").alias("SourceFile")), LANDINGS_BROADCAST_MAX_ROWS)
    return staged.where(_partition_filter(STAGING_PARTITION, months)).join(files, "SourceFile", "left_semi")


def staging_rows(flight_rows: DataFrame, landings: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed staging rows of ``landings`` with their ids, over-long lines still among them
    as ``_rejected``."""
    rows = assign_row_ids(staging_parse(landing_lines(flight_rows, landings)))
    return rows.withColumn("LoadedAt", F.lit(now).cast("timestamp")).select(
        *STAGING_COLUMNS, file_month_key("SourceFile").alias("FileMonth"), "_rejected")


def stage_files(spark: SparkSession, flight_rows: DataFrame, landed_files: DataFrame,
                out_dir: str, now: dt.datetime, run_id: str,
                file_filter=None, log: bool = True) -> dict:
    """Append newly landed files to ``out_dir/staging_flights``.

    ``file_filter`` (a Column over ``file_name``) limits which files are
    considered, e.g. one month's.  Returns the counts of the run.
    """
    started = now_utc()
    landings = pick_landing(landed_files, "earliest")
    if file_filter is not None:
        landings = landings.where(file_filter)
    staged = staging_of(spark, out_dir, landings)
    if staged is not None:
        done = staged.select(F.col("SourceFile").alias("file_name")).distinct()
        landings = landings.join(done, "file_name", "left_anti")
    obs = Observation("staging")
    parsed = staging_rows(flight_rows, landings, now).observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("_rejected")).alias("rows_rejected"))
    append_batch(parsed.where(~F.col("_rejected")).drop("_rejected"), f"{out_dir}/staging_flights", STAGING_PARTITION, arranged=True)
    stats = observed(obs, ["rows_in", "rows_rejected"])
    rows_in, rejected = stats["rows_in"], stats["rows_rejected"]
    result = {"rows_in": rows_in, "rows_out": rows_in - rejected, "rows_rejected": rejected}
    if log:
        log_run(spark, f"{out_dir}/run_log", run_id, "raw_to_staging", "onprem", started, now_utc(),
                "SUCCEEDED", result["rows_in"], result["rows_out"], result["rows_rejected"])
    return result


def staging_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staging table written under ``out_dir``."""
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/staging_flights").select(*STAGING_COLUMNS)


def raw_staging_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     now: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Stage every landed raw line and return the staging table."""
    out_dir = out_dir or new_output_dir(spark, "raw_staging_load")
    now = now or now_utc()
    run_id = run_id or str(uuid.uuid4())
    stage_files(spark, read_table(spark, tables_dir, "flight_rows"),
                read_table(spark, tables_dir, "landed_files"), out_dir, now, run_id)
    return staging_table(spark, out_dir)


def _sql_int(col: str, remove_colon: bool = False) -> str:
    t = f"trim({col})"
    if remove_colon:
        t = f"replace({t}, ':', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9+.\\-]+') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INT) END")


def _sql_code(col: str) -> str:
    return f"upper(nullif(trim({col}), ''))"


def _sql_text(col: str) -> str:
    return f"nullif(trim({col}), '')"


def _sql_flag(col: str) -> str:
    return f"CASE WHEN substr(trim({col}), 1, 1) = '1' THEN 1 ELSE 0 END"


# The staging rows as plain SQL over flight_rows and landed_files (DuckDB dialect).
STAGING_ROWS_SQL = f"""
WITH landing AS (
  SELECT file_name, arg_min(landing_id, (landed_at, landing_id)) AS landing_id
  FROM landed_files GROUP BY file_name),
lines AS (
  SELECT DISTINCT ON (r.landing_id, r.line_no) r.*
  FROM flight_rows r JOIN landing l ON r.landing_id = l.landing_id),
parsed AS (
  SELECT landing_id, source_file AS SourceFile, line_no AS LineNo,
    {_sql_int('year')} AS Year, {_sql_int('month')} AS Month,
    coalesce(CAST(try_strptime(trim(fl_date), '%Y-%m-%d') AS DATE),
             CAST(try_strptime(trim(fl_date), '%m/%d/%Y %I:%M:%S %p') AS DATE)) AS FlightDate,
    {_sql_code('coalesce(op_unique_carrier, carrier)')} AS CarrierCode,
    {_sql_int('origin_airport_id')} AS OriginAirportID, {_sql_code('origin')} AS OriginCode,
    {_sql_text('origin_city_name')} AS OriginCity,
    {_sql_int('dest_airport_id')} AS DestAirportID, {_sql_code('dest')} AS DestCode,
    {_sql_text('dest_city_name')} AS DestCity,
    {_sql_int('dep_time')} AS DepTime, {_sql_int('dep_delay')} AS DepDelay,
    {_sql_int('arr_time', True)} AS ArrTime0, {_sql_int('arr_delay')} AS ArrDelay0,
    {_sql_flag('cancelled')} AS Cancelled, {_sql_code('cancellation_code')} AS CancellationCode,
    {_sql_flag('diverted')} AS Diverted, {_sql_int('distance')} AS Distance
  FROM lines),
staging AS (
  SELECT CAST(landing_id * 1000000000 + LineNo AS BIGINT) AS FlightID, SourceFile, LineNo, Year, Month,
    FlightDate, CarrierCode, OriginAirportID, OriginCode, OriginCity, DestAirportID, DestCode,
    DestCity, DepTime, DepDelay,
    CASE WHEN Cancelled = 1 THEN NULL ELSE ArrTime0 END AS ArrTime,
    CASE WHEN Cancelled = 1 THEN NULL ELSE ArrDelay0 END AS ArrDelay,
    Cancelled, CancellationCode, Diverted, Distance
  FROM parsed
  WHERE coalesce(length(CarrierCode) > 10, false) = false
    AND coalesce(length(OriginCode) > 10, false) = false
    AND coalesce(length(DestCode) > 10, false) = false
    AND coalesce(length(CancellationCode) > 10, false) = false
    AND coalesce(length(OriginCity) > 100, false) = false
    AND coalesce(length(DestCity) > 100, false) = false)
"""

RAW_STAGING_LOAD_SQL = STAGING_ROWS_SQL + """
SELECT *, CAST(NULL AS TIMESTAMP) AS LoadedAt FROM staging
"""


def csv_landings(spark: SparkSession, folder: str, out_dir: str, now: dt.datetime,
                 encoding: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The raw lines of a folder of CSV files, and a landing for each file.

    Landing ids run in file-name order and go on after the highest one staged
    under ``out_dir``, so the row ids of folders loaded in turn never meet.
    """
    from pyspark.sql import Window

    from contrail.sources.csv_files import read_raw_csv

    lines = read_raw_csv(spark, folder, encoding)
    files = lines.select(F.col("source_file").alias("file_name")).distinct()
    order = Window.orderBy("file_name")
    staged = read_parquet(spark, f"{out_dir}/staging_flights")
    last = staged.agg(F.max("FlightID")).first()[0] if staged is not None else None
    landings = files.select(
        "file_name", (F.row_number().over(order) + (last or 0) // LINES_PER_LANDING).cast("bigint").alias("landing_id"),
        F.lit(now).cast("timestamp").alias("landed_at"))
    rows = lines.join(broadcast_if_small(landings.select(F.col("file_name").alias("source_file"),
                                                         "landing_id")), "source_file")
    return rows, landings


def stage_csv_folder(spark: SparkSession, folder: str, out_dir: str, now: dt.datetime, run_id: str,
                     encoding: str | None = None) -> dict:
    """Stage the raw CSV files of a landing folder like landed lines: files already
    staged are skipped, over-long lines rejected, and the run logged."""
    return stage_files(spark, *csv_landings(spark, folder, out_dir, now, encoding), out_dir, now, run_id)
