"""Warehouse load: raw files to staging, dimensions, an insert-only hash-keyed
fact and the invariant checks.

Layout under the output folder: ``staging_flights``, ``dim_date``,
``dim_carrier``, ``dim_airport``, ``fact_flight`` (partitioned by the fact's
month, ``FactMonth`` = yyyyMM), ``loaded_files``, ``held_flights``, ``star_checks``
and ``run_log``.  Every write is keyed, so running a load twice adds nothing.

A file counts as loaded once all its fact rows are written, and later loads don't
read it again.  Its rows that only lack a listed carrier are held back; they are
loaded as soon as a carrier snapshot lists it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import date_key
from contrail.operators import quality as Q
from contrail.operators.audit import log_run
from contrail.operators.dimensions import (CALENDAR_END, CALENDAR_START, conform_role_dimension,
                                           flag_members, generate_date_dim, latest_airport_attributes,
                                           normalized_code, scd1_enrich, seed_carriers)
from contrail.operators.facts import FACT_COLUMNS, WAREHOUSE_FACT_COLUMNS, build_warehouse_fact
from contrail.operators.joins import broadcast_if_small
from contrail.operators.joins import flatten_star as flatten
from contrail.plans.reports import DEFAULT_HUBS
from contrail.plans.staging import STAGING_ROWS_SQL as STAGING_ROWS_SQL_TEXT
from contrail.plans.staging import (LINES_PER_LANDING, STAGING_COLUMNS, STAGING_SCHEMA, csv_landings, now_utc, stage_files,
                                    staging_of, staging_table)
from contrail.sources.landings import LANDINGS_BROADCAST_MAX_ROWS, file_month, pick_landing
from contrail.sources.sinks import _remove_own_folder, insert_if_absent, overwrite_partitioned, path_exists, read_parquet
from contrail.sources.tables import materialize, new_output_dir, observed, read_table

AIRPORT_COLUMNS = ["AirportHK", "AirportCode", "AirportName", "CityName", "State", "Country",
                   "Latitude", "Longitude", "TimeZone", "IsHub", "LoadedAt", "UpdatedAt"]
CARRIER_COLUMNS = ["CarrierHK", "CarrierCode", "CarrierName", "CarrierType", "Country", "ValidFrom",
                   "ValidTo", "IsCurrent", "RecordHash", "LoadedAt"]


def build_airport_dimension(staging: DataFrame, airport_lookup: DataFrame, now,
                            hubs: list[str]) -> DataFrame:
    """Role-playing airport dimension from staged flights.

    One row per code seen as origin or destination; the city prefers a non-NULL
    value, then the origin role, then the smallest text.  Name, state, country,
    position and time zone come from the lookup's latest row for the code (type
    1 enrichment); hubs are flagged and stamped.
    """
    dim = conform_role_dimension(staging, [("origin", "OriginCode", "OriginCity"),
                                           ("destination", "DestCode", "DestCity")])
    return describe_airports(dim, airport_lookup, now, hubs)


def describe_airports(dim: DataFrame, airport_lookup: DataFrame, now, hubs: list[str]) -> DataFrame:
    """Add the lookup's attributes and the hub flag to airports by ``AirportCode``."""
    attrs = latest_airport_attributes(airport_lookup)
    dim = scd1_enrich(dim, attrs, "AirportCode", "airport_code",
                      {"AirportName": "airport_name", "State": "state", "Country": "country",
                       "Latitude": "latitude", "Longitude": "longitude", "TimeZone": "time_zone"})
    dim = dim.withColumn("LoadedAt", F.lit(now).cast("timestamp"))
    dim = flag_members(dim, "AirportCode", hubs, "IsHub", now)
    return dim.select(*AIRPORT_COLUMNS)


def load_dimensions(spark: SparkSession, staging: DataFrame, airport_lookup: DataFrame,
                    carrier_snapshots: DataFrame, out_dir: str, now, hubs: list[str]) -> None:
    """Insert the calendar, the seeded carriers and the airports; only absent keys."""
    insert_if_absent(spark, generate_date_dim(spark, now=now), f"{out_dir}/dim_date", ["DateKey"])
    insert_if_absent(spark, seed_carriers(carrier_snapshots, now).select(*CARRIER_COLUMNS),
                     f"{out_dir}/dim_carrier", ["CarrierCode"])
    insert_if_absent(spark, build_airport_dimension(staging, airport_lookup, now, hubs),
                     f"{out_dir}/dim_airport", ["AirportCode"])


def split_by_carrier(staging: DataFrame, carrier_snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging rows the fact accepts, and those it would if their carrier were listed.

    Both have a date in the calendar and both airport codes; a carrier is listed when
    any snapshot has it.  The listed codes are a distinct list of a fixed-size lookup
    table."""
    known = broadcast_if_small(carrier_snapshots.select(normalized_code("carrier_code").alias("CarrierCode"))
                               .where(F.col("CarrierCode").isNotNull()).distinct())
    complete = staging.where(F.col("FlightDate").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
                             & F.col("OriginCode").isNotNull() & F.col("DestCode").isNotNull())
    return complete.join(known, "CarrierCode", "left_semi"), complete.join(known, "CarrierCode", "left_anti")


def loadable_rows(staging: DataFrame, carrier_snapshots: DataFrame) -> DataFrame:
    """Staging rows the fact accepts."""
    return split_by_carrier(staging, carrier_snapshots)[0]


def with_fact_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("FactMonth", (F.col("DateKey") / 100).cast("int"))


def unfinished_landings(spark: SparkSession, landed_files: DataFrame, out_dir: str) -> DataFrame:
    """The earliest landing of each file that has not been loaded."""
    landings = pick_landing(landed_files, "earliest")
    loaded = read_parquet(spark, f"{out_dir}/loaded_files")
    return landings if loaded is None else landings.join(loaded.select("file_name").distinct(), "file_name", "left_anti")


def held_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staging rows that wait for their carrier to be listed."""
    held = read_parquet(spark, f"{out_dir}/held_flights")
    return spark.createDataFrame([], STAGING_SCHEMA).drop("FileMonth") if held is None else held


def replace_held(spark: SparkSession, held: DataFrame, out_dir: str) -> None:
    """Store ``held`` as the rows that wait, each once; it may read the stored ones."""
    tmp = f"{out_dir}/held_flights__{uuid.uuid4().hex[:12]}"
    held.select(*STAGING_COLUMNS).dropDuplicates(["FlightID"]).write.parquet(tmp)
    overwrite_partitioned(spark.read.parquet(tmp), f"{out_dir}/held_flights")
    _remove_own_folder(spark, tmp)


def fact_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The warehouse fact written under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/fact_flight").select(*WAREHOUSE_FACT_COLUMNS)


def dimension(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}")


def run_warehouse_load(spark: SparkSession, flight_rows: DataFrame, landed_files: DataFrame,
                       airport_lookup: DataFrame, carrier_snapshots: DataFrame, out_dir: str,
                       now, run_id: str, hubs: list[str] | None = None,
                       file_filter=None, check: bool = True, rules: DataFrame | None = None) -> dict:
    """Stage new files, load dimensions, insert new fact rows, run the checks and
    log the run.  ``file_filter(col)`` limits the files (e.g. one month's).

    Files loaded before are left alone; files that an earlier run staged but did not
    finish are completed.  Held rows whose carrier has been listed since come along.

    With declared ``rules``, staging rows that fail one of severity ERROR go to
    the ``quarantine`` table, replaced by each load, and stay out of the fact.
    """
    started = now_utc()
    landings = unfinished_landings(spark, landed_files, out_dir)
    if file_filter is not None:
        landings = landings.where(file_filter(F.col("file_name")))
    landings = materialize(landings)
    staged = stage_files(spark, flight_rows, landings, out_dir, now, run_id)
    new = staging_of(spark, out_dir, landings)
    candidates = held_flights(spark, out_dir) if new is None else new.select(*STAGING_COLUMNS)
    load_dimensions(spark, candidates, airport_lookup, carrier_snapshots, out_dir, now, DEFAULT_HUBS if hubs is None else hubs)
    if rules is not None:
        active = Q.active_rules(rules)
        Q.quarantine_by_rule(candidates, active, "FlightID", now).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        candidates = candidates.where(Q.passes_severity(candidates, active))
    inserted = insert_flights(spark, candidates, carrier_snapshots, out_dir, now, run_id)
    landings.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out_dir}/loaded_files")
    status, error = "SUCCEEDED", None
    if check:
        checks = star_checks(spark, out_dir)
        checks.withColumn("RunId", F.lit(run_id)).write.mode("append").parquet(f"{out_dir}/star_checks")
        failed = [r.CheckName for r in spark.read.parquet(f"{out_dir}/star_checks")
                  .where((F.col("RunId") == run_id) & ~F.col("Passed")).collect()]
        if failed:
            status, error = "FAILED", "failed checks: " + ", ".join(sorted(failed))
    log_run(spark, f"{out_dir}/run_log", run_id, "warehouse_load", "onprem", started, now_utc(), status,
            staged["rows_in"], inserted, staged["rows_rejected"], error)
    return {**staged, "fact_rows_inserted": inserted, "status": status}


def insert_flights(spark: SparkSession, candidates: DataFrame, carrier_snapshots: DataFrame, out_dir: str, now,
                   run_id: str) -> int:
    """Insert the fact rows of ``candidates`` and of held rows whose carrier is listed now,
    and hold back what still lacks one; returns the rows inserted."""
    waiting = held_flights(spark, out_dir)
    loadable, unlisted = split_by_carrier(candidates.unionByName(waiting), carrier_snapshots)
    obs = Observation("fact")
    # Staged files hold a month each, but for late lines.  Rows are sorted before they get their keys, which are longer than all the rest.
    by_month = loadable.withColumn("FactMonth", (date_key("FlightDate") / 100).cast("int")).sortWithinPartitions("FactMonth")
    fact = build_warehouse_fact(by_month, now, run_id, ("FactMonth",))
    insert_if_absent(spark, fact, f"{out_dir}/fact_flight", ["FlightHK"], ["FactMonth"], obs, arranged=True)
    replace_held(spark, unlisted, out_dir)
    return observed(obs, ["rows"])["rows"]


def load_csv_folder(spark: SparkSession, folder: str, airport_lookup: DataFrame, carrier_snapshots: DataFrame,
                    out_dir: str, now=None, run_id: str | None = None, encoding: str | None = None,
                    hubs: list[str] | None = None) -> dict:
    """Load the warehouse under ``out_dir`` from a folder of raw CSV files.

    Folders can be loaded one after another, e.g. a month each: files staged
    before are skipped and only new flights are inserted.  Returns the run's counts.
    """
    now = now or now_utc()
    lines, landings = csv_landings(spark, folder, out_dir, now, encoding)
    return run_warehouse_load(spark, lines, landings, airport_lookup, carrier_snapshots, out_dir, now,
                              run_id or str(uuid.uuid4()), hubs)


def star_checks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The five invariant checks over the star under ``out_dir``."""
    return Q.star_invariants(spark, staging_table(spark, out_dir), fact_table(spark, out_dir),
                             dimension(spark, out_dir, "dim_date"),
                             dimension(spark, out_dir, "dim_carrier"),
                             dimension(spark, out_dir, "dim_airport"))


def _sources(spark, tables_dir):
    return (read_table(spark, tables_dir, "flight_rows"), read_table(spark, tables_dir, "landed_files"),
            read_table(spark, tables_dir, "airport_lookup"),
            read_table(spark, tables_dir, "carrier_snapshots"))


def load_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now=None,
              run_id: str | None = None, hubs: list[str] | None = None, check: bool = True) -> str:
    """Run the warehouse load into ``out_dir`` (a new folder by default); returns it."""
    out_dir = out_dir or new_output_dir(spark, "warehouse")
    run_warehouse_load(spark, *_sources(spark, tables_dir), out_dir, now or now_utc(),
                       run_id or str(uuid.uuid4()), hubs, check=check)
    return out_dir


def warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now=None,
                   run_id: str | None = None, hubs: list[str] | None = None) -> DataFrame:
    """Run the warehouse load end to end and return the fact table."""
    return fact_table(spark, load_star(spark, tables_dir, out_dir, now, run_id, hubs))


def warehouse_dimension_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             now=None, hubs: list[str] | None = None) -> DataFrame:
    """Stage the raw lines, load the three dimensions and return the airport dimension."""
    out_dir = out_dir or new_output_dir(spark, "warehouse_dimensions")
    now = now or now_utc()
    rows, files, lookup, snapshots = _sources(spark, tables_dir)
    stage_files(spark, rows, files, out_dir, now, str(uuid.uuid4()))
    load_dimensions(spark, staging_table(spark, out_dir), lookup, snapshots, out_dir, now,
                    DEFAULT_HUBS if hubs is None else hubs)
    return dimension(spark, out_dir, "dim_airport").select(*AIRPORT_COLUMNS)


def carrier_dimension_seed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           now=None) -> DataFrame:
    """Seed the carrier dimension from the latest snapshot; a re-run inserts only
    absent codes.  Returns the dimension."""
    out_dir = out_dir or new_output_dir(spark, "carrier_seed")
    seed = seed_carriers(read_table(spark, tables_dir, "carrier_snapshots"), now or now_utc())
    insert_if_absent(spark, seed.select(*CARRIER_COLUMNS), f"{out_dir}/dim_carrier", ["CarrierCode"])
    return dimension(spark, out_dir, "dim_carrier").select(*CARRIER_COLUMNS)


def flatten_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat 21-column flight view over the loaded star."""
    out_dir = load_star(spark, tables_dir, check=False)
    return flatten(fact_table(spark, out_dir), dimension(spark, out_dir, "dim_date"),
                   dimension(spark, out_dir, "dim_carrier"), dimension(spark, out_dir, "dim_airport"))


def star_invariant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star and return its five invariant checks."""
    return verify_star(spark, load_star(spark, tables_dir, check=False))


def verify_star(spark: SparkSession, out_dir: str, must_pass: bool = False) -> DataFrame:
    """Run the checks over the star under ``out_dir`` and log the run, FAILED if one
    fails.  With ``must_pass``, a failing check then raises an error."""
    started = now_utc()
    checks = star_checks(spark, out_dir)
    failed = sorted(r.CheckName for r in checks.where(~F.col("Passed")).collect())
    log_run(spark, f"{out_dir}/run_log", str(uuid.uuid4()), "star_checks", "onprem", started, now_utc(),
            "FAILED" if failed else "SUCCEEDED", error="failed checks: " + ", ".join(failed) if failed else None)
    if must_pass:
        Q.assert_invariants(checks)
    return checks


def release_held_flights(spark: SparkSession, tables_dir: str, known_before: dt.date = dt.date(2024, 4, 1), now=None,
                         run_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the flights that waited for their carrier to be listed, and return them.

    The warehouse is first loaded with the carrier snapshots dated before
    ``known_before``; then the others arrive.
    """
    rows, files, lookup, snapshots = _sources(spark, tables_dir)
    out_dir, now, run_id = out_dir or new_output_dir(spark, "warehouse"), now or now_utc(), run_id or str(uuid.uuid4())
    if not path_exists(spark, f"{out_dir}/loaded_files"):
        run_warehouse_load(spark, rows, files, lookup, snapshots.where(F.col("snapshot_date") < F.lit(known_before)), out_dir,
                           now, "prior-" + run_id, check=False)
    run_warehouse_load(spark, rows, files, lookup, snapshots, out_dir, now, run_id, check=False)
    released = fact_table(spark, out_dir).where(F.col("RunId") == run_id)
    return with_line(released, spark.read.parquet(f"{out_dir}/loaded_files")).select(
        "SourceFile", "LineNo", *[c for c in FACT_COLUMNS if c != "FlightHK"])


def with_line(fact: DataFrame, landings: DataFrame) -> DataFrame:
    """Fact rows with the file and line they come from; a staging id tells landing and line."""
    files = landings.select(F.col("landing_id").alias("_landing"), F.col("file_name").alias("SourceFile")).distinct()
    rows = fact.withColumn("_landing", F.expr(f"StagingFlightID div {LINES_PER_LANDING}")).withColumn(
        "LineNo", (F.col("StagingFlightID") % LINES_PER_LANDING).cast("int"))
    return rows.join(broadcast_if_small(files, LANDINGS_BROADCAST_MAX_ROWS), "_landing").drop("_landing")


def latest_file_month(landed_files: DataFrame):
    """The latest month any landed file name states (a control value)."""
    return landed_files.agg(F.max(file_month("file_name"))).first()[0]


def monthly_file_load(spark: SparkSession, tables_dir: str, month: str | None = None,
                      out_dir: str | None = None, now=None, run_id: str | None = None,
                      hubs: list[str] | None = None) -> DataFrame:
    """Load one month's files (``YYYY-MM``) into a warehouse already holding the
    earlier months, and return exactly the fact rows this run inserted.

    The prior state is built by loading the files of earlier months first.
    Files are chosen by the month their name states, so a file's late lines stay
    with it.  Running the same month again inserts and returns nothing.
    """
    sources = _sources(spark, tables_dir)
    first = month is None
    target = latest_file_month(sources[1]) if first else dt.date.fromisoformat(month + "-01")
    now = now or now_utc()
    run_id = run_id or str(uuid.uuid4())
    if out_dir is None:
        out_dir = new_output_dir(spark, "monthly_load")
    if read_parquet(spark, f"{out_dir}/staging_flights") is None:
        run_warehouse_load(spark, *sources, out_dir, now, "prior-" + run_id, hubs,
                           file_filter=lambda c: file_month(c) < F.lit(target), check=False)
    run_warehouse_load(spark, *sources, out_dir, now, run_id, hubs,
                       file_filter=lambda c: file_month(c) == F.lit(target), check=False)
    return fact_table(spark, out_dir).where(F.col("RunId") == run_id)


def trace_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each fact row to its staging row, source file, staged landing and run.

    The run of a file is the staging run for that file whose first start is the
    earliest at or after the landing time.  Files and runs are resolved per file;
    a staging id contains its landing, so the fact is joined to that small table
    alone and staging is not read.
    """
    out_dir = load_star(spark, tables_dir, check=False)
    fact = fact_table(spark, out_dir)
    files = read_table(spark, tables_dir, "landed_files")
    earliest = files.groupBy(F.col("file_name").alias("SourceFile")).agg(
        F.min_by(F.struct("landing_id", "landed_at"), F.struct("landed_at", "landing_id")).alias("_l"))
    events = read_table(spark, tables_dir, "run_events")
    runs = (events.where((F.col("pipeline_name") == "raw_to_staging") & (F.col("event_type") == "START"))
            .groupBy("run_id", "source_file").agg(F.min("event_at").alias("_started")))
    per_file = earliest.join(runs, (runs["source_file"] == earliest["SourceFile"])
                             & (runs["_started"] >= F.col("_l.landed_at")), "left")
    per_file = per_file.groupBy("SourceFile").agg(
        F.first(F.col("_l.landing_id")).alias("LandingId"),
        F.min_by("run_id", F.struct("_started", "run_id")).alias("RunId"))
    traced = fact.select("FlightHK", "StagingFlightID", F.expr(f"StagingFlightID div {LINES_PER_LANDING}").alias("LandingId"))
    return traced.join(broadcast_if_small(per_file), "LandingId", "left").select(
        "FlightHK", "StagingFlightID", "SourceFile", "LandingId", "RunId")


def _sql_clock(col: str) -> str:
    return (f"CASE WHEN {col} BETWEEN 0 AND 2359 AND {col} % 100 < 60 "
            f"THEN printf('%02d:%02d:00', {col} // 100, {col} % 100) END")


def _warehouse_fact_sql() -> str:
    """The warehouse fact as plain SQL over the source tables (DuckDB dialect),
    built on the staging statement."""
    from contrail.plans.staging import STAGING_ROWS_SQL

    return STAGING_ROWS_SQL + f"""
, known AS (SELECT DISTINCT upper(trim(carrier_code)) AS code FROM carrier_snapshots)
SELECT
  sha256(concat_ws('|', CAST(FlightID AS VARCHAR), strftime(FlightDate, '%Y%m%d'), CarrierCode,
                   OriginCode, DestCode, CAST(DepTime AS VARCHAR))) AS FlightHK,
  CAST(strftime(FlightDate, '%Y%m%d') AS INT) AS DateKey,
  sha256(upper(trim(CarrierCode))) AS CarrierHK, sha256(upper(trim(OriginCode))) AS OriginHK,
  sha256(upper(trim(DestCode))) AS DestHK,
  {_sql_clock('DepTime')} AS DepTime, {_sql_clock('ArrTime')} AS ArrTime,
  DepDelay AS DepDelayMin, ArrDelay AS ArrDelayMin, Cancelled = 1 AS Cancelled, CancellationCode,
  Diverted = 1 AS Diverted, Distance AS DistanceMiles,
  NOT (Cancelled = 1) AND coalesce(ArrDelay < 15, true) AS IsOnTime,
  FlightID AS StagingFlightID, CAST(NULL AS TIMESTAMP) AS LoadedAt, 'SSIS' AS RecordSource,
  CAST(NULL AS VARCHAR) AS RunId
FROM staging
WHERE FlightDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  AND OriginCode IS NOT NULL AND DestCode IS NOT NULL
  AND CarrierCode IN (SELECT code FROM known)
"""


WAREHOUSE_LOAD_SQL = _warehouse_fact_sql()

# Fact rows whose carrier is first listed from April 2024 on, as plain SQL (DuckDB dialect).
RELEASE_HELD_FLIGHTS_SQL = f"""
SELECT l.file_name AS SourceFile, CAST(f.StagingFlightID % {LINES_PER_LANDING} AS INT) AS LineNo,
  {", ".join("f." + c for c in FACT_COLUMNS if c != "FlightHK")}
FROM ({WAREHOUSE_LOAD_SQL}) f JOIN landed_files l ON l.landing_id = f.StagingFlightID // {LINES_PER_LANDING}
WHERE f.CarrierHK NOT IN (SELECT sha256(upper(trim(carrier_code))) FROM carrier_snapshots WHERE snapshot_date < DATE '2024-04-01')
"""


# Seeded carrier dimension as plain SQL over carrier_snapshots (DuckDB dialect).
CARRIER_DIMENSION_SEED_SQL = """
WITH latest AS (SELECT * FROM carrier_snapshots
                WHERE snapshot_date = (SELECT max(snapshot_date) FROM carrier_snapshots)),
r AS (SELECT *, upper(trim(carrier_code)) AS code,
        row_number() OVER (PARTITION BY upper(trim(carrier_code))
                           ORDER BY extracted_at DESC, carrier_name DESC, carrier_type DESC,
                                    country DESC) AS rn FROM latest)
SELECT sha256(code) AS CarrierHK, code AS CarrierCode, carrier_name AS CarrierName,
  carrier_type AS CarrierType, country AS Country, TIMESTAMP '2020-01-01 00:00:00' AS ValidFrom,
  CAST(NULL AS TIMESTAMP) AS ValidTo, true AS IsCurrent,
  sha256(concat_ws('|', code, carrier_name, carrier_type, country)) AS RecordHash,
  CAST(NULL AS TIMESTAMP) AS LoadedAt
FROM r WHERE rn = 1
"""


def _monthly_sql() -> str:
    fact = WAREHOUSE_LOAD_SQL.replace(
        "FROM staging\nWHERE", "FROM staging\nWHERE substr(SourceFile, 8, 7) = (SELECT max(substr(file_name, 8, 7)) "
        "FROM landed_files WHERE regexp_matches(file_name, '^ontime_\\d{4}_\\d{2}_')) AND")
    return fact


# Fact rows of the latest month's files as plain SQL (DuckDB dialect).
MONTHLY_FILE_LOAD_SQL = _monthly_sql()


def _airport_sql() -> str:
    hubs = ", ".join(f"'{h}'" for h in DEFAULT_HUBS)
    return STAGING_ROWS_SQL_TEXT + f"""
, roles AS (
  SELECT upper(trim(OriginCode)) AS code, OriginCity AS city, 0 AS role FROM staging
  UNION ALL SELECT upper(trim(DestCode)), DestCity, 1 FROM staging),
pick AS (
  SELECT code, city FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY city IS NULL, role, city) AS rn
    FROM roles WHERE code IS NOT NULL) WHERE rn = 1),
lookup AS (
  SELECT * FROM (
    SELECT *, upper(trim(airport_code)) AS c,
      row_number() OVER (PARTITION BY upper(trim(airport_code))
                         ORDER BY updated_at DESC, airport_name ASC NULLS LAST) AS rn
    FROM airport_lookup) WHERE rn = 1)
SELECT sha256(p.code) AS AirportHK, p.code AS AirportCode, l.airport_name AS AirportName,
  p.city AS CityName, l.state AS State, l.country AS Country, l.latitude AS Latitude,
  l.longitude AS Longitude, l.time_zone AS TimeZone, p.code IN ({hubs}) AS IsHub,
  CAST(NULL AS TIMESTAMP) AS LoadedAt, CAST(NULL AS TIMESTAMP) AS UpdatedAt
FROM pick p LEFT JOIN lookup l ON l.c = p.code
"""


# Airport dimension of the warehouse as plain SQL (DuckDB dialect).
WAREHOUSE_DIMENSION_LOAD_SQL = _airport_sql()




# The flat 21-column view over the loaded star as plain SQL (DuckDB dialect).
FLATTEN_STAR_SQL = f"""
WITH fact AS ({WAREHOUSE_LOAD_SQL}),
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS DateKey, CAST(d AS DATE) AS DateValue
        FROM (SELECT range AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))),
car AS ({CARRIER_DIMENSION_SEED_SQL}),
ap AS ({WAREHOUSE_DIMENSION_LOAD_SQL})
SELECT f.StagingFlightID, c.DateValue AS FlightDate, k.CarrierCode, k.CarrierName,
  o.AirportCode AS OriginCode, o.AirportName AS OriginName, o.CityName AS OriginCity, o.State AS OriginState,
  d.AirportCode AS DestCode, d.AirportName AS DestName, d.CityName AS DestCity, d.State AS DestState,
  f.DepTime, f.ArrTime, f.DepDelayMin, f.ArrDelayMin, f.Cancelled, f.CancellationCode, f.Diverted,
  f.DistanceMiles, f.IsOnTime
FROM fact f JOIN cal c ON c.DateKey = f.DateKey JOIN car k ON k.CarrierHK = f.CarrierHK AND k.IsCurrent
JOIN ap o ON o.AirportHK = f.OriginHK JOIN ap d ON d.AirportHK = f.DestHK
"""


def reconcile_statement() -> str:
    """Monthly staging against fact counts as plain SQL (DuckDB dialect)."""
    fact = WAREHOUSE_LOAD_SQL
    return f"""
WITH f AS ({fact}),
s AS ({STAGING_ROWS_SQL_TEXT} SELECT * FROM staging),
sm AS (SELECT Year, Month, count(*) AS n FROM s GROUP BY 1, 2),
fm AS (SELECT CAST(DateKey // 10000 AS INT) AS y, CAST(DateKey // 100 % 100 AS INT) AS m, count(*) AS n
       FROM f GROUP BY 1, 2),
j AS (
  SELECT CASE WHEN sm.n IS NOT NULL THEN sm.Year ELSE fm.y END AS Year,
         CASE WHEN sm.n IS NOT NULL THEN sm.Month ELSE fm.m END AS Month,
         CAST(coalesce(sm.n, 0) AS BIGINT) AS StagingRows, CAST(coalesce(fm.n, 0) AS BIGINT) AS CuratedRows
  FROM sm FULL OUTER JOIN fm ON sm.Year = fm.y AND sm.Month = fm.m)
SELECT *, StagingRows - CuratedRows AS Variance,
  CASE WHEN StagingRows = CuratedRows THEN 'OK' ELSE 'DRIFT' END AS Status FROM j
"""


# The five star checks as plain SQL (DuckDB dialect).
STAR_INVARIANT_CHECKS_SQL = f"""
WITH fact AS ({WAREHOUSE_LOAD_SQL}),
cal AS (SELECT CAST(strftime(range, '%Y%m%d') AS INT) AS DateKey
        FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)),
car AS (SELECT * FROM ({CARRIER_DIMENSION_SEED_SQL}) WHERE IsCurrent),
ap AS ({WAREHOUSE_DIMENSION_LOAD_SQL}),
recon AS ({reconcile_statement()}),
c AS (
  SELECT 'row_count' AS CheckName, CAST(count(*) AS BIGINT) AS Violations FROM recon WHERE Status = 'DRIFT'
  UNION ALL SELECT 'orphan_keys', count(*) FROM fact f
    WHERE f.DateKey NOT IN (SELECT DateKey FROM cal) OR f.CarrierHK NOT IN (SELECT CarrierHK FROM car)
       OR f.OriginHK NOT IN (SELECT AirportHK FROM ap) OR f.DestHK NOT IN (SELECT AirportHK FROM ap)
  UNION ALL SELECT 'hash_uniqueness',
    (SELECT count(*) FROM (SELECT CarrierHK FROM car GROUP BY 1 HAVING count(*) > 1))
    + (SELECT count(*) FROM (SELECT AirportHK FROM ap GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'date_coverage', count(DISTINCT DateKey) FROM fact WHERE DateKey NOT IN (SELECT DateKey FROM cal)
  UNION ALL SELECT 'cancelled_arrival', count(*) FROM fact WHERE Cancelled AND ArrTime IS NOT NULL)
SELECT CheckName, CAST(Violations AS BIGINT) AS Violations, Violations = 0 AS Passed FROM c
"""


def _trace_sql() -> str:
    return f"""
WITH fact AS ({WAREHOUSE_LOAD_SQL}),
st AS ({STAGING_ROWS_SQL_TEXT} SELECT FlightID, SourceFile FROM staging),
land AS (SELECT file_name, arg_min(landing_id, (landed_at, landing_id)) AS landing_id,
           min(landed_at) AS landed_at FROM landed_files GROUP BY 1),
runs AS (SELECT run_id, source_file, min(event_at) AS started FROM run_events
         WHERE pipeline_name = 'raw_to_staging' AND event_type = 'START' GROUP BY 1, 2),
pick AS (SELECT l.file_name, l.landing_id, arg_min(r.run_id, (r.started, r.run_id)) AS run_id
         FROM land l LEFT JOIN runs r ON r.source_file = l.file_name AND r.started >= l.landed_at
         GROUP BY 1, 2)
SELECT f.FlightHK, f.StagingFlightID, st.SourceFile, p.landing_id AS LandingId, p.run_id AS RunId
FROM fact f LEFT JOIN st ON st.FlightID = f.StagingFlightID LEFT JOIN pick p ON p.file_name = st.SourceFile
"""


# Fact rows traced to file, landing and run as plain SQL (DuckDB dialect).
TRACE_LINEAGE_SQL = _trace_sql()
