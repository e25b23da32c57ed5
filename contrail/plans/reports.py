"""Report jobs over the flights described by the change feed.

The flights table a report sees is the feed's current state: per flight, the
image of its latest delivered change (insert, update after-image or delete, by
log position), absent when that change is a delete.  Each job reads only the
image columns it needs, reduces the feed to current flights (one aggregate by
flight id), then evaluates its measures with the two-stage aggregates of
``operators.measures``.  Dimension attributes are joined to the small first-stage
aggregate, never to the flights.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state each result as plain SQL over the same tables; tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import measures as M
from contrail.operators.cdc import current_state, to_staging_names
from contrail.operators.dimensions import (latest_airport_attributes, latest_carrier_attributes,
                                           normalized_code)
from contrail.sources.tables import materialize, read_table

# Hub airports flagged in the airport dimension.
DEFAULT_HUBS = ["ATL", "DFW", "DEN", "ORD", "LAX", "JFK", "LAS", "MCO", "MIA", "CLT",
                "SEA", "PHX", "EWR", "SFO", "IAH", "BOS", "MSP", "LGA", "DTW", "PHL"]

# States visible to the east-coast analyst role.
EAST_COAST_STATES = ["NY", "NJ", "PA", "MA", "CT", "RI", "VT", "NH", "ME"]

_FEED_KEYS = ["flight_id", "operation", "start_lsn", "seq_val", "extracted_at"]


def feed_flights(spark: SparkSession, tables_dir: str, image: list[str]) -> DataFrame:
    """Current flights of the change feed with the requested image columns,
    renamed to staging names (``FlightDate``, ``CarrierCode`` ...)."""
    feed = read_table(spark, tables_dir, "change_feed", _FEED_KEYS + image)
    return to_staging_names(current_state(feed, image=image)).drop("start_lsn", "seq_val")


_FLIGHTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY start_lsn DESC, seq_val DESC,
                                                       extracted_at DESC, operation DESC) AS rn
  FROM change_feed WHERE operation IN (1, 2, 4)
), flights AS (SELECT * FROM ranked WHERE rn = 1 AND operation <> 1)
"""

_ON_TIME_SQL = "coalesce(cancelled = 1, false) = false AND arr_delay < 15"


def _airports(spark, tables_dir) -> DataFrame:
    return latest_airport_attributes(read_table(spark, tables_dir, "airport_lookup"))


def _carriers(spark, tables_dir) -> DataFrame:
    return latest_carrier_attributes(read_table(spark, tables_dir, "carrier_snapshots"))


# ---------------------------------------------------------------------------
# Core measures

def monthly_carrier_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancelled share, on-time share and KPI status per month and carrier."""
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "cancelled", "arr_delay"])
    ms = ["Flights", "CancelledFlights", "CancelledPct", "OnTimeFlights", "OnTimePct", "KpiStatus"]
    return M.evaluate_measures(f.withColumn("Month", M.month_start()), ms, ["Month", "CarrierCode"])


MONTHLY_CARRIER_KPIS_SQL = _FLIGHTS_SQL + f"""
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS Month, carrier_code AS CarrierCode,
  CAST(count(*) AS BIGINT) AS Flights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS CancelledFlights,
  count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct,
  CAST(count(*) FILTER (WHERE {_ON_TIME_SQL}) AS BIGINT) AS OnTimeFlights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
  CASE WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.8 THEN 1
       WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.7 THEN 0 ELSE -1 END AS KpiStatus
FROM flights GROUP BY 1, 2
"""


def all_measures_by_year_carrier_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All base measures per year and carrier type (from the latest snapshot
    listing each carrier)."""
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "cancelled", "dep_delay",
                                         "arr_delay", "distance"])
    ms = ["TotalFlights", "CancelledFlights", "CancelledPct", "OnTimeFlights", "OnTimePct",
          "AvgDepDelay", "AvgArrDelay", "TotalDistance", "AvgDistance", "KpiStatus"]
    parts = M.partial_aggregate(f, [F.year("FlightDate").alias("Year"), "CarrierCode"], ms)
    types = _carriers(spark, tables_dir).select(F.col("carrier_code").alias("_code"),
                                                F.col("carrier_type").alias("CarrierType"))
    joined = parts.join(types, parts["CarrierCode"] == types["_code"], "left")
    return M.combine(joined, ["Year", "CarrierType"], ms)


ALL_MEASURES_BY_YEAR_CARRIER_TYPE_SQL = _FLIGHTS_SQL + f"""
, types AS (
  SELECT code, carrier_type FROM (
    SELECT upper(trim(carrier_code)) AS code, carrier_type,
      row_number() OVER (PARTITION BY upper(trim(carrier_code))
                         ORDER BY snapshot_date DESC, extracted_at DESC, carrier_name DESC,
                                  carrier_type DESC, country DESC) AS rn
    FROM carrier_snapshots) WHERE rn = 1)
SELECT CAST(year(flight_date) AS INT) AS Year, t.carrier_type AS CarrierType,
  CAST(count(*) AS BIGINT) AS TotalFlights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS CancelledFlights,
  count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct,
  CAST(count(*) FILTER (WHERE {_ON_TIME_SQL}) AS BIGINT) AS OnTimeFlights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
  avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay,
  CAST(sum(distance) AS BIGINT) AS TotalDistance, avg(distance) AS AvgDistance,
  CASE WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.8 THEN 1
       WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.7 THEN 0 ELSE -1 END AS KpiStatus
FROM flights f LEFT JOIN types t ON f.carrier_code = t.code
GROUP BY 1, 2
"""


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights and cancelled share per origin airport and year."""
    f = feed_flights(spark, tables_dir, ["flight_date", "origin_code", "cancelled"])
    return M.evaluate_measures(f.withColumn("Year", F.year("FlightDate")),
                               ["Flights", "CancelledFlights", "CancelledPct"], ["OriginCode", "Year"])


CANCELLATION_RATE_SQL = _FLIGHTS_SQL + """
SELECT origin_code AS OriginCode, CAST(year(flight_date) AS INT) AS Year,
  CAST(count(*) AS BIGINT) AS Flights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS CancelledFlights,
  count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct
FROM flights GROUP BY 1, 2
"""


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time flights and share per carrier and weekday (1 = Sunday)."""
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "cancelled", "arr_delay"])
    return M.evaluate_measures(f.withColumn("DayOfWeek", F.dayofweek("FlightDate")),
                               ["Flights", "OnTimeFlights", "OnTimePct"], ["CarrierCode", "DayOfWeek"])


ON_TIME_RATE_SQL = _FLIGHTS_SQL + f"""
SELECT carrier_code AS CarrierCode, CAST(dayofweek(flight_date) + 1 AS INT) AS DayOfWeek,
  CAST(count(*) AS BIGINT) AS Flights,
  CAST(count(*) FILTER (WHERE {_ON_TIME_SQL}) AS BIGINT) AS OnTimeFlights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct
FROM flights GROUP BY 1, 2
"""


def average_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure and arrival delay per carrier and month; early is negative."""
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "dep_delay", "arr_delay"])
    return M.evaluate_measures(f.withColumn("Month", M.month_start()),
                               ["AvgDepDelay", "AvgArrDelay", "DepDelayed", "ArrDelayed"],
                               ["CarrierCode", "Month"])


AVERAGE_DELAYS_SQL = _FLIGHTS_SQL + """
SELECT carrier_code AS CarrierCode, CAST(date_trunc('month', flight_date) AS DATE) AS Month,
  avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay,
  CAST(count(dep_delay) AS BIGINT) AS DepDelayed, CAST(count(arr_delay) AS BIGINT) AS ArrDelayed
FROM flights GROUP BY 1, 2
"""


def distance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, total and mean distance per carrier and year."""
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "distance"])
    return M.evaluate_measures(f.withColumn("Year", F.year("FlightDate")),
                               ["Flights", "TotalDistance", "AvgDistance"], ["CarrierCode", "Year"])


DISTANCE_TOTALS_SQL = _FLIGHTS_SQL + """
SELECT carrier_code AS CarrierCode, CAST(year(flight_date) AS INT) AS Year,
  CAST(count(*) AS BIGINT) AS Flights, CAST(sum(distance) AS BIGINT) AS TotalDistance,
  avg(distance) AS AvgDistance
FROM flights GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Period comparisons

def _monthly_counts(spark, tables_dir) -> DataFrame:
    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code"])
    return f.groupBy("CarrierCode", M.month_start().alias("Month")).agg(F.count(F.lit(1)).alias("n"))


def _period_report(spark, tables_dir, months_back: int, change: str) -> DataFrame:
    monthly = materialize(_monthly_counts(spark, tables_dir))
    lo, hi = monthly.agg(F.min("Month"), F.max("Month")).first()
    if lo is None:
        return (monthly.limit(0).select("CarrierCode", "Month", F.col("n").alias("Cur"),
                                        F.col("n").alias("Prev"),
                                        F.lit(None).cast("double").alias(change)))
    return M.period_change(monthly.where(F.col("Month").isNotNull()), ["CarrierCode"], "Month", "n",
                           months_back, lo, hi, change=change)


def year_over_year_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per carrier and month against the same month a year earlier."""
    return _period_report(spark, tables_dir, 12, "FlightsYoY")


def month_over_month_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per carrier and month against the previous calendar month."""
    return _period_report(spark, tables_dir, 1, "FlightsMoM")


def _period_sql(months: int, change: str) -> str:
    return _FLIGHTS_SQL + f"""
, m AS (SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS mon, count(*) AS n
        FROM flights WHERE flight_date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT min(mon) AS lo, max(mon) AS hi FROM m),
j AS (
  SELECT coalesce(c.carrier_code, p.carrier_code) AS CarrierCode,
         coalesce(c.mon, CAST(p.mon + INTERVAL {months} MONTH AS DATE)) AS Month,
         CAST(coalesce(c.n, 0) AS BIGINT) AS Cur, CAST(coalesce(p.n, 0) AS BIGINT) AS Prev
  FROM m c FULL OUTER JOIN m p
    ON c.carrier_code IS NOT DISTINCT FROM p.carrier_code
   AND c.mon = CAST(p.mon + INTERVAL {months} MONTH AS DATE))
SELECT CarrierCode, Month, Cur, Prev,
  CASE WHEN Prev <> 0 THEN (Cur - Prev) / Prev END AS {change}
FROM j, bounds WHERE Month BETWEEN lo AND hi
"""


YEAR_OVER_YEAR_FLIGHTS_SQL = _period_sql(12, "FlightsYoY")
MONTH_OVER_MONTH_FLIGHTS_SQL = _period_sql(1, "FlightsMoM")


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: flights, cancelled and on-time share, KPI status and flights year
    over year.  Years without flights between the first and last appear with 0."""
    f = feed_flights(spark, tables_dir, ["flight_date", "cancelled", "arr_delay"])
    ms = ["TotalFlights", "CancelledPct", "OnTimePct", "KpiStatus"]
    yearly = materialize(M.partial_aggregate(f.where(F.col("FlightDate").isNotNull()),
                                             [F.year("FlightDate").alias("Year")], ms))
    lo, hi = yearly.agg(F.min("Year"), F.max("Year")).first()
    if lo is None:
        return M.finish(yearly, ms).withColumn("FlightsYoY", F.lit(None).cast("double"))
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("Year"))
    filled = years.join(yearly, "Year", "left").na.fill(0, [c for c in yearly.columns if c != "Year"])
    out = M.finish(filled, ms)
    prior = out.select((F.col("Year") + 1).alias("Year"), F.col("TotalFlights").alias("_prev"))
    out = out.join(prior, "Year", "left")
    yoy = F.when(F.col("_prev") > 0, (F.col("TotalFlights") - F.col("_prev")) / F.col("_prev"))
    return out.select("Year", "TotalFlights", "CancelledPct", "OnTimePct", "KpiStatus",
                      yoy.alias("FlightsYoY"))


EXECUTIVE_SUMMARY_SQL = _FLIGHTS_SQL + f"""
, y AS (SELECT CAST(year(flight_date) AS INT) AS yr, count(*) AS n,
          count(*) FILTER (WHERE cancelled = 1) AS c,
          count(*) FILTER (WHERE {_ON_TIME_SQL}) AS o
        FROM flights WHERE flight_date IS NOT NULL GROUP BY 1),
years AS (SELECT CAST(range AS INT) AS yr FROM range((SELECT min(yr) FROM y), (SELECT max(yr) FROM y) + 1)),
f AS (SELECT years.yr, coalesce(n, 0) AS n, coalesce(c, 0) AS c, coalesce(o, 0) AS o
      FROM years LEFT JOIN y USING (yr))
SELECT a.yr AS Year, CAST(a.n AS BIGINT) AS TotalFlights,
  CASE WHEN a.n > 0 THEN a.c / a.n END AS CancelledPct,
  CASE WHEN a.n > 0 THEN a.o / a.n END AS OnTimePct,
  CASE WHEN a.n > 0 AND a.o / a.n >= 0.8 THEN 1 WHEN a.n > 0 AND a.o / a.n >= 0.7 THEN 0 ELSE -1 END
    AS KpiStatus,
  CASE WHEN b.n > 0 THEN (a.n - b.n) / b.n END AS FlightsYoY
FROM f a LEFT JOIN f b ON b.yr = a.yr - 1
"""


# ---------------------------------------------------------------------------
# Hierarchies

def _level(cols: list[str]) -> Column:
    return (F.lit(len(cols)) - sum(F.grouping(c) for c in cols)).cast("int")


def calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and on-time share down Year > Quarter > Month > Day with subtotals.

    Flights are first counted per date; the roll-up then expands only that daily
    aggregate.  ``Level`` tells a subtotal from a NULL date group.
    """
    f = feed_flights(spark, tables_dir, ["flight_date", "cancelled", "arr_delay"])
    ms = ["Flights", "OnTimePct"]
    daily = M.partial_aggregate(f, [F.col("FlightDate").alias("Day")], ms)
    daily = daily.select(F.year("Day").alias("Year"), F.quarter("Day").alias("Quarter"),
                         F.month("Day").alias("Month"), "Day", *[c for c in daily.columns if c.startswith("_")])
    levels = ["Year", "Quarter", "Month", "Day"]
    sums = [F.sum(p).alias(p) for p in M.parts_for(ms)]
    rolled = daily.rollup(*levels).agg(_level(levels).alias("Level"), *sums)
    return M.finish(rolled.select("Level", *levels, *[c for c in rolled.columns if c.startswith("_")]), ms)


CALENDAR_ROLLUP_SQL = _FLIGHTS_SQL + f"""
SELECT CAST(4 - grouping(year(flight_date)) - grouping(quarter(flight_date))
            - grouping(month(flight_date)) - grouping(flight_date) AS INT) AS Level,
  CAST(year(flight_date) AS INT) AS Year, CAST(quarter(flight_date) AS INT) AS Quarter,
  CAST(month(flight_date) AS INT) AS Month, flight_date AS Day,
  CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct
FROM flights
GROUP BY ROLLUP (year(flight_date), quarter(flight_date), month(flight_date), flight_date)
"""


def geography_rollup(spark: SparkSession, tables_dir: str, role: str = "origin") -> DataFrame:
    """Flights, on-time share and arrival delay down Country > State > Airport of
    the origin (default) or destination airport, with subtotals."""
    code = {"origin": "origin_code", "destination": "dest_code"}[role]
    f = feed_flights(spark, tables_dir, [code, "cancelled", "arr_delay"])
    ms = ["Flights", "OnTimePct", "AvgArrDelay"]
    name = {"origin_code": "OriginCode", "dest_code": "DestCode"}[code]
    parts = M.partial_aggregate(f, [name], ms)
    ap = _airports(spark, tables_dir).select(
        F.col("airport_code").alias("_code"), F.col("country").alias("Country"),
        F.col("state").alias("State"), F.col("airport_name").alias("AirportName"))
    joined = parts.join(ap, parts[name] == ap["_code"], "left")
    levels = ["Country", "State", "AirportName"]
    sums = [F.sum(p).alias(p) for p in M.parts_for(ms)]
    rolled = joined.rollup(*levels).agg(_level(levels).alias("Level"), *sums)
    return M.finish(rolled.select("Level", *levels, *[c for c in rolled.columns if c.startswith("_")]), ms)


_AIRPORTS_SQL = """
, airports AS (
  SELECT code, airport_name, city_name, state, country, latitude, longitude FROM (
    SELECT upper(trim(airport_code)) AS code, airport_name, city_name, state, country, latitude,
      longitude, row_number() OVER (PARTITION BY upper(trim(airport_code))
                                    ORDER BY updated_at DESC, airport_name ASC NULLS LAST) AS rn
    FROM airport_lookup) WHERE rn = 1)
"""

GEOGRAPHY_ROLLUP_SQL = _FLIGHTS_SQL + _AIRPORTS_SQL + f"""
SELECT CAST(3 - grouping(a.country) - grouping(a.state) - grouping(a.airport_name) AS INT) AS Level,
  a.country AS Country, a.state AS State, a.airport_name AS AirportName,
  CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
  avg(arr_delay) AS AvgArrDelay
FROM flights f LEFT JOIN airports a ON f.origin_code = a.code
GROUP BY ROLLUP (a.country, a.state, a.airport_name)
"""


# ---------------------------------------------------------------------------
# Geography and time pages

def delays_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean delays and on-time share per origin state."""
    f = feed_flights(spark, tables_dir, ["origin_code", "cancelled", "dep_delay", "arr_delay"])
    ms = ["Flights", "AvgDepDelay", "AvgArrDelay", "OnTimePct"]
    parts = M.partial_aggregate(f, ["OriginCode"], ms)
    ap = _airports(spark, tables_dir).select(F.col("airport_code").alias("_code"),
                                             F.col("state").alias("State"))
    return M.combine(parts.join(ap, parts["OriginCode"] == ap["_code"], "left"), ["State"], ms)


DELAYS_BY_STATE_SQL = _FLIGHTS_SQL + _AIRPORTS_SQL + f"""
SELECT a.state AS State, CAST(count(*) AS BIGINT) AS Flights,
  avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct
FROM flights f LEFT JOIN airports a ON f.origin_code = a.code GROUP BY 1
"""


def delays_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean delays per origin airport with its name and position."""
    f = feed_flights(spark, tables_dir, ["origin_code", "dep_delay", "arr_delay"])
    ms = ["Flights", "AvgDepDelay", "AvgArrDelay"]
    agg = M.evaluate_measures(f, ms, ["OriginCode"])
    ap = _airports(spark, tables_dir).select(
        F.col("airport_code").alias("_code"), F.col("airport_name").alias("AirportName"),
        F.col("latitude").alias("Latitude"), F.col("longitude").alias("Longitude"))
    out = agg.join(ap, agg["OriginCode"] == ap["_code"], "left")
    return out.select("OriginCode", "AirportName", "Latitude", "Longitude", *ms)


DELAYS_BY_AIRPORT_SQL = _FLIGHTS_SQL + _AIRPORTS_SQL + """
SELECT f.origin_code AS OriginCode, any_value(a.airport_name) AS AirportName,
  any_value(a.latitude) AS Latitude, any_value(a.longitude) AS Longitude,
  CAST(count(*) AS BIGINT) AS Flights, avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay
FROM flights f LEFT JOIN airports a ON f.origin_code = a.code GROUP BY 1
"""


def arrival_delays_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, on-time share and mean arrival delay per destination airport."""
    f = feed_flights(spark, tables_dir, ["dest_code", "cancelled", "arr_delay"])
    return M.evaluate_measures(f, ["Flights", "OnTimePct", "AvgArrDelay"], ["DestCode"])


ARRIVAL_DELAYS_BY_DESTINATION_SQL = _FLIGHTS_SQL + f"""
SELECT dest_code AS DestCode, CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct, avg(arr_delay) AS AvgArrDelay
FROM flights GROUP BY 1
"""


def delay_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays by scheduled departure hour and weekday; flights without a
    valid departure clock are left out."""
    from contrail.functions.parsing import is_valid_hhmm

    f = feed_flights(spark, tables_dir, ["flight_date", "dep_time", "dep_delay", "arr_delay"])
    f = f.where(is_valid_hhmm("DepTime")).select(
        (F.col("DepTime") / 100).cast("int").alias("DepHour"),
        F.dayofweek("FlightDate").alias("DayOfWeek"), "DepDelay", "ArrDelay")
    return M.evaluate_measures(f, ["Flights", "AvgDepDelay", "AvgArrDelay"], ["DepHour", "DayOfWeek"])


DELAY_HEATMAP_SQL = _FLIGHTS_SQL + """
SELECT CAST(dep_time // 100 AS INT) AS DepHour, CAST(dayofweek(flight_date) + 1 AS INT) AS DayOfWeek,
  CAST(count(*) AS BIGINT) AS Flights, avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay
FROM flights WHERE dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60 GROUP BY 1, 2
"""


def top_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest origin-destination routes, ties by codes ascending.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k rows
    per partition, so only k rows per task reach the final sort.
    """
    f = feed_flights(spark, tables_dir, ["origin_code", "dest_code"])
    routes = (f.where(F.col("OriginCode").isNotNull() & F.col("DestCode").isNotNull())
              .groupBy("OriginCode", "DestCode").agg(F.count(F.lit(1)).alias("Flights")))
    order = [F.desc("Flights"), F.asc("OriginCode"), F.asc("DestCode")]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
                      "OriginCode", "DestCode", "Flights")


TOP_ROUTES_SQL = _FLIGHTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin_code, dest_code) AS INT) AS Rank,
  origin_code AS OriginCode, dest_code AS DestCode, CAST(count(*) AS BIGINT) AS Flights
FROM flights WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL
GROUP BY 2, 3 ORDER BY 1 LIMIT 10
"""


def carrier_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked by on-time share (equal shares share a rank)."""
    f = feed_flights(spark, tables_dir, ["carrier_code", "cancelled", "arr_delay"])
    ms = ["Flights", "OnTimePct", "CancelledPct", "AvgArrDelay"]
    agg = M.evaluate_measures(f, ms, ["CarrierCode"])
    names = _carriers(spark, tables_dir).select(F.col("carrier_code").alias("_code"),
                                                F.col("carrier_name").alias("CarrierName"))
    out = agg.join(names, agg["CarrierCode"] == names["_code"], "left")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("OnTimePct"))).cast("int")
    return out.select("CarrierCode", "CarrierName", *ms, rank.alias("Rank"))


CARRIER_LEADERBOARD_SQL = _FLIGHTS_SQL + f"""
, names AS (
  SELECT code, carrier_name FROM (
    SELECT upper(trim(carrier_code)) AS code, carrier_name,
      row_number() OVER (PARTITION BY upper(trim(carrier_code))
                         ORDER BY snapshot_date DESC, extracted_at DESC, carrier_name DESC,
                                  carrier_type DESC, country DESC) AS rn
    FROM carrier_snapshots) WHERE rn = 1),
agg AS (
  SELECT carrier_code, CAST(count(*) AS BIGINT) AS Flights,
    count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
    count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct,
    avg(arr_delay) AS AvgArrDelay
  FROM flights GROUP BY 1)
SELECT a.carrier_code AS CarrierCode, n.carrier_name AS CarrierName, Flights, OnTimePct,
  CancelledPct, AvgArrDelay, CAST(rank() OVER (ORDER BY OnTimePct DESC) AS INT) AS Rank
FROM agg a LEFT JOIN names n ON a.carrier_code = n.code
"""


def east_coast_measures(spark: SparkSession, tables_dir: str,
                        role: str = "EastCoastAnalysts") -> DataFrame:
    """Monthly measures per origin state as seen under a row-security role.

    ``EastCoastAnalysts`` sees flights departing from the nine east-coast states
    (a NULL or unknown state is denied), ``Analyst`` sees all flights and any
    other role sees none.  The role filter is applied before the final
    aggregate, on the per-airport aggregate the state is joined to.
    """
    f = feed_flights(spark, tables_dir, ["flight_date", "origin_code", "cancelled", "arr_delay"])
    ms = ["Flights", "OnTimePct", "CancelledPct"]
    parts = M.partial_aggregate(f, ["OriginCode", M.month_start().alias("Month")], ms)
    ap = _airports(spark, tables_dir).select(F.col("airport_code").alias("_code"),
                                             F.col("state").alias("State"))
    joined = parts.join(ap, parts["OriginCode"] == ap["_code"], "left")
    if role == "EastCoastAnalysts":
        joined = joined.where(F.col("State").isin(*EAST_COAST_STATES))
    elif role != "Analyst":
        joined = joined.where(F.lit(False))
    return M.combine(joined, ["State", "Month"], ms)


EAST_COAST_MEASURES_SQL = _FLIGHTS_SQL + _AIRPORTS_SQL + f"""
SELECT a.state AS State, CAST(date_trunc('month', flight_date) AS DATE) AS Month,
  CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
  count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct
FROM flights f JOIN airports a ON f.origin_code = a.code
WHERE a.state IN ('NY', 'NJ', 'PA', 'MA', 'CT', 'RI', 'VT', 'NH', 'ME')
GROUP BY 1, 2
"""


def hub_vs_spoke_performance(spark: SparkSession, tables_dir: str,
                             hubs: list[str] | None = None) -> DataFrame:
    """Flights, on-time share and mean departure delay of hub departures against
    the rest, per year."""
    hubs = DEFAULT_HUBS if hubs is None else hubs
    f = feed_flights(spark, tables_dir, ["flight_date", "origin_code", "cancelled", "dep_delay",
                                         "arr_delay"])
    f = f.select(F.coalesce(normalized_code("OriginCode").isin(*hubs), F.lit(False)).alias("IsHub"),
                 F.year("FlightDate").alias("Year"), "Cancelled", "DepDelay", "ArrDelay")
    return M.evaluate_measures(f, ["Flights", "OnTimePct", "AvgDepDelay"], ["IsHub", "Year"])


HUB_VS_SPOKE_PERFORMANCE_SQL = _FLIGHTS_SQL + f"""
SELECT coalesce(upper(trim(origin_code)) IN ({", ".join("'" + h + "'" for h in DEFAULT_HUBS)}), false)
    AS IsHub,
  CAST(year(flight_date) AS INT) AS Year, CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct, avg(dep_delay) AS AvgDepDelay
FROM flights GROUP BY 1, 2
"""


def route_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights, cancellations, on-time share and arrival delay per route."""
    f = feed_flights(spark, tables_dir, ["flight_date", "origin_code", "dest_code", "cancelled",
                                         "arr_delay"])
    f = f.where(F.col("OriginCode").isNotNull() & F.col("DestCode").isNotNull())
    ms = ["Flights", "CancelledFlights", "OnTimePct", "AvgArrDelay"]
    out = M.evaluate_measures(f.withColumn("Month", M.month_start()), ms,
                              ["OriginCode", "DestCode", "Month"])
    return out.withColumnRenamed("CancelledFlights", "Cancelled").select(
        "OriginCode", "DestCode", "Month", "Flights", "Cancelled", "OnTimePct", "AvgArrDelay")


ROUTE_MONTHLY_PERFORMANCE_SQL = _FLIGHTS_SQL + f"""
SELECT origin_code AS OriginCode, dest_code AS DestCode,
  CAST(date_trunc('month', flight_date) AS DATE) AS Month, CAST(count(*) AS BIGINT) AS Flights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS Cancelled,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct, avg(arr_delay) AS AvgArrDelay
FROM flights WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Any slice

# Dimension attributes a slice may group or filter by: name -> (feed column it
# derives from, how).  Calendar attributes are functions of the date; carrier and
# airport attributes are joined on the code after the first-stage aggregate.
CALENDAR_ATTRS = {
    "Year": lambda d: F.year(d), "Quarter": lambda d: F.quarter(d), "Month": lambda d: F.month(d),
    "MonthStart": lambda d: F.trunc(d, "month"), "Date": lambda d: d,
    "DayOfWeek": lambda d: F.dayofweek(d),
}
CARRIER_ATTRS = {"CarrierCode": None, "CarrierName": "carrier_name", "CarrierType": "carrier_type",
                 "CarrierCountry": "country"}
AIRPORT_ATTRS = {"Code": None, "Name": "airport_name", "City": "city_name", "State": "state",
                 "Country": "country"}

_MEASURE_COLUMNS = ["cancelled", "dep_delay", "arr_delay", "distance"]


def evaluate_measures_any_slice(spark: SparkSession, tables_dir: str,
                                measures: list[str] | None = None,
                                by: list[str] | None = None,
                                filters: dict[str, list] | None = None) -> DataFrame:
    """Evaluate named measures for any grouping and filter of dimension attributes.

    ``by`` and ``filters`` name calendar attributes (Year, Quarter, Month,
    MonthStart, Date, DayOfWeek), carrier attributes (CarrierCode, CarrierName,
    CarrierType, CarrierCountry) or airport attributes of either role (Origin* /
    Dest* with Code, Name, City, State, Country).  ``filters`` maps an attribute
    to its allowed values and applies to dimensions only, as a slicer does.

    Flights are aggregated once by the calendar attributes and the codes the
    requested attributes hang off; carrier and airport rows are then joined to
    that aggregate, filtered, and the parts combined by ``by``.
    """
    measures = list(measures or [m for m in M.MEASURES if m != "TotalFlights"])
    by = list(by if by is not None else ["Year", "CarrierName"])
    filters = dict(filters if filters is not None else {"CarrierType": ["Major", "Low-Cost"]})
    wanted = list(dict.fromkeys(by + list(filters)))

    def role_attr(name):
        for prefix, code in (("Origin", "origin_code"), ("Dest", "dest_code")):
            if name.startswith(prefix) and name[len(prefix):] in AIRPORT_ATTRS:
                return prefix, code, name[len(prefix):]
        return None

    keys, need = [], {"cancelled", "dep_delay", "arr_delay", "distance"}
    joins = {}
    for name in wanted:
        if name in CALENDAR_ATTRS:
            keys.append(CALENDAR_ATTRS[name](F.col("FlightDate")).alias(name))
            need.add("flight_date")
        elif name in CARRIER_ATTRS:
            joins.setdefault("carrier", set()).add(name)
            need.add("carrier_code")
        elif role_attr(name):
            prefix, code, _ = role_attr(name)
            joins.setdefault(prefix, set()).add(name)
            need.add(code)
        else:
            raise ValueError(f"unknown attribute {name!r}")
    image = [c for c in ["flight_date", "carrier_code", "origin_code", "dest_code", *_MEASURE_COLUMNS]
             if c in need]
    f = feed_flights(spark, tables_dir, image)
    if "carrier" in joins:
        keys.append(F.col("CarrierCode").alias("_carrier"))
    for prefix, code_col in (("Origin", "OriginCode"), ("Dest", "DestCode")):
        if prefix in joins:
            keys.append(F.col(code_col).alias("_" + prefix))
    parts = M.partial_aggregate(f, keys, measures)
    if "carrier" in joins:
        c = _carriers(spark, tables_dir)
        sel = [F.col("carrier_code").alias("_ck")]
        sel += [F.col(CARRIER_ATTRS[a]).alias(a) for a in joins["carrier"] if CARRIER_ATTRS[a]]
        parts = parts.join(c.select(*sel), F.col("_carrier") == F.col("_ck"), "left").drop("_ck")
        if "CarrierCode" in joins["carrier"]:
            parts = parts.withColumn("CarrierCode", F.col("_carrier"))
    for prefix in ("Origin", "Dest"):
        if prefix in joins:
            a = _airports(spark, tables_dir)
            sel = [F.col("airport_code").alias("_ak" + prefix)]
            sel += [F.col(AIRPORT_ATTRS[n[len(prefix):]]).alias(n) for n in joins[prefix]
                    if AIRPORT_ATTRS[n[len(prefix):]]]
            parts = parts.join(a.select(*sel), F.col("_" + prefix) == F.col("_ak" + prefix),
                               "left").drop("_ak" + prefix)
            if prefix + "Code" in joins[prefix]:
                parts = parts.withColumn(prefix + "Code", F.col("_" + prefix))
    for name, values in filters.items():
        parts = parts.where(F.col(name).isin(*values))
    return M.combine(parts, by, measures)


# ---------------------------------------------------------------------------
# Carrier history

def carrier_flights_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights and on-time share per carrier under the name and type it
    had on each flight date.

    The type 2 carrier history is built from the monthly snapshots.  Flights are
    first counted per carrier and day; each day is then matched to the carrier
    version valid on it (``ValidFrom <= day < ValidTo``) by an equi-join on the
    code with the range as a join condition, so only the small daily aggregate
    meets the history.  Days before a carrier's first snapshot get NULL names.
    """
    from contrail.operators.dimensions import scd2_history

    f = feed_flights(spark, tables_dir, ["flight_date", "carrier_code", "cancelled", "arr_delay"])
    ms = ["Flights", "OnTimePct"]
    daily = M.partial_aggregate(f, ["CarrierCode", F.col("FlightDate").alias("Day")], ms)
    hist = scd2_history(read_table(spark, tables_dir, "carrier_snapshots")).select(
        F.col("CarrierCode").alias("_code"), F.to_date("ValidFrom").alias("_from"),
        F.to_date("ValidTo").alias("_to"), "CarrierName", "CarrierType")
    cond = ((daily["CarrierCode"] == hist["_code"]) & (daily["Day"] >= hist["_from"])
            & (hist["_to"].isNull() | (daily["Day"] < hist["_to"])))
    joined = daily.join(hist, cond, "left").withColumn("Month", F.trunc("Day", "month"))
    return M.combine(joined, ["Month", "CarrierCode", "CarrierName", "CarrierType"], ms)


CARRIER_VERSIONS_CTE = """
WITH snaps AS (SELECT DISTINCT * FROM carrier_snapshots),
r AS (
  SELECT upper(trim(carrier_code)) AS code, snapshot_date AS d, extracted_at AS t, carrier_name,
    carrier_type, country,
    sha256(concat_ws('|', upper(trim(carrier_code)), carrier_name, carrier_type, country)) AS h
  FROM snaps),
per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, d ORDER BY t DESC, h DESC) AS rn FROM r)
  WHERE rn = 1),
changes AS (
  SELECT * FROM (SELECT *, lag(h) OVER (PARTITION BY code ORDER BY d) AS prev FROM per_day)
  WHERE prev IS NULL OR prev <> h),
versions AS (
  SELECT *, lead(d) OVER (PARTITION BY code ORDER BY d) AS nxt FROM changes)
"""

CARRIER_FLIGHTS_AS_OF_SQL = _FLIGHTS_SQL.rstrip() + ", " + CARRIER_VERSIONS_CTE.strip()[5:] + f"""
SELECT CAST(date_trunc('month', f.flight_date) AS DATE) AS Month, f.carrier_code AS CarrierCode,
  v.carrier_name AS CarrierName, v.carrier_type AS CarrierType, CAST(count(*) AS BIGINT) AS Flights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct
FROM flights f LEFT JOIN versions v
  ON f.carrier_code = v.code AND f.flight_date >= v.d AND (v.nxt IS NULL OR f.flight_date < v.nxt)
GROUP BY 1, 2, 3, 4
"""



# The default slice (all measures by year and carrier name for major and
# low-cost carriers) as plain SQL (DuckDB dialect).
EVALUATE_MEASURES_ANY_SLICE_SQL = _FLIGHTS_SQL + f"""
, attrs AS (
  SELECT code, carrier_name, carrier_type FROM (
    SELECT upper(trim(carrier_code)) AS code, carrier_name, carrier_type,
      row_number() OVER (PARTITION BY upper(trim(carrier_code))
                         ORDER BY snapshot_date DESC, extracted_at DESC, carrier_name DESC,
                                  carrier_type DESC, country DESC) AS rn
    FROM carrier_snapshots) WHERE rn = 1)
SELECT CAST(year(flight_date) AS INT) AS Year, a.carrier_name AS CarrierName,
  CAST(count(*) AS BIGINT) AS Flights,
  CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS CancelledFlights,
  count(*) FILTER (WHERE cancelled = 1) / count(*) AS CancelledPct,
  CAST(count(*) FILTER (WHERE {_ON_TIME_SQL}) AS BIGINT) AS OnTimeFlights,
  count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) AS OnTimePct,
  avg(dep_delay) AS AvgDepDelay, avg(arr_delay) AS AvgArrDelay,
  CAST(count(dep_delay) AS BIGINT) AS DepDelayed, CAST(count(arr_delay) AS BIGINT) AS ArrDelayed,
  CAST(sum(distance) AS BIGINT) AS TotalDistance, avg(distance) AS AvgDistance,
  CASE WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.8 THEN 1
       WHEN count(*) FILTER (WHERE {_ON_TIME_SQL}) / count(*) >= 0.7 THEN 0 ELSE -1 END AS KpiStatus
FROM flights f JOIN attrs a ON f.carrier_code = a.code
WHERE a.carrier_type IN ('Major', 'Low-Cost')
GROUP BY 1, 2
"""


# Weekday column names of the pivoted heat map, 1 = Sunday to 7 = Saturday.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def delay_heatmap_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heat-map grid as the report page draws it: one row per scheduled
    departure hour, one column per weekday holding the mean arrival delay.

    The pivot runs on the small (hour, weekday) aggregate with its values
    listed, so Spark needs no extra job to find them and the wide result is
    built from at most 24 x 7 cells.
    """
    from contrail.functions.parsing import is_valid_hhmm

    f = feed_flights(spark, tables_dir, ["flight_date", "dep_time", "arr_delay"])
    f = f.where(is_valid_hhmm("DepTime")).select(
        (F.col("DepTime") / 100).cast("int").alias("DepHour"),
        F.dayofweek("FlightDate").alias("DayOfWeek"), "ArrDelay")
    cells = M.evaluate_measures(f, ["AvgArrDelay"], ["DepHour", "DayOfWeek"])
    grid = cells.groupBy("DepHour").pivot("DayOfWeek", list(range(1, 8))).agg(F.first("AvgArrDelay"))
    return grid.select("DepHour", *[F.col(str(i + 1)).alias(name) for i, name in enumerate(WEEKDAYS)])


DELAY_HEATMAP_BY_WEEKDAY_SQL = _FLIGHTS_SQL + ", cells AS (" + """
  SELECT CAST(dep_time // 100 AS INT) AS DepHour, CAST(dayofweek(flight_date) + 1 AS INT) AS d,
    avg(arr_delay) AS a
  FROM flights WHERE dep_time BETWEEN 0 AND 2359 AND dep_time % 100 < 60 GROUP BY 1, 2)
SELECT DepHour, """ + ", ".join(f"max(a) FILTER (WHERE d = {i + 1}) AS {n}" for i, n in enumerate(WEEKDAYS)) + """
FROM cells GROUP BY 1
"""
