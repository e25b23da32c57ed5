"""The published star: its report on made-up flights, and on the test tables against SQL."""

from __future__ import annotations

import datetime as dt

from contrail.plans import semantic_model as S
from tests.compare import assert_same

NOW = dt.datetime(2025, 1, 1)


def test_flights_without_partners_are_published_and_counted_once(spark, tmp_dir):
    fact = spark.createDataFrame(
        [(20240701, "c1", "a1", "a2"), (20240701, "c1", "a1", "a2"), (20240702, "old", "lost", "gone"), (None, None, None, "a1"),
         (19991231, "c1", "a1", "gone")], "DateKey int, CarrierHK string, OriginHK string, DestHK string")
    airports = spark.createDataFrame([("a1", "ATL", "Atlanta"), ("a2", "XYZ", None)], "AirportHK string, AirportCode string, CityName string")
    carriers = spark.createDataFrame([("c1", True), ("old", False)], "CarrierHK string, IsCurrent boolean")
    lookup = spark.createDataFrame(
        [("atl ", "Hartsfield", "Atlanta", "GA", "US", None, None, None, NOW)],
        "airport_code string, airport_name string, city_name string, state string, country string, latitude decimal(9,6), "
        "longitude decimal(9,6), time_zone string, updated_at timestamp")
    for _ in range(2):
        report = S.publish_model(spark, fact, airports, carriers, lookup, tmp_dir, NOW)
        assert sorted(map(tuple, report.collect())) == [("DimAirport", 2, 3), ("DimCarrier", 1, 2), ("DimDate", 4018, 2), ("FactFlight", 5, 0)]
    published = spark.read.parquet(f"{tmp_dir}/DimAirport").select("AirportCode", "State", "IsHub").collect()
    assert sorted(map(tuple, published)) == [("ATL", "GA", True), ("XYZ", None, False)]


def test_report_matches_sql_on_odd_rows(spark, odd, tmp_dir):
    assert_same(S.publish_lakehouse_model(spark, odd, tmp_dir, NOW), odd, S.PUBLISH_LAKEHOUSE_MODEL_SQL)
