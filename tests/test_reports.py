"""Report jobs match their SQL statements over the test tables."""

from __future__ import annotations

import pytest

from contrail.plans import reports as R
from tests.compare import assert_same

CASES = [
    ("monthly_carrier_kpis", R.MONTHLY_CARRIER_KPIS_SQL),
    ("all_measures_by_year_carrier_type", R.ALL_MEASURES_BY_YEAR_CARRIER_TYPE_SQL),
    ("cancellation_rate", R.CANCELLATION_RATE_SQL),
    ("on_time_rate", R.ON_TIME_RATE_SQL),
    ("average_delays", R.AVERAGE_DELAYS_SQL),
    ("distance_totals", R.DISTANCE_TOTALS_SQL),
    ("year_over_year_flights", R.YEAR_OVER_YEAR_FLIGHTS_SQL),
    ("month_over_month_flights", R.MONTH_OVER_MONTH_FLIGHTS_SQL),
    ("executive_summary", R.EXECUTIVE_SUMMARY_SQL),
    ("calendar_rollup", R.CALENDAR_ROLLUP_SQL),
    ("geography_rollup", R.GEOGRAPHY_ROLLUP_SQL),
    ("delays_by_state", R.DELAYS_BY_STATE_SQL),
    ("delays_by_airport", R.DELAYS_BY_AIRPORT_SQL),
    ("arrival_delays_by_destination", R.ARRIVAL_DELAYS_BY_DESTINATION_SQL),
    ("delay_heatmap", R.DELAY_HEATMAP_SQL),
    ("top_routes", R.TOP_ROUTES_SQL),
    ("carrier_leaderboard", R.CARRIER_LEADERBOARD_SQL),
    ("east_coast_measures", R.EAST_COAST_MEASURES_SQL),
    ("hub_vs_spoke_performance", R.HUB_VS_SPOKE_PERFORMANCE_SQL),
    ("route_monthly_performance", R.ROUTE_MONTHLY_PERFORMANCE_SQL),
    ("delay_heatmap_by_weekday", R.DELAY_HEATMAP_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(R, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:3] + CASES[6:11], ids=[c[0] for c in CASES[:3] + CASES[6:11]])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(R, name)(spark, odd), odd, sql)


def test_any_slice_agrees_with_fixed_report(spark, sf001):
    fixed = R.all_measures_by_year_carrier_type(spark, sf001)
    sliced = R.evaluate_measures_any_slice(
        spark, sf001, measures=["TotalFlights", "CancelledFlights", "OnTimePct", "AvgArrDelay"],
        by=["Year", "CarrierType"], filters={})
    a = {(r.Year, r.CarrierType): (r.TotalFlights, r.CancelledFlights, r.OnTimePct, r.AvgArrDelay)
         for r in fixed.collect()}
    b = {(r.Year, r.CarrierType): (r.TotalFlights, r.CancelledFlights, r.OnTimePct, r.AvgArrDelay)
         for r in sliced.collect()}
    assert a == b


def test_any_slice_filter_restricts_dimension(spark, sf001):
    out = R.evaluate_measures_any_slice(spark, sf001, measures=["Flights"],
                                        by=["OriginState"], filters={"OriginState": ["NY"]})
    rows = out.collect()
    assert all(r.OriginState == "NY" for r in rows)
    east = R.east_coast_measures(spark, sf001)
    ny = sum(r.Flights for r in east.collect() if r.State == "NY")
    assert sum(r.Flights for r in rows) == ny


def test_roles(spark, sf001):
    assert R.east_coast_measures(spark, sf001, role="Nobody").count() == 0
    every = R.east_coast_measures(spark, sf001, role="Analyst")
    total = R.executive_summary(spark, sf001)
    assert sum(r.Flights for r in every.collect()) == sum(r.TotalFlights for r in total.collect())
