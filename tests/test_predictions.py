"""Chances of arriving late, learnt from made-up flights and from those of the test tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F
from contrail.plans.predictions import late_probabilities, predict_late_arrivals
from contrail.sources.tables import read_table

FLIGHTS = ("FlightID long, FlightDate date, CarrierCode string, OriginCode string, DestCode string, DepTime int, "
           "Distance int, Cancelled int, ArrDelay int")


def test_traits_of_late_flights_raise_the_chance(spark):
    day = dt.date(2024, 1, 1)
    past = [(i, day, "LATE" if i % 2 else "GOOD", "ATL", "DEN", 900, 500, 0, 40 if i % 2 and i % 10 > 1 else 0) for i in range(400)]
    coming = [(1, day, " late", "ATL", "DEN", 900, 500, 0, None), (2, day, "GOOD", "ATL", "DEN", 900, 500, 1, None), (3, None, None, None, None, None, None, None, None),
              (4, day, "NEW", "XXX", "YYY", 2400, -5, 0, 7)]
    past, coming = (spark.createDataFrame(rows, FLIGHTS) for rows in (past, coming))
    chance = {r.FlightID: r.LateProbability for r in late_probabilities(past, coming).collect()}
    assert chance[1] > 0.6 and chance[2] < 0.2 and 0 < chance[3] < 1 and 0 < chance[4] < 1
    assert {r.LateProbability for r in late_probabilities(past.limit(0), coming).collect()} == {0.5}


def test_flights_are_scored_in_a_session_that_has_counted_rows(spark):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    flights = spark.createDataFrame([(i, dt.date(2024, 1, 1), "AA", "ATL", "DEN", 900, 500, 0, 40 * (i % 2)) for i in range(20)], FLIGHTS)
    assert len(late_probabilities(flights, flights).collect()) == 20
