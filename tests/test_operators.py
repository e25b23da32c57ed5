"""Small operators on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.hashing import code_key
from contrail.operators import clean as CL
from contrail.operators.dimensions import current_rows, observed_code_dim, scd1_enrich
from contrail.operators.joins import apply_row_security, join_dimension_role


def _airports(spark):
    rows = [("JFK", "NY"), ("LAX", "CA"), ("XXX", None)]
    return spark.createDataFrame(rows, "AirportCode string, State string").withColumn(
        "AirportHK", code_key("AirportCode"))


def _fact(spark):
    legs = [(1, "JFK", "LAX"), (2, "LAX", "JFK"), (3, "XXX", "JFK"), (4, "ZZZ", "JFK")]
    return spark.createDataFrame(legs, "id int, o string, d string").select(
        "id", code_key("o").alias("OriginHK"), code_key("d").alias("DestHK"))


def test_row_security_filters_through_origin_only(spark):
    fact, ap = _fact(spark), _airports(spark)
    ids = lambda role: sorted(r.id for r in apply_row_security(fact, ap, role).collect())
    assert ids("EastCoastAnalysts") == [1]
    assert ids("Analyst") == [1, 2, 3, 4]
    assert ids("Someone") == []


def test_role_playing_joins_keep_every_fact_row(spark):
    fact, ap = _fact(spark), _airports(spark)
    by_origin = {r.id: r.OriginState for r in join_dimension_role(fact, ap.select("AirportHK", "State")).collect()}
    by_dest = {r.id: r.DestState for r in
               join_dimension_role(fact, ap.select("AirportHK", "State"), "destination").collect()}
    assert by_origin == {1: "NY", 2: "CA", 3: None, 4: None}
    assert by_dest == {1: "CA", 2: "NY", 3: "NY", 4: "NY"}


def test_cleaning_steps(spark):
    df = spark.createDataFrame(
        [(" jfk ", "  New York, NY ", "1.00", "-5.00", "945", dt.date(2024, 1, 5)),
         ("", "", None, "NA", "2400", dt.date(2024, 2, 5)),
         ("lax", None, "0", "1,200", "12:50", None)],
        "code string, city string, flag string, num string, clock string, d date")
    out = CL.normalize_text(df, ["code"], ["city"])
    assert [(r.code, r.city) for r in out.collect()] == [("JFK", "New York, NY"), (None, None), ("LAX", None)]
    nums = CL.parse_dirty_numbers(df, ["num", "clock"], {"clock": ":"}).collect()
    assert [(r.num, r.clock) for r in nums] == [(-5, 945), (None, 2400), (None, 1250)]
    flags = CL.parse_flags(df, ["flag"]).collect()
    assert [r.flag for r in flags] == [1, 0, 0]
    clocks = CL.decode_clocks(CL.parse_dirty_numbers(df, ["clock"], {"clock": ":"}), {"clock": "clock_t"})
    assert [r.clock_t for r in clocks.collect()] == ["09:45:00", None, "12:50:00"]
    assert CL.filter_load_window(df, "d", dt.date(2024, 1, 1), dt.date(2024, 1, 31)).count() == 1
    assert CL.filter_load_window(df, "d", None, dt.date(2024, 1, 31)).count() == 3
    assert CL.drop_missing_required(df, ["d", "flag"]).count() == 1
    cleared = CL.null_when(df, F.col("flag") == "1.00", ["num"]).collect()
    assert [r.num for r in cleared] == [None, "NA", "1,200"]


def test_conform_columns_takes_either_header(spark):
    a = spark.createDataFrame([("2024", "AA")], "YEAR string, OP_UNIQUE_CARRIER string")
    b = spark.createDataFrame([("2024", "DL")], "year string, carrier string")
    ra, rb = CL.conform_columns(a).first(), CL.conform_columns(b).first()
    assert (ra.CarrierCode, rb.CarrierCode, ra.CancellationCode) == ("AA", "DL", None)
    assert CL.conform_columns(a).columns[:len(CL.FLIGHT_COLUMNS)] == CL.FLIGHT_COLUMNS


def test_observed_codes_enrichment_and_current_rows(spark):
    df = spark.createDataFrame([("AA",), (None,), ("AA",), ("DL",)], "c string")
    codes = observed_code_dim(df, "c", "Name")
    assert sorted(r.c for r in codes.collect()) == ["AA", "DL"] and codes.where("Name IS NOT NULL").count() == 0
    lookup = spark.createDataFrame([("AA", "Alpha Air")], "code string, name string")
    enriched = {r.c: r.Name for r in scd1_enrich(codes, lookup, "c", "code", {"Name": "name"}).collect()}
    assert enriched == {"AA": "Alpha Air", "DL": None}
    dim = spark.createDataFrame([("AA", True), ("AA", False)], "c string, IsCurrent boolean")
    assert current_rows(dim).count() == 1
