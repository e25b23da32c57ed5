"""Finding the rows on which two tables disagree."""

from __future__ import annotations

import pytest

from contrail.operators import differences as D

SCHEMA = "FactMonth int, k long, v string"


def test_each_fault_is_named_though_the_counts_agree(spark):
    right = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, None), (2, 4, "d"), (None, 5, "e")], SCHEMA)
    # Row 1 is lost and row 2 doubled in the same month; 3 has another value, 4 another month; 9 should not be there.
    found = spark.createDataFrame([(1, 2, "b"), (1, 2, "b"), (1, 3, ""), (3, 4, "d"), (None, 5, "e"), (2, 9, "x")], SCHEMA)
    out = spark.createDataFrame([(8,), (9,)], "k long")
    got = D.trace_differences(right, found, "FactMonth", "k", ["FactMonth", "v"], out, buckets=2).collect()
    assert {r.k: (r.Finding, r.FoundRows) for r in got} == {
        1: ("LOST", 0), 2: ("DOUBLED", 2), 3: ("ALTERED", 1), 4: ("ALTERED", 1), 8: ("LEFT_OUT", 0), 9: ("LEFT_OUT", 1)}
    assert len(got) == 6


def test_equal_tables_have_no_differing_buckets(spark):
    rows = [(i % 3, i // 2, str(i)) for i in range(50)] + [(None, 1, None)] * 2
    a, b = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    assert D.differing_buckets(a, b, "FactMonth", ["k"], ["k", "v"]).count() == 0
    assert D.compare_by_key(a, b, "FactMonth", ["k"], ["v"]).count() == 0
    assert D.compare_by_key(a, b.limit(0), "FactMonth", ["k"], ["v"]).where("Difference != 'LEFT_ONLY'").count() == 0


def test_keys_are_compared_with_repeats(spark):
    a = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, None, "n"), (1, 4, "a")], SCHEMA)
    b = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 1, "b"), (1, 2, "a"), (1, 2, "a"), (1, None, "n"), (1, 5, "a")], SCHEMA)
    got = D.compare_by_key(a, b, "FactMonth", ["k"], ["v"]).collect()
    assert {r.k: (r.LeftFlights, r.RightFlights, r.Difference) for r in got} == {
        1: (3, 3, "VALUES"), 2: (1, 2, "COUNT"), 4: (1, 0, "LEFT_ONLY"), 5: (0, 1, "RIGHT_ONLY")}


def test_text_keys_travel_as_numbers(spark):
    schema = "FactMonth int, code string, place string, v string"
    a = spark.createDataFrame([(1, "x" * 64, "y", "a"), (1, None, "y", "a"), (1, "z", None, "a"), (1, "same", "same", None)], schema)
    b = spark.createDataFrame([(1, "x" * 64, "y", "b"), (1, None, "y", "a"), (1, None, "y", "a"), (1, "same", "same", None)], schema)
    got = D.compare_by_key(a, b, "FactMonth", ["code", "place"], ["v"])
    assert {(r.code, r.place): r.Difference for r in got.collect()} == {
        ("x" * 64, "y"): "VALUES", (None, "y"): "COUNT", ("z", None): "LEFT_ONLY"}
    numbers = D._numbered_texts([a, b], ["code", "place"]).collect()
    assert sorted(r._text for r in numbers) == ["same", "x" * 64, "y", "z"] and len({r._number for r in numbers}) == 4
