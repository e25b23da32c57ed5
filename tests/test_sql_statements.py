"""Jobs whose result SQL can state exactly match it, on the test tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.plans import warehouse
from tests.compare import assert_same

NOW = dt.datetime(2025, 1, 1)


def test_default_slice_matches_sql(spark, sf001):
    from contrail.plans import reports

    assert_same(reports.evaluate_measures_any_slice(spark, sf001), sf001,
                reports.EVALUATE_MEASURES_ANY_SLICE_SQL)


def test_star_checks_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(warehouse.star_invariant_checks(spark, d), d, warehouse.STAR_INVARIANT_CHECKS_SQL)
