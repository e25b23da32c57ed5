"""Re-landed files replace their rows once, also after a stop, and held flights are released."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.plans import corrections as C
from contrail.plans import warehouse as W
from contrail.plans.staging import staging_table
from tests.compare import assert_same, duckdb_rows

NOW = dt.datetime(2025, 1, 1)
# The warehouse once every file's latest landing is loaded.
LATEST_SQL = W.WAREHOUSE_LOAD_SQL.replace("arg_min(landing_id", "arg_max(landing_id")
VOLATILE = ("LoadedAt", "RunId")


def test_changes_equal_the_statement_on_odd_rows(spark, odd):
    assert_same(C.apply_relanded_files(spark, odd), odd, C.APPLY_RELANDED_FILES_SQL)


def test_a_stopped_correction_is_completed_and_repeats_nothing(spark, sf001, tmp_dir, monkeypatch):
    W.load_star(spark, sf001, tmp_dir, NOW, "first", check=False)
    with monkeypatch.context() as m:
        def stop(*_):
            raise InterruptedError
        m.setattr(W, "replace_held", stop)
        with pytest.raises(InterruptedError):
            C.apply_relanded_files(spark, sf001, tmp_dir, NOW, "second")
    assert_same(C.apply_relanded_files(spark, sf001, tmp_dir, NOW, "second"), sf001, C.APPLY_RELANDED_FILES_SQL)
    assert_same(W.fact_table(spark, tmp_dir), sf001, LATEST_SQL, VOLATILE)
    staged = staging_table(spark, tmp_dir)
    assert staged.groupBy("SourceFile", "LineNo").count().where("count > 1").count() == 0
    assert C.apply_relanded_files(spark, sf001, tmp_dir, NOW, "third").count() == 0
    assert W.fact_table(spark, tmp_dir).where("RunId = 'third'").count() == 0


def test_flights_are_released_once_their_carrier_is_listed(spark, sf001, tmp_dir):
    snapshots = W._sources(spark, sf001)[3]
    first = snapshots.agg(F.min("snapshot_date")).first()[0]
    released = W.release_held_flights(spark, sf001, first, NOW, "later", tmp_dir)
    assert released.count() == W.fact_table(spark, tmp_dir).count() > 0
    _, expected = duckdb_rows(sf001, W.WAREHOUSE_LOAD_SQL)
    ids = {r.StagingFlightID for r in W.fact_table(spark, tmp_dir).collect()}
    assert ids == {r[14] for r in expected}
    assert W.release_held_flights(spark, sf001, first, NOW, "again", tmp_dir).count() == 0
    held = W.held_flights(spark, tmp_dir)
    assert held.join(W.loadable_rows(held, snapshots).select("FlightID"), "FlightID").count() == 0
