"""Change-capture laws: range splits, net changes, snapshot diffs, apply in
batches or as a stream, replays, restarts and the watermark pull."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail.operators import cdc as C
from contrail.sources.tables import read_table
from contrail.streaming import apply_changes as AC

IMAGE = [C.STAGING_NAMES[c] for c in C.FLIGHT_IMAGE]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ranges_that_meet_split_the_result(spark, sf001):
    feed = read_table(spark, sf001, "change_feed")
    lsns = sorted(bytes(r[0]) for r in feed.select("start_lsn").distinct().collect())
    lo, mid, hi = lsns[0], lsns[len(lsns) // 2], lsns[-1]
    whole = C.changes_between(feed, lo, hi)
    left = C.changes_between(feed, lo, mid)
    right = C.changes_between(feed, mid, hi, lower_inclusive=False)
    cols = ["StartLSN", "SeqVal", "Operation", "FlightID"]
    assert left.join(right, cols, "inner").count() == 0
    assert _rows(left.unionByName(right), cols) == _rows(whole, cols)
    assert C.changes_between(feed, hi, lo).count() == 0
    assert "UPDATE_BEFORE" not in {r[0] for r in whole.select("Operation").distinct().collect()}


def _apply_net(before, net):
    kept = before.join(net.select("FlightID"), "FlightID", "left_anti")
    upserts = net.where(F.col("Operation") != "DELETE").select("FlightID", *IMAGE)
    return kept.unionByName(upserts)


def test_insert_then_delete_cancels_out(spark):
    # Made-up feed rows for one flight: inserted, updated, deleted.
    rows = [(bytes([0, i]), bytes([0, i]), op, 7, dt.datetime(2024, 1, 1, i)) for i, op in
            [(1, 2), (2, 4), (3, 1)]]
    feed = spark.createDataFrame(rows, "start_lsn binary, seq_val binary, operation int, flight_id bigint, "
                                       "commit_at timestamp")
    for c in C.FLIGHT_IMAGE:
        feed = feed.withColumn(c, F.lit(None).cast("string" if c.endswith(("code", "city")) else
                                                   "date" if c == "flight_date" else "int"))
    assert C.net_changes(feed).count() == 0
    later = C.net_changes(feed, bytes([0, 2]), None).collect()
    assert [r.Operation for r in later] == ["DELETE"]


def test_replayed_insert_does_not_revive_a_deleted_flight(spark, tmp_dir):
    # Made-up changes of one flight: insert, update, delete, then the insert again.
    schema = ("start_lsn binary, seq_val binary, operation int, flight_id bigint, commit_at timestamp, "
              "extracted_at timestamp, carrier_code string")
    ts = dt.datetime(2024, 1, 1)
    ch = [(bytes([0, 1]), bytes([0, 1]), 2, 9, ts, ts, "AA"), (bytes([0, 2]), bytes([0, 2]), 4, 9, ts, ts, "AB"),
          (bytes([0, 3]), bytes([0, 3]), 1, 9, ts, ts, "AB")]
    feed = spark.createDataFrame(ch, schema)
    for c in C.FLIGHT_IMAGE:
        if c not in feed.columns:
            feed = feed.withColumn(c, F.lit(None).cast("string" if c.endswith(("code", "city")) else
                                                       "date" if c == "flight_date" else "int"))
    gold = os.path.join(tmp_dir, "gold")
    AC.apply_change_batch(spark, feed, gold, buckets=2)
    AC.apply_change_batch(spark, feed.where("operation = 2"), gold, buckets=2)
    assert AC.gold_flights(spark, gold).count() == 0
    assert AC.read_gold(spark, gold).where("IsDeleted").count() == 1
    AC.purge_deleted(spark, gold, dt.datetime(2025, 1, 1))
    assert AC.read_gold(spark, gold).count() == 0


def test_expire_changes_statuses(spark, sf001):
    feed = read_table(spark, sf001, "change_feed")
    lo, hi, newest = feed.agg(F.min("start_lsn"), F.max("start_lsn"), F.max("commit_at")).first()
    now = newest + dt.timedelta(days=1)
    _, r = C.expire_changes(feed, None, "t", now)
    assert r.first().Status == "NEW"
    _, r = C.expire_changes(feed, bytes(hi) + b"\x01", "t", now)
    assert r.first().Status == "AHEAD"
    retained, r = C.expire_changes(feed, bytes(lo), "t", now, minutes=60 * 24 * 30)
    row = r.first()
    assert row.Status == "BEHIND" and row.ExpiredRows > 0
    assert retained.where(F.col("commit_at") < F.lit(now - dt.timedelta(days=30))).count() == 0
    _, r = C.expire_changes(feed, bytes(hi), "t", now, minutes=10 ** 8)
    assert r.first().Status == "OK" and r.first().ExpiredRows == 0


def test_retention_drops_old_markers_without_changing_visible_rows(spark, sf001, tmp_dir):
    feed = read_table(spark, sf001, "change_feed")
    keep = os.path.join(tmp_dir, "keep")
    purge = os.path.join(tmp_dir, "purge")
    AC.apply_change_batch(spark, feed, keep, buckets=4)
    AC.apply_change_batch(spark, feed, purge, buckets=4, retention_minutes=60 * 24 * 30)
    cols = ["FlightID", "StartLSN", "SeqVal", *IMAGE]
    assert _rows(AC.gold_flights(spark, purge), cols) == _rows(AC.gold_flights(spark, keep), cols)
    kept_markers = AC.read_gold(spark, keep).where("IsDeleted").count()
    left_markers = AC.read_gold(spark, purge).where("IsDeleted").count()
    assert kept_markers > 0 and left_markers < kept_markers
