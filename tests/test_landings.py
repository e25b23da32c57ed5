"""Reading the lines of landings."""

from __future__ import annotations

import pytest

from contrail.sources import landings as L


@pytest.mark.parametrize("broadcast", [L.COPIED_BROADCAST_MAX_ROWS, 0])
def test_each_line_comes_once_and_only_copied_groups_move(spark, monkeypatch, broadcast):
    monkeypatch.setattr(L, "COPIED_BROADCAST_MAX_ROWS", broadcast)
    lines = [(landing, n, f"{landing}-{n}") for landing in (1, 2, 3) for n in range(1, 101)]
    copies = [(1, 5, "1-5"), (1, 5, "1-5"), (1, 16, "1-16"), (2, 100, "2-100")]
    rows = spark.createDataFrame(lines + copies, "landing_id long, line_no int, text string").repartition(5)
    chosen = spark.createDataFrame([(1,), (2,)], "landing_id long")
    got = L.landing_lines(rows, chosen)
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.collect())) == [r for r in lines if r[0] < 3]
    grouped = L.stored_lines(rows, chosen).selectExpr("*", f"line_no div {L.LINES_PER_GROUP} AS _group")
    assert sorted(map(tuple, L.copied_groups(grouped).collect())) == [(1, 0), (1, 1), (2, 6)]
