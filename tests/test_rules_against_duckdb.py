"""Rule-driven jobs checked against DuckDB evaluating the same rule texts over
the staging rows stated in SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from contrail.plans import quality as P
from contrail.plans.staging import STAGING_ROWS_SQL
from tests.compare import TABLES

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    con.execute(f"CREATE TABLE staging AS {STAGING_ROWS_SQL} SELECT * FROM staging")
    rules = con.execute("SELECT rule_id, rule_definition, upper(trim(severity)) FROM quality_rules "
                        "WHERE is_active AND table_name = 'staging_flights' ORDER BY rule_id").fetchall()
    usable = {}
    for rid, text, sev in rules:
        try:
            con.execute(f"SELECT count(*) FROM staging WHERE NOT ({text})").fetchone()
            usable[rid] = (text, sev)
        except duckdb.Error:
            usable[rid] = (None, sev)
    return con, usable


def test_rule_run_counts(spark, sf001, duck):
    con, rules = duck
    expected = {rid: (-1 if text is None else con.execute(
        f"SELECT count(*) FROM staging WHERE NOT ({text})").fetchone()[0]) for rid, (text, _) in rules.items()}
    got = {r.RuleId: r.FailingRowCount for r in P.dq_rule_run(spark, sf001, "r", NOW).collect()}
    assert got == expected
    assert -1 in got.values()


def test_quarantine_pairs(spark, sf001, duck):
    con, rules = duck
    expected = sorted(
        (fid, rid) for rid, (text, sev) in rules.items() if text is not None and sev == "ERROR"
        for (fid,) in con.execute(f"SELECT FlightID FROM staging WHERE NOT ({text})").fetchall())
    got = sorted((r.StagingFlightID, r.FailedRuleId) for r in P.quarantine_by_rule(spark, sf001, NOW).collect())
    assert got == expected and got


def test_soft_failure_tags(spark, sf001, duck):
    con, rules = duck
    errors = " OR ".join(f"coalesce(NOT ({t}), false)" for t, s in rules.values() if t and s == "ERROR")
    warns = [(rid, t) for rid, (t, s) in rules.items() if t and s == "WARN"]
    tags = ", ".join(f"CASE WHEN coalesce(NOT ({t}), false) THEN {rid} END" for rid, t in warns)
    rows = con.execute(f"SELECT FlightID, list_sort(list_filter([{tags}], lambda x: x IS NOT NULL)) FROM staging "
                       f"WHERE NOT ({errors})").fetchall()
    expected = {fid: list(ids) for fid, ids in rows}
    got = {r.FlightID: list(r.WarnRuleIds) for r in P.flag_soft_failures(spark, sf001).collect()}
    assert got == expected


def test_failed_rule_history_per_file(spark, sf001, duck):
    con, rules = duck
    expected = set()
    for rid, (text, _) in rules.items():
        if text is None:
            q = "SELECT SourceFile, -1 FROM staging GROUP BY 1"
        else:
            q = f"SELECT SourceFile, count(*) FILTER (WHERE NOT ({text})) FROM staging GROUP BY 1"
        expected |= {(f, rid, n) for f, n in con.execute(q).fetchall() if n != 0}
    got = {(r.RunId, r.RuleId, r.FailingRowCount) for r in P.failed_rule_history(spark, sf001).collect()}
    assert got == expected
