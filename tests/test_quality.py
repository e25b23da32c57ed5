"""Rule evaluation, quarantine, soft failures, reconciliation and drift labels."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.operators import quality as Q
from contrail.operators.audit import recent_runs, run_ledger
from contrail.plans import quality as P

NOW = dt.datetime(2025, 1, 1)


def _rules(spark):
    # Made-up rule list in the declared layout, including a broken rule.
    rows = [(1, "staging_flights", "range", "DepDelay BETWEEN -120 AND 1440", "WARN", True),
            (2, "staging_flights", "not_null", "OriginCode IS NOT NULL", " error ", True),
            (3, "staging_flights", "not_null", "TailNumber IS NOT NULL", "ERROR", True),
            (4, "staging_flights", "enum", "Cancelled IN (0, 1)", "ERROR", False),
            (5, "other_table", "enum", "Cancelled IN (0, 1)", "ERROR", True),
            (6, "staging_flights", "range", "Distance BETWEEN 0 AND 5000", "Warn", True)]
    return spark.createDataFrame(rows, "rule_id int, table_name string, rule_type string, "
                                       "rule_definition string, severity string, is_active boolean")


def _rows(spark):
    data = [(1, None, "JFK", 0, 10), (2, -120, "JFK", 0, 6000), (3, 1440, None, 0, 5),
            (4, 1441, None, 0, 5), (5, 1441, None, 0, 5), (6, 0, "LAX", 1, None)]
    return spark.createDataFrame(data, "FlightID bigint, DepDelay int, OriginCode string, Cancelled int, "
                                       "Distance int")


def test_rule_counts_null_passes_and_broken_rule_is_minus_one(spark):
    rules = Q.active_rules(_rules(spark))
    assert [r.rule_id for r in rules] == [1, 2, 3, 6]
    assert [r.severity for r in rules] == ["WARN", "ERROR", "ERROR", "WARN"]
    res = {r.RuleId: (r.FailingRowCount, r.Passed) for r in
           Q.run_expectations(spark, _rows(spark), rules, "run", NOW).collect()}
    assert res == {1: (2, False), 2: (3, False), 3: (-1, False), 6: (1, False)}


def test_quarantine_keeps_every_copy_and_payload_without_nulls(spark):
    rules = Q.active_rules(_rules(spark))
    q = Q.quarantine_by_rule(_rows(spark), rules, "FlightID", NOW).collect()
    assert sorted((r.StagingFlightID, r.FailedRuleId) for r in q) == [(3, 2), (4, 2), (5, 2)]
    assert len({r.QuarantineId for r in q}) == 3
    payload = json.loads([r for r in q if r.StagingFlightID == 3][0].RawPayload)
    assert payload == {"FlightID": 3, "DepDelay": 1440, "Cancelled": 0, "Distance": 5}


def test_soft_failures_tag_warnings_and_drop_error_rows(spark):
    rules = Q.active_rules(_rules(spark))
    out = {r.FlightID: r.WarnRuleIds for r in Q.flag_soft_failures(_rows(spark), rules, ["FlightID"]).collect()}
    assert out == {1: [], 2: [6], 6: []}


def test_a_rule_that_raises_on_a_value_stops_no_job(spark):
    rows = spark.createDataFrame([(1, "a", "5"), (2, "a", "x"), (3, "b", "7"), (4, "b", "-1")], "FlightID bigint, SourceFile string, Code string")
    rules = [Q.Rule(1, "CAST(Code AS INT) >= 0", "ERROR"), Q.Rule(2, "Code <> '7'", "ERROR"),
             Q.Rule(3, "CAST(Code AS INT) < 3", "WARN"), Q.Rule(4, "Code <> '5'", "WARN")]
    got = Q.quarantine_by_rule(rows, rules, "FlightID", NOW).collect()
    assert [(r.StagingFlightID, r.FailedRuleId) for r in got] == [(3, 2)]
    assert {r.FlightID: r.WarnRuleIds for r in Q.flag_soft_failures(rows, rules, ["FlightID"]).collect()} == {1: [4], 2: [], 4: []}
    found = {(r.RunId, r.RuleId): r.FailingRowCount for r in P.rule_results_by_file(rows, rules).collect()}
    assert found == {("a", 1): -1, ("a", 2): 0, ("a", 3): -1, ("a", 4): 1, ("b", 1): 1, ("b", 2): 1, ("b", 3): 1, ("b", 4): 0}
    assert P.rule_results_by_file(rows, []).count() == 0


def test_reconcile_reports_drift_both_ways(spark):
    staging = spark.createDataFrame([(2024, 1), (2024, 1), (2024, 2), (None, None)], "Year int, Month int")
    fact = spark.createDataFrame([(20240105,), (20240102,), (20240301,)], "DateKey int")
    rows = {(r.Year, r.Month): (r.StagingRows, r.CuratedRows, r.Variance, r.Status)
            for r in Q.reconcile_counts(staging, fact).collect()}
    assert rows == {(2024, 1): (2, 2, 0, "OK"), (2024, 2): (1, 0, 1, "DRIFT"),
                    (2024, 3): (0, 1, -1, "DRIFT"), (None, None): (1, 0, 1, "DRIFT")}
    causes = {(r.Year, r.Month): r.Cause for r in Q.diagnose_drift(Q.reconcile_counts(staging, fact)).collect()}
    assert causes[(2024, 3)] == "DUPLICATE_INSERT" and causes[(2024, 2)] == "PARTIAL_LOAD"


def test_truncation_when_every_month_is_short_by_the_same_amount(spark):
    recon = spark.createDataFrame([(2024, 1, 10, 7, 3, "DRIFT"), (2024, 2, 9, 6, 3, "DRIFT")],
                                  "Year int, Month int, StagingRows bigint, CuratedRows bigint, "
                                  "Variance bigint, Status string")
    assert {r.Cause for r in Q.diagnose_drift(recon).collect()} == {"TRUNCATION"}


def test_run_ledger_folds_events(spark):
    # Made-up run events: one finished run, one still running, one ended twice.
    t = dt.datetime(2024, 1, 1)
    ev = [(1, "a", "p", "onprem", "START", t, "RUNNING", None, None, None, None, "f1"),
          (2, "a", "p", "onprem", "END", t + dt.timedelta(hours=1), "SUCCEEDED", 10, 9, 1, None, None),
          (3, "b", "q", "lake", "START", t + dt.timedelta(hours=2), "RUNNING", None, None, None, None, None),
          (4, "c", "r", "lake", "END", t + dt.timedelta(hours=3), "FAILED", 5, 0, 0, "boom", None),
          (5, "c", "r", "lake", "END", t + dt.timedelta(hours=3), "FAILED", 5, 0, 0, "boom 2", None)]
    df = spark.createDataFrame(ev, "event_id bigint, run_id string, pipeline_name string, system_name string, "
                                   "event_type string, event_at timestamp, status string, rows_in bigint, "
                                   "rows_out bigint, rows_rejected bigint, error_message string, "
                                   "source_file string")
    led = {r.RunId: r for r in run_ledger(df).collect()}
    assert (led["a"].Status, led["a"].RowsOut, led["a"].SourceFile) == ("SUCCEEDED", 9, "f1")
    assert (led["b"].Status, led["b"].EndedAt) == ("RUNNING", None)
    assert (led["c"].StartedAt, led["c"].ErrorMessage, led["c"].PipelineName) == (None, "boom 2", "r")
    top = recent_runs(run_ledger(df), 2).collect()
    assert [(r.Rank, r.RunId) for r in top] == [(1, "b"), (2, "a")]


def test_health_summary_has_all_seven_metrics(spark, sf001):
    rows = {r.Metric: r.Value for r in P.load_health_summary(spark, sf001).collect()}
    assert set(rows) == {"drift_months", "runs_succeeded", "runs_failed", "runs_running", "runs_other",
                         "quarantined_rows", "quarantined_flights"}
    ledger = P.run_ledger(spark, sf001)
    assert rows["runs_succeeded"] + rows["runs_failed"] + rows["runs_running"] + rows["runs_other"] == ledger.count()


def test_failed_rule_history_sums_to_the_single_run(spark, sf001):
    hist = P.failed_rule_history(spark, sf001)
    run = P.dq_rule_run(spark, sf001, "r", NOW)
    per_rule = {r.RuleId: r.FailingRowCount for r in run.collect() if r.FailingRowCount > 0}
    summed = {r.RuleId: r.s for r in hist.where("FailingRowCount > 0").groupBy("RuleId")
              .agg(F.sum("FailingRowCount").alias("s")).collect()}
    assert summed == per_rule
    rows = hist.collect()
    keys = [(-r.EvaluatedAt.timestamp(), r.RunId, r.RuleId) for r in rows]
    assert keys == sorted(keys)
