"""Data-quality rules, quarantine, reconciliation and star invariants.

Declared rules are SQL boolean expressions stored as text.  The rule list is a
small control table, so it is read to the driver; each rule is analyzed on its
own (a rule naming an unknown column is marked unevaluable with -1 and never
stops the run), and all evaluable rules are then counted in one aggregate over
the data: one scan, however many rules.  A rule that raises an error on some row,
such as a failing cast, is unevaluable too.  A row fails a rule when the
expression is false; NULL passes, as ``WHERE NOT (rule)`` does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_TABLE = "staging_flights"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    definition: str
    severity: str


def active_rules(rules: DataFrame, table_name: str = RULE_TABLE) -> list[Rule]:
    """Active rules declared for ``table_name``; severity trimmed and upper-cased."""
    rows = (rules.where(F.col("is_active") & (F.col("table_name") == table_name))
            .select("rule_id", "rule_definition", F.upper(F.trim("severity")).alias("severity"))
            .orderBy("rule_id").collect())
    return [Rule(int(r.rule_id), r.rule_definition, r.severity) for r in rows]


def evaluable(df: DataFrame, rule: Rule) -> bool:
    """True when the rule's expression resolves against ``df`` as a boolean."""
    if rule.definition is None:
        return False
    try:
        dtype = df.select(F.expr(rule.definition).alias("_r")).schema["_r"].dataType
    except (AnalysisException, Exception):
        return False
    return isinstance(dtype, T.BooleanType)


def fails(rule: Rule) -> Column:
    """True when the row fails the rule (expression false; NULL passes)."""
    return F.coalesce(~F.expr(rule.definition), F.lit(False))


def failing_counts(df: DataFrame, rules: list[Rule]) -> dict[int, int]:
    """Failing row count per rule id: one aggregate for all evaluable rules.

    Unevaluable rules get -1.  If the shared aggregate fails at run time (for
    example a rule whose cast raises on some value), rules are counted one by
    one so a single bad rule only marks itself.
    """
    good = [r for r in rules if evaluable(df, r)]
    counts = {r.rule_id: -1 for r in rules}
    if not good:
        return counts
    try:
        row = df.agg(*[F.count_if(fails(r)).alias(f"r{r.rule_id}") for r in good]).first()
        counts.update({r.rule_id: int(row[f"r{r.rule_id}"]) for r in good})
    except Exception:
        for r in good:
            try:
                counts[r.rule_id] = int(df.agg(F.count_if(fails(r))).first()[0])
            except Exception:
                counts[r.rule_id] = -1
    return counts


RESULT_SCHEMA = T.StructType([
    T.StructField("ResultId", T.LongType(), False), T.StructField("RunId", T.StringType(), False),
    T.StructField("RuleId", T.IntegerType(), False),
    T.StructField("EvaluatedAt", T.TimestampType(), False),
    T.StructField("FailingRowCount", T.LongType(), False), T.StructField("Passed", T.BooleanType(), False),
])


def run_expectations(spark: SparkSession, df: DataFrame, rules: list[Rule], run_id: str, now,
                     first_result_id: int = 1) -> DataFrame:
    """One result row per rule: failing rows, passed flag, run id and time."""
    counts = failing_counts(df, rules)
    rows = [(first_result_id + i, run_id, r.rule_id, now, counts[r.rule_id], counts[r.rule_id] == 0)
            for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def runnable(df: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules that can be evaluated on every row of ``df``.

    Whether a rule raises shows only on the rows, so this costs one scan for all rules.
    """
    counts = failing_counts(df, rules)
    return [r for r in rules if counts[r.rule_id] >= 0]


def quarantine_by_rule(df: DataFrame, rules: list[Rule], id_col: str, now,
                       severity: str = "ERROR") -> DataFrame:
    """One row per source row and failed ``severity`` rule, with the raw row as JSON.

    The failed rule ids of a row are collected into an array in the same pass
    and exploded, so every rule costs one expression, not one scan.  The JSON
    payload leaves NULL columns out.  ``QuarantineId`` packs the row id with the
    rule's position, so it is unique and recomputes identically.
    """
    use = runnable(df, [r for r in rules if r.severity == severity])
    if not use:
        return df.sparkSession.createDataFrame([], "QuarantineId bigint, StagingFlightID bigint, "
                                               "FailedRuleId int, FailedAt timestamp, RawPayload string")
    failed = F.array_compact(F.array(*[F.when(fails(r), F.struct(F.lit(i).alias("pos"),
                                                                 F.lit(r.rule_id).alias("rule")))
                                       for i, r in enumerate(use)]))
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    exploded = df.select(F.col(id_col).alias("_id"), payload.alias("RawPayload"),
                         F.explode(failed).alias("_f"))
    qid = F.try_add(F.try_multiply(F.col("_id"), F.lit(len(use)).cast("bigint")), F.col("_f.pos").cast("bigint"))
    return exploded.select(
        F.coalesce(qid, F.raise_error(F.lit("quarantine id out of range")).cast("bigint")).alias("QuarantineId"),
        F.col("_id").alias("StagingFlightID"), F.col("_f.rule").cast("int").alias("FailedRuleId"),
        F.lit(now).cast("timestamp").alias("FailedAt"), "RawPayload")


def _fails_none(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & ~fails(r)
    return cond


def passes_severity(df: DataFrame, rules: list[Rule], severity: str = "ERROR") -> Column:
    """True when the row fails no evaluable ``severity`` rule."""
    return _fails_none(runnable(df, [r for r in rules if r.severity == severity]))


def flag_soft_failures(df: DataFrame, rules: list[Rule], keys: list[str]) -> DataFrame:
    """Rows that fail no ERROR rule, tagged with the sorted ids of WARN rules they fail."""
    rules = runnable(df, rules)
    warn = [r for r in rules if r.severity == "WARN"]
    ids = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(fails(r), F.lit(r.rule_id)) for r in warn], F.lit(None).cast("int")))))
    return df.where(_fails_none([r for r in rules if r.severity == "ERROR"])).select(*keys, ids.cast("array<int>").alias("WarnRuleIds"))


def lookup_expectation(df: DataFrame, col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Non-NULL codes of ``df`` missing from ``known``, with their row counts.

    Rows are counted per code first (one small aggregate), then the anti-join
    runs on that aggregate against the distinct known codes.
    """
    per_code = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("FailingRows"))
    codes = known.select(F.col(known_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return per_code.join(codes, col, "left_anti")


def _fact_month(date_key: str = "DateKey"):
    return [(F.col(date_key) / 10000).cast("int").alias("_y"),
            ((F.col(date_key) / 100).cast("int") % 100).alias("_m")]


def _reconcile(staged_monthly: DataFrame, fact_monthly: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Full outer join of the two monthly counts; NULL staging months never match."""
    s, f = staged_monthly, fact_monthly
    j = s.join(f, (s["Year"] == f["_y"]) & (s["Month"] == f["_m"]), "full_outer")
    staged = F.coalesce("StagingRows", F.lit(0)).cast("bigint")
    curated = F.coalesce("CuratedRows", F.lit(0)).cast("bigint")
    from_staging = F.col("StagingRows").isNotNull()
    out = j.select(
        F.when(from_staging, F.col("Year")).otherwise(F.col("_y")).cast("int").alias("Year"),
        F.when(from_staging, F.col("Month")).otherwise(F.col("_m")).cast("int").alias("Month"),
        staged.alias("StagingRows"), curated.alias("CuratedRows"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in extra])
    return out.withColumn("Variance", F.col("StagingRows") - F.col("CuratedRows")).withColumn(
        "Status", F.when(F.col("Variance") == 0, "OK").otherwise("DRIFT"))


def reconcile_counts(staging: DataFrame, fact: DataFrame, date_key: str = "DateKey") -> DataFrame:
    """Monthly row counts of staging (its own Year, Month) against the fact
    (calendar month of its date key): variance and ``OK`` / ``DRIFT``.

    Both sides are counted before the join.  Staging groups with a NULL year or
    month never match and so show as drift.
    """
    s = staging.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("StagingRows"))
    f = fact.groupBy(*_fact_month(date_key)).agg(F.count(F.lit(1)).alias("CuratedRows"))
    return _reconcile(s, f).select("Year", "Month", "StagingRows", "CuratedRows", "Variance", "Status")


def diagnose_drift(recon: DataFrame) -> DataFrame:
    """Label drifting months: duplicate insert, truncation or partial load.

    Truncation is decided over the whole reconciliation (every month
    drifting by the same positive amount); those three figures are read from one
    aggregate of the small reconciliation result and used as constants.
    """
    stats = recon.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("Status") == "DRIFT") & (F.col("StagingRows") > F.col("CuratedRows"))).alias("short"),
        F.min("Variance").alias("lo"), F.max("Variance").alias("hi")).first()
    truncation = bool(stats.n) and stats.short == stats.n and stats.lo == stats.hi
    cause = (F.when(F.col("CuratedRows") > F.col("StagingRows"), "DUPLICATE_INSERT")
             .when(F.lit(truncation), "TRUNCATION").otherwise("PARTIAL_LOAD"))
    return recon.where(F.col("Status") == "DRIFT").select("Year", "Month", "Variance", cause.alias("Cause"))


def check_orphans(fact: DataFrame, relationships: list[tuple[str, DataFrame, str]]) -> int:
    """Fact rows with at least one key missing from its dimension.

    ``relationships`` lists ``(fact_col, dim, dim_col)``.  Each dimension's key
    set is joined on the left with a flag column, and one aggregate counts the
    rows with any flag missing.
    """
    df = fact.select(*[c for c, _, _ in relationships])
    flags = []
    for i, (fc, dim, dc) in enumerate(relationships):
        keys = dim.select(F.col(dc).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        df = df.join(keys, df[fc] == keys[f"_k{i}"], "left").drop(f"_k{i}")
        flags.append(F.col(f"_hit{i}").isNull())
    any_missing = flags[0]
    for f in flags[1:]:
        any_missing = any_missing | f
    return int(df.agg(F.count_if(any_missing)).first()[0])


def check_unique(dim: DataFrame, keys: list[str], where: Column | None = None) -> int:
    """Number of key values held by more than one row (among ``where`` rows)."""
    d = dim if where is None else dim.where(where)
    return int(d.groupBy(*keys).count().where("count > 1").count())


def check_date_coverage(fact: DataFrame, dim_date: DataFrame, key: str = "DateKey") -> int:
    """Distinct fact date keys absent from the calendar."""
    return int(fact.select(key).distinct().join(dim_date.select(key), key, "left_anti").count())


def check_implication(df: DataFrame, antecedent: Column, consequent: Column) -> int:
    """Rows where the antecedent holds and the consequent does not."""
    return int(df.agg(F.count_if(F.coalesce(antecedent & ~consequent, F.lit(False)))).first()[0])


CHECK_SCHEMA = "CheckName string, Violations bigint, Passed boolean"


def star_invariants(spark: SparkSession, staging: DataFrame, fact: DataFrame, dim_date: DataFrame,
                    dim_carrier: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """The five invariant checks of the star as one row each.

    The fact is read once: each of its four keys is looked up in its
    dimension's key set (a left join on distinct keys), and one monthly
    aggregate counts rows, rows with any unresolved key, distinct date keys
    missing from the calendar and cancelled rows with an arrival.  That
    aggregate is reconciled with staging's monthly counts and summed in the same
    job.  Only the dimension uniqueness checks read the (small) dimensions
    separately.
    """
    from contrail.operators.joins import broadcast_if_small

    current = dim_carrier.where(F.col("IsCurrent"))
    rel = [("DateKey", dim_date, "DateKey"), ("CarrierHK", current, "CarrierHK"),
           ("OriginHK", dim_airport, "AirportHK"), ("DestHK", dim_airport, "AirportHK")]
    df = fact.select("DateKey", "CarrierHK", "OriginHK", "DestHK", "Cancelled", "ArrTime")
    flags = []
    for i, (fc, dim, dc) in enumerate(rel):
        keys = broadcast_if_small(dim.select(F.col(dc).alias(f"_k{i}")).distinct()
                                  .withColumn(f"_hit{i}", F.lit(True)))
        df = df.join(keys, df[fc] == keys[f"_k{i}"], "left").drop(f"_k{i}")
        flags.append(F.col(f"_hit{i}").isNull())
    any_missing = flags[0] | flags[1] | flags[2] | flags[3]
    monthly = df.groupBy(*_fact_month()).agg(
        F.count(F.lit(1)).alias("CuratedRows"),
        F.count_if(any_missing).alias("_orphans"),
        F.count_distinct(F.when(flags[0], F.col("DateKey"))).alias("_uncovered"),
        F.count_if(F.coalesce(F.col("Cancelled") & F.col("ArrTime").isNotNull(), F.lit(False)))
        .alias("_cancelled_arrival"))
    staged = staging.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("StagingRows"))
    recon = _reconcile(staged, monthly, ["_orphans", "_uncovered", "_cancelled_arrival"])
    totals = recon.agg(F.count_if(F.col("Status") == "DRIFT").alias("row_count"),
                       F.sum("_orphans").alias("orphan_keys"),
                       F.sum("_uncovered").alias("date_coverage"),
                       F.sum("_cancelled_arrival").alias("cancelled_arrival")).first()
    unique = check_unique(current, ["CarrierHK"]) + check_unique(dim_airport, ["AirportHK"])
    checks = [("row_count", totals.row_count), ("orphan_keys", totals.orphan_keys or 0),
              ("hash_uniqueness", unique), ("date_coverage", totals.date_coverage or 0),
              ("cancelled_arrival", totals.cancelled_arrival or 0)]
    return spark.createDataFrame([(n, int(v), int(v) == 0) for n, v in checks], CHECK_SCHEMA)


def assert_invariants(checks: DataFrame) -> None:
    """Raise when any check has violations: a failing check fails verification."""
    bad = [(r.CheckName, r.Violations) for r in checks.collect() if not r.Passed]
    if bad:
        raise AssertionError(f"star invariant checks failed: {bad}")
