"""Text quality rules whose outcomes are kept, so that policies can change later.

Each text is measured once and every rule evaluated once.  The ledger keeps the
measurements and a bit for each failed rule.  A policy names the rules that
reject a document and is applied to the bits alone; what each rule of a policy
costs follows from counting bit patterns, without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from contrail.sources.tables import read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_exclaims", "n_distinct_words", "n_echoes", "n_distinct_nearby")
#: Long texts repeat more words than short ones, so distinct words are counted anew after so many words.
NEARBY = 1000

#: Rules in the order of their bits: a rule is never renumbered, only added at the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "shouting": "10 * n_capitals > 3 * word_chars",
    "exclamations": "10 * n_exclaims > n_words",
    "word_runs": "10 * n_echoes > n_words",
    "few_distinct_words": "n_words >= 50 and 100 * n_distinct_nearby < 15 * n_words",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document that fails one of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_phrases"))
STRICT = Policy("strict-1", tuple(RULES))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES; all zero for null."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode("utf-8")
    amount = lambda characters: len(data) - len(data.translate(None, characters))
    words = data.split()  # bytes are split at ASCII white space alone
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = covered = 0
    if len(counts) < len(windows):
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - amount(SPACES), amount(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), amount(CAPITALS), data.count(b"!"), len(set(words)), sum(map(bytes.__eq__, words, words[1:])),
            sum(len(set(words[at:at + NEARBY])) for at in range(0, len(words), NEARBY)))


@arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """The measurements of each text as a struct."""
    columns = zip(*[measure(t.as_py()) for t in texts]) if len(texts) else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: the row itself as ``doc``, the measurements of its
    ``text``, and ``failed_rules`` with a bit set for each rule it fails.

    Null and empty texts measure zero.  Repeated rows have an entry each; the
    columns of ``docs`` stay inside ``doc``, so none can clash.
    """
    measured = docs.select(F.struct("*").alias("doc"), measures("text").alias("m")).select("doc", "m.*")
    bits = F.lit(0).cast("long")
    for n, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << n)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def fails(policy: Policy) -> Column:
    """True for ledger rows that fail a rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def rule_costs(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: documents it fails (``failed``), and those
    that only it rejects, which dropping the rule would bring back (``only_by_it``).

    The ledger is first reduced to a count for each bit pattern.  An empty ledger
    gives no rows.
    """
    patterns = (ledger.select(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                .groupBy("bits").count())
    numbers = {name: n for n, name in enumerate(RULES)}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << numbers[r]).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (patterns.select("bits", "count", rules.alias("r"))
            .groupBy(F.lit(policy.version).alias("policy"), "r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_by_it")))


def keep_passing(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The rows of ``docs`` that fail no rule of ``policy``, with their columns as they were."""
    return rule_ledger(docs).where(~fails(policy)).select("doc.*")


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for the whole ``documents`` table."""
    ledger = rule_ledger(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return ledger.select(
        "doc.doc_id", *MEASURES, "failed_rules", fails(BASE).alias("base_failed"), (~fails(STRICT)).alias("kept"),
        F.lit(STRICT.version).alias("policy"))
