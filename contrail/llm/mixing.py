"""Choosing documents so that sources, languages and topics get their target shares.

Tokens are summed by cell (source, language, topic).  Iterative proportional
fitting scales the cells' chances of being taken until every marginal has its target.
No chance can exceed 1, which the fitting heeds: where a cell is taken whole, its
neighbours make up for the rest.  Targets that the wanted number of tokens can't
meet lower that number.  Everything is DataFrame operations, and only the sums go
through the fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import materialize, new_output_dir, read_table

DIMENSIONS = ("source", "lang", "topic")
#: Targets flatten the shares found: each is raised to this power, so large ones shrink.
TEMPERATURE = 0.7
KEEP_TOKENS = 0.75
TOLERANCE = 5e-3
#: After so many sweeps without meeting all targets, a tenth fewer tokens are kept.
PATIENCE = 8
MAX_SWEEPS = 40
WORDS = r"[^ \t\n\x0B\f\r]+"


def text_topic(text: Column) -> Column:
    """What a text is about as far as its form shows: code or tables, dialogue or
    questions, figures, or prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(text.rlike(r"\|[^|\n]*\||[{};]\s*\n"), "tables and code")
            .when(text.contains("?"), "questions")
            .when(text.rlike(r"\d{3}"), "figures").otherwise("prose"))


def softened_targets(cells: DataFrame, dimension: str, power: float = TEMPERATURE) -> DataFrame:
    """Target ``share`` by value of ``dimension``: the shares found, raised to ``power``."""
    return (cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
            .select(dimension, F.pow("tokens", F.lit(power)).alias("share")))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """Add ``probability``: the chance of a cell's documents with which all targets are met.

    ``cells`` has ``tokens``, each table of ``targets`` its dimension and ``share``
    (any scale).  Values without a target get probability 0, targets without tokens
    have no effect.  The share ``keep_tokens`` of all tokens is expected to be taken, or
    the largest found with which every marginal comes within TOLERANCE of its target.
    Targets that contradict each other at any size raise an error.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("probability", F.lit(1.0))
    reachable, out = 1.0, cells
    for d, target in targets.items():
        found = cells.groupBy(d).agg((F.sum("tokens") / total).alias("found")).where("found > 0").join(target, d)
        aim = materialize(found.select(d, "found", (F.col("share") / F.sum("share").over(Window.partitionBy())).alias(f"target_{d}")))
        reachable = min(reachable, aim.where(f"target_{d} > 0").agg(F.min(F.col("found") / F.col(f"target_{d}"))).first()[0] or 1.0)
        out = out.join(aim.drop("found"), d, "left")
    # Taking all that a value has would leave no room for the other dimensions.
    keep = keep_tokens if keep_tokens <= reachable * (1 + 1e-9) else 0.95 * reachable
    spark, folder = cells.sparkSession, new_output_dir(cells.sparkSession, "raking")
    out = out.withColumn("factor", F.lit(keep))
    chance = F.least(F.lit(1.0), F.col("factor"))
    for sweep in range(1, MAX_SWEEPS + 1):
        for d in targets:
            now = F.sum(F.col("tokens") * chance).over(Window.partitionBy(d)) / total
            out = (out.withColumn("scale", F.when(now > 0, F.coalesce(f"target_{d}", F.lit(0.0)) * keep / now).otherwise(0.0))
                   .withColumn("factor", F.col("factor") * F.col("scale"))
                   .withColumn(f"off_{d}", F.when(F.col("factor") > 0, F.abs(F.col("scale") - 1)).otherwise(0.0)).drop("scale"))
        # A sweep goes through a file, so that plans stay short.  A checkpoint would not do:
        # it passes on what is known of all columns before.
        out.coalesce(1).write.parquet(f"{folder}/{sweep}")
        out = spark.read.parquet(f"{folder}/{sweep}")
        worst = out.agg(F.greatest(F.lit(0.0), *[F.max(f"off_{d}") for d in targets])).first()[0]
        out = out.drop(*[f"off_{d}" for d in targets])
        if worst <= TOLERANCE:
            return out.withColumn("probability", chance).drop("factor", *[f"target_{d}" for d in targets])
        if sweep % PATIENCE == 0:
            keep *= 0.9
            out = out.withColumn("factor", 0.9 * F.least(F.lit(1.0), F.col("factor")))
    raise ValueError(f"the targets contradict each other: one is still missed by {worst:.1%} of its size")


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep_tokens: float = KEEP_TOKENS,
                seed: int = 0, power: float = TEMPERATURE) -> DataFrame:
    """The documents taken: the row itself as ``doc``, with ``source``, ``lang``, ``topic``,
    ``tokens`` (its words) and ``probability``.  Targets are the shares found, softened by
    ``power``, unless given.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``.  Null sources and languages
    count as empty ones.  A hash of the document's id and text decides, so a
    repeated run takes the same documents and repeated rows stay or go together.
    Documents without words are in no marginal and are taken.  An empty table
    gives an empty result; extra columns stay inside ``doc``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce("lang", F.lit("")).alias("lang"), text_topic(F.col("text")).alias("topic"),
                       F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("tokens"))
    cells = materialize(rows.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, targets or {d: softened_targets(cells, d, power) for d in DIMENSIONS}, keep_tokens)
    chances = raked.select(*DIMENSIONS, "probability")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << 53)) / float(1 << 53)
    return (rows.join(chances, list(DIMENSIONS), "left")
            .where((draw < F.col("probability")) | (F.col("tokens") == 0))
            .select("doc", *DIMENSIONS, "tokens", "probability"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the whole ``documents`` table taken for a mixture with softened shares."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select(
        "doc.doc_id", *DIMENSIONS, "tokens", "probability")
