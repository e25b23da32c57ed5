"""How far the vocabularies of a corpus's sources lie apart.

Tasks fold whole documents into stripes, one for each term of a language, which hold
the documents and occurrences by source.  A task hands its stripes on when they fill
its memory; the shuffle merges them by term.  Merged stripes then give the divergences
directly: a stripe has all that a term adds to any pair of sources.

All shares are whole billionths and all divisions round down, so results don't depend
on how the corpus is split.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import new_output_dir, read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_STEPS = 3  # shares are whole parts of 1000 ** 3
SMOOTHING = 2

# Stripe entries a task holds before it hands its stripes on, about 100 MB.
HELD_ENTRIES = 250_000
# Terms times sources that one task compares at once, about 32 MB.
COMPARED = 4_000_000

# Letters and non-ASCII bytes make up terms, with A-Z lower-cased; all else separates them.
_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())

STRIPES = "lang string, term string, counts array<struct<source: string, documents: long, occurrences: long>>"


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents in ``batches`` (``lang``, ``source``, ``text`` as bytes)."""
    stripes: dict[str, dict[bytes, dict[str, list[int]]]] = defaultdict(dict)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = stripes[lang]
            for term, n in Counter(text.translate(_FOLD).split()).items():
                stripe = terms.setdefault(term, {})
                if source in stripe:
                    entry = stripe[source]
                    entry[0] += 1
                    entry[1] += n
                else:
                    stripe[source] = [1, n]
                    held += 1
            if held >= HELD_ENTRIES:
                yield from _stripe_batches(stripes)
                stripes.clear()
                held = 0
    yield from _stripe_batches(stripes)


def _stripe_batches(stripes: dict) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        if terms:
            entries = [(source, *counts) for stripe in terms.values() for source, counts in stripe.items()]
            columns = [pa.array(c, t) for c, t in zip(zip(*entries), (pa.string(), pa.int64(), pa.int64()))]
            ends = np.cumsum([0, *map(len, terms.values())])
            yield pa.record_batch([
                pa.repeat(lang, len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.StructArray.from_arrays(columns, ["source", "documents", "occurrences"]))],
                names=["lang", "term", "counts"])


def merged_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``counts`` (``source``, ``occurrences``) of all terms found in at
    least ``min_documents`` documents of their language."""
    by_term = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(fold_documents, STRIPES)
    # One shuffle: both groupings below find their rows together.
    entries = by_term.repartition("lang", "term").select("lang", "term", F.explode("counts").alias("c"))
    merged = entries.groupBy("lang", "term", "c.source").agg(
        F.sum("c.documents").alias("documents"), F.sum("c.occurrences").alias("occurrences"))
    return (merged.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("counts"))
            .where(F.col("documents") >= min_documents).select("lang", "term", "counts"))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by long division as the product could overflow."""
    whole, rest, by = np.zeros_like(counts), counts + SMOOTHING, total + SMOOTHING * terms
    for _ in range(SHARE_STEPS):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // by, rest % by
    return 1 + whole


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(stripes: pa.Table, groups: pa.Table) -> pa.Table:
    """What a language's ``stripes`` add to the divergence of each pair of its sources, and
    the terms among them that mark each source most."""
    groups = groups.sort_by("source")
    stripes = stripes.sort_by("term")
    sources, totals, terms = groups["source"].to_pylist(), groups["total"].to_numpy(), groups["terms"][0].as_py()
    lists = stripes["counts"].combine_chunks()
    entries = lists.flatten()
    counts = np.zeros((len(stripes), len(sources)), np.int64)
    at = pc.index_in(entries.field("source"), groups["source"].combine_chunks()).to_numpy(zero_copy_only=False)
    counts[np.repeat(np.arange(len(stripes)), lists.value_lengths().to_numpy(zero_copy_only=False)), at] = entries.field("occurrences").to_numpy()
    rows: list[tuple] = []
    p = shares(counts, totals, terms) if len(stripes) else counts
    q = shares(counts.sum(axis=1), int(totals.sum()), terms) if len(stripes) else counts.sum(axis=1)
    for i, source in enumerate(sources):
        for other, value in zip(sources[i + 1:], _distance(p[:, i:i + 1], p[:, i + 1:]).sum(axis=0).tolist()):
            rows += [(source, "pair", other, value), (other, "pair", source, value)]
        marking = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
        values = _distance(p[marking, i], q[marking])
        best = np.argsort(-values, kind="stable")[:TOP_TERMS]  # terms are in order already
        rows += zip([source] * len(best), ["term"] * len(best), stripes["term"].take(marking[best]).to_pylist(), values[best].tolist())
    columns = list(zip(*rows)) or [()] * 4
    return pa.table({"lang": pa.repeat(groups["lang"][0], len(rows)), "source": pa.array(columns[0], pa.string()),
                     "part": pa.array(columns[1], pa.string()), "item": pa.array(columns[2], pa.string()),
                     "value": pa.array(columns[3], pa.int64())})


def source_divergences(docs: DataFrame) -> DataFrame:
    """Divergence of every source from each other source of its language, and its marking terms.

    Takes ``lang``, ``source`` and ``text``, null counting as empty, and returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the item is
    another source; in part ``term`` it is one of the ten terms that the source uses
    most beyond its language's average.  Ranks start at 1 with the highest value, ties
    in order of the item.  Sources without any terms diverge like sources that use
    every term equally.  Repeated rows each count; no rows give none.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path = new_output_dir(spark, "source-divergence") + "/stripes"
    merged_stripes(docs).write.parquet(path)
    stripes = spark.read.parquet(path)
    totals = (stripes.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source")
              .agg(F.sum("c.occurrences").alias("total")))
    kept = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms")]))
    most = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("n")).agg(F.max("n")).first()[0] or 0
    buckets = most // COMPARED + 1
    left = stripes.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))
    right = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1).cast("int"))))
    found = left.groupBy("lang", "bucket").cogroup(right.groupBy("lang", "bucket")).applyInArrow(
        compare_sources, "lang string, source string, part string, item string, value long")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergences between the sources of the whole ``documents`` table."""
    return source_divergences(read_table(spark, sf_dir, "documents", ["lang", "source", "text"]))
