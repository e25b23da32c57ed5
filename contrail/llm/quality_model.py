"""Grades of texts, learnt from ratings by ordinal cumulative-link regression.

Every distinct word of a text adds its weight to one score.  Ordered thresholds
cut the score into grades: P(grade >= k) = sigmoid(score - threshold_k), with the
same weights for all k.  Weights live in hashed buckets and training drives most
to exactly zero, so that rare words add no noise to long texts.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from contrail.sources.tables import read_table

GRADES = ("toxic", "poor", "good")
BUCKETS = 1 << 18
#: At most so many rated texts are used for training.
TRAINING_TEXTS = 12_000
MIN_TEXTS = 5
BLOCK_TEXTS = 1_000
CACHED_WORDS = 400_000
_EDGES = re.compile(rb"^([^0-9A-Za-z\x80-\xff]*)(.*?)([^0-9A-Za-z\x80-\xff]*)$", re.DOTALL)


def word_features(word: bytes) -> list[int]:
    """Buckets of a word: its letters in lower case, how they begin, the marks around
    it, and capitals."""
    before, core, after = _EDGES.match(word).groups()
    core_lower = core.lower()
    out = [zlib.crc32(core_lower) % BUCKETS]
    if len(core) > 4:
        out.append(zlib.crc32(b"\x02" + core_lower[:4]) % BUCKETS)
    if before or after:
        out.append(zlib.crc32(b"\x00" + before[:3] + b"\x00" + after[:3]) % BUCKETS)
    if len(core) > 1 and core.isupper():
        out.append(zlib.crc32(b"\x01") % BUCKETS)
    return out


def text_features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words of a text, each once."""
    found = {b for word in set((text or "").encode("utf-8").split()) for b in word_features(word)}
    return np.fromiter(sorted(found), np.int32, len(found))


@dataclass
class GradeModel:
    """``weights`` by bucket (only those not zero) and a threshold per grade above the lowest."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def scores(self, texts: list[str | None], cache: dict[bytes, tuple[int, ...]]) -> np.ndarray:
        """Sum of the weights a text's words have.  ``cache`` keeps words between calls."""
        out = np.zeros(len(texts))
        for n, text in enumerate(texts):
            found: set[int] = set()
            for word in set((text or "").encode("utf-8").split()):
                weighted = cache.get(word)
                if weighted is None:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    weighted = cache[word] = tuple(b for b in word_features(word) if b in self.weights)
                if weighted:
                    found.update(weighted)
            out[n] = sum(self.weights[b] for b in sorted(found))
        return out

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1, a column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -60, 60)))


def fit(features: list[np.ndarray], grades: np.ndarray, sparsity: float = 2e-4, rounds: int = 150) -> GradeModel:
    """Fit by accelerated proximal gradient steps on the mean log-likelihood.

    ``sparsity`` is the L1 penalty.  Buckets met in fewer than MIN_TEXTS texts
    stay at zero.  Grades count from 0, as places in GRADES.
    """
    levels = len(GRADES)
    texts, counts = len(features), np.zeros(BUCKETS, np.int64)
    for f in features:
        counts[f] += 1  # a text has each bucket once
    used = np.flatnonzero(counts >= MIN_TEXTS)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    blocks = []  # texts by number and the places of their buckets, in blocks that keep memory low
    for at in range(0, texts, BLOCK_TEXTS):
        columns = [c[c >= 0] for c in (place[f] for f in features[at:at + BLOCK_TEXTS])]
        rows = np.repeat(np.arange(at, at + len(columns), dtype=np.int32), [len(c) for c in columns])
        blocks.append((rows, np.concatenate(columns)))
    at_least = grades[:, None] >= np.arange(1, levels)
    thresholds = -np.linspace(1, 0.5, levels - 1)
    # Scaling by document frequency keeps frequent words from setting the pace for all.
    pace = 1 / np.sqrt(counts[used] / texts + 1e-3)
    weights = np.zeros(len(used))
    ahead, momentum, step = weights.copy(), 1.0, 0.5
    squares = np.full(len(used), 1e-8)
    for _ in range(rounds):
        score = np.zeros(texts)
        for rows, columns in blocks:
            score += np.bincount(rows, ahead[columns], texts)
        tails = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -60, 60)))
        # P(grade = k) is a difference of neighbouring tails; this is the slope of its log.
        upper = np.hstack([np.ones((texts, 1)), tails])[np.arange(texts), grades]
        lower = np.hstack([tails, np.zeros((texts, 1))])[np.arange(texts), grades]
        pull = (1 - upper - lower) / texts
        slope = np.zeros(len(used))
        for rows, columns in blocks:
            slope += np.bincount(columns, pull[rows], len(used))
        squares = 0.9 * squares + 0.1 * slope ** 2
        rate = step * np.minimum(pace, 1 / np.sqrt(squares))
        moved = ahead + rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + min(0.9, (momentum - 1) / following) * (new - weights)
        weights, momentum = new, following
        thresholds = thresholds + 2.0 * (tails - at_least).mean(axis=0)
        thresholds = np.maximum.accumulate(thresholds)
    kept = weights != 0
    return GradeModel(dict(zip(used[kept].tolist(), weights[kept].tolist())), thresholds)


def learn_grades(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> GradeModel | None:
    """Fit a model on the texts of at most ``most`` labelled documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; toxic texts have the
    lowest grade, those of no quality the next.  Labels with nulls are left out,
    of several for a document the lowest counts.  The sample is the same each
    time: the documents with the least hash of their id.  None without labels.
    """
    rated = (labels.where("doc_id is not null and quality is not null and toxic is not null")
             .groupBy("doc_id").agg(F.min(F.when(F.col("toxic") > 0, 0).when(F.col("quality") <= 0, 1).otherwise(2)).alias("grade"))
             .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = (docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
              .select("doc_id", "grade", _features("text").alias("features"))
              .groupBy("doc_id").agg(F.min("grade").alias("grade"), F.min("features").alias("features"))
              .orderBy("doc_id").collect())
    if not sample:
        return None
    return fit([np.frombuffer(r.features, np.int32) for r in sample], np.array([r.grade for r in sample]))


@arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()).tobytes() for t in texts], pa.binary())


def grade_documents(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    """One row per document: the row itself as ``doc``, ``expected_grade`` (0 to 2),
    ``p_not_toxic`` and ``p_good``, the chances of at least the second and third grade.

    Null and empty texts are graded by the thresholds alone.  Without a model the
    three are null.  The columns of ``docs`` stay inside ``doc``.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text")
    if model is None:
        nothing = F.lit(None).cast("double")
        return rows.select("doc", *[nothing.alias(c) for c in ("expected_grade", "p_not_toxic", "p_good")])
    cache: dict[bytes, tuple[int, ...]] = {}

    @arrow_udf(StructType([StructField(c, DoubleType()) for c in ("p_not_toxic", "p_good")]))
    def tails(texts: pa.Array) -> pa.Array:
        out = model.tails(model.scores([t.as_py() for t in texts], cache))
        return pa.StructArray.from_arrays([pa.array(c) for c in out.T], names=["p_not_toxic", "p_good"])

    return (rows.select("doc", tails("text").alias("p"))
            .select("doc", (F.col("p.p_not_toxic") + F.col("p.p_good")).alias("expected_grade"), "p.*"))


def is_selected(least: float = 0.5) -> Column:
    """Graded rows that are more likely good than not; all rows when there was no model."""
    return F.coalesce(F.col("p_good") >= least, F.lit(True))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labels`` selects, as they were."""
    return grade_documents(docs, learn_grades(docs, labels)).where(is_selected()).select("doc.*")


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, tail probabilities and selection for the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    model = learn_grades(docs, read_table(spark, sf_dir, "labels"))
    return grade_documents(docs, model).select("doc.doc_id", "expected_grade", "p_not_toxic", "p_good",
                                               is_selected().alias("kept"))
