"""Exact top-k search by inner product over quantised vectors.

Each dimension is a query term whose posting list holds the candidates' values.
As in MaxScore, bounds on what a term can add split a query's terms: those with
the largest bounds are scored for all candidates of a shard, and the others only
for candidates that could still reach the best scores found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
HITS = "query_id long, vec_id long, score long"


def best_of_shard(query: np.ndarray, terms: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best candidates, ties to the smaller id.

    ``terms`` has a row for each dimension, ``ids`` ascend, and ``own`` is the id
    that takes no part.  All numbers are whole, so sums in doubles are exact.
    """
    n = len(ids)
    weights = query[:, None]
    ends = np.stack([terms.min(axis=1), terms.max(axis=1)], axis=1) * weights
    highest, lowest = ends.max(axis=1), ends.min(axis=1)
    order = np.argsort(lowest - highest, kind="stable")
    later = np.append(np.cumsum(highest[order][::-1])[::-1], 0)  # the most that terms from here on can add
    # The k-th best of a first few candidates is a floor for the k-th best of all.
    first = np.flatnonzero(ids[:4 * k + 64] != own)
    floor = np.sort(query @ terms[:, first])[-k] if len(first) >= k else -np.inf
    # Essential terms: without them no candidate could get above the floor.
    spread = np.cumsum((highest - lowest)[order][::-1])[::-1]
    essential = max(1, int(np.searchsorted(-spread, -(floor - lowest.sum()), side="right"))) if floor > -np.inf else len(order)
    essential = min(essential, len(order))
    scores = query[order[:essential]] @ terms[order[:essential]]
    at = np.flatnonzero((scores + later[essential] >= floor) & (ids != own))
    scores = scores[at]
    for begin in range(essential, len(order), 8):
        some = order[begin:begin + 8]
        scores = scores + query[some] @ terms[np.ix_(some, at)]
        fit = scores + later[min(begin + 8, len(order))] >= floor
        at, scores = at[fit], scores[fit]
    best = np.lexsort((ids[at], -scores))[:k]
    return at[best], scores[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS,
           query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``terms`` (whole numbers).  A row of the query's own
    vec_id is no candidate for it.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller vec_id, fewer candidates give fewer rows,
    and repeated rows count once.  Rows with a null id or vector take no part;
    shorter vectors count as ending in zeros.
    """
    vectors, queries = (df.where("vec_id is not null and terms is not null").select("vec_id", "terms") for df in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    # Every block of queries meets every shard once, as one pair of groups.
    place = lambda parts: F.pmod(F.xxhash64("vec_id", "terms"), F.lit(parts)).cast("int")
    left = vectors.select("*", place(shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = queries.select("*", place(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def hits(key: tuple, candidates: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(candidates) and len(asking):
            ids, terms = _matrix(candidates)
            query_ids, weights = _matrix(asking)
            wide = max(terms.shape[1], weights.shape[1])
            terms, weights = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (terms, weights))
            terms = np.ascontiguousarray(terms.T)
            for query_id, query in zip(query_ids, weights):
                at, scores = best_of_shard(query, terms, ids, query_id, k)
                found += zip([query_id] * len(at), ids[at].tolist(), scores.tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({c: pa.array(map(int, v), pa.int64()) for c, v in zip(("query_id", "vec_id", "score"), columns)})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(hits, HITS)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows of doubles; repeated rows once."""
    ids = rows["vec_id"].to_numpy()
    lists = rows["terms"].combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    order = np.lexsort((*out.T[:1], ids))
    ids, out = ids[order], out[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (out[1:] != out[:-1]).any(axis=1)
    return ids[new], out[new]


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``terms``: each component times 256, rounded down.  Vectors that are
    null or have null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("terms")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches in the whole ``embeddings`` table for every fiftieth vec_id."""
    vectors = quantised(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]))
    return search(vectors, vectors.where("vec_id % 50 = 0"))
