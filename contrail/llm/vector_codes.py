"""Short codes for vectors: each part of a vector is replaced by the number of the
nearest entry of that part's codebook.

Codebooks are learnt by ball k-means.  The points held by an entry form a ball.  Only
entries within twice its radius can be nearer to a point of the ball; a point whose
distance to its own entry is under half the way to the closest of these neighbours is
in the ball's stable core and stays.  The others lie in rings around the core, and a
point is compared with the neighbours that its ring reaches, no more.  All numbers are
whole, so distances, ties and sums are exact on any number of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.sources.tables import new_output_dir, read_table

PARTS = 16
ENTRIES = 64  # at most 256, as a code takes one byte
ROUNDS = 2
SCALE = 256
# Larger scaled components could overflow squared distances.
LARGEST = 1 << 24


def nearest_entries(points: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry for each point, ties to the lower number.

    ``held`` names the entry whose ball each point was in.  Any will do for right
    results; the nearer it is, the fewer distances are computed.
    """
    own = ((points - entries[held]) ** 2).sum(axis=1)
    best = own * len(entries) + held  # compares by distance, then by number
    members = np.argsort(held, kind="stable")
    balls, starts = np.unique(held[members], return_index=True)
    for entry, inside in zip(balls, np.split(members, starts[1:])):
        apart = ((entries - entries[entry]) ** 2).sum(axis=1)
        neighbours = np.flatnonzero(apart <= 4 * own[inside].max())
        neighbours = neighbours[neighbours != entry]
        neighbours = neighbours[np.argsort(apart[neighbours], kind="stable")]
        reached = np.searchsorted(apart[neighbours], 4 * own[inside], side="right")
        outside_core = reached > 0
        moving, reached = inside[outside_core], reached[outside_core]
        if len(moving):
            first = np.cumsum(reached) - reached
            candidates = neighbours[np.arange(reached.sum()) - np.repeat(first, reached)]
            distances = ((points[np.repeat(moving, reached)] - entries[candidates]) ** 2).sum(axis=1)
            best[moving] = np.minimum(best[moving], np.minimum.reduceat(distances * len(entries) + candidates, first))
    return best % len(entries), best // len(entries)


def _matrix(terms: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as whole numbers: rows, parts, positions."""
    values = terms.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a vector component is {LARGEST} or more after scaling")
    return values.reshape(len(terms), parts, -1)


def assign(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with their ``code``, a byte for each part, and ``error`` under ``codebooks``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["terms"], len(codebooks))
            before = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(points.shape[:2])
            codes, errors = np.empty_like(before), np.zeros(len(points), np.int64)
            for part, entries in enumerate(codebooks):
                codes[:, part], distances = nearest_entries(points[:, part], entries, before[:, part].astype(np.int64))
                errors += distances
            yield pa.record_batch([batch["row"], batch["terms"], pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(errors)], names=["row", "terms", "code", "error"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, terms array<int>, code binary, error long"
    return rows.select("row", "terms", "code").mapInArrow(encode, schema)


def entry_sums(coded: DataFrame, entries: int) -> DataFrame:
    """``total`` and ``points`` by ``part``, ``entry`` and ``position``, over all vectors."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = counts = None
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), -1)
            points = _matrix(batch["terms"], codes.shape[1])
            if totals is None:
                totals = np.zeros((codes.shape[1], entries, points.shape[2]), np.int64)
                counts = np.zeros(totals.shape[:2], np.int64)
            for part in range(codes.shape[1]):
                np.add.at(totals[part], codes[:, part], points[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
        if totals is not None:
            part, entry = np.nonzero(counts)
            width = totals.shape[2]
            yield pa.record_batch([pa.array(np.repeat(part, width)), pa.array(np.repeat(entry, width)),
                                   pa.array(np.tile(np.arange(width), len(part))), pa.array(totals[part, entry].ravel()),
                                   pa.array(np.repeat(counts[part, entry], width))],
                                  names=["part", "entry", "position", "total", "points"])

    sums = coded.select("terms", "code").mapInArrow(fold, "part long, entry long, position long, total long, points long")
    return sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("points").alias("points"))


def compress_vectors(vectors: DataFrame, columns: list[str], parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``), and the codebooks.

    The first has ``columns`` as struct ``row``, ``code`` (a byte for each part) and
    ``error``, the squared distance between the scaled vector and what its code
    stands for.  The codebooks are whole numbers by part, entry and position: they
    start as the vectors with the smallest ids and take ``rounds`` rounds over all
    vectors, each written to the shared folder.

    Vectors that are null or have null or non-finite components are left out.  Shorter
    vectors count as ending in zeros, up to a length that the parts divide.  Repeated
    rows each count; null ids come last.  Fewer vectors than ``entries`` make smaller
    codebooks, none at all empty ones.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("int"))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    rows = kept.select(F.struct(*columns).alias("row"), F.col("vec_id").alias("id"),
                       F.concat(scaled, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding"))).alias("terms"),
                       F.lit(bytes(parts)).alias("code"))
    first = rows.orderBy(F.asc_nulls_last("id"), "terms").select("terms").limit(entries).collect()
    codebooks = np.array([r.terms for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    folder = new_output_dir(spark, "vector-codes")
    for n in range(rounds + 1):
        assign(rows, codebooks).write.parquet(f"{folder}/round-{n}")
        rows = spark.read.parquet(f"{folder}/round-{n}")
        if n < rounds:
            for s in entry_sums(rows, len(first)).collect():  # at most one number for each of the codebooks
                codebooks[s.part, s.entry, s.position] = s.total // s.points
    return rows.select("row", "code", "error"), codebooks


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes and errors for the whole ``embeddings`` table, with the error summed by label."""
    rows, codebooks = compress_vectors(read_table(spark, sf_dir, "embeddings"), ["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = rows.select("row.*", F.lower(F.hex("code")).alias("code"), "error")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
