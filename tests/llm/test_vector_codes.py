"""Vector codes against plain k-means over whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from contrail.llm import vector_codes
from contrail.llm.vector_codes import compress_vectors, nearest_entries

# "code", "error" and "terms" are names the operator uses itself.
VECTORS = "vec_id long, embedding array<float>, label int, code string, error string, terms int"


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for n in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (apart(v[p], books[p][e]), e)) for p in range(parts)] for v in cut]
        if n < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    held = [v[p] for v, c in zip(cut, codes) if c[p] == e]
                    if held:
                        books[p][e] = [sum(x) // len(held) for x in zip(*held)]
    errors = [sum(apart(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return codes, errors, books


@pytest.mark.parametrize("spread", [2, 40])
def test_nearest_entries_equal_a_full_search(spread):
    pick = np.random.default_rng(spread)
    points, entries = pick.integers(-spread, spread, (500, 3)), pick.integers(-spread, spread, (20, 3))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    for held in (np.zeros(500, np.int64), pick.integers(0, 20, 500), distances.argmin(axis=1)):
        numbers, least = nearest_entries(points, entries, held)
        assert (numbers == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_codes_equal_plain_k_means(spark):
    pick = np.random.default_rng(1)
    # Many ties and repeats, as components take few values.
    values = (pick.integers(-6, 6, (300, 8)) / 256 + pick.choice([0, 0.001], (300, 8))).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 or None, "c", "e", 1) for i, v in enumerate(values)]
    scaled = [[math.floor(256 * x) for x in r[1]] for r in rows]
    coded, books = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), ["*"], parts=4, entries=16)
    codes, errors, expected = plain_codes(scaled, 4, 16, vector_codes.ROUNDS)
    got = {r.row.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert books.tolist() == expected


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.5, None]), (3, [nan, 1.0]), (4, [inf]), (5, [0.25, 0.5, 0.75]), (5, [0.25, 0.5, 0.75]),
            (6, []), (None, [0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    coded, books = compress_vectors(frame, ["vec_id"], parts=2)
    assert sorted((r.row.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (5, 0), (5, 0), (6, 0)]
    assert books.shape == (2, 4, 2)
    coded, books = compress_vectors(frame.where("vec_id < 5"), ["vec_id"])
    assert coded.count() == 0 and books.size == 0


def test_large_components_are_refused(spark):
    frame = spark.createDataFrame([(1, [70_000.0]), (2, [0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="after scaling"):
        compress_vectors(frame, ["vec_id"])


def test_errors_are_summed_by_label(spark, tmp_dir):
    pick = np.random.default_rng(2)
    rows = [(i, pick.normal(size=32).astype(np.float32).tolist(), i % 4 or None) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    table = vector_codes.vector_code_table(spark, tmp_dir).collect()
    labels = {r[0]: r[2] for r in rows}
    sums: dict = {}
    for r in table:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert len(table) == 200 and all(r.label_error == sums[labels[r.vec_id]] and len(r.code) == 32 for r in table)
