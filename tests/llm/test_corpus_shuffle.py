"""Shuffled shards hold every row once, in equal parts and a seeded order."""

from __future__ import annotations

from collections import Counter

import pytest

from contrail.llm.corpus_shuffle import sharded_documents, write_shuffled

# "shard", "slot" and "place" are names the operator uses itself.
DOCS = "doc_id long, text string, shard string, slot int, place array<int>"


def rows() -> list[tuple]:
    texts = [None, "", "a", "long " * 5000, "copy"]
    return [(i if i % 7 else None, texts[min(i % 9, 4)], "s", i, [i]) for i in range(1003)] + [(None,) * 5] * 3


def in_order(written) -> list[tuple]:
    return [(r.shard, r.slot, r.doc) for r in written.orderBy("shard", "slot").collect()]


@pytest.mark.parametrize("bucket_bytes", [20_000, 10 ** 9])
def test_shards_are_equal_and_whole(spark, tmp_dir, bucket_bytes):
    docs = spark.createDataFrame(rows(), DOCS)
    first = in_order(write_shuffled(docs.repartition(5), f"{tmp_dir}/a", bucket_bytes=bucket_bytes))
    sizes = Counter(shard for shard, _, _ in first)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert [slot for _, slot, _ in first] == [slot for shard in range(8) for slot in range(sizes[shard])]
    assert Counter(map(repr, (tuple(d) for _, _, d in first))) == Counter(map(repr, rows()))
    assert first == in_order(write_shuffled(docs.repartition(2), f"{tmp_dir}/b", bucket_bytes=bucket_bytes))
    assert first != in_order(write_shuffled(docs, f"{tmp_dir}/c", seed=1, bucket_bytes=bucket_bytes))


def test_order_is_random(spark, tmp_dir):
    docs = spark.range(4000).select("id")
    order = [r[2].id for r in in_order(write_shuffled(docs, f"{tmp_dir}/a", bucket_bytes=500))]
    # Neighbours in the shuffled order are neighbours in the table about once in 2,000.
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 12
    assert 0.45 < sum(a < b for a, b in zip(order, order[1:])) / 4000 < 0.55


def test_few_or_no_rows(spark, tmp_dir):
    assert write_shuffled(spark.createDataFrame([], DOCS), f"{tmp_dir}/a").count() == 0
    assert [(s, n) for s, n, _ in in_order(write_shuffled(spark.range(3), f"{tmp_dir}/b"))] == [(0, 0), (2, 0), (5, 0)]


def test_written_documents_are_described(spark, tmp_dir):
    from zlib import crc32

    texts = [None, "", "é日"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: (r["size"], r.text_crc32) for r in sharded_documents(spark, tmp_dir).collect()}
    assert got == {i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in enumerate(texts)}
