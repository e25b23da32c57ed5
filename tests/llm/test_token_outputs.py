"""Subword ids, token files and packing: exact round trips over texts made up here."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from contrail.llm import packing, token_files
from contrail.llm.subwords import ChunkEncoder, encoder, vocabulary_path

TEXTS = ["The quick fox. The QUICK fox!! don't it's", None, "", "  \n\t ", "élan Größe ñandú, über%%% ÀÉ", "a b c é",
         "x <|endoftext|> y", "word " * 5000, "1234 12ab ab12 #$% 'tis ''", "ΑΣ ΟΔΟΣ. İstanbul", "The quick fox. The QUICK fox!! don't it's"]
SCHEMA = "doc_id long, ids string, text string, start int"


def whole(text: str | None) -> list[int]:
    return encoder(vocabulary_path())._tokenizer.encode(text or "", add_special_tokens=False).ids


def rows():
    return [(i * 7 % 11, "clash", t, 1) for i, t in enumerate(TEXTS)] + [(None, None, None, None), (3, "x", "again", 2)]


@pytest.mark.parametrize("text", TEXTS)
def test_chunked_ids_equal_those_of_the_whole_text(text):
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == whole(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeTHdsßéÉñ'.,!%-_0 9\n\t \x1ć"), st.characters(exclude_categories=["Cs"]))))
def test_chunked_ids_equal_whole_ids_for_any_text(text):
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == whole(text)


def test_a_full_cache_changes_nothing():
    small = ChunkEncoder(vocabulary_path(), capacity=3)
    for text in ["one two three four", "four five, one", "six seven one, two", "one two three four"]:
        assert np.frombuffer(small.encode(text), "<u4").tolist() == whole(text)


def test_token_files_give_back_all_ids_in_order(spark, tmp_dir):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    files = token_files.write_token_files(docs, tmp_dir, vocabulary_path(), max_file_tokens=40)
    assert files.count() > 1
    got = sorted(token_files.read_token_files(spark, tmp_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows() if r[0] is not None)]
    expected = sorted((r[0] is not None, r[0] or 0, tuple(whole(r[2]) + [2])) for r in rows())
    assert sorted((r.doc_id is not None, r.doc_id or 0, tuple(np.frombuffer(r.ids, "<u4"))) for r in got) == expected
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()


def test_a_reader_unpacks_only_wanted_documents(tmp_dir):
    out = token_files.TokenFile(tmp_dir, "a.zst")
    for i in range(5):
        out.add(i, struct.pack("<3I", i, i + 1, 2))
    out.commit()
    with open(f"{tmp_dir}/a.zst", "r+b") as f:  # damage the first frame: others stay readable
        f.seek(9)
        f.write(b"\xff\xff\xff")
    assert token_files.read_documents(tmp_dir, "a.zst", {3})[3].tolist() == [3, 4, 2]
    with pytest.raises(Exception):
        token_files.read_documents(tmp_dir, "a.zst", {0})


def test_an_empty_table_gives_no_files(spark, tmp_dir):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_files.write_token_files(docs, tmp_dir, vocabulary_path()).count() == 0
    assert token_files.read_token_files(spark, tmp_dir).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 5000), max_size=60))
def test_windows_are_full_and_hold_every_id_once(lengths):
    windows, rest = packing.pack_pool([(n, i, 0) for i, n in enumerate(lengths)])
    assert all(sum(p[0] for p in pieces) == context for context, pieces in windows)
    assert sum(p[0] for p in rest) < 2048
    seen = sorted((doc, start, n) for n, doc, start in [p for _, w in windows for p in w] + rest)
    at = dict.fromkeys(range(len(lengths)), 0)
    for doc, start, n in seen:
        assert start == at[doc]
        at[doc] += n
    assert [at[i] for i in range(len(lengths))] == lengths


def test_step_groups_hold_about_as_many_tokens():
    windows, _ = packing.pack_pool([(n, i, 0) for i, n in enumerate(range(1, 900))])
    loads: dict[int, int] = {}
    for (context, _), step in zip(windows, packing.balanced_steps(windows)):
        loads[step] = loads.get(step, 0) + context
    assert max(loads.values()) - min(loads.values()) <= 2048


def test_packed_pieces_hold_the_documents_ids(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(2)
    got = packing.pack_documents(docs, vocabulary_path(), pool_tokens=3000).collect()
    by_doc: dict = {}
    for r in sorted(got, key=lambda r: r.start):
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    texts = [(r[0], whole(r[2]) + [1]) for r in rows()]
    assert len(by_doc) == len({(d, len(i)) for d, i in texts})
    for doc_id, ids in texts:
        assert b"".join(r.ids for r in by_doc[doc_id, len(ids)]) == struct.pack(f"<{len(ids)}I", *ids)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 2048
    digests = packing.packed_pieces(docs)
    assert "ids" not in digests.columns
    assert sorted(r.ids_crc32 for r in digests.collect())[0] >= 0 and zlib.crc32(b"") == 0


def test_the_pipeline_ends_in_sequences_of_token_ids(spark, tmp_dir):
    got = corpus_pipeline.pack_sequences(spark, spark.createDataFrame([(1, "one two three")], "doc_id long, text string"), tmp_dir).collect()
    ids = whole("one two three") + [1]
    assert [(r.ids, r.ids_crc32) for r in got] == [(data := struct.pack(f"<{len(ids)}I", *ids), zlib.crc32(data))]
