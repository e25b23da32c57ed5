"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from contrail.llm import (components, mixing, near_copies, quality_model, quality_rules, token_rollups, vector_search, warc)
from contrail.llm.subwords import vocabulary_path

# "row_id", "n_words" and "p_good" are names the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_id string, n_words int, p_good int"


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ta", "lo", "mi", "er", "un"], k=pick.randint(1, 5))) for _ in range(words))


def odd_rows() -> list[tuple]:
    texts = [None, "", " \n\t", "word", prose(1), prose(1), prose(2), prose(3, 30_000), "a b c " * 40, "É! " * 60, "x\x0by z\x85w"]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", 1, "r", 5, 6) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, prose(5), None, None, None, None, None, None), (None,) * 8]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


# -- quality rules

def test_measurements_equal_a_plain_count():
    text = "a b c a b c\n\nx  y\na b c a b c\n \nx  y\nÉa #$ b"
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    got = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
    assert (got["n_words"], got["word_chars"], got["n_symbols"]) == (len(words), sum(map(len, words)), 2)
    assert (got["n_dup_lines"], got["n_repeat_words"]) == (2, len(inside))


def test_only_ascii_white_space_separates_words():
    assert quality_rules.measure("x\x0by z\x85w\x1cv")[:2] == (2, 8)


def test_ledger_has_all_rows_and_policies_read_its_bits(odd_docs, no_docs):
    ledger = quality_rules.rule_ledger(odd_docs)
    rows = ledger.collect()
    assert len(rows) == len(odd_rows())
    assert all(r.failed_rules & 1 == (r.n_words < 50) for r in rows)
    kept = quality_rules.keep_passing(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, None}
    assert quality_rules.keep_passing(no_docs).count() == 0
    assert quality_rules.rule_costs(quality_rules.rule_ledger(no_docs), quality_rules.STRICT).count() == 0


def test_long_texts_need_distinct_words_too(spark):
    # Made-up junk: a hundred words, shuffled.
    pick = random.Random(0)
    rows = [(n, " ".join(f"w{pick.randrange(100)}" for _ in range(n))) for n in (999, 1000, 5000)] + [(1, prose(3, 5000))]
    bit = 1 << list(quality_rules.RULES).index("few_distinct_words")
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc.doc_id for r in ledger.collect() if r.failed_rules & bit} == {999, 1000, 5000}


def test_rule_costs_equal_dropping_each_rule(odd_docs):
    bits = [r.failed_rules for r in quality_rules.rule_ledger(odd_docs).collect()]
    costs = {r.rule: r for r in quality_rules.rule_costs(quality_rules.rule_ledger(odd_docs), quality_rules.STRICT).collect()}
    full = quality_rules.STRICT.mask
    for n, rule in enumerate(quality_rules.RULES):
        assert costs[rule].failed == sum(b >> n & 1 for b in bits)
        assert costs[rule].only_by_it == sum(bool(b & full) and not b & full & ~(1 << n) for b in bits)


# -- quality model

def rated(spark, n: int):
    """Made-up texts: toxic ones hold a word of their own, poor ones marks."""
    rows, labels = [], []
    for i in range(n):
        text = prose(i, 60)
        if i % 5 == 0:
            text += " vilething"
        elif i % 5 == 1:
            text = text.replace(" ", "%% ")
        rows.append((i, text, "en", "web", 1, "r", 1, 1))
        labels.append((i, int(i % 5 != 1), int(i % 5 == 0)))
    return spark.createDataFrame(rows, DOCS), labels


def test_grades_hold_on_texts_kept_from_training(spark):
    docs, labels = rated(spark, 500)
    known = spark.createDataFrame([*labels[:300], (1, None, 0), (None, 1, 0), labels[0]], "doc_id long, quality int, toxic int")
    model = quality_model.learn_grades(docs, known)
    graded = {r.doc.doc_id: r for r in quality_model.grade_documents(docs, model).collect()}
    right = [(graded[i].p_good >= 0.5) == (i % 5 > 1) for i in range(300, 500)]
    assert np.mean(right) > 0.95
    assert all(r.p_good <= r.p_not_toxic for r in graded.values())
    assert np.mean([graded[i].expected_grade for i in range(300, 500, 5)]) < np.mean([graded[i].expected_grade for i in range(301, 500, 5)])


def test_without_ratings_all_documents_stay(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality_model.keep_good(odd_docs, none)
    assert kept.columns == odd_docs.columns and kept.count() == len(odd_rows())
    assert quality_model.keep_good(no_docs, none).count() == 0


def test_odd_texts_are_graded(spark, odd_docs):
    docs, labels = rated(spark, 100)
    model = quality_model.learn_grades(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert quality_model.grade_documents(odd_docs, model).where("p_good between 0 and 1").count() == len(odd_rows())


# -- near copies

def roots(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {n: find(n) for n in nodes}


def test_some_table_ignores_any_two_bits():
    masks = near_copies.table_masks()
    assert len(masks) == 7
    for i, j in itertools.combinations(range(64), 2):
        assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_fingerprint_equals_a_bit_by_bit_vote():
    import xxhash

    for text in [prose(1), "One TWO", "One two three four one two three", "É é x"]:
        words = text.translate({c: c + 32 for c in range(65, 91)}).split(" ")
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_copies.fingerprint(text) & (1 << 64) - 1 == expected
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0


def test_links_connect_what_brute_force_connects(spark):
    pick = random.Random(3)
    values = {0, -1, 1 << 62}
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(12):  # chains that wander off bit by bit
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(pick.randint(1, 3)):
                value ^= 1 << pick.randrange(64)
    values = sorted(v - (1 << 64) if v >> 63 and v > 0 else v for v in values)
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    links = near_copies.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert all(apart(r.a, r.b) <= 2 for r in links.collect())
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    expected = roots([(a, b) for a, b in itertools.combinations(values, 2) if apart(a, b) <= 2], values)
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_long_chains(spark):
    pick = random.Random(5)
    names = pick.sample(range(1000), 120)
    links = list(zip(names[:80], names[1:80])) + [(n, names[90]) for n in names[90:]]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = roots(links, {n for e in links for n in e})
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != r}


def test_one_row_of_each_component_stays(odd_docs, no_docs):
    kept = near_copies.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i))
    assert ids == [0, 3, 4, 6, 7, 8, 9, 10, None]  # 0-2 and the empty row are blank, 5 and two rows copy 4
    assert near_copies.keep_one_of_each(no_docs).count() == 0


# -- vector search

def brute_force(rows, k=5):
    rows = sorted({(i, tuple(v)) for i, v in rows if i is not None and v is not None})
    out = set()
    for q, query in rows:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    rows = [(i, (pick.normal(size=8) * 40).astype(int).tolist()) for i in range(300)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(30)] + [rows[5], rows[50], (None, [1] * 8), (7000, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    for sizes in ((1000, 1000), (40, 3)):
        got = vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), 5, *sizes)
        assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_search_with_few_or_no_candidates(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3]), (50, [0, 5, 9])], "vec_id long, terms array<long>")
    got = {tuple(r) for r in vector_search.search(few, few.where("vec_id % 50 = 0")).collect()}
    assert got == {(0, 1, 50, 10), (0, 2, 1, 3), (50, 1, 0, 10), (50, 2, 1, 0)}
    assert vector_search.search(few.limit(0), few.limit(0)).count() == 0


def test_vectors_with_bad_components_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [None, 1.0]), (4, None), (5, [float("-inf")]), (6, [])]
    got = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.terms for r in got} == {1: [128, -1], 6: []}


# -- mixing

def test_raking_meets_all_targets(spark):
    pick = random.Random(2)
    cells = spark.createDataFrame([(s, l, t, pick.randint(1, 1000)) for s in "abcd" for l in "xy" for t in "pq"],
                                  "source string, lang string, topic string, tokens long")
    shares = {"source": {"a": 1, "b": 1, "c": 2, "d": 4}, "lang": {"x": 3, "y": 1, "absent": 5}, "topic": {"p": 1, "q": 1}}
    targets = {d: spark.createDataFrame(list(s.items()), f"{d} string, share double") for d, s in
               ((d, {k: float(v) for k, v in s.items()}) for d, s in shares.items())}
    rows = mixing.rake(cells, targets, 0.3).collect()
    total, taken = sum(r.tokens for r in rows), sum(r.tokens * r.probability for r in rows)
    assert all(0 <= r.probability <= 1 for r in rows)
    for d, wanted in shares.items():
        present = {k: v for k, v in wanted.items() if k != "absent"}
        for value, share in present.items():
            got = sum(r.tokens * r.probability for r in rows if r[d] == value) / taken
            assert got == pytest.approx(share / sum(present.values()), rel=0.005)
    assert taken == pytest.approx(0.3 * total, rel=0.01)


def test_the_sample_has_its_target_shares_though_few_tokens_can_give_them(spark):
    # Made-up corpus: a source with a tenth of the documents is to give a quarter of the tokens.
    rows = [(i, prose(i, 40) + ("" if i % 7 else "?"), "en" if i % 3 else "de", "big" if i % 10 else "small", 1, "r", 1, 1)
            for i in range(8000)]
    share = lambda d, **s: spark.createDataFrame([(k, float(v)) for k, v in s.items()], f"{d} string, share double")
    wanted = {"source": {"big": 3, "small": 1}, "lang": {"en": 1, "de": 1}, "topic": {"prose": 3, "questions": 1}}
    taken = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {d: share(d, **s) for d, s in wanted.items()}, 0.9).collect()
    total = sum(r.tokens for r in taken)
    assert total > 0.1 * 8000 * 40
    for d, shares in wanted.items():
        for value, s in shares.items():
            assert sum(r.tokens for r in taken if r[d] == value) / total == pytest.approx(s / sum(shares.values()), abs=0.03)


def test_targets_that_contradict_each_other_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 3)
    cells = spark.createDataFrame([("a", "x", "p", 5), ("b", "y", "p", 5)], "source string, lang string, topic string, tokens long")
    share = lambda d, *s: spark.createDataFrame(s, f"{d} string, share double")
    with pytest.raises(ValueError, match="contradict"):
        mixing.rake(cells, {"source": share("source", ("a", 1.0), ("b", 3.0)), "lang": share("lang", ("x", 1.0), ("y", 1.0))})


def test_mixing_takes_about_the_wanted_tokens(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 50), "en" if i % 3 else "de", f"s{i % 7 // 4}", 1, "r", 1, 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.mix_sources(docs, keep_tokens=0.5)
    assert taken.select("doc.*").columns == docs.columns
    assert 850 < taken.count() < 1150
    assert sorted(r.doc_id for r in taken.select("doc.doc_id").collect()) == sorted(r.doc_id for r in mixing.mix_sources(docs, keep_tokens=0.5).select("doc.doc_id").collect())
    assert mixing.mix_sources(odd_docs, keep_tokens=1.0, power=1.0).count() == len(odd_rows())
    assert mixing.mix_sources(no_docs).count() == 0


# -- token totals

def test_rollup_follows_inserts_deletes_and_revisions(spark, tmp_dir):
    counts = lambda rows: spark.createDataFrame([(s, l, "v1", t) for s, l, t in rows], "source string, lang string, tokenizer string, tokens long")
    commit = lambda name, **changes: token_rollups.commit_batch(spark, tmp_dir, name, token_rollups.signed_changes(**changes))
    read = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollups.totals(spark, tmp_dir).collect()}
    assert read() == {}
    assert commit("1", added=counts([("a", "en", 5), ("a", "en", 7), (None, None, 3)]))
    assert not commit("1", added=counts([("a", "en", 5)]))
    assert read() == {("a", "en"): (2, 12), (None, None): (1, 3)}
    assert commit("2", added=counts([("a", "en", 6)]), removed=counts([("a", "en", 5), (None, None, 3)]))
    assert read() == {("a", "en"): (2, 13)}
    assert commit("3", added=counts([]))
    assert read() == {("a", "en"): (2, 13)}
    with pytest.raises(ValueError):
        commit("../3", added=counts([]))


def test_tokens_of_odd_texts_are_counted(odd_docs):
    counted = token_rollups.count_tokens(odd_docs, vocabulary_path(), "v1")
    assert counted.count() == len(odd_rows())
    assert counted.where("tokens = 0").count() == 4


# -- WARC

PAGES = "page_id long, url string, html string, digest string, payload int"


def test_archives_give_back_all_pages(spark, tmp_dir):
    pages = [(5, "http://a/ b\n", "<p>é</p>", "x", 1), (2, None, "same", "x", 1), (9, "http://c", "same", "x", 1), (1, "http://d", None, "x", 1),
             (3, "http://e", "", "x", 1), (9, "http://c", "same", "x", 1), (2, None, "same", "x", 1), (None, "http://f", "same", None, None),
             (None, None, "alone", None, None), (7, "http://g", "long " * 50_000, "x", 1)]
    warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), tmp_dir, max_file_bytes=500)
    rows = warc.read_archives(spark, tmp_dir).collect()
    assert len(rows) == len(pages)
    assert sorted((r.page_id or 0, r.payload_bytes) for r in rows) == sorted((p[0] or 0, len((p[2] or "").encode())) for p in pages)
    same = [(r.page_id, r.record_type, r.refers_to) for r in rows if r.payload_bytes == 4]
    assert sorted(same, key=str) == sorted([(2, "response", None), (2, "revisit", 2), (9, "revisit", 2), (9, "revisit", 2), (None, "revisit", 2)], key=str)
    assert {(r.page_id, r.record_type) for r in rows if not r.payload_bytes} == {(1, "response"), (3, "revisit")}
    assert [r.payload.decode() for r in rows if r.page_id in (5,)] == ["<p>é</p>"]
    assert {r.url for r in rows if r.page_id == 5} == {"http://a/%20b%0A"}


def test_archives_come_out_the_same_each_time(spark, tmp_dir):
    pages = spark.createDataFrame([(i, f"http://{i}", f"text {i % 4}", "x", 1) for i in range(40)], PAGES)
    read = lambda d: [tuple(r) for r in spark.read.format("binaryFile").load(f"{d}/pages-*").selectExpr("substring_index(path, '/', -1)", "sha1(content)").orderBy("path").collect()]
    outputs = []
    for name in "ab":
        os.makedirs(f"{tmp_dir}/{name}")
        warc.write_archives(pages, f"{tmp_dir}/{name}", max_file_bytes=2000)
        outputs.append(read(f"{tmp_dir}/{name}"))
    assert outputs[0] == outputs[1] and len(outputs[0]) > 1


def test_short_payloads_are_never_revisits(spark, tmp_dir):
    warc.write_archives(spark.createDataFrame([(i, None, "abc", None, None) for i in range(3)], PAGES), tmp_dir, min_revisit_bytes=4)
    assert warc.read_archives(spark, tmp_dir).where("record_type = 'response'").count() == 3


def test_no_pages_give_no_archives(spark, tmp_dir):
    assert warc.write_archives(spark.createDataFrame([], PAGES), tmp_dir).count() == 0
    assert warc.read_archives(spark, tmp_dir).count() == 0
