"""The attention model against plain counts, finite differences and held-out texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import attention_model as am
from contrail.llm.subwords import encoder, vocabulary_path

ROWS = "doc_id long, text string, held_out boolean, n long, word string"


def topical(seed: int, words: int) -> str:
    """Words from one of three made-up vocabularies, so that context tells a lot."""
    pick = random.Random(seed)
    some = [["river", "boat", "water", "fish"], ["sum", "number", "count", "prime"], ["king", "crown", "throne", "sword"]][seed % 3]
    return " ".join(pick.choice(some) for _ in range(words))


def test_slopes_equal_finite_differences():
    draw = np.random.default_rng(0)
    model = am.new_model(draw.integers(1, 9, 600))
    w = model.weights = {n: a.astype(np.float64) for n, a in model.weights.items()}
    read = draw.integers(0, 600, (3, am.WINDOW))
    wanted = draw.integers(-1, 600, (3, am.STEP))
    wanted[0, 0] = 599

    def loss():
        return -model.log_chances(read, wanted)[wanted >= 0].mean()

    slopes = model.slopes(read, wanted)
    for name, at in [("q", (1, 2)), ("k", (0, 3)), ("v", (4, 4)), ("class", (7, 2)), ("class_bias", (9,)), ("own", (599, 3)),
                     ("own_bias", (599,)), ("read", (read[0, 5], 1)), ("read", (read[1, 100], 2))]:
        w[name][at] += 1e-4
        up = loss()
        w[name][at] -= 2e-4
        down = loss()
        w[name][at] += 1e-4
        assert slopes[name][at] == pytest.approx((up - down) / 2e-4, rel=1e-2, abs=1e-6)


@pytest.mark.parametrize("length", [1, 2, 23, 24, 25, 47, 48, 49, 119, 120, 121, 200, 500])
def test_windows_score_each_token_once_after_those_before_it(length):
    ids = np.arange(length)
    read, wanted = am.windows_of(ids)
    assert wanted[wanted >= 0].tolist() == ids.tolist()
    before = read[:, -am.STEP:][wanted >= 0]
    assert before.tolist() == ids.tolist()  # each is read as its number + 1


def test_each_scored_token_sees_at_least_17_before_it():
    read, wanted = am.windows_of(np.arange(500))
    for window, targets in zip(read, wanted):
        for place, target in enumerate(targets):
            seen = window[:am.WINDOW - am.STEP + place + 1]
            assert target < 0 or np.count_nonzero(seen) >= min(target, 17)


def test_chances_of_all_subwords_add_up_to_one():
    counts = np.random.default_rng(1).integers(0, 5, 900)
    model = am.new_model(counts)
    read = np.random.default_rng(2).integers(0, 500, (1, am.WINDOW))
    total = 0.0
    for number in model.numbers:
        wanted = np.full((1, am.STEP), -1)
        wanted[0, 50] = number
        total += np.exp(model.log_chances(read, wanted)[0, 50])
    assert total == pytest.approx(1, abs=1e-4)


def test_subwords_inside_a_word_are_read():
    # Made-up words that begin and end alike.
    words = ["xqzwvkjxq", "xqbbgfpxq"]
    known = encoder(vocabulary_path())
    got = am.subword_lists([*(w.encode() for w in words), am.END], vocabulary_path()).to_pylist()
    assert got == [*(known._tokenizer.encode(w, add_special_tokens=False).ids for w in words), [known.size]]
    assert all(len(ids) > 2 for ids in got[:2])


def test_scores_equal_plain_counts_and_context_helps(spark):
    rows = [(i, topical(i, 60), i % 5 == 1, 1, "x") for i in range(150)]
    rows += [(200, None, False, 1, "x"), (201, " \n", True, 1, "x"), (202, "Unheard Of", True, None, None), (None, "KING king", False, None, None),
             rows[3], (203, topical(4, 9000), True, 1, "x")]
    got = am.score_texts(spark.createDataFrame(rows, ROWS).repartition(3), vocabulary_path(), block_bytes=4000).collect()
    counts = Counter(w for r in rows if not r[2] for w in [*(r[1] or "").lower().split(), None])
    total, norm = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, held_out, *_ in rows:
        tokens = [*(text or "").lower().split(), None]
        expected.append((doc_id or -1, held_out, len(tokens), sum(counts[t] > 0 for t in tokens), total,
                         round(sum(math.log10((counts[t] + 0.5) / norm) for t in tokens), 6)))
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in got) == sorted(expected)
    assert all(r.score < 0 for r in got)
    held = [r for r in got if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_every_training_text_is_learnt_from(spark, tmp_dir):
    rows = [(i, f"text {i}", i % 5 == 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    blocks = sorted({r.block for r in docs.mapInArrow(lambda b: am._number_words(b, tmp_dir, vocabulary_path(), 9000), am._WORDS).collect()})
    assert len(blocks) > 1
    encode = encoder(vocabulary_path()).encode
    expected = sum(len(encode(text)) // 4 + 1 for _, text, held_out in rows if not held_out)
    model = am.new_model(np.ones(encoder(vocabulary_path()).size + 1, int))
    squares = {n: np.ones_like(a) for n, a in model.weights.items()}
    learnt = 0
    for n in range(am.ROUNDS):
        task = pa.record_batch({"id": [0]})
        learnt += next(am._learn_part(iter([task]), tmp_dir, blocks, 1, n, model, squares))["tokens"][0].as_py()
    assert learnt == expected


def test_an_empty_table_has_no_scores(spark):
    assert am.score_texts(spark.createDataFrame([], ROWS), vocabulary_path()).count() == 0
