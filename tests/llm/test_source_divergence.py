"""Divergences of sources against plain counting with exact fractions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from contrail.llm import source_divergence
from contrail.llm.source_divergence import shares, source_divergences

# "bucket" and "total" are names the operator uses itself.
DOCS = "doc_id long, text string, lang string, source string, bucket string, total int"


def plain_divergences(rows: list[tuple], least: int) -> set[tuple]:
    found, groups = defaultdict(list), set()
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        found[lang or ""].append((source or "", Counter(terms)))
    out = set()
    for lang in found:
        df = Counter(t for _, counts in found[lang] for t in counts)
        kept = sorted((t for t in df if df[t] >= least), key=str.encode)
        sources = sorted(s for l, s in groups if l == lang)
        per = {s: Counter() for s in sources}
        for s, counts in found[lang]:
            per[s].update({t: n for t, n in counts.items() if t in set(kept)})
        per[None] = sum(per.values(), Counter())
        p = {s: {t: 1 + floor(Fraction(10 ** 9 * (per[s][t] + 2), sum(per[s].values()) + 2 * len(kept))) for t in kept} for s in per}
        f = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])
        for s in sources:
            pairs = sorted((-sum(f(s, o, t) for t in kept), o.encode(), o) for o in sources if o != s)
            marks = sorted((-f(s, None, t), t.encode(), t) for t in kept if per[s][t] and p[s][t] > p[None][t])
            for part, values in (("pair", pairs), ("term", marks[:10])):
                out |= {(lang, s, part, v[2], -v[0], n) for n, v in enumerate(values, 1)}
    return out


def corpus() -> list[tuple]:
    pick = random.Random(3)
    words = ["Ta", "lo", "é", "É", "x1y", "don't", "straße", "日本", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, pick.choice([" ", "\n", "-"]).join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(0, 60))),
             pick.choice(["en", "en", "de", None]), pick.choice(["web", "web", "wiki", "", None, "Ünion"]), "b", 1) for i in range(400)]
    # A language without any frequent term, and one with a single source.
    return rows + [(0, None, "fr", "a", None, None), (1, "seul", "fr", "b", None, None), (2, "a " * 50, "it", "a", None, None)] + rows[:5]


@pytest.mark.parametrize("held, compared", [(source_divergence.HELD_ENTRIES, source_divergence.COMPARED), (20, 50)])
def test_divergences_equal_plain_counting(spark, monkeypatch, held, compared):
    monkeypatch.setattr(source_divergence, "HELD_ENTRIES", held)
    monkeypatch.setattr(source_divergence, "COMPARED", compared)
    rows = corpus()
    got = source_divergences(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert len(got) == len(set(got))
    assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in got} == plain_divergences(rows, 10)


def test_no_documents_give_no_rows(spark):
    assert source_divergences(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_of_very_large_counts():
    counts = np.array([0, 7, 3 * 10 ** 14])
    total, terms = 4 * 10 ** 14, 10 ** 9
    assert shares(counts, total, terms).tolist() == [1 + 10 ** 9 * (int(c) + 2) // (total + 2 * terms) for c in counts]
