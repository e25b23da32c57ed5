"""Spark parsers agree with plain-Python versions of the same rules on
generated text, odd values included."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.functions.parsing import decode_hhmm, dirty_int, first_char_flag

ALPHABET = "0123456789+-.,eE :NAY"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def py_dirty_int(text, remove=""):
    if text is None:
        return None
    t = text.strip()
    for ch in remove:
        t = t.replace(ch, "")
    if not t or any(ch not in "0123456789+-." for ch in t):
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    v = math.trunc(v)
    return v if INT_MIN <= v <= INT_MAX else None


def py_flag(text):
    return 1 if text is not None and text.strip()[:1] == "1" else 0


def py_clock(v):
    if v is None or not (0 <= v <= 2359) or v % 100 >= 60:
        return None
    return f"{v // 100:02d}:{v % 100:02d}:00"


texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8),
                  st.sampled_from(["-5.00", "+7", "1e2", "1,200", "1-2", "NA", " 1", "2400", "12:50",
                                   "1.", ".5", "-0.5", "99999999999", "--", "+-1"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=40))
def test_numbers_flags_and_clocks_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(dirty_int("t").alias("n"), dirty_int("t", ":").alias("c"),
                     first_char_flag("t").alias("f"), decode_hhmm(dirty_int("t", ":")).alias("k")).collect()
    assert [r.n for r in rows] == [py_dirty_int(v) for v in values]
    assert [r.c for r in rows] == [py_dirty_int(v, ":") for v in values]
    assert [r.f for r in rows] == [py_flag(v) for v in values]
    assert [r.k for r in rows] == [py_clock(py_dirty_int(v, ":")) for v in values]
