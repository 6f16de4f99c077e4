"""Parsing rules against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bookpulse.functions import genre_tokens, lenient_date

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_tokens(text):
    if text is None:
        return None
    out = []
    for piece in text.split(", "):
        token = piece.strip(" ")
        if token.startswith("'"):
            token = token[1:]
        if token.endswith("'"):
            token = token[:-1]
        out.append(token)
    return out


_DAY = re.compile(r"[ \t\n\x0b\f\r]*(\d{4}-\d{2}-\d{2})[ \t\n\x0b\f\r]*", re.ASCII)


def python_date(text):
    if text is None:
        return None
    m = _DAY.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


genre_text = st.one_of(
    st.none(),
    st.text(alphabet=["'", ",", " ", "A", "b", "Ж", "́", "-"], max_size=30),
    st.lists(st.text(alphabet=["A", "б", " ", "'"], min_size=0, max_size=6), max_size=5).map(
        lambda xs: ", ".join(f"'{x}'" for x in xs)
    ),
)


@SETTINGS
@given(st.lists(genre_text, min_size=1, max_size=40))
def test_genre_tokens_follow_the_comma_space_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.g for r in df.select("i", genre_tokens("t").alias("g")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tokens(t), t


day_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, lead, trail: f"{lead}{y:04d}-{m:02d}-{d:02d}{trail}",
        st.integers(1900, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "\t", "  "]),
        st.sampled_from(["", " ", "\n", "x"]),
    ),
    st.text(alphabet=["2", "0", "1", "-", ".", "/", " ", "N", "A"], max_size=12),
)


@SETTINGS
@given(st.lists(day_text, min_size=1, max_size=40))
def test_lenient_date_accepts_exactly_real_iso_days(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", lenient_date("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_date(t), t
