"""Column expressions and the distributed median, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from bookpulse.functions import exact_lower_median, genre_tokens, lenient_date, lower_median_by_group, weekday_label
from bookpulse.functions.columns import hours_in_range


def test_lenient_date(spark):
    texts = ["2024-11-20", "2024-11-20 ", " 2024-11-20", "", "N/A", "31.10.2024", "2024/11/15", "2024-11-31", None, "2024-1-05", "x2024-11-20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    day = dt.date(2024, 11, 20)
    assert got == [day, day, day, None, None, None, None, None, None, None, None]


def test_genre_tokens(spark):
    cases = {
        "'A', 'B'": ["A", "B"],
        "'Проза, поэзия'": ["Проза", "поэзия"],
        "'A','B'": ["A','B"],
        "'A',  ' B'": ["A", " B"],
        "": [""],
        "'Don't', 'X'": ["Don't", "X"],
        "'A', 'A'": ["A", "A"],
        "  'СТИХИ'  ": ["СТИХИ"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r[0]: r[1] for r in df.select("t", genre_tokens("t")).collect()}
    for text, tokens in cases.items():
        assert got[text] == tokens, text
    assert got[None] is None


def test_weekday_label(spark):
    days = [dt.date(2024, 11, 24) + dt.timedelta(days=i) for i in range(7)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(weekday_label("d")).collect()]
    assert got == ["воскресенье", "понедельник", "вторник", "среда", "четверг", "пятница", "суббота", None]


def test_hours_in_range(spark):
    vals = [0.0, 24.0, 23.9, -0.0001, 24.0001, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "h double")
    assert [r[0] for r in df.select(hours_in_range("h")).collect()] == [True, True, True, False, False, False, False]


def _lower_median(values):
    s = sorted(values)
    return s[math.ceil(len(s) / 2) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_lower_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 3000)
    # Few distinct values, so one value can hold a large share of the rows.
    values = [float(rng.choice([1, 2, 2, 2, 3, 5, 8, 13]) + rng.choice([0, 0.25])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    row = exact_lower_median(df, "v", accuracy=100).first()
    assert row.n == n and row.median == _lower_median(values)


def test_exact_lower_median_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert exact_lower_median(df, "v").first().median == 2.0
    empty = df.where("v > 10")
    row = exact_lower_median(empty, "v").first()
    assert row.n == 0 and row.median is None


def test_grouped_lower_median_with_null_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 50))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in lower_median_by_group(df, "v", ["g"], accuracy=50, few_groups=True).collect()}
    for g in ["a", "b", None]:
        assert got[g] == _lower_median([v for k, v in rows if k == g])
