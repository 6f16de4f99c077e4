"""Similar titles, recommendations, forecasts and segments on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from bookpulse import schema as S
from bookpulse.operators.segments import HABITS, describe_segments, segment_users, user_profiles
from bookpulse.operators.similarity import known_listens, recommend_titles, similar_titles

LISTENS = f"{S.USER} string, {S.TITLE} string"


def _listens(spark, heard: dict[str, str]):
    """One letter per title that a user heard."""
    return spark.createDataFrame([(user, title) for user, titles in heard.items() for title in titles], LISTENS)


def _by_hand(heard: dict[str, str], top: int):
    users = {}
    for user, titles in heard.items():
        for title in titles:
            users.setdefault(title, set()).add(user)
    out = set()
    for title in users:
        near = sorted(
            (-len(users[title] & users[o]) / len(users[title] | users[o]), o, len(users[title] & users[o]))
            for o in users
            if o != title and users[title] & users[o]
        )
        out |= {(title, rank, o, n, -s) for rank, (s, o, n) in enumerate(near[:top], 1)}
    return out


@pytest.mark.parametrize("heavy", [2, 5, 1000])
def test_similar_titles_do_not_depend_on_which_users_are_heavy(spark, heavy):
    rng = random.Random(5)
    titles = "ABCDEFGHIJKLMNOPabcdef"
    heard = {f"u{i}": "".join(rng.sample(titles, rng.choice([1, 2, 3, 4, 9, 20]))) for i in range(14)}
    got = similar_titles(_listens(spark, heard), 3, heavy).collect()
    assert {tuple(row) for row in got} == _by_hand(heard, 3) and len(got) == len(_by_hand(heard, 3))


def test_recommendations_are_new_personal_and_complete(spark):
    heard = {"a1": "ABC", "a2": "ABC", "a3": "AB", "x1": "XYZ", "x2": "XYZ", "x3": "XY", "all": "ABCXYZ"}
    rows = recommend_titles(_listens(spark, heard)).collect()
    lists = {user: [r[S.TITLE] for r in rows if r[S.USER] == user] for user in heard}
    assert lists["a3"][0] == "C" and lists["x3"][0] == "Z" and lists["all"] == []
    assert all(sorted(lists[user] + list(heard[user])) == sorted("ABCXYZ") for user in heard)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r[S.USER], r["rank"])), key=lambda r: r[S.USER]):
        scores = [r.score for r in group]
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("heavy", [3, 12, 1000])
def test_recommendations_count_every_heard_title(spark, heavy):
    rng = random.Random(3)
    titles = [chr(ord("0") + i) for i in range(90)]
    heard = {f"u{i}": "".join(rng.sample(titles[: rng.choice([30, 90])], rng.choice([1, 2, 3, 8, 25]))) for i in range(40)}
    users = {title: {user for user in heard if title in heard[user]} for title in titles}
    got = {user: [] for user in heard}
    for row in recommend_titles(_listens(spark, heard), 10, heavy).orderBy(S.USER, "rank").collect():
        got[row[S.USER]].append((row[S.TITLE], row.score))
    for user, own in heard.items():
        scores = {
            title: sum(len(users[title] & users[h]) / len(users[title] | users[h]) for h in own) + 0.1 * len(users[title]) / 40
            for title in titles
            if users[title] and title not in own
        }
        assert [score for _, score in got[user]] == pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert all(score == pytest.approx(scores[title]) for title, score in got[user])


def test_segments_order_by_hours_and_keep_equal_users_together(spark):
    schema = f"puid string, {', '.join(f'{h} double' for h in HABITS)}"
    rows = [(f"u{i}", *[float(i % 3 * 10)] * 3, None, 0.5) for i in range(9)]
    few = {r.puid: r.segment for r in segment_users(user_profiles(spark.createDataFrame(rows, schema))).collect()}
    assert few == {f"u{i}": 3 - i % 3 for i in range(9)}
    rng = random.Random(1)
    spread = [(f"u{i}", *[i // 10 * 20 + rng.random() for _ in range(4)], 0.1 * (i // 10)) for i in range(50)]
    segmented = segment_users(user_profiles(spark.createDataFrame(spread, schema)))
    assert {r.segment for r in segmented.collect()} == {1, 2, 3, 4, 5}
    hours = [r.total_hours for r in describe_segments(segmented).orderBy("segment").collect()]
    assert hours == sorted(hours, reverse=True)
