"""The recommender's backtest and communities of titles, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from bookpulse import schema as S
from bookpulse.operators import similarity
from bookpulse.operators.backtest import popular_titles, recommendation_lists, score_lists, split_listens
from bookpulse.operators.communities import modularity, title_communities, title_links
from bookpulse.operators.similarity import known_listens, similar_titles
from bookpulse.sources.sinks import kept_on_disk

ACTIVITY = f"{S.USER} string, {S.TITLE} string, session_date date"
CUTOFF = "2024-11-10"


def _activity(spark, past: dict[str, str], later: dict[str, str], days: int = 1):
    day = dt.date.fromisoformat(CUTOFF)
    rows = [(user, title, day) for user, titles in past.items() for title in titles]
    rows += [(user, title, day + dt.timedelta(days)) for user, titles in later.items() for title in titles]
    return spark.createDataFrame([*rows, (None, "A", day), ("u1", "Q", None)], ACTIVITY)


def test_backtest_by_hand(spark):
    past = {"u1": "A", "u2": "AB", "u3": "ABC", "u4": "C"}
    # u5 has no past, u4 opens nothing new.
    later = {"u1": "BD", "u2": "C", "u4": "C", "u5": "A"}
    listens, new = split_listens(_activity(spark, past, later), CUTOFF)
    assert {tuple(r) for r in new.collect()} == {("u1", "B"), ("u1", "D"), ("u2", "C")}
    popular = popular_titles(listens, new.select(S.USER).distinct(), 1)
    assert {tuple(r) for r in popular.collect()} == {("u1", 1, "B"), ("u2", 1, "C")}
    lists = recommendation_lists(listens, new, 1)
    scores = {r.method: tuple(r)[1:] for r in score_lists(lists, new).collect()}
    assert scores["popular"] == (2, 1.0, 0.75, 2) and set(scores) == {"popular", "personal"}
    assert {r[S.USER] for r in lists.collect()} == {"u1", "u2"}


def test_backtest_without_test_users(spark):
    listens, new = split_listens(_activity(spark, {"u1": "A"}, {"u1": "B"}, days=8), CUTOFF)
    scores = {tuple(r) for r in score_lists(recommendation_lists(listens, new), new).collect()}
    assert scores == {("popular", 0, None, None, 0), ("personal", 0, None, None, 0)}


def test_planted_communities_are_found(spark):
    rng = random.Random(3)
    listens = set()
    for user in range(1000):
        for _ in range(6):
            group = user // 50 if rng.random() > 0.05 else rng.randrange(20)
            listens.add((f"u{user}", f"T{10 * group + rng.randrange(10):03}"))
    rows = sorted(listens)
    found = []
    for _ in range(2):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, f"{S.USER} string, {S.TITLE} string")
        with kept_on_disk(spark) as keep:
            links = keep(title_links(similar_titles(known_listens(df))))
            grouped = title_communities(links, keep).cache()
            assert modularity(links, grouped) > 0.8
            found.append({tuple(r) for r in grouped.collect()})
    assert found[0] == found[1]
    groups = {}
    for title, community in found[0]:
        groups.setdefault(community, set()).add(title)
    planted = [{f"T{10 * group + i:03}" for i in range(10)} for group in range(20)]
    assert sum(group in groups.values() for group in planted) >= 19
    sizes = [len(groups[number]) for number in range(1, len(groups) + 1)]
    assert sizes == sorted(sizes, reverse=True)


def test_no_links_no_communities(spark):
    df = spark.createDataFrame([("u1", "A")], f"{S.USER} string, {S.TITLE} string")
    with kept_on_disk(spark) as keep:
        assert title_communities(title_links(similar_titles(df)), keep).count() == 0


def test_a_title_that_all_heard_does_not_make_every_title_likely(spark, monkeypatch):
    rng = random.Random(8)
    rows = []
    for group in range(20):  # made-up users who share the titles of their group, and one hit
        for user in range(6):
            own = rng.sample(range(20), 8)
            rows += [(f"u{group}-{user}", title) for title in ["hit", *[f"t{group}-{n}" for n in own]]]
    likely, counted = similarity._likely_titles, []

    def counting(*args):
        found = likely(*args)
        counted.append(found.count())
        return found

    monkeypatch.setattr(similarity, "_likely_titles", counting)
    lists = similarity.recommend_titles(spark.createDataFrame(rows, f"{S.USER} string, {S.TITLE} string")).collect()
    assert len(lists) == 1200 and counted[0] <= 12 * 120


def test_recommendations_store_no_tables_for_heavy_accounts_that_do_not_exist(spark):
    stored = []

    def keep(df):
        stored.append(df.localCheckpoint())
        return stored[-1]

    rows = [(f"u{user}", f"t{title}") for user in range(6) for title in range(user, user + 4)]
    lists = similarity.recommend_titles(spark.createDataFrame(rows, f"{S.USER} string, {S.TITLE} string"), keep=keep)
    assert lists.count() == 6 * 5 and len(stored) == 5
