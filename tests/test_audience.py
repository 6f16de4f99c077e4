"""Period listeners, demand shifts, title paths and the training set; small inputs are made up for the test."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import audience as A
from bookpulse.operators.paths import title_paths
from bookpulse.operators.shifts import cheapest_cuts
from bookpulse.plans import jobs


def test_period_listeners_come_from_daily_summaries(spark, scratch):
    days = [(f"u{i % (50 + 40 * day)}", f"2024-11-0{day + 1}") for day in range(5) for i in range(50 + 40 * day)]
    known = spark.createDataFrame(days, "puid string, session_date string").selectExpr("puid", "date(session_date) AS session_date")
    path = os.path.join(scratch, "summaries")
    A.write_day_summaries(known.where("session_date < '2024-11-05'"), path)
    before = {name: os.path.getmtime(os.path.join(path, name)) for name in os.listdir(path) if "=" in name}
    A.write_day_summaries(known.where("session_date = '2024-11-05'"), path)
    assert all(os.path.getmtime(os.path.join(path, name)) == stamp for name, stamp in before.items())
    found = {(str(r.start_date), str(r.end_date)): r.listeners for r in A.listeners_by_period(spark, path).collect()}
    dates = sorted({day for _, day in days})
    assert set(found) == {(a, b) for a in dates for b in dates if a <= b}
    for (start, end), listeners in found.items():
        exact = len({user for user, day in days if start <= day <= end})
        assert abs(listeners - exact) <= max(1, 0.05 * exact)


def _brute_cuts(series, shortest):
    length, best = len(series), None
    price = 3 * (np.diff(series) ** 2).mean() / 2 * np.log(length)
    for count in range(length // shortest):
        for cuts in itertools.combinations(range(shortest, length - shortest + 1), count):
            runs = [series[a:b] for a, b in zip((0, *cuts), (*cuts, length))]
            if min(map(len, runs)) >= shortest:
                cost = sum(((run - run.mean()) ** 2).sum() for run in runs) + price * count
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts
    return best[1]


def test_shifts_are_the_cheapest_cuts():
    rng = np.random.default_rng(0)
    for _ in range(25):
        series = rng.normal(size=17) + np.repeat(rng.normal(size=3) * 3, [5, 5, 7])
        assert cheapest_cuts(series, 4) == _brute_cuts(series, 4)
        assert cheapest_cuts(series * 1000, 4) == cheapest_cuts(series, 4)
    assert cheapest_cuts(np.full(30, 0.1) + np.tile([0, 1e-17], 15)) == ()
    assert cheapest_cuts(np.repeat([1.0, 5.0], [12, 20])) == (12,)


def test_demand_shifts_job(spark, data_root):
    rows = jobs.demand_shifts(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and all(r.hours_before != r.hours_after for r in rows)


def test_paths_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    started = {(f"u{u}", t): int(rng.integers(6)) for u in range(9) for t in "abcde" if rng.random() < 0.8}
    frame = spark.createDataFrame([(*pair, f"2024-11-0{day + 1}") for pair, day in started.items()], "puid string, main_content_id string, first_date string")
    per_user = defaultdict(dict)
    for (user, title), day in started.items():
        per_user[user][title] = day
    follow = {
        path: sum(all(t in own for t in path) and all(own[a] < own[b] for a, b in zip(path, path[1:])) for own in per_user.values())
        for size in range(1, 6)
        for path in itertools.permutations("abcde", size)
    }
    expected = {(" > ".join(p), len(p), n, n / follow[p[:-1]]) for p, n in follow.items() if len(p) > 1 and n >= 3}
    assert set(map(tuple, title_paths(frame, 0.3).collect())) == expected and expected
    assert title_paths(frame.where("puid = 'u1'")).count() == 0


def test_later_sessions_change_only_the_label(spark, small_dir, scratch):
    """Sessions after the cutoff are replaced by one made-up return."""
    sessions, catalog = jobs.load(spark, small_dir)
    past = sessions.where(f"{S.DATE} <= '2024-11-23'")
    one = past.where("puid IS NOT NULL AND hours BETWEEN 0 AND 24 AND hours_sessions_long BETWEEN 0 AND 24").join(catalog, S.TITLE, "left_semi").select(*S.SESSION_COLUMNS)
    back = one.orderBy(S.SESSION_ID).limit(1).withColumn(S.DATE, jobs.F.lit("2024-11-30"))
    past.unionByName(back).write.parquet(f"{scratch}/{S.SESSIONS_TABLE}.parquet")
    catalog.write.parquet(f"{scratch}/{S.CATALOG_TABLE}.parquet")
    full, cut = (jobs.return_training_set(spark, folder) for folder in (small_dir, scratch))
    key = [S.USER, S.TITLE, "sessions_count", "user_active_days", "best_genre_rank", "days_since_last"]
    assert full.select(*key).exceptAll(cut.select(*key)).isEmpty() and full.count() == cut.count() > 0
    assert [tuple(r) for r in cut.where("returned = 1").select(S.USER, S.TITLE).collect()] == [tuple(r) for r in back.select(S.USER, S.TITLE).collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_rows_agree_with_the_marts(spark, data_root, folder):
    rows = jobs.return_training_set(spark, os.path.join(data_root, folder))
    assert rows.groupBy(S.USER, S.TITLE).count().where("count > 1").isEmpty()
    assert rows.where("user_hours < total_hours - 1e-9 OR days_since_last < 0 OR popularity > 1").isEmpty()


def test_subtotals_count_each_user_once_without_copying_rows_by_user(spark):
    sessions = spark.createDataFrame(
        [("a", "T", "x", "g", 1.0), ("a", "T", "y", "g", 1.0), ("b", "T", "y", None, 1.0), (None, "T", "y", "g", 1.0)],
        f"{S.USER} string, {S.TITLE} string, {S.PLATFORM} string, {S.GEO} string, {S.HOURS} double",
    ).withColumn(S.DATE, F.lit("2024-11-04").cast("date"))
    catalog = spark.createDataFrame([("T", "book")], f"{S.TITLE} string, {S.CONTENT_TYPE} string")
    cube = A.activity_cube(sessions, catalog)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    users = {(r.grouped_by, r[S.PLATFORM], r[S.GEO]): (r.sessions, r.users) for r in cube.collect()}
    assert users["", None, None] == (4, 2) and users[S.PLATFORM, "y", None] == (3, 2)
    assert users[S.GEO, None, "g"] == (3, 1) and users[S.GEO, None, None] == (1, 1)
