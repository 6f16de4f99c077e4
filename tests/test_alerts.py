"""Inactivity alerts over made-up sessions that arrive late, in any order, with stops between."""

from __future__ import annotations

import datetime as dt
import os
import random

from bookpulse import schema as S
from bookpulse.streaming import sessions as ST
from bookpulse.streaming.alerts import CHANGES_SCHEMA, alert_idle_users
from bookpulse.streaming.incremental import read_batches

FIRST = dt.date(2024, 11, 1)


def _land(spark, folder, name, days):
    rows = [(i, user, "web", str(FIRST + dt.timedelta(day)), None, False, 1.0, 0.0, None, "T1", None, 0) for i, (user, day) in enumerate(days)]
    spark.createDataFrame(rows, S.SESSIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _expected(days, idle=7):
    last = max(day for _, day in days)
    found = set()
    for user, day in set(days):
        if user and day + idle <= last and not any((user, day + i) in days for i in range(1, idle + 1)):
            found.add((user, FIRST + dt.timedelta(day), FIRST + dt.timedelta(day + idle)))
    return found


def test_alerts_follow_late_sessions_and_stops(spark, scratch):
    rng = random.Random(4)
    days = [(f"u{rng.randrange(12)}", min(40, int(rng.expovariate(0.08)))) for _ in range(90)] + [(None, 3), ("silent", 0)]
    rng.shuffle(days)
    landing, root, seen = os.path.join(scratch, "landing"), os.path.join(scratch, "state"), []
    for part in range(4):
        arrived = days[part::4]
        seen += arrived
        _land(spark, landing, str(part), arrived)
        stream = ST.session_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
        found = [tuple(row) for row in alert_idle_users(spark, stream, root).collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(seen)


def test_a_late_session_withdraws_an_alert(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    changes = []
    for name, days in (("a", [("u", 0), ("v", 1)]), ("b", [("v", 9)]), ("c", [("u", 5)])):
        _land(spark, landing, name, days)
        alert_idle_users(spark, ST.session_stream(spark, os.path.join(landing, "*")), root)
        changes.append(sorted((r.puid, r.last_active_date.day, r.raised) for r in read_batches(spark, f"{root}/changes", CHANGES_SCHEMA).collect()))
    assert changes == [[], [("u", 1, 1), ("v", 2, 1)], [("u", 1, -1), ("u", 1, 1), ("v", 2, 1)]]
