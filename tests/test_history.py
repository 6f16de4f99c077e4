"""Session versions across deliveries; all sessions are made up for the test."""

from __future__ import annotations

import os

from bookpulse import schema as S
from bookpulse.operators import history as H
from bookpulse.operators.upsert import upsert_sessions
from bookpulse.plans import jobs
from bookpulse.sources.parquet import read_sessions, table_path


def _sessions(spark, *rows):
    full = [(i, "u", "web", "2024-11-20", None, False, float(hours), 0.0, None, "T1", None, 0) for i, hours in rows]
    return spark.createDataFrame(full, S.SESSIONS_SCHEMA)


def _versions(df):
    return sorted((r.audition_id, str(r.hours), r.valid_from, r.valid_to or 0) for r in df.collect())


def test_versions_open_and_close(spark, scratch):
    nan = float("nan")
    deliveries = [
        [(1, 1), (2, 2), (2, 2), (2, 2), (3, nan), (4, 4)],
        [(2, 2), (2, 2), (3, nan), (4, 5), (5, 5)],  # 2 and 3 as before, 4 corrected, 5 new
        [(4, 4), (2, 3)],  # 4 back to its first hours, 2 corrected
    ]
    path = os.path.join(scratch, "history")
    for number, rows in enumerate(deliveries, 1):
        H.record_delivery(spark, path, _sessions(spark, *rows), number)
    H.record_delivery(spark, path, _sessions(spark, *deliveries[2]), 3)  # again, as after a stop
    H.record_delivery(spark, path, _sessions(spark, *deliveries[2]), 4)  # a repeat changes nothing
    assert _versions(H.session_history(spark, path)) == [
        (1, "1.0", 1, 0),
        (2, "2.0", 1, 2),
        (2, "2.0", 1, 2),
        (2, "2.0", 1, 3),
        (2, "3.0", 3, 0),
        (3, "nan", 1, 0),
        (4, "4.0", 1, 2),
        (4, "4.0", 3, 0),
        (4, "5.0", 2, 3),
        (5, "5.0", 2, 0),
    ]


def test_any_past_table_can_be_restored(spark, data_root, small_dir, scratch):
    for folder in (small_dir, os.path.join(data_root, "odd")):
        history = jobs.session_history(spark, folder, os.path.join(scratch, os.path.basename(folder)))
        stored = read_sessions(spark, table_path(folder, S.SESSIONS_TABLE))
        merged = upsert_sessions(stored, read_sessions(spark, table_path(folder, S.INCREMENT_TABLE)))
        for number, expected in ((1, stored), (2, merged)):
            found = H.sessions_as_of(history, number)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
