"""Patching published marts with a delivery equals rebuilding them from the merged sessions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators.upsert import SessionStore, upsert_sessions
from bookpulse.plans import build as B
from bookpulse.plans import incremental as I
from bookpulse.plans.jobs import load
from bookpulse.sources.parquet import read_sessions, table_path
from bookpulse.sources.sinks import mart_path

FLOATS = {
    S.USER_CONTENT_MART: ["total_hours", "finished_percent", "avg_session_hours"],
    S.USER_GENRE_MART: ["total_hours"],
    S.USER_MART: ["total_hours", "completion_rate"],
    S.CONTENT_MART: ["total_hours", "avg_finished_percent", "popularity"],
    S.DAILY_USER_MART: ["hours_spent"],
}


def _rounded(df, cols):
    for c in cols:
        df = df.withColumn(c, F.round(c, 9))
    return df


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_patched_marts_equal_a_rebuild_and_a_second_delivery_changes_nothing(spark, small_dir, scratch):
    stored, catalog = load(spark, small_dir)
    delivery = read_sessions(spark, table_path(small_dir, S.INCREMENT_TABLE), S.INCREMENT_TABLE)
    patched, rebuilt = os.path.join(scratch, "patched"), os.path.join(scratch, "rebuilt")
    store = SessionStore(spark, stored, os.path.join(scratch, "log"))
    B.build_marts(spark, store.current(), catalog, patched)
    I.apply_delivery(spark, store, delivery, "d1", catalog, patched)
    B.build_marts(spark, upsert_sessions(stored, delivery), catalog, rebuilt)
    for name in S.MART_NAMES:
        got = _rounded(spark.read.parquet(mart_path(patched, name)), FLOATS[name])
        want = _rounded(spark.read.parquet(mart_path(rebuilt, name)), FLOATS[name])
        assert _same(got, want), name
    before = {n: spark.createDataFrame(spark.read.parquet(mart_path(patched, n)).collect(), S.MART_SCHEMAS[n]) for n in S.MART_NAMES}
    I.apply_delivery(spark, store, delivery, "d1", catalog, patched)
    for name in S.MART_NAMES:
        after = spark.read.parquet(mart_path(patched, name))
        assert _same(_rounded(after, FLOATS[name]), _rounded(before[name], FLOATS[name])), name


def test_store_applies_deliveries_in_name_order(spark, scratch):
    def row(i, hours):
        # Made-up sessions for the test.
        return (i, "u", "web", "2024-11-20", None, False, hours, 0.0, None, "T1", None, 0)

    base = spark.createDataFrame([row(1, 1.0), row(2, 2.0)], S.SESSIONS_SCHEMA)
    store = SessionStore(spark, base, os.path.join(scratch, "log"))
    store.record(spark.createDataFrame([row(2, 2.5), row(3, 3.0)], S.SESSIONS_SCHEMA), "2024-12-01")
    store.record(spark.createDataFrame([row(3, 3.5), row(3, 3.6)], S.SESSIONS_SCHEMA), "2024-12-02")
    got = sorted((r.audition_id, r.hours) for r in store.current().collect())
    assert got == [(1, 1.0), (2, 2.5), (3, 3.5), (3, 3.6)]
