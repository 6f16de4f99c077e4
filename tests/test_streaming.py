"""Streaming pipelines: final results equal the batch ones, stops resume, replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions import valid_session_hours
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.marts import MartBuilder
from bookpulse.operators.upsert import upsert_sessions
from bookpulse.plans.jobs import load
from bookpulse.sources.parquet import read_sessions, table_path
from bookpulse.streaming import sessions as ST
from bookpulse.streaming.incremental import read_batches


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rounded(df, col):
    return df.withColumn(col, F.round(col, 9))


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return load(spark, small_dir)


def _land(sessions, folder, parts, seed):
    """Split the sessions into `parts` files in random order (late rows land anywhere)."""
    sessions.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.parquet(folder)


def test_daily_mart_stream_equals_batch_and_resumes(spark, inputs, scratch):
    sessions, catalog = inputs
    landing = os.path.join(scratch, "landing")
    first, second = sessions.randomSplit([0.5, 0.5], seed=3)
    _land(first, os.path.join(landing, "a"), 3, 1)
    root = os.path.join(scratch, "state")
    stream = ST.session_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    ST.maintain_mart(spark, stream, catalog, root, S.DAILY_USER_MART)
    # A stop, then more files: the run resumes from its checkpoint.
    _land(second, os.path.join(landing, "b"), 3, 2)
    stream = ST.session_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=2)
    got = ST.maintain_mart(spark, stream, catalog, root, S.DAILY_USER_MART)
    want = MartBuilder.for_sessions(P.clean_sessions(sessions), C.clean_catalog(catalog)).daily_user_mart
    assert _same(_rounded(got, "hours_spent"), _rounded(want, "hours_spent"))


def _rounded_all(df, cols):
    for c in cols:
        df = _rounded(df, c)
    return df


UC_FLOATS = ["total_hours", "finished_percent", "avg_session_hours"]


def test_user_content_stream_equals_batch(spark, inputs, scratch):
    sessions, catalog = inputs
    landing = os.path.join(scratch, "landing")
    _land(sessions, landing, 4, 5)
    stream = ST.session_stream(spark, landing, max_files_per_trigger=1)
    got = ST.maintain_mart(spark, stream, catalog, os.path.join(scratch, "state"), S.USER_CONTENT_MART)
    want = MartBuilder.for_sessions(P.clean_sessions(sessions), C.clean_catalog(catalog)).user_content_mart
    assert _same(_rounded_all(got, UC_FLOATS), _rounded_all(want, UC_FLOATS))


def test_a_replayed_batch_replaces_its_rows(spark, scratch):
    """Batches of made-up numbers; one is written twice, as after a failure, and one is empty."""
    path = os.path.join(scratch, "batches")
    assert read_batches(spark, path, "n int").count() == 0
    for batch_id, numbers in ((0, [1, 2]), (1, []), (2, [9]), (2, [3])):
        ST.write_batch(spark.createDataFrame([(n,) for n in numbers], "n int"), path, batch_id)
    assert sorted(r.n for r in read_batches(spark, path, "n int").collect()) == [1, 2, 3]
    assert sorted(r.n for r in read_batches(spark, path, "n int", before=2).collect()) == [1, 2]


def test_quarantine_stream_splits_every_row_once(spark, small_dir, scratch):
    stored = read_sessions(spark, table_path(small_dir, S.SESSIONS_TABLE))
    stream = ST.session_stream(spark, table_path(small_dir, S.SESSIONS_TABLE) + "*")
    root = os.path.join(scratch, "q")
    quarantined = ST.quarantine_sessions(spark, stream, root)
    invalid = stored.where(~valid_session_hours())
    assert quarantined.count() == invalid.count()
    clean = spark.read.parquet(f"{root}/clean")
    assert clean.count() + quarantined.count() == stored.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"hours", "hours_sessions_long"}


def test_upsert_stream_equals_batch_merge(spark, small_dir, scratch):
    stored = read_sessions(spark, table_path(small_dir, S.SESSIONS_TABLE))
    delivery = read_sessions(spark, table_path(small_dir, S.INCREMENT_TABLE))
    landing = os.path.join(scratch, "landing")
    _land(delivery, landing, 3, 9)
    stream = ST.session_stream(spark, landing, max_files_per_trigger=1)
    got = ST.merge_deliveries(spark, stored, stream, os.path.join(scratch, "m"))
    assert _same(got, upsert_sessions(stored, delivery))


def test_rows_of_one_id_accumulate_across_batches(spark, small_dir, scratch):
    stored = read_sessions(spark, table_path(small_dir, S.SESSIONS_TABLE))
    one = stored.agg(F.min(S.SESSION_ID)).first()[0]
    first = stored.where(F.col(S.SESSION_ID) == one).withColumn("hours", F.lit(1.5))
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "m")
    first.write.parquet(os.path.join(landing, "a"))
    ST.merge_deliveries(spark, stored, ST.session_stream(spark, os.path.join(landing, "*")), root)
    second = first.withColumn("hours", F.lit(2.5))
    second.union(first).write.parquet(os.path.join(landing, "b"))
    got = ST.merge_deliveries(spark, stored, ST.session_stream(spark, os.path.join(landing, "*")), root)
    assert _same(got, upsert_sessions(stored, first.union(second)))
