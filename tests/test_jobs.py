"""Named jobs on a folder of hand-made rows: deliveries, streams, guards and reports."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators import upsert as U
from bookpulse.operators.sessions import clean_sessions
from bookpulse.plans import build as B
from bookpulse.plans import incremental as I
from bookpulse.plans import jobs
from bookpulse.sources.sinks import mart_path
from tests import fixtures as FX


def _session(i, user, hours, title="A", day="2024-11-25"):
    """A made-up session."""
    return (i, user, "web", day, None, False, hours, 0.0, False, title, "g1", 0)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, S.SESSIONS_SCHEMA).coalesce(1)


@pytest.fixture()
def folder(spark, scratch):
    path = os.path.join(scratch, "data")
    _sessions(spark, FX.SESSION_ROWS).write.parquet(f"{path}/audition.parquet")
    _sessions(spark, [_session(1, "u2", 0.5), _session(20, "u5", 2.0)]).write.parquet(f"{path}/audition_increment.parquet")
    FX.catalog_df(spark).coalesce(1).write.parquet(f"{path}/content_titles.parquet")
    return path


def _marts(spark, path):
    """All marts as sets of rows, fractions rounded."""
    frames = {name: spark.read.parquet(mart_path(path, name)) for name in S.MART_NAMES}
    return {
        name: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)
        for name, df in frames.items()
    }


def test_successive_deliveries_equal_a_rebuild(spark, scratch):
    catalog, patched = FX.catalog_df(spark), os.path.join(scratch, "patched")
    merged = _sessions(spark, [_session(1, "u1", 1.0), _session(2, "u2", 2.0), _session(3, "u3", 0.5, "B")])
    store = U.SessionStore(spark, merged, os.path.join(scratch, "log"))
    B.build_marts(spark, store.current(), catalog, patched)
    deliveries = [
        [_session(4, "u1", 2.0)],
        [_session(2, "u3", 3.0), _session(5, "u4", 0.5)],  # session 2 moves to another user
        [_session(4, "u1", 0.5), _session(6, "u1", 1.0, "E")],
    ]
    for number, rows in enumerate(deliveries):
        delivery = _sessions(spark, rows)
        merged = U.upsert_sessions(merged, delivery)
        if number == 1:  # as left by a run that stopped after recording the delivery
            store.record(delivery, store.name_of(delivery))
        I.apply_delivery(spark, store, delivery, store.name_of(delivery), catalog, patched)
    rebuilt = os.path.join(scratch, "rebuilt")
    B.build_marts(spark, merged, catalog, rebuilt)
    assert _marts(spark, patched) == _marts(spark, rebuilt)
    first = _sessions(spark, deliveries[0])
    I.apply_delivery(spark, store, first, store.name_of(first), catalog, patched)
    assert _marts(spark, patched) == _marts(spark, rebuilt)


def test_streams_read_the_named_table_only_and_resume(spark, folder, scratch):
    _sessions(spark, [_session(99, "stranger", 9.0)]).write.parquet(f"{folder}/audition.parquet_old")
    state = os.path.join(scratch, "state")
    want = sorted(map(str, jobs.daily_user_mart(spark, folder).collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.daily_user_mart_stream(spark, folder, state_path=state).collect())) == want


def test_fanout_guard_fails_whatever_is_read(spark):
    sessions = clean_sessions(_sessions(spark, FX.SESSION_ROWS))
    doubled = FX.catalog_df(spark, FX.CATALOG_ROWS + FX.CATALOG_ROWS[:1])
    for read in (lambda df: df.count(), lambda df: df.select("sessions_before").collect()):
        with pytest.raises(PySparkException, match="session-catalog join added"):
            read(jobs.Q.join_fanout_guard(sessions, doubled))
    assert jobs.Q.join_fanout_guard(sessions, FX.catalog_df(spark)).first().passed



def test_numbers_that_tie_keep_their_order(spark, scratch):
    rows = [_session(i, f"u{i}", hours) for i, hours in enumerate([10.0, 9.0, 2.0])]
    _sessions(spark, rows).write.parquet(f"{scratch}/audition.parquet")
    FX.catalog_df(spark).write.parquet(f"{scratch}/content_titles.parquet")
    report = jobs.distribution_multi(spark, scratch, columns=[S.HOURS]).collect()
    assert [row.value for row in report] == ["2.0", "9.0", "10.0"]
    assert jobs.distribution_multi(spark, scratch, columns=[]).count() == 0


def test_an_empty_catalog_is_an_error(spark, scratch):
    FX.catalog_df(spark, []).write.parquet(f"{scratch}/content_titles.parquet")
    for job in (jobs.impute_median_duration, jobs.impute_median_duration_approx, jobs.clean_catalog):
        with pytest.raises(ValueError):
            job(spark, scratch)


def test_report_run_builds_marts_without_reports_and_filters_both(spark, folder, scratch):
    output = os.path.join(scratch, "out")
    assert jobs.report_run(spark, folder, output_path=output, columns=[], analytics=False).count() == 0
    assert _marts(spark, output)[S.USER_MART]
    rows = jobs.report_run(spark, folder, output_path=output, columns=[S.PLATFORM], analytics=False, geo_id="g2").collect()
    assert {row.value: row.sessions for row in rows} == {"ios": 1}
    assert {row[0] for row in _marts(spark, output)[S.USER_MART]} == {"u1", "u3"}


def test_filtered_run_audits_and_reports_kept_sessions_only(spark, folder, scratch):
    output = os.path.join(scratch, "out")
    every = {"start_date": "", "end_date": ""}
    rows = jobs.filtered_report_run(spark, folder, output_path=output, geo_id="g2", **every).collect()
    audit = {row.dimension: row.sessions for row in rows if row.report == "audit"}
    assert audit == {"sessions_in": 5, "sessions_dropped": 3, "orphan_sessions": 0, "fanout_rows": 0}
    assert {row.value for row in rows if row.dimension == S.GEO} == {"g2"}
    assert {row[0] for row in _marts(spark, output)[S.USER_MART]} == {"u1", "u3"}
    profile = spark.read.parquet(f"{output}_audit/table_profile.parquet").where("table = 'audition'").first()
    assert profile["rows"] == 5
    none = jobs.filtered_report_run(spark, folder, output_path=output, geo_id="nowhere", **every).collect()
    assert {row.sessions for row in none} == {0} and len(none) == 4
    assert all(not rows for rows in _marts(spark, output).values())


def test_filtered_run_writes_nothing_when_the_join_adds_rows(spark, scratch):
    _sessions(spark, FX.SESSION_ROWS).write.parquet(f"{scratch}/audition.parquet")
    FX.catalog_df(spark, FX.CATALOG_ROWS + FX.CATALOG_ROWS[:1]).write.parquet(f"{scratch}/content_titles.parquet")
    before = set(os.listdir(scratch))
    with pytest.raises(B.JoinFanoutError):
        jobs.filtered_report_run(spark, scratch, output_path=f"{scratch}/out", start_date="", end_date="", geo_id="g1")
    assert set(os.listdir(scratch)) == before


def test_an_empty_path_writes_nothing(spark, folder, scratch, monkeypatch):
    monkeypatch.chdir(scratch)
    before = set(os.listdir(scratch))
    assert jobs.report_run(spark, folder, output_path="").count() > 0
    assert jobs.audited_build(spark, folder, output_path="").count() == 5
    assert set(os.listdir(scratch)) == before


def test_writing_jobs_return_what_they_wrote(spark, folder, scratch):
    exact = {row.mart: row.rows for row in jobs.build_marts(spark, folder, f"{scratch}/a").collect()}
    assert {row.mart: row.rows for row in jobs.build_marts_approx(spark, folder, f"{scratch}/b").collect()} == exact
    written = jobs.write_marts(spark, folder, f"{scratch}/c").collect()
    assert {row.mart: row.rows for row in written} == exact
    assert all(spark.read.parquet(row.path).count() == row.rows for row in written)
    some = {row.mart: row.rows for row in jobs.write_marts_subset(spark, folder, f"{scratch}/d").collect() if row.written}
    assert some == {name: exact[name] for name in (S.USER_CONTENT_MART, S.DAILY_USER_MART)}
    merged = {(row[S.SESSION_ID], row[S.USER]) for row in jobs.upsert_sessions(spark, folder, f"{scratch}/e").collect()}
    assert {(1, "u2"), (20, "u5"), (2, "u1")} <= merged and (1, "u1") not in merged


def test_session_lengths_fill_fixed_bins(spark, folder):
    rows = jobs.session_length_by_platform(spark, folder).collect()
    counts = {(row[0], row.bin_start): row.sessions for row in rows}
    assert len(rows) == 14 and counts["web", 1.0] == 4 and counts["ios", 0.5] == 1 and counts["ios", 4.0] == 0
    shares = jobs.session_length_by_platform(spark, folder).groupBy(S.PLATFORM).agg(F.sum("share").alias("s")).collect()
    assert all(row.s == pytest.approx(1) for row in shares)
