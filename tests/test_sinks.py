"""Publishing marts: round trip, overwrite, subsets and empty output paths."""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlparse

import pytest

from bookpulse import schema as S
from bookpulse.plans import build as B
from bookpulse.plans.jobs import load
from bookpulse.sources.sinks import kept_on_disk, mart_path, write_marts


def _digest(folder: str) -> str:
    h = hashlib.sha256()
    for root, _, files in sorted(os.walk(folder)):
        for f in sorted(files):
            with open(os.path.join(root, f), "rb") as fh:
                h.update(f.encode() + fh.read())
    return h.hexdigest()


@pytest.fixture(scope="module")
def builder(spark, small_dir):
    sessions, catalog = load(spark, small_dir)
    return B.prepare(sessions, catalog)[2]


def test_round_trip_keeps_rows_columns_and_types(spark, builder, scratch):
    out = os.path.join(scratch, "out") + "//"
    marts = builder.marts()
    written = write_marts(marts, out)
    assert set(written) == set(S.MART_NAMES)
    for name, path in written.items():
        assert path == mart_path(out.rstrip("/"), name)
        back = spark.read.parquet(path)
        assert [(f.name, f.dataType) for f in back.schema.fields] == [
            (f.name, f.dataType) for f in S.MART_SCHEMAS[name].fields
        ]
        assert back.exceptAll(marts[name]).count() == 0 and marts[name].exceptAll(back).count() == 0


def test_overwrite_replaces_earlier_versions(spark, builder, scratch):
    marts = builder.marts()
    stale = {name: df.limit(1) for name, df in marts.items()}
    write_marts(stale, scratch)
    write_marts(marts, scratch)
    for name, df in marts.items():
        assert spark.read.parquet(mart_path(scratch, name)).count() == df.count()


def test_subset_leaves_other_folders_byte_for_byte(spark, builder, scratch):
    marts = builder.marts()
    write_marts(marts, scratch)
    before = {n: _digest(mart_path(scratch, n)) for n in S.MART_NAMES}
    write_marts(marts, scratch, {S.CONTENT_MART})
    after = {n: _digest(mart_path(scratch, n)) for n in S.MART_NAMES}
    for n in S.MART_NAMES:
        if n != S.CONTENT_MART:
            assert before[n] == after[n], n


def test_unknown_name_writes_nothing(builder, scratch):
    with pytest.raises(ValueError, match="unknown mart"):
        write_marts(builder.marts(), scratch, {S.USER_MART, "nonsense"})
    assert os.listdir(scratch) == []


def test_empty_output_path_writes_nothing(spark, builder, scratch):
    assert write_marts(builder.marts(), "") == {}
    totals = B.publish(spark, builder, "")
    assert {r.mart for r in totals.collect()} == set(S.MART_NAMES)


def test_build_laws_hold(spark, small_dir, scratch):
    sessions, catalog = load(spark, small_dir)
    rows = {r.mart: r for r in B.build_marts(spark, sessions, catalog, scratch).collect()}
    hours = [rows[m].hours for m in (S.USER_CONTENT_MART, S.USER_MART, S.CONTENT_MART, S.DAILY_USER_MART)]
    assert max(hours) - min(hours) < 1e-9 * max(hours)
    ucm = spark.read.parquet(mart_path(scratch, S.USER_CONTENT_MART)).groupBy().sum("sessions_count").first()[0]
    dum = spark.read.parquet(mart_path(scratch, S.DAILY_USER_MART)).groupBy().sum("sessions_count").first()[0]
    assert ucm == dum


def test_failing_guard_leaves_mart_folders_unchanged(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    sessions, catalog = load(spark, small_dir)
    out = os.path.join(scratch, "marts")
    B.build_marts(spark, sessions, catalog, out)
    before = {n: _digest(mart_path(out, n)) for n in S.MART_NAMES}
    # Every title listed twice: the join doubles each session.
    doubled = catalog.unionByName(catalog.withColumn("main_content_name", F.lit("copy")))
    with pytest.raises(B.JoinFanoutError, match="join added"):
        B.audited_build(spark, sessions, doubled, out, os.path.join(scratch, "audit"))
    assert before == {n: _digest(mart_path(out, n)) for n in S.MART_NAMES}


def test_failure_in_second_stage_keeps_first_three_current_and_others_old(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    sessions, catalog = load(spark, small_dir)
    out = os.path.join(scratch, "marts")
    # An earlier publication from half the sessions.
    _, _, old_builder = B.prepare(sessions.where("audition_id % 2 = 0"), catalog)
    B.publish(spark, old_builder, out)
    before = {n: _digest(mart_path(out, n)) for n in S.MART_NAMES}
    _, _, builder = B.prepare(sessions, catalog)
    # The title mart fails while it is computed, as a run stopped in the second stage would.
    broken = builder.content_mart.withColumn("unique_users", F.raise_error(F.lit("stopped")).cast("long"))
    builder.__dict__[S.CONTENT_MART] = broken
    with pytest.raises(Exception, match="stopped"):
        B.publish(spark, builder, out)
    for name in B.FIRST_STAGE:
        back = spark.read.parquet(mart_path(out, name))
        want = builder.marts()[name]
        assert back.count() == want.count() and _digest(mart_path(out, name)) != before[name], name
    for name in B.SECOND_STAGE:
        assert _digest(mart_path(out, name)) == before[name], name


def test_audited_build_delivers_its_audit_tables(spark, small_dir, scratch):
    from bookpulse.operators import quality as Q
    from bookpulse.operators import sessions as P

    sessions, catalog = load(spark, small_dir)
    audit = os.path.join(scratch, "audit")
    rows = B.audited_build(spark, sessions, catalog, os.path.join(scratch, "marts"), audit).collect()
    assert {r.mart for r in rows} == set(S.MART_NAMES)
    parsed = P.parse_session_date(sessions)
    expected = {
        "table_profile": Q.table_profile({S.SESSIONS_TABLE: sessions, S.CATALOG_TABLE: catalog}),
        "quality_report": Q.quality_report(parsed, catalog),
        "cleaning_impact": Q.cleaning_impact(parsed, catalog),
        "join_audit": Q.join_audit(P.clean_sessions(sessions), catalog),
    }
    for name, want in expected.items():
        got = spark.read.parquet(os.path.join(audit, f"{name}.parquet"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_report_run_tags_every_report_and_publishes_the_marts(spark, small_dir, scratch):
    from bookpulse.plans import jobs

    out = os.path.join(scratch, "marts")
    rows = jobs.report_run(spark, small_dir, output_path=out)
    assert {r.report for r in rows.select("report").distinct().collect()} == {
        "distribution", "content_type", "weekday", "geo"
    }
    dist = rows.where("report = 'distribution'").select("dimension", "value", "users", "sessions")
    want = jobs.distribution_multi(spark, small_dir, columns=[S.PLATFORM, "genre"])
    assert dist.exceptAll(want).count() == 0 and want.exceptAll(dist).count() == 0
    for name in S.MART_NAMES:
        assert spark.read.parquet(mart_path(out, name)).count() > 0, name


def test_temporary_tables_are_deleted_even_after_a_failure(spark):
    paths = []
    with pytest.raises(RuntimeError), kept_on_disk(spark) as keep:
        table = keep(spark.range(5).toDF("n"))
        assert table.count() == 5
        paths += table.inputFiles()
        raise RuntimeError("stopped")
    assert paths and not any(os.path.exists(urlparse(path).path) for path in paths)
