"""The marts on a hand-made input covering NULLs, ties, duplicates and orphans."""

from __future__ import annotations

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import sessions as P
from bookpulse.operators.enrich import enrich_sessions
from bookpulse.operators.marts import MartBuilder
from bookpulse.operators.quality import join_audit, join_fanout_guard
from tests import fixtures as FX


def _builder(spark, combine=False, catalog_rows=None):
    clean = P.clean_sessions(FX.sessions_df(spark))
    cat = C.clean_catalog(FX.catalog_df(spark, catalog_rows))
    return MartBuilder.for_sessions(clean, cat, combine=combine)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _check(rows, expected, nkeys):
    got = {tuple(r[:nkeys]) if nkeys > 1 else r[0]: tuple(r[nkeys:]) for r in rows}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert len(got[k]) == len(v)
        assert all(_close(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


@pytest.mark.parametrize("combine", [False, True])
def test_marts_match_hand_computed_rows(spark, combine):
    b = _builder(spark, combine)
    _check(b.user_content_mart.collect(), FX.EXPECTED_USER_CONTENT, 2)
    _check(b.user_genre_mart.collect(), FX.EXPECTED_USER_GENRE, 2)
    _check(b.user_mart.collect(), FX.EXPECTED_USER, 1)
    _check(b.content_mart.collect(), FX.EXPECTED_CONTENT, 1)
    _check(b.daily_user_mart.collect(), FX.EXPECTED_DAILY, 2)


def test_mart_schemas_match_declared_schemas(spark):
    marts = _builder(spark).marts()
    for name, df in marts.items():
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in S.MART_SCHEMAS[name].fields]
        assert got == want, name


def test_clean_sessions_keeps_valid_rows_only(spark):
    clean = P.clean_sessions(FX.sessions_df(spark)).collect()
    assert sorted((r.audition_id, r.puid) for r in clean) == sorted(
        [(1, "u1"), (2, "u1"), (3, "u1"), (4, "u2"), (5, "u2"), (6, "u3"), (9, "u4"), (10, None)]
    )
    versions = {r.audition_id: r.app_version for r in clean}
    assert versions[1] == "unknown" and versions[3] == "1.0" and versions[9] == ""


def test_enrichment_drops_orphans_and_keeps_null_users(spark):
    clean = P.clean_sessions(FX.sessions_df(spark))
    enriched = enrich_sessions(clean, C.clean_catalog(FX.catalog_df(spark))).collect()
    assert len(enriched) == 7
    assert {r.main_content_id for r in enriched} == {"A", "B", "C", "D", "E"}
    assert any(r.puid is None for r in enriched)
    assert enriched[0].asDict().keys() == {
        *S.SESSION_COLUMNS,
        *[c for c in S.CATALOG_COLUMNS if c != S.TITLE],
    }


def test_duplicated_catalog_key_doubles_sums_and_trips_the_guard(spark):
    rows = FX.CATALOG_ROWS + [("B", "Book", "b2", 4.0, "'Fiction'", "y")]
    b = _builder(spark, catalog_rows=rows)
    ucm = {(r.puid, r.main_content_id): r for r in b.user_content_mart.collect()}
    assert ucm[("u1", "B")].total_hours == 1.0 and ucm[("u1", "B")].sessions_count == 2
    ug = {(r.puid, r.genre): r for r in b.user_genre_mart.collect()}
    # 'Fiction' twice in the first copy and once in the second: three rows per session.
    assert ug[("u1", "Fiction")].sessions_count == 3
    clean = P.clean_sessions(FX.sessions_df(spark))
    audit = join_audit(clean, FX.catalog_df(spark, rows)).first()
    assert (audit.sessions_before, audit.sessions_after) == (8, 8)
    assert (audit.orphan_sessions, audit.fanout_rows) == (1, 1)
    guard = join_fanout_guard(clean, FX.catalog_df(spark, rows)).first()
    assert guard.passed
    # Without the orphan the added row is no longer hidden.
    no_orphan = clean.where("main_content_id <> 'Z'")
    with pytest.raises(PySparkException, match="join added 1 rows"):
        join_fanout_guard(no_orphan, FX.catalog_df(spark, rows)).collect()


def test_no_positive_duration_is_a_clear_error(spark):
    rows = [(r[0], r[1], r[2], None, r[4], r[5]) for r in FX.CATALOG_ROWS]
    # The error is raised while Spark evaluates the median subquery.
    with pytest.raises((PySparkException, Py4JJavaError), match="no positive duration"):
        C.clean_catalog(FX.catalog_df(spark, rows)).collect()


def test_nan_duration_is_imputed_and_nan_hours_dropped(spark):
    rows = FX.CATALOG_ROWS + [("G", "Book", "g", float("nan"), "'X'", "z")]
    cat = {r.main_content_id: r.main_content_duration_hours for r in C.clean_catalog(FX.catalog_df(spark, rows)).collect()}
    assert cat["G"] == 4.0 and cat["C"] == 4.0 and cat["D"] == 4.0 and cat["F"] == 4.0
    sessions = FX.SESSION_ROWS + [(11, "u5", "web", "2024-11-26", None, False, float("nan"), 1.0, False, "A", "g1", 0)]
    clean = P.clean_sessions(FX.sessions_df(spark, sessions)).collect()
    assert 11 not in {r.audition_id for r in clean}


def test_filter_matching_nothing_gives_empty_marts_with_schemas(spark):
    clean = P.clean_sessions(FX.sessions_df(spark), geo_id="nowhere")
    b = MartBuilder.for_sessions(clean, C.clean_catalog(FX.catalog_df(spark)), combine=True)
    for name, df in b.marts().items():
        assert df.count() == 0, name
        assert df.schema.fieldNames() == S.MART_SCHEMAS[name].fieldNames()


def test_filters_apply_before_cleaning_and_change_popularity(spark):
    clean = P.clean_sessions(FX.sessions_df(spark), start_date="2024-11-27", end_date="")
    b = MartBuilder.for_sessions(clean, C.clean_catalog(FX.catalog_df(spark)))
    pop = {r.main_content_id: r.popularity for r in b.content_mart.collect()}
    # Only u1 (27th) and u2 (30th, 1st) remain: two users.
    assert pop == {"A": 0.5, "B": 0.5, "C": 0.5, "D": 0.5}
