"""Each job against a SQL statement of its definition, run in DuckDB on the same files.

The SQL joins the catalog to every session and aggregates directly, while
the jobs roll sessions up first and join per-title profiles, so agreement
checks the design rather than repeating it.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from bookpulse.operators import audience_sql, marts_sql, prepare_sql, quality_sql, reports_sql, similarity_sql, upsert_sql
from bookpulse.plans import jobs

CASES = {
    "scan_parquet": (jobs.scan_parquet, prepare_sql.SCAN_SESSIONS_SQL),
    "parse_session_date": (jobs.parse_session_date, prepare_sql.PARSE_SESSION_DATE_SQL),
    "filter_date_range": (jobs.filter_date_range, prepare_sql.FILTER_DATE_RANGE_SQL),
    "filter_geo": (jobs.filter_geo, prepare_sql.FILTER_GEO_SQL),
    "drop_invalid_hours": (jobs.drop_invalid_hours, prepare_sql.DROP_INVALID_HOURS_SQL),
    "clean_sessions": (jobs.clean_sessions, prepare_sql.CLEAN_SESSIONS_SQL),
    "weekday_label": (jobs.weekday_label, prepare_sql.WEEKDAY_LABEL_SQL),
    "impute_median_duration": (jobs.impute_median_duration, prepare_sql.IMPUTE_MEDIAN_DURATION_SQL),
    "catalog_median_duration": (jobs.catalog_median_duration, prepare_sql.CATALOG_MEDIAN_DURATION_SQL),
    "parse_genre_list": (jobs.parse_genre_list, prepare_sql.PARSE_GENRE_LIST_SQL),
    "clean_catalog": (jobs.clean_catalog, prepare_sql.CLEAN_CATALOG_SQL),
    "enrich_sessions": (jobs.enrich_sessions, prepare_sql.ENRICH_SESSIONS_SQL),
    "explode_genres": (jobs.explode_genres, prepare_sql.EXPLODE_GENRES_SQL),
    "orphan_titles": (jobs.orphan_titles, prepare_sql.ORPHAN_TITLES_SQL),
    "session_completion": (jobs.session_completion, marts_sql.SESSION_COMPLETION_SQL),
    "rank_within_user": (jobs.rank_within_user, marts_sql.RANK_WITHIN_USER_SQL),
    "user_content_mart": (jobs.user_content_mart, marts_sql.USER_CONTENT_MART_SQL),
    "daily_user_mart": (jobs.daily_user_mart, marts_sql.DAILY_USER_MART_SQL),
    "table_profile": (jobs.table_profile, quality_sql.TABLE_PROFILE_SQL),
    "null_profile": (jobs.null_profile, quality_sql.NULL_PROFILE_SQL),
    "invalid_hours_audit": (jobs.invalid_hours_audit, quality_sql.INVALID_HOURS_AUDIT_SQL),
    "duration_audit": (jobs.duration_audit, quality_sql.DURATION_AUDIT_SQL),
    "duplicate_keys": (jobs.duplicate_keys, quality_sql.DUPLICATE_KEYS_SQL),
    "quality_report": (jobs.quality_report, quality_sql.QUALITY_REPORT_SQL),
    "cleaning_impact": (jobs.cleaning_impact, quality_sql.CLEANING_IMPACT_SQL),
    "join_audit": (jobs.join_audit, quality_sql.JOIN_AUDIT_SQL),
    "distribution_by_column": (jobs.distribution_by_column, reports_sql.DISTRIBUTION_BY_COLUMN_SQL),
    "distribution_by_genre": (jobs.distribution_by_genre, reports_sql.DISTRIBUTION_BY_GENRE_SQL),
    "distribution_multi": (jobs.distribution_multi, reports_sql.DISTRIBUTION_MULTI_SQL),
    "content_type_report": (jobs.content_type_report, reports_sql.CONTENT_TYPE_REPORT_SQL),
    "weekday_report_exact": (jobs.weekday_report_exact, reports_sql.WEEKDAY_REPORT_EXACT_SQL),
    "geo_report": (jobs.geo_report, reports_sql.GEO_REPORT_SQL),
    "title_completion_funnel": (jobs.title_completion_funnel, reports_sql.TITLE_COMPLETION_FUNNEL_SQL),
    "weekday_platform_report": (jobs.weekday_platform_report, reports_sql.WEEKDAY_PLATFORM_REPORT_SQL),
    "user_retention_by_week": (jobs.user_retention_by_week, reports_sql.USER_RETENTION_BY_WEEK_SQL),
    "platform_loyalty": (jobs.platform_loyalty, reports_sql.PLATFORM_LOYALTY_SQL),
    "listening_streaks": (jobs.listening_streaks, audience_sql.LISTENING_STREAKS_SQL),
    "activity_cube": (jobs.activity_cube, audience_sql.ACTIVITY_CUBE_SQL),
    "abandonment_by_type": (jobs.abandonment_by_type, audience_sql.ABANDONMENT_BY_TYPE_SQL),
    "inactivity_alerts_stream": (jobs.inactivity_alerts_stream, audience_sql.INACTIVITY_ALERTS_SQL),
    "similar_titles": (jobs.similar_titles, similarity_sql.SIMILAR_TITLES_SQL),
    "upsert_sessions": (jobs.increment_changes, upsert_sql.INCREMENT_CHANGES_SQL),
    "build_marts": (jobs.build_marts, marts_sql.BUILD_MARTS_SQL),
    "build_marts_filtered": (jobs.build_marts_filtered, marts_sql.BUILD_MARTS_FILTERED_SQL),
    "incremental_marts": (jobs.incremental_marts, marts_sql.INCREMENTAL_MARTS_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["audition", "audition_increment", "content_titles"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, duck, name, scratch):
    job, sql = CASES[name]
    kwargs = {"output_path": os.path.join(scratch, "marts")} if "output_path" in job.__code__.co_varnames else {}
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder, **kwargs).collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (g, w)
