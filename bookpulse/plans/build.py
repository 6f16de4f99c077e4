"""End-to-end mart runs: clean, impute, aggregate, publish.

One run builds all five marts from one clean session set. The sessions are
rolled up once to (user, title, day, platform) and kept with the per-title
catalog profiles and the user-title table for the duration of the run, so
the Parquet input is scanned once instead of once per mart. Persisted data
uses MEMORY_AND_DISK: a lost executor's blocks are recomputed from lineage.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bookpulse import schema as S
from bookpulse.operators import catalog as C
from bookpulse.operators import quality as Q
from bookpulse.operators import reports as R
from bookpulse.operators import sessions as P
from bookpulse.operators.enrich import enrich_sessions
from bookpulse.operators.marts import MartBuilder
from bookpulse.session import run_settings
from bookpulse.sources.sinks import mart_path, mart_totals, write_marts

FIRST_STAGE = (S.USER_CONTENT_MART, S.USER_GENRE_MART, S.USER_MART)
SECOND_STAGE = (S.CONTENT_MART, S.DAILY_USER_MART)


class JoinFanoutError(RuntimeError):
    """The session-catalog join returned more rows than went in."""


@contextmanager
def kept(*frames: DataFrame):
    """Persist DataFrames for the body of a `with` block, then release them."""
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def prepare(
    sessions: DataFrame,
    catalog: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
    exact_median: bool = True,
) -> tuple[DataFrame, DataFrame, MartBuilder]:
    """Clean sessions (filters first), clean catalog and a combining mart builder.

    The catalog median is evaluated here, once per run, and enters every
    later plan as a literal.
    """
    clean = P.clean_sessions(sessions, start_date, end_date, geo_id)
    median = C.imputation_median(catalog, exact=exact_median)
    cat = C.clean_catalog(catalog, exact=exact_median, median=median)
    return clean, cat, MartBuilder.for_sessions(clean, cat, combine=True)


def shared_tables(builder: MartBuilder) -> tuple[DataFrame, ...]:
    return (
        builder.profile,
        builder.types,
        builder.genres,
        builder.activity,
        builder.user_title,
        builder.daily_user_mart,
        builder.user_genre_mart,
    )


def publish(
    spark: SparkSession,
    builder: MartBuilder,
    output_path: str,
    stages: tuple[tuple[str, ...], ...] = (FIRST_STAGE, SECOND_STAGE),
) -> DataFrame:
    """Write the marts stage by stage and return (mart, rows, hours).

    Later stages are computed only after earlier ones are written, so a run
    stopped between stages keeps complete, current folders for the first.
    With an empty `output_path` nothing is written and the totals come from
    the marts themselves.
    """
    marts = builder.marts()
    output = output_path.rstrip("/")
    if not output:
        return mart_totals(marts)
    with run_settings(spark), kept(*shared_tables(builder)):
        for stage in stages:
            write_marts(marts, output, stage)
    return mart_totals({name: spark.read.parquet(mart_path(output, name)) for name in S.MART_NAMES})


def build_marts(
    spark: SparkSession,
    sessions: DataFrame,
    catalog: DataFrame,
    output_path: str,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
    exact_median: bool = True,
) -> DataFrame:
    """The default run: clean, impute, build the five marts and publish them."""
    _, _, builder = prepare(sessions, catalog, start_date, end_date, geo_id, exact_median)
    return publish(spark, builder, output_path)


def check_join_fanout(clean_sessions: DataFrame, catalog: DataFrame) -> None:
    """Fail when the session-catalog join would add rows; runs before any mart is written."""
    try:
        Q.join_fanout_guard(clean_sessions, catalog).collect()
    except PySparkException as err:
        if Q.FANOUT_MESSAGE not in str(err):
            raise
        raise JoinFanoutError(str(err).splitlines()[0]) from err


def audit_tables(
    parsed_sessions: DataFrame, clean_sessions: DataFrame, catalog: DataFrame, stored: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """The audits of one run by name; `stored` holds the input tables with all of their columns."""
    return {
        "table_profile": Q.table_profile(stored),
        "quality_report": Q.quality_report(parsed_sessions, catalog),
        "cleaning_impact": Q.cleaning_impact(parsed_sessions, catalog),
        "join_audit": Q.join_audit(clean_sessions, catalog),
    }


def _stored(sessions: DataFrame, catalog: DataFrame, *filters: str | None) -> dict[str, DataFrame]:
    """Both inputs as stored, the sessions restricted by the run's filters."""
    return {S.SESSIONS_TABLE: P.kept_as_stored(sessions, *filters), S.CATALOG_TABLE: catalog}


def audited_build(
    spark: SparkSession,
    sessions: DataFrame,
    catalog: DataFrame,
    output_path: str,
    audit_path: str,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The mart build with its audit written to `audit_path`.

    Writes table_profile, quality_report, cleaning_impact and join_audit as
    Parquet folders, applies the fan-out guard, and only then publishes the
    marts; a failing guard leaves every mart folder untouched. `stored` gives both
    inputs with columns that the run itself doesn't read, for the profile.
    """
    parsed = P.filtered_sessions(sessions, start_date, end_date, geo_id)
    clean, _, builder = prepare(sessions, catalog, start_date, end_date, geo_id)
    audits = audit_tables(parsed, clean, catalog, _stored(*(stored or (sessions, catalog)), start_date, end_date, geo_id))
    audit_dir = audit_path.rstrip("/")
    for name, df in audits.items() if audit_dir else ():
        df.write.mode("overwrite").parquet(f"{audit_dir}/{name}.parquet")
    check_join_fanout(clean, catalog)
    return publish(spark, builder, output_path)


def report_run(
    spark: SparkSession,
    sessions: DataFrame,
    catalog: DataFrame,
    output_path: str,
    report_path: str,
    columns: list[str],
    analytics: bool = True,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
) -> DataFrame:
    """Distribution and analytics reports from the enriched sessions, then the marts.

    The tagged report rows are written to `report_path` first; the marts are
    then published as `build_marts` does. Returns the report rows. Without a
    report to make the marts are still built; an empty path is not written to.
    """
    clean, cat, builder = prepare(sessions, catalog, start_date, end_date, geo_id)
    enriched = enrich_sessions(clean, cat)
    rows = R.report_rows(builder, enriched, clean, cat, columns, analytics)
    with kept(builder.profile, builder.types, builder.genres, builder.activity, builder.user_title):
        if report_path:
            rows.write.mode("overwrite").parquet(report_path)
    publish(spark, builder, output_path)
    return spark.read.parquet(report_path) if report_path else rows


def filtered_report_run(
    spark: SparkSession,
    sessions: DataFrame,
    catalog: DataFrame,
    output_path: str,
    columns: list[str],
    analytics: bool = True,
    start_date: str | None = None,
    end_date: str | None = None,
    geo_id: str | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Audit, reports and marts of the sessions that the filters keep.

    The fan-out guard runs first, so a failing run writes nothing. The audit
    tables go to `<output_path>_audit`, the report rows to `<output_path>_reports`
    and the marts to `output_path`; an empty path writes nothing. Returns the
    report rows and four audit counts. `stored` is as in `audited_build`.
    """
    parsed = P.filtered_sessions(sessions, start_date, end_date, geo_id)
    clean, cat, builder = prepare(sessions, catalog, start_date, end_date, geo_id)
    check_join_fanout(clean, catalog)
    output = output_path.rstrip("/")
    audits = audit_tables(parsed, clean, catalog, _stored(*(stored or (sessions, catalog)), start_date, end_date, geo_id))
    rows = R.report_rows(builder, enrich_sessions(clean, cat), clean, cat, columns, analytics).unionByName(
        R.audit_rows(audits["cleaning_impact"], audits["join_audit"])
    )
    if not output:
        return rows
    for name, df in audits.items():
        df.write.mode("overwrite").parquet(f"{output}_audit/{name}.parquet")
    with kept(builder.profile, builder.types, builder.genres, builder.activity, builder.user_title):
        rows.write.mode("overwrite").parquet(f"{output}_reports")
    publish(spark, builder, output)
    return spark.read.parquet(f"{output}_reports")
