"""Input audits: profiles, NULL counts, invalid hours, bad durations, duplicate keys,
cleaning impact and the session-catalog join audit.

Each audit is one aggregate per table (a single scan), returned as a small
DataFrame instead of log lines, so a run can store or check it. Duplicates
are reported, never removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse import schema as S
from bookpulse.functions.columns import valid_session_hours
from bookpulse.operators.catalog import median_duration, usable_duration


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def schema_text(df: DataFrame) -> str:
    """Columns in stored order as `name:type` pairs with Spark SQL type names."""
    return ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and schema text of each named table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.lit(schema_text(df)).alias("schema"),
            )
            for name, df in tables.items()
        ]
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, nulls, pct) for every column holding a NULL. NaN is not NULL."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        # Name the value columns by position so any column name works, then
        # restore the names with a literal map lookup.
        long = counts.unpivot("_rows", [f"_n{i}" for i in range(len(df.columns))], "_pos", "nulls")
        names = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(f"_n{i}"), F.lit(c))])
        parts.append(
            long.where(F.col("nulls") > 0).select(
                F.lit(name).alias("table"),
                names[F.col("_pos")].alias("column"),
                "nulls",
                (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("pct"),
            )
        )
    return _union(parts)


def invalid_hours_audit(parsed_sessions: DataFrame) -> DataFrame:
    """One row: all sessions and those failing the hours validity rule."""
    return parsed_sessions.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~valid_session_hours()).alias("invalid_rows")
    )


def duration_audit(catalog: DataFrame) -> DataFrame:
    """One row: NULL, exactly-zero and negative durations, counted apart (NaN in none)."""
    d = F.col(S.DURATION)
    return catalog.agg(
        F.count_if(d.isNull()).alias("null_count"),
        F.count_if(d == 0).alias("zero_count"),
        F.count_if(d < 0).alias("negative_count"),
    )


def duplicate_keys(parsed_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """(table, key, n) for each session id or title id stored more than once."""

    def dups(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"), "n")
        )

    return dups(parsed_sessions, S.SESSIONS_TABLE, S.SESSION_ID).unionByName(
        dups(catalog, S.CATALOG_TABLE, S.TITLE)
    )


def quality_report(parsed_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """All findings as (table, check, column, n) rows with n > 0."""
    nulls = null_profile({S.SESSIONS_TABLE: parsed_sessions, S.CATALOG_TABLE: catalog}).select(
        "table", F.lit("nulls").alias("check"), "column", F.col("nulls").alias("n")
    )
    invalid = invalid_hours_audit(parsed_sessions).select(
        F.lit(S.SESSIONS_TABLE).alias("table"),
        F.lit("invalid_hours").alias("check"),
        F.lit(None).cast("string").alias("column"),
        F.col("invalid_rows").alias("n"),
    )
    durations = duration_audit(catalog)
    duration_rows = durations.unpivot(
        [], ["null_count", "zero_count", "negative_count"], "_kind", "n"
    ).select(
        F.lit(S.CATALOG_TABLE).alias("table"),
        F.concat(F.regexp_replace("_kind", "_count$", ""), F.lit("_duration")).alias("check"),
        F.lit(S.DURATION).alias("column"),
        "n",
    )
    dup_rows = (
        duplicate_keys(parsed_sessions, catalog)
        .groupBy("table")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "table",
            F.lit("duplicate_keys").alias("check"),
            F.when(F.col("table") == S.SESSIONS_TABLE, F.lit(S.SESSION_ID))
            .otherwise(F.lit(S.TITLE))
            .alias("column"),
            "n",
        )
    )
    return _union([nulls, invalid, duration_rows, dup_rows]).where(F.col("n") > 0)


def cleaning_impact(parsed_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row summarising what cleaning dropped, filled and imputed."""
    valid = valid_session_hours()
    sessions = parsed_sessions.agg(
        F.count(F.lit(1)).alias("sessions_in"),
        F.count_if(~valid).alias("sessions_dropped"),
        F.count_if(valid & F.col(S.APP_VERSION).isNull()).alias("app_version_filled"),
    )
    titles = catalog.agg(
        F.count(F.lit(1)).alias("catalog_rows"), F.count_if(~usable_duration()).alias("durations_imputed")
    )
    median = median_duration(catalog).select("median_duration")
    return sessions.select(
        "sessions_in",
        "sessions_dropped",
        (F.col("sessions_in") - F.col("sessions_dropped")).alias("sessions_kept"),
        "app_version_filled",
        titles.select("catalog_rows").scalar().alias("catalog_rows"),
        titles.select("durations_imputed").scalar().alias("durations_imputed"),
        median.scalar().alias("median_duration"),
    )


def _join_counts(clean_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: clean sessions before the join, rows after it, and orphan sessions.

    Computed from per-title counts on both sides, so the session-level join
    itself never runs: rows after = sum over titles of sessions x catalog copies.
    """
    per_title = clean_sessions.groupBy(S.TITLE).agg(F.count(F.lit(1)).alias("_s"))
    copies = catalog.groupBy(S.TITLE).agg(F.count(F.lit(1)).alias("_k"))
    return per_title.join(copies, S.TITLE, "left").agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("sessions_before"),
        F.coalesce(F.sum(F.col("_s") * F.col("_k")), F.lit(0)).cast("long").alias("sessions_after"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_s"))), F.lit(0)).cast("long").alias("orphan_sessions"),
    )


def join_audit(clean_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows before and after the catalog join, orphans lost and fan-out added."""
    c = _join_counts(clean_sessions, catalog)
    lost = F.col("sessions_before") - F.col("sessions_after")
    return c.select(
        "sessions_before",
        "sessions_after",
        lost.alias("rows_lost"),
        F.when(F.col("sessions_before") > 0, F.lit(100.0) * lost / F.col("sessions_before"))
        .cast("double")
        .alias("pct_lost"),
        "orphan_sessions",
        (F.col("sessions_after") - (F.col("sessions_before") - F.col("orphan_sessions"))).alias("fanout_rows"),
    )


FANOUT_MESSAGE = "session-catalog join added "


def join_fanout_guard(clean_sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row (sessions_before, sessions_after, passed); evaluating it fails when the join adds rows."""
    c = _join_counts(clean_sessions, catalog)
    added = F.col("sessions_after") - F.col("sessions_before")
    # A filter, since Spark would skip a failing column that nobody reads.
    failure = F.raise_error(F.concat(F.lit(FANOUT_MESSAGE), added.cast("string"), F.lit(" rows")))
    passed = F.when(added > 0, failure.cast(T.BooleanType())).otherwise(F.lit(True))
    return c.where(passed).select("sessions_before", "sessions_after", F.lit(True).alias("passed"))
