"""Audience reports over enriched sessions.

Where a report only needs counts and sums, sessions are first aggregated per
title, user and the report's own key, then joined to the catalog, so neither
the session-level join nor the genre explode runs on raw sessions; only the
weekday reports, whose medians need each session's hours, join sessions.
Distinct user counts are left to Spark's distinct aggregation, which first
de-duplicates on (key, user): a value held by two thirds of all sessions
(one platform) is then spread over its users, not one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import round_half_up, weekday_label
from bookpulse.functions.quantiles import DEFAULT_ACCURACY, lower_median_by_group
from bookpulse.operators.enrich import enriched_rollup
from bookpulse.operators.marts import MartBuilder
from bookpulse.operators.ranking import top_by_weight

TOP_VALUES_PER_DIMENSION = 20
TOP_LOCATIONS = 15
GENRE = "genre"


def distribution_by_column(clean_sessions: DataFrame, clean_catalog: DataFrame, column: str) -> DataFrame:
    """(column, users, sessions) for each non-NULL value of an enriched-session column.

    Ordered by users descending, then value. Sessions are counted per title,
    user and value before the catalog join (see `enrich.enriched_rollup`).
    """
    rolled = enriched_rollup(clean_sessions, clean_catalog, [column], {"_n": "*"})
    return (
        rolled.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count_distinct(S.USER).alias("users"), F.sum("_n").alias("sessions"))
        .orderBy(F.col("users").desc(), F.col(column).asc())
    )


def distribution_by_genre(marts: MartBuilder) -> DataFrame:
    """(genre, users, sessions) over genre tokens of enriched sessions.

    A session counts once per token occurrence in its title's catalog rows.
    """
    per_pair = marts.activity.groupBy(S.USER, S.TITLE).agg(F.sum("sessions").alias("_n"))
    return (
        per_pair.join(marts.genres, S.TITLE, "inner")
        .groupBy(GENRE)
        .agg(
            F.count_distinct(S.USER).alias("users"),
            F.sum(F.col("_n") * F.col("occurrences")).alias("sessions"),
        )
        .orderBy(F.col("users").desc(), F.col(GENRE).asc())
    )


def distribution_multi(
    marts: MartBuilder, clean_sessions: DataFrame, clean_catalog: DataFrame, columns: list[str]
) -> DataFrame:
    """Top 20 values by users for each requested dimension, `genre` meaning genre tokens.

    Columns: dimension, value (as text), users, sessions; ordered by the
    dimensions' request order, users descending, value ascending.
    """
    seen: list[str] = []
    for c in columns:
        if c not in seen:
            seen.append(c)
    if not seen:
        return clean_sessions.sparkSession.createDataFrame([], "dimension string, value string, users long, sessions long")
    parts = []
    for pos, name in enumerate(seen):
        dist = (
            distribution_by_genre(marts)
            if name == GENRE
            else distribution_by_column(clean_sessions, clean_catalog, name)
        )
        value = dist.columns[0]
        # Ranked before values become text, so that numbers stay in their own order.
        place = F.row_number().over(Window.orderBy(F.col("users").desc(), F.col(value).asc()))
        parts.append(
            dist.limit(TOP_VALUES_PER_DIMENSION).select(
                F.lit(pos).alias("_pos"),
                place.alias("_place"),
                F.lit(name).alias("dimension"),
                F.col(value).cast("string").alias("value"),
                "users",
                "sessions",
            )
        )
    combined = reduce(lambda a, b: a.unionByName(b), parts)
    return combined.orderBy("_pos", "_place").drop("_pos", "_place")


def content_type_report(marts: MartBuilder) -> DataFrame:
    """(main_content_type, sessions, users) with the NULL type as a group."""
    ut = marts.user_title.select(S.USER, S.TITLE, "raw_sessions")
    return (
        ut.join(marts.types, S.TITLE, "inner")
        .groupBy(S.CONTENT_TYPE)
        .agg(
            F.sum(F.col("raw_sessions") * F.col("copies")).alias("sessions"),
            F.count_distinct(S.USER).alias("users"),
        )
        .orderBy(F.col("sessions").desc(), F.col(S.CONTENT_TYPE).asc_nulls_last())
    )


def _weekday_hours(enriched: DataFrame) -> DataFrame:
    return enriched.select(weekday_label(S.DATE).alias("day_of_week"), F.col(S.HOURS).alias("hours"))


def weekday_report(enriched: DataFrame) -> DataFrame:
    """(day_of_week, avg_hours, median_hours, sessions); median approximate within 1% rank."""
    return (
        _weekday_hours(enriched)
        .groupBy("day_of_week")
        .agg(
            round_half_up(F.avg("hours")).alias("avg_hours"),
            round_half_up(F.percentile_approx("hours", 0.5, DEFAULT_ACCURACY)).alias("median_hours"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .orderBy(F.col("day_of_week").asc_nulls_last())
    )


def weekday_report_exact(enriched: DataFrame) -> DataFrame:
    """The weekday report with the exact lower median of session hours."""
    hours = _weekday_hours(enriched)
    stats = hours.groupBy("day_of_week").agg(
        round_half_up(F.avg("hours")).alias("avg_hours"), F.count(F.lit(1)).alias("sessions")
    )
    # Weekday labels plus NULL bound the groups at eight, so the medians'
    # per-group brackets are broadcast.
    med = lower_median_by_group(hours, "hours", ["day_of_week"], few_groups=True).select(
        F.col("day_of_week").alias("_d"), round_half_up("median").alias("median_hours")
    )
    return (
        stats.join(F.broadcast(med), stats["day_of_week"].eqNullSafe(med["_d"]), "inner")
        .select("day_of_week", "avg_hours", "median_hours", "sessions")
        .orderBy(F.col("day_of_week").asc_nulls_last())
    )


def geo_report(clean_sessions: DataFrame, marts: MartBuilder) -> DataFrame:
    """(usage_geo_id, avg_hours, sessions) of the 15 non-NULL locations with most sessions."""
    per_title = (
        clean_sessions.where(F.col(S.GEO).isNotNull())
        .groupBy(S.GEO, S.TITLE)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(S.HOURS).alias("_h"))
        .join(marts.profile.select(S.TITLE, "copies"), S.TITLE, "inner")
    )
    return (
        per_title.groupBy(S.GEO)
        .agg(
            F.sum(F.col("_n") * F.col("copies")).alias("sessions"),
            F.sum(F.col("_h") * F.col("copies")).alias("_hours"),
        )
        .orderBy(F.col("sessions").desc(), F.col(S.GEO).asc())
        .limit(TOP_LOCATIONS)
        .select(S.GEO, round_half_up(F.col("_hours") / F.col("sessions")).alias("avg_hours"), "sessions")
    )


def report_rows(
    marts: MartBuilder,
    enriched: DataFrame,
    clean_sessions: DataFrame,
    clean_catalog: DataFrame,
    columns: list[str],
    analytics: bool = True,
) -> DataFrame:
    """All requested reports in one tagged table.

    Columns: report, dimension, value, users, sessions, avg_hours, median_hours;
    a report's missing measures are NULL.
    """
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    parts = []
    if columns:
        parts.append(
            distribution_multi(marts, clean_sessions, clean_catalog, columns).select(
                F.lit("distribution").alias("report"),
                "dimension",
                "value",
                "users",
                "sessions",
                null_double.alias("avg_hours"),
                null_double.alias("median_hours"),
            )
        )
    if analytics:
        parts.append(
            content_type_report(marts).select(
                F.lit("content_type").alias("report"),
                F.lit(S.CONTENT_TYPE).alias("dimension"),
                F.col(S.CONTENT_TYPE).alias("value"),
                "users",
                "sessions",
                null_double.alias("avg_hours"),
                null_double.alias("median_hours"),
            )
        )
        parts.append(
            weekday_report(enriched).select(
                F.lit("weekday").alias("report"),
                F.lit("day_of_week").alias("dimension"),
                F.col("day_of_week").alias("value"),
                null_long.alias("users"),
                "sessions",
                "avg_hours",
                "median_hours",
            )
        )
        parts.append(
            geo_report(clean_sessions, marts).select(
                F.lit("geo").alias("report"),
                F.lit(S.GEO).alias("dimension"),
                F.col(S.GEO).alias("value"),
                null_long.alias("users"),
                "sessions",
                "avg_hours",
                null_double.alias("median_hours"),
            )
        )
    if not parts:
        return clean_sessions.sparkSession.createDataFrame(
            [],
            "report string, dimension string, value string, users long, sessions long, avg_hours double, median_hours double",
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_rows(cleaning_impact: DataFrame, join_audit: DataFrame) -> DataFrame:
    """Sessions read and dropped, orphans and added rows, in the form of `report_rows`."""
    counts = cleaning_impact.unpivot([], ["sessions_in", "sessions_dropped"], "dimension", "sessions").unionByName(
        join_audit.unpivot([], ["orphan_sessions", "fanout_rows"], "dimension", "sessions")
    )
    return counts.select(
        F.lit("audit").alias("report"),
        "dimension",
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("long").alias("users"),
        "sessions",
        F.lit(None).cast("double").alias("avg_hours"),
        F.lit(None).cast("double").alias("median_hours"),
    )


# Completion thresholds of the title funnel, as fractions of the title's length.
FUNNEL_STEPS = (0.25, 0.5, 0.75, 1.0)


def title_completion_funnel(marts: MartBuilder) -> DataFrame:
    """Per listened title: its known users and how many got through 25, 50, 75 and 100 percent.

    Completion is the user-title mart's capped fraction; the NULL user is not
    counted. Built from the user-title table, one row per (user, title).
    """
    ut = marts.user_title.where(F.col(S.USER).isNotNull())
    return ut.groupBy(S.TITLE).agg(
        F.count(F.lit(1)).alias("users"),
        *[
            F.count_if(F.col("finished_percent") >= F.lit(step)).alias(f"users_{int(step * 100)}")
            for step in FUNNEL_STEPS
        ],
    )


# Bounds of the session length bins, in hours; the last bin holds its upper bound too.
LENGTH_BOUNDS = (0.0, 0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 24.0)


def session_length_by_platform(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """(usage_platform_ru, bin_start, bin_end, sessions, share) for every known platform and bin, empty bins included.

    Sessions are counted per title, platform and bin before the catalog join.
    """
    bounds = F.array(*[F.lit(b) for b in LENGTH_BOUNDS[:-1]])
    binned = clean_sessions.where(F.col(S.PLATFORM).isNotNull()).withColumn(
        "_bin", F.size(F.filter(bounds, lambda bound: bound <= F.col(S.HOURS))) - 1
    )
    rolled = enriched_rollup(binned, clean_catalog, [S.PLATFORM, "_bin"], {"_n": "*"})
    numbers = range(len(LENGTH_BOUNDS) - 1)
    wide = rolled.groupBy(S.PLATFORM).agg(
        F.sum("_n").alias("_all"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("_bin") == i, F.col("_n"))), F.lit(0)) for i in numbers]).alias("_bins"),
    )
    return (
        wide.select(S.PLATFORM, "_all", F.posexplode("_bins").alias("_bin", "sessions"))
        .select(
            S.PLATFORM,
            F.get(bounds, F.col("_bin")).alias("bin_start"),
            F.get(F.array(*[F.lit(b) for b in LENGTH_BOUNDS[1:]]), F.col("_bin")).alias("bin_end"),
            F.col("sessions").cast("long").alias("sessions"),
            (F.col("sessions") / F.col("_all")).alias("share"),
        )
        .orderBy(S.PLATFORM, "bin_start")
    )


def weekday_platform_report(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """(usage_platform_ru, day_of_week, sessions, users, avg_hours) over enriched sessions.

    NULL platforms and NULL days form their own groups; avg_hours is the
    plain mean. Sessions are summed per title, user, platform and weekday
    before the catalog join.
    """
    labelled = clean_sessions.withColumn("day_of_week", weekday_label(S.DATE))
    rolled = enriched_rollup(
        labelled, clean_catalog, [S.PLATFORM, "day_of_week"], {"_n": "*", "_h": S.HOURS}
    )
    return (
        rolled.groupBy(S.PLATFORM, "day_of_week")
        .agg(
            F.sum("_n").alias("sessions"),
            F.count_distinct(S.USER).alias("users"),
            (F.sum("_h") / F.sum("_n")).alias("avg_hours"),
        )
        .orderBy(F.col(S.PLATFORM).asc_nulls_last(), F.col("day_of_week").asc_nulls_last())
    )


def user_retention_by_week(marts: MartBuilder) -> DataFrame:
    """Weekly retention of user cohorts.

    A known user's cohort is the Monday-starting week of their first dated
    session; for each cohort and each week offset since then, `users` counts
    the cohort's users active in that week and `share` divides it by the
    cohort's size. Built from the daily mart, one row per user and day.
    """
    weeks = (
        marts.daily_user_mart.where(F.col(S.USER).isNotNull() & F.col("session_date").isNotNull())
        .select(S.USER, F.date_trunc("week", F.col("session_date")).cast("date").alias("week"))
        .distinct()
    )
    per_user = Window.partitionBy(S.USER)
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(per_user))
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    per_cohort = Window.partitionBy("cohort_week")
    return counts.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"),
        "users",
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(per_cohort).alias("cohort_users"),
    ).select(
        "cohort_week", "week_offset", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("share")
    )


def platform_loyalty(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Per known user: hours, platforms used, favourite platform and its share of the hours.

    The favourite is chosen as `ranking.top_value_by_hours` chooses it (NULL
    can win); `platforms_used` counts non-NULL platforms; the share is NULL
    for a user with no hours.
    """
    rolled = enriched_rollup(clean_sessions, clean_catalog, [S.PLATFORM], {"_h": S.HOURS})
    per_platform = (
        rolled.where(F.col(S.USER).isNotNull()).groupBy(S.USER, S.PLATFORM).agg(F.sum("_h").alias("_h"))
    )
    totals = per_platform.groupBy(S.USER).agg(
        F.sum("_h").alias("total_hours"), F.count(S.PLATFORM).alias("platforms_used")
    )
    favourite = top_by_weight(per_platform, S.USER, S.PLATFORM, "_h", "favourite_platform")
    fav_hours = favourite.join(
        per_platform.withColumnRenamed(S.USER, "_u"),
        (favourite[S.USER] == F.col("_u")) & favourite["favourite_platform"].eqNullSafe(per_platform[S.PLATFORM]),
        "inner",
    ).select(S.USER, "favourite_platform", F.col("_h").alias("_fav_h"))
    return totals.join(fav_hours, S.USER, "inner").select(
        S.USER,
        "total_hours",
        "platforms_used",
        "favourite_platform",
        F.when(F.col("total_hours") > 0, F.col("_fav_h") / F.col("total_hours")).alias("favourite_share"),
    )
