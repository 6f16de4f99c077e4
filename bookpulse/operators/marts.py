"""The five engagement marts.

Every mart is defined over enriched sessions (clean sessions joined to the
clean catalog), but none is computed by joining the catalog to each session.
Sessions are aggregated first, with map-side partial aggregation, to the
grain each mart needs; the catalog enters through small per-title profiles
(`catalog.title_profile`, `title_types`, `title_genres`) joined to those
aggregates. A title listed k times multiplies its sums by k, exactly as the
session-level join would.

This keeps the skewed keys harmless: a title holding a tenth of all sessions
or one account holding a third of them becomes a handful of pre-aggregated
rows per map task before any shuffle.

`MartBuilder` holds the shared intermediate tables. With `combine=True` it
first rolls sessions up to one row per (user, title, day, platform) and
reuses that table for every mart; the full build persists it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.functions.columns import weekday_label
from bookpulse.operators.catalog import title_genres, title_profile, title_types
from bookpulse.operators.ranking import rank_by_hours, top_by_weight

DAY = "session_date"


def session_activity(clean_sessions: DataFrame) -> DataFrame:
    """Sessions reduced to the columns the marts read, one row per session.

    Flags become plain booleans (NULL counts as false); `sessions` is 1.
    """
    return clean_sessions.select(
        S.USER,
        S.TITLE,
        F.col(S.DATE).alias(DAY),
        S.PLATFORM,
        F.col(S.HOURS).alias("hours"),
        F.lit(1).cast("long").alias("sessions"),
        F.coalesce(F.col(S.ADULT), F.lit(False)).alias("adult"),
        F.coalesce(F.col(S.KIDS), F.lit(False)).alias("kids"),
    )


def combine_activity(activity: DataFrame) -> DataFrame:
    """Roll activity up to one row per (user, title, day, platform).

    The result has the same columns, so every mart can read either form.
    """
    return activity.groupBy(S.USER, S.TITLE, DAY, S.PLATFORM).agg(
        F.sum("hours").alias("hours"),
        F.sum("sessions").alias("sessions"),
        F.bool_or("adult").alias("adult"),
        F.bool_or("kids").alias("kids"),
    )


def title_reach(progress: DataFrame, activity: DataFrame) -> DataFrame:
    """Users, hours, mean completion and platforms of each title in `progress`, one row per (user, title)."""
    per_title = progress.groupBy(S.TITLE).agg(
        F.count(S.USER).alias("unique_users"),
        F.sum("total_hours").alias("total_hours"),
        (F.avg("finished_percent") * F.lit(100.0)).alias("avg_finished_percent"),
    )
    platforms = (
        activity.where(F.col(S.PLATFORM).isNotNull())
        .groupBy(S.TITLE)
        .agg(F.count_distinct(S.PLATFORM).alias("platforms_count"))
    )
    return per_title.join(platforms, S.TITLE, "left").withColumn(
        "platforms_count", F.coalesce(F.col("platforms_count"), F.lit(0)).cast("long")
    )


class MartBuilder:
    """Lazy definitions of the marts over one clean session set and catalog."""

    def __init__(self, activity: DataFrame, clean_catalog: DataFrame):
        self.activity = activity
        # Joins can split a popular title only if both sides are shuffled for them. Rebalancing
        # this small table undoes its partitioning by title, which would save its side the shuffle.
        self.profile = title_profile(clean_catalog).hint("rebalance")
        self.types = title_types(clean_catalog)
        self.genres = title_genres(clean_catalog)

    @classmethod
    def for_sessions(
        cls, clean_sessions: DataFrame, clean_catalog: DataFrame, combine: bool = False
    ) -> MartBuilder:
        """Marts over clean sessions; `combine` first rolls them up (see `combine_activity`)."""
        activity = session_activity(clean_sessions)
        return cls(combine_activity(activity) if combine else activity, clean_catalog)

    # -- shared intermediate tables -------------------------------------------------

    @cached_property
    def user_title(self) -> DataFrame:
        """One row per (user, title) of enriched sessions, with the catalog multiplicity.

        A sort-merge join with the catalog would leave all rows of a title in
        one task, for every aggregate after it too. The shuffle by user and
        title lets adaptive execution split the join of a very popular title.
        After a broadcast join the rows already lie this way, and Spark leaves
        the shuffle out.
        """
        per_pair = self.activity.groupBy(S.USER, S.TITLE).agg(
            F.sum("hours").alias("raw_hours"),
            F.sum("sessions").alias("raw_sessions"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.bool_or("adult").alias("adult"),
            F.bool_or("kids").alias("kids"),
        )
        total = F.col("raw_hours") * F.col("copies")
        joined = per_pair.join(self.profile, S.TITLE, "inner").select(
            S.USER,
            S.TITLE,
            "raw_hours",
            "raw_sessions",
            "copies",
            total.alias("total_hours"),
            (F.col("raw_sessions") * F.col("copies")).alias("sessions_count"),
            F.least(total / F.col("max_duration"), F.lit(1.0)).alias("finished_percent"),
            "first_date",
            "last_date",
            "adult",
            "kids",
        )
        return joined.repartition(S.USER, S.TITLE)

    @cached_property
    def user_genre_hours(self) -> DataFrame:
        """(user, genre) sums before ranking; the NULL user is left out."""
        pairs = self.user_title.where(F.col(S.USER).isNotNull()).select(
            S.USER,
            S.TITLE,
            "raw_hours",
            "raw_sessions",
            (F.col("finished_percent") >= 1.0).alias("completed"),
            "adult",
            "kids",
        )
        return (
            pairs.join(self.genres, S.TITLE, "inner")
            .groupBy(S.USER, "genre")
            .agg(
                F.sum(F.col("raw_hours") * F.col("occurrences")).alias("total_hours"),
                F.sum(F.col("raw_sessions") * F.col("occurrences")).alias("sessions_count"),
                F.count_if("completed").alias("completed_count"),
                F.count_if("adult").alias("adult_count"),
                F.count_if("kids").alias("kids_count"),
            )
        )

    @cached_property
    def enriched_users(self) -> DataFrame:
        """One-row table: distinct users of enriched sessions, NULL counted as one more."""
        return self.user_title.select(S.USER).distinct().agg(F.count(F.lit(1)).alias("users"))

    # -- marts ---------------------------------------------------------------------------

    @cached_property
    def user_content_mart(self) -> DataFrame:
        """How far each user got through each title."""
        ut = self.user_title
        return ut.select(
            S.USER,
            S.TITLE,
            "total_hours",
            "sessions_count",
            "finished_percent",
            (F.col("finished_percent") >= 1.0).cast("int").alias("is_completed"),
            F.col("last_date").alias("last_listening_date"),
            (F.datediff("last_date", "first_date") + F.lit(1)).cast("int").alias("days_spent"),
            (F.col("total_hours") / F.col("sessions_count")).alias("avg_session_hours"),
        )

    @cached_property
    def user_genre_mart(self) -> DataFrame:
        """Ranked genre affinity of each known user."""
        return rank_by_hours(self.user_genre_hours, S.USER, "total_hours", "genre", "genre_rank").select(
            *S.MART_SCHEMAS[S.USER_GENRE_MART].fieldNames()
        )

    @cached_property
    def daily_user_mart(self) -> DataFrame:
        """Activity of each user on each business day."""
        per_title = (
            self.activity.groupBy(S.USER, DAY, S.TITLE)
            .agg(F.sum("hours").alias("raw_hours"), F.sum("sessions").alias("raw_sessions"))
            .join(self.profile.select(S.TITLE, "copies"), S.TITLE, "inner")
        )
        return (
            per_title.groupBy(S.USER, DAY)
            .agg(
                F.count(F.lit(1)).alias("content_count"),
                F.sum(F.col("raw_hours") * F.col("copies")).alias("hours_spent"),
                F.sum(F.col("raw_sessions") * F.col("copies")).alias("sessions_count"),
            )
            .select(
                S.USER,
                DAY,
                weekday_label(DAY).alias("day_of_week"),
                "content_count",
                "hours_spent",
                "sessions_count",
            )
        )

    @cached_property
    def favourite_type(self) -> DataFrame:
        """Each known user's content type with most hours."""
        per_type = (
            self.user_title.where(F.col(S.USER).isNotNull())
            .select(S.USER, S.TITLE, "raw_hours")
            .join(self.types, S.TITLE, "inner")
            .groupBy(S.USER, S.CONTENT_TYPE)
            .agg(F.sum(F.col("raw_hours") * F.col("copies")).alias("_hours"))
        )
        return top_by_weight(per_type, S.USER, S.CONTENT_TYPE, "_hours", "favorite_content_type")

    @cached_property
    def favourite_platform(self) -> DataFrame:
        """Each known user's platform with most hours."""
        per_platform = (
            self.activity.where(F.col(S.USER).isNotNull())
            .groupBy(S.USER, S.PLATFORM, S.TITLE)
            .agg(F.sum("hours").alias("raw_hours"))
            .join(self.profile.select(S.TITLE, "copies"), S.TITLE, "inner")
            .groupBy(S.USER, S.PLATFORM)
            .agg(F.sum(F.col("raw_hours") * F.col("copies")).alias("_hours"))
        )
        return top_by_weight(per_platform, S.USER, S.PLATFORM, "_hours", "favourite_platform")

    @cached_property
    def user_mart(self) -> DataFrame:
        """One profile per user, the NULL user included."""
        titles = self.user_title.select(
            S.USER,
            "total_hours",
            "finished_percent",
            "last_date",
            F.col("adult").cast("long").alias("adult"),
            F.col("kids").cast("long").alias("kids"),
            F.lit(1).cast("long").alias("title_row"),
            F.lit(None).cast("date").alias("day"),
        )
        # Taken from the activity, so that the daily mart need not be computed for this one.
        active = self.activity.join(self.profile.select(S.TITLE), S.TITLE, "left_semi").select(S.USER, DAY).distinct()
        days = active.select(
            S.USER,
            F.lit(None).cast("double").alias("total_hours"),
            F.lit(None).cast("double").alias("finished_percent"),
            F.lit(None).cast("date").alias("last_date"),
            F.lit(0).cast("long").alias("adult"),
            F.lit(0).cast("long").alias("kids"),
            F.lit(0).cast("long").alias("title_row"),
            F.col(DAY).alias("day"),
        )
        # One shuffle by user over title-level and day-level rows together.
        base = (
            titles.unionByName(days)
            .groupBy(S.USER)
            .agg(
                F.sum("total_hours").alias("total_hours"),
                F.count("day").alias("active_days"),
                F.sum("title_row").alias("unique_content_count"),
                F.avg("finished_percent").alias("completion_rate"),
                F.max("last_date").alias("last_date"),
                F.sum("adult").alias("adult_content_count"),
                F.sum("kids").alias("kids_content_count"),
            )
        )
        genres = self.user_genre_mart.groupBy(S.USER).agg(
            F.count(F.lit(1)).alias("unique_genres_count"),
            F.max(F.when(F.col("genre_rank") == 1, F.col("genre"))).alias("favorite_genre"),
        )
        # Plain equi-joins on the user: the NULL user matches none of these
        # per-user tables, so its five joined columns stay NULL.
        joined = (
            base.join(genres, S.USER, "left")
            .join(self.favourite_type, S.USER, "left")
            .join(self.favourite_platform, S.USER, "left")
        )
        return joined.select(
            S.USER,
            "total_hours",
            "active_days",
            "unique_content_count",
            "unique_genres_count",
            F.when(F.col(S.USER).isNotNull(), F.col("completion_rate")).alias("completion_rate"),
            "favorite_genre",
            "favorite_content_type",
            "favourite_platform",
            "last_date",
            "adult_content_count",
            "kids_content_count",
        )

    @cached_property
    def content_mart(self) -> DataFrame:
        """Reach, hours, completion, platform spread and popularity of each listened title."""
        users = self.enriched_users.select("users").scalar()
        return title_reach(self.user_title, self.activity).select(
            S.TITLE,
            "unique_users",
            "total_hours",
            "avg_finished_percent",
            "platforms_count",
            (F.col("unique_users") / users).alias("popularity"),
        )

    def marts(self) -> dict[str, DataFrame]:
        """All five marts by name, in publication order."""
        return {
            S.USER_CONTENT_MART: self.user_content_mart,
            S.USER_GENRE_MART: self.user_genre_mart,
            S.USER_MART: self.user_mart,
            S.CONTENT_MART: self.content_mart,
            S.DAILY_USER_MART: self.daily_user_mart,
        }
