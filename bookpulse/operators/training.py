"""Training rows for the recommender: what was known of each started title on a cutoff day, and what followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators.marts import MartBuilder

DAYS_AHEAD = 7


def return_training_set(clean_sessions: DataFrame, clean_catalog: DataFrame, cutoff: str) -> DataFrame:
    """One row per known user and title started up to `cutoff`, labelled by `returned`.

    All features come from marts over the sessions up to the cutoff alone; `returned` is 1
    if the user came back to the title in the seven days after it. Sessions without a date
    are left out.
    """
    day = F.to_date(F.lit(cutoff))
    marts = MartBuilder.for_sessions(clean_sessions.where(F.col(S.DATE) <= day), clean_catalog, combine=True)
    progress = marts.user_content_mart.where(F.col(S.USER).isNotNull())
    users = marts.user_mart.select(
        S.USER, F.col("total_hours").alias("user_hours"), F.col("active_days").alias("user_active_days"), "completion_rate"
    )
    ranks = (
        progress.select(S.USER, S.TITLE)
        .join(marts.genres.select(S.TITLE, "genre"), S.TITLE)
        .join(marts.user_genre_mart.select(S.USER, "genre", "genre_rank"), [S.USER, "genre"])
        .groupBy(S.USER, S.TITLE)
        .agg(F.min("genre_rank").alias("best_genre_rank"))
    )
    later = clean_sessions.where((F.col(S.DATE) > day) & (F.col(S.DATE) <= F.date_add(day, DAYS_AHEAD)))
    came_back = later.select(S.USER, S.TITLE).distinct().withColumn("returned", F.lit(1))
    return (
        progress.join(users, S.USER)
        .join(ranks, [S.USER, S.TITLE], "left")
        .join(marts.content_mart.select(S.TITLE, "popularity"), S.TITLE)
        .join(came_back, [S.USER, S.TITLE], "left")
        .select(
            S.USER,
            S.TITLE,
            "total_hours",
            "sessions_count",
            "finished_percent",
            F.datediff(day, "last_listening_date").alias("days_since_last"),
            "user_hours",
            "user_active_days",
            "completion_rate",
            "best_genre_rank",
            "popularity",
            F.coalesce("returned", F.lit(0)).alias("returned"),
        )
    )
