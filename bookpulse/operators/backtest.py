"""Testing recommendations on what users opened afterwards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators.similarity import by_reach, recommend_titles

TEST_DAYS = 7


def split_listens(activity: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (puid, main_content_id) up to the day `cutoff`, and those that test users opened first in the week after.

    Users without past sessions or without a new title are no test users.
    """
    known = activity.where(F.col(S.USER).isNotNull())
    day = F.lit(cutoff).cast("date")
    past = known.where(F.col("session_date") <= day).select(S.USER, S.TITLE).distinct()
    later = known.where((F.col("session_date") > day) & (F.col("session_date") <= F.date_add(day, TEST_DAYS)))
    new = later.select(S.USER, S.TITLE).distinct().join(past, [S.USER, S.TITLE], "left_anti")
    return past, new.join(past, S.USER, "left_semi")


def popular_titles(listens: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """For each of `users` the most heard titles they have not opened: puid, rank, main_content_id.

    A user of n titles finds them among the n + `top` most heard ones.
    """
    heard = listens.join(users, S.USER, "left_semi")
    offered = (
        heard.groupBy(S.USER)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(S.USER, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n") + top)).alias("place"))
        .join(by_reach(listens), "place")
        .join(heard, [S.USER, S.TITLE], "left_anti")
    )
    rank = F.row_number().over(Window.partitionBy(S.USER).orderBy("place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= top).select(S.USER, "rank", S.TITLE)


def recommendation_lists(
    past: DataFrame, new: DataFrame, top: int = 10, keep: Callable[[DataFrame], DataFrame] = lambda df: df.localCheckpoint()
) -> DataFrame:
    """Each test user's list by method, 'popular' or 'personal', learned from `past` alone: method, puid, rank, main_content_id."""
    users = keep(new.select(S.USER).distinct())
    lists = {"popular": popular_titles(past, users, top), "personal": recommend_titles(past, top, keep=keep, users=users)}
    popular, personal = (df.select(F.lit(name).alias("method"), S.USER, "rank", S.TITLE) for name, df in lists.items())
    return popular.unionByName(personal)


def score_lists(lists: DataFrame, new: DataFrame) -> DataFrame:
    """Per method: users, hit_rate, recall and titles_shown.

    hit_rate is the share of test users whose list holds a new title of theirs, recall
    the mean share of their new titles that it holds. An empty list counts as a miss.
    """
    methods = new.sparkSession.createDataFrame([("popular",), ("personal",)], "method string")
    wanted = new.groupBy(S.USER).agg(F.count(F.lit(1)).alias("_new"))
    users = wanted.agg(F.count(F.lit(1)).alias("users"))
    found = (
        lists.join(new, [S.USER, S.TITLE])
        .groupBy("method", S.USER)
        .agg(F.count(F.lit(1)).alias("_found"))
        .join(wanted, S.USER)
        .groupBy("method")
        .agg(F.count(F.lit(1)).alias("_hits"), F.sum(F.col("_found") / F.col("_new")).alias("_shares"))
    )
    shown = lists.groupBy("method").agg(F.countDistinct(S.TITLE).alias("titles_shown"))
    scored = methods.withColumn("users", users.scalar()).join(found, "method", "left").join(shown, "method", "left")

    def per_user(total: str):
        return F.when(F.col("users") > 0, F.coalesce(total, F.lit(0)) / F.col("users"))

    return scored.select(
        "method",
        "users",
        per_user("_hits").alias("hit_rate"),
        per_user("_shares").alias("recall"),
        F.coalesce("titles_shown", F.lit(0)).cast("long").alias("titles_shown"),
    )
