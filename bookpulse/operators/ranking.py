"""Per-user rankings: genre rank and favourite value by listening hours.

Both partition by user only after the data is aggregated to (user, value),
so a partition holds one row per distinct value of that user (genres,
platforms, content types), never the user's sessions.

Sums of hours depend on summation order in the last bits, so sums within a
relative 1e-9 of each other count as equal and the tie-break decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse import schema as S
from bookpulse.operators.enrich import enriched_rollup

RELATIVE_TIE = 1e-9


def rank_by_hours(
    df: DataFrame, partition: str, value: str, tie: str, out: str, rel_tol: float = RELATIVE_TIE
) -> DataFrame:
    """Number rows 1..n within `partition` by `value` descending, `tie` ascending.

    Values within `rel_tol` of the previous one in descending order join its
    tie group; within a tie group the order is `tie` ascending (NULL last).
    No two rows share a number.
    """
    by_value = Window.partitionBy(partition).orderBy(F.col(value).desc(), F.col(tie).asc_nulls_last())
    prev = F.lag(value).over(by_value)
    starts = F.when(prev.isNull() | (prev - F.col(value) > F.lit(rel_tol) * F.abs(prev)), 1).otherwise(0)
    running = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_group = Window.partitionBy(partition).orderBy(F.col("_tie_group"), F.col(tie).asc_nulls_last())
    return (
        df.withColumn("_starts", starts)
        .withColumn("_tie_group", F.sum("_starts").over(running))
        .withColumn(out, F.row_number().over(by_group))
        .drop("_starts", "_tie_group")
    )


def rank_within_user(user_genre_hours: DataFrame) -> DataFrame:
    """(puid, genre, total_hours) with genre_rank: 1 for the most listened genre."""
    return rank_by_hours(user_genre_hours, S.USER, "total_hours", "genre", "genre_rank").select(
        S.USER, "genre", "total_hours", "genre_rank"
    )


def top_by_weight(
    df: DataFrame, key: str, value: str, weight: str, out: str, rel_tol: float = RELATIVE_TIE
) -> DataFrame:
    """For each `key`, the `value` with the largest `weight`; one row per key.

    `df` holds one row per (key, value). Weights within `rel_tol` of the
    largest tie; ties go to the smallest value, NULL only when every tied
    value is NULL.
    """
    best = F.max(weight).over(Window.partitionBy(key))
    return (
        df.withColumn("_best", best)
        .where(F.col(weight) >= F.col("_best") - F.lit(rel_tol) * F.abs(F.col("_best")))
        .groupBy(key)
        .agg(F.min(value).alias(out))
    )


def top_value_by_hours(clean_sessions: DataFrame, clean_catalog: DataFrame, dim: str, out: str | None = None) -> DataFrame:
    """Each user's favourite value of `dim`: the one with most enriched hours.

    `dim` is any column of enriched sessions. The NULL user forms its own
    group and NULL is an ordinary value. Hours are summed per user, title
    and value before the catalog join (see `enrich.enriched_rollup`).
    """
    rolled = enriched_rollup(clean_sessions, clean_catalog, [dim], {"_hours": S.HOURS})
    per_value = rolled.groupBy(S.USER, dim).agg(F.sum("_hours").alias("_hours"))
    return top_by_weight(per_value, S.USER, dim, "_hours", out or dim)
