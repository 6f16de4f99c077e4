"""Orders in which many users start one title after another."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S

MIN_SHARE = 0.002
# No user starts as many titles one after another; PrefixSpan asks for a bound.
LONGEST_PATH = 10_000


def title_paths(progress: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Paths of two or more titles that at least two users and `min_share` of all follow.

    `progress` holds (puid, main_content_id, first_date) of known users, one row for each
    pair. A user follows a path when they started its titles on strictly rising dates.
    Returns path, titles, users and next_share, the share of those on the path up to its
    last title who went on to it.
    """
    sequences = (
        progress.groupBy(S.USER, "first_date")
        .agg(F.array_sort(F.collect_set(S.TITLE)).alias("started"))
        .groupBy(S.USER)
        .agg(F.array_sort(F.collect_list(F.struct("first_date", "started"))).alias("days"))
        .select(F.col("days.started").alias("sequence"))
    )
    users = progress.select(S.USER).distinct().count()
    least = max(2, math.ceil(min_share * users - 1e-9))
    spark = progress.sparkSession
    if users < least:
        return spark.createDataFrame([], "path string, titles int, users long, next_share double")
    # Half a user less, since the share is turned into a number of users by rounding up.
    miner = PrefixSpan(minSupport=(least - 0.5) / users, maxPatternLength=LONGEST_PATH)
    found = miner.findFrequentSequentialPatterns(sequences)
    # Titles that were started on the same day form one step; paths have one title a step.
    steps = found.where(F.forall("sequence", lambda step: F.size(step) == 1)).select(
        F.flatten("sequence").alias("steps"), F.col("freq").alias("users")
    )
    before = steps.select(F.col("steps").alias("_before"), F.col("users").alias("_users"))
    longer = steps.where(F.size("steps") > 1).withColumn("_before", F.slice("steps", 1, F.size("steps") - 1))
    return longer.join(before, "_before").select(
        F.array_join("steps", " > ").alias("path"),
        F.size("steps").alias("titles"),
        "users",
        (F.col("users") / F.col("_users")).alias("next_share"),
    )
