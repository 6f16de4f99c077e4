"""Segments of users with similar listening habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse import schema as S

# Habits that grow without bound enter as logarithms.
COUNTED = ["total_hours", "active_days", "unique_content_count", "unique_genres_count"]
HABITS = [*COUNTED, "completion_rate"]
PROFILE = [f"_{name}" for name in HABITS]
# Decimals kept of a scaled habit, so that equal users stay equal whatever order their hours were summed in.
DECIMALS = 6
ATTEMPTS = 10


def user_profiles(user_mart: DataFrame) -> DataFrame:
    """Known users with their habits and the same scaled to mean 0 and deviation 1 (0 where all are equal)."""
    habits = user_mart.where(F.col(S.USER).isNotNull()).select(
        S.USER, *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in HABITS]
    )
    raw = {name: F.log1p(name) if name in COUNTED else F.col(name) for name in HABITS}
    stats = habits.agg(
        *[F.avg(value).alias(f"{name}_mean") for name, value in raw.items()],
        *[F.stddev_pop(value).alias(f"{name}_dev") for name, value in raw.items()],
    ).first()
    scaled = []
    for name, value in raw.items():
        mean, dev = stats[f"{name}_mean"], stats[f"{name}_dev"]
        # Adding 0.0 turns a negative zero into zero.
        scaled.append((F.round((value - mean) / dev, DECIMALS) + 0.0 if dev and dev > 1e-9 else F.lit(0.0)).alias(f"_{name}"))
    return habits.select("*", *scaled)


def segment_users(profiles: DataFrame, k: int = 5) -> DataFrame:
    """`profiles` with `segment`, 1 to k, the segment with most hours per user first.

    Clusters distinct profiles, each weighted by its users, so that users with equal
    profiles share a segment. With k distinct profiles or fewer, each is a segment.
    """
    distinct = profiles.groupBy(*PROFILE).agg(
        F.count(F.lit(1)).cast("double").alias("_users"), F.sum("total_hours").alias("_hours")
    )
    few = distinct.limit(k + 1).count() <= k
    if few:
        clustered = distinct.withColumn("_cluster", F.concat_ws(" ", *PROFILE))
    else:
        points = VectorAssembler(inputCols=PROFILE, outputCol="_point").transform(distinct)
        means = KMeans(k=k, featuresCol="_point", predictionCol="_cluster", weightCol="_users", maxIter=100, tol=1e-6)
        for seed in range(ATTEMPTS):  # a start may leave a cluster empty
            clustered = means.setSeed(seed).fit(points).transform(points)
            if clustered.select("_cluster").distinct().count() == k:
                break
        else:
            raise ValueError(f"no division into {k} segments found")
    clusters = clustered.groupBy("_cluster").agg((F.sum("_hours") / F.sum("_users")).alias("_mean")).collect()  # k rows
    order = [row["_cluster"] for row in sorted(clusters, key=lambda row: (-row["_mean"], row["_cluster"]))]
    number = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("_cluster")).cast("int") if order else F.lit(0)
    return profiles.join(clustered.select(*PROFILE, number.alias("segment")), PROFILE)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Users of each segment and their mean habits."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(name).alias(name) for name in HABITS]
    )
