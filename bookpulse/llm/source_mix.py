"""Mixing document sources to target weights.

The mix is as large as the corpus. Each source's target is its weight's share
of it, but no source is repeated more than `max_epochs` times: what a capped
source can't give is shared among the others by weight until no target is above
its cap. Targets are then met with whole passes over a source and a seeded
sample of its documents for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import WORD, all_columns

# Documents of a source are put in hash order by way of this many buckets, so
# that no task has to order a whole source.
BUCKET_BITS = 12


def cycling_weights(source: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, ..., cycle, repeating over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(source.asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("double")


def source_targets(sizes: DataFrame, max_epochs: float = 3.0, weight: Column | None = None) -> DataFrame:
    """Targets for (source, source_size): adds `target`, by capped water-filling.

    Sources fill up in the order of cap per weight. One is capped if an even
    share, by weight, of what is left when its turn comes is above its cap; the
    rest share what remains. That is where repeated capping and resharing ends.
    The windows run over one row per source, never over documents.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("fill_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sized = (
        sizes.withColumn("weight", cycling_weights(F.col("source")) if weight is None else weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("total_weight", F.sum("weight").over(everything))
    )
    left = F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.col("total_weight") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    capped = sized.withColumn("capped", left / weight_left >= F.col("fill_at"))
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))) / (
        F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    )
    return capped.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).alias("target")
    )


def _planned(docs: DataFrame, max_epochs: float, seed: int) -> DataFrame:
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        all_columns(docs, "row"),
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.shiftright(place, 64 - BUCKET_BITS).alias("bucket"),
        F.coalesce("source", F.lit("")).alias("source_key"),
        F.col("source").isNull().alias("no_source"),
    )
    key = ["source_key", "no_source"]
    buckets = rows.groupBy(*key, "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), max_epochs
    ).select(F.coalesce("source", F.lit("")).alias("source_key"), F.col("source").isNull().alias("no_source"), "source_size", "target")
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        buckets.drop("source")
        .withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(targets, key)
        .drop("bucket_size")
    )
    within = Window.partitionBy(*key, "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    middle = F.col("start") + F.col("up_to") - F.col("size") / 2
    part = F.col("target") - F.col("whole") * F.col("source_size")
    return (
        rows.withColumn("up_to", F.sum("size").over(within))
        .join(starts, [*key, "bucket"])
        .withColumn("whole", whole)
        .withColumn("repeats", (F.col("whole") + F.when(middle < part, 1).otherwise(0)).cast("int"))
    )


def mix_plan(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (its source's
    words in the mix), repeats and taken (size times repeats). A source's taken
    words miss its target by half a document at most. NULL texts have no words;
    documents without a source form one source of their own; repeated rows are
    counted as documents of their own. Only the hash of the id and the seed
    decide, so reruns agree.
    """
    return _planned(docs, max_epochs, seed).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mix_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document with all its columns, as often as the plan takes it."""
    planned = _planned(docs, max_epochs, seed).where("repeats > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
