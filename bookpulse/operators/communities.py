"""Communities of titles that share an audience.

Titles are linked to those most similar to them. Communities start as single titles
and merge in pairs, all over the graph at once: two of them merge when each is the
other's best partner. The best partner is the one whose links exceed most what their
total links would let expect, for the size of the smaller community; once no links exceed
that, merging would lower the modularity and ends. Every step is a join or an
aggregation, and the number of steps grows with the logarithm of the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse import schema as S

# Weights are whole numbers, so that sums don't depend on the order of rows.
WEIGHT_UNITS = 1_000_000


def title_links(similar: DataFrame) -> DataFrame:
    """Linked titles once each, a < b, with their weight, from main_content_id, similar_content_id and similarity."""
    ends = F.col(S.TITLE), F.col("similar_content_id")
    weight = F.round(F.col("similarity") * WEIGHT_UNITS).cast("long")
    return similar.groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(F.max(weight).alias("weight"))


def _both_ends(pairs: DataFrame, *columns: str | Column) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("end"), *columns)


def _partners(links: DataFrame, total: int) -> DataFrame:
    """Communities a and b that are each other's best partner, with their joint strength."""
    expected = F.col("strength_a").cast("double") * F.col("strength_b") / (2 * total)
    gain = (F.col("weight") - expected) / F.least("strength_a", "strength_b")
    candidates = links.select(F.struct(gain.alias("gain"), "a", "b", (F.col("strength_a") + F.col("strength_b")).alias("strength")).alias("pair"), "a", "b")
    best = _both_ends(candidates.where(F.col("pair.gain") > 0), "pair").groupBy("end").agg(F.max("pair").alias("pair"))
    return best.groupBy("pair").agg(F.count(F.lit(1)).alias("_ends")).where(F.col("_ends") == 2).select("pair.*")


def title_communities(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each linked title's community, numbered from 1, largest first, ties by smallest title.

    `links` holds a, b and weight, as `title_links` gives them. `keep` stores a table, so
    that each step starts from the result of the one before.
    """
    links = keep(links)
    strengths = keep(_both_ends(links, "weight").groupBy("end").agg(F.sum("weight").alias("strength")))
    total = links.agg(F.sum("weight")).first()[0] or 0
    members = strengths.select(F.col("end").alias(S.TITLE), F.col("end").alias("into"))
    for side in "ab":
        links = links.join(strengths.select(F.col("end").alias(side), F.col("strength").alias(f"strength_{side}")), side)
    links = keep(links)
    while True:
        pairs = keep(_partners(links, total))
        if pairs.isEmpty():
            break
        merged = _both_ends(pairs, F.col("a").alias("joined"), "strength")
        members = keep(
            members.join(merged, F.col("into") == F.col("end"), "left").select(S.TITLE, F.coalesce("joined", "into").alias("into"))
        )
        for side in "ab":
            moved = merged.select(F.col("end").alias(side), "joined", "strength")
            links = links.join(moved, side, "left").withColumns(
                {side: F.coalesce("joined", side), f"strength_{side}": F.coalesce("strength", f"strength_{side}")}
            ).drop("joined", "strength")
        swap = F.col("a") > F.col("b")
        links = keep(
            links.where("a != b")
            .select(
                F.least("a", "b").alias("a"),
                F.greatest("a", "b").alias("b"),
                "weight",
                F.when(swap, F.col("strength_b")).otherwise(F.col("strength_a")).alias("strength_a"),
                F.when(swap, F.col("strength_a")).otherwise(F.col("strength_b")).alias("strength_b"),
            )
            .groupBy("a", "b", "strength_a", "strength_b")
            .agg(F.sum("weight").alias("weight"))
        )
    sizes = members.groupBy("into").agg(F.count(F.lit(1)).alias("_size"))
    number = F.row_number().over(Window.orderBy(F.col("_size").desc(), "into"))
    return members.join(sizes.select("into", number.alias("community")), "into").select(S.TITLE, "community")


def modularity(links: DataFrame, communities: DataFrame) -> float:
    """How much more weight lies inside the communities than their titles' links would let expect; 0 without links."""
    for side in "ab":
        links = links.join(communities.select(F.col(S.TITLE).alias(side), F.col("community").alias(f"in_{side}")), side)
    inside = F.when(F.col("in_a") == F.col("in_b"), F.col("weight")).otherwise(0)
    ends = F.explode(F.array("in_a", "in_b")).alias("community")
    total, within = links.agg(F.sum("weight"), F.sum(inside)).first()
    if not total:
        return 0.0
    share = links.select(ends, "weight").groupBy("community").agg((F.sum("weight") / (2 * total)).alias("share"))
    return within / total - share.agg(F.sum(F.col("share") ** 2)).first()[0]
