"""Titles with the same listeners, and recommendations drawn from them.

Comparing titles by their listeners means counting pairs of titles per user,
which grows with the square of a user's titles. Ordinary users stay small, but
a shared account can hold a good part of the catalog. Such heavy users are kept
out of the pair count and compared exactly in another way: titles heard by the
same heavy users form a class, and for any title only the few members of a class
with the fewest listeners can rank high through those users alone.

Recommendations add up a title's similarity to all titles a user heard. What heavy
users add to it is equal for titles of one kind, those with the same heavy users and
equally many listeners, so it is added up by kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse import schema as S

# Users with more titles than this count as heavy. It changes the work, not the result.
HEAVY_USER_TITLES = 1000

# The same for recommendations, where a heavy user costs a row for every user and kind of title.
HEAVY_ACCOUNT_TITLES = 20_000

# Titles with more listeners than this have so many neighbours that only the closer ones are looked at first.
# It changes the work, not the result.
FEW_LISTENERS = 32

# Levels of similarity end here.
LAST_LEVEL = 40

# One task looks up the neighbours of a title for about so many of its listeners.
LISTENERS_A_PART = 25_000

# Part of the needed similarity that the neighbours not looked at may add up to.
SLACK = 0.6

# Scores that are sums in another order differ by less.
ROUNDING = 1e-9

# Weight of a title's reach beside its likeness to what the user heard.
REACH_WEIGHT = 0.1


def known_listens(user_titles: DataFrame) -> DataFrame:
    """Distinct (puid, main_content_id) of known users."""
    return user_titles.where(F.col(S.USER).isNotNull()).select(S.USER, S.TITLE).distinct()


def _of_heavy(listens: DataFrame, heavy: DataFrame) -> DataFrame:
    """Titles of the users `heavy`, with the sorted array `heavy` of those that heard them."""
    return listens.join(heavy, S.USER, "left_semi").groupBy(S.TITLE).agg(F.array_sort(F.collect_set(S.USER)).alias("heavy"))


def _titles(counted: DataFrame, by_heavy: DataFrame) -> DataFrame:
    """Titles with `listeners` and the array `heavy`, empty where no heavy user heard them."""
    return counted.join(by_heavy, S.TITLE, "left").select(
        S.TITLE, "listeners", F.coalesce("heavy", F.array()).alias("heavy")
    )


def _pairs(light: DataFrame) -> DataFrame:
    """Each two titles with a shared listener, both ways round, and how many they share: title, other, common."""
    pairs = (
        light.join(light.withColumnRenamed(S.TITLE, "other"), S.USER)
        .where(F.col(S.TITLE) < F.col("other"))
        .groupBy(S.TITLE, "other")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    return pairs.unionByName(pairs.select(F.col("other").alias(S.TITLE), F.col(S.TITLE).alias("other"), "common"))


def _with_both(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs with `listeners` and `heavy` of the title, and `_listeners` and `_heavy` of the other one."""
    others = titles.select(
        F.col(S.TITLE).alias("other"), F.col("listeners").alias("_listeners"), F.col("heavy").alias("_heavy")
    )
    return pairs.join(titles, S.TITLE).join(others, "other")


def _similarity(common: Column) -> Column:
    """Common users as a share of the users of either title."""
    return common / (F.col("listeners") + F.col("_listeners") - common)


def similar_titles(listens: DataFrame, top: int = 10, heavy_user_titles: int = HEAVY_USER_TITLES) -> DataFrame:
    """The `top` titles that share most listeners with each title.

    `listens` holds distinct (puid, main_content_id). Returns main_content_id, rank,
    similar_content_id, users_in_common and similarity, the common users as a share of
    the users of either title; ties go to the smaller id. Titles without a shared
    listener have no row.
    """
    heavy = listens.groupBy(S.USER).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > heavy_user_titles)
    light = listens.join(heavy, S.USER, "left_anti")
    titles = _titles(listens.groupBy(S.TITLE).agg(F.count(F.lit(1)).alias("listeners")), _of_heavy(listens, heavy))

    # One more than `top`, since a title may be among the first of its own class.
    place = F.row_number().over(Window.partitionBy("heavy").orderBy("listeners", S.TITLE))
    first = titles.where(F.size("heavy") > 0).withColumn("_place", place).where(F.col("_place") <= top + 1)
    through_heavy = (
        titles.select(S.TITLE, F.explode("heavy").alias("_user"))
        .join(first.select(F.col(S.TITLE).alias("other"), F.explode("heavy").alias("_user")), "_user")
        .where(F.col(S.TITLE) != F.col("other"))
        .select(S.TITLE, "other", F.lit(0).cast("long").alias("common"))
    )

    candidates = (
        _pairs(light)
        .unionByName(through_heavy)
        .groupBy(S.TITLE, "other")
        .agg(F.sum("common").alias("common"))
    )
    common = F.col("common") + F.size(F.array_intersect("heavy", "_heavy"))
    scored = (
        _with_both(candidates, titles)
        .withColumn("users_in_common", common)
        .withColumn("similarity", _similarity(F.col("users_in_common")))
    )
    rank = F.row_number().over(Window.partitionBy(S.TITLE).orderBy(F.col("similarity").desc(), "other"))
    return (
        scored.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select(S.TITLE, "rank", F.col("other").alias("similar_content_id"), "users_in_common", "similarity")
    )


def by_reach(listens: DataFrame) -> DataFrame:
    """Titles with `listeners`, `reach` (their share of the users) and `place`, 1 for the most heard, ties by id.

    Titles with equally many listeners are placed by the first letter of their ids, so no task sorts all titles.
    """
    users = listens.select(S.USER).distinct().agg(F.count(F.lit(1)).alias("n"))
    titles = (
        listens.groupBy(S.TITLE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_part", F.substring(S.TITLE, 1, 1))
    )
    before = Window.orderBy(F.col("_n").desc(), "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        titles.groupBy("_n", "_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_n", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("_n", "_part").orderBy(S.TITLE))
    return titles.withColumn("_within", within).join(starts, ["_n", "_part"]).select(
        S.TITLE,
        F.col("_n").alias("listeners"),
        (F.col("_n") / users.scalar()).alias("reach"),
        (F.col("_start") + F.col("_within")).alias("place"),
    )


def _level(similarity: Column) -> Column:
    """0 for similarities above a half, 1 for those above a quarter and so on."""
    return F.when(similarity > 0, F.least(F.floor(-F.log2(similarity)), F.lit(LAST_LEVEL))).otherwise(LAST_LEVEL).cast("int")


def _neighbours(heard: DataFrame, near: DataFrame, keys: list[str]) -> DataFrame:
    """Joins titles heard with their neighbours on `keys`.

    The neighbours of a title with very many listeners are copied, so that no task serves all of these.
    """
    parts = (1 + F.floor(F.col("listeners") / LISTENERS_A_PART)).cast("int")
    copied = near.withColumn("_part", F.explode(F.sequence(F.lit(1), parts))).drop("listeners")
    return heard.withColumn("_part", 1 + F.pmod(F.hash(S.USER), parts)).join(copied, [*keys, "_part"])


def _new_titles(found: DataFrame, heard: DataFrame, *sums: Column) -> DataFrame:
    """`sums` of `found` per user and title, without the titles that the user heard."""
    marked = found.withColumn("_heard", F.lit(False)).unionByName(
        heard.select(S.USER, S.TITLE, F.lit(True).alias("_heard")), allowMissingColumns=True
    )
    # All rows of a user stay together, so the user's titles can be ranked without moving them again.
    return (
        marked.repartition(S.USER)
        .groupBy(S.USER, S.TITLE)
        .agg(*sums, F.max("_heard").alias("_heard"))
        .where(~F.col("_heard"))
        .drop("_heard")
    )


def _likely_titles(heard: DataFrame, near: DataFrame, bounds: DataFrame, others: DataFrame, top: int) -> DataFrame:
    """Titles that may be among a user's `top`: puid, main_content_id, reach and a part of the `similarity`.

    `bounds` holds per user `reached`, a score that the last title of the list has at least, `most`, what
    heavy users add to a score at most, and `least`: neighbours of titles with many listeners that are less
    similar are not looked at, and add up to less than `slack`. The similarity to titles with few listeners
    is complete. `others` (puid, main_content_id, reach) may be among the first without being a neighbour.
    """
    frequent = F.col("listeners") > FEW_LISTENERS
    levels = near.withColumn("level", F.when(frequent, _level(F.col("similarity"))).otherwise(0))
    wanted = heard.join(bounds.select(S.USER, "least"), S.USER).select(
        S.USER,
        S.TITLE,
        "listeners",
        F.when(frequent, F.col("least")).otherwise(0.0).alias("least"),
        F.explode(F.sequence(F.lit(0), F.when(frequent, _level(F.col("least"))).otherwise(0))).alias("level"),
    )
    found = (
        _neighbours(wanted, levels, [S.TITLE, "level"])
        .where(F.col("similarity") >= F.col("least"))
        .select(
            S.USER,
            F.col("other").alias(S.TITLE),
            "reach",
            F.when(frequent, 0.0).otherwise(F.col("similarity")).alias("similarity"),
            F.col("similarity").alias("_found"),
            "least",
        )
    )
    none = [F.lit(0.0).alias(name) for name in ("similarity", "_found", "least")]
    sums = [F.sum(name).alias(name) for name in ("similarity", "_found", "least")]
    at_least = F.col("_found") + REACH_WEIGHT * F.col("reach")
    at_most = at_least - F.col("least") + F.col("slack") + F.col("most")
    by_found = Window.partitionBy(S.USER).orderBy(at_least.desc())
    last = F.max(F.when(F.col("_place") == top, at_least)).over(Window.partitionBy(S.USER))
    return (
        _new_titles(found.unionByName(others.select(S.USER, S.TITLE, "reach", *none)), heard, F.max("reach").alias("reach"), *sums)
        .join(bounds.select(S.USER, "reached", "slack", "most"), S.USER)
        .where(at_most >= F.col("reached") - ROUNDING)
        .withColumn("_place", F.row_number().over(by_found))
        .withColumn("_last", last)
        .where(F.col("_last").isNull() | (at_most >= F.col("_last") - ROUNDING))
        .select(S.USER, S.TITLE, "reach", "similarity")
    )


def recommend_titles(
    listens: DataFrame,
    top: int = 10,
    heavy_user_titles: int = HEAVY_ACCOUNT_TITLES,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df.localCheckpoint(),
    users: DataFrame | None = None,
) -> DataFrame:
    """Up to `top` titles that each user has not opened: puid, rank, main_content_id, score.

    A title scores by its similarity to every title the user heard, plus a little for
    its reach. Users whose titles have too few neighbours get the most heard of the
    rest: a user of n titles is offered the n + `top` most heard ones, of which at least
    `top` are new, so the list is short only when the catalog is. `keep` stores the
    tables that are read several times, so that they are planned and computed once.
    With `users` (distinct puid) only those get a list; what is learned stays the same.

    A title that most users heard is a neighbour of nearly all others, so scoring every
    neighbour would take a row for each user and title. The closest neighbours alone
    already give a score that the last title of the list reaches at least. Only titles that
    can reach it too are scored, and these by their similarity to all titles heard.
    """
    # Users and titles are numbers until the lists are made. Equally heard titles are numbered by id.
    accounts = keep(
        listens.groupBy(S.USER).agg(F.count(F.lit(1)).alias("_n")).withColumn("number", F.monotonically_increasing_id())
    )
    names = keep(by_reach(listens))
    known = keep(
        listens.join(accounts, S.USER)
        .join(names, S.TITLE)
        .select(F.col("number").alias(S.USER), F.col("place").alias(S.TITLE), "listeners")
    )
    heard = known
    if users is not None:
        chosen = accounts.join(users, S.USER, "left_semi").select(F.col("number").alias(S.USER))
        heard = keep(known.join(chosen, S.USER, "left_semi"))
    heavy = accounts.where(F.col("_n") > heavy_user_titles).select(F.col("number").alias(S.USER))
    keep_heavy = keep
    if heavy.isEmpty():  # Tables that are known to be empty cost nothing to join.
        heavy = heavy.limit(0)

        def keep_heavy(df: DataFrame) -> DataFrame:
            return df.limit(0)

    light = known.select(S.USER, S.TITLE).join(heavy, S.USER, "left_anti")
    reach = names.select(F.col("place").alias(S.TITLE), "reach")
    titles = _titles(names.select(F.col("place").alias(S.TITLE), "listeners"), keep_heavy(_of_heavy(known, heavy)))
    kinds = keep_heavy(
        titles.where(F.size("heavy") > 0)
        .groupBy("heavy", "listeners")
        .agg(F.min(S.TITLE).alias("kind"), F.count(F.lit(1)).alias("_size"))
    )
    kind_of = keep_heavy(titles.join(kinds, ["heavy", "listeners"]).select(S.TITLE, "kind"))

    # Similarity as if only heavy users listened to both titles, per user and kind of title.
    members = kinds.select("kind", "listeners", F.explode("heavy").alias("_user"))
    alike_kinds = (
        members.join(members.select(F.col("kind").alias("other"), F.col("listeners").alias("_listeners"), "_user"), "_user")
        .groupBy("kind", "other", "listeners", "_listeners")
        .agg(F.count(F.lit(1)).alias("common"))
        .select("kind", "other", _similarity(F.col("common")).alias("similarity"))
    )
    heard_kinds = heard.join(kind_of, S.TITLE).groupBy(S.USER, "kind").agg(F.count(F.lit(1)).alias("_heard"))
    through_heavy = keep_heavy(
        heard_kinds.join(alike_kinds, "kind")
        .groupBy(S.USER, F.col("other").alias("kind"))
        .agg(F.sum(F.col("_heard") * F.col("similarity")).alias("through_heavy"))
    )

    # What the other users add for each two titles, with the reach of the second one.
    by_heavy = F.size(F.array_intersect("heavy", "_heavy"))
    near = keep(
        _with_both(_pairs(light), titles)
        .select(
            S.TITLE,
            "other",
            (_similarity(F.col("common") + by_heavy) - _similarity(by_heavy)).alias("similarity"),
            "listeners",
        )
        .join(reach.withColumnRenamed(S.TITLE, "other"), "other")
    )

    def scored(found: DataFrame) -> DataFrame:
        """Adds to `similarity` and `reach` what heavy users add, as `score`."""
        score = F.col("similarity") + F.coalesce("through_heavy", F.lit(0.0)) + REACH_WEIGHT * F.col("reach")
        return (
            found.join(kind_of, S.TITLE, "left")
            .join(through_heavy, [S.USER, "kind"], "left")
            .select(S.USER, S.TITLE, score.alias("score"))
        )

    # Some of the closest neighbours have been heard, so there are more of them than the list needs.
    by_score = Window.partitionBy(S.USER).orderBy(F.col("score").desc())
    nearest = F.row_number().over(Window.partitionBy(S.TITLE).orderBy(F.col("similarity").desc(), "other"))
    closest = _neighbours(heard, near.withColumn("_nearest", nearest).where(F.col("_nearest") <= 2 * top), [S.TITLE]).select(
        S.USER, F.col("other").alias(S.TITLE), "similarity", "reach"
    )
    reached = (
        scored(_new_titles(closest, heard, F.sum("similarity").alias("similarity"), F.max("reach").alias("reach")))
        .withColumn("_place", F.row_number().over(by_score))
        .where(F.col("_place") == top)
        .select(S.USER, F.col("score").alias("reached"))
    )
    # Titles that were not offered have at most the reach of the last one offered.
    counts = heard.groupBy(S.USER).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("listeners") > FEW_LISTENERS).alias("_frequent")
    )
    most_heavy = through_heavy.groupBy(S.USER).agg(F.max("through_heavy").alias("most"))
    beside = REACH_WEIGHT * F.coalesce("reach", F.lit(0.0)) + F.col("most")
    bounds = keep(
        counts.withColumn("_last", F.col("_n") + top)
        .join(reach.withColumnRenamed(S.TITLE, "_last"), "_last", "left")
        .join(most_heavy, S.USER, "left")
        .join(reached, S.USER, "left")
        .fillna(0.0, ["most", "reached"])
        .withColumn("_need", F.greatest(F.col("reached") - beside - ROUNDING, F.lit(0.0)))
        .withColumn("slack", F.when(F.col("_frequent") > 0, SLACK * F.col("_need")).otherwise(0.0))
        .withColumn("least", F.col("slack") / F.greatest("_frequent", F.lit(1)))
        .select(S.USER, "_last", "reached", "most", "slack", "least")
    )

    # Titles of a kind that only heavy users connect with the user's score the same, so the first new ones of the
    # best kinds are enough.
    best = F.rank().over(Window.partitionBy(S.USER).orderBy((F.col("through_heavy") + REACH_WEIGHT * F.col("reach")).desc()))
    in_kind = F.row_number().over(Window.partitionBy("kind").orderBy(S.TITLE))
    of_kinds = (
        through_heavy.join(kinds.select("kind", "_size"), "kind")
        .join(reach.withColumnRenamed(S.TITLE, "kind"), "kind")
        .join(heard_kinds, [S.USER, "kind"], "left")
        .withColumn("_heard", F.coalesce("_heard", F.lit(0)))
        .where(F.col("_size") > F.col("_heard"))
        .withColumn("_best", best)
        .where(F.col("_best") <= top)
        .join(kind_of.withColumn("_place", in_kind), "kind")
        .where(F.col("_place") <= F.col("_heard") + top)
        .select(S.USER, S.TITLE, "reach")
    )
    offered = (
        bounds.withColumn(S.TITLE, F.explode(F.sequence(F.lit(1).cast("long"), "_last")))
        .join(reach, S.TITLE)
        .where(F.col("slack") + F.col("most") + REACH_WEIGHT * F.col("reach") >= F.col("reached") - ROUNDING)
        .select(S.USER, S.TITLE, "reach")
    )

    # The similarity to titles with many listeners is looked up for the likely titles alone.
    frequent = heard.where(F.col("listeners") > FEW_LISTENERS).select(S.USER, F.col(S.TITLE).alias("other"))
    similar = (
        _likely_titles(heard, near, bounds, of_kinds.unionByName(offered), top)
        .join(frequent, S.USER, "left")
        .join(near.select(S.TITLE, "other", F.col("similarity").alias("_more")), [S.TITLE, "other"], "left")
        .repartition(S.USER)
        .groupBy(S.USER, S.TITLE)
        .agg(
            (F.max("similarity") + F.coalesce(F.sum("_more"), F.lit(0.0))).alias("similarity"), F.max("reach").alias("reach")
        )
    )
    first = scored(similar).withColumn("_place", F.rank().over(by_score)).where(F.col("_place") <= top)
    rank = F.row_number().over(Window.partitionBy(S.USER).orderBy(F.col("score").desc(), S.TITLE))
    return (
        first.select(F.col(S.USER).alias("number"), F.col(S.TITLE).alias("place"), "score")
        .join(names.select(S.TITLE, "place"), "place")
        .join(accounts.select(S.USER, "number"), "number")
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select(S.USER, "rank", S.TITLE, "score")
    )
