"""Near duplicates among embeddings: pairs with a cosine at or above a limit, found through an inverted multi-index.

Each half of the vectors has its own codebook, and the two codebooks form a grid of
cells. A vector lies in its nearest cell and visits further cells, nearest first, as
far as a vector at the very limit may lie for the recall asked for. Vectors that meet
in a cell are compared in full.

A crowd of near copies would fill a few cells and be compared pair by pair. In crowded
cells such copies form balls, so narrow that any two members are linked. A ball takes
part as one vector with a radius, which tells for most partners at once that all of its
members are linked with them or none. Only what a ball's edge cuts through is compared
member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed
from bookpulse.llm.near_duplicates import connected, whole_groups

# Vectors that a cell holds on average, and the most centroids of a codebook.
CELL_SIZE = 500
MOST_CENTROIDS = 1024
# About how many vectors the codebooks are learned from: so many per centroid, and LEAST_SAMPLE at least.
SAMPLE_PER_CENTROID = 32
LEAST_SAMPLE = 10_000
# Tries at finding the crowds of a cell.
PIVOTS = 8
# Angles are compared with this much room for rounding; what lies within is compared in full.
ROUNDING = 1e-7


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of the rows by k-means."""
    if not rows.shape[1]:
        return np.zeros((1, 0))
    centroids = rows[np.random.default_rng(0).permutation(len(rows))[:size]]
    for _ in range(rounds):
        nearest = np.concatenate([distances(part, centroids).argmin(1) for part in np.array_split(rows, len(rows) // 4096 + 1)])
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in rows.T], axis=1)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids, less the squared length of the row."""
    return (centroids**2).sum(1) - 2 * rows @ centroids.T


class Grid:
    """Two codebooks, and how far beyond its nearest cell a vector looks for partners."""

    def __init__(self, sample: np.ndarray, centroids: int, angle: float, recall: float):
        self.half = (sample.shape[1] + 1) // 2
        self.books = [learn_codebook(part, centroids) for part in (sample[:, : self.half], sample[:, self.half :])]
        # Partners at the largest angle lie in a random direction; a ball's partners lie further off by its width.
        rng = np.random.default_rng(1)
        rows = sample[rng.permutation(len(sample))[:2000]]
        aside = rng.normal(size=rows.shape)
        aside -= (aside * rows).sum(1, keepdims=True) * rows
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        self.radii = angle * np.array([0, 0.125, 0.25, 0.375, 0.5])
        self.reach = []
        for radius in self.radii:
            wide = min(angle + 2 * radius, np.pi)
            other = np.cos(wide) * rows + np.sin(wide) * aside
            beyond = self._beyond(rows, other)
            if not radius:  # either of two single vectors can find the other
                beyond = np.minimum(beyond, self._beyond(other, rows))
            self.reach.append(np.quantile(beyond, recall) + 1e-9)

    def excess(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each half, how much further than the nearest centroid the others are."""
        costs = [distances(part, book) for part, book in zip((rows[:, : self.half], rows[:, self.half :]), self.books)]
        return [cost - cost.min(1, keepdims=True) for cost in costs]

    def _beyond(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How far each row must look to find the cell of the other."""
        places = [part.argmin(1) for part in self.excess(others)]
        return sum(part[np.arange(len(rows)), place] for part, place in zip(self.excess(rows), places))

    def visits(self, rows: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """The cells that each row visits, its own first."""
        reach = np.array(self.reach)[np.searchsorted(self.radii, np.minimum(radii, self.radii[-1]))]
        found = []
        for first, second, limit in zip(*self.excess(rows), reach):
            # Both halves in the order of their distance: a row of cells ends where the sum exceeds the limit.
            a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
            a = a[: np.searchsorted(first[a], limit, "right")]
            ends = np.searchsorted(second[b], limit - first[a], "right")
            found.append(np.concatenate([i * len(second) + b[:end] for i, end in zip(a, ends)]).astype(np.int32))
        return found


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _balls(placed: DataFrame, cell_limit: int, angle: float) -> DataFrame:
    """Members of balls in crowded cells: node, ball (its smallest node), centre and distance from it as an angle."""
    drawn = [F.struct(F.lit(i).alias("place"), F.min_by("unit", F.xxhash64("node", F.lit(i))).alias("unit")) for i in range(PIVOTS)]
    pivots = placed.groupBy("cell").agg(F.count("*").alias("n"), F.array(*drawn).alias("pivots")).where(F.col("n") > cell_limit)
    nearest = F.array_max(F.transform("pivots", lambda p: F.struct(_dot(p["unit"], F.col("unit")).alias("cosine"), p["place"].alias("place"))))
    near = placed.join(pivots, "cell").select("cell", "node", "unit", nearest.alias("near"))
    near = checkpointed(near.where(F.col("near.cosine") >= np.cos(angle)).select("cell", "node", "unit", "near.place"))
    # The middle of the vectors near a pivot is closer to all of them than the pivot is.
    middle = near.groupBy("cell", "place").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("centre"))
    length = F.sqrt(_dot(F.col("centre"), F.col("centre")))
    middle = middle.withColumn("centre", F.transform("centre", lambda c: c / length))
    turned = F.acos(F.least(F.lit(1.0), _dot(F.col("unit"), F.col("centre")))).alias("turned")
    return (
        near.join(middle, ["cell", "place"])
        .select("cell", "place", "node", "centre", turned)
        .where(F.col("turned") <= angle / 2 - ROUNDING)
    )


def _meetings(rows: DataFrame, limit: int) -> DataFrame:
    """Rows by bucket, in which those `asking` are compared with those `asked`.

    `rows` are grouped by `place`. Groups with over `limit` rows on either side are dealt
    into blocks, and each two blocks meet in a bucket of their own.
    """
    sizes = rows.groupBy("place").agg(
        *[F.ceil(F.count_if(side) / limit).alias(f"{side}_blocks") for side in ("asking", "asked")]
    )
    dealt = rows.join(sizes.where("asking_blocks > 0 and asked_blocks > 0"), "place").withColumn("dealt", F.xxhash64("item"))
    whole = (F.col("asking_blocks") == 1) & (F.col("asked_blocks") == 1)
    parts = [dealt.where(whole).withColumn("bucket", F.col("place").cast("string"))]
    for side, other in (("asking", "asked"), ("asked", "asking")):
        own = F.pmod("dealt", f"{side}_blocks")
        facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        split = dealt.where(~whole & F.col(side)).withColumn("own", own).withColumn("facing", facing)
        bucket = F.concat_ws("/", "place", *(("own", "facing") if side == "asking" else ("facing", "own")))
        parts.append(split.withColumn("bucket", bucket).withColumn(other, F.lit(False)))
    columns = ["bucket", "item", "unit", "radius", "members", "visits", "asking", "asked"]
    joined = parts[0].select(*columns).unionByName(parts[1].select(*columns)).unionByName(parts[2].select(*columns))
    return joined.repartition("bucket").sortWithinPartitions("bucket")


def _compare(similarity: float):
    """Compares the rows of each bucket.

    Gives per item the vectors that each of its members is linked with and the smallest
    item it is connected with; and pairs (item, other) of which only some members may be linked.
    """
    angle = np.arccos(similarity)

    def pairs(group: pd.DataFrame) -> Iterator[pd.DataFrame]:
        asking, asked = group[group["asking"]], group[group["asked"]]
        a, b = asking["item"].to_numpy(), asked["item"].to_numpy()
        cosines = np.stack(asking["unit"]) @ np.stack(asked["unit"]).T
        width = asking["radius"].to_numpy()[:, None] + asked["radius"].to_numpy()
        linked, round_ = cosines >= similarity, np.nonzero(width)
        turned = np.arccos(np.clip(cosines[round_], -1, 1))
        linked[round_] = turned + width[round_] <= angle - ROUNDING
        unsure = np.zeros_like(linked)
        unsure[round_] = ~linked[round_] & (turned - width[round_] <= angle + ROUNDING)
        # Two that visit each other's cells meet twice, and then count where the smaller one asks.
        for i, j in zip(*np.nonzero((linked | unsure) & (a[:, None] >= b))):
            home = asking["visits"].iat[i]
            if a[i] == b[j] or (len(home) and home[0] in asked["visits"].iat[j]):
                linked[i, j] = unsure[i, j] = False
        yield pd.DataFrame({"item": a[np.nonzero(unsure)[0]], "links": 0, "root": 0, "other": b[np.nonzero(unsure)[1]]})
        roots, before = [a, b], None
        far = np.iinfo(np.int64).max
        while before is None or any((x != y).any() for x, y in zip(roots, before)):
            before = roots
            left = np.minimum(roots[0], np.where(linked, roots[1], far).min(axis=1, initial=far))
            roots = [left, np.minimum(roots[1], np.where(linked, left[:, None], far).min(axis=0, initial=far))]
        for items, root, links in (
            (a, roots[0], linked @ asked["members"].to_numpy()),
            (b, roots[1], asking["members"].to_numpy() @ linked),
        ):
            some = links > 0
            yield pd.DataFrame({"item": items[some], "links": links[some], "root": root[some], "other": -1})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "bucket"):
            found = [pd.DataFrame({"item": [], "links": [], "root": [], "other": []}, dtype="int64")]
            for _, group in batch.groupby("bucket", sort=False):
                found.extend(pairs(group))
            yield pd.concat(found).astype("int64")

    return compare


def link_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99, cell_limit: int = 500) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least `similarity`, copies
    included; component_id is the smallest vec_id that such links reach, and a vector is
    kept if that is its own. `recall` is the expected share of links found among pairs at
    the very limit; closer pairs are found more surely, and none below the limit counts.

    Vectors that are missing or zero or hold a missing or non-finite entry are linked with
    nothing, like rows without vec_id. Shorter vectors count as filled up with zeros. Rows
    that share a vec_id are vectors of their own. Only vec_id and embedding are read.
    """
    angle = float(np.arccos(similarity))
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    usable = usable.where(whole & F.exists("embedding", lambda c: c != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.withColumn("node", F.monotonically_increasing_id()))
    count, size = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    everything = vectors.select("vec_id", "embedding")
    if not count:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    filled = F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(size) - F.size("embedding")))
    centroids = int(np.clip(round((count / CELL_SIZE) ** 0.5), 1, MOST_CENTROIDS))
    chosen = F.pmod(F.xxhash64("embedding"), F.lit(count)) < max(SAMPLE_PER_CENTROID * centroids, LEAST_SAMPLE)
    rows = distinct.where(chosen).select(filled.alias("v")).toPandas()["v"]
    if rows.empty:
        rows = distinct.limit(1).select(filled.alias("v")).toPandas()["v"]
    grid = Grid(unit_rows(np.stack(rows)), centroids, angle, recall)

    @F.pandas_udf("unit array<double>, visits array<int>")
    def place(rows: pd.Series, radii: pd.Series) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"unit": [], "visits": []})
        units = unit_rows(np.stack(rows))
        return pd.DataFrame({"unit": list(units), "visits": grid.visits(units, radii.to_numpy())})

    placed = distinct.select("node", "copies", place(filled, F.lit(0.0)).alias("at")).select("node", "copies", "at.*")
    placed = checkpointed(placed.withColumn("cell", F.col("visits")[0]))
    balls = checkpointed(_balls(placed, cell_limit, angle))
    ball = balls.groupBy("cell", "place").agg(
        F.min("node").alias("item"), F.max("turned").alias("radius"), F.first("centre").alias("centre"), F.count("*").alias("n")
    ).where("n > 1")
    ball = checkpointed(ball)
    in_balls = balls.join(ball.select("cell", "place", "item"), ["cell", "place"]).select("node", "item")
    nodes = checkpointed(
        placed.join(in_balls, "node", "left").select("node", F.coalesce("item", "node").alias("item"), "copies", "unit", "visits", F.col("item").isNull().alias("single"))
    )
    members = nodes.groupBy("item").agg(F.sum("copies").alias("members"))
    round_items = (
        ball.select("item", "radius", place("centre", "radius").alias("at"))
        .join(members, "item")
        .select("item", "at.unit", "radius", "members", "at.visits")
    )
    single = nodes.where("single").select("item", "unit", F.lit(0.0).alias("radius"), F.col("copies").alias("members"), "visits")
    visiting = single.unionByName(round_items).select("*", F.posexplode("visits").alias("order", "place"))
    rows = visiting.withColumn("asking", F.lit(True)).withColumn("asked", F.col("order") == 0).drop("order")
    schema = "item long, links long, root long, other long"
    compared = checkpointed(_meetings(rows, cell_limit * 2).mapInPandas(_compare(similarity), schema))

    # Pairs of items of which some members may be linked: these meet as single vectors.
    unsure = checkpointed(compared.where("other >= 0").select("item", "other").withColumn("place", F.monotonically_increasing_id()))
    each = nodes.select("item", F.col("node"), "unit", "copies")
    sides = [
        unsure.select("place", F.col(column).alias("item"))
        .join(each, "item")
        .select("place", F.col("node").alias("item"), "unit", F.lit(0.0).alias("radius"), F.col("copies").alias("members"), F.array().cast("array<int>").alias("visits"), F.lit(asking).alias("asking"), F.lit(not asking).alias("asked"))
        for column, asking in (("item", True), ("other", False))
    ]
    closer = checkpointed(_meetings(sides[0].unionByName(sides[1]), cell_limit * 2).mapInPandas(_compare(similarity), schema))

    whole_links = compared.where("other < 0").groupBy("item").agg(F.sum("links").alias("links"))
    own_links = closer.groupBy(F.col("item").alias("node")).agg(F.sum("links").alias("own_links"))
    edges = compared.where("other < 0").unionByName(closer).select(F.col("item").alias("a"), F.col("root").alias("b"))
    edges = edges.unionByName(nodes.where("not single").select(F.col("node").alias("a"), F.col("item").alias("b")))
    roots = connected(edges)
    known = checkpointed(
        nodes.select("node", "item")
        .join(members, "item")
        .join(whole_links, "item", "left")
        .join(own_links, "node", "left")
        .join(roots, "node", "left")
        .join(distinct.select("node", "first_id", "embedding"), "node")
        .select(
            "embedding",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.col("members") - 1 + F.coalesce("links", F.lit(0)) + F.coalesce("own_links", F.lit(0))).alias("n_links"),
        )
    )
    component = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = known.join(component, "root").select("embedding", "n_links", "component_id")
    return (
        everything.withColumn("linked", F.when(F.col("vec_id").isNotNull(), F.col("embedding")))
        .join(found.withColumnRenamed("embedding", "linked"), "linked", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
        )
    )
