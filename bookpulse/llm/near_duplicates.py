"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from chosen paths. In each of several runs a set keeps those of
its shingles that a seeded hash selects, about 1 / (similarity * size) of them,
so two similar sets share a selected shingle with good odds in every run, and
the number of runs follows from the recall asked for. Sets with a shared shingle
form a bucket. Buckets above `bucket_limit` are split on a few further shingles,
chosen anew for each bucket; small ones are compared set by set. A bucket that
further shingles don't make smaller, because its sets are alike, is compared in blocks.

Equal sets are one class and take part once. A pair that shares several buckets
counts in the first only, so links are added up without listing pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed
from bookpulse.llm.text_stats import words_of

LEVELS = 3
# Shared shingles on which two similar sets in a large bucket are expected to stay together.
SPLITS = 3
# Shingles a set keeps for splitting buckets, as far as it has them.
POOL = 32
# Part of a bucket that may share a further shingle before the bucket's sets count as alike.
ALIKE = 0.8
SHINGLE_WORDS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes, remembering the hashes of words."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words, self.known = words, {}

    def __call__(self, text: str) -> np.ndarray:
        """A text shorter than a shingle is one shingle; one without words has none."""
        words = words_of(text)
        if len(self.known) > 500_000:
            self.known = {}
        for word in words:
            if word not in self.known:
                self.known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(hashes))
        if not width:
            return hashes
        shingles = np.zeros(len(hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles = (shingles ^ hashes[shift : shift + len(shingles)]) * FACTOR
            shingles ^= shingles >> np.uint64(29)
        return np.unique(shingles)


def select_paths(shingles: np.ndarray, runs: int, similarity: float, expected: int = 1) -> np.ndarray:
    """The shingles that a set chooses over all runs, about `expected` / similarity in each."""
    if not len(shingles):
        return shingles
    limit = np.uint64(min(2**64 - 1, int(2**64 * expected / (similarity * len(shingles)))))
    chosen = np.zeros(len(shingles), bool)
    for run in range(runs):
        mixed = (shingles ^ np.uint64(0xA24BAED4963EE407 * (expected * 1000 + run + 1) % 2**64)) * FACTOR
        mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
        chosen |= mixed ^ (mixed >> np.uint64(29)) <= limit
    return shingles[chosen]


def parted() -> float:
    """The chance that splitting a large bucket, level by level, parts two similar sets."""
    chance = 0.0
    for _ in range(LEVELS - 1):
        chance = math.exp(-SPLITS * (1 - chance))
    return chance


def runs_for(recall: float) -> int:
    """Runs after which similar sets still share a bucket, even if all were split, but for half the chance of 1 - recall."""
    return math.ceil(math.log(2 / (1 - recall)) / (1 - parted()))


def least_agreement(similarity: float, runs: int, recall: float) -> float:
    """The part of the larger choice of shingles that two sets must share to be worth comparing.

    The hardest pair to find is a long text at the very similarity that is contained in
    another. The shingles both choose, and those only one of them chooses, are then
    Poisson distributed. The limit is the highest at which such a pair is lost, here or
    because it shares no bucket, with a chance of 1 - recall at most.
    """
    counts = np.arange(200)
    logs = np.cumsum(np.log(np.maximum(counts, 1)))

    def chances(mean: float) -> np.ndarray:
        return np.exp(counts * math.log(max(mean, 1e-300)) - mean - logs)

    shared, single = chances(runs)[1:], np.minimum(1, np.cumsum(chances(runs * (1 / similarity - 1))))
    for ratio in np.arange(0, 100, 0.25):  # chosen by one set only, for each shared one
        allowed = np.minimum(counts[1:] * ratio, counts[-1]).astype(int)
        if math.exp(-runs * (1 - parted())) + shared @ (1 - single[allowed] ** 2) <= 1 - recall:
            return 1 / (1 + ratio)
    return 0.0


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by a column, cut so that each of its groups is in one batch."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[column].iloc[-1]
        if batch[column].iloc[0] == last and (not rest or rest[0][column].iloc[-1] == last):
            rest.append(batch)
            continue
        ends = batch[column] == last
        yield pd.concat([*rest, batch[~ends]], ignore_index=True)
        rest = [batch[ends]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1  # members of one set only are shared by nobody
    used = count[place] > 1
    owner, place = owner[used], common[place[used]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common[-1]) + 1 if len(values) else 0, 4096):
        table = np.zeros((len(sets), 4096), np.float32)
        here = (place >= start) & (place < start + 4096)
        table[owner[here], place[here] - start] = 1
        total += table @ table.T
    return total


def _first_meeting(group: pd.DataFrame) -> np.ndarray:
    """Which pairs of a bucket's sets meet here first: they share no smaller path."""
    path = group["path"].iloc[0]
    first = shared_counts([paths[paths < path] for paths in map(np.asarray, group["paths"])]) == 0
    sides = group["side"].to_numpy()
    if sides.any():  # a pair of blocks: only pairs across, or within the block that is compared with itself
        first &= (sides[:, None] != sides) | (sides[:, None] == 3)
    np.fill_diagonal(first, False)
    return first


def _groups(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    ends = [*(np.flatnonzero(np.diff(batch["bucket"].to_numpy())) + 1), len(batch)]
    start = 0
    for end in ends:
        if end - start > 1:
            yield batch.iloc[start:end]
        start = end


def _likely(agreement: float):
    """Of each bucket, the sets with a partner whose chosen shingles agree well enough to be worth comparing."""

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "bucket"):
            kept = [batch.iloc[:0]]
            for group in _groups(batch):
                chosen = [np.asarray(row) for row in group["chosen"]]
                sizes = np.array([len(row) for row in chosen])
                alike = shared_counts(chosen) >= agreement * np.maximum(sizes[:, None], sizes) - 1e-6
                kept.append(group[(alike & _first_meeting(group)).any(axis=1)])
            yield pd.concat(kept)

    return likely


def _compare(similarity: float):
    """Compares the sets of each bucket: per set, the documents it is linked to and the smallest set it is connected with."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in whole_groups(batches, "bucket"):
            found = [pd.DataFrame({"rep": [], "links": [], "root": []}, dtype="int64")]
            for group in _groups(batch):
                sets = [shingle(text) for text in group["text"]]
                sizes = np.array([len(s) for s in sets])
                shared = shared_counts(sets)
                linked = (shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6) & _first_meeting(group)
                rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
                root, before = rep.copy(), None
                while before is None or (before != root).any():
                    before = root
                    root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
                rows = linked.any(axis=1)
                found.append(pd.DataFrame({"rep": rep[rows], "links": (linked @ copies)[rows], "root": root[rows]}))
            yield pd.concat(found)

    return compare


def _paths(classes: DataFrame, bucket_limit: int) -> DataFrame:
    """The paths on which sets are compared: rep, path (a number) and n, the sets that share it, two at least."""
    rows = classes.select("rep", F.explode("chosen").alias("path"), F.lit(None).cast("long").alias("parent"))
    settled = []
    for level in range(1, LEVELS + 1):
        counts = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        sized = checkpointed(rows.join(counts, "path"))
        final = (F.col("n") <= bucket_limit) | F.coalesce(F.col("n") > ALIKE * F.col("parent"), F.lit(False)) | F.lit(level == LEVELS)
        settled.append(sized.where(final).select("rep", "path", "n"))
        large = sized.where(~final)
        if level == LEVELS or large.isEmpty():
            break
        # A shingle's hash with the path decides, so that every bucket is split on other shingles.
        further = F.filter("pool", lambda s: F.pmod(F.xxhash64(s, "path"), F.lit(1_000_000)) < F.col("rate") * 1_000_000)
        rows = large.join(classes.select("rep", "pool", "rate"), "rep").select(
            "rep", "path", F.explode(further).alias("token"), F.col("n").alias("parent")
        )
        rows = rows.select("rep", F.xxhash64("path", "token").alias("path"), "parent")
    joined = settled[0]
    for part in settled[1:]:
        joined = joined.unionByName(part)
    return checkpointed(joined)


def _buckets(paths: DataFrame, bucket_limit: int) -> DataFrame:
    """Sets by bucket: bucket (a number), path, side, rep."""
    small = paths.where(F.col("n") <= bucket_limit).select("rep", "path", F.lit(0).alias("block"), F.lit(0).alias("side"))
    # Large buckets are dealt into blocks; each two blocks meet in a bucket of their own.
    dealt = small.unionByName(_blocks(paths.where(F.col("n") > bucket_limit), bucket_limit))
    return dealt.select(F.xxhash64("path", "block").alias("bucket"), "path", "side", "rep")


def _blocks(rows: DataFrame, bucket_limit: int) -> DataFrame:
    """Rows (rep, path, n) of large buckets dealt into blocks, once for each pair of blocks."""
    blocks = F.ceil(F.col("n") * 2 / bucket_limit)
    dealt = rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("rep"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("rep", "path", "blocks", "own", other)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2)
    block = (low * F.col("blocks") + high + 1).cast("int")
    return pairs.select("rep", "path", block.alias("block"), side.alias("side"))


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b): each node with the smallest node of its component, as (node, root).

    Alternates two steps that tie every node's larger, then its smaller
    neighbours to the smallest one, until nothing changes. The number of rounds
    grows with the logarithm of the longest chain.
    """

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        near = edges.join(least, "a")
        tied = near.where("b > a" if larger else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            tied = tied.unionByName(least.select("a", F.col("m").alias("b")))
        return tied.where("a != b").distinct()

    edges, state = checkpointed(edges.where("a != b").distinct()), None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum("b")).first()
        if row == state or not row[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, edges = row, checkpointed(tie(tie(edges, True), False))


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999, bucket_limit: int = 4000
) -> DataFrame:
    """Per document: doc_id, class_id and n_links.

    n_links counts the other documents at or above the similarity, exact copies
    included; class_id is the smallest doc_id of all documents that such links
    connect. NULL texts and texts without words are linked to nothing. Repeated rows
    count as documents of their own; different texts under one doc_id share their links.
    """
    runs = runs_for(recall)
    agreement = least_agreement(similarity, runs, recall)

    @F.pandas_udf("digest binary, chosen array<long>, pool array<long>, rate double")
    def profile(texts: pd.Series) -> pd.DataFrame:
        shingle, rows = Shingler(), []
        for text in texts:
            shingles = shingle(text)
            chosen, pool = select_paths(shingles, runs, similarity), select_paths(shingles, 1, similarity, POOL)
            rate = SPLITS / min(POOL, similarity * max(len(shingles), 1))
            digest = hashlib.md5(shingles).digest() if len(shingles) else None
            rows.append((digest, chosen.astype(np.int64), pool.astype(np.int64), rate))
        return pd.DataFrame(rows, columns=["digest", "chosen", "pool", "rate"])

    text = F.coalesce("text", F.lit(""))
    profiles = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), profile(text).alias("p"))
    profiles = checkpointed(profiles.select("doc_id", "text_hash", "p.*"))
    first = F.min_by(F.struct("text_hash", "chosen", "pool", "rate"), F.struct("doc_id", "text_hash"))
    classes = checkpointed(
        profiles.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), first.alias("first"))
        .select("digest", "rep", "copies", "first.*")
    )
    paths = _paths(classes, bucket_limit)
    known_paths = paths.groupBy("rep").agg(F.collect_set("path").alias("paths"))
    sets = classes.select("rep", "text_hash", "copies", "chosen").join(known_paths, "rep")
    buckets = _buckets(paths, bucket_limit).join(sets, "rep")
    schema = "bucket long, path long, side int, rep long, text_hash long, copies long, chosen array<long>, paths array<long>"
    ordered = buckets.select("bucket", "path", "side", "rep", "text_hash", "copies", "chosen", "paths").repartition("bucket")
    likely = checkpointed(ordered.sortWithinPartitions("bucket").mapInPandas(_likely(agreement), schema))
    # One text for each set, however often its row is repeated.
    key = ["rep", "text_hash"]
    texts = docs.select(F.col("doc_id").alias("rep"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    texts = texts.join(likely.select(*key), key, "left_semi").groupBy(*key).agg(F.first("text").alias("text"))
    compared = checkpointed(
        likely.drop("chosen").join(texts, key)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(_compare(similarity), "rep long, links long, root long")
    )
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected(compared.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = (
        classes.select("digest", "rep", "copies")
        .join(links, "rep", "left")
        .join(roots.select(F.col("node").alias("rep"), "root"), "rep", "left")
    )
    return profiles.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id",
        F.coalesce("root", "rep", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with all its columns."""
    kept = find_near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
