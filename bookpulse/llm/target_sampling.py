"""Documents that resemble a target collection, drawn by importance resampling.

A document's features are its words and its pairs of neighbouring words, hashed
into buckets by their CRC-32. A bucket gains weight by how much more often the
target uses it than the documents do; a document weighs the mean of its buckets.
Gumbel noise from a hash of the id is added, so that taking the highest scores
is a weighted draw without replacement that every rerun repeats.

Each distinct feature is hashed once per chunk of texts: features of equal length
form the rows of a matrix of bytes, and the CRCs of all rows advance together,
column by column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed

BUCKETS = 10_000
# Bytes of text whose features are held at once.
CHUNK_BYTES = 4_000_000
# Longer features are rare and would take a step per byte for few rows, so they are hashed one at a time.
LONG_FEATURE = 1_000

# ASCII capitals in lower case; other ASCII characters than letters and digits separate words.
LOWERED = bytes(range(256)).lower()
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWERED)


def _crc_table() -> np.ndarray:
    """The CRC-32 of every byte (reflected polynomial EDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(0xEDB88320)
    return table


CRC_TABLE = _crc_table()


def crc_of_rows(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def bucket_features(features: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of each feature."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    found = np.zeros(len(features), np.uint16)
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(features) else ():
        members = [features[i] for i in same]
        if len(members[0]) > LONG_FEATURE:
            crc = np.fromiter(map(zlib.crc32, members), np.uint32, len(members))
        else:
            crc = crc_of_rows(np.frombuffer(b"".join(members), np.uint8).reshape(len(members), -1))
        found[same] = crc % buckets
    return found


def chunk_buckets(texts: list[bytes], buckets: int) -> list[np.ndarray]:
    """The buckets of each text's words and pairs of words, with repeats."""
    split = [text.translate(WORD_BYTES).split() for text in texts]
    words = [word for doc in split for word in doc]
    number = dict(zip(dict.fromkeys(words), range(len(words))))
    distinct = list(number)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    ends = np.cumsum([len(doc) for doc in split])
    single = bucket_features(distinct, buckets)[ids] if words else np.zeros(0, np.uint16)
    pairs, place = np.unique(ids[:-1] * len(distinct) + ids[1:], return_inverse=True)
    first, second = np.divmod(pairs, max(len(distinct), 1))
    # Pairs that reach into the next text are left out below.
    joined = [distinct[a] + b" " + distinct[b] for a, b in zip(first.tolist(), second.tolist())]
    double = bucket_features(joined, buckets)[place]
    starts = [0, *ends[:-1]]
    return [np.concatenate([single[a:b], double[a : max(a, b - 1)]]) for a, b in zip(starts, ends)]


def _chunks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def with_features(docs: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """`columns` of the documents, and `features`, the buckets of the text packed into two bytes each."""
    if buckets > 65_536:
        raise ValueError("at most 65536 buckets are possible")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([found.tobytes() for chunk in _chunks(texts) for found in chunk_buckets(chunk, buckets)], dtype=object)

    return docs.select(*columns, features(F.coalesce("text", F.lit("")).cast("binary")).alias("features"))


def bucket_counts(featured: DataFrame, buckets: int) -> DataFrame:
    """How many features fall into each bucket: (bucket, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, np.uint16), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    return featured.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(of_docs: DataFrame, of_target: DataFrame, buckets: int) -> list[int]:
    """What each bucket adds to a weight: a thousand times the log of how much likelier the target uses it."""
    totals = [counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double")).scalar() for counts in (of_docs, of_target)]
    both = of_docs.withColumnRenamed("n", "s").join(of_target.withColumnRenamed("n", "t"), "bucket", "full")
    s, t = (F.coalesce(c, F.lit(0)).cast("double") for c in ("s", "t"))
    ratio = (t + 1) * (totals[0] + buckets) / ((s + 1) * (totals[1] + buckets))
    gains = dict.fromkeys(range(buckets), 0) | dict(both.select("bucket", F.floor(1000 * F.log(ratio))).collect())
    return [gains[bucket] for bucket in range(buckets)]


def score_documents(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank.

    `rank` counts from 1 over the `percent` of the documents with at least
    `least_words` words that have the highest scores, ties to the smaller doc_id,
    and is NULL for all others. A missing text has no features and weighs 0; a
    missing doc_id draws its noise as an empty one and comes first among ties.
    Rows that share a doc_id share its noise. Without a target text all buckets of
    equal counts gain alike. Only doc_id and text are read.
    """
    featured = checkpointed(with_features(docs, buckets, "doc_id"))
    counts = [checkpointed(bucket_counts(x, buckets)) for x in (featured, with_features(target, buckets))]
    gains = np.array(bucket_gains(*counts, buckets))  # one number for each bucket

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        found = (gains[np.frombuffer(features, np.uint16)] for features in packed)
        return pd.Series([int(x.sum()) // len(x) if len(x) else 0 for x in found], dtype="int64")

    n_features = (F.length("features") / 2).cast("long")  # n words have n - 1 pairs
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = checkpointed(
        featured.select("doc_id", n_features.alias("n_features"), weight("features").alias("weight")).select(
            "*",
            (F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))).alias("score"),
            (F.col("n_features") >= 2 * least_words - 1).alias("eligible"),
        )
    )
    eligible = scored.where("eligible")
    drawn = eligible.agg(F.floor(F.count("*") * percent / 100)).scalar()
    # Scores are whole numbers within a fixed range, so their table stays small however many documents there are.
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = eligible.groupBy("score").agg(F.count("*").alias("ties")).select(
        "score", F.lit(True).alias("eligible"), F.coalesce(F.sum("ties").over(above), F.lit(0)).alias("start")
    )
    place = F.col("start") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    ranked = scored.join(starts, ["score", "eligible"], "left").withColumn("place", place)
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")
    )


def draw_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns; takes the settings of `score_documents`."""
    drawn = score_documents(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
