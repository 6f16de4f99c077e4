"""Importance resampling against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookpulse.llm import target_sampling

# Made up for the test: odd characters, long words, repeated rows, texts with and without enough words.
TEXTS = [
    "The quick brown fox jumps over the lazy dog again and again until the very end of this long made-up day",
    "the QUICK brown fox " * 12,
    None,
    "",
    "  \n",
    "один два три four 5 " * 6,
    "x" * 5000 + " y " * 30,
    "snow & ice / snow_ice " * 9 + "\x85é",
    *[f"filler number {i} " * (6 + i % 3) for i in range(40)],
]
TARGET = ["quick brown snow ice", "два три", None]


def _features(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _plain(rows: list[tuple], target: list, buckets: int) -> dict:
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text in rows for f in _features(text))
    t = Counter(bucket(f) for text in target for f in _features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = {}
    for doc_id, text in rows:
        features = _features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    drawn = sorted((-row[2], doc_id) for doc_id, row in out.items() if row[0] >= 39)
    for place, (_, doc_id) in enumerate(drawn[: 25 * len(drawn) // 100], 1):
        out[doc_id][3] = place
    return {doc_id: tuple(row) for doc_id, row in out.items()}


@pytest.mark.parametrize("buckets", [10_000, 7])  # few buckets make ties and collisions
def test_equals_a_plain_version(spark, buckets):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int").repartition(3)
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    found = target_sampling.score_documents(docs, target, buckets=buckets).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == _plain(rows, TARGET, buckets)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    none = docs.where("false")
    assert target_sampling.score_documents(none, docs).count() == 0
    ranks = [row["rank"] for row in target_sampling.score_documents(docs, none, percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3]


def test_draws_documents_with_their_columns(spark):
    docs = spark.createDataFrame([(i, f"{'snow ice' if i % 4 == 0 else 'sand sun'} " * 40, i) for i in range(80)], "doc_id long, text string, rank int")
    target = spark.createDataFrame([("snow ice " * 100,)], "text string")
    drawn = target_sampling.draw_documents(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == 20
    assert drawn.where(F.col("text").startswith("snow")).count() >= 15
