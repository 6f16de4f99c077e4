"""Groups of near copies that are larger than a bucket may be, and repeated rows; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from bookpulse.llm import near_duplicates as nd


def _words(seed: int, count: int) -> list[str]:
    return [str(random.Random(seed * 1000 + i).randrange(10**6)) for i in range(count)]


def test_repeated_rows_count_once_each(spark):
    words = _words(1, 60)
    one, other = " ".join(words), " ".join([*words[:59], "changed"])
    rows = [(1, one, 0), (1, one, 0), (2, other, 0), (2, other, 0), (3, "else " * 9, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept_id int")
    found = sorted(map(tuple, nd.find_near_duplicates(frame).collect()))
    assert found == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (2, 1, 3), (3, 3, 0)]
    assert sorted(row["doc_id"] for row in nd.drop_near_duplicates(frame).collect()) == [1, 1, 3]


def test_rows_of_a_large_group_stay_few(spark):
    """A group of near copies above the limit is not multiplied level by level."""
    words, runs = _words(2, 100), nd.runs_for(0.9999)
    shingle, rows = nd.Shingler(), []
    for i in range(120):
        shingles = shingle(" ".join([*words[:i % 90], str(i), *words[i % 90 :]]))
        chosen, pool = nd.select_paths(shingles, runs, 0.8), nd.select_paths(shingles, 1, 0.8, nd.POOL)
        rows.append((i, chosen.astype(np.int64).tolist(), pool.astype(np.int64).tolist(), nd.SPLITS / nd.POOL))
    classes = spark.createDataFrame(rows, "rep long, chosen array<long>, pool array<long>, rate double")
    per_set = {limit: nd._paths(classes, limit).count() / 120 for limit in (1000, 20)}
    assert per_set[20] < 6 * per_set[1000]
