"""Title search against a plain BM25; the names are made up for the test."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

from bookpulse import schema as S
from bookpulse.operators.search import search_titles

NAMES = [("a", "Тихий сад"), ("b", "тихий, ТИХИЙ сад-огород 2"), ("c", "Старый Дракон"), ("d", None), ("e", "..."), ("f", "Café дракон")]
NAMES += [("a", "Сад у реки"), ("a", "Тихий сад"), *[(f"n{i:02}", f"сад номер {i}") for i in range(14)]]
QUERIES = ["тихий САД", "café", "нет такого", "сад", "дракон дракон 2"]


def _words(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text).lower())


def _plain(query):
    docs = {(title, name): _words(name) for title, name in NAMES if name is not None}
    mean = sum(map(len, docs.values())) / len(docs)
    best = {}
    for (title, _), words in docs.items():
        score = 0
        for word in set(_words(query)) & set(words):
            n, f = sum(word in other for other in docs.values()), Counter(words)[word]
            score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
        if score:
            best[title] = max(best.get(title, 0), round(score, 6))
    ranked = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:10]
    return [(query, rank, *item) for rank, item in enumerate(ranked, 1)]


def test_equals_a_plain_ranking(spark):
    catalog = spark.createDataFrame([(title, "Book", name, 1.0, None, None) for title, name in NAMES], S.CATALOG_SCHEMA)
    queries = spark.createDataFrame([(query,) for query in [*QUERIES, QUERIES[0]]], "query string")
    found = sorted(map(tuple, search_titles(catalog, queries).collect()))
    assert found == sorted(row for query in QUERIES for row in _plain(query))
    assert search_titles(catalog.where("false"), queries).count() == 0
