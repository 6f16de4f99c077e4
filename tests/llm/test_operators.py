"""Corpus operators on small made-up rows, odd ones included, against plain versions of what they compute."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.llm import (
    boosted_trees,
    byte_bpe,
    exact_dedup,
    main_text,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mix,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, key string"


def _prose(seed: int, words: int) -> str:
    """Invented words, made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["la", "mi", "to", "ke", "ru", "é", "so"], k=rng.randint(1, 5))) for _ in range(words))


TEXTS = [
    _prose(1, 120),
    _prose(1, 120).replace(" ", "\n\t"),  # equal but for white space
    _prose(1, 118) + " changed end",
    None,
    "",
    "  ",
    "one two three",
    _prose(2, 40) + " " + _prose(1, 60),
    "x" * 3000 + " \x00 end",
    _prose(3, 9000),
    "word " * 200,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None if i % 4 == 0 else f"s{i % 3}", 0, "clash", 1, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_smallest_id(docs, empty):
    found = {row.doc_id: row for row in exact_dedup.find_copies(docs).collect()}
    texts = {i: " ".join(("^" + (text or "") + "$").split()) for i, text in enumerate(TEXTS)}
    for i, text in texts.items():
        group = [j for j, other in texts.items() if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(group), len(group), min(group) == i)
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(i for i, row in found.items() if row.kept)
    assert exact_dedup.find_copies(empty).count() == 0


def test_mix_meets_targets_and_caps(docs, empty):
    rows = source_mix.mix_plan(docs).collect()
    assert len(rows) == len(TEXTS) and sorted(rows, key=str) == sorted(source_mix.mix_plan(docs).collect(), key=str)
    sizes = Counter()
    for row in rows:
        assert row.size == len((TEXTS[row.doc_id] or "").split()) and row.taken <= 3 * row.size
        sizes[row.source] += row.size
    weights = dict(zip(["s0", "s1", "s2", None], [1, 2, 3, 1], strict=True))
    targets, capped = {}, set()
    while True:  # cap and reshare until no target is above its cap
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        weight = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else left * w / weight for s, w in weights.items()}
        over = {s for s in weights if s not in capped and targets[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for row in rows:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source]
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(row.repeats for row in rows)
    assert source_mix.mix_plan(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    first: dict[bytes, int] = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    for row in repeated_passages.cut_repeats(docs).collect():
        data = (TEXTS[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            gone[at : at + 50] |= first[data[at : at + 50]] < row.doc_id
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), int(gone.sum()), runs, kept)
    assert repeated_passages.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("bucket_limit", [4000, 4])
def test_near_duplicates_equal_brute_force(spark, bucket_limit):
    base, texts = _prose(5, 150).split(), [None, "", "one two"]
    for i in range(14):  # one family, some members below the limit to others; and strangers that share a line
        texts.append(" ".join([*base[: 150 - i], *_prose(50 + i, i).split()]))
        texts.append(_prose(100 + i, 60) + " " + " ".join(base[:12]))
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {
        i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    }
    classes = {i: i for i in links}
    for _ in links:
        classes = {i: min([classes[i], *(classes[j] for j in near)]) for i, near in links.items()}
    found = near_duplicates.find_near_duplicates(frame, bucket_limit=bucket_limit).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == {i: (classes[i], len(links[i])) for i in links}


def test_a_long_text_contained_in_another_is_found(spark):
    words = [f"w3180x{i}" for i in range(504)]  # made up; these two choose few shingles in common
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:404]))], "doc_id long, text string")
    assert [row.n_links for row in near_duplicates.find_near_duplicates(frame).collect()] == [1, 1]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {row.node: row.root for row in near_duplicates.connected(edges).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}


def test_quality_rules_count_words_lines_and_repeats(spark, empty):
    noisy = " ".join(f"{word}###" for word in _prose(9, 80).split())
    texts = {0: "a b c\na b c\n \n \nd", 1: noisy, 2: None, **{i: _prose(i, 80) for i in range(3, 40)}}
    frame = spark.createDataFrame([(i, text, "xx") for i, text in texts.items()], "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in quality_rules.check_quality(frame).collect()}
    assert found[0][1:6] == (7, 7, 0, 1, 6) and found[0].base_failed
    assert found[1].n_symbols == 240 and not found[1].base_failed and not found[1].kept
    assert found[2].n_words == 0 and not found[2].kept
    assert all(found[i].kept for i in range(3, 40))
    assert quality_rules.check_quality(empty).count() == 0


def test_good_texts_of_a_rare_language_are_kept(spark):
    rng = random.Random(2)
    cyrillic = " ".join("".join(rng.choices("абвгдежиклмнопрст", k=rng.randint(2, 9))) for _ in range(90))  # made up
    rows = [(i, _prose(i, 80), "xx") for i in range(30)] + [(30, cyrillic, "yy"), (31, "да " * 90, "yy"), (32, cyrillic, "xx")]
    found = {row.doc_id: row for row in quality_rules.check_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[30].kept and found[30].class_distance > 0.18
    assert not found[31].kept and not found[32].kept and all(found[i].kept for i in range(30))


def test_references_do_not_depend_on_partitions(spark):
    rows = [(i, _prose(i, 80) + " ###" * (i % 7), "xx") for i in range(31)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole, split = (quality_rules.language_references(frame.repartition(n)).classes for n in (1, 31))
    assert np.array_equal(whole, split)


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((3000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = boosted_trees.train(rows[:2000], labels[:2000])
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    quality = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels))
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    for scored, label, least in ((quality, "quality", 0.98), (toxic, "toxic", 0.94)):
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double")))
        assert right.first()[0] >= least


def test_classifiers_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality = quality_classifier.score_quality(docs, quality_classifier.train_quality(docs, labels)).collect()
    toxic = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(quality) == len(toxic) == len(TEXTS) and all(0 <= row.score <= 1 for row in [*quality, *toxic])


def test_tokens_equal_the_public_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        ranks = byte_bpe.read_ranks(lines.readlines())
    pattern = byte_bpe.PATTERN.replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    coder = tiktoken.Encoding("own", pat_str=pattern.replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.round_trip(docs, ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == coder.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    odd = ["a\x1c b", " \n\n x's 'LL", "½ ²x ٣", "日本語 テスト", "😀 🏽", "\t\ta  b \n", "<|endoftext|>", "​—“q”"]
    assert byte_bpe.ByteBpe(ranks).encode(odd) == [coder.encode_ordinary(text) for text in odd]


def test_archive_round_trip(spark, scratch):
    # Made-up pages; one payload holds what looks like the end of a record.
    html = ["<p>a</p>", "<p>a</p>", None, "", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n", "é" * 5000]
    rows = [(i, None if i == 3 else f"http://h/{i}\r\nX: y", page) for i, page in enumerate(html)]
    path = os.path.join(scratch, "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(html)
    for capture in captures:
        page, response = capture.metadata.page_id, capture.response
        data = (html[page] or "").encode()
        last = max(i for i, other in enumerate(html) if (other or "").encode() == data)
        assert response.payload_bytes == len(data)
        assert response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (response.type, capture.metadata.refers_to) == (("response", None) if page == last else ("revisit", last))
        assert response.type == "revisit" or bytes(response.payload) == data
        assert capture.request.record_id


def test_main_text_leaves_out_everything_else(spark):
    # Made-up pages.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold\n  part<br>more</b>"
        "<script>var x='<p>no</p>'</script><p>Second one<form><input>Mail</form></article>"
        "<section class=comments><p>I disagree</p></section><footer>&copy; Me</footer>"
    )
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<<p"), (4, "u", "")], "page_id long, url string, html string")
    found = {row.page_id: row for row in main_text.extract_pages(frame).collect()}
    assert found[1].text == "Head & line\n\nFirst bold part more\n\nSecond one" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[4].text == "" and len(found) == 4


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><noscript><img src=x></noscript><style>p{}</style>",
        "<head><title>T</title></head><body><p>Drawn <svg/> here",
        "<head><title>T</title></head><body><svg><path d=''/><title/><g/></svg><math/>",
    ],
)
def test_pages_may_leave_out_end_tags(start):
    # Made-up pages.
    blocks = [text for _, text in main_text.parse_page(f"<html>{start}<article><p>The article</article>").blocks]
    assert blocks[-1] == "The article" and "T" not in blocks and ("Drawn here" in blocks) == ("here" in start)
    assert [text for _, text in main_text.parse_page("<head><title>T</title>Bare text").blocks] == ["Bare text"]
