"""Quality rules: plain limits on repetition and length, then divergence from language references.

A reference describes how texts of a language are made up: the usual share of
each byte class and of each common word. A text whose make-up is far from every
reference, in Jensen-Shannon distance, is no prose of a known language: symbol
noise, word lists, shouting. References are counted over the whole corpus. Of a
language with few texts no reference can be told from noise, so the plain limits
alone decide about its texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.text_stats import CLASS_NAMES, byte_class_shares, repeated_lines, repeated_words, word_codes, words_of

SYMBOLS = "#*$%&|<>"
WORD_PARTS = 64
SPACES = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Limits:
    """What a text must meet to be kept."""

    min_words: int = 50  # shorter texts fail; a histogram of a few words says little
    max_repeat_share: float = 0.5
    max_class_distance: float = 0.18
    max_word_distance: float = 0.5


@dataclass(frozen=True)
class References:
    """Per language, the expected shares of byte classes and of common words (the last: all other words)."""

    languages: frozenset[str]
    common: dict[bytes, int]
    classes: np.ndarray
    words: np.ndarray


def js_distance(shares: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of `shares` to its nearest reference."""

    def surprise(p: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return np.sum(p * np.log2(np.where(p > 0, p / np.where(middle > 0, middle, 1), 1)), axis=-1)

    nearest = np.full(len(shares), 1.0)
    for reference in references:
        middle = (shares + reference) / 2
        divergence = (surprise(shares, middle) + surprise(reference, middle)) / 2
        nearest = np.minimum(nearest, np.sqrt(np.clip(divergence, 0, 1)))
    return nearest


def language_references(
    docs: DataFrame, min_words: int = 50, words_per_language: int = 60, min_share: float = 0.02, min_documents: int = 20
) -> References:
    """References of the languages in `docs`, from all texts of at least `min_words` words.

    The share of a byte class is its median over all texts of the language, since
    a part of every corpus is the very noise to be found. For words, each batch of
    texts reports its sums per language, and those words that at least `min_share`
    of its texts hold; so a common word's count is short by that share at most, and
    the many rare words never leave their task.
    Languages with fewer than `min_documents` texts get no reference of their
    own. What reaches the driver is bounded by languages times words.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, shares, held, rows = Counter(), defaultdict(Counter), defaultdict(Counter), []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = words_of(text)
                if len(words) < min_words:
                    continue
                texts[lang] += 1
                rows += [(lang, 1, str(i), float(x), 1) for i, x in enumerate(byte_class_shares(text))]
                counts = Counter(words)
                held[lang].update(counts.keys())
                for word, n in counts.items():
                    shares[lang][word] += n / len(words)
            rows += [
                (lang, 0, word.decode("utf-8", "replace"), shares[lang][word], n)
                for lang in texts
                for word, n in held[lang].items()
                if n >= min_share * texts[lang]
            ]
            yield pd.DataFrame(rows, columns=["lang", "is_class", "item", "share", "texts"])

    counted = (
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(sums, "lang string, is_class int, item string, share double, texts long")
        .groupBy("lang", "is_class", "item")
        .agg(
            F.sum("share").alias("share"),
            F.percentile_approx(F.when(F.col("is_class") == 1, F.col("share")), 0.5).alias("median"),
            F.sum("texts").alias("texts"),
        )
    )
    # The most frequent words of each part of a language's words first, so that no task sorts all of them.
    counted = counted.withColumn("part", F.pmod(F.xxhash64("item"), F.lit(WORD_PARTS)))
    for keys in (("lang", "is_class", "part"), ("lang", "is_class")):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("texts"), "item"))
        counted = counted.withColumn("place", place).where((F.col("is_class") == 1) | (F.col("place") <= words_per_language))
    found = counted.collect()
    sizes = {row.lang: row.texts for row in found if row.is_class}
    langs = sorted(lang for lang, n in sizes.items() if n >= min_documents)
    common = {word: i for i, word in enumerate(sorted({row.item for row in found if not row.is_class and row.lang in langs}))}
    classes, words = np.zeros((len(langs), len(CLASS_NAMES))), np.zeros((len(langs), len(common) + 1))
    for row in found:
        if row.lang in langs:
            if row.is_class:
                classes[langs.index(row.lang), int(row.item)] = row.median
            else:
                words[langs.index(row.lang), common[row.item]] = row.share / sizes[row.lang]
    words[:, -1] = np.clip(1 - words.sum(axis=1), 0, 1)
    classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1e-9)
    return References(frozenset(langs), {word.encode(): i for word, i in common.items()}, classes, words)


def check_quality(docs: DataFrame, references: References | None = None, limits: Limits = Limits()) -> DataFrame:
    """Judge every text by the limits and the references.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short, or too much of it repeated), kept,
    class_distance and word_distance (to the nearest language; 1 if there is no
    reference). A text whose language tag has no reference is kept unless
    base_failed. Every other text may be near any reference, so a wrong tag among
    the known ones does no harm. A NULL text has no words and fails.
    """
    references = references or language_references(docs, limits.min_words)
    common, other = references.common, len(references.common)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, classes = [], np.zeros((len(batch), len(CLASS_NAMES)))
            shares = np.zeros((len(batch), other + 1), np.float32)
            for at, text in enumerate(batch["text"]):
                words = words_of(text)
                classes[at] = byte_class_shares(text)
                places = np.fromiter((common.get(word, other) for word in words), np.int64, len(words))
                shares[at] = np.bincount(places, minlength=other + 1) / max(1, len(words))
                chars = len(text) - sum(map(text.count, SPACES))
                symbols = sum(map(text.count, SYMBOLS))
                rows.append((len(words), chars, symbols, repeated_lines(text), repeated_words(word_codes(words))))
            out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["base_failed"] = (out["n_words"] < limits.min_words) | (
                out["n_repeat_words"] > limits.max_repeat_share * out["n_words"]
            )
            out["class_distance"] = js_distance(classes, references.classes)
            out["word_distance"] = js_distance(shares, references.words)
            near = (out["class_distance"] <= limits.max_class_distance) & (out["word_distance"] <= limits.max_word_distance)
            out["kept"] = ~out["base_failed"] & (near | ~batch["lang"].isin(references.languages).to_numpy())
            yield out

    texts = docs.select("doc_id", *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "text")))
    return texts.mapInPandas(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double",
    )
