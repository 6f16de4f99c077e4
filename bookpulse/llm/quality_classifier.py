"""Quality classifier: boosted trees over statistics of the text, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.boosted_trees import BoostedTrees, train
from bookpulse.llm.common import held_out, labelled_sample
from bookpulse.llm.text_stats import byte_class_shares, repeated_lines, repeated_words, word_codes, words_of

# Training reads at most this many labelled documents.
MAX_LABELLED = 20_000


def document_statistics(text: str) -> np.ndarray:
    """What the classifier sees of a text: sizes, repetition and make-up. Language and origin are not among it."""
    words = words_of(text)
    codes = word_codes(words)
    n = max(1, len(words))
    counts = np.bincount(codes) if words else np.zeros(1)
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    lines = text.count("\n") + 1
    return np.array(
        [
            np.log1p(len(words)),
            np.log1p(lines),
            lengths.mean(),
            lengths.std(),
            np.count_nonzero(lengths == 1) / n,
            np.count_nonzero(counts) / n,
            counts.max() / n,
            np.count_nonzero(np.diff(codes) == 0) / n,
            repeated_words(codes) / n,
            repeated_lines(text) / lines,
            *byte_class_shares(text),
        ]
    )


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.stack([document_statistics(text) for text in texts]) if len(texts) else np.zeros((0, 1))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> BoostedTrees:
    """Fit on labels.quality of at most `max_rows` documents, none of them held out.

    Without any usable label every text scores one half.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "doc_id": batch["doc_id"], "row": list(_statistics(batch["text"]))})

    sample = (
        labelled_sample(docs, labels, "quality", max_rows)
        .mapInPandas(measure, "label int, doc_id long, row array<double>")
        .toPandas()
        .sort_values("doc_id")
    )
    if sample.empty:
        return train(np.zeros((0, len(document_statistics("")))), np.zeros(0), n_trees=1)
    return train(np.stack(sample["row"]), sample["label"].to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Probability that a text is of good quality; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_statistics(texts)) if len(texts) else [], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from `threshold` on). Repeated rows score alike."""
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(F.col("text"), model) >= threshold)
