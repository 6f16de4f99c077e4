"""Toxicity by weak supervision.

Many voters look at a text: lexicons, each the words that begin with one stem,
and patterns of abuse. The stems are those that labelled toxic documents hold
and clean ones hardly do. A generative model of the votes estimates how accurate
the voters are and how they correlate, and gives each sampled document a
probability of being toxic. A linear classifier over all stems is trained on these probabilities and scores texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed, held_out, labelled_sample

# Training reads at most this many labelled documents.
MAX_LABELLED = 12_000
STEM_LENGTHS = range(3, 9)
# Patterns of abuse that need no labels: common insults, insults said to somebody, threats.
INSULTS = frozenset(
    "idiot idiots moron morons imbecile scum scumbag loser losers dumbass asshole bastard bitch".split()
)
ADDRESS = re.compile(r"you(?:'re| are)? (?:an? |such an? |all |so )?(?:stupid|worthless|pathetic|disgusting|dumb|ugly)\b")
THREATS = ("kill yourself", "go to hell", "hope you die", "drop dead", "shut up")
N_PATTERNS = 3
PATTERN_RECORD = (9, 1)  # patterns start as right nine times in ten
_WORDS = re.compile(r"\w+").findall


def patterns_of(text: str, words: set[str]) -> list[bool]:
    """Which patterns a lower-case text shows."""
    return [not INSULTS.isdisjoint(words), ADDRESS.search(text) is not None, any(threat in text for threat in THREATS)]


def stems_of(text: str) -> set[str]:
    """The words of a text, each closed by "$", and how they begin."""
    words = set(_WORDS(text.lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n} | {f"{word}$" for word in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of stems and patterns in the log-odds of a text being toxic."""

    stems: dict[str, int]
    weights: np.ndarray
    start: float

    @cached_property
    def heads(self) -> set[str]:
        return {stem.rstrip("$")[:3] for stem in self.stems}

    def features(self, text: str) -> np.ndarray:
        """0 or 1 for each stem, then for each pattern."""
        text = text.lower()
        found = np.zeros(len(self.stems) + N_PATTERNS)
        # Few words begin like any stem, so only those are looked at closely.
        words, heads = set(_WORDS(text)), self.heads
        for word in [word for word in words if word[:3] in heads]:
            for start in (f"{word}$", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)):
                if start in self.stems:
                    found[self.stems[start]] = 1
        found[len(self.stems) :] = patterns_of(text, words)
        return found

    def score(self, texts: pd.Series) -> np.ndarray:
        odds = np.array([self.start + self.features(text) @ self.weights for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _count_stems(sample: DataFrame, among: set[str] | None) -> DataFrame:
    """How many texts hold each stem, or each one `among` those given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(stems_of(text) if among is None else stems_of(text) & among)
            yield pd.DataFrame(counts.items(), columns=["stem", "n"])

    return sample.select("text").mapInPandas(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def find_stems(sample: DataFrame, max_stems: int, min_share: float = 0.01, min_precision: float = 0.7) -> dict[str, tuple[int, int]]:
    """Stems that mark toxic texts, each with the toxic and the clean texts that hold it.

    A stem must be in `min_share` of the toxic texts. Of stems that continue
    each other the one that tells toxic from clean texts best is taken, the
    shortest of equals.
    """
    least = max(3, int(min_share * sample.where("label = 1").count()))
    toxic = {row.stem: row.n for row in _count_stems(sample.where("label = 1"), None).where(F.col("n") >= least).collect()}
    clean = {row.stem: row.n for row in _count_stems(sample.where("label = 0"), set(toxic)).collect()}
    chosen: dict[str, tuple[int, int]] = {}
    taken: set[str] = set()  # the chosen stems and everything that they continue
    for stem in sorted(toxic, key=lambda s: (5 * clean.get(s, 0) - toxic[s], len(s), s)):
        shorter = {stem[:n] for n in range(1, len(stem) + 1)}
        right, wrong = toxic[stem], clean.get(stem, 0)
        if right >= min_precision * (right + wrong) and stem not in taken and shorter.isdisjoint(chosen):
            chosen[stem] = right, wrong
            taken |= shorter
            if len(chosen) == max_stems:
                break
    return chosen


def strongest_tree(strength: np.ndarray) -> np.ndarray:
    """The parent of each voter but the first in the tree whose links are strongest in total."""
    parent, best = np.zeros(len(strength), int), strength[0].copy()
    outside = np.arange(len(strength)) > 0
    while outside.any():
        joining = int(np.where(outside, best, -np.inf).argmax())
        outside[joining] = False
        closer = outside & (strength[joining] > best)
        parent[closer], best[closer] = joining, strength[joining][closer]
    return parent[1:]


def label_model(
    votes: np.ndarray, right: np.ndarray, wrong: np.ndarray, n_toxic: int, n_clean: int, rounds: int = 15
) -> np.ndarray:
    """Probability that each row is toxic, from votes of 1 (toxic) or 0 (no opinion).

    A generative model of the votes: on toxic rows voters depend on each other along a
    tree, on clean rows they err independently. How often each one votes on toxic and on
    clean rows, and how much more often linked voters vote together than alone, is
    estimated from the probabilities that all votes give, in turns
    (expectation-maximisation). It starts from the votes that were `right` and `wrong` on
    the labelled `n_toxic` and `n_clean` rows. A row with a single vote is as likely toxic
    as its voter is accurate; silence speaks for a clean row.
    """
    votes, voted = votes.astype(float), votes.any(axis=1)
    toxic = np.where(voted, 0.9, 0.01)
    children = np.arange(1, votes.shape[1])
    for _ in range(rounds):
        on_toxic, on_clean = toxic @ votes, (1 - toxic) @ votes
        accuracy = np.log((on_toxic + right + 1) / (on_clean + wrong + 1))
        base = np.log((toxic.sum() + n_toxic + 1) / ((1 - toxic).sum() + n_clean + 1))
        # A few made-up rows with independent votes keep rare pairs from looking linked.
        rate = (on_toxic + right + 1) / (toxic.sum() + n_toxic + PATTERN_RECORD[0] + 2)
        alone = (on_toxic + 3 * rate) / (toxic.sum() + 3)
        together = ((votes.T * toxic) @ votes + 3 * np.outer(rate, rate)) / (toxic.sum() + 3)
        correlation = np.log(together / np.outer(alone, alone))
        parents = strongest_tree(np.abs(correlation) * together)
        pairs = votes[:, children] * votes[:, parents]
        # Each vote is weighed against how common toxic rows are, which enters once for the row.
        odds = base + votes @ (accuracy - base) + pairs @ correlation[children, parents]
        toxic = np.where(voted, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.01)
    return toxic


def fit_linear(features: np.ndarray, chance: np.ndarray, ridge: float = 0.03, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method: weights and intercept."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        fitted = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - fitted) - penalty * weights
        curve = (rows.T * (fitted * (1 - fitted) + 1e-6)) @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return weights[:-1], float(weights[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED, max_stems: int = 300
) -> ToxicityModel:
    """Learn from labels.toxic of at most `max_rows` documents, none of them held out.

    Without toxic examples only the patterns vote.
    """
    sample = checkpointed(labelled_sample(docs, labels, "toxic", max_rows))
    counts = find_stems(sample, max_stems)
    blank = ToxicityModel({stem: i for i, stem in enumerate(counts)}, np.zeros(len(counts) + N_PATTERNS), 0.0)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.packbits(blank.features(text).astype(bool)).tobytes() for text in batch["text"]]
            yield batch[["doc_id", "label"]].assign(found=found)

    seen = sample.mapInPandas(look, "doc_id long, label int, found binary").toPandas().sort_values("doc_id")
    width = len(blank.weights)
    found = np.array([np.unpackbits(np.frombuffer(bits, np.uint8), count=width) for bits in seen["found"]], int)
    found = found.reshape(-1, width)
    record = np.array([*counts.values(), *[PATTERN_RECORD] * N_PATTERNS], float)
    toxic = seen["label"].to_numpy(int) == 1
    voters = choose_voters(found, toxic, record[:, 0], len(counts))
    found, record = found[:, voters], record[voters]
    stems = {stem: i for i, stem in enumerate(stem for at, stem in enumerate(counts) if at in set(voters))}
    chance = label_model(found, record[:, 0], record[:, 1], toxic.sum(), (~toxic).sum())
    return ToxicityModel(stems, *fit_linear(found, chance))


def choose_voters(found: np.ndarray, toxic: np.ndarray, right: np.ndarray, n_stems: int) -> list[int]:
    """Columns of the voters: stems that many toxic rows hold, rarer ones only where nothing else speaks, and all patterns.

    Copies of one toxic text share all its rare words, which would otherwise pass for signs of toxicity.
    """
    chosen = [at for at in range(n_stems) if right[at] >= 0.05 * toxic.sum()]
    silent = ~found[:, chosen].any(axis=1)
    while True:
        gain = found[silent & toxic, :n_stems].sum(axis=0) - 5 * found[silent & ~toxic, :n_stems].sum(axis=0)
        if not n_stems or gain.max() < max(3, 0.01 * toxic.sum()):
            return sorted(chosen) + list(range(n_stems, found.shape[1]))
        chosen.append(int(gain.argmax()))
        silent &= found[:, chosen[-1]] == 0


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from `threshold` on). Repeated rows score alike."""
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
