"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The covariance is summed up by Spark over the distinct vectors. Its size depends on
the number of dimensions only, so its eigenvectors are found on the driver, by spectral
divide and conquer: the orthogonal polar factor of the shifted covariance gives the
projector onto the components above the shift. It splits the space into two invariant
subspaces, which are split further until each holds one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed

STEPS = 64
OFFSET = 1_000_000
# Larger entries have no place on the grid; their vectors are left out like those with infinite ones.
LARGEST_ENTRY = 2.0**40
LARGEST_LONG = 2**63 - 1


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by Halley's iteration with dynamic weights (QDWH)."""
    size = len(a)
    x = a / (np.linalg.norm(a) or 1)
    least = 1e-15  # a lower bound of the singular values; one too low costs an iteration, not accuracy
    while True:
        d = np.cbrt(4 * (1 - least**2) / least**4)
        u = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(size)]))[0]
        before, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (u + v * least**2) / (1 + w * least**2))
        if 1 - least < 1e-14 and np.linalg.norm(x - before) < 1e-8 * np.sqrt(size):  # it converges cubically
            return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Bases of the invariant subspaces above and below a shift, and how far they are from being invariant."""
    size = len(a)
    above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    rank = int(round(np.trace(above)))
    start = np.random.default_rng(size).normal(size=(size, size))
    for _ in range(2):
        start = np.linalg.qr(np.hstack([above @ start[:, :rank], start[:, rank:] - above @ start[:, rank:]]))[0]
    high, low = start[:, :rank], start[:, rank:]
    return high, low, np.linalg.norm(high.T @ a @ low)


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, the largest entry of each positive."""

    def components(a: np.ndarray, allowed: float) -> tuple[np.ndarray, np.ndarray]:
        spread = np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a)))
        if len(a) == 1 or spread <= allowed:  # equal eigenvalues: every basis will do
            return np.diag(a), np.eye(len(a))
        # The mean eigenvalue has others on both sides. Where it is one itself, a shift beside it splits cleanly.
        for step in (0, 1e-3, -1e-3, 7e-3, -7e-3, 3e-2, -3e-2):
            high, low, error = _split(a, np.trace(a) / len(a) + step * spread / len(a))
            if error <= allowed and high.size and low.size:
                break
        parts = [(basis, *components(basis.T @ a @ basis, allowed)) for basis in (high, low) if basis.size]
        return np.concatenate([values for _, values, _ in parts]), np.hstack([basis @ inner for basis, _, inner in parts])

    values, vectors = components(a, 1e-14 * len(a) * np.linalg.norm(a))
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(a))])


def on_grid(vectors: DataFrame, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """Vectors (vec_id, embedding) with whole-number entries, as (vec_id, x).

    Leaves out vectors that are missing, empty, or hold a missing or non-finite
    entry, and those with another number of entries than most.
    """
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    point = F.transform("embedding", lambda c: F.floor(steps * c.cast("double")).cast("long") + offset)
    points = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(whole).select("vec_id", point.alias("x"))
    usual = points.groupBy(F.size("x").alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    return points.where(F.size("x") == (usual["size"] if usual else 0))


def products(points: DataFrame, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The sum over all points x of the products of each two entries of (x - centre) turned."""
    size = turn.shape[1]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                turned = (np.stack(batch["x"]) - centre) @ turn
                total += turned.T @ turned
        yield pd.DataFrame({"row": np.arange(size), "sums": list(total)})

    parts = points.select("x").mapInPandas(add_up, "row int, sums array<double>")
    rows = parts.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).collect()
    total = np.zeros((size, size))
    for row in rows:
        total[row["row"]] = row["sums"]
    return (total + total.T) / 2


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    Repeated vectors count once in the covariance of the `n` distinct ones. `whitened`
    is the centred vector along the component, over its standard deviation, and
    `explained` the component's share of the variance. `deviation` is the exact sum of
    squares of n * x minus the sum of all, or NULL where a long can't hold it.
    `identity_error` is how far the covariance of the whitened distinct vectors is from
    the identity. Components without variance are left out, so equal vectors give no rows.
    Only vec_id and embedding are read; `on_grid` says which vectors count.
    """
    points = on_grid(vectors)
    fit = checkpointed(points.select("x").distinct())
    first = fit.select(F.size("x")).first()
    size = first[0] if first else 0
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    centre = np.array(sums, float) / max(n, 1)
    covariance = products(fit, centre, np.eye(size)) / n if n > 1 else np.zeros((size, size))
    values, basis = eigen(covariance) if n > 1 else (np.zeros(0), np.zeros((size, 0)))
    used = int((values[:components] > 1e-12 * max(np.trace(covariance), 1e-300)).sum())
    turn = basis[:, :used] / np.sqrt(values[:used])
    error = float(np.abs(products(fit, centre, turn) / n - np.eye(used)).max()) if used else 0.0
    share = [float(value / np.trace(covariance)) for value in values[:used]]

    @F.pandas_udf("deviation long, whitened array<double>")
    def along(x: pd.Series) -> pd.DataFrame:
        if x.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        rows = np.stack(x)
        whitened = (rows - centre) @ turn
        if (((rows - centre) * n) ** 2).sum(1).max() < 2.0**61:
            deviation = ((n * rows - np.array(sums)) ** 2).sum(1).tolist()
        else:
            exact = ((n * rows.astype(object) - np.array(sums, object)) ** 2).sum(1)
            deviation = [value if value <= LARGEST_LONG else None for value in exact]
        return pd.DataFrame({"deviation": pd.Series(deviation, dtype="Int64"), "whitened": list(whitened)})

    placed = points.select("vec_id", along("x").alias("at")).select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(x) for x in share]).cast("array<double>")
    return placed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
