"""Links between embeddings against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bookpulse.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, kept string"


def _plain(rows: list[tuple]) -> dict:
    ids, units = [i for i, _ in rows], near_vectors.unit_rows(np.array([v for _, v in rows], float))
    linked = units @ units.T >= 0.9
    root = np.array(ids)
    for _ in rows:
        root = np.where(linked, root, root.max()).min(axis=1)
    return {i: (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(1), root)}


def _around(rng, centre, spread, count):
    return centre / np.linalg.norm(centre) + rng.normal(size=(count, len(centre))) * spread / len(centre) ** 0.5


@pytest.mark.parametrize("cell_limit", [500, 20])  # a low limit makes balls and blocks of small groups
def test_equals_brute_force(spark, cell_limit):
    rng = np.random.default_rng(5)
    centre, size = rng.normal(size=16), 16
    vectors = np.vstack(
        [
            rng.normal(size=(150, size)),
            _around(rng, centre, 0.1, 120),  # a crowd of near copies
            _around(rng, centre + rng.normal(size=size) * 0.45, 0.1, 60),  # a second one at the edge of the first
            _around(rng, centre, 0.45, 60),  # a loose crowd, partly linked
            np.repeat(rng.normal(size=(1, size)), 40, axis=0),
        ]
    )
    rows = [(i * 3, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(4)
    found = {row["vec_id"]: row for row in near_vectors.link_vectors(table, recall=1.0, cell_limit=cell_limit).collect()}
    expected = _plain(rows)
    assert {i: (row["n_links"], row["component_id"]) for i, row in found.items()} == expected
    assert all(row["kept"] == (i == row["component_id"]) for i, row in found.items())


def test_recall_at_the_limit(spark):
    rng = np.random.default_rng(6)
    rows = near_vectors.unit_rows(rng.normal(size=(1500, 32)))
    aside = rng.normal(size=rows.shape)
    aside = near_vectors.unit_rows(aside - (aside * rows).sum(1, keepdims=True) * rows)
    table = np.vstack([rows, 0.901 * rows + (1 - 0.901**2) ** 0.5 * aside])
    table = spark.createDataFrame([(i, [float(x) for x in v], "") for i, v in enumerate(table)], SCHEMA)
    found = near_vectors.link_vectors(table).where("vec_id < 1500 and n_links > 0").count()
    assert found >= 0.97 * 1500


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, "") for i, v in enumerate(odd)] + [(None, [1.0, 1.0], ""), (7, [1.0, 1.0], ""), (8, [1e300, 1e300], ""), (9, [-1.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {row["vec_id"]: tuple(row)[1:] for row in near_vectors.link_vectors(table).collect()}
    assert found == {i: (0, i, True) for i in [0, 1, 2, 3, 4, 5, None, 9]} | {7: (1, 7, True), 8: (1, 7, False)}
    assert near_vectors.link_vectors(table.where("vec_id < 5")).count() == 5
    assert near_vectors.link_vectors(table.where("false")).count() == 0
