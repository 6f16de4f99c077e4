"""The generative model of votes, on votes drawn from a known one."""

from __future__ import annotations

import numpy as np

from bookpulse.llm.toxicity import label_model, strongest_tree


def test_tree_links_the_strongest_pairs():
    strength = np.zeros((4, 4))
    for a, b, value in ((0, 2, 5), (2, 1, 4), (0, 1, 1), (1, 3, 3), (0, 3, 2)):
        strength[a, b] = strength[b, a] = value
    assert strongest_tree(strength).tolist() == [2, 0, 1]


def test_toxic_rows_are_told_from_votes_alone():
    rng = np.random.default_rng(4)
    toxic = rng.random(4000) < 0.2
    votes = (rng.random((4000, 6)) < np.where(toxic[:, None], 0.5, 0.01)).astype(int)
    votes[:, 5] = votes[:, 4]  # a copy is no second witness
    none = np.zeros(6)
    chance = label_model(votes, none, none, 0, 0)
    assert ((chance > 0.5) == toxic).mean() > 0.94
    single = votes.sum(axis=1) == 1
    assert chance[votes.sum(axis=1) > 2].min() > chance[single].max()


def test_accurate_voters_count_for_more():
    rng = np.random.default_rng(5)
    votes = (rng.random((2000, 3)) < 0.05).astype(int)
    chance = label_model(votes, np.array([90.0, 30.0, 50.0]), np.array([1.0, 60.0, 50.0]), 200, 1800)
    alone = [chance[(votes[:, j] == 1) & (votes.sum(axis=1) == 1)].mean() for j in range(3)]
    assert alone[0] > alone[2] > alone[1] and chance[votes.sum(axis=1) == 0].max() < 0.02
