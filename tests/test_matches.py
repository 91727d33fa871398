"""The best items of a factor model, against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gemstar.operators import matches


@pytest.mark.parametrize("first", [40, 4096])
def test_best_matches_are_those_of_all_pairs(spark, monkeypatch, first):
    monkeypatch.setattr(matches, "FIRST_ITEMS", first)
    monkeypatch.setattr(matches, "USER_BLOCK", 16)
    monkeypatch.setattr(matches, "ITEM_BLOCK", 32)
    chance = np.random.default_rng(5)
    # Made-up factors: few long items, many short ones, and one user without any.
    items = (chance.normal(size=(600, 4)) * chance.pareto(1.5, size=(600, 1))).astype(np.float32)
    users = chance.normal(size=(90, 4)).astype(np.float32)
    users[7] = 0
    depth = [3 + 60 * (u % 30 == 0) for u in range(90)]
    found = matches.best_matches(
        spark.createDataFrame([(u, users[u].tolist(), depth[u]) for u in range(90)], "id int, features array<float>, depth int"),
        spark.createDataFrame([(i, items[i].tolist()) for i in range(600)], "id int, features array<float>")).collect()
    scores = users @ items.T
    for u in range(90):
        got = sorted(((r.score, r.item) for r in found if r.user == u), reverse=True)
        assert len({i for _, i in got}) == len(got) >= depth[u]
        assert np.allclose([s for s, _ in got], [scores[u, i] for _, i in got], atol=1e-4)
        assert np.allclose([s for s, _ in got[:depth[u]]], np.sort(scores[u])[::-1][:depth[u]], atol=1e-4)


def test_few_pairs_are_scored(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(matches, "FIRST_ITEMS", 40)
    monkeypatch.setattr(matches, "ITEM_BLOCK", 40)
    # Made-up factors: forty long items and many that no user can prefer to them.
    items = spark.range(4000).selectExpr(
        "cast(id AS int) AS id", "array(cast(if(id < 40, 9 + id % 3, 0.1) AS float), cast(0.1 AS float)) AS features")
    users = spark.range(50).selectExpr("cast(id AS int) AS id", "array(cast(1 AS float), cast(0 AS float)) AS features", "5 AS depth")
    assert matches.best_matches(users, items).count() <= 50 * 40
