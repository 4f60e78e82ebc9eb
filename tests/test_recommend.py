"""Recommended items against a plain ranking of all of them. Ratings are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessella.operators import recommend


@pytest.fixture(scope="module")
def ratings(spark):
    """Two groups of users, each fond of its own half of the items; user 1 rated nearly all."""
    rng = random.Random(6)
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(2, 40) for i in range(30) if rng.random() < 0.4]
    return spark.createDataFrame(rows + [(1, i, 3.0) for i in range(28)], "user int, item int, rating double")


@pytest.mark.parametrize("block", [2048, 7])
def test_best_new_items_equal_a_plain_ranking(spark, ratings, block):
    tastes = recommend.fit_tastes(ratings, rank=4, reg=0.05)
    found = {}
    for r in recommend.best_new_items(tastes, ratings, 5, block).orderBy("user", "rank").collect():
        found.setdefault(r.user, []).append((r["rank"], r.item, r.score))
    every = ratings.select("user").distinct().crossJoin(ratings.select("item").distinct()).join(ratings, ["user", "item"], "left_anti")
    scores = {(r.user, r.item): r.prediction for r in recommend.predict(tastes, every).collect()}
    for user, mine in found.items():
        best = sorted((-s for (u, _), s in scores.items() if u == user))[:5]
        assert [r for r, _, _ in mine] == list(range(1, len(best) + 1)) and len({i for _, i, _ in mine}) == len(mine)
        assert all(abs(s - scores[user, i]) < 1e-4 and abs(s + b) < 1e-4 for (_, i, s), b in zip(mine, best))
    assert len(found[1]) == 2 and len(found) == 39


def test_tastes_beat_the_mean_where_there_are_any(spark, ratings):
    held_out = F.pmod(F.xxhash64("user", "item"), F.lit(5)) == 0
    tastes = recommend.fit_tastes(ratings.where(~held_out), rank=4, reg=0.05)
    error = recommend.predict(tastes, ratings.where(held_out)).agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert error < 1.0
    unknown = recommend.predict(tastes, spark.createDataFrame([(999, 1)], "user int, item int")).first()
    assert unknown.prediction == tastes.mean


def test_only_items_that_can_matter_are_scored(spark, monkeypatch):
    """Factors are made up: all scores tie for user 1, and items beyond the first 20 are too short for the rest."""
    vectors = "id int, features array<float>"
    users = spark.createDataFrame([(1, [0.0, 0.0])] + [(i, [1.0, i / 10]) for i in range(2, 9)], vectors)
    items = spark.createDataFrame([(i, [2.0, i / 10] if i > 180 else [0.001, 0.0]) for i in range(200)], vectors)
    rated = spark.createDataFrame([(1, 0), (2, 199)], "user int, item int")
    scored, meet = [], recommend._meet
    monkeypatch.setattr(recommend, "_meet", lambda mean, k, u, i, p: scored.append(u.join(i, ["ub", "ib"]).count()) or meet(mean, k, u, i, p))
    found = {}
    for r in recommend.best_new_items(recommend.Tastes(3.0, users, items), rated, 3, 20).orderBy("user", "rank").collect():
        found.setdefault(r.user, []).append(r.item)
    assert found == {1: [1, 2, 3], 2: [198, 197, 196]} | {i: [199, 198, 197] for i in range(3, 9)}
    assert sum(scored) < 8 * 200 / 2
