import math
import random

import pytest
from pyspark.sql import functions as F

from tessella.operators import ml


def test_column_stats_single_row_has_zero_variance(spark):
    one = spark.createDataFrame([([3.0],)], "features array<double>")
    r = ml.column_stats(one).first()
    assert (r.position, r.mean, r.variance) == (0, 3.0, 0.0)
    many = spark.createDataFrame([([1.0, 10.0],), ([3.0, 10.0],)], "features array<double>")
    got = {r.position: (r.mean, r.variance) for r in ml.column_stats(many).collect()}
    assert got == {0: (2.0, 2.0), 1: (10.0, 0.0)}


def test_hash_split_is_disjoint_complete_and_reproducible(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    a = ml.hash_split(df, ["id"], 0.7, seed=3)
    b = ml.hash_split(df.repartition(13), ["id"], 0.7, seed=3)
    assert a.count() == 20000
    share = a.where("is_train").count() / 20000
    assert abs(share - 0.7) <= 0.01 + 3 / math.sqrt(20000)
    joined = a.join(b.withColumnRenamed("is_train", "t2"), ["id", "x"])
    assert joined.where(F.col("is_train") != F.col("t2")).count() == 0


def test_kmeans_finds_separated_clusters(spark):
    rnd = random.Random(7)
    centres = [(0.0, 0.0), (40.0, 40.0), (-40.0, 60.0)]
    pts = [(cx + rnd.gauss(0, 1), cy + rnd.gauss(0, 1)) for cx, cy in centres for _ in range(100)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    model = ml.kmeans_fit(df, ["lat", "lon"], k=3, max_iter=20, seed=1)
    found = ml.kmeans_centres(df, ["lat", "lon"], model).collect()
    assert sorted(r.n for r in found) == [100, 100, 100]
    for r in found:
        assert min(math.dist((r.lat, r.lon), c) for c in centres) < 0.5
    cost = ml.kmeans_cost(df, ["lat", "lon"], [(r.lat, r.lon) for r in found]).first()
    brute = sum(min((x - r.lat) ** 2 + (y - r.lon) ** 2 for r in found) for x, y in pts)
    assert cost.k == 3 and abs(cost.wssse - brute) <= 1e-6 * brute


def test_tree_leaves_predict_training_means(spark):
    rows = []
    for occ in range(4):
        for male in (0.0, 1.0):
            for age in (18.0, 35.0):
                label = 1.0 + occ + (2.0 if male else 0.0) * (age > 20)
                rows += [(min(label, 5.0), [age, float(occ), male])] * 5
    df = spark.createDataFrame(rows, "label double, features array<double>")
    model = ml.tree_fit(df, ["age", "occupation", "male"], {1: 21, 2: 2}, max_depth=5)
    scored = ml.tree_predict(model, df)
    assert scored.where(F.abs(F.col("label") - F.col("prediction")) > 1e-9).count() == 0
    mae = ml.mean_absolute_error(scored).first()
    assert mae.mae == pytest.approx(0.0) and mae.n_test == len(rows)


def test_feature_array_rejects_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    with pytest.raises(Exception):
        df.select(ml.feature_array(df, ["a", "b"])).collect()


def test_training_rows_are_spread_by_their_number(spark):
    rows = spark.range(95).coalesce(1)
    spread = ml.spread_rows(rows, 10)
    assert spread.rdd.getNumPartitions() == 10
    assert sorted(r.id for r in spread.collect()) == list(range(95))
    assert ml.spread_rows(rows, 100).rdd.getNumPartitions() == 1


def test_tree_does_not_depend_on_how_rows_are_spread(spark):
    features = F.array(F.pmod("id", F.lit(7)).cast("double"), F.pmod("id", F.lit(2)).cast("double"))
    rows = spark.range(280).select(F.pmod("id", F.lit(7)).cast("double").alias("label"), features.alias("features"))
    for per_task in (20, 1000):
        model = ml.tree_fit(rows, ["a", "b"], {1: 2}, rows_per_task=per_task)
        assert ml.mean_absolute_error(ml.tree_predict(model, rows)).first().mae == 0
