"""Model jobs: rating features, a regression tree, column statistics and k-means on post locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import ml, recommend
from tessella.plans.common import load, report
from tessella.plans.post_cells import current_index, index_path, located_posts
from tessella.plans.ratings import rating_facts
from tessella.session import cut_lineage
from tessella.sources.store import publish

FEATURE_NAMES = ["age", "occupation", "male"]
# Categorical positions and their number of values: occupation codes 0-20, male flag 0/1.
NOMINAL = {1: 21, 2: 2}


def _labelled(facts: DataFrame, keep_keys: bool = False) -> DataFrame:
    male = F.when(F.col("gender") == "M", F.lit(1.0)).otherwise(F.lit(0.0))
    cols = [
        F.col("rating").cast("double").alias("label"),
        F.array(F.col("age").cast("double"), F.col("occupation").cast("double"), male).alias("features"),
    ]
    if keep_keys:
        cols += ["user_id", "movie_id", "rating", "epoch_seconds"]
    return facts.select(*cols)


def labelled_ratings(spark: SparkSession, root: str) -> DataFrame:
    """``label`` (the rating) and ``features`` [age code, occupation, male flag] per rating fact."""
    return _labelled(rating_facts(spark, root))


def rating_train_test_split(spark: SparkSession, root: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Labelled points with ``is_train``: a reproducible ~70/30 split keyed by each rating row."""
    keyed = _labelled(rating_facts(spark, root), keep_keys=True)
    split = ml.hash_split(keyed, ["user_id", "movie_id", "rating", "epoch_seconds"], train_share, seed)
    return split.select("label", "features", "is_train")


def _tree_and_test(spark: SparkSession, root: str, seed: int = 42):
    rows = rating_train_test_split(spark, root, seed=seed)
    train = rows.where("is_train")
    test = rows.where(~F.col("is_train"))
    model = ml.tree_fit(train, FEATURE_NAMES, NOMINAL, max_depth=5, max_bins=32, seed=seed)
    return model, test


def rating_regression_tree(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train a depth-5 regression tree on the training split; score the held-out rows."""
    model, test = _tree_and_test(spark, root, seed)
    scored = ml.tree_predict(model, test)
    error = ml.mean_absolute_error(scored).first()
    report("rating_regression_tree", tree=model.toDebugString, mae=error.mae, n_test=error.n_test)
    return scored


def rating_tree_mae(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Mean absolute error of the tree on the held-out ratings, with the test row count."""
    model, test = _tree_and_test(spark, root, seed)
    return ml.mean_absolute_error(ml.tree_predict(model, test))


def rating_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of the rating as a one-position vector."""
    ratings = load(spark, root, "ratings").select(F.array(F.col("rating").cast("double")).alias("features"))
    return ml.column_stats(ratings)


def rater_features(spark: SparkSession, root: str, columns: Sequence[str] = ("age", "occupation")) -> DataFrame:
    """One dense feature array per rater from the listed columns (nulls fail the job)."""
    raters = load(spark, root, "raters")
    return raters.select("user_id", ml.feature_array(raters, columns).alias("features"))


def kmeans_post_locations(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """k-means centres of the located posts: ``cluster, lat, lon, n``. They are stored for later use."""
    return spark.read.parquet(_store_centres(spark, root, k, max_iter, seed))


def _store_centres(spark: SparkSession, root: str, k: int, max_iter: int, seed: int) -> str:
    points = cut_lineage(located_posts(spark, root).select("lat", "lon"))
    model = ml.kmeans_fit(points, ["lat", "lon"], k, max_iter, seed)
    return publish(ml.kmeans_centres(points, ["lat", "lon"], model), index_path(spark, root, _centres_name(k, max_iter, seed)))


def _centres_name(k: int, max_iter: int, seed: int) -> str:
    return f"location_centres-{k}-{max_iter}-{seed}"


def kmeans_cost(spark: SparkSession, root: str, k: int = 5, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squared distances to the nearest returned centre."""
    write = lambda spark, root: _store_centres(spark, root, k, max_iter, seed)
    centres_df = current_index(spark, root, _centres_name(k, max_iter, seed), write)
    centres = [(r.lat, r.lon) for r in centres_df.orderBy("cluster").collect()]
    points = located_posts(spark, root).select("lat", "lon")
    return ml.kmeans_cost(points, ["lat", "lon"], centres).select("wssse", F.col("k").cast("int"))


def recommend_movies(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """For each rater the ``k`` movies not rated yet that they would probably like best.

    The latest rating of a movie counts, of equal times the highest. The model is fitted to four
    fifths of them first, to report its error on the rest beside that of always giving the mean.
    """
    latest = F.max(F.struct("epoch_seconds", "rating"))["rating"].cast("double")
    facts = cut_lineage(rating_facts(spark, root).groupBy(F.col("user_id").alias("user"), F.col("movie_id").alias("item")).agg(latest.alias("rating")))
    split = ml.hash_split(facts, ["user", "item"], 0.8, seed)
    tried = recommend.fit_tastes(split.where("is_train"), seed=seed)
    error = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
    held_out = recommend.predict(tried, split.where("not is_train")).agg(error(F.col("prediction")).alias("rmse"), error(F.lit(tried.mean)).alias("of_mean")).first()
    report("recommend_movies", held_out_rmse=held_out.rmse, rmse_of_training_mean=held_out.of_mean)
    found = recommend.best_new_items(recommend.fit_tastes(facts, seed=seed), facts, k)
    titles = load(spark, root, "movies").select("movie_id", "title")
    return found.select(F.col("user").cast("long").alias("user_id"), "rank", F.col("item").cast("long").alias("movie_id"), "score").join(titles, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "score"
    )


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
LABELLED_RATINGS_SQL = """
SELECT CAST(r.rating AS DOUBLE) AS label,
       [CAST(u.age AS DOUBLE), CAST(u.occupation AS DOUBLE), CASE WHEN u.gender = 'M' THEN 1.0 ELSE 0.0 END] AS features
FROM ratings r JOIN raters u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
"""

RATING_COLUMN_STATS_SQL = """
SELECT 0 AS position, avg(rating) AS mean, CASE WHEN count(*) > 1 THEN var_samp(rating) ELSE 0.0 END AS variance
FROM ratings
"""

RATER_FEATURES_SQL = "SELECT user_id, [CAST(age AS DOUBLE), CAST(occupation AS DOUBLE)] AS features FROM raters"
