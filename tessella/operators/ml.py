"""Feature tables, column statistics and models built on ``pyspark.ml``.

Results expose vectors as ``array<double>``; ``pyspark.ml`` vectors are used only
inside the estimators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(df: DataFrame, columns: Sequence[str], *, forbid_nulls: bool = True) -> Column:
    """The listed columns as one ``array<double>`` in order; a null fails the job when forbidden."""
    parts = []
    for c in columns:
        value = F.col(c).cast("double")
        if forbid_nulls:
            value = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in feature column {c}"))).otherwise(value)
        parts.append(value)
    return F.array(*parts)


def column_stats(df: DataFrame, features: str = "features") -> DataFrame:
    """``position, mean, variance`` of each position of an array column; sample variance, 0 for one row."""
    exploded = df.select(F.posexplode(features).alias("position", "x"))
    return exploded.groupBy("position").agg(
        F.avg("x").alias("mean"),
        F.when(F.count("x") > 1, F.var_samp("x")).otherwise(F.lit(0.0)).alias("variance"),
    ).select(F.col("position").cast("int"), "mean", "variance")


def hash_split(df: DataFrame, key_cols: Sequence[str], train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_train``: a reproducible split by a seeded hash of ``key_cols``.

    Unlike a random split over an unordered input, a recomputation always puts each
    row on the same side, so the two sets stay disjoint and complete.
    """
    space = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(space))
    return df.withColumn("is_train", bucket < F.lit(int(train_share * space)))


def kmeans_fit(points: DataFrame, columns: Sequence[str], k: int = 5, max_iter: int = 20, seed: int = 42) -> KMeansModel:
    """Euclidean k-means over the listed numeric columns."""
    data = points.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])).alias("features"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(data)


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest of a bounded list of centres, as expressions."""
    dists = []
    for centre in centres:
        d = sum((F.col(c).cast("double") - F.lit(float(v))) ** 2 for c, v in zip(columns, centre))
        dists.append(d)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    index = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        index = F.when(dists[i] == best, F.lit(i)).otherwise(index)
    return index, best


def kmeans_centres(points: DataFrame, columns: Sequence[str], model: KMeansModel, within: float = 1e-4, max_rounds: int = 200) -> DataFrame:
    """One row per cluster: its centre and the number of points nearest to it.

    A fit may stop before its centres rest. They go on to the means of their nearest points, one
    aggregation a round, until none moves by more than ``within``, so every centre returned is
    the mean of the points counted for it. A centre without points is left out.
    """
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        index, _ = nearest_centre(columns, centres)
        means = points.groupBy(index.alias("cluster")).agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in columns])
        found = sorted(tuple(r) for r in means.where("cluster is not null").collect())
        moved = max((abs(a - b) for i, _, *mean in found for a, b in zip(mean, centres[i])), default=0.0)
        settled = moved <= within and len(found) == len(centres)
        if settled or not found:
            rows = [(i, *centres[i], n) for i, n, *_ in found]
            ddl = ", ".join(["cluster int", *[f"{c} double" for c in columns], "n long"])
            return points.sparkSession.createDataFrame(rows, ddl)
        centres = [mean for _, _, *mean in found]
    raise RuntimeError(f"k-means centres did not settle within {max_rounds} rounds")


def kmeans_cost(points: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row: ``wssse`` (squared distance of each point to its nearest centre, summed) and ``k``."""
    _, best = nearest_centre(columns, centres)
    return points.agg(F.coalesce(F.sum(best), F.lit(0.0)).alias("wssse")).withColumn("k", F.lit(len(centres)))


def with_nominal_metadata(features: Column, names: Sequence[str], nominal: dict[int, int]) -> Column:
    """Attach ``ml_attr`` metadata that marks positions in ``nominal`` ({index: values}) as categorical."""
    numeric = [{"idx": i, "name": n} for i, n in enumerate(names) if i not in nominal]
    cats = [
        {"idx": i, "name": names[i], "vals": [str(v) for v in range(nominal[i])]} for i in sorted(nominal)
    ]
    meta = {"ml_attr": {"attrs": {"numeric": numeric, "nominal": cats}, "num_attrs": len(names)}}
    return features.alias("features", metadata=meta)


# Training rows of one task. They are cached at about 100 bytes each.
ROWS_PER_TASK = 1_000_000


def spread_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` in partitions of at most about ``rows_per_task`` rows; few rows stay as they are.

    Well compressed files give partitions of very many rows, all of which an estimator caches.
    """
    parts = -(-df.count() // rows_per_task)
    return df.repartition(parts) if parts > 1 else df


def tree_fit(
    train: DataFrame, names: Sequence[str], nominal: dict[int, int], max_depth: int = 5, max_bins: int = 32, seed: int = 42, rows_per_task: int = ROWS_PER_TASK
) -> DecisionTreeRegressionModel:
    """Regression tree with variance impurity; ``nominal`` positions are categorical."""
    data = spread_rows(train, rows_per_task).select(
        F.col("label"), with_nominal_metadata(array_to_vector("features"), names, nominal)
    )
    est = DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, impurity="variance", seed=seed)
    return est.fit(data)


def tree_predict(model: DecisionTreeRegressionModel, rows: DataFrame) -> DataFrame:
    """``label, prediction`` for each row."""
    scored = model.transform(rows.select("label", array_to_vector("features").alias("features")))
    return scored.select("label", "prediction")


def mean_absolute_error(scored: DataFrame) -> DataFrame:
    """One row: ``mae`` and ``n_test``."""
    return scored.agg(
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"), F.count("*").alias("n_test")
    )


__all__ = [
    "column_stats",
    "feature_array",
    "hash_split",
    "kmeans_centres",
    "kmeans_cost",
    "kmeans_fit",
    "mean_absolute_error",
    "spread_rows",
    "tree_fit",
    "tree_predict",
    "vector_to_array",
]
