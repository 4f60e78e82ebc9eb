"""Recommendations by matrix factorisation: learnt tastes, and the best new items for every user.

Ratings are centred on their mean before alternating least squares, so users and items without a
clear taste are predicted near the mean, not near zero. Scores are never a table of all users by
all items: blocks of users meet the blocks of items that can matter to them, and each meeting
keeps ``k`` items a user.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import cut_lineage

BLOCK = 2048


@dataclass
class Tastes:
    """Factors of users and items, ``(id, features)``, and the mean rating they add to."""

    mean: float
    users: DataFrame
    items: DataFrame


def fit_tastes(ratings: DataFrame, rank: int = 8, rounds: int = 5, reg: float = 0.3, seed: int = 42) -> Tastes:
    """Learn from ``ratings(user, item, rating)``, one row for each pair; ids must fit into ints."""
    mean = float(ratings.agg(F.avg("rating")).first()[0] or 0.0)
    centred = ratings.select(F.col("user").cast("int"), F.col("item").cast("int"), (F.col("rating") - mean).cast("float").alias("rating"))
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, maxIter=rounds, regParam=reg, seed=seed)
    model = als.fit(centred)
    return Tastes(mean, model.userFactors, model.itemFactors)


def predict(tastes: Tastes, pairs: DataFrame) -> DataFrame:
    """``pairs(user, item, ...)`` with ``prediction``; the mean where either was never rated."""
    users = tastes.users.select(F.col("id").alias("user"), F.col("features").alias("_u"))
    items = tastes.items.select(F.col("id").alias("item"), F.col("features").alias("_i"))
    product = F.aggregate(F.zip_with("_u", "_i", lambda a, b: a.cast("double") * b), F.lit(tastes.mean), lambda s, x: s + x)
    return pairs.join(users, "user", "left").join(items, "item", "left").withColumn("prediction", F.coalesce(product, F.lit(tastes.mean))).drop("_u", "_i")


def _part(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("int")), F.lit(parts)).cast("int")


def _length() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))


def best_new_items(tastes: Tastes, rated: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``user, rank, item, score``: for each user the ``k`` items of highest prediction not in ``rated(user, item)``.

    Equal scores go by smallest item. Every user first meets the items of longest factors and those
    of smallest id, about ``block`` in all. A score exceeds the mean by no more than the lengths of
    both factors multiplied, so other items, put together by length, only meet the users whose
    ``k``-th best so far they could still beat. A task holds at most about ``block`` users, as many
    items and the ratings between them, however active a user or popular an item is.
    """
    user_parts = max(1, -(-tastes.users.count() // block))
    users = tastes.users.select(_part("id", user_parts).alias("ub"), F.col("id").alias("user"), "features")
    items = tastes.items.select(F.col("id").alias("item"), "features", _length().alias("length"))
    pairs = rated.select(_part("user", user_parts).alias("ub"), F.col("user").cast("int"), F.col("item").cast("int"))
    half = max(1, block // 2)
    lead = cut_lineage(items.orderBy(F.desc("length"), "item").limit(half).union(items.orderBy("item").limit(half)).distinct())
    every = F.explode(F.sequence(F.lit(0), F.lit(user_parts - 1))).alias("ub")
    first = cut_lineage(
        _meet(
            tastes.mean, k, users.withColumn("ib", F.lit(0)), lead.select(every, F.lit(0).alias("ib"), "item", "features"),
            pairs.join(F.broadcast(lead.select("item")), "item", "left_semi").withColumn("ib", F.lit(0)),
        )
    )
    level = F.coalesce(F.floor(-4 * F.log2("length")).cast("int"), F.lit(1 << 20))
    rest = items.join(F.broadcast(lead.select("item")), "item", "left_anti").withColumn("level", level)
    levels, parts = [], 0
    for r in rest.groupBy("level").agg(F.count("*").alias("n"), F.max("length").alias("longest"), F.min("item").alias("smallest")).collect():
        levels.append((r.level, parts, -(-r.n // block), r.longest, r.smallest))
        parts += levels[-1][2]
    if not levels:
        return _ranked(first, k)
    groups = F.broadcast(tastes.users.sparkSession.createDataFrame(levels, "level int, start int, parts int, longest double, smallest int"))
    last = F.struct((-F.col("score")).alias("score"), "item")
    floor = first.groupBy("user").agg(F.count("*").alias("n"), F.max(last).alias("last")).where(F.col("n") >= k).select("user", (-F.col("last.score")).alias("low"), F.col("last.item").alias("at"))
    # Rounded as scores are; the small surplus covers the rounding of their sums.
    most = (F.lit(float(np.float32(tastes.mean))).cast("float") + (_length() * F.col("longest") * 1.00001).cast("float")).cast("double")
    could = F.col("low").isNull() | (most > F.col("low")) | ((most == F.col("low")) & (F.col("smallest") < F.col("at")))
    asking = cut_lineage(users.join(floor, "user", "left").crossJoin(groups).where(could).select("ub", "user", "features", "start", "parts"))
    asking = asking.select("ub", F.explode(F.sequence("start", F.col("start") + F.col("parts") - 1)).alias("ib"), "user", "features")
    meetings = asking.select("ub", "ib").distinct()
    placed = rest.join(groups.drop("longest", "smallest"), "level").select(
        (F.col("start") + F.pmod(F.xxhash64("item"), F.col("parts"))).cast("int").alias("ib"), "item", "features"
    )
    known = pairs.join(placed.select("item", "ib"), "item").join(meetings, ["ub", "ib"], "left_semi")
    return _ranked(first.union(_meet(tastes.mean, k, asking, placed.join(meetings, "ib"), known)), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def _meet(mean: float, k: int, users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``user, item, score``: the ``k`` best items for each user among those of the same ``ub, ib``, without ``pairs``."""
    none = F.lit(None)
    users = users.select("ub", "ib", "user", none.cast("int").alias("item"), "features")
    items = items.select("ub", "ib", none.cast("int").alias("user"), "item", "features")
    pairs = pairs.select("ub", "ib", "user", "item", none.cast("array<float>").alias("features"))
    mean = np.float32(mean)

    def best(rows: pa.Table) -> pa.Table:
        user, item = (rows.column(c).combine_chunks() for c in ("user", "item"))
        of_user, of_item = item.is_null().to_numpy(zero_copy_only=False), user.is_null().to_numpy(zero_copy_only=False)
        user, item = user.fill_null(0).to_numpy(), item.fill_null(0).to_numpy()

        def factors(own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = rows.column("features").filter(pa.array(own)).combine_chunks().flatten().to_numpy()
            order = np.argsort(ids[own])
            return ids[own][order], values.reshape(int(own.sum()), -1)[order]

        if not of_user.any() or not of_item.any():
            return pa.table({"user": pa.array([], pa.int32()), "item": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
        users_, u = factors(of_user, user)
        items_, v = factors(of_item, item)
        scores = u @ v.T + mean
        seen = ~(of_user | of_item)
        # Ratings of users who are not in this meeting do not count here.
        seen[seen] = np.isin(user[seen], users_)
        scores[np.searchsorted(users_, user[seen]), np.searchsorted(items_, item[seen])] = -np.inf
        # Items are in ascending order, so a stable sort puts the smallest of equals first.
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(scores, top, axis=1)
        row, column = np.nonzero(found > -np.inf)
        return pa.table({"user": users_[row], "item": items_[top[row, column]], "score": found[row, column].astype(np.float64)})

    return users.unionByName(items).unionByName(pairs).groupBy("ub", "ib").applyInArrow(best, "user int, item int, score double")
