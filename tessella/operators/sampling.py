"""Sampled split points for range-partitioned bulk loads.

Each key is sampled with probability ``rate`` by a seeded hash of its row (reproducible
and independent of partitioning). The ``m`` sampled keys are sorted as strings and the
keys at zero-based positions ``i * floor(m / n)`` for ``i = 1 .. n-1`` become splits,
duplicates removed. Ranking is distributed: the sample is range-partitioned and sorted,
per-partition counts (one number per partition) give each partition's offset, and the
wanted positions are picked inside their partitions, so no task holds the whole sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import cut_lineage

_HASH_SPACE = 1 << 30


def hash_sample(df: DataFrame, rate: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows kept with probability ``rate``, decided by a seeded hash of ``columns`` (all by default)."""
    cols = [F.col(c) for c in (columns or df.columns)]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_HASH_SPACE))
    return df.where(bucket < F.lit(int(rate * _HASH_SPACE)))


def rows_at_positions(keys: DataFrame, key: str, positions: Sequence[int], parts: int) -> DataFrame:
    """Values of ``key`` at the given zero-based positions of its ascending order (with repeats).

    Keys are first counted (map-side partial aggregation collapses repeats, so a key
    that makes up a third of the rows is one row with its count), then the distinct keys
    are range-partitioned and sorted. Per-partition totals (one number per partition)
    give each partition's offset; a running sum inside each partition gives every key's
    span ``[start, end)`` of positions, and the keys whose span holds a wanted position
    are returned.
    """
    counted = keys.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("n"))
    # Written once: range boundaries are sampled, so a second computation could place keys otherwise.
    ordered = cut_lineage(counted.repartitionByRange(parts, "k").withColumn("pid", F.spark_partition_id()))
    totals = sorted((r.pid, r.total) for r in ordered.groupBy("pid").agg(F.sum("n").alias("total")).collect())
    offsets, running = [], 0
    for pid, total in totals:
        offsets += [F.lit(pid), F.lit(running)]
        running += total
    if not offsets or not positions:
        return keys.sparkSession.createDataFrame([], "k string")
    offset = F.element_at(F.create_map(*offsets), F.col("pid"))
    within = F.sum("n").over(Window.partitionBy("pid").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = ordered.withColumn("end", within + offset).withColumn("start", F.col("end") - F.col("n"))
    wanted = F.array(*[F.lit(int(p)) for p in positions])
    return spans.where(F.exists(wanted, lambda p: (F.col("start") <= p) & (p < F.col("end")))).select("k")


def split_points(
    df: DataFrame,
    key: str,
    rate: float = 0.01,
    n: int = 10,
    seed: int = 42,
    sample_columns: Sequence[str] | None = None,
    least: int | None = None,
) -> DataFrame:
    """``(ordinal, split)``: up to ``n - 1`` distinct split keys in ascending string order.

    Raises ``ValueError`` when fewer than ``least`` keys are sampled (``n - 1`` by default);
    a smaller sample that is allowed gives the splits it has.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    sample = hash_sample(df, rate, seed, sample_columns).select(F.col(key).cast("string").alias(key)).cache()
    m = sample.count()
    least = n - 1 if least is None else least
    if m < least:
        sample.unpersist()
        raise ValueError(f"only {m} keys sampled; need at least {least}")
    step = m // n
    positions = [i * step for i in range(1, n)] if m else []
    parts = max(1, min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), m))
    picked = rows_at_positions(sample, key, positions, parts).distinct()
    return picked.select(
        F.row_number().over(Window.orderBy("k")).cast("int").alias("ordinal"), F.col("k").alias("split")
    )
