"""Quality selection by importance resampling.

Two generative models over hashed word unigrams and bigrams are estimated, one from texts of
known good quality and one from all texts. A text's importance is the mean log ratio of the
two over its n-grams. Adding seeded Gumbel noise and keeping the highest sums draws a sample
without replacement in proportion to importance. The cut is found by counting in ranges, so
no ranking passes through a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.session import cut_lineage
from tessella.sources.tables import table

BITS = 16
SHARPNESS = 50.0
MIXED = 0.1


def _buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all unigrams and bigrams of the texts, and the row of each."""
    hashes, bounds = T.words(*T.utf8(batch.column("text")))
    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    pairs = T.mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[row[1:] == row[:-1]]
    grams = np.concatenate([hashes, pairs])
    return (grams >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([row, row[1:][row[1:] == row[:-1]]])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs over all texts; tasks add up their own texts first."""

    def count(batches):
        total = np.zeros(1 << BITS, np.int64)
        for batch in T.slices(batches):
            total += np.bincount(_buckets(batch)[0], minlength=1 << BITS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = T.small_batches(docs).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BITS)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def importance(docs: DataFrame, target: np.ndarray, raw: np.ndarray) -> DataFrame:
    """``docs`` with ``importance``: the mean log ratio of target to raw model over a text's n-grams.

    The target model has a share of the raw one mixed in, which bounds what an n-gram unknown
    to it can cost. Null, empty and blank texts have
    no n-grams and get null.
    """
    docs = docs.drop("importance")
    share = raw / max(raw.sum(), 1)
    model = (1 - MIXED) * target / target.sum() + MIXED * share if target.sum() else share
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(model / share)
    ratio = np.where(raw > 0, ratio, 0.0).astype(np.float32)

    def weigh(batches):
        for batch in T.slices(batches):
            bucket, row = _buckets(batch)
            number = np.bincount(row, minlength=batch.num_rows)
            mean = np.bincount(row, ratio[bucket], batch.num_rows) / np.maximum(number, 1)
            yield batch.append_column("importance", pa.array(mean, pa.float64(), mask=number == 0))

    return T.small_batches(docs).mapInArrow(weigh, T.with_fields(docs, "importance double"))


def cut_for_top(values: DataFrame, column: str, count: int) -> int | None:
    """The largest whole number that at least ``count`` values of a long column reach.

    Each pass counts values in 4,096 equal ranges and goes on within the one that holds the cut.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or count <= 0:
        return None
    above = 0
    while low < high:
        width = (high - low) // 4096 + 1
        place = F.floor((F.col(column) - F.lit(low)) / F.lit(width)).cast("long")
        counts = values.where(F.col(column).between(low, high)).groupBy(place.alias("p")).count().collect()
        found = None
        for p, n in sorted(counts, reverse=True):
            if above + n >= count:
                found = p
                break
            above += n
        if found is None:
            return low
        low, high = low + found * width, min(low + (found + 1) * width - 1, high)
    return low


def resample(docs: DataFrame, good: DataFrame, share: float = 0.8, seed: int = 17, rows: int = 20000) -> DataFrame:
    """``docs`` with ``importance`` and ``selected``, true for the drawn ``share`` of the rows.

    ``docs(doc_id, text, ...)``; ``good(doc_id)`` names texts of known quality, of which at most
    ``rows`` train the target model. The raw model counts every text. The noise depends on id,
    text and seed alone; rows equal in both tie and are drawn or left together. Texts without
    words are never drawn. Without good texts the draw is uniform.
    """
    ids = good.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    target = gram_counts(docs.join(F.broadcast(ids), "doc_id", "left_semi"))  # the sample has a fixed size
    scored = importance(docs.withColumn("_draw", _gumbel(seed)), target, gram_counts(docs))
    rank = F.round((F.col("importance") * SHARPNESS + F.col("_draw")) * 1e6).cast("long")
    scored = scored.withColumn("_rank", rank)
    ranks = cut_lineage(scored.select("_rank"))
    cut = cut_for_top(ranks, "_rank", round(share * ranks.count()))
    chosen = F.coalesce(F.col("_rank") >= F.lit(cut), F.lit(False)) if cut is not None else F.lit(False)
    return scored.withColumn("selected", chosen).drop("_rank", "_draw")


def _gumbel(seed: int) -> Column:
    uniform = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def document_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document against those labelled good, and whether it is drawn."""
    good = table(spark, root, "labels").where("quality = 1")
    return resample(table(spark, root, "documents").select("doc_id", "text"), good).select("doc_id", "importance", "selected")
