"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the hashed 3- to 5-grams of its bytes (A-Z lower-cased), each counted
once. On labelled texts every n-gram gets the log ratio of its smoothed document frequency
among toxic and other texts; the most telling ones become the columns of a logistic
regression whose inputs are those ratios. Word stems carry over to inflected forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.session import cut_lineage
from tessella.sources.tables import table

SIZES = (3, 4, 5)
BITS = 20
THRESHOLD = 0.3

_FOLD = T.keys(256, 53)
_FOLD[ord("A") : ord("Z") + 1] = _FOLD[ord("a") : ord("z") + 1]


@dataclass(frozen=True)
class Model:
    """Buckets of the n-grams in use, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(data: np.ndarray, offsets: np.ndarray):
    """For each n-gram size, the hash bucket at every byte and whether the n-gram ends in its row."""
    codes = _FOLD[data]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    rolling = codes
    for size in range(2, SIZES[-1] + 1):
        if len(data) < size:
            return
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        if size in SIZES:
            inside = np.arange(size, len(data) + 1) <= ends[: len(rolling)]
            yield ((rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int32), inside


def _present(data: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, column)`` pairs of the n-grams for which ``place`` names a column."""
    found = [np.zeros(0, np.int64)]
    columns = np.int64(place.max() + 1)
    for buckets, inside in _grams(data, offsets):
        at = np.flatnonzero((place[buckets] >= 0) & inside)
        row = np.searchsorted(offsets, at, "right") - 1
        found.append(row * columns + place[buckets[at]])
    return np.divmod(np.unique(np.concatenate(found)), columns)


def _places(buckets: np.ndarray) -> np.ndarray:
    place = np.full(1 << BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    return place


def _document_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the sample with each n-gram, and all its documents, by label (0, 1)."""

    def count(batches):
        counts, totals = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        last = np.zeros(1 << BITS, np.int64)
        for batch in T.slices(batches):
            data, offsets = T.utf8(batch.column("text"))
            grams = list(_grams(data, offsets))
            for row, label in enumerate(batch.column("toxic").to_pylist()):
                own = np.concatenate([np.zeros(0, np.int32), *(b[offsets[row] : offsets[row + 1]][i[offsets[row] : offsets[row + 1]]] for b, i in grams)])
                order = np.arange(len(own))
                last[own] = order  # the last of equal buckets wins, which leaves each once
                counts[label, own[last[own] == order]] += 1
                totals[label] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[0, used], totals[0])), pa.array(np.append(counts[1, used], totals[1]))],
            ["bucket", "other", "toxic"],
        )

    summed = (
        T.small_batches(sample).mapInArrow(count, "bucket long, other long, toxic long")
        .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    )
    counts, totals = np.zeros((2, 1 << BITS)), np.zeros(2)
    buckets, values = summed["bucket"].to_numpy(), summed[["other", "toxic"]].to_numpy().T
    counts[:, buckets[buckets >= 0]] = values[:, buckets >= 0]
    if (buckets < 0).any():
        totals = values[:, buckets < 0][:, 0].astype(float)
    return counts, totals


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weighted logistic regression by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = (weight / weight.sum()).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # largest curvature by power iteration
        probe = x.T @ (weight * (x @ probe))
        top = np.linalg.norm(probe)
        probe /= top
    rate = 1 / (top / 4 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)
        gradient = x.T @ error
        gradient[:-1] += penalty * ahead[:-1]
        new = ahead - rate * gradient
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, labels: DataFrame, rows_per_label: int = 8000, columns: int = 2048) -> Model:
    """Learn from ``labelled(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``rows_per_label`` documents of each label are used, the ones whose ids hash
    lowest; rows count so that the true share of toxic documents is kept. Labels other than
    0 and 1 and null ids are left out. Without both labels every text gets the share of
    toxic ones (0 if there are no labels at all).
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 30.0 if 1 in share else -30.0)
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label) for k in (0, 1)]
    # Broadcast is safe: the sample has a fixed number of ids.
    sample = cut_lineage(labelled.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))
    counts, totals = _document_counts(sample)
    if not totals.all():
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 30.0 if totals[1] else -30.0)
    rate = (counts + 0.5) / (totals[:, None] + 1)
    ratio = np.log(rate[1] / rate[0])
    spread = np.sqrt(rate.mean(axis=0) * (1 - rate.mean(axis=0)) * (1 / totals).sum())
    value = np.where(counts.sum(axis=0) >= 3, np.abs(ratio * (rate[1] - rate[0])) / spread, 0)
    buckets = np.argsort(-value, kind="stable")[:columns]
    buckets = np.sort(buckets[value[buckets] > 0])

    def columns_of(batches):
        place = _places(buckets)
        for batch in T.slices(batches):
            bits = np.zeros((batch.num_rows, len(buckets)), bool)
            if len(buckets):
                bits[_present(*T.utf8(batch.column("text")), place)] = True
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())], ["toxic", "bits"])

    rows = sample.mapInArrow(columns_of, "toxic int, bits binary").toArrow()
    packed = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    x = np.unpackbits(packed, axis=1, count=len(buckets)).astype(np.float32) * ratio[buckets].astype(np.float32)
    y = rows.column("toxic").to_numpy()
    weights, intercept = _logistic(x, y.astype(np.float32), np.array([share[0], share[1]])[y] / totals[y])
    return Model(buckets, (weights * ratio[buckets]).astype(np.float32), intercept)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` added: the chance, 0 to 1, that a text is toxic.

    Whole texts are read. Null and empty texts have no n-grams and get the score of the
    intercept alone. Other columns pass through; an earlier ``toxicity`` column is replaced.
    """
    docs = docs.drop("toxicity")

    def apply(batches):
        place = _places(model.buckets)
        for batch in T.slices(batches):
            total = np.full(batch.num_rows, model.intercept)
            if len(model.buckets):
                row, column = _present(*T.utf8(batch.column("text")), place)
                total += np.bincount(row, model.weights[column], batch.num_rows)
            yield batch.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))))

    return T.small_batches(docs).mapInArrow(apply, T.with_fields(docs, "toxicity double"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` outside the held-out quarter."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = T.fold_remainder(F.col("doc_id"), 4) == 2
    model = fit(docs, table(spark, root, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
