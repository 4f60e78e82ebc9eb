"""Language identification with a small convolutional network over bytes.

A text is cut into windows of 256 bytes. Filters two, three and four bytes wide slide over a
window, each keeps its strongest response, and a softmax over those gives the language. A
text's language is the one with the largest mean probability over its windows, so a quoted
passage in another tongue does not decide. The network is trained here, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.sources.tables import table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"


@dataclass(frozen=True)
class Model:
    """``filters[i]``: weights by place, byte value and filter of width ``WIDTHS[i]``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows cut into zero-padded windows, and the row of each window; an empty row has none."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    for row in np.flatnonzero(lengths):
        out[first[row] * WINDOW :][: lengths[row]] = data[offsets[row] : offsets[row + 1]]
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(lengths)), counts)


def _responses(model: Model, x: np.ndarray) -> list[np.ndarray]:
    """Response of every filter at every place, by width."""
    out = []
    for width, w in zip(WIDTHS, model.filters):
        z = w[0][x[:, : WINDOW - width + 1]]
        for k in range(1, width):
            z += w[k][x[:, k : WINDOW - width + 1 + k]]
        out.append(z)
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    """Chance of each language for each window, in batches that stay in the processor's cache."""
    out = np.zeros((len(x), len(model.languages)), np.float32)
    for a in range(0, len(x), 64):
        pooled = np.concatenate([z.max(axis=1) for z in _responses(model, x[a : a + 64])], axis=1)
        out[a : a + 64] = _softmax(np.maximum(pooled, 0) @ model.dense + model.bias)
    return out


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 5) -> Model:
    """Fit the network to windows ``x`` of languages ``y`` by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    model = Model(languages, filters, dense, np.zeros(len(languages), np.float32))
    params = [*filters, dense, model.bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 128):
            xb, yb = x[order[a : a + 128]], y[order[a : a + 128]]
            responses = _responses(model, xb)
            at = [z.argmax(axis=1) for z in responses]
            pooled = np.concatenate([np.take_along_axis(z, t[:, None], 1)[:, 0] for z, t in zip(responses, at)], axis=1)
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ dense + model.bias)
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = (error @ dense.T) * (pooled > 0)
            gradients = []
            for i, (width, t) in enumerate(zip(WIDTHS, at)):
                g, own = np.zeros_like(filters[i]), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(g[k], (np.take_along_axis(xb, t + k, 1), np.arange(FILTERS)), own)
                gradients.append(g)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(params, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def fit(labelled: DataFrame, rows_per_language: int = 1500, windows_per_row: int = 4) -> Model | None:
    """Learn the values of ``lang`` from ``labelled(doc_id, text, lang)``; None without any.

    About ``rows_per_language`` documents of each language are used, chosen by a hash of
    their text, and ``windows_per_row`` windows of each, half of them shortened so that brief
    texts are known too.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = labelled.groupBy("lang").count()
    languages = sorted(r["lang"] for r in counts.select("lang").collect())
    if not languages:
        return None
    chance = (F.xxhash64("text", F.lit(7)).bitwiseAND(F.lit((1 << 40) - 1))) / F.lit(float(1 << 40))
    # One row for each language: as small as the network's own output layer.
    sample = labelled.join(F.broadcast(counts), "lang").where(chance * F.col("count") < rows_per_language)

    def cut(batches):
        for batch in T.slices(batches):
            data, offsets = T.utf8(batch.column("text"))
            x, row = windows(data, offsets)
            draw = T.mix(np.arange(len(x), dtype=np.uint64) + (x[:, :8].astype(np.uint64) << np.arange(0, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))
            order = np.lexsort((draw, row))
            place = np.arange(len(order)) - np.searchsorted(row, row)
            pick = order[place < windows_per_row]
            x = x[pick].copy()
            short = np.where(draw[pick] & np.uint64(1), WINDOW, 12 + (draw[pick] >> np.uint64(8)) % np.uint64(WINDOW - 12))
            x[np.arange(WINDOW) >= short[:, None]] = 0
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[pick])), pa.array([w.tobytes() for w in x], pa.binary())], ["lang", "bytes"])

    rows = sample.select("lang", "text").mapInArrow(cut, "lang string, bytes binary").toArrow().sort_by([("lang", "ascending"), ("bytes", "ascending")])
    x = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(x, np.searchsorted(np.array(languages), np.array(rows.column("lang").to_pylist())), languages)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the mean probability of that language.

    Whole texts are read. Texts that are null or have no letter are ``und`` with score 0, as
    are all texts without a model. Only ``text`` is an input; other columns pass through, and
    earlier columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "_letters").withColumn("_letters", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)))

    def apply(batches):
        names = np.array([*model.languages, UNDETERMINED] if model else [UNDETERMINED], object)
        for batch in T.slices(batches):
            best, share = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if model:
                x, row = windows(*T.utf8(batch.column("text")))
                sums = np.zeros((batch.num_rows, len(model.languages)))
                np.add.at(sums, row, probabilities(model, x))
                mean = sums / np.maximum(np.bincount(row, minlength=batch.num_rows), 1)[:, None]
                known = batch.column("_letters").to_numpy(zero_copy_only=False)
                best = np.where(known, mean.argmax(axis=1), best)
                share = np.where(known, np.clip(mean.max(axis=1), 0, 1), 0)
            yield batch.append_column("lang_pred", pa.array(names[best], pa.string())).append_column("lang_score", pa.array(share, pa.float64()))

    return T.small_batches(docs).mapInArrow(apply, T.with_fields(docs, "lang_pred string, lang_score double")).drop("_letters")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from ``lang`` outside the held-out fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = T.fold_remainder(F.col("doc_id"), 5) == 0
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
