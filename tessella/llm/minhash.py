"""Near-duplicate classes by b-bit MinHash, confirmed on full shingle sets.

Every text becomes its set of word shingles. Equal sets are joined first, so a pile of
exact copies is one member from then on. Each distinct set gets ``bands * rows`` minima:
the bands are bucket keys, and the low two bits of every minimum are packed into a short
signature. Within buckets the share of equal bit pairs, corrected for chance agreement,
estimates the similarity and splits the bucket into tentative clusters. Inside a cluster
the full sets are compared exactly by counting shared shingles.

A large group is dealt into parts of bounded bytes, each with the group's first member. What is
linked to that member is settled there, and only the rest meets the other parts, so data and
results stay in proportion to the documents; tasks return stars, never lists of pairs.
Two texts at the threshold share no band with a probability below one in a million.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.operators.graph import component_labels
from tessella.session import cut_lineage
from tessella.sources.tables import table

ROWS = 6
MISS = 1e-6


def bands_needed(percent: int, rows: int = ROWS, miss: float = MISS) -> int:
    """Bands that let a pair at the threshold go unseen with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** rows)))


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``values`` under each of ``count`` 32-bit hash functions."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    salt = T.keys(count, 31)
    flip, times = (salt >> np.uint64(32)).astype(np.uint32)[:, None], salt.astype(np.uint32)[:, None]
    best = np.full(count, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 2048):
        np.minimum(best, ((short[a : a + 2048] ^ flip) * times).min(axis=1), out=best)
    return best


def pack(low: np.ndarray) -> bytes:
    """Two low bits of each minimum, 32 minima to a 64-bit word."""
    lanes = np.zeros(-(-len(low) // 32) * 32, np.uint64)
    lanes[: len(low)] = low & np.uint32(3)
    shifts = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return np.bitwise_or.reduce(lanes.reshape(-1, 32) << shifts, axis=1).tobytes()


def likeness(one: np.ndarray, many: np.ndarray, count: int) -> np.ndarray:
    """Estimated set similarity of one packed signature to each of ``many``.

    Unequal sets agree on two bits by chance a quarter of the time, which is taken off.
    """
    x = one ^ many
    unequal = np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)
    return (1 - unequal / count - 0.25) / 0.75


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in T.slices(batches):
        runs, bounds = T.shingles(*T.words(*T.utf8(batch.column("text"))), size)
        yield batch, [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]


def _set_key(values: np.ndarray) -> bytes | None:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def sketches(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, bands, signature`` of each row of ``docs(doc_id, text_key, text)``."""
    bands = bands_needed(percent)
    weights = T.keys(ROWS, 41)

    def sketch(batches):
        for batch, sets in _sets(batches, shingle):
            low = [minima(s, bands * ROWS) if len(s) else None for s in sets]
            band_keys = [
                None if m is None else T.mix((m.reshape(bands, ROWS) * weights).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)
                for m in low
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) for s in sets], pa.binary()),
                    pa.array(band_keys, pa.list_(pa.int64())),
                    pa.array([None if m is None else pack(m) for m in low], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands", "signature"],
            )

    schema = "doc_id long, text_key string, n_shingles long, set_key binary, bands array<long>, signature binary"
    return T.small_batches(docs).mapInArrow(sketch, schema)


def _tentative(reps: DataFrame, percent: int) -> DataFrame:
    """``node, cluster``: sets that buckets and estimated similarity hold together."""
    count = bands_needed(percent) * ROWS
    share = percent / 100
    agree = share + (1 - share) / 4
    cutoff = share - 5 * math.sqrt(agree * (1 - agree) / count) / 0.75  # five standard deviations

    def similar(members):
        packed = np.frombuffer(b"".join(members), np.uint64).reshape(len(members), -1)
        return lambda i, others: likeness(packed[i], packed[others], count) >= cutoff

    entries = reps.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = entries.join(cut_lineage(shared), "band").select("hub", "node").distinct()
    edges = T.group_links(cut_lineage(members.join(reps.select("node", "signature"), "node")), "hub", "node", "signature", similar)
    return component_labels(edges).withColumnsRenamed({"id": "node", "component": "cluster"})


def overlaps(members: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of the packed sets share ``percent`` of what they unite with a given one."""
    sizes = np.array([len(m) // 8 for m in members], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.frombuffer(b"".join(members), np.uint64), return_inverse=True)
    codes, mark = codes.astype(np.int32), np.zeros(len(values), bool)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[ends[i] : ends[i + 1]]
        mark[own] = True
        if 4 * len(others) > len(sizes):
            shared = np.diff(np.concatenate([[0], np.cumsum(mark[codes], dtype=np.int32)])[ends])[others]
        else:
            shared = np.array([np.count_nonzero(mark[codes[ends[j] : ends[j + 1]]]) for j in others], np.int64)
        mark[own] = False
        return 100 * shared.astype(np.int64) >= percent * (sizes[i] + sizes[others] - shared)

    return alike


def _confirmed(docs: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``id, component`` over the nodes whose full sets reach the threshold."""

    def full_sets(batches):
        for batch, sets in _sets(batches, shingle):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(_set_key, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["rep", "set_key", "values"],
            )

    reps = clusters.select(F.col("rep").alias("doc_id"))
    wanted = T.split_by_keys(docs, docs["doc_id"], reps)[0].join(reps, "doc_id", "left_semi")
    values = wanted.select("doc_id", "text").mapInArrow(full_sets, "rep long, set_key binary, values binary")
    return component_labels(T.group_links(cut_lineage(values.join(clusters, ["rep", "set_key"])), "cluster", "node", "values", lambda sets: overlaps(sets, percent)))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text, ...)``.

    Documents are linked when ``100 * shared >= percent * united`` over their sets of
    ``shingle``-word runs; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that bears it. Words are split at ASCII white space with
    A-Z lower-cased; a text with fewer words is one run. Null, empty and blank texts have
    no runs and stand alone. Rows without an id join the class of an equal set but cannot
    name one; alone they have a null class and are kept. Rows that repeat an id are judged
    each by its text. Other columns are ignored.
    """
    return _classes(docs.select(F.col("doc_id").cast("long"), "text"), shingle, percent).drop("text_key")


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def _classes(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the ``text_key`` of each row.

    Sets are linked by a hash of their own, since rows that repeat an id have several sets.
    """
    sketch = cut_lineage(sketches(docs.withColumn("text_key", _text_key()), shingle, percent))
    first = F.min(F.struct("doc_id", "bands", "signature"))
    reps = cut_lineage(
        sketch.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(first.alias("f"))
        .select("set_key", F.xxhash64("set_key").alias("node"), F.col("f.doc_id").alias("rep"), "f.bands", "f.signature")
    )
    clusters = cut_lineage(_tentative(reps, percent).join(reps.select("node", "rep", "set_key"), "node"))
    linked = cut_lineage(_confirmed(docs, clusters, shingle, percent).withColumnRenamed("id", "node").join(clusters.select("node", "rep", "set_key"), "node"))
    lowest = cut_lineage(linked.groupBy("component").agg(F.min("rep").alias("lowest")))
    named = reps.select("set_key", "rep").join(linked.join(lowest, "component").select("set_key", "lowest"), "set_key", "left")
    component = F.coalesce("lowest", "rep", "doc_id")
    return sketch.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that bear their class, columns unchanged; rows equal in id and text once.

    A text without words has no class and stays, as does a row without an id unless a row
    with an id has the same words.
    """
    classes = _classes(docs.select(F.col("doc_id").cast("long"), "text"), shingle, percent)
    gone = cut_lineage(classes.where("not kept").select(F.col("doc_id").alias("_gone"), F.col("text_key").alias("_gone_text")).distinct())
    twice = cut_lineage(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_twice")))
    doubtful, sure = T.split_by_keys(docs, docs["doc_id"].cast("long"), gone.select("_gone"))
    left = sure.union(doubtful.join(gone, F.col("doc_id").eqNullSafe(F.col("_gone")) & (_text_key() == F.col("_gone_text")), "left_anti"))
    if twice.isEmpty():  # texts are dealt out once, not for each kind of row
        return left
    again = F.col("doc_id").eqNullSafe(F.col("_twice"))
    return left.join(twice, again, "left_anti").union(left.join(twice, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: three-word runs, similarity of 0.85 or more."""
    return near_duplicates(table(spark, root, "documents"), shingle=3, percent=85)
