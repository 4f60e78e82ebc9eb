"""Benchmark decontamination with spaced seeds.

Fixed masks pick some of the words in a stretch of text and ignore the rest, so a hash of
the picked words survives substitutions at the ignored places. Hashes of the benchmark items
go into a bit filter of fixed size that every task can hold; documents emit only the hashes
that pass it, and those are joined to the items' own. Each hit fixes an alignment of document
and item, along which the words are compared: a leak is a stretch of at least ``MIN_WORDS``
words (or the whole item, if shorter) of which four in five agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.session import cut_lineage
from tessella.sources.tables import table

# Masks by the fewest words of an item. Wherever a fifth of a long enough stretch is changed, one of them still fits.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1111", "11101", "11011", "10111"),
    10: ("11111", "111011", "11010011"),
    13: ("11010111", "1110010011", "1110100000011"),
}
MIN_WORDS = 13
WHOLE = 3  # masks of so few words are whole items: one hit in a text is enough
PHRASE = 5
FILTER_BITS = 24


def masks_for(item_words: int) -> tuple[str, ...]:
    return MASKS[max(n for n in MASKS if n <= item_words)]


def _seeds(hashes: np.ndarray, bounds: np.ndarray, masks: Sequence[str]):
    """For each mask, its hashes and the word positions at which they start."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    weights = T.keys(64, 61)
    for mask in masks:
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        places = [i for i, c in enumerate(mask) if c == "1"]
        total = np.full(count, len(mask) * 1009 + len(places), np.uint64)
        for w, i in zip(weights, places):
            total += hashes[i : i + count] * w
        at = np.flatnonzero(np.arange(count) + len(mask) <= ends[:count])
        yield mask, T.mix(total[at]), at


def _item_seeds(items: DataFrame, least_words: int) -> DataFrame:
    """``seed, item_id, at, item_words`` of every item of ``least_words`` or more."""

    def cut(batches):
        for batch in T.slices(batches):
            hashes, bounds = T.words(*T.utf8(batch.column("text")), marks=True)
            for row, item in enumerate(batch.column("item_id").to_pylist()):
                own = hashes[bounds[row] : bounds[row + 1]]
                if len(own) < least_words:
                    continue
                for _, seed, at in _seeds(own, np.array([0, len(own)]), masks_for(len(own))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seed.view(np.int64)), pa.array([item] * len(seed), pa.string()), pa.array(at), pa.array([len(own)] * len(seed), pa.int64())],
                        ["seed", "item_id", "at", "item_words"],
                    )

    return items.mapInArrow(cut, "seed long, item_id string, at long, item_words long")


def _bit_filter(seeds: DataFrame) -> np.ndarray:
    """Which top ``FILTER_BITS`` bits occur among the seeds: 2 MB, however many items there are."""
    top = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(top, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _text_key(column: str = "text") -> Column:
    return F.md5(F.coalesce(F.col(column), F.lit("")).cast("binary"))


def _longest_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Start, length and agreeing words of the longest stretch of which four in five words agree."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    low = np.minimum.accumulate(total)
    starts = np.searchsorted(-low, -total)  # the first place from which the sum to here is not negative
    end = int(np.argmax(np.arange(len(total)) - starts))
    start = int(starts[end])
    return start, end - start, int(same[start:end].sum())


def leaks(docs: DataFrame, items: DataFrame, least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_equal`` for each item found in a document.

    ``docs(doc_id, text, ...)`` and ``items(item_id, text, ...)``; words are lower-cased
    and split at white space and ASCII punctuation. An item that occurs several times in a document is
    reported where most words agree. Items of one to four words must occur exactly. Items of
    fewer than ``least_words`` and null and empty texts match nothing. Rows that repeat an id are judged by their own texts and reported together.
    """
    return _found(docs, items, least_words).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_equal", -F.col("first_word"), "n_words")).alias("b")
    ).select("doc_id", "item_id", (-F.col("b.col2")).alias("first_word"), "b.n_words", "b.n_equal")


def _found(docs: DataFrame, items: DataFrame, least_words: int) -> DataFrame:
    items = items.select(F.col("item_id").cast("string"), F.lower("text").alias("text"))
    seeds = cut_lineage(_item_seeds(items, max(least_words, 1)).distinct())
    passing = _bit_filter(seeds)
    sizes = seeds.select(F.least("item_words", F.lit(MIN_WORDS))).distinct().collect()
    masks = sorted({m for r in sizes for m in masks_for(r[0])})
    docs = docs.select("doc_id", F.lower("text").alias("text"), _text_key().alias("text_key"))

    def hits(batches):
        for batch in T.slices(batches):
            hashes, bounds = T.words(*T.utf8(batch.column("text")), marks=True)
            keys = batch.column("text_key")
            for mask, seed, at in _seeds(hashes, bounds, masks):
                top = seed >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero((passing[(top >> np.uint64(6)).astype(np.int64)] >> (top & np.uint64(63))) & np.uint64(1))
                row = np.searchsorted(bounds, at[hit], "right") - 1
                if len(mask) <= WHOLE and len(hit):
                    order = np.lexsort((at[hit], seed[hit], row))
                    new = np.append(True, (np.diff(row[order]) != 0) | (seed[hit][order][1:] != seed[hit][order][:-1]))
                    hit, row = hit[order][new], row[order][new]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row)), pa.array(seed[hit].view(np.int64)), pa.array(at[hit] - bounds[row])], ["text_key", "seed", "doc_at"]
                )

    aligned = (
        T.small_batches(docs).select("text", "text_key").mapInArrow(hits, "text_key string, seed long, doc_at long")
        .join(seeds, "seed")
        .select("text_key", "item_id", "item_words", (F.col("doc_at") - F.col("at")).alias("shift"))
        .distinct()
    )
    places = cut_lineage(aligned.groupBy("text_key").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("places")))

    def stretches(batches):
        """The document's words along each alignment."""
        for batch in T.slices(batches):
            hashes, bounds = T.words(*T.utf8(batch.column("text")), marks=True)
            out = []
            for row, (doc, key, places) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "places")))):
                own = hashes[bounds[row] : bounds[row + 1]]
                for p in places:
                    a = max(p["shift"], 0)
                    out.append((doc, key, p["item_id"], a, a - p["shift"], own[a : p["shift"] + p["item_words"]].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()))] if out else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())],
                ["doc_id", "text_key", "item_id", "doc_at", "item_at", "doc_words"],
            )

    def item_hashes(batches):
        for batch in T.slices(batches):
            hashes, bounds = T.words(*T.utf8(batch.column("text")), marks=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["item_id", "words"]
            )

    def compare(batches):
        for batch in batches:
            rows = batch.to_pylist()
            keep = []
            for r in rows:
                item, own = np.frombuffer(r["words"], np.uint64), np.frombuffer(r["doc_words"], np.uint64)
                other = item[r["item_at"] : r["item_at"] + len(own)]
                start, length, equal = _longest_stretch(own[: len(other)] == other)
                if length >= min(MIN_WORDS, len(item)):
                    keep.append({"doc_id": r["doc_id"], "text_key": r["text_key"], "item_id": r["item_id"], "first_word": r["doc_at"] + start, "n_words": length, "n_equal": equal})
            yield pa.RecordBatch.from_pylist(
                keep, pa.schema([("doc_id", pa.int64()), ("text_key", pa.string()), ("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("n_equal", pa.int64())])
            )

    # Stored, since a task that cuts and compares at once would keep two Python workers.
    found = cut_lineage(docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(places, "text_key").mapInArrow(
        stretches, "doc_id long, text_key string, item_id string, doc_at long, item_at long, doc_words binary"
    ))
    words = items.where("text is not null").mapInArrow(item_hashes, "item_id string, words binary").distinct()
    return found.join(words, "item_id").mapInArrow(
        compare, "doc_id long, text_key string, item_id string, first_word long, n_words long, n_equal long"
    )


def without_leaks(docs: DataFrame, items: DataFrame, least_words: int = PHRASE) -> DataFrame:
    """The rows of ``docs`` whose texts contain no item; columns stay as they are.

    Items of fewer than ``least_words`` are left aside: any text may hold such a phrase.
    """
    leaked = cut_lineage(_found(docs, items, least_words).select("text_key").distinct()).withColumnRenamed("text_key", "_leaked")
    return docs.join(leaked, _text_key() == F.col("_leaked"), "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which ``benchmark`` items are found in which ``documents``."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
