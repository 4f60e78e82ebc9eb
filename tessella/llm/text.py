"""Array helpers for text columns inside Arrow batches: slices, word hashes, shingles, sums.

Texts stay UTF-8 bytes in one flat array with row offsets, so the work per character is a
handful of numpy operations and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessella.session import cut_lineage

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
KEY_BITS = 1 << 26


def fold_remainder(key: Column, folds: int) -> Column:
    """``crc32`` of the key written as text, modulo ``folds``: a split that never moves a row."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def with_fields(docs: DataFrame, ddl: str) -> StructType:
    """The schema of ``docs`` followed by the fields of ``ddl``."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(ddl).fields])


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session's Arrow batches limited to about ``BATCH_BYTES`` bytes.

    By default a batch may hold 10,000 texts or 64 MB, which every running task would buffer
    several times over in Spark and in its Python worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes, "right")), row + 1)
            yield batch.slice(row, stop - row)
            row = stop
    pa.default_memory_pool().release_unused()  # the worker process outlives this task


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and its row offsets; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole word (xor-shift-multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers that depend on ``seed`` alone."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = keys(256, 11)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_MARKS = _SPACE.copy()
_MARKS[[i for i in range(128) if not chr(i).isalnum()]] = True
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray, marks: bool = False, places: bool = False) -> tuple[np.ndarray, ...]:
    """64-bit hashes of the words of all rows, and the word offsets of the rows.

    A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
    carriage return; A-Z count as a-z. With ``marks``, ASCII punctuation separates words too;
    with ``places``, the byte at which each word starts is returned as well.
    """
    apart = _MARKS if marks else _SPACE
    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return (np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[starts] * places)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _PLACE))
    values = np.where(apart, np.uint64(0), _BYTE)[data[starts[0] :]]
    sums = np.add.reduceat(values * powers[place], starts - starts[0])
    return (mix(sums), np.searchsorted(starts, offsets), *[starts] * places)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the run offsets of the rows.

    A row with fewer words has its whole sequence as its one run; a row without words has none.
    """
    weights = keys(size, 23)
    runs = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        runs[: len(hashes) - j] += hashes[j:] * weights[j]
    counts = np.diff(bounds)
    keep = np.ones(len(hashes), bool)
    for j in range(1, size):
        keep[bounds[1:][counts >= size] - j] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = bounds[row], bounds[row + 1]
        runs[a] = np.add.reduce(hashes[a:b] * weights[: b - a]) + np.uint64(b - a)
        keep[a + 1 : b] = False
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def grouped(batches: Iterable[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal ``by`` values, from batches in which they are adjacent."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(name) for name in by]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            values = c.to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            now = tuple(c[a].as_py() for c in columns)
            if held and now != key:
                yield pa.Table.from_batches(held)
                held = []
            key = now
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def forest(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """The connected sets among ``count`` members, each with its lowest member first.

    ``alike(i, others)`` tells which of ``others`` member ``i`` is linked to. Every member is held
    against those not reached yet, or these against all just reached where they are fewer, so a
    set of members that are all alike takes a single comparison each.
    """
    out, rest = [], np.arange(count)
    while len(rest):
        front, rest = rest[:1], rest[1:]
        found = [front]
        while len(front) and len(rest):
            if len(front) <= len(rest):
                hit = alike(int(front[0]), rest)
                new, rest = rest[hit], rest[~hit]
                front = np.concatenate([front[1:], new])
            else:
                hit = np.array([alike(int(i), front).any() for i in rest])
                new, rest = rest[hit], rest[~hit]
                front = new
            found.append(new)
        out.append(np.concatenate(found))
    return out


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among the one-column ``keys`` of its type, and those where it surely is not.

    Every key sets one bit of a map of ``KEY_BITS`` (8 MB), which is broadcast however many keys there
    are. An exact join then has to shuffle the first part only. Where keys far outnumber the bits
    nearly all rows fall into it, which costs speed, not rows. Nulls count as a key like others.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(KEY_BITS)) + 1
    own = slot(keys[keys.columns[0]])
    maps = keys.groupBy(F.bitmap_bucket_number(own).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("_bits"))
    maps = cut_lineage(maps)
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring(maps["_bits"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(maps), F.bitmap_bucket_number(slot(key)) == maps["_map"], "left")
    return tuple(marked.where(c).select(*[rows[name] for name in rows.columns]) for c in (held, ~held))


Prepare = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def group_links(rows: DataFrame, group: str, member: str, data: str, prepare: Prepare, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Edges ``src, dst`` that connect what is linked among the members of each group.

    ``prepare`` takes the ``data`` of some members and returns what ``forest`` asks. ``member``
    holds long ids. Edges form stars, so they never outnumber the rows.

    Groups are numbered by longs too. One of more than ``block_bytes`` is dealt into parts, and its lowest member, the leader,
    goes into all of them. Whatever is linked to the leader, directly or not, is settled by that.
    Only the loose rest has to meet the members of the other parts, in a second pass, so a large
    group of alike texts is sent once.
    """
    found = rows.groupBy(group).agg(F.count("*").alias("_n"), F.min(member).alias("_leader"), F.ceil(F.sum(F.octet_length(data)) / F.lit(block_bytes)).cast("int").alias("_parts"))
    sizes = cut_lineage(found.where("_n > 1").drop("_n"))  # stored, so that Spark can split what joins a hot group
    own = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    parts = F.when(F.col(member) == F.col("_leader"), F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(own))
    dealt = rows.select(group, member, data).join(sizes, group).withColumn("_part", F.explode(parts))

    edges = cut_lineage(_in_groups(dealt, [group, "_part"], member, data, prepare, "_leader"))
    loose = edges.where("loose is not null").select(F.col("loose").alias(group), F.col("src").alias(member))
    edges = edges.where("loose is null").select("src", "dst")
    if loose.isEmpty():
        return edges
    loose = cut_lineage(rows.select(group, member, data).join(loose, [group, member]))
    chunks = loose.groupBy(group).agg(F.ceil(F.sum(F.octet_length(data)) / F.lit(block_bytes)).cast("int").alias("_chunks"))
    chunks = cut_lineage(chunks.join(sizes, group))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    there = rows.select(group, member, data).join(chunks, group).select(group, member, data, own.alias("_part"), every("_chunks").alias("_chunk"))
    chunk = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    sent = loose.join(chunks, group).select(group, member, data, every("_parts").alias("_part"), chunk.alias("_chunk"))
    return edges.union(_in_groups(there.union(sent), [group, "_part", "_chunk"], member, data, prepare).select("src", "dst").where("src <> dst"))


def _in_groups(dealt: DataFrame, by: list[str], member: str, data: str, prepare: Prepare, leader: str | None = None) -> DataFrame:
    """Stars over what is linked under each key ``by``: ``src, dst``.

    With ``leader``, the column that names it, members of a dealt out group that are not connected
    to it follow as ``src`` with their group in ``loose``.
    """

    def link(batches):
        for members in grouped(batches, by):
            ids = members.column(member).to_numpy()
            sets = forest(len(ids), prepare(members.column(data).to_pylist())) if len(ids) > 1 else [np.zeros(1, np.int64)]
            src, dst = [np.repeat(ids[s[0]], len(s) - 1) for s in sets], [ids[s[1:]] for s in sets]
            edges = pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))
            yield pa.RecordBatch.from_arrays([*edges, pa.nulls(len(edges[0]), pa.int64())], ["src", "dst", "loose"])
            if leader and members.column("_parts")[0].as_py() > 1:
                head = members.column(leader)[0].as_py()
                if apart := [ids[s] for s in sets if head not in ids[s]]:
                    rest = np.concatenate(apart)
                    group = np.full(len(rest), members.column(by[0])[0].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(rest), pa.nulls(len(rest), pa.int64()), pa.array(group)], ["src", "dst", "loose"])

    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(link, "src long, dst long, loose long")
