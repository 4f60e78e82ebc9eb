"""Fill-in-the-middle training texts: prefix, middle and suffix put in another order, and back.

Two cuts split a text between words; a marker goes before each part and the middle comes last, so
a model that reads on learns to fill the gap. Texts stay as the bytes of a whole Arrow batch. One
scan finds the cuts, a difference array over the batch holds how much the displacement changes at
each cut, and its running sum tells every byte where it goes: one scatter writes all outputs.
``restore`` finds the markers in the outputs alone and gathers the bytes back the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.sources.tables import table

PARTS = b"PMS"  # <P> prefix, <M> middle, <S> suffix
SIZE = 3  # bytes of a marker
FORMS = np.array(["plain", "spm", "psm"])
PLAIN, SPM, PSM = range(3)
_PART = np.full(256, -1)
_PART[list(PARTS)] = range(3)


def cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many units each text has, and the bytes after ``draws % (units + 1)`` of them, ascending.

    A unit is a word with the white space before it; white space at the end is one more.
    """
    inside = ~T.is_space(data)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    tails = offsets[1:][filled] - 1
    last[tails] = inside[tails]
    ends = np.flatnonzero(last) + 1
    before = np.searchsorted(ends, offsets, "right")
    words = np.diff(before)
    units = words.copy()
    units[filled] += ~inside[tails]
    taken = np.sort(draws % (units + 1)[:, None], axis=1)
    within = before[:-1, None] + taken - 1
    places = np.append(ends, 0)[np.clip(within, 0, len(ends))]
    places = np.where(taken > words[:, None], offsets[1:, None], places)
    return units, np.where(taken == 0, offsets[:-1, None], places)


def displaced(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the place it moves to when what starts at ``starts`` moves by ``moves``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, np.diff(moves, prepend=0).astype(np.int32))
    return np.cumsum(change[:-1], dtype=np.int32) + np.arange(size, dtype=np.int32)


def rearranged(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of all outputs; ``places`` are the two cuts of each text."""
    bounds = np.column_stack([offsets[:-1], places, offsets[1:]])
    prefix, _, suffix = np.diff(bounds).T
    marked = form != PLAIN
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) + marked * 3 * SIZE)])
    at = ends[:-1]
    # Where prefix, middle and suffix start; a plain text moves as a whole.
    p = at + np.where(form == PSM, SIZE, 2 * SIZE + suffix)
    s = at + np.where(form == PSM, 2 * SIZE + prefix, SIZE)
    m = at + 3 * SIZE + prefix + suffix
    starts = np.column_stack([p, m, s])
    moves = np.where(marked[:, None], starts - bounds[:, :-1], (at - offsets[:-1])[:, None])
    out = np.empty(ends[-1], np.uint8)
    out[displaced(bounds[:, :-1].ravel(), moves.ravel(), len(data))] = data
    for part, start in zip(PARTS, starts.T):
        for i, byte in enumerate((ord("<"), part, ord(">"))):
            out[start[marked] - SIZE + i] = byte
    return out, ends


def gathered(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that these outputs were made of."""
    marked = form != PLAIN
    hits = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))) if len(data) > 2 else np.zeros(0, np.int64)
    part = _PART[data[hits + 1]]
    row = np.searchsorted(offsets, hits, "right") - 1
    own = (part >= 0) & marked[row] & (hits + SIZE <= offsets[row + 1])
    hits, part = hits[own], part[own]
    if not np.array_equal(row[own], np.repeat(np.flatnonzero(marked), 3)) or (np.sort(part.reshape(-1, 3)) != np.arange(3)).any():
        raise ValueError("a rearranged text needs each of its three markers once")
    hits, order = hits.reshape(-1, 3), part.reshape(-1, 3).argsort(axis=1)
    # Parts in the order of the text; a plain one is a single part.
    source, length = np.repeat(offsets[:-1, None], 3, axis=1), np.zeros((len(form), 3), np.int64)
    length[:, 0] = np.diff(offsets)
    source[marked] = np.take_along_axis(hits + SIZE, order, axis=1)
    length[marked] = np.take_along_axis(np.column_stack([hits[:, 1:], offsets[1:][marked]]) - hits - SIZE, order, axis=1)
    starts = np.cumsum(length).reshape(-1, 3) - length
    ends = np.concatenate([[0], np.cumsum(length.sum(axis=1))])
    return data[displaced(starts.ravel(), (source - starts).ravel(), int(ends[-1]))], ends


def _strings(data: np.ndarray, ends: np.ndarray, like: pa.Array) -> pa.Array:
    """A text column of these bytes, null where ``like`` is."""
    whole = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pc.if_else(pc.is_valid(like), whole, None)


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``text`` rearranged, and how.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it was. ``percent`` of the texts are rearranged, of these ``suffix_first`` percent
    as ``spm``; cuts and form depend on ``seed`` and ``doc_id`` alone, so a repeated job gives the
    same. A text that holds a marker itself stays plain, and so do empty and null texts. ``n_units`` counts the words, plus one for white space at the end;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts. Rows that share an id share its
    draws, and a null id counts as an empty one. Earlier columns of these names are replaced.
    """
    docs = docs.drop("form", "n_units", "prefix_chars", "middle_chars")
    names = docs.columns
    drawn = docs.withColumn("_drawn", F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256))

    def apply(batches):
        for batch in T.slices(batches):
            column = batch.column("text")
            data, offsets = T.utf8(column)
            draws = np.frombuffer(bytes.fromhex("".join(batch.column("_drawn").to_pylist())), ">u4").reshape(-1, 8).astype(np.int64)
            units, places = cuts(data, offsets, draws[:, :2])
            own = pc.fill_null(pc.match_substring_regex(column, "<[PSM]>"), True).to_numpy(zero_copy_only=False)
            plain = own | (offsets[1:] == offsets[:-1]) | (draws[:, 2] % 100 >= percent)
            form = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SPM, PSM))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])[np.column_stack([offsets[:-1], places])]
            prefix, middle = np.diff(chars).astype(np.int64).T
            batch = batch.select(names).set_column(names.index("text"), "text", _strings(*rearranged(data, offsets, places, form), column))
            for name, values in {"form": FORMS[form], "n_units": units}.items():
                batch = batch.append_column(name, pa.array(values))
            for name, values in {"prefix_chars": prefix, "middle_chars": middle}.items():
                batch = batch.append_column(name, pa.array(values, mask=plain))
            yield batch

    return T.small_batches(drawn).mapInArrow(apply, T.with_fields(docs, "form string, n_units long, prefix_chars long, middle_chars long"))


def restore(rows: DataFrame) -> DataFrame:
    """``rows(text, form, ...)`` with each ``text`` put back in its first order.

    Only the text and its form are needed; other columns pass through. Null texts stay null, a
    null form counts as ``plain``, and a text without the three markers of its form is an error.
    """
    at = rows.columns.index("text")

    def apply(batches):
        for batch in T.slices(batches):
            column = batch.column("text")
            form = np.array([PLAIN if f in (None, "plain") else SPM for f in batch.column("form").to_pylist()], np.int64)
            form[column.is_null().to_numpy(zero_copy_only=False)] = PLAIN
            yield batch.set_column(at, "text", _strings(*gathered(*T.utf8(column), form), column))

    return T.small_batches(rows).mapInArrow(apply, rows.schema)


def document_rearrangements(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged and restored: form, lengths, and digests of both texts."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = rearrange(docs).withColumn("output_sha256", F.sha2("text", 256))
    return restore(out).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256")
    )
