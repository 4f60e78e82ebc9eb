"""Repeated passages across documents, found by sliding runs of consecutive stretches.

Texts are cut into sentences, and these into stretches of at most ``WINDOW`` words: wherever a
word has the smallest hash among ``WINDOW`` words in a row, a cut follows it. A cut depends on the
words next to it alone, so a passage is cut alike whatever surrounds it, also where it ends amid a
sentence. From every cut a run goes on, and to every cut a run leads up, over as many stretches as
it takes to hold ``run_words`` words. Wherever a run occurs other than at its first place (smallest
id, then earliest in the text), what it covers is removed.

All runs are sent by hash once. The places that cannot be first, since the same Arrow batch holds
an earlier one, are merged per document and leave for good before that, so a passage in a third of
all documents is few rows and no table of counts has to be joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.session import cut_lineage
from tessella.sources.tables import table

RUN_WORDS = 15
WINDOW = 4
SLICE_BYTES = 4 << 20
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NO_ID = -(1 << 63)
_END = np.int64(0xFFFFFFFF)


def sentence_starts(text: np.ndarray) -> np.ndarray:
    """Byte offsets at which the sentences of a text start.

    A sentence ends after its marks ``.``, ``!``, ``?`` or line feed and the white space that
    follows, so the sentences put together are the text.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    stop = _STOP[text]
    gap = np.flatnonzero(~(stop | T.is_space(text)))  # bytes that carry a sentence on
    ended = np.cumsum(stop, dtype=np.int32)
    # A sentence starts at the first such byte after a stop; white space stays with the one before.
    return np.concatenate([[0], gap[1:][ended[gap[1:]] > ended[gap[:-1]]]])


def stretch_starts(text: np.ndarray, hashes: np.ndarray, word_at: np.ndarray) -> np.ndarray:
    """Byte offsets at which the stretches of a text start, given its words."""
    starts = sentence_starts(text)
    if len(hashes) <= WINDOW:
        return starts
    least = hashes[: 1 - WINDOW]
    for i in range(1, WINDOW):
        least = np.minimum(least, hashes[i : len(hashes) - WINDOW + 1 + i])
    most = np.zeros(len(hashes), np.uint64)
    for i in range(WINDOW):  # the greatest minimum of the windows that hold a word
        part = most[i : i + len(least)]
        np.maximum(part, least, out=part)
    return np.union1d(starts, word_at[np.flatnonzero(most[:-1] == hashes[:-1]) + 1])


def runs(hashes: np.ndarray, word_at: np.ndarray, starts: np.ndarray, size: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every run of one text of ``size`` bytes; a place packs first byte and end."""
    first = np.searchsorted(word_at, np.append(starts, size))  # words before each stretch
    onward = np.searchsorted(first, first + run_words)
    back_to = np.searchsorted(first, first - run_words, "right") - 1
    whole, led = np.flatnonzero(onward < len(first)), np.flatnonzero(back_to >= 0)
    # A stretch in which no word starts goes with the one before, so that equal words are one run.
    count = len(hashes) + 1
    a, b = np.divmod(np.unique(np.concatenate([first[whole] * count + first[onward[whole]], first[back_to[led]] * count + first[led]])), count)
    edges = np.append(starts, size)
    begin, end = (edges[np.searchsorted(first, x, "right") - 1] for x in (a, b))
    powers = np.cumprod(np.full(count, _FACTOR))
    back = np.cumprod(np.full(count, _INVERSE))
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1])])
    return T.mix((total[b] - total[a]) * back[a] + (b - a).astype(np.uint64)).view(np.int64), begin << 32 | end


def merged(row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row with those that touch or overlap put together."""
    if not len(row):
        return row, place
    order = np.lexsort((place, row))
    row, begin, end = row[order], place[order] >> 32, place[order] & _END
    reach = np.maximum.accumulate(end + (row << 32))
    new = np.flatnonzero(np.concatenate([[True], begin[1:] + (row[1:] << 32) > reach[:-1]]))
    return row[new], begin[new] << 32 | (reach[np.append(new[1:], len(row)) - 1] & _END)


def _all_runs(docs: DataFrame, run_words: int) -> DataFrame:
    """``run, id, key, place`` of every run; ``run`` is null for places that are not the first for sure."""

    def cut(batches):
        for batch in T.slices(batches, SLICE_BYTES):
            data, offsets = T.utf8(batch.column("text"))
            hashes, bounds, places = T.words(data, offsets, places=True)
            found = []
            for row, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                own = slice(bounds[row], bounds[row + 1])
                if own.stop - own.start >= run_words:
                    at = places[own] - a
                    found.append((row, *runs(hashes[own], at, stretch_starts(data[a:b], hashes[own], at), b - a, run_words)))
            if not found:
                continue
            row, run, place = zip(*found)
            row, run, place = np.repeat(row, [len(r) for r in run]), np.concatenate(run), np.concatenate(place)
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
            order = np.lexsort((place, keys[row], ids[row], run))
            row, run, place = row[order], run[order], place[order]
            again = np.concatenate([[False], run[1:] == run[:-1]])
            later, spans = merged(row[again], place[again])
            of = np.concatenate([row[~again], later])
            runs_ = pa.array(np.concatenate([run[~again], np.zeros(len(later), np.int64)]), mask=np.arange(len(of)) >= len(of) - len(later))
            yield pa.RecordBatch.from_arrays([runs_, pa.array(ids[of]), pa.array(keys[of]), pa.array(np.concatenate([place[~again], spans]))], ["run", "id", "key", "place"])

    return T.small_batches(docs).select("id", "key", "text").mapInArrow(cut, "run long, id long, key int, place long")


def _repeated(found: DataFrame) -> DataFrame:
    """``id, key, place`` of what is not the first place of its run."""

    def later(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            run = batch.column("run")
            sure, run = run.is_null().to_numpy(zero_copy_only=False), run.fill_null(0).to_numpy()
            again = np.concatenate([[run[0] == last], run[1:] == run[:-1]])
            # The first row after those without a run starts one, whatever its number.
            again[1:] &= ~sure[:-1]
            last = None if sure[-1] else run[-1]
            yield batch.filter(pa.array(again | sure)).select(["id", "key", "place"])

    dealt = found.repartition(F.coalesce("run", F.xxhash64("id", "place")))
    return dealt.sortWithinPartitions("run", "id", "key", "place").mapInArrow(later, "id long, key int, place long")


def without_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs(doc_id, text, ...)`` with repeated passages cut out of ``text``.

    ``removed_sentences``, the number of sentences that lost anything, and ``removed_chars`` are
    added (earlier columns of these names are replaced). All rows stay: a text of which nothing is
    new becomes empty, a null text stays null. Words compare with A-Z lower-cased. Rows that repeat
    both id and text count as one document. A passage that repeats within one document is cut
    there as well. Passages of ``run_words + 3 * WINDOW`` words are always found, most shorter ones
    down to ``run_words`` too, and nothing shorter is removed.
    """
    docs = docs.drop("removed_sentences", "removed_chars")
    names = docs.columns
    keyed = lambda d: d.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "key": F.hash("text")})
    spans = _repeated(_all_runs(keyed(docs.select("doc_id", "text")), run_words))
    spans = cut_lineage(spans.groupBy("id", "key").agg(F.collect_set("place").alias("_spans")))

    def remove(batches):
        for batch in batches:
            texts, counts, chars = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                count = cut = 0
                if places:
                    data = text.encode("utf-8", "surrogatepass")
                    _, places = merged(np.zeros(len(places), np.int64), np.array(places, np.int64))
                    begin, end = places >> 32, places & _END
                    sentences = sentence_starts(np.frombuffer(data, np.uint8))
                    touched = np.zeros(len(sentences) + 1, np.int64)
                    np.add.at(touched, np.searchsorted(sentences, begin, "right") - 1, 1)
                    np.add.at(touched, np.searchsorted(sentences, end), -1)
                    new = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)])).decode("utf-8", "surrogatepass")
                    count, cut, text = int((np.cumsum(touched[:-1]) > 0).sum()), len(text) - len(new), new
                texts.append(text), counts.append(count), chars.append(cut)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns(["_spans"])
            yield batch.append_column("removed_sentences", pa.array(counts, pa.int64())).append_column("removed_chars", pa.array(chars, pa.int64()))

    spans = spans.withColumnsRenamed({"id": "_id", "key": "_key"})
    own = (F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col("_id")) & (F.hash("text") == F.col("_key"))
    joined = docs.join(spans, own, "left").select(*names, "_spans")
    return joined.mapInArrow(remove, T.with_fields(joined.drop("_spans"), "removed_sentences long, removed_chars long"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of some fifty words and more that an earlier one has.

    Runs of 30 words leave license notices, greetings and other lines that many texts share.
    """
    return without_repeats(table(spark, root, "documents").select("doc_id", "text"), run_words=30)
