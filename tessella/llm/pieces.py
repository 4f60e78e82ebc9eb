"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Encoding merges neighbouring symbols by an agenda, best merge first. With dropout every
candidate taken from the agenda is skipped if a keyed hash of its turn falls below the rate.
Each occurrence of a word has a key of its own, from seed, document and place, so a training
run sees words cut in varied ways while a repeated or retried job gives the same ids. Occurrences
that skip the same turns of the same word are segmented once. Words of equal length share one
matrix of agendas, from which every word takes its best merge in the same numpy step.

Without dropout the ids are those of the SentencePiece library. The one exception makes
decoding lossless: a literal word-start mark in a text is written as bytes, not as a space.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.sources.tables import table

KEPT_CUTS = 400_000
LONG = 48
SLICE_BYTES = 1 << 20  # enough words at once to fill the matrices
_MARK = "▁"
# No piece runs on into a next word, over a line feed or from a Latin letter to a full stop or comma.
_WORD = re.compile(r" *[A-Za-zÀ-ɏ]+(?=[ .,\n]|$)| *[^ \n]+| +|\n")
_ACROSS = re.compile(r"[^ ] |\n|[A-Za-zÀ-ɏ][.,]")
_BY_TURN = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Ids by piece (word-start marks written as spaces), rank of each id, ids of single bytes.

    ``pairs`` and ``merges`` are the same merges for lookup by two ids; ``letters`` has the id
    of every code point, -1 where there is none.
    """

    ids: dict[str, int]
    ranks: np.ndarray
    bytes_: list[int]
    spelled: list[bytes] = field(repr=False)
    pairs: np.ndarray = field(repr=False)
    merges: np.ndarray = field(repr=False)
    letters: np.ndarray = field(repr=False)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Read a serialized byte-pair SentencePiece model with byte fallback.

    Its pieces must stay within what ``_WORD`` takes for a word.
    """
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = own.get_piece_size()
    names = [own.id_to_piece(i).replace(_MARK, " ") for i in range(size)]
    bytes_ = [0] * 256
    spelled, ids = [n.encode() for n in names], {}
    for i, name in enumerate(names):
        if own.is_byte(i):
            bytes_[int(name[3:5], 16)] = i
            spelled[i] = bytes([int(name[3:5], 16)])
        elif own.is_control(i) or own.is_unknown(i):
            spelled[i] = b""
        else:
            ids[name] = i
    if not all(bytes_) or any(_ACROSS.search(name) for name in ids):
        raise ValueError("the model needs byte fallback and pieces that stay within a word")
    ranks = np.argsort(np.argsort([-own.get_score(i) for i in range(size)], kind="stable")).astype(np.int32)
    merges = {ids[p[:k]] << 32 | ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
    pairs = np.array(sorted(merges), np.int64)
    letters = np.full(0x110000, -1, np.int32)
    for name, i in ids.items():
        if len(name) == 1:
            letters[ord(name)] = i
    return Vocabulary(ids, ranks, bytes_, spelled, pairs, np.array([merges[k] for k in pairs.tolist()], np.int32), letters)


def skips(keys: np.ndarray, turn: int | np.ndarray, dropout: float) -> np.ndarray:
    """Whether the words of these keys skip the merge of that turn."""
    return T.mix(keys + np.asarray(turn, np.uint64) * _BY_TURN) >> np.uint64(48) < np.uint64(dropout * 0x10000)


def segment(word: str, vocab: Vocabulary, skip: Sequence[bool] = ()) -> tuple[list[int], int]:
    """Piece ids of one word with its leading spaces, and how many turns the agenda took.

    ``skip`` says by turn which merges are dropped; later ones are not.
    """
    ids, ranks = vocab.ids, vocab.ranks
    symbols: list[str] = list(word)
    count = len(symbols)
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    turn = 0
    agenda = []
    for i in range(count - 1):
        merged = ids.get(symbols[i] + symbols[i + 1])
        if merged is not None:
            agenda.append((ranks[merged], i, symbols[i] + symbols[i + 1], merged))
    heapq.heapify(agenda)
    while agenda:
        _, i, piece, merged = heapq.heappop(agenda)
        j = after[i]
        if j >= count or not symbols[i] or len(symbols[i]) + len(symbols[j]) != len(piece):
            continue  # one of the two has merged otherwise
        turn += 1
        if turn <= len(skip) and skip[turn - 1]:
            continue
        symbols[i], symbols[j] = piece, ""
        after[i] = j = after[j]
        if j < count:
            before[j] = i
            merged = ids.get(piece + symbols[j])
            if merged is not None:
                heapq.heappush(agenda, (ranks[merged], i, piece + symbols[j], merged))
        h = before[i]
        if h >= 0:
            merged = ids.get(symbols[h] + piece)
            if merged is not None:
                heapq.heappush(agenda, (ranks[merged], h, symbols[h] + piece, merged))
    out = []
    for s in symbols:
        if s:
            known = ids.get(s)
            out += [known] if known is not None else [vocab.bytes_[b] for b in s.encode("utf-8", "surrogatepass")]
    return out, turn


def segment_alike(words: list[str], vocab: Vocabulary, skip: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """``segment`` for many words of one length: packed 32-bit ids, and turns.

    ``skip`` has a row for each word and a column for each turn; the last column holds no skip.
    """
    length, count = len(words[0]), len(words)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.full((count, length + 1), -1, np.int32)
    symbols[:, :length] = vocab.letters[points].reshape(count, length)
    odd = (symbols[:, :length] < 0).any(axis=1)
    ranks = vocab.ranks

    def merge(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(vocab.pairs, pair), len(vocab.pairs) - 1)
        merged = vocab.merges[at]
        return merged, np.where((vocab.pairs[at] == pair) & (left >= 0) & (right >= 0), ranks[merged], _NEVER)

    # Column ``length`` stands for what lies before and after a word; nothing merges with it.
    merged, agenda = np.zeros((count, length + 1), np.int32), np.full((count, length + 1), _NEVER, np.int32)
    merged[:, :-1], agenda[:, :-1] = merge(symbols[:, :-1], symbols[:, 1:])
    before = np.tile(np.arange(-1, length, dtype=np.int16), (count, 1))
    after = np.tile(np.arange(1, length + 2, dtype=np.int16), (count, 1))
    turns = np.zeros(count, np.int64)
    row, turn = np.flatnonzero(~odd), -1
    while len(row):
        i = agenda[row].argmin(axis=1)
        live = agenda[row, i] < _NEVER
        row, i = row[live], i[live]
        new = merged[row, i]
        turn += 1
        turns[row] += 1
        take = ~skip[row, min(turn, skip.shape[1] - 1)]
        agenda[row[~take], i[~take]] = _NEVER
        r, i, new = row[take], i[take], new[take]
        j = after[r, i]
        k = after[r, j]
        symbols[r, i], symbols[r, j], agenda[r, j] = new, -1, _NEVER
        after[r, i], before[r, k] = k, i
        merged[r, i], agenda[r, i] = merge(new, symbols[r, k])
        h = before[r, i]
        merged[r, h], agenda[r, h] = merge(symbols[r, h], new)
    whole = symbols >= 0
    ends = np.cumsum(whole.sum(axis=1)).tolist()
    packed = symbols[whole].tobytes()
    out = [packed[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
    for r in np.flatnonzero(odd).tolist():
        ids, turns[r] = segment(words[r], vocab, skip[r].tolist())
        out[r] = array("i", ids).tobytes()
    return out, turns


class Segmenter:
    """Segments words under dropout and keeps up to ``KEPT_CUTS`` results, besides those of one call.

    How a word is cut depends only on the turns that it skips. The results form a tree: from the
    cut without skips, each further skipped turn leads to the cut that it changes into. An
    occurrence draws its turns one by one along this tree, and equal draws share the work.
    """

    def __init__(self, vocab: Vocabulary, dropout: float, seed: int):
        self.vocab, self.dropout, self.seed = vocab, dropout, seed
        self.clear()

    def clear(self) -> None:
        self.numbers = defaultdict(count().__next__)  # of all words, in order
        self.plain = array("q")  # node of each numbered word without skips, -1 for a long one
        self.next: dict[int, int] = {}  # node by node before and skipped turn
        self.words: list[str] = []
        self.skipped: list[tuple[int, ...]] = []
        self.ids: list[bytes] = []
        self.turns = array("q")

    def add(self, words: list[str], skipped: list[tuple[int, ...]]) -> list[int]:
        """Nodes of words of up to ``LONG`` letters with the turns that they skip."""
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        words, skipped = [words[i] for i in order.tolist()], [skipped[i] for i in order.tolist()]
        row = np.repeat(np.arange(len(words)), np.fromiter(map(len, skipped), np.int64, len(words)))
        column = np.fromiter(chain.from_iterable(skipped), np.int64, len(row))
        first, a = len(self.ids), 0
        while a < len(words):
            b = min(bisect_right(words, len(words[a]), key=len), a + 4096)
            own = slice(*np.searchsorted(row, [a, b]))
            skip = np.zeros((b - a, column[own].max(initial=-1) + 2), bool)
            skip[row[own] - a, column[own]] = True
            ids, turns = segment_alike(words[a:b], self.vocab, skip)
            self.ids += ids
            self.turns.frombytes(turns.tobytes())
            a = b
        self.words += words
        self.skipped += skipped
        nodes = np.empty(len(words), np.int64)
        nodes[order] = np.arange(first, len(self.ids))
        return nodes.tolist()

    def cut(self, words: list[str], keys: np.ndarray) -> Iterator[bytes]:
        """Packed ids of words of up to ``LONG`` letters, each under the draws of its key."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        out, a = [], 0
        while a < len(words):
            length = int(lengths[order[a]])
            b = min(int(np.searchsorted(lengths, length, "right", sorter=order)), a + 4096)
            rows = order[a:b]
            skip = skips(keys[rows, None], np.arange(3 * length + 1), self.dropout)
            skip[:, -1] = False
            out += segment_alike([words[r] for r in rows.tolist()], self.vocab, skip)[0]
            a = b
        return map(out.__getitem__, np.argsort(order).tolist())

    def next_skip(self, keys: np.ndarray, turn: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The first turn from ``turn`` on that each key skips, -1 if there is none before ``stop``."""
        out, left, turn = np.full(len(keys), -1), np.flatnonzero(turn < stop), turn.copy()
        while len(left):
            skip = skips(keys[left], turn[left], self.dropout)
            out[left[skip]] = turn[left[skip]]
            left = left[~skip]
            turn[left] += 1
            left = left[turn[left] < stop[left]]
        return out

    def varied(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """Packed ids of each occurrence of a word under its key."""
        if len(self.ids) > KEPT_CUTS:
            self.clear()
        known = len(self.plain)
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        fresh = list(islice(self.numbers, len(self.plain), None))
        short = np.fromiter(map(len, fresh), np.int64, len(fresh)) <= LONG
        nodes = np.full(len(fresh), -1)
        nodes[short] = self.add(list(compress(fresh, short.tolist())), [()] * int(short.sum()))
        self.plain.frombytes(nodes.tobytes())
        node = np.frombuffer(self.plain, np.int64)[number]
        left, turn = np.flatnonzero(node >= 0) if self.dropout else np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        alone = []
        while len(left):
            skipped = self.next_skip(keys[left], turn[left], np.frombuffer(self.turns, np.int64)[node[left]])
            left, skipped = left[skipped >= 0], skipped[skipped >= 0]
            turn[left] = skipped + 1
            new = number[left] >= known  # a word first met now may not come again
            alone.append(left[new])
            left, skipped = left[~new], skipped[~new]
            steps, of = np.unique(node[left] << 16 | skipped, return_inverse=True)
            steps = steps.tolist()
            new = [s for s in steps if s not in self.next]
            self.next.update(zip(new, self.add([self.words[s >> 16] for s in new], [(*self.skipped[s >> 16], s & 0xFFFF) for s in new])))
            node[left] = np.fromiter(map(self.next.__getitem__, steps), np.int64, len(steps))[of]
        out = list(map(self.ids.__getitem__, node.tolist())) if self.ids else [b""] * len(words)
        rows = np.concatenate([*alone, np.zeros(0, np.int64)]).astype(np.int64)
        for i, ids in zip(rows.tolist(), self.cut([words[i] for i in rows.tolist()], keys[rows])):
            out[i] = ids
        for i in np.flatnonzero(node < 0).tolist():
            turns = 3 * len(words[i])
            skip = skips(np.full(turns, keys[i]), np.arange(turns), self.dropout).tolist() if self.dropout else ()
            out[i] = array("i", segment(words[i], self.vocab, skip)[0]).tobytes()
        return out


def segmenters(model: bytes, dropout: float, seed: int) -> Segmenter:
    """What segments the words of a task. Each task makes its own, so that known words go with it."""
    return Segmenter(vocabulary(model), dropout, seed)


def encode_texts(texts: list[str], segmenter: Segmenter, doc_ids: list | None = None) -> list[bytes]:
    """Packed 32-bit ids of each text; an empty text has none. Equal texts vary by their ``doc_ids``."""
    words = [_WORD.findall(" " + t) if t else [] for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    own = [zlib.crc32((t or "").encode("utf-8", "surrogatepass")) << 32 | zlib.crc32(b"%d:%a" % (segmenter.seed, i)) for t, i in zip(texts, doc_ids or [None] * len(texts))]
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
    keys = T.mix(T.mix(np.repeat(np.array(own, np.uint64), np.diff(ends))) + place.astype(np.uint64))
    packed = segmenter.varied([w for of_text in words for w in of_text], keys)
    return [b"".join(packed[a:b]) for a, b in zip(ends, ends[1:])]


def decode_ids(packed: bytes, spelled: list[bytes]) -> str:
    """The text that packed ids spell, without the space put before every text."""
    return b"".join(map(spelled.__getitem__, memoryview(packed).cast("i").tolist()))[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of ``text``, and ``lossless``, whether they decode to it.

    A null text has null ids; an empty one has none. Other columns pass through, earlier
    columns of these two names are replaced.
    """
    docs = docs.drop("piece_ids", "lossless")

    def apply(batches):
        segmenter, spelled = segmenters(model, dropout, seed), vocabulary(model).spelled
        for batch in T.slices(batches, SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            packed = encode_texts(texts, segmenter, batch.column("doc_id").to_pylist() if "doc_id" in batch.schema.names else None)
            ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            same = [decode_ids(p, spelled) == (t or "") for p, t in zip(packed, texts)]
            yield batch.append_column(
                "piece_ids", pa.ListArray.from_arrays(pa.array(ends), ids, mask=batch.column("text").is_null())
            ).append_column("lossless", pa.array(same))

    return T.small_batches(docs).mapInArrow(apply, T.with_fields(docs, "piece_ids array<int>, lossless boolean"))


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with the texts that ``piece_ids`` spell in column ``text``; null for null ids.

    Other columns pass through, an earlier ``text`` is replaced.
    """
    rows = rows.drop("text")

    def apply(batches):
        spelled = vocabulary(model).spelled
        for batch in batches:
            ids = batch.column("piece_ids").to_pylist()
            texts = [None if i is None else decode_ids(array("i", i).tobytes(), spelled) for i in ids]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return rows.mapInArrow(apply, T.with_fields(rows, "text string"))


def read_model(model_file: str | None = None) -> bytes:
    """A model file's bytes; the file defaults to the one in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_pieces, piece_ids, lossless`` of each row of ``docs(doc_id, text, ...)``."""
    ids = encode(docs.select("doc_id", "text"), model)
    return ids.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "lossless")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Varied segmentations of all documents."""
    return encoded_documents(table(spark, root, "documents"), read_model())
