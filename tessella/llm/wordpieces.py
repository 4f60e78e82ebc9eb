"""Word-piece token counts by a linear longest-match automaton.

Greedy word-piece tokenization takes the longest vocabulary piece at each point of a word. A
trie of the pieces with failure links does this in one pass: when a byte has no edge, the
link leads to the state left after the longest pieces have been taken off, and the number of
pieces taken is stored with it. So a text's token count comes from one table lookup a byte,
and no piece is ever built. All words of a slice advance together, byte by byte.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.sources.tables import table

START = "▁".encode()


def vocabulary(model_file: str) -> tuple[bytes, ...]:
    """The pieces of a SentencePiece model as bytes, without control and unknown pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return tuple(sorted(model.id_to_piece(i).encode() for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))))


@lru_cache(maxsize=2)
def automaton(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``move[state, byte]`` and ``rest[state]``.

    The low 24 bits of a move are the next state, the high 8 how many pieces are complete by
    it; ``rest`` is how many more the end of the word completes. Every single byte counts as
    a piece, so no word is without a match.
    """
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in [*(bytes([b]) for b in range(256)), *pieces]:
        state = 0
        for byte in piece:
            if byte not in children[state]:
                children[state][byte] = len(children)
                children.append({})
                is_piece.append(False)
            state = children[state][byte]
        is_piece[state] = True
    move = np.zeros((len(children), 256), np.uint32)
    rest = np.zeros(len(children), np.int32)
    for byte, state in children[0].items():
        move[0, byte] = state
    link, popped = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
    layer = [(0, byte, state) for byte, state in children[0].items()]
    while layer:
        below = []
        for parent, byte, state in layer:
            if is_piece[state]:
                popped[state] = 1
            else:  # what the parent had taken off, then on along the links with this byte
                onward = int(move[link[parent], byte])
                link[state], popped[state] = onward & 0xFFFFFF, popped[parent] + (onward >> 24)
            rest[state] = popped[state] + rest[link[state]]
            move[state] = move[link[state]] + np.uint32(popped[state] << 24)
            for b, child in children[state].items():
                move[state, b] = child
                below.append((state, b, child))
        layer = below
    return move, rest


def count_pieces(data: np.ndarray, offsets: np.ndarray, pieces: tuple[bytes, ...]) -> np.ndarray:
    """Number of pieces of each row's text."""
    move, rest = automaton(pieces)
    _, bounds, starts = T.words(data, offsets, places=True)
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.int64)
    gaps = np.concatenate([[0], np.cumsum(T.is_space(data))])
    row_ends = np.repeat(offsets[1:], np.diff(bounds))
    after = np.append(starts[1:], len(data))
    after = np.minimum(after, row_ends)
    lengths = after - starts - (gaps[after] - gaps[starts])
    order = np.argsort(-lengths, kind="stable")
    at, active = starts[order], np.searchsorted(-lengths[order], -np.arange(int(lengths.max())), "left")
    state, total = np.zeros(len(at), np.uint32), np.zeros(len(at), np.int64)
    for byte in START:
        step = move[state, byte]
        state, total = step & np.uint32(0xFFFFFF), total + (step >> np.uint32(24))
    flat = move.reshape(-1)
    for place, n in enumerate(active):
        step = flat[(state[:n].astype(np.int64) << 8) | data[at[:n] + place]]
        state[:n] = step & np.uint32(0xFFFFFF)
        total[:n] += step >> np.uint32(24)
    by_word = np.empty(len(at), np.int64)
    by_word[order] = total + rest[state]
    sums = np.concatenate([[0], np.cumsum(by_word)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def with_counts(docs: DataFrame, pieces: tuple[bytes, ...]) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_pieces`` of ``text`` added (earlier such columns are replaced).

    Words are split at ASCII white space and begin with the word-start mark of the vocabulary.
    Bytes that no piece covers count one each. Null, empty and blank texts count 0.
    """
    docs = docs.drop("n_words", "n_pieces")

    def count(batches):
        for batch in T.slices(batches):
            data, offsets = T.utf8(batch.column("text"))
            words = np.diff(T.words(data, offsets)[1])
            yield batch.append_column("n_words", pa.array(words, pa.int64())).append_column("n_pieces", pa.array(count_pieces(data, offsets, pieces), pa.int64()))

    return T.small_batches(docs).mapInArrow(count, T.with_fields(docs, "n_words long, n_pieces long"))


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Words and word pieces of every document; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    pieces = vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_counts(table(spark, root, "documents").select("doc_id", "text"), pieces).select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), "n_words", "n_pieces")
