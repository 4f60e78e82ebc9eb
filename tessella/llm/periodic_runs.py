"""Periodic runs of words: stretches that repeat themselves at least four times over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical), of ``max(6, 4 * q)`` words or more, that no neighbouring word extends. All runs of a
text are found from common extensions: how many words agree onward from two places.

``Extensions`` answers that from the suffixes at a difference cover only, a set of places modulo
``PERIOD`` in which any two places have a common distance to members. Two places are compared
word by word until both reach members of the cover, fewer than ``PERIOD`` words on; from there
the answer is the least common prefix between their ranks among the sorted suffixes, which a
sparse table holds.

A run of period ``q`` holds a multiple of ``3 * q`` together with the word ``q`` further on, so
it is enough to extend both ways from these grid places, a number that grows with n log n. The
texts of an Arrow batch are searched together, each between marks that match nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm import text as T

PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every distance modulo 31 lies between two of these
LEAST, TIMES = 6, 4
AT_ONCE = 1 << 19
_MEMBER = np.full(PERIOD, -1)
_MEMBER[COVER] = np.arange(len(COVER))
# Words from places a, b (modulo PERIOD) to the nearest members of the cover equally far on.
_AHEAD = np.array([[next(d for d in range(PERIOD) if min(_MEMBER[(a + d) % PERIOD], _MEMBER[(b + d) % PERIOD]) >= 0) for b in range(PERIOD)] for a in range(PERIOD)])
RUNS = "array<struct<start:long,length:long,period:long>>"


class Extensions:
    """Common extensions of any two places of ``words``, which must end with a value of its own."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        rows = -(-self.size // PERIOD)
        self.words = np.full((rows + 2) * PERIOD, np.iinfo(np.int32).min, np.int32)  # what lies beyond the end sorts first
        self.words[: self.size] = words
        places = (np.arange(rows)[:, None] * PERIOD + COVER).ravel()
        places = places[places < self.size]
        self.ranks, order = self._sort(places)
        self.table = [self._neighbours(places[order])]
        while (step := 1 << (len(self.table) - 1)) * 2 <= len(places):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-step], last[step:]))

    def _sort(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the suffix at each place, and the places' order.

        Suffixes are ranked by their next ``PERIOD`` words, then by twice as many each time:
        the place that far on is a member of the cover too.
        """
        keys = (self.words.astype(np.int64) + (1 << 31)).astype(">u4")
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(keys, PERIOD)[places])
        _, ranks = np.unique(blocks.view(f"V{4 * PERIOD}").ravel(), return_inverse=True)
        self.levels, step = [ranks], len(COVER)
        while ranks.max(initial=-1) + 1 < len(places) and step < 2 * len(places):
            onward = np.zeros(len(places), np.int64)
            onward[:-step] = ranks[step:] + 1
            _, ranks = np.unique(ranks * (len(places) + 1) + onward, return_inverse=True)
            self.levels.append(ranks)
            step *= 2
        return ranks, np.argsort(ranks, kind="stable")

    def _neighbours(self, ordered: np.ndarray) -> np.ndarray:
        """Common prefix of each suffix with the next in order, from the ranks of all lengths."""
        a, b = ordered[:-1].copy(), ordered[1:].copy()
        begin = a.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < self.size)
            same = inside[self.levels[level][self._index(a[inside])] == self.levels[level][self._index(b[inside])]]
            a[same] += PERIOD << level
            b[same] += PERIOD << level
        self.levels = []
        return (a - begin + self._compare(a, b, np.full(len(a), PERIOD))).astype(np.int32)

    @staticmethod
    def _index(places: np.ndarray) -> np.ndarray:
        return places // PERIOD * len(COVER) + _MEMBER[places % PERIOD]

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` at most, one by one."""
        equal = np.zeros(len(a), np.int64)
        left = np.flatnonzero((most > 0) & (np.maximum(a, b) < self.size))
        for step in range(PERIOD):
            left = left[self.words[a[left] + step] == self.words[b[left] + step]]
            equal[left] += 1
            left = left[most[left] > step + 1]
            if not len(left):
                break
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on; the two places of a pair must differ."""
        ahead = _AHEAD[a % PERIOD, b % PERIOD]
        equal = self._compare(a, b, ahead)
        synced = np.flatnonzero((equal == ahead) & (np.maximum(a, b) + ahead < self.size))
        if len(synced):
            one, two = (self.ranks[self._index(x[synced] + ahead[synced])] for x in (a, b))
            low, high = np.minimum(one, two), np.maximum(one, two)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = level == k
                equal[synced[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        return equal


def _grid(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places that are multiples of three periods and agree with the word one period on, and the periods."""
    places, periods, held = [], [], 0
    for q in range(1, longest // TIMES + 1):
        step = (TIMES - 1) * q
        hits = np.flatnonzero(words[: len(words) - q : step] == words[q::step])
        if len(hits):
            places.append(hits * step)
            periods.append(np.full(len(hits), q))
            held += len(hits)
        if held > AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, by text, start and period.

    ``texts`` hold word numbers from 0; words are equal if their numbers are.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros(0, np.int64)
    if sizes.max(initial=0) < LEAST:
        return none, none, none, none
    heads = np.concatenate([[0], np.cumsum(sizes + 1)])  # the mark before each text, and one at the end
    words = np.empty(heads[-1] + 1, np.int32)
    words[heads] = -1 - np.arange(len(heads))
    for head, t in zip(heads.tolist(), texts):
        words[head + 1 : head + 1 + len(t)] = t
    onward, back = Extensions(words), Extensions(words[::-1])
    found = np.zeros((0, 3), np.int64)
    for at, q in _grid(words, int(sizes.max())):
        after = onward(at, at + q)
        before = back(len(words) - at, len(words) - at - q)
        start, end = at - before, at + q + after
        whole = end - start >= np.maximum(LEAST, TIMES * q)
        found = np.concatenate([found, np.stack([start[whole], end[whole], q[whole]], axis=1)])
        # A stretch found under several periods has the smallest of them; the rest are its multiples.
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[: len(found)]]
    start, end, q = found[np.lexsort((found[:, 2], found[:, 0]))].T
    text = np.searchsorted(heads, start) - 1
    return text, start - heads[text] - 1, end - start, q


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``runs``, all periodic runs of the text, and ``collapsed``.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` by start, then
    period. ``collapsed`` is the text without the words that any run holds after its first
    period, with one space between words. Words are what white space (space, tab, line feed,
    vertical tab, form feed, carriage return) leaves apart and differ by case. A null, empty or
    blank text has no runs and collapses to an empty one. Other columns pass through; earlier
    ones of these two names are replaced. Every row stands for itself, repeated or not.
    """
    docs = docs.drop("runs", "collapsed")

    def apply(batches):
        for batch in T.slices(batches):
            split = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch.column("text").to_pylist()]
            numbers = defaultdict(count().__next__)
            text, start, length, period = find_runs([np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in split])
            bounds = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
            for row in np.flatnonzero(np.diff(bounds)).tolist():
                own = slice(bounds[row], bounds[row + 1])
                edge = np.zeros(len(split[row]) + 1, np.int64)
                np.add.at(edge, start[own] + period[own], 1)
                np.add.at(edge, start[own] + length[own], -1)
                kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
                split[row] = list(map(split[row].__getitem__, kept))
            fields = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield batch.append_column("runs", pa.ListArray.from_arrays(pa.array(bounds), fields)).append_column(
                "collapsed", pa.array([b" ".join(w).decode("utf-8", "replace") for w in split], pa.string())
            )

    return T.small_batches(docs).mapInArrow(apply, T.with_fields(docs, f"runs {RUNS}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: number of runs, the one repeated most often, digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length over period,
    rounded down) describe the run with the greatest ratio, of equals the first, then the one of
    smallest period; they are null without runs. ``runs_sha256`` digests the lines
    ``start,length,period`` of all runs, ``collapsed_sha256`` the collapsed text.
    """
    found = collapse_runs(docs.select("doc_id", "text")).drop("text")
    rank = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("ratio"), (-r.start).alias("first"), (-r.period).alias("least"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    best = found.withColumns({"best": F.array_max(rank), "listed": F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))})
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.first")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.least")).alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / -F.col("best.least")).cast("long").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
