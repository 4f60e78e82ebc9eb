"""Document fingerprints that follow edit distance.

A randomised walk reads a text: at every step it writes the current character and a shared
random function of step and character decides whether it moves on. Two texts that differ by
few edits fall back into step after each, so the number of places at which their walks differ
(Hamming distance) stays close to the number of edits. The fingerprint samples 256 places of
the walk, one hexadecimal digit each. Which place a digit samples depends on the length only
through rarely changing minima, so texts of almost equal length sample the same places.

Bands of sampled digits make near texts meet in a bucket, where whole fingerprints are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.operators.graph import component_labels
from tessella.session import cut_lineage
from tessella.sources.tables import table

DIGITS = 256
PERIOD = 1024
BANDS = 32
FEW = 64
PART_CHARS = 4_000_000

# Whether the walk moves on, by step (modulo PERIOD) and character class.
_MOVES = ((T.mix(np.arange(PERIOD * 256, dtype=np.uint64) + np.uint64(71)) >> np.uint64(40)) & np.uint64(1)).astype(np.uint8).reshape(PERIOD, 256)
_MOVE_ROWS = [row.tobytes() for row in _MOVES]
_DIGIT = (T.mix(np.arange(DIGITS * 256, dtype=np.uint64) + np.uint64(1 << 40)) >> np.uint64(60)).astype(np.uint8).reshape(DIGITS, 256)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def classes(text: str) -> np.ndarray:
    """Code points folded into 255 classes; class 0 is kept for what lies beyond the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (points % np.uint32(255) + np.uint32(1)).astype(np.uint8)


@lru_cache(maxsize=8)
def _sampled_steps(log_limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Below ``2 ** log_limit``: the steps at which a digit's running minimum changes, and that digit, in order of digit and step."""
    steps, digits = [], []
    best = np.full(DIGITS, np.iinfo(np.uint64).max, np.uint64)
    salt = T.keys(DIGITS, 73)
    for a in range(0, 1 << log_limit, 4096):
        step = np.arange(a, min(a + 4096, 1 << log_limit), dtype=np.uint64)
        values = T.mix(step + salt[:, None])
        running = np.minimum.accumulate(np.hstack([best[:, None], values]), axis=1)
        d, s = np.nonzero(running[:, 1:] < running[:, :-1])
        steps.append(s + a), digits.append(d)
        best = running[:, -1]
    steps, digits = np.concatenate(steps), np.concatenate(digits)
    order = np.lexsort((steps, digits))
    return steps[order], digits[order]


def sampled(chars: int) -> np.ndarray:
    """The walk's step that each digit samples for a text of ``chars`` characters."""
    limit = max(2 * chars, 1)
    log_limit = -(-max((limit - 1).bit_length(), 12) // 2) * 2
    steps, digits = _sampled_steps(log_limit)
    keep = steps < limit
    last = np.zeros(DIGITS, np.int64)
    last[digits[keep]] = steps[keep]  # the last of each digit wins
    return last


def walks(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The walk of each text, as classes by step. Many texts step together, the last few alone."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    starts = np.cumsum([0] + [len(texts[i]) + 1 for i in order])
    flat = np.zeros(starts[-1] + 1, np.uint8)
    for i, a in zip(order, starts):
        flat[a : a + len(texts[i])] = texts[i]
    at, end, row = starts[:-1].copy(), starts[1:] - 1, np.arange(len(texts))
    written: list[tuple[np.ndarray, list[np.ndarray]]] = []
    step = 0
    live = at < end
    at, end, row = at[live], end[live], row[live]
    while len(row) > FEW:
        block = []
        for _ in range(64):  # texts that end within a block go on over zeros
            code = flat[np.minimum(at, end)]
            block.append(code)
            at += _MOVES[step % PERIOD][code]
            step += 1
        written.append((row, block))
        live = at < end
        at, end, row = at[live], end[live], row[live]
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    for rows, block in written:
        for r, codes in zip(rows.tolist(), np.stack(block, axis=1)):
            parts[r].append(codes)
    for r, a, b in zip(row.tolist(), at.tolist(), end.tolist()):
        own, i, out, k = flat[a:b].tobytes(), 0, bytearray(), step % PERIOD
        rows = _MOVE_ROWS[k:] + _MOVE_ROWS[:k]
        try:
            while True:
                for move in rows:
                    code = own[i]
                    out.append(code)
                    i += move[code]
        except IndexError:
            parts[r].append(np.frombuffer(bytes(out), np.uint8))
    result: list[np.ndarray] = [np.zeros(0, np.uint8)] * len(texts)
    for r, i in enumerate(order):
        if parts[r]:
            result[i] = np.concatenate(parts[r])
    return result


def fingerprints(texts: list[str]) -> list[str]:
    """256 hexadecimal digits for each text; equal texts have equal ones."""
    codes = [classes(t) for t in texts]
    out = []
    for own, walk in zip(codes, walks(codes)):
        step = sampled(len(own))
        inside = step < len(walk)
        code = np.zeros(DIGITS, np.uint8)
        code[inside] = walk[step[inside]]
        out.append(_HEX[_DIGIT[np.arange(DIGITS), code]].tobytes().decode())
    return out


def likeness(one: str, other: str) -> float:
    """Share of equal digits, less the sixteenth that agrees by chance; 0 to 1."""
    a, b = np.frombuffer(one.encode(), np.uint8), np.frombuffer(other.encode(), np.uint8)
    return max(0.0, (float((a == b).mean()) - 1 / 16) / (15 / 16))


def _in_parts(rows: Iterable[tuple], chars: int = PART_CHARS) -> Iterator[list[tuple]]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def near_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, fingerprint, class_id`` for each row of ``docs(doc_id, text, ...)``.

    Fingerprints that agree on a band of 8 sampled digits are compared whole and linked from
    a likeness of ``least``; ``class_id`` is the smallest id reachable over links. Equal
    fingerprints are one member. A null text counts as empty. Rows without an id take part
    in no link and have a null class.
    """

    def prints(batches):
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), (t or "" for t in batch.column("text").to_pylist()))
            for part in _in_parts(rows):
                ids, texts = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(fingerprints(texts), pa.string())], ["doc_id", "fingerprint"])

    def similar(members):
        digits = np.frombuffer("".join(members).encode(), np.uint8).reshape(len(members), -1)
        return lambda i, others: (digits[others] == digits[i]).mean(axis=1) >= least + (1 - least) / 16

    found = cut_lineage(T.small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint string"))
    reps = found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    width = DIGITS // BANDS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("fingerprint", b * width + 1, F.lit(width))))
    links = T.group_links(reps.select("rep", "fingerprint", F.explode(bands).alias("band")), "band", "rep", "fingerprint", similar)
    named = reps.join(component_labels(links).withColumnRenamed("id", "rep"), "rep", "left")
    classes_ = named.select("fingerprint", F.coalesce("component", "rep").alias("_class"))
    return found.join(classes_, "fingerprint", "left").select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("_class")).alias("class_id"))


def with_next(docs: DataFrame, use, schema: str) -> DataFrame:
    """Apply ``use`` to rows ``(doc_id, text, next_text)``, next by descending id, the last before the first.

    Rows are dealt out by ranges of ids. The highest row of a range is also sent to the range
    above, where it follows the lowest row, so neighbours meet without a global window. Rows
    with equal ids follow each other by text, rows without an id come last.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_order"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2) * 2
    cuts = sorted(set(docs.approxQuantile("_order", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    # Cuts are doubles; as whole numbers they still split the ids into ranges.
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<long>")
    own = F.size(F.filter(bounds, lambda c: c > F.col("_order")))
    docs = docs.withColumn("_range", own)
    heads = sorted(tuple(r) for r in docs.groupBy("_range").agg(F.max("_order")).collect())
    # The head of each range goes to the range before it, that of the first to the last.
    above = {head: before for (_, head), (before, _) in zip(heads, heads[-1:] + heads[:-1])}
    if not heads:
        return spark.createDataFrame([], schema)
    pairs = F.create_map(*[F.lit(x) for head, before in above.items() for x in (head, before)])
    extra = F.get(F.array(pairs[F.col("_order")]), F.lit(0))
    copies = F.when(extra.isNull(), F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("extra")))).otherwise(
        F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("extra")), F.struct(extra.alias("to"), F.lit(True).alias("extra")))
    )
    dealt = docs.withColumn("_c", F.explode(copies)).select("doc_id", "text", "_order", "_c.to", "_c.extra")
    by = ["to", "extra", F.desc("_order"), "text"]
    placed = dealt.repartition(len(heads), "to").sortWithinPartitions(*by)

    def follow(batches):
        held = None
        done = None
        for batch in batches:
            rows = []
            for doc, text, to, extra in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "to", "extra"))):
                if held is not None and held[2] == to and done != to:
                    rows.append((held[0], held[1], text))
                if extra:
                    done = to
                held = (doc, text, to)
            for part in _in_parts(rows):
                yield use(part)

    return T.small_batches(placed).mapInArrow(follow, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it.

    In the edited text the second half gives way to as many characters of the next document.
    ``near_edited`` and ``near_next`` say how like the edited text and the next document are.
    """

    def compare(rows):
        ids, texts, following = zip(*rows)
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
        last = following[-1:]  # every other next text is the row below
        prints = fingerprints([*texts, *last, *edited])
        own, changed = prints[: len(texts) + 1], prints[len(texts) + 1 :]
        by_text = dict(zip([*texts, *last], own))
        missing = [n for n in following if n not in by_text]
        by_text.update(zip(missing, fingerprints(missing)))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited]),
                pa.array(own[:-1]),
                pa.array(changed),
                pa.array(map(likeness, own, changed)),
                pa.array([likeness(o, by_text[n]) for o, n in zip(own, following)]),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(table(spark, root, "documents"), compare, schema)
