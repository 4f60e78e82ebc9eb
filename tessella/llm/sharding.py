"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the rows into buckets by a seeded hash, as many as it takes for each to
fit in memory. The second takes one bucket at a time, shuffles it (Fisher-Yates) and writes it.
Row counts per bucket are known before, so every bucket knows its place in the whole order: the
shards cut that order into equal stretches, and a bucket writes into one shard, or into a few
where it lies across their borders. No row passes through the Spark driver and no task holds more
than one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import text as T
from tessella.session import new_lineage_folder
from tessella.sources.tables import table

BUCKET_BYTES = 128 << 20
CROWDED = 2


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _bucket(count: int, crowded: list[int]) -> Column:
    """The bucket of a row by its key; rows of ``crowded`` buckets go by their place in the input as well."""
    own = F.pmod("_key", F.lit(count)).cast("int")
    if not crowded:
        return own
    dealt = F.pmod(F.xxhash64("_key", "_place"), F.lit(count)).cast("int")
    return F.when(own.isin(crowded), dealt).otherwise(own)


def _sizes(rows: DataFrame, bucket: Column, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bytes of each bucket; the driver gets two numbers for every ``bucket_bytes`` of text."""
    found = np.zeros((2, count), np.int64)
    for r in rows.groupBy(bucket.alias("b")).agg(F.count("*").alias("n"), F.sum(_bytes()).alias("size")).collect():
        found[:, r.b] = r.n, r["size"]
    return found[0], found[1]


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs(doc_id, text, ...)`` in random order as ``folder/shard=K``; returns what was written.

    Numbers of rows differ by one at most between shards. ``slot`` counts the rows of a shard from
    0 in their new order, which is also the order within its files. The order depends on ``seed``,
    ids and texts. Rows that repeat both are told apart by their place in the input only if they
    would crowd a bucket, so ``docs`` must give the same rows whenever it is read, as stored tables
    do; otherwise the job fails rather than lose a row. Null ids and texts are values like others, and
    earlier columns named ``shard`` or ``slot`` are replaced. ``folder`` must not exist yet.
    """
    docs = docs.drop("shard", "slot")
    names = docs.columns
    keyed = docs.withColumn("_key", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text"))
    total = docs.agg(F.sum(_bytes())).first()[0] or 0
    count = max(shards, -(-total // bucket_bytes))
    bucket = _bucket(count, [])
    rows, size = _sizes(keyed, bucket, count)
    crowded = np.flatnonzero((size > CROWDED * bucket_bytes) & (rows > 1)).tolist()
    if crowded:
        keyed = keyed.withColumn("_place", F.monotonically_increasing_id())
        bucket = _bucket(count, crowded)
        rows, _ = _sizes(keyed, bucket, count)
    first = np.concatenate([[0], np.cumsum(rows)])
    borders = (np.arange(shards + 1) * (first[-1] // shards)) + np.minimum(np.arange(shards + 1), first[-1] % shards)

    def shuffle(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        own = pa.Table.from_batches(held)
        b = own.column("_bucket")[0].as_py()
        if own.num_rows != rows[b]:
            raise RuntimeError("the rows to shuffle changed between two reads")
        order = np.argsort(own.column("_key").to_numpy(), kind="stable")  # rows arrive in any order
        np.random.default_rng([seed, b]).shuffle(order)  # Fisher-Yates
        place = first[b] + np.arange(len(order))
        shard = np.searchsorted(borders, place, "right") - 1
        own = own.select(names).take(order)
        own = own.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(place - borders[shard]))
        yield from T.slices(own.to_batches(), T.BATCH_BYTES)

    schema = T.with_fields(docs, "shard int, slot long")
    scattered = T.small_batches(keyed.withColumn("_bucket", bucket)).repartitionById(count, "_bucket")
    scattered.mapInArrow(shuffle, schema).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def shard_report(written: DataFrame) -> DataFrame:
    """Where each row of ``write_shards`` went, with its size in bytes (plus one) and checksum."""
    return written.select(
        "doc_id",
        _bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, shuffled into 16 shards of equal row counts."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return shard_report(write_shards(docs, new_lineage_folder(spark)))
