"""Shuffled shards keep every row once, in equal shares. All texts are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessella.llm import sharding
from tessella.session import new_lineage_folder


def shares(written, shards):
    rows = written.select("shard", "slot").collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(shards)]
    assert all(s == list(range(len(s))) for s in slots) and sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    return rows


@pytest.mark.parametrize("count,bucket_bytes", [(1003, 2000), (5, 1 << 20), (0, 1000)])
def test_all_rows_once_in_equal_shards(spark, count, bucket_bytes):
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.repeat(F.lit("text "), F.col("id").cast("int") % 20).alias("text"), F.lit("x").alias("shard"))
    written = sharding.write_shards(docs, new_lineage_folder(spark), 7, 5, bucket_bytes)
    shares(written, 7)
    assert Counter((r.doc_id, r.text) for r in written.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_the_seed_decides_the_order(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    order = lambda seed, parts: [(r.doc_id, r.shard, r.slot) for r in sharding.write_shards(docs.repartition(parts), new_lineage_folder(spark), 4, seed, 600).orderBy("doc_id").collect()]
    first = order(1, 3)
    assert first == order(1, 8) != order(2, 3)
    places = [shard * 125 + slot for _, shard, slot in first]
    steps = sum(b > a for a, b in zip(places, places[1:]))
    assert 200 < steps < 300  # as often up as down


def test_files_hold_a_shard_in_order(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    folder = new_lineage_folder(spark)
    sharding.write_shards(docs, folder, 3, 1, 1000)
    part = spark.read.parquet(f"{folder}/shard=1").withColumn("file", F.input_file_name()).withColumn("at", F.monotonically_increasing_id())
    of_file = {}
    for r in part.orderBy("at").collect():
        of_file.setdefault(r.file, []).append(r.slot)
    assert all(s == list(range(s[0], s[0] + len(s))) for s in of_file.values())


def test_repeated_rows_do_not_crowd_a_bucket(spark):
    """Null ids, null texts, and one row that makes up most of the table."""
    rows = [(None, None)] * 50 + [(None, "a")] * 50 + [(3, "copy")] * 2000 + [(i, f"own {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()
    written = sharding.write_shards(docs, new_lineage_folder(spark), 4, 1, 1000)
    assert Counter(map(tuple, written.select("doc_id", "text").collect())) == Counter(rows)
    shares(written, 4)
    largest = written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 600
