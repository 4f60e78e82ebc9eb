"""Cases that single small tables do not show: repeated runs, odd lines, hot keys, long paths."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessella.operators import cells as K
from tessella.operators import graph as G
from tessella.operators.sampling import rows_at_positions
from tessella.sources import store

CELLS = "row_id string, family string, qualifier string, value string"


def test_every_bulk_loaded_file_is_sorted_by_full_key(spark, scratch_dir):
    rows = [(str(i * 7919 % 3000), "tweet", q, "v") for i in range(3000) for q in ("b", "a")]
    path = store.bulk_load(spark.createDataFrame(rows, CELLS).repartition(7), f"{scratch_dir}/sorted", ["1500", "27"])
    files = [r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()]
    assert {f.split("range=")[1][0] for f in files} == {"0", "1", "2"}
    for f in files:
        table = pq.ParquetFile(f.removeprefix("file:")).read().to_pydict()
        keys = list(zip(table["row_id"], table["family"], table["qualifier"]))
        assert keys == sorted(keys)


def test_bulk_load_without_splits_has_the_same_layout(spark, scratch_dir):
    path = store.bulk_load(spark.createDataFrame([("1", "f", "q", "v")], CELLS), f"{scratch_dir}/one", [])
    assert [r["range"] for r in spark.read.parquet(path).collect()] == [0]


def test_positions_are_exact_on_a_large_sample(spark):
    keys = spark.range(200_000).select(F.format_string("%06d", (F.col("id") * 7919) % 200_000).alias("k"))
    positions = [i * 20_000 for i in range(1, 10)]
    got = sorted(r.k for r in rows_at_positions(keys, "k", positions, 8).collect())
    assert got == [f"{p:06d}" for p in positions]


def test_an_emptied_batch_leaves_no_rows(spark, scratch_dir):
    path = f"{scratch_dir}/emptied"
    rows = spark.createDataFrame([("1", "f", "q", "v")], CELLS)
    store.write_batch(rows, path, "a")
    store.write_batch(rows, path, "b")
    store.write_batch(rows.where("false"), path, "a")
    assert store.read_batches(spark, path).count() == 1


# Made-up feed lines, some deliberately corrupted.
LINES = [
    ('{"id":1,"text":"a","user":{"id":1}}', True, True),
    ('{"id":1,"text":"a","user":{"id":1}} trailing', False, False),
    ('{"id":1}{"id":2}', False, False),
    ("503 Service Unavailable", False, False),
    ('\t{"id":2,"text":"a","user":{"id":1}}', True, True),
    ('{"id":3,"text":"a","user":{"id":1},"delete":null}', True, False),
    ('{"a":1,"a":2}', True, False),
    ("1],[2", False, False),
    ('1},{"v":2', False, False),
    ('1,"w":2', False, False),
    ("", False, False),
    ("null", True, False),
    ("[]", True, False),
    ("NaN", False, False),
    (None, False, False),
]


def test_line_feed_after_an_integer_is_no_plain_integer(spark):
    from tessella.functions.numbers import is_plain_long

    df = spark.createDataFrame([("5",), ("5\n",)], "v string")
    assert [r[0] for r in df.select(is_plain_long(F.col("v"))).collect()] == [True, False]


@pytest.mark.parametrize("find", [G.connected_components, G.strong_components])
def test_a_long_shuffled_path_converges(spark, find):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    pairs = list(zip(ids, ids[1:]))
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs] + [(300, 0)], "src long, dst long")
    got = {r.id: r.component for r in find(G.edge_list_graph(edges)).collect()}
    alone = 300 if find is G.strong_components else 0
    assert got == {i: 0 for i in range(300)} | {300: alone}


def test_sums_are_partly_made_before_the_hot_key_moves(spark):
    rows = [("hot", "c", "n", i, "1", False) for i in range(500)] + [("hot", "c", "n", 99, "", True)]
    cells = spark.createDataFrame(rows, "row_id string, family string, qualifier string, version long, value string, is_delete boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = K.sum_cells(cells)
        plan = total._jdf.queryExecution().executedPlan().toString()
        assert "partial_sum" in plan.split("Join")[0] and "Exchange" in plan.split("partial_sum")[0]
        assert total.first().total == "400"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_second_search_builds_nothing(spark, sf001):
    from tessella.plans import post_cells

    first = post_cells.search_any_terms(spark, sf001).count()
    path = post_cells.index_path(spark, sf001, "term_index")
    version = store.latest_version_path(spark, path)
    assert post_cells.search_any_terms(spark, sf001).count() == first
    assert store.latest_version_path(spark, path) == version


def test_five_star_report_can_be_called_twice(spark, sf001):
    from tessella.plans.ratings import five_star_report

    first = five_star_report(spark, sf001)
    assert five_star_report(spark, sf001).count() == first.count() > 0
