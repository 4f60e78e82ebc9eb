import json

import pytest
from pyspark.sql import functions as F


def status(i, text="hello world", lang="en", geo=None, user=True, created="Wed Mar 04 05:06:07 +0000 2026"):
    # Made-up status objects for the tests.
    obj = {"created_at": created, "id": i, "id_str": str(i), "text": text, "lang": "xx"}
    obj["geo"] = {"type": "Point", "coordinates": list(geo)} if geo else None
    obj["user"] = {"id": 100 + i, "screen_name": f"u{i}", "lang": lang} if user else None
    return json.dumps(obj)


# Made-up feed lines for the tests, including deliberately broken ones.
FEED = [
    ("feed/a.json", 1, status(1, "first version")),
    ("feed/b.json", 1, status(1, "second version")),
    ("feed/a.json", 2, status(2, lang="EN")),
    ("feed/a.json", 3, status(3, geo=(38.5, -77.25))),
    ("feed/a.json", 4, json.dumps({"delete": {"status": {"id": 9}}})),
    ("feed/a.json", 5, json.dumps({"limit": {"track": 3}})),
    ("feed/a.json", 6, "[]"),
    ("feed/a.json", 7, ""),
    ("feed/a.json", 8, '{"id": 5, "text": "trunc'),
    ("feed/a.json", 9, "<html>"),
    ("feed/a.json", 10, status(6, user=False)),
    ("feed/a.json", 11, status(7, lang=None)),
    ("feed/c.txt", 1, status(8)),
    ("feed/d.json.tmp", 1, "not json at all"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, "file string, line_no long, line string")


def test_bulk_load_writes_disjoint_sorted_ranges(spark, sf001):
    from tessella.plans import feed as feed_jobs

    ranges = feed_jobs.bulk_load_ranges(spark, sf001).collect()
    assert len(ranges) >= 2
    for low, high in zip(ranges, ranges[1:]):
        assert low.last_row < high.first_row
    cells = feed_jobs.ingest_posts_bulk(spark, sf001)
    assert sum(r.n_cells for r in ranges) == cells.count()


def test_split_points_follow_the_sample(spark, sf001):
    from tessella.plans import feed as feed_jobs

    splits = [r.split for r in feed_jobs.post_split_points(spark, sf001).orderBy("ordinal").collect()]
    assert splits == sorted(set(splits)) and 1 <= len(splits) <= 9


def test_sharded_index_matches_term_index(spark, sf001):
    from pyspark.sql import functions as F
    from tessella.plans import post_cells

    sharded = post_cells.build_sharded_index(spark, sf001)
    plain = post_cells.build_term_index(spark, sf001)
    assert sorted(tuple(r) for r in sharded.select("term", "id").collect()) == sorted(tuple(r) for r in plain.collect())
    per_id = sharded.groupBy("id").agg(F.count_distinct("shard").alias("n"), F.min("shard").alias("lo"), F.max("shard").alias("hi"))
    assert per_id.where("n > 1 OR lo < 0 OR hi > 9").count() == 0


def test_bulk_load_with_explicit_splits(spark, scratch_dir):
    from tessella.sources.store import bulk_load

    cells = spark.createDataFrame(
        [(k, "tweet", "text", "v") for k in ["1", "10", "2", "20", "3", "9"]],
        "row_id string, family string, qualifier string, value string",
    )
    path = bulk_load(cells, f"{scratch_dir}/bulk-explicit", splits=["10", "3"])
    stored = spark.read.parquet(path)
    by_range = {}
    for r in stored.collect():
        by_range.setdefault(r.range, []).append(r.row_id)
    assert {k: sorted(v) for k, v in by_range.items()} == {0: ["1", "10"], 1: ["2", "20", "3"], 2: ["9"]}
