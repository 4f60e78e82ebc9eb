"""Behaviour of stored-table jobs: idempotent upserts, snapshots and untouched sources."""

import pytest
from pyspark.sql import functions as F

import parity
from tessella.operators import cells as K
from tessella.plans import counters, feed, models, movie_cells
from tessella.plans.common import out_path
from tessella.plans.post_cells import located_posts
from tessella.sources.store import TableMissing, read_batches, read_published


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_reruns_change_nothing(spark, sf001):
    first = rows(counters.upsert_counter_cells(spark, sf001))
    second = rows(counters.upsert_counter_cells(spark, sf001))
    assert first == second
    stored = read_batches(spark, out_path(spark, sf001, f"counters_upsert_{counters.DEFAULT_VERSION}"))
    assert stored.count() == counters.stored_counters(spark, sf001).count()
    assert first == rows(K.live_cells(counters.stored_counters(spark, sf001)))


def test_snapshot_past_the_newest_version_is_the_live_state(spark, sf001):
    newest = counters.stored_counters(spark, sf001).agg(F.max("version")).first()[0]
    assert rows(counters.counter_snapshot(spark, sf001, version=newest)) == rows(
        K.live_cells(counters.stored_counters(spark, sf001))
    )
    early = counters.counter_snapshot(spark, sf001, version=0)
    assert early.count() == 0


def test_inversion_reads_a_snapshot_and_leaves_the_source(spark, sf001):
    movie_cells.store_movie_cells(spark, sf001)
    before = rows(movie_cells.read_movie_table(spark, sf001))
    inverted = movie_cells.invert_movie_titles(spark, sf001)
    after = rows(movie_cells.read_movie_table(spark, sf001))
    assert set(before) <= set(after)
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    assert inverted.count() == movies.select("title", "movie_id").distinct().count()


def test_newer_catalogue_writes_supersede_older_ones(spark, sf001):
    movie_cells.store_movie_cells(spark, sf001, version=1)
    movie_cells.store_movie_cells(spark, sf001, version=2)
    live = movie_cells.write_movie_cells(spark, sf001)
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    assert live.count() == movies.count()
    versions = movie_cells.read_movie_table(spark, sf001).groupBy("row_id").agg(F.count_distinct("version").alias("n"))
    assert versions.agg(F.min("n")).first()[0] >= 3
    movie_cells.store_movie_cells(spark, sf001)  # the same catalogue is not stored again
    assert versions.agg(F.min("n")).first()[0] == versions.agg(F.max("n")).first()[0]


def test_missing_movie_table_is_an_error(spark, scratch_dir):
    with pytest.raises(TableMissing):
        movie_cells.comedy_titles(spark, f"{scratch_dir}/no-such-tables")


def test_strict_ingest_replaces_the_table_or_leaves_it(spark, scratch_dir):
    """Feed lines are made up; one of them is deliberately corrupted."""
    line = '{"id":%d,"text":"hi","created_at":"Wed Mar 04 05:06:07 +0000 2026","user":{"id":3,"lang":"en"}}'
    as_feed = lambda rows: spark.createDataFrame(rows, "file string, line_no long, line string")
    target = f"{scratch_dir}/strict"
    feed.ingest_direct(as_feed([("a.json", 1, line % 1), ("a.txt", 1, "{broken")]), target)
    second = feed.ingest_direct(as_feed([("a.json", 1, line % 2)]), target)
    assert {r.row_id for r in second.collect()} == {"2"}
    with pytest.raises(Exception, match="malformed feed line a.json:2"):
        feed.ingest_direct(as_feed([("a.json", 1, line % 3), ("a.json", 2, "{broken")]), target)
    assert {r.row_id for r in read_published(spark, target).collect()} == {"2"}


def test_split_points_of_a_small_feed_sample_all_of_it(spark):
    found = feed.post_split_points(spark, parity.data_dir("sf0.001")).collect()
    assert [r.ordinal for r in found] == list(range(1, 10)) and sorted(r.split for r in found) == [r.split for r in found]


def test_every_centre_is_the_mean_of_its_points(spark, sf001):
    centres = models.kmeans_post_locations(spark, sf001).orderBy("cluster").collect()
    points = [(r.lat, r.lon) for r in located_posts(spark, sf001).collect()]
    own = [[] for _ in centres]
    for p in points:
        own[min(range(len(centres)), key=lambda i: (p[0] - centres[i].lat) ** 2 + (p[1] - centres[i].lon) ** 2)].append(p)
    for c, mine in zip(centres, own):
        assert c.n == len(mine) and abs(sum(p[0] for p in mine) / c.n - c.lat) < 1e-3 > abs(sum(p[1] for p in mine) / c.n - c.lon)
    cost = models.kmeans_cost(spark, sf001).first()
    expected = sum((p[0] - c.lat) ** 2 + (p[1] - c.lon) ** 2 for c, mine in zip(centres, own) for p in mine)
    assert cost.k == len(centres) and abs(cost.wssse - expected) < 1e-6 * expected
