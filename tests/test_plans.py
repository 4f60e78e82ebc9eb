"""Physical-plan checks: filters reach the scans, lookups broadcast, no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from tessella.operators import geo, relational
from tessella.plans import counters, feed, graph, post_cells, ratings, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geo_search_pushes_the_key_range(spark, sf001):
    index = spark.read.parquet(post_cells.write_geo_index(spark, sf001))
    plan = plan_text(geo.box_hits(index, geo.Box(38.0, -78.0, 40.0, -76.0)))
    assert "GreaterThanOrEqual(z,1120820000000000)" in plan and "LessThanOrEqual(z,1130040000000000)" in plan


def test_range_scan_pushes_row_bounds(spark, sf001):
    plan = plan_text(post_cells.scan_post_range(spark, sf001, "16", "17"))
    assert "GreaterThanOrEqual(row_id,16)" in plan and "LessThanOrEqual(row_id,17)" in plan


def test_cell_column_fetch_prunes_columns_and_pushes_keys(spark, sf001):
    plan = plan_text(post_cells.post_terms(spark, sf001))
    assert "EqualTo(family,tweet)" in plan and "EqualTo(qualifier,text)" in plan


def test_lookup_join_broadcasts_checked_table(spark, sf001):
    plan = plan_text(text.visit_page_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_version_resolution_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_text(post_cells.latest_post_cells(spark, sf001))
    assert "partial_max(struct(version" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, r: feed.english_post_search(s, r),
        lambda s, r: post_cells.search_terms_in_box(s, r),
        lambda s, r: counters.sum_counters(s, r),
        lambda s, r: ratings.title_gender_rating(s, r),
        lambda s, r: text.word_count_folded(s, r),
        lambda s, r: graph.follower_triangles(s, r),
        lambda s, r: graph.social_graph_report(s, r),
    ],
)
def test_no_python_evaluation(spark, sf001, build):
    plan = plan_text(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
