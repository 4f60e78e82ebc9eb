"""Every job that has SQL beside it stating its result must return the same rows as that SQL (run in DuckDB)."""

import inspect

import pytest

import parity
from tessella.plans import counters, feed, graph, models, movie_cells, post_cells, ratings, text

MODULES = [post_cells, feed, counters, ratings, text, graph, models, movie_cells]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    root = parity.data_dir(request.param)
    movie_cells.store_movie_cells(request.getfixturevalue("spark"), root)
    return root, parity.duck(root)


def test_five_star_report_from_delimited_files(spark, scratch_dir):
    from tessella.sources.text import write_delimited

    root = parity.data_dir("sf0.01")
    m, r = f"{scratch_dir}/movies-dl", f"{scratch_dir}/ratings-dl"
    write_delimited(spark.read.parquet(f"{root}/movies.parquet"), m, "::")
    write_delimited(spark.read.parquet(f"{root}/ratings.parquet"), r, "::")
    got = parity.spark_rows(ratings.five_star_report_from_files(spark, m, r))
    want = parity.duck_rows(parity.duck(root), ratings.FIVE_STAR_REPORT_SQL)
    assert got == want, parity.diff(got, want)
