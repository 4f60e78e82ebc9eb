"""Jobs over the raw post feed ``post_json``: reading, filtering, ingesting and searching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import search
from tessella.operators.cells import live_cells
from tessella.operators.sampling import split_points
from tessella.plans.common import load, out_path, report
from tessella.plans import sql_fragments as _q
from tessella.session import cut_lineage
from tessella.sources import feed as fd
from tessella.sources.store import bulk_load, publish, read_published

DEFAULT_TERMS = ("with", "from")


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flattened posts: one row per distinct status id of the ``*.json`` feed files."""
    return fd.read_posts(load(spark, root, "post_json"))


def english_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose author's language is exactly ``en``."""
    return fd.posts_in_language(read_posts(spark, root), "en")


def quarantine_bad_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line, of any file, that is not valid JSON, with its file and line number."""
    return fd.rejected_lines(load(spark, root, "post_json"))


def english_post_search(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Which English posts in the raw feed mention any of these words?

    Reads the feed, keeps English statuses, writes their term index as a table and
    answers from the index: ``(id, screenname, text)``.
    """
    search.query_terms(terms)
    # The feed is parsed once: the English posts are stored, then indexed and searched.
    kept = english_posts(spark, root).select(F.col("id").cast("string").alias("id"), "screenname", "text")
    posts = spark.read.parquet(publish(kept, out_path(spark, root, "english_posts")))
    index_path = out_path(spark, root, "english_term_index")
    publish(
        search.term_postings(posts),
        index_path,
        range_partition=(None, ["term", "id"]),
        sort_within=["term", "id"],
    )
    index = read_published(spark, index_path)
    return search.search_any(index, posts, terms)


def _english_cells(feed: DataFrame, *, strict: bool, suffix: str | None) -> DataFrame:
    posts = fd.posts_in_language(fd.read_posts(feed, strict=strict, suffix=suffix), "en")
    return fd.posts_to_cells(posts)


def ingest_direct(feed: DataFrame, target: str) -> DataFrame:
    """Strict ingest of the ``*.json`` files of ``feed`` into the posts cell table ``target``, replaced whole.

    Any malformed line fails the job before the new table version is committed, so the
    previous table stays current. Reports the number of distinct English posts written.
    """
    path = publish(_english_cells(feed, strict=True, suffix=".json"), target)
    stored = feed.sparkSession.read.parquet(path)
    report("ingest_posts_direct", table=path, posts=stored.select("row_id").distinct().count())
    return stored.select("row_id", "family", "qualifier", "value")


def bulk_load_ranges(spark: SparkSession, root: str, rate: float | None = None, n: int = 10, seed: int = 42) -> DataFrame:
    """Per key-range file group of the bulk-loaded posts table: lowest and highest row id and cells.

    Runs the bulk load, then reads back the stored table with the file each cell lives in,
    so disjoint, ordered ranges and their balance can be checked.
    """
    ingest_posts_bulk(spark, root, rate, n, seed)
    stored = read_published(spark, out_path(spark, root, "posts_bulk"))
    return (
        stored.groupBy(F.col("range").cast("string").alias("part"))
        .agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"), F.count("*").alias("n_cells"))
        .orderBy("first_row")
    )


def ingest_posts_bulk(
    spark: SparkSession, root: str, rate: float | None = None, n: int = 10, seed: int = 42
) -> DataFrame:
    """Tolerant bulk load: quarantine bad lines, then write sorted, disjoint row-id ranges.

    Split points come from a sample of status ids (``post_split_points``); each output
    file holds one key range sorted by the full cell key. A small feed gives a small sample
    and so fewer ranges.
    """
    feed = load(spark, root, "post_json")
    rejects_path = publish(fd.rejected_lines(feed), out_path(spark, root, "posts_rejects"))
    cells = _english_cells(feed, strict=False, suffix=None)
    statuses = fd.parse_statuses(feed)
    splits = [r.split for r in _status_splits(statuses, rate, n, seed, least=0).orderBy("ordinal").collect()]
    path = bulk_load(cells, out_path(spark, root, "posts_bulk"), splits)
    stored = spark.read.parquet(path)
    report(
        "ingest_posts_bulk",
        table=path,
        posts=stored.select("row_id").distinct().count(),
        rejects=spark.read.parquet(rejects_path).count(),
    )
    return stored.select("row_id", "family", "qualifier", "value")


def post_split_points(spark: SparkSession, root: str, rate: float | None = None, n: int = 10, seed: int = 42) -> DataFrame:
    """``n - 1`` row-id split points from a sample of all feed status ids (language ignored).

    By default one id in a hundred is sampled, but a thousand of them where there are as many.
    """
    statuses = fd.parse_statuses(load(spark, root, "post_json"), strict=False)
    return _status_splits(statuses, rate, n, seed)


def _status_splits(statuses: DataFrame, rate: float | None, n: int, seed: int, least: int | None = None) -> DataFrame:
    # Every status line is one draw, so repeated ids are sampled independently.
    ids = statuses.select("file", "line_no", F.col("s.id").cast("string").alias("row_id"))
    if rate is None:
        ids = cut_lineage(ids)  # counted and sampled, but parsed once
        rate = min(1.0, max(0.01, 1000 / max(ids.count(), 1)))
    return split_points(ids, "row_id", rate, n, seed, sample_columns=["file", "line_no"], least=least)


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------

READ_POSTS_SQL = _q.posts(json_files_only=True)

ENGLISH_POSTS_SQL = "SELECT * FROM (" + READ_POSTS_SQL + ") p WHERE user_lang = 'en'"

QUARANTINE_BAD_POSTS_SQL = "SELECT file, line_no, line FROM post_json WHERE NOT coalesce(json_valid(line), false)"

ENGLISH_POST_SEARCH_SQL = (
    "SELECT CAST(id AS VARCHAR) AS id, screenname, text FROM (" + ENGLISH_POSTS_SQL + ") p"
    " WHERE CAST(id AS VARCHAR) IN (SELECT id FROM ("
    + _q.terms("SELECT CAST(id AS VARCHAR) AS id, text FROM (" + ENGLISH_POSTS_SQL + ") e")
    + ") t WHERE term IN ('with', 'from'))"
)

STREAM_TERM_INDEX_SQL = (
    "SELECT term, id FROM ("
    + _q.terms("SELECT CAST(id AS VARCHAR) AS id, text FROM (" + ENGLISH_POSTS_SQL + ") e")
    + ") t"
)

STREAM_DAILY_HASHTAGS_SQL = (
    "SELECT day, rank, hashtag, n_posts FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS rank"
    " FROM (SELECT CAST(p.created_at AS DATE) AS day, t.term AS hashtag, count(*) AS n_posts FROM (" + STREAM_TERM_INDEX_SQL + ") t"
    " JOIN (" + ENGLISH_POSTS_SQL + ") p ON CAST(p.id AS VARCHAR) = t.id"
    " WHERE starts_with(t.term, '#') AND p.created_at IS NOT NULL GROUP BY 1, 2) c) r WHERE rank <= 10"
)
