"""Jobs that bring the stored posts, their term index and their page directory up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.operators import search
from tessella.plans.common import load, out_path
from tessella.plans.post_cells import index_path, live_post_cells, live_texts, term_index
from tessella.plans import sql_fragments as _q
from tessella.session import cut_lineage
from tessella.sources import feed as fd
from tessella.sources.store import publish, read_published

CELL = ["row_id", "family", "qualifier", "value"]


def sync_posts(stored: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Apply ``feed`` to the live cells ``stored``, publish the new table at ``target`` and report the changes.

    English posts of the feed replace stored ones whole; posts that a delete notice names are
    removed or never added. One row per post concerned: ``row_id, change, n_cells`` with change
    ``added``, ``changed``, ``unchanged`` or ``deleted``.
    """
    stored = stored.select(CELL)
    named = cut_lineage(fd.deleted_posts(feed))
    arriving = fd.posts_to_cells(fd.posts_in_language(fd.read_posts(feed)))
    arriving = cut_lineage(arriving.select(CELL).join(named, "row_id", "left_anti"))
    both = stored.withColumns({"old": F.lit(1), "new": F.lit(0)}).union(arriving.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    by_cell = both.groupBy(CELL).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    by_post = by_cell.groupBy("row_id").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.count_if(F.col("old") != F.col("new")).alias("differ"))
    change = (
        F.when(F.col("named"), "deleted")
        .when(F.col("new") == 0, None)
        .when(F.col("old") == 0, "added")
        .when(F.col("differ") > 0, "changed")
        .otherwise("unchanged")
    )
    marked = by_post.join(named.withColumn("named", F.lit(True)), "row_id", "left").select("row_id", change.alias("change"), F.col("new").cast("int").alias("n_cells"))
    changes = cut_lineage(marked.where("change is not null"))
    kept = stored.join(changes, "row_id", "left_anti")
    publish(kept.union(arriving), target, range_partition=(None, CELL[:3]), sort_within=CELL[:3])
    return changes


def synced_posts_path(spark: SparkSession, root: str) -> str:
    """Where the posts table is kept after the feed was applied to it."""
    return out_path(spark, root, "posts_synced")


def sync_posts_with_feed(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed to the stored posts and report what happened to each post it concerns."""
    return sync_posts(live_post_cells(spark, root), load(spark, root, "post_json"), synced_posts_path(spark, root))


def update_term_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings ``term, id, change`` that the term index gains or loses as the feed is applied to the posts.

    They are stored beside the index and searches read both (``updated_term_index``), so only
    the posts that were added, edited or deleted are split into terms.
    """
    touched = sync_posts_with_feed(spark, root).where("change <> 'unchanged'").select(F.col("row_id").alias("id"))
    after = read_published(spark, synced_posts_path(spark, root)).where("family = 'tweet' and qualifier = 'text'")
    after = after.select(F.col("row_id").alias("id"), F.col("value").alias("text"))
    changes = search.posting_changes(*[texts.join(touched, "id", "left_semi") for texts in (live_texts(spark, root), after)])
    return spark.read.parquet(publish(changes, index_path(spark, root, "term_index_changes"), range_partition=(None, ["term", "id"]), sort_within=["term", "id"]))


def updated_term_index(spark: SparkSession, root: str) -> DataFrame:
    """The term index with the stored changes applied, for searches over the synced posts."""
    return search.changed_index(term_index(spark, root), read_published(spark, index_path(spark, root, "term_index_changes")))


def post_page_directory(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Pages of ``n`` posts in key order: ``page, first_row_id, last_row_id, n_posts``.

    The texts are stored in files of disjoint key ranges. A post's place is the number of posts
    in earlier files plus its place in its own file, so no task sorts or counts the whole table.
    """
    texts = live_texts(spark, root).withColumnRenamed("id", "row_id")
    stored = publish(texts, index_path(spark, root, "post_texts"), range_partition=(None, ["row_id"]), sort_within=["row_id"])
    rows = spark.read.parquet(stored).select("row_id", F.col("_metadata.file_path").alias("file"))
    files = cut_lineage(rows.groupBy("file").agg(F.min("row_id").alias("first"), F.count("*").alias("posts")))
    earlier = F.sum("posts").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    place = F.row_number().over(Window.partitionBy("file").orderBy("row_id")) + F.coalesce("before", F.lit(0))
    placed = rows.join(files.select("file", earlier.alias("before")), "file").select("row_id", F.ceil(place / n).alias("page"))
    pages = placed.groupBy("page").agg(F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), F.count("*").cast("int").alias("n_posts"))
    return spark.read.parquet(publish(pages, index_path(spark, root, f"post_pages_{n}"), range_partition=(None, ["page"]), sort_within=["page"]))


def open_post_page(spark: SparkSession, root: str, page: int, n: int = 10) -> DataFrame:
    """``row_id, text`` of one page of the stored directory; only files that hold its key range are read."""
    ends = read_published(spark, index_path(spark, root, f"post_pages_{n}")).where(F.col("page") == page).first()
    texts = read_published(spark, index_path(spark, root, "post_texts"))
    inside = F.col("row_id").between(ends.first_row_id, ends.last_row_id) if ends else F.lit(False)
    return texts.where(inside).orderBy("row_id")


# ---------------------------------------------------------------------------
# SQL stating the page directory (DuckDB dialect, over views named after the tables); the
# tests compare the job with it.
# ---------------------------------------------------------------------------

POST_PAGE_DIRECTORY_SQL = (
    "SELECT page, min(row_id) AS first_row_id, max(row_id) AS last_row_id, CAST(count(*) AS INTEGER) AS n_posts"
    " FROM (SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // 10 + 1 AS page FROM ("
    + _q.LIVE_CELLS.format(table="tweet_cells")
    + ") lc WHERE family = 'tweet' AND qualifier = 'text') p GROUP BY page"
)
