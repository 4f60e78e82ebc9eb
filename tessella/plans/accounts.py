"""Jobs that join the follower graph with what the posts and counters tables know about accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.operators import cells as K
from tessella.plans.common import load
from tessella.plans.counters import SUM_COUNTERS_SQL, sum_counters
from tessella.plans.graph import follow_graph
from tessella.plans.post_cells import post_cells
from tessella.plans import sql_fragments as _q

STORED_TIME = r"^\w{3} (\w{3} \d{2} \d{2}:\d{2}:\d{2}) (UTC|EST|EDT) (\d{4})$"


def stored_time(text: Column) -> Column:
    """The instant of a stored post time such as ``Wed Mar 04 05:06:07 UTC 2026``; null if it is none."""
    part = lambda i: F.regexp_extract(text, STORED_TIME, i)
    offset = F.when(part(2) == "EST", "-0500").when(part(2) == "EDT", "-0400").otherwise("+0000")
    return F.try_to_timestamp(F.concat_ws(" ", part(1), offset, part(3)), F.lit("MMM dd HH:mm:ss Z yyyy"))


def account_reach_report(spark: SparkSession, root: str) -> DataFrame:
    """``id, screen_name, followers, n_posts, likes, views`` of every vertex of the follower graph.

    The name is the one on the account's newest post, or else the listed one. What is not known is 0.
    """
    g = follow_graph(spark, root)
    user = K.live_cells(K.fetch_columns_cells(post_cells(spark, root), [("user", "id"), ("user", "screenname")]))
    authors = user.where("qualifier = 'id'").select("row_id", F.col("value").alias("author"))
    names = user.where("qualifier = 'screenname'").select("row_id", F.struct("version", "row_id", "value").alias("name"))
    posts = authors.join(names, "row_id", "left").groupBy("author").agg(F.count("*").alias("n_posts"), F.max("name").alias("newest"))
    followers = g.edges.where("src <> dst").select("src", "dst").distinct().groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("followers"))
    total = lambda name: F.max(F.when(F.col("qualifier") == name, F.col("total").cast("long"))).alias(name)
    counters = sum_counters(spark, root).where("family = 'count' and startswith(row_id, 'acct:')")
    counters = counters.groupBy(F.substring("row_id", 6, 1 << 20).alias("author")).agg(total("likes"), total("views"))
    known = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        g.vertices.select("id", "screen_name", F.col("id").cast("string").alias("author"))
        .join(posts, "author", "left")
        .join(counters, "author", "left")
        .join(followers, "id", "left")
        .select("id", F.coalesce("newest.value", "screen_name").alias("screen_name"), *map(known, ("followers", "n_posts", "likes", "views")))
    )


def home_timelines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` newest posts of everyone an account follows: ``account_id, rank, post_id, author_id, created_at, text``.

    No timeline can show more than ``k`` posts of one author, so older ones are left out before
    posts meet followers, and a busy author with many followers sends each of them ``k`` rows at most.
    """
    fields = {"text": ("tweet", "text"), "created_at": ("tweet", "created_at"), "author": ("user", "id")}
    live = K.live_cells(K.fetch_columns_cells(post_cells(spark, root), list(fields.values())))
    posts = K.cells_to_records(live, fields).withColumn("created_at", stored_time(F.col("created_at"))).dropna()
    newest = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("created_at"), F.desc("id")))
    recent = posts.withColumn("rank", newest("author")).where(F.col("rank") <= k).drop("rank")
    follows = load(spark, root, "follows").where("src <> dst").select("src", "dst").distinct()
    seen = follows.withColumn("author", F.col("dst").cast("string")).join(recent, "author")
    return seen.withColumn("rank", newest("src")).where(F.col("rank") <= k).select(
        F.col("src").alias("account_id"), "rank", F.col("id").alias("post_id"), F.col("dst").alias("author_id"), "created_at", "text"
    )


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------

_LIVE = "live AS (" + _q.LIVE_CELLS.format(table="tweet_cells") + ")"

ACCOUNT_REACH_REPORT_SQL = (
    "WITH " + _LIVE + ", v AS (SELECT account_id AS id FROM accounts UNION SELECT src FROM follows UNION SELECT dst FROM follows),"
    " p AS (SELECT a.row_id, a.value AS author, n.version, n.value AS name FROM live a LEFT JOIN live n"
    "  ON n.row_id = a.row_id AND n.family = 'user' AND n.qualifier = 'screenname' WHERE a.family = 'user' AND a.qualifier = 'id'),"
    " c AS (SELECT * FROM (" + SUM_COUNTERS_SQL + ") t WHERE family = 'count')"
    " SELECT v.id, coalesce((SELECT name FROM p WHERE author = CAST(v.id AS VARCHAR) AND name IS NOT NULL ORDER BY version DESC, row_id DESC LIMIT 1),"
    "  (SELECT any_value(screen_name) FROM accounts WHERE account_id = v.id)) AS screen_name,"
    " (SELECT count(DISTINCT src) FROM follows WHERE dst = v.id AND src <> v.id) AS followers,"
    " (SELECT count(*) FROM p WHERE author = CAST(v.id AS VARCHAR)) AS n_posts,"
    " coalesce((SELECT CAST(any_value(total) AS BIGINT) FROM c WHERE row_id = 'acct:' || v.id AND qualifier = 'likes'), 0) AS likes,"
    " coalesce((SELECT CAST(any_value(total) AS BIGINT) FROM c WHERE row_id = 'acct:' || v.id AND qualifier = 'views'), 0) AS views FROM v"
)

HOME_TIMELINES_SQL = (
    "WITH " + _LIVE + ", p AS (SELECT t.row_id, t.value AS text, u.value AS author,"
    " try_strptime(substr(c.value, 5, 15) || substr(c.value, 24), '%b %d %H:%M:%S %Y')"
    "  + to_hours(CASE substr(c.value, 21, 3) WHEN 'EST' THEN 5 WHEN 'EDT' THEN 4 ELSE 0 END) AS created_at"
    " FROM live t JOIN live u ON u.row_id = t.row_id AND u.family = 'user' AND u.qualifier = 'id'"
    " JOIN live c ON c.row_id = t.row_id AND c.family = 'tweet' AND c.qualifier = 'created_at'"
    " WHERE t.family = 'tweet' AND t.qualifier = 'text' AND substr(c.value, 21, 3) IN ('UTC', 'EST', 'EDT')),"
    " s AS (SELECT f.src, row_number() OVER (PARTITION BY f.src ORDER BY p.created_at DESC, p.row_id DESC) AS rank, p.row_id, f.dst, p.created_at, p.text"
    "  FROM (SELECT DISTINCT src, dst FROM follows WHERE src <> dst) f JOIN p ON p.author = CAST(f.dst AS VARCHAR) WHERE p.created_at IS NOT NULL)"
    " SELECT src AS account_id, rank, row_id AS post_id, dst AS author_id, created_at, text FROM s WHERE rank <= 10"
)
