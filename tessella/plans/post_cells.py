"""Jobs over the stored posts cell table ``tweet_cells``: state, lookups, indexes and search."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import cells as K
from tessella.operators import geo, search
from tessella.plans.common import load, out_path
from tessella.plans import sql_fragments as _q
from tessella.sources.feed import feed_files, parse_statuses
from tessella.sources.store import TableMissing, publish, read_published, source_print

DEFAULT_TERMS = ("with", "from")
DEFAULT_BOX = (38.0, -78.0, 40.0, -76.0)

# Stored columns of a post: output name -> (family, qualifier).
POST_FIELDS = {
    "text": ("tweet", "text"),
    "created_at": ("tweet", "created_at"),
    "lat": ("tweet", "lat"),
    "lon": ("tweet", "lon"),
    "user_id": ("user", "id"),
    "screenname": ("user", "screenname"),
    "lang": ("user", "lang"),
}


def post_cells(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tweet_cells")


def live_post_cells(spark: SparkSession, root: str, by_row: bool = False) -> DataFrame:
    """Live cells of the posts table; ``by_row`` partitions by post id for per-post steps."""
    return K.live_cells(post_cells(spark, root), by_row=by_row)


def latest_post_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the posts table: newest version per key, deleted keys removed."""
    return live_post_cells(spark, root)


def posts_from_cells(spark: SparkSession, root: str) -> DataFrame:
    """One wide record per post with a column per stored field (null where absent)."""
    return K.cells_to_records(live_post_cells(spark, root), POST_FIELDS)


def lookup_post_rows(spark: SparkSession, root: str, keys: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """All live cells of a set of row ids.

    By default the keys are the ids of the statuses in the incoming feed, which
    fetches the stored state of every post that is being ingested again.
    """
    if keys is None:
        statuses = parse_statuses(feed_files(load(spark, root, "post_json")))
        keys = statuses.select(F.col("s.id").cast("string").alias("row_id"))
    hits = K.lookup_rows(post_cells(spark, root), keys)
    return K.live_cells(hits).select("row_id", "family", "qualifier", "value")


def scan_post_range(spark: SparkSession, root: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Live cells of the rows in ``[lo, hi]`` (binary string order), in key order."""
    rows = K.scan_range(post_cells(spark, root), lo, hi)
    return K.live_cells(rows).select("row_id", "family", "qualifier", "value").orderBy("row_id", "family", "qualifier")


def posts_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: live cells and distinct live rows of the posts table."""
    return live_post_cells(spark, root).agg(
        F.count("*").alias("n_cells"), F.count_distinct("row_id").alias("n_rows")
    )


def post_texts_page(spark: SparkSession, root: str, offset: int = 0, n: int = 10) -> DataFrame:
    """A page of the live text column in row-id order: skip ``offset`` rows, return ``n``."""
    texts = K.live_cells(K.fetch_column_cells(post_cells(spark, root), "tweet", "text"))
    page = K.take_cells(texts, ["row_id"], n, offset)
    return page.select("row_id", F.col("value").alias("text"))


def enumerate_post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one live cell per row: its first in (family, qualifier) order."""
    return K.first_cell_per_row(live_post_cells(spark, root))


def live_texts(spark: SparkSession, root: str) -> DataFrame:
    """``(id, text)`` of every live tweet/text cell."""
    texts = K.live_cells(K.fetch_column_cells(post_cells(spark, root), "tweet", "text"))
    return texts.select(F.col("row_id").alias("id"), F.col("value").alias("text"))


def post_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(id, term)`` occurrences of the live post texts."""
    return search.term_postings(live_texts(spark, root)).select("id", "term")


def index_path(spark: SparkSession, root: str, name: str) -> str:
    """Where an index of the posts table as it is now is kept; a changed table has another place."""
    return out_path(spark, root, f"{name}-{source_print(spark, f'{root}/tweet_cells.parquet')}")


def current_index(spark: SparkSession, root: str, name: str, write) -> DataFrame:
    """The stored index of the current posts table; built by ``write`` only if there is none."""
    try:
        return read_published(spark, index_path(spark, root, name))
    except TableMissing:
        return spark.read.parquet(write(spark, root))


def write_term_index(spark: SparkSession, root: str) -> str:
    """Build the inverted index of the posts table and publish it; return its folder."""
    postings = search.term_postings(live_texts(spark, root))
    return publish(
        postings,
        index_path(spark, root, "term_index"),
        range_partition=(None, ["term", "id"]),
        sort_within=["term", "id"],
    )


def build_term_index(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and return the term index: one ``(term, id)`` posting per distinct term and post."""
    return spark.read.parquet(write_term_index(spark, root))


def term_index(spark: SparkSession, root: str) -> DataFrame:
    """The term index of the current posts table, built on first use."""
    return current_index(spark, root, "term_index", write_term_index)


def term_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of posts containing each term."""
    return search.term_frequencies(term_index(spark, root))


def search_records(spark: SparkSession, root: str, hits: DataFrame) -> DataFrame:
    """``(id, screenname, text)`` of the hit posts, resolving only the hit rows' cells."""
    wanted = K.fetch_columns_cells(post_cells(spark, root), [("tweet", "text"), ("user", "screenname")])
    hit_cells = wanted.join(hits.select(F.col("id").alias("row_id")).distinct(), "row_id", "left_semi")
    records = K.cells_to_records(
        K.live_cells(hit_cells), {"screenname": ("user", "screenname"), "text": ("tweet", "text")}
    )
    return records.where(F.col("text").isNotNull()).select("id", "screenname", "text")


def search_any_terms(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Posts with at least one of the terms, found through the term index."""
    hits = search.hits_any(term_index(spark, root), terms)
    return search_records(spark, root, hits)


def account_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Which posts mention which accounts: one search of the stored term index for all accounts."""
    names = load(spark, root, "accounts").select(
        F.col("account_id").cast("long"),
        F.concat(F.lit("@"), F.translate("screen_name", ascii_uppercase, ascii_lowercase)).alias("term"),
    )
    hits = names.distinct().join(term_index(spark, root), "term").select("account_id", "id").distinct()
    return hits.join(search_records(spark, root, hits), "id").select(
        "account_id", F.col("id").alias("post_id"), F.col("screenname").alias("author"), "text"
    )


def write_sharded_index(spark: SparkSession, root: str, shards: int = 10) -> str:
    postings = search.sharded_postings(live_texts(spark, root), shards)
    # Range-partitioned by (shard, term, id) over all tasks: each shard folder receives
    # files holding disjoint, sorted term ranges, however large a shard is.
    return publish(
        postings,
        index_path(spark, root, "sharded_index"),
        range_partition=(None, ["shard", "term", "id"]),
        partition_by=["shard"],
        sort_within=["shard", "term", "id"],
    )


def build_sharded_index(spark: SparkSession, root: str, shards: int = 10) -> DataFrame:
    """Build and store a document-partitioned index: ``(shard, term, id)``, stored by shard."""
    return spark.read.parquet(write_sharded_index(spark, root, shards)).select(
        F.col("shard").cast("int"), "term", "id"
    )


def search_all_terms(spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Posts containing every term, intersecting postings within shards."""
    hits = search.hits_all(current_index(spark, root, "sharded_index", write_sharded_index), terms)
    return search_records(spark, root, hits)


def located_posts(spark: SparkSession, root: str) -> DataFrame:
    """``(id, lat, lon)`` of posts with both coordinates live and in range."""
    coords = K.fetch_columns_cells(post_cells(spark, root), [("tweet", "lat"), ("tweet", "lon")])
    return geo.located_records(K.live_cells(coords))


def write_geo_index(spark: SparkSession, root: str) -> str:
    return publish(
        geo.geo_keys(located_posts(spark, root)),
        index_path(spark, root, "geo_index"),
        range_partition=(None, ["z"]),
        sort_within=["z", "id"],
    )


def build_geo_index(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the Z-order index ``(z, id)`` of the located posts, sorted by key."""
    return spark.read.parquet(write_geo_index(spark, root))


def geo_index(spark: SparkSession, root: str) -> DataFrame:
    """The Z-order index of the current posts table, built on first use."""
    return current_index(spark, root, "geo_index", write_geo_index)


def _box(box: Sequence[float]) -> geo.Box:
    return geo.Box(*box)


def search_geo_box(spark: SparkSession, root: str, box: Sequence[float] = DEFAULT_BOX) -> DataFrame:
    """Posts inside an inclusive box, found through the Z-order index, with stored coordinates."""
    b = _box(box)
    hits = geo.box_hits(geo_index(spark, root), b)
    return _located_records(spark, root, hits)


def _located_records(spark: SparkSession, root: str, hits: DataFrame) -> DataFrame:
    wanted = K.fetch_columns_cells(
        post_cells(spark, root), [("tweet", "text"), ("user", "screenname"), ("tweet", "lat"), ("tweet", "lon")]
    )
    hit_cells = wanted.join(hits.select(F.col("id").alias("row_id")).distinct(), "row_id", "left_semi")
    fields = {k: POST_FIELDS[k] for k in ("screenname", "lat", "lon", "text")}
    records = K.cells_to_records(K.live_cells(hit_cells), fields)
    return records.select(
        "id", "screenname", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), "text"
    )


def geo_box_scan_stats(spark: SparkSession, root: str, box: Sequence[float] = DEFAULT_BOX) -> DataFrame:
    """One row: Z-range candidates read, kept inside the box and discarded."""
    return geo.box_scan_stats(geo_index(spark, root), _box(box))


def search_geo_box_ranges(spark: SparkSession, root: str, box: Sequence[float] = DEFAULT_BOX, digits: int = 8) -> DataFrame:
    """One row: index entries that a box search reads by one key range and by several tight ones.

    The posts are found through the tight ranges and stored, with the columns of ``search_geo_box``.
    """
    b, index = _box(box), geo_index(spark, root)
    tight = geo.in_ranges(F.col("z"), geo.tight_ranges(b, digits))
    publish(_located_records(spark, root, geo.box_hits(index.where(tight), b)), out_path(spark, root, "geo_box_posts"))
    counts = geo.box_candidates(index, b).agg(
        F.count("*").alias("n_single"), F.count_if(tight).alias("n_tight"), F.count_if(tight & F.col("inside")).alias("n_kept")
    )
    return counts.withColumn("n_saved", F.col("n_single") - F.col("n_tight"))


def search_terms_in_box(
    spark: SparkSession, root: str, terms: Sequence[str] = DEFAULT_TERMS, box: Sequence[float] = DEFAULT_BOX
) -> DataFrame:
    """Posts that mention any of the terms and lie inside the box."""
    text_hits = search.hits_any(term_index(spark, root), terms)
    box_ids = geo.box_hits(geo_index(spark, root), _box(box))
    both = text_hits.join(box_ids, "id", "inner")
    return _located_records(spark, root, both)


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------

LATEST_POST_CELLS_SQL = _q.live_cells("tweet_cells")

POSTS_FROM_CELLS_SQL = (
    "SELECT row_id AS id,"
    " max(CASE WHEN family = 'tweet' AND qualifier = 'text' THEN value END) AS text,"
    " max(CASE WHEN family = 'tweet' AND qualifier = 'created_at' THEN value END) AS created_at,"
    " max(CASE WHEN family = 'tweet' AND qualifier = 'lat' THEN value END) AS lat,"
    " max(CASE WHEN family = 'tweet' AND qualifier = 'lon' THEN value END) AS lon,"
    " max(CASE WHEN family = 'user' AND qualifier = 'id' THEN value END) AS user_id,"
    " max(CASE WHEN family = 'user' AND qualifier = 'screenname' THEN value END) AS screenname,"
    " max(CASE WHEN family = 'user' AND qualifier = 'lang' THEN value END) AS lang"
    " FROM (" + _q.live_cells("tweet_cells") + ") lc GROUP BY row_id"
)

SCAN_POST_RANGE_SQL = (
    "SELECT row_id, family, qualifier, value FROM (" + _q.live_cells("tweet_cells") + ") lc"
    " ORDER BY row_id, family, qualifier"
)

POSTS_TABLE_COUNTS_SQL = (
    "SELECT count(*) AS n_cells, count(DISTINCT row_id) AS n_rows FROM (" + _q.live_cells("tweet_cells") + ") lc"
)

POST_TEXTS_PAGE_SQL = (
    "SELECT row_id, value AS text FROM (" + _q.live_cells("tweet_cells") + ") lc"
    " WHERE family = 'tweet' AND qualifier = 'text' ORDER BY row_id LIMIT 10 OFFSET 0"
)

ENUMERATE_POST_ROWS_SQL = (
    "SELECT row_id, family, qualifier, version, value FROM ("
    " SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY family, qualifier) AS k"
    " FROM (" + _q.live_cells("tweet_cells") + ") lc) f WHERE k = 1"
)

LOOKUP_POST_ROWS_SQL = (
    "SELECT row_id, family, qualifier, value FROM (" + _q.live_cells("tweet_cells") + ") lc"
    " WHERE row_id IN (SELECT CAST(CAST(json_extract(line, '$.id') AS BIGINT) AS VARCHAR) FROM post_json"
    " WHERE file LIKE '%.json' AND json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.id') NOT IN ('NULL')"
    " AND json_type(line, '$.text') NOT IN ('NULL') AND json_type(line, '$.user') NOT IN ('NULL')"
    " AND json_extract(line, '$.delete') IS NULL AND json_extract(line, '$.limit') IS NULL)"
)

POST_TERMS_SQL = _q.terms(_q.live_texts())

BUILD_TERM_INDEX_SQL = "SELECT term, id FROM (" + POST_TERMS_SQL + ") t"

TERM_POST_COUNTS_SQL = "SELECT term, count(*) AS n_posts FROM (" + POST_TERMS_SQL + ") t GROUP BY term"

_RECORDS = (
    "SELECT row_id AS id,"
    " max(CASE WHEN family = 'user' AND qualifier = 'screenname' THEN value END) AS screenname,"
    " max(CASE WHEN family = 'tweet' AND qualifier = 'text' THEN value END) AS text,"
    " TRY_CAST(max(CASE WHEN family = 'tweet' AND qualifier = 'lat' THEN value END) AS DOUBLE) AS lat,"
    " TRY_CAST(max(CASE WHEN family = 'tweet' AND qualifier = 'lon' THEN value END) AS DOUBLE) AS lon"
    " FROM (" + _q.live_cells("tweet_cells") + ") lc GROUP BY row_id"
)

SEARCH_ANY_TERMS_SQL = (
    "SELECT id, screenname, text FROM (" + _RECORDS + ") r WHERE id IN"
    " (SELECT id FROM (" + POST_TERMS_SQL + ") t WHERE term IN ('with', 'from'))"
)

ACCOUNT_MENTIONS_SQL = (
    "SELECT DISTINCT a.account_id, r.id AS post_id, r.screenname AS author, r.text FROM accounts a"
    " JOIN (" + POST_TERMS_SQL + ") t ON t.term = '@' || translate(a.screen_name, '"
    + ascii_uppercase + "', '" + ascii_lowercase + "')"
    " JOIN (" + _RECORDS + ") r ON r.id = t.id"
)

SEARCH_ALL_TERMS_SQL = (
    "SELECT id, screenname, text FROM (" + _RECORDS + ") r WHERE id IN"
    " (SELECT id FROM (" + POST_TERMS_SQL + ") t WHERE term IN ('with', 'from')"
    " GROUP BY id HAVING count(DISTINCT term) = 2)"
)

LOCATED_POSTS_SQL = _q.located()

BUILD_GEO_INDEX_SQL = "SELECT " + _q.z_key("lat", "lon") + " AS z, id FROM (" + _q.located() + ") p"

_DLAT, _DLON = _q.z_decode("z")
_CANDIDATES = (
    "SELECT id, z, (" + _DLAT + ") BETWEEN 38.0 AND 40.0 AND (" + _DLON + ") BETWEEN -78.0 AND -76.0 AS inside"
    " FROM (" + BUILD_GEO_INDEX_SQL + ") g WHERE z BETWEEN '1120820000000000' AND '1130040000000000'"
)

SEARCH_GEO_BOX_SQL = (
    "SELECT id, screenname, lat, lon, text FROM (" + _RECORDS + ") r"
    " WHERE id IN (SELECT id FROM (" + _CANDIDATES + ") c WHERE inside)"
)

GEO_BOX_SCAN_STATS_SQL = (
    "SELECT count(*) AS n_read, count(*) FILTER (WHERE inside) AS n_kept,"
    " count(*) FILTER (WHERE NOT inside) AS n_discarded FROM (" + _CANDIDATES + ") c"
)

SEARCH_TERMS_IN_BOX_SQL = (
    "SELECT id, screenname, lat, lon, text FROM (" + _RECORDS + ") r"
    " WHERE id IN (SELECT id FROM (" + _CANDIDATES + ") c WHERE inside)"
    " AND id IN (SELECT id FROM (" + POST_TERMS_SQL + ") t WHERE term IN ('with', 'from'))"
)
