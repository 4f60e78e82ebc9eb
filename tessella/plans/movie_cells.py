"""Jobs that keep the movie catalogue as a cell table and derive from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import cells as K
from tessella.plans.common import load, out_path, report
from tessella.sources.store import TableMissing, last_change, path_exists, publish, read_batches, write_batch


def movie_cells_of(movies: DataFrame) -> DataFrame:
    """One cell per movie: row = id text, family = the raw genre string, qualifier = '', value = title."""
    return K.dynamic_cells(movies, F.col("movie_id"), F.col("genres"), F.lit(""), F.col("title"))


def movie_table_path(spark: SparkSession, root: str) -> str:
    return out_path(spark, root, "movie_cells")


def store_movie_cells(spark: SparkSession, root: str, version: int | None = None) -> str:
    """Write the catalogue into the movie cell table, created if absent; return the table's folder.

    The cells get ``version``, by default the time of the catalogue's last change, so they
    supersede those of older catalogues, and one that is stored already is not stored again.
    """
    path = movie_table_path(spark, root)
    if version is None:
        version = last_change(spark, f"{root.rstrip('/')}/movies.parquet")
    if path_exists(spark, f"{path}/batch=v{version:015d}/_SUCCESS"):
        return path
    cells = movie_cells_of(load(spark, root, "movies")).withColumn("version", F.lit(version)).withColumn(
        "is_delete", F.lit(False)
    )
    write_batch(cells, path, f"v{version:015d}")
    return path


def write_movie_cells(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalogue as cells and return the table's live cells."""
    path = store_movie_cells(spark, root)
    return K.live_cells(read_batches(spark, path)).select("row_id", "family", "qualifier", "value")


def read_movie_table(spark: SparkSession, root: str) -> DataFrame:
    path = movie_table_path(spark, root)
    if not path_exists(spark, path):
        raise TableMissing(f"movie cell table {path} does not exist")
    return read_batches(spark, path)


def comedy_titles(spark: SparkSession, root: str, s: str = "Comedy") -> DataFrame:
    """Titles of movies whose genre family contains ``s``; reports the cell count and first cell.

    Reads the table that ``write_movie_cells`` stores and fails if there is none.
    """
    live = K.live_cells(read_movie_table(spark, root))
    first = K.first_cell(live).collect()
    report("comedy_titles", cells=live.count(), first=first[0].asDict() if first else None)
    return K.family_contains(live, s).select("row_id", F.col("value").alias("title"))


def invert_movie_titles(spark: SparkSession, root: str) -> DataFrame:
    """Reverse index title -> movie ids, built from a snapshot of the movie cell table.

    The snapshot is the table as of the newest version present when the job starts;
    the inverted cells go to a separate table and the source is only read.
    """
    store_movie_cells(spark, root)
    table = read_movie_table(spark, root)
    as_of = table.agg(F.max("version")).first()[0]
    snapshot = K.live_cells(K.as_of(table, as_of))
    path = publish(K.invert_cells(snapshot), out_path(spark, root, "movie_titles_inverted"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
WRITE_MOVIE_CELLS_SQL = (
    "SELECT CAST(movie_id AS VARCHAR) AS row_id, genres AS family, '' AS qualifier, title AS value FROM movies"
)

COMEDY_TITLES_SQL = "SELECT CAST(movie_id AS VARCHAR) AS row_id, title FROM movies WHERE contains(genres, 'Comedy')"

INVERT_MOVIE_TITLES_SQL = (
    "SELECT DISTINCT title AS row_id, CAST(movie_id AS VARCHAR) AS family, '' AS qualifier, '' AS value FROM movies"
)
