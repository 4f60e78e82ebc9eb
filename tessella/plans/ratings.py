"""Jobs over the movie catalogue, raters and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tessella.operators.relational import between_exclusive
from tessella.plans.common import load
from tessella.session import new_lineage_folder
from tessella.sources.text import read_delimited, write_delimited

# Field layouts of the '::'-delimited catalogue and rating files.
MOVIE_FILE_SCHEMA = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("genres", T.StringType())]
)
RATING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("epoch_seconds", T.LongType()),
    ]
)

# SQL of the five-star title query, run over views named ``movies`` and ``ratings``.
FIVE_STAR_TITLES_SQL = """
SELECT m.title, r.rating
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating = 5
"""


def movies(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "movies")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "ratings")


def raters(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "raters")


def rating_facts_of(ratings_df: DataFrame, raters_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Ratings joined to their rater and their movie; ratings of unknown raters or movies drop out.

    Only the movie ids are taken from the catalogue (it is joined as a key set), so the
    join carries no unused movie columns.
    """
    movie_ids = movies_df.select(F.col("movie_id").cast("long").alias("movie_id"))
    facts = ratings_df.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("movie_id"),
        "rating",
        "epoch_seconds",
    )
    people = raters_df.select(F.col("user_id").cast("long").alias("user_id"), "gender", "age", "occupation")
    return facts.join(people, "user_id", "inner").join(movie_ids, "movie_id", "left_semi").select(
        "user_id", "movie_id", "rating", "epoch_seconds", "gender", "age", "occupation"
    )


def rating_facts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with rater columns, for known raters and movies; repeated rows kept."""
    return rating_facts_of(ratings(spark, root), raters(spark, root), movies(spark, root))


def movie_ratings_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of the catalogue with ratings on movie id."""
    m = movies(spark, root)
    r = ratings(spark, root)
    return r.join(m, r.movie_id == m.movie_id, "inner").select(
        m.movie_id, m.title, m.genres, r.user_id, r.rating, r.epoch_seconds
    )


def title_prefix_mean(spark: SparkSession, root: str, prefix: str = "Bra") -> DataFrame:
    """One pooled mean rating (and count) over all movies whose title starts with ``prefix``."""
    m = movies(spark, root).where(F.col("title").startswith(prefix)).select(F.col("movie_id").cast("int").alias("movie_id"))
    r = ratings(spark, root).join(m, "movie_id", "left_semi")
    return r.agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n"))


def action_titles(spark: SparkSession, root: str, pattern: str = "%Action%") -> DataFrame:
    """Titles of movies whose genre string matches a SQL LIKE pattern."""
    return movies(spark, root).where(F.col("genres").like(pattern)).select("title")


def five_star_ratings(spark: SparkSession, root: str, stars: int = 5) -> DataFrame:
    """Ratings with exactly ``stars`` stars, all columns."""
    return ratings(spark, root).where(F.col("rating") == stars)


def five_star_titles_sql(spark: SparkSession, movies_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Register the two tables as views and run the five-star join in SQL."""
    movies_df.createOrReplaceTempView("movies")
    ratings_df.createOrReplaceTempView("ratings")
    return spark.sql(FIVE_STAR_TITLES_SQL)


def five_star_titles(spark: SparkSession, root: str) -> DataFrame:
    """One ``(title, rating)`` row per five-star rating of a catalogued movie, in SQL."""
    return five_star_titles_sql(spark, movies(spark, root), ratings(spark, root))


def five_star_report_of(spark: SparkSession, movies_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Render each five-star title row as a report string."""
    rows = five_star_titles_sql(spark, movies_df, ratings_df)
    return rows.select(F.format_string("\n---\nMovie: %s\nRating: %d", "title", "rating").alias("value"))


def five_star_report_from_files(spark: SparkSession, movies_path: str, ratings_path: str) -> DataFrame:
    """Whole SQL job over '::'-delimited movie and rating files: one report string per five-star rating."""
    movies_df = read_delimited(spark, movies_path, "::", MOVIE_FILE_SCHEMA)
    ratings_df = read_delimited(spark, ratings_path, "::", RATING_FILE_SCHEMA)
    return five_star_report_of(spark, movies_df, ratings_df)


def five_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue and the ratings as '::'-delimited files and report on those."""
    folder = new_lineage_folder(spark)  # a new one each time, so earlier results stay readable
    write_delimited(load(spark, root, "movies").select("movie_id", "title", "genres"), f"{folder}/movies", "::")
    write_delimited(load(spark, root, "ratings").select("user_id", "movie_id", "rating", "epoch_seconds"), f"{folder}/ratings", "::")
    return five_star_report_from_files(spark, f"{folder}/movies", f"{folder}/ratings")


def user_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per rating user."""
    return ratings(spark, root).groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))


def user_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, lowest and highest rating per rating user."""
    return ratings(spark, root).groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")
    )


def teen_raters(spark: SparkSession, root: str, lo: int = 12, hi: int = 20) -> DataFrame:
    """Raters whose age code lies strictly between ``lo`` and ``hi``."""
    return between_exclusive(raters(spark, root), "age", lo, hi)


def mean_age_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Mean age code per gender."""
    return raters(spark, root).groupBy("gender").agg(F.avg("age").alias("mean_age"))


def movie_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per catalogued movie id that has ratings."""
    ids = movies(spark, root).select(F.col("movie_id").cast("int").alias("movie_id"))
    means = ratings(spark, root).groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    return means.join(ids, "movie_id", "left_semi").select(F.col("movie_id").cast("long").alias("movie_id"), "mean_rating")


def title_gender_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per (title, gender) for raters aged 20 to 39, ordered by title."""
    people = raters(spark, root).where((F.col("age") >= 20) & (F.col("age") < 40)).select(
        F.col("user_id").cast("int").alias("user_id"), "gender"
    )
    titles = movies(spark, root).select(F.col("movie_id").cast("int").alias("movie_id"), "title")
    facts = ratings(spark, root).join(people, "user_id").join(titles, "movie_id")
    return facts.groupBy("title", "gender").agg(F.avg("rating").alias("mean_rating")).orderBy("title")


def genre_audience_report(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and their mean by genre, gender and age band, and with any of the three left open (null).

    A rating counts in each genre of its movie, but once where the genre is open. Ratings are
    summed up by movie and audience before genres multiply them.
    """
    by_movie = rating_facts(spark, root).groupBy("movie_id", "gender", "age").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    parts = F.array_distinct(F.filter(F.split("genres", "[|]"), lambda g: g != ""))
    genres = movies(spark, root).select("movie_id", F.explode(F.concat(F.array(F.lit(None).cast("string")), parts)).alias("genre"))
    audiences = by_movie.join(genres, "movie_id").groupBy("genre", "gender", "age").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    levels = [[], ["gender"], ["age"], ["gender", "age"]]
    report = audiences.groupingSets([["genre", *level] for level in levels], "genre", "gender", "age")
    return report.agg(F.sum("n").alias("n_ratings"), (F.sum("stars") / F.sum("n")).alias("mean_rating"))


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
RATING_FACTS_SQL = """
SELECT CAST(r.user_id AS BIGINT) AS user_id, CAST(r.movie_id AS BIGINT) AS movie_id, r.rating, r.epoch_seconds,
       u.gender, u.age, u.occupation
FROM ratings r JOIN raters u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
"""

MOVIE_RATINGS_JOIN_SQL = """
SELECT m.movie_id, m.title, m.genres, r.user_id, r.rating, r.epoch_seconds
FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
"""

TITLE_PREFIX_MEAN_SQL = """
SELECT avg(r.rating) AS mean_rating, count(*) AS n
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE starts_with(m.title, 'Bra')
"""

ACTION_TITLES_SQL = "SELECT title FROM movies WHERE genres LIKE '%Action%'"

FIVE_STAR_RATINGS_SQL = "SELECT * FROM ratings WHERE rating = 5"

FIVE_STAR_REPORT_SQL = (
    "SELECT concat(chr(10), '---', chr(10), 'Movie: ', m.title, chr(10), 'Rating: ', CAST(r.rating AS VARCHAR)) AS value"
    " FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating = 5"
)

USER_MEAN_RATING_SQL = "SELECT user_id, avg(rating) AS mean_rating FROM ratings GROUP BY user_id"

USER_RATING_SUMMARY_SQL = """
SELECT user_id, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY user_id
"""

TEEN_RATERS_SQL = "SELECT * FROM raters WHERE age > 12 AND age < 20"

MEAN_AGE_BY_GENDER_SQL = "SELECT gender, avg(age) AS mean_age FROM raters GROUP BY gender"

MOVIE_MEAN_RATING_SQL = """
SELECT m.movie_id, avg(r.rating) AS mean_rating FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
GROUP BY m.movie_id
"""

TITLE_GENDER_RATING_SQL = """
SELECT m.title, u.gender, avg(r.rating) AS mean_rating
FROM ratings r JOIN raters u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE u.age >= 20 AND u.age < 40 GROUP BY m.title, u.gender ORDER BY m.title
"""

GENRE_AUDIENCE_REPORT_SQL = (
    "WITH f AS (" + RATING_FACTS_SQL + "), g AS (SELECT f.*, unnest(list_distinct(string_split(m.genres, '|'))) AS genre"
    " FROM f JOIN movies m USING (movie_id))"
    " SELECT genre, gender, age, count(*) AS n_ratings, avg(rating) AS mean_rating FROM g WHERE genre <> ''"
    " GROUP BY GROUPING SETS ((genre), (genre, gender), (genre, age), (genre, gender, age))"
    " UNION ALL SELECT NULL, gender, age, count(*), avg(rating) FROM f GROUP BY CUBE (gender, age)"
)
