"""Jobs over lines of text files ``text_lines`` (logs, books, source code) and page visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import relational as R
from tessella.plans.common import load, out_path, report
from tessella.sources.store import publish


def text_lines(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    lines = load(spark, root, "text_lines")
    return lines.where(F.col("path").startswith(prefix)) if prefix else lines


def count_lines_with_word(spark: SparkSession, root: str, directory: str = "books/", s: str = "the") -> DataFrame:
    """Counts the lines under ``directory`` and those containing ``s``; saves the matching lines as text."""
    lines = text_lines(spark, root, directory)
    matching = R.lines_containing(lines, s)
    path = publish(matching.select("value"), out_path(spark, root, f"lines_with_{s}"), fmt="text")
    report("count_lines_with_word", saved=path)
    return lines.agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("value").contains(s)).alias("n_with")
    )


def first_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first line (smallest line number) of every file, unchanged."""
    first = F.min(F.struct("line_no", "value")).alias("f")
    return load(spark, root, "text_lines").groupBy("path").agg(first).select("path", F.col("f.value").alias("value"))


def lines_containing(spark: SparkSession, root: str, s: str = "ERROR", prefix: str | None = None) -> DataFrame:
    """Lines containing ``s`` exactly, optionally only under a path prefix."""
    return R.lines_containing(text_lines(spark, root, prefix), s).select("path", "line_no", "value")


def error_messages(spark: SparkSession, root: str, level: str = "ERROR") -> DataFrame:
    """Message field of the log lines that start with ``level``."""
    return R.error_messages(text_lines(spark, root, "logs/"), level).select("path", "line_no", "message")


DEFAULT_KEYWORDS = ("db", "cache", "timeout")


def error_keyword_counts(spark: SparkSession, root: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """How many error messages mention each keyword (a message may count for several)."""
    messages = error_messages(spark, root).where(F.col("message").isNotNull())
    return R.keyword_counts(messages, keywords)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of single-space-separated words in the books; saved as ``(word, n)`` text lines."""
    counts = R.word_count(text_lines(spark, root, "books/"))
    path = publish(R.format_report(counts, "(%s,%d)", "word", "n"), out_path(spark, root, "word_count"), fmt="text")
    report("word_count", saved=path)
    return counts


def word_count_folded(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased whitespace-run word counts in the books; saved as tab-separated lines."""
    counts = R.word_count_folded(text_lines(spark, root, "books/"))
    path = publish(R.format_report(counts, "%s\t%d", "word", "n"), out_path(spark, root, "word_count_folded"), fmt="text")
    report("word_count_folded", saved=path)
    return counts


def drop_comment_lines(spark: SparkSession, root: str, marker: str = "//") -> DataFrame:
    """Source lines without ``marker``, stored as a table; the pass that writes them also
    counts the dropped lines, which are reported."""
    kept, observation = R.drop_and_count(text_lines(spark, root, "src/"), marker)
    path = publish(kept.select("path", "line_no", "value"), out_path(spark, root, "code_without_comments"))
    figures = observation.get
    report("drop_comment_lines", kept_table=path, dropped=figures["dropped"], total=figures["total"])
    return spark.read.parquet(path)


def visit_page_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every visit with its page name from the lookup table; fails on an unknown url."""
    visits = load(spark, root, "site_visits")
    names = load(spark, root, "site_names")
    return R.lookup_join(visits, names, "url").select("url", "name", "n")


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
COUNT_LINES_WITH_WORD_SQL = """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE contains(value, 'the')) AS n_with
FROM text_lines WHERE starts_with(path, 'books/')
"""

FIRST_LINES_SQL = "SELECT path, arg_min(value, line_no) AS value FROM text_lines GROUP BY path"

LINES_CONTAINING_SQL = "SELECT path, line_no, value FROM text_lines WHERE contains(value, 'ERROR')"

ERROR_MESSAGES_SQL = """
SELECT path, line_no, string_split(value, chr(9))[2] AS message
FROM text_lines WHERE starts_with(path, 'logs/') AND starts_with(value, 'ERROR')
"""

ERROR_KEYWORD_COUNTS_SQL = """
WITH m AS (SELECT string_split(value, chr(9))[2] AS message FROM text_lines
           WHERE starts_with(path, 'logs/') AND starts_with(value, 'ERROR'))
SELECT k.keyword, (SELECT count(*) FROM m WHERE m.message IS NOT NULL AND contains(m.message, k.keyword)) AS n
FROM (VALUES ('db'), ('cache'), ('timeout')) k(keyword)
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE starts_with(path, 'books/')) w
GROUP BY word
"""

WORD_COUNT_FOLDED_SQL = """
SELECT lower(word) AS word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(value, '[^ \\t\\r\\n\\f]+')) AS word FROM text_lines
  WHERE starts_with(path, 'books/')) w
GROUP BY lower(word)
"""

STREAM_WORD_COUNT_SQL = WORD_COUNT_FOLDED_SQL

DROP_COMMENT_LINES_SQL = """
SELECT path, line_no, value FROM text_lines WHERE starts_with(path, 'src/') AND NOT contains(value, '//')
"""

VISIT_PAGE_LOOKUP_SQL = "SELECT v.url, s.name, v.n FROM site_visits v JOIN site_names s ON v.url = s.url"
