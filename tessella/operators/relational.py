"""Filters, joins, aggregations and report rendering over typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def between_exclusive(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo < column < hi``; nulls never qualify."""
    c = F.col(column)
    return df.where((c > F.lit(lo)) & (c < F.lit(hi)))


def lines_containing(lines: DataFrame, s: str, column: str = "value") -> DataFrame:
    """Rows whose text contains ``s`` (case-sensitive substring)."""
    return lines.where(F.col(column).contains(s))


def error_messages(lines: DataFrame, level: str = "ERROR", column: str = "value") -> DataFrame:
    """Lines starting with ``level``, with ``message`` = the second tab-separated field (null without a tab)."""
    return lines.where(F.col(column).startswith(level)).withColumn(
        "message", F.get(F.split(F.col(column), "\t"), 1)
    )


def keyword_counts(messages: DataFrame, keywords: Sequence[str], column: str = "message") -> DataFrame:
    """``(keyword, n)``: messages containing each keyword, in one pass over the messages."""
    distinct = list(dict.fromkeys(keywords))
    if not distinct:
        raise ValueError("at least one keyword is required")
    counts = messages.agg(
        *[F.count_if(F.col(column).contains(k)).alias(f"k{i}") for i, k in enumerate(distinct)]
    )
    pairs = F.array(
        *[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("n")) for i, k in enumerate(distinct)]
    )
    return counts.select(F.inline(pairs))


def drop_and_count(lines: DataFrame, marker: str, column: str = "value") -> tuple[DataFrame, Observation]:
    """Lines without ``marker``, plus an observation that counts dropped and total lines in the same pass."""
    obs = Observation("dropped_lines")
    has = F.col(column).contains(marker)
    observed = lines.observe(obs, F.count_if(has).alias("dropped"), F.count(F.lit(1)).alias("total"))
    return observed.where(~has), obs


def word_count(lines: DataFrame, column: str = "value", keep_trailing_empty: bool = True) -> DataFrame:
    """Words split on single spaces, case and punctuation kept, empty words counted: ``(word, n)``.

    With ``keep_trailing_empty=False`` empty words at the end of a line are not produced.
    """
    words = F.split(F.col(column), " ", -1)
    if not keep_trailing_empty:
        words = F.split(F.regexp_replace(F.col(column), " +$", ""), " ", -1)
    return lines.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


# Characters that separate words in the folded count: space, tab, CR, LF and form feed.
WHITESPACE_RUN = "[^ \\t\\r\\n\\f]+"


def folded_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Whitespace-separated, lower-cased words of each line: one row per occurrence."""
    return lines.select(F.explode(F.regexp_extract_all(F.col(column), F.lit(WHITESPACE_RUN), 0)).alias("w")).select(
        F.lower("w").alias("word")
    )


def word_count_folded(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, n)`` over whitespace runs, lower-cased; partial counts are combined map-side."""
    return folded_words(lines, column).groupBy("word").agg(F.count("*").alias("n"))


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Attach lookup columns by ``key``; fail when the lookup key repeats or a fact key has no match.

    Spark broadcasts the lookup side if its measured size allows it and shuffles otherwise.
    """
    stats = lookup.agg(F.count("*").alias("n"), F.count_distinct(key).alias("keys")).first()
    if stats["n"] != stats["keys"]:
        raise ValueError(f"lookup keys are not unique: {stats['n']} rows, {stats['keys']} keys")
    joined = facts.join(lookup.withColumn("_matched", F.lit(True)), key, "left")
    # A filter, unlike an unused column, is never pruned, so every miss is checked.
    missing = F.raise_error(F.concat(F.lit("no lookup entry for "), F.col(key).cast("string")))
    return joined.where(F.when(F.col("_matched").isNull(), missing).otherwise(F.lit(True))).drop("_matched")


def format_report(df: DataFrame, template: str, *cols: Column | str) -> DataFrame:
    """One ``value`` string per row rendered with a ``printf``-style template."""
    return df.select(F.format_string(template, *cols).alias("value"))
