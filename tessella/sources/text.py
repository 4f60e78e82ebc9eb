"""Line-oriented text sources and sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``value`` per line of a file or folder of files."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Fields split on a literal separator and cast by position to ``schema``.

    There is no quoting; fields beyond the schema are ignored and a missing field is
    null. A field that does not cast to its type fails the job.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols, checks = [], []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        checks.append(
            F.when(raw.isNotNull() & typed.isNull(), F.raise_error(
                F.concat(F.lit(f"bad {field.dataType.simpleString()} in field {field.name}: "), raw)
            )).otherwise(F.lit(True))
        )
        cols.append(typed.alias(field.name))
    lines = read_lines(spark, path)
    for check in checks:
        # Filters are never pruned, so a bad number fails the job even in an unused field.
        lines = lines.where(check)
    return lines.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Save rows as ``sep``-joined text lines (overwriting ``path``)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Edges ``(src, dst)`` from text lines of whitespace-separated vertex ids.

    Blank lines and lines starting with ``#`` are skipped; fields after the second are
    ignored; a non-numeric id fails the job.
    """
    lines = read_lines(spark, path).select(F.trim("value").alias("value"))
    lines = lines.where((F.col("value") != "") & ~F.col("value").startswith("#"))
    parts = F.split(F.col("value"), r"\s+")
    src, dst = F.get(parts, 0), F.get(parts, 1)
    bad = F.raise_error(F.concat(F.lit("bad edge line: "), F.col("value")))
    checked = lines.where(
        F.when(src.try_cast("long").isNull() | dst.try_cast("long").isNull(), bad).otherwise(F.lit(True))
    )
    return checked.select(src.cast("long").alias("src"), dst.cast("long").alias("dst"))


def write_lines(df: DataFrame, path: str, style: str = "tab") -> None:
    """Save two-column rows as text: ``k<TAB>v`` (``style="tab"``) or ``(k,v)`` (``style="tuple"``)."""
    k, v = [F.col(c).cast("string") for c in df.columns[:2]]
    if style == "tab":
        line = F.concat_ws("\t", k, v)
    elif style == "tuple":
        line = F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))
    else:
        raise ValueError(f"unknown line style {style!r}")
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
