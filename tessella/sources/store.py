"""Versioned Parquet tables with atomic replacement and idempotent batch appends.

Two layouts are used, both plain Parquet folders on shared storage:

* **Snapshot tables** (``publish`` / ``read_published``): every write goes to a new
  ``v=<stamp>`` sub-folder. Spark's commit protocol only writes ``_SUCCESS`` once the
  job has committed, and readers take the newest committed version, so a reader
  never sees a half-written table and a failed job leaves the previous version in place.
* **Batch tables** (``write_batch`` / ``read_batches``): a cell table made of named
  batches under ``batch=<id>``. Writing a batch overwrites that batch's folder alone, also with no
  rows, so re-running a batch changes nothing. Version
  resolution happens on read (see ``operators.cells.live_cells``).
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableMissing(FileNotFoundError):
    """Raised when a job reads a table that was never written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def _committed_versions(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def latest_version_path(spark: SparkSession, path: str) -> str:
    versions = _committed_versions(spark, path)
    if not versions:
        raise TableMissing(f"no committed version of table {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def publish(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    range_partition: tuple[int | None, Sequence[str]] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as the new current version of the table at ``path``; return its folder.

    ``range_partition=(n, keys)`` range-partitions by ``keys`` into ``n`` files first,
    which with ``sort_within`` gives files that hold disjoint, internally sorted key
    ranges, so min/max statistics let later range filters skip whole files. With
    ``n=None`` adaptive execution sizes the partitions from the data volume.
    """
    spark = df.sparkSession
    previous = _committed_versions(spark, path)
    stamp = f"v={int(time.time() * 1000):015d}"
    if previous and previous[-1] >= stamp:
        stamp = f"v={int(previous[-1][2:]) + 1:015d}"
    target = f"{path.rstrip('/')}/{stamp}"
    out = df
    if range_partition is not None:
        n, keys = range_partition
        out = out.repartitionByRange(n, *keys) if n else out.repartitionByRange(*keys)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of a snapshot table; raise ``TableMissing`` if none."""
    return spark.read.format(fmt).load(latest_version_path(spark, path))


def write_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of a batch table, creating the table if absent.

    Re-writing the same batch replaces it, which makes retries and re-runs idempotent.
    ``partition_by`` adds folder levels below the batch (for example a key bucket) so
    readers can prune by them.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read every batch of a batch table (without the ``batch`` column).

    With ``schema`` (a DDL string of the data columns) a table whose batches are all
    empty reads as an empty DataFrame instead of failing schema inference.
    """
    if not path_exists(spark, path):
        raise TableMissing(f"table {path} does not exist")
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch string")
    return reader.parquet(path).drop("batch")


def bulk_load(cells: DataFrame, path: str, splits: Sequence[str]) -> str:
    """Replace the cell table at ``path`` with files that hold disjoint, sorted row-id ranges.

    ``splits`` are ascending row ids; the table gets one ``range=k`` folder per key range, a
    row id equal to a split going to the lower range. The write is range-partitioned over
    all tasks. Rows are sorted by range first, which is the order the partitioned writer
    needs, so it keeps the sort by full key within every file.
    """
    order = ["range", "row_id", "family", "qualifier"]
    range_no = F.lit(0)
    for split in splits:
        range_no = range_no + (F.col("row_id") > F.lit(split)).cast("int")
    return publish(cells.withColumn("range", range_no), path, range_partition=(None, order), partition_by=["range"], sort_within=order)


def source_print(spark: SparkSession, path: str) -> str:
    """A short mark of a table's files (names, sizes, times) that changes when the table does."""
    fs, hpath = _fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def last_change(spark: SparkSession, path: str) -> int:
    """When the newest file of a table was written, in milliseconds since the epoch."""
    fs, hpath = _fs(spark, path)
    files, newest = fs.listFiles(hpath, True), 0
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return newest


def absolute_path(spark: SparkSession, path: str) -> str:
    """A folder's full path on its file system, without scheme and host."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()
