"""Helpers shared by the named jobs."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessella.session import dataset_workspace
from tessella.sources.tables import table


def out_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a table that a job derives from the tables in ``root``."""
    return f"{dataset_workspace(spark, root)}/{name}"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table(spark, root, name)


def report(job: str, **figures) -> None:
    """Print figures that a job reports besides its result rows (to standard error)."""
    print(f"{job}: " + ", ".join(f"{k}={v}" for k, v in figures.items()), file=sys.stderr)
