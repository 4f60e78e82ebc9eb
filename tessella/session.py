"""Session helpers: building a session and finding shared folders for written tables."""

from __future__ import annotations

import hashlib
import itertools
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

WORKSPACE_CONF = "tessella.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``tessella.workspace`` wins when set; otherwise a ``tessella`` folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessella"
    return root.rstrip("/")


def dataset_workspace(spark: SparkSession, source_dir: str) -> str:
    """A workspace folder private to one input folder, so jobs over different inputs never mix."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{workspace(spark)}/ds-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking ``spark.checkpoint.dir`` from the session.

    Only when the session names none is a folder under the workspace used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


_RUN = uuid.uuid4().hex[:12]
_COUNTER = itertools.count()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and return a DataFrame reading it.

    Loops call this every round, so each round starts from a plain file scan: plans and
    statistics stay small however many rounds run, and a lost executor recomputes at
    most one round. (A checkpointed relation keeps its origin plan for statistics,
    which grows without bound in loops whose rounds refer to each other.)
    """
    path = new_lineage_folder(df.sparkSession)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_lineage_folder(spark: SparkSession) -> str:
    """A fresh, unused folder inside the shared checkpoint folder."""
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{folder}/tessella-{_RUN}/{next(_COUNTER):06d}"


def cut_lineage_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """``cut_lineage`` that also computes aggregate ``metrics`` in the same pass as the write.

    Loops use it to get their convergence figure without a second job over the round.
    """
    observation = Observation(f"round-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    out = cut_lineage(observed)
    return out, observation.get
