"""Jobs over counter mutations ``counter_cells``: validation, filters, sums, snapshots, upserts.

The stored counters table holds the distinct cells of accepted mutations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.numbers import LONG_MAX, LONG_MIN
from tessella.operators import cells as K
from tessella.plans.common import load, out_path, report
from tessella.plans import sql_fragments as _q
from tessella.sources.store import publish, read_batches, write_batch

# Default point in time for snapshots and upsert batches: 2026-04-01T00:00:00Z in milliseconds.
DEFAULT_VERSION = 1775001600000


def _mutations(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "counter_cells")


def stored_counters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells of the accepted mutations: what the counters table stores."""
    _, _, accepted = K.check_mutations(_mutations(spark, root))
    return accepted.drop("mutation_id")


def check_counter_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Validate every mutation; store accepted cells and the violations; return one verdict per mutation."""
    verdicts, violations, accepted = K.check_mutations(_mutations(spark, root))
    violations_path = publish(violations, out_path(spark, root, "counter_violations"))
    counters_path = publish(accepted.drop("mutation_id"), out_path(spark, root, "counters"))
    report("check_counter_mutations", violations=violations_path, counters=counters_path)
    return verdicts


def counter_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected counter cell with its mutation, key, code and description."""
    return K.mutation_violations(_mutations(spark, root))


def counter_value_between(
    spark: SparkSession, root: str, min_value: int = LONG_MIN, max_value: int = LONG_MAX, negate: bool = False
) -> DataFrame:
    """Live counter cells with ``min < value < max`` (or the others when negated)."""
    return K.value_between(K.live_cells(stored_counters(spark, root)), min_value, max_value, negate)


def sum_counters(spark: SparkSession, root: str) -> DataFrame:
    """Saturating total of each counter key over the versions after its latest delete."""
    return K.sum_cells(stored_counters(spark, root))


def counter_snapshot(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Live counters as of ``version``, written to a separate table; the source is only read."""
    snapshot = K.live_cells(K.as_of(stored_counters(spark, root), version))
    path = publish(snapshot, out_path(spark, root, f"counters_as_of_{version}"))
    return spark.read.parquet(path)


def upsert_counter_cells(spark: SparkSession, root: str, t: int = DEFAULT_VERSION) -> DataFrame:
    """Merge the cells written at or after ``t`` into a table holding the older ones.

    The table is a batch table: the older cells form batch ``base`` and the newer
    ones batch ``from-<t>``. Every run writes both, so repeating the merge changes nothing
    and a run that failed half-way is made good by the next. The live state is resolved on read.
    """
    cells = stored_counters(spark, root)
    path = out_path(spark, root, f"counters_upsert_{t}")
    write_batch(cells.where(F.col("version") < t), path, "base")
    write_batch(cells.where(F.col("version") >= t), path, f"from-{t}")
    return K.live_cells(read_batches(spark, path))


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
CHECK_COUNTER_MUTATIONS_SQL = """
SELECT mutation_id, CAST(count(*) FILTER (WHERE NOT is_delete AND (
         NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
         OR TRY_CAST(value AS BIGINT) >= 100)) AS INTEGER) AS n_violations,
       count(*) FILTER (WHERE NOT is_delete AND (
         NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
         OR TRY_CAST(value AS BIGINT) >= 100)) = 0 AS accepted
FROM (SELECT DISTINCT * FROM counter_cells) c GROUP BY mutation_id
"""

COUNTER_VIOLATIONS_SQL = """
SELECT mutation_id, row_id, family, qualifier, version, value,
       CAST(CASE WHEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL THEN 1 ELSE 0 END AS SMALLINT) AS code,
       CASE WHEN NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
            THEN 'Value is not a plain integer' ELSE 'Maximum value exceeded' END AS description
FROM (SELECT DISTINCT * FROM counter_cells) c
WHERE NOT is_delete AND (NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS BIGINT) IS NULL
                         OR TRY_CAST(value AS BIGINT) >= 100)
"""

_STORED_LIVE = _q.LIVE_CELLS.format(table="(" + _q.ACCEPTED_COUNTERS + ")")

COUNTER_VALUE_BETWEEN_SQL = (
    "SELECT * FROM (" + _STORED_LIVE + ") lc"
    " WHERE CAST(value AS BIGINT) > -9223372036854775808 AND CAST(value AS BIGINT) < 9223372036854775807"
)

SUM_COUNTERS_SQL = (
    "WITH s AS (" + _q.ACCEPTED_COUNTERS + "),"
    " d AS (SELECT row_id, family, qualifier, max(version) AS dv FROM s WHERE is_delete GROUP BY ALL)"
    " SELECT s.row_id, s.family, s.qualifier,"
    " CAST(least(greatest(sum(CAST(s.value AS HUGEINT)), -9223372036854775808), 9223372036854775807) AS VARCHAR) AS total"
    " FROM s LEFT JOIN d USING (row_id, family, qualifier)"
    " WHERE NOT s.is_delete AND (d.dv IS NULL OR s.version > d.dv) GROUP BY s.row_id, s.family, s.qualifier"
)

COUNTER_SNAPSHOT_SQL = _q.LIVE_CELLS.format(
    table="(SELECT * FROM (" + _q.ACCEPTED_COUNTERS + ") a WHERE version <= 1775001600000)"
)

UPSERT_COUNTER_CELLS_SQL = _STORED_LIVE

STREAM_COUNTER_SUMS_SQL = SUM_COUNTERS_SQL
