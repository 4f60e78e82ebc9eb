"""Operators over sparse, versioned cell tables.

A cell table is a long DataFrame ``(row_id, family, qualifier, version, value[, is_delete])``:
a sparse map from (row, family, qualifier) to text, where every write adds a new
version and a delete adds a marker. Rows sort as strings, so ``"10"`` < ``"9"``.

Version resolution is an aggregation, not a window: ``max(struct(version, is_delete,
value))`` per key picks the newest version, prefers a delete marker at a tied version
and then the greatest value. Spark computes it with a map-side partial aggregate, so a
hot row or key is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.numbers import LONG_MAX, LONG_MIN, PLAIN_INTEGER_PATTERN, is_plain_long

KEY = ["row_id", "family", "qualifier"]
CELL_COLUMNS = ["row_id", "family", "qualifier", "version", "value"]


def _delete_flag(cells: DataFrame) -> Column:
    if "is_delete" in cells.columns:
        return F.coalesce(F.col("is_delete"), F.lit(False))
    return F.lit(False)


def live_cells(cells: DataFrame, *, by_row: bool = False) -> DataFrame:
    """Current state of a cell table: the newest version of each key, deleted keys removed.

    At equal versions a delete marker wins, then the greatest value in binary order.
    Exact repeated cells collapse. Output: ``row_id, family, qualifier, version, value``.

    With ``by_row`` the cells are hash-partitioned by row id first, so a following
    per-row step (pivoting a row into a record, first cell per row) reuses the same
    partitioning instead of shuffling again. Use it only when no single row is hot;
    otherwise the default keeps Spark's map-side partial aggregation per key.
    """
    winner = F.max(
        F.struct(F.col("version"), _delete_flag(cells).alias("is_delete"), F.col("value"))
    ).alias("w")
    if by_row:
        cells = cells.repartition("row_id")
    return (
        cells.groupBy(*KEY)
        .agg(winner)
        .where(~F.col("w.is_delete"))
        .select(*KEY, F.col("w.version").alias("version"), F.col("w.value").alias("value"))
    )


def as_of(cells: DataFrame, version: int) -> DataFrame:
    """The cells written at or before ``version`` (a point-in-time view of an append-only table)."""
    return cells.where(F.col("version") <= F.lit(version))


def records_to_cells(
    df: DataFrame, row: Column, mapping: Sequence[tuple[str, str, Column]], **extra: Column
) -> DataFrame:
    """Unpivot records into cells: one cell per (family, qualifier, value) whose value is not null.

    ``extra`` columns (for example ``version``) are carried onto every cell.
    """
    entries = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), value.cast("string").alias("value"))
            for fam, qual, value in mapping
        ]
    )
    carried = [col.alias(name) for name, col in extra.items()]
    return (
        df.select(row.cast("string").alias("row_id"), *carried, F.inline(entries))
        .where(F.col("value").isNotNull())
        .select("row_id", "family", "qualifier", "value", *extra.keys())
    )


def dynamic_cells(df: DataFrame, row: Column, family: Column, qualifier: Column, value: Column) -> DataFrame:
    """Cells whose family and qualifier come from the data (for example a genre string)."""
    return df.select(
        row.cast("string").alias("row_id"),
        family.cast("string").alias("family"),
        qualifier.cast("string").alias("qualifier"),
        value.cast("string").alias("value"),
    )


def cells_to_records(
    cells: DataFrame, columns: Mapping[str, tuple[str, str]], id_name: str = "id"
) -> DataFrame:
    """Pivot live cells back into one record per row, a column per (family, qualifier).

    ``cells`` must already be resolved (one value per key). Absent cells give null.
    """
    aggs = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return cells.groupBy(F.col("row_id").alias(id_name)).agg(*aggs)


def fetch_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(row_id, value)`` of one column of a cell table."""
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_id", "value"
    )


def fetch_column_cells(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """The raw cells (all versions and markers) of one column."""
    return cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))


def fetch_columns_cells(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """The raw cells of several columns, as one pushed-down filter."""
    cond = F.lit(False)
    for family, qualifier in columns:
        cond = cond | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return cells.where(cond)


def lookup_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """All cells of a set of exact row keys (a literal list, or a DataFrame with ``row_id``)."""
    if isinstance(keys, DataFrame):
        return cells.join(keys.select("row_id").distinct(), "row_id", "left_semi")
    wanted = sorted({str(k) for k in keys})
    return cells.where(F.col("row_id").isin(wanted))


def scan_range(cells: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Cells whose row id lies in ``[lo, hi]`` in binary string order; ``None`` leaves an end open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("row_id") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("row_id") <= F.lit(hi))
    return cells.where(cond)


def family_contains(cells: DataFrame, s: str) -> DataFrame:
    """Cells whose family contains ``s`` as a case-sensitive substring."""
    return cells.where(F.col("family").contains(s))


def value_between(
    cells: DataFrame, min_value: int = LONG_MIN, max_value: int = LONG_MAX, negate: bool = False
) -> DataFrame:
    """Cells with ``min < value < max`` as longs (both bounds strict); the others when negated.

    A value that is not a plain 64-bit integer fails the job, as it would fail the filter.
    """
    value = F.col("value")
    parsed = F.when(is_plain_long(value), value.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("value is not a plain integer: "), value))
    )
    inside = (parsed > F.lit(min_value)) & (parsed < F.lit(max_value))
    return cells.where(~inside if negate else inside)


def first_cell_per_row(cells: DataFrame) -> DataFrame:
    """The first cell of each row in key order (family, then qualifier), one per row id.

    ``cells`` should be live cells; a row without cells yields nothing.
    """
    first = F.min(F.struct("family", "qualifier", "version", "value")).alias("c")
    return cells.groupBy("row_id").agg(first).select(
        "row_id", "c.family", "c.qualifier", "c.version", "c.value"
    )


KEY_PARTS = 16


def sum_cells(cells: DataFrame) -> DataFrame:
    """Total of each key's values, hiding versions at or before the key's latest delete.

    Values are summed exactly as ``decimal(38,0)`` and clamped once to the signed 64-bit
    range. Keys whose cells are all hidden are absent. Output: key plus ``total`` as text.
    Works on raw (unresolved) cells; it replaces version resolution and must not follow it.
    """
    flag = _delete_flag(cells)
    cells = cells.select(*KEY, "version", "value", flag.alias("is_delete"))
    # Each key is dealt over several join keys, so that a hot key's cells are joined and
    # partly summed in many tasks; the few latest deletes are copied to all of them.
    last_delete = (
        cells.where("is_delete")
        .groupBy(*KEY)
        .agg(F.max("version").alias("deleted_at"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    )
    visible = (
        cells.where(~F.col("is_delete"))
        .withColumn("part", F.pmod(F.xxhash64("version", "value"), F.lit(KEY_PARTS)).cast("int"))
        .join(last_delete, [*KEY, "part"], "left")
        .where(F.col("deleted_at").isNull() | (F.col("version") > F.col("deleted_at")))
    )
    exact = F.sum(F.col("value").cast("decimal(20,0)").cast("decimal(38,0)"))
    clamped = F.least(F.greatest(exact, F.lit(LONG_MIN).cast("decimal(38,0)")), F.lit(LONG_MAX).cast("decimal(38,0)"))
    return visible.groupBy(*KEY).agg(clamped.cast("long").cast("string").alias("total"))


VIOLATION_LIMIT = 100
# Violation codes and their descriptions.
VIOLATION_CODES = {0: "Maximum value exceeded", 1: "Value is not a plain integer"}


def mutation_violations(mutations: DataFrame, limit: int = VIOLATION_LIMIT) -> DataFrame:
    """One row per violating cell of a batch of mutations (exact repeats counted once).

    Delete markers are exempt. A plain integer ``>= limit`` is code 0; a value that is
    not a plain 64-bit integer is code 1.
    """
    distinct = mutations.select(
        "mutation_id", *KEY, "version", "value", _delete_flag(mutations).alias("is_delete")
    ).dropDuplicates()
    value = F.col("value")
    plain = is_plain_long(value)
    code = F.when(~plain, F.lit(1)).when(value.cast("long") >= F.lit(limit), F.lit(0))
    return (
        distinct.where(~F.col("is_delete"))
        .select("mutation_id", *KEY, "version", "value", code.cast("short").alias("code"))
        .where(F.col("code").isNotNull())
        .withColumn(
            "description",
            F.when(F.col("code") == 0, F.lit(VIOLATION_CODES[0])).otherwise(F.lit(VIOLATION_CODES[1])),
        )
    )


def check_mutations(mutations: DataFrame, limit: int = VIOLATION_LIMIT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate mutations; return ``(verdicts, violations, accepted_cells)``.

    ``verdicts`` has one row per mutation: ``mutation_id, n_violations, accepted``. A
    mutation with any violation is rejected whole. ``accepted_cells`` are the distinct
    cells of accepted mutations, ready to store.
    """
    flag = _delete_flag(mutations)
    # De-duplicate first: its map-side partial aggregation collapses any pile of exact
    # copies before the shuffle, which a repartition by mutation id would not.
    distinct = mutations.select(
        "mutation_id", *KEY, "version", "value", flag.alias("is_delete")
    ).dropDuplicates()
    value = F.col("value")
    violates = ~F.col("is_delete") & (
        ~value.rlike(PLAIN_INTEGER_PATTERN)
        | value.try_cast("long").isNull()
        | (value.try_cast("long") >= F.lit(limit))
    )
    verdicts = distinct.groupBy("mutation_id").agg(
        F.count_if(violates).cast("int").alias("n_violations")
    ).withColumn("accepted", F.col("n_violations") == 0)
    rejected = verdicts.where(~F.col("accepted")).select("mutation_id")
    accepted_cells = distinct.join(rejected, "mutation_id", "left_anti")
    return verdicts, mutation_violations(mutations, limit), accepted_cells


def invert_cells(cells: DataFrame) -> DataFrame:
    """Reverse index: the value becomes the row and the old row id becomes the family."""
    return cells.select(
        F.col("value").alias("row_id"),
        F.col("row_id").alias("family"),
        F.lit("").alias("qualifier"),
        F.lit("").alias("value"),
    ).distinct()


def first_cell(cells: DataFrame) -> DataFrame:
    """The first cell in full key order (row, family, qualifier, newest version first)."""
    return cells.orderBy("row_id", "family", "qualifier", F.desc("version")).limit(1)


def take_cells(df: DataFrame, order: Sequence[str | Column], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset+n-1`` of ``df`` in the given total order (a page of a sorted scan)."""
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)
