import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessella.operators import cells as K
from tessella.operators.sampling import split_points

CELL = "row_id string, family string, qualifier string, version long, value string, is_delete boolean"


def test_live_cells_tie_rules(spark):
    cells = spark.createDataFrame(
        [
            ("r", "f", "a", 1, "x", False), ("r", "f", "a", 2, "y", False),  # newer wins
            ("r", "f", "b", 5, "p", False), ("r", "f", "b", 5, "", True),  # delete wins a tie
            ("r", "f", "c", 3, "m", False), ("r", "f", "c", 3, "n", False),  # greatest value wins
            ("r", "f", "d", 1, "q", False), ("r", "f", "d", 1, "q", False),  # exact repeats
            ("r", "f", "e", 9, "", True), ("r", "f", "e", 10, "back", False),  # re-written after a delete
        ],
        CELL,
    )
    got = sorted((r.qualifier, r.version, r.value) for r in K.live_cells(cells).collect())
    assert got == [("a", 2, "y"), ("c", 3, "n"), ("d", 1, "q"), ("e", 10, "back")]


def test_scan_range_uses_string_order(spark):
    cells = spark.createDataFrame([(k, "f", "q", 1, "v", False) for k in ["1", "10", "2", "9"]], CELL)
    assert sorted(r.row_id for r in K.scan_range(cells, "1", "2").collect()) == ["1", "10", "2"]
    assert K.scan_range(cells, None, None).count() == 4
    assert sorted(r.row_id for r in K.scan_range(cells, "2", None).collect()) == ["2", "9"]


def test_value_between_is_strict(spark):
    cells = spark.createDataFrame([(str(i), "f", "q", 1, str(v), False) for i, v in enumerate([10, 11, 19, 20])], CELL)
    assert sorted(r.value for r in K.value_between(cells, 10, 20).collect()) == ["11", "19"]
    assert sorted(r.value for r in K.value_between(cells, 10, 20, negate=True).collect()) == ["10", "20"]
    limits = spark.createDataFrame(
        [("a", "f", "q", 1, "9223372036854775807", False), ("b", "f", "q", 1, "-9223372036854775808", False), ("c", "f", "q", 1, "0", False)],
        CELL,
    )
    assert [r.value for r in K.value_between(limits).collect()] == ["0"]


def test_value_between_rejects_non_numbers(spark):
    cells = spark.createDataFrame([("a", "f", "q", 1, " 5", False)], CELL)
    with pytest.raises(Exception):
        K.value_between(cells, 0, 10).collect()


def test_sum_cells_saturates_and_respects_deletes(spark):
    cells = spark.createDataFrame(
        [
            ("a", "f", "q", 1, "1", False), ("a", "f", "q", 2, "2", False), ("a", "f", "q", 3, "3", False),
            ("b", "f", "q", 1, "9223372036854775807", False), ("b", "f", "q", 2, "1", False),
            ("c", "f", "q", 1, "-9223372036854775808", False), ("c", "f", "q", 2, "-5", False),
            ("d", "f", "q", 1, "5", False), ("d", "f", "q", 2, "", True), ("d", "f", "q", 3, "7", False),
            ("d", "f", "q", 2, "100", False),  # at the marker's version: hidden
            ("e", "f", "q", 1, "5", False), ("e", "f", "q", 2, "", True),
        ],
        CELL,
    )
    got = dict((r.row_id, r.total) for r in K.sum_cells(cells).collect())
    assert got == {"a": "6", "b": "9223372036854775807", "c": "-9223372036854775808", "d": "7"}


def test_check_mutations(spark):
    muts = spark.createDataFrame(
        [
            (1, "r", "count", "likes", 1, "99", False),
            (2, "r", "count", "likes", 2, "100", False),
            (3, "r", "count", "likes", 3, "5", False), (3, "r", "count", "views", 3, "100", False),
            (3, "r", "count", "shares", 3, "101", False),
            (4, "r", "count", "likes", 4, "", True),
            (5, "r", "count", "likes", 5, " 5", False), (5, "r", "count", "likes", 5, " 5", False),
            (6, "r", "count", "likes", 6, "00042", False),
            (7, "r", "count", "likes", 7, "99999999999999999999", False),
        ],
        "mutation_id long, row_id string, family string, qualifier string, version long, value string, is_delete boolean",
    )
    verdicts, violations, accepted = K.check_mutations(muts)
    got = dict((r.mutation_id, (r.n_violations, r.accepted)) for r in verdicts.collect())
    assert got == {1: (0, True), 2: (1, False), 3: (2, False), 4: (0, True), 5: (1, False), 6: (0, True), 7: (1, False)}
    codes = sorted((r.mutation_id, r.code) for r in violations.collect())
    assert codes == [(2, 0), (3, 0), (3, 0), (5, 1), (7, 1)]
    assert sorted(r.version for r in accepted.collect()) == [1, 4, 6]


def test_first_cell_per_row(spark):
    cells = spark.createDataFrame(
        [("1", "user", "id", 1, "u", False), ("1", "tweet", "text", 1, "t", False), ("1", "tweet", "created_at", 1, "c", False),
         ("2", "user", "lang", 1, "en", False)],
        CELL,
    )
    got = sorted((r.row_id, r.family, r.qualifier) for r in K.first_cell_per_row(cells).collect())
    assert got == [("1", "tweet", "created_at"), ("2", "user", "lang")]
    assert K.first_cell_per_row(cells.limit(0)).count() == 0


def test_invert_cells(spark):
    cells = spark.createDataFrame(
        [("1", "Comedy", "", 1, "Heat (1995)", False), ("2", "Drama", "", 1, "Heat (1995)", False), ("3", "Drama", "", 1, "heat (1995)", False)],
        CELL,
    )
    got = sorted(tuple(r) for r in K.invert_cells(cells).collect())
    assert got == [("Heat (1995)", "1", "", ""), ("Heat (1995)", "2", "", ""), ("heat (1995)", "3", "", "")]


def test_split_points(spark):
    keys = spark.createDataFrame([(f"{i:02d}",) for i in range(25)], "row_id string")
    got = [tuple(r) for r in split_points(keys, "row_id", rate=1.0, n=5).collect()]
    assert got == [(1, "05"), (2, "10"), (3, "15"), (4, "20")]
    with pytest.raises(ValueError):
        split_points(keys, "row_id", rate=1.0, n=30)


def test_split_points_remove_duplicates(spark):
    keys = spark.createDataFrame([("a",)] * 20 + [("b",)] * 5, "row_id string")
    got = [r.split for r in split_points(keys, "row_id", rate=1.0, n=5).orderBy("ordinal").collect()]
    assert got == ["a", "b"]
