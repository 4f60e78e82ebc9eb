import pytest
from pyspark.sql import functions as F

from tessella.operators import relational as R
from tessella.sources.text import read_delimited, write_delimited
from pyspark.sql import types as T


def test_word_count_keeps_empty_words(spark):
    lines = spark.createDataFrame([("a  b ",)], "value string")
    assert {r.word: r.n for r in R.word_count(lines).collect()} == {"a": 1, "b": 1, "": 2}
    scala = R.word_count(lines, keep_trailing_empty=False)
    assert {r.word: r.n for r in scala.collect()} == {"a": 1, "b": 1, "": 1}


def test_word_count_empty_line_is_one_empty_word(spark):
    lines = spark.createDataFrame([("",), ("x\ty",)], "value string")
    assert {r.word: r.n for r in R.word_count(lines).collect()} == {"": 1, "x\ty": 1}


def test_folded_word_count(spark):
    lines = spark.createDataFrame([("The  the\tTHE\r",), ("﻿École école",), ("",)], "value string")
    got = {r.word: r.n for r in R.word_count_folded(lines).collect()}
    assert got == {"the": 3, "﻿école": 1, "école": 1}


def test_error_messages_and_keywords(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [("ERROR\tphp: no such file",), ("ERROR \tmysql down",), ("error\tphp x",), ("ERRORS\ta\tb",), ("ERROR",), ("WARN\tmysql",)],
        "value string",
    )
    msgs = R.error_messages(lines)
    assert sorted((r.message or "<null>") for r in msgs.collect()) == ["<null>", "a", "mysql down", "php: no such file"]
    counts = {r.keyword: r.n for r in R.keyword_counts(msgs.where("message IS NOT NULL"), ["mysql", "php", "php", "zzz"]).collect()}
    assert counts == {"mysql": 1, "php": 1, "zzz": 0}


def test_drop_and_count_in_one_pass(spark):
    lines = spark.createDataFrame([("a // b",), ('s = "http://x"',), ("plain",), ("",)], "value string")
    kept, obs = R.drop_and_count(lines, "//")
    assert [r.value for r in kept.collect()] == ["plain", ""]
    assert obs.get["dropped"] == 2 and obs.get["total"] == 4


def test_lookup_join(spark):
    visits = spark.createDataFrame([("a", "1"), ("b", " 17"), ("a", "n/a")], "url string, n string")
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "url string, name string")
    got = sorted(tuple(r) for r in R.lookup_join(visits, names, "url").select("url", "name", "n").collect())
    assert got == [("a", "A", "1"), ("a", "A", "n/a"), ("b", "B", " 17")]
    missing = spark.createDataFrame([("c", "1")], "url string, n string")
    with pytest.raises(Exception):
        R.lookup_join(missing, names, "url").collect()
    dup = names.union(spark.createDataFrame([("a", "AA")], "url string, name string"))
    with pytest.raises(ValueError):
        R.lookup_join(visits, dup, "url")


def test_between_exclusive(spark):
    people = spark.createDataFrame([(a,) for a in [30, 20, 32, 35, 23, None]], "age int")
    assert sorted(r.age for r in R.between_exclusive(people, "age", 19, 30).collect()) == [20, 23]


def test_delimited_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "Heat (1995)", "Action|Crime"), (2, "a::b", None)], "movie_id long, title string, genres string")
    path = f"{scratch_dir}/movies-delimited"
    write_delimited(rows.where("movie_id = 1"), path, "::")
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("genres", T.StringType())])
    back = read_delimited(spark, path, "::", schema)
    assert [tuple(r) for r in back.collect()] == [(1, "Heat (1995)", "Action|Crime")]


def test_delimited_ignores_extra_fields_and_fails_on_bad_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/ragged"
    spark.createDataFrame([("1::x::y::extra",), ("2::z",)], "value string").coalesce(1).write.text(path)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    got = sorted(tuple(r) for r in read_delimited(spark, path, "::", schema).collect())
    assert got == [(1, "x", "y"), (2, "z", None)]
    bad = f"{scratch_dir}/bad-number"
    spark.createDataFrame([("x1::a::b",)], "value string").coalesce(1).write.text(bad)
    with pytest.raises(Exception):
        read_delimited(spark, bad, "::", schema).collect()


def test_edge_list_reader_and_line_writer(spark, scratch_dir):
    from tessella.sources.text import read_edge_list, sql_over_views, write_lines

    path = f"{scratch_dir}/edges.txt"
    spark.createDataFrame([("# comment",), ("2 1",), ("4\t1 extra",), ("",), ("1   2",)], "value string").coalesce(1).write.text(path)
    edges = read_edge_list(spark, path)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (2, 1), (4, 1)]
    out = f"{scratch_dir}/pairs"
    write_lines(spark.createDataFrame([("a", 1)], "k string, v long"), out, style="tuple")
    assert [r.value for r in spark.read.text(out).collect()] == ["(a,1)"]
    got = sql_over_views(spark, "SELECT count(*) AS n FROM e WHERE dst = 1", e=edges).first().n
    assert got == 2
