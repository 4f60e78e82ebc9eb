"""Periodic runs against a plain search of every stretch. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(len(words) // 4, 0, -1):
        i = 0
        while i < len(words) - q:
            end = i
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                found[i, end + q] = q  # a smaller period of the same stretch comes later
            i = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def looped(rng, size, letters):
    out = []
    while len(out) < size:
        out += [rng.randrange(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 7)
    return out


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = [looped(rng, rng.randint(0, 200), rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(1, 6))]
        found = zip(*(x.tolist() for x in periodic_runs.find_runs([np.array(t, np.int32) for t in texts])))
        assert list(found) == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_common_extensions_equal_word_by_word_comparison():
    rng = random.Random(2)
    words = np.array([*looped(rng, 150, 2), -5], np.int32)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a.tolist(), b.tolist()):
        k = 0
        while words[i + k] == words[j + k]:
            k += 1
        expected.append(k)
    assert periodic_runs.Extensions(words)(a, b).tolist() == expected


def test_long_loops():
    unit = np.arange(1000, dtype=np.int32)
    assert [x.tolist() for x in periodic_runs.find_runs([np.tile(unit, 300)])] == [[0], [0], [300_000], [1000]]
    assert [x.tolist() for x in periodic_runs.find_runs([np.zeros(200_000, np.int32)])] == [[0], [0], [200_000], [1]]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "go  ha ha\tha ha ha ha\nstop"), (1, "go  ha ha\tha ha ha ha\nstop"), (2, None), (3, ""), (4, " \n"), (None, "x"), (5, "a b A b a b a b"), (6, "é ☃ " * 30_000)]
    return spark.createDataFrame(data, "doc_id long, text string").withColumns({"runs": F.lit("mine"), "collapsed": F.lit(1)})


def test_odd_rows(rows):
    found = sorted(((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(rows).collect()), key=str)
    assert found == sorted([(1, "go ha stop", [(1, 6, 1)])] * 2 + [(2, "", []), (3, "", []), (4, "", []), (0, "x", []), (5, "a b A b a b a b", []), (6, "é ☃", [(0, 60_000, 2)])], key=str)
    assert periodic_runs.collapse_runs(rows.where("false")).collect() == []


def test_report_names_the_most_repeated_run(spark):
    text = "a a a a a a x y x y x y x y x y x y b b b b b b z"
    row = periodic_runs.run_report(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 0, 6, 1, 6000) and row[1][1:6] == (0, None, None, None, None)
