"""Rearranged texts against a plain version, and exact round trips. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessella.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return text, "plain", len(units), None, None
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def texts(rng):
    pieces = ["a", "é", "日本", "🎈", " ", "  ", "\n", "\t\x0b", "<", ">", "<P", "S>", "M", "word.", " "]
    return ["".join(rng.choices(pieces, k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(400)]


def test_equals_the_plain_version_and_comes_back(spark):
    rng = random.Random(3)
    rows = list(enumerate(texts(rng))) + [(None, "no id here"), (None, None), (7, None), (7, "again the same id"), (1000, "<M> in a text"), (1001, "long é text " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"form": F.lit(1), "_note": F.lit("kept"), "n_units": F.lit("x")})
    for percent, suffix_first in ((50, 80), (100, 40)):
        out = fill_in_middle.rearrange(docs, percent=percent, suffix_first=suffix_first)
        found = [(r.doc_id, r.text or "", r.form, r.n_units, r.prefix_chars, r.middle_chars) for r in out.collect()]
        assert sorted(found, key=str) == sorted(((i, *plain_version(i, t, 42, percent, suffix_first)) for i, t in rows), key=str)
        back = fill_in_middle.restore(out.select("doc_id", "text", "form", "_note")).collect()
        assert sorted(((r.doc_id, r.text) for r in back), key=str) == sorted(rows, key=str)
        assert {r._note for r in back} == {"kept"}
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs.where("false"))).collect() == []
