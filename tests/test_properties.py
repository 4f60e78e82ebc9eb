"""Randomised checks against plain-Python versions of the same rules."""

import random

import pytest
from pyspark.sql import functions as F
from tessella.operators import cells as K

CELL = "row_id string, family string, qualifier string, version long, value string, is_delete boolean"
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def random_cells(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # A third of the rows go to one hot key; the rest spread over a few rows and columns.
        if rnd.random() < 1 / 3:
            key = ("hot", "count", "likes")
        else:
            key = (str(rnd.randint(0, 30)), "count", rnd.choice(["likes", "views", "shares"]))
        version = rnd.randint(1, 12)
        is_delete = rnd.random() < 0.08
        value = "" if is_delete else str(rnd.choice([rnd.randint(-50, 99), LONG_MAX, LONG_MIN, rnd.randint(0, 9)]))
        rows.append((*key, version, value, is_delete))
    rows += rnd.sample(rows, 40)  # exact copies
    return rows


def brute_live(rows):
    best = {}
    for r in set(rows):
        key, rank = r[:3], (r[3], r[5], r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((*k, v[1][3], v[1][4]) for k, v in best.items() if not v[1][5])


def brute_sums(rows):
    out = {}
    keys = {r[:3] for r in rows}
    for key in keys:
        mine = [r for r in rows if r[:3] == key]
        deletes = [r[3] for r in mine if r[5]]
        cut = max(deletes) if deletes else None
        vals = [int(r[4]) for r in mine if not r[5] and (cut is None or r[3] > cut)]
        if vals:
            out[key] = str(min(max(sum(vals), LONG_MIN), LONG_MAX))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_live_cells_match_brute_force(spark, seed):
    rows = random_cells(seed)
    got = sorted(tuple(r) for r in K.live_cells(spark.createDataFrame(rows, CELL).repartition(7)).collect())
    assert got == brute_live(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_sums_match_brute_force(spark, seed):
    rows = random_cells(seed)
    got = {(r.row_id, r.family, r.qualifier): r.total for r in K.sum_cells(spark.createDataFrame(rows, CELL).repartition(5)).collect()}
    assert got == brute_sums(rows)


WORD = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")


def brute_term(token):
    """One token's term, read character by character."""
    for scheme in ("http://", "https://", "ftp://", "file://"):
        if token.startswith(scheme) and len(token) > len(scheme) and "'" not in token and token[-1] not in ".:":
            return token.lower()
    words, lead, out, fresh, kept, previous = 0, "", "", True, -2, ""
    for i, c in enumerate(token):
        if c in WORD:
            if previous not in WORD:
                words += 1
                fresh = kept != i - 1  # else the tail of a joined pair
            out += c
        else:
            if not words:
                lead += c
            if c == "'" and previous in WORD and fresh:
                out += c
                kept = i
        previous = c
    if words == 1:
        signs = [c for c in lead if c in "@#"]
        plain = "".join(c for c in out if c != "'")
        if not signs or (len(signs) == 1 and lead[-1] in "@#"):
            return ("".join(signs) + plain).lower()
    return out.lower()


def brute_terms(text):
    tokens, now = [], ""
    for c in text + " ":
        if c in WORD or c in "@#':/.":
            now += c
        elif now:
            tokens.append(now)
            now = ""
    return {brute_term(t) for t in tokens if WORD & set(t)}
