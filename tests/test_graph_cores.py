"""Core numbers and link suggestions against plain versions on made-up random graphs."""

import random
from collections import Counter

import pytest

from tessella.operators import graph as G


def graph(spark, vertices, edges):
    return G.build_graph(spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(edges, "src long, dst long"))


def peeled(vertices, edges):
    near = {v: set() for v in vertices} | {v: set() for e in edges for v in e}
    for a, b in edges:
        if a != b:
            near[a].add(b), near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_core_numbers_equal_peeling(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), min(rng.randrange(60), rng.randrange(60))) for _ in range(300)] + [(100, i) for i in range(90)]
    edges += [(1000 + i, 1001 + i) for i in range(8)] + [(7, 7), (200, 200)]  # a path and loops
    found = {r.id: r.core for r in G.core_numbers(graph(spark, range(110), edges)).collect()}
    assert found == peeled(range(110), edges)


def test_core_numbers_fail_at_the_cap(spark):
    path = graph(spark, [], [(i, i + 1) for i in range(20)])
    with pytest.raises(G.NotConverged):
        G.core_numbers(path, max_iter=3)
    assert G.core_numbers(graph(spark, [5], [])).collect() == [(5, 0)]


def test_two_step_counts_with_a_split_hub(spark):
    rng = random.Random(3)
    links = {(rng.randrange(40), rng.randrange(40)) for _ in range(200)} | {(i, 7) for i in range(40)} | {(7, i) for i in range(40)}
    expected = Counter((a, d) for a, b in links for c, d in links if b == c)
    found = G.two_step_counts(spark.createDataFrame(sorted(links), "src long, dst long"), block=6)
    assert {(r.src, r.dst): r.common for r in found.collect()} == expected
