import pytest
from pyspark.sql import functions as F

from tessella.operators import graph as G

SOCIAL_V = [(1, "a", 28), (2, "b", 27), (3, "c", 65), (4, "d", 42), (5, "e", 55), (6, "f", 50)]
SOCIAL_E = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]
FOLLOWERS_E = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]


@pytest.fixture(scope="module")
def social(spark):
    v = spark.createDataFrame(SOCIAL_V, "id long, screen_name string, age int")
    e = spark.createDataFrame(SOCIAL_E, "src long, dst long, weight int")
    return G.build_graph(v, e)


@pytest.fixture(scope="module")
def followers(spark):
    return G.edge_list_graph(spark.createDataFrame(FOLLOWERS_E, "src long, dst long"))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_degrees(social):
    d = G.degrees(social)
    assert as_dict(d, "id", "in_deg") == {1: 2, 2: 2, 3: 1, 4: 1, 5: 0, 6: 2}
    assert as_dict(d, "id", "out_deg") == {1: 0, 2: 2, 3: 2, 4: 1, 5: 3, 6: 0}
    assert d.agg(F.sum("in_deg")).first()[0] == len(SOCIAL_E)


def test_oldest_follower(social):
    got = as_dict(G.oldest_follower(social), "id", "follower_id")
    assert got == {1: 4, 2: 3, 3: 5, 4: 2, 5: None, 6: 3}


def test_oldest_follower_ties_and_missing_ages(spark):
    v = spark.createDataFrame([(1, "a", None), (2, "b", 40), (3, "c", 40), (4, "d", None), (5, "e", None)], "id long, screen_name string, age int")
    e = spark.createDataFrame([(3, 1), (2, 1), (5, 4), (4, 4)], "src long, dst long").withColumn("weight", F.lit(1))
    got = as_dict(G.oldest_follower(G.build_graph(v, e)), "id", "follower_id")
    assert got[1] == 2 and got[4] == 4 and got[2] is None


def test_triangles(social, followers):
    assert as_dict(G.triangle_count(social), "id", "triangles") == {1: 1, 2: 2, 3: 2, 4: 1, 5: 2, 6: 1}
    assert as_dict(G.triangle_count(followers), "id", "triangles") == {1: 0, 2: 0, 3: 1, 4: 0, 6: 1, 7: 1}


def test_adult_components(social):
    sub = G.subgraph(social, F.col("age") >= 30)
    assert as_dict(G.connected_components(sub), "id", "component") == {3: 3, 4: 4, 5: 3, 6: 3}


def test_strong_components(social, followers):
    assert as_dict(G.strong_components(social), "id", "component") == {i: i for i in range(1, 7)}
    assert as_dict(G.strong_components(followers), "id", "component") == {1: 1, 2: 1, 3: 3, 4: 4, 6: 3, 7: 3}


def test_follower_components_and_pagerank(followers):
    assert as_dict(G.connected_components(followers), "id", "component") == {1: 1, 2: 1, 4: 1, 3: 3, 6: 3, 7: 3}
    ranks, rounds = G.page_rank(followers, tol=1e-4)
    expected = {1: 1.4595, 2: 1.3905, 3: 1.0, 4: 0.15, 6: 0.7018, 7: 1.2982}
    got = as_dict(ranks, "id", "rank")
    assert rounds > 1
    for k, v in expected.items():
        assert abs(got[k] - v) <= 0.001 * v + 1e-9


def test_pagerank_cap_raises(followers):
    with pytest.raises(G.NotConverged):
        G.page_rank(followers, tol=1e-12, max_iter=4)


def test_long_chain_components(spark):
    n = 64
    e = spark.createDataFrame([(i + 1, i) for i in range(1, n)], "src long, dst long")
    g = G.edge_list_graph(e)
    comps = G.connected_components(g)
    assert comps.where(F.col("component") != 1).count() == 0
    with pytest.raises(G.NotConverged):
        G.connected_components(g, max_iter=2)
    short = G.edge_list_graph(e.where(F.col("src") <= 12))
    hops = as_dict(G.hops_to(short, 1), "id", "hops")
    assert hops == {i: i - 1 for i in range(1, 13)}
    with pytest.raises(G.NotConverged):
        G.hops_to(short, 1, max_iter=3)


def test_hops_skip_unreachable(social):
    assert as_dict(G.hops_to(social, 1), "id", "hops") == {1: 0, 2: 1, 4: 1, 3: 2, 5: 2}


def test_collect_and_messages(social):
    lists = as_dict(G.collect_neighbors(social, "in"), "id", "neighbors")
    assert lists == {1: [2, 4], 2: [3, 5], 3: [5], 4: [2], 5: [], 6: [3, 5]}
    msgs = G.aggregate_messages(social, F.col("src_age"), None, F.sum("msg").alias("s"), src_attrs=("age",))
    assert as_dict(msgs, "id", "s") == {1: 27 + 42, 2: 65 + 55, 3: 55, 4: 27, 6: 65 + 55}


def test_build_graph_defaults_unknown_endpoints(spark):
    v = spark.createDataFrame([(1, "a", 30)], "id long, screen_name string, age int")
    e = spark.createDataFrame([(1, 9, 1), (9, 9, 1), (1, 9, 2)], "src long, dst long, weight int")
    g = G.build_graph(v, e)
    rows = {r.id: (r.screen_name, r.known) for r in g.vertices.collect()}
    assert rows == {1: ("a", True), 9: (None, False)}
    size = G.graph_size(g).first()
    assert (size.n_vertices, size.n_edges) == (2, 3)
    d = G.degrees(g)
    assert as_dict(d, "id", "in_deg") == {1: 0, 9: 3} and as_dict(d, "id", "out_deg") == {1: 2, 9: 1}


def test_reverse_twice_is_identity(social):
    twice = social.reverse().reverse().edges
    assert sorted(tuple(r) for r in twice.collect()) == sorted(SOCIAL_E)


def test_propagate_shortest_hops_matches_bfs(social, spark):
    reversed_graph = social.reverse()
    start = F.when(F.col("id") == 1, F.lit(0)).otherwise(F.lit(None).cast("int"))
    values = G.propagate(
        reversed_graph,
        start,
        send=lambda sv, rv: F.when(sv.isNotNull() & (rv.isNull() | (sv + 1 < rv)), sv + 1),
        merge=F.min,
        update=lambda old, m: F.when(old.isNull(), m).otherwise(F.least(old, m)),
    )
    got = {r.id: r.value for r in values.collect() if r.value is not None}
    assert got == as_dict(G.hops_to(social, 1), "id", "hops")


def test_vertex_joins_and_triplet_mapping(social, spark):
    table = spark.createDataFrame([(1, 5), (3, 7)], "id long, bonus int")
    joined = G.join_vertices(social, table, age=F.col("age") + F.col("bonus"))
    assert as_dict(joined.vertices, "id", "age") == {1: 33, 2: 27, 3: 72, 4: 42, 5: 55, 6: 50}
    outer = G.outer_join_vertices(social, table, bonus=F.coalesce("bonus", F.lit(0)))
    assert as_dict(outer.vertices, "id", "bonus") == {1: 5, 2: 0, 3: 7, 4: 0, 5: 0, 6: 0}
    mapped = G.map_triplets(social, {"age": "sa"}, {"age": "da"}, gap=F.col("da") - F.col("sa"))
    gaps = sorted((r.src, r.dst, r.gap) for r in mapped.edges.collect())
    assert gaps[0] == (2, 1, 1) and set(mapped.edges.columns) == {"src", "dst", "weight", "gap"}


def test_page_rank_of_dealt_sources_equals_the_plain_one(spark):
    """Source 1 has most of the edges, some of them twice; its edges are dealt over many shares."""
    rows = [(1, i % 40) for i in range(60)] + [(i, 1) for i in range(2, 9)] + [(i, i + 1) for i in range(5, 30)]
    g = G.edge_list_graph(spark.createDataFrame(rows, "src long, dst long"))
    plain, rounds = G.page_rank(g, fixed_iter=4)
    dealt, same_rounds = G.page_rank(g, fixed_iter=4, edges_per_share=3, many_edges=10)
    expected = {r.id: r["rank"] for r in plain.collect()}
    found = {r.id: r["rank"] for r in dealt.collect()}
    assert found.keys() == expected.keys() and rounds == same_rounds
    assert all(abs(found[i] - expected[i]) < 1e-9 for i in found)


def test_page_rank_settles_in_few_rounds(spark):
    """Vertex 0 keeps most of what it gets, so plain rounds fill it slowly: they would need 48."""
    rows = [(0, 0)] * 9 + [(0, 999)] + [(i, 0) for i in range(1, 201)]
    ranks, rounds = G.page_rank(G.edge_list_graph(spark.createDataFrame(rows, "src long, dst long")), tol=1e-4)
    hub = (0.15 + 0.85 * 0.15 * 200) / (1 - 0.85 * 0.9)
    expected = {0: hub, 999: 0.15 + 0.085 * hub} | {i: 0.15 for i in range(1, 201)}
    found = as_dict(ranks, "id", "rank")
    assert found.keys() == expected.keys()
    assert all(abs(found[i] - expected[i]) < 1e-3 * expected[i] for i in expected)
    assert rounds < 20
