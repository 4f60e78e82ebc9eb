"""Jobs over the follower graph: ``accounts`` are vertices, ``follows`` rows are edges src -> dst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import graph as G
from tessella.plans.common import load, report


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "accounts").select(F.col("account_id").alias("id"), "screen_name", "age")


def follows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "follows").select("src", "dst", "weight")


def follow_graph(spark: SparkSession, root: str) -> G.Graph:
    """All accounts plus every edge endpoint; unknown endpoints have null attributes."""
    return G.build_graph(accounts(spark, root), follows(spark, root))


def edge_list(spark: SparkSession, root: str) -> G.Graph:
    """The graph of the edge list alone: its vertices are the endpoints."""
    return G.edge_list_graph(follows(spark, root))


def build_follow_graph(spark: SparkSession, root: str) -> DataFrame:
    """The vertex table: ``id, screen_name, age, known``."""
    return follow_graph(spark, root).vertices.select("id", "screen_name", "age", "known")


def graph_size(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_size(follow_graph(spark, root))


def follower_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.degrees(follow_graph(spark, root))


def accounts_over_30(spark: SparkSession, root: str) -> DataFrame:
    """Vertices with age strictly above 30."""
    return accounts(spark, root).where(F.col("age") > 30)


def balanced_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Vertices with as many followers as accounts followed (including those without edges)."""
    g = follow_graph(spark, root)
    deg = G.degrees(g).where(F.col("in_deg") == F.col("out_deg"))
    return deg.join(g.vertices.select("id", "screen_name"), "id").select("id", "screen_name", "in_deg", "out_deg")


def follow_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Each edge with both endpoints' name and age and the age gap ``dst_age - src_age``."""
    g = follow_graph(spark, root)
    t = G.triplets(g, {"screen_name": "src_name", "age": "src_age"}, {"screen_name": "dst_name", "age": "dst_age"})
    return t.select(
        "src", "dst", "weight", "src_name", "src_age", "dst_name", "dst_age",
        (F.col("dst_age") - F.col("src_age")).alias("age_gap"),
    )


def reverse_follows(spark: SparkSession, root: str) -> DataFrame:
    return G.Graph(None, follows(spark, root)).reverse().edges


def adult_graph(spark: SparkSession, root: str) -> G.Graph:
    """Accounts aged 30 or more and the edges between them."""
    return G.subgraph(follow_graph(spark, root), F.col("age") >= 30)


def adult_subgraph(spark: SparkSession, root: str) -> DataFrame:
    return adult_graph(spark, root).edges.select("src", "dst", "weight")


def merge_parallel_edges(spark: SparkSession, root: str) -> DataFrame:
    g = G.group_edges(
        G.Graph(None, follows(spark, root)),
        F.count("*").alias("n_edges"),
        F.sum("weight").cast("long").alias("weight"),
    )
    return g.edges


def collect_followers(spark: SparkSession, root: str) -> DataFrame:
    return G.collect_neighbors(follow_graph(spark, root), "in").withColumnRenamed("neighbors", "followers")


def follower_age_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each follower's age sent to the account it follows, counted and summed per receiver."""
    g = follow_graph(spark, root)
    return G.aggregate_messages(
        g, F.col("src_age"), None,
        F.count("*").alias("n_msgs"), F.sum("msg").cast("long").alias("age_sum"),
        src_attrs=("age",),
    )


def oldest_follower(spark: SparkSession, root: str) -> DataFrame:
    return G.oldest_follower(follow_graph(spark, root))


def follower_pagerank(spark: SparkSession, root: str, tol: float = 1e-4) -> DataFrame:
    """PageRank of the edge-list graph, joined to accounts: ``id, screen_name, rank``."""
    ranks, rounds = G.page_rank(edge_list(spark, root), tol=tol)
    report("follower_pagerank", rounds=rounds)
    return ranks.join(accounts(spark, root), "id").select("id", "screen_name", "rank")


def follower_pagerank_fixed(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Ranks after exactly ``rounds`` rounds, converged or not: the same figures on every run and engine."""
    return G.page_rank(edge_list(spark, root), fixed_iter=rounds)[0]


def follower_components(spark: SparkSession, root: str) -> DataFrame:
    """Undirected components of the edge-list graph, joined to accounts."""
    comps = G.connected_components(edge_list(spark, root))
    return comps.join(accounts(spark, root), "id").select("id", "screen_name", "component")


def adult_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of the 30-and-over subgraph, one row per kept account."""
    g = adult_graph(spark, root)
    comps = G.connected_components(g)
    return comps.join(g.vertices.select("id", "screen_name"), "id").select("id", "screen_name", "component")


def follower_core_numbers(spark: SparkSession, root: str, max_iter: int = 500) -> DataFrame:
    """How deep each account sits in the densely connected core of the follower graph: ``id, screen_name, core``."""
    g = follow_graph(spark, root)
    return G.core_numbers(g, max_iter).join(g.vertices.select("id", "screen_name"), "id").select("id", "screen_name", "core")


def suggest_follows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Whom each account might follow next: accounts that many of those it follows already follow."""
    names = accounts(spark, root).select(F.col("id").alias("suggested_id"), F.col("screen_name").alias("suggested_name"))
    found = G.suggest_links(follow_graph(spark, root), k)
    return found.join(names, "suggested_id").select("id", "rank", "suggested_id", "suggested_name", "common")


def follower_triangles(spark: SparkSession, root: str) -> DataFrame:
    return G.triangle_count(follow_graph(spark, root))


def strong_components(spark: SparkSession, root: str, num_iter: int = 200) -> DataFrame:
    return G.strong_components(follow_graph(spark, root), num_iter)


def hops_to_account(spark: SparkSession, root: str, target: int = 12, max_iter: int = 100) -> DataFrame:
    return G.hops_to(follow_graph(spark, root), target, max_iter)


def social_graph_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vertex: degrees, oldest follower and component in the 30-and-over subgraph."""
    g = follow_graph(spark, root)
    deg = G.degrees(g).select("id", "in_deg", "out_deg")
    oldest = G.oldest_follower(g).select("id", F.col("follower_id").alias("oldest_follower_id"))
    adult = G.connected_components(G.subgraph(g, F.col("age") >= 30)).withColumnRenamed("component", "adult_component")
    return (
        g.vertices.select("id", "screen_name", "age")
        .join(deg, "id", "left")
        .join(oldest, "id", "left")
        .join(adult, "id", "left")
        .select("id", "screen_name", "age", "in_deg", "out_deg", "oldest_follower_id", "adult_component")
    )


def follower_graph_report(spark: SparkSession, root: str) -> DataFrame:
    """Component and PageRank of every account that is an edge endpoint."""
    g = edge_list(spark, root)
    comps = G.connected_components(g)
    ranks, rounds = G.page_rank(g)
    report("follower_graph_report", rounds=rounds)
    return (
        comps.join(ranks, "id")
        .join(accounts(spark, root), "id")
        .select("screen_name", "component", "rank")
    )


# SQL run over the ``accounts`` view: screen names of accounts with lo < age < hi.
YOUNG_ACCOUNT_NAMES_TEMPLATE = "SELECT screen_name FROM accounts WHERE age > {lo} AND age < {hi}"


def young_account_names(spark: SparkSession, root: str, lo: int = 19, hi: int = 30) -> DataFrame:
    """Screen names of accounts aged strictly between ``lo`` and ``hi``, in SQL over a named view."""
    load(spark, root, "accounts").createOrReplaceTempView("accounts")
    return spark.sql(YOUNG_ACCOUNT_NAMES_TEMPLATE.format(lo=int(lo), hi=int(hi)))


# ---------------------------------------------------------------------------
# SQL stating the results of the jobs above (DuckDB dialect, over views named after the
# tables); the tests compare each job with it.
# ---------------------------------------------------------------------------
_VERTICES = """
SELECT account_id AS id, screen_name, age, true AS known FROM accounts
UNION ALL
SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e
WHERE id NOT IN (SELECT account_id FROM accounts)
"""

BUILD_FOLLOW_GRAPH_SQL = _VERTICES

GRAPH_SIZE_SQL = "SELECT (SELECT count(*) FROM (" + _VERTICES + ") v) AS n_vertices, (SELECT count(*) FROM follows) AS n_edges"

FOLLOWER_DEGREES_SQL = (
    "SELECT v.id, coalesce(i.n, 0) AS in_deg, coalesce(o.n, 0) AS out_deg, coalesce(i.n, 0) + coalesce(o.n, 0) AS deg"
    " FROM (" + _VERTICES + ") v"
    " LEFT JOIN (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst) i ON v.id = i.id"
    " LEFT JOIN (SELECT src AS id, count(*) AS n FROM follows GROUP BY src) o ON v.id = o.id"
)

ACCOUNTS_OVER_30_SQL = "SELECT account_id AS id, screen_name, age FROM accounts WHERE age > 30"

BALANCED_VERTICES_SQL = (
    "SELECT d.id, v.screen_name, d.in_deg, d.out_deg FROM (" + FOLLOWER_DEGREES_SQL + ") d"
    " JOIN (" + _VERTICES + ") v ON d.id = v.id WHERE d.in_deg = d.out_deg"
)

FOLLOW_TRIPLETS_SQL = """
SELECT f.src, f.dst, f.weight, s.screen_name AS src_name, s.age AS src_age, d.screen_name AS dst_name,
       d.age AS dst_age, d.age - s.age AS age_gap
FROM follows f LEFT JOIN accounts s ON f.src = s.account_id LEFT JOIN accounts d ON f.dst = d.account_id
"""

REVERSE_FOLLOWS_SQL = "SELECT dst AS src, src AS dst, weight FROM follows"

ADULT_SUBGRAPH_SQL = """
SELECT f.src, f.dst, f.weight FROM follows f
WHERE f.src IN (SELECT account_id FROM accounts WHERE age >= 30)
  AND f.dst IN (SELECT account_id FROM accounts WHERE age >= 30)
"""

MERGE_PARALLEL_EDGES_SQL = "SELECT src, dst, count(*) AS n_edges, sum(weight) AS weight FROM follows GROUP BY src, dst"

COLLECT_FOLLOWERS_SQL = (
    "SELECT v.id, coalesce(list_sort(f.l), []) AS followers FROM (" + _VERTICES + ") v"
    " LEFT JOIN (SELECT dst, list(src) AS l FROM follows GROUP BY dst) f ON v.id = f.dst"
)

FOLLOWER_AGE_TOTALS_SQL = """
SELECT f.dst AS id, count(*) AS n_msgs, sum(a.age) AS age_sum
FROM follows f JOIN accounts a ON f.src = a.account_id WHERE a.age IS NOT NULL GROUP BY f.dst
"""

OLDEST_FOLLOWER_SQL = (
    "WITH best AS (SELECT f.dst AS id, arg_max(f.src, struct_pack(h := a.age IS NOT NULL, g := coalesce(a.age, 0), n := -f.src)) AS fid"
    " FROM follows f LEFT JOIN accounts a ON f.src = a.account_id GROUP BY f.dst)"
    " SELECT v.id, v.screen_name AS name, b.fid AS follower_id, fa.screen_name AS follower_name, fa.age AS follower_age"
    " FROM (" + _VERTICES + ") v LEFT JOIN best b ON v.id = b.id LEFT JOIN accounts fa ON b.fid = fa.account_id"
)

FOLLOWER_PAGERANK_FIXED_SQL = (
    "WITH v AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows),"
    " e AS (SELECT src, dst, 1e0 / count(*) OVER (PARTITION BY src) AS w FROM follows),"
    " r0 AS (SELECT id, 1e0 AS rank FROM v)"
    + "".join(
        f", r{i} AS (SELECT id, 0.15e0 + 0.85e0 * coalesce(s, 0) AS rank FROM v LEFT JOIN"
        f" (SELECT dst, sum(rank * w) AS s FROM e JOIN r{i - 1} ON src = id GROUP BY dst) ON dst = id)"
        for i in range(1, 11)
    )
    + " SELECT id, rank FROM r10"
)

_SIMPLE = "SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst"

FOLLOWER_TRIANGLES_SQL = (
    "WITH e AS (" + _SIMPLE + "),"
    " t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.b = e2.a"
    " JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b),"
    " c AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)"
    " SELECT v.id, coalesce(n, 0) AS triangles FROM (" + _VERTICES + ") v"
    " LEFT JOIN (SELECT id, count(*) AS n FROM c GROUP BY id) k ON v.id = k.id"
)

_UNDIRECTED_REACH = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM {edges} UNION SELECT dst, src FROM {edges}),
reach(a, b) AS (SELECT id, id FROM {verts} UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT a AS id, min(b) AS component FROM reach GROUP BY a
"""

FOLLOWER_COMPONENTS_SQL = (
    "SELECT c.id, x.screen_name, c.component FROM ("
    + _UNDIRECTED_REACH.format(edges="follows", verts="(SELECT src AS id FROM follows UNION SELECT dst FROM follows)")
    + ") c JOIN accounts x ON c.id = x.account_id"
)

_ADULT_EDGES = (
    "(SELECT src, dst FROM follows WHERE src IN (SELECT account_id FROM accounts WHERE age >= 30)"
    " AND dst IN (SELECT account_id FROM accounts WHERE age >= 30))"
)

ADULT_COMPONENTS_SQL = (
    "SELECT c.id, x.screen_name, c.component FROM ("
    + _UNDIRECTED_REACH.format(edges=_ADULT_EDGES, verts="(SELECT account_id AS id FROM accounts WHERE age >= 30)")
    + ") c JOIN accounts x ON c.id = x.account_id"
)

STRONG_COMPONENTS_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT src AS a, dst AS b FROM follows WHERE src <> dst),"
    " v AS (SELECT id FROM (" + _VERTICES + ") vv),"
    " reach(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)"
    " SELECT r1.a AS id, min(r1.b) AS component FROM reach r1 JOIN reach r2 ON r1.a = r2.b AND r1.b = r2.a GROUP BY r1.a"
)

HOPS_TO_ACCOUNT_SQL = (
    "WITH RECURSIVE h(id, hops) AS (SELECT id, 0 FROM (" + _VERTICES + ") v WHERE id = 12"
    " UNION SELECT f.src, h.hops + 1 FROM h JOIN follows f ON f.dst = h.id WHERE h.hops < 100)"
    " SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM h GROUP BY id"
)

YOUNG_ACCOUNT_NAMES_SQL = "SELECT screen_name FROM accounts WHERE age > 19 AND age < 30"

SOCIAL_GRAPH_REPORT_SQL = (
    "SELECT v.id, v.screen_name, v.age, d.in_deg, d.out_deg, o.follower_id AS oldest_follower_id,"
    " a.component AS adult_component FROM (" + _VERTICES + ") v"
    " JOIN (" + FOLLOWER_DEGREES_SQL + ") d ON v.id = d.id"
    " JOIN (" + OLDEST_FOLLOWER_SQL + ") o ON v.id = o.id"
    " LEFT JOIN (" + ADULT_COMPONENTS_SQL + ") a ON v.id = a.id"
)

SUGGEST_FOLLOWS_SQL = """
WITH links AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
paths AS (
    SELECT a.src AS id, b.dst AS suggested_id, count(*) AS common
    FROM links a JOIN links b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
SELECT id, rank, suggested_id, screen_name AS suggested_name, common FROM (
    SELECT p.*, s.screen_name, row_number() OVER (PARTITION BY p.id ORDER BY common DESC, suggested_id) AS rank
    FROM paths p JOIN accounts s ON s.account_id = p.suggested_id
    WHERE p.id IN (SELECT account_id FROM accounts)
    AND NOT EXISTS (SELECT 1 FROM links l WHERE l.src = p.id AND l.dst = p.suggested_id)) r
WHERE rank <= 10
"""
