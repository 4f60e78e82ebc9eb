"""Property graphs as a vertex DataFrame and an edge DataFrame, with iterative algorithms.

A ``Graph`` holds ``vertices(id, ...attributes)`` and ``edges(src, dst, ...attributes)``.
Parallel edges and self-loops are kept unless an algorithm says otherwise.

Iterative algorithms run as driver loops of DataFrame jobs. Every round's state is
written to the reliable checkpoint folder (``session.cut_lineage``), which keeps plans
short and lets a lost executor recompute only the last round. Only convergence
scalars reach the driver. Rounds send messages only from vertices whose value changed
in the previous round, so late rounds touch little data. Hub vertices are handled by
aggregations with map-side partial aggregation, never by collecting a neighbourhood.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import cut_lineage, cut_lineage_observed, new_lineage_folder

log = logging.getLogger("tessella.graph")


class NotConverged(RuntimeError):
    """Raised when an iterative algorithm reaches its round cap before converging."""


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def map_vertices(self, **cols: Column) -> "Graph":
        """Recompute or add vertex attributes."""
        return Graph(self.vertices.withColumns(cols), self.edges)

    def map_edges(self, **cols: Column) -> "Graph":
        """Recompute or add edge attributes."""
        return Graph(self.vertices, self.edges.withColumns(cols))

    def reverse(self) -> "Graph":
        """Every edge flipped, attributes kept."""
        others = [c for c in self.edges.columns if c not in ("src", "dst")]
        return Graph(self.vertices, self.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others))


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> Graph:
    """Graph whose vertices are all listed ids plus every edge endpoint.

    Endpoints missing from ``vertices`` get null attributes; ``known`` tells them apart.
    """
    attrs = vertices.withColumnRenamed(id_col, "id").withColumn("known", F.lit(True))
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    unknown = ends.distinct().join(attrs.select("id"), "id", "left_anti")
    all_v = attrs.unionByName(unknown.withColumn("known", F.lit(False)), allowMissingColumns=True)
    return Graph(all_v, edges)


def edge_list_graph(edges: DataFrame) -> Graph:
    """Graph whose vertices are only the endpoints of ``edges``."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    return Graph(ends, edges)


def graph_size(g: Graph) -> DataFrame:
    """One row: ``n_vertices, n_edges``."""
    tagged = g.vertices.select(F.col("id").alias("v"), F.lit(0).alias("e")).unionByName(
        g.edges.select(F.lit(None).cast("long").alias("v"), F.lit(1).alias("e"))
    )
    return tagged.agg(
        F.count_distinct("v").alias("n_vertices"), F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("n_edges")
    )


def degrees(g: Graph) -> DataFrame:
    """``id, in_deg, out_deg, deg`` for every vertex; parallel edges count, a loop adds one to each."""
    ends = g.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_deg"), F.sum("o").cast("long").alias("out_deg"))
    out = g.vertices.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("in_deg", F.lit(0)).alias("in_deg"), F.coalesce("out_deg", F.lit(0)).alias("out_deg")
    )
    return out.withColumn("deg", F.col("in_deg") + F.col("out_deg"))


def triplets(g: Graph, src_cols: Mapping[str, str], dst_cols: Mapping[str, str]) -> DataFrame:
    """Each edge with chosen attributes of both endpoints (``{attribute: output name}``)."""
    out = g.edges
    for end, cols in (("src", src_cols), ("dst", dst_cols)):
        if cols:  # an end without wanted attributes needs no join
            out = out.join(g.vertices.select(F.col("id").alias(end), *[F.col(a).alias(n) for a, n in cols.items()]), end, "left")
    return out


def map_triplets(g: Graph, src_cols: Mapping[str, str], dst_cols: Mapping[str, str], **cols: Column) -> Graph:
    """Recompute edge attributes from the edge and its endpoints' attributes.

    ``src_cols``/``dst_cols`` name the endpoint attributes the expressions in ``cols`` use.
    """
    t = triplets(g, src_cols, dst_cols).withColumns(cols)
    keep = list(dict.fromkeys([*g.edges.columns, *cols]))
    return Graph(g.vertices, t.select(*keep))


def join_vertices(g: Graph, table: DataFrame, **cols: Column) -> Graph:
    """Update attributes of the vertices found in ``table`` (keyed by ``id``); others stay unchanged.

    ``cols`` are expressions over the vertex attributes and the table's columns.
    """
    joined = g.vertices.join(table.withColumn("_matched", F.lit(True)), "id", "left")
    updates = {name: F.when(F.col("_matched"), expr).otherwise(F.col(name)) for name, expr in cols.items()}
    return Graph(joined.withColumns(updates).select(*g.vertices.columns), g.edges)


def outer_join_vertices(g: Graph, table: DataFrame, **cols: Column) -> Graph:
    """Recompute vertex attributes from an optional match in ``table``; types may change.

    Unmatched vertices see nulls for the table's columns (use ``coalesce`` for defaults).
    """
    joined = g.vertices.join(table, "id", "left")
    keep = list(dict.fromkeys([*g.vertices.columns, *cols]))
    return Graph(joined.withColumns(cols).select(*keep), g.edges)


def propagate(
    g: Graph,
    initial: Column,
    send: Callable[[Column, Column], Column],
    merge: Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    max_iter: int = 100,
    direction: str = "out",
) -> DataFrame:
    """Pregel-style message passing; returns ``id, value``.

    ``initial`` gives each vertex its start value. Each round, every edge whose sending
    end changed in the previous round (all vertices in the first round) sends
    ``send(sender_value, receiver_value)`` to the other end (a null sends nothing);
    ``merge`` reduces a vertex's messages and ``update(old, merged)`` gives its new value.
    It stops when no vertex changes and raises ``NotConverged`` after ``max_iter`` rounds.
    """
    if direction not in ("out", "in"):
        raise ValueError("direction must be 'out' or 'in'")
    sender, receiver = ("src", "dst") if direction == "out" else ("dst", "src")
    edges = _loop_edges(g.edges.select("src", "dst"))
    values = cut_lineage(g.vertices.select("id", initial.alias("value")))
    active = values.select("id")
    rounds = 0
    try:
        while True:
            if rounds >= max_iter:
                raise NotConverged(f"propagate did not converge within {max_iter} rounds")
            rounds += 1
            msgs = (
                edges.join(active.withColumnRenamed("id", sender), sender, "left_semi")
                .join(values.select(F.col("id").alias(sender), F.col("value").alias("sv")), sender)
                .join(values.select(F.col("id").alias(receiver), F.col("value").alias("rv")), receiver)
                .select(F.col(receiver).alias("id"), send(F.col("sv"), F.col("rv")).alias("msg"))
                .where(F.col("msg").isNotNull())
                .groupBy("id")
                .agg(merge(F.col("msg")).alias("m"))
            )
            stepped = values.join(msgs, "id", "left").select(
                "id",
                F.when(F.col("m").isNull(), F.col("value")).otherwise(update(F.col("value"), F.col("m"))).alias("value"),
                F.col("value").alias("old"),
            )
            state = cut_lineage(stepped)
            values = state.select("id", "value")
            active = state.where(~F.col("value").eqNullSafe(F.col("old"))).select("id")
            if active.isEmpty():
                break
    finally:
        edges.unpersist()
    log.info("propagate converged after %d rounds", rounds)
    return values


def subgraph(g: Graph, vertex_pred: Column, edge_pred: Column | None = None) -> Graph:
    """Vertices passing ``vertex_pred`` and the (passing) edges whose two endpoints survive."""
    kept = g.vertices.where(vertex_pred)
    ids = kept.select("id")
    edges = g.edges if edge_pred is None else g.edges.where(edge_pred)
    edges = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(kept, edges.select(*g.edges.columns))


def group_edges(g: Graph, *aggs: Column) -> Graph:
    """Merge parallel edges into one per ordered (src, dst) pair."""
    return Graph(g.vertices, g.edges.groupBy("src", "dst").agg(*aggs))


def collect_neighbors(g: Graph, direction: str = "in") -> DataFrame:
    """``id, neighbors``: sorted neighbour ids along ``in`` (followers) or ``out`` edges, [] for none."""
    if direction == "in":
        pairs = g.edges.select(F.col("dst").alias("id"), F.col("src").alias("n"))
    elif direction == "out":
        pairs = g.edges.select(F.col("src").alias("id"), F.col("dst").alias("n"))
    else:
        pairs = g.edges.select(F.col("dst").alias("id"), F.col("src").alias("n")).union(
            g.edges.select(F.col("src").alias("id"), F.col("dst").alias("n"))
        )
    lists = pairs.groupBy("id").agg(F.sort_array(F.collect_list("n")).alias("neighbors"))
    return g.vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )


def aggregate_messages(g: Graph, to_dst: Column | None, to_src: Column | None, *aggs: Column, src_attrs=(), dst_attrs=()) -> DataFrame:
    """Send ``to_dst``/``to_src`` along each edge (over its triplet) and reduce per receiving vertex.

    Message expressions may use ``src_<attr>``/``dst_<attr>`` for the listed attributes and
    edge columns; null messages are not sent. ``aggs`` reduce the ``msg`` column. Vertices
    that receive nothing are absent.
    """
    t = triplets(g, {a: f"src_{a}" for a in src_attrs}, {a: f"dst_{a}" for a in dst_attrs})
    parts = []
    if to_dst is not None:
        parts.append(t.select(F.col("dst").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        parts.append(t.select(F.col("src").alias("id"), to_src.alias("msg")))
    msgs = parts[0]
    for p in parts[1:]:
        msgs = msgs.union(p)
    return msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(*aggs)


def oldest_follower(g: Graph, age_col: str = "age", name_col: str = "screen_name") -> DataFrame:
    """Each vertex with its oldest follower (greatest non-null age, then smallest id; without
    any age, the smallest follower id), or nulls when nobody follows it.

    Output: ``id, name, follower_id, follower_name, follower_age``.
    """
    ages = g.vertices.select(F.col("id").alias("src"), F.col(age_col).alias("src_age"))
    rank = F.struct(
        F.col("src_age").isNotNull().alias("has_age"),
        F.coalesce(F.col("src_age"), F.lit(0)).alias("age"),
        (-F.col("src")).alias("neg_id"),
        F.col("src").alias("follower_id"),
    )
    best = (
        g.edges.select("src", "dst")
        .join(ages, "src", "left")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.max(rank).alias("b"))
        .select("id", F.col("b.follower_id").alias("follower_id"))
    )
    follower = g.vertices.select(
        F.col("id").alias("follower_id"), F.col(name_col).alias("follower_name"), F.col(age_col).alias("follower_age")
    )
    return (
        g.vertices.select("id", F.col(name_col).alias("name"))
        .join(best, "id", "left")
        .join(follower, "follower_id", "left")
        .select("id", "name", "follower_id", "follower_name", "follower_age")
    )


def _loop_edges(edges: DataFrame) -> DataFrame:
    """Edges spread evenly over the partitions and cached for the whole loop.

    Loops read the edges every round. Spreading them round-robin (never by a vertex id)
    keeps a hot source or destination from loading one task; each round Spark then
    broadcasts the vertex state when it is small, or shuffles with skew splitting when
    it is not. Lost cache blocks are recomputed from the short lineage.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


def _ensure_converged(name: str, rounds: int, cap: int, done: bool) -> None:
    if not done:
        raise NotConverged(f"{name} did not converge within {cap} rounds")
    log.info("%s converged after %d rounds", name, rounds)


def page_rank(
    g: Graph,
    tol: float = 1e-4,
    reset: float = 0.15,
    max_iter: int = 200,
    fixed_iter: int | None = None,
    check_every: int = 3,
    edges_per_share: int = 100_000,
    many_edges: int = 1_000_000,
) -> tuple[DataFrame, int]:
    """Unnormalised PageRank ``r(v) = reset + (1 - reset) * sum(r(u) / out_deg(u))`` over every edge.

    Weights are ignored, parallel edges each count and vertices without out-edges do
    not redistribute. Runs until the largest change of one round is below ``tol`` (or
    exactly ``fixed_iter`` rounds). Every ``check_every`` rounds the state is saved to
    the checkpoint folder and the last round's change is read from it; each row keeps
    its two previous ranks, so the check needs no extra join. Beyond ``many_edges`` every round
    is saved, since a plan of several rounds passes over the edges more than once for each.

    Changes soon shrink by about the same factor every round. So where the run goes on until it
    settles, ranks jump after a check to where such changes would end. Rounds go on from there as
    before, which come to the same ranks from any start, and only their own changes are tested.
    Once a jump leaves more change than plain rounds would, there are no further ones.
    Returns ``(ranks(id, rank), rounds)`` and raises ``NotConverged`` at ``max_iter``.
    """
    edges = g.edges.select("src", "dst")
    # Each vertex knows its out-degree, and the edges lie sorted by source, so a round moves ranks and
    # sums but no edges. The edges of a source with very many are dealt over several shares.
    out_deg = cut_lineage(
        edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_deg")).withColumn("shares", F.ceil(F.col("out_deg") / edges_per_share).cast("int"))
    )
    many = out_deg.where("shares > 1").select(F.col("id").alias("src"), "shares")
    share = F.pmod(F.monotonically_increasing_id(), F.coalesce("shares", F.lit(1))).cast("int")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        edges.join(F.broadcast(many), "src", "left")
        .select("src", share.alias("share"), "dst")
        .repartition(parts, "src", "share")
        .sortWithinPartitions("src", "share")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    state = cut_lineage(
        g.vertices.select("id").join(out_deg, "id", "left").select("id", "out_deg", "shares", F.lit(1.0).alias("rank"), F.lit(None).cast("double").alias("prev"))
    )
    last, earlier = F.col("rank") - F.col("prev"), F.col("prev") - F.col("before")
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    large = edges.count() > many_edges
    cap = fixed_iter if fixed_iter is not None else max_iter
    rounds, checked, allowed, done = 0, 0, float("inf"), fixed_iter is not None
    while rounds < cap:
        contrib = (
            dealt.join(state.where("shares > 0").select(F.col("id").alias("src"), every_share, (F.col("rank") / F.col("out_deg")).alias("sent")), ["src", "share"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("sent").alias("s"))
        )
        state = state.select("id", "out_deg", "shares", F.col("rank").alias("prev"), F.col("prev").alias("before")).join(contrib, "id", "left").select(
            "id", "out_deg", "shares", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("rank"), "prev", "before"
        )
        rounds += 1
        if rounds % check_every == 0 or rounds == cap:
            state, figures = cut_lineage_observed(
                state, delta=F.max(F.abs(last)), moved=F.sum(F.abs(last)), along=F.sum(last * earlier), size=F.sum(earlier * earlier)
            )
            if fixed_iter is None:
                delta = figures["delta"]
                if delta is None or delta < tol:
                    done = True
                    break
                # A round passes on at most this share of the sum of all changes.
                share_kept = 1.0 - reset
                if figures["moved"] > allowed * (1 + 1e-9):
                    allowed = 0.0
                elif rounds - checked > 2 and figures["size"] and share_kept < 1:
                    factor = min(max(figures["along"] / figures["size"], 0.0), share_kept)
                    state = state.withColumn("rank", F.col("rank") + last * F.lit(factor / (1.0 - factor)))
                    allowed = figures["moved"] * share_kept**check_every
                checked = rounds
        elif large:
            state = cut_lineage(state)
    dealt.unpersist()
    _ensure_converged("page_rank", rounds, cap, done)
    return state.select("id", "rank"), rounds


def _undirected_simple(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, each ordered pair once."""
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    return e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _min_label_spread(labels: DataFrame, edges: DataFrame, max_iter: int, name: str) -> DataFrame:
    """Give every vertex the smallest label among the vertices that reach it along ``edges``.

    ``labels(id, label)`` starts with each vertex's own id. Each round takes the smallest
    label of the in-neighbours, then jumps once through the label (a vertex also takes
    its label's label, which is sound because reaching is transitive), so a path of
    length n is covered in O(log n) rounds. One state write per round.
    """
    labels = cut_lineage(labels)
    edges = _loop_edges(edges)
    rounds = 0
    while True:
        if rounds >= max_iter:
            edges.unpersist()
            raise NotConverged(f"{name} did not converge within {max_iter} rounds")
        rounds += 1
        incoming = (
            edges.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("m"))
        )
        hooked = labels.join(incoming, "id", "left").select(
            "id", F.least("label", F.coalesce("m", "label")).alias("label"), F.col("label").alias("old")
        )
        parents = hooked.select(F.col("id").alias("label"), F.col("label").alias("pl"))
        jumped = hooked.join(parents, "label", "left").select(
            "id", F.least("label", F.coalesce("pl", "label")).alias("label"), "old"
        )
        state, figures = cut_lineage_observed(jumped, changed=F.count_if(F.col("label") < F.col("old")))
        labels = state.select("id", "label")
        if figures["changed"] == 0:
            break
    edges.unpersist()
    log.info("%s converged after %d rounds", name, rounds)
    return labels


def component_labels(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """``id, component`` for every vertex that an edge of ``edges(src, dst)`` touches.

    Large-star and small-star steps by turns: the first hangs every larger neighbour of a
    vertex on the smallest vertex it knows, the second does so for the smaller ones. Both
    keep components as they are and flatten them into stars around their smallest vertex,
    so a path of n vertices needs a number of rounds that grows with log n. The edge count
    never grows, and hot centres meet partial minima and joins that Spark can split.
    """
    state, print_before = cut_lineage_observed(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct(),
        **_edge_print(),
    )
    for rounds in range(1, max_iter + 1):
        both = state.union(state.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Stored before the join: Spark can split a hot centre only where no aggregate stands in between.
        centre = cut_lineage(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")))
        large = (
            both.where(F.col("dst") > F.col("src"))
            .join(centre, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
            .distinct()
        )
        # Every edge now points from the larger to the smaller vertex.
        low = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = (
            large.join(low, "src")
            .select(F.explode(F.array("src", "dst")).alias("src"), F.col("m").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        state, print_after = cut_lineage_observed(small, **_edge_print())
        if print_after == print_before:
            log.info("component_labels converged after %d rounds", rounds)
            roots = state.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            return state.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(roots)
        print_before = print_after
    raise NotConverged(f"component_labels did not converge within {max_iter} rounds")


def _edge_print() -> dict[str, Column]:
    """Aggregates that tell whether a round changed the edge set."""
    return {"edges": F.count("*"), "mark": F.bit_xor(F.xxhash64("src", "dst"))}


def connected_components(g: Graph, max_iter: int = 100) -> DataFrame:
    """``id, component``: undirected components labelled by their smallest vertex id."""
    labels = component_labels(g.edges, max_iter)
    return g.vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def strong_components(g: Graph, num_iter: int = 200) -> DataFrame:
    """``id, component``: strongly connected components labelled by their smallest id.

    Vertices joined by edges both ways are strongly connected, so they are merged first, in
    the few rounds that undirected components take; the rest works on the merged graph.
    """
    edges = cut_lineage(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    merged = cut_lineage(component_labels(edges.join(back, ["src", "dst"], "left_semi")))
    ids = g.vertices.select("id").distinct().join(merged, "id", "left").select("id", F.coalesce("component", "id").alias("root"))
    ids = cut_lineage(ids)
    for end in ("src", "dst"):
        renamed = merged.withColumnsRenamed({"id": end, "component": "_root"})
        edges = edges.join(renamed, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    strong = _coloured_components(Graph(ids.select(F.col("root").alias("id")).distinct(), edges), num_iter)
    return ids.join(strong.withColumnRenamed("id", "root"), "root").select("id", "component")


def _coloured_components(g: Graph, num_iter: int) -> DataFrame:
    """``strong_components`` of a graph without pairs of opposite edges.

    Forward-backward colouring. In each phase every vertex gets ``f`` = the smallest id
    that reaches it and ``b`` = the smallest id it reaches (both by minimum-label
    spreading). A vertex with ``f == b`` reaches and is reached by that id, so it is
    finished with component ``f``. All members of one component share ``(f, b)``, so the
    others split into groups by ``(f, b)``, edges between groups are dropped and the
    next phase repeats inside the groups. Every phase finishes at least the smallest
    vertex of each group. ``num_iter`` caps the phases and every spreading loop.
    """
    vertices = cut_lineage(g.vertices.select("id").distinct())
    edges = cut_lineage(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    parts = []
    phase = 0
    while True:
        if phase >= num_iter:
            raise NotConverged(f"strong_components did not finish within {num_iter} phases")
        phase += 1
        start = vertices.select("id", F.col("id").alias("label"))
        fwd = _min_label_spread(start, edges, num_iter, "scc forward")
        reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        bwd = _min_label_spread(start, reverse, num_iter, "scc backward")
        fb = cut_lineage(
            fwd.withColumnRenamed("label", "f").join(bwd.withColumnRenamed("label", "b"), "id")
        )
        parts.append(fb.where(F.col("f") == F.col("b")).select("id", F.col("f").alias("component")))
        rest = fb.where(F.col("f") != F.col("b"))
        vertices = cut_lineage(rest.select("id"))
        if vertices.isEmpty():
            break
        edges = cut_lineage(
            edges.join(rest.select(F.col("id").alias("src"), F.col("f").alias("fs"), F.col("b").alias("bs")), "src")
            .join(rest.select(F.col("id").alias("dst"), F.col("f").alias("fd"), F.col("b").alias("bd")), "dst")
            .where((F.col("fs") == F.col("fd")) & (F.col("bs") == F.col("bd")))
            .select("src", "dst")
        )
    log.info("strong_components finished after %d phases", phase)
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def hops_to(g: Graph, target: int, max_iter: int = 100) -> DataFrame:
    """``id, hops``: fewest directed edges from each vertex to ``target`` (absent if unreachable).

    A breadth-first search backwards from the target. Each round's new frontier is
    written as one more ``round=k`` folder of a single table, so the set of reached
    vertices is simply that table read whole; a round writes only its frontier.
    """
    edges = _loop_edges(g.edges.select("src", "dst").distinct())
    spark = g.edges.sparkSession
    folder = new_lineage_folder(spark)
    start = g.vertices.where(F.col("id") == F.lit(target)).select("id", F.lit(0).alias("hops"))
    start.write.parquet(f"{folder}/round=0")
    frontier = spark.read.parquet(f"{folder}/round=0")
    rounds = 0
    while not frontier.isEmpty():
        if rounds >= max_iter:
            edges.unpersist()
            raise NotConverged(f"hops_to did not converge within {max_iter} rounds")
        rounds += 1
        known = spark.read.parquet(folder).select("id")
        step = (
            edges.join(frontier.select(F.col("id").alias("dst")), "dst", "left_semi")
            .select(F.col("src").alias("id"))
            .distinct()
            .join(known, "id", "left_anti")
            .select("id", F.lit(rounds).alias("hops"))
        )
        step.write.parquet(f"{folder}/round={rounds}")
        frontier = spark.read.parquet(f"{folder}/round={rounds}")
    edges.unpersist()
    log.info("hops_to converged after %d rounds", rounds)
    return spark.read.parquet(folder).select("id", F.col("hops").cast("int"))


def triangle_count(g: Graph) -> DataFrame:
    """``id, triangles`` for every vertex of the undirected simple graph (loops and repeats ignored).

    Edges are oriented from lower to higher (degree, id), so every vertex keeps at most
    about sqrt(2m) out-neighbours. Each oriented edge (u, v) intersects the two
    out-neighbour sets; every common neighbour w closes one triangle, found exactly once.
    """
    und = _undirected_simple(g.edges)
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("d"))
    ranked = (
        und.join(deg.select(F.col("id").alias("src"), F.col("d").alias("ds")), "src")
        .join(deg.select(F.col("id").alias("dst"), F.col("d").alias("dd")), "dst")
        .where(F.struct("ds", "src") < F.struct("dd", "dst"))
        .select("src", "dst")
    )
    ranked = cut_lineage(ranked)
    out = ranked.groupBy(F.col("src").alias("id")).agg(F.collect_set("dst").alias("nbrs"))
    tri = (
        ranked.join(out.select(F.col("id").alias("src"), F.col("nbrs").alias("nu")), "src")
        .join(out.select(F.col("id").alias("dst"), F.col("nbrs").alias("nv")), "dst")
        .select("src", "dst", F.explode(F.array_intersect("nu", "nv")).alias("w"))
    )
    corners = tri.select(F.explode(F.array("src", "dst", "w")).alias("id"))
    counts = corners.groupBy("id").agg(F.count("*").alias("triangles"))
    return g.vertices.select("id").distinct().join(counts, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def core_numbers(g: Graph, max_iter: int = 500) -> DataFrame:
    """``id, core``: the greatest k for which a vertex lies in a set whose members each have k neighbours in it.

    Direction, loops and parallel edges do not matter. Every vertex starts with its number of
    neighbours and then takes, again and again, the largest k for which k of its neighbours have k
    or more; what stays is the core number. A round counts a vertex's neighbours by their value,
    so a hub is a few partial counts and never a list of neighbours. Values only fall: once their
    sum rests, all do. Raises ``NotConverged`` if that takes more than ``max_iter`` rounds.
    """
    links = _loop_edges(_undirected_simple(g.edges))
    state, figures = cut_lineage_observed(links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("core")), total=F.sum("core"))
    downward = Window.partitionBy("id").orderBy(F.desc("core"))
    rounds, done = 0, figures["total"] is None
    while not done and rounds < max_iter:
        rounds += 1
        by_value = (
            links.join(state.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"), "core")
            .agg(F.count("*").alias("n"))
        )
        held = by_value.select("id", F.least("core", F.sum("n").over(downward)).alias("core")).groupBy("id").agg(F.max("core").alias("core"))
        before = figures["total"]
        state, figures = cut_lineage_observed(held, total=F.sum("core"))
        done = figures["total"] == before
    links.unpersist()
    _ensure_converged("core_numbers", rounds, max_iter, done)
    return g.vertices.select("id").distinct().join(state, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def two_step_counts(links: DataFrame, block: int = 1000) -> DataFrame:
    """``src, dst, common``: over how many vertices v the distinct ``links(src, dst)`` lead from src to v to dst.

    A vertex with many links on either side is cut into blocks of about ``block`` links, and every
    block in meets every block out under a key of its own, so no hub lands in one task.
    """
    sides = links.select(F.col("dst").alias("via"), F.lit(1).alias("i"), F.lit(0).alias("o")).union(links.select("src", F.lit(0), F.lit(1)))
    blocks = sides.groupBy("via").agg(F.ceil(F.sum("i") / block).cast("int").alias("ins"), F.ceil(F.sum("o") / block).cast("int").alias("outs"))
    blocks = cut_lineage(blocks.where("ins > 0 and outs > 0"))
    own = lambda column, count: F.pmod(F.xxhash64(column), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    into = links.withColumnRenamed("dst", "via").join(blocks, "via").select("via", "src", own("src", "ins").alias("a"), every("outs").alias("b"))
    out = links.withColumnRenamed("src", "via").join(blocks, "via").select("via", "dst", every("ins").alias("a"), own("dst", "outs").alias("b"))
    return into.join(out, ["via", "a", "b"]).groupBy("src", "dst").agg(F.count("*").alias("common"))


def suggest_links(g: Graph, k: int = 10) -> DataFrame:
    """``id, rank, suggested_id, common``: for each vertex the ``k`` it might link to next.

    Candidates are the listed vertices (``known``) two steps away and not linked to yet, those
    reached over the most vertices first, then those of smallest id. Loops do not count.
    """
    links = cut_lineage(g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    # An existing link is one more row of its pair, which saves a join against all candidates.
    pairs = two_step_counts(links).union(links.select("src", "dst", F.lit(None).cast("long")))
    fresh = pairs.groupBy("src", "dst").agg(F.sum("common").alias("common"), F.count_if(F.col("common").isNull()).alias("linked"))
    listed = g.vertices.where("known").select("id")
    fresh = (
        fresh.where((F.col("linked") == 0) & (F.col("src") != F.col("dst")))
        .join(listed.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(listed.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    order = Window.partitionBy("src").orderBy(F.desc("common"), "dst")
    ranked = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("src").alias("id"), "rank", F.col("dst").alias("suggested_id"), "common")
