"""Neighbourhood extraction around seeds, as joins rather than a graph database.

For every start node ``s`` its *core* holds the nodes reachable by a path of at
most ``depth`` edges, in either direction, in which every node after ``s`` is not
a terminator.  Terminators adjacent to a core are attached with their linking
edges, and nothing beyond them is added.

All functions accept ``by``: grouping columns carried by the start nodes (for
example ``merchant_id``) so that many independent extractions run as one plan;
rows of one group never influence another.

Scale notes: each search is a breadth-first join per hop between the frontier
and the adjacency, with a ``left_anti`` against what was visited.  The subgraph
itself comes from one search keyed by node (``least_depth_ball``), so a hub next
to many starts is expanded once; per-start cores (``khop_expand``) are built only
where a result is reported per start.  Induced edges are found without pairing
edges with starts: an edge whose one end lies below the depth limit and whose
other end is not a terminator is always induced; only edges with both ends at
the limit need the shared-start test, done by walking down the depth layers
with pairs of nodes: the starts behind a shared hub are never listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import DEFAULT_TERMINATORS, is_terminator
from ringwise.operators.graph import adjacency, node_scan, valid_edges
from ringwise.session import materialize


def node_flags(nodes: DataFrame, terminators: Sequence[str] = DEFAULT_TERMINATORS) -> DataFrame:
    return nodes.select("node_id", is_terminator(F.col("labels"), terminators).alias("is_term"))


#: What ``marked_edges`` says about each end.
KINDS = ("open", "term")


def node_kinds(nodes: DataFrame, terminators: Sequence[str] = DEFAULT_TERMINATORS) -> DataFrame:
    """Per node id, whether a search may pass through it (``open``) and whether it is a terminator (``term``).

    Rows that share an id may differ, so that both are true.
    """
    return node_flags(nodes, terminators).groupBy("node_id").agg(
        F.bool_or(~F.col("is_term")).alias("open"), F.bool_or("is_term").alias("term"))


def marked_edges(kinds: DataFrame, edges: DataFrame, extra=()) -> DataFrame:
    """Valid edges with the kinds of both ends, so that later steps need not look at the nodes again."""
    return valid_edges(kinds, edges, extra, KINDS)


def edges_around(edges: DataFrame, ball: DataFrame) -> DataFrame:
    """The edges with at least one end in the ball: no other edge is induced or attached."""
    src, dst = (ball.select(F.col("node_id").alias(end)) for end in ("src", "dst"))
    return edges.join(src, "src", "left_semi").unionByName(
        edges.join(src, "src", "left_anti").join(dst, "dst", "left_semi").select(*edges.columns))


def seed_match(nodes: DataFrame, seeds: DataFrame, by=()) -> DataFrame:
    """Start nodes: nodes having the seed's label among their labels and exactly its value."""
    by = list(by)
    keyed = (nodes.where(F.col("value").isNotNull())
                  .select("node_id", F.explode("labels").alias("label"), "value"))
    wanted = seeds.select(*by, "label", "value").distinct()
    return wanted.join(keyed, ["label", "value"]).select(*by, "node_id", "label", "value").distinct()


def khop_expand(nodes: DataFrame, edges: DataFrame, starts: DataFrame, depth: int = 2,
                terminators: Sequence[str] = DEFAULT_TERMINATORS, by=(),
                checkpoint_after: int = 3) -> DataFrame:
    """Cores as ``(*by, seed_node_id, node_id, depth)``; depth is the shortest path length.

    ``starts`` holds ``(*by, node_id)``.  Every hop joins the frontier to the
    adjacency restricted to non-terminator targets (filtered once, not per hop).
    Deep searches cut the lineage with a reliable checkpoint every few hops.
    """
    by = list(by)
    flags = node_flags(nodes, terminators)
    adj = adjacency(nodes, edges).select("node_id", "nbr").distinct()
    adj_open = adj.join(flags.where(~F.col("is_term")).select(F.col("node_id").alias("nbr")), "nbr", "left_semi")
    key = [*by, "seed_node_id", "node_id"]
    frontier = (starts.select(*by, F.col("node_id").alias("seed_node_id"), "node_id").distinct())
    visited = frontier.withColumn("depth", F.lit(0))
    for d in range(1, depth + 1):
        step = (frontier.join(adj_open, "node_id")
                        .select(*by, "seed_node_id", F.col("nbr").alias("node_id")).distinct())
        step = step.join(visited.select(*key), key, "left_anti")
        visited = visited.unionByName(step.withColumn("depth", F.lit(d)))
        frontier = step
        if checkpoint_after and d >= checkpoint_after and d < depth:
            visited = materialize(visited, "khop")
            frontier = visited.where(F.col("depth") == d).select(*key)
    return visited.select(*key, F.col("depth").cast("int").alias("depth"))


def least_depth_ball(nodes: DataFrame, edges: DataFrame, starts: DataFrame, depth: int = 2,
                     terminators: Sequence[str] = DEFAULT_TERMINATORS, by=(), checked: bool = False) -> DataFrame:
    """Union of all cores with each node's least depth: ``(*by, node_id, depth)``.

    One breadth-first search from all starts at once, keyed by node rather than by
    (start, node): a hub next to many starts is expanded once, not once per start.
    Equal to the union of ``khop_expand`` cores with the minimum depth per node.
    ``checked`` edges are ``marked_edges``, with which the nodes are not read.
    """
    by = list(by)
    edges = edges if checked else marked_edges(node_kinds(nodes, terminators), edges)
    # Without the filter, the optimizer adds one to all hops but the last, which then builds an adjacency of its own.
    adj_open = adjacency(None, edges, to="open").select("node_id", "nbr").where("node_id IS NOT NULL AND nbr IS NOT NULL").distinct()
    key = [*by, "node_id"]
    frontier = starts.select(*key).distinct()
    visited = frontier.withColumn("depth", F.lit(0))
    for d in range(1, depth + 1):
        step = frontier.join(adj_open, "node_id").select(*by, F.col("nbr").alias("node_id")).distinct()
        step = step.join(visited.select(*key), key, "left_anti")
        visited = visited.unionByName(step.withColumn("depth", F.lit(d)))
        frontier = step
        if d % 3 == 0 and d < depth:
            visited = materialize(visited, "ball")
            frontier = visited.where(F.col("depth") == d).select(*key)
    return visited.select(*key, F.col("depth").cast("int").alias("depth"))


def pairs_with_common_start(pairs: DataFrame, steps: DataFrame, depth: int, by=()) -> DataFrame:
    """The pairs ``(*by, a, b)`` of nodes at ``depth`` that some start reaches both.

    ``steps`` has ``(*by, node_id, nbr, depth)`` for neighbours one layer closer to the starts, at ``depth``.  Two nodes
    have a common start if they share a neighbour in the layer below, or if two of their neighbours there have one.  A shared
    neighbour is looked up from the end that has fewer of them.
    """
    by = list(by)
    left = pairs.select(*by, "a", "b", F.col("a").alias("x"), F.col("b").alias("y"))
    found = []
    for d in range(depth - 1, -1, -1):
        down = steps.where(F.col("depth") == d).select(*by, "node_id", "nbr")
        degree = down.groupBy(*by, "node_id").agg(F.count("*").alias("n"))
        fronts = left.select(*by, "x", "y").distinct()
        for end in ("x", "y"):
            fronts = fronts.join(degree.select(*by, F.col("node_id").alias(end), F.col("n").alias(f"n_{end}")), [*by, end])
        fronts = fronts.withColumn("node_id", F.when(F.col("n_x") <= F.col("n_y"), F.col("x")).otherwise(F.col("y")))
        shared = (fronts.join(down, [*by, "node_id"])
                        .withColumn("node_id", F.when(F.col("n_x") <= F.col("n_y"), F.col("y")).otherwise(F.col("x")))
                        .join(down, [*by, "node_id", "nbr"], "left_semi").select(*by, "x", "y").distinct())
        found.append(materialize(left.join(shared, [*by, "x", "y"]).select(*by, "a", "b").distinct(), "common-start"))
        if d:
            ends = [down.select(*by, F.col("node_id").alias(end), F.col("nbr").alias(f"next_{end}")) for end in ("x", "y")]
            left = (left.join(found[-1], [*by, "a", "b"], "left_anti").join(ends[0], [*by, "x"]).join(ends[1], [*by, "y"])
                        .select(*by, "a", "b", F.least("next_x", "next_y").alias("x"), F.greatest("next_x", "next_y").alias("y")))
            left = materialize(left.distinct(), "pairs-below")
    out = pairs.select(*by, "a", "b").limit(0)
    for part in found:
        out = out.unionByName(part)
    return out


def induced_edges_from_ball(nodes: DataFrame, edges: DataFrame, ball: DataFrame, depth: int = 2,
                            terminators: Sequence[str] = DEFAULT_TERMINATORS, by=(), checked: bool = False) -> DataFrame:
    """Induced edges found from least depths, without per-start cores.

    An edge whose one end lies below the depth limit and whose other end is not
    a terminator is induced.  Otherwise both ends sit exactly at the limit (an
    edge between two terminator starts is never induced), and the edge is
    induced when some start reaches both ends.  A start reaches a node at least
    depth D exactly by a path through nodes of least depth 0, 1, ..., D, so
    common starts are found by walking down the depth layers.
    Returns ``(*by, edge_id, src, dst, rel_type)``.
    """
    by = list(by)
    edges = edges if checked else marked_edges(node_kinds(nodes, terminators), edges, ["rel_type"])
    e = valid_edges(None, edges, ["rel_type", "src_open", "dst_open"]).where("src_open OR dst_open")
    src_side = ball.select(*by, F.col("node_id").alias("src"), F.col("depth").alias("ds"))
    dst_side = ball.select(*by, F.col("node_id").alias("dst"), F.col("depth").alias("dd"))
    sure = ((F.col("ds") < depth) & F.col("dst_open")) | ((F.col("dd") < depth) & F.col("src_open"))
    cols = [*by, "edge_id", "src", "dst", "rel_type"]
    both = materialize(e.join(src_side, "src").join(dst_side, [*by, "dst"]).select(*cols, sure.alias("sure")), "edges-within")
    quick = both.where("sure").select(*cols)
    rest = materialize(both.where("NOT sure").select(*cols), "induced-rest")
    near = (adjacency(None, edges).select("node_id", "nbr").distinct()
            .join(ball.withColumnRenamed("depth", "from"), "node_id")
            .join(ball.withColumnRenamed("node_id", "nbr"), [*by, "nbr"]).where(F.col("from") == F.col("depth") + 1))
    steps = materialize(near.select(*by, "node_id", "nbr", "depth"), "layer-steps")
    pairs = rest.select(*by, F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    common = pairs_with_common_start(pairs, steps, depth, by).select(*by, F.col("a").alias("src"), F.col("b").alias("dst"))
    return quick.unionByName(rest.join(common, [*by, "src", "dst"], "left_semi").select(*cols))


def induced_edges(nodes: DataFrame, edges: DataFrame, cores: DataFrame, depth: int = 2,
                  terminators: Sequence[str] = DEFAULT_TERMINATORS, by=()) -> DataFrame:
    """Edges (not self-loops) with both ends in the core of one common start.

    Returns ``(*by, edge_id, src, dst, rel_type)``.
    """
    by = list(by)
    flags = node_flags(nodes, terminators)
    least = (cores.groupBy(*by, "node_id").agg(F.min("depth").alias("d"))
                  .join(flags, "node_id"))
    e = valid_edges(nodes, edges, extra=["rel_type"])
    src_side = least.select(*by, F.col("node_id").alias("src"), F.col("d").alias("ds"), F.col("is_term").alias("ts"))
    dst_side = least.select(*by, F.col("node_id").alias("dst"), F.col("d").alias("dd"), F.col("is_term").alias("td"))
    both = e.join(src_side, "src").join(dst_side, [*by, "dst"])
    sure = ((F.col("ds") < depth) & ~F.col("td")) | ((F.col("dd") < depth) & ~F.col("ts"))
    cols = [*by, "edge_id", "src", "dst", "rel_type"]
    quick = both.where(sure).select(*cols)
    rest = both.where(~sure).select(*cols)
    core_src = cores.select(*by, "seed_node_id", F.col("node_id").alias("src"))
    core_dst = cores.select(*by, "seed_node_id", F.col("node_id").alias("dst"))
    tested = (rest.join(core_src, [*by, "src"])
                  .join(core_dst, [*by, "seed_node_id", "dst"], "left_semi")
                  .select(*cols).distinct())
    return quick.unionByName(tested)


def terminator_attach(nodes: DataFrame, edges: DataFrame, cores: DataFrame,
                      terminators: Sequence[str] = DEFAULT_TERMINATORS, by=(), checked: bool = False) -> DataFrame:
    """Edges joining a core node to an existing terminator: ``(*by, edge_id, core_node_id, terminator_node_id)``.

    ``cores`` may be per-start cores or the least-depth ball; only the node set is read.
    """
    by = list(by)
    edges = edges if checked else marked_edges(node_kinds(nodes, terminators), edges)
    adj_t = adjacency(None, edges, to="term")
    core_nodes = cores.select(*by, "node_id").distinct()
    return (adj_t.join(core_nodes, "node_id")
                 .select(*by, "edge_id", F.col("node_id").alias("core_node_id"),
                         F.col("nbr").alias("terminator_node_id")))


def subgraph_nodes(nodes: DataFrame, cores: DataFrame, attached: DataFrame, by=()) -> DataFrame:
    """Union of cores and attached terminators, once each, with node_scan columns and least depth.

    ``cores`` may be per-start cores or the least-depth ball; only node and depth are read.
    """
    by = list(by)
    core_depth = cores.groupBy(*by, "node_id").agg(F.min("depth").alias("depth"))
    terms = attached.select(*by, F.col("terminator_node_id").alias("node_id")).distinct()
    ids = core_depth.join(terms, [*by, "node_id"], "full_outer")
    return (ids.join(node_scan(nodes), "node_id")
               .select(*by, "node_id", "label", "value", "first_seen", "last_seen", "fraud_count",
                       F.col("depth").cast("int").alias("depth")))


def subgraph_edges(edges: DataFrame, induced: DataFrame, attached: DataFrame, by=()) -> DataFrame:
    """Induced core edges plus terminator links, once each, with graph_edges columns."""
    by = list(by)
    ids = induced.select(*by, "edge_id").unionByName(attached.select(*by, "edge_id")).distinct()
    return ids.join(edges.select("edge_id", "src", "dst", "rel_type", "rel_count", "first_seen", "last_seen"),
                    "edge_id")


class Subgraph:
    """The extracted neighbourhood of a set of seeds, as lazy DataFrames.

    ``ball`` holds every core node with its least depth over all starts.
    """

    def __init__(self, starts, ball, induced, attached, nodes, edges):
        self.starts = starts
        self.ball = ball
        self.induced = induced
        self.attached = attached
        self.nodes = nodes
        self.edges = edges


def extract_subgraph(nodes: DataFrame, edges: DataFrame, seeds: DataFrame, depth: int = 2,
                     terminators: Sequence[str] = DEFAULT_TERMINATORS, by=()) -> Subgraph:
    """Seeds ``(*by, label, value)`` to the subgraph of their cores and attached terminators.

    Nothing here is keyed by (start, node): the node set comes from one
    multi-start search, so the work does not grow with the number of starts
    that share a hub.  Edges are checked against the nodes once, and what
    follows the search reads only those around the ball.
    """
    kinds = materialize(node_kinds(nodes, terminators), "node-kinds")
    edges = materialize(marked_edges(kinds, edges, ["rel_type", "rel_count", "first_seen", "last_seen"]), "valid-edges")
    starts = materialize(seed_match(nodes, seeds, by), "starts")
    ball = materialize(least_depth_ball(nodes, edges, starts.select(*by, "node_id"), depth, terminators, by, True),
                       "ball")
    edges = materialize(edges_around(edges, ball), "edges-around")
    induced = induced_edges_from_ball(nodes, edges, ball, depth, terminators, by, True)
    attached = materialize(terminator_attach(nodes, edges, ball, terminators, by, True), "attached")
    return Subgraph(starts, ball, induced, attached,
                    materialize(subgraph_nodes(nodes, ball, attached, by), "subgraph-nodes"),
                    materialize(subgraph_edges(edges, induced, attached, by), "subgraph-edges"))


def seed_fraud_distance(nodes: DataFrame, edges: DataFrame, starts: DataFrame, max_hops: int = 3,
                        terminators: Sequence[str] = DEFAULT_TERMINATORS) -> DataFrame:
    """Per start node: hops to the nearest node with fraud, and fraud nodes within reach."""
    cores = khop_expand(nodes, edges, starts.select("node_id").distinct(), max_hops, terminators)
    fraud = nodes.where(F.col("fraud_count") > 0).select("node_id")
    hits = cores.join(fraud, "node_id", "left_semi")
    per = hits.groupBy("seed_node_id").agg(F.min("depth").alias("distance"),
                                           F.countDistinct("node_id").alias("fraud_nodes"))
    base = starts.select(F.col("node_id").alias("seed_node_id")).distinct()
    return base.join(per, "seed_node_id", "left").select(
        "seed_node_id", F.col("distance").cast("int").alias("distance"),
        F.coalesce("fraud_nodes", F.lit(0).cast("bigint")).alias("fraud_nodes"))


def seed_neighbourhood_profile(nodes: DataFrame, cores: DataFrame, attached: DataFrame) -> DataFrame:
    """Per start and label: distinct nodes in its core or attached to its core as terminators."""
    core_nodes = cores.select("seed_node_id", "node_id")
    terms = (attached.join(cores.select("seed_node_id", F.col("node_id").alias("core_node_id")), "core_node_id")
                     .select("seed_node_id", F.col("terminator_node_id").alias("node_id")))
    members = core_nodes.unionByName(terms).distinct()
    labels = node_scan(nodes).select("node_id", "label")
    return (members.join(labels, "node_id")
                   .groupBy("seed_node_id", "label").agg(F.count(F.lit(1)).alias("nodes")))
