"""Extraction and masking jobs against the plain-Python model on small tables."""

import os
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringwise.operators import seeds as S
from ringwise.operators import traversal as T
from ringwise.plans import graph_jobs, log_jobs
from ringwise.sources.tables import read_table
from tests import reference_model as RM
from tests.helpers import assert_same_rows


def _pdf(base, table):
    df = duckdb.connect().execute(f"SELECT * FROM read_parquet('{base}/{table}.parquet')").df()
    return df.astype(object).where(pd.notna(df), None)


def _window_logs(base, start="2024-04-01", end="2024-04-14"):
    logs = _pdf(base, "api_logs")
    counts = logs.groupby("merchant_id").size().reset_index(name="n")
    m = counts.sort_values(["n", "merchant_id"], ascending=[False, True]).iloc[0]["merchant_id"]
    dates = pd.to_datetime(dict(year=logs.year, month=logs.month, day=logs.day))
    keep = (logs.merchant_id == m) & (dates >= start) & (dates <= end)
    return logs[keep], m


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    nodes, edges = _pdf(base, "graph_nodes"), _pdf(base, "graph_edges")
    graph = RM.Graph(nodes, edges)
    logs, merchant = _window_logs(base)
    latest = RM.latest(RM.seeds(logs, {"pan-profile", "pan-advanced"}))
    return base, graph, latest, merchant


def test_seed_dispatch_matches_python_json(spark, data_root):
    base = os.path.join(data_root, "odd")
    logs = _pdf(base, "api_logs")
    expected = pd.DataFrame(RM.seeds(logs, set(RM.EVENT_LABELS)),
                            columns=["merchant_id", "event", "label", "value", "request_ts"])
    actual = S.registered_seeds(read_table(spark, base, "api_logs")).toPandas()
    assert_same_rows(actual, expected)


def test_quarantine_reasons_match_python_json(spark, data_root):
    base = os.path.join(data_root, "odd")
    logs = _pdf(base, "api_logs")
    rows = []
    for r in logs.itertuples(index=False):
        if r.event in RM.EVENT_LABELS:
            _, reason = RM.verdict(r.request_body, RM.EVENT_LABELS[r.event])
            if reason:
                rows.append((r.request_id, r.merchant_id, r.event, r.request_body, reason))
    expected = pd.DataFrame(rows, columns=["request_id", "merchant_id", "event", "request_body", "reason"])
    from ringwise.operators.logs import body_quarantine
    actual = body_quarantine(read_table(spark, base, "api_logs")).toPandas()
    assert_same_rows(actual, expected)


def test_seed_latest(spark, case):
    base, _, latest, _ = case
    expected = pd.DataFrame([(e, lb, v, ts) for (e, lb, v), ts in latest.items()],
                            columns=["event", "label", "value", "request_ts"])
    assert_same_rows(log_jobs.seed_latest(spark, base).toPandas(), expected)


def test_cores_edges_and_nodes(spark, case):
    base, graph, latest, _ = case
    seed_keys = {(lb, v) for (_, lb, v) in latest}
    starts = {n for n, _, _ in graph.matches(seed_keys)}
    cores, induced, attached, node_ids, edge_ids = RM.extract(graph, starts)
    x = graph_jobs.Extraction(spark, base)
    exp_cores = pd.DataFrame([(s, n, d) for s, c in cores.items() for n, d in c.items()],
                             columns=["seed_node_id", "node_id", "depth"])
    assert_same_rows(x.cores().toPandas(), exp_cores)
    least = exp_cores.groupby("node_id").depth.min().reset_index()
    assert_same_rows(x.sub.ball.toPandas(), least)
    assert sorted(x.sub.induced.toPandas().edge_id.tolist()) == sorted(induced)
    exp_att = pd.DataFrame(sorted(attached), columns=["edge_id", "core_node_id", "terminator_node_id"])
    assert_same_rows(x.sub.attached.toPandas(), exp_att)
    assert sorted(x.sub.nodes.toPandas().node_id.tolist()) == sorted(node_ids)
    assert sorted(x.sub.edges.toPandas().edge_id.tolist()) == sorted(edge_ids)


def test_depth_zero_to_three_on_hand_built_graph(spark):
    # A made-up chain s - a - b - c with a name hub n attached to a, and a branch b - n2 (terminator).
    nodes = spark.createDataFrame(
        [(1, ["pan"], "s"), (2, ["mobile"], "a"), (3, ["email"], "b"), (4, ["dlNumber"], "c"),
         (5, ["fullName"], "n"), (6, ["completeAddress"], "n2"), (7, ["mobile"], "behind-name")],
        "node_id bigint, labels array<string>, value string").withColumns(
        {"first_seen": F.lit(None).cast("timestamp_ntz"), "last_seen": F.lit(None).cast("timestamp_ntz"),
         "fraud_count": F.lit(None).cast("bigint")})
    edges = spark.createDataFrame(
        [(10, 1, 2, "relatedTo"), (11, 3, 2, "relatedTo"), (12, 3, 4, "deListed"), (13, 2, 5, "relatedTo"),
         (14, 5, 7, "relatedTo"), (15, 3, 6, "relatedTo"), (16, 2, 2, "relatedTo"), (17, 2, 99, "relatedTo")],
        "edge_id bigint, src bigint, dst bigint, rel_type string")
    starts = spark.createDataFrame([(1,)], "node_id bigint")
    expected_depths = {0: {1: 0}, 1: {1: 0, 2: 1}, 2: {1: 0, 2: 1, 3: 2}, 3: {1: 0, 2: 1, 3: 2, 4: 3}}
    for depth, want in expected_depths.items():
        cores = T.khop_expand(nodes, edges, starts, depth)
        got = {r.node_id: r.depth for r in cores.collect()}
        assert got == want, (depth, got)
    cores = T.khop_expand(nodes, edges, starts, 2)
    attached = {(r.edge_id, r.core_node_id, r.terminator_node_id)
                for r in T.terminator_attach(nodes, edges, cores).collect()}
    assert attached == {(13, 2, 5), (15, 3, 6)}
    induced = {r.edge_id for r in T.induced_edges(nodes, edges, cores, 2).collect()}
    assert induced == {10, 11}


def test_edges_between_nodes_at_the_depth_limit(spark):
    # Made-up graph: starts 1 and 2; 1-3-5 and 1-4-6 put 5 and 6 at depth 2 of start 1, so 5-6 is induced;
    # 2-7-8 puts 8 at depth 2 of start 2 only, so 6-8 joins two cores but is not induced.
    # Node 9 is a hub at depth 1 of both starts; 10 and 11 hang off it at depth 2 (edge 10-11 induced).
    ids = range(1, 12)
    nodes = spark.createDataFrame([(i, ["mobile"], f"v{i}") for i in ids],
                                  "node_id bigint, labels array<string>, value string")
    pairs = [(1, 3), (3, 5), (1, 4), (4, 6), (5, 6), (2, 7), (7, 8), (6, 8), (1, 9), (2, 9), (9, 10), (9, 11),
             (10, 11)]
    edges = spark.createDataFrame([(100 + k, a, b, "relatedTo") for k, (a, b) in enumerate(pairs)],
                                  "edge_id bigint, src bigint, dst bigint, rel_type string")
    starts = spark.createDataFrame([(1,), (2,)], "node_id bigint")
    cores = T.khop_expand(nodes, edges, starts, 2)
    per_start = {r.edge_id for r in T.induced_edges(nodes, edges, cores, 2).collect()}
    ball = T.least_depth_ball(nodes, edges, starts, 2)
    from_ball = {r.edge_id for r in T.induced_edges_from_ball(nodes, edges, ball, 2).collect()}
    expected = {100 + k for k, p in enumerate(pairs) if p != (6, 8)}
    assert per_start == from_ball == expected
    least = {r.node_id: r.depth for r in ball.collect()}
    assert least == {1: 0, 2: 0, 3: 1, 4: 1, 7: 1, 9: 1, 5: 2, 6: 2, 8: 2, 10: 2, 11: 2}


def test_shared_hub_is_expanded_once(spark):
    # Made-up star: 60 seeds all linked to one placeholder phone that links to 60 other numbers,
    # so per-seed cores hold 60 x 121 rows while the subgraph has 121 nodes.
    seeds = [(i, ["pan"], f"p{i}") for i in range(1, 61)]
    hub = [(1000, ["mobile"], "9999999999")]
    leaves = [(2000 + i, ["mobile"], f"m{i}") for i in range(60)]
    nodes = spark.createDataFrame(seeds + hub + leaves, "node_id bigint, labels array<string>, value string")
    nodes = nodes.withColumns({"first_seen": F.lit(None).cast("timestamp_ntz"),
                               "last_seen": F.lit(None).cast("timestamp_ntz"),
                               "fraud_count": F.lit(None).cast("bigint")})
    pairs = [(i, 1000) for i in range(1, 61)] + [(1000, 2000 + i) for i in range(60)] + [(2000, 2001)]
    edges = spark.createDataFrame([(k, a, b, "relatedTo", None, None, None) for k, (a, b) in enumerate(pairs)],
                                  "edge_id bigint, src bigint, dst bigint, rel_type string, rel_count bigint, "
                                  "first_seen timestamp_ntz, last_seen timestamp_ntz")
    wanted = spark.createDataFrame([("pan", f"p{i}") for i in range(1, 61)], "label string, value string")
    sub = T.extract_subgraph(nodes, edges, wanted)
    assert sub.ball.count() == 121
    assert sub.nodes.count() == 121 and sub.edges.count() == len(pairs)
    cores = T.khop_expand(nodes, edges, sub.starts.select("node_id"), 2)
    assert cores.count() == 60 * 121
    per_start = {r.edge_id for r in T.induced_edges(nodes, edges, cores, 2).collect()}
    assert per_start == {r.edge_id for r in sub.induced.collect()}


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_induced_edges_around_hubs(spark, depth):
    """Random graphs with two hubs, where many pairs at the depth limit share starts or do not."""
    rng = random.Random(depth)
    hubs, size = (0, 1), 70
    links = {tuple(rng.sample(range(size), 2)) for _ in range(75)} | {(h, n) for h in hubs for n in range(2, size) if n % 5 == h}
    nodes = [(i, ["fullName"] if i % 9 == 8 else ["pan"], f"v{i}", None, None, 0) for i in range(size)]
    edges = [(i, a, b, "relatedTo", 1, None, None) for i, (a, b) in enumerate(sorted(links))]
    graph = RM.Graph(pd.DataFrame(nodes, columns=["node_id", "labels", "value", "first_seen", "last_seen", "fraud_count"]),
                     pd.DataFrame(edges, columns=["edge_id", "src", "dst", "rel_type", "rel_count", "first_seen", "last_seen"]))
    node_df = spark.createDataFrame([n[:3] for n in nodes], "node_id long, labels array<string>, value string")
    edge_df = spark.createDataFrame([e[:4] for e in edges], "edge_id long, src long, dst long, rel_type string")
    groups = {"m1": rng.sample(range(size), 5), "m2": [5, 10, 15, 6, 11]}
    starts = spark.createDataFrame([(m, s) for m, group in groups.items() for s in group], "merchant_id string, node_id long")
    ball = T.least_depth_ball(node_df, edge_df, starts, depth, by=["merchant_id"])
    found = T.induced_edges_from_ball(node_df, edge_df, ball, depth, by=["merchant_id"]).collect()
    expected = {(m, e) for m, group in groups.items() for e in RM.extract(graph, set(group), depth)[1]}
    assert len(found) == len(expected) and {(r.merchant_id, r.edge_id) for r in found} == expected


def test_marked_edges_replace_the_node_table(spark):
    # Made-up chain 1-2-3-4-5, a name 6 beside 2, an edge 7-8 far from all starts, and 3 stored twice, once as a name.
    labels = {1: "pan", 2: "mobile", 3: "email", 4: "pan", 5: "pan", 6: "fullName", 7: "pan", 8: "pan"}
    nodes = spark.createDataFrame([(n, [label], f"v{n}") for n, label in labels.items()] + [(3, ["fullName"], "v3")],
                                  "node_id bigint, labels array<string>, value string")
    pairs = [(1, 2), (2, 3), (3, 4), (4, 5), (2, 6), (7, 8), (2, 2), (2, 99)]
    edges = spark.createDataFrame([(i, a, b, "relatedTo") for i, (a, b) in enumerate(pairs)],
                                  "edge_id bigint, src bigint, dst bigint, rel_type string")
    starts = spark.createDataFrame([(1,)], "node_id bigint")
    marked = T.marked_edges(T.node_kinds(nodes), edges, ["rel_type"])
    assert {r.edge_id for r in marked.collect()} == {0, 1, 2, 3, 4, 5} and marked.count() == 6
    ball = T.least_depth_ball(None, marked, starts, 2, checked=True)
    assert {r.node_id: r.depth for r in ball.collect()} == {1: 0, 2: 1, 3: 2}
    around = T.edges_around(marked, ball)
    assert sorted(r.edge_id for r in around.collect()) == [0, 1, 2, 4]
    assert {r.edge_id for r in T.induced_edges_from_ball(None, around, ball, 2, checked=True).collect()} == {0, 1}
    attached = T.terminator_attach(None, around, ball, checked=True).collect()
    assert {(r.edge_id, r.core_node_id, r.terminator_node_id) for r in attached} == {(1, 2, 3), (4, 2, 6)}
