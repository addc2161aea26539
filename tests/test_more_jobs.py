"""Remaining jobs against Python computations over the same small tables."""

import hashlib
import os
from collections import defaultdict

import pandas as pd
import pytest

from ringwise.plans import genericness_jobs as gj
from ringwise.plans import graph_jobs as g
from ringwise.plans import log_jobs as lj
from ringwise.plans import store_jobs as sj
from tests import reference_model as RM
from tests.helpers import assert_same_rows, duck
from tests.test_extraction import _pdf, _window_logs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, {t: _pdf(base, t) for t in ("api_logs", "graph_nodes", "graph_edges", "merchant_nodes",
                                             "merchant_edges")}


def _all_seeds(logs):
    out = []
    for r in logs.itertuples(index=False):
        if r.event in RM.EVENT_LABELS:
            value, reason = RM.verdict(r.request_body, RM.EVENT_LABELS[r.event])
            out.append((r, RM.EVENT_LABELS[r.event], value, reason))
    return out


def test_seed_coverage(spark, tables):
    base, t = tables
    keys = {(lb, n.value) for n in t["graph_nodes"].itertuples(index=False) if n.value is not None
            for lb in n.labels}
    acc = defaultdict(lambda: [0, 0, set()])
    for r, label, value, reason in _all_seeds(t["api_logs"]):
        a = acc[(r.merchant_id, r.event)]
        a[0] += 1
        a[1] += reason is not None
        if value is not None:
            a[2].add((label, value))
    rows = []
    for k, (n, bad, seeds) in acc.items():
        matched = sum(1 for s in seeds if s in keys)
        rows.append((*k, n, bad, len(seeds), matched, matched / len(seeds) if seeds else None))
    expected = pd.DataFrame(rows, columns=["merchant_id", "event", "row_count", "bad", "seeds", "matched",
                                           "match_rate"])
    assert_same_rows(lj.seed_coverage(spark, base).toPandas(), expected)


def test_identity_reuse(spark, tables):
    base, t = tables
    acc = defaultdict(lambda: [set(), 0, None, None])
    for r, label, value, _ in _all_seeds(t["api_logs"].drop_duplicates("request_id")):
        if value is None:
            continue
        a = acc[(label, value)]
        a[0].add(r.merchant_id)
        a[1] += 1
        if r.request_ts is not None:
            a[2] = r.request_ts if a[2] is None else min(a[2], r.request_ts)
            a[3] = r.request_ts if a[3] is None else max(a[3], r.request_ts)
    expected = pd.DataFrame([(*k, len(a[0]), a[1], a[2], a[3]) for k, a in acc.items() if len(a[0]) >= 3],
                            columns=["label", "value", "merchants", "lookups", "first_ts", "last_ts"])
    assert_same_rows(lj.identity_reuse_across_merchants(spark, base).toPandas(), expected)


def test_approx_distinct_within_ten_percent(spark, tables):
    base, t = tables
    exact = defaultdict(set)
    for r, label, value, _ in _all_seeds(t["api_logs"]):
        if value is not None and r.request_ts is not None:
            exact[(r.merchant_id, pd.Timestamp(r.request_ts).date())].add((label, value))
    got = {(r.merchant_id, r.log_date): r.approx_identities for r in lj.approx_distinct_seeds(spark, base).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.1 * len(ids)


def test_approx_degree_quantiles_bounds(spark, tables):
    base, _ = tables
    deg = duck(base).execute(f"WITH d AS ({g.NODE_DEGREE_SQL}) SELECT list_min(labels) AS label, degree "
                             "FROM graph_nodes JOIN d USING (node_id)").df()
    for r in g.approx_degree_quantiles(spark, base).collect():
        d = deg[deg.label == r.label].degree
        assert r.nodes == len(d) and r.max_degree == d.max()
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (d < v).mean() <= q + 0.01 and (d <= v).mean() >= q - 0.01


def test_fraud_distance_and_profile(spark, tables):
    base, t = tables
    graph = RM.Graph(t["graph_nodes"], t["graph_edges"])
    logs, _ = _window_logs(base)
    latest = RM.latest(RM.seeds(logs, {"pan-profile", "pan-advanced"}))
    starts = {n for n, _, _ in graph.matches({(lb, v) for (_, lb, v) in latest})}
    rows = []
    for s in starts:
        reach = graph.core(s, 3)
        hits = {n: d for n, d in reach.items() if (graph.nodes[n].fraud_count or 0) > 0}
        rows.append((s, min(hits.values()) if hits else None, len(hits)))
    expected = pd.DataFrame(rows, columns=["seed_node_id", "distance", "fraud_nodes"])
    assert_same_rows(g.seed_fraud_distance(spark, base).toPandas(), expected)
    cores, _, attached, _, _ = RM.extract(graph, starts)
    prof = defaultdict(set)
    for s, c in cores.items():
        members = set(c) | {tn for _, cn, tn in attached if cn in c}
        for n in members:
            prof[(s, graph.label(n))].add(n)
    expected = pd.DataFrame([(*k, len(v)) for k, v in prof.items()], columns=["seed_node_id", "label", "nodes"])
    assert_same_rows(g.seed_neighbourhood_profile(spark, base).toPandas(), expected)


def test_flags_mask_timestamp_rekey_counts(spark, tables):
    base, t = tables
    graph = RM.Graph(t["graph_nodes"], t["graph_edges"])
    logs, _ = _window_logs(base)
    latest = RM.latest(RM.seeds(logs, {"pan-profile", "pan-advanced"}))
    every = RM.seeds(logs, set(RM.EVENT_LABELS))
    starts = {n for n, _, _ in graph.matches({(lb, v) for (_, lb, v) in latest})}
    _, _, _, node_ids, edge_ids = RM.extract(graph, starts)
    values = {v for _, _, _, v, _ in every}
    typed = {(lb, v) for _, _, lb, v, _ in every}
    times = {}
    for (_, _, v), ts in latest.items():
        if ts is not None:
            times[v] = max(times.get(v, ts), ts)
    pan_values = {v for (_, _, v) in latest}
    flag, tflag, stamp, mask = [], [], [], []
    for n in node_ids:
        v, lb = graph.nodes[n].value, graph.label(n)
        flag.append((n, lb, v is not None and v in values))
        tflag.append((n, lb, v is not None and any((x, v) in typed for x in graph.labels[n])))
        stamp.append((n, v, times.get(v) if v is not None else None))
        keep = v is not None and (v in pan_values or lb == "fullName")
        mask.append((n, lb, None if v is None else RM.sha(v), v if keep else None, v is not None and v in pan_values))
    assert_same_rows(g.seed_flag(spark, base).toPandas(), pd.DataFrame(flag, columns=["node_id", "label", "is_seed"]))
    assert_same_rows(g.seed_flag_typed(spark, base).toPandas(),
                     pd.DataFrame(tflag, columns=["node_id", "label", "is_seed"]))
    assert_same_rows(g.seed_timestamp(spark, base).toPandas(),
                     pd.DataFrame(stamp, columns=["node_id", "value", "request_ts"]))
    assert_same_rows(g.identity_mask(spark, base).toPandas(),
                     pd.DataFrame(mask, columns=["node_id", "label", "hashed_value", "value", "is_seed"]))
    rekey = []
    for e in edge_ids:
        r = graph.edges[e]
        s, d = int(r.src), int(r.dst)
        if graph.nodes[s].value is not None and graph.nodes[d].value is not None:
            rc = None if r.rel_count is None or str(r.rel_count) in ("nan", "<NA>") else int(r.rel_count)
            rekey.append((e, graph.label(s), RM.sha(graph.nodes[s].value), r.rel_type, graph.label(d),
                          RM.sha(graph.nodes[d].value), rc, r.last_seen))
    assert_same_rows(g.edge_rekey(spark, base).toPandas(),
                     pd.DataFrame(rekey, columns=["edge_id", "src_label", "src_hash", "rel_type", "dst_label",
                                                  "dst_hash", "rel_count", "last_seen"]))
    counts = defaultdict(int)
    for n in node_ids:
        counts[("node", graph.label(n))] += 1
        counts[("node", None)] += 1
    for e in edge_ids:
        counts[("edge", graph.edges[e].rel_type)] += 1
        counts[("edge", None)] += 1
    assert_same_rows(g.graph_counts(spark, base).toPandas(),
                     pd.DataFrame([(*k, v) for k, v in counts.items()], columns=["kind", "name", "total"]))


def test_generic_prune(spark, tables, scratch_dir):
    base, t = tables
    con = duck(base)
    scores = pd.concat([con.execute(gj.EMAIL_GENERICNESS_SQL).df(), con.execute(gj.PHONE_GENERICNESS_SQL).df()])
    best = scores.groupby("node_id").score.max().to_dict()
    rows = []
    for n in t["graph_nodes"].itertuples(index=False):
        s = best.get(n.node_id)
        if s is None or s < 0.9:
            rows.append((n.node_id, min(n.labels), 1.0 if s is None else 1 - s))
    expected = pd.DataFrame(rows, columns=["node_id", "label", "confidence"])
    actual = gj.generic_prune(spark, base, out_dir=os.path.join(scratch_dir, "p")).toPandas()
    assert_same_rows(actual, expected)
    kept = set(expected.node_id)
    pruned = spark.read.parquet(os.path.join(scratch_dir, "p", "edges")).toPandas()
    ends = set(pruned.src) | set(pruned.dst)
    dropped = set(t["graph_nodes"].node_id) - kept
    assert not (ends & dropped)


def test_merchant_graph_validation(spark, tables):
    base, t = tables
    nodes, edges = t["merchant_nodes"], t["merchant_edges"]

    def good(h):
        return h is not None and len(h) == 64 and all(c in "0123456789abcdef" for c in h)

    keys = defaultdict(int)
    for r in nodes.itertuples(index=False):
        keys[(r.merchant_id, r.label, r.hashed_value)] += 1
    acc = defaultdict(lambda: defaultdict(int))
    for r in nodes.itertuples(index=False):
        a = acc[r.merchant_id]
        a["repeated_keys"] += keys[(r.merchant_id, r.label, r.hashed_value)] > 1
        a["bad_hash"] += not good(r.hashed_value)
        a["null_ring"] += r.component_id is None
        a["hash_mismatch"] += r.value is not None and hashlib.sha256(r.value.encode()).hexdigest() != r.hashed_value
    for r in edges.itertuples(index=False):
        a = acc[r.merchant_id]
        a["bad_hash"] += (not good(r.src_hash)) + (not good(r.dst_hash))
        a["dangling_edges"] += ((r.merchant_id, r.src_label, r.src_hash) not in keys
                                or (r.merchant_id, r.dst_label, r.dst_hash) not in keys)
    checks = ["repeated_keys", "bad_hash", "dangling_edges", "null_ring", "hash_mismatch"]
    expected = pd.DataFrame([(m, c, a[c]) for m, a in acc.items() for c in checks],
                            columns=["merchant_id", "check_name", "offending"])
    assert_same_rows(sj.merchant_graph_validation(spark, base).toPandas(), expected)


def test_ingest_window(spark, tables):
    base, t = tables
    lo, hi = pd.Timestamp("2024-05-31 02:30:00"), pd.Timestamp("2024-06-01 02:30:00")
    win = {(r.merchant_id, r.label, r.hashed_value) for r in t["merchant_nodes"].itertuples(index=False)
           if lo < pd.Timestamp(r.ingested_at) <= hi}
    rows = [("node", m, lb, hv, None, None, None) for m, lb, hv in win]
    seen = set()
    for r in t["merchant_edges"].itertuples(index=False):
        k = (r.merchant_id, r.src_label, r.src_hash, r.rel_type, r.dst_label, r.dst_hash)
        if k not in seen and (k[0], k[1], k[2]) in win and (k[0], k[4], k[5]) in win:
            seen.add(k)
            rows.append(("edge", *k))
    expected = pd.DataFrame(rows, columns=["kind", "merchant_id", "src_label", "src_hash", "rel_type", "dst_label",
                                           "dst_hash"])
    assert_same_rows(sj.ingest_window(spark, base).toPandas(), expected)


def test_exports_round_trip(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "odd")
    x = g.Extraction(spark, base)
    docs = g.subgraph_export_json(spark, base, out_dir=os.path.join(scratch_dir, "j")).toPandas()
    assert (docs.dataset == "nodes").sum() == x.sub.nodes.count()
    assert (docs.dataset == "relationships").sum() == x.sub.edges.count()
    text = g.subgraph_export_statements(spark, base, out_dir=os.path.join(scratch_dir, "s")).toPandas()
    assert text[text.section == 0].statement.iloc[0] == (
        f"// nodes: {x.sub.nodes.count()}, relationships: {x.sub.edges.count()}")
    assert (text.section == 1).sum() == x.sub.nodes.count()


def test_statement_literals_escape(spark):
    from ringwise.plans.export import properties
    # Made-up values exercising quotes, backslashes and NULLs.
    df = spark.createDataFrame([(1, "O'Brien \"x\" \\ y", None, True)], "id bigint, value string, n bigint, ok boolean")
    got = df.select(properties(df, ["id", "value", "n", "ok"]).alias("p")).first().p
    assert got == " {id: 1, value: 'O\\'Brien \\\"x\\\" \\\\ y', ok: true}"


def test_log_scan_pushes_merchant_filter(spark, data_root):
    df = lj.log_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(merchant_id), EqualTo(merchant_id" in plan
    assert "response" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_genericness_model_is_deterministic_and_reports(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.1")
    first = gj.genericness_model(spark, base, model_dir=os.path.join(scratch_dir, "m1")).toPandas()
    second = gj.genericness_model(spark, base, model_dir=os.path.join(scratch_dir, "m2")).toPandas()
    assert_same_rows(first, second)
    assert first.score.between(0, 1).all()
    report = spark.read.json(os.path.join(scratch_dir, "m1", "report")).first()
    assert report.holdout_auc >= 0.85
    assert os.path.isdir(os.path.join(scratch_dir, "m1", "model"))
