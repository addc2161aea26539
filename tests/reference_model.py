"""A plain-Python model of extraction and sync, small enough to trust by reading.

It works on pandas frames of the test tables and is used only to check the
Spark jobs on small inputs.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict

EVENT_LABELS = {"pan-profile": "pan", "pan-advanced": "pan", "dummy_phone": "mobile", "dummy_email": "email",
                "dummy_dl": "dlNumber", "dummy_rc": "vehicleRC", "dummy_voter": "voterId",
                "dummy_address": "completeAddress"}
TERMINATORS = {"fullName", "completeAddress", "publicIP"}


def verdict(body, key):
    """(value, reason) of one request body for identity key ``key``."""
    if body is None:
        return None, "null_body"
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    if key not in obj:
        return None, "missing_key"
    v = obj[key]
    if v is None or isinstance(v, (bool, dict, list)):
        return None, "null_value"
    return str(v).lower(), None


def seeds(logs, events):
    out = []
    for r in logs.itertuples(index=False):
        if r.event in events:
            value, _ = verdict(r.request_body, EVENT_LABELS[r.event])
            if value is not None:
                ts = None if r.request_ts is None or str(r.request_ts) == "NaT" else r.request_ts
                out.append((r.merchant_id, r.event, EVENT_LABELS[r.event], value, ts))
    return out


def latest(seed_rows):
    best = {}
    for _, event, label, value, ts in seed_rows:
        k = (event, label, value)
        if k not in best or (ts is not None and (best[k] is None or ts > best[k])):
            best[k] = ts
    return best


class Graph:
    def __init__(self, nodes, edges):
        self.labels = {int(r.node_id): list(r.labels) for r in nodes.itertuples(index=False)}
        self.nodes = {int(r.node_id): r for r in nodes.itertuples(index=False)}
        self.edges = {int(r.edge_id): r for r in edges.itertuples(index=False)}
        self.adj = defaultdict(set)
        self.adj_edges = defaultdict(list)
        for e in self.edges.values():
            s, d = int(e.src), int(e.dst)
            if s != d and s in self.labels and d in self.labels:
                self.adj[s].add(d)
                self.adj[d].add(s)
                self.adj_edges[s].append((int(e.edge_id), d))
                self.adj_edges[d].append((int(e.edge_id), s))

    def term(self, n):
        return bool(TERMINATORS & set(self.labels[n]))

    def label(self, n):
        return min(self.labels[n])

    def matches(self, seed_keys):
        out = set()
        for n, labels in self.labels.items():
            v = self.nodes[n].value
            if v is None:
                continue
            for lb in labels:
                if (lb, v) in seed_keys:
                    out.add((n, lb, v))
        return out

    def core(self, s, depth):
        dist = {s: 0}
        frontier = [s]
        for d in range(1, depth + 1):
            nxt = []
            for u in frontier:
                for v in self.adj[u]:
                    if v not in dist and not self.term(v):
                        dist[v] = d
                        nxt.append(v)
            frontier = nxt
        return dist


def extract(graph: Graph, starts, depth=2):
    cores = {s: graph.core(s, depth) for s in starts}
    induced = set()
    for s, c in cores.items():
        for u in c:
            for eid, v in graph.adj_edges[u]:
                if v in c:
                    induced.add(eid)
    core_nodes = set().union(*[set(c) for c in cores.values()]) if cores else set()
    attached = set()
    for u in core_nodes:
        for eid, v in graph.adj_edges[u]:
            if graph.term(v):
                attached.add((eid, u, v))
    node_ids = core_nodes | {t for _, _, t in attached}
    edge_ids = induced | {e for e, _, _ in attached}
    return cores, induced, attached, node_ids, edge_ids


def sha(v):
    return hashlib.sha256(v.encode("utf-8")).hexdigest()


def rings(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def sync_replace(graph: Graph, seed_latest, depth=2):
    """Full-sync node rows and re-keyed edges: (nodes by key, edges by key)."""
    seed_keys = {(label, value) for (_, label, value) in seed_latest}
    starts = {n for n, _, _ in graph.matches(seed_keys)}
    _, _, _, node_ids, edge_ids = extract(graph, starts, depth)
    rows = {(r[0], r[1]): r for r in masked_ring_extract(graph, seed_latest, depth, with_times=True)}
    key_of = {n: (graph.label(n), sha(graph.nodes[n].value)) for n in node_ids if graph.nodes[n].value is not None}
    edges = {}
    for e in edge_ids:
        r = graph.edges[e]
        s, d = int(r.src), int(r.dst)
        if s in key_of and d in key_of:
            k = (*key_of[s], r.rel_type, *key_of[d])
            rank = (r.last_seen is not None, r.last_seen if r.last_seen is not None else 0, e)
            if k not in edges or rank > edges[k][0]:
                edges[k] = (rank, (None if r.rel_count is None or str(r.rel_count) in ("nan", "<NA>")
                                   else int(r.rel_count), r.first_seen, r.last_seen))
    return rows, {k: v[1] for k, v in edges.items()}


def masked_ring_extract(graph: Graph, seed_latest, depth=2, with_times=False):
    seed_keys = {(label, value) for (_, label, value) in seed_latest}
    starts = {n for n, _, _ in graph.matches(seed_keys)}
    _, _, _, node_ids, edge_ids = extract(graph, starts, depth)
    times = {}
    for (_, _, value), ts in seed_latest.items():
        if value not in times or (ts is not None and (times[value] is None or ts > times[value])):
            times[value] = ts
    keyed = {}
    for n in node_ids:
        r = graph.nodes[n]
        if r.value is None:
            continue
        k = (graph.label(n), sha(r.value))
        rank = (r.last_seen is not None, r.last_seen if r.last_seen is not None else 0, n)
        if k not in keyed or rank > keyed[k][0]:
            keyed[k] = (rank, r)
    key_of = {n: (graph.label(n), sha(graph.nodes[n].value)) for n in node_ids if graph.nodes[n].value is not None}
    links = []
    for e in edge_ids:
        s, d = int(graph.edges[e].src), int(graph.edges[e].dst)
        if s in key_of and d in key_of:
            links.append((f"{key_of[s][0]}:{key_of[s][1]}", f"{key_of[d][0]}:{key_of[d][1]}"))
    ring = rings([f"{k[0]}:{k[1]}" for k in keyed], links)
    out = []
    for (label, hv), (_, r) in keyed.items():
        keep = r.value in times or label == "fullName"
        fraud = 0 if r.fraud_count is None or str(r.fraud_count) in ("nan", "<NA>") else int(r.fraud_count)
        row = (label, hv, r.value if keep else None, fraud, times.get(r.value), ring[f"{label}:{hv}"])
        out.append(row + (r.first_seen, r.last_seen) if with_times else row)
    return out
