"""A plain-Python model of the stored-graph jobs (rings, degrees, PageRank, merges)."""

from __future__ import annotations

from collections import defaultdict

from tests.reference_model import rings


def key(label, hv):
    return f"{label}:{hv}"


def merchant_graphs(nodes, edges):
    """Per merchant: vertex keys and undirected simple neighbour sets."""
    verts = defaultdict(set)
    for r in nodes.itertuples(index=False):
        verts[r.merchant_id].add(key(r.label, r.hashed_value))
    nbrs = defaultdict(lambda: defaultdict(set))
    for r in edges.itertuples(index=False):
        a, b = key(r.src_label, r.src_hash), key(r.dst_label, r.dst_hash)
        v = verts.get(r.merchant_id, set())
        if a != b and a in v and b in v:
            nbrs[r.merchant_id][a].add(b)
            nbrs[r.merchant_id][b].add(a)
    return verts, nbrs


def ring_labels(nodes, edges):
    verts, nbrs = merchant_graphs(nodes, edges)
    out = {}
    for m, vs in verts.items():
        links = [(a, b) for a, bs in nbrs[m].items() for b in bs]
        lab = rings(vs, links)
        size = defaultdict(int)
        for v in vs:
            size[lab[v]] += 1
        for v in vs:
            out[(m, v)] = (lab[v], size[lab[v]])
    return out


def pagerank(nodes, edges, rounds=10, d=0.85):
    verts, nbrs = merchant_graphs(nodes, edges)
    out = {}
    for m, vs in verts.items():
        n = len(vs)
        r = {v: 1.0 / n for v in vs}
        for _ in range(rounds):
            s = sum(r[v] for v in vs if not nbrs[m].get(v))
            r = {v: (1 - d) / n + d * (sum(r[u] / len(nbrs[m][u]) for u in nbrs[m].get(v, ())) + s / n) for v in vs}
        for v in vs:
            out[(m, v)] = r[v]
    return out


def latest(rows, key_cols, order_cols):
    """Row with the greatest order tuple per key (NULL lowest)."""
    best = {}
    for r in rows.itertuples(index=False):
        k = tuple(getattr(r, c) for c in key_cols)
        o = tuple((getattr(r, c) is not None, getattr(r, c) if getattr(r, c) is not None else 0) for c in order_cols)
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def merge(old, old_edges, new_nodes, new_edges, as_of):
    """Node rows by (label, hash) and edge rows by key of one merchant after a merge, as lists and tuples of the other columns."""
    nodes = {}
    for k in set(old) | set(new_nodes):
        o, n = old.get(k), new_nodes.get(k)
        if n is None:
            nodes[k] = [o.value, o.first_seen, o.last_seen, o.fraud_count, o.request_ts, o.component_id, o.ingested_at]
            continue
        _, _, value, fraud, ts, comp, first, last = n
        if o is not None:
            value = value if value is not None else o.value
            ts = ts if ts is not None else o.request_ts
            comp = o.component_id if o.component_id is not None else comp
        nodes[k] = [value, first, last, fraud, ts, comp, as_of]
    edges = {(r.src_label, r.src_hash, r.rel_type, r.dst_label, r.dst_hash): (r.rel_count, r.first_seen, r.last_seen)
             for r in old_edges.itertuples(index=False)}
    edges.update(new_edges)
    new_ids = unify({key(*k): v[5] for k, v in nodes.items()}, [(key(k[0], k[1]), key(k[3], k[4])) for k in edges])
    for k, v in nodes.items():
        v[5] = new_ids[key(*k)]
    return nodes, edges


def unify(ring_of, links):
    """The smallest ring id that each node reaches over nodes with ids; nodes without one keep none."""
    ids = {v: c for v, c in ring_of.items() if c is not None}
    comp = rings(set(ids), [(a, b) for a, b in links if a in ids and b in ids])
    smallest = {}
    for v, c in comp.items():
        smallest[c] = min(smallest.get(c, ids[v]), ids[v])
    return {v: smallest[comp[v]] if v in ids else None for v in ring_of}


def betweenness(nodes, edges):
    """Brandes' algorithm per merchant graph (undirected; each pair counted once)."""
    verts, nbrs = merchant_graphs(nodes, edges)
    out = {}
    for m, vs in verts.items():
        bc = {v: 0.0 for v in vs}
        for s in vs:
            order, preds, sigma, dist = [], defaultdict(list), defaultdict(float), {s: 0}
            sigma[s] = 1.0
            queue = [s]
            while queue:
                v = queue.pop(0)
                order.append(v)
                for w in nbrs[m].get(v, ()):
                    if w not in dist:
                        dist[w] = dist[v] + 1
                        queue.append(w)
                    if dist[w] == dist[v] + 1:
                        sigma[w] += sigma[v]
                        preds[w].append(v)
            delta = defaultdict(float)
            for w in reversed(order):
                for v in preds[w]:
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
                if w != s:
                    bc[w] += delta[w]
        for v in vs:
            out[(m, v)] = bc[v] / 2
    return out
