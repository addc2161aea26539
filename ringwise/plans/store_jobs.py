"""Jobs over stored merchant graph snapshots: retention, audits, rings, features."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringwise.functions.identity import node_key
from ringwise.operators import features as X
from ringwise.operators import store as R
from ringwise.operators.components import components_by_key
from ringwise.operators.merge import component_unify as unify_rings
from ringwise.operators.merge import latest_per_key
from ringwise.session import materialize, work_dir
from ringwise.sources.tables import SCHEMAS, read_table, table_path

M = "merchant_id"
KEY = [M, "label", "hashed_value"]


def _store(spark, base_dir):
    return read_table(spark, base_dir, "merchant_nodes"), read_table(spark, base_dir, "merchant_edges")


def latest_nodes(nodes: DataFrame, order=("ingested_at",)) -> DataFrame:
    return latest_per_key(nodes, KEY, list(order), nodes.columns)


def retention_scrub(spark: SparkSession, base_dir: str, as_of="2024-05-15 00:00:00", days: int = 14,
                    out_dir: str | None = None) -> DataFrame:
    """Scrub every stored node with one fixed period; writes a new snapshot and returns it.

    The superseded table (``base_dir``'s merchant_nodes) still holds the plaintext.
    """
    out_dir = out_dir or work_dir(spark, "retention-scrub")
    run_retention(spark, table_path(base_dir, "merchant_nodes"), table_path(base_dir, "merchants"), as_of,
                  out_dir, fixed_days=days)
    return spark.read.parquet(out_dir).select(M, "label", "hashed_value", "value", "request_ts", "component_id",
                                              "ingested_at", "changed")


def retention_job(spark, base_dir, as_of="2024-06-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Daily retention over all merchants; writes a new snapshot and returns its node rows."""
    out_dir = out_dir or work_dir(spark, "retention")
    run_retention(spark, table_path(base_dir, "merchant_nodes"), table_path(base_dir, "merchants"), as_of, out_dir)
    return spark.read.parquet(out_dir).drop("changed")


@dataclass
class RetentionRun:
    """Outcome of a retention run.

    ``superseded`` is the node table that was read: it still holds the removed
    plaintext (as do older snapshots, checkpoints and exports) until deleted.
    """
    snapshot: str
    superseded: str
    expired_per_merchant: dict


def run_retention(spark: SparkSession, nodes_path: str, merchants_path: str, as_of, out_dir: str,
                  fixed_days: int | None = None) -> RetentionRun:
    """Read the node table at ``nodes_path``, write the scrubbed copy to ``out_dir``, report counts.

    With ``fixed_days`` every merchant uses that period; otherwise each merchant's
    own (14 days when unset).  ``out_dir`` must differ from ``nodes_path``.
    """
    if os.path.abspath(out_dir) == os.path.abspath(nodes_path):
        raise ValueError("retention never writes into the table it reads")
    nodes = spark.read.schema(SCHEMAS["merchant_nodes"]).parquet(nodes_path)
    if fixed_days is None:
        merchants = spark.read.schema(SCHEMAS["merchants"]).parquet(merchants_path)
        scrubbed = R.retention_job(nodes, merchants, as_of)
    else:
        scrubbed = R.retention_scrub(nodes, as_of, fixed_days)
    scrubbed.write.mode("errorifexists").parquet(out_dir)
    counts = (spark.read.parquet(out_dir).groupBy(M).agg(F.count_if("changed").alias("expired")).collect())
    return RetentionRun(out_dir, nodes_path, {r[M]: r["expired"] for r in counts})


def retention_due_report(spark, base_dir, as_of="2024-05-25 00:00:00") -> DataFrame:
    nodes, _ = _store(spark, base_dir)
    return R.retention_due_report(nodes, read_table(spark, base_dir, "merchants"), as_of)


def plaintext_exposure(spark, base_dir) -> DataFrame:
    return R.plaintext_exposure(read_table(spark, base_dir, "merchant_nodes"))


def merchant_graph_validation(spark, base_dir) -> DataFrame:
    return R.merchant_graph_validation(*_store(spark, base_dir))


def component_unify(spark, base_dir) -> DataFrame:
    nodes, edges = _store(spark, base_dir)
    return unify_rings(latest_nodes(nodes, ("ingested_at", "request_ts", "component_id")), edges)


def _graph(spark, base_dir):
    nodes, edges = _store(spark, base_dir)
    verts = X.vertices(nodes)
    return nodes, edges, verts, X.simple_pairs(verts, edges)


def node_degree_centrality(spark, base_dir) -> DataFrame:
    _, _, verts, pairs = _graph(spark, base_dir)
    return X.degree_centrality(verts, pairs).select(*KEY, "degree", "centrality")


def node_pagerank(spark, base_dir) -> DataFrame:
    _, _, verts, pairs = _graph(spark, base_dir)
    return X.pagerank(verts, pairs).join(verts, [M, "id"]).select(*KEY, "pagerank")


def merchant_ring_labels(spark, base_dir) -> DataFrame:
    _, _, verts, pairs = _graph(spark, base_dir)
    return X.ring_labels(verts, pairs).join(verts, [M, "id"]).select(*KEY, "ring_id", "ring_size")


def _rings_with_attrs(spark, base_dir, order=("ingested_at",)):
    nodes, edges, verts, pairs = _graph(spark, base_dir)
    rings = X.ring_labels(verts, X.linked_keys(edges)).join(verts, [M, "id"])
    attrs = latest_nodes(nodes, order).select(*KEY, "fraud_count", "request_ts")
    return rings.join(attrs, KEY), pairs


def largest_rings_topk(spark, base_dir, k: int = 10, hub_degree: int = 50) -> DataFrame:
    nodes, edges, verts, pairs = _graph(spark, base_dir)
    rings = X.ring_labels(verts, pairs)
    deg = X.degree_centrality(verts, pairs)
    hub = ((F.col("label").isin("email", "mobile")) & (F.col("degree") >= hub_degree)).cast("int")
    per_ring = (rings.join(deg, [M, "id"]).groupBy(M, "ring_id")
                     .agg(F.count(F.lit(1)).alias("ring_size"), F.sum(hub).cast("bigint").alias("hubs")))
    w = Window.partitionBy(M).orderBy(F.col("ring_size").desc(), F.col("ring_id").asc())
    return (per_ring.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
                    .select(M, "position", "ring_id", "ring_size", "hubs"))


def cross_merchant_rings(spark, base_dir, least_merchants: int = 2) -> DataFrame:
    """Rings of all merchants' graphs taken as one, where several merchants store some of the identities.

    Identities are the same where label and hash are; a merchant's edge counts if that merchant stores both its ends.
    """
    nodes, edges, verts, pairs = _graph(spark, base_dir)
    seen = nodes.groupBy("label", "hashed_value").agg(
        F.count_distinct(M).alias("merchants"), F.max(F.coalesce(F.col("fraud_count") > 0, F.lit(False))).alias("fraud"),
        F.max(F.col("request_ts").isNotNull()).alias("looked_up"))
    links = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    rings = materialize(components_by_key(verts.select("id").distinct(), links), "cross-merchant-rings")
    totals = (seen.withColumn("id", node_key(F.col("label"), F.col("hashed_value"))).join(rings, "id").groupBy("component")
              .agg(F.count("*").alias("nodes"), F.count_if(F.col("merchants") > 1).alias("shared_nodes"),
                   F.count_if("fraud").alias("fraud_nodes"), F.count_if("looked_up").alias("looked_up")))
    active = (verts.join(rings, "id").select("component", M).distinct().groupBy("component")
              .agg(F.count("*").alias("merchants")).where(F.col("merchants") >= least_merchants))
    return totals.join(active, "component").select(
        F.col("component").alias("ring_id"), "nodes", "merchants", "shared_nodes", "fraud_nodes", "looked_up")


def ring_fraud_exposure(spark, base_dir) -> DataFrame:
    rings, _ = _rings_with_attrs(spark, base_dir)
    agg = (rings.groupBy(M, "ring_id")
                .agg(F.first("ring_size").alias("ring_size"),
                     F.count_if(F.col("fraud_count") > 0).alias("fraud_nodes"),
                     F.sum(F.coalesce("fraud_count", F.lit(0))).cast("bigint").alias("fraud_total"),
                     F.count("request_ts").alias("seeds")))
    return (agg.where(F.col("fraud_nodes") >= 1)
               .withColumn("seed_share", F.col("seeds") / F.col("ring_size")))


def identities_near_fraud(spark, base_dir) -> DataFrame:
    """Stored identities whose ring has reported fraud, with that of the ring and their own."""
    rings, _ = _rings_with_attrs(spark, base_dir, ("ingested_at", "request_ts", "fraud_count"))
    rings = materialize(rings.select(*KEY, "ring_id", "fraud_count"), "rings")
    own = F.coalesce("fraud_count", F.lit(0)).cast("bigint")
    totals = rings.groupBy(M, "ring_id").agg(F.sum(own).alias("ring_fraud")).where(F.col("ring_fraud") > 0)
    return rings.join(totals, [M, "ring_id"]).select(*KEY, "ring_id", "ring_fraud", own.alias("own_fraud"))


def seed_ring_risk(spark, base_dir) -> DataFrame:
    rings, pairs = _rings_with_attrs(spark, base_dir, ("ingested_at", "request_ts"))
    ring_fraud = rings.groupBy(M, "ring_id").agg(F.sum(F.coalesce("fraud_count", F.lit(0))).cast("bigint")
                                                  .alias("ring_fraud"))
    fraudulent = rings.where(F.col("fraud_count") > 0).select(M, F.col("id").alias("nbr"))
    nbrs = (X.both_ways(pairs).join(fraudulent, [M, "nbr"], "left_semi")
             .groupBy(M, "id").agg(F.count(F.lit(1)).alias("fraud_neighbours")))
    seeds = rings.where(F.col("request_ts").isNotNull())
    return (seeds.join(ring_fraud, [M, "ring_id"]).join(nbrs, [M, "id"], "left")
                 .select(*KEY, "request_ts", "ring_id", "ring_size", "ring_fraud",
                         F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("own_fraud"),
                         F.coalesce("fraud_neighbours", F.lit(0)).cast("bigint").alias("fraud_neighbours")))


def component_stats(spark, base_dir) -> DataFrame:
    """Per stored ring id: nodes, edges inside, fraud total, label count and seeds."""
    nodes, edges = _store(spark, base_dir)
    ringed = latest_nodes(nodes).where(F.col("component_id").isNotNull())
    per = (ringed.groupBy(M, "component_id")
                 .agg(F.count(F.lit(1)).alias("nodes"),
                      F.sum(F.coalesce("fraud_count", F.lit(0))).cast("bigint").alias("fraud_total"),
                      F.countDistinct("label").alias("labels"), F.count("request_ts").alias("seeds")))
    ring_of = ringed.select(*KEY, "component_id")
    src = ring_of.select(M, F.col("label").alias("src_label"), F.col("hashed_value").alias("src_hash"),
                         F.col("component_id").alias("c1"))
    dst = ring_of.select(M, F.col("label").alias("dst_label"), F.col("hashed_value").alias("dst_hash"),
                         F.col("component_id").alias("c2"))
    key = [M, "src_label", "src_hash", "rel_type", "dst_label", "dst_hash"]
    inside = (edges.select(*key).distinct().join(src, [M, "src_label", "src_hash"])
                   .join(dst, [M, "dst_label", "dst_hash"]).where(F.col("c1") == F.col("c2"))
                   .groupBy(M, F.col("c1").alias("component_id")).agg(F.count(F.lit(1)).alias("edges")))
    return (per.join(inside, [M, "component_id"], "left")
               .select(M, "component_id", "nodes", F.coalesce("edges", F.lit(0).cast("bigint")).alias("edges"),
                       "fraud_total", "labels", "seeds"))


FEATURE_AS_OF = "2024-06-01 02:30:00"


def ingest_window(spark, base_dir, as_of=FEATURE_AS_OF, hours: int = 24) -> DataFrame:
    nodes, edges = _store(spark, base_dir)
    verts = X.vertices(X.ingest_window(nodes, as_of, hours))
    node_rows = verts.select(F.lit("node").alias("kind"), M, F.col("label").alias("src_label"),
                             F.col("hashed_value").alias("src_hash"), F.lit(None).cast("string").alias("rel_type"),
                             F.lit(None).cast("string").alias("dst_label"),
                             F.lit(None).cast("string").alias("dst_hash"))
    edge_rows = X.window_edges(verts, edges).select(F.lit("edge").alias("kind"), M, "src_label", "src_hash",
                                                    "rel_type", "dst_label", "dst_hash")
    return node_rows.unionByName(edge_rows)


def daily_feature_summary(spark, base_dir, as_of=FEATURE_AS_OF, hours: int = 24,
                          history_dir: str | None = None, node_level_dir: str | None = None) -> DataFrame:
    """Append this run's per-merchant summary to the feature history; return this run's rows.

    Every run has a folder of its own below ``history_dir``, so a repeated run adds to the history without changing
    what an earlier one returned; reading the history as one table shows the run as a column.
    With ``node_level_dir`` the node-level rows are also written, as CSV.
    """
    nodes, edges = _store(spark, base_dir)
    window = X.ingest_window(nodes, as_of, hours)
    summary = X.feature_summary(X.vertices(window), edges, as_of)
    history_dir = history_dir or work_dir(spark, "feature-history")
    run_dir = os.path.join(history_dir, f"run={uuid.uuid4().hex}")
    summary.write.parquet(run_dir)
    if node_level_dir:
        node_level_features(spark, base_dir, as_of, hours).write.mode("errorifexists").option("header", True).csv(
            node_level_dir)
    return spark.read.schema(summary.schema).parquet(run_dir)


def node_level_features(spark, base_dir, as_of=FEATURE_AS_OF, hours: int = 24) -> DataFrame:
    nodes, edges = _store(spark, base_dir)
    window = X.ingest_window(nodes, as_of, hours)
    verts = X.vertices(window)
    pairs = X.simple_pairs(verts, edges)
    deg = X.degree_centrality(verts, pairs)
    rings = X.ring_labels(verts, pairs)
    fraud = latest_nodes(window).select(*KEY, "fraud_count")
    return (deg.join(rings, [M, "id"]).join(fraud, KEY)
               .select(*KEY, "degree", F.col("centrality").alias("degree_centrality"),
                       F.col("ring_id").alias("ring"), "ring_size", "fraud_count"))



# Reference SQL (DuckDB dialect) stating what the stored-graph jobs return.
RETENTION_SCRUB_SQL = """
SELECT merchant_id, label, hashed_value,
       CASE WHEN expired THEN NULL ELSE value END AS value,
       CASE WHEN expired THEN NULL ELSE request_ts END AS request_ts,
       component_id, ingested_at, expired AS changed
FROM (SELECT *, coalesce(value IS NOT NULL AND request_ts IS NOT NULL
                         AND request_ts < TIMESTAMP '2024-05-15 00:00:00' - INTERVAL 14 DAY, false) AS expired
      FROM merchant_nodes)
"""

RETENTION_JOB_SQL = """
SELECT n.merchant_id, label, hashed_value,
       CASE WHEN expired THEN NULL ELSE value END AS value, first_seen, last_seen, fraud_count,
       CASE WHEN expired THEN NULL ELSE request_ts END AS request_ts, component_id, ingested_at
FROM (SELECT n.*, coalesce(n.value IS NOT NULL AND n.request_ts IS NOT NULL AND n.request_ts <
                           TIMESTAMP '2024-06-01 00:00:00' - to_days(coalesce(m.retention_days, 14)), false) AS expired
      FROM merchant_nodes n LEFT JOIN merchants m USING (merchant_id)) n
"""

RETENTION_DUE_REPORT_SQL = """
SELECT merchant_id, label, count(*) AS plaintext,
       count(*) FILTER (WHERE request_ts < cut) AS expired_now,
       count(*) FILTER (WHERE request_ts >= cut AND request_ts < cut + INTERVAL 7 DAY) AS due_7d,
       count(*) FILTER (WHERE request_ts IS NULL) AS never
FROM (SELECT n.*, TIMESTAMP '2024-05-25 00:00:00' - to_days(coalesce(m.retention_days, 14)) AS cut
      FROM merchant_nodes n LEFT JOIN merchants m USING (merchant_id) WHERE n.value IS NOT NULL)
GROUP BY merchant_id, label
"""

PLAINTEXT_EXPOSURE_SQL = """
SELECT merchant_id, label, hashed_value, 'no_request_time' AS reason FROM merchant_nodes
 WHERE value IS NOT NULL AND label <> 'fullName' AND request_ts IS NULL
UNION ALL
SELECT merchant_id, label, hashed_value, 'hash_mismatch' FROM merchant_nodes
 WHERE value IS NOT NULL AND sha256(value) IS DISTINCT FROM hashed_value
"""

NODE_DEGREE_CENTRALITY_SQL = """
WITH v AS (SELECT DISTINCT merchant_id, label, hashed_value FROM merchant_nodes),
e AS (SELECT DISTINCT e.merchant_id, least(e.src_label || ':' || e.src_hash, e.dst_label || ':' || e.dst_hash) AS a,
                     greatest(e.src_label || ':' || e.src_hash, e.dst_label || ':' || e.dst_hash) AS b
      FROM merchant_edges e
      JOIN v s ON s.merchant_id = e.merchant_id AND s.label = e.src_label AND s.hashed_value = e.src_hash
      JOIN v d ON d.merchant_id = e.merchant_id AND d.label = e.dst_label AND d.hashed_value = e.dst_hash
      WHERE NOT (e.src_label = e.dst_label AND e.src_hash = e.dst_hash)),
adj AS (SELECT merchant_id, a AS id FROM e UNION ALL SELECT merchant_id, b FROM e),
deg AS (SELECT merchant_id, id, count(*) AS degree FROM adj GROUP BY ALL),
n AS (SELECT merchant_id, count(*) AS n FROM v GROUP BY ALL)
SELECT v.merchant_id, v.label, v.hashed_value, coalesce(deg.degree, 0) AS degree,
       CASE WHEN n.n > 1 THEN coalesce(deg.degree, 0) / (n.n - 1) ELSE 0.0 END AS centrality
FROM v JOIN n USING (merchant_id)
LEFT JOIN deg ON deg.merchant_id = v.merchant_id AND deg.id = v.label || ':' || v.hashed_value
"""

COMPONENT_STATS_SQL = """
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id, label, hashed_value
                                                       ORDER BY ingested_at DESC) AS rn FROM merchant_nodes)
           WHERE rn = 1 AND component_id IS NOT NULL),
e AS (SELECT DISTINCT merchant_id, src_label, src_hash, rel_type, dst_label, dst_hash FROM merchant_edges),
inside AS (SELECT s.merchant_id, s.component_id, count(*) AS edges FROM e
           JOIN n s ON s.merchant_id = e.merchant_id AND s.label = e.src_label AND s.hashed_value = e.src_hash
           JOIN n d ON d.merchant_id = e.merchant_id AND d.label = e.dst_label AND d.hashed_value = e.dst_hash
           WHERE s.component_id = d.component_id GROUP BY ALL)
SELECT n.merchant_id, n.component_id, count(*) AS nodes, coalesce(any_value(inside.edges), 0) AS edges,
       sum(coalesce(fraud_count, 0)) AS fraud_total, count(DISTINCT label) AS labels,
       count(request_ts) AS seeds
FROM n LEFT JOIN inside USING (merchant_id, component_id)
GROUP BY n.merchant_id, n.component_id
"""


def node_betweenness(spark, base_dir) -> DataFrame:
    """Exact betweenness of every vertex of every stored merchant graph."""
    _, _, verts, pairs = _graph(spark, base_dir)
    return X.betweenness(verts, pairs).join(verts, [M, "id"]).select(*KEY, "betweenness", "normalized")

INGEST_WINDOW_SQL = """
WITH w AS (SELECT DISTINCT merchant_id, label, hashed_value FROM merchant_nodes
           WHERE ingested_at > TIMESTAMP '2024-05-31 02:30:00' AND ingested_at <= TIMESTAMP '2024-06-01 02:30:00'),
e AS (SELECT DISTINCT merchant_id, src_label, src_hash, rel_type, dst_label, dst_hash FROM merchant_edges)
SELECT 'node' AS kind, merchant_id, label AS src_label, hashed_value AS src_hash, CAST(NULL AS VARCHAR) AS rel_type,
       CAST(NULL AS VARCHAR) AS dst_label, CAST(NULL AS VARCHAR) AS dst_hash
FROM w
UNION ALL
SELECT 'edge', e.merchant_id, e.src_label, e.src_hash, e.rel_type, e.dst_label, e.dst_hash FROM e
WHERE EXISTS (SELECT 1 FROM w WHERE w.merchant_id = e.merchant_id AND w.label = e.src_label
                                AND w.hashed_value = e.src_hash)
  AND EXISTS (SELECT 1 FROM w WHERE w.merchant_id = e.merchant_id AND w.label = e.dst_label
                                AND w.hashed_value = e.dst_hash)
"""
