"""Refresh of all stored merchant graphs from the source graph.

A sync only renews identities near new lookups.  This job gives every stored identity the times and reported fraud that the
source has now, adds the links that the source has between stored identities, and labels the rings anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.functions.identity import hash_value
from ringwise.operators import features as X
from ringwise.operators.graph import node_scan
from ringwise.operators.merge import EDGE_COLUMNS, NODE_COLUMNS, NODE_KEY, edge_upsert, stored_nodes
from ringwise.plans.sync import write_merchant_snapshots
from ringwise.session import materialize, scratch_tables, work_dir
from ringwise.sources.tables import read_table

M = "merchant_id"
LATEST = ("ingested_at", "request_ts", "last_seen", "first_seen", "fraud_count")


def refresh_graphs(stored: DataFrame, stored_edges: DataFrame, nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refreshed nodes, with ``fraud_change`` since they were stored, and edges of all merchants.

    No identity is added or removed; plaintext, request times and ``ingested_at`` stay.  One that the source no longer has
    keeps its values.  Of several source nodes with one key the greatest (last_seen, node_id) counts.
    """
    old = materialize(stored_nodes(stored, [M], LATEST), "stored-keys")
    keys = old.select(*NODE_KEY).distinct()
    source = materialize(node_scan(nodes).withColumn("hashed_value", hash_value(F.col("value")))
                         .join(keys, NODE_KEY, "left_semi").drop("value"), "source-of-stored")
    current = source.groupBy(*NODE_KEY).agg(
        F.max_by(F.struct("first_seen", "last_seen", "fraud_count"), F.struct("last_seen", "node_id")).alias("now"))
    before = F.coalesce("fraud_count", F.lit(0))
    renewed = {c: F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)) for c in ("first_seen", "last_seen")}
    fresh = (old.join(current, NODE_KEY, "left")
             .withColumns({**renewed, "_fraud": F.coalesce("now.fraud_count", before)})
             .withColumn("fraud_change", F.col("_fraud") - before).withColumn("fraud_count", F.col("_fraud")))

    # Links between stored identities, then for each merchant that stores both.
    links = edges
    for end in ("src", "dst"):
        links = links.join(source.select(F.col("node_id").alias(end), F.col("label").alias(f"{end}_label"),
                                         F.col("hashed_value").alias(f"{end}_hash")), end)
    links = links.where("src_label <> dst_label OR src_hash <> dst_hash")
    owned = old.select(M, *NODE_KEY)
    links = links.join(owned.toDF(M, "src_label", "src_hash"), ["src_label", "src_hash"])
    links = links.join(owned.toDF(M, "dst_label", "dst_hash"), [M, "dst_label", "dst_hash"], "left_semi")
    merged = materialize(edge_upsert(stored_edges, links.select(M, *EDGE_COLUMNS, "edge_id"), [M]), "refreshed-edges")

    verts = X.vertices(old)
    rings = X.ring_labels(verts, X.linked_keys(merged)).join(verts, [M, "id"]).select(M, *NODE_KEY, "ring_id")
    fresh = fresh.join(rings, [M, *NODE_KEY], "left").withColumn("component_id", F.col("ring_id"))
    return materialize(fresh.select(M, *NODE_COLUMNS, "fraud_change"), "refreshed-nodes"), merged


def refresh_report(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per merchant: nodes, edges, and the nodes for which fraud was reported since the last sync."""
    per_node = nodes.groupBy(M).agg(F.count("*").alias("nodes"), F.count_if(F.col("fraud_change") > 0).alias("new_fraud"))
    return per_node.join(edges.groupBy(M).agg(F.count("*").alias("edges")), M, "full_outer").fillna(0)


def stored_graph_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a refreshed snapshot of each merchant's graph, its report in the manifest; return what its nodes are now."""
    with scratch_tables(spark) as keep:
        nodes, edges = refresh_graphs(*(read_table(spark, base_dir, t)
                                        for t in ("merchant_nodes", "merchant_edges", "graph_nodes", "graph_edges")))
        write_merchant_snapshots(nodes.drop("fraud_change"), edges, out_dir or work_dir(spark, "refresh"), refresh_report(nodes, edges))
        return keep(nodes.select(M, *NODE_KEY, "first_seen", "last_seen", "fraud_count", "fraud_change",
                                 F.col("component_id").alias("ring_id")), "refreshed")
