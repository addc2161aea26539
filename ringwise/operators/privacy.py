"""Pseudonymisation, masking and seed marking of extracted nodes.

Values are replaced by an unsalted SHA-256 hex digest; plaintext is kept only for
looked-up identities (seeds) and for names.  Seed tests are equi-joins against
the (small) set of seed values, never per-row lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import PLAINTEXT_LABELS, hash_value, primary_label


def identity_hash(nodes: DataFrame) -> DataFrame:
    """``node_id, label, hashed_value`` for every node; a NULL value hashes to NULL."""
    return nodes.select("node_id", primary_label(F.col("labels")).alias("label"),
                        hash_value(F.col("value")).alias("hashed_value"))


def seed_times(seeds: DataFrame, by=()) -> DataFrame:
    """Latest request time per seed value over every event and label."""
    return (seeds.groupBy(*by, "value").agg(F.max("request_ts").alias("request_ts"))
                 .withColumn("is_seed", F.lit(True)))


def _with_seed(sub_nodes: DataFrame, seeds: DataFrame, by=()) -> DataFrame:
    return sub_nodes.join(seed_times(seeds, by), [*by, "value"], "left").withColumn(
        "is_seed", F.coalesce("is_seed", F.lit(False)))


def seed_flag(sub_nodes: DataFrame, seed_values: DataFrame, by=()) -> DataFrame:
    """True where the node's value equals any seed value, whatever either label."""
    flags = seed_values.select(*by, "value").distinct().withColumn("is_seed", F.lit(True))
    return (sub_nodes.join(flags, [*by, "value"], "left")
                     .select(*by, "node_id", "label", F.coalesce("is_seed", F.lit(False)).alias("is_seed")))


def seed_flag_typed(sub_nodes: DataFrame, graph_nodes: DataFrame, typed_seeds: DataFrame) -> DataFrame:
    """True only where some seed has one of the node's labels and exactly its value."""
    exploded = (sub_nodes.select("node_id").join(graph_nodes.select("node_id", "labels", "value"), "node_id")
                         .where(F.col("value").isNotNull())
                         .select("node_id", F.explode("labels").alias("label"), "value"))
    hits = (exploded.join(typed_seeds.select("label", "value").distinct(), ["label", "value"], "left_semi")
                    .select("node_id").distinct().withColumn("is_seed", F.lit(True)))
    return (sub_nodes.join(hits, "node_id", "left")
                     .select("node_id", "label", F.coalesce("is_seed", F.lit(False)).alias("is_seed")))


def seed_timestamp(sub_nodes: DataFrame, seeds: DataFrame, by=()) -> DataFrame:
    """Latest request time of the node's value over all seed rows, whatever the label."""
    return (sub_nodes.join(seed_times(seeds, by).drop("is_seed"), [*by, "value"], "left")
                     .select(*by, "node_id", "value", "request_ts"))


def identity_mask(sub_nodes: DataFrame, seeds: DataFrame, by=(),
                  plaintext_labels: Sequence[str] = PLAINTEXT_LABELS) -> DataFrame:
    """Hash every node and keep plaintext only for seeds and plaintext labels."""
    marked = _with_seed(sub_nodes, seeds, by)
    keep = F.col("is_seed") | F.col("label").isin(list(plaintext_labels))
    return marked.select(*by, "node_id", "label", hash_value(F.col("value")).alias("hashed_value"),
                         F.when(keep, F.col("value")).alias("value"), "is_seed")


def edge_values(sub_edges: DataFrame, sub_nodes: DataFrame, by=()) -> DataFrame:
    """Replace source node ids on edges by ``(label, value)``; direction is kept.

    Edges with an end that is missing or has a NULL value are dropped.  Values are shorter than their hashes, so
    steps that shuffle edges do so before ``hash_edges``.
    """
    keys = sub_nodes.where(F.col("value").isNotNull()).select(*by, "node_id", "label", "value")
    return (sub_edges.join(keys.toDF(*by, "src", "src_label", "src_value"), [*by, "src"])
                     .join(keys.toDF(*by, "dst", "dst_label", "dst_value"), [*by, "dst"])
                     .select(*by, "edge_id", "src_label", "src_value", "rel_type", "dst_label", "dst_value",
                             "rel_count", "first_seen", "last_seen"))


def hash_edges(edges: DataFrame) -> DataFrame:
    """Replace the values at the ends of edges by their hashes, in place."""
    hashes = {f"{end}_value": hash_value(F.col(f"{end}_value")).alias(f"{end}_hash") for end in ("src", "dst")}
    return edges.select(*[hashes.get(c, F.col(c)) for c in edges.columns])


def edge_rekey(sub_edges: DataFrame, sub_nodes: DataFrame, by=()) -> DataFrame:
    """Replace source node ids on edges by ``(label, hashed_value)``; direction is kept.

    Edges with an end that is missing or has a NULL value are dropped.
    """
    return hash_edges(edge_values(sub_edges, sub_nodes, by))
