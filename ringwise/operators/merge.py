"""Merging a sync into a stored merchant graph, and ring-id unification.

Parquet files are immutable, so a merge reads one snapshot and writes another:
full-outer and anti joins on the node and edge keys, never an in-place update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import node_key
from ringwise.functions.times import ntz
from ringwise.operators.components import key_digest, numbered_components, smallest_of_component
from ringwise.session import materialize

NODE_KEY = ["label", "hashed_value"]
EDGE_KEY = ["src_label", "src_hash", "rel_type", "dst_label", "dst_hash"]
NODE_COLUMNS = ["label", "hashed_value", "value", "first_seen", "last_seen", "fraud_count", "request_ts",
                "component_id", "ingested_at"]
EDGE_COLUMNS = [*EDGE_KEY, "rel_count", "first_seen", "last_seen"]


def latest_per_key(df: DataFrame, key, order, columns) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    A keyed aggregation (``max_by`` over a struct), combined map-side, instead
    of a sort of every key group.
    """
    rest = [c for c in columns if c not in key]
    best = F.max_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def stored_nodes(old: DataFrame, by=(), order=("ingested_at", "request_ts", "component_id")) -> DataFrame:
    """Stored nodes with a repeated key reduced to its latest row."""
    cols = [*by, *NODE_COLUMNS]
    return latest_per_key(old.select(*cols), [*by, *NODE_KEY], list(order), cols)


def node_upsert(old: DataFrame, new: DataFrame, as_of, by=()) -> DataFrame:
    """Insert or update by (label, hashed_value) with the stored graph's column rules.

    Both sides: value and request_ts take the new value unless it is NULL;
    first_seen, last_seen and fraud_count take the new value even when NULL;
    component_id keeps the old id unless it is NULL; ingested_at becomes as_of.
    """
    key = [*by, *NODE_KEY]
    o = old.select(*key, *[F.col(c).alias(f"o_{c}") for c in NODE_COLUMNS if c not in NODE_KEY],
                   F.lit(True).alias("_old"))
    n = new.select(*key, *[F.col(c).alias(f"n_{c}") for c in NODE_COLUMNS if c not in NODE_KEY and c != "ingested_at"],
                   F.lit(True).alias("_new"))
    j = o.join(n, key, "full_outer")
    is_new = F.col("_new").isNotNull()

    def pick(c, rule):
        return F.when(~is_new, F.col(f"o_{c}")).otherwise(rule).alias(c)

    return j.select(
        *key,
        pick("value", F.coalesce("n_value", "o_value")),
        pick("first_seen", F.col("n_first_seen")),
        pick("last_seen", F.col("n_last_seen")),
        pick("fraud_count", F.col("n_fraud_count")),
        pick("request_ts", F.coalesce("n_request_ts", "o_request_ts")),
        pick("component_id", F.coalesce("o_component_id", "n_component_id")),
        pick("ingested_at", ntz(as_of)))


def edge_upsert(old: DataFrame, new: DataFrame, by=()) -> DataFrame:
    """Insert or overwrite by (start, type, end); counts are replaced, not summed.

    Of several new edges with one key the greatest (last_seen, edge_id) wins.
    A reversed edge is a different key.
    """
    key = [*by, *EDGE_KEY]
    cols = [*by, *EDGE_COLUMNS]
    order = ["last_seen", "edge_id"] if "edge_id" in new.columns else ["last_seen"]
    fresh = latest_per_key(new.select(*cols, *order[1:]), key, order, cols)
    kept = latest_per_key(old.select(*cols), key, ["last_seen", "first_seen", "rel_count"], cols)
    return kept.join(fresh.select(*key), key, "left_anti").unionByName(fresh)


def unify_by_paths(nodes: DataFrame, edges: DataFrame, by=()) -> DataFrame:
    """Each node with a ring id takes the smallest ring id reachable through nodes with ids.

    Nodes with a NULL id keep it and link nothing.  Returns ``nodes`` with the
    new ``component_id``.
    """
    by = list(by)
    digest = key_digest(node_key(F.col("label"), F.col("hashed_value")), by)
    links = edges.select(*by, node_key(F.col("src_label"), F.col("src_hash")).alias("src"),
                         node_key(F.col("dst_label"), F.col("dst_hash")).alias("dst"))
    rings = nodes.where(F.col("component_id").isNotNull()).select(digest.alias("digest"), "component_id").where("digest IS NOT NULL")
    rings = materialize(rings.groupBy("digest").agg(F.min("component_id").alias("new_id"))
                        .withColumn("vid", F.monotonically_increasing_id()), "ring-ids")
    found = smallest_of_component(rings, numbered_components(rings, links, by), "new_id")
    return (nodes.withColumn("digest", digest)
                 .join(rings.select("digest", "vid").join(found, "vid").drop("vid"), "digest", "left")
                 .withColumn("component_id", F.when(F.col("component_id").isNotNull(), F.col("new_id")))
                 .drop("digest", "new_id"))


def component_unify(nodes: DataFrame, edges: DataFrame, by=("merchant_id",)) -> DataFrame:
    """What ``unify_by_paths`` changes: ``(*by, label, hashed_value, old_component_id, component_id)``."""
    by = list(by)
    rings = nodes.select(*by, "label", "hashed_value", "component_id", F.col("component_id").alias("old_component_id"))
    return unify_by_paths(rings, edges, by).select(*by, "label", "hashed_value", "old_component_id", "component_id")
