"""Maintenance and audits of stored merchant graph snapshots.

Retention removes plaintext and request time once a merchant's retention period
has passed since the last lookup.  It is a single projection over the node
table: nodes, hashes and edges stay.  Old snapshots, checkpoints and exports
still hold the plaintext until they are deleted, so every job here reports the
superseded snapshot it leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import PLAINTEXT_LABELS, hash_value
from ringwise.functions.times import ntz

DEFAULT_RETENTION_DAYS = 14
STORED_NODE_COLUMNS = ["merchant_id", "label", "hashed_value", "value", "first_seen", "last_seen", "fraud_count",
                       "request_ts", "component_id", "ingested_at"]


def _cutoff(as_of, days) -> F.Column:
    days = days if isinstance(days, F.Column) else F.lit(int(days))
    return ntz(as_of) - F.make_dt_interval(days)


def expired_flag(as_of, days) -> F.Column:
    """Null-safe: value and request time present and the request time strictly before the cutoff."""
    return F.coalesce(F.col("value").isNotNull() & F.col("request_ts").isNotNull()
                      & (F.col("request_ts") < _cutoff(as_of, days)), F.lit(False))


def retention_scrub(nodes: DataFrame, as_of, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Clear value and request time of expired rows and flag them in ``changed``."""
    expired = expired_flag(as_of, days)
    return nodes.select(*[F.when(expired, F.lit(None)).otherwise(F.col(c)).alias(c)
                          if c in ("value", "request_ts") else F.col(c) for c in nodes.columns],
                        expired.alias("changed"))


def with_retention_days(nodes: DataFrame, merchants: DataFrame,
                        default_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Attach each merchant's retention period (default for NULL or unknown merchants)."""
    days = merchants.select("merchant_id", "retention_days")
    return (nodes.join(days, "merchant_id", "left")
                 .withColumn("retention_days", F.coalesce("retention_days", F.lit(default_days))))


def retention_job(nodes: DataFrame, merchants: DataFrame, as_of) -> DataFrame:
    """Per-merchant retention over all stored nodes; adds ``changed``."""
    cols = nodes.columns
    scrubbed = retention_scrub(with_retention_days(nodes, merchants), as_of, F.col("retention_days"))
    return scrubbed.select(*cols, "changed")


def retention_due_report(nodes: DataFrame, merchants: DataFrame, as_of, horizon_days: int = 7) -> DataFrame:
    """Per merchant and label: plaintext rows, expired now, due within the horizon, never expiring."""
    x = with_retention_days(nodes.where(F.col("value").isNotNull()), merchants)
    cut = _cutoff(as_of, F.col("retention_days"))
    later = cut + F.make_dt_interval(F.lit(horizon_days))
    ts = F.col("request_ts")
    return (x.groupBy("merchant_id", "label")
             .agg(F.count(F.lit(1)).alias("plaintext"),
                  F.count_if(ts < cut).alias("expired_now"),
                  F.count_if((ts >= cut) & (ts < later)).alias("due_7d"),
                  F.count_if(ts.isNull()).alias("never")))


def plaintext_exposure(nodes: DataFrame, plaintext_labels=PLAINTEXT_LABELS) -> DataFrame:
    """Stored plaintext that breaks the masking rule, without returning the plaintext."""
    with_value = nodes.where(F.col("value").isNotNull())
    no_time = (with_value.where(~F.col("label").isin(list(plaintext_labels)) & F.col("request_ts").isNull())
                         .select("merchant_id", "label", "hashed_value", F.lit("no_request_time").alias("reason")))
    mismatch = (with_value.where(~F.col("hashed_value").eqNullSafe(hash_value(F.col("value"))))
                          .select("merchant_id", "label", "hashed_value", F.lit("hash_mismatch").alias("reason")))
    return no_time.unionByName(mismatch)


VALIDATION_CHECKS = ("repeated_keys", "bad_hash", "dangling_edges", "null_ring", "hash_mismatch")


def _bad_hash(c: F.Column) -> F.Column:
    return F.coalesce(~c.rlike(r"\A[0-9a-f]{64}\z"), F.lit(True)).cast("int")


def merchant_graph_validation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per merchant and check, the number of offending rows (every check listed, 0 if none)."""
    key = ["merchant_id", "label", "hashed_value"]
    per_key = nodes.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    repeated = (per_key.groupBy("merchant_id")
                       .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_keys")))
    node_checks = (nodes.groupBy("merchant_id")
                        .agg(F.sum(_bad_hash(F.col("hashed_value"))).alias("bad_hash_n"),
                             F.count_if(F.col("component_id").isNull()).alias("null_ring"),
                             F.count_if(F.col("value").isNotNull()
                                        & (hash_value(F.col("value")) != F.col("hashed_value"))).alias("hash_mismatch")))
    keys = per_key.select(*key)
    src = keys.select("merchant_id", F.col("label").alias("src_label"), F.col("hashed_value").alias("src_hash"),
                      F.lit(1).alias("src_ok"))
    dst = keys.select("merchant_id", F.col("label").alias("dst_label"), F.col("hashed_value").alias("dst_hash"),
                      F.lit(1).alias("dst_ok"))
    e = (edges.join(src, ["merchant_id", "src_label", "src_hash"], "left")
              .join(dst, ["merchant_id", "dst_label", "dst_hash"], "left"))
    edge_checks = (e.groupBy("merchant_id")
                    .agg(F.count_if(F.col("src_ok").isNull() | F.col("dst_ok").isNull()).alias("dangling_edges"),
                         F.sum(_bad_hash(F.col("src_hash")) + _bad_hash(F.col("dst_hash"))).alias("bad_hash_e")))
    wide = (node_checks.join(repeated, "merchant_id", "full_outer")
                       .join(edge_checks, "merchant_id", "full_outer")
                       .select("merchant_id",
                               F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
                               (F.coalesce("bad_hash_n", F.lit(0)) + F.coalesce("bad_hash_e", F.lit(0)))
                               .cast("bigint").alias("bad_hash"),
                               F.coalesce("dangling_edges", F.lit(0)).cast("bigint").alias("dangling_edges"),
                               F.coalesce("null_ring", F.lit(0)).cast("bigint").alias("null_ring"),
                               F.coalesce("hash_mismatch", F.lit(0)).cast("bigint").alias("hash_mismatch")))
    return wide.unpivot("merchant_id", list(VALIDATION_CHECKS), "check_name", "offending")


def assert_mergeable(report: DataFrame, repair: bool = False) -> None:
    """Refuse a merge into a snapshot with repeated keys or dangling edges unless repairing."""
    bad = report.where(F.col("check_name").isin("repeated_keys", "dangling_edges") & (F.col("offending") > 0))
    if not repair and bad.limit(1).count():
        rows = bad.limit(10).collect()
        raise ValueError(f"stored snapshot fails validation: {[tuple(r) for r in rows]}")
