"""Streaming jobs over a folder of tables: each streams ``api_logs`` to the end,
then returns its result.  With ``table`` and ``checkpoint`` a later run goes on
where the last one ended."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.operators.logs import busiest_merchant
from ringwise.operators.merge import NODE_COLUMNS
from ringwise.plans.store_jobs import identities_near_fraud
from ringwise.plans.sync import read_snapshot
from ringwise.session import materialize, scratch_tables
from ringwise.sources.tables import read_table, table_path
from ringwise.streaming import jobs as J
from ringwise.streaming.tables import appended_rows


def _folders(spark, name: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The folders given by the caller, who can resume from them, or new ones."""
    if (table is None) != (checkpoint is None):
        raise ValueError("a stream resumes from its table and its checkpoint together")
    return (table, checkpoint) if table else J.stream_paths(spark, name)


def _log_stream(spark, base_dir, max_files_per_trigger):
    return J.read_log_stream(spark, table_path(base_dir, "api_logs"), max_files_per_trigger)


def seed_capture_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                        table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "seed-capture", table, checkpoint)
    J.seed_capture(_log_stream(spark, base_dir, max_files_per_trigger), table, checkpoint,
                   bad_counts=os.path.join(table, "bad_counts"))
    return J.captured_seeds(spark, table)


def lookup_rate_stream(spark, base_dir, max_files_per_trigger: int | None = None, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "lookup-rate", table, checkpoint)
    J.lookup_rate(_log_stream(spark, base_dir, max_files_per_trigger), table, checkpoint)
    return J.lookup_rates(spark, table)


def identity_velocity_stream(spark, base_dir, min_lookups: int = 3, max_files_per_trigger: int | None = None,
                             table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "identity-velocity", table, checkpoint)
    J.identity_velocity(_log_stream(spark, base_dir, max_files_per_trigger), table, checkpoint)
    return J.identity_windows(spark, table).where(F.col("lookups") >= min_lookups)


def incremental_sync_stream(spark, base_dir, merchant_id: str | None = None, max_files_per_trigger: int | None = None,
                            table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    table, ckpt = _folders(spark, "incremental-sync", table, checkpoint)
    merchant_id = merchant_id or busiest_merchant(read_table(spark, base_dir, "api_logs"))
    stored_nodes = read_table(spark, base_dir, "merchant_nodes").where(F.col("merchant_id") == merchant_id)
    stored_edges = read_table(spark, base_dir, "merchant_edges").where(F.col("merchant_id") == merchant_id)
    J.incremental_sync(_log_stream(spark, base_dir, max_files_per_trigger),
                       read_table(spark, base_dir, "graph_nodes"), read_table(spark, base_dir, "graph_edges"),
                       stored_nodes.drop("merchant_id"), stored_edges.drop("merchant_id"), merchant_id, table, ckpt)
    nodes, _ = read_snapshot(spark, J.latest_snapshot(spark, table))
    return nodes.select(*[c for c in NODE_COLUMNS if c != "ingested_at"])


def fraud_alert_stream(spark, base_dir, max_files_per_trigger: int | None = None, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """One alert for each request whose identity sits in a ring with reported fraud in the caller's stored graph."""
    table, checkpoint = _folders(spark, "fraud-alerts", table, checkpoint)
    with scratch_tables(spark):
        ring_fraud = materialize(identities_near_fraud(spark, base_dir), "ring-fraud")
        J.fraud_alerts(_log_stream(spark, base_dir, max_files_per_trigger), ring_fraud, table, checkpoint)
    return appended_rows(spark, table, J.ALERTS)
