"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids schema inference on every file footer and
fixes the types the operators rely on: times are UTC wall-clock values held as
``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "api_logs": (
        "request_id STRING, merchant_id STRING, event STRING, request_body STRING, response STRING, "
        "request_ts TIMESTAMP_NTZ, year INT, month INT, day INT"
    ),
    "graph_nodes": (
        "node_id BIGINT, labels ARRAY<STRING>, value STRING, first_seen TIMESTAMP_NTZ, "
        "last_seen TIMESTAMP_NTZ, fraud_count BIGINT"
    ),
    "graph_edges": (
        "edge_id BIGINT, src BIGINT, dst BIGINT, rel_type STRING, rel_count BIGINT, "
        "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
    ),
    "merchant_nodes": (
        "merchant_id STRING, label STRING, hashed_value STRING, value STRING, first_seen TIMESTAMP_NTZ, "
        "last_seen TIMESTAMP_NTZ, fraud_count BIGINT, request_ts TIMESTAMP_NTZ, component_id STRING, "
        "ingested_at TIMESTAMP_NTZ"
    ),
    "merchant_edges": (
        "merchant_id STRING, src_label STRING, src_hash STRING, rel_type STRING, dst_label STRING, "
        "dst_hash STRING, rel_count BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
    ),
    "merchants": (
        "merchant_id STRING, merchant_name STRING, retention_days INT, event_types ARRAY<STRING>, "
        "onboarded_at TIMESTAMP_NTZ"
    ),
    "generic_reviews": (
        "review_id BIGINT, node_id BIGINT, label STRING, value STRING, is_generic BOOLEAN, "
        "reviewed_at TIMESTAMP_NTZ, reviewer STRING"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet below `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))

