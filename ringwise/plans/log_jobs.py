"""Log and seed jobs over a folder of tables: each reads the tables it needs
from ``base_dir`` and returns a DataFrame (nothing is collected)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.functions.identity import EVENT_LABELS, PAN_EVENTS, body_verdict
from ringwise.operators import logs as L
from ringwise.operators import seeds as S
from ringwise.operators.lookups import lookup_features
from ringwise.session import work_dir
from ringwise.sources.tables import read_table

SYNC_START, SYNC_END = "2024-04-01", "2024-04-14"


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "api_logs")


def sync_window_logs(spark: SparkSession, base_dir: str, merchant_id: str | None = None,
                     start=SYNC_START, end=SYNC_END) -> DataFrame:
    logs = _logs(spark, base_dir)
    merchant_id = merchant_id or L.busiest_merchant(logs)
    return L.log_date_window(L.log_scan(logs, merchant_id, list(logs.columns)), end, start)


def log_scan(spark: SparkSession, base_dir: str, merchant_id: str | None = None) -> DataFrame:
    logs = _logs(spark, base_dir)
    return L.log_scan(logs, merchant_id or L.busiest_merchant(logs))


def log_date_window(spark, base_dir, end="2024-04-15", start=None, retention_days=7) -> DataFrame:
    win = L.log_date_window(_logs(spark, base_dir), end, start, retention_days)
    return win.select("request_id", "merchant_id", "event", "request_ts", L.partition_date().alias("part_date"))


def log_event_filter(spark, base_dir, event_types=PAN_EVENTS) -> DataFrame:
    return L.log_event_filter(_logs(spark, base_dir), event_types).select(
        "request_id", "merchant_id", "event", "request_body")


def log_dedupe(spark, base_dir) -> DataFrame:
    return L.log_dedupe(_logs(spark, base_dir))


def log_body_quarantine(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Quarantined rows, after writing good and quarantined rows to separate folders."""
    logs = _logs(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "quarantine")
    rows_dir = os.path.join(out_dir, "rows")
    counts = L.write_quarantine(logs, rows_dir)
    counts.coalesce(1).write.json(os.path.join(out_dir, "_counts"))
    return (L.read_quarantine(logs, rows_dir).where(F.col("status") != "ok")
                 .select("request_id", "merchant_id", "event", "request_body", F.col("status").alias("reason")))


def late_log_rows(spark, base_dir) -> DataFrame:
    return L.late_log_rows(_logs(spark, base_dir))


def seed_extract_pan(spark, base_dir) -> DataFrame:
    return S.seed_extract_pan(_logs(spark, base_dir))


DISPATCH_EVENTS = ("pan-profile", "pan-advanced", "dummy_phone", "dummy_email", "dummy_dl", "dummy_rc")


def seed_dispatch(spark, base_dir, event_types=DISPATCH_EVENTS) -> DataFrame:
    return S.seed_dispatch(_logs(spark, base_dir), event_types)


def seed_extract_typed(spark, base_dir) -> DataFrame:
    return S.seed_extract_typed(_logs(spark, base_dir))


def lookup_training_features(spark, base_dir) -> DataFrame:
    """Per lookup of a registered identity, what was known about it at that moment, for training fraud models."""
    logs = _logs(spark, base_dir).where(F.col("event").isin(list(EVENT_LABELS)))
    return lookup_features(body_verdict(logs).where(F.col("value").isNotNull()), read_table(spark, base_dir, "graph_nodes"),
                           read_table(spark, base_dir, "graph_edges"))


def sync_seeds(spark, base_dir, event_types=PAN_EVENTS, merchant_id=None, start=SYNC_START,
               end=SYNC_END) -> DataFrame:
    """Seed rows of one sync window (busiest merchant by default)."""
    return S.seed_dispatch(sync_window_logs(spark, base_dir, merchant_id, start, end), event_types)


def seed_latest(spark, base_dir) -> DataFrame:
    return S.seed_latest(sync_seeds(spark, base_dir))


def seed_value_set(spark, base_dir) -> DataFrame:
    return S.seed_value_set(sync_seeds(spark, base_dir, list(EVENT_LABELS)))


def identity_reuse_across_merchants(spark, base_dir) -> DataFrame:
    return S.identity_reuse(_logs(spark, base_dir))


def approx_distinct_seeds(spark, base_dir) -> DataFrame:
    return S.approx_distinct_seeds(_logs(spark, base_dir))


def seed_coverage(spark, base_dir) -> DataFrame:
    return S.seed_coverage(_logs(spark, base_dir), read_table(spark, base_dir, "graph_nodes"))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the log jobs return; the tests compare each job with it.
BUSIEST_MERCHANT_SQL = """(SELECT merchant_id FROM api_logs GROUP BY merchant_id
                           ORDER BY count(*) DESC, merchant_id ASC LIMIT 1)"""

LOG_SCAN_SQL = f"""
SELECT merchant_id, event, request_body, request_ts, year, month, day
FROM api_logs WHERE merchant_id = {BUSIEST_MERCHANT_SQL}
"""

LOG_DATE_WINDOW_SQL = """
SELECT request_id, merchant_id, event, request_ts, make_date(year, month, day) AS part_date
FROM api_logs
WHERE make_date(year, month, day) BETWEEN DATE '2024-04-08' AND DATE '2024-04-15'
"""

LOG_EVENT_FILTER_SQL = """
SELECT request_id, merchant_id, event, request_body FROM api_logs
WHERE event IN ('pan-profile', 'pan-advanced')
"""

LOG_DEDUPE_SQL = """
SELECT DISTINCT ON (request_id) request_id, merchant_id, event, request_body, response, request_ts, year, month, day
FROM api_logs
"""

LATE_LOG_ROWS_SQL = """
SELECT merchant_id, lateness_days, count(*) AS row_count, count(DISTINCT request_id) AS distinct_requests
FROM (SELECT merchant_id, request_id,
             CAST(date_diff('day', CAST(request_ts AS DATE), make_date(year, month, day)) AS INTEGER) AS lateness_days
      FROM api_logs WHERE request_ts IS NOT NULL)
WHERE lateness_days > 0
GROUP BY merchant_id, lateness_days
"""
