"""Each SQL-stated job against its reference SQL run by DuckDB over the same files."""

import os

import pytest

from ringwise.plans import genericness_jobs as gj
from ringwise.plans import graph_jobs as g
from ringwise.plans import log_jobs as lj
from ringwise.plans import store_jobs as sj
from tests.helpers import assert_same_rows, duck

CASES = {
    "log_scan": (lj.log_scan, lj.LOG_SCAN_SQL),
    "log_date_window": (lj.log_date_window, lj.LOG_DATE_WINDOW_SQL),
    "log_event_filter": (lj.log_event_filter, lj.LOG_EVENT_FILTER_SQL),
    "log_dedupe": (lj.log_dedupe, lj.LOG_DEDUPE_SQL),
    "late_log_rows": (lj.late_log_rows, lj.LATE_LOG_ROWS_SQL),
    "node_scan": (g.node_scan, g.NODE_SCAN_SQL),
    "edge_scan": (g.edge_scan, g.EDGE_SCAN_SQL),
    "identity_hash": (g.identity_hash, g.IDENTITY_HASH_SQL),
    "source_node_dedupe": (g.source_node_dedupe, g.SOURCE_NODE_DEDUPE_SQL),
    "hub_identifiers_topk": (g.hub_identifiers_topk, g.HUB_IDENTIFIERS_TOPK_SQL),
    "graph_integrity_report": (g.graph_integrity_report, g.GRAPH_INTEGRITY_REPORT_SQL),
    "retention_scrub": (sj.retention_scrub, sj.RETENTION_SCRUB_SQL),
    "retention_job": (sj.retention_job, sj.RETENTION_JOB_SQL),
    "retention_due_report": (sj.retention_due_report, sj.RETENTION_DUE_REPORT_SQL),
    "plaintext_exposure": (sj.plaintext_exposure, sj.PLAINTEXT_EXPOSURE_SQL),
    "node_degree_centrality": (sj.node_degree_centrality, sj.NODE_DEGREE_CENTRALITY_SQL),
    "component_stats": (sj.component_stats, sj.COMPONENT_STATS_SQL),
    "ingest_window": (sj.ingest_window, sj.INGEST_WINDOW_SQL),
    "email_genericness": (gj.email_genericness, gj.EMAIL_GENERICNESS_SQL),
    "phone_genericness": (gj.phone_genericness, gj.PHONE_GENERICNESS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    actual = job(spark, base).toPandas()
    expected = duck(base).execute(sql).df()
    assert_same_rows(actual, expected, expected.columns)
