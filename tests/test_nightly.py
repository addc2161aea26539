"""The nightly merge of all merchants against the plain-Python model, and the chain of its snapshots."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest

from ringwise.plans import nightly
from ringwise.session import checkpoint_root, materialize, scratch_tables
from tests import reference_model as RM
from tests import store_model as SM
from tests.test_extraction import _pdf

AS_OF = dt.datetime(2024, 6, 1, 2, 30)
COLUMNS = ["merchant_id", "label", "hashed_value", "value", "first_seen", "last_seen", "fraud_count", "request_ts", "component_id",
           "ingested_at"]


def expected_rows(base):
    graph = RM.Graph(_pdf(base, "graph_nodes"), _pdf(base, "graph_edges"))
    logs, stored, links = (_pdf(base, t) for t in ("api_logs", "merchant_nodes", "merchant_edges"))
    merchants = {m.merchant_id: m for m in _pdf(base, "merchants").itertuples(index=False)}
    dates = pd.to_datetime(dict(year=logs.year, month=logs.month, day=logs.day))
    logs = logs[(dates >= "2024-05-31") & (dates <= "2024-06-01")]
    rows, seeds = [], 0
    for m in sorted(set(stored.merchant_id) | set(merchants)):
        events = set(merchants[m].event_types) & set(RM.EVENT_LABELS) if m in merchants else set()
        latest = RM.latest(RM.seeds(logs[logs.merchant_id == m], events))
        seeds += len({k[1:] for k in latest})
        old = SM.latest(stored[stored.merchant_id == m], ["label", "hashed_value"], ["ingested_at", "request_ts", "component_id"])
        nodes, _ = SM.merge(old, links[links.merchant_id == m], *RM.sync_replace(graph, latest), AS_OF)
        days = merchants[m].retention_days if m in merchants else None
        limit = AS_OF - dt.timedelta(days=14 if days is None else int(days))
        for k, v in nodes.items():
            if v[0] is not None and v[4] is not None and v[4] < limit:
                v[0] = v[4] = None
            rows.append((m, *k, *v))
    return pd.DataFrame(rows, columns=COLUMNS), seeds


def test_scratch_tables_belong_to_their_job(spark):
    with scratch_tables(spark) as keep:
        outer = materialize(spark.range(3))
        with pytest.raises(ZeroDivisionError), scratch_tables(spark) as keep_inner:
            inner, kept = materialize(spark.range(4)), keep_inner(spark.range(5))
            1 / 0
        assert not os.path.exists(inner.inputFiles()[0].removeprefix("file://"))
        assert outer.count() == 3 and kept.count() == 5
        result = keep(outer)
    assert result.count() == 3
    assert not os.path.exists(outer.inputFiles()[0].removeprefix("file://"))
