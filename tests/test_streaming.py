"""Streaming jobs on a log split into several files, one file per micro-batch.

Each result must equal what a batch computation over the whole log gives, and a
second run over the same files (a restart) must not change it.
"""

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringwise.operators.logs import busiest_merchant
from ringwise.plans.store_jobs import identities_near_fraud
from ringwise.streaming import jobs as J
from ringwise.streaming import tables as T
from ringwise.streaming.tables import append_rows
from tests import reference_model as RM
from tests import store_model as SM
from tests.helpers import assert_same_rows


def _split_logs(source_dir, out_dir, newest_first, parts=4):
    """Copy the log into ``parts`` files by arrival date; files are read in the order in which they are written."""
    con = duckdb.connect()
    logs = con.execute(f"SELECT * FROM read_parquet('{source_dir}/api_logs.parquet') "
                       "ORDER BY year, month, day, request_id").df()
    os.makedirs(out_dir)
    chunk = (len(logs) + parts - 1) // parts
    for n, i in enumerate(reversed(range(parts)) if newest_first else range(parts)):
        path = os.path.join(out_dir, f"part-{n}.parquet")
        logs.iloc[i * chunk:(i + 1) * chunk].to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return logs.astype(object).where(pd.notna(logs), None)


@pytest.fixture(scope="module", params=[False, True], ids=["oldest first", "newest first"])
def split(request, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stream") / "api_logs")
    logs = _split_logs(os.path.join(data_root, "odd"), folder, request.param)
    return folder, logs


def _unique(logs):
    return logs.drop_duplicates("request_id")


def _stream(spark, logs_dir, run, tmp, **kw):
    table, ckpt = os.path.join(tmp, "table"), os.path.join(tmp, "ckpt")
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        run(J.read_log_stream(spark, logs_dir, max_files_per_trigger=1), table, ckpt, **kw)
    return table


def test_seed_capture(spark, split, scratch_dir):
    folder, logs = split
    table = _stream(spark, folder, J.seed_capture, scratch_dir)
    acc = defaultdict(lambda: [None, set()])
    for r in _unique(logs).itertuples(index=False):
        if r.event in RM.EVENT_LABELS:
            value, _ = RM.verdict(r.request_body, RM.EVENT_LABELS[r.event])
            if value is not None:
                a = acc[(r.merchant_id, RM.EVENT_LABELS[r.event], value)]
                if r.request_ts is not None and (a[0] is None or r.request_ts > a[0]):
                    a[0] = r.request_ts
                a[1].add(r.request_id)
    expected = pd.DataFrame([(*k, ts, len(ids)) for k, (ts, ids) in acc.items()],
                            columns=["merchant_id", "label", "value", "request_ts", "requests"])
    assert_same_rows(J.captured_seeds(spark, table).toPandas(), expected)


def test_a_stop_in_the_middle_of_a_batch_loses_nothing(spark, split, scratch_dir, monkeypatch):
    folder, _ = split
    whole = J.captured_seeds(spark, _stream(spark, folder, J.seed_capture, os.path.join(scratch_dir, "whole"))).toPandas()
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    calls = []

    def failing(rows, root, batch_id):
        calls.append(root)
        if len(calls) == 4:  # the rows of the second batch are stored, its days are not
            raise RuntimeError("stopped")
        append_rows(rows, root, batch_id)

    monkeypatch.setattr(T, "append_rows", failing)
    with pytest.raises(Exception, match="stopped"):
        J.seed_capture(J.read_log_stream(spark, folder, 1), table, ckpt)
    monkeypatch.undo()
    J.seed_capture(J.read_log_stream(spark, folder, 1), table, ckpt)
    assert_same_rows(J.captured_seeds(spark, table).toPandas(), whole)


def test_lookup_rate(spark, split, scratch_dir):
    folder, logs = split
    table = _in_zone(spark, "Asia/Kolkata", lambda: _stream(spark, folder, J.lookup_rate, scratch_dir))
    acc = defaultdict(lambda: [0, 0, set()])
    for r in _unique(logs).itertuples(index=False):
        if r.request_ts is None:
            continue
        k = (r.merchant_id, r.event, pd.Timestamp(r.request_ts).floor("h").to_pydatetime())
        a = acc[k]
        a[0] += 1
        if r.event in RM.EVENT_LABELS:
            value, reason = RM.verdict(r.request_body, RM.EVENT_LABELS[r.event])
            a[1] += reason is not None
            if value is not None:
                a[2].add(value)
    expected = pd.DataFrame([(*k, a[0], a[1], len(a[2])) for k, a in acc.items()],
                            columns=["merchant_id", "event", "window_start", "requests", "bad", "identities"])
    assert_same_rows(J.lookup_rates(spark, table).toPandas(), expected)


def _in_zone(spark, zone, run):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_identity_velocity(spark, split, scratch_dir):
    folder, logs = split
    # Windows follow the wall clock, also in a zone with a half-hour offset.
    table = _in_zone(spark, "Asia/Kolkata", lambda: _stream(spark, folder, J.identity_velocity, scratch_dir))
    acc = defaultdict(lambda: [0, set()])
    for r in _unique(logs).itertuples(index=False):
        if r.request_ts is None or r.event not in RM.EVENT_LABELS:
            continue
        value, _ = RM.verdict(r.request_body, RM.EVENT_LABELS[r.event])
        if value is None:
            continue
        first = pd.Timestamp(r.request_ts).floor("h").to_pydatetime()
        for k in range(24):
            a = acc[(RM.EVENT_LABELS[r.event], value, first - dt.timedelta(hours=k))]
            a[0] += 1
            a[1].add(r.merchant_id)
    expected = pd.DataFrame([(*k, a[0], len(a[1])) for k, a in acc.items() if a[0] >= 3],
                            columns=["label", "value", "window_start", "lookups", "merchants"])
    actual = J.identity_windows(spark, table).where(F.col("lookups") >= 3).toPandas()
    assert_same_rows(actual, expected)


def test_fraud_alerts(spark, split, data_root, scratch_dir, monkeypatch):
    folder, logs = split
    base = os.path.join(data_root, "odd")
    stored, links = (duckdb.connect().execute(f"SELECT * FROM read_parquet('{base}/{t}.parquet')").df()
                     for t in ("merchant_nodes", "merchant_edges"))
    stored = stored.astype(object).where(pd.notna(stored), None)
    ring_of = SM.ring_labels(stored, links)
    own = {(m, SM.key(label, value)): r.fraud_count or 0 for (m, label, value), r in SM.latest(
        stored, ["merchant_id", "label", "hashed_value"], ["ingested_at", "request_ts", "fraud_count"]).items()}
    total = defaultdict(int)
    for k, n in own.items():
        total[k[0], ring_of[k][0]] += n
    expected = []
    for r in _unique(logs).itertuples(index=False):
        label = RM.EVENT_LABELS.get(r.event)
        value = RM.verdict(r.request_body, label)[0] if label else None
        k = (r.merchant_id, SM.key(label, RM.sha(value))) if value is not None else None
        if k in ring_of and total[k[0], ring_of[k][0]] > 0:
            expected.append((r.request_id, r.merchant_id, r.event, r.request_ts, label, RM.sha(value), ring_of[k][0],
                             total[k[0], ring_of[k][0]], own[k]))
    assert expected

    rings = identities_near_fraud(spark, base)
    append, calls = J.append_rows, []

    def stop_once(rows, root, batch_id):
        calls.append(batch_id)
        append(rows, root, batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after the rows were written")

    monkeypatch.setattr(J, "append_rows", stop_once)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    with pytest.raises(Exception, match="stopped after"):
        J.fraud_alerts(J.read_log_stream(spark, folder, 1), rings, table, checkpoint)
    for _ in range(2):
        J.fraud_alerts(J.read_log_stream(spark, folder, 1), rings, table, checkpoint)
    found = T.appended_rows(spark, table, J.ALERTS)
    assert_same_rows(found.toPandas(), pd.DataFrame(expected, columns=found.columns))


def test_hours_are_shuffled_before_they_are_dealt_to_windows(spark, scratch_dir):
    from ringwise.streaming.jobs import identity_windows
    windows = identity_windows(spark, os.path.join(scratch_dir, "none"))
    above = windows._jdf.queryExecution().executedPlan().toString().split("Generate explode(")[0]
    assert "HashAggregate" in above and "Exchange" not in above


@pytest.mark.parametrize("slide", [1, 6])
def test_merchants_of_a_window_are_counted_once(spark, scratch_dir, slide):
    # Made-up hours: merchants that return within a day and after it, one without an id, and one identity of a single hour.
    start = dt.datetime(2024, 5, 1, 20)
    hours = [("x", "A", 0, 2), ("x", "A", 3, 1), ("x", "A", 4, 1), ("x", "A", 30, 5), ("x", "B", 3, 1), ("x", "B", 27, 1), ("x", None, 5, 4), ("y", "A", 1, 1)]
    rows = [(start.date(), "pan", value, merchant, start + dt.timedelta(hours=h), n) for value, merchant, h, n in hours]
    T.append_rows(spark.createDataFrame(rows, J.VELOCITY_DAYS), os.path.join(scratch_dir, "days"), 0)
    windows = J.identity_windows(spark, scratch_dir, slide_hours=slide)
    expected = set()
    for value in "xy":
        for k in range(-20 - 24, 40, slide):
            inside = [(m, n) for v, m, h, n in hours if v == value and k <= h < k + 24]
            if inside:
                expected.add(("pan", value, start + dt.timedelta(hours=k), sum(n for _, n in inside), len({m for m, _ in inside} - {None})))
    assert {tuple(r) for r in windows.collect()} == expected
    above = windows._jdf.queryExecution().executedPlan().toString().split("Generate explode(")[0]
    assert above.split("Initial Plan")[0].count("HashAggregate") <= 2
