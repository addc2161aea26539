"""Edge cases of logs, hashing, rings and merges, each on small hand-built tables."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwise.functions.identity import body_verdict, validate_events
from ringwise.operators import logs as L
from ringwise.operators.components import connected_components
from ringwise.operators.logs import busiest_merchant
from ringwise.operators.merge import edge_upsert, node_upsert
from tests.reference_model import rings

LOG_SCHEMA = ("request_id string, merchant_id string, event string, request_body string, response string, "
              "request_ts timestamp_ntz, year int, month int, day int")


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_date_window_crosses_month_and_year_ends(spark):
    rows = [(f"r{i}", "m", "pan-profile", '{"pan": "x"}', None, None, y, mo, d)
            for i, (y, mo, d) in enumerate([(2023, 12, 31), (2024, 1, 31), (2024, 2, 1), (2024, 2, 10),
                                             (2024, 2, 11)])]
    df = _logs(spark, rows)
    got = sorted(r.request_id for r in L.log_date_window(df, "2024-02-10", "2023-12-31").collect())
    assert got == ["r0", "r1", "r2", "r3"]
    got = sorted(r.request_id for r in L.log_date_window(df, "2024-02-01", retention_days=1).collect())
    assert got == ["r1", "r2"]
    with pytest.raises(ValueError):
        L.log_date_window(df, "2024-02-01")


def test_unregistered_event_rejected_before_reading():
    with pytest.raises(KeyError):
        validate_events(["pan-profile", "gst-lookup"])
    assert validate_events(None) == validate_events([])


def test_bodies_are_read_strictly_and_numbers_as_written(spark):
    # Made-up request bodies.
    bodies = {'{"pan": "X1"}': "x1", '{"pan": "x"} trailing': None, '{"pan":"x"}] z': None, '{"pan":"x"}, {"pan":"y"}': None,
              '{"pan": 1.50}': "1.50", '{"a": 2, "pan" : 1e5}': "1e5", '{"pan": 12}': "12", "[1]": None, "": None,
              ' {"pan": "a", "pan": "B"} ': "b", '{"pan": {"pan": 3.0}}': None}
    df = spark.createDataFrame([("pan-profile", b) for b in bodies], "event string, request_body string")
    assert {r.request_body: r.value for r in body_verdict(df).collect()} == bodies


def test_upsert_rules_and_tie_breaks(spark):
    # Made-up keys and short stand-ins for hashes.
    schema = ("label string, hashed_value string, value string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
              "fraud_count bigint, request_ts timestamp_ntz, component_id string, ingested_at timestamp_ntz")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = spark.createDataFrame([("pan", "h1", "v", t1, t1, 5, t1, "pan:h0", t1),
                                 ("pan", "h2", None, t1, t1, 1, None, None, t1)], schema)
    new = spark.createDataFrame([("pan", "h1", None, t2, None, None, None, "pan:h1", None),
                                 ("pan", "h3", "w", t2, t2, 0, t2, "pan:h3", None)], schema)
    got = {r.hashed_value: r for r in node_upsert(old, new, "2024-04-15 00:00:00").collect()}
    assert got["h1"].value == "v" and got["h1"].request_ts == t1
    assert got["h1"].last_seen is None and got["h1"].fraud_count is None
    assert got["h1"].component_id == "pan:h0" and got["h1"].ingested_at == dt.datetime(2024, 4, 15)
    assert got["h2"].ingested_at == t1 and got["h3"].ingested_at == dt.datetime(2024, 4, 15)
    eschema = ("src_label string, src_hash string, rel_type string, dst_label string, dst_hash string, "
               "rel_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz")
    old_e = spark.createDataFrame([("pan", "a", "relatedTo", "email", "b", 5, t1, t1)] * 2
                                  + [("email", "b", "relatedTo", "pan", "a", 7, t1, t1)], eschema)
    new_e = spark.createDataFrame([("pan", "a", "relatedTo", "email", "b", 2, t2, t2, 1),
                                   ("pan", "a", "relatedTo", "email", "b", 3, t2, t2, 9),
                                   ("pan", "a", "relatedTo", "email", "b", 4, t1, None, 99)],
                                  eschema + ", edge_id bigint")
    got = sorted(tuple(r) for r in edge_upsert(old_e, new_e).collect())
    assert got == [("email", "b", "relatedTo", "pan", "a", 7, t1, t1), ("pan", "a", "relatedTo", "email", "b", 3, t2, t2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=80),
       st.integers(0, 40))
def test_components_match_union_find(spark, edge_list, hub):
    # A hub joined to every fifth vertex imitates a shared placeholder identity.
    edge_list = edge_list + [(hub, v) for v in range(0, 41, 5)]
    verts = spark.createDataFrame([(v,) for v in range(41)], "id bigint")
    edges = spark.createDataFrame(edge_list, "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(verts, edges).collect()}
    assert got == rings(range(41), edge_list)


def test_retention_run_reports_and_refuses_in_place(spark, data_root, scratch_dir):
    from ringwise.plans import store_jobs
    base = os.path.join(data_root, "sf0.01")
    nodes_path = os.path.join(base, "merchant_nodes.parquet")
    with pytest.raises(ValueError):
        store_jobs.run_retention(spark, nodes_path, os.path.join(base, "merchants.parquet"), "2024-06-01", nodes_path)
    run = store_jobs.run_retention(spark, nodes_path, os.path.join(base, "merchants.parquet"),
                                   "2024-06-01 00:00:00", os.path.join(scratch_dir, "r"))
    assert run.superseded == nodes_path and sum(run.expired_per_merchant.values()) > 0
    again = store_jobs.run_retention(spark, os.path.join(scratch_dir, "r"), os.path.join(base, "merchants.parquet"),
                                     "2024-06-01 00:00:00", os.path.join(scratch_dir, "r2"))
    assert sum(again.expired_per_merchant.values()) == 0
