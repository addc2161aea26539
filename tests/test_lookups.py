"""Features of lookups against a direct count over all earlier rows."""

import datetime as dt
import hashlib
import random

import pytest

from ringwise.operators.lookups import lookup_features

T0 = dt.datetime(2024, 5, 1)
WEEK = dt.timedelta(days=7)
LOOKUPS = "request_id string, merchant_id string, request_ts timestamp_ntz, label string, value string"
NODES = "node_id long, labels array<string>, value string, fraud_count long"
EDGES = "src long, dst long, first_seen timestamp_ntz"


def brute_force(lookups, nodes, edges):
    rows = {r[0]: r for r in lookups if r[2] is not None}
    ids = {n[0] for n in nodes}
    out = set()
    for request, merchant, t, label, value in rows.values():
        before = [r for r in rows.values() if r[3:] == (label, value) and r[2] < t]
        week = [r for r in before if r[2] >= t - WEEK]
        own = {n[0] for n in nodes if label in n[1] and n[2] == value}
        linked = {o for s, d, seen in edges if seen is not None and seen <= t for e, o in ((s, d), (d, s)) if e in own}
        out.add((request, merchant, t, label, hashlib.sha256(value.encode()).hexdigest(), max((r[2] for r in before), default=None),
                 len(week), len({r[1] for r in week}), len((linked & ids) - own), any((n[3] or 0) > 0 for n in nodes if n[0] in own)))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    values = ["hub", "b", "c", "d"]
    lookups = []
    for i in range(900):
        step = rng.choice([dt.timedelta(days=rng.randint(0, 25)), dt.timedelta(minutes=rng.randint(0, 40_000)), dt.timedelta(hours=rng.randint(0, 600))])
        value = rng.choice(["hub"] * 6 + values)
        lookups.append((f"r{i}", rng.choice("ABCDE"), T0 + step, rng.choice(["pan", "mobile"]), value))
    lookups += lookups[:50] + [("untimed", "A", None, "pan", "hub"), ("last", "A", T0 + 9 * WEEK, "pan", "unknown")]
    nodes = [(i, rng.choice([["pan"], ["mobile"], ["pan", "mobile"]]), rng.choice([*values, None]), rng.choice([None, 0, 0, 2])) for i in range(40)]
    edges = [(rng.randrange(44), rng.randrange(40), rng.choice([None, T0 - WEEK, T0 + dt.timedelta(hours=rng.randint(0, 600))])) for _ in range(250)]
    return lookups, nodes, edges + edges[:20]


def features(spark, lookups, nodes, edges):
    return {tuple(r) for r in lookup_features(spark.createDataFrame(lookups, LOOKUPS), spark.createDataFrame(nodes, NODES),
                                              spark.createDataFrame(edges, EDGES)).collect()}


def test_features_equal_a_count_over_earlier_rows(spark, tables):
    assert features(spark, *tables) == brute_force(*tables)


def test_later_rows_change_no_feature(spark, tables):
    lookups, nodes, edges = tables
    moment = T0 + dt.timedelta(days=12)
    then = features(spark, [r for r in lookups if r[2] and r[2] <= moment], nodes, [e for e in edges if e[2] and e[2] <= moment])
    assert then == {r for r in features(spark, lookups, nodes, edges) if r[2] <= moment}


def test_empty_tables(spark):
    assert features(spark, [], [], []) == set()


def test_no_row_is_shuffled_by_the_hash_of_an_identity(spark, tables):
    lookups, nodes, edges = tables
    found = lookup_features(spark.createDataFrame(lookups, LOOKUPS), spark.createDataFrame(nodes, NODES), spark.createDataFrame(edges, EDGES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "hashed_value" in line]


def test_only_instants_of_lookups_are_joined_and_only_once(spark, tables):
    lookups, nodes, edges = tables
    found = lookup_features(spark.createDataFrame(lookups, LOOKUPS), spark.createDataFrame(nodes, NODES), spark.createDataFrame(edges, EDGES))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2 and "wanted" in plan
