"""Components around hubs."""

import pytest

from ringwise.operators.components import _large_star, connected_components
from ringwise.operators.merge import unify_by_paths
from tests.reference_model import rings


@pytest.fixture()
def small_parts(spark):
    """Settings under which a few thousand rows count as a skewed partition."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5000"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_the_join_of_a_hub_is_split(spark, small_parts):
    star = spark.range(1, 40_000).selectExpr("0L AS lo", "id AS hi").repartition(16)
    moved = _large_star(star, [], hubs=True).groupBy("hi").count()
    moved.collect()
    assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hub_links", [3, 1_000_000])
def test_components_do_not_depend_on_the_treatment_of_hubs(spark, hub_links):
    pairs = [(50, v) for v in range(1, 20)] + [(v, v + 1) for v in range(60, 80)] + [(70, 19), (90, 91), (92, 92)]
    vertices = sorted({v for p in pairs for v in p})
    found = connected_components(spark.createDataFrame([(v,) for v in vertices], "id bigint"),
                                 spark.createDataFrame(pairs, "src bigint, dst bigint"), hub_links=hub_links)
    assert {r.id: r.component for r in found.collect()} == rings(vertices, pairs)


def test_ring_ids_are_unified_without_shuffling_the_keys_of_nodes(spark, small_parts):
    nodes = spark.createDataFrame([("m", "a", "1", "r2"), ("m", "a", "2", "r1"), ("m", "a", "3", None), ("n", "a", "1", "r2"), (None, "a", "1", "r2")],
                                  "merchant_id string, label string, hashed_value string, component_id string")
    edges = spark.createDataFrame([(m, "a", "1", "a", x) for m in "mn" for x in "23"],
                                  "merchant_id string, src_label string, src_hash string, dst_label string, dst_hash string")
    unified = unify_by_paths(nodes, edges, ["merchant_id"])
    assert "hashpartitioning(merchant_id" not in unified._jdf.queryExecution().executedPlan().toString()
    assert {(r.merchant_id, r.hashed_value): r.component_id for r in unified.collect()} == {
        ("m", "1"): "r1", ("m", "2"): "r1", ("m", "3"): None, ("n", "1"): "r2", (None, "1"): None}
