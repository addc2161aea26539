import math

import numpy as np
import pytest

from ringwise.llm.hard_negatives import bit_planes, hard_negatives, inner_products, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
              if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, y in usable:
        if not is_anchor(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable)
        for p, j, _ in [s for s in scores if s[2] == y and s[1] != i][:positives]:
            fit = [(s, k) for s, k, z in scores if z != y and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(i, j, r, k, -p, -s) for r, (s, k) in enumerate(fit, 1)}
    return out


def test_sums_of_subsets_give_inner_products():
    rng = np.random.default_rng(1)
    for size, high in ((1, 3), (8, 100), (13, 2**20)):
        rows, anchors = rng.integers(-high, high, (300, size)), rng.integers(-high, high, (7, size))
        planes = bit_planes(rows)
        assert (inner_products(subset_sums(anchors, planes.shape[1]), planes) == anchors @ rows.T).all()


def test_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 10))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] / 4 + rng.normal(size=10) / 6], i % 4, None) for i in range(400)]
    rows += [(i, rows[8][1], i % 3, None) for i in range(400, 440)]  # one vector many times: ties
    rows += [(500, None, 1, None), (510, [1.0, None], 1, None), (520, [float("nan")] * 10, 1, None), (530, [float("inf")] * 10, 2, None),
             (540, rows[0][1], None, None), (550, [], 1, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 10 = 0")
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1, None)], [(0, [1.0], 1, None), (1, [1.0], 2, None)]])
def test_without_positives_there_are_no_rows(spark, rows):
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0").collect() == []


def test_repeated_rows(spark):
    rows = [(0, [1.0], 1, None)] * 2 + [(1, [1.0], 1, None), (2, [0.5], 2, None), (2, [0.5], 2, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 2)]


def test_anchors_are_not_gathered_in_the_driver(spark):
    rows = [(i, [float(i % 7), 1.0], i % 2, None) for i in range(50)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
