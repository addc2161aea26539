"""How rings grew: the links that joined two rings, in the order in which they arrived.

Links of a ring depend on all earlier ones, so they are replayed in order by one task for each ring.  A ring with more links
than one task should hold is cut in the middle of its time: the early half is replayed by itself, and the late half starts
from the rings that the early one ended with, each as one vertex of their size.  Halves are cut again until all are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.operators.components import connected_components
from ringwise.session import materialize

#: A ring and a span of its time.
PART = ["ring", "span"]
ENDS = ["a", "a_size", "a_fraud"], ["b", "b_size", "b_fraud"]
JOINED = "edge_id bigint, first_seen timestamp_ntz, smaller bigint, larger bigint, spreads_fraud boolean, component bigint"


def _halves(links: DataFrame) -> DataFrame:
    """Cuts each part in two, the late one between the rings that the early one leaves."""
    middle = links.groupBy(*PART).agg(F.percentile_approx("arrival", 0.5).alias("_middle"))
    links = materialize(links.join(middle, PART).withColumn("_early", F.col("arrival") <= F.col("_middle")), "ring-halves")
    early, late = links.where("_early"), links.where("NOT _early")
    ends = reduce(DataFrame.union, [early.select(*PART, *end) for end in ENDS]).toDF(*PART, "id", "size", "fraud").distinct()
    rings = materialize(connected_components(ends, early.select(*PART, F.col("a").alias("src"), F.col("b").alias("dst")), PART)
                        .join(ends, [*PART, "id"]), "early-rings")
    totals = rings.groupBy(*PART, "component").agg(F.sum("size").alias("size"), F.max("fraud").alias("fraud"))
    now = rings.select(*PART, "id", "component").join(totals, [*PART, "component"])
    for end in ENDS:
        joined = now.select(*PART, F.col("id").alias(end[0]), *[F.col(c).alias(f"_{c}") for c in ("component", "size", "fraud")])
        late = late.join(joined, [*PART, end[0]], "left").withColumns(
            {old: F.coalesce(new, old) for old, new in zip(end, ("_component", "_size", "_fraud"))}).drop("_component", "_size", "_fraud")
    halves = (early.withColumn("span", F.col("span") * 2)
              .unionByName(late.where("a <> b").withColumn("span", F.col("span") * 2 + 1)))
    return halves.drop("_middle", "_early")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins rings link by link; rows come by part and arrival, and only the part at hand is remembered."""
    part, above, state = None, {}, {}

    def top(v: int, size: int, fraud: bool) -> int:
        if v not in above:
            above[v], state[v] = v, (size, fraud)
        while above[v] != v:
            above[v] = v = above[above[v]]
        return v

    for batch in batches:
        at, smaller, larger, spreads = [], [], [], []
        columns = [batch.column(c).to_pylist() for c in (*PART, *ENDS[0], *ENDS[1])]
        for i, (ring, span, *ends) in enumerate(zip(*columns)):
            if part != (ring, span):
                part, above, state = (ring, span), {}, {}
            low, high = sorted((top(*ends[:3]), top(*ends[3:])), key=lambda v: state[v][0])
            if low != high:
                (n, bad), (m, worse) = state.pop(low), state[high]
                above[low], state[high] = high, (n + m, bad or worse)
                at.append(i), smaller.append(n), larger.append(m), spreads.append(bad != worse)
        links = batch.take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [links.column("edge_id"), links.column("first_seen"), pa.array(smaller, pa.int64()), pa.array(larger, pa.int64()),
             pa.array(spreads, pa.bool_()), links.column("ring")],
            ["edge_id", "first_seen", "smaller", "larger", "spreads_fraud", "component"])


def ring_joins(nodes: DataFrame, links: DataFrame, most_links: int = 500_000) -> DataFrame:
    """One row for each link that joined two rings when it arrived, with their sizes before.

    ``nodes``: ``(node_id, fraud boolean)``, each id once; ``links``: ``(edge_id, src, dst, first_seen)`` between them.  Links
    arrive by first_seen, unknown times first, then edge_id.  ``most_links`` are replayed by one task at once.
    """
    rings = connected_components(nodes.select(F.col("node_id").alias("id")), links.select("src", "dst"))
    ends = materialize(rings.join(nodes.withColumnRenamed("node_id", "id"), "id"), "ring-nodes")
    # Numbers given to sorted rows rise with them.
    ordered = links.orderBy("first_seen", "edge_id", "src", "dst").withColumn("arrival", F.monotonically_increasing_id())
    one = F.lit(1).cast("bigint")
    links = (materialize(ordered, "ring-links")
             .join(ends.select(F.col("id").alias("src"), F.col("component").alias("ring"), F.col("fraud").alias("a_fraud")), "src")
             .join(ends.select(F.col("id").alias("dst"), F.col("fraud").alias("b_fraud")), "dst")
             .select("ring", one.alias("span"), "arrival", "edge_id", "first_seen", F.col("src").alias("a"), one.alias("a_size"), "a_fraud",
                     F.col("dst").alias("b"), one.alias("b_size"), "b_fraud"))
    small = []
    while True:
        links = materialize(links, "ring-links")
        large = materialize(links.groupBy(*PART).count().where(F.col("count") > most_links).select(*PART), "large-parts")
        small.append(links.join(large, PART, "left_anti"))
        if large.isEmpty():
            break
        links = _halves(links.join(large, PART, "left_semi"))
    ready = reduce(DataFrame.unionByName, small)
    return ready.repartition(*PART).sortWithinPartitions(*PART, "arrival").mapInArrow(_replay, JOINED)
