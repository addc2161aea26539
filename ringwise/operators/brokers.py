"""Vertices that alone hold a ring together (articulation points), with what their removal cuts off.

Trying every vertex in turn would cost the ring's size squared.  Instead one breadth-first tree is grown per ring.  Every
link outside the tree closes a cycle with it, and the tree edges of a cycle cannot be separated by taking out one vertex.
Cycles that share a tree edge merge into one *block*.  Taking out a vertex then leaves one part for each block among the
edges to its children, and one part above it.  All steps are joins and aggregations, one round for each level of the trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.operators.components import connected_components
from ringwise.session import materialize


def breadth_first_levels(roots: DataFrame, links: DataFrame) -> list[DataFrame]:
    """Trees ``(v, parent)`` grown from ``roots (v)``, one stored table for each level.

    ``links``: ``(v, nbr)`` in both directions.  Of several possible parents the smallest is taken.
    """
    levels = [materialize(roots.select("v", F.lit(None).cast("bigint").alias("parent")), "tree-level")]
    while True:
        # A neighbour of the last level lies in it, next to it above, or is new.
        known = reduce(DataFrame.unionByName, levels[-2:]).select("v")
        reached = (levels[-1].select("v").join(links, "v").groupBy(F.col("nbr").alias("v"))
                   .agg(F.min(F.col("v")).alias("parent")))
        level = materialize(reached.join(known, "v", "left_anti"), "tree-level")
        if level.isEmpty():
            return levels
        levels.append(level)


def _same_block(levels: list[DataFrame], pairs: DataFrame) -> DataFrame | None:
    """Links ``(src, dst)`` between tree edges of one cycle; a tree edge is named by its lower vertex.

    The two ends of each link outside the tree climb until they meet.  From the deepest level upwards, pairs that have
    become equal go on as one.
    """
    tree = reduce(DataFrame.unionByName, [t.withColumn("depth", F.lit(d)) for d, t in enumerate(levels)])
    tree = materialize(tree, "tree")
    ends = (pairs.join(tree.toDF("a", "pa", "da"), "a").join(tree.toDF("b", "pb", "db"), "b")
            .where(~F.col("pa").eqNullSafe(F.col("b")) & ~F.col("pb").eqNullSafe(F.col("a"))))
    # The deeper end first; the two differ by one level at most.
    a_first = F.col("da") >= F.col("db")
    start = materialize(ends.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"),
        F.greatest("da", "db").alias("depth"), (F.col("da") == F.col("db")).alias("level")), "outside-tree")
    found, carried = [], None
    for depth in range(len(levels) - 1, 0, -1):
        here = start.where(F.col("depth") == depth)
        up = levels[depth]
        uneven = here.where(~F.col("level")).join(up.toDF("u", "pu"), "u")
        even = here.where("level").select("u", "w")
        if carried is not None:
            even = even.unionByName(carried)
        even = (even.select(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("w")).distinct()
                .join(up.toDF("u", "pu"), "u").join(up.toDF("w", "pw"), "w"))
        step = materialize(even.select("u", "w", "pu", "pw").unionByName(
            uneven.select("u", F.lit(None).cast("bigint").alias("w"), "pu", F.col("w").alias("pw"))), "climb")
        met = F.col("pu") == F.col("pw")
        found += [step.where(met).select(F.col("u").alias("src"), F.col("w").alias("dst")),
                  step.where(~met).select(F.col("u").alias("src"), F.col("pu").alias("dst")),
                  step.where(~met & F.col("w").isNotNull()).select(F.col("w").alias("src"), F.col("pw").alias("dst"))]
        carried = step.where(~met).select(F.col("pu").alias("u"), F.col("pw").alias("w"))
    return reduce(DataFrame.unionByName, found).distinct() if found else None


def _weights_below(levels: list[DataFrame], weights: DataFrame) -> DataFrame:
    """``(v, parent, below)``: the weight of each vertex and of all below it in its tree."""
    out, children = [], None
    for level in reversed(levels):
        own = level.join(weights, "v").select("v", "parent", F.col("weight").alias("below"))
        if children is not None:
            sums = children.groupBy(F.col("parent").alias("v")).agg(F.sum("below").alias("_more"))
            own = own.join(sums, "v", "left").select("v", "parent", (F.col("below") + F.coalesce("_more", F.lit(0))).alias("below"))
        children = materialize(own, "tree-weights")
        out.append(children)
    return reduce(DataFrame.unionByName, out)


def brokers(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Vertices whose removal leaves weight in two or more parts of their ring.

    ``vertices``: ``(v bigint, ring, weight bigint, root boolean)``, with one root in each ring; ``pairs``: ``(a, b)``, each
    link once, without self-loops.  Returns ``(v, parts, total, cut_off)``: the parts that hold weight, their weight
    together, and that outside the heaviest part.
    """
    vertices = materialize(vertices, "broker-vertices")
    pairs = materialize(pairs.select("a", "b"), "broker-pairs")
    links = materialize(pairs.toDF("v", "nbr").unionByName(pairs.select(F.col("b").alias("v"), F.col("a").alias("nbr"))),
                        "broker-links")
    levels = breadth_first_levels(vertices.where("root"), links)
    below = materialize(_weights_below(levels, vertices.select("v", "weight")), "weights-below")
    edges = below.where(F.col("parent").isNotNull())
    cycles = _same_block(levels, pairs)
    if cycles is None:
        blocks = edges.select("v", F.col("v").alias("block"))
    else:
        blocks = materialize(connected_components(edges.select("v"), cycles, vertex="v").toDF("v", "block"), "blocks")
    # Children in the block of the edge above stay joined to what lies above.
    parts = (edges.join(blocks, "v").groupBy(F.col("parent").alias("v"), F.col("block")).agg(F.sum("below").alias("part"))
             .join(blocks.withColumnRenamed("block", "own"), "v", "left")
             .where(~F.col("block").eqNullSafe(F.col("own"))))
    cut = parts.groupBy("v").agg(F.count_if(F.col("part") > 0).alias("n"), F.sum("part").alias("sum"), F.max("part").alias("most"))
    rings = vertices.groupBy("ring").agg(F.sum("weight").alias("all"))
    above = F.col("total") - F.col("sum")
    return (cut.join(vertices, "v").join(rings, "ring").withColumn("total", F.col("all") - F.col("weight"))
            .select("v", (F.col("n") + (above > 0).cast("bigint")).alias("parts"), "total",
                    (F.col("total") - F.greatest("most", above)).alias("cut_off"))
            .where("parts > 1"))
