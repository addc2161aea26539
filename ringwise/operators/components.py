"""Connected components ("rings") as a DataFrame loop.

Alternating *large-star* and *small-star* rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest vertex in a
logarithmic number of rounds, where one-hop minimum propagation would need as
many rounds as the longest chain.  Each round is a few aggregations and joins
keyed by vertex, and minima are combined map-side.  The edge set is written to the
shared checkpoint folder every round, which cuts the lineage and lets a lost
executor's work be read back rather than recomputed from the start.

Spark splits a hub's join over several tasks only if both sides come straight from
a shuffle.  So where a vertex has more neighbours than one task should join, the
minima are written as well before they are joined.

Vertex ids may be of any ordered type (numbers, or ``label:hash`` text compared
in byte order).  ``by`` columns run independent graphs, for example one per
merchant, in the same plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwise.session import materialize, shuffles_released


#: A vertex with more links than this has its join split over several tasks.
HUB_LINKS = 1_000_000


def _large_star(e: DataFrame, by: list[str], hubs: bool = False) -> DataFrame:
    adj = (e.select(*by, F.col("lo").alias("u"), F.col("hi").alias("v"))
            .unionByName(e.select(*by, F.col("hi").alias("u"), F.col("lo").alias("v"))))
    m = adj.groupBy(*by, "u").agg(F.min("v").alias("mv")).select(*by, "u", F.least("u", "mv").alias("m"))
    m = materialize(m, "component-minima") if hubs else m
    # Duplicates are left in: the small-star step's aggregation ignores them and
    # its final distinct removes them, which saves one shuffle per round.
    return (adj.where(F.col("v") > F.col("u")).join(m, [*by, "u"])
               .select(*by, F.col("m").alias("lo"), F.col("v").alias("hi")))


def _small_star(e: DataFrame, by: list[str], hubs: bool = False) -> DataFrame:
    e = materialize(e, "component-large-stars") if hubs else e
    m = e.groupBy(*by, "hi").agg(F.min("lo").alias("m"))
    m = materialize(m, "component-minima") if hubs else m
    leaves = (e.join(m, [*by, "hi"]).where(F.col("lo") != F.col("m"))
               .select(*by, F.col("m").alias("lo"), F.col("lo").alias("hi")))
    own = m.select(*by, F.col("m").alias("lo"), "hi")
    return leaves.unionByName(own).distinct()


def _progress(e: DataFrame, by: list[str]) -> tuple[bool, int]:
    """Whether every vertex is either a centre or a leaf with exactly one (smaller) centre, and the most links of a vertex.

    One job: a vertex offends if it has two centres or is both centre and leaf.
    """
    roles = (e.select(*by, F.col("hi").alias("x"), F.col("lo").alias("c"), F.lit(1).alias("leaf"))
              .unionByName(e.select(*by, F.col("lo").alias("x"), F.lit(None).alias("c"), F.lit(0).alias("leaf"))))
    per_vertex = roles.groupBy(*by, "x").agg(
        F.count("*").alias("links"), (~F.min("c").eqNullSafe(F.max("c"))).alias("torn"),
        (F.min("leaf") != F.max("leaf")).alias("mixed"))
    found = per_vertex.agg(F.coalesce(F.max(F.col("torn") | F.col("mixed")), F.lit(False)), F.coalesce(F.max("links"), F.lit(0))).first()
    return not found[0], found[1]


def connected_components(vertices: DataFrame, edges: DataFrame, by=(), vertex: str = "id",
                         max_rounds: int = 64, hub_links: int = HUB_LINKS) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices``: ``(*by, <vertex>)``; ``edges``: ``(*by, src, dst)`` whose ends
    are vertices (callers drop dangling edges first).  Direction is ignored.
    Returns ``(*by, <vertex>, component)``; an isolated vertex is its own
    component.  Raises ``RuntimeError`` if ``max_rounds`` is reached.
    """
    by = list(by)
    e = (edges.select(*by, F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
              .where(F.col("lo") != F.col("hi")).distinct())
    e = materialize(e, "components")
    rounds = 0
    while True:
        with shuffles_released(e.sparkSession):
            done, most_links = _progress(e, by)
        if done:
            break
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        hubs = most_links > hub_links
        e = materialize(_small_star(_large_star(e, by, hubs), by, hubs), "components")
    centre = e.select(*by, F.col("hi").alias(vertex), F.col("lo").alias("component"))
    return (vertices.select(*by, vertex).distinct()
                    .join(centre, [*by, vertex], "left")
                    .select(*by, vertex, F.coalesce("component", F.col(vertex)).alias("component")))


def component_sizes(labels: DataFrame, by=(), vertex: str = "id") -> DataFrame:
    """Add ``size``: the vertex count of each component."""
    by = list(by)
    sizes = labels.groupBy(*by, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*by, "component"])


def key_digest(key: Column, by=()) -> Column:
    """16 bytes that stand for a key within its group, a fraction of the key's size; null if a part of it is."""
    parts = [*[F.col(c) for c in by], key]
    whole = F.to_json(F.struct(*[F.col(c) for c in by], key.alias("key"))) if by else key.cast("string")
    return F.when(reduce(and_, [part.isNotNull() for part in parts]), F.unhex(F.md5(whole)))


def numbered_components(known: DataFrame, edges: DataFrame, by=(), max_rounds: int = 64) -> DataFrame:
    """(vid, component) of numbered vertices; ``component`` is the smallest number in a component.

    ``known`` has the ``key_digest`` of each vertex as ``digest`` and its number ``vid``, which no other vertex has,
    also in other groups.  Edges with an end that is no vertex are ignored.  As edges never cross groups, the rounds
    need no grouping columns.
    """
    known = known.select("digest", "vid")
    ends = edges.select(key_digest(F.col("src"), by).alias("src"), key_digest(F.col("dst"), by).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = (ends.join(known.toDF("src", "s"), "src").join(known.toDF("dst", "d"), "dst")
                 .select(F.col("s").alias("src"), F.col("d").alias("dst")))
    found = connected_components(known.select(F.col("vid").alias("id")), links, max_rounds=max_rounds)
    return found.withColumnRenamed("id", "vid")


def smallest_of_component(values: DataFrame, components: DataFrame, value: str) -> DataFrame:
    """(vid, value): for each numbered vertex the smallest ``value`` of its component; ``values`` has (vid, value)."""
    smallest = values.select("vid", value).join(components, "vid").groupBy("component").agg(F.min(value).alias(value))
    return components.join(smallest, "component").select("vid", value)


def components_by_key(vertices: DataFrame, edges: DataFrame, by=(), vertex: str = "id",
                      max_rounds: int = 64) -> DataFrame:
    """Like ``connected_components`` for wide keys (such as ``label:hash`` text).

    Each distinct vertex gets a compact 64-bit id once; the rounds shuffle those
    ids instead of the keys, and each component is finally labelled with its
    smallest key.  Edges with an end that is no vertex are ignored.
    """
    by = list(by)
    ids = materialize(vertices.select(*by, vertex).distinct()
                      .withColumn("vid", F.monotonically_increasing_id()), "component-ids")
    found = numbered_components(ids.select(key_digest(F.col(vertex), by).alias("digest"), "vid"), edges, by, max_rounds)
    named = smallest_of_component(ids, found, vertex).withColumnRenamed(vertex, "component")
    return ids.join(named, "vid").select(*by, vertex, "component")
