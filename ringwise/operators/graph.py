"""Source identity graph: projections, degrees, checks and de-duplication.

The source graph is a directed, typed multigraph.  Linking ignores direction and
type, so most operators work on the *adjacency*: every edge in both directions,
self-loops and edges to missing nodes removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import primary_label


def node_scan(nodes: DataFrame) -> DataFrame:
    """Flat node rows: one label (smallest in byte order) and fraud count defaulting to 0."""
    return nodes.select(
        "node_id", primary_label(F.col("labels")).alias("label"), "value", "first_seen", "last_seen",
        F.coalesce("fraud_count", F.lit(0).cast("bigint")).alias("fraud_count"))


def edge_scan(edges: DataFrame) -> DataFrame:
    """Relationships with direction and type kept and no defaults."""
    return edges.select("edge_id", "src", "dst", "rel_type", "rel_count", "first_seen", "last_seen")


def valid_edges(nodes: DataFrame | None, edges: DataFrame, extra=(), about=()) -> DataFrame:
    """Edges whose two ends exist and differ (``edge_id, src, dst`` plus ``extra``).

    ``about`` names columns of ``nodes`` to add for both ends, as ``src_<column>`` and ``dst_<column>``; node ids must not
    repeat then.  Without ``nodes`` the edges are taken as valid ones that were found before.
    """
    added = [f"{end}_{c}" for end in ("src", "dst") for c in about]
    if nodes is not None:
        edges = edges.where(F.col("src") != F.col("dst"))
        for end in ("src", "dst"):
            known = nodes.select(F.col("node_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in about])
            edges = edges.join(known, end, "inner" if about else "left_semi")
    return edges.select("edge_id", "src", "dst", *extra, *added)


def adjacency(nodes: DataFrame | None, edges: DataFrame, extra=(), to: str | None = None) -> DataFrame:
    """Every valid edge in both directions as ``(node_id, nbr, edge_id, *extra)``.

    ``to`` names a boolean that the edges have about both ends, and keeps the neighbours for which it is true.
    """
    ok = valid_edges(nodes, edges, [*extra, *([f"src_{to}", f"dst_{to}"] if to else [])])
    fwd, rev = (ok.where(f"dst_{to}"), ok.where(f"src_{to}")) if to else (ok, ok)
    fwd = fwd.select(F.col("src").alias("node_id"), F.col("dst").alias("nbr"), "edge_id", *extra)
    rev = rev.select(F.col("dst").alias("node_id"), F.col("src").alias("nbr"), "edge_id", *extra)
    return fwd.unionByName(rev)


def node_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct other nodes joined to each node in either direction (0 for none).

    The distinct neighbour pairs are shuffled on the pair, not on the node, so a
    hub's many neighbours spread over all tasks; the per-node count is then
    combined map-side.
    """
    pairs = adjacency(nodes, edges).select("node_id", "nbr").distinct()
    deg = pairs.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select("node_id").join(deg, "node_id", "left")
                 .select("node_id", F.coalesce("degree", F.lit(0).cast("bigint")).alias("degree")))


def source_node_dedupe(nodes: DataFrame) -> DataFrame:
    """One winning node per (label, value): greatest last_seen (NULL lowest), then node_id."""
    scanned = node_scan(nodes).where(F.col("value").isNotNull())
    rank = F.struct(F.col("last_seen"), F.col("node_id"))
    winner = F.max_by(F.struct("node_id", "first_seen", "last_seen", "fraud_count"), rank)
    return (scanned.groupBy("label", "value")
                   .agg(winner.alias("w"), F.count(F.lit(1)).alias("copies"))
                   .select("label", "value", "w.node_id", "w.first_seen", "w.last_seen", "w.fraud_count",
                           "copies"))


INTEGRITY_CHECKS = ("dangling_edges", "self_loops", "null_values", "unnormalised_values",
                    "multi_label_nodes", "duplicate_keys", "parallel_edges", "inverted_times")


def integrity_offenders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Offending rows as ``(check_name, kind, id)``; kind is 'node' or 'edge'."""
    ids = nodes.select("node_id")
    e = edges.select("edge_id", "src", "dst", "rel_type", "first_seen", "last_seen")
    both_ok = (e.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
                .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi").select("edge_id"))
    dangling = e.select("edge_id").join(both_ok, "edge_id", "left_anti")
    self_loops = e.where(F.col("src") == F.col("dst")).select("edge_id")
    null_values = nodes.where(F.col("value").isNull()).select("node_id")
    unnormalised = nodes.where(F.col("value") != F.lower(F.trim(F.col("value")))).select("node_id")
    multi = nodes.where(F.size("labels") > 1).select("node_id")
    keyed = node_scan(nodes).where(F.col("value").isNotNull())
    dup_keys = keyed.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    duplicate = keyed.join(dup_keys, ["label", "value"], "left_semi").select("node_id")
    pair = e.select("edge_id", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "rel_type")
    par_keys = pair.groupBy("a", "b", "rel_type").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parallel = pair.join(par_keys, ["a", "b", "rel_type"], "left_semi").select("edge_id")
    inv_nodes = nodes.where(F.col("first_seen") > F.col("last_seen")).select("node_id")
    inv_edges = e.where(F.col("first_seen") > F.col("last_seen")).select("edge_id")

    def tag(df, check, kind):
        return df.select(F.lit(check).alias("check_name"), F.lit(kind).alias("kind"),
                         F.col(df.columns[0]).cast("bigint").alias("id"))

    parts = [tag(dangling, "dangling_edges", "edge"), tag(self_loops, "self_loops", "edge"),
             tag(null_values, "null_values", "node"), tag(unnormalised, "unnormalised_values", "node"),
             tag(multi, "multi_label_nodes", "node"), tag(duplicate, "duplicate_keys", "node"),
             tag(parallel, "parallel_edges", "edge"), tag(inv_nodes, "inverted_times", "node"),
             tag(inv_edges, "inverted_times", "edge")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_report(offenders: DataFrame) -> DataFrame:
    """Counts per check; every check appears, with 0 when nothing offends."""
    spark = offenders.sparkSession
    checks = spark.createDataFrame([(c,) for c in INTEGRITY_CHECKS], "check_name string")
    counts = offenders.groupBy("check_name").agg(F.count(F.lit(1)).alias("offending"))
    return (checks.join(counts, "check_name", "left")
                  .select("check_name", F.coalesce("offending", F.lit(0).cast("bigint")).alias("offending")))


def hub_identifiers_topk(nodes: DataFrame, edges: DataFrame, k: int = 20) -> DataFrame:
    """Per label, the k most connected nodes (degree desc, node_id asc).

    The rank filter lets Spark insert a partial per-partition limit before the
    shuffle (window group limit), so only k rows per label and partition move.
    """
    from pyspark.sql.window import Window
    deg = node_degree(nodes, edges)
    scanned = node_scan(nodes).select("node_id", "label", "value").join(deg, "node_id")
    w = Window.partitionBy("label").orderBy(F.col("degree").desc(), F.col("node_id").asc())
    return (scanned.withColumn("position", F.row_number().over(w))
                   .where(F.col("position") <= k)
                   .select("label", "position", "node_id", "value", "degree"))


def approx_degree_quantiles(nodes: DataFrame, edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label: node count, approximate p50/p90/p99 degree and exact maximum.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is about 1/10000 of the group size.
    """
    deg = node_degree(nodes, edges)
    scanned = node_scan(nodes).select("node_id", "label").join(deg, "node_id")
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return (scanned.groupBy("label")
                   .agg(F.count(F.lit(1)).alias("nodes"), q.alias("q"), F.max("degree").alias("max_degree"))
                   .select("label", "nodes", F.col("q")[0].cast("bigint").alias("p50"),
                           F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
                           "max_degree"))
