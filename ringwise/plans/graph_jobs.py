"""Source-graph and extraction jobs over a folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.functions.identity import EVENT_LABELS
from ringwise.operators import graph as G
from ringwise.operators import privacy as P
from ringwise.operators import seeds as S
from ringwise.operators import traversal as T
from ringwise.operators.components import component_sizes, connected_components
from ringwise.plans.log_jobs import sync_seeds
from ringwise.session import work_dir
from ringwise.sources.tables import read_table


def _graph(spark, base_dir):
    return read_table(spark, base_dir, "graph_nodes"), read_table(spark, base_dir, "graph_edges")


def node_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.node_scan(read_table(spark, base_dir, "graph_nodes"))


def edge_scan(spark, base_dir) -> DataFrame:
    return G.edge_scan(read_table(spark, base_dir, "graph_edges"))


def source_node_dedupe(spark, base_dir) -> DataFrame:
    return G.source_node_dedupe(read_table(spark, base_dir, "graph_nodes"))


def graph_integrity_report(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Counts per check, after writing the offending ids to a quarantine folder."""
    nodes, edges = _graph(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "graph-quarantine")
    G.integrity_offenders(nodes, edges).write.mode("errorifexists").partitionBy("check_name").parquet(out_dir)
    offenders = spark.read.schema("kind string, id bigint, check_name string").parquet(out_dir)
    return G.integrity_report(offenders)


def identity_hash(spark, base_dir) -> DataFrame:
    return P.identity_hash(read_table(spark, base_dir, "graph_nodes"))


def hub_identifiers_topk(spark, base_dir, k: int = 20) -> DataFrame:
    return G.hub_identifiers_topk(*_graph(spark, base_dir), k=k)


def approx_degree_quantiles(spark, base_dir) -> DataFrame:
    return G.approx_degree_quantiles(*_graph(spark, base_dir))


def source_graph_components(spark, base_dir) -> DataFrame:
    nodes, edges = _graph(spark, base_dir)
    vertices = nodes.select(F.col("node_id").alias("id"))
    links = G.valid_edges(nodes, edges).select("src", "dst")
    comp = component_sizes(connected_components(vertices, links))
    return comp.select(F.col("id").alias("node_id"), "component", "size")


class Extraction:
    """The subgraph of one sync window's seeds (busiest merchant, PAN events).

    Parts are built on first use, so a job that needs only the start nodes or
    the per-start cores does not extract (and write) the whole subgraph.
    """

    def __init__(self, spark, base_dir, event_types=("pan-profile", "pan-advanced"), depth: int = 2):
        self.depth = depth
        self.nodes, self.edges = _graph(spark, base_dir)
        self.seeds = sync_seeds(spark, base_dir, event_types)
        self.latest = S.seed_latest(self.seeds)

    @cached_property
    def starts(self) -> DataFrame:
        return T.seed_match(self.nodes, self.latest.select("label", "value"))

    @cached_property
    def sub(self) -> T.Subgraph:
        return T.extract_subgraph(self.nodes, self.edges, self.latest.select("label", "value"), self.depth)

    def cores(self) -> DataFrame:
        """Per-start cores, for results reported per start."""
        return T.khop_expand(self.nodes, self.edges, self.starts.select("node_id"), self.depth)


def seed_match(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).starts


def khop_expand(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).cores()


def induced_edges(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).sub.induced


def terminator_attach(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).sub.attached


def subgraph_extract(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).sub.nodes


def subgraph_edges(spark, base_dir) -> DataFrame:
    return Extraction(spark, base_dir).sub.edges


def graph_counts(spark, base_dir) -> DataFrame:
    sub = Extraction(spark, base_dir).sub
    n = sub.nodes.select(F.lit("node").alias("kind"), F.col("label").alias("name"))
    e = sub.edges.select(F.lit("edge").alias("kind"), F.col("rel_type").alias("name"))
    parts = n.unionByName(e)
    per = parts.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("total"))
    tot = parts.groupBy("kind").agg(F.count(F.lit(1)).alias("total")).select(
        "kind", F.lit(None).cast("string").alias("name"), "total")
    return per.unionByName(tot)


def identity_mask(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    return P.identity_mask(x.sub.nodes, x.latest)


def seed_timestamp(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    return P.seed_timestamp(x.sub.nodes, x.latest)


def seed_flag(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    values = S.seed_value_set(sync_seeds(spark, base_dir, list(EVENT_LABELS)))
    return P.seed_flag(x.sub.nodes, values)


def seed_flag_typed(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    typed = sync_seeds(spark, base_dir, list(EVENT_LABELS)).select("label", "value").distinct()
    return P.seed_flag_typed(x.sub.nodes, x.nodes, typed)


def edge_rekey(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    return P.edge_rekey(x.sub.edges, x.sub.nodes).drop("first_seen")


def seed_fraud_distance(spark, base_dir, max_hops: int = 3) -> DataFrame:
    x = Extraction(spark, base_dir)
    return T.seed_fraud_distance(x.nodes, x.edges, x.starts, max_hops)


def seed_neighbourhood_profile(spark, base_dir) -> DataFrame:
    x = Extraction(spark, base_dir)
    return T.seed_neighbourhood_profile(x.nodes, x.cores(), x.sub.attached)


def subgraph_export_json(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    from ringwise.plans.export import export_json, read_json_export
    x = Extraction(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "export-json")
    export_json(x.sub.nodes, x.sub.edges, out_dir)
    return read_json_export(spark, out_dir)


def subgraph_export_statements(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    from ringwise.plans.export import export_statements, read_statements
    x = Extraction(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "export-statements")
    export_statements(x.sub.nodes, x.sub.edges, out_dir)
    return read_statements(spark, out_dir)


# Reference SQL (DuckDB dialect) stating what the graph jobs return.
NODE_SCAN_SQL = """
SELECT node_id, list_min(labels) AS label, value, first_seen, last_seen, coalesce(fraud_count, 0) AS fraud_count
FROM graph_nodes
"""

EDGE_SCAN_SQL = "SELECT edge_id, src, dst, rel_type, rel_count, first_seen, last_seen FROM graph_edges"

IDENTITY_HASH_SQL = "SELECT node_id, list_min(labels) AS label, sha256(value) AS hashed_value FROM graph_nodes"

SOURCE_NODE_DEDUPE_SQL = """
SELECT label, value, node_id, first_seen, last_seen, coalesce(fraud_count, 0) AS fraud_count, copies
FROM (SELECT list_min(labels) AS label, value, node_id, first_seen, last_seen, fraud_count,
             count(*) OVER (PARTITION BY list_min(labels), value) AS copies,
             row_number() OVER (PARTITION BY list_min(labels), value
                                ORDER BY last_seen DESC NULLS LAST, node_id DESC) AS rn
      FROM graph_nodes WHERE value IS NOT NULL)
WHERE rn = 1
"""

NODE_DEGREE_SQL = """
WITH adj AS (
  SELECT e.src AS a, e.dst AS b FROM graph_edges e
  JOIN graph_nodes s ON s.node_id = e.src JOIN graph_nodes d ON d.node_id = e.dst WHERE e.src <> e.dst
), pairs AS (SELECT DISTINCT a AS node_id, b AS nbr FROM adj UNION SELECT DISTINCT b, a FROM adj)
SELECT n.node_id, count(p.nbr) AS degree FROM graph_nodes n LEFT JOIN pairs p USING (node_id) GROUP BY n.node_id
"""

HUB_IDENTIFIERS_TOPK_SQL = f"""
WITH deg AS ({NODE_DEGREE_SQL})
SELECT label, CAST(position AS INTEGER) AS position, node_id, value, degree
FROM (SELECT list_min(n.labels) AS label, n.node_id, n.value, d.degree,
             row_number() OVER (PARTITION BY list_min(n.labels) ORDER BY d.degree DESC, n.node_id ASC) AS position
      FROM graph_nodes n JOIN deg d USING (node_id))
WHERE position <= 20
"""

GRAPH_INTEGRITY_REPORT_SQL = """
WITH checks(check_name) AS (VALUES ('dangling_edges'), ('self_loops'), ('null_values'), ('unnormalised_values'),
                                   ('multi_label_nodes'), ('duplicate_keys'), ('parallel_edges'), ('inverted_times')),
counts AS (
  SELECT 'dangling_edges' AS check_name, count(*) AS n FROM graph_edges e
   WHERE e.src NOT IN (SELECT node_id FROM graph_nodes) OR e.dst NOT IN (SELECT node_id FROM graph_nodes)
  UNION ALL SELECT 'self_loops', count(*) FROM graph_edges WHERE src = dst
  UNION ALL SELECT 'null_values', count(*) FROM graph_nodes WHERE value IS NULL
  UNION ALL SELECT 'unnormalised_values', count(*) FROM graph_nodes WHERE value <> lower(trim(value))
  UNION ALL SELECT 'multi_label_nodes', count(*) FROM graph_nodes WHERE len(labels) > 1
  UNION ALL SELECT 'duplicate_keys', count(*) FROM (
     SELECT count(*) OVER (PARTITION BY list_min(labels), value) AS c FROM graph_nodes WHERE value IS NOT NULL) WHERE c > 1
  UNION ALL SELECT 'parallel_edges', count(*) FROM (
     SELECT count(*) OVER (PARTITION BY least(src, dst), greatest(src, dst), rel_type) AS c FROM graph_edges) WHERE c > 1
  UNION ALL SELECT 'inverted_times', (SELECT count(*) FROM graph_nodes WHERE first_seen > last_seen)
                                   + (SELECT count(*) FROM graph_edges WHERE first_seen > last_seen)
)
SELECT c.check_name, coalesce(sum(n), 0) AS offending FROM checks c LEFT JOIN counts USING (check_name)
GROUP BY c.check_name
"""
