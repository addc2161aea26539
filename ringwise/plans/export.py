"""Exports of an extracted subgraph: JSON datasets and graph-creation statements.

Both are written as folders of part files by the executors; nothing passes
through the driver.  Exports hold plaintext values (they are not masked), so
they fall under the same retention rules as snapshots.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_PROPS = ["node_id", "value", "first_seen", "last_seen", "fraud_count"]
EDGE_PROPS = ["edge_id", "rel_count", "first_seen", "last_seen"]


def export_json(nodes: DataFrame, edges: DataFrame, out_dir: str) -> str:
    """Write ``nodes/``, ``relationships/`` and ``metadata/`` JSON-lines datasets (NULLs kept)."""
    writer = dict(ignoreNullFields="false")
    node_rows = nodes.select(F.col("node_id").alias("id"), "label",
                             F.struct("value", "first_seen", "last_seen", "fraud_count").alias("properties"))
    rel_rows = edges.select(F.col("edge_id").alias("id"), F.col("rel_type").alias("type"),
                            F.col("src").alias("start_node_id"), F.col("dst").alias("end_node_id"),
                            F.struct(F.col("rel_count").alias("count"), "first_seen", "last_seen").alias("properties"))
    node_rows.write.options(**writer).json(os.path.join(out_dir, "nodes"))
    rel_rows.write.options(**writer).json(os.path.join(out_dir, "relationships"))
    spark = nodes.sparkSession
    n = spark.read.json(os.path.join(out_dir, "nodes")).count()
    r = spark.read.json(os.path.join(out_dir, "relationships")).count()
    spark.createDataFrame([(n, r)], "node_count bigint, relationship_count bigint").coalesce(1).write.json(
        os.path.join(out_dir, "metadata"))
    return out_dir


def read_json_export(spark, out_dir: str) -> DataFrame:
    """Read an export back as ``(dataset, id, kind, document)`` rows for checking."""
    nodes = spark.read.text(os.path.join(out_dir, "nodes")).select(
        F.lit("nodes").alias("dataset"), F.get_json_object("value", "$.id").cast("bigint").alias("id"),
        F.get_json_object("value", "$.label").alias("kind"), F.col("value").alias("document"))
    rels = spark.read.text(os.path.join(out_dir, "relationships")).select(
        F.lit("relationships").alias("dataset"), F.get_json_object("value", "$.id").cast("bigint").alias("id"),
        F.get_json_object("value", "$.type").alias("kind"), F.col("value").alias("document"))
    meta = spark.read.text(os.path.join(out_dir, "metadata")).select(
        F.lit("metadata").alias("dataset"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("kind"), F.col("value").alias("document"))
    return nodes.unionByName(rels).unionByName(meta)


def quote(c: Column) -> Column:
    """Single-quoted text literal on one line: backslashes escaped first, then quote characters and line breaks."""
    escaped = F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")),
                        F.lit('"'), F.lit('\\"'))
    for char, mark in (("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(char), F.lit(mark))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def scalar(c: Column, dtype: T.DataType) -> Column:
    """Literal of one value: numbers and booleans bare, everything else quoted."""
    if isinstance(dtype, T.BooleanType):
        return F.lower(c.cast("string"))
    return c.cast("string") if isinstance(dtype, T.NumericType) else quote(c.cast("string"))


def literal(df: DataFrame, name: str) -> Column:
    """Statement literal of a column chosen from its type; NULL omits the property."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: scalar(x, dtype.elementType)), ", "), F.lit("]"))
    else:
        text = scalar(c, dtype)
    return F.when(c.isNotNull(), F.concat(F.lit(f"{name}: "), text))


def properties(df: DataFrame, names) -> Column:
    """``{k: v, ...}`` with NULL properties left out, or nothing when all are NULL."""
    body = F.concat_ws(", ", *[literal(df, n) for n in names])
    return F.when(body != "", F.concat(F.lit(" {"), body, F.lit("}"))).otherwise(F.lit(""))


def export_statements(nodes: DataFrame, edges: DataFrame, out_dir: str) -> str:
    """Write ``header/`` (counts), ``nodes/`` and ``edges/`` folders of statement text.

    Nodes carry their source id as a property and edges find their ends by it.
    """
    node_text = nodes.select(F.concat(F.lit("CREATE (:"), F.col("label"), properties(nodes, NODE_PROPS),
                                      F.lit(");")).alias("value"))
    edge_props = edges.withColumnRenamed("rel_count", "count")
    edge_text = edge_props.select(F.concat(
        F.lit("MATCH (a {node_id: "), F.col("src").cast("string"), F.lit("}), (b {node_id: "),
        F.col("dst").cast("string"), F.lit("}) CREATE (a)-[:"), F.col("rel_type"),
        properties(edge_props, ["edge_id", "count", "first_seen", "last_seen"]), F.lit("]->(b);")).alias("value"))
    node_text.write.text(os.path.join(out_dir, "nodes"))
    edge_text.write.text(os.path.join(out_dir, "edges"))
    spark = nodes.sparkSession
    n = spark.read.text(os.path.join(out_dir, "nodes")).count()
    e = spark.read.text(os.path.join(out_dir, "edges")).count()
    spark.createDataFrame([(f"// nodes: {n}, relationships: {e}",)], "value string").coalesce(1).write.text(
        os.path.join(out_dir, "header"))
    return out_dir


def read_statements(spark, out_dir: str) -> DataFrame:
    """Statements in export order: ``section`` 0 header, 1 nodes, 2 edges."""
    parts = [(0, "header"), (1, "nodes"), (2, "edges")]
    out = None
    for rank, name in parts:
        df = spark.read.text(os.path.join(out_dir, name)).select(F.lit(rank).alias("section"),
                                                                 F.col("value").alias("statement"))
        out = df if out is None else out.unionByName(df)
    return out
