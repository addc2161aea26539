"""Jobs on the people in the graphs: who holds rings together, how rings grew, and which numbers are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.operators import features as X
from ringwise.operators import persons as P
from ringwise.operators.brokers import brokers
from ringwise.operators.graph import valid_edges
from ringwise.operators.ring_history import ring_joins
from ringwise.session import materialize, scratch_tables
from ringwise.sources.tables import read_table

M = "merchant_id"


def ring_brokers(spark: SparkSession, base_dir: str, label: str = "pan") -> DataFrame:
    """Identities that alone join otherwise unrelated people in a merchant's ring, such as a shared phone.

    A broker's removal leaves the other identities of ``label`` in at least two parts.  ``parts`` counts those that hold
    any, ``pans`` the identities in all of them, ``cut_off`` those outside the part that has most.
    """
    with scratch_tables(spark) as keep:
        verts = X.vertices(read_table(spark, base_dir, "merchant_nodes"))
        pairs = materialize(X.simple_pairs(verts, read_table(spark, base_dir, "merchant_edges")), "ring-pairs")
        rings = X.ring_labels(verts, pairs).where("ring_size > 2").join(verts, [M, "id"])
        rings = materialize(rings.withColumn("v", F.monotonically_increasing_id()), "ring-vertices")
        number = rings.select(M, "id", "v")
        links = (pairs.join(number.toDF(M, "a", "va"), [M, "a"]).join(number.toDF(M, "b", "vb"), [M, "b"])
                 .select(F.col("va").alias("a"), F.col("vb").alias("b")))
        found = brokers(rings.select("v", F.struct(M, "ring_id").alias("ring"), (F.col("label") == label).cast("bigint").alias("weight"),
                                     (F.col("id") == F.col("ring_id")).alias("root")), links)
        return keep(found.join(rings, "v").select(M, "label", "hashed_value", "ring_id", "parts", F.col("total").alias("pans"),
                                                  "cut_off"), "ring-brokers")


def ring_join_history(spark: SparkSession, base_dir: str, most_links: int = 500_000) -> DataFrame:
    """Each link of the source graph that joined two rings: when, how large they were, and whether it spread fraud.

    Fraud spreads where exactly one of the two rings holds an identity with reported fraud.
    """
    nodes = read_table(spark, base_dir, "graph_nodes")
    fraud = nodes.groupBy("node_id").agg(F.coalesce(F.max(F.col("fraud_count") > 0), F.lit(False)).alias("fraud"))
    return ring_joins(fraud, valid_edges(nodes, read_table(spark, base_dir, "graph_edges"), ["first_seen"]), most_links)


def person_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The persons of the source graph with all their PANs, names, phones, e-mail and postal addresses."""
    return P.person_profiles(read_table(spark, base_dir, "graph_nodes"), read_table(spark, base_dir, "graph_edges"))
