"""Persons in the source graph: tax numbers of one human, recognised by a shared name and a shared contact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.operators.components import components_by_key
from ringwise.operators.graph import node_scan
from ringwise.session import materialize

CONTACTS = ("mobile", "email", "completeAddress", "dlNumber", "vehicleRC", "voterId")
#: Result column and label of what is listed for a person.
LISTS = {"names": "fullName", "mobiles": "mobile", "emails": "email", "addresses": "completeAddress"}


def person_profiles(nodes: DataFrame, edges: DataFrame, generic_from: int = 10) -> DataFrame:
    """One row for each person: ``(person_id, pans, names, mobiles, emails, addresses, fraud_count)``.

    Values are compared without outer blanks and in lower case; nodes without value are left out.  Two PANs are one person if
    a name and a contact are linked to both, and so are those that a chain of such pairs joins.  A contact of
    ``generic_from`` or more PANs says nothing about a person and is left out everywhere.
    """
    known = materialize(node_scan(nodes).where(F.col("value").isNotNull()).select(
        "node_id", "label", F.lower(F.btrim("value", F.lit(" \t"))).alias("value"), "fraud_count"), "identities")
    pans = known.where("label = 'pan'").select("node_id", F.col("value").alias("pan"))
    others = known.where(F.col("label").isin("fullName", *CONTACTS)).select("node_id", "label", "value")
    both_ways = edges.select("src", "dst").union(edges.select("dst", "src")).toDF("node_id", "other")
    linked = materialize(both_ways.join(pans, "node_id").select(F.col("other").alias("node_id"), "pan").join(others, "node_id")
                         .select("pan", "label", "value").distinct(), "pan-links")
    generic = (linked.where("label <> 'fullName'").groupBy("label", "value").agg(F.count("*").alias("n"))
               .where(F.col("n") >= generic_from).select("label", "value"))
    linked = materialize(linked.join(generic, ["label", "value"], "left_anti"), "personal-links")

    names = linked.where("label = 'fullName'").select("pan", F.col("value").alias("name"))
    shared = linked.where("label <> 'fullName'").join(names, "pan").groupBy("label", "value", "name")
    # A contact that is left has fewer PANs than generic_from, so these sets are small.
    same = shared.agg(F.collect_set("pan").alias("same")).where("size(same) > 1")
    links = same.select(F.array_min("same").alias("src"), F.explode("same").alias("dst")).where("src <> dst").distinct()
    members = materialize(components_by_key(pans.select(F.col("pan").alias("id")), links).toDF("pan", "person_id"), "persons")

    fraud = known.where("label = 'pan'").groupBy(F.col("value").alias("pan")).agg(F.sum("fraud_count").alias("fraud"))
    persons = members.join(fraud, "pan").groupBy("person_id").agg(
        F.array_sort(F.collect_set("pan")).alias("pans"), F.sum("fraud").alias("fraud_count"))
    lists = members.join(linked, "pan").groupBy("person_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("label") == label, F.col("value")))).alias(name) for name, label in LISTS.items()])
    empty = F.array().cast("array<string>")
    return persons.join(lists, "person_id", "left").select(
        "person_id", "pans", *[F.coalesce(name, empty).alias(name) for name in LISTS], "fraud_count")
