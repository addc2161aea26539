"""What was known about an identity at the moment of each lookup.

Every feature is a running count over the instants of one identity: a lookup adds one at its time and takes it back when the
window has passed, so a count over any window is the sum of what happened before.  A merchant counts from each of its lookups
until its next one or the end of the window, whichever comes first, which counts it once however often it asks.

Some identities are looked up far more than others.  Sums are therefore taken within each hour first and then over the
hours, so a task sees one identity's instants of an hour, or its hours, but never all its lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwise.functions.identity import hash_value
from ringwise.functions.times import hour_floor
from ringwise.session import materialize


def with_next(rows: DataFrame, keys: list[str], at: str = "at") -> DataFrame:
    """Adds ``next``: the following instant of the same keys; instants must differ.

    Rows that are dealt out by keys and ``hour`` are not shuffled again for the instants of an hour.
    """
    within = Window.partitionBy(*keys, "hour").orderBy(at)
    rows = rows.withColumns({"own": F.lead(at).over(within), "first": F.lag(at).over(within).isNull()})
    later = rows.where("first").select(*keys, "hour", F.lead(at).over(Window.partitionBy(*keys).orderBy("hour")).alias("later"))
    return rows.join(later, [*keys, "hour"]).withColumn("next", F.coalesce("own", "later")).drop("hour", "own", "first", "later")


def running_totals(rows: DataFrame, keys: list[str], before: dict[str, Column], up_to: dict[str, Column], wanted: Column, at: str = "at") -> DataFrame:
    """Per keys and instant, aggregates of all earlier instants (``before``) and of those and this one (``up_to``).

    Each aggregate is a sum or a maximum of the column named like it, which also combines the results of several hours.
    Only instants for whose own aggregates ``wanted`` holds are returned, so that no others are joined.

    One shuffle by keys and hour serves an instant's aggregates, those before it in its hour, and those of the whole hour,
    which are kept with the hour's last instant.
    """
    aggregates = before | up_to
    instants = rows.withColumn("hour", hour_floor(F.col(at))).repartition(*keys, "hour").groupBy(*keys, "hour", at).agg(
        *[a.alias(name) for name, a in aggregates.items()]).withColumn("wanted", wanted)
    within = Window.partitionBy(*keys, "hour").orderBy(at)
    whole = within.rowsBetween(Window.unboundedPreceding, 0)
    instants = instants.select(
        *keys, "hour", at, "wanted", F.lead(at).over(within).isNull().alias("last"), F.max("wanted").over(whole).alias("wanted_hour"),
        *[a.over(within.rowsBetween(Window.unboundedPreceding, -1) if name in before else whole).alias(name) for name, a in aggregates.items()],
        *[a.over(whole).alias(f"{name}_hour") for name, a in aggregates.items()])
    of_hour = ["wanted_hour", *[f"{name}_hour" for name in aggregates]]
    instants = materialize(instants.withColumns({c: F.when(F.col("last"), F.col(c)) for c in of_hour}), "instants")
    hours = instants.where("last").select(*keys, "hour", "wanted_hour", *[F.col(f"{name}_hour").alias(name) for name in aggregates])
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "hour", "wanted_hour", *[a.over(earlier).alias(f"{name}_hours") for name, a in aggregates.items()])
    return (instants.where("wanted").select(*keys, "hour", at, *aggregates)
                    .join(hours.where("wanted_hour").drop("wanted_hour"), [*keys, "hour"]).drop("hour"))


def identity_links(identities: DataFrame, nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each identity was first linked to each other node, and whether any of its own nodes has reported fraud.

    ``identities`` has (identity, label, value).  Returns (identity, at), one row for each linked node, and
    (identity, fraud_reported).
    """
    own = (nodes.select("node_id", F.explode("labels").alias("label"), "value", "fraud_count")
                .join(identities, ["label", "value"]).select("identity", "node_id", "fraud_count").distinct())
    own = materialize(own, "looked-up-nodes")
    dated = edges.where(F.col("first_seen").isNotNull() & (F.col("src") != F.col("dst")))
    ends = dated.select(F.col("src").alias("node_id"), F.col("dst").alias("other"), "first_seen").unionByName(
        dated.select(F.col("dst").alias("node_id"), F.col("src").alias("other"), "first_seen"))
    links = ends.join(own.select("identity", "node_id"), "node_id").groupBy("identity", "other").agg(F.min("first_seen").alias("at"))
    links = (links.join(nodes.select(F.col("node_id").alias("other")), "other", "left_semi")
                  .join(own.select("identity", F.col("node_id").alias("other")), ["identity", "other"], "left_anti"))
    return links.select("identity", "at"), own.groupBy("identity").agg(F.max(F.coalesce(F.col("fraud_count") > 0, F.lit(False))).alias("fraud_reported"))


def lookup_features(lookups: DataFrame, nodes: DataFrame, edges: DataFrame, days: int = 7) -> DataFrame:
    """One row per lookup ``(request_id, merchant_id, request_ts, label, value)`` with what was known just before it.

    ``previous_ts``, ``lookups_<days>d`` and ``merchants_<days>d`` look at earlier lookups of the identity by any merchant,
    ``links`` at the source graph's edges first seen up to then.  ``fraud_reported`` is the target.  Later rows change
    no feature.  A repeated ``request_id`` counts once; lookups without a time take no part.

    Identities are numbered, so that their many instants are shuffled by a number and not by a hash of 64 characters.
    """
    seen = lookups.where(F.col("request_ts").isNotNull() & F.col("value").isNotNull()).select(
        "request_id", "merchant_id", "request_ts", "label", "value").dropDuplicates(["request_id"])
    seen = materialize(seen, "lookups")
    identities = materialize(seen.select("label", "value").distinct().withColumn("identity", F.monotonically_increasing_id()), "identities")
    links, fraud = identity_links(identities, nodes, edges)
    # Many links often share one time, that of a load; they are counted before they meet in the task of their hour.
    links = links.groupBy("identity", "at").agg(F.count("*").alias("n"))
    known = identities.join(fraud, "identity", "left")
    seen = materialize(seen.join(known, ["label", "value"]), "numbered-lookups")

    window = F.make_dt_interval(F.lit(days))
    columns = ["previous", "lookups", "merchants", "links"]
    of_merchant = ["identity", "merchant_id"]
    asked = seen.select(*of_merchant, F.col("request_ts").alias("at"), hour_floor(F.col("request_ts")).alias("hour"))
    asked = asked.repartition(*of_merchant, "hour").groupBy(*of_merchant, "hour", "at").agg(F.count("*").alias("n"))
    by_merchant = materialize(with_next(asked, of_merchant), "lookups-by-merchant")

    def changes(rows: DataFrame, at: Column, **values: Column) -> DataFrame:
        return rows.select("identity", at.alias("at"), *[values.get(c, F.lit(None)).cast(
            "timestamp_ntz" if c == "previous" else "bigint").alias(c) for c in columns])

    passed = F.col("at") + window
    timeline = (changes(by_merchant, F.col("at"), previous=F.col("at"), lookups=F.col("n"), merchants=F.lit(1))
                .unionByName(changes(by_merchant, passed, lookups=-F.col("n")))
                .unionByName(changes(by_merchant, F.coalesce(F.least("next", passed), passed), merchants=F.lit(-1)))
                .unionByName(changes(links, F.col("at"), links=F.col("n"))))
    before = {"previous": F.max("previous"), "lookups": F.sum("lookups"), "merchants": F.sum("merchants")}
    totals = running_totals(timeline, ["identity"], before, {"links": F.sum("links")}, F.col("previous").isNotNull())

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_hours", F.lit(0))

    totals = totals.select("identity", F.col("at").alias("request_ts"), F.coalesce("previous", "previous_hours").alias("previous_ts"),
                           total("lookups").alias(f"lookups_{days}d"), total("merchants").alias(f"merchants_{days}d"), total("links").alias("links"))
    return seen.join(totals, ["identity", "request_ts"]).select(
        "request_id", "merchant_id", "request_ts", "label", hash_value(F.col("value")).alias("hashed_value"), "previous_ts",
        f"lookups_{days}d", f"merchants_{days}d", "links", F.coalesce("fraud_reported", F.lit(False)).alias("fraud_reported"))
