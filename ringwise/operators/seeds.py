"""Seeds: the identities a merchant looked up, extracted from request bodies.

All rules run in one pass over the log: the event type routes each row to its
identity label, the body is parsed once, and rows yielding no identity are
dropped (or counted).  Aggregations are keyed by identity, so a hot identity is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwise.functions.identity import EVENT_LABELS, PAN_EVENTS, body_verdict, validate_events

SEED_COLUMNS = ["merchant_id", "event", "label", "value", "request_ts"]


def seed_dispatch(logs: DataFrame, event_types=None, rules: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """One seed row per log row of a requested event whose body yields an identity.

    Requested names are checked against the registry first: an unregistered type
    raises ``KeyError`` before anything is planned or read.
    """
    events = validate_events(event_types, rules)
    chosen = {e: rules[e] for e in events}
    return (body_verdict(logs.where(F.col("event").isin(events)), chosen)
            .where(F.col("value").isNotNull())
            .select(*SEED_COLUMNS))


def seed_extract_pan(logs: DataFrame) -> DataFrame:
    """PAN seeds of the two PAN events, lower-cased and untrimmed."""
    return seed_dispatch(logs, list(PAN_EVENTS))


def registered_seeds(logs: DataFrame, rules: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """Seeds of every registered event; rows of other events are ignored."""
    return seed_dispatch(logs, list(rules), rules)


def seed_extract_typed(logs: DataFrame) -> DataFrame:
    """Per merchant and identity: latest request time and number of lookups."""
    return (registered_seeds(logs)
            .groupBy("merchant_id", "label", "value")
            .agg(F.max("request_ts").alias("request_ts"), F.count(F.lit(1)).alias("lookups")))


def seed_latest(seeds: DataFrame, by=()) -> DataFrame:
    """One row per (event, label, value) with its latest non-NULL request time.

    ``by`` adds grouping columns, such as ``merchant_id`` when many merchants
    are synced at once.
    """
    return seeds.groupBy(*by, "event", "label", "value").agg(F.max("request_ts").alias("request_ts"))


def seed_value_set(seeds: DataFrame) -> DataFrame:
    """Distinct seed values, whatever their label or event."""
    return seeds.select("value").distinct()


def identity_reuse(logs: DataFrame, min_merchants: int = 3) -> DataFrame:
    """Identities looked up by at least ``min_merchants`` merchants over the whole log.

    Bodies are parsed before redelivered requests are removed, so only narrow rows
    are shuffled.  The distinct-merchant count is exact;
    the aggregation shuffles on (label, value), and the per-merchant partial
    aggregate keeps hot identities from being sent row by row.
    """
    checked = body_verdict(logs.where(F.col("event").isin(list(EVENT_LABELS)))).where(F.col("value").isNotNull())
    seeds = checked.select("request_id", "merchant_id", "label", "value", "request_ts").dropDuplicates(["request_id"])
    per_merchant = (seeds.groupBy("label", "value", "merchant_id")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("request_ts").alias("lo"),
                              F.max("request_ts").alias("hi")))
    return (per_merchant.groupBy("label", "value")
                        .agg(F.count(F.lit(1)).alias("merchants"), F.sum("n").alias("lookups"),
                             F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
                        .where(F.col("merchants") >= min_merchants))


def approx_distinct_seeds(logs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct identities per merchant and request day (HLL sketches).

    A DataSketches HLL sketch per group is built map-side and merged, so a busy
    merchant costs a few kilobytes like a quiet one.  Small groups stay in the
    sketch's exact list mode; large ones have a relative standard error of
    about 1.04 / sqrt(2 ** lg_config_k) (1.6% by default).
    """
    seeds = registered_seeds(logs).where(F.col("request_ts").isNotNull())
    ident = F.concat_ws("\u0001", "label", "value")
    sketch = F.hll_sketch_agg(ident, lg_config_k)
    return (seeds.groupBy("merchant_id", F.to_date("request_ts").alias("log_date"))
                 .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_identities")))


def seed_coverage(logs: DataFrame, nodes: DataFrame, rules: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """Per merchant and event: rows, bad rows, distinct seeds and seeds found in the graph."""
    checked = body_verdict(logs.where(F.col("event").isin(list(rules))), rules)
    counts = (checked.groupBy("merchant_id", "event")
                     .agg(F.count(F.lit(1)).alias("row_count"),
                          F.count("reason").alias("bad")))
    seeds = checked.where(F.col("value").isNotNull()).select("merchant_id", "event", "label", "value").distinct()
    node_keys = (nodes.where(F.col("value").isNotNull())
                      .select(F.explode("labels").alias("label"), "value").distinct())
    found = seeds.join(node_keys.withColumn("found", F.lit(1)), ["label", "value"], "left")
    per_seed = (found.groupBy("merchant_id", "event")
                     .agg(F.count(F.lit(1)).alias("seeds"), F.count("found").alias("matched")))
    out = counts.join(per_seed, ["merchant_id", "event"], "left")
    seeds_n = F.coalesce("seeds", F.lit(0))
    return out.select(
        "merchant_id", "event", "row_count", "bad",
        seeds_n.alias("seeds"), F.coalesce("matched", F.lit(0)).alias("matched"),
        F.when(seeds_n > 0, F.coalesce("matched", F.lit(0)) / seeds_n).alias("match_rate"))
