"""Streaming jobs: seed capture, lookup monitoring, velocity alerts, incremental sync.

All read the request log with ``readStream`` and a declared schema.  Each
micro-batch parses its bodies once and appends narrow rows; the days it touches
are then summarised again (``ringwise.streaming.tables``).  No watermark is
used, so no row is ever too late: files may arrive in any order, and a backfill
of old dates counts like everything else.

Runs use ``trigger(availableNow=True)``: they process everything present and
stop, which suits a scheduled job; a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwise.functions.identity import EVENT_LABELS, body_verdict, hash_value
from ringwise.functions.times import hour_floor
from ringwise.session import scratch_tables, work_dir
from ringwise.sources.files import file_system
from ringwise.sources.tables import SCHEMAS
from ringwise.streaming.tables import (append_rows, appended_rows, complete_versions, day_summaries, fold_days,
                                       latest_before, new_attempt)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log table at ``path``: a folder of Parquet files, or one file.

    New files dropped into the folder are picked up by later runs.  A single
    file is streamed from its folder with a file-name filter, since the file
    source watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS["api_logs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, jvm = file_system(spark, path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)


def _run(df: DataFrame, handler, checkpoint: str) -> None:
    q = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    q.awaitTermination()


def _narrow(logs: DataFrame) -> DataFrame:
    """What the summaries need of a log row, with the verdict on its body and its arrival date."""
    columns = ["request_id", "merchant_id", "event", "label", "value", "reason", "request_ts"]
    return body_verdict(logs).select(*columns, F.make_date("year", "month", "day").alias("day"))


SEED_DAYS = "day DATE, merchant_id STRING, label STRING, value STRING, request_ts TIMESTAMP_NTZ, requests BIGINT"


def seed_capture(logs: DataFrame, root: str, checkpoint: str, bad_counts: str | None = None) -> None:
    """Keep the looked-up identities below ``root`` up to date; ``captured_seeds`` reads them."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("value").isNotNull()).groupBy("day", "merchant_id", "label", "value").agg(
            F.max("request_ts").alias("request_ts"), F.count(F.lit(1)).alias("requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_days(_narrow(batch.where(F.col("event").isin(list(EVENT_LABELS)))), root, batch_id, summarise)
        if bad_counts:
            own = batch.sparkSession.read.parquet(complete_versions(batch.sparkSession, os.path.join(root, "rows"))[batch_id])
            append_rows(own.where(F.col("reason").isNotNull()).groupBy("reason").count()
                           .withColumn("batch_id", F.lit(batch_id)), bad_counts, batch_id)

    _run(logs, handle, checkpoint)


def captured_seeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per (merchant, label, value): latest request time and number of requests."""
    return day_summaries(spark, root, SEED_DAYS).groupBy("merchant_id", "label", "value").agg(
        F.max("request_ts").alias("request_ts"), F.sum("requests").alias("requests"))


RATE_DAYS = ("day DATE, merchant_id STRING, event STRING, window_start TIMESTAMP_NTZ, value STRING, requests BIGINT, "
             "bad BIGINT")


def lookup_rate(logs: DataFrame, root: str, checkpoint: str) -> None:
    """Keep hourly request counts below ``root`` up to date; ``lookup_rates`` reads them."""

    def summarise(rows: DataFrame) -> DataFrame:
        hours = rows.withColumn("window_start", hour_floor(F.col("request_ts")))
        return hours.groupBy("day", "merchant_id", "event", "window_start", "value").agg(
            F.count(F.lit(1)).alias("requests"), F.count("reason").alias("bad"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_days(_narrow(batch.where(F.col("request_ts").isNotNull())), root, batch_id, summarise)

    _run(logs, handle, checkpoint)


def lookup_rates(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bad bodies and distinct identities per merchant, event and hour of request time."""
    return day_summaries(spark, root, RATE_DAYS).groupBy("merchant_id", "event", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("bad").alias("bad"), F.count_distinct("value").alias("identities"))


VELOCITY_DAYS = ("day DATE, label STRING, value STRING, merchant_id STRING, hour TIMESTAMP_NTZ, lookups BIGINT")


def identity_velocity(logs: DataFrame, root: str, checkpoint: str) -> None:
    """Keep hourly lookups of each identity below ``root`` up to date; ``identity_windows`` reads them."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.withColumn("hour", hour_floor(F.col("request_ts"))).groupBy(
            "day", "label", "value", "merchant_id", "hour").agg(F.count(F.lit(1)).alias("lookups"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        registered = batch.where(F.col("event").isin(list(EVENT_LABELS)) & F.col("request_ts").isNotNull())
        fold_days(_narrow(registered).where(F.col("value").isNotNull()), root, batch_id, summarise)

    _run(logs, handle, checkpoint)


def identity_windows(spark: SparkSession, root: str, window_hours: int = 24, slide_hours: int = 1) -> DataFrame:
    """Lookups and distinct merchants per identity in sliding windows of request time.

    A request at time t falls in the windows ``[s, s + window)`` whose start s is
    a multiple of the slide (counted from midnight; the slide divides 24 hours)
    with ``t - window < s <= t``.  Hours are added up before they are dealt to
    their windows.  An identity's hours meet in one task for each day on which
    their windows start, so each hour is sent for two days, not for all its windows.
    A merchant is counted with the earliest of its hours in a window, so a task adds up
    the windows of an identity and not those of each of its merchants.
    """
    if 24 % slide_hours or window_hours % slide_hours:
        raise ValueError("the slide must divide both 24 hours and the window")
    hours = day_summaries(spark, root, VELOCITY_DAYS).groupBy("label", "value", "merchant_id", "hour").agg(
        F.sum("lookups").alias("lookups"))
    # Latest window start at or before the request, on the wall clock (slides divide the day).
    first = F.col("hour") - F.make_dt_interval(F.lit(0), F.hour("hour") % slide_hours)
    earliest = first - F.make_dt_interval(F.lit(0), F.lit(window_hours - slide_hours))
    days = F.explode(F.sequence(F.to_date(earliest), F.to_date(first)))
    place = ["label", "value", "start_day"]
    dealt = hours.select("label", "value", "merchant_id", "lookups", first.alias("first"), days.alias("start_day")).repartition(*place)
    dealt = dealt.withColumn("earlier", F.lag("first").over(Window.partitionBy(*place, "merchant_id").orderBy("first")))
    steps = F.explode(F.sequence(F.lit(0), F.lit(window_hours // slide_hours - 1)))
    windows = dealt.select("*", steps.alias("k")).withColumn(
        "window_start", F.col("first") - F.make_dt_interval(F.lit(0), F.col("k") * slide_hours))
    windows = windows.where(F.to_date("window_start") == F.col("start_day"))
    is_earliest = F.col("earlier").isNull() | (F.col("window_start") > F.col("earlier"))
    return windows.groupBy(*place, "window_start").agg(
        F.sum("lookups").alias("lookups"), F.count_if(is_earliest & F.col("merchant_id").isNotNull()).alias("merchants")).drop("start_day")


SEEN_SEEDS = "merchant_id STRING, event STRING, label STRING, value STRING, request_ts TIMESTAMP_NTZ"


def incremental_sync(logs: DataFrame, nodes: DataFrame, edges: DataFrame, stored_nodes: DataFrame,
                     stored_edges: DataFrame, merchant_id: str, root: str, checkpoint: str,
                     event_types=("pan-profile", "pan-advanced")) -> None:
    """Bring the merchant's graph up to date with every micro-batch of log rows, one snapshot per batch.

    Bodies are read once: each batch adds its seeds to those of earlier ones, and
    the graph around all of them is merged into the stored snapshot.  Ring ids
    and shown values depend on the seeds taken together, so merging batch after
    batch would make the result depend on the order of the files; this way it
    equals a single merge of all rows.  A replayed batch counts once.
    """
    from ringwise.plans import sync as Y

    spark = logs.sparkSession
    params = Y.SyncParams(event_types=tuple(event_types))
    wanted = logs.where((F.col("merchant_id") == merchant_id) & F.col("event").isin(list(event_types)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark):
            checked = Y.checked_seed_rows(Y.sync_logs(batch, params))
            seeds = checked.where(F.col("value").isNotNull()).select("merchant_id", "event", "label", "value",
                                                                     "request_ts")
            append_rows(seeds, os.path.join(root, "seeds"), batch_id)
            every = appended_rows(spark, os.path.join(root, "seeds"), SEEN_SEEDS)
            merged = Y.sync_merge(Y.build_graph(nodes, edges, every, params), stored_nodes, stored_edges, now_utc())
            Y.write_snapshot(merged.nodes, merged.edges, new_attempt(root, batch_id))

    _run(wanted, handle, checkpoint)


ALERTS = ("request_id STRING, merchant_id STRING, event STRING, request_ts TIMESTAMP_NTZ, label STRING, "
          "hashed_value STRING, ring_id STRING, ring_fraud BIGINT, own_fraud BIGINT")


def fraud_alerts(logs: DataFrame, ring_fraud: DataFrame, root: str, checkpoint: str) -> None:
    """Append an alert below ``root`` for each request whose identity sits in a ring with reported fraud.

    ``ring_fraud`` has (merchant_id, label, hashed_value, ring_id, ring_fraud, own_fraud) of the identities in such
    rings; an identity is looked up among those of the calling merchant.  Rows hold its hash, never its value.  A
    request that an earlier batch alerted on is left out, so each folder of a batch holds new alerts only.
    """
    spark = logs.sparkSession
    wanted = logs.where(F.col("event").isin(list(EVENT_LABELS)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Requests are shuffled by a digest of 16 bytes, a quarter of the hash.
        found = body_verdict(batch).where(F.col("value").isNotNull()).select(
            "request_id", "merchant_id", "event", "request_ts", "label", F.unhex(F.md5(hash_value(F.col("value")))).alias("digest"))
        known = ring_fraud.withColumn("digest", F.unhex(F.md5("hashed_value")))
        alerts = found.join(known, ["merchant_id", "label", "digest"]).drop("digest").dropDuplicates(["request_id"])
        earlier = appended_rows(spark, root, ALERTS, before=batch_id)
        append_rows(alerts.join(earlier, "request_id", "left_anti"), root, batch_id)

    _run(wanted, handle, checkpoint)


def now_utc() -> str:
    """Wall-clock UTC time of a batch, stored as its ``ingested_at``."""
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


SNAPSHOT_MARKER = "_manifest/_SUCCESS"


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """Path of the newest complete snapshot written by ``incremental_sync``."""
    path = latest_before(spark, root, None, SNAPSHOT_MARKER)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot below {root}")
    return path
