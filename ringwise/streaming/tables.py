"""Versioned result tables for ``foreachBatch`` sinks.

Each micro-batch writes what it adds, or a new snapshot, into
``<root>/v=<batch id>/attempt=<uuid>``.
A version is complete once its marker file exists (``_SUCCESS`` of a Parquet
write, or a snapshot's manifest).  A replayed batch (after a restart) writes a
fresh attempt from the same predecessor, so it yields the same rows; nothing
that an earlier run wrote is deleted or overwritten.  Readers take, for each
batch id, the first complete attempt in name order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.sources.files import file_system


def complete_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> dict[int, str]:
    """``{batch id: path of its first complete attempt}`` below ``root``."""
    fs, jvm = file_system(spark, root)
    hpath = jvm.org.apache.hadoop.fs.Path
    base = hpath(root)
    if not fs.exists(base):
        return {}
    out = {}
    for version in fs.listStatus(base):
        name = version.getPath().getName()
        if not (version.isDirectory() and name.startswith("v=")):
            continue
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(version.getPath())
                          if a.isDirectory() and a.getPath().getName().startswith("attempt="))
        for a in attempts:
            if fs.exists(hpath(hpath(version.getPath(), a), marker)):
                out[int(name[2:])] = os.path.join(root, name, a)
                break
    return out


def new_attempt(root: str, batch_id: int) -> str:
    return os.path.join(root, f"v={batch_id:012d}", f"attempt={uuid.uuid4().hex}")


def latest_before(spark: SparkSession, root: str, before: int | None = None, marker: str = "_SUCCESS") -> str | None:
    versions = complete_versions(spark, root, marker)
    ids = [v for v in versions if before is None or v < before]
    return versions[max(ids)] if ids else None


def append_rows(rows: DataFrame, root: str, batch_id: int) -> None:
    """Keep a batch's rows; a replayed batch counts once, since readers take one attempt per batch id."""
    rows.write.mode("errorifexists").parquet(new_attempt(root, batch_id))


def appended_rows(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before one, so that a replayed batch does not meet its own rows."""
    paths = [path for version, path in complete_versions(spark, root).items() if before is None or version < before]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def fold_days(batch: DataFrame, root: str, batch_id: int, summarise) -> None:
    """Append a batch of narrow log rows (with ``request_id`` and the arrival date ``day``) and renew its days.

    ``summarise`` turns the rows of some days, without redelivered requests, into one summary per day.  A request and
    its copies arrive on one day, so summaries of different days never count a request twice, and only the days that
    the batch touches are computed again, whatever the order in which files arrive.
    """
    spark = batch.sparkSession
    append_rows(batch, os.path.join(root, "rows"), batch_id)
    schema = batch.schema
    own = complete_versions(spark, os.path.join(root, "rows"))[batch_id]
    days = [r.day for r in spark.read.schema(schema).parquet(own).select("day").distinct().collect()]
    if days:
        rows = appended_rows(spark, os.path.join(root, "rows"), schema).where(F.col("day").isin(days))
        append_rows(summarise(rows.dropDuplicates(["day", "request_id"])), os.path.join(root, "days"), batch_id)


def day_summaries(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest summary of each day."""
    rows = appended_rows(spark, os.path.join(root, "days"), schema)
    if not complete_versions(spark, os.path.join(root, "days")):
        return rows
    version = F.regexp_extract(F.col("_metadata.file_path"), "/v=([0-9]+)/", 1)
    rows = rows.select("*", version.alias("_v"))
    newest = rows.groupBy("day").agg(F.max("_v").alias("_v"))
    return rows.join(F.broadcast(newest), ["day", "_v"], "left_semi").drop("_v")
