"""The nightly run: merge the latest lookups into every merchant's stored graph, then expire plaintext.

Runs form a chain.  Each writes one snapshot per merchant into a folder of its own below ``store`` and a report last; the next
run starts from the newest folder that has its report, the first one from the stored tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.operators.merge import NODE_COLUMNS, NODE_KEY
from ringwise.operators.store import retention_job
from ringwise.plans import sync as Y
from ringwise.plans.sync_jobs import sync_all
from ringwise.session import materialize, owns_scratch, work_dir
from ringwise.sources.files import file_system, folders
from ringwise.sources.tables import read_table, table_path

M = "merchant_id"


@dataclass
class NightlyRun:
    """Outcome of a run.

    ``superseded`` lists what it started from; those snapshots still hold the expired plaintext until they are deleted.
    ``report`` has seeds, new rows, expired rows, nodes and edges of each merchant.
    """
    snapshot: str
    superseded: list[str]
    report: DataFrame


def latest_run(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest complete run below ``store``."""
    fs, jvm = file_system(spark, store)
    done = [run for run in folders(spark, store, "run=")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(store, run, "_report", "_SUCCESS")))]
    return os.path.join(store, max(done)) if done else None


def run_report(merged: Y.SyncResult, old_nodes: DataFrame) -> DataFrame:
    """Counts per merchant, also of merchants that have no node or no new seed."""
    seeds = merged.checked_logs.where(F.col("value").isNotNull()).select(M, "label", "value").distinct()
    counts = [
        merged.nodes.groupBy(M).agg(F.count("*").alias("nodes"), F.count_if("changed").alias("expired_rows")),
        merged.edges.groupBy(M).agg(F.count("*").alias("edges")),
        old_nodes.select(M, *NODE_KEY).distinct().groupBy(M).agg(F.count("*").alias("old_rows")),
        seeds.groupBy(M).agg(F.count("*").alias("seeds")),
    ]
    report = counts[0]
    for part in counts[1:]:
        report = report.join(part, M, "full_outer")
    report = report.fillna(0)
    return report.select(M, "seeds", (F.col("nodes") - F.col("old_rows")).alias("new_rows"), "expired_rows", "nodes", "edges")


@owns_scratch
def run_nightly_merge(spark: SparkSession, base_dir: str, store: str, as_of: dt.datetime | None = None) -> NightlyRun:
    """Merge the lookups of yesterday and today into all stored graphs and expire plaintext, as of a UTC time (now).

    A stored node key that repeats keeps its latest row.  Merchants without new lookups, also unknown ones, keep their graph; ring
    ids are unified and plaintext expires there as well.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    previous = latest_run(spark, store)
    if previous:
        old_nodes, old_edges = Y.read_merchant_snapshots(spark, previous)
        superseded = [os.path.join(previous, merchant) for merchant in folders(spark, previous, f"{M}=")]
    else:
        old_nodes, old_edges = (read_table(spark, base_dir, t) for t in ("merchant_nodes", "merchant_edges"))
        superseded = [table_path(base_dir, t) for t in ("merchant_nodes", "merchant_edges")]
    new = sync_all(spark, base_dir, as_of.date() - dt.timedelta(days=1), as_of.date())
    merged = Y.sync_merge(new, old_nodes, old_edges, as_of, by=[M])
    merged.nodes = materialize(retention_job(merged.nodes, read_table(spark, base_dir, "merchants"), as_of), "merged-nodes")
    snapshot = os.path.join(store, f"run={as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    report = materialize(run_report(merged, old_nodes), "nightly-report")
    Y.write_merchant_snapshots(merged.nodes.drop("changed"), merged.edges, snapshot, report)
    report.coalesce(1).write.parquet(os.path.join(snapshot, "_report"))
    return NightlyRun(snapshot, superseded, spark.read.parquet(os.path.join(snapshot, "_report")))


def nightly_merge_sync(spark: SparkSession, base_dir: str, store: str | None = None,
                       as_of: dt.datetime = dt.datetime(2024, 6, 1, 2, 30)) -> DataFrame:
    """Node rows of all merchants after a nightly run."""
    run = run_nightly_merge(spark, base_dir, store or work_dir(spark, "nightly"), as_of)
    nodes, _ = Y.read_merchant_snapshots(spark, run.snapshot)
    return nodes.select(M, *NODE_COLUMNS)
