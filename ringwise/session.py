"""Session settings and the shared working folder.

`configure` applies the SQL settings the library relies on.  `work_dir` returns a
folder on the shared file system named by ``spark.checkpoint.dir``; jobs write
checkpoints, snapshots and reports below it so that they survive the loss of an
executor.  Only when no checkpoint folder is configured at all (a laptop or a
test) does it create a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock times, adaptive execution with skew
# splitting, and JSON parsing where a repeated key keeps its last occurrence.
LIBRARY_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in LIBRARY_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "ringwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests (the web UI stays off)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**LIBRARY_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up from the session's settings.

    A cluster names it in ``spark.checkpoint.dir``; that value is always used.
    Only a local session without one gets a private temporary folder; on a
    cluster a missing setting is an error, since executors could not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ringwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "ringwise", f"{name}-{uuid.uuid4().hex[:12]}")


#: Folders of the intermediate tables that the current job has written.
_MADE: ContextVar[list[str]] = ContextVar("made", default=[])


@contextmanager
def shuffles_released(spark: SparkSession):
    """Delete the shuffle files of each query inside the block at its end, not when the driver next collects garbage.

    For writes, whose shuffles no later query reads.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several consumers (or a loop): it is
    computed once, its lineage is cut, a lost executor's share is read back
    instead of recomputed from the start, and adaptive execution sees the true
    size of the written table when it plans the next joins.  (An eager
    ``checkpoint()`` would compute its input twice.)
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    _MADE.get().append(path)
    with shuffles_released(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, made: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed


@contextmanager
def scratch_tables(spark: SparkSession):
    """Delete the tables that ``materialize`` writes inside the block at its end, also after an error.

    Yields ``keep(df, name)``, which writes a result that outlives the block.  Jobs that run at the same time in other
    threads own their tables and are not disturbed.
    """
    outer, made = _MADE.get(), []
    token = _MADE.set(made)

    def keep(df, name: str = "result"):
        inner = _MADE.set(outer)
        try:
            return materialize(df, name)
        finally:
            _MADE.reset(inner)

    try:
        yield keep
    finally:
        _MADE.reset(token)
        _delete(spark, made)


def owns_scratch(job):
    """For jobs ``(spark, ...)`` whose result is read from what they wrote: no intermediate table is left behind."""

    @wraps(job)
    def run(spark, *args, **kwargs):
        with scratch_tables(spark):
            return job(spark, *args, **kwargs)

    return run


def release_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables written outside of ``scratch_tables``, once the results built on them are stored.

    Returns the number of folders removed.
    """
    return _delete(spark, _MADE.get())
