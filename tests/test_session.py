"""Session helpers: shared working folders and intermediate tables."""

import os
import time

from pyspark.sql import functions as F

from ringwise import session
from ringwise.operators.components import connected_components


def test_materialize_and_release(spark, scratch_dir):
    keep = os.path.join(scratch_dir, "caller-owned")
    os.makedirs(keep)
    df = session.materialize(spark.range(10), "probe")
    made = list(session._MADE.get())
    assert df.count() == 10 and all(os.path.isdir(p.replace("file:", "")) for p in made)
    assert session.release_intermediates(spark) == len(made)
    assert not any(os.path.exists(p.replace("file:", "")) for p in made)
    assert os.path.isdir(keep)


def test_work_dirs_are_fresh_and_below_the_checkpoint_folder(spark):
    a, b = session.work_dir(spark, "x"), session.work_dir(spark, "x")
    assert a != b and a.startswith(session.checkpoint_root(spark))


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def left_after(spark, before, seconds=10):
    """Shuffle files that are new and still there after a while."""
    deadline = time.monotonic() + seconds
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    return shuffle_files(spark) - before


def test_used_shuffle_files_do_not_stay(spark):
    """A job of many steps would otherwise hold the shuffles of all of them on its disks."""
    before = shuffle_files(spark)
    df = session.materialize(spark.range(10_000).groupBy((F.col("id") % 97).alias("key")).count(), "counts")
    assert not left_after(spark, before)
    assert df.count() == 97


def test_the_search_for_components_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    links = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(201), links)
    assert not left_after(spark, before)
    assert found.where("component = 0").count() == 201
