"""Benchmark decontamination by a prefix-filtered set join, in DataFrame operations only.

A benchmark item is a set of windows of consecutive words, and a window is a set of overlapping shingles.  A text that
holds a window holds all of its shingles, so it is enough to look for one: the shingle that is rarest in the corpus.
Where it is found, its place in the window tells where the window would have to stand; windows that would stick out of
the text are dropped, and the others are verified with the shingles that cover them.

Results depend on texts only, so equal texts are joined once.  Shingles are compared as text, not by hash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwise.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Up to so many different benchmark shingles (tens of megabytes) are sent to the texts; beyond it both sides are shuffled.
MOST_SENT = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters a to z in either case, and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))


def shingles(words: Column, size: Column | int) -> Column:
    """All runs of ``size`` words as (place, shingle); ``words`` should be a column or lambda variable."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("place"), F.array_join(F.slice(words, i + 1, size), " ").alias("shingle")))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Rows (item_id, window, length, place, shingle) for all shingles of all windows; items without words have none."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    windows = words.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))).alias("run"))
    size = F.least("length", F.lit(SHINGLE_WORDS))
    return windows.distinct().select("item_id", F.array_join("run", " ").alias("window"), "length",
                                     F.inline(shingles(F.col("run"), size)))


def benchmark_matches(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """For each different text that holds a benchmark window: its key, n_hit and the items found in it (as strings).

    ``n_hit`` counts the words inside any occurrence of a window.
    """
    windows = materialize(item_windows(items), "benchmark-windows")
    wanted = materialize(windows.select("shingle").distinct(), "benchmark-shingle-list")
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()]
    found = F.flatten(F.transform(F.array(words_of(F.col(text_col))), lambda words: F.concat(
        *[shingles(words, size) for size in sizes or [SHINGLE_WORDS]])))
    hits = docs.select(text_key(F.col(text_col)).alias("key"), F.inline(found)).join(wanted, "shingle").distinct()
    hits = materialize(hits, "benchmark-shingles")

    # The rarest shingle of each window; a window with a shingle that no text has cannot occur.
    rarity = windows.join(hits.groupBy("shingle").agg(F.count("*").alias("times")), "shingle", "left")
    first = rarity.groupBy("item_id", "window", "length").agg(
        F.min_by(F.struct("shingle", "place"), F.struct(F.coalesce("times", F.lit(0)), "place")).alias("prefix"))
    prefixes = first.select("item_id", "window", "length", F.col("prefix.shingle"), F.col("prefix.place").alias("before"))
    candidates = hits.join(prefixes, "shingle").select(
        "key", "item_id", "window", "length", (F.col("place") - F.col("before")).alias("start")).where("start >= 0")

    # Shingles side by side, and the last one, cover the window.
    covering = windows.where((F.col("place") % SHINGLE_WORDS == 0) | (F.col("place") == F.col("length") - SHINGLE_WORDS))
    covering = covering.groupBy("item_id", "window").agg(F.collect_list(F.struct("place", "shingle")).alias("cover"))
    parts = candidates.join(covering, ["item_id", "window"]).select(
        "key", "item_id", "window", "start", "length", F.size("cover").alias("needed"), F.inline("cover"))
    parts = parts.withColumn("place", F.col("start") + F.col("place"))
    # Several windows of an item may be candidates at one start, and each has to be covered by itself.
    occurrences = parts.join(hits, ["key", "place", "shingle"]).groupBy(
        "key", "item_id", "window", "start", "length", "needed").count().where("count = needed")

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    texts = occurrences.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("sum"))
    covered = F.aggregate("spans", empty, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["sum"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("sum")), lambda s: s["sum"])
    return texts.select("key", covered.alias("n_hit"), "items")


def mark_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", least_share: int = 20) -> DataFrame:
    """Replaces the text by n_words, n_hit, items and contaminated.

    A text is contaminated if at least one word in ``least_share`` lies in a benchmark window.  Null and empty texts
    have no words and are clean; earlier columns of these names are replaced.
    """
    matches = materialize(benchmark_matches(docs, items, text_col), "benchmark-texts")
    docs = docs.drop("n_words", "n_hit", "items", "contaminated", "key")
    texts = docs.select(*[c for c in docs.columns if c != text_col], F.size(words_of(F.col(text_col))).cast("long").alias("n_words"),
                        text_key(F.col(text_col)).alias("key"))
    marked = texts.join(matches, "key", "left").drop("key").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", least_share: int = 20) -> DataFrame:
    """The rows of ``docs`` whose texts are not contaminated, with all their columns."""
    matches = benchmark_matches(docs, items, text_col)
    known = docs.select(text_key(F.col(text_col)).alias("_key"), F.size(words_of(F.col(text_col))).alias("n_words"))
    bad = known.join(matches.withColumnRenamed("key", "_key"), "_key").where(least_share * F.col("n_hit") >= F.col("n_words"))
    bad = materialize(bad.select("_key").distinct(), "contaminated-texts")
    return docs.withColumn("_key", text_key(F.col(text_col))).join(bad, "_key", "left_anti").drop("_key")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
