"""Exact repeats of long byte strings across all texts.

A byte is repeated if it lies in a string of ``length`` bytes that also starts somewhere else in the corpus.  Instead of
comparing all strings, each one is assigned to its anchor: the short piece inside it with the smallest hash.  Equal
strings have equal anchors at the same place, and neighbouring strings mostly share theirs, so a text has one row for
each run of strings with a common anchor.

A run whose anchor occurs only once has no repeats.  A run that is repeated as a whole needs no closer look.  Only runs
that share the anchor but differ around it are refined: first in parts of up to 16 strings, then string by string.  At
each step, equal parts are counted before they are sent on, so a passage that many texts share is never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.session import materialize

ANCHOR_SHARE = 3
PART = 16
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


class SubstringHashes:
    """Hashes of any substrings of a byte string, from prefix sums."""

    byte_values = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: bytes):
        cls = SubstringHashes
        if len(data) >= len(cls.powers):
            steps = np.arange(2 * len(data) + 1)
            cls.powers = np.cumprod(np.where(steps, np.uint64(BASE), np.uint64(1)))
            cls.inverses = np.cumprod(np.where(steps, np.uint64(pow(BASE, -1, 2**64)), np.uint64(1)))
        values = self.byte_values[np.frombuffer(data, dtype=np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:len(data)], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def anchored_runs(data: bytes, length: int) -> np.ndarray:
    """Rows (start, last, place, anchor, whole): strings starting from ``start`` to ``last`` have their anchor at ``place``.

    ``anchor`` is its hash and ``whole`` that of all bytes of the run with the anchor's place in it.
    """
    size = length // ANCHOR_SHARE
    found = []
    for offset in range(0, len(data) - length + 1, BLOCK):
        hashes = SubstringHashes(data[offset:offset + BLOCK + length - 1])
        pieces = np.arange(len(hashes.sums) - size)
        values = hashes(pieces, pieces + size)
        # The place in the lowest bits settles ties and tells where the smallest value is.
        least, width = (values >> np.uint64(21) << np.uint64(21)) | pieces.astype(np.uint64), 1
        reach = length - size + 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        count = len(hashes.sums) - length
        place = (np.minimum(least[:count], least[reach - width:][:count]) & np.uint64(BLOCK * 2 - 1)).astype(np.int64)
        start = np.append(0, np.flatnonzero(np.diff(place)) + 1)
        last = np.append(start[1:] - 1, count - 1)
        place = place[start]
        whole = mixed(hashes(start, last + length) + (place - start).astype(np.uint64) * np.uint64(BASE) + (last - start).astype(np.uint64))
        found.append(np.stack([start + offset, last + offset, place + offset, values[place].view(np.int64), whole.view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 5), dtype=np.int64)


def parts_of_run(data: bytes, start: int, last: int, place: int, anchor: int, length: int, width: int) -> np.ndarray:
    """Rows (start, last, key, whole) for the parts of a run, cut at fixed distances from the anchor.

    ``key`` stands for the bytes that all strings of a full part have in common, ``whole`` for all bytes of the part.
    ``data`` begins at ``start``.
    """
    hashes = SubstringHashes(data)
    numbers = np.arange((place - last) // width, (place - start) // width + 1)
    full_first, full_last = place - width * numbers - width + 1, place - width * numbers
    first, end = np.maximum(full_first, start), np.minimum(full_last, last)
    common = hashes(full_last - start, full_first + length - start)
    key = mixed(common + numbers.astype(np.uint64) * np.uint64(BASE) + np.uint64(anchor % 2**64))
    whole = mixed(hashes(first - start, end + length - start) + (full_last - end).astype(np.uint64) * np.uint64(BASE) + (end - first).astype(np.uint64))
    return np.stack([first, end, key.view(np.int64), whole.view(np.int64)], axis=1)


def row_key(docs: DataFrame, text: Column) -> Column:
    """128 bits that stand for a text; equal texts have equal repeats."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(3), text).alias("b"))


def settle(items: DataFrame, name: str) -> DataFrame:
    """Keeps items whose ``key`` occurs more than once, counting each ``n`` times.

    Adds ``times``, the occurrences of their ``whole``, and ``open``: whether others share the key but not the whole.
    """
    groups = items.groupBy("key").agg(F.sum("n").alias("total"), (F.min("whole") < F.max("whole")).alias("open")).where("total > 1")
    groups = materialize(groups, f"{name}-keys")
    alive = materialize(items.join(groups, "key"), f"{name}-items")
    counted = materialize(alive.where("open").groupBy("key", "whole").agg(F.sum("n").alias("same")), f"{name}-wholes")
    return alive.join(counted, ["key", "whole"], "left").withColumn("times", F.coalesce("same", "total")).drop("same", "total")


def refine(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Cuts runs with their bytes into parts; each counts as often as its run."""
    names = ["row", "start", "last", "key", "whole", "n"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, 6), dtype=np.int64)]
            for row, begin, start, last, place, anchor, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                found = parts_of_run(data[start - begin:last - begin + length], start, last, place, anchor, length, width)
                rows.append(np.column_stack([np.full(len(found), row), found, np.full(len(found), n)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows).T], names=names)

    columns = runs.select("row", "begin", "start", "last", "place", "anchor", "n", "data")
    return columns.mapInArrow(cut, ", ".join(f"{c} long" for c in names))


def find_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """(key, runs) for each different text with repeats; each (start, last) of ``runs`` is a run of repeated strings."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    schema = "row long, a long, b long, runs array<struct<start:long,last:long,place:long,anchor:long,whole:long>>"
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "last", "place", "anchor", "whole")]))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                runs = [anchored_runs(data, length) for data in part.column(2).to_pylist()]
                ends = pa.array(np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32))
                columns = [pa.array(c) for c in np.concatenate(runs).T]
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(run_type.value_type)))
                yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(part)), pa.int64()), part.column(0), part.column(1), lists],
                                                 names=["row", "a", "b", "runs"])
                row += len(part)

    key = row_key(docs, text)
    long_texts = docs.where(F.octet_length(text) >= length)
    texts = materialize(long_texts.select(key["a"].alias("a"), key["b"].alias("b"), text.cast("binary").alias("data")).mapInArrow(sketch, schema), "anchored-runs")
    runs = texts.select("row", F.inline("runs")).withColumns({"key": F.col("anchor"), "n": F.lit(1).cast("long")})
    settled = materialize(settle(runs, "runs"), "settled-runs")

    # One run of each kind stands for all of them; its bytes are fetched once.
    kinds = settled.where("open").dropDuplicates(["key", "whole"]).select("row", F.struct("start", "last", "place", "anchor", F.col("times").alias("n")).alias("run"))
    wanted = materialize(kinds.groupBy("row").agg(F.collect_list("run").alias("runs")).join(texts.select("row", "a", "b"), "row"), "open-runs")
    sources = long_texts.select(key["a"].alias("a"), key["b"].alias("b"), text.cast("binary").alias("source"))
    opened = sources.join(wanted, ["a", "b"]).select("row", "source", F.explode("runs").alias("run")).select("row", "run.*", "source")
    bytes_of_run = F.substring("source", F.col("start").cast("int") + 1, (F.col("last") - F.col("start")).cast("int") + length)
    opened = opened.select("row", F.col("start").alias("begin"), "start", "last", "place", "anchor", "n", bytes_of_run.alias("data"))
    opened = materialize(opened.dropDuplicates(["row", "begin"]), "open-bytes")
    parts = materialize(settle(refine(opened, length, PART), "parts"), "settled-parts")

    narrow = parts.where("open").dropDuplicates(["key", "whole"]).select("row", F.col("start").alias("first"), F.col("last").alias("end"), F.col("times").alias("n"))
    inside = opened.drop("n").join(narrow, "row").where("first >= start AND end <= last")
    single = refine(inside.select("row", "begin", F.col("first").alias("start"), F.col("end").alias("last"), "place", "anchor", "n", "data"), length, 1)
    strings = settle(single, "strings")

    repeated = [x.where("times > 1").select("row", F.struct("start", "last").alias("run")) for x in (settled, parts, strings)]
    found = repeated[0].union(repeated[1]).union(repeated[2]).groupBy("row").agg(F.collect_list("run").alias("runs"))
    return found.join(texts.select("row", F.struct("a", "b").alias("key")), "row").groupBy("key").agg(F.any_value("runs").alias("runs"))


def spans_of(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The bytes covered by runs of strings, as disjoint (start, end) that do not touch."""
    spans: list[list[int]] = []
    for start, last in sorted(runs):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([start, last + length])
    return [tuple(s) for s in spans]


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Replaces the text by ``kept``, its remaining bytes, and adds ``n_bytes`` and ``spans``, the removed (start, end).

    Null texts count as empty; texts of fewer than ``length`` bytes are kept whole.
    """
    repeats = materialize(find_repeats(docs, length, text_col).select("key.a", "key.b", "runs"), "repeats")
    docs = docs.drop("kept", "n_bytes", "spans")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = row_key(docs, text)
    joined = docs.withColumns({"_a": key["a"], "_b": key["b"]}).join(repeats.toDF("_a", "_b", "_runs"), ["_a", "_b"], "left")
    schema = "kept binary, n_bytes long, spans array<struct<start:long,end:long>>"
    kinds = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf(schema)
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for data, found in zip(texts, runs):
            data, at, kept = data.as_py(), 0, []
            spans = spans_of([(r["start"], r["last"]) for r in found.as_py() or ()], length)
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            rows.append({"kept": b"".join([*kept, data[at:]]), "n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(rows, kinds)

    others = [c for c in docs.columns if c != text_col]
    return joined.withColumn("_cut", cut(text.cast("binary"), F.col("_runs"))).select(*others, "_cut.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
