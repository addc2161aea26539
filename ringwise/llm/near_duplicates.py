"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of minhash groups are computed for each document.  A table key joins one group of the first
collection with one of the second, so ``n`` groups on either side give ``n * n`` tables for ``2 * n`` groups of
minhashes.

Documents with equal shingle sets form one class and are compared once.  Within a table, classes of one key are
not compared with each other but with up to eight centres: those that share most keys with others, which in a group of
edited copies are the ones nearest to the original.  The pairs grow with the members of a key, not with their square.
Links are confirmed on the full sets, and linked classes are joined into components: first each class with its heaviest centre,
then the pairs whose ends are still apart.

Keys of more than two classes may hold further links, for example between two of the many texts made from one form.  They
are found by a prefix-filtered join: two sets that are similar enough share one of their rarest shingles.  Only classes of
different components are paired, as others are linked already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.operators.components import connected_components
from ringwise.session import materialize

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
GROUP_SIZE = 3
#: Up to so many ids of candidates (some tens of megabytes) are sent to the texts; beyond it the texts are shuffled.
MOST_SENT = 1_000_000
#: Shingles are counted in so many buckets to tell rare from common ones.
BUCKET_BITS = 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


class ShingleHasher:
    """64-bit hashes of runs of words, by prefix sums over the bytes of a text."""

    def __init__(self, words: int):
        self.words = words
        self.byte_values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, text: str) -> np.ndarray:
        """The different shingles of a text, in ascending order; one for a text of fewer words, none without words."""
        words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 1
            self.powers = np.cumprod(np.array([1], np.uint64).repeat(size) * np.where(np.arange(size), np.uint64(BASE), np.uint64(1)))
            self.inverses = np.cumprod(np.where(np.arange(size), np.uint64(INVERSE), np.uint64(1)))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.byte_values[data] * self.powers[:len(data)], out=sums[1:])
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
        size = min(self.words, len(words))
        starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
        values = (sums[ends] - sums[starts]) * self.inverses[starts]
        values ^= values >> np.uint64(31)
        return np.unique(values * np.uint64(0xBF58476D1CE4E5B9))


def minhash_groups(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit value for every ``GROUP_SIZE`` minhashes; ``factors`` are odd numbers, one for each minhash."""
    least = np.full(len(factors), MASK)
    for start in range(0, len(shingles), 2_048):
        part = shingles[start:start + 2_048]
        np.minimum(least, [(part * f).min() for f in factors], out=least)
    value = np.zeros(len(factors) // GROUP_SIZE, dtype=np.uint64)
    for i in range(GROUP_SIZE):
        value = (value ^ (least[i::GROUP_SIZE] >> np.uint64(17))) * np.uint64(0x94D049BB133111EB)
    return value


def groups_needed(similarity: float, miss: float = 3e-5) -> int:
    """Groups in each collection so that a pair of this similarity shares no table with a probability of ``miss`` at most."""
    return math.ceil(math.log(miss / 2) / math.log(1 - similarity**GROUP_SIZE))


def sketches(docs: DataFrame, words: int, groups: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, set_key, groups) of each document; the last two are null without words.

    ``set_key`` stands for the whole shingle set in 128 bits.
    """
    factors = np.random.default_rng(5).integers(0, 2**63, 2 * groups * GROUP_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    names = ["doc_id", "n_shingles", "set_key", "groups"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            sizes, keys, values = [], [], []
            for text in batch.column(1):
                found = hasher(text.as_py() or "")
                sizes.append(len(found))
                if len(found):
                    mixed = found ^ (found >> np.uint64(29))
                    keys.append(f"{int(found.sum()):016x}{int((mixed * mixed * np.uint64(BASE)).sum()):016x}")
                    values.append(minhash_groups(found, factors).view(np.int64))
                else:
                    keys.append(None)
                    values.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                                              pa.array(values, pa.list_(pa.int64()))], names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key string, groups array<long>")


def sharing_classes(classes: DataFrame, groups: int) -> DataFrame:
    """Classes that share a group of minhashes with others in both collections; the rest cannot share a table key."""
    values = classes.select("id", F.posexplode("groups").alias("place", "value"))
    shared = values.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    sides = values.join(materialize(shared, "shared-groups"), ["place", "value"]).groupBy("id").agg(
        F.min("place").alias("low"), F.max("place").alias("high")).where((F.col("low") < groups) & (F.col("high") >= groups))
    return materialize(classes.join(sides.select("id"), "id", "left_semi"), "sharing-classes")


def candidate_pairs(classes: DataFrame, groups: int, centres: int = 8) -> tuple[DataFrame, DataFrame]:
    """(id, centre, weight) of classes that share a table key, each class with the centres of its keys, and the crowded classes.

    Crowded classes share a key with two others or more, so that some of their pairs may be missing.

    The classes of a key are dealt into ``centres`` lots, anew for each key; the most connected class of each lot is a
    centre.  Classes that share many keys thus meet many different centres.
    """
    classes = sharing_classes(classes, groups)
    side = F.sequence(F.lit(0), F.lit(groups - 1))
    tables = F.flatten(F.transform(side, lambda i: F.transform(
        side, lambda j: F.xxhash64(i, j, F.get("groups", i), F.get("groups", j + groups)))))
    keys = classes.select("id", F.explode(tables).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(keys.join(shared, "key"), "table-members")
    # The weight of a class, with a hash of its id in the lowest digits to settle ties.
    weights = members.groupBy("id").agg(F.sum("n").alias("n"), (F.max("n") > 2).alias("crowded"))
    weights = materialize(weights.select("id", "crowded", (F.col("n") * 1_000_000 + F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("weight")), "weights")
    lot = F.pmod(F.xxhash64("id", "key"), F.lit(centres))
    best = members.join(weights, "id").groupBy("key").agg(
        *[F.max(F.when(lot == i, F.struct("weight", F.col("id").alias("centre")))).alias(f"c{i}") for i in range(centres)])
    best = best.select("key", F.explode(F.array(*[f"c{i}" for i in range(centres)])).alias("best")).where("best IS NOT NULL")
    pairs = members.join(materialize(best.select("key", "best.*"), "centres"), "key").where("id <> centre")
    return pairs.select("id", "centre", "weight").distinct(), weights.where("crowded").select("id")


def unordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, as (a, b) with the smaller id first."""
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def shingle_sets(docs: DataFrame, words: int, text_col: str) -> DataFrame:
    """Replaces the text of (id, text) rows by its shingles."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [hasher(t.as_py() or "").view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select("id", text_col).mapInArrow(hashed, "id long, shingles array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``percent`` or more."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where((100 + percent) * common >= percent * (F.size("x") + F.size("y"))).drop("x", "y"))


def links_among(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return similar_pairs(pairs, sets, percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(buckets_of(batch.column(0).flatten().to_numpy()), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    found = sets.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def buckets_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, component, size, place) for the rarest shingles of each set, numbered from the rarest on.

    A set of at least ``percent`` similarity to this one holds one of them.
    """
    counts = bucket_counts(sets)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                chosen, sizes = [], []
                for row in part.column(2):
                    values = row.values.to_numpy()
                    sizes.append(len(values))
                    chosen.append(values[np.lexsort((values, counts[buckets_of(values)]))][:len(values) * (100 - percent) // 100 + 1])
                times = [len(c) for c in chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen)), *(pa.array(np.repeat(part.column(i).to_numpy(), times)) for i in (0, 1)),
                     pa.array(np.repeat(np.array(sizes, dtype=np.int64), times)), pa.array(np.concatenate([np.arange(n) for n in times]))],
                    names=["shingle", "id", "component", "size", "place"])

    return sets.select("id", "component", "shingles").mapInArrow(first, "shingle long, id long, component long, size long, place long")


def pairs_between(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components, with all that have a similarity of ``percent`` or more.

    ``sets`` has id, component and shingles.  The first shingle that two sets have in common, from the rarest on, bounds
    the number of common ones by what follows it in either set; pairs that cannot reach the similarity are left out.
    """
    rare = materialize(rarest_shingles(sets, percent), "rare-shingles")
    # Most holders of a common shingle are often in one component: they are paired with the others only.
    parts = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    parts = parts.groupBy("shingle").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"))
    # Holders of very common shingles are dealt into lots, so that no task has all their pairs.
    parts = materialize(parts.where("parts > 1").select("shingle", "main", F.ceil(F.sqrt(F.col("n") / 1_000)).cast("int").alias("lots")), "shared-shingles")
    shared = materialize(rare.join(parts, "shingle").withColumn("outside", F.col("component") != F.col("main")).drop("main"), "shared-places")
    # Of two sets, the shorter one has the common shingle among even fewer of its rarest ones.
    short = shared.where((100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")).select(
        "shingle", F.pmod(F.xxhash64("id"), "lots").cast("int").alias("lot"), F.col("id").alias("a"), F.col("component").alias("p"),
        F.col("size").alias("m"), F.col("place").alias("i"),
        F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("outside"))
    long = shared.select("shingle", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), F.col("id").alias("b"),
                         F.col("component").alias("q"), F.col("size").alias("n"), F.col("place").alias("j"), "outside")
    needed = percent * (F.col("m") + F.col("n"))
    pairs = short.join(long, ["shingle", "lot", "outside"]).where(
        (F.col("p") != F.col("q")) & ((F.col("m") < F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("a") < F.col("b"))))
        & ((100 + percent) * (F.col("m") - F.col("i")) >= needed) & ((100 + percent) * (F.col("n") - F.col("j")) >= needed))
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id that can be reached over links, and ``kept`` marks the row that has it.
    Documents without words are linked with nothing.  Rows of the same id and shingles are all kept or all dropped;
    ids should be unique otherwise.
    """
    groups = groups_needed(percent / 100)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = materialize(sketches(docs, words, groups), "minhashes")
    classes = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("groups").alias("groups"))
    classes = materialize(classes.withColumn("id", F.monotonically_increasing_id()), "shingle-classes")
    pairs, crowded = candidate_pairs(classes, groups)
    pairs = materialize(pairs, "candidates")

    wanted = pairs.select(F.explode(F.array("id", "centre")).alias("id")).distinct().join(classes, "id").select("id", "first_id", "set_key")
    holders = materialize(wanted.select("id", F.col("first_id").alias("doc_id")), "candidate-documents")
    if holders.count() <= MOST_SENT:
        holders = F.broadcast(holders)
    sets = materialize(shingle_sets(docs.join(holders, "doc_id"), words, "text"), "shingle-sets")
    heaviest = pairs.groupBy("id").agg(F.max_by("centre", "weight").alias("centre"))
    links = materialize(links_among(unordered(heaviest), sets, percent), "links")
    labels = materialize(connected_components(classes.select("id"), links), "labels")
    apart = pairs.join(labels, "id").join(labels.select(F.col("id").alias("centre"), F.col("component").alias("other")), "centre")
    more = materialize(links_among(unordered(apart.where("component <> other")), sets, percent), "more-links")
    if more.limit(1).count():
        links = links.unionByName(more)
        labels = materialize(connected_components(classes.select("id"), links), "labels")

    open_sets = sets.join(crowded, "id", "left_semi").join(labels, "id")
    further = materialize(pairs_between(open_sets, percent), "further-candidates")
    ends = materialize(further.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "further-ends")
    if n_ends := ends.count():
        sets = sets.join(F.broadcast(ends) if n_ends <= MOST_SENT else ends, "id", "left_semi")
        links = links.unionByName(links_among(further, sets, percent))
        labels = materialize(connected_components(classes.select("id"), links), "labels")
    labelled = materialize(classes.select("id", "set_key", "first_id").join(labels, "id"), "labelled-classes")
    smallest = materialize(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    merged = materialize(labelled.join(smallest, "component").select("set_key", "component_id"), "components-of-classes")
    found = rows.drop("groups").join(merged, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
