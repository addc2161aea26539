"""Hard negatives for contrastive training, from exact scores of each anchor against all vectors.

Scores are inner products of integers, by the method of the Four Russians: for every eight dimensions of an anchor, the
sums of all 256 subsets of its components stand in a table.  A vector is cut into bit planes, and the bits of eight
dimensions form a byte that picks a sum; the sums of the planes are shifted and added up.

Vectors are packed once, in blocks of one Arrow batch.  Every block meets every block of anchors, and hands on only the
best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwise.session import materialize

#: Anchors of a block, on average: their tables take 16 MB for 64 dimensions.
ANCHORS = 1_000
#: Blocks of vectors are dealt into so many lots, which meet the anchors in different tasks.
LOTS = 64
#: Vectors scored at a time, so that sums stay in the processor's cache.
STEP = 256


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Packs integers (rows, dimensions) as bytes (planes, eights of dimensions, rows); the last plane is the sign."""
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))
    planes = max(int(rows.max(initial=0)).bit_length(), int(-1 - rows.min(initial=0)).bit_length()) + 1
    bits = (rows[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray, eights: int) -> np.ndarray:
    """Sums (eights of dimensions, subsets, anchors) of the components of each anchor; missing dimensions count as 0."""
    anchors = np.pad(anchors, ((0, 0), (0, max(0, 8 * eights - anchors.shape[1]))))[:, :8 * eights]
    parts = anchors.T.reshape(eights, 8, len(anchors))
    table = np.zeros((eights, 256, len(anchors)), dtype=np.int64)
    for i in range(8):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + parts[:, i:i + 1]
    return table


def inner_products(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores (anchors, rows) by one look-up for each plane and eight dimensions."""
    largest = int(np.abs(table).max(initial=0)) * len(table) << len(planes)
    table = table.astype(np.int32) if largest < 2**31 else table
    out = np.zeros((table.shape[2], planes.shape[2]), dtype=table.dtype)
    for at in range(0, planes.shape[2], STEP):
        part = planes[:, :, at:at + STEP]
        score = np.zeros((part.shape[2], table.shape[2]), dtype=table.dtype)
        for i, plane in enumerate(part[::-1]):
            score <<= 1
            for sums, picked in zip(table, plane):
                if i:
                    score += sums[picked]
                else:
                    score -= sums[picked]
        out[:, at:at + STEP] = score.T
    return out


def best_rows(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    return places[np.lexsort((ids[places], -scores[places]))][:most]


def packed_blocks(vectors: DataFrame) -> DataFrame:
    """(ids, labels, planes, eights) of blocks of (id, label, components) rows."""
    names = ["ids", "labels", "planes", "eights"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                planes = bit_planes(components_of(batch.column(2)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).to_numpy()]), pa.array([batch.column(1).to_numpy()]),
                    pa.array([planes.tobytes()], pa.binary()), pa.array([planes.shape[1]], pa.int32())], names=names)

    return vectors.select("id", "label", "components").mapInArrow(
        pack, "ids array<long>, labels array<long>, planes binary, eights int")


def components_of(lists: pa.ListArray) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), sizes.max(initial=0)), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def scored(anchors: DataFrame, blocks: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Rows that ``choose(anchor, scores, ids, labels)`` makes for each anchor and each block of vectors."""
    parts = -(-anchors.count() // ANCHORS) or 1
    anchors = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("id", "label", "components", "positives")).alias("anchors"))
    anchors = anchors.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))).alias("lot"))
    # The anchors are copied for each lot.  They are shuffled, as a broadcast would gather all copies in the driver.
    lots = blocks.withColumn("lot", F.pmod(F.xxhash64(F.get("ids", 0)), F.lit(LOTS)).cast("int"))
    pairs = lots.join(anchors.hint("merge"), "lot")
    names = [part.split()[0] for part in schema.split(",")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(i)[row].values.to_numpy() for i in (0, 1))
                eights = batch.column(3)[row].as_py()
                planes = np.frombuffer(batch.column(2)[row].as_py(), dtype=np.uint8).reshape(-1, eights, len(ids))
                block = batch.column(4)[row].values
                table = subset_sums(components_of(block.field("components")), eights)
                own = zip(block.field("id").to_pylist(), block.field("label").to_pylist(), block.field("positives").to_pylist())
                found = [line for anchor, scores in zip(own, inner_products(table, planes)) for line in choose(anchor, scores.astype(np.int64), ids, labels)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    return pairs.select("ids", "labels", "planes", "eights", "anchors").mapInArrow(score, schema)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    An anchor's positives are the rows of its label with the highest scores.  For each of them, negatives are the best rows of
    other labels with ``least`` to ``most`` percent of the positive's score.  Ties go to the smaller id.  Components are
    multiplied by ``scale`` and rounded down; scores must fit in 64 bits.  Rows without label or vector, or with a component that is
    null or not finite, take no part.  Ids should be unique: a repeated one is an anchor once, never its own positive, and
    a candidate as often as it stands in the table.  Shorter vectors are filled up with zeros.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    whole = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.transform(value, lambda x: F.floor(x * scale)).alias("components"), F.expr(is_anchor).alias("is_anchor"))
    blocks = materialize(packed_blocks(whole), "packed-vectors")
    anchors = materialize(whole.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor"), "anchors")

    def nearest(anchor, scores, ids, labels):
        own = np.flatnonzero((labels == anchor[1]) & (ids != anchor[0]))
        return [(anchor[0], ids[own[i]], scores[own[i]]) for i in best_rows(scores[own], ids[own], positives)]

    def between(anchor, scores, ids, labels):
        for positive in anchor[2]:
            score = positive["score"]
            fit = np.flatnonzero((labels != anchor[1]) & (100 * scores >= least * score) & (100 * scores <= most * score))
            for i in best_rows(scores[fit], ids[fit], negatives):
                yield anchor[0], positive["id"], score, ids[fit[i]], scores[fit[i]]

    none = F.array().cast("array<struct<id:long,score:long>>")
    near = scored(anchors.withColumn("positives", none), blocks, nearest, "anchor_id long, id long, score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = scored(materialize(anchors.join(chosen, "id"), "anchors-with-positives"), blocks, between,
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
