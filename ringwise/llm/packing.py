"""Best-two-fit packing of tokenised documents into fixed-length training sequences.

Sequences are filled greedily with the longest pieces that fit.  Then the smallest piece of a sequence is
replaced by two unpacked pieces, if two exist that fill its place and the remaining gap more tightly.

Which piece of a given length is taken never matters, so the packing is decided on the number of pieces of each
length: a table of at most ``sequence_length`` rows, however large the corpus.  The plan made from it lists, for each
length, which ranks go to which sequences and where they begin; every piece then finds its own place.  Pieces of one
length are numbered within the task that made them, so no length is ever gathered in one place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwise.llm.tokens import load_encoding, token_ids
from ringwise.session import materialize

PIECES_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, part_rank long")
PACKED_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def token_pieces(docs: DataFrame, vocabulary: str, sequence_length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of each document: its ids end with ``end_id``, and only longer documents are cut.

    All pieces of a cut document but the first are full.  A null text counts as empty, so it is the end id alone.
    ``part`` and ``part_rank`` number the pieces of each length within a task; they hold once the result is stored.
    """
    names = PIECES_SCHEMA.replace(",", "").split()[::2]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        part = TaskContext.get().partitionId()
        seen = np.zeros(sequence_length + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % sequence_length + 1
                bounds = [0, *range(first, len(ids) + 1, sequence_length)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    length = end - start
                    rows.append((doc_id.as_py(), piece, start, length, zlib.crc32(ids[start:end].tobytes()), part,
                                 int(seen[length])))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n in ("piece", "part") else pa.int64()) for n, c in zip(names, columns)],
                names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, PIECES_SCHEMA)


def best_two_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The packing plan for ``counts`` pieces of each length, as rows
    (length, first rank, end rank, copies in a sequence, first sequence, offset).

    A composition found once is repeated while the lengths it uses last, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros_like(left)
    plan, sequence = [], 0
    sizes = np.arange(capacity + 1)
    while left.any():
        free = left.copy()
        content: list[int] = []
        gap = capacity
        while gap:
            fitting = np.flatnonzero(free[:gap + 1])
            if not len(fitting):
                break
            length = int(fitting[-1])
            copies = int(min(free[length], gap // length))
            content += [length] * copies
            free[length] -= copies
            gap -= copies * length
        tried = left - free
        if gap and len(content) > 1:
            smallest = content[-1]
            room = gap + smallest
            # For each first length the longest partner that still fits beside it.
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            firsts = np.flatnonzero(free[:room + 1])
            partners = longest[room - firsts]
            # A length of which one piece is left can't be its own partner: take the next shorter one.
            alone = (partners == firsts) & (free[firsts] < 2)
            partners = np.where(alone, longest[np.maximum(firsts - 1, 0)], partners)
            sums = np.where(partners > 0, firsts + partners, 0)
            if len(sums) and sums.max() > smallest:
                best = int(sums.argmax())
                pair = [int(firsts[best]), int(partners[best])]
                content[-1:] = pair
                for length in pair:
                    tried[length] += 1
        taken = np.bincount(content, minlength=capacity + 1)
        needed = np.flatnonzero(tried)
        repeats = max(1, int((left[needed] // tried[needed]).min()))
        offset = 0
        for length in sorted(set(content), reverse=True):
            copies = int(taken[length])
            plan.append((length, used[length], used[length] + copies * repeats, copies, sequence, offset))
            offset += copies * length
        left -= taken * repeats
        used += taken * repeats
        sequence += repeats
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Gives every stored piece of ``token_pieces`` its sequence and its place there, without gaps."""
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_two_fit(counts, sequence_length)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    ranked = pieces.join(first_ranks, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("part_rank")).alias("rank"))
    # Lengths and ranks in one ascending key, so that one binary search finds a piece's row of the plan.
    width = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * width + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            _, first, _, copies, sequence, offset = plan[np.searchsorted(keys, length * width + rank, "right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sequence_length: int = 2048) -> DataFrame:
    """Packs all documents into sequences of at most ``sequence_length`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  Repeated rows are packed as often as
    they occur; an empty table gives no rows.  ``vocabulary`` defaults to a file in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(materialize(token_pieces(docs, vocabulary, sequence_length), "pieces"), sequence_length)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus, packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
