"""Bounded samples of labelled rows, from which the small models of this package are fitted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_000


def in_share(value: Column, share: float) -> Column:
    """Whether the 64-bit hash of a value lies in the given share of all hashes, however small it is."""
    return F.xxhash64(value) <= F.lit(max(1, min(2**64, round(share * 2**64))) - 1 - 2**63)


def sample_labels(rows: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, the same ones in every run; rows without label are left out.

    Rows are chosen by a hash of their id, so no label's rows are gathered or sorted.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    counts = rows.groupBy(label_col).count().collect()
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(BUCKETS, -(-BUCKETS * per_label // r[1])))])
    return rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(BUCKETS)) < share[F.col(label_col)])


def learnable(rows: DataFrame, label_col: str, text_col: str = "text", max_chars: int = 50_000) -> DataFrame:
    """(text, label) of sampled rows.

    Null texts and those of more than ``max_chars`` characters are not learned from, which bounds the sample.
    """
    return rows.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(F.length("text") <= max_chars)


def in_order(pairs: Iterable[tuple[str, object]]) -> list[tuple[str, object]]:
    """(text, label) pairs in an order that does not depend on the run."""
    return sorted(pairs, key=lambda pair: (str(pair[1]), pair[0]))


def labelled_texts(rows: DataFrame, label_col: str, text_col: str = "text", max_chars: int = 50_000) -> list[tuple[str, object]]:
    """(text, label) of the rows that can be learned from, in an order that does not depend on the run."""
    return in_order((r[0], r[1]) for r in learnable(rows, label_col, text_col, max_chars).collect())


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int) -> DataFrame:
    """(text, label) rows where the labels stand in a table of their own, joined on doc_id.

    Only the sampled labels are sent to the texts, so no text is shuffled.
    """
    chosen = sample_labels(labels.select("doc_id", label_col), label_col, per_label)
    return learnable(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), label_col)


def sample_with_labels(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int) -> list[tuple[str, object]]:
    """The rows of ``labelled_sample`` as pairs, in an order that does not depend on the run."""
    return in_order((r.text, r.label) for r in labelled_sample(docs, labels, label_col, per_label).collect())
