"""Quality rules: counts over whole texts, and a conditional random field that tells content lines from boilerplate.

Every line gets a few simple measures (length, symbols, capitals, repetition).  A linear-chain conditional random
field weighs them together with the labels of the neighbouring lines; Viterbi decoding marks each line as content or
boilerplate, and a text is kept if enough of its words stand in content lines.

The field is learned from texts that are labelled good or bad as a whole: at first every line has the label of its
text, then the lines of bad texts are decoded and the field is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.samples import sample_with_labels

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b"!?;:()[]{}=/\\~^_+@\"'"
FEATURES = 11


def line_features(line: bytes, words: list[bytes], repeated: bool) -> tuple[float, ...]:
    """Measures of a line that has words; ``repeated`` tells whether an earlier line was the same."""
    n, size = len(words), len(line)
    symbols = size - len(line.translate(None, SYMBOLS.encode()))
    return (1.0, min(n, 20) / 20, min(size / n, 20) / 10, min(symbols / n, 3), min(line.count(b"|") / n, 1),
            (size - len(line.translate(None, UPPER))) / size, (size - len(line.translate(None, DIGITS))) / size,
            min((size - len(line.translate(None, MARKS))) / n, 3), sum(map(eq, words, words[1:])) / n, float(repeated),
            float(line.rstrip()[-1:] in (b".", b"!", b"?", b":")))


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, the first one included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) >= 2**21:  # three numbers would not fit into 63 bits
        keys = np.unique(keys, return_inverse=True)[1]
    _, which, times = np.unique(keys * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    hit = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        hit[starts + shift] = True
    return int(hit.sum())


def measure(text: str) -> tuple[tuple[int, int, int, int, int], np.ndarray, np.ndarray]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), line features and words in each line."""
    seen: set[bytes] = set()
    all_words, features, sizes, repeats = [], [], [], 0
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            features.append(line_features(line, words, again))
            sizes.append(len(words))
            all_words += words
    counts = (len(all_words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
              repeated_window_words(all_words))
    return counts, np.array(features).reshape(-1, FEATURES), np.array(sizes, dtype=np.int64)


@dataclass
class LineField:
    """Weights for boilerplate against content, and the scores of the label changes [from, to]; content is 0."""

    weights: np.ndarray
    changes: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of consecutive lines (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.changes.tolist()
        best0, best1, came = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
                came.append((from0, from1))
            best1 += score
        label = int(best1 > best0)
        labels = [label] * len(features[:1])
        for step in reversed(came):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1], dtype=np.int64)


def fit_field(lines: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, rate: float = 0.1,
              ridge: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient steps of adaptive size, all texts side by side."""
    longest = max(map(len, lines))
    x = np.zeros((longest, len(lines), FEATURES))
    y = np.zeros((longest, len(lines)))
    there = np.zeros((longest, len(lines)), dtype=bool)
    for i, (f, label) in enumerate(zip(lines, labels)):
        x[:len(f), i], y[:len(f), i], there[:len(f), i] = f, label, True
    pairs = there[1:]
    seen_changes = np.array([[(pairs & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], dtype=float)
    total = there.sum()
    values = np.zeros(FEATURES + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        field = np.exp(values[FEATURES:]).reshape(2, 2)
        unary = np.ones((longest, len(lines), 2))
        unary[..., 1] = np.exp(np.clip(x @ values[:FEATURES], -30, 30)) * there + ~there
        forward, backward = np.empty_like(unary), np.ones_like(unary)
        forward[0] = unary[0] / unary[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            moved = np.where(there[t][:, None], forward[t - 1] @ field * unary[t], forward[t - 1])
            forward[t] = moved / moved.sum(axis=1, keepdims=True)
        for t in range(longest - 1, 0, -1):
            moved = np.where(there[t][:, None], (backward[t] * unary[t]) @ field.T, backward[t])
            backward[t - 1] = moved / moved.sum(axis=1, keepdims=True)
        belief = forward * backward
        belief /= belief.sum(axis=2, keepdims=True)
        both = forward[:-1, :, :, None] * field * (backward[1:] * unary[1:])[:, :, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        slope = np.concatenate([np.tensordot((y - belief[..., 1]) * there, x, 2),
                                (seen_changes - (both * pairs[..., None, None]).sum(axis=(0, 1))).ravel()]) / total
        slope -= ridge * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:FEATURES], values[FEATURES:].reshape(2, 2))


def learn_line_field(sample: list[tuple[str, int]], rounds: int = 2, longest: int = 60) -> LineField:
    """Learns from (text, 1 for good or 0 for bad) pairs; without both labels every line is content.

    Longer samples are learned from in parts of ``longest`` lines.
    """
    lines, bad = [], []
    for text, good in sample:
        features = measure(text)[1]
        for start in range(0, len(features), longest):
            lines.append(features[start:start + longest])
            bad.append(not good)
    if not any(bad) or all(bad):
        return LineField(np.array([-1.0] + [0.0] * (FEATURES - 1)), np.zeros((2, 2)))
    labels = [np.full(len(f), int(b)) for f, b in zip(lines, bad)]
    field = fit_field(lines, labels)
    for _ in range(rounds - 1):
        labels = [field.decode(f) if b else y for f, b, y in zip(lines, bad, labels)]
        field = fit_field(lines, labels)
    return field


def content_share(field: LineField, features: np.ndarray, sizes: np.ndarray) -> float:
    """The share of a text's words in content lines; 0 for a text without words."""
    return float(sizes[field.decode(features) == 0].sum() / sizes.sum()) if len(sizes) else 0.0


def quality_rules(docs: DataFrame, field: LineField, text_col: str = "text", least_words: int = 50,
                  least_content: float = 0.5) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share, base_failed and kept.

    A text fails the basic rules with fewer than ``least_words`` words or if more than half of them lie in repeated
    three-word windows.  It is kept if it passes and at least ``least_content`` of its words are content.  A null text
    has no words.  Earlier columns of these names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(f"{c} long" for c in counts) + ", content_share double"

    def score(column: pa.Array) -> pa.Array:
        rows = []
        for text in column:
            numbers, features, sizes = measure(text.as_py() or "")
            rows.append((*numbers, content_share(field, features, sizes)))
        columns = zip(*rows) if rows else [()] * 6
        return pa.StructArray.from_arrays([pa.array(c, pa.float64() if i == 5 else pa.int64()) for i, c in enumerate(columns)],
                                          [*counts, "content_share"])

    docs = docs.drop(*counts, "content_share", "base_failed", "kept")
    found = docs.withColumn("_found", F.arrow_udf(score, schema)(F.col(text_col).cast("string"))).select(*docs.columns, "_found.*")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))


def document_quality(spark: SparkSession, sf_dir: str, per_label: int = 700) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality IN (0, 1)")
    field = learn_line_field(sample_with_labels(docs, labels, "quality", per_label))
    return quality_rules(docs, field).drop("text")
