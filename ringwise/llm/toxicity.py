"""Toxicity of texts by a support vector machine with a gapped string kernel.

Two words are alike if they share subsequences of four characters; a subsequence counts less for every character
that it skips.  An insult with an inserted, doubled or separated letter thus stays close to the plain one.

The machine is fitted in the space spanned by landmark words (Nystroem's method).  A linear function there is a sum
over subsequences, so it is folded into one table of weights per subsequence and applied without touching the
landmarks.  A logistic curve over a text's three worst words turns their margins into a probability.

Only texts are labelled, not words.  Words typical of toxic sample texts start as insults;
the machine is then fitted in rounds, each adding the clean words that the last one took for insults.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.samples import in_order, labelled_sample
from ringwise.llm.tokens import blocks
from ringwise.llm.words import WordScores

#: Distances between the four characters of a subsequence that skips at most two characters.
STEPS = [d for d in product((1, 2, 3), repeat=3) if sum(d) <= 5]
DECAY = 0.6
#: Codes of characters: the two ends of a word, a to z, and eleven shared by all other letters.
CODES = 40
TABLE = CODES**4
#: Longer words are scored in overlapping parts of these lengths, so that an insult fills a good share of one of them.
LONGEST = 30
PARTS = (LONGEST, 12)
#: A text is judged by so many of its words.
WORST = 3
#: Digits often put in place of letters.
LOOKALIKES = str.maketrans("013457", "oieast")
RUNS = re.compile(r"[^\W_]+")
LETTER_RUNS = re.compile(r"[^\W\d_]+")
SPACED_LETTERS = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words as written, their runs of letters and digits, and runs of single letters joined.

    Words of more than ``LONGEST`` letters are replaced by overlapping parts.
    """
    found = []
    for block in blocks(text.lower(), 500_000):
        words = block.split()
        marked = " ".join(w for w in words if not w.isalpha())
        words += RUNS.findall(marked) + LETTER_RUNS.findall(marked)
        words += [run.replace(" ", "") for run in SPACED_LETTERS.findall(block)]
        for word in words:
            if len(word) > LONGEST:
                found += parts_of(letters(word))
            else:
                found.append(word)
    return found


def parts_of(word: str) -> list[str]:
    """The word, or overlapping parts of it if it is long; each part starts in the middle of the one before."""
    if len(word) <= LONGEST:
        return [word]
    return [word[at:at + size] for size in PARTS for at in range(0, len(word) - size // 2, size // 2)]


def letters(word: str) -> str:
    """The word without digits and marks; digits between letters stand for the letters they resemble."""
    if not word.isalpha():
        kept = [c for c in word if c.isalnum()]
        alphabetic = sum(c.isalpha() for c in kept)
        word = "".join(kept)
        word = word.translate(LOOKALIKES) if alphabetic > len(kept) // 2 else ""
        word = "".join(c for c in word if c.isalpha())
    return word


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, subsequence, weight) for every place of each kind of gap."""
    width = max(map(len, words), default=0) + 2
    codes = np.array([f"`{w}{{" for w in words], dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    codes = np.where(codes == 0, 0, np.where(codes < 124, codes - 95, 29 + codes % 11)).astype(np.int32)
    for steps in STEPS:
        a, b, c = np.cumsum(steps)
        if c >= width:
            continue
        last = codes[:, c:]
        size = last.shape[1]
        keys = ((codes[:, :size] * CODES + codes[:, a:a + size]) * CODES + codes[:, b:b + size]) * CODES + last
        owner, place = np.nonzero(last)
        yield owner, keys[owner, place], DECAY ** (c - 3)


def lengths_of(words: list[str]) -> np.ndarray:
    total = np.full(len(words), 1e-9)
    for owner, _, weight in subsequences(words):
        total += np.bincount(owner, minlength=len(words)) * weight**2
    return np.sqrt(total)


@dataclass
class StringKernelMachine:
    """Weights of subsequences with their bias, and the logistic curve over a text's worst words (its bias last)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(TABLE, dtype=np.float32))
    bias: float = -1.0
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0] * WORST + [-10.0]))

    def margins(self, words: list[str]) -> np.ndarray:
        """One column: how far each word lies on the side of insults."""
        words = [letters(w) for w in words]
        total = np.zeros(len(words))
        for owner, keys, weight in subsequences(words):
            total += np.bincount(owner, self.weights[keys], len(words)) * weight
        return (total / lengths_of(words) + self.bias)[:, None]

    def worst(self, margins: np.ndarray) -> np.ndarray:
        """The margins of a text's worst different words, filled up for short texts; the last value is 1."""
        found = np.unique(margins[margins > -1])[:-WORST - 1:-1]
        return np.concatenate([found, np.full(WORST - len(found), -1.0), [1.0]])

    def probability(self, margins: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.worst(margins) @ self.curve, -50, 50))))


def kernel_against(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel values of words and landmarks."""
    found = [(o, k, np.full(len(k), w)) for o, k, w in subsequences(landmarks)]
    owner, keys, weight = (np.concatenate(x) for x in zip(*found))
    known, at = np.unique(keys, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), dtype=np.float32)
    np.add.at(table, (at, owner), weight)
    table /= lengths_of(landmarks)
    position = np.full(TABLE, len(known), dtype=np.int32)
    position[known] = np.arange(len(known))
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for start in range(0, len(words), 2_000):
        part = words[start:start + 2_000]
        block = out[start:start + 2_000]
        for o, k, w in subsequences(part):
            place = position[k]
            hit = place < len(known)
            if hit.any():
                owners, first = np.unique(o[hit], return_index=True)
                block[owners] += np.add.reduceat(table[place[hit]], first, axis=0) * w
        block /= lengths_of(part)[:, None]
    return out


def squared_hinge(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last feature is the bias."""
    solution = np.zeros(features.shape[1])
    for _ in range(30):
        inside = labels * (features @ solution) < 1
        own = features[inside] * weight[inside, None]
        step = np.linalg.solve(own.T @ features[inside] + ridge * len(labels) * np.eye(len(solution)), own.T @ labels[inside])
        if np.allclose(step, solution, atol=1e-6):
            break
        solution = step
    return solution


def typical_words(inside: Counter, outside: Counter, share: float, doubt: float = 0.01) -> list[str]:
    """Words of three letters or more that are typical of ``inside``, which holds ``share`` of all texts.

    They are found ten times as often there as in ``outside``.  By Chernoff's bound, chance alone would produce even
    one such word with a probability of ``doubt`` at most.
    """
    needed = np.log(len(inside.keys() | outside.keys()) / doubt)
    found = []
    for word, n in inside.items():
        part = n / (n + outside[word])
        odds = n / share / (outside[word] + 0.5) * (1 - share)
        evidence = n * np.log(part / share) + (outside[word] and outside[word] * np.log((1 - part) / (1 - share)))
        if len(word) > 2 and odds > 10 and evidence > needed:
            found.append(word)
    return sorted(found)


def fit_toxicity(sample: list[tuple[str, int]], landmarks: int = 400, rounds: int = 3, seed: int = 7) -> StringKernelMachine:
    """Fits the machine to (text, 0 or 1) pairs; without both labels, every text gets a score near 0."""
    machine = StringKernelMachine()
    texts = [(sorted({letters(w) for w in words_of(text)} - {""}), int(label)) for text, label in sample]
    toxic = sum(label for _, label in texts)
    if not 0 < toxic < len(texts):
        return machine
    # Copies of a text count once: they share the long words with the smallest checksums.
    origins = {(label, *sorted(crc32(w.encode()) for w in words if len(w) > 7)[:2], len(words) if len(words) < 20 else 0): words
               for words, label in texts}
    seen = {k: Counter(w for origin, words in origins.items() if origin[0] == k for w in words) for k in (0, 1)}
    toxic = sum(origin[0] for origin in origins)
    insults = typical_words(seen[1], seen[0], toxic / len(origins))
    if not insults:
        return machine
    rng = np.random.default_rng(seed)
    clean = sorted(set(seen[0]) - set(insults))
    drawn = [clean[i] for i in rng.permutation(len(clean))[:6_000]]
    drawn += [w for w, _ in seen[0].most_common(500) if w not in insults]
    spoiled = []
    for word in insults:
        for _ in range(4):
            at = int(rng.integers(1, len(word)))
            spoiled.append(word[:at] + chr(int(rng.integers(97, 123))) + word[at:])
    marks = sorted(set(insults) | set(drawn[:max(landmarks - len(insults), landmarks // 2)]))
    values, vectors = np.linalg.eigh(kernel_against(marks, marks).astype(float))
    kept = values > 1e-4
    whitening = vectors[:, kept] / np.sqrt(values[kept])
    for _ in range(rounds):
        words = insults + spoiled + drawn
        labels = np.where(np.arange(len(words)) < len(insults) + len(spoiled), 1.0, -1.0)
        weight = np.where(labels > 0, 0.2 * len(drawn) / (len(insults) + len(spoiled)), 1.0)
        features = np.column_stack([kernel_against(words, marks) @ whitening, np.ones(len(words))])
        solution = squared_hinge(features, labels, weight)
        on_marks = whitening @ solution[:-1] / lengths_of(marks)
        machine.weights = np.zeros(TABLE, dtype=np.float32)
        for owner, keys, w in subsequences(marks):
            np.add.at(machine.weights, keys, (on_marks[owner] * w).astype(np.float32))
        machine.bias = float(solution[-1])
        margins = machine.margins(clean)[:, 0]
        wrong = np.argsort(-margins)[:3_000]
        drawn = sorted(set(drawn) | {clean[i] for i in wrong if margins[i] > -0.9})
    table = WordScores(machine.margins, 1, limit=10**9)
    worst = np.array([machine.worst(rows) for rows in table(words for words, _ in texts)])
    machine.curve = logistic(worst, np.array([label for _, label in texts], dtype=float))
    return machine


def fit_in_task(sample: DataFrame) -> StringKernelMachine:
    """``fit_toxicity`` for a bounded sample of (text, label) rows, in one task: the driver only receives the machine."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = fit_toxicity(in_order(pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))))
        yield pa.RecordBatch.from_pylist([{"weights": machine.weights.tobytes(), "bias": float(machine.bias), "curve": machine.curve.tolist()}])

    found = sample.select("text", F.col("label").cast("int")).repartition(1).mapInArrow(
        fit, "weights binary, bias double, curve array<double>").first()
    if found is None:
        return StringKernelMachine()
    return StringKernelMachine(np.frombuffer(found.weights, dtype=np.float32), found.bias, np.array(found.curve))


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    solution = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ solution, -50, 50)))
        slope = features.T @ (labels - p) - ridge * solution
        bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(solution))
        solution = solution + np.linalg.solve(bend, slope)
    return solution


def score_toxicity(docs: DataFrame, machine: StringKernelMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds ``score_col``, the probability that a text is toxic; null and empty texts count as texts without words.

    An earlier column of that name is replaced; rows and other columns stay as they are.
    """

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordScores(machine.margins, 1)
        for column in columns:
            out = []
            for at in range(0, len(column), 256):
                texts = [words_of(t or "") for t in column.slice(at, 256).to_pylist()]
                out += [machine.probability(rows) for rows in table(texts)]
            yield pa.array(out, pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col).cast("string")))


def document_toxicity(spark: SparkSession, sf_dir: str, per_label: int = 1_500) -> DataFrame:
    """The toxicity of every document, learned from about ``per_label`` documents of each value of ``labels.toxic``.

    A quarter of the documents, chosen by a checksum of the id, is held out of learning.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic IN (0, 1)").where(~held_out)
    machine = fit_in_task(labelled_sample(docs, labels, "toxic", per_label))
    return score_toxicity(docs, machine).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
