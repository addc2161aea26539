"""Language identification by unigram piece models, summed over all segmentations.

A word can be cut into pieces of a public vocabulary in many ways.  Each language has a probability for every piece;
the probability of a word is the sum over all its segmentations, found by the forward algorithm.  A text's score is
the product over its words.  The piece probabilities are learned by expectation maximisation on a bounded sample of
labelled texts.

All words of a batch are run through the algorithm together, position by position, and a worker remembers the scores
of words it has met.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.samples import labelled_texts, sample_labels
from ringwise.llm.tokens import blocks
from ringwise.llm.words import WordScores

#: Runs of letters; longer runs are scored in parts of 30, which keeps probabilities in the range of floats.
WORD = re.compile(r"[^\W\d_]{1,30}")
#: No word has a longer piece: the mark of its start and 30 letters.
LONGEST_PIECE = 31
WORD_START = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """Runs of letters; digits in other forms, such as fractions, count only beside a letter."""
    return [word for block in blocks(text.lower(), 500_000) for word in WORD.findall(block)
            if word.isalpha() or any(map(str.isalpha, word))]


def vocabulary_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary, with or without the mark of a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if len(p) <= LONGEST_PIECE and re.fullmatch(rf"{WORD_START}?[^\W\d_]*", p) and p)


class PieceModel:
    """Piece probabilities of each language; ``word_scores`` gives the log-likelihoods of words."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest_piece = max(map(len, pieces), default=1)
        self.powers = np.cumprod(np.array([1] + [int(BASE)] * self.longest_piece, dtype=np.uint64))
        keys = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.keys = np.unique(keys)
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.keys >> np.uint64(44)] = True
        # The last row is for a character outside the vocabulary, which every language finds equally unlikely.
        self.probabilities = np.full((len(self.keys) + 1, len(languages)), 1 / (len(self.keys) + 1))
        self.probabilities[-1] = 1e-7

    def _hash(self, piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(BASE) + ord(char) + 1) % 2**64
        return value

    def _lattice(self, words: list[str]):
        """All places of pieces in the words: start cell, end cell and piece, with the bounds of each end position."""
        longest = max(map(len, words)) + 1
        codes = np.array([WORD_START + w for w in words], dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest)
        prefix = np.zeros((len(words), longest + 1), dtype=np.uint64)
        for i in range(longest):
            prefix[:, i + 1] = prefix[:, i] * BASE + codes[:, i].astype(np.uint64) + np.uint64(1)
        rows = np.arange(len(words)) * (longest + 1)
        steps = []
        for end in range(1, longest + 1):
            alive = np.flatnonzero(codes[:, end - 1])
            starts, pieces, owners = [], [], []
            for size in range(1, min(end, self.longest_piece) + 1):
                keys = prefix[alive, end] - prefix[alive, end - size] * self.powers[size]
                hit = np.flatnonzero(self.present[keys >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
                same = self.keys[place] == keys[hit]
                owner, piece = alive[hit[same]], place[same]
                if size == 1:  # a character always has a way through
                    unknown = np.setdiff1d(alive, owner, assume_unique=True)
                    owner, piece = np.append(owner, unknown), np.append(piece, np.full(len(unknown), len(self.keys)))
                starts.append(rows[owner] + end - size)
                pieces.append(piece)
                owners.append(owner)
            steps.append((np.concatenate(starts), np.concatenate(owners), np.concatenate(pieces), rows + end))
        lengths = (codes != 0).sum(axis=1)
        return steps, rows, lengths, longest

    def _forward(self, words: list[str]):
        steps, rows, lengths, longest = lattice = self._lattice(words)
        cells = np.zeros((len(words) * (longest + 1), len(self.languages)))
        cells[rows] = 1
        for starts, owners, pieces, ends in steps:
            paths = cells[starts] * self.probabilities[pieces]
            for k in range(len(self.languages)):
                cells[ends, k] = np.bincount(owners, paths[:, k], len(words))
        return lattice, cells, cells[rows + lengths]

    def word_scores(self, words: list[str]) -> np.ndarray:
        return np.log(np.maximum(self._forward(words)[2], 1e-300))

    def learn(self, counts: dict[str, dict[str, int]], rounds: int = 3, smoothing: float = 0.1) -> None:
        """Expectation maximisation on the word counts of each language."""
        words = sorted(set().union(*counts.values()), key=lambda w: (len(w), w))
        weight = np.array([[counts[k].get(w, 0) for k in self.languages] for w in words], dtype=float)
        for _ in range(rounds):
            expected = np.zeros_like(self.probabilities)
            for at in range(0, len(words), 20_000):
                part, times = words[at:at + 20_000], weight[at:at + 20_000]
                (steps, rows, lengths, _), forward, total = self._forward(part)
                backward = np.zeros_like(forward)
                backward[rows + lengths] = times / np.maximum(total, 1e-300)
                for starts, owners, pieces, ends in reversed(steps):
                    onward = backward[ends[owners]] * self.probabilities[pieces]
                    for k in range(len(self.languages)):
                        expected[:, k] += np.bincount(pieces, forward[starts, k] * onward[:, k], len(expected))
                        backward[:, k] += np.bincount(starts, onward[:, k], len(backward))
            expected = expected[:-1] + smoothing
            self.probabilities[:-1] = expected / expected.sum(axis=0)


def fit_piece_model(sample: Iterable[tuple[str, str]], vocabulary: str) -> PieceModel:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, language in sample:
        counts[language].update(words_of(text))
    model = PieceModel(vocabulary_pieces(vocabulary), sorted(counts))
    if model.languages:
        model.learn(counts)
    return model


def identify_language(docs: DataFrame, model: PieceModel, text_col: str = "text", cache_size: int = 300_000) -> DataFrame:
    """Adds lang_pred and score (the language's posterior probability) to ``docs``.

    Texts that are null or hold no letter get ``und`` and 0, as does every text if no language was learned.
    The rows keep all their columns but earlier ones called lang_pred and score.
    """
    docs = docs.drop("lang_pred", "score")

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordScores(model.word_scores, len(model.languages), cache_size)
        for column in texts:
            out = []
            for at in range(0, len(column), 256):
                found = [words_of(t or "") if model.languages else [] for t in column.slice(at, 256).to_pylist()]
                for rows in table(found):
                    if not len(rows):
                        out.append((UNKNOWN, 0.0))
                        continue
                    total = rows.sum(axis=0)
                    best = int(total.argmax())
                    out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.string()),
                                              pa.array([x[1] for x in out], pa.float64())], ["lang_pred", "score"])

    found = F.arrow_udf(score, "lang_pred string, score double")(F.col(text_col).cast("string"))
    return docs.withColumn("_found", found).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, sf_dir: str, per_language: int = 250, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from about ``per_language`` labelled documents of each language.

    A third of the documents, chosen by a checksum of the id, is held out of learning.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    sample = labelled_texts(sample_labels(docs.where("NOT held_out"), "lang", per_language), "lang")
    model = fit_piece_model(sample, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
