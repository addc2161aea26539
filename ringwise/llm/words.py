"""Scores of single words, remembered by each worker because words repeat."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class WordScores:
    """Looks words up in a table of their scores and adds new ones in blocks of similar length.

    ``score`` maps a list of words to one row of numbers for each.  At most about ``limit`` words are kept.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int, limit: int = 300_000):
        self._score, self._limit = score, limit
        self._places: dict[str, int] = {}
        self._table = np.zeros((0, width))

    def __call__(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """For each list of words, the rows of its words."""
        texts = list(texts)
        if len(self._places) > self._limit:
            self._places, self._table = {}, self._table[:0]
        new = sorted(set().union(*texts).difference(self._places), key=len)
        self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
        self._table = np.concatenate([self._table, *(self._score(new[i:i + 10_000]) for i in range(0, len(new), 10_000))])
        return [self._table[np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))] for words in texts]
