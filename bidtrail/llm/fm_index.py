"""A bidirectional FM-index over a sequence of word ids, used to enumerate and count n-grams.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Belazzougui
et al., "Versatile Succinct Representations of the Bidirectional Burrows-Wheeler Transform" (2013).

An n-gram maps to an interval of the text's sorted rotations, and to an equal-length interval for
the reversed text. The Burrows-Wheeler transform (BWT) of the text gives the preceding words and the
BWT of the reversed text gives the following words, so each interval splits into the n-gram's
extensions on that side.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bidtrail.llm.buffers import (
    is_run_start,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)

# N-grams never span a separator. Word ids start at 1.
SEPARATOR_ID = 0
LEFT, RIGHT = 0, 1
_HALF, _LOW_HALF = 32, 2**32 - 1


class NgramIntervals(NamedTuple):
    """Equal-length n-grams, one per column: word ids, interval start for each side, and count."""

    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class BidirectionalIndex:
    """Index of the n-grams of up to ``depth`` words in a text that ends with a separator.

    Rotations are sorted only to that depth, so long repeats add no cost.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self._size = depth, len(text)
        self._transforms = _BurrowsWheelerTransform(
            text, depth
        ), _BurrowsWheelerTransform(text[::-1], depth)

    def levels(self) -> Iterator[NgramIntervals]:
        """Yield the distinct n-grams of each length, extending left and right alternately."""
        empty_words = np.empty((0, 1), np.int32)
        ngrams = NgramIntervals(
            empty_words, np.zeros((2, 1), np.int32), np.array([self._size])
        )
        for length in range(self.depth):
            ngrams = self.extend(ngrams, RIGHT if length % 2 else LEFT)
            yield ngrams

    def extend(self, ngrams: NgramIntervals, side: int) -> NgramIntervals:
        """Return all n-grams in the text that extend one of ``ngrams`` by a word on ``side``."""
        transform = self._transforms[side]
        adjacent_symbols = transform.symbols[ranges(ngrams.starts[side], ngrams.counts)]
        extensions = np.sort(
            lengths_to_row_indices(ngrams.counts) << _HALF | adjacent_symbols
        )
        run_starts = np.flatnonzero(is_run_start(extensions))
        counts = np.diff(run_starts, append=len(extensions))
        is_word = extensions[run_starts] & _LOW_HALF != SEPARATOR_ID
        run_starts = run_starts[is_word]
        counts = counts[is_word]
        parent = extensions[run_starts] >> _HALF
        word_id = extensions[run_starts] & _LOW_HALF

        starts = np.empty((2, len(parent)), np.int32)
        starts[side] = transform.step_back(word_id, ngrams.starts[side, parent])
        # On the opposite side, the extensions partition the parent interval in word id order.
        starts[1 - side] = (
            ngrams.starts[1 - side, parent]
            + run_starts
            - lengths_to_offsets(ngrams.counts)[parent]
        )
        insert_index = 0 if side == LEFT else len(ngrams.words)
        return NgramIntervals(
            np.insert(ngrams.words[:, parent], insert_index, word_id, axis=0),
            starts,
            counts,
        )


class _BurrowsWheelerTransform:
    """The ``symbols`` preceding a text's sorted rotations, with an index of their occurrences."""

    def __init__(self, text: np.ndarray, depth: int):
        rows = rotations = np.arange(len(text), dtype=np.int32)
        # Each stable sort by the preceding symbol extends the sorted prefix by one word.
        for _ in range(depth + 1):
            self.symbols = text.take(rotations - 1, mode="wrap")
            self._occurrences = np.sort(self.symbols.astype(np.int64) << _HALF | rows)
            rotations = rotations[self._occurrences & _LOW_HALF] - 1

    def step_back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: the count of smaller symbols plus the symbol's rank before ``row``."""
        return np.searchsorted(self._occurrences, symbol << _HALF | row)
