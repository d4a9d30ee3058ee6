"""Word-level substring deduplication using seed-and-extend matching.

Candidates are grouped by winnowed anchors, which act as seeds (see ``anchors``). Two occurrences of
a seed are extended word by word in both directions until they differ, and the match is kept if it
meets the minimum length. Overlapping matches are merged into maximal repeated passages.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.anchors import WinnowingConfig, remove_repeated_spans
from bidtrail.llm.buffers import (
    as_words,
    is_run_start,
    build_binary_array,
    lengths_to_row_indices,
    ranges,
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    seed_words: int = 8,
    max_contexts_per_task: int = 2_000,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, including the first and repeats within a document of any length.
    Words are split on ASCII whitespace and compared exactly. ``seed_words`` and
    ``max_contexts_per_task`` (distinct contexts of one seed per task) only affect performance.

    Returns per document: doc_id, n_words, ``spans`` (maximal removed word ranges, zero-based and
    end-exclusive) and ``text``, without the removed words and their trailing whitespace. Null text
    is treated as empty. Rows with a null doc_id are dropped, and duplicate doc_ids keep the
    lexicographically greatest text, so a duplicated row doesn't match itself. Empty input returns
    no rows.
    """
    winnowing = WinnowingConfig(as_words, min_words, min(seed_words, min_words))
    return remove_repeated_spans(
        docs, winnowing, _flag_unmatched_windows, max_contexts_per_task
    ).select(
        "doc_id",
        F.col("length").alias("n_words"),
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def _flag_unmatched_windows(
    contexts: pa.RecordBatch, winnowing: WinnowingConfig
) -> np.ndarray:
    """Flag the windows in each context that are not part of a match meeting the minimum length."""
    units = as_words(contexts["text"])
    lengths = np.diff(units.bounds)
    seed_col = winnowing.window - winnowing.gram
    left_padding = seed_col - contexts["lead"].to_numpy()
    # One row of word ids per context, aligned on the seed and padded with a per-row sentinel.
    word_matrix = np.repeat(
        -1 - np.arange(len(lengths))[:, None], seed_col + winnowing.window, axis=1
    )
    word_ids = (
        build_binary_array(units.data, units.edges)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_matrix[lengths_to_row_indices(lengths), ranges(left_padding, lengths)] = (
        word_ids
    )

    pairs = _find_candidate_pairs(
        word_matrix, np.cumsum(is_run_start(contexts["anchor"].to_numpy())), seed_col
    )
    left_lengths, right_lengths = _extend_seed_matches(
        word_matrix[pairs[0]] == word_matrix[pairs[1]], seed_col
    )
    windows_per_match = np.maximum(
        left_lengths + right_lengths - winnowing.window + 1, 0
    )
    matched = np.repeat(
        contexts["copies"].to_numpy()[:, None] > 1, seed_col + 1, axis=1
    )
    matched[
        np.repeat(pairs, windows_per_match, axis=1),
        ranges(seed_col - left_lengths, windows_per_match),
    ] = True

    window_counts = lengths - winnowing.window + 1
    return ~matched[
        lengths_to_row_indices(window_counts), ranges(left_padding, window_counts)
    ]


def _find_candidate_pairs(
    word_matrix: np.ndarray, group_ids: np.ndarray, seed_col: int
) -> np.ndarray:
    """Return the candidate row pairs to extend, avoiding an all-pairs comparison within each group.

    When rows are sorted by the suffix at a column, each is adjacent to its longest match from that
    column. Adjacent pairs in those orders therefore cover every match starting at or before the seed.
    """
    order = np.arange(len(word_matrix))
    candidates = []
    same_seed = group_ids[:-1] == group_ids[1:]
    for column in reversed(range(word_matrix.shape[1])):
        order = order[
            np.argsort((group_ids << 32) + word_matrix[order, column], kind="stable")
        ]
        if column <= seed_col:
            left, right = order[:-1], order[1:]
            is_match = same_seed & (
                word_matrix[left, column] == word_matrix[right, column]
            )
            candidates.append(left[is_match] * len(word_matrix) + right[is_match])
    return np.stack(np.divmod(np.unique(np.concatenate(candidates)), len(word_matrix)))


def _extend_seed_matches(
    is_equal: np.ndarray, seed_col: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's match length in words before ``seed_col`` and from ``seed_col`` onwards."""
    backward = is_equal[:, :seed_col][:, ::-1]
    forward = is_equal[:, seed_col:]
    return tuple(
        np.logical_and.accumulate(mask, axis=1).sum(1) for mask in (backward, forward)
    )
