"""Byte-level substring deduplication using a bucketed suffix array. Keeps the first occurrence.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Suffixes are
bucketed by the anchor of their leading bytes (see ``anchors``), so those with a long common prefix
share a bucket, and consecutive suffixes are shuffled as a single context. Each task sorts its
buckets with deep-shallow suffix sorting. Suffixes of equal rank start with the same substring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.anchors import WinnowingConfig, remove_repeated_spans
from bidtrail.llm.buffers import as_bytes, is_run_start, ranges
from bidtrail.llm.deep_shallow import compute_suffix_ranks


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    max_contexts_per_task: int = 2_000,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by doc_id, then by offset within a document of any length. Substrings
    may overlap but never span documents. ``anchor_bytes`` and ``max_contexts_per_task`` (distinct
    contexts per bucket) only affect performance.

    Returns per document: doc_id, n_bytes, ``spans`` (maximal removed byte ranges, zero-based and
    end-exclusive), the ``kept`` bytes, and their decoded ``text``, with partially removed
    characters replaced by U+FFFD. Null text is treated as empty. Rows with a null doc_id are
    dropped, and duplicate doc_ids keep the lexicographically greatest text. Empty input returns no
    rows.
    """
    winnowing = WinnowingConfig(as_bytes, min_bytes, min(anchor_bytes, min_bytes))
    return remove_repeated_spans(
        docs, winnowing, _flag_first_occurrences, max_contexts_per_task
    ).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        "spans",
        "kept",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def _flag_first_occurrences(
    contexts: pa.RecordBatch, winnowing: WinnowingConfig
) -> np.ndarray:
    """Flag the suffixes in each context that are the first occurrence of their leading substring."""
    units = as_bytes(contexts["text"])
    suffix_counts = np.diff(units.bounds) - winnowing.window + 1
    buckets = np.repeat(
        np.cumsum(is_run_start(contexts["anchor"].to_numpy())), suffix_counts
    )
    ranks = compute_suffix_ranks(
        units.data, ranges(units.bounds[:-1], suffix_counts), buckets, winnowing.window
    )
    # Within a bucket, suffixes are indexed in order of occurrence.
    indices = np.arange(len(ranks))
    first_index = np.full(len(ranks), len(ranks))
    np.minimum.at(first_index, ranks, indices)
    return first_index[ranks] == indices
