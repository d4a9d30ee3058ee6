"""Group identical text windows for deduplication without shuffling every window.

Winnowing (Schleimer et al., SIGMOD 2003) assigns each window an *anchor*: the minimum hash of its
short n-grams, with ties going to the leftmost. The anchor depends only on the window, so identical
windows have the same anchor at the same offset. Adjacent windows usually share an anchor. Such
windows form a *run*, and the text that a run covers is its *context*.

``remove_repeated_spans`` has four steps, none of which sends all copies of a passage to one task:

1. Count anchors. A run with a unique anchor has no duplicates, which is true of most text.
2. Extract the contexts of the remaining runs and deduplicate them before the shuffle.
3. Pass each anchor's distinct contexts to a *comparator*, which compares their actual text. A
   skewed anchor is first split by winnowing its contexts again with longer n-grams.
4. Remove every window that neither has a unique anchor nor was retained by the comparator.

Hashes only select candidates for comparison, so a collision can't change the result.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.buffers import (
    BatchIterator,
    UnitSequence,
    as_bytes,
    is_run_start,
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    hash_ngrams,
    lengths_to_row_indices,
    ranges,
    rebatch_by_key,
)
from bidtrail.llm.frames import (
    StageFn,
    deduplicate_by_doc_id,
    select_id_and_text,
    broadcast_if_small,
    repartition_texts,
    working_tables,
)
from bidtrail.sources.workspace import checkpoint

_TEXT_BYTES_PER_BATCH = 2**19
_CONTEXTS_PER_BATCH = 2_000
_WINDOWS_PER_BATCH = 2**15
# A run is packed into one long: its end in this many low bits, and its start in the high bits.
_END_BITS = 32
_CONTEXT_SCHEMA = (
    "anchor long, text binary, lead long, doc_id long, start long, copies long"
)
_TRIMMED_TEXT_SCHEMA = (
    "doc_id long, length long, spans array<struct<start: long, end: long>>, kept binary"
)


class WinnowingConfig(NamedTuple):
    """The tokenizer (``units``) and the ``window`` and ``gram`` sizes, measured in units."""

    units: Callable[[pa.Array], UnitSequence]
    window: int
    gram: int


# Takes all distinct contexts for a set of anchors, sorted by anchor and first occurrence. ``lead``
# is the number of units before the anchor and ``copies`` the occurrence count. Returns, for each
# window of each context, whether its first occurrence is retained; later occurrences never are.
ContextComparator = Callable[[pa.RecordBatch, WinnowingConfig], np.ndarray]


class AnchorRuns(NamedTuple):
    """Parallel arrays of each run's text index, anchor hash, anchor position and window range."""

    doc: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_spans(
    docs: DataFrame,
    config: WinnowingConfig,
    comparator: ContextComparator,
    max_contexts_per_anchor: int,
) -> DataFrame:
    """Remove repeated spans from each document.

    Returns doc_id, ``length`` in units, the maximal removed ``spans`` and the ``kept`` bytes.
    No task compares more than ``max_contexts_per_anchor`` contexts for a single anchor.
    """
    if not 1 <= config.gram <= config.window:
        raise ValueError("an anchor must be at least one unit long and fit in a window")
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    with working_tables(docs.sparkSession) as stage:
        unique_runs = stage(
            _merge_runs_per_document(
                _find_unique_anchor_runs(repartition_texts(docs), config)
            )
        )
        full_texts = docs.join(unique_runs, "doc_id", "left").selectExpr(
            "*", "0L AS start", "1L AS copies"
        )
        runs_by_level = [
            _find_retained_runs(contexts, level_config, comparator)
            for contexts, level_config in _bucket_contexts(
                full_texts, config, max_contexts_per_anchor, stage
            )
        ]
        retained_runs = unique_runs.unionByName(
            _merge_runs_per_document(reduce(DataFrame.unionByName, runs_by_level))
        )
        runs = F.flatten(F.collect_list("runs")).alias("runs")
        retained_runs = checkpoint(retained_runs.groupBy("doc_id").agg(runs))

    def remove_duplicates(batches: BatchIterator) -> BatchIterator:
        return (
            _remove_duplicate_windows(batch, config)
            for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH)
        )

    return docs.join(retained_runs, "doc_id", "left").mapInArrow(
        remove_duplicates, _TRIMMED_TEXT_SCHEMA
    )


def winnow(units: UnitSequence, window: int, gram: int) -> AnchorRuns:
    """Return the anchor runs of all windows that don't cross a text boundary.

    Positions are relative to the concatenated texts.
    """
    num_windows = int(units.bounds[-1]) - window + 1
    grams_per_window = window - gram + 1
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window).bit_length() - 1)
    blocks = [np.empty((3, 0), np.int64)]
    for block_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        byte_offsets = units.offset(
            np.arange(
                block_start, min(block_start + _WINDOWS_PER_BATCH, num_windows) + window
            )
        )
        hashes = hash_ngrams(units.data, byte_offsets, gram)
        # Pack each position into the low bits so that the sliding minimum also gives the argmin.
        min_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, grams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = np.flatnonzero(is_run_start(min_hashes))
        positions = (min_hashes[starts] & position_mask).view(np.int64)
        blocks.append(
            np.stack(
                [
                    hashes[positions].view(np.int64),
                    positions + block_start,
                    starts + block_start,
                ]
            )
        )

    runs = np.hstack(blocks)
    anchor, position, start = runs[:, is_run_start(runs[1])]
    doc_idx = units.owner(position)
    end = np.minimum(
        np.append(start, num_windows)[1:], units.bounds[doc_idx + 1] - window + 1
    )
    start = np.maximum(start, units.bounds[doc_idx])
    return AnchorRuns(
        *(column[start < end] for column in (doc_idx, anchor, position, start, end))
    )


def _find_unique_anchor_runs(docs: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return the runs whose anchor occurs only once, using an aggregation to avoid a join."""

    def extract_anchors(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            units = config.units(batch["text"])
            runs = winnow(units, config.window, config.gram)
            packed_runs = _pack_runs(
                runs.start - units.bounds[runs.doc], runs.end - units.bounds[runs.doc]
            )
            doc_ids = batch["doc_id"].take(runs.doc)
            yield pa.record_batch(
                {"anchor": runs.anchor, "doc_id": doc_ids, "run": packed_runs}
            )

    return (
        docs.mapInArrow(extract_anchors, "anchor long, doc_id long, run long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .filter("n = 1")
        .select("doc_id", "run")
    )


def _merge_runs_per_document(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs and collect them into one ``runs`` array per document."""

    def merge_adjacent(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            packed_runs = batch["run"].to_numpy()
            order = np.lexsort([packed_runs, doc_ids])
            doc_ids, (start, end) = doc_ids[order], _unpack_runs(packed_runs[order])
            is_new_run = is_run_start(doc_ids) | (start != np.roll(end, 1))
            packed_runs = _pack_runs(start[is_new_run], end[np.roll(is_new_run, -1)])
            yield pa.record_batch({"doc_id": doc_ids[is_new_run], "run": packed_runs})

    # A document's runs are spread across partitions, so a map-side combine would not help.
    sorted_runs = runs.repartition("doc_id").sortWithinPartitions("doc_id")
    merged_runs = sorted_runs.mapInArrow(merge_adjacent, "doc_id long, run long")
    return merged_runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def _bucket_contexts(
    texts: DataFrame,
    config: WinnowingConfig,
    max_contexts_per_anchor: int,
    stage: StageFn,
) -> Iterator[tuple[DataFrame, WinnowingConfig]]:
    """Yield DataFrames of distinct contexts with no skewed anchors, each with its winnowing config.

    A skewed anchor is a common phrase that appears in many contexts. Longer n-grams extend past
    the phrase, and an n-gram as long as the window leaves one context per anchor.
    """
    window = config.window
    slack = config.window - config.gram
    for gram in (config.gram, window - slack // 5, window):
        level_config = config._replace(gram=gram)
        contexts = stage(_extract_distinct_contexts(texts, level_config))
        context_counts = contexts.groupBy("anchor").count()
        skewed_anchors = broadcast_if_small(
            context_counts.filter(F.col("count") > max_contexts_per_anchor).select(
                "anchor"
            )
        )
        if gram == window or not skewed_anchors.count():
            yield contexts, level_config
            return
        yield contexts.join(skewed_anchors, "anchor", "left_anti"), level_config
        texts = contexts.join(skewed_anchors, "anchor", "left_semi").selectExpr(
            "doc_id", "text", "CAST(NULL AS array<long>) AS runs", "start", "copies"
        )


def _extract_distinct_contexts(texts: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return the distinct contexts outside ``runs``, with their first occurrence and copy count.

    An input text may itself be a context that begins at ``start`` and represents several ``copies``.
    """

    def extract_contexts(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            units = config.units(batch["text"])
            runs = winnow(units, config.window, config.gram)
            num_started, num_ended = (
                np.searchsorted(np.sort(endpoints), runs.start, side="right")
                for endpoints in _flatten_runs(batch["runs"], units)
            )
            candidate_indices = np.flatnonzero(num_started == num_ended)
            position_shift = batch["start"].to_numpy() - units.bounds[:-1]
            for chunk_start in range(0, len(candidate_indices), _CONTEXTS_PER_BATCH):
                chunk = AnchorRuns(
                    *(
                        column[
                            candidate_indices[
                                chunk_start : chunk_start + _CONTEXTS_PER_BATCH
                            ]
                        ]
                        for column in runs
                    )
                )
                byte_starts = units.offset(chunk.start)
                byte_lengths = units.offset(chunk.end + config.window - 1) - byte_starts
                yield pa.record_batch(
                    {
                        "anchor": chunk.anchor,
                        "text": build_binary_array(
                            units.data[ranges(byte_starts, byte_lengths)],
                            lengths_to_offsets(byte_lengths),
                        ),
                        "lead": chunk.place - chunk.start,
                        "doc_id": batch["doc_id"].take(chunk.doc),
                        "start": chunk.start + position_shift[chunk.doc],
                        "copies": batch["copies"].take(chunk.doc),
                    }
                )

    return (
        texts.mapInArrow(extract_contexts, _CONTEXT_SCHEMA)
        .groupBy("anchor", "lead", "text")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("anchor", "text", "lead", "first.*", "copies")
    )


def _find_retained_runs(
    contexts: DataFrame, config: WinnowingConfig, comparator: ContextComparator
) -> DataFrame:
    def compare_contexts(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_key(batches, "anchor", _CONTEXTS_PER_BATCH):
            window_counts = (
                np.diff(config.units(batch["text"]).bounds) - config.window + 1
            )
            is_retained = comparator(batch, config)
            context_idx = lengths_to_row_indices(window_counts)[is_retained]
            positions = ranges(batch["start"].to_numpy(), window_counts)[is_retained]
            is_new_run = is_run_start(context_idx) | is_run_start(
                positions - np.arange(len(positions))
            )
            packed_runs = _pack_runs(
                positions[is_new_run], positions[np.roll(is_new_run, -1)] + 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(context_idx[is_new_run]),
                    "run": packed_runs,
                }
            )

    sorted_contexts = contexts.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    return sorted_contexts.mapInArrow(compare_contexts, "doc_id long, run long")


def _remove_duplicate_windows(
    batch: pa.RecordBatch, config: WinnowingConfig
) -> pa.RecordBatch:
    """Remove the text covered by any window outside the retained ``runs``."""
    units = config.units(batch["text"])
    source = as_bytes(batch["text"])
    retained_starts, retained_ends = _flatten_runs(batch["runs"], units)
    # No window starts in a text's tail. Treat it as retained so the gaps contain only duplicates.
    tail_starts = np.maximum(units.bounds[1:] - config.window + 1, units.bounds[:-1])
    gap_ends = np.sort(np.concatenate([retained_starts, tail_starts]))
    gap_starts = np.sort(np.concatenate([retained_ends, units.bounds]))[:-1]
    is_gap = gap_starts < gap_ends
    start = gap_starts[is_gap]
    end = gap_ends[is_gap] + config.window - 1
    doc_idx = units.owner(start)
    is_new_span = is_run_start(doc_idx) | (start > np.roll(end, 1))
    doc_idx = doc_idx[is_new_span]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]

    byte_ranges = np.stack(
        [units.origin(start), np.minimum(units.origin(end), source.bounds[doc_idx + 1])]
    )
    segment_lengths = np.diff(byte_ranges.T.ravel(), prepend=0, append=len(source.data))
    retained_bytes = source.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
    doc_starts = units.bounds[doc_idx]
    spans = pa.StructArray.from_arrays(
        [start - doc_starts, end - doc_starts], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "length": np.diff(units.bounds),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": build_binary_array(
                retained_bytes,
                source.bounds
                - lengths_to_offsets(byte_ranges[1] - byte_ranges[0])[span_offsets],
            ),
        }
    )


def _pack_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << _END_BITS | ends


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> _END_BITS, runs & (2**_END_BITS - 1)


def _flatten_runs(runs: pa.Array, units: UnitSequence) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text run lists into start and end positions in the concatenated texts."""
    doc_starts = np.repeat(
        units.bounds[:-1], pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    starts, ends = _unpack_runs(runs.flatten().to_numpy())
    return doc_starts + starts, doc_starts + ends
