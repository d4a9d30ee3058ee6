"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007).

The join traverses pairs of trie nodes top-down and prunes a pair as soon as the Hamming distance
between their prefixes exceeds the threshold. Spark expands the upper levels until the fingerprints
under a node pair fit in one task, and each task traverses the remaining levels locally.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.buffers import (
    BatchIterator,
    is_run_start,
    lengths_to_offsets,
    rebatch_by_key,
)
from bidtrail.llm.frames import (
    StageFn,
    deduplicate_by_doc_id,
    select_id_and_text,
    repartition_texts,
    exclude_documents,
    working_tables,
)
from bidtrail.llm.text import ascii_lower, lines, words
from bidtrail.operators.components import connected_components
from bidtrail.operators.keyed import salted_join
from bidtrail.sources.workspace import checkpoint

FINGERPRINT_BITS = 64
MAX_LEAVES_PER_TASK = 50_000
_LEVELS_PER_PASS = 4
_LEAVES_PER_BATCH = 10_000
_NODE_PAIRS_PER_BATCH = 2**16


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint`` as the bitwise majority of its shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency, and
    tied bits are 0. A text shorter than ``shingle_words`` is one shingle; blank or null text gives 0.
    """
    texts = repartition_texts(deduplicate_by_doc_id(select_id_and_text(docs)))
    tokenized = texts.select("doc_id", words(ascii_lower("text")).alias("words"))
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + n) for n in range(shingle_words))
    )
    hashes = tokenized.withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_start))
    ).select(
        "doc_id",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    # Pack two bit counters into each sum, one in each 32-bit half of a long.
    half = FINGERPRINT_BITS // 2
    sums = ", ".join(
        f"sum(shiftright(hash, {bit}) & {1 << half | 1})" for bit in range(half)
    )
    votes = hashes.groupBy("doc_id").agg(
        F.expr(f"array({sums}) AS votes"), F.expr("count(*) AS n")
    )
    vote_count_sql = "(shiftright(votes[{}], {}) & {})".format
    majority = " | ".join(
        f"if(2 * {vote_count_sql(bit % half, bit - bit % half, 2**half - 1)} > n, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    return votes.select("doc_id", F.expr(majority).alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_leaves_per_task: int = MAX_LEAVES_PER_TASK,
) -> DataFrame:
    """Return doc_id, fingerprint and ``component_id``, the minimum doc_id in the connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Texts
    are not truncated; blank texts all have fingerprint 0 and are linked like any other. Rows with a
    null doc_id are dropped, and duplicate doc_ids keep the lexicographically greatest text. Empty
    input returns no rows.
    """
    return group_fingerprints(
        fingerprints(docs, shingle_words), max_distance, max_leaves_per_task
    )


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, max_leaves_per_task: int
) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows. Each doc_id must be unique.

    Identical fingerprints share one trie leaf, so exact duplicates generate no extra pairs. No task
    holds a subtree with more than ``max_leaves_per_task`` leaves.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_leaves_per_task < 2:
        raise ValueError(
            "the distance must be from 0 to 63, and a task must take two leaves"
        )
    with working_tables(doc_fingerprints.sparkSession) as stage:
        doc_fingerprints = stage(doc_fingerprints)
        leaves = stage(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        subtrees = _assign_node_pairs(leaves, max_distance, max_leaves_per_task, stage)
        roots = connected_components(_find_near_duplicate_links(subtrees, max_distance))
        groups = leaves.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("component_id")
        )
        grouped = doc_fingerprints.join(groups, "fingerprint")
        return checkpoint(grouped.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate group, with all its columns.

    Line deduplication reduces a near-duplicate to its edited lines, which no longer match anything.
    If the original documents are passed as ``uncut``, these fragments are dropped first, using the
    original fingerprints. An original is used only if it contains every line of the document with
    the same doc_id.
    """
    docs = deduplicate_by_doc_id(docs)
    if uncut is not None:
        original_fingerprints = fingerprints(uncut, shingle_words).join(
            _find_line_subset_docs(docs, uncut), "doc_id", "semi"
        )
        groups = group_fingerprints(
            original_fingerprints, max_distance, MAX_LEAVES_PER_TASK
        )
        docs = exclude_documents(docs, groups.filter("doc_id != component_id"))
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter("doc_id != component_id"))


def _find_line_subset_docs(docs: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the ids of documents whose lines all appear in their original ``uncut`` text."""
    line_hashes = F.transform(lines("text"), lambda line: F.xxhash64(line))
    remaining_lines = docs.select("doc_id", line_hashes.alias("left"))
    original_lines = deduplicate_by_doc_id(select_id_and_text(uncut)).select(
        "doc_id", line_hashes.alias("whole")
    )
    return (
        remaining_lines.join(original_lines, "doc_id")
        .filter("size(array_except(left, whole)) = 0")
        .select("doc_id")
    )


def trie_self_join(
    paths: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of 64-bit paths in the same trie within Hamming distance ``max_distance``.

    Consecutive ``offsets`` delimit one trie. Its paths must be distinct and sorted, so each node is
    a contiguous range. Node pairs are expanded in vectorized batches, depth-first to bound memory.
    """
    zero_prefix_sums = [
        lengths_to_offsets((paths >> bit) % 2 == 0) for bit in range(FINGERPRINT_BITS)
    ]
    roots = np.stack(
        [offsets[:-1], offsets[1:]] * 2 + [np.zeros(len(offsets) - 1, np.int64)]
    )
    pending = [(FINGERPRINT_BITS - 1, roots)]
    while pending:
        bit, pairs = pending.pop()
        # Single-leaf nodes don't branch further, so compare all their remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        child_pairs = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], zero_prefix_sums[bit], max_distance
        )
        for start in range(0, child_pairs.shape[1], _NODE_PAIRS_PER_BATCH):
            pending.append(
                (bit - 1, child_pairs[:, start : start + _NODE_PAIRS_PER_BATCH])
            )


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs by one level. Each column holds two ranges and their Hamming distance so far."""

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = start + zero_prefix_sums[end] - zero_prefix_sums[start]
        return [(start, middle), (middle, end)]

    left = split_node(*pairs[0:2])
    right = split_node(*pairs[2:4])
    child_pairs = np.hstack(
        [
            np.stack([*left[a], *right[b], pairs[4] + (a != b)])
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    non_empty = (child_pairs[0] < child_pairs[1]) & (child_pairs[2] < child_pairs[3])
    return child_pairs[
        :,
        non_empty
        & (child_pairs[0] <= child_pairs[2])
        & (child_pairs[4] <= max_distance),
    ]


def _assign_node_pairs(
    leaves: DataFrame, max_distance: int, max_leaves_per_task: int, stage: StageFn
) -> DataFrame:
    """Emit each leaf's ``path`` and ``node`` for every node ``pair`` that may contain a match.

    When split into ``max_distance + 1`` blocks, two matching fingerprints share at least one block.
    One trie is built per block, rotated so that the block comes first and must match exactly. A
    node pair is keyed by the smaller prefix and ``flipped``, the XOR of the two prefixes.
    """
    depth = FINGERPRINT_BITS // (max_distance + 1)
    rotations = [
        _rotate_left(F.col("fingerprint"), depth * block)
        for block in range(max_distance + 1)
    ]
    members = leaves.select(
        "node",
        F.posexplode(F.array(*rotations)).alias("trie", "path"),
        F.expr("0L AS flipped"),
    )
    key = ["trie", "flipped", "prefix"]
    assignments = []
    while True:
        leaf_prefix = F.shiftrightunsigned("path", FINGERPRINT_BITS - depth)
        members = members.withColumn(
            "prefix", F.least(leaf_prefix, leaf_prefix.bitwiseXOR(F.col("flipped")))
        )
        pair_sizes = members.groupBy(*key).agg(
            F.count("*").alias("leaves"),
            (F.min(leaf_prefix) != F.max(leaf_prefix)).alias("two_sided"),
        )
        candidate_pairs = pair_sizes.filter(
            "two_sided OR (flipped = 0 AND leaves > 1)"
        ).drop("two_sided")
        members = stage(salted_join(members, candidate_pairs, key, ["node"], salts=2))
        fits_in_task = F.col("leaves") <= max_leaves_per_task
        pair_id = F.xxhash64(*key, F.lit(depth)).alias("pair")
        assignments.append(
            members.filter(fits_in_task).select(pair_id, "trie", "path", "node")
        )
        if not members.filter(~fits_in_task).count():
            return reduce(DataFrame.unionByName, assignments)

        levels = min(_LEVELS_PER_PASS, FINGERPRINT_BITS - depth)
        shifted_mask = F.shiftleft("flipped", levels)
        depth += levels
        members = (
            members.filter(~fits_in_task)
            .withColumn(
                "flipped",
                F.explode(F.sequence(shifted_mask, shifted_mask + (2**levels - 1))),
            )
            .filter(F.bit_count("flipped") <= max_distance)
            .drop("leaves")
        )


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (FINGERPRINT_BITS - shift) % FINGERPRINT_BITS)
    )


def _find_near_duplicate_links(subtrees: DataFrame, max_distance: int) -> DataFrame:
    def self_join_partition(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_key(batches, "pair", _LEAVES_PER_BATCH):
            pair, trie, path, node = (column.to_numpy() for column in batch.columns)
            order = np.lexsort([path.view(np.uint64), trie, pair])
            is_group_start = is_run_start(pair[order]) | is_run_start(trie[order])
            is_distinct = is_group_start | is_run_start(path[order])
            order = order[is_distinct]
            offsets = np.append(np.flatnonzero(is_group_start[is_distinct]), len(order))
            for left, right in trie_self_join(
                path[order].view(np.uint64), offsets, max_distance
            ):
                yield pa.record_batch(
                    {"one": node[order[left]], "other": node[order[right]]}
                )

    partitioned = subtrees.repartition("pair").sortWithinPartitions("pair")
    return partitioned.mapInArrow(self_join_partition, "one long, other long")
