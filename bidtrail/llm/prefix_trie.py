"""Build a trie of conversation prefixes to find shared turns and the savings from sharing them.

A conversation may *branch* from a base, replacing its own first turns with the base's (its *head*).
Branched conversations are never materialised. Each turn is stored once, and each prefix is
represented by a fingerprint and a reference to its last turn. Fingerprints form a monoid, so those
of a head and a suffix combine into the fingerprint of their concatenation. Prefixes with equal
fingerprints are merged into one node after a collision check against the stored turns.

The number of steps is independent of trie depth. Per-conversation windows run in chunks and
per-node data is aggregated before the shuffle, so conversations and nodes can be of any size.
"""

import hashlib
import logging
from collections.abc import Iterable
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.buffers import BatchIterator
from bidtrail.llm.frames import StageFn, working_tables
from bidtrail.llm.monoid import FingerprintMonoid
from bidtrail.llm.text import empty_if_null
from bidtrail.operators.sequences import (
    bands,
    position,
    with_chunked_windows,
    sum_before,
    total,
    get_values_per_band,
)
from bidtrail.sources.workspace import checkpoint

# A stored turn is keyed by its source conversation and its position in that conversation.
_TURN_KEY = ["source_id", "place"]
_MAX_ATTEMPTS = 3
_ID_BITS_PER_LIST, _DIGESTS_AT_ONCE = 12, 10_000


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and the lowest ``conv_id`` sharing the prefix.

    ``nodes`` also has parent_conv_id, n_convs (conversations sharing the prefix), n_children,
    n_leaves (leaves in the subtree), saved_bytes (the subtree's sum of last-turn text bytes times
    ``n_convs - 1``), and the source_id and place of the last turn. ``endings`` maps each
    conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    monoids: Iterable[FingerprintMonoid] | None = None,
) -> PrefixTrie:
    """Build a trie from ``turns`` (conv_id, turn, role, text), rooted at the empty prefix.

    A row of ``branches`` (conv_id, base_id, head_turns) replaces a conversation's first head_turns
    turns with up to that many of the base's original turns. If a conversation has several rows,
    the smallest is used. Rows for conversations without turns are ignored.

    Turns are ordered by ``turn`` (nulls first), role and text; duplicate rows are separate turns.
    A null role or text is treated as empty, and texts are compared in full. Rows with a null
    conv_id are dropped. Without any conversations the trie is empty and has no root. On a
    fingerprint collision, the build is retried with the next monoid.
    """
    with working_tables(turns.sparkSession) as stage:
        indexed_turns = stage(_index_turns(turns))
        plans = stage(_build_branch_plans(indexed_turns, branches))
        for monoid in monoids or map(FingerprintMonoid, range(_MAX_ATTEMPTS)):
            paths = stage(_build_prefix_paths(indexed_turns, plans, monoid, stage))
            groups = stage(_group_prefixes(paths))
            if _is_collision_free(groups, paths, indexed_turns):
                return PrefixTrie(
                    checkpoint(_build_nodes(groups, paths)),
                    _build_endings(groups, paths),
                )
            logging.getLogger(__name__).warning(
                "fingerprints collided; taking other ones"
            )
    raise ArithmeticError("fingerprints collided in every attempt")


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` of the conversation ids that end at each terminal node.

    Ids are sorted ascending and comma-joined in bounded chunks, which must be hashed sequentially.
    """
    node_key = ["conv_id", "depth"]
    id_chunks = endings.groupBy(
        *node_key, F.shiftright("member", _ID_BITS_PER_LIST).alias("stretch")
    ).agg(F.expr("array_join(sort_array(collect_list(member)), ',') AS members"))

    def hash_node(key_values: tuple[int, int], chunks: Iterable[dict]) -> dict:
        digest = hashlib.sha256()
        for i, chunk in enumerate(chunks):
            digest.update(f"{',' if i else ''}{chunk['members']}".encode())
        return dict(zip(node_key, key_values), digest=digest.hexdigest())

    def hash_batches(batches: BatchIterator) -> BatchIterator:
        rows = (row for batch in batches for row in batch.to_pylist())
        node_groups = groupby(rows, lambda row: (row["conv_id"], row["depth"]))
        digests = (hash_node(*group) for group in node_groups)
        while output_rows := list(islice(digests, _DIGESTS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(output_rows)

    sorted_chunks = id_chunks.repartition(*node_key).sortWithinPartitions(
        *node_key, "stretch"
    )
    return sorted_chunks.mapInArrow(
        hash_batches, "conv_id long, depth long, digest string"
    )


def _index_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based position (``place``) and its conversation's ``n_turns``."""
    valid_turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("source_id"),
        F.col("turn").cast("long"),
        *(
            empty_if_null(F.col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ),
    )
    counts = {"place": position(), "n_turns": total(F.lit(1))}
    indexed = with_chunked_windows(
        valid_turns,
        ["source_id"],
        ["turn", "role", "text"],
        bands(valid_turns, "turn"),
        **counts,
    )
    return indexed.drop("turn")


def _build_branch_plans(
    indexed_turns: DataFrame, branches: DataFrame | None
) -> DataFrame:
    """Return each conversation's base, ``borrowed`` and ``skipped`` turn counts, and final length."""
    turn_counts = indexed_turns.filter("place = 0").selectExpr(
        "source_id AS conv_id", "n_turns"
    )
    if branches is None:
        branches = turn_counts.selectExpr(
            "conv_id", "conv_id AS base_id", "0 AS head_turns"
        )
    branch_expr = "struct(bigint(base_id) AS base_id, bigint(head_turns) AS head_turns)"
    deduped_branches = branches.groupBy("conv_id").agg(
        F.expr(f"min({branch_expr}) AS branch")
    )
    skipped = F.col("skipped")
    borrowed = F.least("skipped", F.zeroifnull("base_turns"))
    return (
        turn_counts.join(deduped_branches, "conv_id", "left")
        .selectExpr(
            *turn_counts.columns,
            "branch.base_id",
            "greatest(branch.head_turns, 0L) AS skipped",
        )
        .join(turn_counts.toDF("base_id", "base_turns"), "base_id", "left")
        .withColumn(
            "length", borrowed + F.greatest(F.col("n_turns") - skipped, F.lit(0))
        )
        .select("conv_id", "base_id", "skipped", borrowed.alias("borrowed"), "length")
    )


def _build_prefix_paths(
    indexed_turns: DataFrame,
    plans: DataFrame,
    monoid: FingerprintMonoid,
    stage: StageFn,
) -> DataFrame:
    """Return every conversation prefix after branching, with its ``node``, ``parent`` and last turn."""
    fingerprints = stage(_compute_prefix_fingerprints(indexed_turns, plans, monoid))
    bases = plans.withColumn("source_id", F.col("base_id"))
    roots = plans.select("conv_id", "length", monoid.empty().alias("node"))
    heads = (
        bases.filter("borrowed > 0")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("borrowed") - 1)))
        .join(fingerprints, _TURN_KEY)
        .withColumnsRenamed({"head_before": "parent", "head_through": "node"})
    )
    full_heads = (
        bases.withColumn("place", F.col("borrowed") - 1)
        .join(fingerprints, _TURN_KEY, "left")
        .select(
            "conv_id",
            "length",
            F.coalesce("head_through", monoid.empty()).alias("head"),
        )
    )
    suffixes = (
        fingerprints.filter("own_through.length > 0")
        .join(full_heads.withColumn("source_id", F.col("conv_id")), "source_id")
        .withColumn("parent", monoid.product(F.col("head"), F.col("own_before")))
        .withColumn("node", monoid.product(F.col("head"), F.col("own_through")))
    )
    columns = [*roots.columns, "parent", *_TURN_KEY, "bytes"]
    prefixes = (
        heads.select(*columns).union(suffixes.select(*columns)).unionByName(roots, True)
    )
    return prefixes.withColumn("is_end", F.col("node.length") == F.col("length")).drop(
        "length"
    )


def _compute_prefix_fingerprints(
    indexed_turns: DataFrame, plans: DataFrame, monoid: FingerprintMonoid
) -> DataFrame:
    """Compute exclusive and inclusive prefix fingerprints for each turn. ``head`` fingerprints cover
    all of a conversation's turns, for use by its branches; ``own`` ones omit its skipped turns.
    """
    skip_counts = plans.selectExpr("conv_id AS source_id", "skipped")
    content_hash = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    hashed = indexed_turns.select(
        *_TURN_KEY, content_hash.alias("content"), F.expr("octet_length(text) AS bytes")
    )
    positions = {"head": F.col("place"), "own": F.col("place") - F.col("skipped")}
    terms = {
        f"{part}_{lane}": F.when(pos >= 0, term).otherwise(0)
        for part, pos in positions.items()
        for lane, term in zip(monoid.lanes, monoid.terms(F.col("content"), pos))
    }
    with_terms = (
        hashed.join(skip_counts, "source_id").withColumns(terms).drop("content")
    )
    prefix_sums = {f"{name}_earlier": sum_before(F.col(name)) for name in terms}
    with_sums = with_chunked_windows(
        with_terms,
        ["source_id"],
        ["place"],
        _chunk_id(with_terms, "place"),
        **prefix_sums,
    )

    fingerprint_cols = []
    for part, pos in positions.items():
        exclusive_sums = [F.col(f"{part}_{lane}_earlier") for lane in monoid.lanes]
        inclusive_sums = [
            lane_sum + F.col(f"{part}_{lane}")
            for lane_sum, lane in zip(exclusive_sums, monoid.lanes)
        ]
        fingerprint_cols.append(
            monoid.of_sums(pos, exclusive_sums).alias(f"{part}_before")
        )
        fingerprint_cols.append(
            monoid.of_sums(pos + 1, inclusive_sums).alias(f"{part}_through")
        )
    return with_sums.select(*_TURN_KEY, "bytes", *fingerprint_cols)


def _group_prefixes(paths: DataFrame) -> DataFrame:
    turn_key = F.struct(*_TURN_KEY)
    return paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_end").alias("is_leaf"),
        F.zeroifnull(F.max("bytes")).alias("bytes"),
        F.min("parent").alias("parent"),
        F.min(turn_key).alias("turn"),
        (F.min("parent") != F.max("parent")).alias("has_two_parents"),
        (F.min(turn_key) != F.max(turn_key)).alias("has_two_turns"),
    )


def _is_collision_free(
    groups: DataFrame, paths: DataFrame, indexed_turns: DataFrame
) -> bool:
    """Check that all prefixes in each group have the same parent and identical last turns.

    If so, they are equal by induction on depth. Groups that reference a single stored turn skip
    the content comparison, and each stored turn is referenced by at most two groups.
    """
    # Don't follow the first join directly with a step keyed by node, or Spark can't split its skewed partitions.
    turn_refs = paths.select("node", *_TURN_KEY).distinct()
    content = F.struct("role", "text")
    content_checks = (
        turn_refs.join(groups.filter("has_two_turns"), "node", "left_semi")
        .join(indexed_turns, _TURN_KEY)
        .groupBy("node")
        .agg((F.min(content) != F.max(content)).alias("differs"))
    )
    collision_flags = content_checks.select("differs").union(
        groups.select("has_two_parents")
    )
    return not collision_flags.filter("differs").count()


def _build_nodes(groups: DataFrame, paths: DataFrame) -> DataFrame:
    """Build the node table with subtree totals. Each node is counted once, on the path of its lowest
    conv_id, so totals are summed along each path and then across the conversations sharing a node.
    """
    node_metrics = groups.selectExpr(
        "conv_id", "-node.length AS height", "is_leaf", "(n_convs - 1) * bytes AS saves"
    )
    prefixes = paths.selectExpr("conv_id", "-node.length AS height", "node")
    prefixes = prefixes.join(node_metrics, ["conv_id", "height"], "left")
    descendant_sums = {
        "leaves": sum_before(F.col("is_leaf")),
        "saved": sum_before(F.col("saves")),
    }
    path_totals = with_chunked_windows(
        prefixes,
        ["conv_id"],
        ["height"],
        _chunk_id(prefixes, "height"),
        **descendant_sums,
    )
    children = groups.selectExpr("parent AS node", "1L AS children")
    node_totals = (
        path_totals.select("node", *descendant_sums)
        .unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in [*descendant_sums, "children"]
            )
        )
    )
    parents = groups.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return (
        groups.join(parents, "parent", "left")
        .join(node_totals, "node")
        .selectExpr(
            "conv_id",
            "node.length AS depth",
            "parent_conv_id",
            "n_convs",
            "children AS n_children",
            "leaves + int(is_leaf) AS n_leaves",
            "saved + (n_convs - 1) * bytes AS saved_bytes",
            "turn.*",
        )
    )


def _build_endings(groups: DataFrame, paths: DataFrame) -> DataFrame:
    endings = (
        paths.filter("is_end")
        .selectExpr("conv_id AS member", "node")
        .join(groups, "node")
    )
    return checkpoint(endings.selectExpr("member", "conv_id", "node.length AS depth"))


def _chunk_id(df: DataFrame, index_col: str) -> Column:
    return F.expr(f"{index_col} div {get_values_per_band(df.sparkSession)}")
