"""Test the prefix trie against fully reconstructed conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from bidtrail.llm.monoid import FingerprintMonoid
from bidtrail.llm.prefix_trie import build_prefix_trie
from bidtrail.llm.queries import prefix_trie_report
from bidtrail.operators.sequences import BAND_SETTING
from bidtrail.session import settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRANCHES_SCHEMA = "conv_id long, base_id long, head_turns int"


def compute_expected_trie_report(rows, branches):
    """Return the expected report rows. ``branches`` maps a branched conv_id to (base_id, head_turns)."""
    raw_turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            raw_turns[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    turns_by_conv = {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in raw_turns.items()
    }
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(turns_by_conv):
        base_id, head_turns = branches.get(conv_id, (None, 0))
        path = (
            *turns_by_conv.get(base_id, [])[:head_turns],
            *turns_by_conv[conv_id][head_turns:],
        )
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update({path[: depth + 1]} - {path[:depth]})

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return sorted(
        (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in get_subtree(node)
                if prefix
            ),
            hashlib.sha256(",".join(terminal_ids[node]).encode()).hexdigest(),
        )
        for node in members
    )


def test_trie_nodes_match_reconstructed_conversations(spark, no_broadcasts):
    rng = random.Random(5)
    conv_ids = [-(2**63), 2**63 - 1, *range(-30_000, 90_000, 1_000)]
    turns = [
        ("user", "hi"),
        ("assistant", "hé😀"),
        (None, ""),
        ("", None),
        ("use", "rhi"),
    ]
    rows = [
        (conv_id, rng.choice([turn] * 5 + [None, 0]), *rng.choice(turns))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (conv_id, turn, "user", str(turn % 3))
        for conv_id in (1, 2)
        for turn in range(300)
    ]
    rows += [*rows[:9], (None, 0, "user", "hi"), (3, 0, "user", "long " * 300_000)]
    branches = {
        c: (rng.choice([*conv_ids[:9], c, 77, None]), rng.randrange(7))
        for c in conv_ids[::2]
    }
    branches |= {2: (1, 270), 1_000: (1, 280), 3_000: (3, 1), 78: (1, 2)}

    conflicting_columns = {
        name: F.lit("extra") for name in ("node", "place", "length", "chunk", "bytes")
    }
    branch_rows = [(conv_id, *branch) for conv_id, branch in branches.items()]
    branch_rows += [(2, 1, 271), (1, 2, -4), (3, 1, None), (None, 1, 1)]
    input_dfs = spark.createDataFrame(rows, TURNS_SCHEMA), spark.createDataFrame(
        branch_rows, BRANCHES_SCHEMA
    )
    with settings(spark, {BAND_SETTING: "40"}):
        actual = prefix_trie_report(
            *(df.withColumns(conflicting_columns) for df in input_dfs)
        ).collect()
    assert sorted(actual) == compute_expected_trie_report(rows, branches)


def test_fingerprint_product_equals_fingerprint_of_concatenation(spark):
    monoid = FingerprintMonoid(seed=7)
    position = F.col("id")

    def compute_fingerprint(start, end):
        elements_df = spark.range(start, end)
        sums = map(F.sum, monoid.terms(position.cast("string"), position - start))
        return elements_df.agg(monoid.of_sums(F.count("*"), list(sums))).scalar()

    head, tail, whole = (
        compute_fingerprint(0, 70_000),
        compute_fingerprint(70_000, 70_300),
        compute_fingerprint(0, 70_300),
    )
    fingerprints_df = spark.range(1).select(
        head.alias("head"), tail.alias("tail"), whole.alias("whole")
    )
    head, tail, whole = map(F.col, fingerprints_df.columns)
    operand_pairs = [
        (head, tail),
        (monoid.empty(), whole),
        (whole, monoid.empty()),
        (tail, head),
    ]
    matches = fingerprints_df.select(
        *(monoid.product(*pair) == whole for pair in operand_pairs)
    ).first()
    assert matches == (True, True, True, False)


def test_fingerprint_collision_retries_with_next_monoid(spark, caplog):
    turns_df = spark.createDataFrame(
        [(n, 0, "user", f"text {n % 8}") for n in range(20)], TURNS_SCHEMA
    )
    nodes_df = build_prefix_trie(
        turns_df, monoids=[FingerprintMonoid(primes=[3]), FingerprintMonoid()]
    ).nodes
    assert nodes_df.count() == 9 and caplog.text.count("collided") == 1


def test_empty_input_produces_no_root_node(spark):
    assert prefix_trie_report(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
