import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from bidtrail.llm import simhash
from tests.llm import corpus


def fingerprint(text):
    words = corpus.split_words(corpus.lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, len(words[:1])))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return corpus.find_connected_components(fingerprints, edges)


@given(
    st.sets(st.frozensets(st.sampled_from([0, 1, 7, 30, 31, 62, 63])), min_size=1),
    st.integers(0, 4),
)
def test_trie_self_join_finds_exactly_the_pairs_within_hamming_distance(
    bit_sets, max_distance
):
    paths = sorted(sum(1 << bit for bit in bits) for bits in bit_sets)
    batches = simhash.trie_self_join(
        np.array(paths, np.uint64), np.array([0, len(paths)]), max_distance
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(paths)), 2)
        if (paths[a] ^ paths[b]).bit_count() <= max_distance
    ]


def test_fingerprints_and_groups_match_reference_implementation(spark):
    rng = random.Random(4)
    original = corpus.generate_text(rng, 900)
    texts = [
        original,
        *(corpus.apply_random_edits(rng, original, n % 4) for n in range(20)),
    ]
    rows = corpus.build_rows_with_edge_cases(
        [*texts, "Two words", "two\nWORDS", "a b c d", "É e"]
    )
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in corpus.deduplicate_by_id(rows).items()
    }
    actual = simhash.find_near_duplicate_groups(corpus.documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.fingerprint % 2**64) for row in actual) == sorted(
        fingerprints.items()
    )
    assert {row.doc_id: row.component_id for row in actual} == cluster_fingerprints(
        fingerprints, 2
    )


@pytest.mark.parametrize(("budget", "task_leaves"), [(0, 2), (2, 40)])
def test_splitting_oversized_subtrees_preserves_components(
    spark, no_broadcasts, budget, task_leaves
):
    rng, values = random.Random(5), [2**64 - 1]
    while len(values) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        values.append(rng.choice(values[:12]) ^ flip_mask)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed)), "doc_id long, fingerprint long"
    )
    actual = simhash.group_fingerprints(fingerprints_df, budget, task_leaves).collect()
    assert {r.doc_id: r.component_id for r in actual} == cluster_fingerprints(
        dict(enumerate(values)), budget
    )


def test_original_text_is_used_only_for_documents_derived_from_it(spark):
    originals_df = corpus.documents(spark, enumerate(["shared line\nown line"] * 3))
    docs_df = corpus.documents(
        spark, enumerate(["shared line", "own line", "other text", "no past"])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df, uncut=originals_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]
