import random
from functools import cache
from itertools import combinations

import pytest

from bidtrail.llm.frames import working_tables
from bidtrail.llm.lines import dedup_lines
from bidtrail.llm.minhash import (
    SKETCH_COLUMNS,
    SimilarityConfig,
    compute_signatures,
    compute_sketches,
    verified,
)
from bidtrail.llm.union_find import union_find
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


@cache
def shingles(line, size):
    return {line[pos : pos + size] for pos in range(max(len(line) - size + 1, 1))}


def jaccard_similarity(left, right, size=8):
    intersection_size = len(shingles(left, size) & shingles(right, size))
    return intersection_size / (
        len(shingles(left, size)) + len(shingles(right, size)) - intersection_size
    )


def compute_lsh_buckets(spark, lines):
    distinct_lines = sorted(set(lines))
    with working_tables(spark) as stage:
        signatures = compute_signatures(
            documents(spark, enumerate(distinct_lines)), SimilarityConfig(), stage
        ).collect()
    return {distinct_lines[row.doc_id]: set(row.buckets) for row in signatures}


def test_dedup_matches_exhaustive_verification_within_buckets(spark, no_broadcasts):
    rng = random.Random(8)
    base_line = generate_text(rng, 40)
    edit_chain = [generate_text(rng, 60)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    rng.shuffle(edit_chain)
    texts = [
        f"{generate_text(rng, 12)}\n{apply_random_edits(rng, base_line, n % 5)}\n\n \nok"
        for n in range(350)
    ]
    texts += [
        *edit_chain,
        "la " * 9,
        "la " * 4_000,
        "😀" * 9 + "\n" + "😀" * 30,
        "ok\nok!\nok\r",
    ]
    rows = build_rows_with_edge_cases(texts)
    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in deduplicate_by_id(rows).items()
    }
    lines = {
        (d, n): line
        for d in lines_by_doc
        for n, line in enumerate(lines_by_doc[d])
        if split_words(line)
    }

    buckets = compute_lsh_buckets(spark, lines.values())
    roots = find_connected_components(
        lines,
        [
            (key_a, key_b)
            for (key_a, a), (key_b, b) in combinations(lines.items(), 2)
            if buckets[a] & buckets[b] and jaccard_similarity(a, b) >= 0.8
        ],
    )
    actual = {row.doc_id: row for row in dedup_lines(documents(spark, rows)).collect()}
    assert actual.keys() == lines_by_doc.keys()
    for doc_id, doc_lines in lines_by_doc.items():
        removed = [
            n
            for n in range(len(doc_lines))
            if roots.get((doc_id, n), (doc_id, n)) != (doc_id, n)
        ]
        assert actual[doc_id].removed == removed
        assert actual[doc_id].n_lines == len(doc_lines) * (doc_lines != [""])
        expected_text = "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed
        )
        assert (actual[doc_id].text or "") == expected_text
    assert actual[texts.index("la " * 4_000)].removed == [0]
    assert actual[len(texts)].text is None


def generate_near_duplicates(size):
    """Generate near-duplicates of one line, many just above or below the similarity threshold."""
    rng = random.Random(13)
    base_line = generate_text(rng, 60)
    return [apply_random_edits(rng, base_line, 1 + n % 3) for n in range(size)]


def test_verified_pair_count_scales_subquadratically_with_near_duplicates(
    spark, monkeypatch
):
    def count_and_verify(pairs_df, *args):
        pair_counts[-1] += pairs_df.count()
        return verified(pairs_df, *args)

    pair_counts, retained_ids = [], []
    monkeypatch.setattr("bidtrail.llm.minhash.verified", count_and_verify)
    for size in (1_000, 8_000):
        pair_counts.append(0)
        result_df = dedup_lines(
            documents(spark, enumerate(generate_near_duplicates(size)))
        )
        retained_ids.append(
            {row.doc_id for row in result_df.filter("size(removed) = 0").collect()}
        )
    print(f"verified pairs: {pair_counts}")
    assert pair_counts[1] < 12 * pair_counts[0]

    lines = generate_near_duplicates(1_000)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(1_000), 2)
        if jaccard_similarity(lines[a], lines[b]) >= 0.8
    ]
    roots = set(find_connected_components(range(1_000), similar_pairs).values())
    assert roots <= retained_ids[0] and 1_000 - len(retained_ids[0]) >= 0.98 * (
        1_000 - len(roots)
    )


def test_lsh_banding_has_high_recall_at_threshold(spark):
    rng = random.Random(9)
    originals = [
        generate_text(rng, length) for length in (15, 25, 60, 300) for _ in range(400)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, max(1, len(line) // 105)))
        for line in originals
    ]
    pairs += [(line[:22], line[:25]) for line in originals[:400]]
    pairs = [pair for pair in pairs if 0.8 <= jaccard_similarity(*pair) < 0.85]
    buckets = compute_lsh_buckets(spark, [line for pair in pairs for line in pair])
    recall = sum(bool(buckets[a] & buckets[b]) for a, b in pairs) / len(pairs)
    print(f"recall {recall:.4f} of {len(pairs)} pairs")
    assert len(pairs) > 500 and recall >= 0.97


def generate_mixed_alphabet_lines():
    """Generate repetitive lines with zero, one or many characters outside Latin-1."""
    rng, lines = random.Random(11), []
    for alphabet in ("ab😀é", "a\x00ÿé"):
        base_line = "".join(rng.choices(alphabet, k=40))
        lines += [
            base_line[:end] * repeats
            for end in (8, *range(20, 41, 2))
            for repeats in (1, 2, 3)
        ]
        lines += [base_line + suffix for suffix in "?ĀāЖ\r"]
    return lines


@pytest.mark.parametrize("size", [5, 8])
def test_verification_is_exact_in_any_alphabet(spark, size):
    lines = generate_mixed_alphabet_lines()
    pairs = list(combinations(range(len(lines)), 2))
    lines_df = spark.createDataFrame(list(enumerate(lines)), "place long, line string")
    with working_tables(spark) as stage:
        candidates_df = spark.createDataFrame(pairs, "one long, other long")
        actual = verified(
            candidates_df, lines_df, SimilarityConfig(shingle=size), stage
        ).collect()
    assert sorted(actual) == [
        (a, b) for a, b in pairs if jaccard_similarity(lines[a], lines[b], size) >= 0.8
    ]


def test_sketch_hamming_distance_is_bounded_by_shingle_difference(spark):
    lines = generate_mixed_alphabet_lines()
    rows = [((doc_id, 0), line) for doc_id, line in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "place struct<doc_id: long, line_no: int>, line string"
    )
    with working_tables(spark) as stage:
        sketches = compute_sketches(lines_df, SimilarityConfig(), stage).collect()
    sketched_lines = [(shingles(lines[row.place.doc_id], 8), row) for row in sketches]
    assert len(sketches) == len(lines) and all(
        row.size == len(shingle_set) for shingle_set, row in sketched_lines
    )
    for (shingles_a, a), (shingles_b, b) in combinations(sketched_lines, 2):
        hamming_distance = sum(
            ((a[column] ^ b[column]) % 2**64).bit_count() for column in SKETCH_COLUMNS
        )
        assert hamming_distance <= len(shingles_a ^ shingles_b)


def test_lsh_banding_finds_emoji_near_duplicates(spark):
    rng = random.Random(12)
    emoji = [chr(code) for code in range(0x1F600, 0x1F640)]
    originals = ["".join(rng.choices(emoji, k=90)) for _ in range(300)]
    pairs = [(line, f"{line[:45]}🚀{line[46:]}") for line in originals]
    assert all(0.8 <= jaccard_similarity(*pair) < 0.85 for pair in pairs)
    buckets = compute_lsh_buckets(spark, [line for pair in pairs for line in pair])
    assert sum(bool(buckets[a] & buckets[b]) for a, b in pairs) >= 0.97 * len(pairs)


def test_union_find_uses_minimum_node_as_component_root(spark):
    rng = random.Random(10)
    path = rng.sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(150, 200)),
        (300, 301),
        (301, 300),
    ]
    with working_tables(spark) as stage:
        actual = union_find(
            spark.createDataFrame(edges, "one long, other long"), stage
        ).collect()
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
