import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidtrail.llm import packing
from tests.llm.corpus import documents, generate_text, build_rows_with_edge_cases


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_list_based_reference(lengths, max_open_bins):
    bins, free_capacities = packing.OpenBins(20, max_open_bins), []
    for length in lengths:
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if capacity < 20:
            free_capacities.remove(capacity)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [capacity - length] * (capacity > length)
        assert bins.place(length)[1] == 20 - capacity
        assert len(free_capacities) <= max_open_bins


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError):
        packing.OpenBins(20, 2).place(21)


def test_stream_count_scales_with_total_text_size(spark):
    def estimate_streams(texts):
        return packing.estimate_stream_count(
            documents(spark, list(enumerate(texts))), 1_000
        )

    assert (
        estimate_streams(["x" * 39_996]) == estimate_streams(["é" * 18] * 1_000) == 10
    )
    assert estimate_streams([None, ""] * 1_001) == 3 and estimate_streams([]) == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_exactly_the_input_tokens(spark, name):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(1, 200)) for _ in range(300)]
    texts += ["a ~ b~ c., d.. it's. 's, e,f. É. J\u030c,", "~"]
    texts += ["It's <|endoftext|>x ΟΔΟΣ e\u0301 \u0301\u2003İ\x85 12", "a " * 255]
    rows = build_rows_with_edge_cases(texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 256):
            expected[doc_id, start // 256, start, *token_ids[start : start + 256]] += 1

    pieces_df = packing.tokenize_into_pieces(documents(spark, rows), path, 256)
    packed_df = packing.pack_pieces(pieces_df, streams=2, capacity=256, open_bins=32)
    packed_rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    actual = Counter(
        (r.doc_id, r.piece, r.start, *np.frombuffer(r.ids, "<u4")) for r in packed_rows
    )
    assert actual == expected

    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert (4 * row.offset, 4 * row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) < 1.03 * sum(row.length for row in packed_rows) / 256
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 7 % 64 AS length"
    )
    shuffled_df = (
        pieces_df.orderBy("length").repartition(5).selectExpr("*", "'stale' AS offset")
    )
    assert sorted(packing.pack_pieces(pieces_df, 3, 64).collect()) == sorted(
        packing.pack_pieces(shuffled_df, 3, 64).collect()
    )
