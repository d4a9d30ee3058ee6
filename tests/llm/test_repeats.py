"""Test word- and byte-level substring deduplication against a brute-force sliding window scan."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm.anchors import winnow
from bidtrail.llm.buffers import as_bytes, as_words
from bidtrail.llm.deep_shallow import compute_suffix_ranks
from bidtrail.llm.substrings import remove_repeated_passages
from bidtrail.llm.suffixes import remove_repeated_bytes
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    apply_random_edits,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


def build_repetitive_rows():
    rng = random.Random(6)
    passage = generate_text(rng, 70)
    phrase = generate_text(rng, 24)
    intra_doc_repeat = generate_text(rng, 36)
    texts = [
        passage,
        passage,
        "la " * 300,
        "ab cd ef " * 40,
        "z" * 500,
        f"{intra_doc_repeat} x\n{intra_doc_repeat}\n",
    ]
    texts += [
        f"{generate_text(rng, n)}\n{passage} {generate_text(rng, 40 - n)}"
        for n in range(0, 40, 3)
    ]
    texts += [
        f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}" for _ in range(15)
    ]
    texts += [apply_random_edits(rng, passage, n % 3) for n in range(20)]
    texts += [" ".join(passage.split()[5 : 5 + n]) for n in (34, 35)]
    texts += [passage.replace(" ", " \t"), passage[:60], passage[60:]]
    texts += ["é" * 80 + "x", "ê" + "é" * 80]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    return build_rows_with_edge_cases(
        [*texts, f"{generate_text(rng, 33_000)} {passage}"]
    )


def find_removed_positions(units_by_id, window_size, spare_first):
    occurrences_by_window = defaultdict(list)
    for doc_id, units in units_by_id.items():
        for pos in range(len(units) - window_size + 1):
            occurrences_by_window[units[pos : pos + window_size]].append((doc_id, pos))
    removed = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for doc_id, pos in occurrences[spare_first:] if len(occurrences) > 1 else []:
            removed[doc_id].update(range(pos, pos + window_size))
    return removed


def positions_to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


@pytest.mark.parametrize("options", [(35, 8, 2_000), (35, 8, 2), (9, 2, 30)])
def test_passage_dedup_matches_brute_force(spark, no_broadcasts, options):
    rows = build_repetitive_rows()
    words_by_doc = {
        doc_id: tuple(split_words(text))
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    removed = find_removed_positions(words_by_doc, options[0], spare_first=False)
    actual = remove_repeated_passages(documents(spark, rows), *options).collect()
    assert sorted(row.doc_id for row in actual) == list(words_by_doc)
    for doc_id, n_words, spans, text in actual:
        assert (n_words, spans) == (
            len(words_by_doc[doc_id]),
            positions_to_spans(removed[doc_id]),
        )
        expected_words = [
            word
            for n, word in enumerate(words_by_doc[doc_id])
            if n not in removed[doc_id]
        ]
        assert split_words(text) == expected_words
        assert spans or text == deduplicate_by_id(rows)[doc_id]


@pytest.mark.parametrize("options", [(100, 32, 2_000), (100, 32, 2), (7, 3, 30)])
def test_byte_dedup_matches_brute_force(spark, options):
    rows = build_repetitive_rows()
    bytes_by_doc = {
        doc_id: text.encode() for doc_id, text in deduplicate_by_id(rows).items()
    }
    removed = find_removed_positions(bytes_by_doc, options[0], spare_first=True)
    actual = remove_repeated_bytes(documents(spark, rows), *options).collect()
    assert sorted(row.doc_id for row in actual) == list(bytes_by_doc)
    for doc_id, n_bytes, spans, retained_bytes, text in actual:
        assert (n_bytes, spans) == (
            len(bytes_by_doc[doc_id]),
            positions_to_spans(removed[doc_id]),
        )
        assert retained_bytes == bytes(
            b for n, b in enumerate(bytes_by_doc[doc_id]) if n not in removed[doc_id]
        )
        assert text == retained_bytes.decode(errors="replace")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a" * 17, b"ab" * 9, b"\x80z"]), min_size=50
    ),
    st.sampled_from([3, 8, 24, 45]),
    st.sampled_from([0, 8, 24]),
)
def test_deep_shallow_suffix_ranks_match_builtin_sort(chunks, depth, shallow_depth):
    data = b"".join(chunks)
    starts = np.arange(len(data) - depth + 1)
    keys = [(pos // 150, data[pos : pos + depth]) for pos in starts]
    ranks = compute_suffix_ranks(
        np.frombuffer(data, np.uint8), starts, starts // 150, depth, shallow_depth
    )
    assert list(ranks) == list(map(sorted(keys).index, keys))


@given(
    st.lists(st.none() | st.text("ab \n", max_size=40), min_size=1), st.integers(1, 6)
)
def test_winnow_covers_each_window_once_with_consistent_anchors(texts, ngram_size):
    units = as_bytes(pa.array(texts, pa.string()))
    anchors, seen = {}, []
    for doc, anchor, anchor_pos, start, end in zip(*winnow(units, 6, ngram_size)):
        for pos in range(start, end):
            seen.append((doc, pos - units.bounds[doc]))
            anchor_and_offset = anchor, anchor_pos - pos
            assert (
                anchors.setdefault(
                    units.data[pos : pos + 6].tobytes(), anchor_and_offset
                )
                == anchor_and_offset
            )
    assert seen == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text or "") - 5)
    ]


@given(st.lists(st.none() | st.text("aé \t\r\x0b\x1c\u00a0")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    units = as_words(pa.array(["unread", *texts], pa.string())[1:])
    offsets = units.edges[units.bounds]
    actual = [
        units.data[start:end].tobytes().decode()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        "".join(word + " " for word in split_words(text)) for text in texts
    ]
