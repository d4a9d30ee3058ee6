import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from bidtrail.llm import queries
from bidtrail.llm.collocations import mine_collocations, score_phrases
from bidtrail.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from bidtrail.llm.ngram_counts import count_ngrams
from tests.helpers import read_parquet_rows
from tests.llm.corpus import documents, lowercase_ascii, build_rows_with_edge_cases


def counted(rows, max_words):
    """Count word n-grams per language. The empty tuple holds the total word count."""
    counts = defaultdict(Counter)
    for _, text, lang in ((*row, None)[:3] for row in rows):
        for segment in re.split("[.,;:!?\n\x0b\x0c\r]", lowercase_ascii(text)):
            words = re.findall("[^ \t]+", segment)
            counts["und" if lang is None else lang].update(
                tuple(words[pos : pos + size])
                for pos in range(len(words))
                for size in range(min(max_words, len(words) - pos) + 1)
            )
    return counts


def compute_expected_collocations(rows, max_words=3, min_count=10, top_k=2000):
    collocations = []
    for lang, freq in counted(rows, max_words).items():
        candidates = {
            ngram for ngram in freq if len(ngram) > 1 and freq[ngram] >= min_count
        }
        fragments = {
            ngram[start:end]
            for ngram in candidates
            for end in range(len(ngram) + 1)
            for start in range(end)
            if end - start < len(ngram)
            and 100 * freq[ngram] >= 50 * freq[ngram[start:end]]
        }
        scored = []
        for ngram in candidates - fragments:
            count, part_counts = freq[ngram], [
                (freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            ]
            score, k = min(
                (10**6 * count * count // (x * y), k)
                for k, (x, y) in enumerate(part_counts)
            )
            scored.append((-score, -count, " ".join(ngram).encode(), *part_counts[k]))
        for rank, (score, count, phrase, *part_counts) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            collocations.append(
                (lang, rank, phrase.decode(), -count, *part_counts, freq[()], -score)
            )
    return sorted(collocations)


def build_dense_rows():
    rng = random.Random(4)
    parts = [
        *"ab ÉéA\t\t   ",
        *".,;:!?\n\x0b\x0c\r",
        "\x00",
        "�",
        "😀",
        " new york city ",
    ]
    langs = ["en", "de", None, "und", "", "a\nb "]
    rows = [
        (n, "".join(rng.choices(parts, k=300)), rng.choice(langs))
        for n in range(100, 220)
    ]
    rows += [
        (300, "la " * 2_000, "en"),
        (301, "just once", "rare"),
        (302, "?!", "wordless"),
    ]
    rows += [(303, "😀 x. � y. " * 10 + "p q r. " * 9 + "p q", "tied")]
    return rows + build_rows_with_edge_cases(["Two words"])


@search(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=5),
)
def test_extend_counts_all_ngrams_in_any_direction(symbols, directions):
    index = BidirectionalIndex(np.array([*symbols, 0], np.int32), len(directions) + 1)
    ngrams = next(index.levels())
    for direction in directions:
        ngrams = index.extend(ngrams, direction)
    windows = zip(*(symbols[shift:] for shift in range(index.depth)))
    expected = Counter(window for window in windows if 0 not in window)
    assert sorted(zip(map(tuple, ngrams.words.T), ngrams.counts)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "shape", [{}, {"shard_bytes": 6_000, "fan_out": 4}], ids=["flat", "deep"]
)
def test_ngram_counts_are_exact_regardless_of_sharding(spark, shape):
    rows = build_dense_rows()
    actual = count_ngrams(
        documents(spark, rows), max_words=4, min_count=2, **shape
    ).collect()
    assert sorted(actual) == sorted(
        (lang, " ".join(ngram), count)
        for lang, counts in counted(rows, 4).items()
        for ngram, count in counts.items()
        if count >= 2
    )


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (4, 3, 25)])
def test_collocations_match_brute_force(spark, no_broadcasts, longest, least, top):
    rows = build_dense_rows()
    result_df = mine_collocations(documents(spark, rows), longest, least, top=top)
    columns = [
        "lang",
        "rank",
        "phrase",
        "count",
        "first_part",
        "last_part",
        "words",
        "score",
    ]
    assert sorted(
        result_df.select(*columns).collect()
    ) == compute_expected_collocations(rows, longest, least, top)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    counts = {"a": 10**15 + 1, "b": 10**15, "a b": 10**15}
    counts_df = spark.createDataFrame([("en", *row) for row in counts.items()])
    [row] = score_phrases(counts_df.toDF("lang", "phrase", "count"), 50).collect()
    assert row.score == 999_999


def test_collocations_match_brute_force_on_sample_data(spark, sample_folder):
    rows = [
        (d["doc_id"], d["text"], d["lang"])
        for d in read_parquet_rows(sample_folder, "documents")
    ]
    assert sorted(
        queries.phrase_collocations(spark, sample_folder).collect()
    ) == compute_expected_collocations(rows)
