import random
import re
from collections import Counter

from bidtrail.llm.decontamination import find_contamination
from bidtrail.llm.postings import find_phrases, write_index
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    lowercase_ascii,
    generate_text,
    build_rows_with_edge_cases,
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_exact_matches(text, items, window_size):
    words = extract_terms(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window_size, len(item := extract_terms(item)))
        windows = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1) if size
        }
        for pos in range(len(words) - size + 1):
            if tuple(words[pos : pos + size]) in windows:
                hits.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hits),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_fuzzy_matches(words, items, window_size, term_counts):
    hits, matched_ids = set(), set()
    for item_id, item in items:
        for phrase in (
            item[pos : pos + window_size]
            for pos in range(max(len(item) - window_size + 1, 1))
        ):
            rarest_offset = min(
                range(len(phrase)), key=lambda pos: term_counts[phrase[pos]]
            )
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(words)
                if word == phrase[rarest_offset]
            ):
                aligned_terms = enumerate(phrase, start)
                if all(
                    term in words[max(pos - 1, 0) : max(pos + 2, 0)]
                    for pos, term in aligned_terms
                ):
                    hits.update(
                        range(max(start, 0), min(start + len(phrase), len(words)))
                    )
                    matched_ids.add(str(item_id))
    return sorted(hits), sorted(matched_ids)


def test_index_search_matches_sliding_window_scan(spark, no_broadcasts):
    rng = random.Random(3)
    long_item = generate_text(rng, 30)
    short_item = generate_text(rng, 12)
    null_id_item = generate_text(rng, 10)
    items = [
        (2, long_item),
        (10, long_item),
        (2, long_item),
        (3, short_item),
        (None, null_id_item),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (6, "Zebra"),
        (7, "two, WORDS"),
        (8, "so so so"),
        (9, "ÉCLAIR day"),
        (11, "x " * 15),
    ]
    texts = [
        f"{generate_text(rng, 9)} {long_item.upper().replace('É', 'é').replace('Ñ', 'ñ')}",
        " ".join(long_item.split()[3:12]),
        "--".join(long_item.split()[3:13])
        + f" {generate_text(rng, 5)} {short_item} {short_item}",
        f"{generate_text(rng, 20_000)} {null_id_item}",
        "a zebra, two words and so so so so; éclair day",
        "x " * 9,
        "x " * 25,
    ]
    rows = build_rows_with_edge_cases(texts)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    report = find_contamination(documents(spark, rows), benchmark_df).collect()
    assert sorted(row[:4] for row in report) == [
        (doc_id, *find_exact_matches(text, items, 10))
        for doc_id, text in deduplicate_by_id(rows).items()
    ]
    assert all(
        (row.near_hits, row.near_item_ids) == (row.hits, row.item_ids) for row in report
    )


def test_single_search_distinguishes_exact_and_fuzzy_matches(spark):
    rng = random.Random(5)
    items = [(1, "p q r s t"), (2, "a b c d e a"), (3, "e e b")]
    variants = ["p q r s t", "p q x r s t", "p q s r t", "p q x x r s t", "q p r s t"]
    texts = variants + [
        " ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(60)
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark_df, window=5, slop=1
    )
    report = sorted(result_df.collect())
    term_counts = Counter(" ".join(texts).split())
    tokenized_items = [(item_id, item.split()) for item_id, item in items]
    assert report == [
        (
            n,
            *find_exact_matches(text, items, 5),
            *find_fuzzy_matches(text.split(), tokenized_items, 5, term_counts),
        )
        for n, text in enumerate(texts)
    ]
    matched_ids = [(row.item_ids, row.near_item_ids) for row in report[:4]]
    assert matched_ids == [(["1"], ["1"]), ([], ["1"]), ([], ["1"]), ([], [])]


def test_persisted_index_returns_exact_and_fuzzy_matches(spark, tmp_path):
    texts = [
        "a rare b c",
        "a rare x b c",
        "a rare x x b c",
        "c b a a b c b",
        "a rare b",
        None,
    ]
    index = write_index(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    phrases = [(1, ["a", "rare", "b", "c"]), (2, ["a", "absent"]), (3, []), (4, None)]
    phrases_df = spark.createDataFrame(phrases, "phrase_id long, terms array<string>")
    assert sorted(map(tuple, find_phrases(index, phrases_df, slop=1).collect())) == [
        (1, 0, 0, 0),
        (1, 1, 0, 1),
    ]
