import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bidtrail.llm import queries
from bidtrail.llm.buffers import BoundedCache
from bidtrail.llm.sentence_pieces import (
    Decoder,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from tests.helpers import get_executed_plan, read_parquet_rows
from tests.llm.corpus import documents, generate_text, build_rows_with_edge_cases

EDGE_CASE_FRAGMENTS = [
    *" ▁ae=-.*\r\n\x00é中😀�\U0010ffff",
    "    ",
    "in",
    "<s>",
    "<0x41>",
    "<unk>",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


def apply_bpe_merges(text, scores):
    parts = list(text)
    while merges := [
        (-scores[parts[i] + parts[i + 1]], i)
        for i in range(len(parts) - 1)
        if parts[i] + parts[i + 1] in scores
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@search(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(-3, 0), min_size=1
    ),
    st.text("ab?", max_size=40),
)
def test_backtracking_matches_reference_bpe_with_ties_and_unreachable_pieces(
    scores, text
):
    ids = {piece: token_id for token_id, piece in enumerate(scores)}
    assert Encoder(Vocabulary(ids, scores, [], [])).tokens(text) == apply_bpe_merges(
        text, scores
    )


def test_encoder_matches_sentencepiece_on_edge_cases_and_all_pieces(
    vocabulary, library
):
    rng = random.Random(1)
    alphabets = (
        rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 6)) for _ in range(5_000)
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for alphabet in alphabets
    ]
    texts += [
        *vocabulary.ids,
        *(" " * length + "a" for length in range(70)),
        "=" * 50_001,
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_decoder_matches_sentencepiece_on_random_ids(vocabulary, library):
    rng = random.Random(2)
    pool = [0, *library.encode("  a é 𝔸\U0010ffff the"), *vocabulary.byte_ids[::16]]
    sequences = [rng.choices(pool, k=rng.randrange(1, 7)) for _ in range(3_000)]
    sequences += [[1, *ids, 2] for ids in sequences[:300]]
    decoded = Decoder(vocabulary).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode(sequences)


def test_nulls_and_unknown_ids_are_skipped(spark, vocabulary, library):
    [token_id] = library.encode("the")
    rows = [(1, None), (2, []), (3, [None, token_id, -5, 10**6, token_id])]
    input_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    assert [row.text for row in decode_ids(input_df, vocabulary).collect()] == [
        "",
        "",
        "the the",
    ]


def test_encode_decode_round_trips_every_row(spark, vocabulary, library):
    rows = build_rows_with_edge_cases(
        [generate_text(random.Random(3), 200), "x" * 3_000_000]
    )
    actual = decode_ids(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_round_trip_query_matches_expected_digests(spark, sample_folder, library):
    def compute_digests(text):
        ids = library.encode(text or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    result_df = queries.sentencepiece_round_trip(spark, sample_folder)
    assert get_executed_plan(result_df).count("MapInArrow") == 2
    docs = read_parquet_rows(sample_folder, "documents")
    assert sorted(result_df.collect()) == sorted(
        (d["doc_id"], *compute_digests(d["text"])) for d in docs
    )


def test_load_vocabulary_rejects_model_that_normalises_text(model_file, monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, texts: original_encode(self, [*map(str.strip, texts)]),
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        load_vocabulary(model_file)


def test_full_cache_retains_entries_and_recomputes_misses():
    cache_misses = []

    def to_uppercase(keys):
        cache_misses.extend(keys.to_pylist())
        return pa.array([key.upper().encode() for key in keys.to_pylist()], pa.binary())

    cache = BoundedCache(to_uppercase, max_bytes=60)
    for keys in (["a", "b", "a"], ["b", "c" * 99], ["c" * 99, "a"], []):
        assert cache(pa.array(keys, pa.string())).to_pylist() == [
            k.upper().encode() for k in keys
        ]
    assert cache_misses == ["a", "b", "c" * 99, "c" * 99]
