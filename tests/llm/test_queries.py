"""Test the operators with production settings on sample and empty tables."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bidtrail.llm import queries
from tests.helpers import assert_same_rows, read_parquet_rows, run_duckdb_query
from tests.llm.test_repeats import find_removed_positions, positions_to_spans
from tests.llm.test_simhash import fingerprint

NATIVE_QUERIES = [
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.quality_rules,
]
OTHER_QUERIES = [
    queries.best_fit_packing,
    queries.quality_classifier,
    queries.simhash_near_dedup,
    queries.substring_dedup,
    queries.url_filters,
    queries.suffix_array_dedup,
    queries.phrase_collocations,
    queries.sentencepiece_round_trip,
]


@pytest.fixture(scope="module")
def quality(sample_folder):
    return {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(sample_folder, "labels")
    }


@pytest.fixture(scope="module")
def small_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_folder):
    return {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(small_folder, "documents")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_decontamination, queries.BENCHMARK_DECONTAMINATION_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.url_filters, queries.URL_FILTERS_SQL),
    ],
    ids=["decontamination", "substrings", "urls"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    assert_same_rows(query(spark, sample_folder), run_duckdb_query(sample_folder, sql))


def test_classifier_is_accurate_on_held_out_labels(spark, sample_folder, quality):
    predictions = queries.quality_classifier(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in quality]
    assert sum(row.predicted == quality[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_held_out_labels_do_not_affect_scores(spark, small_folder, tmp_path):
    labels = read_parquet_rows(small_folder, "labels")
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0]
    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_folder}/documents.parquet")
    original_df, flipped_df = (
        queries.quality_classifier(spark, str(f)) for f in (small_folder, tmp_path)
    )
    assert held_out and sorted(original_df.collect()) == sorted(flipped_df.collect())


def test_piece_checksums_match_token_ids(spark, small_folder, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    actual = queries.best_fit_packing(spark, small_folder).collect()
    assert {row.doc_id for row in actual} == texts.keys()
    for row in actual:
        token_ids = [
            *tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids,
            0,
        ]
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.start :][:2048], "<u4")
        )


def test_fingerprints_are_sixteen_hex_digits(spark, small_folder, texts):
    result_df = queries.simhash_near_dedup(spark, small_folder).select(
        "doc_id", "fingerprint"
    )
    assert dict(result_df.collect()) == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_suffix_array_dedup_reports_expected_counts_and_digests(
    spark, small_folder, texts
):
    bytes_by_doc = {doc_id: text.encode() for doc_id, text in texts.items()}
    removed_by_doc = find_removed_positions(
        dict(sorted(bytes_by_doc.items())), 100, spare_first=True
    )
    expected = []
    for doc_id, doc_bytes in bytes_by_doc.items():
        removed = removed_by_doc[doc_id]
        digest = hashlib.sha256(
            bytes(b for pos, b in enumerate(doc_bytes) if pos not in removed)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc_bytes),
                len(removed),
                len(positions_to_spans(removed)),
                digest,
            )
        )
    assert sorted(queries.suffix_array_dedup(spark, small_folder).collect()) == sorted(
        expected
    )


def test_rules_separate_high_and_low_quality_documents(spark, sample_folder, quality):
    results = (
        queries.quality_rules(spark, sample_folder).where("NOT base_failed").collect()
    )
    high_quality, low_quality = (
        [r.kept for r in results if quality.get(r.doc_id) == label] for label in (1, 0)
    )
    assert sum(high_quality) >= 0.98 * len(high_quality) and sum(
        low_quality
    ) <= 0.1 * len(low_quality)


@pytest.mark.parametrize("query", NATIVE_QUERIES + OTHER_QUERIES)
def test_empty_input_returns_no_rows_and_avoids_forbidden_plan_nodes(
    spark, sample_folder, tmp_path, query
):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    baseline_id = max(get_executed_plans(spark), default=-1)
    assert query(spark, str(tmp_path)).collect() == []

    plans = "".join(
        plan
        for execution_id, plan in get_executed_plans(spark, 80).items()
        if execution_id > baseline_id
    )
    forbidden_nodes = ["Cartesian", "NestedLoop"] + ["Python", "Arrow", "Pandas"] * (
        query in NATIVE_QUERIES
    )
    assert plans and not [node for node in forbidden_nodes if node in plans]


def get_executed_plans(spark, last_n=1) -> dict[int, str]:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    history = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(last_n)
    )
    executions = [history.apply(n) for n in range(history.size())]
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
    }
