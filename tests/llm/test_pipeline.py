import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    build_rows_with_edge_cases,
)


@pytest.fixture
def folder(spark, tmp_path):
    """Write 30 clean and 10 low-quality synthetic documents, plus one case per downstream stage."""
    rng = random.Random(14)
    benchmark_item = generate_text(rng, 20)
    footer = generate_text(rng, 60)
    essay = generate_text(rng, 400)
    texts = [generate_text(rng, 60) for _ in range(30)]
    texts += [generate_text(rng, 60).upper().replace(" ", "!! ") for _ in range(10)]
    texts += [
        f"{generate_text(rng, 60)}\n{footer}",
        f"{generate_text(rng, 60)}\n{apply_random_edits(rng, footer, 1)}",
        texts[1],
        essay,
        essay.replace(" ", "  "),
        f"{generate_text(rng, 60)} {benchmark_item}",
    ]
    # A multiline near-duplicate that line deduplication would reduce to its one unique line.
    multiline_text = "\n".join(generate_text(rng, 60) for _ in range(150))
    near_duplicates = [
        (100, multiline_text),
        (101, f"{multiline_text}\n{generate_text(rng, 8)}"),
    ]
    rows = build_rows_with_edge_cases(texts) + near_duplicates
    tables = {
        "documents": documents(spark, rows).withColumn("n_chars", F.lit(0)),
        "labels": spark.range(40).selectExpr("id AS doc_id", "int(id < 30) AS quality"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = set(range(46))
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        texts = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(30, 40)), {42}, {44}, {45}, set()]
    assert [texts[doc_id][0].count("\n") for doc_id in (40, 41)] == [1, 0]
    assert all(n_chars == len(text) for text, n_chars in texts.values() if text)


def test_pipeline_drops_entire_multiline_near_duplicate(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.keep_good_documents(spark, docs_df, folder)
        .filter("doc_id = 101")
        .count()
    )
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids & {*range(46), 100, 101} == {*range(30), 40, 41, 43, 100}


def test_empty_corpus_produces_no_sequences(spark, folder):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(100 * (name != "documents")).write.parquet(
            f"{folder}/empty/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, f"{folder}/empty").collect() == []
