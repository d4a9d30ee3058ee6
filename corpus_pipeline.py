"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Results are
materialized as Parquet between stages, so losing an executor only recomputes part of one stage.
Every stage except the last preserves its input columns.

Null text is treated as empty for scoring, comparison and packing. From the second stage on, rows
with a null doc_id are dropped and rows sharing a doc_id count as one document. Empty input produces
empty output. Texts of any length are processed in full; only packing splits them. Deduplication
keeps the lowest doc_id. Extra columns of any name pass through unchanged until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.decontamination import drop_contaminated
from bidtrail.llm.frames import working_tables
from bidtrail.llm.lines import drop_duplicate_lines
from bidtrail.llm.packing import pack_pieces, estimate_stream_count
from bidtrail.llm.queries import (
    QUALITY_THRESHOLD,
    fit_and_score_quality,
    read_table,
    build_token_pieces,
)
from bidtrail.llm.simhash import drop_near_duplicates
from bidtrail.sources.workspace import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents scoring below the threshold."""
    score = fit_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop documents that lose all their words."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of SimHash near-duplicates.

    The previous stage has already removed the lines that near-duplicates share, so the remaining
    documents are compared on both their original and their current text.
    """
    original_docs = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=2, uncut=original_docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(build_token_pieces(docs), estimate_stream_count(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output read back from Parquet.

    The output is written to ``output_path``, which must not exist and defaults to a path in the
    shared working directory. Intermediate results are deleted at the end.
    """
    output_path = output_path or new_temp_path(spark, "sequences")
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
