"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.frames import (
    deduplicate_by_doc_id,
    broadcast_if_small,
    exclude_documents,
    working_tables,
)
from bidtrail.llm.postings import (
    PositionalIndex,
    find_phrases,
    count_term_frequencies,
    build_postings,
)
from bidtrail.llm.text import terms
from bidtrail.sources.workspace import checkpoint


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index the documents on the benchmark's vocabulary and return the ``search_index`` report.

    Rows with a null doc_id are dropped, and duplicate ids keep the lexicographically greatest text.
    A null text has no words. Texts are never truncated. Empty ``docs`` returns no rows, and an
    empty benchmark produces no hits.
    """
    vocabulary = benchmark.select(F.explode(terms("text")).alias("term"))
    with working_tables(docs.sparkSession) as stage:
        postings = stage(build_postings(docs, vocabulary))
        index = PositionalIndex(postings, stage(count_term_frequencies(postings)))
        return search_index(index, benchmark, window, slop)


def search_index(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Search for every ``window`` consecutive words of each ``benchmark`` item (item_id, text).

    An item shorter than ``window`` is searched as a single window. Items with no words are skipped.

    Returns one row per document: doc_id, n_words, ``hits`` (the 0-based positions of words in an
    exact match) and ``item_ids`` (sorted, distinct strings). An item with a null id produces hits
    but isn't listed. ``near_hits`` and ``near_item_ids`` also include matches whose words are
    displaced by up to ``slop`` positions, as in ``postings.find_phrases``.
    """
    with working_tables(benchmark.sparkSession) as stage:
        windows = stage(_build_benchmark_windows(benchmark, window))
        distinct_windows = windows.select("terms").distinct()
        phrases = stage(
            distinct_windows.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrase_items = windows.join(phrases, "terms").select(
            "phrase_id", "item_id", F.size("terms").alias("size")
        )
        matched_positions = F.sequence("start", F.col("start") + F.col("size") - 1)
        is_exact = F.col("drift") == 0
        hits_per_doc = (
            find_phrases(index, phrases, slop)
            .join(broadcast_if_small(phrase_items), "phrase_id")
            .groupBy("doc_id")
            .agg(
                _collect_distinct_positions(F.when(is_exact, matched_positions)).alias(
                    "hits"
                ),
                F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                    "item_ids"
                ),
                _collect_distinct_positions(matched_positions).alias("near_hits"),
                F.sort_array(F.collect_set("item_id")).alias("near_item_ids"),
            )
        )
        # A near match may extend past either end of its document.
        in_bounds_hits = F.filter(
            "near_hits", lambda pos: (pos >= 0) & (pos < F.col("n_words"))
        )
        report = index.lengths.join(hits_per_doc, "doc_id", "left").withColumn(
            "near_hits", in_bounds_hits
        )
        array_columns = hits_per_doc.drop("doc_id").columns
        return checkpoint(
            report.withColumns(
                {name: F.coalesce(name, F.array()) for name in array_columns}
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that contain any benchmark window, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    report = find_contamination(docs, benchmark, window)
    return exclude_documents(docs, report.filter("size(hits) > 0"))


def _collect_distinct_positions(positions: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(positions))))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), terms("text").alias("words")
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", F.col("start"), window).alias("terms"))
        .distinct()
    )
