"""A positional inverted index with phrase search, using only built-in Spark functions.

See Zobel and Moffat, "Inverted Files for Text Search Engines" (2006). The index is partitioned by
document: each task indexes its own texts into one segment, so posting lists stay distributed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.frames import (
    deduplicate_by_doc_id,
    select_id_and_text,
    broadcast_if_small,
    repartition_texts,
    working_tables,
)
from bidtrail.llm.text import terms
from bidtrail.sources.workspace import checkpoint

# End-of-document sentinel term. Its position equals the document's word count.
END = ""
_MATCH_COLUMNS = ["phrase_id", "doc_id", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """Stored ``postings`` (term, doc_id, position) and ``frequencies`` (term, frequency)."""

    postings: DataFrame
    frequencies: DataFrame

    @property
    def lengths(self) -> DataFrame:
        """The word count (``n_words``) of each indexed document."""
        end_markers = self.postings.filter(F.col("term") == END)
        return end_markers.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )


def build_postings(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Return one posting per word occurrence, clustered by term within each partition.

    If the search phrases are known, pass their ``vocabulary`` (term) to index only those terms.
    Documents are deduplicated with ``frames.deduplicate_by_doc_id``. A null text has no words.
    """
    postings = repartition_texts(
        deduplicate_by_doc_id(select_id_and_text(docs))
    ).select(
        "doc_id",
        F.posexplode(F.concat(terms("text"), F.lit([END]))).alias("position", "term"),
    )
    if vocabulary is not None:
        end_marker = docs.sparkSession.range(1).select(F.lit(END))
        indexed_terms = vocabulary.select("term").union(end_marker).distinct()
        postings = postings.join(broadcast_if_small(indexed_terms), "term", "left_semi")
    # A single numeric sort key enables radix sort, which is far cheaper than comparing strings.
    return postings.select("term", "doc_id", "position").sortWithinPartitions(
        F.hash("term")
    )


def count_term_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count("*").alias("frequency"))


def write_index(docs: DataFrame, folder: str) -> PositionalIndex:
    """Write a full index of the documents to a new folder for reuse, and return it."""
    spark = docs.sparkSession
    build_postings(docs).write.parquet(f"{folder}/postings")
    count_term_frequencies(spark.read.parquet(f"{folder}/postings")).write.parquet(
        f"{folder}/frequencies"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> PositionalIndex:
    tables = (
        spark.read.parquet(f"{folder}/{name}") for name in ("postings", "frequencies")
    )
    return PositionalIndex(*tables)


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of ``phrases`` (unique phrase_id, terms) in the indexed documents.

    Each posting of a phrase's rarest term, minus that term's offset, is a candidate ``start``.
    Candidates are intersected with the postings of the next rarest term, so the long posting lists
    of common terms are read only for the few remaining documents. Offset breaks frequency ties.

    Every other term must be within ``slop`` words of its expected position. ``drift`` is the
    maximum such distance, so 0 means an exact match. A phrase without terms never matches.
    """
    with working_tables(phrases.sparkSession) as stage:
        plans = stage(_order_terms_by_frequency(index, phrases))

        def select_probes(first_rank: int, count: Column | int) -> DataFrame:
            # A short phrase checks its last term again instead of skipping the step.
            probes = F.slice(
                "probes", F.least(F.lit(first_rank), F.size("probes")), count
            )
            return plans.select(
                "phrase_id", F.size(probes).alias("due"), F.inline(probes)
            )

        start = (F.col("position") - F.col("offset")).alias("start")
        rarest_postings = index.postings.join(
            broadcast_if_small(select_probes(1, 1)), "term"
        )
        candidates = rarest_postings.select(
            "phrase_id", "doc_id", start, F.lit(0).alias("drift")
        )
        candidates = stage(
            _intersect_postings(candidates, index.postings, select_probes(2, 1), slop)
        )
        postings = index.postings.join(
            broadcast_if_small(candidates.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        return checkpoint(
            _intersect_postings(
                candidates, postings, select_probes(3, F.size("probes")), slop
            )
        )


def _order_terms_by_frequency(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Sort each phrase's terms rarest first. Drop phrases with an unindexed term, as they can't match."""
    phrase_terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("size"),
        F.posexplode("terms").alias("offset", "term"),
    )
    return (
        phrase_terms.join(index.frequencies, "term")
        .groupBy("phrase_id", "size")
        .agg(
            F.sort_array(F.collect_set(F.struct("frequency", "offset", "term"))).alias(
                "probes"
            )
        )
        .filter(F.size("probes") == F.col("size"))
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, probes: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates whose probed terms are all within ``slop`` of their expected positions.

    The join key includes document and position, so frequent terms don't cause skew.
    """
    term_postings = postings.join(
        broadcast_if_small(probes.select("term").distinct()), "term", "left_semi"
    )
    expected_positions = (
        candidates.join(broadcast_if_small(probes), "phrase_id")
        .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    nearest_matches = (
        expected_positions.join(
            term_postings, ["doc_id", "position", "term"], "left_semi"
        )
        .groupBy(*_MATCH_COLUMNS, "due", "offset")
        .agg(F.min(F.greatest("drift", F.abs("shift"))).alias("drift"))
    )
    return (
        nearest_matches.groupBy(*_MATCH_COLUMNS, "due")
        .agg(F.count("*").alias("met"), F.max("drift").alias("drift"))
        .filter("met = due")
        .select(*_MATCH_COLUMNS, "drift")
    )
