"""Shared DataFrame helpers: staging tables, broadcast joins and deduplication by document id."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.session import repartition_small_input, settings
from bidtrail.sources.workspace import checkpoint, staged

BROADCAST_SETTING = "spark.bidtrail.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 48

StageFn = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that stages a DataFrame in shared storage and reads it back.

    Staged tables survive executor loss, so upstream shuffle files are cleaned up immediately and an
    operator only needs disk space for one step at a time. The tables are deleted on exit.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with settings(spark, shuffle_cleanup_conf), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(spark, df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the limit.

    A larger DataFrame is shuffled. It is a plain scan after the checkpoint, so adaptive query
    execution can split skewed partitions.
    """
    df = checkpoint(df)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_HASHED_ROW
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if total_bytes <= max_bytes else df


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Duplicate ids are found first to avoid shuffling the text of all other documents.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = (
        packed.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row"))
    )
    return (
        packed.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use every core."""
    return repartition_small_input(select_id_and_text(docs))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns.

    No text is shuffled as long as the excluded ids fit in a broadcast.
    """
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return packed.join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
