"""Start streaming queries with trigger, checkpoint and state store configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidtrail.functions.times import ntz_to_timestamp
from bidtrail.session import is_local, settings

DEFAULT_INTERVAL_SECONDS = 60

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Applied unless the session sets a state store provider. RocksDB keeps large state off-heap.
_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings and checkpoint location for a streaming query.

    A micro-batch starts every ``interval_seconds``, or as soon as the previous one finishes if it
    overruns. ``None`` uses the job's default interval. With ``once``, the query stops after
    processing all available input. For jobs that read their own landing folder, ``max_files`` or
    ``max_bytes`` limits the size of each micro-batch.
    """

    checkpoint: str
    interval_seconds: float | None = None
    once: bool = False
    max_files: int | None = None
    max_bytes: int | None = None


def start(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    schedule: Schedule,
    output_mode: str = "append",
    default_interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a foreachBatch query. ``process_batch`` must be idempotent, as failed batches rerun."""
    interval = schedule.interval_seconds
    interval_ms = round(
        1000 * (default_interval_seconds if interval is None else interval)
    )
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if schedule.once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    with settings(df.sparkSession, _get_state_store_defaults(df.sparkSession)):
        return writer.option("checkpointLocation", schedule.checkpoint).start()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = (
        {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else dict(_STATE_SETTINGS)
    )
    # State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
    if is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return defaults


def with_event_time(
    df: DataFrame,
    time_col: str,
    max_lateness: str | None,
    output_col: str = "event_time",
) -> DataFrame:
    """Add the event-time column used for windowing and state eviction.

    A ``max_lateness`` such as ``'3 days'`` sets a watermark: older state is evicted and rows behind
    the watermark are dropped. With ``None``, no rows are dropped and all state is retained.
    """
    timed_df = df.withColumn(output_col, ntz_to_timestamp(F.col(time_col)))
    return (
        timed_df
        if max_lateness is None
        else timed_df.withWatermark(output_col, max_lateness)
    )
