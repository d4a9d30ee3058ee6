"""Spark session configuration and helpers for parallelism and caching."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split the skewed partition of a very large sale even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings compress very well, so a small shuffle can still be a lot of work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A sync batch compiles more classes than the default codegen cache holds. These settings let
    # later batches reuse them, and skip recording a call site for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A task reads whole Parquet row groups, so a scan of less than this per core leaves cores idle.
SMALL_BYTES_PER_CORE = 32 * 2**20
_BYTES_PER_REPARTITION_TASK = 8 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. ``spark-submit`` sets master and resources."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Evenly repartition input from a few small files before expensive per-row processing.

    Input with a file or row group for every core is returned unchanged, so this only increases
    parallelism. Sizes come from the scanned files, not the planner's estimate of the selected columns.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    if (
        size_bytes >= num_cores * SMALL_BYTES_PER_CORE
        or len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(
        max(num_cores, math.ceil(size_bytes / _BYTES_PER_REPARTITION_TASK))
    )


def prefer_small_arrow_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless a batch size is already configured.

    A worker uses several times its batch size in memory. Spark reads the setting only when a plan
    executes, so it is not restored afterwards.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
