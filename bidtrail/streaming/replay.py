"""Replay a static table as a stream, to backfill data or test a job."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidtrail.session import run_concurrently
from bidtrail.sources import workspace
from bidtrail.sources.folders import stream_folder
from bidtrail.streaming.runner import Schedule

DELIVERIES_SETTING = "spark.bidtrail.replayDeliveries"
DEFAULT_DELIVERIES = 2


class Replay:
    """Publishes all rows of a table, unchanged, to a new landing folder in similar-sized deliveries.

    Deliveries are ordered by the ``order`` column, and rows with equal values arrive together.
    If set on the session, ``DELIVERIES_SETTING`` overrides ``num_deliveries``.
    """

    def __init__(
        self, rows: DataFrame, order: str, num_deliveries: int = DEFAULT_DELIVERIES
    ):
        self._spark = spark = rows.sparkSession
        self._root = workspace.new_temp_path(spark, "replay")
        self.folder = f"{self._root}/landing"
        self._schema = rows.schema

        num_splits = int(spark.conf.get(DELIVERIES_SETTING, str(num_deliveries)))
        self.waiting = [f"delivery-{i}" for i in range(num_splits)]
        write_tasks = [
            partial(split_df.write.parquet, f"{self._root}/{name}")
            for name, split_df in zip(
                self.waiting, _split_by_quantiles(rows, order, num_splits)
            )
        ]
        run_concurrently(spark, *write_tasks)
        workspace.make_folder(spark, self.folder)

    def stream(self) -> DataFrame:
        return stream_folder(self._spark, self.folder, self._schema)

    def schedule(self, once: bool = False, max_bytes: int | None = None) -> Schedule:
        """Return a schedule that processes each delivery as soon as it arrives."""
        return Schedule(f"{self._root}/progress", 0, once, max_bytes=max_bytes)

    def deliver(self) -> None:
        """Publish the next delivery to the landing folder."""
        name = self.waiting.pop(0)
        workspace.publish_folder(
            self._spark, f"{self._root}/{name}", f"{self.folder}/{name}"
        )


def _split_by_quantiles(df: DataFrame, order: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` at approximate quantiles of the ``order`` column, which must not contain nulls."""
    percentiles = [(i + 1) / num_splits for i in range(num_splits)]
    # Collect boundaries as strings so the session time zone cannot affect TIMESTAMP_NTZ values.
    quantiles = df.agg(
        F.percentile_approx(order, percentiles, 1000).cast("array<string>")
    ).first()[0]
    boundaries = [
        F.lit(value).cast(df.schema[order].dataType)
        for value in quantiles or [None] * num_splits
    ]
    predicates = [
        F.lit(True),
        *(F.col(order) > boundary for boundary in boundaries[:-1]),
        F.lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(predicates)
    ]


def play(query: StreamingQuery, *replays: Replay) -> None:
    """Feed each replay's pending deliveries to a running query one at a time, then stop it."""
    try:
        while pending_replays := [replay for replay in replays if replay.waiting]:
            for replay in pending_replays:
                replay.deliver()
            # The first call can return based on a file listing that began before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
