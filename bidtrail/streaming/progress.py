"""Metrics for each micro-batch of the sync, observed as the stream reads the pages."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from bidtrail.operators.pages import fetch_failure_reason
from bidtrail.operators.sightings import landed_late

log = logging.getLogger(__name__)


class BatchMetrics(NamedTuple):
    """Load metrics for one micro-batch. Unlike the run log, these count duplicate deliveries."""

    batch_id: int
    seconds: float
    pages: int
    failed_fetches: int
    late_pages: int
    html_bytes: int
    first_run: int | None
    last_run: int | None


def observe_page_metrics(pages: DataFrame, name: str) -> DataFrame:
    """Attach named observed metrics to a stream of pages. Each batch must be read only once."""
    return pages.observe(
        name,
        F.count("*").alias("pages"),
        F.count(fetch_failure_reason()).alias("failed_fetches"),
        F.count_if(landed_late("fetched_at")).alias("late_pages"),
        F.zeroifnull(F.sum(F.octet_length("html"))).alias("html_bytes"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


def log_figures(figures: BatchMetrics, interval_seconds: float) -> None:
    """Log a batch's metrics, and warn if its duration exceeded the trigger interval."""
    log.info("batch applied: %s", figures._asdict())
    if 0 < interval_seconds < figures.seconds:
        log.warning("batch %d took %.1f s, more than its interval", *figures[:2])


@contextmanager
def reporting(
    spark: SparkSession, name: str, report: Callable[[BatchMetrics], object]
) -> Iterator[None]:
    """Within the context, call ``report`` with each batch's metrics observed under ``name``."""
    listener = _ProgressListener(name, report)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listener events are asynchronous, so the last batch's event may still be queued.
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    def __init__(self, name: str, report: Callable[[BatchMetrics], object]):
        self._name, self._report = name, report

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if metrics := progress.observedMetrics.get(self._name):
            seconds = progress.batchDuration / 1000
            self._report(BatchMetrics(progress.batchId, seconds, **metrics.asDict()))

    def onQueryStarted(self, event) -> None:
        """No-op: start events have no metrics."""

    def onQueryTerminated(self, event) -> None:
        """No-op: errors propagate to the caller awaiting the query."""
