"""Long-running service that repeats crawl and sync, tolerating failed cycles and store errors."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail import site
from bidtrail.operators.extent import compute_key_extent
from bidtrail.plans import crawl
from bidtrail.plans.feed import FEED
from bidtrail.plans.options import SyncOptions
from bidtrail.plans.run_log import COUNTERS, RUN_LOG
from bidtrail.plans.sync import sync_pages
from bidtrail.schemas import LONG, LOT_DETAIL, TIMESTAMP_NTZ, columns
from bidtrail.sources import web
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store

log = logging.getLogger(__name__)
Result = TypeVar("Result")

CYCLES = Layout(
    "crawl_cycles",
    columns(
        RUN_LOG.schema,
        crawler_id=LONG,
        started_at=TIMESTAMP_NTZ,
        detail_requests=LONG,
        lots_refreshed=LONG,
    ),
    ["run_id"],
)


def run_with_retries(
    operation: Callable[[Store], Result],
    store: Store,
    pause_seconds: float,
    attempts: int | None = None,
) -> Result:
    """Run an idempotent operation. On failure, log the error, wait, reopen the store and retry."""
    for attempt in count(1):
        try:
            return operation(store)
        except Exception:
            if attempt == attempts:
                raise
            log.exception(
                "attempt %d failed; the next starts in %g s", attempt, pause_seconds
            )
            time.sleep(pause_seconds)
            store.reopen()


@dataclass(frozen=True)
class CrawlService:
    """Runs crawl cycles on one store. Each step is tried up to ``attempts`` times (None: no limit).

    ``after_sync`` is called with the store and each cycle's pages as part of the sync step.
    """

    store: Store
    landing_folder: str
    options: SyncOptions = SyncOptions()
    page_size: int = site.DEFAULT_PAGE_SIZE
    pause_seconds: float = 5
    attempts: int | None = None
    after_sync: Callable[[Store, DataFrame], object] = lambda store, pages: None

    def cycle(self, runs: DataFrame, fetcher: web.Fetcher) -> int:
        """Crawl and sync the runs, record them in ``crawl_cycles`` and return how many failed."""

        def fetch_and_land(store: Store) -> DataFrame:
            existing_lots = store.lots.read()
            folder = self.landing_folder
            return crawl.crawl(
                runs, fetcher, existing_lots, folder, self.options, self.page_size
            )

        def sync_and_report(store: Store) -> int:
            sync_pages(store, pages, replace(self.options, feed=True))
            store.table(CYCLES).upsert(_build_cycle_report(store, pages))
            self.after_sync(store, pages)
            return store.table(CYCLES).around(pages).filter("failed").count()

        pages = run_with_retries(
            fetch_and_land, self.store, self.pause_seconds, self.attempts
        )
        return run_with_retries(
            sync_and_report, self.store, self.pause_seconds, self.attempts
        )

    def play(self, site_pages: DataFrame) -> int:
        """Run one cycle per site snapshot, in chronological order with no delay between cycles."""
        runs = crawl.build_snapshot_runs(site_pages, self.options.base_url)
        fetcher = web.make_snapshot_fetcher(site_pages, runs)
        snapshot_time = F.col("copied_at").cast("string")
        timestamps = sorted(
            row[0] for row in runs.select(snapshot_time).distinct().collect()
        )
        return sum(
            self.cycle(runs.filter(snapshot_time == ts), fetcher) for ts in timestamps
        )


def _build_cycle_report(store: Store, pages: DataFrame) -> DataFrame:
    fetch_stats = pages.groupBy("run_id", "crawler_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count_if(F.col("page_kind") == LOT_DETAIL).alias("detail_requests"),
    )
    run_extent = compute_key_extent(pages, "run_id")
    feed, run_log = (store.table(spec).within(run_extent) for spec in (FEED, RUN_LOG))
    replaced_lots = feed.filter("table_name = 'lots' AND action = 'replace'")
    refresh_counts = replaced_lots.groupBy("run_id").agg(
        F.count("*").alias("lots_refreshed")
    )
    report = fetch_stats.join(run_log, "run_id").join(refresh_counts, "run_id", "left")
    return report.fillna(0, [*COUNTERS, "lots_refreshed"])
