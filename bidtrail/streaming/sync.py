"""Streaming jobs that sync raw pages to the store and refresh the live view."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidtrail import schemas
from bidtrail.operators import live
from bidtrail.plans.derived import live_view, refresh_live_view
from bidtrail.plans.options import SyncOptions
from bidtrail.plans.service import run_with_retries
from bidtrail.plans.sync import sync_pages
from bidtrail.plans.upkeep import MaintenancePolicy
from bidtrail.sources.folders import stream_folder
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import staged
from bidtrail.streaming import progress
from bidtrail.streaming.runner import DEFAULT_INTERVAL_SECONDS, Schedule, start

VIEW_INTERVAL_SECONDS = 15


def start_sync(
    store: Store,
    landing_folder: str,
    schedule: Schedule,
    options: SyncOptions = SyncOptions(),
    upkeep: MaintenancePolicy = MaintenancePolicy(),
) -> StreamingQuery:
    """Start a query that applies incoming crawl runs to the store and refreshes the live view.

    Failed runs, sales and pages are recorded without stopping the query. A store error stops it
    without committing the batch to the checkpoint, so a restart reprocesses the batch. The
    ``upkeep`` policy runs within each batch, so an error in its replica has the same effect.

    Late pages from a run applied in an earlier batch are quarantined unless ``options.absorb_late``
    is set. They are always merged when batch size is limited, because the limit may split a run
    across batches. A backlog then produces the same tables in many small batches as in one.
    """
    store.create_main_tables()
    batch_limits = schedule.max_files, schedule.max_bytes
    merge_late_pages = options.absorb_late or any(batch_limits)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = None if merge_late_pages else f"{schedule.checkpoint}#{batch_id}"
        # Every step would read the full micro-batch. A staged copy allows column pruning.
        with staged(store.spark, batch_df) as pages:
            sync_pages(store, pages, options, batch_key)
            refresh_live_view(store)
            upkeep.after_sync(store, pages)

    landing_df = stream_folder(
        store.spark, landing_folder, schemas.RAW_PAGES, *batch_limits
    )
    return start(
        progress.observe_page_metrics(landing_df, schedule.checkpoint),
        process_batch,
        schedule,
    )


def run_sync_with_restarts(
    store: Store,
    landing_folder: str,
    schedule: Schedule,
    options: SyncOptions = SyncOptions(),
    report_metrics: Callable[[progress.BatchMetrics], object] | None = None,
    upkeep: MaintenancePolicy = MaintenancePolicy(),
) -> None:
    """Run the sync, restarting from the checkpoint one trigger interval after any failure.

    With ``schedule.once``, the error is raised instead. Metrics for each batch are passed to
    ``report_metrics``, which defaults to logging them.
    """

    def run_query(store: Store) -> None:
        start_sync(store, landing_folder, schedule, options, upkeep).awaitTermination()

    interval = schedule.interval_seconds
    interval_seconds = DEFAULT_INTERVAL_SECONDS if interval is None else interval
    report_metrics = report_metrics or partial(
        progress.log_figures, interval_seconds=interval_seconds
    )
    with progress.reporting(store.spark, schedule.checkpoint, report_metrics):
        run_with_retries(
            run_query, store, interval_seconds, attempts=1 if schedule.once else None
        )


def start_view_refresh(
    store: Store, prices: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert a stream of prices into the stored live view. Rows may arrive out of order."""
    view = live_view(store)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        view.upsert(live.repriced(view.around(batch_df), batch_df))

    return start(
        prices, process_batch, schedule, default_interval_seconds=VIEW_INTERVAL_SECONDS
    )
