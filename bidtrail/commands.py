"""CLI command handlers. Each returns an exit status, or None for success."""

import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.models import behaviour, listing, price_index
from bidtrail.operators import prices
from bidtrail.operators.pages import parse_pages
from bidtrail.plans import (
    crawl,
    derived,
    imports,
    listings,
    maintenance,
    publish,
    records,
    seals,
)
from bidtrail.plans.history import HistoryError, logged_steps, tables_at
from bidtrail.plans.options import SyncOptions
from bidtrail.plans.replicate import (
    publish_changes,
    reconcile,
    replica_drift,
    replicate,
)
from bidtrail.plans.run_log import RUN_LOG
from bidtrail.plans.service import CrawlService
from bidtrail.plans.sync import sync_pages
from bidtrail.plans.upkeep import MaintenancePolicy
from bidtrail.reports import audits, bidding, changes, estimates, groups, market
from bidtrail.reports import crawl as crawl_reports
from bidtrail.sources import legacy, web
from bidtrail.sources.database import Database, DatabaseSettings
from bidtrail.sources.folders import Dataset, read_pages
from bidtrail.sources.store import MAIN_TABLES, Store
from bidtrail.sources.workspace import checkpoint
from bidtrail.streaming import bids, monitors
from bidtrail.streaming.runner import Schedule
from bidtrail.streaming.sync import run_sync_with_restarts, start_view_refresh

log = logging.getLogger(__name__)

INPUT_JOBS = {
    "upsert-sales": records.upsert_sales,
    "insert-lots": records.insert_new_lots,
    "replace-lots": records.replace_lots,
    "merge-lots": records.merge_lots,
    "append-prices": records.append_prices,
    "resolve-sellers": records.resolve_sellers,
    "repair-prices": maintenance.repair_prices,
    "legacy-prices": imports.import_legacy_prices,
}

STREAMS = {
    "live-view": start_view_refresh,
    "bid-events": bids.start_bid_events,
    "bid-board": bids.start_bid_board,
    "sale-activity": bids.start_sale_activity,
    "bidding-bursts": bids.start_bidding_bursts,
    "fetch-health": monitors.start_fetch_health,
    "detail-matches": monitors.start_detail_matches,
    "silent-sales": monitors.start_silent_sales,
}

REPORTS = {
    "live-prices": derived.served_live_view,
    "latest-bids": derived.write_latest_bids,
    "detail-worklist": derived.write_detail_worklist,
    "bid-conflicts": prices.latest_conflicts,
    "price-intervals": prices.validity_intervals,
    "bids-as-of": prices.bids_as_of,
    "daily-series": prices.daily_series,
    "bid-summary": bidding.bid_summary,
    "retractions": bidding.retractions,
    "daily-movers": bidding.daily_movers,
    "late-uplift": bidding.late_uplift,
    "bids-at-go-live": bidding.bids_at_go_live,
    "closing-soon": bidding.closing_soon,
    "closing-extensions": bidding.closing_extensions,
    "sale-results": market.sale_results,
    "seller-state-totals": market.seller_state_totals,
    "top-live-lots": market.top_live_lots,
    "comparable-prices": market.comparable_prices,
    "lots-by-location": market.lots_by_location,
    "sale-calendar": market.sale_calendar,
    "search": market.search_live_lots,
    "stale-sales": audits.stale_live_sales,
    "stale-fields": audits.stale_lot_fields,
    "integrity": audits.integrity_findings,
    "images": audits.image_manifest,
    "inventory": audits.inventory,
    "sale-history": changes.sale_history,
    "lot-list-changes": changes.lot_list_changes,
    "relisted-items": groups.relisted_items,
    "seller-aliases": groups.seller_aliases,
    "late-pages": crawl_reports.late_pages,
    "field-fill": lambda pages: crawl_reports.field_fill(parse_pages(pages)),
    "cycle-timing": crawl_reports.cycle_timing,
    "outages": crawl_reports.outages,
    "detail-retries": crawl_reports.detail_retries,
    "legacy-detail-state": legacy.detail_state,
    "dumped-lots": imports.import_lot_dumps,
    "distinct-lots": estimates.distinct_lots,
    "bid-quantiles": estimates.bid_quantiles,
    "busiest-sales": estimates.busiest_sales,
    "price-index": price_index.weekly_price_index,
    "predicted-prices": listing.predict_prices,
    "no-bid-risk": listing.predict_no_bid_risk,
    "timing-clusters": behaviour.timing_clusters,
    "suspicious-bids": behaviour.suspicion_scores,
    "logged-steps": logged_steps,
}


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new store from exported Parquet tables, leaving the files in place."""
    export = Dataset(spark, args.input)
    # Open the files first so that a mistyped path fails instead of creating an empty store.
    tables = export.stored
    store = _open_store(spark, args, export)
    if any(map(store.has, MAIN_TABLES)):
        raise SystemExit(f"{store.namespace} already has its tables")
    store.create_main_tables()
    if args.copy:
        store.load(*tables)


def crawl_site(spark: SparkSession, args: Namespace) -> None:
    """Fetch the site's pages and land them for the sync, once or at an interval."""
    store = _open_store(spark, args)
    options = _build_sync_options(spark, args)
    fetcher = web.make_http_fetcher(args.connections)

    def run_cycle(run_df: DataFrame) -> None:
        store.reopen()
        known_lots_df = store.lots.read().filter(F.lit(not args.all_details))
        crawl.crawl(run_df, fetcher, known_lots_df, args.pages, options, args.page_size)

    _run_on_schedule(spark, args, run_cycle)


def serve(spark: SparkSession, args: Namespace) -> int:
    """Crawl and sync in one process, once or at an interval."""
    store = _open_store(spark, args)
    options = _build_sync_options(spark, args)
    max_attempts = 3 if args.once else None
    maintenance_policy = _build_maintenance(spark, args)
    service = CrawlService(
        store,
        args.pages,
        options,
        args.page_size,
        attempts=max_attempts,
        after_sync=maintenance_policy.after_sync,
    )

    def finish_cycle(failed_run_count: int) -> int:
        derived.refresh_live_view(store)
        return 1 if failed_run_count else 0

    if args.copies:
        return finish_cycle(service.play(Dataset(spark, args.copies).site_pages))
    fetcher = web.make_http_fetcher(args.connections)
    return _run_on_schedule(
        spark, args, lambda run_df: finish_cycle(service.cycle(run_df, fetcher))
    )


def _run_on_schedule(
    spark: SparkSession, args: Namespace, run_cycle: Callable
) -> int | None:
    """Start a new crawl run at every interval. With --once, run one cycle and return its result."""
    while True:
        next_start = time.monotonic() + args.interval_seconds
        run_df = crawl.build_single_crawler_run(spark, args.crawler_id, args.base_url)
        if args.once:
            return run_cycle(run_df)
        try:
            run_cycle(run_df)
        except Exception:
            log.exception("the cycle failed; the next one fetches everything again")
        time.sleep(max(next_start - time.monotonic(), 0))


def fetch_sales(spark: SparkSession, args: Namespace) -> int:
    """Fetch sales by id, including unlisted ones, and write them as JSON with all lot details."""
    sale_ids_df = _create_sale_ids_df(spark, args.aid).distinct()
    if args.copies:
        snapshots_df = Dataset(spark, args.copies).site_pages
        runs_df = crawl.build_snapshot_runs(snapshots_df, args.base_url)
        requested_df = crawl.match_sales_to_latest_snapshots(
            sale_ids_df, snapshots_df, runs_df, args.base_url, args.page_size
        )
        fetcher = web.make_snapshot_fetcher(snapshots_df, runs_df)
    else:
        run_row = crawl.build_single_crawler_run(spark, args.crawler_id).first()
        requested_df = sale_ids_df.withColumns(
            {name: F.lit(run_row[name]) for name in ("run_id", "crawler_id")}
        )
        fetcher = web.make_http_fetcher(args.connections)
    fetched_df = crawl.fetch_sales(
        requested_df, fetcher, args.json, args.base_url, args.page_size
    )
    failures = (
        fetched_df.filter("outcome != 'ok'").select("auction_id", "outcome").collect()
    )
    for sale_id, outcome in failures:
        log.error("sale %s: %s", sale_id, outcome)
    return 1 if failures else 0


def sync(spark: SparkSession, args: Namespace) -> int:
    """Apply landed pages to the store, once or continuously."""
    if not (args.once or args.checkpoint):
        raise SystemExit("a continuous sync needs --checkpoint")
    batch_limits = args.max_files, args.max_bytes
    if any(batch_limits) and not args.checkpoint:
        raise SystemExit("a limit on a batch's size needs --checkpoint")
    maintenance_policy = _build_maintenance(spark, args)
    store = _open_store(spark, args)
    options = replace(
        _build_sync_options(spark, args), feed=args.feed, absorb_late=args.absorb_late
    )
    prior_failures_df = checkpoint(
        store.table(RUN_LOG).read().filter("failed").select("run_id")
    )
    if args.checkpoint:
        schedule = Schedule(
            args.checkpoint, args.interval_seconds, args.once, *batch_limits
        )
        run_sync_with_restarts(
            store, args.pages, schedule, options, upkeep=maintenance_policy
        )
    else:
        pages_df = read_pages(spark, args.pages)
        sync_pages(store, pages_df, options)
        derived.refresh_live_view(store)
        maintenance_policy.after_sync(store, pages_df)
    run_log = store.table(RUN_LOG)
    new_failure_count = (
        run_log.read()
        .filter("failed")
        .join(prior_failures_df, "run_id", "left_anti")
        .count()
    )
    if new_failure_count:
        log.error("%d runs failed; %s has the reasons", new_failure_count, run_log.name)
    return 1 if new_failure_count else 0


def list_sales(spark: SparkSession, args: Namespace) -> None:
    """Write the landed sale lists to the sale table, or as JSON."""
    if args.json:
        listings.export_sales_json(spark, args.pages, args.json, args.base_url)
    else:
        listings.write_sales_table(
            _open_store_for_step(spark, args), args.pages, args.base_url
        )


def list_lots(spark: SparkSession, args: Namespace) -> None:
    """Write the landed lots and their details to the lot table, or as JSON."""
    if args.json:
        listings.export_lots_json(spark, args.pages, args.json, args.aid, args.base_url)
    else:
        listings.write_lots_table(
            _open_store_for_step(spark, args), args.pages, args.aid, args.base_url
        )


def apply_input(spark: SparkSession, args: Namespace) -> None:
    """Apply parsed records or a text export to the store."""
    _call_job(
        INPUT_JOBS[args.job],
        {"store": _open_store_for_step(spark, args)},
        Dataset(spark, args.input),
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a store table from incoming records, prices or pages."""
    store = _open_store(spark, args)
    provided_args = {
        "store": store,
        "sales": store.sales.published,
        "schedule": Schedule(args.checkpoint, args.interval_seconds, args.once),
        "max_lateness": args.max_lateness,
    }
    _call_job(
        STREAMS[args.job], provided_args, Dataset(spark, args.input, streaming=True)
    ).awaitTermination()


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or model over the store and any landed input."""
    store = _open_store(spark, args)
    provided_args = {
        "store": store,
        "moment": args.moment,
        "cutoff": args.cutoff,
        "terms": args.terms,
    }
    if (
        args.at_step is not None
        and "store" in inspect.signature(REPORTS[args.job]).parameters
    ):
        raise SystemExit(
            "this report reads the store as it is now, so it takes no --at-step"
        )
    try:
        provided_args |= tables_at(store, args.at_step)._asdict()
        result_df = _call_job(
            REPORTS[args.job], provided_args, args.input and Dataset(spark, args.input)
        )
    except HistoryError as error:
        raise SystemExit(str(error)) from None
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def refresh_view(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh of the live view."""
    derived.refresh_live_view(_open_store(spark, args), whole=True)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the price history, keeping only rows where the bid changed."""
    maintenance.compact_prices(_open_store(spark, args))


def merge_split_lots(spark: SparkSession, args: Namespace) -> None:
    """Merge each lot stored under multiple sellers into a single lot and price history."""
    store = _open_store(spark, args)
    maintenance.merge_split_lots(store)
    derived.refresh_live_view(store)


def vacuum(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the tables without hidden rows, and print the SQL that drops unused partitions."""
    for statement in maintenance.vacuum(_open_store(spark, args), args.grace_seconds):
        print(f"{statement};")


def seal(spark: SparkSession, args: Namespace) -> None:
    """Finalize old runs and drop their parsed pages. Their late pages are no longer applied."""
    store = _open_store(spark, args)
    maintenance.seal_runs(store, seals.last_run_before(store, args.before))


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete sales from every table and prevent late or replayed pages from reinserting them."""
    maintenance.purge_sales(
        _open_store(spark, args), _create_sale_ids_df(spark, args.aid)
    )


def publish_tables(spark: SparkSession, args: Namespace) -> None:
    """Write the three main tables to an external SQL database."""
    store = _open_store(spark, args)
    database = _open_database(spark, args)
    if args.changes:
        publish_changes(store, database)
    else:
        tables = (
            store.sales.published(),
            store.lots.published(),
            store.prices.published(),
        )
        publish.publish(database, *tables)


def replicate_store(spark: SparkSession, args: Namespace) -> None:
    """Incrementally replicate the store to an external SQL database."""
    replicate(_open_store(spark, args), _open_database(spark, args))


def verify_replica(spark: SparkSession, args: Namespace) -> int:
    """Compare an external SQL database with the store, row by row. Fail if any drift remains."""
    compare = reconcile if args.mend else replica_drift
    drift_df = compare(_open_store(spark, args), _open_database(spark, args))
    drift_counts = sorted(drift_df.groupBy("table_name", "problem").count().collect())
    for table, problem, row_count in drift_counts:
        print(f"{table}: {row_count} {problem}")
    return 1 if drift_counts and not args.mend else 0


def _build_maintenance(spark: SparkSession, args: Namespace) -> MaintenancePolicy:
    seal_after = args.seal_after_hours and timedelta(hours=args.seal_after_hours)
    connection_args = args.replica_url, args.replica_driver_class
    if not any(connection_args):
        return MaintenancePolicy(None, seal_after)
    if not all(connection_args):
        raise SystemExit(
            "a replica needs both --replica-url and --replica-driver-class"
        )
    target_args = args.replica_options, args.replica_catalog, args.replica_schema
    return MaintenancePolicy(
        Database(spark, DatabaseSettings(*connection_args, *target_args)), seal_after
    )


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    settings = DatabaseSettings(
        args.url,
        args.driver_class,
        args.options,
        args.target_catalog,
        args.target_schema,
        args.connections,
    )
    return Database(spark, settings)


def _open_store(
    spark: SparkSession, args: Namespace, export: Dataset | None = None
) -> Store:
    return Store(spark, args.schema, args.catalog, args.location, export)


def _open_store_for_step(spark: SparkSession, args: Namespace) -> Store:
    """Open the store and begin a change log step, separating new writes from the last job's."""
    store = _open_store(spark, args)
    store.begin_step()
    return store


def _create_sale_ids_df(spark: SparkSession, sale_ids: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(sale_id,) for sale_id in sale_ids], "auction_id string"
    )


def _build_sync_options(spark: SparkSession, args: Namespace) -> SyncOptions:
    sale_ids_df = _create_sale_ids_df(spark, args.aid) if args.aid else None
    return SyncOptions(sale_ids_df, args.max_sales, args.base_url)


def _call_job(
    job: Callable, provided_args: Mapping[str, object], dataset: Dataset | None
):
    """Call a job, resolving each argument by name from ``provided_args``, then from ``dataset``."""
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        is_table = hasattr(Dataset, name)
        if provided_args.get(name) is not None:
            job_kwargs[name] = provided_args[name]
        elif is_table and dataset:
            job_kwargs[name] = getattr(dataset, name)
        elif parameter.default is parameter.empty:
            raise SystemExit(f"this job needs --{'input' if is_table else name}")
    return job(**job_kwargs)
