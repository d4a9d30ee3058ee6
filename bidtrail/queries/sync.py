"""Entry points for sync jobs, one-off listing exports and the live view."""

from pyspark.sql import DataFrame, SparkSession

from bidtrail.plans import derived, listings
from bidtrail.plans.options import SyncOptions
from bidtrail.plans.sync import backfill_lots, sync_folder
from bidtrail.queries.shared_sql import PRICED_LOTS
from bidtrail.sources.folders import Dataset
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import new_temp_path
from bidtrail.streaming.replay import Replay, play
from bidtrail.streaming.sync import start_sync, start_view_refresh


def sync_once(spark: SparkSession, folder: str) -> DataFrame:
    """Sync sales, lots and prices from all landed runs in a single batch job.

    Returns one row of counters per run. A run without a usable sale list is marked ``failed``,
    writes nothing and does not block other runs.
    """
    dataset = Dataset(spark, folder)
    return sync_folder(Store.scratch(spark, dataset), dataset.pages_path).drop(
        "sales_listed", "failure"
    )


def sync_backfill_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the lots table from historical runs and return it.

    New lots are inserted even if their detail fetch failed. Existing lots are updated only while
    they lack a description or images, and never become less complete.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark, dataset)
    backfill_lots(store, dataset.pages)
    return store.lots.published()


def sync_watched_sales(
    spark: SparkSession, folder: str, max_sales: int = 5
) -> DataFrame:
    """Sync only watched sales and return each run's counters.

    Listings are filtered to the 'watch' list, then limited to the first ``max_sales`` on each run's
    page.
    """
    dataset = Dataset(spark, folder)
    options = SyncOptions(dataset.sale_ids("watch"), max_sales)
    return sync_folder(Store.scratch(spark, dataset), dataset.pages_path, options).drop(
        "failure"
    )


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the runs through the streaming sync and return the resulting ``live_lot_prices``."""
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark, dataset)
    replay = Replay(dataset.pages, "run_id")
    play(start_sync(store, replay.folder, replay.schedule()), replay)
    return derived.served_live_view(store)


def sync_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the streaming sync for each batch of runs to demonstrate recovery after downtime.

    Returns the full prices table. ``run_id`` is set on the rows that the sync added.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark, dataset)
    replay = Replay(dataset.pages, "run_id")
    while replay.waiting:
        replay.deliver()
        start_sync(store, replay.folder, replay.schedule(once=True)).awaitTermination()
    return store.prices.read()


def list_sales_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Update only the sales table from the sale lists and return it."""
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark, dataset)
    listings.write_sales_table(store, dataset.pages_path)
    return store.sales.published()


def list_sales_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each run's sale list as a JSON document, for tools that can't read the store."""
    pages_path = Dataset(spark, folder).pages_path
    return listings.export_sales_json(
        spark, pages_path, new_temp_path(spark, "sale-documents")
    )


def list_lots_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite stored lots with the values from their latest pages and return the lots table.

    Unlike the sync, this also corrects complete lots. A lot whose detail fetch failed loses its
    stored details.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark, dataset)
    listings.write_lots_table(store, dataset.pages_path)
    return store.lots.published()


def list_lots_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each lot list as a JSON document, enriched with lot details from the same run."""
    pages_path = Dataset(spark, folder).pages_path
    return listings.export_lots_json(
        spark, pages_path, new_temp_path(spark, "lot-documents")
    )


def live_lot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write live lots and their latest bids to ``live_lot_prices`` and return the view.

    Rows are sorted by key. Lots without bids are included with a null bid.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    derived.write_live_view(store, dataset.sales, dataset.lots, dataset.prices)
    return derived.served_live_view(store)


def live_lot_prices_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the live view without prices, then stream the full price history into it.

    Each micro-batch publishes a full snapshot. The final one equals :func:`live_lot_prices`.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    derived.write_live_view(store, dataset.sales, dataset.lots, store.prices.read())
    replay = Replay(dataset.prices, "scraped_at")
    play(start_view_refresh(store, replay.stream(), replay.schedule()), replay)
    return derived.served_live_view(store)


LIVE_LOT_PRICES_SQL = f"""
SELECT auctioneer, auction_id, auction_title, lot_id, title AS lot_title, image_url, location,
       url AS lot_url, latest_bid, last_updated
FROM {PRICED_LOTS}
JOIN (SELECT auction_id, title AS auction_title FROM stored_sales WHERE is_live) USING (auction_id)
"""
