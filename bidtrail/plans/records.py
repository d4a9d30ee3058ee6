"""Jobs for crawlers that land parsed records instead of pages.

Every job is idempotent and excludes records covered by a purge.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators import lots, sightings
from bidtrail.operators.sales import look_up_sellers
from bidtrail.plans import quarantine
from bidtrail.plans.derived import compute_new_prices
from bidtrail.plans.listings import upsert_listings
from bidtrail.plans.purges import exclude_purged
from bidtrail.session import run_concurrently
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import checkpoint


def upsert_sales(store: Store, sale_sightings: DataFrame) -> int:
    """Upsert sale records into the sales table and return the number of sales written."""
    return upsert_listings(store, sightings.with_scraped_at(sale_sightings))


def insert_new_lots(
    store: Store, lot_sightings: DataFrame, detail_sightings: DataFrame
) -> int:
    """Insert each new lot from its first record and return the number inserted."""
    details = sightings.get_successful_details(detail_sightings)

    def find_new_lots(links: DataFrame) -> DataFrame:
        return lots.new_lots(links, details, store.lots.near(links))

    return store.lots.append(
        _validate_keys_and_transform(store, lot_sightings, find_new_lots)
    )


def replace_lots(
    store: Store, lot_sightings: DataFrame, detail_sightings: DataFrame
) -> int:
    """Overwrite stored lots with their latest records and return the number of rows written."""
    details = sightings.get_successful_details(detail_sightings)
    latest = _validate_keys_and_transform(
        store, lot_sightings, lambda links: lots.get_latest_lots(links, details)
    )
    return store.lots.upsert(latest)


def merge_lots(
    store: Store, lot_sightings: DataFrame, detail_sightings: DataFrame
) -> int:
    """Insert new lots, fill missing values in existing ones and return the number of rows written."""
    details = sightings.get_successful_details(detail_sightings)

    def compute_upserts(links: DataFrame) -> DataFrame:
        return lots.compute_lot_upserts(links, details, store.lots.near(links))

    return store.lots.upsert(
        _validate_keys_and_transform(store, lot_sightings, compute_upserts)
    )


def append_prices(store: Store, lot_sightings: DataFrame) -> DataFrame:
    """Append a price row wherever a record's bid differs from the lot's last recorded one.

    Returns the appended rows, each with its ``previous_bid``.
    """
    changes = _validate_keys_and_transform(
        store, lot_sightings, lambda links: compute_new_prices(store, links)
    )
    store.prices.append(changes)
    return changes


def resolve_sellers(
    store: Store, lot_sightings: DataFrame, sale_sightings: DataFrame
) -> DataFrame:
    """Look up missing sellers and quarantine the records that remain unresolved.

    Returns every looked-up record with its ``outcome``. Resolved ones can be passed to the jobs above.
    """
    missing_seller = _get_records_missing_seller(exclude_purged(store, lot_sightings))
    records = checkpoint(look_up_sellers(missing_seller, sale_sightings, "page_pos"))
    unresolved = records.withColumnRenamed("outcome", "reason").filter(
        F.col("reason") != "resolved"
    )
    quarantine.quarantine_rows(store, quarantine.LOT_RECORDS, unresolved)
    return records


def _get_records_missing_seller(lot_sightings: DataFrame) -> DataFrame:
    return lot_sightings.filter(~sightings.has_seller()).distinct()


def _validate_keys_and_transform(
    store: Store, lot_sightings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the records with a complete key and return the rows to write.

    Parquet can't enforce a NOT NULL constraint, so records without a seller are quarantined here,
    before any main table changes.
    """
    lot_sightings = exclude_purged(store, lot_sightings)
    rejected = _get_records_missing_seller(lot_sightings).withColumn(
        "reason", F.lit("no_seller")
    )
    rows, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(transform(sightings.filter_valid_links(lot_sightings))),
        lambda: quarantine.quarantine_rows(store, quarantine.LOT_RECORDS, rejected),
    )
    return rows
