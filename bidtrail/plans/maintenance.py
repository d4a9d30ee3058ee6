"""Store maintenance jobs: purging, sealing, repairing, compacting and vacuuming."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators import lots, prices, sightings
from bidtrail.operators.keyed import salted_join
from bidtrail.plans import catalogue, records, seals
from bidtrail.plans.derived import LIVE_VIEW, LOT_LATEST
from bidtrail.plans.ledger import LEDGER
from bidtrail.plans.purges import record_purge, exclude_purged
from bidtrail.plans.replicate import trim_change_log
from bidtrail.plans.run_log import RUN_LOG
from bidtrail.schemas import LOT_KEY
from bidtrail.session import run_concurrently
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.sources.tables import Table
from bidtrail.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def purge_sales(store: Store, sale_ids: DataFrame) -> dict[str, int]:
    """Permanently delete sales from every table and return the deleted row count per table.

    A tombstone with the store's last known run is written first, so later jobs ignore data for
    these sales up to and including that run. An interrupted purge is safe to rerun. Deleted rows
    remain in the data files, hidden from readers, until :func:`vacuum`.
    """
    store.create_main_tables()
    store.begin_step()
    purge_ids = checkpoint(sale_ids.select("auction_id").dropna().distinct())
    last_runs = (
        table.last_run
        for table in _get_existing_tables(store, *catalogue.RUN_TRACKING_TABLES)
    )
    record_purge(
        store,
        purge_ids,
        max((run for run in last_runs if run is not None), default=None),
    )

    def delete_sales(table: Table) -> int:
        ledger_keys = purge_ids.withColumn("printed_id", F.col("auction_id"))
        return table.delete(ledger_keys if table.layout is LEDGER else purge_ids)

    tables = _get_existing_tables(store, *catalogue.SALE_SCOPED_TABLES)
    with _keep_derived_tables_current(store):
        counts = run_concurrently(
            store.spark, *(partial(delete_sales, table) for table in tables)
        )
    deleted_counts = {table.layout.name: count for table, count in zip(tables, counts)}
    log.info("rows deleted: %s", deleted_counts)
    return deleted_counts


def seal_runs(store: Store, last_run_id: int | None) -> int:
    """Finalize runs through ``last_run_id`` and return the number of ledger entries dropped.

    Sealing is invisible to readers and adds nothing to the change log. Passing None is a no-op.
    Dropped entries remain in the ledger's data files, hidden from readers, until :func:`vacuum`.
    """
    if last_run_id is None:
        return 0
    with _keep_derived_tables_current(store):
        dropped_count = seals.seal(store, last_run_id)
    log.info(
        "sealed through run %s: %d entries dropped",
        seals.sealed_through(store),
        dropped_count,
    )
    return dropped_count


@contextmanager
def _keep_derived_tables_current(store: Store) -> Iterator[None]:
    """Advance up-to-date source versions of derived tables changed in step, avoiding a rebuild."""
    sources = {"sales": store.sales, "lots": store.lots, "prices": store.prices}
    sources |= {"ledger": table for table in _get_existing_tables(store, LEDGER)}
    versions_before = {name: table.change for name, table in sources.items()}
    yield
    for derived_table in _get_existing_tables(store, LIVE_VIEW, LOT_LATEST, RUN_LOG):
        synced_sources = [
            name for name, _ in derived_table.marks.items() & versions_before.items()
        ]
        derived_table.mark(**{name: sources[name].change for name in synced_sources})


def _get_existing_tables(store: Store, *specs: Layout) -> list[Table]:
    return [store.table(spec) for spec in specs if store.has(spec)]


def vacuum(store: Store, grace_seconds: float | None = None) -> list[str]:
    """Rewrite all tables without superseded or purged rows and delete files past the grace period.

    Readers see no change, except that change log steps no replica still needs are trimmed. This
    process drops only the partitions it wrote, and returns statements for the store's owner to
    drop the rest. The grace period of a file starts when a rewrite replaces it, so such files are
    deleted by a later call.
    """
    trim_change_log(store)
    tables = _get_existing_tables(
        store, *catalogue.SALE_SCOPED_TABLES, *catalogue.OTHER_TABLES
    )
    tasks = [partial(table.vacuum, grace_seconds) for table in tables]
    return [
        statement
        for statements in run_concurrently(store.spark, *tasks)
        for statement in statements
    ]


def merge_split_lots(store: Store) -> None:
    """Deduplicate lots stored under multiple sellers and merge their price histories.

    Lots are merged first and prices are then rekeyed to match, so an interrupted repair is safe to
    rerun. A merged row no longer originates from any run, so a sync never rolls it back.
    """
    store.begin_step()
    join_keys = ["lot_id", "auction_id"]
    merged = lots.merge_duplicate_lots(
        store.lots.read().drop("origin", "base_run"), store.sales.read()
    )
    store.lots.swap(merged.select(*join_keys).limit(0), merged)

    history = store.prices.read()
    orphaned_keys = (
        history.select(*LOT_KEY)
        .distinct()
        .join(store.lots.read(), LOT_KEY, "left_anti")
    )
    canonical_keys = checkpoint(
        store.lots.read().select(*LOT_KEY).join(orphaned_keys, join_keys, "left_semi")
    )
    store.prices.swap(
        canonical_keys.select(*join_keys),
        history.drop("auctioneer").join(canonical_keys, join_keys),
    )


def compact_prices(store: Store, history: DataFrame | None = None) -> int:
    """Overwrite the price table with only the bid changes in ``history`` (default: its own rows).

    This also compacts the small files left by appends. Returns the number of rows retained.
    """
    history = store.prices.read() if history is None else history
    store.begin_step()
    retained_count = store.prices.replace(prices.compact_history(history))
    log.info("%d rows kept in %s", retained_count, store.prices.name)
    return retained_count


def repair_prices(store: Store, lot_sightings: DataFrame) -> DataFrame:
    """Correct the price table for late-arriving records that could not be applied in order.

    Any pending on-time records are applied first. Only lots with a late record are then
    reprocessed. Returns the applied corrections.
    """
    lot_sightings = exclude_purged(store, lot_sightings)
    records.append_prices(store, lot_sightings.filter(~sightings.landed_late()))
    links = sightings.filter_valid_links(lot_sightings)
    late_lots = links.filter(sightings.landed_late()).select(*LOT_KEY).distinct()

    def filter_to_late_lots(df: DataFrame) -> DataFrame:
        return salted_join(
            df.distinct(), late_lots, LOT_KEY, ["scraped_at"], "left_semi"
        )

    affected_links = checkpoint(filter_to_late_lots(links.select(*prices.LINK_COLUMNS)))
    history = checkpoint(filter_to_late_lots(store.prices.read()))
    return correct_prices(
        store, prices.compute_price_corrections(affected_links, history)
    )


def correct_prices(store: Store, corrections: DataFrame) -> DataFrame:
    """Delete and insert price rows in one step and return the applied corrections."""
    corrections = checkpoint(corrections)
    delete_keys = corrections.filter(F.col("action") == "withdraw").select(
        *LOT_KEY, "run_id"
    )
    store.prices.swap(delete_keys, corrections.filter(F.col("action") == "add"))
    return corrections
