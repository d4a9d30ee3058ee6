"""One-off listings of sales or lots, written to the store or as JSON documents.

Unlike the sync, a lot listing overwrites stored lots unconditionally and records no prices.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidtrail import site
from bidtrail.operators import documents
from bidtrail.operators import pages as page_ops
from bidtrail.operators.lots import get_latest_lots
from bidtrail.operators.sales import look_up_sellers, newest_listings
from bidtrail.plans import quarantine
from bidtrail.plans.purges import exclude_purged
from bidtrail.schemas import LISTING_KEY, LOT_DETAIL, LOT_LIST, SALE_LIST, SALES
from bidtrail.session import run_concurrently
from bidtrail.sources.folders import read_pages
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import checkpoint, staged

log = logging.getLogger(__name__)


def upsert_listings(store: Store, listings: DataFrame) -> int:
    """Upsert the latest listing for each sale and return the number of sales written."""
    rows = exclude_purged(store, listings).select(*SALES.names, *LISTING_KEY)
    return store.sales.merge(rows, newest_listings)


def write_sales_table(
    store: Store, pages_folder: str, base_url: str = site.BASE_URL
) -> int:
    """Upsert the sales from all landed sale lists and return the number of rows written."""
    store.create_main_tables()
    pages = page_ops.filter_by_kind(read_pages(store.spark, pages_folder), SALE_LIST)
    with staged(store.spark, page_ops.parse_pages(pages, base_url)) as parsed:
        rejected = page_ops.find_rejected_pages(pages, parsed)
        written_count, _ = run_concurrently(
            store.spark,
            lambda: upsert_listings(store, page_ops.extract_sale_rows(parsed)),
            lambda: quarantine.quarantine_rows(store, quarantine.PAGES, rejected),
        )
    return written_count


def write_lots_table(
    store: Store,
    pages_folder: str,
    sale_id: str | None = None,
    base_url: str = site.BASE_URL,
) -> int:
    """Upsert the lots of one or all sales and return the number of rows written.

    A lot list whose sale is unlisted or has no seller is quarantined in full before lots are written.
    """
    store.create_main_tables()
    pages = exclude_purged(
        store, _filter_pages_for_sale(read_pages(store.spark, pages_folder), sale_id)
    )
    with staged(store.spark, page_ops.parse_pages(pages, base_url)) as parsed:
        lot_lists = look_up_sellers(
            page_ops.filter_non_empty_pages(parsed, LOT_LIST),
            page_ops.extract_sale_rows(parsed),
            "fetch_id",
        )
        is_resolved = F.col("outcome") == "resolved"
        unresolved = lot_lists.filter(~is_resolved).select(
            "fetch_id", F.col("outcome").alias("reason")
        )
        rejected = page_ops.find_rejected_pages(pages, parsed, unresolved)
        quarantine.quarantine_rows(store, quarantine.PAGES, rejected)
        links = page_ops.extract_lot_rows(lot_lists.filter(is_resolved), "auctioneer")
        return store.lots.upsert(
            get_latest_lots(links, page_ops.extract_detail_rows(parsed))
        )


def export_sales_json(
    spark: SparkSession,
    pages_folder: str,
    output_folder: str,
    base_url: str = site.BASE_URL,
) -> DataFrame:
    """Write one document per sale list to a new folder, and return the documents."""
    pages = page_ops.filter_by_kind(read_pages(spark, pages_folder), SALE_LIST)
    with staged(spark, page_ops.parse_pages(pages, base_url)) as parsed:
        return export_documents(
            documents.sale_documents(parsed), pages, parsed, output_folder
        )


def export_lots_json(
    spark: SparkSession,
    pages_folder: str,
    output_folder: str,
    sale_id: str | None = None,
    base_url: str = site.BASE_URL,
) -> DataFrame:
    """Write one document per lot list of one or all sales to a new folder, and return them."""
    raw_pages = read_pages(spark, pages_folder)
    pages = _filter_pages_for_sale(
        page_ops.filter_by_kind(raw_pages, LOT_LIST, LOT_DETAIL), sale_id
    )
    with staged(spark, page_ops.parse_pages(pages, base_url)) as parsed:
        return export_documents(
            documents.lot_documents(parsed), pages, parsed, output_folder
        )


def _filter_pages_for_sale(pages: DataFrame, sale_id: str | None) -> DataFrame:
    if sale_id is None:
        return pages
    return pages.filter(
        (F.col("auction_id") == sale_id) | (F.col("page_kind") == SALE_LIST)
    )


def export_documents(
    listing_documents: DataFrame,
    pages: DataFrame,
    parsed: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Write ``documents/`` with one document per line, and ``rejected/`` with the failed pages."""

    def write_documents() -> DataFrame:
        checkpointed = checkpoint(listing_documents)
        checkpointed.select("document").write.text(f"{output_folder}/documents")
        log.info("documents written to %s/documents", output_folder)
        return checkpointed

    def write_rejected_pages() -> None:
        rejected = page_ops.find_rejected_pages(pages, parsed).drop("html")
        observation = Observation()
        rejected.observe(observation, F.count("*").alias("pages")).write.json(
            f"{output_folder}/rejected"
        )
        if rejected_count := observation.get["pages"]:
            log.warning(
                "%d pages were unusable; %s/rejected has their reasons",
                rejected_count,
                output_folder,
            )

    return run_concurrently(
        listing_documents.sparkSession, write_documents, write_rejected_pages
    )[0]
