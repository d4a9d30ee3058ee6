"""Extraction from landed pages and crawl health reports."""

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import pages as page_ops
from bidtrail.operators.sales import get_links_with_seller, with_sync_outcome
from bidtrail.plans import quarantine
from bidtrail.reports import crawl
from bidtrail.schemas import LINK_KEY, LISTING_KEY, LOT_DETAIL, LOT_LIST, SALE_LIST
from bidtrail.sources.folders import Dataset
from bidtrail.sources.store import Store


def _load_parsed_pages(spark: SparkSession, folder: str, *page_kinds: str) -> DataFrame:
    return page_ops.parse_pages(
        page_ops.filter_by_kind(Dataset(spark, folder).pages, *page_kinds)
    )


def select_run_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetch used for extraction and the number of attempts for each request.

    Selects the latest fetch with a body and a status below 400, so a failed retry never replaces a
    successful fetch.
    """
    return page_ops.get_latest_usable_fetches(Dataset(spark, folder).pages)


SELECT_RUN_PAGES_SQL = """
SELECT fetch_id, run_id, page_kind, auction_id, lot_id, fetched_at, attempts
FROM (SELECT *, count(DISTINCT fetch_id) OVER request AS attempts FROM raw_pages
      WINDOW request AS (PARTITION BY run_id, page_kind, auction_id, lot_id))
WHERE html IS NOT NULL AND http_status < 400
QUALIFY row_number() OVER (PARTITION BY run_id, page_kind, auction_id, lot_id
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per sale from each sale list, numbered in page order."""
    return page_ops.extract_sale_rows(
        _load_parsed_pages(spark, folder, SALE_LIST)
    ).drop("scraped_at")


def extract_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one row per lot from each lot list, parsing its bid and countdown as numbers."""
    return page_ops.extract_lot_rows(_load_parsed_pages(spark, folder, LOT_LIST)).drop(
        "scraped_at"
    )


def extract_lot_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the description, location and images from the landed detail pages."""
    return page_ops.extract_detail_rows(_load_parsed_pages(spark, folder, LOT_DETAIL))


def extract_lot_page_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, size and pagination ('Page N of M') of each lot list.

    Crawlers fetch only the first page, so ``has_more`` flags partially crawled sales.
    """
    return page_ops.extract_lot_page_metadata(
        _load_parsed_pages(spark, folder, LOT_LIST)
    )


def stamp_lot_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Add the seller to each extracted lot to complete its key, as the sync does before writing.

    Lot lists do not include the seller, so it is taken from the run's sale list. Lots without a
    usable seller and numeric ID from that list are dropped.
    """
    listings_df = page_ops.extract_sale_rows(
        _load_parsed_pages(spark, folder, SALE_LIST)
    )
    return get_links_with_seller(
        listings_df, _load_parsed_pages(spark, folder, LOT_LIST)
    ).select(
        *LINK_KEY,
        *[
            "lot_id",
            "auctioneer",
            "lot_number",
            "title",
            "current_bid",
            "image_url",
            "url",
        ],
        "scraped_at",
    )


def skipped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale listings whose lots the sync would skip, with the skip reason."""
    listings_df = page_ops.extract_sale_rows(
        _load_parsed_pages(spark, folder, SALE_LIST)
    )
    outcomes_df = with_sync_outcome(
        listings_df, _load_parsed_pages(spark, folder, LOT_LIST)
    )
    skipped_df = outcomes_df.dropna(subset="skip_reason")
    return skipped_df.select(*LISTING_KEY, "auction_id", "auctioneer", "skip_reason")


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Copy failed, superseded and empty pages to ``quarantined_pages``, and list them."""
    pages_df = Dataset(spark, folder).pages
    store = Store.scratch(spark)
    rejected_df = page_ops.find_rejected_pages(pages_df, page_ops.parse_pages(pages_df))
    quarantine.quarantine_rows(store, quarantine.PAGES, rejected_df)
    quarantined_df = store.table(quarantine.PAGES).published()
    return quarantined_df.select(
        "fetch_id", "run_id", "page_kind", "auction_id", "lot_id", "reason"
    )


def late_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-order fetches that landed after a page from a newer run of the same crawler."""
    return crawl.late_pages(Dataset(spark, folder).pages)


LATE_PAGES_SQL = """
SELECT p.fetch_id, p.crawler_id, p.run_id, p.page_kind, max(e.run_id) AS newest_run_id,
       epoch_us(p.landed_at) - epoch_us(p.fetched_at) AS delay_micros
FROM raw_pages p
JOIN raw_pages e
  ON e.crawler_id = p.crawler_id AND e.run_id > p.run_id AND e.landed_at < p.landed_at
GROUP BY ALL
"""


def field_fill_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily fill rate of each optional extracted field.

    A sudden drop from ``previous_rate`` usually means that the site has changed its markup.
    """
    return crawl.field_fill(page_ops.parse_pages(Dataset(spark, folder).pages))


def crawl_cycle_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's start, end and delay relative to the one-minute crawl interval."""
    return crawl.cycle_timing(Dataset(spark, folder).pages)


CRAWL_CYCLE_TIMING_SQL = """
SELECT *, epoch_us(started_at) - epoch_us(due_at) AS delay_micros
FROM (
    SELECT *, greatest(lag(started_at) OVER w + INTERVAL 60 SECOND, lag(ended_at) OVER w) AS due_at
    FROM (SELECT crawler_id, run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
                 count(DISTINCT fetch_id) AS fetches
          FROM raw_pages GROUP BY ALL)
    WINDOW w AS (PARTITION BY crawler_id ORDER BY run_id))
"""


def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find crawler outages (three or more consecutive failures) and their recovery times."""
    return crawl.outages(Dataset(spark, folder).pages)


FETCH_OUTAGES_SQL = """
WITH fetches AS (
    SELECT DISTINCT fetch_id, crawler_id, auction_id, fetched_at,
           html IS NULL OR http_status IS NULL OR http_status >= 400 AS failed
    FROM raw_pages),
numbered AS (
    SELECT *, lead(fetched_at) OVER w AS next_at,
           row_number() OVER w
           - row_number() OVER (PARTITION BY crawler_id, failed ORDER BY fetched_at, fetch_id)
           AS series
    FROM fetches WINDOW w AS (PARTITION BY crawler_id ORDER BY fetched_at, fetch_id))
SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, crawler_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
       count(DISTINCT auction_id) AS sales_hit,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM numbered WHERE failed GROUP BY crawler_id, series HAVING count(*) >= 3
"""


def detail_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report detail page failures, attempts per completed lot and redundant fetches by sale.

    A fetch counts as ``needless`` if an earlier one already returned a description and images.
    """
    return crawl.detail_retries(Dataset(spark, folder).detail_sightings)


DETAIL_RETRY_REPORT_SQL = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY auction_id, lot_id ORDER BY run_id) AS attempt
    FROM (SELECT DISTINCT * FROM detail_sightings)),
per_lot AS (
    SELECT auction_id, lot_id, count(*) AS n,
           count(*) FILTER (coalesce(description, location) IS NULL AND lot_images = []) AS failed,
           min(attempt) FILTER (description IS NOT NULL AND lot_images <> []) AS completed_by
    FROM attempts GROUP BY ALL)
SELECT auction_id, count(*) AS lot_count, sum(n)::BIGINT AS attempts,
       sum(failed)::BIGINT AS failures, count(*) - count(completed_by) AS never_complete,
       coalesce(sum(n - completed_by), 0)::BIGINT AS needless, avg(completed_by) AS mean_attempts
FROM per_lot GROUP BY ALL
"""
