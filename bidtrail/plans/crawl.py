"""Fetch pages from the site, either as a full crawl cycle for the sync or for sales by id.

A cycle has three phases, each distributed across the executors: sale lists, lot lists for eligible
sales, and detail pages for new or incomplete lots only.
"""

import logging
import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail import schemas, site
from bidtrail.functions import urls
from bidtrail.functions.times import seconds_between, timestamp_literal, utc_now
from bidtrail.operators import documents, sales
from bidtrail.operators.extent import compute_key_extent
from bidtrail.operators.keyed import last_per_key
from bidtrail.operators.lots import COMPLETE_DETAILS_MASK, get_detail_state
from bidtrail.operators.pages import (
    fetch_failure_reason,
    extract_lot_rows,
    parse_pages,
    extract_sale_rows,
)
from bidtrail.plans.listings import export_documents
from bidtrail.plans.options import SyncOptions
from bidtrail.schemas import LOT_DETAIL, LOT_KEY, LOT_LIST, SALE_LIST
from bidtrail.sources.folders import read_pages
from bidtrail.sources.web import SNAPSHOT_KEY, Fetcher
from bidtrail.sources.workspace import checkpoint, publish_folder

log = logging.getLogger(__name__)

# A run id is the start time in epoch seconds, followed by six digits identifying the crawler.
MAX_CRAWLERS = 1_000_000


def build_single_crawler_run(
    spark: SparkSession, crawler_id: int, base_url: str = site.BASE_URL
) -> DataFrame:
    """Build a run for one crawler, starting now from the site's main sale list."""
    if not 0 <= crawler_id < MAX_CRAWLERS:
        raise ValueError(f"a crawler id lies between 0 and {MAX_CRAWLERS - 1}")
    crawler = spark.range(crawler_id, crawler_id + 1).toDF("crawler_id")
    run_id = F.col("crawler_id") + int(time.time()) * MAX_CRAWLERS
    return crawler.withColumns(
        {"run_id": run_id, "url": urls.build_sale_list_url(base_url)}
    )


def build_snapshot_runs(
    site_pages: DataFrame, base_url: str = site.BASE_URL
) -> DataFrame:
    """Build one run per site snapshot, with ids ordered by snapshot time and then by crawler."""
    epoch_seconds = seconds_between(
        timestamp_literal(datetime(1970, 1, 1)), F.col("copied_at")
    )
    crawler_rank = F.row_number().over(
        Window.partitionBy("copied_at").orderBy("crawler_id")
    )
    run_columns = {
        "run_id": epoch_seconds * MAX_CRAWLERS + crawler_rank - 1,
        "url": urls.build_sale_list_url(base_url),
    }
    return checkpoint(
        site_pages.select(*SNAPSHOT_KEY).distinct().withColumns(run_columns)
    )


def crawl(
    runs: DataFrame,
    fetch: Fetcher,
    stored_lots: DataFrame,
    landing_folder: str,
    options: SyncOptions = SyncOptions(),
    page_size: int = site.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Execute the runs, land all their pages as one batch and return the landed pages.

    ``runs`` has run_id, crawler_id and the ``url`` of the sale list that the run starts from.
    """
    _check_page_size(page_size)
    base_url = options.base_url
    sale_lists = _fetch_and_checkpoint(
        fetch, SALE_LIST, runs.select("run_id", "url"), runs
    )
    listings = checkpoint(
        options.select(extract_sale_rows(parse_pages(sale_lists, base_url)))
    )

    eligible = sales.with_eligibility(listings).filter(F.col("skip_reason").isNull())
    requested_sales = eligible.select("run_id", F.col("plain_id").alias("auction_id"))
    lot_lists = _fetch_lot_lists(fetch, requested_sales, runs, base_url, page_size)

    lots_in_scope = stored_lots.filter(compute_key_extent(requested_sales).covers())
    complete_lots = get_detail_state(lots_in_scope).filter(
        F.col("stored") == COMPLETE_DETAILS_MASK
    )
    links = sales.get_links_with_seller(listings, parse_pages(lot_lists, base_url))
    details = _fetch_details(
        fetch, links.join(complete_lots, LOT_KEY, "left_anti"), runs, base_url
    )
    return _write_to_landing(
        sale_lists.unionByName(lot_lists).unionByName(details), landing_folder
    )


def match_sales_to_latest_snapshots(
    sale_ids: DataFrame,
    site_pages: DataFrame,
    runs: DataFrame,
    base_url: str,
    page_size: int,
) -> DataFrame:
    """Match each sale to the run of the latest snapshot containing its lot list; null if none."""
    url = urls.build_lot_list_url(F.col("auction_id"), base_url, page_size)
    requested_sales = sale_ids.select("auction_id", url.alias("url")).distinct()
    snapshot_urls = site_pages.select(*SNAPSHOT_KEY, "url").join(
        runs.drop("url"), SNAPSHOT_KEY
    )
    return requested_sales.join(
        last_per_key(snapshot_urls, ["url"], "run_id"), "url", "left"
    ).drop("url")


def fetch_sales(
    requested_sales: DataFrame,
    fetch: Fetcher,
    output_folder: str,
    base_url: str = site.BASE_URL,
    page_size: int = site.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Write a JSON document for each sale with all its lots' details, whether it is listed or not.

    ``requested_sales`` has one row per auction_id, with the run_id and crawler_id to use for the
    fetch. Returns these rows with the ``outcome`` and the document. No sale list is fetched and no
    table is read.
    """
    _check_page_size(page_size)
    requested_sales = checkpoint(requested_sales)
    sales_with_run = requested_sales.dropna(subset="run_id")
    lot_lists = _fetch_lot_lists(
        fetch, sales_with_run, sales_with_run, base_url, page_size
    )
    parsed_lot_lists = checkpoint(parse_pages(lot_lists, base_url))
    details = _fetch_details(
        fetch, extract_lot_rows(parsed_lot_lists), sales_with_run, base_url
    )
    parsed = parsed_lot_lists.unionByName(checkpoint(parse_pages(details, base_url)))
    image_count = F.sum(F.size("lot_images")).alias("image_count")
    exported = export_documents(
        documents.lot_documents(parsed, image_count),
        lot_lists.unionByName(details),
        parsed,
        output_folder,
    )

    failure_reasons = lot_lists.select(
        "auction_id", F.coalesce(fetch_failure_reason(), F.lit("no_lots"))
    )
    outcome = F.when(F.col("document").isNotNull(), "ok").otherwise(F.col("failure"))
    return (
        requested_sales.join(
            failure_reasons.toDF("auction_id", "failure"), "auction_id", "left"
        )
        .join(exported.drop("run_id"), "auction_id", "left")
        .select(
            *requested_sales.columns,
            F.coalesce(outcome, F.lit("no_response")).alias("outcome"),
            F.coalesce("lot_ids", F.array()).alias("lot_ids"),
            *["detailed_lots", "image_count", "document"],
        )
        .fillna(0, ["detailed_lots", "image_count"])
    )


def _check_page_size(page_size: int) -> None:
    if not 1 <= page_size <= site.MAX_PAGE_SIZE:
        raise ValueError(f"a page holds between 1 and {site.MAX_PAGE_SIZE} lots")


def _fetch_lot_lists(
    fetch: Fetcher,
    requested_sales: DataFrame,
    runs: DataFrame,
    base_url: str,
    page_size: int,
) -> DataFrame:
    url = urls.build_lot_list_url(F.col("auction_id"), base_url, page_size).alias("url")
    return _fetch_and_checkpoint(
        fetch, LOT_LIST, requested_sales.select(*sales.SALE_RUN_KEY, url), runs
    )


def _fetch_details(
    fetch: Fetcher, links: DataFrame, runs: DataFrame, base_url: str
) -> DataFrame:
    url = urls.lot_url(F.col("auction_id"), F.col("lot_id"), base_url).alias("url")
    return _fetch_and_checkpoint(
        fetch, LOT_DETAIL, links.select(*schemas.DETAIL_KEY, url), runs
    )


def _fetch_and_checkpoint(
    fetch: Fetcher, page_kind: str, requests: DataFrame, runs: DataFrame
) -> DataFrame:
    """Fetch distinct requests, checkpointing responses to shared storage to avoid refetching."""
    null_id = F.lit(None).cast("string")
    missing_columns = {
        name: null_id
        for name in ("auction_id", "lot_id")
        if name not in requests.columns
    }
    metadata_columns = {
        "fetch_id": F.xxhash64("run_id", "url"),
        "page_kind": F.lit(page_kind),
    }
    requests_with_crawler = requests.distinct().join(
        runs.select("run_id", "crawler_id").distinct(), "run_id"
    )
    return checkpoint(
        fetch(checkpoint(requests_with_crawler)).withColumns(
            missing_columns | metadata_columns
        )
    )


def _write_to_landing(pages: DataFrame, landing_folder: str) -> DataFrame:
    """Write pages to a hidden staging folder, then rename it so readers never see partial runs."""
    spark = pages.sparkSession
    name = f"cycle-{uuid.uuid4().hex}"
    staging_folder = f"{landing_folder}/_{name}"
    final_folder = f"{landing_folder}/{name}"
    pages.withColumn("landed_at", utc_now()).select(
        *schemas.RAW_PAGES.names
    ).write.parquet(staging_folder)
    publish_folder(spark, staging_folder, final_folder)
    log.info("pages landed in %s", final_folder)
    return read_pages(spark, final_folder)
