"""Serialise listings as JSON documents, one per page to keep document size bounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.lots import enrich_links
from bidtrail.operators.pages import (
    extract_detail_rows,
    filter_non_empty_pages,
    extract_lot_rows,
)
from bidtrail.schemas import SALE_LIST

# Lot fields included in a document, in output order.
LOT_FIELDS = [
    "lot_id",
    "auction_id",
    "auctioneer",
    "lot_number",
    "title",
    "current_bid",
    "time_remaining",
    "seconds_remaining",
    "image_url",
    "description",
    "location",
    "lot_images",
    "url",
]


def _to_json_document(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("document")


def sale_documents(parsed: DataFrame) -> DataFrame:
    """Serialise each sale list as a JSON object with ``total`` and ``sales``, keeping null fields."""
    total = F.col("row_count").cast("bigint").alias("total")
    return filter_non_empty_pages(parsed, SALE_LIST).select(
        "run_id",
        total,
        F.col("sales.auction_id").alias("auction_ids"),
        _to_json_document(total, "sales"),
    )


def lot_documents(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Serialise each lot list as a JSON object with page metadata and ``lots``, including details.

    ``extra_aggs`` are additional aggregates over each page's lots, appended as output columns.
    """
    page_cols = ["auction_id", "page_title", "page_info"]
    links = enrich_links(
        extract_lot_rows(parsed, "page_title", "page_info"), extract_detail_rows(parsed)
    )
    # Lot lists don't include the seller.
    links = links.withColumn("auctioneer", F.lit(None).cast("string"))
    lot_with_pos = F.struct("page_pos", F.struct(*LOT_FIELDS).alias("lot"))
    lot_lists = links.groupBy("run_id", *page_cols).agg(
        F.count("*").alias("total_lots"),
        F.count_if("detail_ok").alias("detailed_lots"),
        F.sort_array(F.collect_list(lot_with_pos))["lot"].alias("lots"),
        *extra_aggs,
    )
    return lot_lists.select(
        "run_id",
        *page_cols,
        "total_lots",
        "detailed_lots",
        F.col("lots.lot_id").alias("lot_ids"),
        _to_json_document(*page_cols, "total_lots", "lots"),
        *lot_lists.columns[len(lot_lists.columns) - len(extra_aggs) :],
    )
