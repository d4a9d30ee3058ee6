"""Select the sales to sync and look up the seller that completes each lot's key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.functions.parsing import plain_id
from bidtrail.functions.text import is_blank
from bidtrail.operators.keyed import (
    first_per_key,
    last_per_key,
    salted_join,
    top_n_per_key,
)
from bidtrail.operators.pages import filter_non_empty_pages, extract_lot_rows

SALE_RUN_KEY = ["run_id", "auction_id"]


def filter_listings(
    listings: DataFrame, sale_ids: DataFrame | None = None, max_sales: int | None = None
) -> DataFrame:
    """Keep listings whose raw id is in ``sale_ids``, then the first ``max_sales`` of each run."""
    if sale_ids is not None:
        listings = listings.join(sale_ids, "auction_id", "left_semi")
    if max_sales is not None:
        listings = top_n_per_key(listings, ["run_id"], ["page_pos"], max_sales).drop(
            "place"
        )
    return listings


def filter_pages_by_sale(pages: DataFrame, sale_ids: DataFrame) -> DataFrame:
    """Keep all sale lists, and other pages only for sales whose raw id is in ``sale_ids``."""
    normalized_ids = sale_ids.select(plain_id(F.col("auction_id")).alias("auction_id"))
    is_sale_list = F.col("page_kind") == schemas.SALE_LIST
    matched_pages = pages.filter(~is_sale_list).join(
        normalized_ids, "auction_id", "left_semi"
    )
    return pages.filter(is_sale_list).unionByName(matched_pages)


def with_eligibility(listings: DataFrame) -> DataFrame:
    """Add the ``plain_id`` used to request a sale's lots, and a ``skip_reason`` if ineligible."""
    reason = F.when(is_blank(F.col("auctioneer")), "no_seller").when(
        F.col("plain_id").isNull(), "id_not_numeric"
    )
    with_plain_id = listings.withColumn("plain_id", plain_id(F.col("auction_id")))
    return with_plain_id.withColumn("skip_reason", reason)


def with_sync_outcome(listings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Apply :func:`with_eligibility` and also mark sales with no lots in the run as skipped."""
    lot_lists = filter_non_empty_pages(parsed, schemas.LOT_LIST).select(
        "run_id",
        F.col("auction_id").alias("plain_id"),
        F.col("row_count").alias("lot_count"),
    )
    reason = F.coalesce("skip_reason", F.when(F.col("lot_count").isNull(), "no_lots"))
    joined = with_eligibility(listings).join(lot_lists, ["run_id", "plain_id"], "left")
    return joined.withColumn("skip_reason", reason)


def get_links_with_seller(listings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return eligible sales' lot links, with the seller from each sale's last eligible listing."""
    eligible = with_eligibility(listings).filter(F.col("skip_reason").isNull())
    normalized = eligible.withColumn("auction_id", F.col("plain_id"))
    sellers = last_per_key(normalized, SALE_RUN_KEY, "page_pos").select(
        *SALE_RUN_KEY, "auctioneer"
    )
    # Join before exploding so the join is one-to-one, regardless of how many lots a sale has.
    return extract_lot_rows(
        filter_non_empty_pages(parsed, schemas.LOT_LIST).join(sellers, SALE_RUN_KEY),
        "auctioneer",
    )


def look_up_sellers(df: DataFrame, listings: DataFrame, salt_col: str) -> DataFrame:
    """Set each row's ``auctioneer`` from its sale's first listing in the same run.

    ``outcome`` is 'resolved', 'sale_not_listed' or 'seller_missing'. ``salt_col`` is used to salt
    the join and should distinguish rows within a sale and run.
    """
    has_seller = ~is_blank(F.col("auctioneer"))
    sellers = first_per_key(listings, SALE_RUN_KEY, "page_pos").select(
        *SALE_RUN_KEY,
        F.when(has_seller, F.col("auctioneer")).alias("auctioneer"),
        F.when(has_seller, "resolved").otherwise("seller_missing").alias("outcome"),
    )
    joined = salted_join(
        df.drop("auctioneer"), sellers, SALE_RUN_KEY, [salt_col], "left", salts=2
    )
    return joined.fillna("sale_not_listed", "outcome")


def newest_listings(listings: DataFrame) -> DataFrame:
    """Return each sale's last listing in its latest run. A null ``run_id`` has lowest priority."""
    return last_per_key(listings, ["auction_id"], "run_id", "page_pos")
