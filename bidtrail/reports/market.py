"""Inventory and price reports by sale, seller, location, day and item type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.parsing import sale_day
from bidtrail.functions.text import (
    normalize_for_comparison,
    extract_matching_words,
    strip_tags,
)
from bidtrail.operators import medians
from bidtrail.operators.keyed import (
    salted_join,
    top_n_per_key,
    aggregate_with_subtotals,
)
from bidtrail.operators.live import live_lots
from bidtrail.operators.prices import with_latest_bid
from bidtrail.operators.sequences import bands
from bidtrail.schemas import LOT_ID_COLUMNS, LOT_KEY
from bidtrail.sources.workspace import checkpoint


def sale_results(sales: DataFrame, lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each sale's lot count, share of lots with a bid, and total, median and top bid."""
    lot_bids = with_latest_bid(lots, prices).withColumnRenamed("latest_bid", "bid")
    bid_histogram = medians.build_histogram(
        lot_bids, ["auction_id"], "bid", bands(prices, "bid")
    )
    sale_stats = bid_histogram.groupBy("auction_id").agg(
        F.sum("count").alias("lot_count"),
        F.max("total").alias("lots_with_bid"),
        (F.max("total") / F.sum("count")).alias("bid_share"),
        F.sum(F.col("bid") * F.col("count")).alias("total_bid"),
        medians.median("bid").alias("median_bid"),
        F.max("bid").alias("top_bid"),
    )
    sales_with_stats = sales.select("auction_id", "title", "is_live").join(
        sale_stats, "auction_id", "left"
    )
    return sales_with_stats.fillna(0, ["lot_count", "lots_with_bid"])


def seller_state_totals(
    sales: DataFrame, lots: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build a cube of sale, lot and bid totals by the lot's seller and its sale's state."""
    sale_totals = (
        with_latest_bid(lots, prices)
        .groupBy("auction_id", "auctioneer")
        .agg(
            F.count("*").alias("lots"),
            F.count("latest_bid").alias("with_bid"),
            F.sum("latest_bid").alias("amount"),
        )
        .join(sales.select("auction_id", "state"), "auction_id", "left")
    )
    return aggregate_with_subtotals(
        sale_totals,
        {"auctioneer": "seller", "state": "state"},
        F.count_distinct("auction_id").alias("sale_count"),
        F.zeroifnull(F.sum("lots")).alias("lot_count"),
        F.zeroifnull(F.sum("with_bid")).alias("lots_with_bid"),
        F.sum("amount").alias("total_bid"),
    )


def top_live_lots(
    sales: DataFrame, lots: DataFrame, prices: DataFrame, places: int = 3
) -> DataFrame:
    """Return the highest-bid lots of each live sale, with their share of the sale's total."""
    lot_bids = with_latest_bid(live_lots(sales, lots), prices).dropna(
        subset="latest_bid"
    )
    lot_bids = checkpoint(lot_bids.select(*LOT_ID_COLUMNS, "title", "latest_bid"))
    sale_totals = lot_bids.groupBy("auction_id").agg(F.sum("latest_bid").alias("total"))
    top_lots = top_n_per_key(
        lot_bids, ["auction_id"], [F.desc("latest_bid"), "auctioneer", "lot_id"], places
    )
    return top_lots.join(sale_totals, "auction_id").select(
        *["auction_id", "place", "auctioneer", "lot_id", "title", "latest_bid"],
        F.try_divide("latest_bid", "total").alias("share"),
    )


def comparable_prices(
    sales: DataFrame, lots: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare each live lot's bid with the median bid for its normalised title in other sales."""
    lots_with_status = lots.join(
        sales.select("auction_id", "is_live"), "auction_id", "left"
    )
    normalized = lots_with_status.select(
        *LOT_KEY, "is_live", normalize_for_comparison(F.col("title")).alias("form")
    )
    lot_bids = checkpoint(
        with_latest_bid(normalized.dropna(subset="form"), prices).drop("last_updated")
    )
    live_lot_bids = lot_bids.filter("is_live")
    comparables = lot_bids.filter(F.col("latest_bid") > 0).withColumnRenamed(
        "latest_bid", "bid"
    )
    chunk = bands(prices, "bid")
    other_sale_medians = medians.compute_leave_one_out_medians(
        comparables, live_lot_bids, "form", "auction_id", "bid", chunk
    )
    return salted_join(
        live_lot_bids, other_sale_medians, ["form", "auction_id"], ["lot_id"], salts=2
    ).select(
        *LOT_ID_COLUMNS,
        "latest_bid",
        F.col("size").alias("comparables"),
        F.col("median").alias("median_bid"),
        (F.col("latest_bid") / F.col("median")).alias("price_ratio"),
    )


def lots_by_location(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate lots and latest bids by the town and region parsed from the free-text location."""
    town, region = (
        normalize_for_comparison(F.get(F.split("location", ","), index))
        for index in (0, 1)
    )
    lot_locations = lots.select(
        *LOT_KEY, town.alias("town"), region.alias("region_code")
    )
    return (
        with_latest_bid(lot_locations, prices)
        .groupBy("town", "region_code")
        .agg(
            F.count("*").alias("lot_count"),
            F.count_distinct("auction_id").alias("sale_count"),
            F.count("latest_bid").alias("lots_with_bid"),
            F.sum("latest_bid").alias("total_bid"),
        )
    )


def sale_calendar(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Count sales and lots per day and state, parsing the day from each sale's free-text date."""
    return (
        sales.join(lots.groupBy("auction_id").count(), "auction_id", "left")
        .groupBy(sale_day(F.col("date")).alias("day"), "state")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if("is_live").alias("live_sales"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("lot_count"),
        )
    )


def search_live_lots(
    sales: DataFrame, lots: DataFrame, prices: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return one row per live lot and term that occurs as a word in its title or description."""
    # Extract the matching words map-side to avoid shuffling full descriptions.
    matches = lots.select(
        *LOT_KEY,
        extract_matching_words(F.col("title"), terms).alias("in_title"),
        extract_matching_words(strip_tags(F.col("description")), terms).alias(
            "in_description"
        ),
    )

    def count_hits(term: Column) -> Column:
        title_hits, description_hits = (
            F.size(F.filter(words_col, lambda word: F.lower(word) == term)).cast(
                "bigint"
            )
            for words_col in ("in_title", "in_description")
        )
        return F.struct(
            term.alias("term"),
            title_hits.alias("title_hits"),
            description_hits.alias("description_hits"),
        )

    matched_terms = F.array_distinct(
        F.transform(F.concat("in_title", "in_description"), F.lower)
    )
    hit_counts = matches.select(
        *LOT_KEY, F.inline(F.transform(matched_terms, count_hits))
    )
    return with_latest_bid(live_lots(sales, hit_counts), prices).select(
        *LOT_ID_COLUMNS, "term", "title_hits", "description_hits", "latest_bid"
    )
