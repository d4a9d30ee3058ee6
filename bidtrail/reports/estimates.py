"""Approximate metrics from fixed-size sketches, for when exact results aren't worth the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import aggregate_with_subtotals
from bidtrail.operators.prices import latest_bids
from bidtrail.operators.sightings import has_seller
from bidtrail.schemas import LOT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_MERGE_BUCKETS = 256


def distinct_lots(lot_sightings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct lots per seller and day; totals merge HLL sketches to avoid double counting.

    The standard error is about 1.04 / sqrt(2 ** sketch_bits), or 0.8% by default.
    """
    sketches = (
        lot_sightings.filter(has_seller())
        .groupBy("auctioneer", F.col("seen_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64(*LOT_KEY), sketch_bits).alias("sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("lot_estimate")
    return aggregate_with_subtotals(
        sketches, {"auctioneer": "seller", "day": "day"}, estimate
    )


def bid_quantiles(
    prices: DataFrame, sales: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate quantiles of the lots' latest bids, by state and sale type."""
    bids = latest_bids(prices).dropna(subset="latest_bid")
    estimates = F.percentile_approx(
        "latest_bid", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        bids.join(
            sales.select("auction_id", "state", "auction_type"), "auction_id", "left"
        )
        .groupBy("state", "auction_type")
        .agg(
            F.count("*").alias("lot_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def busiest_sales(lot_sightings: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every sale with at least ``share`` of all rows, and none with less than half of that.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the total. It is sized
    to keep the error under a tenth of ``share``, and the threshold is midway between the two bounds.
    """
    num_candidates = math.ceil(2 / share)
    num_counters = math.ceil(35 / share)
    # Merge the per-task sketches in two stages, so no single task has to merge them all.
    partial_sketches = (
        lot_sightings.withColumn(
            "merger", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(auction_id, {num_counters})").alias(
                "part"
            ),
            F.count("*").alias("rows"),
        )
    )
    merge_expr = f"approx_top_k_combine(part, {num_counters})"
    # A global aggregate would emit an empty sketch per empty partition, which Spark can't serialise.
    top_k = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate({merge_expr}, {num_candidates})").alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = top_k.select(
        F.inline("top").alias("auction_id", "row_estimate"), "total_rows"
    )
    return estimates.filter(F.col("row_estimate") >= 0.75 * share * F.col("total_rows"))
