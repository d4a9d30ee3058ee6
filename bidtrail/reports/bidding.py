"""Reports on the bidding activity of each lot."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.bids import classify_bid_change
from bidtrail.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    seconds_between,
    timestamp_literal,
)
from bidtrail.operators import medians
from bidtrail.operators.keyed import last_per_key, salted_join, top_n_per_key
from bidtrail.operators.prices import (
    compute_daily_ohlc,
    get_price_points,
    apply_window_steps,
)
from bidtrail.operators.sequences import (
    bands,
    max_before,
    min_before,
    position,
    lag_struct,
    with_chunked_windows,
    total,
)
from bidtrail.operators.sightings import deduplicate_links_per_run
from bidtrail.schemas import LOT_ID_COLUMNS, LOT_KEY
from bidtrail.sources.workspace import checkpoint

# Countdowns over a year are treated as invalid, and close time shifts of up to a minute as jitter.
LONGEST_COUNTDOWN_SECONDS = 365 * DAY
CLOSE_JITTER_SECONDS = 60


def bid_summary(prices: DataFrame) -> DataFrame:
    """Return each lot's opening, peak and last bid, raise and drop counts, and median raise."""
    price_points = apply_window_steps(
        get_price_points(prices.dropna(subset="bid")), before=lag_struct("bid")
    )
    bid_delta = F.col("bid") - F.col("before.bid")
    change_cols = {"raise": F.when(bid_delta > 0, bid_delta), "dropped": bid_delta < 0}
    bid_changes = checkpoint(price_points.withColumns(change_cols).drop("before"))

    price_point = F.struct("scraped_at", "bid")
    raise_histogram = medians.build_histogram(
        bid_changes,
        LOT_KEY,
        "raise",
        bands(bid_changes, "raise"),
        F.min(price_point).alias("first"),
        F.max(price_point).alias("last"),
        F.max("bid").alias("peak"),
        F.count_if("dropped").alias("drops"),
    )
    summary = raise_histogram.groupBy(*LOT_KEY).agg(
        F.min("first")["scraped_at"].alias("first_at"),
        F.min("first")["bid"].alias("opening_bid"),
        F.max("last")["scraped_at"].alias("last_at"),
        F.max("last")["bid"].alias("last_bid"),
        F.max("peak").alias("peak_bid"),
        F.max("total").alias("raises"),
        F.sum("drops").alias("drops"),
        medians.median("raise").alias("median_raise"),
    )
    return summary.select(*LOT_ID_COLUMNS, *summary.drop(*LOT_ID_COLUMNS).columns)


def retractions(prices: DataFrame) -> DataFrame:
    """Return each price point where a bid dropped or became null, with its recovery time."""
    price_points = apply_window_steps(
        get_price_points(prices),
        before=lag_struct("bid"),
        peak=max_before(F.col("bid")),
        at=position(),
        length=total(F.lit(1)),
    ).withColumn("previous_bid", F.col("before.bid"))
    bid = F.col("bid")
    previous_bid = F.col("previous_bid")
    peak = F.col("peak")
    is_drop = previous_bid.isNotNull() & (bid.isNull() | (bid < previous_bid))
    # Only a rise from below the lot's peak can be a recovery, so lots with no drop are filtered out.
    is_rise_from_below_peak = previous_bid.isNull() | (
        (previous_bid < bid) & (previous_bid < peak)
    )
    is_rebound = bid.isNotNull() & peak.isNotNull() & is_rise_from_below_peak
    bid_events = price_points.filter(is_drop | is_rebound).select(
        *LOT_KEY,
        "scraped_at",
        "previous_bid",
        "bid",
        "at",
        "length",
        is_drop.alias("falls"),
    )
    return _with_recovery(checkpoint(bid_events)).select(
        *LOT_ID_COLUMNS,
        "scraped_at",
        classify_bid_change(bid, previous_bid).alias("kind"),
        "previous_bid",
        "bid",
        "recovered_at",
    )


def _with_recovery(bid_events: DataFrame) -> DataFrame:
    """For each bid drop, find the earliest later rebound that reaches the pre-drop bid.

    Joining drops to all later rebounds would be quadratic. Instead, each lot's sequence is bisected
    recursively: any drop and later rebound lie in the first and second half of exactly one block.
    Within a block only the amount matters, so a running minimum of the rebound time, in descending
    order of amount, gives the recovery time.
    """
    level = F.col("level")
    levels = F.sequence(F.lit(0), F.length(F.bin("length")))
    in_first_half = F.getbit("at", level) == 0
    amount = F.when(F.col("falls"), F.col("previous_bid")).otherwise(F.col("bid"))
    block_events = (
        bid_events.withColumn("level", F.explode(levels))
        .filter(in_first_half == F.col("falls"))
        .withColumns({"block": F.expr("shiftright(at, level + 1)"), "depth": -amount})
    )
    # Deduplicate amounts per block, so a lot that alternates between two bids yields few rows.
    block_key = [*LOT_KEY, "level", "block"]
    distinct_amounts = block_events.groupBy(*block_key, "depth", "falls").agg(
        F.min("scraped_at").alias("first_at")
    )
    recoveries = with_chunked_windows(
        distinct_amounts,
        block_key,
        ["depth", "falls"],
        F.floor(8 * F.asinh("depth")),
        recovered_at=min_before(F.when(~F.col("falls"), F.col("first_at"))),
    ).filter("falls")
    joined = salted_join(
        block_events, recoveries, [*block_key, "depth", "falls"], ["at"], salts=2
    )
    grouped_drops = joined.groupBy(*LOT_KEY, "scraped_at", "previous_bid", "bid")
    return grouped_drops.agg(F.min("recovered_at").alias("recovered_at"))


def daily_movers(prices: DataFrame, lots: DataFrame, places: int = 10) -> DataFrame:
    """Return the lots with the largest bid increase each day, breaking ties by lot key."""
    daily_changes = compute_daily_ohlc(prices).withColumn(
        "rise", F.col("close_bid") - F.col("open_bid")
    )
    top_movers = top_n_per_key(
        daily_changes.filter(F.col("rise") > 0),
        ["day"],
        [F.desc("rise"), *LOT_ID_COLUMNS],
        places,
    )
    return top_movers.join(lots.select(*LOT_KEY, "title"), LOT_KEY, "left").select(
        "day",
        "place",
        *LOT_ID_COLUMNS,
        "title",
        F.col("open_bid").alias("previous_bid"),
        "close_bid",
        "rise",
    )


def late_uplift(prices: DataFrame, closing_seconds: int = HOUR) -> DataFrame:
    """Per sale, compare final bids with the bids ``closing_seconds`` before each lot's last one."""
    bids = prices.dropna(subset="bid")
    cutoffs = bids.groupBy(*LOT_KEY).agg(
        add_seconds(F.max("scraped_at"), -closing_seconds).alias("cutoff")
    )
    price_point = F.struct("scraped_at", "bid")
    is_early = F.col("scraped_at") <= F.col("cutoff")
    lot_bids = (
        salted_join(get_price_points(bids), cutoffs, LOT_KEY, ["scraped_at"], salts=4)
        .groupBy(*LOT_KEY)
        .agg(
            F.max(price_point)["bid"].alias("final"),
            F.coalesce(F.max(F.when(is_early, price_point))["bid"], F.lit(0.0)).alias(
                "earlier"
            ),
        )
    )
    sale_totals = lot_bids.groupBy("auctioneer", "auction_id").agg(
        F.count("*").alias("lot_count"),
        F.count_if(F.col("final") > F.col("earlier")).alias("late_lots"),
        F.sum("final").alias("final_total"),
        F.sum("earlier").alias("earlier_total"),
    )
    return sale_totals.withColumn(
        "earlier_share", F.try_divide("earlier_total", "final_total")
    )


def bids_at_go_live(sale_sightings: DataFrame, lot_sightings: DataFrame) -> DataFrame:
    """Return each lot's bid as of its sale's first live run, and its latest bid."""
    live_sightings = sale_sightings.filter("is_live")
    first_live_runs = live_sightings.groupBy("auction_id").agg(
        F.min("run_id").alias("live_run_id")
    )
    joined = salted_join(
        deduplicate_links_per_run(lot_sightings),
        first_live_runs,
        ["auction_id"],
        ["run_id"],
    )
    seen_by_go_live = F.col("run_id") <= F.col("live_run_id")
    return joined.groupBy(*LOT_ID_COLUMNS, "live_run_id").agg(
        F.max_by("current_bid", F.when(seen_by_go_live, F.col("run_id"))).alias(
            "bid_at_live"
        ),
        F.max_by("current_bid", "run_id").alias("last_bid"),
        F.count_if(~seen_by_go_live).alias("sightings_after"),
    )


def closing_soon(
    lot_sightings: DataFrame, moment: datetime, within_seconds: int = DAY
) -> DataFrame:
    """Return lots closing within ``within_seconds``, using their latest countdown as of ``moment``."""
    as_of = timestamp_literal(moment)
    sightings_as_of = deduplicate_links_per_run(lot_sightings).filter(
        F.col("seen_at") <= as_of
    )
    # Compare in seconds, because a very large countdown would overflow a timestamp.
    elapsed = seconds_between(F.col("scraped_at"), as_of)
    is_closing_soon = F.col("seconds_remaining").between(
        elapsed + 1, elapsed + within_seconds
    )
    closes_at = add_seconds(F.col("scraped_at"), F.col("seconds_remaining")).alias(
        "closes_at"
    )
    latest_sightings = last_per_key(sightings_as_of, LOT_KEY, "run_id")
    return latest_sightings.filter(is_closing_soon).select(
        *LOT_ID_COLUMNS, "title", "current_bid", closes_at
    )


def closing_extensions(lot_sightings: DataFrame) -> DataFrame:
    """Summarise close time extensions per extended lot: count, duration and count with a new bid."""
    has_valid_countdown = F.col("seconds_remaining").between(
        1, LONGEST_COUNTDOWN_SECONDS
    )
    close_time = add_seconds(F.col("scraped_at"), F.col("seconds_remaining")).alias(
        "close"
    )
    valid_sightings = deduplicate_links_per_run(lot_sightings).filter(
        has_valid_countdown
    )
    with_previous = with_chunked_windows(
        valid_sightings.select(*LOT_KEY, "run_id", "current_bid", close_time),
        LOT_KEY,
        ["run_id"],
        bands(lot_sightings, "run_id"),
        before=lag_struct("close", "current_bid"),
    )
    shift_seconds = seconds_between(F.col("before.close"), F.col("close"))
    is_extended = shift_seconds > CLOSE_JITTER_SECONDS
    bid = F.col("current_bid")
    has_new_bid = F.coalesce(bid > F.col("before.current_bid"), bid.isNotNull())
    extension_stats = with_previous.groupBy(*LOT_ID_COLUMNS).agg(
        F.count_if(is_extended).alias("extensions"),
        F.sum(F.when(is_extended, shift_seconds)).alias("extended_seconds"),
        F.count_if(is_extended & has_new_bid).alias("with_new_bid"),
        F.min_by("close", "run_id").alias("first_close"),
        F.max_by("close", "run_id").alias("last_close"),
    )
    return extension_stats.filter(F.col("extensions") > 0)
