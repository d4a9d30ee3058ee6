"""Appends, corrections and point-in-time queries for the change-only price history.

Price timestamps have one-second precision, so a lot can have several bids with the same timestamp.
Throughout the library, ties resolve to the highest bid, with null ordered lowest.
"""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.bids import BID_TOLERANCE, bid_changed
from bidtrail.functions.times import WEEK, period_index, timestamp_literal
from bidtrail.operators.extent import KeyExtent, compute_key_extent
from bidtrail.operators.keyed import last_per_key, salted_join
from bidtrail.operators.sequences import (
    WindowStep,
    bands,
    max_before,
    lag_struct,
    with_chunked_windows,
    get_values_per_band,
    build_scd2_versions,
)
from bidtrail.schemas import LOT_ID_COLUMNS, LOT_KEY

# Lot link columns required to build the price history.
LINK_COLUMNS = [*LOT_KEY, "run_id", "page_pos", "current_bid", "scraped_at"]
_OBSERVATION_COLUMNS = ["run_id", "recorded", "bid", "scraped_at"]


def latest_bids(prices: DataFrame) -> DataFrame:
    """Return the latest recorded bid for each lot, even if that bid is null."""
    latest = prices.groupBy(*LOT_KEY).agg(
        F.max(F.struct("scraped_at", "bid")).alias("latest")
    )
    return latest.select(
        *LOT_ID_COLUMNS,
        F.col("latest.bid").alias("latest_bid"),
        F.col("latest.scraped_at").alias("last_updated"),
    )


def with_latest_bid(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``latest_bid`` and ``last_updated``; both are null for a lot without price rows."""
    return lots.join(latest_bids(prices), LOT_KEY, "left")


def with_price_stats(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price_rows``, counting duplicates, and the columns of :func:`with_latest_bid`."""
    latest = F.max(F.struct("scraped_at", "bid"))
    stats = prices.groupBy(*LOT_KEY).agg(
        F.count("*").alias("price_rows"),
        latest["bid"].alias("latest_bid"),
        latest["scraped_at"].alias("last_updated"),
    )
    joined = lots.join(stats, LOT_KEY, "left").fillna(0, "price_rows")
    return joined.select(*lots.columns, "price_rows", "latest_bid", "last_updated")


def get_price_points(prices: DataFrame) -> DataFrame:
    """Return the highest bid per lot and second."""
    return prices.groupBy(*LOT_KEY, "scraped_at").agg(F.max("bid").alias("bid"))


def apply_window_steps(points: DataFrame, **steps: WindowStep) -> DataFrame:
    """Apply window steps to each lot's price points, chunked by week to bound partition size."""
    return with_chunked_windows(points, LOT_KEY, ["scraped_at"], _week_index(), **steps)


def _week_index() -> Column:
    return period_index(F.col("scraped_at"), WEEK)


def compute_bid_extent(links: DataFrame) -> KeyExtent:
    """Collect the link statistics needed to plan :func:`compute_price_changes` in one pass."""
    return compute_key_extent(links, flag=_may_drift())


def _may_drift() -> Column:
    # At magnitudes of 4 and above, the gap between adjacent doubles is well over the tolerance.
    return F.expr("abs(current_bid) < 4 AND current_bid != round(current_bid, 12)")


def compute_price_changes(
    links: DataFrame, history: DataFrame, extent: KeyExtent | None = None
) -> DataFrame:
    """Return the rows to append to ``history`` so that it records every bid change in ``links``.

    A lot's bid in a run comes from its last link in that run. Existing ``history`` rows are
    included in the comparison in run order (null runs first), so they are never emitted again.
    If ``extent`` is supplied from :func:`compute_bid_extent`, this only builds a query plan.
    """
    bid = F.col("current_bid")
    incoming = links.select(
        *LOT_KEY, "run_id", "page_pos", bid.alias("bid"), "scraped_at"
    )
    recorded = history.selectExpr(
        *LOT_KEY, "run_id", "true AS recorded", "bid", "scraped_at"
    )
    combined = incoming.unionByName(recorded, allowMissingColumns=True)
    observations = last_per_key(
        combined, [*LOT_KEY, "run_id"], "recorded", "page_pos", "scraped_at", "bid"
    )
    observations = observations.drop("page_pos")

    extent = extent or compute_bid_extent(links)
    needs_chunking = extent.most_runs > get_values_per_band(links.sparkSession)
    chunk = bands(links, "run_id") if needs_chunking else None
    if extent.is_flagged:
        drift_keys = links.filter(_may_drift()).select(*LOT_KEY)
        drift_filtered = _filter_recorded_observations(
            observations.join(drift_keys, LOT_KEY, "left_semi"), chunk
        )
        observations = observations.join(drift_keys, LOT_KEY, "left_anti").unionByName(
            drift_filtered
        )
    with_previous = with_chunked_windows(
        observations,
        LOT_KEY,
        ["run_id"],
        chunk,
        before=lag_struct(*_OBSERVATION_COLUMNS),
    )
    is_new_change = F.col("recorded").isNull() & bid_changed(
        F.col("bid"), F.col("before.bid")
    )
    return with_previous.filter(is_new_change).select(
        *LOT_ID_COLUMNS,
        "run_id",
        "bid",
        F.col("before.bid").alias("previous_bid"),
        "scraped_at",
    )


def _filter_recorded_observations(
    observations: DataFrame, chunk: Column | None
) -> DataFrame:
    """Keep only the observations to record when changes below the tolerance can accumulate.

    Each bid is compared with the last *recorded* bid, which small changes can drift away from.
    A change of more than twice the tolerance is always recorded and starts a new segment, so only
    the small changes within a segment need sequential processing. A task streams through each
    segment, keeping only the last recorded bid as state.
    """
    bid = F.col("bid")
    previous_bid = F.col("before.bid")
    with_previous = with_chunked_windows(
        observations,
        LOT_KEY,
        ["run_id"],
        chunk,
        before=lag_struct(*_OBSERVATION_COLUMNS),
    )
    is_always_recorded = F.coalesce(
        "recorded", F.abs(bid - previous_bid) > 2 * BID_TOLERANCE, F.lit(True)
    )
    changes = with_previous.filter(F.col("recorded") | ~bid.eqNullSafe(previous_bid))
    changes = changes.withColumn("opens", is_always_recorded).drop("before")
    segment_start = F.when(F.col("opens"), F.struct(*_OBSERVATION_COLUMNS))
    with_segment_start = with_chunked_windows(
        changes, LOT_KEY, ["run_id"], chunk, opened=max_before(segment_start)
    )
    segments = with_segment_start.repartition(
        *LOT_KEY, F.coalesce(segment_start, "opened")["run_id"]
    ).drop("opened")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_recorded_bid = None
        for batch in batches:
            keep_mask = []
            for is_segment_start, amount in zip(
                batch["opens"].to_pylist(), batch["bid"].to_pylist()
            ):
                keep_mask.append(
                    is_segment_start or abs(amount - last_recorded_bid) > BID_TOLERANCE
                )
                last_recorded_bid = amount if keep_mask[-1] else last_recorded_bid
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    sorted_segments = segments.sortWithinPartitions(*LOT_KEY, "run_id")
    return sorted_segments.mapInArrow(filter_batches, sorted_segments.schema).drop(
        "opens"
    )


def compute_price_corrections(links: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows to 'add' or 'withdraw' to reconcile ``history`` with ``links``.

    ``links`` must contain all records for its lots from some run onwards.
    """
    lot_run_key = [*LOT_KEY, "run_id"]
    price_columns = [*LOT_ID_COLUMNS, "run_id", "bid", "scraped_at"]
    visited_keys = links.select(*lot_run_key, F.lit(True).alias("visited")).distinct()
    flagged_history = salted_join(
        history, visited_keys, lot_run_key, ["scraped_at"], "left", salts=2
    )
    expected = compute_price_changes(
        links, flagged_history.filter(F.col("visited").isNull())
    )
    net_counts = (
        expected.select(*price_columns, F.lit(1).alias("balance"))
        .unionByName(
            flagged_history.filter("visited").select(
                *price_columns, F.lit(-1).alias("balance")
            )
        )
        .groupBy(*price_columns)
        .agg(F.sum("balance").alias("balance"))
    )
    action = F.when(F.col("balance") > 0, "add").otherwise("withdraw").alias("action")
    return net_counts.filter(F.col("balance") != 0).select(
        *LOT_ID_COLUMNS, "run_id", action, "bid", "scraped_at"
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Reduce the history to the price points at which a lot's bid changed."""
    point_key = [*LOT_KEY, "scraped_at"]
    tiebreakers = [name for name in history.columns if name not in [*point_key, "bid"]]
    points = last_per_key(history, point_key, "bid", *tiebreakers)
    with_previous = apply_window_steps(points, before=lag_struct("bid"))
    return with_previous.filter(bid_changed(F.col("bid"), F.col("before.bid"))).drop(
        "before"
    )


def latest_conflicts(prices: DataFrame) -> DataFrame:
    """Return lots with multiple distinct bids at their latest timestamp. Null counts as a value."""
    bid_counts = prices.groupBy(*LOT_KEY, "scraped_at", "bid").count()
    stats_per_second = bid_counts.groupBy(*LOT_KEY, "scraped_at").agg(
        F.sum("count").alias("tied_rows"),
        F.count("*").alias("bid_values"),
        F.min("bid").alias("low_bid"),
        F.max("bid").alias("high_bid"),
        F.bool_or(F.col("bid").isNull()).alias("has_null"),
    )
    conflicts = last_per_key(stats_per_second, LOT_KEY, "scraped_at").filter(
        F.col("bid_values") > 1
    )
    return conflicts.select(
        *LOT_ID_COLUMNS,
        F.col("scraped_at").alias("last_updated"),
        *["tied_rows", "bid_values", "low_bid", "high_bid", "has_null"],
    )


def validity_intervals(prices: DataFrame) -> DataFrame:
    """Return the validity interval of each bid. A lot's last interval is open-ended."""
    versions = build_scd2_versions(
        get_price_points(prices),
        LOT_KEY,
        "scraped_at",
        _week_index(),
        ["bid"],
        "scraped_at",
    )
    return versions.select(
        *LOT_ID_COLUMNS,
        "version",
        "bid",
        "valid_from",
        "valid_to",
        F.col("length").alias("points"),
    )


def bids_as_of(prices: DataFrame, moment: datetime) -> DataFrame:
    """Return each lot's bid as of ``moment`` and the next price recorded after it."""
    is_at_or_before = F.col("scraped_at") <= timestamp_literal(moment)
    # Take the nearest timestamp on each side of ``moment``, breaking ties by highest bid.
    negative_distance = -F.abs(F.col("scraped_at") - timestamp_literal(moment))
    point = F.struct(negative_distance.alias("nearness"), "bid", "scraped_at")
    nearest_points = prices.groupBy(*LOT_KEY).agg(
        F.max(F.when(is_at_or_before, point)).alias("standing"),
        F.max(F.when(~is_at_or_before, point)).alias("next"),
    )
    return nearest_points.filter(F.col("standing").isNotNull()).select(
        *LOT_ID_COLUMNS,
        "standing.bid",
        F.col("standing.scraped_at").alias("recorded_at"),
        F.col("next.bid").alias("next_bid"),
        F.col("next.scraped_at").alias("next_at"),
    )


def compute_daily_ohlc(prices: DataFrame) -> DataFrame:
    """Return open, high, low and close bids per lot and day with prices, plus the next such day."""
    daily = (
        get_price_points(prices)
        .groupBy(*LOT_KEY, F.col("scraped_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("points"),
            F.max_by("bid", "scraped_at").alias("close_bid"),
            F.min("bid").alias("low_bid"),
            F.max("bid").alias("high_bid"),
        )
    )
    # With one row per lot and calendar day, partitions are small enough for a regular window.
    lot_window = Window.partitionBy(*LOT_KEY).orderBy("day")
    return daily.withColumns(
        {
            "open_bid": F.lag("close_bid").over(lot_window),
            "next_day": F.lead("day").over(lot_window),
        }
    )


def daily_series(prices: DataFrame) -> DataFrame:
    """Return one row per lot and day from its first price to its last, forward-filling gaps."""
    date_range = F.sequence("day", F.coalesce(F.date_sub("next_day", 1), "day"))
    daily = compute_daily_ohlc(prices).select(
        "*", F.posexplode(date_range).alias("days_after", "date")
    )
    has_points = F.col("days_after") == 0
    return daily.select(
        *LOT_ID_COLUMNS,
        F.col("date").alias("day"),
        F.when(has_points, F.col("points")).otherwise(0).alias("points"),
        F.when(has_points, F.col("open_bid"))
        .otherwise(F.col("close_bid"))
        .alias("open_bid"),
        "close_bid",
        F.when(has_points, F.col("low_bid")).alias("low_bid"),
        F.when(has_points, F.col("high_bid")).alias("high_bid"),
    )
