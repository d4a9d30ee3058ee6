"""Streaming jobs, each run until its replayed input is exhausted."""

from pyspark.sql import DataFrame, SparkSession

from bidtrail.queries.shared_sql import (
    LATEST_BIDS,
    LINKS,
    LOT_KEY_SQL,
    price_changes_sql,
)
from bidtrail.sources.folders import Dataset
from bidtrail.sources.store import Store
from bidtrail.streaming import bids, monitors
from bidtrail.streaming.replay import Replay, play


def stream_bid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an event for alerting whenever a bid appears, increases, decreases or becomes null."""
    store = Store.scratch(spark)
    replay = Replay(Dataset(spark, folder).lot_sightings, "run_id")
    play(bids.start_bid_events(store, replay.stream(), replay.schedule()), replay)
    return store.table(bids.BID_EVENTS).published()


BID_EVENTS_SQL = f"""
SELECT {LOT_KEY_SQL}, run_id,
       CASE WHEN previous_bid IS NULL THEN 'opened' WHEN bid IS NULL THEN 'vanished'
            WHEN bid > previous_bid THEN 'rose' ELSE 'fell' END AS kind,
       bid, previous_bid, scraped_at
FROM {price_changes_sql(stored=f"(FROM {LATEST_BIDS} WHERE false)")}
"""


def stream_bid_board(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a dashboard table of each lot's latest record, peak bid and first-seen time."""
    store = Store.scratch(spark)
    replay = Replay(Dataset(spark, folder).lot_sightings, "landed_at")
    play(bids.start_bid_board(store, replay.stream(), replay.schedule()), replay)
    return store.table(bids.BID_BOARD).published()


BID_BOARD_SQL = f"""
SELECT {LOT_KEY_SQL}, run_id, title, current_bid, seen_at, max(current_bid) OVER lot AS peak_bid,
       min(seen_at) OVER lot AS first_seen_at
FROM {LINKS} WINDOW lot AS (PARTITION BY {LOT_KEY_SQL})
QUALIFY row_number() OVER (lot ORDER BY run_id DESC, page_pos DESC) = 1
"""


def stream_lot_detail_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each lot sighting to a detail page seen within the next two minutes.

    The match status is 'ok', 'failed' or 'none'.
    """
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    lot_replay = Replay(dataset.lot_sightings, "landed_at")
    detail_replay = Replay(dataset.detail_sightings, "landed_at")
    query = monitors.start_detail_matches(
        store, lot_replay.stream(), detail_replay.stream(), lot_replay.schedule()
    )
    play(query, lot_replay, detail_replay)
    return store.table(monitors.DETAIL_MATCHES).published().drop("seen_at")


DETAIL_MATCHES_SQL = """
SELECT DISTINCT l.run_id, l.auction_id, page_pos, l.lot_id,
       CASE WHEN d.run_id IS NULL THEN 'none'
            WHEN coalesce(description, location) IS NULL AND lot_images = [] THEN 'failed'
            ELSE 'ok' END AS status,
       location, len(lot_images)::INT AS image_count
FROM lot_sightings l
LEFT JOIN detail_sightings d
  ON d.run_id = l.run_id AND d.auction_id = l.auction_id AND d.lot_id = l.lot_id
 AND d.seen_at BETWEEN l.seen_at AND l.seen_at + INTERVAL 120 SECOND
"""


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate crawl health metrics by hour and page kind, deduplicating redelivered pages."""
    store = Store.scratch(spark)
    replay = Replay(Dataset(spark, folder).pages, "landed_at")
    play(monitors.start_fetch_health(store, replay.stream(), replay.schedule()), replay)
    return store.table(monitors.FETCH_HEALTH).published()


FETCH_HEALTH_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_start, page_kind, count(*) AS fetches,
       count(*) FILTER (http_status IS NULL OR html IS NULL) AS no_response,
       count(*) FILTER (http_status >= 400 AND html IS NOT NULL) AS http_errors,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 600 SECOND) AS landed_late
FROM (SELECT DISTINCT * FROM raw_pages) GROUP BY ALL
"""


def stream_sale_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count price rows and active lots per sale over a one-hour sliding window."""
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    replay = Replay(dataset.prices, "scraped_at")
    query = bids.start_sale_activity(
        store, replay.stream(), lambda: dataset.sales, replay.schedule()
    )
    play(query, replay)
    return store.table(bids.SALE_ACTIVITY).published()


SALE_ACTIVITY_SQL = """
SELECT auction_id, window_start, title, count(*) AS price_rows,
       count(DISTINCT (auctioneer, lot_id)) AS active_lots, max(bid) AS top_bid
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, scraped_at) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM (SELECT DISTINCT * FROM lot_prices))
LEFT JOIN (SELECT auction_id, title FROM stored_sales) USING (auction_id)
GROUP BY ALL
"""


def stream_bidding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bidding bursts per lot: sessions (ten-minute gap) with at least three bid times."""
    store = Store.scratch(spark)
    replay = Replay(Dataset(spark, folder).prices, "scraped_at")
    play(bids.start_bidding_bursts(store, replay.stream(), replay.schedule()), replay)
    return store.table(bids.BIDDING_BURSTS).published()


BIDDING_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at)
                           + INTERVAL 600 SECOND AS opens
    FROM lot_prices WHERE bid IS NOT NULL)
SELECT {LOT_KEY_SQL}, min(scraped_at) AS started_at, max(scraped_at) AS ended_at,
       count(DISTINCT scraped_at) AS points, min(bid) AS low_bid, max(bid) AS high_bid
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at) AS burst
      FROM marked)
GROUP BY {LOT_KEY_SQL}, burst HAVING points >= 3
"""


def stream_silent_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Detect live sales with no sightings for over 12 hours, and record when sightings resume."""
    store = Store.scratch(spark)
    replay = Replay(Dataset(spark, folder).sale_sightings, "seen_at")
    play(monitors.start_silent_sales(store, replay.stream(), replay.schedule()), replay)
    return store.table(monitors.SILENT_SALES).published()


SILENT_SALES_SQL = """
SELECT auction_id, seen_at AS last_seen_at,
       lead(seen_at) OVER (PARTITION BY auction_id ORDER BY seen_at) AS resumed_at
FROM (SELECT auction_id, seen_at, bool_or(is_live) AS is_live FROM sale_sightings GROUP BY ALL)
QUALIFY is_live
    AND coalesce(resumed_at, (SELECT max(seen_at) FROM sale_sightings)) > seen_at + INTERVAL 12 HOUR
"""
