"""Reports on bidding activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidtrail.queries.shared_sql import LOT_KEY_SQL, PRICE_POINTS, SIGHTINGS
from bidtrail.reports import bidding
from bidtrail.sources.folders import Dataset

CLOSING_FROM = datetime(2025, 4, 3)


def lot_bid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the bid history into one summary row per lot."""
    return bidding.bid_summary(Dataset(spark, folder).prices)


LOT_BID_SUMMARY_SQL = f"""
SELECT {LOT_KEY_SQL}, min(scraped_at) AS first_at, arg_min(bid, scraped_at) AS opening_bid,
       max(scraped_at) AS last_at, arg_max(bid, scraped_at) AS last_bid, max(bid) AS peak_bid,
       count(*) FILTER (step > 0) AS raises, count(*) FILTER (step < 0) AS drops,
       median(step) FILTER (step > 0) AS median_raise
FROM (SELECT *, bid - lag(bid) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at) AS step
      FROM {PRICE_POINTS} WHERE bid IS NOT NULL)
GROUP BY ALL
"""


def bid_retractions(spark: SparkSession, folder: str) -> DataFrame:
    """Find bids that decreased or became null, which suggests a withdrawn or mistyped bid.

    ``recovered_at`` is when the bid next reached its previous amount, or null if it never did.
    """
    return bidding.retractions(Dataset(spark, folder).prices)


BID_RETRACTIONS_SQL = f"""
SELECT {LOT_KEY_SQL}, scraped_at, if(bid IS NULL, 'vanished', 'fell') AS kind, previous_bid, bid,
       (SELECT min(r.scraped_at) FROM lot_prices r
        WHERE r.auctioneer = p.auctioneer AND r.auction_id = p.auction_id AND r.lot_id = p.lot_id
          AND r.scraped_at > p.scraped_at AND r.bid >= p.previous_bid) AS recovered_at
FROM (SELECT *, lag(bid) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at) AS previous_bid
      FROM {PRICE_POINTS}) p
WHERE coalesce(bid, -1) < previous_bid
"""


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten lots per day by increase in closing bid over the previous close."""
    dataset = Dataset(spark, folder)
    return bidding.daily_movers(dataset.prices, dataset.lots)


TOP_DAILY_MOVERS_SQL = f"""
WITH days AS (
    SELECT *, lag(close_bid) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY day) AS previous_bid
    FROM (SELECT {LOT_KEY_SQL}, scraped_at::DATE AS day, last(bid ORDER BY scraped_at) AS close_bid
          FROM {PRICE_POINTS} GROUP BY ALL))
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY close_bid - previous_bid DESC, {LOT_KEY_SQL}))::INT
       AS place,
       {LOT_KEY_SQL}, title, previous_bid, close_bid, close_bid - previous_bid AS rise
FROM days LEFT JOIN lots USING ({LOT_KEY_SQL}) WHERE close_bid > previous_bid QUALIFY place <= 10
"""


def last_hour_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure late bidding per sale by comparing final bid totals with those an hour earlier."""
    return bidding.late_uplift(Dataset(spark, folder).prices)


LAST_HOUR_UPLIFT_SQL = f"""
WITH per_lot AS (
    SELECT {LOT_KEY_SQL}, arg_max(bid, scraped_at) AS final,
           coalesce(arg_max(bid, scraped_at) FILTER (scraped_at <= ended - INTERVAL 1 HOUR), 0)
           AS earlier
    FROM (SELECT *, max(scraped_at) OVER (PARTITION BY {LOT_KEY_SQL}) AS ended
          FROM {PRICE_POINTS} WHERE bid IS NOT NULL)
    GROUP BY ALL)
SELECT auctioneer, auction_id, count(*) AS lot_count,
       count(*) FILTER (final > earlier) AS late_lots, sum(final) AS final_total,
       sum(earlier) AS earlier_total, sum(earlier) / nullif(sum(final), 0) AS earlier_share
FROM per_lot GROUP BY ALL
"""


def bids_at_go_live(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each lot's bid when its sale went live with its latest bid."""
    dataset = Dataset(spark, folder)
    return bidding.bids_at_go_live(dataset.sale_sightings, dataset.lot_sightings)


BIDS_AT_GO_LIVE_SQL = f"""
SELECT {LOT_KEY_SQL}, live_run_id,
       last(current_bid ORDER BY run_id) FILTER (run_id <= live_run_id) AS bid_at_live,
       last(current_bid ORDER BY run_id) AS last_bid,
       count(*) FILTER (run_id > live_run_id) AS sightings_after
FROM {SIGHTINGS}
JOIN (SELECT auction_id, min(run_id) AS live_run_id FROM sale_sightings WHERE is_live GROUP BY ALL)
USING (auction_id)
GROUP BY {LOT_KEY_SQL}, live_run_id
"""


def closing_soon_lots(
    spark: SparkSession, folder: str, moment: datetime = CLOSING_FROM
) -> DataFrame:
    """Return the lots due to close in the 24 hours after ``moment``."""
    return bidding.closing_soon(Dataset(spark, folder).lot_sightings, moment)


CLOSING_SOON_LOTS_SQL = f"""
SELECT {LOT_KEY_SQL}, title, current_bid, try(scraped_at + to_seconds(seconds_remaining)) AS closes_at
FROM {SIGHTINGS} WHERE seen_at <= '{CLOSING_FROM}'
QUALIFY run_id = max(run_id) OVER (PARTITION BY {LOT_KEY_SQL})
    AND closes_at > '{CLOSING_FROM}' AND closes_at <= TIMESTAMP '{CLOSING_FROM}' + INTERVAL 1 DAY
"""


def closing_time_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect soft closes: lots whose closing time was extended by over a minute between runs."""
    return bidding.closing_extensions(Dataset(spark, folder).lot_sightings)


CLOSING_TIME_EXTENSIONS_SQL = f"""
WITH steps AS (
    SELECT *, date_diff('second', lag(closes) OVER w, closes) AS shift,
           current_bid > coalesce(lag(current_bid) OVER w, -1) AS new_bid
    FROM (SELECT *, scraped_at + to_seconds(seconds_remaining) AS closes
          FROM {SIGHTINGS} WHERE seconds_remaining BETWEEN 1 AND 31536000)
    WINDOW w AS (PARTITION BY {LOT_KEY_SQL} ORDER BY run_id))
SELECT {LOT_KEY_SQL}, count(*) FILTER (shift > 60) AS extensions,
       (sum(shift) FILTER (shift > 60))::BIGINT AS extended_seconds,
       count(*) FILTER (shift > 60 AND new_bid) AS with_new_bid,
       arg_min(closes, run_id) AS first_close, arg_max(closes, run_id) AS last_close
FROM steps GROUP BY ALL HAVING extensions > 0
"""
