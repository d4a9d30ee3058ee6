"""Price history maintenance and queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidtrail import schemas
from bidtrail.operators import prices
from bidtrail.plans import derived, maintenance, records
from bidtrail.queries.shared_sql import (
    LATEST_BIDS,
    LINKS,
    LOT_KEY_SQL,
    PRICE_POINTS,
    bids_differ_sql,
    price_changes_sql,
)
from bidtrail.sources.folders import Dataset
from bidtrail.sources.store import Store

AS_OF = datetime(2025, 3, 1)


def append_changed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Append bid changes from lot sightings to the price history and return the new rows.

    Most sightings repeat the last known bid and are skipped, which keeps the history small.
    """
    dataset = Dataset(spark, folder)
    return records.append_prices(Store.scratch(spark, dataset), dataset.lot_sightings)


APPEND_CHANGED_PRICES_SQL = f"SELECT * FROM {price_changes_sql()}"


def latest_bid_per_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Write each lot's latest bid to ``latest_bids``, for readers that need only current prices."""
    return derived.write_latest_bids(
        Store.scratch(spark), Dataset(spark, folder).prices
    )


LATEST_BID_PER_LOT_SQL = f"SELECT * FROM {LATEST_BIDS}"


def latest_bid_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find lots with conflicting bids at their latest timestamp (one-second precision)."""
    return prices.latest_conflicts(Dataset(spark, folder).prices)


LATEST_BID_CONFLICTS_SQL = f"""
SELECT {LOT_KEY_SQL}, scraped_at AS last_updated, count(*) AS tied_rows,
       count(DISTINCT [bid]) AS bid_values, min(bid) AS low_bid, max(bid) AS high_bid,
       bool_or(bid IS NULL) AS has_null
FROM lot_prices
JOIN (SELECT {LOT_KEY_SQL}, max(scraped_at) AS scraped_at FROM lot_prices GROUP BY ALL)
USING ({LOT_KEY_SQL}, scraped_at)
GROUP BY ALL HAVING bid_values > 1
"""


def compact_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the price history to one row per bid change and return the resulting table."""
    store = Store.scratch(spark)
    maintenance.compact_prices(store, Dataset(spark, folder).prices)
    return store.prices.published().select(*schemas.LOT_ID_COLUMNS, "scraped_at", "bid")


COMPACT_PRICE_HISTORY_SQL = f"""
SELECT {LOT_KEY_SQL}, scraped_at, bid
FROM (SELECT *, lag(bid) OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at) AS earlier FROM {PRICE_POINTS})
WHERE {bids_differ_sql("bid", "earlier")}
"""


def repair_prices_for_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the price history for records over ten minutes late and return the corrections.

    A late-arriving record can reveal a missed change, or show that one occurred in an earlier run.
    """
    dataset = Dataset(spark, folder)
    return maintenance.repair_prices(
        Store.scratch(spark, dataset), dataset.lot_sightings
    )


_ON_TIME_LINKS = (
    f"(SELECT * FROM {LINKS} WHERE landed_at <= seen_at + INTERVAL 600 SECOND)"
)

REPAIR_PRICES_FOR_LATE_ROWS_SQL = f"""
WITH written AS (SELECT * EXCLUDE (previous_bid) FROM {price_changes_sql(_ON_TIME_LINKS)}),
     due AS (SELECT * EXCLUDE (previous_bid) FROM {price_changes_sql()})
SELECT {LOT_KEY_SQL}, run_id, 'add' AS action, bid, scraped_at FROM (FROM due EXCEPT FROM written)
UNION ALL
SELECT {LOT_KEY_SQL}, run_id, 'withdraw', bid, scraped_at FROM (FROM written EXCEPT FROM due)
"""


def price_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the price history to validity intervals for point-in-time joins."""
    return prices.validity_intervals(Dataset(spark, folder).prices)


PRICE_VALIDITY_INTERVALS_SQL = f"""
WITH series AS (
    SELECT {LOT_KEY_SQL}, bid, min(scraped_at) AS valid_from, count(*) AS points
    FROM (SELECT *, row_number() OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at)
                    - row_number() OVER (PARTITION BY {LOT_KEY_SQL}, bid ORDER BY scraped_at) AS island
          FROM {PRICE_POINTS})
    GROUP BY {LOT_KEY_SQL}, bid, island)
SELECT {LOT_KEY_SQL}, (row_number() OVER w)::INT AS version, bid, valid_from,
       lead(valid_from) OVER w AS valid_to, points
FROM series WINDOW w AS (PARTITION BY {LOT_KEY_SQL} ORDER BY valid_from)
"""


def bids_as_of(spark: SparkSession, folder: str, moment: datetime = AS_OF) -> DataFrame:
    """Return each lot's bid as of ``moment``, along with the next recorded bid."""
    return prices.bids_as_of(Dataset(spark, folder).prices, moment)


BIDS_AS_OF_SQL = f"""
SELECT {LOT_KEY_SQL}, bid, scraped_at AS recorded_at, lead(bid) OVER w AS next_bid,
       lead(scraped_at) OVER w AS next_at
FROM {PRICE_POINTS} WINDOW w AS (PARTITION BY {LOT_KEY_SQL} ORDER BY scraped_at)
QUALIFY recorded_at <= '{AS_OF}' AND coalesce(next_at > '{AS_OF}', true)
"""


def daily_bid_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily open, high, low and close bids per lot, including days with no price rows."""
    return prices.daily_series(Dataset(spark, folder).prices)


DAILY_BID_SERIES_SQL = f"""
WITH days AS (
    SELECT {LOT_KEY_SQL},
           unnest(generate_series(min(scraped_at)::DATE, max(scraped_at)::DATE, INTERVAL 1 DAY))
           ::DATE AS day
    FROM lot_prices GROUP BY {LOT_KEY_SQL})
SELECT {LOT_KEY_SQL}, day, count(*) FILTER (scraped_at::DATE = day) AS points,
       last(bid ORDER BY scraped_at) FILTER (scraped_at::DATE < day) AS open_bid,
       last(bid ORDER BY scraped_at) AS close_bid,
       min(bid) FILTER (scraped_at::DATE = day) AS low_bid,
       max(bid) FILTER (scraped_at::DATE = day) AS high_bid
FROM days JOIN {PRICE_POINTS} USING ({LOT_KEY_SQL}) WHERE scraped_at::DATE <= day
GROUP BY {LOT_KEY_SQL}, day
"""
