"""Reports on auction inventory and prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidtrail.queries.shared_sql import IN_LIVE_SALE, LOT_KEY_SQL, PRICED_LOTS, form
from bidtrail.reports import market
from bidtrail.sources.folders import Dataset

SEARCH_TERMS = ("forklift", "generator", "lathe", "trailer", "oven", "hinge")


def sale_results(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lot counts and latest bid statistics for each stored sale."""
    return market.sale_results(*Dataset(spark, folder).stored)


SALE_RESULTS_SQL = f"""
SELECT auction_id, s.title, is_live, count(lot_id) AS lot_count,
       count(latest_bid) AS lots_with_bid,
       count(latest_bid) / nullif(count(lot_id), 0) AS bid_share, sum(latest_bid) AS total_bid,
       median(latest_bid) AS median_bid, max(latest_bid) AS top_bid
FROM stored_sales s LEFT JOIN {PRICED_LOTS} USING (auction_id) GROUP BY ALL
"""


def seller_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate counts and bid totals by seller and state, by seller, by state and overall."""
    return market.seller_state_totals(*Dataset(spark, folder).stored)


SELLER_STATE_TOTALS_SQL = f"""
SELECT ['seller_state', 'seller', 'state', 'all'][1 + grouping(auctioneer, state)] AS level,
       auctioneer, state, count(DISTINCT auction_id) AS sale_count, count(*) AS lot_count,
       count(latest_bid) AS lots_with_bid, sum(latest_bid) AS total_bid
FROM {PRICED_LOTS} LEFT JOIN (SELECT auction_id, state FROM stored_sales) USING (auction_id)
GROUP BY CUBE (auctioneer, state)
"""


def top_live_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live sale's top three lots by latest bid, with their share of its bid total."""
    return market.top_live_lots(*Dataset(spark, folder).stored)


TOP_LIVE_LOTS_SQL = f"""
SELECT auction_id,
       (row_number() OVER (sale ORDER BY latest_bid DESC, auctioneer, lot_id))::INT AS place,
       auctioneer, lot_id, title, latest_bid,
       latest_bid / nullif(sum(latest_bid) OVER sale, 0) AS share
FROM {PRICED_LOTS} WHERE latest_bid IS NOT NULL AND {IN_LIVE_SALE}
WINDOW sale AS (PARTITION BY auction_id) QUALIFY place <= 3
"""


def comparable_lot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each live lot's bid with the median for lots with the same normalised title.

    A ``price_ratio`` well below 1 indicates a possible bargain. The lot's own sale is excluded.
    """
    return market.comparable_prices(*Dataset(spark, folder).stored)


COMPARABLE_LOT_PRICES_SQL = f"""
WITH priced AS (SELECT {LOT_KEY_SQL}, latest_bid, {form("title")} AS form FROM {PRICED_LOTS})
SELECT l.auctioneer, l.auction_id, l.lot_id, l.latest_bid, count(*) AS comparables,
       median(c.latest_bid) AS median_bid, l.latest_bid / median(c.latest_bid) AS price_ratio
FROM (FROM priced WHERE {IN_LIVE_SALE}) l
JOIN priced c ON c.form = l.form AND c.auction_id <> l.auction_id AND c.latest_bid > 0
GROUP BY 1, 2, 3, 4
"""


def lots_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lot counts and bid totals by normalised location."""
    dataset = Dataset(spark, folder)
    return market.lots_by_location(dataset.lots, dataset.prices)


LOTS_BY_LOCATION_SQL = f"""
SELECT {form("split_part(location, ',', 1)")} AS town,
       {form("split_part(location, ',', 2)")} AS region_code,
       count(*) AS lot_count, count(DISTINCT auction_id) AS sale_count,
       count(latest_bid) AS lots_with_bid, sum(latest_bid) AS total_bid
FROM {PRICED_LOTS} GROUP BY ALL
"""


def sale_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales and lots by day and state. ``day`` is null if the date cannot be parsed."""
    dataset = Dataset(spark, folder)
    return market.sale_calendar(dataset.sales, dataset.lots)


SALE_CALENDAR_SQL = r"""
WITH dated AS (
    SELECT *, (SELECT count(*) FROM lots l WHERE l.auction_id = s.auction_id) AS n,
           try_strptime(regexp_extract(lower(date),
               '\d\d-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-\d{4}'), '%d-%b-%Y') AS found
    FROM stored_sales s)
SELECT if(year(found) >= 1900, found::DATE, NULL) AS day, state, count(*) AS sale_count,
       count(*) FILTER (is_live) AS live_sales, sum(n)::BIGINT AS lot_count
FROM dated GROUP BY ALL
"""


def search_live_lots(
    spark: SparkSession, folder: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Search live lots for whole-word matches, returning hit counts and the latest bid."""
    return market.search_live_lots(*Dataset(spark, folder).stored, terms)


SEARCH_LIVE_LOTS_SQL = rf"""
WITH texts AS (
    SELECT {LOT_KEY_SQL}, latest_bid, unnest(['title', 'description']) AS field,
           unnest([title, regexp_replace(description, '<[^>]*>', ' ', 'g')]) AS content
    FROM {PRICED_LOTS} WHERE {IN_LIVE_SALE}),
words AS (
    SELECT * EXCLUDE (content),
           translate(unnest(regexp_extract_all(content, '[\pL\p{{Nd}}]+')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM texts)
SELECT {LOT_KEY_SQL}, term, count(*) FILTER (field = 'title') AS title_hits,
       count(*) FILTER (field = 'description') AS description_hits, latest_bid
FROM words WHERE term IN {SEARCH_TERMS} GROUP BY ALL
"""
