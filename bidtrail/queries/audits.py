"""Data quality audits, change tracking across runs, and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from bidtrail.queries.shared_sql import LOT_KEY_SQL, is_blank_sql
from bidtrail.reports import audits, changes, groups
from bidtrail.sources.folders import Dataset


def stale_live_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales that are still flagged as live but have not been seen for over a day.

    Ended sales are removed from the site, so their flag is never cleared and they stay in the live
    view.
    """
    dataset = Dataset(spark, folder)
    return audits.stale_live_sales(dataset.sales, dataset.sale_sightings, dataset.lots)


STALE_LIVE_SALES_SQL = """
WITH known AS (
    SELECT auction_id, title, is_live, seen_at AS last_seen, run_id, page_pos FROM sale_sightings
    UNION ALL
    SELECT auction_id, title, is_live, scraped_at, NULL, NULL FROM stored_sales),
taken AS (
    SELECT DISTINCT ON (auction_id) *,
           epoch_us((SELECT max(last_seen) FROM known)) - epoch_us(last_seen) AS idle
    FROM known ORDER BY auction_id, run_id DESC NULLS LAST, page_pos DESC)
SELECT auction_id, title, last_seen, idle // 3600000000 AS idle_hours,
       (SELECT count(*) FROM lots WHERE lots.auction_id = taken.auction_id) AS stored_lots
FROM taken WHERE is_live AND coalesce(idle > 86400000000, true)
"""


def sale_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the sales table as a type 2 slowly changing dimension from the landed listings."""
    return changes.sale_history(Dataset(spark, folder).sale_sightings)


SALE_CHANGE_HISTORY_SQL = """
WITH listings AS (
    SELECT DISTINCT ON (auction_id, run_id) * FROM sale_sightings
    ORDER BY auction_id, run_id, page_pos DESC),
series AS (
    SELECT auction_id, title, date, state, auctioneer, is_live, island, count(*) AS runs,
           min(run_id) AS first_run_id, arg_min(seen_at, run_id) AS valid_from
    FROM (SELECT *, row_number() OVER sale - row_number() OVER alike AS island FROM listings
          WINDOW sale AS (PARTITION BY auction_id ORDER BY run_id),
                 alike AS (PARTITION BY auction_id, title, date, state, auctioneer, is_live
                           ORDER BY run_id))
    GROUP BY ALL)
SELECT auction_id, (row_number() OVER w)::INT AS version, * EXCLUDE (auction_id, island),
       lead(valid_from) OVER w AS valid_to
FROM series WINDOW w AS (PARTITION BY auction_id ORDER BY first_run_id)
"""


def lot_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the lots added to, removed from or restored to each sale's catalogue, by run."""
    return changes.lot_list_changes(Dataset(spark, folder).lot_sightings)


LOT_LIST_CHANGES_SQL = """
WITH lists AS (
    SELECT *, lag(run_id) OVER (PARTITION BY auction_id ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT auction_id, run_id FROM lot_sightings)),
seen AS (SELECT auction_id, lot_id, list(run_id) AS runs FROM lot_sightings GROUP BY ALL)
SELECT auction_id, run_id, lot_id, previous_run_id,
       CASE WHEN list_contains(runs, previous_run_id) THEN 'removed'
            WHEN list_min(runs) < run_id THEN 'returned' ELSE 'added' END AS change
FROM lists JOIN seen USING (auction_id)
WHERE list_contains(runs, run_id) <> list_contains(runs, previous_run_id)
"""


def stale_lot_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields of complete lots whose stored value differs from the latest scraped value.

    The sync does not update a lot once it is complete.
    """
    dataset = Dataset(spark, folder)
    return audits.stale_lot_fields(dataset.lots, dataset.lot_sightings)


STALE_LOT_FIELDS_SQL = f"""
SELECT * EXCLUDE (page_pos)
FROM (SELECT {LOT_KEY_SQL}, unnest(['title', 'lot_number', 'image_url']) AS field,
             unnest([l.title, l.lot_number, l.image_url]) AS stored_value,
             unnest([s.title, s.lot_number, s.image_url]) AS sighted_value, run_id, page_pos
      FROM lots l JOIN lot_sightings s USING ({LOT_KEY_SQL})
      WHERE description IS NOT NULL AND lot_images IS NOT NULL)
WHERE sighted_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {LOT_KEY_SQL}, field ORDER BY run_id DESC, page_pos DESC) = 1
    AND sighted_value IS DISTINCT FROM stored_value
"""


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List orphaned lots and prices, duplicate price rows, and lots with a mismatched seller."""
    return audits.integrity_findings(*Dataset(spark, folder).stored)


STORE_INTEGRITY_AUDIT_SQL = f"""
WITH findings AS (
    SELECT {LOT_KEY_SQL}, 'no_sale' AS finding FROM lots ANTI JOIN stored_sales USING (auction_id)
    UNION
    SELECT l.auctioneer, auction_id, lot_id, 'seller_mismatch'
    FROM lots l JOIN stored_sales s USING (auction_id)
    WHERE l.auctioneer IS DISTINCT FROM s.auctioneer
    UNION
    SELECT {LOT_KEY_SQL}, 'split_lot' FROM lots QUALIFY count(*) OVER (PARTITION BY auction_id, lot_id) > 1
    UNION
    SELECT {LOT_KEY_SQL}, 'no_lot' FROM lot_prices ANTI JOIN lots USING ({LOT_KEY_SQL})
    UNION
    SELECT {LOT_KEY_SQL}, 'repeated_price' FROM lot_prices
    GROUP BY {LOT_KEY_SQL}, scraped_at, bid HAVING count(*) > 1)
SELECT {LOT_KEY_SQL}, finding, count(scraped_at) AS price_rows
FROM findings LEFT JOIN lot_prices USING ({LOT_KEY_SQL}) GROUP BY ALL
"""


def image_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a download manifest of all image URLs with their usage counts."""
    return audits.image_manifest(Dataset(spark, folder).lots)


IMAGE_MANIFEST_SQL = f"""
SELECT url, count(*) AS lot_count, count(*) FILTER (url = image_url) AS cover_count,
       count(DISTINCT auction_id) AS sale_count, count(DISTINCT auctioneer) AS seller_count,
       min(scraped_at) AS first_stored_at
FROM (SELECT {LOT_KEY_SQL}, image_url, scraped_at, unnest(lot_images) AS url FROM lots
      UNION
      SELECT {LOT_KEY_SQL}, image_url, scraped_at, image_url FROM lots WHERE image_url IS NOT NULL)
GROUP BY ALL
"""


def relisted_item_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group relisted items by shared images and number each group's listings chronologically."""
    return groups.relisted_items(Dataset(spark, folder).lots)


RELISTED_ITEM_GROUPS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT {LOT_KEY_SQL}, lot_images, row_number() OVER (ORDER BY scraped_at NULLS LAST, {LOT_KEY_SQL}) AS n
    FROM lots),
uses AS (
    SELECT * FROM (SELECT DISTINCT n, unnest(lot_images) AS photo FROM numbered)
    QUALIFY count(*) OVER (PARTITION BY photo) BETWEEN 2 AND 20),
links AS MATERIALIZED (SELECT DISTINCT a.n, b.n AS other FROM uses a JOIN uses b USING (photo)),
reach AS (
    FROM links UNION SELECT reach.n, links.other FROM reach JOIN links ON links.n = reach.other),
placed AS (
    SELECT n, min(other) AS first_n, count(*) FILTER (other <= n) AS listing_no,
           count(*) AS group_size
    FROM reach GROUP BY n)
SELECT l.auctioneer, l.auction_id, l.lot_id, f.auctioneer AS first_auctioneer,
       f.auction_id AS first_auction_id, f.lot_id AS first_lot_id, listing_no, group_size
FROM placed JOIN numbered l USING (n) JOIN numbered f ON f.n = first_n
"""


def seller_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each seller name to a canonical name, treating names on the same sale as aliases."""
    dataset = Dataset(spark, folder)
    return groups.seller_aliases(dataset.sales, dataset.sale_sightings, dataset.lots)


SELLER_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY auctioneer) AS sales
    FROM (SELECT auctioneer, auction_id FROM stored_sales
          UNION SELECT auctioneer, auction_id FROM sale_sightings
          UNION SELECT auctioneer, auction_id FROM lots)
    WHERE NOT {is_blank_sql("auctioneer")} AND auction_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.auctioneer AS name, b.auctioneer AS other
    FROM pairs a JOIN pairs b USING (auction_id)),
reach AS (
    FROM links
    UNION SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other)
SELECT name AS auctioneer, first(other ORDER BY sales DESC, other) AS group_name,
       count(DISTINCT other) AS group_size, count(DISTINCT auction_id) AS group_sales
FROM reach JOIN pairs ON pairs.auctioneer = other GROUP BY name
"""
