"""Subqueries and expressions shared by the SQL queries."""

LOT_KEY_SQL = "auctioneer, auction_id, lot_id"

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

LATEST_BIDS = f"""(
    SELECT DISTINCT ON ({LOT_KEY_SQL}) {LOT_KEY_SQL}, bid AS latest_bid, scraped_at AS last_updated
    FROM lot_prices ORDER BY {LOT_KEY_SQL}, scraped_at DESC, bid DESC NULLS LAST)"""

PRICED_LOTS = f"(SELECT * FROM lots LEFT JOIN {LATEST_BIDS} USING ({LOT_KEY_SQL}))"

IN_LIVE_SALE = "auction_id IN (SELECT auction_id FROM stored_sales WHERE is_live)"

PRICE_POINTS = (
    f"(SELECT {LOT_KEY_SQL}, scraped_at, max(bid) AS bid FROM lot_prices GROUP BY ALL)"
)

LINKS = """(
    SELECT DISTINCT *, date_trunc('second', seen_at) AS scraped_at
    FROM lot_sightings WHERE auctioneer <> '')"""

SIGHTINGS = f"""(
    SELECT * FROM {LINKS} QUALIFY page_pos = max(page_pos) OVER (PARTITION BY {LOT_KEY_SQL}, run_id))"""


def bids_differ_sql(left: str, right: str) -> str:
    return f"coalesce(abs({left} - {right}) > pow(2, -52), ({left} IS NULL) <> ({right} IS NULL))"


def is_blank_sql(expr: str) -> str:
    return f"regexp_full_match(coalesce({expr}, ''), '{WHITESPACE_PATTERN}*')"


def form(expr: str) -> str:
    return f"nullif(trim(regexp_replace(lower({expr}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '), '')"


def price_changes_sql(links: str = LINKS, stored: str = LATEST_BIDS) -> str:
    """Build a recursive subquery of the price rows to append, taking each lot's runs in order."""
    return f"""(
    WITH RECURSIVE seen AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {LOT_KEY_SQL} ORDER BY run_id) AS turn
        FROM (SELECT * FROM {links}
              QUALIFY page_pos = max(page_pos) OVER (PARTITION BY {LOT_KEY_SQL}, run_id))),
    walk AS (
        SELECT {LOT_KEY_SQL}, turn, latest_bid AS previous_bid
        FROM seen LEFT JOIN {stored} USING ({LOT_KEY_SQL}) WHERE turn = 1
        UNION ALL
        SELECT {LOT_KEY_SQL}, turn + 1,
               if({bids_differ_sql("current_bid", "previous_bid")}, current_bid, previous_bid)
        FROM walk JOIN seen USING ({LOT_KEY_SQL}, turn))
    SELECT {LOT_KEY_SQL}, run_id, current_bid AS bid, previous_bid, scraped_at
    FROM walk JOIN seen USING ({LOT_KEY_SQL}, turn) WHERE {bids_differ_sql("current_bid", "previous_bid")})"""
