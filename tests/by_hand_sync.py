"""Pure-Python reference implementation of the sync rules, applied one run and lot at a time."""

import re

from bidtrail import schemas


def get_lot_key(row):
    return row["auctioneer"], row["auction_id"], row["lot_id"]


def only(row, columns):
    return {column: row.get(column) for column in columns}


def build_lot_row(link, detail):
    images = detail["lot_images"] if detail else []
    content = only(detail or {}, ["description", "location"]) | {
        "lot_images": images or None
    }
    image_url = (
        link["image_url"] if link["image_url"] is not None or not images else images[0]
    )
    return only(link, schemas.LOTS.names) | content | {"image_url": image_url}


def get_populated_detail_fields(lot):
    return {name for name in ("description", "lot_images") if lot[name] is not None}


def get_latest_prices(prices):
    ordered = sorted(
        prices, key=lambda p: (p["scraped_at"], -1 if p["bid"] is None else p["bid"])
    )
    return {get_lot_key(price): price for price in ordered}


def get_link_detail_pairs(latest_pages, run_id, auction_id, seller):
    """Return the (link, detail) pairs for a sale's lot list in the given run."""
    page = latest_pages.get((run_id, "lot_list", auction_id, None), {"rows": []})
    pairs = []
    for row in page["rows"]:
        link = (
            row
            | {"auction_id": auction_id, "auctioneer": seller}
            | only(page, ["scraped_at"])
        )
        details = latest_pages.get(
            (run_id, "lot_detail", auction_id, row["lot_id"]), {}
        ).get("rows")
        pairs.append((link, details[0] if details else None))
    return pairs


def compute_expected_feed(store, pages):
    """Apply the pages in run order and return a change feed of every row written."""
    feed = []
    for run_id in sorted({page["run_id"] for page in pages}):
        snapshot, price_count = {
            "sales": dict(store.sales),
            "lots": dict(store.lots),
        }, len(store.prices)
        store.apply_pages([page for page in pages if page["run_id"] == run_id])
        changes = [("prices", "append", row) for row in store.prices[price_count:]] + [
            (table_name, "replace" if key in old_rows else "insert", row)
            for table_name, old_rows in snapshot.items()
            for key, row in getattr(store, table_name).items()
            if old_rows.get(key) is not row
        ]
        feed += [
            row | {"run_id": run_id, "table_name": t, "action": a}
            for t, a, row in changes
        ]
    return feed
