"""Tests for the change log and its use in replicating the store to an in-memory database."""

from datetime import datetime

import pytest

from bidtrail import schemas
from bidtrail.plans import maintenance
from bidtrail.sources.tables import Table
from tests.by_hand_sync import get_lot_key
from tests.helpers import at, make_df
from tests.made_up import lot, lot_card, lot_list, make_price
from tests.test_purges import purge


def build_expected_store(store):
    ranked = sorted(store.lots.values(), key=lambda row: row["auctioneer"])
    ranked.sort(key=lambda row: row["scraped_at"] or datetime.min, reverse=True)
    auctioneer_by_sale = {
        sale_id: sale["auctioneer"] for sale_id, sale in store.sales.items()
    }
    ranked.sort(
        key=lambda row: row["auctioneer"] != auctioneer_by_sale.get(row["auction_id"])
    )
    merged_lots = {}
    for row in ranked:
        merged = merged_lots.setdefault(get_lot_key(row)[1:], dict(row))
        merged |= {
            n: row[n]
            for n in ("description", "location", "lot_images")
            if merged[n] is None
        }
    store.lots = {get_lot_key(row): row for row in merged_lots.values()}
    for row in store.prices:
        row["auctioneer"] = merged_lots.get(get_lot_key(row)[1:], row)["auctioneer"]
    return store


def test_change_log_ignores_uncommitted_writes(spark, store):
    def fail_lots_commit(table, *args):
        if table is store.lots:
            raise OSError("a fault made up for the test")
        commit(table, *args)

    change_log = store.start_change_log()
    commit = Table._commit
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Table, "_commit", fail_lots_commit)
        store.lots.upsert(make_df(spark, schemas.LOTS, [lot(title="Lost")]))
    assert change_log.read().isEmpty()
    store.reopen()
    for title in ("Old", "Old", "New"):
        store.lots.upsert(make_df(spark, schemas.LOTS, [lot(title=title)]))
    entries = store.change_log().read().select("step", "delta", "title").collect()
    assert sorted(entries) == [(2, 1, "Old"), (4, -1, "Old"), (4, 1, "New")]


def test_duplicate_counts_for_fully_replaced_prices_come_from_write(
    spark, store, monkeypatch
):
    prices = [make_price(0, 5.0)] * 3 + [make_price(0, 5.0, auctioneer="Elm")] * 2
    prices += [make_price(1, None, auction_id="8")] * 2
    store.load(
        None,
        make_df(spark, schemas.LOTS, [lot()]),
        make_df(spark, schemas.LOT_PRICES, prices),
    )
    change_log = store.start_change_log()
    monkeypatch.delattr("bidtrail.sources.change_log._with_copies")
    maintenance.merge_split_lots(store)
    purge(store, "8")
    entries = (
        change_log.read()
        .select("step", "auctioneer", "bid", "delta", "copies")
        .collect()
    )
    assert sorted(entries) == [
        (1, "Ash", 5, 2, 5),
        (1, "Elm", 5, -2, 0),
        (2, "Ash", None, -2, 0),
    ]
