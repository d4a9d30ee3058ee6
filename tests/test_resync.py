"""Tests for repeated syncs of a store: filtered, late and out-of-order runs, and their cost."""

import pytest

from bidtrail import schemas
from bidtrail.operators.prices import compute_price_changes
from bidtrail.operators.sightings import filter_valid_links
from tests.helpers import at, make_df, get_executed_plan
from tests.made_up import (
    detail_body,
    make_detail_page,
    link,
    lot_card,
    lot_list,
    sale_item,
    sale_list,
)


def read_price_history(store):
    return sorted(store.prices.read().select("run_id", "bid").collect())


def make_run_pages(run_id, bid):
    return [
        sale_list(run_id, sale_item("7")),
        lot_list(run_id, "7", lot_card("1", bid)),
    ]


def test_price_changes_avoid_join_for_few_runs(spark, store):
    sightings = [link(run_id, bid) for run_id, bid in enumerate([5.0, 5.0, None, 6.0])]
    links = filter_valid_links(make_df(spark, schemas.LOT_SIGHTINGS, sightings))
    changes = compute_price_changes(links, store.prices.read())
    assert "Join" not in get_executed_plan(changes)
    assert sorted(changes.select("run_id", "bid").collect()) == [
        (0, 5),
        (2, None),
        (3, 6),
    ]
