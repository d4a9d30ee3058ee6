"""Test that purged data stays deleted when new or late records arrive."""

import importlib
import pkgutil

import pytest

from bidtrail import plans, schemas, sources, streaming
from bidtrail.plans import catalogue, maintenance, records
from bidtrail.plans.purges import PURGES
from bidtrail.sources.change_log import CHANGE_LOG
from bidtrail.sources.folders import stream_folder
from bidtrail.sources.layout import Layout
from bidtrail.streaming import bids, monitors
from bidtrail.streaming.runner import Schedule
from tests.helpers import at, make_df
from tests.made_up import (
    detail_body,
    make_detail_page,
    link,
    lot_card,
    lot_list,
    sale_item,
    sale_list,
)


def purge(store, *sale_ids):
    rows = [{"auction_id": sale_id} for sale_id in sale_ids]
    return maintenance.purge_sales(
        store, make_df(store.spark, schemas.CHOSEN_SALES, rows)
    )


@pytest.fixture
def stream(store, tmp_path):
    """Return a helper that appends test records and resumes a streaming job to process them all."""

    def run(job, *inputs):
        input_streams = []
        for index, (schema, rows) in enumerate(inputs):
            folder = str(tmp_path / str(index))
            make_df(store.spark, schema, rows).write.parquet(folder, mode="append")
            input_streams.append(stream_folder(store.spark, folder, schema))
        query = job(
            store, *input_streams, Schedule(str(tmp_path / "progress"), once=True)
        )
        query.awaitTermination()
        return query

    return run


def test_catalogue_lists_every_table():
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, sources, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    declared = {
        v.name for module in modules for v in vars(module).values() if type(v) is Layout
    }
    assert declared == {
        spec.name for spec in (*catalogue.SALE_SCOPED_TABLES, *catalogue.OTHER_TABLES)
    }
    purge_exempt = [
        spec for spec in catalogue.OTHER_TABLES if "auction_id" in spec.schema.names
    ]
    assert purge_exempt == [PURGES, CHANGE_LOG]


def test_bid_stream_clears_state_for_purged_sale(store, stream):
    def ingest(*links):
        query = stream(bids.start_bid_events, (schemas.LOT_SIGHTINGS, links))
        return query.lastProgress.stateOperators[0].numRowsRemoved

    ingest(link(1, 5.0), link(1, 9.0, lot_id="2"), link(3, 5.0, auction_id="8"))
    purge(store, "7")
    late_links = link(2, 6.0), link(2, 1.0, lot_id="2")
    assert ingest(*late_links, link(4, 5.0), link(4, 7.0, auction_id="8")) == 1
    events = store.table(bids.BID_EVENTS).read()
    assert sorted(
        events.select("auction_id", "run_id", "bid", "previous_bid").collect()
    ) == [
        ("7", 4, 5.0, None),
        ("8", 3, 5.0, None),
        ("8", 4, 7.0, 5.0),
    ]


def test_bid_board_reingests_purged_sale_only_from_later_runs(store, stream):
    stream(bids.start_bid_board, (schemas.LOT_SIGHTINGS, [link(2, 50.0)]))
    purge(store, "7")
    links = [
        link(1, 90.0),
        link(2, 1.0, lot_id="2"),
        link(3, 5.0),
        link(1, 4.0, auction_id="8"),
    ]
    stream(bids.start_bid_board, (schemas.LOT_SIGHTINGS, links))
    board = (
        store.table(bids.BID_BOARD)
        .read()
        .select("auction_id", "peak_bid", "first_seen_at")
    )
    assert sorted(board.collect()) == [("7", 5.0, at(180)), ("8", 4.0, at(60))]


def test_late_detail_does_not_match_purged_lot(store, stream):
    def ingest(links, details):
        inputs = (schemas.LOT_SIGHTINGS, links), (schemas.DETAIL_SIGHTINGS, details)
        stream(monitors.start_detail_matches, *inputs)

    sightings = [
        link(1, auction_id=sale_id, description="Text", lot_images=[])
        for sale_id in "78"
    ]
    ingest(sightings, [])
    purge(store, "7")
    ingest([], sightings)
    matches = store.table(monitors.DETAIL_MATCHES).read()
    assert matches.select("auction_id", "status").collect() == [("8", "ok")]


def test_purged_sale_raises_no_alert(spark, store, stream):
    sightings = [link(1, auction_id=sale_id, is_live=True) for sale_id in "78"]
    records.upsert_sales(store, make_df(spark, schemas.SALE_SIGHTINGS, sightings))
    purge(store, "7")
    next_day = link(1_500, auction_id="9", is_live=True)
    stream(
        monitors.start_silent_sales, (schemas.SALE_SIGHTINGS, [*sightings, next_day])
    )
    assert store.table(monitors.SILENT_SALES).read().collect() == [("8", at(60), None)]
