"""Test that jobs send pages to Python in small Arrow batches, regardless of task input size."""

import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from bidtrail import schemas
from bidtrail.queries import pages, sync
from bidtrail.sources import page_fields
from tests.helpers import make_arrow_table
from tests.made_up import (
    detail_body,
    make_detail_page,
    lot_card,
    lot_list,
    sale_item,
    sale_list,
)

SALE_IDS = [str(number) for number in range(100, 200)]
PAGE_BYTES = 2**16
MAX_BATCH_BYTES = 3 * 2**20


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """An empty store, and one run of padded pages that are made up for the test."""
    padding = f"<!--{'x' * PAGE_BYTES}-->"
    raw_pages = [sale_list(1, *map(sale_item, SALE_IDS))]
    for sale_id in SALE_IDS:
        raw_pages.append(lot_list(1, sale_id, lot_card("1", "$5"), padding))
        raw_pages.append(
            make_detail_page(1, sale_id, "1", detail_body("Heavy") + padding)
        )
    tables = {
        "raw_pages": make_arrow_table(schemas.RAW_PAGES, raw_pages),
        "stored_sales": make_arrow_table(schemas.SALES, []),
        "lots": make_arrow_table(schemas.LOTS, []),
        "lot_prices": make_arrow_table(schemas.LOT_PRICES, []),
    }
    path = tmp_path_factory.mktemp("padded")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Record the size in bytes of each parser batch, with the session's Arrow byte limit unset."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    read_batch = page_fields._read_batch

    def measure_and_read(kinds, bodies):
        sizes.add((bodies.nbytes,))
        return read_batch(kinds, bodies)

    monkeypatch.setattr(page_fields, "_read_batch", measure_and_read)
    # Simulate a large input so that pages are not repartitioned after the scan.
    monkeypatch.setattr("bidtrail.session.SMALL_BYTES_PER_CORE", 1)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return sizes


def assert_small_batches(sizes):
    assert sum(sizes.value) > len(SALE_IDS) * PAGE_BYTES
    assert max(sizes.value) < MAX_BATCH_BYTES


def test_field_fill_counts_every_page_in_small_batches(spark, folder, batch_sizes):
    counts = (
        pages.field_fill_daily(spark, folder).select("page_kind", "row_count").collect()
    )
    kinds = schemas.SALE_LIST, schemas.LOT_LIST, schemas.LOT_DETAIL
    assert set(counts) == {(kind, len(SALE_IDS)) for kind in kinds}
    assert_small_batches(batch_sizes)


def test_sync_applies_every_page_in_small_batches(spark, folder, batch_sizes):
    (run,) = sync.sync_once(spark, folder).collect()
    assert (
        run.sales_processed == run.lots_appended == run.lot_price_rows == len(SALE_IDS)
    )
    assert_small_batches(batch_sizes)


def test_lot_listing_stores_every_page_in_small_batches(spark, folder, batch_sizes):
    lots = (
        sync.list_lots_to_table(spark, folder)
        .select("auction_id", "description")
        .collect()
    )
    assert sorted(lots) == [(sale_id, "Heavy") for sale_id in SALE_IDS]
    assert_small_batches(batch_sizes)


def test_lot_extraction_reads_every_page_in_small_batches(spark, folder, batch_sizes):
    lots = (
        pages.extract_lots(spark, folder).select("auction_id", "current_bid").collect()
    )
    assert sorted(lots) == [(sale_id, 5.0) for sale_id in SALE_IDS]
    assert_small_batches(batch_sizes)
