"""Check extraction and one-off listings against an independent reference parser."""

import json
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.operators import pages as page_ops
from bidtrail.operators.documents import LOT_FIELDS
from bidtrail.plans import listings, quarantine
from bidtrail.queries import pages, sync
from bidtrail.reports.crawl import MONITORED_FIELDS
from bidtrail.session import ARROW_BATCH_SETTING, settings
from bidtrail.sources import page_fields
from tests import made_up
from tests.by_hand_pages import select_pages
from tests.by_hand_sync import get_link_detail_pairs, build_lot_row, only
from tests.helpers import assert_same_rows, make_df, read_parquet_rows, collect_rows


@pytest.fixture(scope="module", params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def chosen(folder):
    return select_pages(read_parquet_rows(folder, "raw_pages"))


def filled(selected_pages, kind):
    non_empty_pages = [
        page
        for page in selected_pages.values()
        if page["page_kind"] == kind and page["rows"]
    ]
    return sorted(non_empty_pages, key=lambda page: page["run_id"])


def build_expected_rows(selected_pages, kind, *extra_columns):
    return [
        only(page, ["fetch_id", "run_id", *extra_columns])
        | {"page_pos": page_pos}
        | row
        for page in filled(selected_pages, kind)
        for page_pos, row in enumerate(page["rows"], 1)
    ]


def test_extract_sales(spark, folder, chosen):
    assert_same_rows(
        pages.extract_sales(spark, folder), build_expected_rows(chosen, "sale_list")
    )


def test_extract_lots(spark, folder, chosen):
    assert_same_rows(
        pages.extract_lots(spark, folder),
        build_expected_rows(chosen, "lot_list", "auction_id"),
    )


def test_extract_lot_details(spark, folder, chosen):
    key_columns = ["fetch_id", *schemas.DETAIL_KEY]
    expected = [
        only(page, key_columns) | page["rows"][0]
        for page in filled(chosen, "lot_detail")
    ]
    assert_same_rows(pages.extract_lot_details(spark, folder), expected)


def test_extract_lot_page_meta(spark, folder, chosen):
    expected = []
    for page in filled(chosen, "lot_list"):
        paging = re.fullmatch(
            "Page ([0-9]{1,9}) of ([0-9]{1,9})", page["page_info"] or ""
        )
        expected.append(
            only(page, ["fetch_id", "run_id", "auction_id", "page_title", "page_info"])
            | {"total_lots": len(page["rows"]), "page_count": paging and int(paging[2])}
            | {"has_more": paging and int(paging[2]) > int(paging[1])}
        )
    assert_same_rows(pages.extract_lot_page_meta(spark, folder), expected)


def test_lot_links_use_seller_from_last_eligible_listing(spark, folder, chosen):
    sellers = {
        (sale["run_id"], str(int(sale["auction_id"]))): sale["auctioneer"]
        for sale in build_expected_rows(chosen, "sale_list")
        if re.fullmatch(r"\+?[0-9]+", sale["auction_id"])
        and (sale["auctioneer"] or "").strip()
    }
    result_df = pages.stamp_lot_sellers(spark, folder)
    expected = [
        only(link | {"auctioneer": seller}, result_df.columns)
        for link in build_expected_rows(chosen, "lot_list", "auction_id", "scraped_at")
        if (seller := sellers.get((link["run_id"], link["auction_id"])))
    ]
    assert_same_rows(result_df, expected)


def test_every_fetch_yields_rows_or_is_quarantined(spark, folder, chosen):
    rows_by_fetch_id = {page["fetch_id"]: page["rows"] for page in chosen.values()}
    empty_reasons = {
        "sale_list": "no_sales",
        "lot_list": "no_lots",
        "lot_detail": "no_details",
    }
    expected = {}
    for page in read_parquet_rows(folder, "raw_pages"):
        if page["html"] is None or page["http_status"] is None:
            reason = "no_response"
        elif page["http_status"] >= 400:
            reason = "http_error"
        else:
            reason = (
                empty_reasons[page["page_kind"]]
                if page["fetch_id"] in rows_by_fetch_id
                else "superseded"
            )
        if not rows_by_fetch_id.get(page["fetch_id"]):
            ids = only(page, ["fetch_id", *schemas.REQUEST_KEY])
            expected[page["fetch_id"]] = ids | {"reason": reason}
    assert_same_rows(pages.quarantine_pages(spark, folder), expected.values())


def test_daily_field_fill_rates(spark, folder, chosen):
    row_counts, filled_counts = Counter(), Counter()
    for page in chosen.values():
        for field in MONITORED_FIELDS[page["page_kind"]]:
            key = page["fetched_at"].date(), page["page_kind"], field
            row_counts[key] += len(page["rows"])
            filled_counts[key] += sum(
                row[field] not in (None, []) for row in page["rows"]
            )
    expected, previous_rates = [], {}
    for (day, kind, field), count in sorted((+row_counts).items()):
        rate = filled_counts[day, kind, field] / count
        expected.append(
            {
                "day": day,
                "page_kind": kind,
                "field": field,
                "row_count": count,
                "fill_rate": rate,
            }
            | {
                "filled": filled_counts[day, kind, field],
                "previous_rate": previous_rates.get((kind, field)),
            }
        )
        previous_rates[kind, field] = rate
    assert_same_rows(pages.field_fill_daily(spark, folder), expected)


def collect_with_parsed_documents(df):
    return [row | {"document": json.loads(row["document"])} for row in collect_rows(df)]


def test_sale_documents(spark, folder, chosen):
    expected = [
        {
            "run_id": page["run_id"],
            "total": len(page["rows"]),
            "auction_ids": [sale["auction_id"] for sale in page["rows"]],
            "document": {"total": len(page["rows"]), "sales": page["rows"]},
        }
        for page in filled(chosen, "sale_list")
    ]
    assert_same_rows(
        collect_with_parsed_documents(sync.list_sales_json(spark, folder)), expected
    )


def test_lot_documents(spark, folder, chosen):
    expected = []
    for page in filled(chosen, "lot_list"):
        pairs = get_link_detail_pairs(chosen, page["run_id"], page["auction_id"], None)
        lots = [
            only(link | build_lot_row(link, detail), LOT_FIELDS)
            for link, detail in pairs
        ]
        lots = [lot | {"lot_images": lot["lot_images"] or []} for lot in lots]
        metadata = only(page, ["auction_id", "page_title", "page_info"]) | {
            "total_lots": len(lots)
        }
        expected.append(
            metadata
            | {
                "run_id": page["run_id"],
                "detailed_lots": sum(bool(d) for _, d in pairs),
            }
            | {
                "lot_ids": [lot["lot_id"] for lot in lots],
                "document": metadata | {"lots": lots},
            }
        )
    assert_same_rows(
        collect_with_parsed_documents(sync.list_lots_json(spark, folder)), expected
    )


def test_last_icon_takes_precedence_even_without_title(spark):
    icons = '<img src="a_1" title="Ash"><img src="a_2"><img src="s_1" title="N"><img src="a_s_2" '
    html = (
        '<div class="auction_list_item"><a href="AuctionDetails.aspx?aid=1"></a>'
        f'<div class="auct_location">{icons}title=" S &amp; W "><img title="no source"></div></div>'
        '<div class="auction_list_item"><a href="AuctionDetails.aspx"></a>'
        '<a href="AuctionDetails.aspx?aid=2"></a></div>'
    )
    raw_pages_df = make_df(
        spark, schemas.RAW_PAGES, [made_up.make_page(1, "sale_list", html)]
    )
    sales_df = page_ops.extract_sale_rows(
        page_ops.parse_pages(raw_pages_df, "https://other.test")
    )
    assert sales_df.select("state", "auctioneer", "details_url").collect() == [
        (" S & W ", None, "https://other.test/AuctionDetails.aspx?aid=1")
    ]


@pytest.mark.parametrize(
    "damage", [b"&#" + b"9" * 5_000 + b";", b"\xff"], ids=["number", "byte"]
)
def test_invalid_character_is_replaced_without_failing_task(spark, damage):
    # The malformed input is synthetic.
    html = (
        made_up.lot_card("1", title="a?b")
        .encode()
        .replace(b"a?b", b"a" + damage + b"b")
    )
    raw_pages_df = make_df(spark, schemas.RAW_PAGES, [made_up.lot_list(1, "7")])
    parsed_df = page_ops.parse_pages(
        raw_pages_df.withColumn("html", F.lit(html).cast("string"))
    )
    assert page_ops.extract_lot_rows(parsed_df).first().title == "a\ufffdb"


@pytest.fixture
def landing(spark, tmp_path):
    items = (
        made_up.sale_item("7"),
        made_up.sale_item("8"),
        made_up.sale_item("9", seller=" "),
    )
    lot_lists = [
        made_up.lot_list(1, sale, made_up.lot_card("1", "$5")) for sale in "6789"
    ]
    raw_pages = [made_up.sale_list(1, *items), *lot_lists, made_up.lot_list(2, "7")]
    make_df(spark, schemas.RAW_PAGES, raw_pages).write.parquet(str(tmp_path / "pages"))
    return str(tmp_path / "pages")


def test_lot_listing_quarantines_pages_without_seller_and_writes_no_prices(
    store, landing
):
    assert listings.write_lots_table(store, landing) == 2
    rejected = (
        store.table(quarantine.PAGES).read().select("auction_id", "reason").collect()
    )
    assert dict(rejected) == {
        "6": "sale_not_listed",
        "7": "no_lots",
        "9": "seller_missing",
    }
    assert store.prices.read().isEmpty()


def test_json_export_of_one_sale_writes_documents_and_rejections(
    spark, landing, tmp_path
):
    def read_output(name):
        files = Path(tmp_path, "out", name).glob("part-*")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    listings.export_lots_json(spark, landing, str(tmp_path / "out"), sale_id="7")
    assert [document["auction_id"] for document in read_output("documents")] == ["7"]
    assert [(page["run_id"], page["reason"]) for page in read_output("rejected")] == [
        (2, "no_lots")
    ]


def test_peak_python_memory_does_not_scale_with_batch_size():
    peaks = []
    for count in (100, 1_000):
        texts = [f"{n} {'x' * 10_000}" for n in range(count)]
        bodies = pa.array([None, *map(made_up.detail_body, texts)])
        kinds = pa.array([schemas.LOT_DETAIL] * len(bodies))
        tracemalloc.start()
        fields = page_fields._read_batch(kinds, bodies)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert fields.field("description").to_pylist() == [None, *texts]
    assert peaks[1] < 2 * peaks[0]


def test_arrow_batches_are_small_unless_overridden_by_session_config(
    spark, monkeypatch
):
    def report_batch_bytes(kinds: pa.Array, bodies: pa.Array) -> pa.Array:
        return pa.array([{"description": str(bodies.nbytes)}] * len(kinds), arrow_type)

    def get_max_batch_bytes():
        parsed_df = page_ops.parse_pages(
            make_df(spark, schemas.RAW_PAGES, raw_pages).coalesce(1)
        )
        return parsed_df.selectExpr("max(bigint(description))").first()[0]

    arrow_type = page_fields.to_arrow_type(page_fields.PAGE_FIELDS)
    raw_pages = [
        made_up.make_detail_page(1, "7", str(n), "x" * 2**15) for n in range(300)
    ]
    monkeypatch.setattr(page_fields, "_read_batch", report_batch_bytes)
    monkeypatch.setattr("bidtrail.session.SMALL_BYTES_PER_CORE", 1)
    assert get_max_batch_bytes() < 3 * 2**20
    with settings(spark, {ARROW_BATCH_SETTING: "32m"}):
        assert get_max_batch_bytes() > 9 * 2**20
