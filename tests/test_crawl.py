"""Offline crawl tests using a synthetic site snapshot and an HTTP stub."""

import io
import urllib.error
import urllib.response
from email import message_from_string

import pytest

from bidtrail import schemas
from bidtrail.plans.crawl import crawl, build_snapshot_runs, build_single_crawler_run
from bidtrail.schemas import STRING, columns
from bidtrail.site import BASE_URL
from bidtrail.sources import web
from tests.helpers import at, make_df
from tests.made_up import detail_body, lot, lot_card, sale_item

PAGES_SCHEMA = columns(url=STRING, html=STRING)


def build_site_run_and_fetcher(spark, html_by_path):
    """Return the crawl run and the fetcher for a single site snapshot."""
    common = {"crawler_id": 3, "copied_at": at(0), "http_status": 200}
    rows = [
        common | {"url": f"{BASE_URL}/{path}", "html": html}
        for path, html in html_by_path.items()
    ]
    pages_df = make_df(spark, schemas.SITE_PAGES, rows)
    runs_df = build_snapshot_runs(pages_df)
    return runs_df, web.make_snapshot_fetcher(pages_df, runs_df)


def test_requests_details_for_every_incomplete_lot_in_long_list(spark, store, tmp_path):
    html_by_path = {
        "AuctionList.aspx": sale_item("7"),
        "AuctionLots.aspx?smode=0&aid=7&pgs=100": "".join(map(lot_card, range(150))),
    }
    raw_pages_df = crawl(
        *build_site_run_and_fetcher(spark, html_by_path),
        store.lots.read(),
        str(tmp_path),
    )
    assert raw_pages_df.filter("page_kind = 'lot_detail'").count() == 150


def test_page_size_is_validated_before_any_request(spark):
    with pytest.raises(ValueError, match="between 1 and 500"):
        crawl(build_single_crawler_run(spark, 0), None, None, "unused", page_size=501)


def test_http_failures_are_recorded_as_rows(spark):
    def fake_open_url(request, timeout):
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        if request.selector == "/slow":
            raise TimeoutError
        if request.selector == "/busy":
            raise urllib.error.HTTPError(
                request.full_url, 503, "", headers, io.BytesIO(b"Later")
            )
        body = f"é {request.get_header('User-agent')} {timeout}".encode("latin-1")
        return urllib.response.addinfourl(
            io.BytesIO(body), headers, request.full_url, 200
        )

    requests_df = make_df(
        spark,
        PAGES_SCHEMA,
        [{"url": f"http://a.test/{p}"} for p in ("busy", "ok", "slow")],
    )
    responses_df = web.make_http_fetcher(2, open_url=fake_open_url)(
        requests_df.select("url")
    ).orderBy("url")
    assert responses_df.dropna(subset="fetched_at").select(
        "http_status", "html"
    ).collect() == [
        (503, "Later"),
        (200, f"é {web.USER_AGENT} 30"),
        (None, None),
    ]
