"""Builders for pages and rows. Everything in them is made up for the tests."""

from itertools import count

from bidtrail.schemas import LOT_DETAIL, LOT_LIST, SALE_LIST
from tests.helpers import at

_fetch_ids = count(10**12)


def make_page(run_id, page_kind, html, **fields):
    return {
        "fetch_id": next(_fetch_ids),
        "crawler_id": 1,
        "run_id": run_id,
        "page_kind": page_kind,
        "auction_id": None,
        "lot_id": None,
        "url": "https://sales.test/page",
        "html": html,
        "fetched_at": at(60 * run_id + 0.25),
        "http_status": 200,
        "landed_at": at(60 * run_id + 5),
    } | fields


def sale_item(auction_id, seller="Ash", title="Yard sale", live=True):
    badge = '<i class="auctionList_onLive"></i>' if live else ""
    icon = "" if seller is None else f'<img src="/i/a_1.png" title="{seller}">'
    return (
        f'<li class="auction_list_item"><a href="/AuctionDetails.aspx?aid={auction_id}">more</a>'
        f'{badge}<div class="auct_title"><h1>{title}</h1></div>'
        f'<span class="auct_location"><img src="/i/s_1.png" title="North">{icon}</span></li>'
    )


def lot_card(lot_id, bid="", title="Anvil"):
    return (
        f'<a href="LotDetails.aspx?lid={lot_id}"><div class="lot_desc_x"><h1>{title}</h1></div>'
        f'<b class="current_bid_amount_x">{bid}</b></a>'
    )


def detail_body(description=None, images=(), location=None):
    gallery_html = "".join(f'<img src="https://img.test/{image}">' for image in images)
    location_html = (
        ""
        if location is None
        else f"<p><strong>Location of item:</strong> {location}</p>"
    )
    return (
        f'<div class="carousel-inner">{gallery_html}</div>{location_html}'
        f'<div class="label">About</div><div class="value">{description or ""}</div>'
    )


def sale_list(run_id, *items, **fields):
    return make_page(run_id, SALE_LIST, f"<ul>{''.join(items)}</ul>", **fields)


def lot_list(run_id, auction_id, *cards, **fields):
    return make_page(run_id, LOT_LIST, "".join(cards), auction_id=auction_id, **fields)


def make_detail_page(run_id, auction_id, lot_id, body, **fields):
    return make_page(
        run_id, LOT_DETAIL, body, auction_id=auction_id, lot_id=lot_id, **fields
    )


def lot(lot_id="1", **fields):
    return {"auctioneer": "Ash", "auction_id": "7", "lot_id": lot_id} | fields


def make_price(seconds, bid, **fields):
    return lot(bid=bid, scraped_at=at(seconds), **fields)


def link(run_id, bid=None, **fields):
    seen_at = at(60 * run_id)
    timestamps = {"seen_at": seen_at, "landed_at": seen_at}
    return (
        lot(run_id=run_id, page_pos=1, current_bid=bid, url="u", **timestamps) | fields
    )


def make_detail(run_id, description=None, images=(), **fields):
    return link(run_id, description=description, lot_images=list(images), **fields)
