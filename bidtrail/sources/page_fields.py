"""Extract raw fields from the site's HTML pages.

This is the only extraction step that runs in Python. It returns text and attribute values as they
appear on the page; all cleaning and casting is done downstream by column expressions.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from bidtrail.schemas import (
    BOOLEAN,
    LOT_DETAIL,
    LOT_LIST,
    SALE_LIST,
    STRING,
    STRING_ARRAY,
    columns,
)
from bidtrail.site import LOCATION_LABEL, LOT_PAGE, SALE_PAGE
from bidtrail.sources import markup
from bidtrail.sources.markup import Element, parse

# Pickle these two modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS classes on sale list pages.
SALE_ITEM = "auction_list_item"
SALE_COVER = "auct_img"
SALE_IS_LIVE = "auctionList_onLive"
SALE_DATE = "auct_date"
SALE_TITLE = "auct_title"
SALE_ICONS = "auct_location"
SALE_TYPE = "auct_type_image"

# CSS class substrings on lot list pages. The full names also include a lot ID or layout.
PAGING = "next_prev_page"
LOT_NUMBER = "lot_num"
LOT_COVER = "lot_img"
LOT_TITLE = "lot_desc"
LOT_BID = "current_bid_amount_"
LOT_COUNTDOWN = "time_rem_val_"

# CSS classes on lot detail pages.
GALLERY = "carousel-inner"
DETAIL_LABEL = "label"
DETAIL_VALUE = "value"

# Pages take many times their raw size as Python objects, so parse in chunks to limit task memory.
CHUNK_BYTES = 2**18

_SALE_ITEM_SCHEMA = columns(
    href=STRING,
    title=STRING,
    date=STRING,
    auction_type=STRING,
    image=STRING,
    is_live=BOOLEAN,
    icons=ArrayType(columns(src=STRING, title=STRING)),
)
_LOT_LINK_SCHEMA = columns(
    href=STRING,
    number=STRING,
    title=STRING,
    bid=STRING,
    time=STRING,
    seconds=STRING,
    image=STRING,
)
PAGE_FIELDS = columns(
    items=ArrayType(_SALE_ITEM_SCHEMA),
    links=ArrayType(_LOT_LINK_SCHEMA),
    page_title=STRING,
    page_info=STRING,
    description=STRING,
    location_lines=STRING_ARRAY,
    image_sources=STRING_ARRAY,
)


def extract_page_fields(page_kind: Column, html: Column) -> Column:
    """Extract a page's raw fields. Fields for other page kinds, or from a null body, are null."""
    return F.arrow_udf(_read_batch, PAGE_FIELDS)(page_kind, F.make_valid_utf8(html))


def _read_batch(kinds: pa.Array, bodies: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _parse_chunk(kinds[chunk], bodies[chunk])
            for chunk in _iter_chunk_slices(bodies)
        ]
    )


def _iter_chunk_slices(bodies: pa.Array) -> Iterator[slice]:
    """Yield slices of whole pages, ending each once its total size reaches ``CHUNK_BYTES``."""
    start, total_bytes = 0, 0
    for index, page_bytes in enumerate(pc.binary_length(bodies).to_pylist()):
        if total_bytes >= CHUNK_BYTES:
            yield slice(start, index)
            start, total_bytes = index, 0
        total_bytes += page_bytes or 0
    yield slice(start, None)


def _parse_chunk(kinds: pa.Array, bodies: pa.Array) -> pa.Array:
    cached_read_page = cache(read_page)
    pages = [
        cached_read_page(kind.as_py(), body.as_py())
        for kind, body in zip(kinds, bodies)
    ]
    return pa.array(pages, to_arrow_type(PAGE_FIELDS))


def read_page(page_kind: str, html: str | None) -> dict:
    """Parse one page and return the ``PAGE_FIELDS`` entries that apply to its kind."""
    parser = {
        SALE_LIST: _parse_sale_list,
        LOT_LIST: _parse_lot_list,
        LOT_DETAIL: _parse_lot_detail,
    }.get(page_kind)
    if parser is None or html is None:
        return {}
    page = parse(html).elements()
    fields = parser(page)
    # Break reference cycles to free the tree immediately, which is cheaper than garbage collection.
    for element in page:
        element.parent = None
    return fields


def _parse_sale_list(page: list[Element]) -> dict:
    return {
        "items": [
            _parse_sale_item(item.elements())
            for item in _filter_by_class(page, SALE_ITEM)
        ]
    }


def _parse_sale_item(item: list[Element]) -> dict:
    images = _filter_by_tag(item, "img")
    icons = [
        image for image in images if _filter_by_class(image.ancestors(), SALE_ICONS)
    ]
    return {
        "href": _get_first_attribute(_find_links_to(item, SALE_PAGE), "href"),
        "title": _get_first_text(
            [
                h
                for h in _filter_by_tag(item, "h1")
                if _filter_by_class(h.ancestors(), SALE_TITLE)
            ]
        ),
        "date": _get_first_text(_filter_by_class(item, SALE_DATE)),
        "auction_type": _get_first_attribute(
            _filter_by_class(images, SALE_TYPE), "title"
        ),
        "image": _get_first_attribute(_filter_by_class(images, SALE_COVER), "src"),
        "is_live": bool(_filter_by_class(item, SALE_IS_LIVE)),
        "icons": [icon.attributes for icon in icons],
    }


def _parse_lot_list(page: list[Element]) -> dict:
    return {
        "links": [_parse_lot_link(link) for link in _find_links_to(page, LOT_PAGE)],
        "page_title": _get_first_text(_filter_by_tag(page, "title")),
        "page_info": _get_first_text(_filter_by_class_substring(page, PAGING)),
    }


def _parse_lot_link(link: Element) -> dict:
    card = link.elements()
    headings = [
        h
        for h in _filter_by_tag(card, "h1")
        if _filter_by_class_substring(h.ancestors(), LOT_TITLE)
    ]
    countdown = _filter_by_class_substring(card, LOT_COUNTDOWN)
    return {
        "href": link.attributes["href"],
        "number": _get_first_text(_filter_by_class_substring(card, LOT_NUMBER)),
        "title": _get_first_text(headings),
        "bid": _get_first_text(_filter_by_class_substring(card, LOT_BID)),
        "time": _get_first_text(countdown),
        "seconds": _get_first_attribute(countdown, "data-seconds_rem"),
        "image": _get_first_attribute(
            _filter_by_class_substring(card, LOT_COVER), "src"
        ),
    }


def _parse_lot_detail(page: list[Element]) -> dict:
    divs = _filter_by_tag(page, "div")
    labels = set(_filter_by_class(divs, DETAIL_LABEL))
    label_next_siblings = {
        element
        for parent in {label.parent for label in labels}
        for previous, element in pairwise(
            c for c in parent.children if type(c) is Element
        )
        if previous in labels
    }
    value_divs = [
        div
        for div in _filter_by_class(divs, DETAIL_VALUE)
        if div in label_next_siblings
    ]
    gallery_images = [
        i
        for i in _filter_by_tag(page, "img")
        if _filter_by_class(i.ancestors(), GALLERY)
    ]
    return {
        "description": value_divs[0].inner_html() if value_divs else None,
        "location_lines": [
            strong.parent.text()
            for strong in _filter_by_tag(page, "strong")
            if strong.text().split() == LOCATION_LABEL.split()
        ],
        "image_sources": [
            image.attributes[name]
            for image in gallery_images
            for name in ("data-src", "src")
            if name in image.attributes
        ],
    }


def _filter_by_tag(elements: list[Element], tag: str) -> list[Element]:
    return [element for element in elements if element.tag == tag]


def _find_links_to(elements: list[Element], page_name: str) -> list[Element]:
    return [
        a
        for a in _filter_by_tag(elements, "a")
        if page_name in a.attributes.get("href", "")
    ]


def _filter_by_class_substring(elements: Iterable[Element], part: str) -> list[Element]:
    return [
        element for element in elements if part in element.attributes.get("class", "")
    ]


def _filter_by_class(elements: Iterable[Element], name: str) -> list[Element]:
    # Use bytes.split() because class names are separated by ASCII whitespace only.
    candidates = _filter_by_class_substring(elements, name)
    return [
        e for e in candidates if name.encode() in e.attributes["class"].encode().split()
    ]


def _get_first_text(matches: list[Element]) -> str | None:
    return matches[0].text() if matches else None


def _get_first_attribute(matches: list[Element], name: str) -> str | None:
    return matches[0].attributes.get(name) if matches else None
