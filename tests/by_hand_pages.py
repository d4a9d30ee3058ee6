"""Pure-Python reference implementation of page extraction, built on ``html.parser``.

It shares no code with the library and supports only the subset of HTML used by the sample pages.
"""

import re
from html.parser import HTMLParser
from xml.dom.minidom import Document, Node

SITE = "https://www.orvhall.example/"
LOCATION_LABEL = "Location of item:"
VOID = {"br", "hr", "img", "input", "meta"}


class _DomBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.document = Document()
        self.stack = [self.document.createElement("root")]
        self.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "hr", "h1", "footer"):
            self.close_up_to("p")
        element = self.stack[-1].appendChild(self.document.createElement(tag))
        element.values = dict(attrs)
        if tag not in VOID:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "p" and all(element.tagName != "p" for element in self.stack):
            self.handle_starttag("p", [])
        self.close_up_to(tag)

    def close_up_to(self, tag):
        if any(element.tagName == tag for element in self.stack):
            while self.stack.pop().tagName != tag:
                pass

    def handle_data(self, data):
        self.stack[-1].appendChild(self.document.createTextNode(data))

    def handle_comment(self, data):
        self.stack[-1].appendChild(self.document.createComment(data))


def find_elements(scopes, tag="*", named=None, containing=""):
    return [
        element
        for scope in scopes
        for element in scope.getElementsByTagName(tag)
        if containing in (classes := element.values.get("class", ""))
        and (named is None or named in classes.split())
    ]


def texts(node):
    if node.nodeType == Node.TEXT_NODE:
        return [node.data]
    return [fragment for child in node.childNodes for fragment in texts(child)]


def text(matches):
    return " ".join(" ".join(texts(matches[0])).split()) or None if matches else None


def value(matches, attr_name):
    return matches[0].values.get(attr_name) if matches else None


def markup(node):
    if node.nodeType == Node.COMMENT_NODE:
        return f"<!--{node.data}-->"
    if node.nodeType == Node.TEXT_NODE:
        return escape(node.data).replace("<", "&lt;").replace(">", "&gt;")
    escaped_attrs = {
        name: escape(v).replace('"', "&quot;") for name, v in node.values.items()
    }
    attrs_html = "".join(f' {name}="{v}"' for name, v in escaped_attrs.items())
    end_tag = "" if node.tagName in VOID else f"</{node.tagName}>"
    return (
        f"<{node.tagName}{attrs_html}>{''.join(map(markup, node.childNodes))}{end_tag}"
    )


def escape(data):
    return data.replace("&", "&amp;").replace("\xa0", "&nbsp;")


def to_absolute_url(url):
    if url is None or url.startswith(("http://", "https://")):
        return url
    return SITE + url.lstrip("/")


def get_query_param(href, name):
    return re.split("[&#]", href.split(f"{name}=", 1)[1])[0]


def find_links_to(scopes, page_name):
    return [
        a for a in find_elements(scopes, "a") if page_name in a.values.get("href", "")
    ]


def number(raw_text):
    try:
        return float(re.search("[0-9.,]+", raw_text)[0].replace(",", ""))
    except (TypeError, ValueError):
        return None


def read_sales(root):
    for item in ([item] for item in find_elements(root, named="auction_list_item")):
        href = value(find_links_to(item, "AuctionDetails.aspx"), "href") or ""
        if "aid=" not in href:
            continue
        icons = find_elements(find_elements(item, named="auct_location"), "img")[::-1]
        state_icons = [icon for icon in icons if "s_" in icon.values.get("src", "")]
        seller_icons = [
            i for i in icons if "a_" in i.values.get("src", "") and i not in state_icons
        ]
        yield {
            "auction_id": get_query_param(href, "aid"),
            "title": text(find_elements(find_elements(item, named="auct_title"), "h1")),
            "date": text(find_elements(item, named="auct_date")),
            "state": value(state_icons, "title"),
            "auctioneer": value(seller_icons, "title"),
            "auction_type": value(
                find_elements(item, "img", "auct_type_image"), "title"
            ),
            "is_live": bool(find_elements(item, named="auctionList_onLive")),
            "image_url": to_absolute_url(
                value(find_elements(item, "img", "auct_img"), "src")
            ),
            "details_url": to_absolute_url(href),
            "lots_url": f"{SITE}AuctionLots.aspx?smode=0&aid={get_query_param(href, 'aid')}",
        }


def read_lots(root):
    for card in (
        [a]
        for a in find_links_to(root, "LotDetails.aspx")
        if "lid=" in a.values["href"]
    ):
        countdown = find_elements(card, containing="time_rem_val_")
        seconds = value(countdown, "data-seconds_rem") or ""
        is_int64 = (
            re.fullmatch("[+-]?[0-9]+", seconds) and -(2**63) <= int(seconds) < 2**63
        )
        yield {
            "lot_id": get_query_param(value(card, "href"), "lid"),
            "lot_number": text(find_elements(card, containing="lot_num")),
            "title": text(
                find_elements(find_elements(card, containing="lot_desc"), "h1")
            ),
            "current_bid": number(
                text(find_elements(card, containing="current_bid_amount_"))
            ),
            "time_remaining": text(countdown),
            "seconds_remaining": int(seconds) if is_int64 else None,
            "image_url": to_absolute_url(
                value(find_elements(card, containing="lot_img"), "src")
            ),
            "url": to_absolute_url(value(card, "href")),
        }


def read_detail(root):
    description = location = None
    labels = find_elements(root, "div", "label")
    for block in find_elements(root, "div", "value"):
        siblings = [
            n for n in block.parentNode.childNodes if n.nodeType == Node.ELEMENT_NODE
        ]
        if block is not siblings[0] and siblings[siblings.index(block) - 1] in labels:
            inner_html = "".join(map(markup, block.childNodes)).replace("\r", "")
            description = " ".join(inner_html.replace("<br>", " ").split()) or None
            break
    lines = [
        text([bold.parentNode])
        for bold in find_elements(root, "strong")
        if text([bold]) == LOCATION_LABEL
    ]
    lines = [line for line in lines if line != LOCATION_LABEL]
    if lines and lines[0].startswith(LOCATION_LABEL):
        location = lines[0].removeprefix(LOCATION_LABEL).strip()
    elif description:
        sentence = description.partition(LOCATION_LABEL)[2].partition(
            " Thinking of financing?"
        )[0]
        location = sentence.strip().rstrip(".") or None
    gallery = find_elements(find_elements(root, named="carousel-inner"), "img")
    urls = [
        to_absolute_url(image.values.get(attr))
        for image in gallery
        for attr in ("data-src", "src")
    ]
    images = [url for url in dict.fromkeys(urls) if url and "preloader.gif" not in url]
    if description or location or images:
        yield {"description": description, "location": location, "lot_images": images}


def select_pages(pages):
    """Return the latest successfully fetched page for each request, with its parsed ``rows``."""
    latest_pages = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"])):
        if page["html"] is not None and (page["http_status"] or 999) < 400:
            latest_pages[
                page["run_id"], page["page_kind"], page["auction_id"], page["lot_id"]
            ] = page
    parsers = {
        "sale_list": read_sales,
        "lot_list": read_lots,
        "lot_detail": read_detail,
    }
    for request_key, page in latest_pages.items():
        root = _DomBuilder(page["html"]).stack[:1]
        latest_pages[request_key] = page | {
            "rows": list(parsers[page["page_kind"]](root)),
            "page_title": text(find_elements(root, "title")),
            "page_info": text(find_elements(root, containing="next_prev_page")),
            "scraped_at": page["fetched_at"].replace(microsecond=0),
        }
    return latest_pages
