"""The page tree and the fields read from it. The broken markup is made up for the tests."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.sources.markup import parse
from bidtrail.sources.page_fields import read_page

SINGLE_CELL_TABLE = "<table><tbody><tr><td>x</td></tr></tbody></table>"


def body(html):
    return parse(html).children[1]


@pytest.mark.parametrize(
    ("html", "serialised"),
    [
        (
            "<P CLASS=a id='b' id=c hidden>x<BR/>",
            '<p class="a" id="b" hidden="">x<br></p>',
        ),
        (
            "<p>a<p>b<ul><li>c<li>d</ul></p>",
            "<p>a</p><p>b</p><ul><li>c</li><li>d</li></ul><p></p>",
        ),
        ("<li>a<ul><li>b</ul><li>c", "<li>a<ul><li>b</li></ul></li><li>c</li>"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
        ("<h1>a<h2>b</h1>c", "<h1>a</h1><h2>b</h2>c"),
        ("<p><b>a<p>b</b>c", "<p><b>a</b></p><p><b>b</b>c</p>"),
        ("<b>a<i>b</b>c</i>", "<b>a<i>b</i></b><i>c</i>"),
        ("<b>a<p>b</b>c</p>", "<b>a</b><p><b>b</b>c</p>"),
        ("<a href=1>a<a href=2>b", '<a href="1">a</a><a href="2">b</a>'),
        ("<div/>a</span>b</br>", "<div>ab<br></div>"),
        ("<span><div>a</span>b</div>", "<span><div>ab</div></span>"),
        (
            "<table><td>a<td>b</table>",
            "<table><tbody><tr><td>a</td><td>b</td></tr></tbody></table>",
        ),
        ("<td>a</td>", "a"),
        ("a<table>Note<tr><td>x</table>", f"aNote{SINGLE_CELL_TABLE}"),
        (
            "<table><div>a<tr>b<td>x</td><br></table>",
            f"<div>a</div>b<br>{SINGLE_CELL_TABLE}",
        ),
        ("<svg><title/></svg><p>a", "<svg><title></title></svg><p>a</p>"),
        ("<svg><style /></svg><p/>a", "<svg><style></style></svg><p>a</p>"),
        (
            "<svg><path/><path d='1'/></svg>",
            '<svg><path></path><path d="1"></path></svg>',
        ),
        ("<math/><svg><g id=a/>b</svg>", '<math></math><svg><g id="a/">b</g></svg>'),
        ("a &lt; b < c&nbsp;&#x65;&copy &quot;", 'a &lt; b &lt; c&nbsp;e© "'),
        (
            '<a href="?a&copy=1&amp;b&#38;c>">',
            '<a href="?a&amp;copy=1&amp;b&amp;c>"></a>',
        ),
        ("a<!-- <p> --><!-->b", "a<!-- <p> --><!---->b"),
        (
            "a<script>if (1<2) '<p>&amp;'</SCRIPT >b",
            "a<script>if (1<2) '<p>&amp;'</script>b",
        ),
        ("a\r\nb\rc", "a\nb\nc"),
        ('<p>cut <img src="x', "<p>cut </p>"),
        ("cut<!-- off", "cut<!-- off-->"),
        (
            "<!DOCTYPE html><html><head><title>t</title></head>\n<body>a</body></html>b",
            "ab",
        ),
    ],
)
def test_tree_follows_html5(html, serialised):
    assert body(html).inner_html() == serialised


def test_text_nodes_are_joined_by_spaces():
    assert body("a<b>b</b>c<!-- -->d</i>e").text() == "a b c de"


def test_deep_nesting_does_not_hit_recursion_limit():
    assert body("<span>" * 5_000 + "x").inner_html().count("</span>") == 5_000


TAGS = "a b p div li ul table tr td h1 title script br body".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    *"x <>&\"'=",
    "<!--",
    "<a ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_produces_valid_tree(html):
    root = parse(html)
    assert all(element in element.parent.children for element in root.elements())
    assert root.inner_html().startswith("<head>")


def test_ignores_lot_links_in_scripts_and_comments():
    link = '<a href="LotDetails.aspx?lid={}"></a>'.format
    html = f"<script>'{link(1)}'</script><!-- {link(2)} -->{link(3)}<textarea>{link(4)}</textarea>"
    assert [anchor["href"][-1] for anchor in read_page("lot_list", html)["links"]] == [
        "3"
    ]


def test_uses_first_match_even_if_attribute_is_missing():
    image_frame = '<div class="lot_img_frame"><img class="lot_img" src="x"></div>'
    html = f'<a href="LotDetails.aspx">{image_frame}'
    assert read_page("lot_list", html)["links"][0]["image"] is None


def test_class_names_must_match_exactly():
    html = '<p class="auction_list_item_ad"><p class="x\xa0auction_list_item">'
    assert read_page("sale_list", html)["items"] == []


def test_description_must_directly_follow_its_label():
    label = '<div class="label"></div>'
    value = '<div class="value">{}</div>'.format
    html = f"{value(1)}{label}<hr>{value(2)}{label} text <!-- -->{value(3)}"
    assert read_page("lot_detail", html)["description"] == "3"
