from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bidtrail.functions import bids, listings, parsing, text, times, urls
from bidtrail.schemas import DOUBLE, INT, STRING, STRING_ARRAY, TIMESTAMP_NTZ, columns
from bidtrail.site import BASE_URL
from tests.helpers import make_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*args, expected)` cases."""

    def assert_cases(function, cases, arg_types=(STRING,)):
        names = [f"argument_{i}" for i in range(len(arg_types))]
        rows = [dict(zip(names, case), case=i) for i, case in enumerate(cases)]
        input_df = make_df(
            spark, columns(case=INT, **dict(zip(names, arg_types))), rows
        )
        results = dict(input_df.select("case", function(*map(F.col, names))).collect())
        assert [(*case[:-1], results[i]) for i, case in enumerate(cases)] == cases

    return assert_cases


def test_clean_text_collapses_unicode_whitespace_only(check):
    cases = [("　a\xa0\n b\x85", "a b"), ("a​b\x1f", "a​b\x1f"), (" \t", None)]
    check(text.clean_text, [*cases, (None, None)])


def test_clean_markup_removes_line_breaks_and_keeps_other_tags(check):
    cases = [
        ("<p>a<br>b<br/>c<br /></p>", "<p>a b c </p>"),
        ("a\rb", "ab"),
        ("<br>", None),
    ]
    check(text.clean_markup, [*cases, ('<br class="x">', '<br class="x">')])


def test_is_blank(check):
    check(
        text.is_blank, [(None, True), ("", True), ("\xa0　\n", True), (" x\n", False)]
    )


def test_extract_matching_words_matches_whole_words_and_ignores_ascii_case_only(check):
    cases = [
        ("Oven, OVEN ovens oven2 éoven oven_", ["Oven", "OVEN", "oven"]),
        ("\U0001d504oven forK fork", ["fork"]),
        (None, []),
    ]
    check(lambda column: text.extract_matching_words(column, ["oven", "fork"]), cases)


def test_absolute_url(check):
    cases = [
        ("https://a.test/x", "https://a.test/x"),
        ("http://a.test", "http://a.test"),
        ("HTTP://a.test", f"{BASE_URL}/HTTP://a.test"),
        ("//cdn/x/", f"{BASE_URL}/cdn/x/"),
        ("", f"{BASE_URL}/"),
        (None, None),
    ]
    check(urls.absolute_url, cases)


def test_extract_query_param(check):
    cases = [
        ("P?m=0&aid=41#x", "41"),
        ("?said=3&aid=5", "3"),
        ("?aid=&x=1", ""),
        ("?AID=1", None),
    ]
    check(lambda url: urls.extract_query_param(url, "aid"), cases)


def test_lot_url_escapes_ids(check):
    expected_url = f"{BASE_URL}/LotDetails.aspx?smode=0&aid=7&lid=a%26b"
    check(urls.lot_url, [("7", "a&b", expected_url)], (STRING, STRING))


def test_bid_amount(check):
    valid_cases = [
        ("$2,750", 2750.0),
        ("EUR 19.95 with tax", 19.95),
        ("5.", 5.0),
        (".5 or 7", 0.5),
    ]
    invalid_inputs = ["No bids", "Rs. 500", "1.2.3", ",", "５０", "", None]
    check(parsing.bid_amount, valid_cases + [(value, None) for value in invalid_inputs])


def test_strict_long(check):
    valid_cases = [("+05", 5), ("-7", -7), (str(2**63 - 1), 2**63 - 1)]
    invalid_inputs = [" 5", "5\n", "5.0", "", str(2**63)]
    check(
        parsing.strict_long, valid_cases + [(value, None) for value in invalid_inputs]
    )


def test_strict_double(check):
    invalid_inputs = ["1e999", "NaN", "inf", "5d", "0x1F", " 5", "1,5", ".", "e5"]
    check(
        parsing.strict_double,
        [("-.5E+1", -5.0)] + [(value, None) for value in invalid_inputs],
    )


def test_lenient_flag(check):
    cases = [("\xa0TRUE ", True), ("t", True), ("1", True), ("F", False), ("0", False)]
    check(parsing.lenient_flag, [*cases, ("yes", None), ("falſe", None), (None, None)])


def test_plain_id(check):
    valid_cases = [
        ("+007", "7"),
        ("000", "0"),
        ("0" * 30 + "1", "1"),
        (str(2**64 - 1), str(2**64 - 1)),
    ]
    invalid_inputs = [
        str(2**64),
        "1" * 21,
        "",
        "+",
        "-7",
        " 7",
        "7\n",
        "7a",
        "７",
        None,
    ]
    check(parsing.plain_id, valid_cases + [(value, None) for value in invalid_inputs])


def test_sale_day(check):
    valid_cases = [
        ("Fri 04-APR-2025 18:00", date(2025, 4, 4)),
        ("129-feb-20245", date(2024, 2, 29)),
    ]
    invalid_inputs = [
        "29-Feb-2025 or 01-Mar-2025",
        "31-Dec-1899",
        "4-Apr-2025",
        "soon",
        None,
    ]
    check(parsing.sale_day, valid_cases + [(value, None) for value in invalid_inputs])


def test_timestamps_truncate_and_round_trip_in_dst_gap_and_before_epoch(check):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 1, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    check(
        times.whole_seconds,
        [(ts, ts.replace(microsecond=0)) for ts in timestamps],
        (TIMESTAMP_NTZ,),
    )
    check(
        lambda t: times.timestamp_to_ntz(times.ntz_to_timestamp(t)),
        [(ts, ts) for ts in timestamps],
        (TIMESTAMP_NTZ,),
    )


def test_bid_changed(check):
    unchanged = [
        (None, None),
        (80.0, 80.0),
        (0.0, 2**-52),
        (NAN, 1.0),
        (INFINITY, INFINITY),
    ]
    changed = [(80.0, None), (None, 0.0), (80.0, 80.25), (0.0, 2**-51), (NAN, None)]
    cases = [(*pair, False) for pair in unchanged] + [(*pair, True) for pair in changed]
    check(bids.bid_changed, cases, (DOUBLE, DOUBLE))


def test_location_from_lines(check):
    cases = [
        (["Location of item: ", " Location of item:\xa0Örby,  NV"], "Örby, NV"),
        (["Pick-up only. Location of item: A", "Location of item: B"], None),
        (["Location of item:"], None),
        ([], None),
    ]
    check(listings.location_from_lines, cases, (STRING_ARRAY,))


def test_location_from_description(check):
    cases = [
        ("Good. Location of item: Örby... Thinking of financing? Ask", "Örby"),
        ("<p>Location of item: Örby.</p>", "Örby.</p>"),
        ("Location of item: Örby .", "Örby "),
        ("Location of item: Thinking of financing?", None),
        ("No place", None),
    ]
    check(listings.location_from_description, cases)


def test_image_list_preserves_order_and_removes_duplicates_and_placeholders(check):
    sources = ["/b.jpg", "/art/preloader.gif", "a.jpg", f"{BASE_URL}/b.jpg"]
    check(
        listings.image_list,
        [(sources, [f"{BASE_URL}/b.jpg", f"{BASE_URL}/a.jpg"])],
        (STRING_ARRAY,),
    )
