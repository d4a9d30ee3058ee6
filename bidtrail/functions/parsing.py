"""Parse typed values from text. Malformed input returns null and never raises an error.

Spark's casts accept padding and suffixes such as ``'12.5d'``, and failed casts are slow, so each
cast here is guarded by a regex that defines the accepted format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtrail.functions.text import null_if_empty, squeeze

MAX_SALE_ID = 2**64 - 1
MIN_YEAR = 1900

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def bid_amount(text: Column) -> Column:
    """Parse the first sequence of digits, commas and dots: ``'$30,400 + fees'`` returns 30400."""
    return F.replace(F.regexp_substr(text, F.lit("[0-9,.]+")), F.lit(",")).try_cast(
        "double"
    )


def strict_long(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return F.when(_is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = text.try_cast("double")
    is_well_formed = _is_full_match(
        text, r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    )
    return F.when(is_well_formed & (F.abs(number) < float("inf")), number)


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp from 1900 onwards."""
    timestamp = text.try_cast("timestamp_ntz")
    is_well_formed = _is_full_match(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    return F.when(is_well_formed & (F.year(timestamp) >= MIN_YEAR), timestamp)


def lenient_flag(text: Column) -> Column:
    """Parse ``true``/``t``/``1`` or ``false``/``f``/``0``, ignoring padding and ASCII case."""
    token = squeeze(text)
    is_true = _is_full_match(token, "(?i)true|t|1")
    is_false = _is_full_match(token, "(?i)false|f|0")
    return F.when(is_true, True).when(is_false, False)


def plain_id(printed: Column) -> Column:
    """Normalize an unsigned 64-bit sale id, removing ``+`` and leading zeros: '+007' gives '7'."""
    digits = F.regexp_extract(printed, r"\A\+?0*([0-9]{1,20})\z", 1)
    return F.when(F.lpad(digits, 20, "0") <= str(MAX_SALE_ID), null_if_empty(digits))


def sale_day(text: Column) -> Column:
    """Parse the first date like ``04-Apr-2025`` in free text; null if invalid or before 1900."""
    pattern = rf"(\d\d)-((?i:{'|'.join(_MONTHS)}))-(\d{{4}})"
    day, month, year = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    month_number = F.find_in_set(F.lower(month), F.lit(",".join(_MONTHS)))
    date = F.concat_ws("-", year, month_number.cast("string"), day).try_cast("date")
    return F.when(year >= str(MIN_YEAR), date)
