"""Cleaning and tokenization of free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim only removes U+0020, but pages also contain no-break and ideographic spaces.
_WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}]"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def squeeze(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " "))


def clean_text(text: Column) -> Column:
    """Normalize whitespace, returning null if the result is empty."""
    return null_if_empty(squeeze(text))


def clean_markup(markup: Column) -> Column:
    """Flatten an HTML fragment to one line. Line breaks become spaces; other tags are kept."""
    without_br_tags = F.regexp_replace(markup, "<br(?: ?/)?>", " ")
    return clean_text(F.replace(without_br_tags, F.lit("\r")))


def normalize_for_comparison(text: Column) -> Column:
    """Lowercase the text and normalize whitespace, returning null if it is blank."""
    return clean_text(F.lower(text))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE_PATTERN}*\z")


def strip_tags(markup: Column) -> Column:
    """Replace each HTML tag with a space. Entities are not decoded."""
    return F.regexp_replace(markup, "<[^>]*>", " ")


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters and digits. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"{_WORD_CHAR_PATTERN}+"), 0
    )


def extract_matching_words(text: Column, terms: Sequence[str]) -> Column:
    """Return the words that equal any of the terms, ignoring ASCII case, in their original case."""
    # The second alternative consumes whole non-matching words, so a term never matches inside one.
    terms_pattern = "|".join(map(re.escape, terms))
    pattern = f"(?i:({terms_pattern}))(?!{_WORD_CHAR_PATTERN})|{_WORD_CHAR_PATTERN}+"
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1), ""
    )
