"""Column expressions that split texts into words and lines."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# All ASCII characters except digits and lowercase letters.
TERM_DELIMITER_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so results don't depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, separators: str = WHITESPACE_CHARS) -> Column:
    """Split text into non-empty words on a regex character class. Null gives an empty array."""
    return F.array_remove(F.split(empty_if_null(text), f"[{separators}]+"), "")


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercased search terms, splitting on ASCII non-alphanumeric characters."""
    return words(ascii_lower(text), TERM_DELIMITER_CHARS)


def lines(text: Column | str) -> Column:
    return F.split(empty_if_null(text), "\n")


def has_word(text: Column) -> Column:
    # The first-character check usually short-circuits, which avoids decoding the text for the regex.
    return (F.ascii(text) > ord(" ")) | text.rlike(f"[^{WHITESPACE_CHARS}]")
