"""Feature extraction from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

ASCII_DIGITS = "[0-9]+"


def first_word(column: str) -> Column:
    """Return the text before the first ASCII space, or the whole string if there is none. Nothing is trimmed."""
    return substring_index(column, " ", 1)


def extract_first_match(column: str, pattern: str, group: int = 0) -> Column:
    """Return the first regex match, an empty string if there is no match, or null for null input."""
    return regexp_extract(column, pattern, group)
