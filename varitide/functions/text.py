"""General-purpose string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType, TimestampType

# Unicode whitespace, plus the four separator control characters found in spreadsheet data.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def regex_literal(text: str) -> str:
    """Escape text for a Java regular expression. Also safe inside a character class."""
    return "".join(
        "\\" + char if char.isascii() and not char.isalnum() else char for char in text
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match; null if unmatched or empty."""
    return null_if_empty(regexp_extract(text, pattern, 1))


def strip_whitespace(text: Column) -> Column:
    return regexp_replace(
        text, rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, _WHITESPACE + "+", " "))


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, as used in files and spreadsheets."""
    return when(flag, "True").when(~flag, "False")


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a typed spreadsheet cell as text, truncating timestamps to dates and keeping nulls."""
    if isinstance(data_type, BooleanType):
        return format_boolean(value)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        value = value.cast("date")
    return value.cast("string")
