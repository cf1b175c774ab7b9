"""Expressions for parsing the text cells of a metadata file into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat, lit, split, when

from varitide.functions.text import is_full_match, regex_literal
from varitide.schema import Field

# Strings treated as null when they match the entire cell.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "None",
)

_NULL_PATTERN = "|".join(map(regex_literal, NULL_TOKENS))
_TYPE_PATTERNS = {
    "boolean": "True|False",
    "bigint": "[+-]?[0-9]+",
    "float": r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))",
}

# These expressions are applied to every column at once. They are kept short so that the code Spark
# generates for a whole row stays small enough for the JVM to compile.


def nullify_null_tokens(cell: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    # A single literal needs only one JVM call, and an array lookup, unlike a set lookup, avoids
    # hashing long values.
    tokens = split(lit("\t".join(NULL_TOKENS)), "\t")
    return when(~array_contains(tokens, cell), cell)


def parse_cell(cell: Column, field: Field) -> Column:
    """Cast a parseable cell to the field's type, converting null tokens to null."""
    value = nullify_null_tokens(cell)
    return value if field.type == "string" else value.try_cast(field.type)


def is_unparseable(cell: Column, field: Field) -> Column:
    """Check whether a non-string field's cell is neither a null token nor valid for its type."""
    is_malformed = ~is_full_match(cell, f"{_TYPE_PATTERNS[field.type]}|{_NULL_PATTERN}")
    if field.type != "bigint":
        return is_malformed
    return is_malformed | (
        cell.try_cast("bigint").isNull() & ~is_full_match(cell, _NULL_PATTERN)
    )


def parse_error_message(cell: Column, field: Field) -> Column:
    return concat(lit(f"{field.header} can't be read from: "), cell)
