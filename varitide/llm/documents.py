"""Document keys, and helpers for joining per-document results back to the original rows.

Operators compute on narrow rows, then join back to the texts once on `DOC_KEY`. They share these
rules:

- Null text is treated as an empty string. Invalid UTF-8 bytes are read as U+FFFD.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, in an arbitrary but deterministic order.
- Rows with the same id and text are duplicates of one document.
- Extra columns are ignored, regardless of their names. Filters pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

DOC_KEY = ["doc_rank", "doc_hash"]
DOC_KEY_SCHEMA = "doc_rank long, doc_hash long"
_NULL_ID_RANK = 2**63 - 1


def string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    return make_valid_utf8(string_or_empty(name))


def key_columns(*extra_cols: str) -> list[Column]:
    """Build the `DOC_KEY` columns. Rows that differ in any of `extra_cols` get different keys."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_RANK)).alias("doc_rank"),
        xxhash64(doc_id, string_or_empty("text"), *extra_cols).alias("doc_hash"),
    ]


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Project each row to ``doc_id``, `DOC_KEY` and a non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long"), *key_columns(), valid_utf8_text().alias("text")
    )


def row_number() -> Column:
    """Return ``row_no``, an id unique even among duplicates. It is stable only once persisted."""
    return monotonically_increasing_id().alias("row_no")


def document_sort_key() -> Column:
    """Return a struct that sorts rows in document order, without ties."""
    return struct(*DOC_KEY, "row_no", "doc_id")


def distinct_rows_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate documents, returning `DOC_KEY` and a ``row`` struct of the original columns."""
    keyed_rows = docs.select(*key_columns(*extra_cols), struct("*").alias("row"))
    return keyed_rows.groupBy(DOC_KEY).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per document whose key is in `keys`."""
    return distinct_rows_by_key(docs).join(keys, DOC_KEY, "left_semi").select("row.*")


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop all rows whose document key is in `keys`."""
    keyed_rows = docs.select(*key_columns(), struct("*").alias("row"))
    return keyed_rows.join(keys, DOC_KEY, "left_anti").select("row.*")
