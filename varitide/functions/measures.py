"""Numeric expressions and aggregates shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, rint, struct, try_divide, when


def rounded_percent(part: Column, total: Column) -> Column:
    """Compute a percentage rounded half to even (1 of 8 is 12); null if the total is 0."""
    return rint(try_divide(100 * part, total)).cast("bigint")


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return min_by(value, when(value.isNotNull(), struct(-count, value)))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group's non-null values differ. Cheaper than a distinct count aggregate."""
    return coalesce(F.min(value) != F.max(value), lit(False))
