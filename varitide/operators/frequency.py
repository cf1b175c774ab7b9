"""Frequency tables. Null values count toward totals but get no row of their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from varitide.operators.enrichment import ensure_columns
from varitide.operators.ordering import (
    RunningAggregate,
    row_counter,
    with_running_totals,
)
from varitide.runtime import materialize
from varitide.schema import quoted_col, quoted


def count_samples(samples: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``sample_count`` per key combination, including null keys."""
    return samples.groupBy(*keys).agg(F.count("*").alias("sample_count"))


def grand_total(counts: DataFrame, count_col: str = "sample_count") -> Column:
    """Return the sum of a count column as a scalar subquery usable in any DataFrame."""
    return counts.agg(F.sum(count_col)).scalar()


def value_frequencies(
    samples: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sample_count``, ``total_count`` and ``frequency`` per non-null value of `column`.

    With `group_by`, rows with a null grouping key are dropped, and a group whose values are all
    null yields one row containing only its total.
    """
    samples = ensure_columns(
        samples, column, *group_by, needed_by="the frequency table"
    )
    keys = list(map(quoted, group_by))
    if group_by:
        samples = samples.dropna(subset=keys)
    counts = materialize(count_samples(samples, *keys, quoted(column)))
    count = col("sample_count")
    has_value = quoted_col(column).isNotNull()
    if group_by:
        totals = counts.groupBy(*keys).agg(F.sum(count).alias("total_count"))
        table = totals.join(counts, list(group_by))
        table = table.filter(has_value | (count == col("total_count")))
        table = table.withColumn("sample_count", when(has_value, count))
    else:
        table = counts.filter(has_value).withColumn("total_count", grand_total(counts))
    return table.withColumn("frequency", col("sample_count") / col("total_count"))


def frequency_table(
    samples: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_frequencies` with ``cum_frequency`` and ``row_no`` added.

    Groups are sorted by descending count, then value. Ties get separate cumulative frequencies.
    """
    frequencies = value_frequencies(samples, column, group_by)
    count = col("sample_count")
    keys = list(map(quoted, group_by))
    order = [count.desc(), quoted(column)]
    table = with_running_totals(
        frequencies, order, keys, so_far=RunningAggregate(count), row_no=row_counter()
    )
    cumulative = when(count.isNotNull(), col("so_far") / col("total_count"))
    output_cols = [
        *map(quoted, frequencies.columns),
        cumulative.alias("cum_frequency"),
        "row_no",
    ]
    return table.select(*output_cols).orderBy(*keys, "row_no")


def with_report_headers(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Prefix `frequency_table` metrics with their dimension names so tables can be combined."""
    prefix = " ".join([*group_by, column])
    return table.drop("row_no").withColumnsRenamed(
        {
            "total_count": " ".join([*group_by, "Total"]),
            "sample_count": f"{prefix} Count",
            "frequency": f"{prefix} Frequency",
            "cum_frequency": f"{prefix} CumFrequency",
        }
    )


def overall_frequencies(counts: DataFrame, column: str) -> DataFrame:
    """Roll up pre-aggregated counts to a count and ``frequency`` per non-null value."""
    grouped = counts.filter(col(column).isNotNull()).groupBy(column)
    value_counts = grouped.agg(F.sum("sample_count").alias("sample_count"))
    return value_counts.withColumn(
        "frequency", col("sample_count") / grand_total(counts)
    )


def filter_by_frequency(frequencies: DataFrame, cutoff: float) -> DataFrame:
    """Return the rows whose ``frequency`` is at least `cutoff`."""
    return frequencies.filter(col("frequency") >= cutoff)
