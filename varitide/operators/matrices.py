"""Pivot and unpivot pre-aggregated data, for viewing in a spreadsheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from varitide.runtime import materialize


def to_matrix(
    cells: DataFrame,
    row: str,
    column: str,
    value: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per non-null `row` and one column per label, filling missing cells with 0.

    Args:
        labels: The pivot values, used verbatim as column names. Defaults to the distinct values of
            `column` in ascending order, of which there may be up to ``spark.sql.pivotMaxValues``.
    """
    cells = cells.dropna(subset=[row, column])
    if labels is None:
        cells = materialize(cells)
        limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        labels = sorted(
            label for (label,) in cells.select(column).distinct().take(limit + 1)
        )
        if len(labels) > limit:
            raise ValueError(
                f"{column} has more than {limit} values, too many for a matrix"
            )
    # Labels may contain dots or differ only in case, so apply them as column names last.
    entry = when(col(column).isin(list(labels)), struct(column, value))
    rows = cells.groupBy(row).agg(
        map_from_entries(collect_list(entry)).alias("entries")
    )
    filled = [
        coalesce(try_element_at("entries", lit(label)), lit(0)) for label in labels
    ]
    return rows.orderBy(row).select(row, *filled).toDF(row, *labels)


def to_cells(matrix: DataFrame, column: str, value: str) -> DataFrame:
    """Unpivot `to_matrix` output to one row per cell, keeping zeros and casting to double."""
    row, *labels = matrix.columns
    temp_cols = [f"cell_{index}" for index in range(len(labels))]
    entries = map_from_arrays(array(*map(lit, labels)), array(*temp_cols))
    entries = entries.cast("map<string, double>")
    return matrix.toDF(row, *temp_cols).select(
        row, explode(entries).alias(column, value)
    )
