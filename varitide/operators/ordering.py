"""Row numbers, running totals and run-length encoding over groups of any size.

A plain window sends an entire group, or the entire table if there are no groups, to one task.
These operators first range-partition the rows into evenly sized slices. Windows then run within
each slice, and only one summary row per group and slice is needed to propagate results across
slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from varitide.runtime import apply_join_hint, materialize, materialize_with_metric


class RunningAggregate(NamedTuple):
    """A value to accumulate and an aggregate function that can also merge its partial results."""

    value: Column
    aggregate: Callable[[str], Column] = F.sum


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Range-partition the rows and add ``_group`` and ``_slice`` (the partition ID).

    Returns the DataFrame and whether it spans multiple slices.
    """
    grouped = df.withColumn("_group", struct(*group_by) if group_by else lit(0))
    partitioned = grouped.repartitionByRange(*group_by, *order_by)
    with_slice_ids = partitioned.withColumn("_slice", spark_partition_id())
    sliced, max_slice_id = materialize_with_metric(with_slice_ids, F.max("_slice"))
    return sliced, max_slice_id > 0


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **totals: RunningAggregate,
) -> DataFrame:
    """Add running totals per group, including the current row. The ordering must have no ties."""
    values = {name: total.value for name, total in totals.items()}
    sliced, has_multiple_slices = _assign_slices(
        df.withColumns(values), group_by, order_by
    )

    def build_running_totals(window: Window, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: total.aggregate(name).over(frame) for name, total in totals.items()
        }

    if not has_multiple_slices:
        total_columns = build_running_totals(
            Window.partitionBy("_group").orderBy(*order_by), Window.currentRow
        )
        return sliced.coalesce(1).withColumns(total_columns).drop("_group", "_slice")

    # Prepend a carry-over row to each later slice with the group's totals from preceding slices.
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    carry_over_rows = (
        sliced.groupBy("_group", "_slice")
        .agg(*[total.aggregate(name).alias(name) for name, total in totals.items()])
        .withColumns(
            {
                **build_running_totals(cross_slice_window, -1),
                "_carried": row_number().over(cross_slice_window) > 1,
            }
        )
        .filter("_carried")
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(
        desc("_carried"), *order_by
    )
    return (
        sliced.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(build_running_totals(slice_window, Window.currentRow))
        .filter(col("_carried").isNull())
        .drop("_group", "_slice", "_carried")
    )


def row_counter() -> RunningAggregate:
    """Return a running aggregate that numbers rows from 1."""
    return RunningAggregate(lit(1).cast("bigint"))


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows by ``order_by`` and add a 1-based ``row_no``."""
    return with_running_totals(df, order_by, row_no=row_counter()).orderBy("row_no")


def runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    state: Sequence[str],
) -> DataFrame:
    """Collapse each group's consecutive rows of equal state. The ordering must have no ties.

    Returns the group columns, a 1-based ``run_no``, the struct ``state``, ``run_length``, and the
    structs ``starts_at`` and ``next_at``. These hold the order columns of the first row of this
    run and of the next run, respectively. ``next_at`` is null for the last run.
    """
    events = df.select(
        *group_by, struct(*order_by).alias("starts_at"), struct(*state).alias("state")
    )
    slice_window = Window.partitionBy("_group", "_slice")
    ordered_window = slice_window.orderBy("starts_at")
    sliced, _ = _assign_slices(events, group_by, ["starts_at"])
    flagged_events = sliced.withColumns(
        {
            "place": row_number().over(ordered_window),
            "end": count("*").over(slice_window) + 1,
            "opens": ~col("state").eqNullSafe(lag("state").over(ordered_window)),
        }
    )
    partial_runs = materialize(
        flagged_events.filter("opens").select(
            "_group",
            "_slice",
            "state",
            "starts_at",
            row_number().over(ordered_window).alias("piece_no"),
            lead("starts_at").over(ordered_window).alias("next_at"),
            (coalesce(lead("place").over(ordered_window), "end") - col("place")).alias(
                "length"
            ),
        )
    )
    run_no = col("piece_no") + coalesce("runs_before", lit(0))
    return (
        partial_runs.join(
            apply_join_hint(_slice_boundaries(partial_runs)),
            ["_group", "_slice"],
            "left",
        )
        .groupBy("_group", run_no.alias("run_no"), "state")
        .agg(
            F.sum("length").alias("run_length"),
            F.min("starts_at").alias("starts_at"),
            max_by(coalesce("next_at", "next_slice_at"), "_slice").alias("next_at"),
        )
        .select("_group.*", "run_no", "state", "run_length", "starts_at", "next_at")
    )


def _slice_boundaries(partial_runs: DataFrame) -> DataFrame:
    """Return each slice's run number offset and the next slice's start, for multi-slice groups."""
    slices = partial_runs.groupBy("_group", "_slice").agg(
        count("*").alias("pieces"),
        F.min("starts_at").alias("first_at"),
        min_by("state", "piece_no").alias("first_state"),
        max_by("state", "piece_no").alias("last_state"),
    )
    group_window = Window.partitionBy("_group")
    cross_slice_window = group_window.orderBy("_slice")
    continues_run = col("first_state").eqNullSafe(
        lag("last_state").over(cross_slice_window)
    )
    return (
        slices.withColumn("new_runs", col("pieces") - continues_run.cast("int"))
        .select(
            "_group",
            "_slice",
            (F.sum("new_runs").over(cross_slice_window) - col("pieces")).alias(
                "runs_before"
            ),
            lead("first_at").over(cross_slice_window).alias("next_slice_at"),
            (count("*").over(group_window) > 1).alias("spans"),
        )
        .filter("spans")
    )
