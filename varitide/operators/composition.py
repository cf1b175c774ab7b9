"""Lineage group composition over time.

Samples are first aggregated to counts per period and group. Shares, pooling and windows operate on
those aggregates, whose size depends on the number of periods and lineages, not of samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    least,
    lit,
    rank,
    sequence,
    try_divide,
    when,
)

from varitide.functions.dates import full_date, week_label, week_start
from varitide.functions.measures import most_frequent
from varitide.operators.enrichment import ensure_columns, with_collection_day
from varitide.operators.filters import MONTHS, WEEKS, Periods
from varitide.operators.frequency import (
    count_samples,
    filter_by_frequency,
    overall_frequencies,
)
from varitide.operators.joins import lookup_join
from varitide.operators.matrices import to_matrix
from varitide.operators.ordering import with_row_numbers
from varitide.operators.regions import placed_samples
from varitide.runtime import materialize
from varitide.site import RARE_LABEL

RARE_CUTOFF = 0.01


def _with_lineage_group(samples: DataFrame) -> DataFrame:
    return ensure_columns(samples, "lineage_group", needed_by="the lineage mix")


def _period_total(period: str, count_col: str = "sample_count") -> Column:
    return F.sum(count_col).over(Window.partitionBy(period))


def group_counts(samples: DataFrame, periods: Periods = WEEKS) -> DataFrame:
    """Count samples per period and lineage group, including nulls. Supports streaming input."""
    return count_samples(
        _with_lineage_group(periods.select(samples)), periods.column, "lineage_group"
    )


def _common_groups(counts: DataFrame, cutoff: float) -> DataFrame:
    """Return the groups that meet the cutoff, with their name copied to ``lineage_prepared``."""
    common = filter_by_frequency(overall_frequencies(counts, "lineage_group"), cutoff)
    return common.select(
        "lineage_group", col("lineage_group").alias("lineage_prepared")
    )


def pool_rare_lineages(
    samples: DataFrame, cutoff: float = RARE_CUTOFF, rare_label: str = RARE_LABEL
) -> DataFrame:
    """Add ``lineage_prepared``: the group if its share meets the cutoff, otherwise `rare_label`.

    Samples with a null lineage count toward the total and also get `rare_label`.
    """
    samples = _with_lineage_group(samples).drop("lineage_prepared")
    common = _common_groups(
        materialize(count_samples(samples, "lineage_group")), cutoff
    )
    labelled = lookup_join(samples, common, ["lineage_group"], "left")
    return labelled.fillna({"lineage_prepared": rare_label})


def pooled_shares(
    counts: DataFrame,
    period: str,
    cutoff: float = RARE_CUTOFF,
    rare_label: str = RARE_LABEL,
) -> DataFrame:
    """Compute each label's count and share per period from materialized `group_counts` output."""
    labelled = counts.join(_common_groups(counts, cutoff), "lineage_group", "left")
    by_period = labelled.fillna({"lineage_prepared": rare_label}).repartition(period)
    pooled = by_period.groupBy(period, "lineage_prepared")
    pooled = pooled.agg(F.sum("sample_count").alias("sample_count"))
    return pooled.withColumn("share", col("sample_count") / _period_total(period))


def lineage_composition(
    samples: DataFrame,
    periods: Periods = WEEKS,
    cutoff: float = RARE_CUTOFF,
    rare_label: str = RARE_LABEL,
) -> DataFrame:
    """Compute lineage shares per period, pooling groups that are rare over the whole time range.

    Samples with a null period are grouped together, so every sample is counted.
    """
    counts = materialize(group_counts(samples, periods))
    return pooled_shares(counts, periods.column, cutoff, rare_label)


def share_matrix(
    shares: DataFrame, periods: Periods, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot `lineage_composition` by label, dropping the null period and filling gaps with 0."""
    return to_matrix(shares, periods.column, "lineage_prepared", "share", labels)


def rare_lineages(
    samples: DataFrame, periods: Periods = WEEKS, cutoff: float = RARE_CUTOFF
) -> DataFrame:
    """Return the groups that `lineage_composition` pools, by descending sample count."""
    counts = materialize(
        count_samples(_with_lineage_group(periods.select(samples)), "lineage_group")
    )
    rare = overall_frequencies(counts, "lineage_group").filter(
        col("frequency") < cutoff
    )
    return with_row_numbers(
        rare.drop("frequency"), [desc("sample_count"), "lineage_group"]
    )


def dominant_lineages(samples: DataFrame, periods: Periods = MONTHS) -> DataFrame:
    """Return the most frequent lineage group per region and period, flagging when it changes."""
    keys = ("region_code", periods.column)
    group = col("lineage_group")
    count = col("sample_count")
    counts = count_samples(
        _with_lineage_group(placed_samples(samples, periods)), *keys, group
    )
    max_count = F.max(when(group.isNotNull(), count))
    dominant = counts.groupBy(*keys).agg(
        most_frequent(group, count).alias("lineage_group"),
        max_count.alias("sample_count"),
        (max_count / F.sum(count)).alias("share"),
    )
    previous = lag(group).over(
        Window.partitionBy("region_code").orderBy(periods.column)
    )
    return dominant.filter(group.isNotNull()).withColumns(
        {
            "previous_group": previous,
            "lead_changed": coalesce(previous != group, lit(False)),
        }
    )


def rolling_shares(samples: DataFrame, days: int = 7) -> DataFrame:
    """Compute each group's share over a trailing window, up to the latest collection date."""
    daily = count_samples(
        _with_lineage_group(samples), "collection_date", "lineage_group"
    )
    daily = materialize(with_collection_day(daily))
    last_window_end = least(date_add("day", days - 1), daily.agg(F.max("day")).scalar())
    window_counts = (
        daily.withColumn("reach", last_window_end)
        .withColumn("window_end", explode(sequence("day", "reach")))
        .groupBy("window_end", "lineage_group")
        .agg(F.sum("sample_count").alias("sample_count"))
        .withColumn("window_total", _period_total("window_end"))
    )
    share = col("sample_count") / col("window_total")
    return window_counts.filter(col("lineage_group").isNotNull()).withColumn(
        "share", share
    )


def compare_backfilled_shares(samples: DataFrame, wait_days: int = 21) -> DataFrame:
    """Compare each week's shares as of `wait_days` after the week ended with its final shares."""
    as_of_date = date_add(week_start(col("day")), 6 + wait_days)
    counts = (
        with_collection_day(_with_lineage_group(samples))
        .groupBy(week_label(col("day")).alias("collection_week"), "lineage_group")
        .agg(
            count_if(full_date(col("submission_date")) <= as_of_date).alias(
                "early_count"
            ),
            F.count("*").alias("final_count"),
        )
    )
    shares = {
        f"{snapshot}_share": try_divide(
            f"{snapshot}_count", _period_total("collection_week", f"{snapshot}_count")
        )
        for snapshot in ("early", "final")
    }
    return counts.withColumns(shares).filter(col("lineage_group").isNotNull())


def regional_arrivals(samples: DataFrame) -> DataFrame:
    """Return date range, lag from first global detection and arrival rank by lineage and region."""
    samples = ensure_columns(
        samples, "region_code", "pango_lineage", needed_by="the arrival report"
    )
    detections = (
        with_collection_day(samples.filter(col("pango_lineage").isNotNull()))
        .groupBy("pango_lineage", "region_code")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("sample_count"),
        )
    )
    lineage_window = Window.partitionBy("pango_lineage")
    return (
        detections.withColumn(
            "days_after_world",
            datediff("first_date", F.min("first_date").over(lineage_window)),
        )
        .filter(col("region_code").isNotNull())
        .withColumn("arrival_rank", rank().over(lineage_window.orderBy("first_date")))
    )
