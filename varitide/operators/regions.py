"""Sequencing volume and the proportion of selected lineages per region and period."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullifzero, sqrt, when

from varitide.functions.measures import rounded_percent
from varitide.operators.enrichment import ensure_columns
from varitide.operators.filters import WEEKS, Periods, lineage_matches, own_samples
from varitide.operators.matrices import to_matrix
from varitide.runtime import materialize


def placed_samples(samples: DataFrame, periods: Periods) -> DataFrame:
    """Return the samples within the time bounds that have both a region and a period."""
    samples = ensure_columns(samples, "region_code", needed_by="the regional analysis")
    has_region_and_period = (
        col("region_code").isNotNull() & col(periods.column).isNotNull()
    )
    return periods.select(samples).filter(has_region_and_period)


def region_counts(
    samples: DataFrame, lineages: Sequence[str], periods: Periods = WEEKS
) -> DataFrame:
    """Compute ``sequencing_volume`` and ``lineage_count`` per region and period in one aggregation.

    Only samples with an accession are counted. Also supports streaming DataFrames.
    """
    if not lineages:
        raise ValueError("the regional analysis needs at least one lineage glob")
    samples = ensure_columns(
        samples, "accession_id", "pango_lineage", needed_by="the regional analysis"
    )
    grouped = placed_samples(samples, periods).groupBy("region_code", periods.column)
    return grouped.agg(
        F.count("accession_id").alias("sequencing_volume"),
        F.count(when(lineage_matches(lineages), col("accession_id"))).alias(
            "lineage_count"
        ),
    )


def with_proportion(df: DataFrame, count_column: str = "lineage_count") -> DataFrame:
    """Add ``proportion``: the count as a whole-number percentage of ``sequencing_volume``."""
    return df.withColumn(
        "proportion", rounded_percent(col(count_column), col("sequencing_volume"))
    )


def with_wilson_interval(df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add ``share`` and its Wilson score interval, which distinguishes "0 of 3" from "0 of 300"."""
    z_squared = NormalDist().inv_cdf((1 + confidence) / 2) ** 2
    count = col("lineage_count")
    volume = nullifzero("sequencing_volume")
    share = count / volume
    centre = (count + z_squared / 2) / (volume + z_squared)
    margin = sqrt(z_squared * (count * (1 - share) + z_squared / 4)) / (
        volume + z_squared
    )
    return df.withColumns(
        {
            "share": share,
            "share_low": when(share == 0, 0.0).otherwise(centre - margin),
            "share_high": when(share == 1, 1.0).otherwise(centre + margin),
        }
    )


def first_occurrence(period: str) -> Column:
    """Aggregate to the first period with a rounded percentage above 0, ignoring trace levels."""
    return F.min(when(col("proportion") > 0, col(period)))


def clip_to_first_occurrence(df: DataFrame, period: str) -> DataFrame:
    """Drop periods before the `first_occurrence` across all regions, or all rows if there is none."""
    df = materialize(df)
    return df.filter(col(period) >= df.agg(first_occurrence(period)).scalar())


def region_proportion(
    samples: DataFrame,
    lineages: Sequence[str],
    periods: Periods = WEEKS,
    *,
    clip: bool = False,
    own_lab_only: bool = False,
) -> DataFrame:
    """Compute sequencing volume and the percentage of the selected lineages per region and period.

    Args:
        lineages: One or more lineage glob patterns.
        clip: Start at the first period in which the lineages occur in any region.
        own_lab_only: Count only in-house samples, including for the sequencing volume.
    """
    samples = own_samples(samples) if own_lab_only else samples
    proportions = with_proportion(region_counts(samples, lineages, periods))
    return (
        clip_to_first_occurrence(proportions, periods.column) if clip else proportions
    )


def proportion_matrix(
    proportions: DataFrame, periods: Periods, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the output of `region_proportion` into a region-by-period matrix.

    Both "not sequenced" and "not detected" are reported as 0.
    """
    return to_matrix(proportions, "region_code", periods.column, "proportion", labels)
