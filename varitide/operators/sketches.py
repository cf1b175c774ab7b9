"""Single-pass approximate aggregations over samples that shuffle only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from varitide.functions.origin import country
from varitide.functions.substitutions import (
    haplotype,
    has_substitutions,
    substitution_set,
)
from varitide.operators.filters import MONTHS, Periods
from varitide.operators.ordering import RunningAggregate, with_running_totals
from varitide.runtime import materialize_with_metric

QUALITY_METRICS = ("sequence_length", "n_content", "gc_content")


def diversity(
    samples: DataFrame, periods: Periods = MONTHS, precision: int = 14
) -> DataFrame:
    """Estimate distinct counts of accessions, substitutions and haplotypes per period.

    ``haplotypes_so_far`` merges the sketches of all periods up to and including the current one.

    Args:
        precision: Log base 2 of the HyperLogLog bucket count; 14 gives about 0.8% relative error.
    """
    period_col = periods.column
    dated_samples = periods.select(samples).filter(col(period_col).isNotNull())
    substitution_sets = dated_samples.select(
        period_col,
        "accession_id",
        sort_array(substitution_set(col("aa_substitutions"))).alias("found"),
    )
    exploded = substitution_sets.select(
        period_col,
        when(col("accession_id").isNotNull(), xxhash64("accession_id")).alias(
            "accession"
        ),
        when(size("found") > 0, xxhash64("found")).alias("haplotype"),
        "found",
    ).select("*", posexplode_outer("found").alias("place", "substitution"))
    is_first_sample_row = coalesce("place", lit(0)) == 0
    hashes = {
        "distinct_accessions": when(is_first_sample_row, col("accession")),
        "distinct_substitutions": when(
            col("place").isNotNull(), xxhash64("substitution")
        ),
        "distinct_haplotypes": when(is_first_sample_row, col("haplotype")),
    }
    sketches = exploded.groupBy(period_col).agg(
        count_if(is_first_sample_row).alias("sample_count"),
        *[hll_sketch_agg(expr, precision).alias(name) for name, expr in hashes.items()],
    )
    cumulative_union = RunningAggregate(col("distinct_haplotypes"), hll_union_agg)
    sketches = with_running_totals(
        sketches, [period_col], haplotypes_so_far=cumulative_union
    )
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in (*hashes, "haplotypes_so_far")}
    )


def quality_quantiles(
    samples: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quality metric quantiles per country, with rank error at most 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = []
    for metric in QUALITY_METRICS:
        value = when(~isnan(metric), col(metric).cast("double"))
        summary = struct(
            lit(metric).alias("metric"),
            count(value).alias("value_count"),
            percentile_approx(value, probabilities, accuracy).alias("estimates"),
        )
        summaries.append(summary)
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        samples.groupBy(country(col("location_path")).alias("country"))
        .agg(array(*summaries).alias("summaries"))
        .select("country", inline("summaries"))
        .select(
            "*", explode(estimates_by_percentile).alias("percent_point", "estimate")
        )
        .select("country", "metric", "percent_point", "value_count", "estimate")
    )


def common_haplotypes(samples: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find haplotypes shared by at least `min_support` of the samples with substitutions.

    Each input partition builds a frequent-items sketch and emits its top k, so the long tail of
    rare haplotypes is never shuffled. The count error is under a quarter of the support threshold,
    so every haplotype that meets the threshold is returned, and none below half of it.
    """
    top_k = math.ceil(5 / min_support)
    raw_substitutions = col("aa_substitutions")
    haplotypes = samples.filter(has_substitutions(raw_substitutions)).select(
        spark_partition_id().alias("split"),
        haplotype(raw_substitutions).alias("haplotype"),
    )
    partition_stats = haplotypes.groupBy("split").agg(
        count("*").alias("sample_count"),
        F.expr(f"approx_top_k(haplotype, {top_k}, {4 * top_k})").alias("leaders"),
    )
    partition_stats, total = materialize_with_metric(
        partition_stats, F.sum("sample_count")
    )
    return (
        partition_stats.select(inline("leaders"))
        .groupBy(col("item").alias("haplotype"))
        .agg(F.sum("count").alias("estimated_count"))
        .filter(col("estimated_count") >= 0.75 * min_support * total)
        .withColumn("total_count", lit(total).cast("bigint"))
    )
