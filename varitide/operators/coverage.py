"""Sequencing coverage by location and time: volume, delays, gaps and laboratory contribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    posexplode,
    size,
    substring,
    when,
)

from varitide.functions.dates import full_date, week_label, week_start
from varitide.functions.origin import country, place_levels
from varitide.operators.enrichment import ensure_columns
from varitide.operators.filters import MONTHS, Periods
from varitide.operators.frequency import count_samples
from varitide.operators.joins import lookup_join
from varitide.operators.regions import placed_samples
from varitide.operators.revisions import duplicate_accessions, drop_null_accessions
from varitide.runtime import prevent_filter_pushdown, materialize


def volume_rollup(
    samples: DataFrame, periods: Periods = MONTHS, depth: int = 3
) -> DataFrame:
    """Roll up volume, distinct accessions and distinct lineages by period and location hierarchy.

    Depth 0 is global, followed by continent, country and division. Samples are pre-aggregated by
    location before being exploded to each level. Distinct accessions are computed as volume minus
    duplicates, so only the few duplicated accessions are tracked individually.
    """
    group_keys = ["place_depth", "place", periods.column]
    samples = periods.select(samples)

    def roll_up_by_location(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy("location_path", periods.column, key)
        counts = counts.agg(F.count("accession_id").alias("volume"))
        counts = counts.withColumn("levels", place_levels(col("location_path"), depth))
        prefixes = [
            array_join(F.slice("levels", 1, level), " / ") for level in range(depth + 1)
        ]
        hierarchy = F.slice(array(*prefixes), 1, size("levels") + 1)
        exploded = counts.select(
            "*", posexplode(hierarchy).alias("place_depth", "place")
        )
        return exploded.groupBy(*group_keys, key).agg(F.sum("volume").alias("volume"))

    accessions = drop_null_accessions(samples).select(
        "accession_id", "location_path", periods.column
    )
    duplicates = lookup_join(
        accessions, duplicate_accessions(samples), ["accession_id"], "semi"
    )
    duplicate_counts = roll_up_by_location(duplicates, "accession_id").select(
        *group_keys, (col("volume") - 1).alias("repeats")
    )
    return (
        roll_up_by_location(samples, "pango_lineage")
        .unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("volume").alias("sequencing_volume"),
            F.sum(coalesce("volume", -col("repeats"))).alias("accession_count"),
            F.count("pango_lineage").alias("distinct_lineages"),
        )
    )


def submission_delays(samples: DataFrame) -> DataFrame:
    """Summarize days from collection to submission per country and month, with exact quantiles.

    Quantiles are computed from a histogram of whole days to avoid sorting each country's samples.
    """
    group_keys = ("country", "collection_month")
    delay = datediff(
        full_date(col("submission_date")), full_date(col("collection_date"))
    )
    delays = samples.select(
        country(col("location_path")).alias("country"),
        substring("collection_date", 1, 7).alias("collection_month"),
        delay.alias("days"),
    )
    days, count = col("days"), col("sample_count")
    delays = (
        prevent_filter_pushdown(delays, "country", "days").dropna().filter(days >= 0)
    )
    histogram = count_samples(delays, *group_keys, days)
    window = Window.partitionBy(*group_keys)
    histogram = histogram.withColumns(
        {
            "reached": F.sum(count).over(window.orderBy(days)),
            "total": F.sum(count).over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(when(100 * col("reached") >= percent * col("total"), days))

    return histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("sample_count"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        F.max(days).alias("max_days"),
    )


def sequencing_gaps(samples: DataFrame) -> DataFrame:
    """Find consecutive weeks without samples, from each region's first week to the last overall."""
    samples = ensure_columns(
        samples, "region_code", "collection_date", needed_by="the gap report"
    )
    monday = week_start(full_date(col("collection_date"))).alias("monday")
    active = materialize(samples.select("region_code", monday).distinct()).dropna()
    next_active_week = lead("monday").over(
        Window.partitionBy("region_code").orderBy("monday")
    )
    intervals = active.withColumn("resumes", next_active_week).withColumn(
        "last_idle",
        coalesce(date_sub("resumes", 7), active.agg(F.max("monday")).scalar()),
    )
    return intervals.filter(col("last_idle") > col("monday")).select(
        "region_code",
        week_label(date_add("monday", 7)).alias("first_week"),
        week_label(col("last_idle")).alias("last_week"),
        (datediff("last_idle", "monday") / 7).cast("int").alias("gap_weeks"),
        col("resumes").isNull().alias("is_ongoing"),
    )


def lab_contribution(samples: DataFrame, periods: Periods = MONTHS) -> DataFrame:
    """Compare the laboratory's sample share and quality with all others, per region and period."""
    group_keys = ("region_code", periods.column)
    samples = ensure_columns(samples, "own_lab", needed_by="the laboratory comparison")
    n_content = col("n_content")
    metrics = (
        placed_samples(samples, periods)
        .groupBy(*group_keys, "own_lab")
        .agg(
            F.count("*").alias("sample_count"),
            count_if("is_complete").alias("complete_rows"),
            count_if("is_high_coverage").alias("high_coverage_rows"),
            avg("sequence_length").alias("mean_length"),
            avg(when(n_content.between(0, 1), n_content)).alias("mean_n_content"),
        )
    )
    share = col("sample_count") / F.sum("sample_count").over(
        Window.partitionBy(*group_keys)
    )
    with_share = metrics.select(
        *metrics.columns[:4], share.alias("share"), *metrics.columns[4:]
    )
    return with_share.filter(col("own_lab").isNotNull())
