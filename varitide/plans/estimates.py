"""Queries that return estimates from sketches and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varitide.jobs.labelling import classify_updates, date_updates
from varitide.models.clustering import cluster_haplotypes
from varitide.models.forecast import forecast_shares
from varitide.models.growth import growth_rates
from varitide.operators import sketches
from varitide.plans import inputs


def approx_monthly_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of accessions, substitutions and haplotypes."""
    return sketches.diversity(inputs.samples(spark, data_dir, spread=True))


def approx_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length, N content and GC content quantiles per country, for setting thresholds."""
    return sketches.quality_quantiles(inputs.samples(spark, data_dir))


def approx_common_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return haplotypes found in at least 0.1% of samples, with approximate counts."""
    return sketches.common_haplotypes(inputs.samples(spark, data_dir, spread=True))


def lineage_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lineage group's growth rate per country for the 2022-23 season."""
    return growth_rates(
        inputs.samples(spark, data_dir), date(2022, 10, 1), date(2023, 3, 31)
    )


def lineage_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's lineage shares for the next four weeks, as of 15 January 2023."""
    return forecast_shares(inputs.samples(spark, data_dir), date(2023, 1, 15))


def spike_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Spike haplotypes into twelve clusters without using lineage labels."""
    return cluster_haplotypes(inputs.samples(spark, data_dir, spread=True))


def lineage_group_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each incoming sample's lineage class from its substitutions and write the results."""
    samples = inputs.samples(spark, data_dir, spread=True)
    path = f"{inputs.resolve_output_folder(spark, output)}/predicted_classes"
    return classify_updates(samples, inputs.read_updates(spark, data_dir), path).rows


def collection_date_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write estimated collection dates for incoming samples, so invalid dates also get a week."""
    samples = inputs.samples(spark, data_dir, spread=True)
    path = f"{inputs.resolve_output_folder(spark, output)}/estimated_dates"
    return date_updates(samples, inputs.read_updates(spark, data_dir), path).rows
