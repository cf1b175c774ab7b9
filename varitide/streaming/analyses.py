"""Streaming jobs for the sample extract and the three time series analyses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from varitide.operators.composition import RARE_CUTOFF, group_counts, pooled_shares
from varitide.operators.enrichment import enrich
from varitide.operators.filters import WEEKS, Periods, select_samples
from varitide.operators.regions import region_counts, with_proportion
from varitide.operators.substitutions import (
    TIMELINE_CUTOFF,
    count_period_mentions,
    timeline_from,
)
from varitide.site import DEFAULT_SITE, Site
from varitide.streaming.job import StreamJob, build_upsert_job


def live_extract(
    stream_df: DataFrame,
    output_dir: str,
    locations: Sequence[str] = (),
    lineages: Sequence[str] = (),
    site: Site = DEFAULT_SITE,
) -> StreamJob:
    """Build a job that appends filtered, enriched samples to ``<output_dir>/samples`` exactly once."""
    enriched_df = enrich(select_samples(stream_df, locations, lineages), site=site)
    spark = enriched_df.sparkSession
    path = f"{output_dir}/samples"
    writer = enriched_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(enriched_df.schema).parquet(path),
    )


def live_region_proportion(
    stream_df: DataFrame,
    output_dir: str,
    lineages: Sequence[str],
    periods: Periods = WEEKS,
) -> StreamJob:
    """Build a job that upserts the sample count and percentage of `lineages` by region and period."""
    proportions_df = with_proportion(region_counts(stream_df, lineages, periods))
    return build_upsert_job(proportions_df, ["region_code", periods.column], output_dir)


def live_composition(
    stream_df: DataFrame,
    output_dir: str,
    periods: Periods = WEEKS,
    cutoff: float = RARE_CUTOFF,
) -> StreamJob:
    """Build a job that maintains the lineage composition per period.

    Counts are stored per lineage group and rare groups are pooled at read time, so a group that
    crosses the cutoff in either direction has its historical samples reclassified as well.
    """
    read_transform = partial(pooled_shares, period=periods.column, cutoff=cutoff)
    counts_df = group_counts(stream_df, periods)
    return build_upsert_job(
        counts_df, [periods.column, "lineage_group"], output_dir, read_transform
    )


def live_timeline(
    stream_df: DataFrame,
    output_dir: str,
    lineages: Sequence[str] = (),
    periods: Periods = WEEKS,
    cutoff: float = TIMELINE_CUTOFF,
) -> StreamJob:
    """Build a job that maintains the timeline of common Spike substitutions.

    All substitutions are counted and the cutoff is applied at read time, so a substitution that
    becomes common appears with its full history.
    """
    read_transform = partial(timeline_from, periods=periods, cutoff=cutoff)
    counts_df = count_period_mentions(stream_df, lineages, periods)
    return build_upsert_job(
        counts_df, [periods.column, "substitution"], output_dir, read_transform
    )
