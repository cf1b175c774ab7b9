"""Routine surveillance pipeline: enrich the dump once, then run four analyses on the result."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from varitide.jobs.reports import set_aside
from varitide.operators.composition import RARE_CUTOFF, lineage_composition
from varitide.operators.enrichment import ENRICHMENT_INPUTS, enrich
from varitide.operators.filters import WEEKS, Periods
from varitide.operators.regions import region_proportion
from varitide.operators.substitutions import (
    PROFILE_INPUTS,
    TIMELINE_CUTOFF,
    profile,
    timeline,
)
from varitide.runtime import run_concurrently
from varitide.schema import require_columns
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.dumps import load_dump_files, scan_dumps
from varitide.sources.files import (
    glob_folder,
    compute_fingerprint,
    list_files,
    write_bytes,
)
from varitide.sources.tables import store_table

log = logging.getLogger(__name__)

SAMPLES_OUTPUT = "enrich_samples"


@dataclass(frozen=True)
class RunSettings:
    """Per-analysis lineage globs and the settings shared across analyses."""

    regional_lineages: Sequence[str]
    profile_lineages: Sequence[str]
    timeline_lineages: Sequence[str] = ()
    periods: Periods = WEEKS
    rare_cutoff: float = RARE_CUTOFF
    timeline_cutoff: float = TIMELINE_CUTOFF
    site: Site = DEFAULT_SITE

    def __post_init__(self) -> None:
        if not self.regional_lineages or not self.profile_lineages:
            raise ValueError(
                "the regional analysis and the profile each need a lineage glob"
            )


def build_analyses(
    samples: DataFrame, settings: RunSettings
) -> dict[str, tuple[Callable[[], DataFrame], str]]:
    """Map each output name to its compute function and the column to sum for its summary."""
    periods = settings.periods
    return {
        "region_proportion": (
            partial(region_proportion, samples, settings.regional_lineages, periods),
            "lineage_count",
        ),
        "lineage_composition": (
            partial(lineage_composition, samples, periods, settings.rare_cutoff),
            "sample_count",
        ),
        "substitution_profile": (
            partial(profile, samples, settings.profile_lineages),
            "occurrences",
        ),
        "substitution_timeline": (
            partial(
                timeline,
                samples,
                settings.timeline_lineages,
                periods,
                settings.timeline_cutoff,
            ),
            "occurrences",
        ),
    }


def read_dumps(
    spark: SparkSession, paths: str | Sequence[str], folder: str
) -> DataFrame:
    """Read samples from dumps in any archive format. List rejected files in ``input.rejected``."""
    scan = scan_dumps(load_dump_files(spark, paths))
    set_aside(scan.rejected(), f"{folder}/input.rejected", "rejected dumps")
    return scan.table()


def run_surveillance(
    samples: DataFrame, folder: str, settings: RunSettings
) -> DataFrame:
    """Write the five outputs under `folder` and return their row counts and totals.

    A rerun with the same settings and the same query over unchanged files reuses completed outputs
    and recomputes the rest. All outputs are overwritten if the input has changed or is not
    file-based.
    """
    return _run_pipeline(
        samples.sparkSession,
        lambda: samples,
        compute_fingerprint(samples),
        folder,
        settings,
    )


def run_on_dumps(
    spark: SparkSession, paths: str | Sequence[str], folder: str, settings: RunSettings
) -> DataFrame:
    """Run the `run_surveillance` pipeline on dump files. A resumed run doesn't re-extract them."""
    load = partial(read_dumps, spark, paths, folder)
    return _run_pipeline(spark, load, repr(list_files(spark, paths)), folder, settings)


def _run_pipeline(
    spark: SparkSession,
    load: Callable[[], DataFrame],
    input_identity: str | None,
    folder: str,
    settings: RunSettings,
) -> DataFrame:
    run_key = repr((settings, input_identity or uuid.uuid4()))
    success_marker = f"_finished-{hashlib.sha256(run_key.encode()).hexdigest()}"

    def load_and_enrich() -> DataFrame:
        samples = load()
        require_columns(
            samples, [*ENRICHMENT_INPUTS, *PROFILE_INPUTS], "the surveillance run"
        )
        return enrich(samples, site=settings.site)

    def read_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = f"{folder}/{name}"
        if glob_folder(spark, path, success_marker):
            log.info("keeping the finished output %s", path)
            return spark.read.parquet(path)
        table = store_table(compute(), path)
        write_bytes(spark, f"{path}/{success_marker}", b"")
        return table

    enriched = read_or_compute(SAMPLES_OUTPUT, load_and_enrich)
    analyses = build_analyses(enriched, settings)
    tables = run_concurrently(
        spark,
        [
            partial(read_or_compute, name, compute)
            for name, (compute, _) in analyses.items()
        ],
    )
    summaries = [_summarise_output(SAMPLES_OUTPUT, enriched, count("collection_week"))]
    for (name, (_, count_col)), table in zip(analyses.items(), tables):
        summaries.append(_summarise_output(name, table, F.sum(count_col)))
    return reduce(DataFrame.unionByName, summaries)


def _summarise_output(name: str, table: DataFrame, total: Column) -> DataFrame:
    return table.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        coalesce(total, lit(0)).alias("count_total"),
    )
