"""Extract samples for selected locations and lineages from a table or from delivered dumps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_element_at

from varitide.jobs.reports import write_report, set_aside
from varitide.operators.composition import RARE_CUTOFF, pool_rare_lineages
from varitide.operators.enrichment import add_missing_derived_columns, enrich
from varitide.operators.filters import Periods, sample_condition
from varitide.runtime import run_concurrently
from varitide.schema import DERIVED_FIELDS, SAMPLE_FIELDS
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.delimited import (
    COMPRESSIONS,
    rename_to_file_headers,
    write_delimited,
)
from varitide.sources.dumps import DumpScan, load_dump_files, scan_dumps
from varitide.sources.files import check_replaceable
from varitide.sources.tables import with_case_sensitive_names


@dataclass(frozen=True)
class ExtractOptions:
    """Filter and output options for an extract.

    Attributes:
        locations: Regular expressions, one of which the location must contain; empty keeps all.
        lineages: Globs, one of which the lineage must match; empty keeps all.
        name: Output name without file extensions. Defaults to ``metadata-<today>``.
        enriched: Whether to append the derived columns.
        compression: None, ``gz`` or ``xz``.
    """

    locations: Sequence[str] = ()
    lineages: Sequence[str] = ()
    name: str | None = None
    enriched: bool = False
    compression: str | None = None
    site: Site = DEFAULT_SITE

    def __post_init__(self) -> None:
        if self.compression not in (None, *COMPRESSIONS):
            raise ValueError(
                f"compression must be one of {COMPRESSIONS}: {self.compression!r}"
            )

    def condition(self) -> Column:
        return sample_condition(self.locations, self.lineages)

    def path_in(self, folder: str) -> str:
        name = self.name or f"metadata-{date.today()}"
        return f"{folder}/{name}.tsv" + (
            f".{self.compression}" if self.compression else ""
        )


@dataclass(frozen=True)
class ExtractResult:
    """The part-file directory, row counts and filtered samples of a completed extract."""

    path: str
    rows_read: int
    rows_kept: int
    samples: DataFrame


def _finalise_extract(
    path: str, rows_read: int, rows_kept: int, samples: DataFrame
) -> ExtractResult:
    write_report(samples.sparkSession, path, rows_read=rows_read, rows_kept=rows_kept)
    return ExtractResult(path, rows_read, rows_kept, samples)


def extract_table(
    samples: DataFrame, folder: str, options: ExtractOptions
) -> ExtractResult:
    """Filter, optionally enrich and write typed samples, overwriting any previous extract.

    Input rows are counted separately so that the filter can be pushed down to the scan.
    """
    filtered = samples.filter(options.condition())
    filtered = enrich(filtered, site=options.site) if options.enriched else filtered
    path = options.path_in(folder)
    observation = Observation()
    output = with_case_sensitive_names(rename_to_file_headers(filtered))
    observed_output = output.observe(observation, count("*").alias("rows"))
    write_delimited(observed_output, path, compression=options.compression)
    rows_kept = observation.get["rows"]
    rows_read = samples.count() if options.locations or options.lineages else rows_kept
    return _finalise_extract(path, rows_read, rows_kept, filtered)


def extract_dumps(
    files: DataFrame, folder: str, options: ExtractOptions
) -> ExtractResult:
    """Extract from dumps in any supported format and layout, preserving unknown columns.

    Rejected files are listed with their reasons in ``<output>.rejected``.
    """
    spark = files.sparkSession
    path = options.path_in(folder)
    for output_path in (path, f"{path}.rejected"):
        check_replaceable(output_path, files)
    scan = scan_dumps(files, keep=options.condition())
    records = (
        enrich(scan.records(), site=options.site)
        if options.enriched
        else scan.records()
    )
    output = records.select(*_build_output_columns(scan, options.enriched))
    totals = scan.files.agg(F.sum("rows_read"), F.sum("rows_kept"))
    (rows_read, rows_kept), *_ = run_concurrently(
        spark,
        [
            totals.first,
            lambda: write_delimited(output, path, compression=options.compression),
            lambda: set_aside(scan.rejected(), f"{path}.rejected", "rejected dumps"),
        ],
    )
    return _finalise_extract(path, rows_read or 0, rows_kept or 0, records)


def extract_files(
    spark: SparkSession,
    inputs: str | Sequence[str],
    folder: str,
    options: ExtractOptions,
) -> ExtractResult:
    """Run `extract_dumps` on dumps loaded from files, folders or globs."""
    return extract_dumps(load_dump_files(spark, inputs), folder, options)


def export_prepared(
    samples: DataFrame,
    path: str,
    periods: Periods,
    cutoff: float = RARE_CUTOFF,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the samples used in a lineage composition as CSV, each with its group label."""
    prepared = pool_rare_lineages(
        periods.select(add_missing_derived_columns(samples, site)), cutoff
    )
    write_delimited(rename_to_file_headers(prepared), path, separator=",")
    return prepared


def _build_output_columns(scan: DumpScan, enriched: bool) -> list[Column]:
    """Return the sample, unknown and derived columns, in that order.

    Derived columns replace any input columns with the same header.
    """
    derived = {field.header: col(field.name) for field in DERIVED_FIELDS if enriched}
    columns = {field.header: col(field.name) for field in SAMPLE_FIELDS}
    for header in scan.other_headers():
        if header not in derived:
            columns[header] = try_element_at("other_columns", lit(header))
    return [column.alias(header) for header, column in {**columns, **derived}.items()]
