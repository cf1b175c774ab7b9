"""Standalone queries for inspecting individual sample filters and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators import filters
from varitide.operators.enrichment import enrich
from varitide.plans import inputs
from varitide.plans import sql_parts as sql

_OUTPUT_COLUMNS = (
    "accession_id",
    "virus_name",
    "location_path",
    "collection_date",
    "pango_lineage",
)
_SELECT_SAMPLES_WHERE = f"SELECT {', '.join(_OUTPUT_COLUMNS)} FROM {sql.SAMPLES} WHERE"

_LOCATIONS = ("Russia", "Crim.a")
_LINEAGES = ("BA.1.*", "BA.[45]*", "AY.?")
_LOCATION_PREDICATE = "regexp_matches(location_path, 'Russia|Crim.a')"


def filter_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples matching any of the location patterns."""
    return filters.select_samples(inputs.samples(spark, data_dir), _LOCATIONS).select(
        *_OUTPUT_COLUMNS
    )


FILTER_LOCATION_SQL = f"{_SELECT_SAMPLES_WHERE} {_LOCATION_PREDICATE}"


def filter_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples matching any of the lineage globs."""
    samples = inputs.samples(spark, data_dir)
    return filters.select_samples(samples, lineages=_LINEAGES).select(*_OUTPUT_COLUMNS)


FILTER_LINEAGE_SQL = f"{_SELECT_SAMPLES_WHERE} {sql.matches_any_glob(*_LINEAGES)}"


def filter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples matching both the location and lineage filters."""
    samples = inputs.samples(spark, data_dir)
    return filters.select_samples(samples, _LOCATIONS, _LINEAGES).select(
        *_OUTPUT_COLUMNS
    )


FILTER_SAMPLES_SQL = f"{_SELECT_SAMPLES_WHERE} {_LOCATION_PREDICATE} AND {sql.matches_any_glob(*_LINEAGES)}"


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows an extract with both filters would read and keep, without writing it."""
    condition = filters.sample_condition(_LOCATIONS, _LINEAGES)
    return filters.selection_counts(inputs.samples(spark, data_dir), condition)


EXTRACT_COUNTS_SQL = f"""
SELECT count(*) AS rows_read, (SELECT count(*) FROM ({FILTER_SAMPLES_SQL})) AS rows_kept
FROM sample_metadata
"""


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose collection week falls in the 2021-22 season."""
    season = filters.Periods("week", "2021-W40", "2022-W20")
    return season.select(inputs.samples(spark, data_dir)).select(*_OUTPUT_COLUMNS)


FILTER_TIME_RANGE_SQL = (
    f"{_SELECT_SAMPLES_WHERE} collection_week BETWEEN '2021-W40' AND '2022-W20'"
)


def filter_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laboratory's in-house samples."""
    return filters.own_samples(inputs.samples(spark, data_dir)).select(*_OUTPUT_COLUMNS)


FILTER_LAB_SQL = f"{_SELECT_SAMPLES_WHERE} own_lab"


def _select_derived_column(
    spark: SparkSession, data_dir: str, *source_and_derived_columns: str
) -> DataFrame:
    enriched = enrich(inputs.samples(spark, data_dir), source_and_derived_columns[-1])
    return enriched.select("accession_id", *source_and_derived_columns)


def region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's region code with the virus name and location it is derived from."""
    return _select_derived_column(
        spark, data_dir, "virus_name", "location_path", "region_code"
    )


REGION_CODE_SQL = (
    f"SELECT accession_id, virus_name, location_path, region_code FROM {sql.SAMPLES}"
)


def lab_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sample is in-house."""
    return _select_derived_column(spark, data_dir, "virus_name", "own_lab")


LAB_FLAG_SQL = f"SELECT accession_id, virus_name, own_lab FROM {sql.SAMPLES}"


def collection_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's collection date and month."""
    return _select_derived_column(
        spark, data_dir, "collection_date", "collection_month"
    )


COLLECTION_MONTH_SQL = (
    f"SELECT accession_id, collection_date, collection_month FROM {sql.SAMPLES}"
)


def collection_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's collection date and ISO week."""
    return _select_derived_column(spark, data_dir, "collection_date", "collection_week")


COLLECTION_WEEK_SQL = (
    f"SELECT accession_id, collection_date, collection_week FROM {sql.SAMPLES}"
)


def lineage_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's lineage truncated to at most two numeric components."""
    return _select_derived_column(spark, data_dir, "pango_lineage", "lineage_cut")


LINEAGE_CUT_SQL = f"SELECT accession_id, pango_lineage, lineage_cut FROM {sql.SAMPLES}"


def lineage_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's lineage group."""
    return _select_derived_column(spark, data_dir, "pango_lineage", "lineage_group")


LINEAGE_GROUP_SQL = (
    f"SELECT accession_id, pango_lineage, lineage_group FROM {sql.SAMPLES}"
)


def variant_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's short variant name."""
    return _select_derived_column(spark, data_dir, "variant_name", "variant_cut")


VARIANT_CUT_SQL = f"SELECT accession_id, variant_name, variant_cut FROM {sql.SAMPLES}"
