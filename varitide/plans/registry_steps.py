"""Standalone queries for individual registry cleaning steps, useful for testing a scheme."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from varitide.operators import registry
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.registry_scheme import STANDARD_SCHEME
from varitide.sources import workbooks
from varitide.sources.tables import read_table


def _read_sheet(spark: SparkSession, data_dir: str, source_id: str) -> DataFrame:
    return inputs.read_registry_sheets(spark, data_dir, source_id)[source_id]


def _scan_registry_workbooks(
    spark: SparkSession, data_dir: str
) -> workbooks.WorkbookScan:
    layouts = {
        source_id: source.read for source_id, source in STANDARD_SCHEME.sources.items()
    }
    files = read_table(spark, data_dir, "registry_workbooks", spread=True)
    return workbooks.scan_workbooks(files, layouts)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook cell selected by the scheme as a raw string."""
    scan = _scan_registry_workbooks(spark, data_dir)
    unpivoted_sheets = [
        scan.sheet(source_id).unpivot(["workbook_id", "row_no"], None, "header", "cell")
        for source_id in scan.layouts
    ]
    return reduce(DataFrame.unionByName, unpivoted_sheets)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's row count, or the reason it produced no rows."""
    return _scan_registry_workbooks(spark, data_dir).workbooks()


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 2022-23 registry's timestamp and boolean columns to strings."""
    sheet = _read_sheet(spark, data_dir, "pcr_22-23")
    return registry.stringify(sheet, sheet.columns)


STRINGIFY_COLUMNS_SQL = """
SELECT coalesce(COLUMNS(*), '') FROM (
    SELECT * REPLACE (
        sampled_at::DATE::VARCHAR AS sampled_at,
        CASE detected WHEN true THEN 'True' WHEN false THEN 'False' END AS detected)
    FROM registry_pcr_2223
)
"""


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in the ``gz`` registry with empty strings."""
    return registry.fill_null_strings(_read_sheet(spark, data_dir, "gz"))


FILL_BLANKS_SQL = "SELECT coalesce(COLUMNS(*), '') FROM registry_gz"


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``source_id`` column to the ``gz`` registry."""
    return registry.tag_source(_read_sheet(spark, data_dir, "gz"), "gz")


TAG_SOURCE_SQL = "SELECT *, 'gz' AS source_id FROM registry_gz"


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate column pairs in the ``gz`` registry into ``full_name`` and ``address``."""
    return registry.join_columns(
        _read_sheet(spark, data_dir, "gz"), STANDARD_SCHEME.source("gz").concat
    )


_EDGE_SPACES = r"'^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$'"

CONCAT_COLUMNS_SQL = f"""
SELECT *,
    regexp_replace(concat_ws(' ', last_name, first_name), {_EDGE_SPACES}, '', 'g') AS full_name,
    regexp_replace(concat_ws(' ', city, street), {_EDGE_SPACES}, '', 'g') AS address
FROM registry_gz
"""


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls, then collapse and trim whitespace in every column of the 2021-22 registry."""
    return registry.tidy_whitespace(
        registry.fill_null_strings(_read_sheet(spark, data_dir, "pcr_21-22"))
    )


NORMALIZE_WHITESPACE_SQL = f"SELECT {sql.tidy('COLUMNS(*)')} FROM registry_pcr_2122"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the 2021-22 registry's columns to match the common schema."""
    column_mapping = STANDARD_SCHEME.source("pcr_21-22").rename
    return registry.rename_columns(
        _read_sheet(spark, data_dir, "pcr_21-22"), column_mapping
    )


RENAME_COLUMNS_SQL = """
SELECT lab_code AS sample_id, patient AS full_name, home_address AS address, age_or_birth AS birth,
    swab_date AS sampled_on, outcome AS test_result, remark
FROM registry_pcr_2122
"""


def repair_excel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the 2021-22 registry's two date columns, leaving other columns unchanged."""
    sheet = _read_sheet(spark, data_dir, "pcr_21-22")
    return registry.repair_dates(sheet, ["age_or_birth", "swab_date"])


REPAIR_EXCEL_DATES_SQL = f"""
SELECT * REPLACE (
    {sql.repair_excel_date("age_or_birth")} AS age_or_birth, {sql.repair_excel_date("swab_date")} AS swab_date)
FROM registry_pcr_2122
"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the renamed 2021-22 registry to the common schema, adding a null ``source_id``."""
    return registry.conform(rename_columns(spark, data_dir), STANDARD_SCHEME.columns)


CONFORM_COLUMNS_SQL = f"""
SELECT NULL::VARCHAR AS source_id, * EXCLUDE remark FROM ({RENAME_COLUMNS_SQL})
"""
