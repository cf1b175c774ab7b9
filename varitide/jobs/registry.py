"""Registry jobs: export workbooks or sheets to one cleaned file per source, and merge sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    struct,
)

from varitide.functions.text import is_full_match, null_if_empty
from varitide.jobs.reports import set_aside
from varitide.operators.registry import conform, normalize
from varitide.registry_scheme import STANDARD_SCHEME, RegistryScheme
from varitide.runtime import materialize, run_concurrently
from varitide.sources.delimited import write_delimited
from varitide.sources.files import check_replaceable
from varitide.sources.keyed_table import KeyedTable
from varitide.sources.workbooks import scan_workbooks, load_workbook_files


def export_sheets(
    sheets: Mapping[str, DataFrame],
    folder: str,
    scheme: RegistryScheme = STANDARD_SCHEME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize each source's sheet, overwrite ``<folder>/<source id>.tsv``, and return the union.

    All sheets are validated against the scheme before anything is written.

    Args:
        keep: Sheet columns to prepend to the common columns in the result; they are not written.
    """
    tables = {
        source: normalize({source: df}, scheme, keep) for source, df in sheets.items()
    }
    combined_df = reduce(DataFrame.unionByName, tables.values())
    write_tasks = [
        partial(
            write_delimited, conform(table, scheme.columns), f"{folder}/{source}.tsv"
        )
        for source, table in tables.items()
    ]
    run_concurrently(combined_df.sparkSession, write_tasks)
    return combined_df


def export_workbooks(
    workbooks: DataFrame,
    folder: str,
    scheme: RegistryScheme = STANDARD_SCHEME,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Run `export_sheets` on workbooks, including ``workbook_id`` in each returned row.

    Rejected workbooks are listed with their reasons in ``<folder>/<source ids>.rejected``.

    Args:
        sources: The sources to export. Defaults to all sources in the scheme.
    """
    layouts = {
        source: scheme.source(source).read for source in sources or scheme.sources
    }
    rejected_path = f"{folder}/{'+'.join(layouts)}.rejected"
    for output_path in (
        rejected_path,
        *(f"{folder}/{source}.tsv" for source in layouts),
    ):
        check_replaceable(output_path, workbooks)
    scan = scan_workbooks(workbooks, layouts)
    set_aside(scan.rejected(), rejected_path, "rejected workbooks")
    sheets = {source: scan.sheet(source) for source in layouts}
    return export_sheets(sheets, folder, scheme, keep=["workbook_id"])


def export_workbook_files(
    spark: SparkSession,
    source_id: str,
    input_paths: str | Sequence[str],
    folder: str,
    scheme: RegistryScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Run `export_workbooks` on one source's files, leaving other sources' outputs unchanged."""
    return export_workbooks(
        load_workbook_files(spark, source_id, input_paths), folder, scheme, [source_id]
    )


class MergedRegistry:
    """A persisted table with one record per sample id, loaded one source at a time.

    Each row stores the selected record and every source's contribution. Loading a source replaces
    its contribution, so loads are idempotent and order-independent.

    Args:
        precedence: Source ids from oldest to newest; the newest source's record takes precedence.
    """

    # Within a source, select the record that sorts last by these columns.
    _RECORD = ("sampled_on", "full_name", "address", "birth", "test_result")
    _SCHEMA = """
        sample_id string, source_id string, full_name string, address string, birth string,
        sampled_on string, test_result string, record_count bigint, source_count bigint,
        name_conflict boolean,
        contributions array<struct<
            source_id: string, records: bigint, least_name: string, greatest_name: string,
            record: struct<
                sampled_on: string, full_name: string, address: string, birth: string,
                test_result: string>>>
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        precedence: Sequence[str] = tuple(STANDARD_SCHEME.sources),
    ):
        self._path = path
        self._precedence = list(precedence)
        self._table = KeyedTable(spark, f"{path}/records", self._SCHEMA, ["sample_id"])

    def load(self, source_id: str, df: DataFrame) -> None:
        """Merge all of a source's cleaned rows, quarantining those without a numeric sample id."""
        if source_id not in self._precedence:
            raise ValueError(f"source {source_id!r} is not among {self._precedence}")
        df = materialize(df)
        has_valid_id = is_full_match(coalesce("sample_id", lit("")), "[0-9]+")
        full_name = null_if_empty(col("full_name"))
        incoming = df.filter(has_valid_id).groupBy(
            "sample_id", lit(source_id).alias("source_id")
        )
        incoming = incoming.agg(
            count("*").alias("records"),
            F.min(full_name).alias("least_name"),
            F.max(full_name).alias("greatest_name"),
            F.max(struct(*self._RECORD)).alias("record"),
        )
        existing = self._table.read().select("sample_id", inline("contributions"))
        merged = self._merged(
            existing.filter(col("source_id") != source_id).unionByName(incoming)
        )
        quarantine_args = (
            df.filter(~has_valid_id),
            f"{self._path}/unnumbered/{source_id}",
        )
        run_concurrently(
            df.sparkSession,
            [
                partial(self._table.replace, merged),
                partial(
                    set_aside,
                    *quarantine_args,
                    f"{source_id} rows without a sample number",
                ),
            ],
        )

    def records(self) -> DataFrame:
        """Return the selected record for each sample, with its input row and source counts."""
        return self._table.read().drop("contributions")

    def _merged(self, contributions: DataFrame) -> DataFrame:
        source_priority = array_position(lit(self._precedence), col("source_id"))
        has_name_conflict = coalesce(
            F.min("least_name") != F.max("greatest_name"), lit(False)
        )
        selected_record = max_by("record", source_priority)
        output_fields = ("full_name", "address", "birth", "sampled_on", "test_result")
        return contributions.groupBy("sample_id").agg(
            max_by("source_id", source_priority).alias("source_id"),
            *[selected_record[name].alias(name) for name in output_fields],
            F.sum("records").alias("record_count"),
            count("*").alias("source_count"),
            has_name_conflict.alias("name_conflict"),
            collect_list(struct(*contributions.columns[1:])).alias("contributions"),
        )
