"""Schemas, batch and streaming readers, and writers for the laboratory's Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from varitide.runtime import is_underpartitioned, with_settings
from varitide.schema import SAMPLE_COLUMNS, UPDATE_METADATA_SCHEMA, build_ddl_schema
from varitide.sources.files import check_replaceable

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

TABLE_SCHEMAS = {
    "sample_metadata": build_ddl_schema(SAMPLE_COLUMNS),
    "sample_updates": f"{UPDATE_METADATA_SCHEMA}, {build_ddl_schema(SAMPLE_COLUMNS)}",
    "dump_files": "file_id bigint, file_name string, file_bytes binary",
    "fasta_files": "fasta_id bigint, file_name string, fasta_text string",
    "registry_gz": (
        "sample_no string, last_name string, first_name string, city string, street string, "
        "born string, taken string, remark string"
    ),
    "registry_pcr_2122": (
        "lab_code string, patient string, home_address string, age_or_birth string, "
        "swab_date string, outcome string, remark string"
    ),
    "registry_pcr_2223": (
        "specimen string, surname string, given_name string, middle_name string, "
        "residence string, birth_entry string, sampled_at timestamp_ntz, detected boolean, "
        "remark string"
    ),
    "registry_workbooks": (
        "workbook_id bigint, source_id string, file_name string, file_bytes binary"
    ),
    "lineage_aliases": "alias_name string, stands_for string",
    "lineage_watchlist": "watch_id bigint, watch_label string, lineage_glob string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory.

    Set `spread` for jobs with expensive per-row work: a table with too few partitions to use half
    of the cores is then repartitioned across all of them. This never shuffles a large table.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    if spread and is_underpartitioned(df):
        num_partitions = spark.sparkContext.defaultParallelism
        return df.repartition(num_partitions, col("_metadata.row_index"))
    return df


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that, unlike Spark's default, accepts new files with old timestamps."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a streaming file source."""
    reader = build_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def with_case_sensitive_names(rows: DataFrame) -> DataFrame:
    """Enable case sensitivity if column names differ only by case, like ``BA.2`` and ``ba.2``.

    The result may belong to a different session, so attach any observation after this call.
    """
    names_are_unique = len({name.lower() for name in rows.columns}) == len(rows.columns)
    if (
        names_are_unique
        or rows.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    ):
        return rows
    return with_settings(rows, {"spark.sql.caseSensitive": "true"})


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at `path`, writing a ``_SUCCESS`` marker on completion."""
    check_replaceable(path, rows)
    writer = with_case_sensitive_names(rows).write.option(SUCCESS_MARKER_OPTION, "true")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back to avoid recomputation."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
