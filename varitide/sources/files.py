"""File system utilities built on Spark's Hadoop client."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    regexp_replace,
    substring_index,
    url_decode,
    xxhash64,
)

from varitide.runtime import resolve_hadoop_path, run_concurrently

# Spark output, even if incomplete, contains only part files, markers and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")
# Metadata written alongside part files. Every other file in a directory is treated as input.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_report\.json|\..+\.crc")

# Parquet's default batch size of 4,096 rows is too large when each row holds an entire file.
WHOLE_FILE_READ_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


class FileEntry(NamedTuple):
    path: str
    size: int


class StoredFile(NamedTuple):
    uri: str
    size: int
    modified: int


def _escape_glob(path: str) -> str:
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


def glob_folder(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List entries matching a Hadoop glob under `folder`, whose path is treated literally."""
    file_system, glob = resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    statuses = file_system.globStatus(glob) or []
    return [
        FileEntry(status.getPath().toString(), status.getLen()) for status in statuses
    ]


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[StoredFile]:
    """Recursively list data files in the given paths or globs, including hidden and empty files."""

    def walk_files(file_system, status) -> Iterator[StoredFile]:
        path = status.getPath()
        uri = _normalize_uri(path.toUri().toString())
        if _METADATA_FILE_PATTERN.fullmatch(uri.rpartition("/")[2]):
            return
        if not status.isDirectory():
            yield StoredFile(uri, status.getLen(), status.getModificationTime())
            return
        for child in file_system.listStatus(path):
            yield from walk_files(file_system, child)

    files = set()
    for path in [paths] if isinstance(paths, str) else paths:
        file_system, glob = resolve_hadoop_path(spark, path)
        matches = file_system.globStatus(glob)
        if not matches:
            raise ValueError(f"nothing was found at {path}")
        files.update(
            file for match in matches for file in walk_files(file_system, match)
        )
    return sorted(files)


def load_files(
    spark: SparkSession, paths: str | Sequence[str], max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the files from `list_files` into DataFrames of loaded and unloaded files.

    Returns:
        Two DataFrames with ``file_id``, ``file_name``, ``file_uri`` and ``size``. The first holds
        the files Spark loads, with their ``file_bytes``. The second lists files that exceed
        `max_bytes` or that Spark skips because they are empty or have hidden file names.
    """
    files = list_files(spark, paths)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    binary_df = reader.load(paths if isinstance(paths, str) else list(paths))
    visible_uris = set(map(_normalize_uri, list_input_files(binary_df)))
    unloaded_files = [
        file
        for file in files
        if file.uri not in visible_uris or not 0 < file.size <= max_bytes
    ]
    unloaded_table = pa.table(
        {
            "file_uri": pa.array([file.uri for file in unloaded_files], pa.string()),
            "size": pa.array([file.size for file in unloaded_files], pa.int64()),
        }
    )
    loaded_df = binary_df.filter(col("length").between(1, max_bytes)).select(
        regexp_replace("_metadata.file_path", r"^(\w+):///", "$1:/").alias("file_uri"),
        col("length").alias("size"),
        col("content").alias("file_bytes"),
    )
    encoded_name = regexp_replace(substring_index("file_uri", "/", -1), r"\+", "%2B")
    id_columns = {
        "file_id": xxhash64("file_uri"),
        "file_name": url_decode(encoded_name),
    }
    return loaded_df.withColumns(id_columns), spark.createDataFrame(
        unloaded_table
    ).withColumns(id_columns)


def compute_fingerprint(df: DataFrame) -> str | None:
    """Fingerprint a DataFrame by its logical plan and input file sizes and modification times.

    Returns None if the plan is nondeterministic or does not read exclusively from files.
    """
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    leaf_types = {leaves.apply(index).nodeName() for index in range(leaves.size())}
    uris = [_escape_glob(unquote(uri)) for uri in list_input_files(df)]
    if leaf_types != {"LogicalRelation"} or not uris or not plan.deterministic():
        return None
    plan_json = re.sub(r'"jvmId":"[^"]*"', "", plan.canonicalized().toJSON())
    return repr((plan_json, list_files(df.sparkSession, uris)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, target = resolve_hadoop_path(spark, path)
    with closing(file_system.create(target, True)) as stream:
        stream.write(content)


def change_part_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of newly written part files so that readers can detect their format."""

    def rename(path: str) -> None:
        file_system, source = resolve_hadoop_path(spark, path)
        if not file_system.rename(
            source,
            resolve_hadoop_path(spark, path.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise OSError(f"could not rename {path}")

    part_files = glob_folder(spark, folder, f"part-*{old_suffix}")
    run_concurrently(spark, [partial(rename, file.path) for file in part_files])


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs, avoiding the per-file Py4J call of `DataFrame.inputFiles`."""
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    return string_utils.join(" \n", df._jdf.inputFiles()).split()


def check_replaceable(output_path: str, source_df: DataFrame) -> None:
    """Raise unless the path is new, or holds previous Spark output that `source_df` does not read."""
    spark = source_df.sparkSession
    file_system, path = resolve_hadoop_path(spark, output_path)
    if not file_system.exists(path):
        return

    def to_prefix(uri: str) -> str:
        return _normalize_uri(uri).rstrip("/") + "/"

    output_prefix = to_prefix(path.toString())
    for uri in list_input_files(source_df):
        if to_prefix(unquote(uri)).startswith(output_prefix):
            raise ValueError(f"refusing to write {output_path} over the input {uri}")
    if not glob_folder(spark, output_path, "_SUCCESS"):
        for entry in file_system.listStatus(path):
            if not _SPARK_OUTPUT_PATTERN.match(entry.getPath().getName()):
                raise ValueError(
                    f"refusing to write {output_path} over {entry.getPath().toString()}"
                )
