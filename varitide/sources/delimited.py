"""Read and write TSV and CSV files that use the metadata dump headers."""

from __future__ import annotations

import csv
import io
import lzma
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    raise_error,
    struct,
    to_csv,
    when,
)

from varitide.functions.text import format_boolean
from varitide.schema import KNOWN_FIELDS, LENGTH_RANGE, SAMPLE_FIELDS
from varitide.sources.dumps import (
    parse_and_validate_dumps,
    column_under,
    load_dump_files,
    collect_distinct_headers,
    unpack_dumps,
)
from varitide.sources.files import (
    change_part_suffix,
    check_replaceable,
    glob_folder,
    write_bytes,
)
from varitide.sources.tables import SUCCESS_MARKER_OPTION, with_case_sensitive_names
from varitide.sources.unpacking import DumpLayout

COMPRESSIONS = ("gz", "xz")

_HEADER_OF_COLUMN = {field.name: field.header for field in KNOWN_FIELDS}
_CHECKED_HEADERS = [field.header for field in SAMPLE_FIELDS if field.type != "string"]

# Escape quotes by doubling them, treat backslashes literally, preserve leading and trailing
# whitespace, and write nulls as empty cells.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_XZ_STREAM_END = "YZ"
_XZ_PRESET = 2


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    separator: str = "\t",
    length_range: tuple[int, int] | None = LENGTH_RANGE,
) -> DataFrame:
    """Read plain, compressed or archived metadata files without staging them.

    Each file is parsed using its own header row. Known headers are mapped to their column names
    and types; other columns remain strings. Validation follows `varitide.sources.dumps.scan_dumps`,
    except that a rejected file fails the read.

    Args:
        paths: Files, folders or globs.
        columns: The columns to select; each must be present in at least one file.
    """
    files = load_dump_files(spark, paths, separator=separator)
    error = col("problem")
    raise_on_error = when(
        error.isNotNull(), raise_error(concat_ws(": ", "file_name", error))
    )
    headers_df = unpack_dumps(files, DumpLayout(separator=separator), header_only=True)
    available = collect_distinct_headers(
        headers_df.withColumn("headers", raise_on_error.otherwise(col("headers")))
    )
    requested = (
        available
        if columns is None
        else [_HEADER_OF_COLUMN.get(name, name) for name in columns]
    )
    if missing := [
        name
        for name, header in zip(columns or [], requested)
        if header not in available
    ]:
        raise ValueError(
            f"the read needs the missing column(s) {missing}; found {available}"
        )
    layout = DumpLayout(separator=separator, headers={*requested, *_CHECKED_HEADERS})
    record = array(struct(*map(column_under, requested)))
    # The generator blocks filter pushdown, so downstream filters cannot hide validation errors.
    rows = inline(raise_on_error.when(col("file_status").isNull(), record))
    return parse_and_validate_dumps(files, layout, length_range).select(rows)


def rename_to_file_headers(samples: DataFrame) -> DataFrame:
    """Rename sample and derived columns to their file headers."""
    return samples.toDF(
        *[_HEADER_OF_COLUMN.get(name, name) for name in samples.columns]
    )


def write_delimited(
    rows: DataFrame, path: str, *, separator: str = "\t", compression: str | None = None
) -> None:
    """Overwrite the folder at `path` with delimited part files, each with a header row.

    Args:
        compression: None, ``gz`` or ``xz``.
    """
    if compression not in (None, *COMPRESSIONS):
        raise ValueError(
            f"compression must be one of {COMPRESSIONS}, not {compression!r}"
        )
    spark, headers = rows.sparkSession, rows.columns
    check_replaceable(path, rows)
    cells = rows.toDF(*[f"cell_{index}" for index in range(len(headers))])
    cells = cells.withColumns(
        {
            name: format_boolean(col(name))
            for name, dtype in cells.dtypes
            if dtype == "boolean"
        }
    )
    options = {**_DIALECT, "sep": separator}
    extension = "tsv" if separator == "\t" else "csv"
    if compression == "xz":
        _write_xz(cells, headers, path, options)
        change_part_suffix(spark, path, ".txt", f".{extension}.xz")
        write_bytes(spark, f"{path}/_SUCCESS", b"")
        return
    writer = with_case_sensitive_names(cells.toDF(*headers)).write.options(
        **options, extension=extension
    )
    writer.csv(
        path,
        mode="overwrite",
        header=True,
        compression="gzip" if compression else "none",
    )


def _write_xz(
    cells: DataFrame, headers: list[str], path: str, options: dict[str, str]
) -> None:
    """Write xz part files through Spark's commit protocol, although Spark has no xz codec.

    An xz file can hold any number of concatenated streams, each ending in the same two magic
    bytes. Tasks compress each batch of lines into one stream and strip those bytes, and the text
    writer restores them as its line separator.
    """
    header_buffer = io.StringIO()
    csv.writer(header_buffer, delimiter=options["sep"], lineterminator="\n").writerow(
        headers
    )
    header = header_buffer.getvalue().encode()
    lines = cells.select(to_csv(struct("*"), options).cast("binary").alias("line"))
    streams = lines.mapInArrow(partial(_compress_xz_batches, header), "stream binary")
    writer = streams.select(col("stream").cast("string")).write.mode("overwrite")
    # Defer the success marker: the output is incomplete until the part files are renamed.
    writer = writer.option(SUCCESS_MARKER_OPTION, "false")
    writer.text(path, compression="none", lineSep=_XZ_STREAM_END)
    # Spark writes the first part file even if it has no rows, and a zero-byte file is not valid xz.
    for part_file in glob_folder(cells.sparkSession, path, "part-00000-*"):
        if not part_file.size:
            write_bytes(cells.sparkSession, part_file.path, lzma.compress(header))


def _compress_xz_batches(
    header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payload = header + b"".join(line + b"\n" for line in batch["line"].to_pylist())
        stream = lzma.compress(payload, preset=_XZ_PRESET).removesuffix(
            _XZ_STREAM_END.encode()
        )
        yield pa.record_batch({"stream": pa.array([stream], pa.binary())})
        header = b""
