"""Read plain, compressed or archived metadata dumps into a single typed table.

Python only unpacks the files and splits them into cells; Spark casts, validates and filters them.
The result is staged as Parquet, so downstream steps can use all cores even for a single large
archive, and an error near the end of a file can still exclude that file's earlier records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from varitide.functions.cells import (
    nullify_null_tokens,
    is_unparseable,
    parse_cell,
    parse_error_message,
)
from varitide.operators.joins import lookup_join
from varitide.runtime import prevent_filter_pushdown, materialize, stage
from varitide.schema import KNOWN_FIELDS, LENGTH_RANGE, SAMPLE_COLUMNS, SAMPLE_FIELDS
from varitide.sources.files import WHOLE_FILE_READ_SETTINGS, load_files
from varitide.sources.tables import build_stream_reader
from varitide.sources.unpacking import (
    UNPACKED_SCHEMA,
    DumpLayout,
    compute_split_ranges,
    probe_quoting,
    unpack_files,
)

RECORD_COLUMNS = (*SAMPLE_COLUMNS, "other_columns")

SPLIT_BYTES = 16 * 2**20
# Spark's CSV reader is limited to 20,480 columns; wider output could not be read back.
MAX_COLUMNS = 20_000

_FILE_COLUMNS = ("file_name", "file_status", "headers", "rows_read")
_HEADERS = [field.header for field in SAMPLE_FIELDS]
_PROFILE_HEADERS = ["Accession ID", "Pango lineage", "AA Substitutions"]
_FIELDS_BY_HEADER = {field.header: field for field in KNOWN_FIELDS}
_FILE_SCHEMA = "file_id bigint, file_name string, file_uri string"


def stream_dump_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the dumps in a folder. Each is loaded into a single row, so it must be under 2 GiB.

    Files whose names start with ``_`` or ``.`` are treated as still being copied and are skipped.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream_df = build_stream_reader(spark, schema, files_per_batch).load(
        folder, format="binaryFile"
    )
    return stream_df.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def load_dump_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    piece_bytes: int = SPLIT_BYTES,
    separator: str = "\t",
) -> DataFrame:
    """Load the given files, folders or globs as input for `scan_dumps`.

    Files up to `piece_bytes` are loaded into rows. Larger files are opened by the tasks that read
    them: one task per compressed or archived file, and one task per split of a plain file. The
    resulting records are the same either way.
    """
    loaded_files, deferred_files = load_files(spark, paths, piece_bytes)
    if deferred_files.isEmpty():
        return loaded_files.drop("size")
    name, size = col("file_name"), col("size")
    should_split = (
        (size > piece_bytes) & name.rlike(r"\.[ct]sv\z") & ~name.contains(".tar.")
    )
    splits = deferred_files.where(~should_split).withColumn(
        "file_bytes", when(size == 0, lit(b""))
    )
    if not (files_to_split := deferred_files.where(should_split)).isEmpty():
        splits = splits.unionByName(
            _pieces(files_to_split, piece_bytes, separator), allowMissingColumns=True
        )
    splits = splits.repartition(splits.count())
    return loaded_files.unionByName(splits, allowMissingColumns=True).drop("size")


def _pieces(files: DataFrame, piece_bytes: int, separator: str) -> DataFrame:
    """Split plain files into byte ranges aligned to record boundaries.

    Whether a line break ends a record depends on all preceding quotes. Byte ranges are therefore
    probed in parallel for both starting states (inside and outside quotes), and the actual state
    is then resolved from one small summary row per range.
    """

    def probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            probe = probe_quoting(
                row, row["start"], row["start"] + piece_bytes, separator
            )
            split_offsets = pa.array([probe.pop("first_cut")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pylist([row | probe]).append_column(
                "first_cut", split_offsets
            )

    def resolve_splits(ranges: pa.Table) -> pa.Table:
        probes = ranges.sort_by("start").to_pylist()
        splits = compute_split_ranges(probes, probes[0]["size"])
        return (
            ranges.select(file_columns)
            .take([0] * len(splits))
            .append_column("piece", [splits])
        )

    file_columns = ["file_id", "file_name", "file_uri"]
    start_offsets = sequence(lit(0), col("size") - 1, lit(piece_bytes))
    ranges = files.select(*file_columns, "size", explode(start_offsets).alias("start"))
    probes_df = ranges.repartition(ranges.count()).mapInArrow(
        probe_ranges,
        f"{ranges.schema.toDDL()}, ends_quoted array<boolean>, first_cut array<bigint>",
    )
    splits = probes_df.groupBy("file_id").applyInArrow(
        resolve_splits, f"{_FILE_SCHEMA}, piece array<bigint>"
    )
    return materialize(splits)


def collect_distinct_headers(files: DataFrame) -> list[str]:
    """Collect the distinct ``headers`` across files, in order of first appearance."""
    headers_df = files.select(
        "file_name", posexplode("headers").alias("place", "header")
    )
    first_seen = headers_df.groupBy("header").agg(F.min(struct("file_name", "place")))
    header_rows = first_seen.take(MAX_COLUMNS + 1)
    if len(header_rows) > MAX_COLUMNS:
        raise ValueError(f"the dumps have more than {MAX_COLUMNS} columns")
    return [header for header, _ in sorted(header_rows, key=lambda row: row[::-1])]


def column_under(header: str) -> Column:
    """Return the column for a file header, using its schema name and type if it is known."""
    field = _FIELDS_BY_HEADER.get(header)
    if field in SAMPLE_FIELDS:
        return col(field.name)
    cell = try_element_at("other_columns", lit(header))
    if field is None or field.type == "string":
        return cell.alias(field.name if field else header)
    raise_on_error = when(
        is_unparseable(cell, field), raise_error(parse_error_message(cell, field))
    )
    return raise_on_error.otherwise(parse_cell(cell, field)).alias(field.name)


@dataclass(frozen=True)
class DumpScan:
    """The result of scanning dump files.

    Attributes:
        files: One row per file: ``file_status`` (``ok``, ``bad_suffix``, ``missing_member`` or
            ``unreadable``), the ``problem`` if it is rejected, and otherwise its ``headers``,
            ``rows_read`` and ``rows_kept``.
        unpacked: The staged records from all files, including files that were later rejected.
    """

    files: DataFrame
    unpacked: DataFrame

    def rejected(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        rejected_df = self.files.where(col("file_status") != "ok")
        return rejected_df.select("file_id", "file_name", "file_status", "problem")

    def records(self) -> DataFrame:
        """Return accepted files' typed records, with unknown columns in the ``other_columns`` map."""
        return lookup_join(
            self.unpacked, self.rejected().select("file_id"), ["file_id"], "anti"
        )

    def table(self) -> DataFrame:
        """Return the records with exactly the accepted files' columns, including unknown ones."""
        return self.records().select(
            *map(column_under, collect_distinct_headers(self.files))
        )

    def other_headers(self) -> list[str]:
        """Return the sorted headers from accepted files that are not sample columns."""
        return sorted(set(collect_distinct_headers(self.files)) - set(_HEADERS))

    def audit(self) -> DataFrame:
        """Return each file's status, row counts, and missing and unknown headers."""

        def format_headers(headers: Column) -> Column:
            return array_join(sort_array(headers), ",")

        expected_headers = lit(_HEADERS)
        missing_profile_headers = array_except(lit(_PROFILE_HEADERS), "headers")
        return self.files.select(
            "file_id",
            "file_status",
            "rows_read",
            "rows_kept",
            format_headers(array_except(expected_headers, "headers")).alias(
                "missing_headers"
            ),
            format_headers(array_except("headers", expected_headers)).alias(
                "unknown_headers"
            ),
            (array_size(missing_profile_headers) == 0).alias("supports_profile"),
        )


def scan_dumps(
    files: DataFrame,
    keep: Column | None = None,
    columns: Sequence[str] = RECORD_COLUMNS,
    layout: DumpLayout = DumpLayout(),
    length_range: tuple[int, int] | None = LENGTH_RANGE,
    as_text: bool = False,
    store: Callable[[DataFrame], DataFrame] = partial(
        stage, settings=WHOLE_FILE_READ_SETTINGS
    ),
) -> DumpScan:
    """Read every file once. An invalid file is rejected in full without affecting the others.

    A ``.tar`` file contains its table as an archive member; a ``.tsv`` or ``.csv`` file is read
    directly, as tab-separated in both cases. A final suffix of ``gz``, ``bz2``, ``xz``, ``zip`` or
    ``zst`` selects the compression. Columns are matched by header, and every typed cell must parse.

    Args:
        files: ``file_id``, ``file_name``, and either ``file_bytes`` or ``file_uri``.
        keep: A filter on the typed columns. Non-matching records are validated but not staged.
        columns: The record columns to stage.
        length_range: A sequence length outside this range rejects the file; None skips the check.
        as_text: Whether to keep typed cells as their original strings after validation.
        store: Function that persists the unpacked rows for downstream reads.
    """
    parsed_df = parse_and_validate_dumps(files, layout, length_range, as_text)
    is_record = col("file_status").isNull()
    if keep is not None:
        has_error = col("problem").isNotNull()
        parsed_df = prevent_filter_pushdown(parsed_df, "problem").where(
            keep | ~is_record | has_error
        )
    staged_df = store(parsed_df.select("file_id", *columns, *_FILE_COLUMNS, "problem"))
    return DumpScan(
        _summarize_file_statuses(staged_df),
        staged_df.where(is_record).select("file_id", *columns),
    )


def unpack_dumps(
    files: DataFrame, layout: DumpLayout, header_only: bool = False
) -> DataFrame:
    """Unpack each file into string records, followed by a trailer row with its ``file_status``."""
    if not layout.member:
        raise ValueError("name the archive member that holds the table")
    unpack = partial(unpack_files, layout, header_only=header_only)
    return files.mapInArrow(unpack, from_arrow_schema(UNPACKED_SCHEMA))


def parse_and_validate_dumps(
    files: DataFrame,
    layout: DumpLayout,
    length_range: tuple[int, int] | None,
    as_text: bool = False,
) -> DataFrame:
    """Run `unpack_dumps`, parse nulls and types, and set ``problem`` on rows that reject a file."""
    fields = [
        field._replace(type="string") if as_text else field for field in SAMPLE_FIELDS
    ]
    parsed_columns = {
        field.name: parse_cell(col(field.name), field) for field in fields
    }
    other_columns = transform_values(
        "other_columns", lambda _, cell: nullify_null_tokens(cell)
    )
    error = coalesce("problem", *_build_validation_checks(length_range))
    raw_df = unpack_dumps(files, layout)
    return raw_df.withColumns(
        {**parsed_columns, "other_columns": other_columns, "problem": error}
    )


def _build_validation_checks(length_range: tuple[int, int] | None) -> Iterator[Column]:
    """Yield one expression per check: the reason to reject the file, or null if a record passes."""
    for field in SAMPLE_FIELDS:
        if field.type != "string":
            cell = col(field.name)
            yield when(is_unparseable(cell, field), parse_error_message(cell, field))
    if length_range:
        is_out_of_range = (
            ~col("sequence_length").try_cast("bigint").between(*length_range)
        )
        yield when(
            is_out_of_range, "Sequence length is outside {} to {}".format(*length_range)
        )


def _summarize_file_statuses(staged_df: DataFrame) -> DataFrame:
    status = col("file_status")
    files = staged_df.groupBy("file_id").agg(
        *[F.max(name).alias(name) for name in ("file_name", "file_status", "headers")],
        F.sum("rows_read").alias("rows_read"),
        F.min("problem").alias("problem"),
        count_if(status.isNull()).alias("rows_kept"),
    )
    is_accepted = col("problem").isNull()
    final_status = when(~is_accepted & (status == "ok"), "unreadable").otherwise(status)
    file_stats = {
        name: when(is_accepted, col(name))
        for name in ("headers", "rows_read", "rows_kept")
    }
    return materialize(files.withColumns({"file_status": final_status, **file_stats}))
