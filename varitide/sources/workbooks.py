"""Read registry workbooks with different layouts into string columns in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from varitide.runtime import stage
from varitide.sources.files import WHOLE_FILE_READ_SETTINGS, load_files
from varitide.sources.sheets import CORRUPT_WORKBOOK_ERRORS, SheetLayout, read_sheet
from varitide.sources.unpacking import opened

_BATCH_ROWS = 20_000
_MAX_ROW_BYTES = 128 * 2**20

# Each workbook yields its data rows and one status row, the only row with a null `row_no`.
_DECODED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("source_id", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("file_name", pa.string()),
        ("row_count", pa.int64()),
        ("problem", pa.string()),
    ]
)


def load_workbook_files(
    spark: SparkSession, source_id: str, paths: str | Sequence[str]
) -> DataFrame:
    """Load a source's workbooks from files, directories or globs as input to `scan_workbooks`."""
    loaded_df, unloaded_df = load_files(spark, paths, _MAX_ROW_BYTES)
    return loaded_df.unionByName(unloaded_df, allowMissingColumns=True).select(
        col("file_id").alias("workbook_id"),
        lit(source_id).alias("source_id"),
        "file_name",
        "file_bytes",
        "file_uri",
    )


def _decode_workbooks(
    layouts: Mapping[str, SheetLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for workbook in (row for batch in batches for row in batch.to_pylist()):
        id_fields = {
            "workbook_id": workbook["workbook_id"],
            "source_id": workbook["source_id"],
        }
        status_row = {**id_fields, "file_name": workbook["file_name"]}
        with opened(workbook) as stream:
            content = stream.read()
        try:
            if workbook["source_id"] not in layouts:
                raise ValueError(f"the scheme has no source {workbook['source_id']!r}")
            rows = read_sheet(content, layouts[workbook["source_id"]])
        except CORRUPT_WORKBOOK_ERRORS as error:
            status_row["problem"] = str(error) or repr(error)
        else:
            status_row["row_count"] = len(rows)
            buffer += [
                {**id_fields, "row_no": row_no, "cells": cells}
                for row_no, cells in rows
            ]
        buffer.append(status_row)
        while len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer[:_BATCH_ROWS], _DECODED_SCHEMA)
            del buffer[:_BATCH_ROWS]
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)


@dataclass(frozen=True)
class WorkbookScan:
    """The decoded rows of all workbooks, staged so that each source can be read independently."""

    decoded: DataFrame
    layouts: Mapping[str, SheetLayout]

    def sheet(self, source_id: str) -> DataFrame:
        """Return a source's rows with ``workbook_id``, ``row_no`` and a string column per header."""
        headers = self.layouts[source_id].usecols
        source_df = self.decoded.where(
            (col("source_id") == source_id) & col("row_no").isNotNull()
        )
        columns = [
            col("cells")[index].alias(header) for index, header in enumerate(headers)
        ]
        return source_df.select("workbook_id", "row_no", *columns)

    def workbooks(self) -> DataFrame:
        """Return one row per workbook with its ``row_count``, or its ``problem`` if rejected."""
        status_df = self.decoded.where(col("row_no").isNull())
        return status_df.select(
            "workbook_id", "source_id", "file_name", "row_count", "problem"
        )

    def rejected(self) -> DataFrame:
        return self.workbooks().where(col("problem").isNotNull()).drop("row_count")


def scan_workbooks(
    workbooks_df: DataFrame,
    layouts: Mapping[str, SheetLayout],
    materialize: Callable[[DataFrame], DataFrame] = partial(
        stage, settings=WHOLE_FILE_READ_SETTINGS
    ),
) -> WorkbookScan:
    """Decode each workbook once, using the layout for its ``source_id``.

    Blank cells become empty strings, booleans become ``True`` or ``False``, whole numbers have no
    decimal point, and date-formatted numbers become ``YYYY-MM-DD``. A workbook that is corrupt, has
    an unknown source, or is missing its sheet or a column yields no data rows and does not fail
    the job.
    """
    decoded_df = workbooks_df.mapInArrow(
        partial(_decode_workbooks, layouts), from_arrow_schema(_DECODED_SCHEMA)
    )
    return WorkbookScan(materialize(decoded_df), layouts)
