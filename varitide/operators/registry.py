"""Normalize manually maintained test registries into one string table using only projections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from varitide.functions.dates import repair_sheet_date, sheet_date_kind
from varitide.functions.text import format_cell, collapse_whitespace, strip_whitespace
from varitide.registry_scheme import STANDARD_SCHEME, RegistryScheme
from varitide.schema import quoted_col, quoted, require_columns


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(quoted_col(name)) for name in columns})


def stringify(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format the columns as a spreadsheet displays them, replacing nulls with empty strings."""
    schema = df.schema
    formatted = {
        name: format_cell(quoted_col(name), schema[name].dataType) for name in columns
    }
    return df.withColumns(
        {name: coalesce(text, lit("")) for name, text in formatted.items()}
    )


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls in string columns with empty strings."""
    return df.fillna("")


def tag_source(df: DataFrame, source_id: str) -> DataFrame:
    return df.withColumn("source_id", lit(source_id))


def join_columns(df: DataFrame, concat_spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each target column as the trimmed, space-separated concatenation of its sources."""
    for name, source_cols in concat_spec.items():
        require_columns(df, source_cols, f"joining {name}")
        df = df.withColumn(
            name, strip_whitespace(concat_ws(" ", *map(quoted, source_cols)))
        )
    return df


def tidy_whitespace(df: DataFrame) -> DataFrame:
    """Collapse and trim whitespace in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return _transform_columns(df, string_cols, collapse_whitespace)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously so names can be swapped. Raise if a column is missing."""
    require_columns(df, mapping, "renaming")
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def repair_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repair values altered by spreadsheet date formatting in the given columns."""
    require_columns(df, columns, "the date repair")
    return _transform_columns(df, columns, repair_sheet_date)


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly `columns`. Missing columns are null, which is distinct from a blank cell."""
    existing = set(df.columns)
    null_string = lit(None).cast("string")
    return df.select(
        *[quoted(c) if c in existing else null_string.alias(c) for c in columns]
    )


def _map_source_columns(
    sheet: DataFrame, source_id: str, scheme: RegistryScheme, keep: Sequence[str] = ()
) -> DataFrame:
    """Map one source to the common string schema, before whitespace cleanup and date repair."""
    source = scheme.source(source_id)
    needed_by = f"the scheme of {source_id}"
    require_columns(sheet, source.read.usecols, needed_by)
    df = sheet.select(*keep, *map(quoted, source.read.usecols))
    df = tag_source(stringify(df, source.read.usecols), source_id)
    df = rename_columns(join_columns(df, source.concat), source.rename)
    require_columns(df, scheme.date_columns, needed_by)
    return conform(df, [*keep, *scheme.columns])


def _union_and_normalize_sheets(
    sheets: Mapping[str, DataFrame], scheme: RegistryScheme, keep: Sequence[str] = ()
) -> DataFrame:
    dfs = [
        _map_source_columns(sheet, source_id, scheme, keep)
        for source_id, sheet in sheets.items()
    ]
    return tidy_whitespace(reduce(DataFrame.unionByName, dfs))


def _output_date_columns(scheme: RegistryScheme) -> list[str]:
    return [name for name in scheme.date_columns if name in scheme.columns]


def normalize(
    sheets: Mapping[str, DataFrame],
    scheme: RegistryScheme = STANDARD_SCHEME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean and union the sheets, keyed by source ID. Columns in `keep` come first."""
    return repair_dates(
        _union_and_normalize_sheets(sheets, scheme, keep), _output_date_columns(scheme)
    )


def date_audit(
    sheets: Mapping[str, DataFrame], scheme: RegistryScheme = STANDARD_SCHEME
) -> DataFrame:
    """Count cells of each kind per source and date column, before date repair."""
    date_cols = list(map(quoted, _output_date_columns(scheme)))
    cells = _union_and_normalize_sheets(sheets, scheme).unpivot(
        "source_id", date_cols, "column_name", "cell"
    )
    cells = cells.withColumn("cell_kind", sheet_date_kind(col("cell"))).drop("cell")
    counts = cells.groupBy(*cells.columns).agg(count("*").alias("cell_count"))
    total_cells = F.sum("cell_count").over(
        Window.partitionBy("source_id", "column_name")
    )
    return counts.withColumn("share", col("cell_count") / total_cells)
