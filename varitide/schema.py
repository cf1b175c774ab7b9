"""Schema of the sample table: column names, data types and file headers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class Field(NamedTuple):
    name: str
    type: str
    header: str


SAMPLE_FIELDS = (
    Field("accession_id", "string", "Accession ID"),
    Field("virus_name", "string", "Virus name"),
    Field("location_path", "string", "Location"),
    Field("collection_date", "string", "Collection date"),
    Field("pango_lineage", "string", "Pango lineage"),
    Field("variant_name", "string", "Variant"),
    Field("aa_substitutions", "string", "AA Substitutions"),
    Field("sequence_length", "bigint", "Sequence length"),
    Field("is_reference", "boolean", "Is reference?"),
    Field("is_complete", "boolean", "Is complete?"),
    Field("is_high_coverage", "boolean", "Is high coverage?"),
    Field("is_low_coverage", "boolean", "Is low coverage?"),
    Field("n_content", "float", "N-Content"),
    Field("gc_content", "float", "GC-Content"),
    Field("submission_date", "string", "Submission date"),
    Field("host_species", "string", "Host"),
    Field("patient_age", "string", "Patient age"),
    Field("sample_note", "string", "Note"),
)

DERIVED_FIELDS = (
    Field("region_code", "string", "ISO"),
    Field("own_lab", "boolean", "Own lab"),
    Field("collection_month", "string", "Collection month"),
    Field("collection_week", "string", "Collection week"),
    Field("lineage_cut", "string", "Pango lineage cut"),
    Field("lineage_group", "string", "Pango lineage combo"),
    Field("variant_cut", "string", "Variant cut"),
)

PREPARED_FIELD = Field("lineage_prepared", "string", "Pango lineage prepared")

KNOWN_FIELDS = (*SAMPLE_FIELDS, *DERIVED_FIELDS, PREPARED_FIELD)
SAMPLE_COLUMNS = tuple(field.name for field in SAMPLE_FIELDS)
DERIVED_COLUMNS = tuple(field.name for field in DERIVED_FIELDS)

# Metadata columns that precede the sample columns in an update record.
UPDATE_METADATA_SCHEMA = "update_id bigint, issued_at timestamp, is_withdrawn boolean"

LENGTH_RANGE = (0, 2**32 - 1)


def build_ddl_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given sample or derived columns."""
    column_types = {field.name: field.type for field in KNOWN_FIELDS}
    return ", ".join(f"{name} {column_types[name]}" for name in columns)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, asterisks and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return col(quoted(name))


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Fail fast with a ValueError listing any required columns missing from the DataFrame."""
    available = df.columns
    missing = [name for name in dict.fromkeys(columns) if name not in available]
    if missing:
        raise ValueError(
            f"{required_by} needs the missing column(s) {missing}; found {available}"
        )
