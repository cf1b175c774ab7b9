"""Queries that ingest source files and write extracts and submission packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.functions.cells import NULL_TOKENS
from varitide.jobs.deliveries import profile_dump_columns
from varitide.jobs.extract import (
    ExtractOptions,
    export_prepared,
    extract_dumps,
    extract_table,
)
from varitide.jobs.reports import set_aside
from varitide.jobs.submission import build_package
from varitide.operators.filters import Periods, location_matches
from varitide.operators.sequences import check_sequences
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.schema import DERIVED_COLUMNS, SAMPLE_COLUMNS, SAMPLE_FIELDS
from varitide.sources.delimited import read_delimited
from varitide.sources.dumps import scan_dumps
from varitide.sources.fasta import parse_fasta_records
from varitide.sources.tables import read_table


def scan_dump_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return typed records from readable dumps and list unreadable dumps in ``rejected``."""
    files = read_table(spark, data_dir, "dump_files", spread=True)
    scan = scan_dumps(files)
    set_aside(
        scan.rejected(),
        f"{inputs.resolve_output_folder(spark, output)}/rejected",
        "rejected dumps",
    )
    return scan.records().select("file_id", *SAMPLE_COLUMNS)


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dump for readability, header drift and rows matching the country filter."""
    files = read_table(spark, data_dir, "dump_files", spread=True)
    return scan_dumps(files, keep=location_matches(["Russia"]), columns=()).audit()


def dump_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each dump column's completeness and cardinality, and write its frequency table."""
    files = read_table(spark, data_dir, "dump_files", spread=True)
    return profile_dump_columns(files, inputs.resolve_output_folder(spark, output))


def extract_dump_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an enriched xz extract of the dump archives, filtered by location and lineage."""
    options = ExtractOptions(
        locations=["Russia", "Crim.a"],
        lineages=["B.1*", "AY.*", "BA.[125]*"],
        enriched=True,
        compression="xz",
    )
    files = read_table(spark, data_dir, "dump_files", spread=True)
    return extract_dumps(
        files, inputs.resolve_output_folder(spark, output), options
    ).samples.select(
        "file_id",
        "accession_id",
        "location_path",
        "pango_lineage",
        "sequence_length",
        "is_complete",
        "n_content",
        *DERIVED_COLUMNS,
    )


def extract_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an uncompressed extract filtered by location and lineage, then read it back."""
    options = ExtractOptions(["Russia", "^Asia ?/"], ["BA.1.*", "BA.[!1]", "AY.?"])
    output_dir = inputs.resolve_output_folder(spark, output)
    extract = extract_table(inputs.samples(spark, data_dir), output_dir, options)
    return read_delimited(spark, extract.path, SAMPLE_COLUMNS, length_range=None)


# The sample columns after a text file round trip, which converts null tokens to nulls.
_ROUND_TRIP_COLUMNS = ", ".join(
    f"CASE WHEN {field.name}::VARCHAR NOT IN {NULL_TOKENS} THEN {field.name} END AS {field.name}"
    for field in SAMPLE_FIELDS
)

EXTRACT_SAMPLES_SQL = f"""
SELECT {_ROUND_TRIP_COLUMNS} FROM sample_metadata
WHERE regexp_matches(location_path, 'Russia|^Asia ?/')
  AND {sql.matches_any_glob("BA.1.*", "BA.[!1]", "AY.?")}
"""


def enrich_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all samples with derived columns as gzip files for downstream analyses."""
    options = ExtractOptions(name="enriched", enriched=True, compression="gz")
    samples = inputs.samples(spark, data_dir, spread=True)
    extract = extract_table(
        samples, inputs.resolve_output_folder(spark, output), options
    )
    return extract.samples.select(
        "accession_id", "collection_date", "pango_lineage", *DERIVED_COLUMNS
    )


ENRICH_SAMPLES_SQL = f"""
SELECT accession_id, collection_date, pango_lineage, {sql.DERIVED_COLUMN_LIST} FROM {sql.SAMPLES}
"""


def export_prepared_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export samples from January to August 2022 as CSV, with their lineage composition labels."""
    path = f"{inputs.resolve_output_folder(spark, output)}/prepared.csv"
    date_range = Periods("day", "2022-01-01", "2022-09")
    return export_prepared(inputs.samples(spark, data_dir), path, date_range).select(
        "accession_id",
        "collection_date",
        "pango_lineage",
        "lineage_group",
        "lineage_prepared",
    )


_EXPORT_PERIOD_SAMPLES = (
    f"{sql.SAMPLES} WHERE collection_date BETWEEN '2022-01-01' AND '2022-09'"
)

EXPORT_PREPARED_SAMPLES_SQL = f"""
SELECT accession_id, collection_date, pango_lineage, lineage_group, lineage_prepared
FROM {sql.prepared(_EXPORT_PERIOD_SAMPLES)}
"""


def sink_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all samples as uncompressed TSV files, then read them back."""
    samples = inputs.samples(spark, data_dir, spread=True)
    extract = extract_table(
        samples, inputs.resolve_output_folder(spark, output), ExtractOptions()
    )
    return read_delimited(spark, extract.path, length_range=None)


SINK_TSV_SQL = f"SELECT {_ROUND_TRIP_COLUMNS} FROM sample_metadata"


def sink_compressed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all samples as xz files, then read them back with the dump reader."""
    samples = inputs.samples(spark, data_dir, spread=True)
    options = ExtractOptions(compression="xz")
    extract = extract_table(
        samples, inputs.resolve_output_folder(spark, output), options
    )
    return read_delimited(spark, extract.path, length_range=None)


SINK_COMPRESSED_SQL = SINK_TSV_SQL


def sink_prepared_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all samples with their lineage composition labels as CSV, then read them back."""
    path = f"{inputs.resolve_output_folder(spark, output)}/prepared.csv"
    export_prepared(inputs.samples(spark, data_dir, spread=True), path, Periods())
    columns = [*SAMPLE_COLUMNS, "lineage_prepared"]
    return read_delimited(spark, path, columns, separator=",", length_range=None)


SINK_PREPARED_CSV_SQL = f"""
SELECT {_ROUND_TRIP_COLUMNS},
    CASE WHEN lineage_prepared NOT IN {NULL_TOKENS} THEN lineage_prepared END AS lineage_prepared
FROM {sql.prepared(sql.SAMPLES)}
"""


def submission_package(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Package the laboratory's sequences with their metadata, and return the manifest."""
    files = read_table(spark, data_dir, "fasta_files", spread=True)
    output_dir = inputs.resolve_output_folder(spark, output)
    return build_package(files, inputs.samples(spark, data_dir), output_dir)


_FASTA_RECORDS = r"""(
    WITH lines AS (
        SELECT fasta_id, unnest(text) AS line, generate_subscripts(text, 1) AS line_no
        FROM (SELECT fasta_id, string_split(fasta_text, chr(10)) AS text FROM fasta_files)
    ), placed AS (
        SELECT *, starts_with(line, '>') AS is_header,
            sum(is_header::INT) OVER (PARTITION BY fasta_id ORDER BY line_no)::INT AS record_no
        FROM lines
    )
    SELECT fasta_id, record_no,
        regexp_replace(
            split_part(max(line[2:]) FILTER (is_header), '|', 1), '^[\s\v]+|[\s\v]+$', '', 'g'
        ) AS virus_name,
        regexp_replace(
            coalesce(string_agg(line, '' ORDER BY line_no) FILTER (NOT is_header), ''),
            '[\s\v]', '', 'g'
        ) AS sequence
    FROM placed WHERE record_no > 0 GROUP BY fasta_id, record_no
)"""

SUBMISSION_PACKAGE_SQL = f"""
SELECT fasta_id, record_no, virus_name, sha256(sequence) AS sequence_sha256,
    CASE WHEN sequence = '' THEN 'empty' WHEN accessions = 1 THEN 'ready'
         WHEN accessions > 1 THEN 'ambiguous' ELSE 'no_metadata'
    END AS package_status,
    CASE WHEN package_status = 'ready' THEN accession END AS accession_id
FROM {_FASTA_RECORDS} LEFT JOIN (
    SELECT virus_name, count(DISTINCT accession_id) AS accessions, min(accession_id) AS accession
    FROM sample_metadata GROUP BY ALL
) USING (virus_name)
"""


def sequence_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each sequence and validate its length against the metadata."""
    records = parse_fasta_records(
        read_table(spark, data_dir, "fasta_files", spread=True)
    )
    return check_sequences(records, inputs.samples(spark, data_dir))


SEQUENCE_METADATA_CHECK_SQL = f"""
SELECT fasta_id, record_no, virus_name, length(sequence) AS measured_length,
    length(regexp_replace(sequence, '[^Nn]+', '', 'g')) / nullif(length(sequence), 0) AS n_fraction,
    length(regexp_replace(sequence, '[^GCgc]+', '', 'g'))
        / nullif(length(regexp_replace(sequence, '[^ACGTacgt]+', '', 'g')), 0) AS gc_fraction,
    (SELECT bool_and(sequence_length = length(sequence)) FROM sample_metadata m
     WHERE m.virus_name = r.virus_name) AS length_agrees
FROM {_FASTA_RECORDS} r
"""
