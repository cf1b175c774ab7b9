"""Build JSON packages of sequences and their metadata for submission to a sequence archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from varitide.jobs.reports import set_aside
from varitide.operators.sequences import with_metadata
from varitide.runtime import materialize, run_concurrently, stage
from varitide.sources.fasta import parse_fasta_records
from varitide.sources.files import WHOLE_FILE_READ_SETTINGS, check_replaceable


def build_package(
    fasta_files: DataFrame,
    samples: DataFrame,
    folder: str,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Overwrite ``<folder>/package`` with one JSON line per ready record, and return a manifest.

    The manifest lists every record with its status and the SHA-256 of its sequence. Records that
    are not ready are also listed in ``<folder>/held_back``.
    """
    package_path = f"{folder}/package"
    for input_df in (fasta_files, samples):
        check_replaceable(package_path, input_df)
    hashed = parse_fasta_records(fasta_files).withColumn(
        "sequence_sha256", sha2("sequence", 256)
    )
    records = with_metadata(stage(hashed, WHOLE_FILE_READ_SETTINGS), samples)
    records = records.withColumn("accession_id", col("metadata.accession_id"))
    is_ready = col("package_status") == "ready"
    package = records.filter(is_ready).select(
        "accession_id", "virus_name", "metadata", "sequence_sha256", "sequence"
    )
    manifest = records.select(
        "fasta_id",
        "record_no",
        "virus_name",
        "sequence_sha256",
        "package_status",
        "accession_id",
    )
    writer = package.write.mode("overwrite").option(
        "maxRecordsPerFile", records_per_file
    )
    write_task = partial(writer.json, package_path, ignoreNullFields=False)
    manifest, _ = run_concurrently(
        samples.sparkSession, [partial(materialize, manifest), write_task]
    )
    set_aside(manifest.filter(~is_ready), f"{folder}/held_back", "records held back")
    return manifest
