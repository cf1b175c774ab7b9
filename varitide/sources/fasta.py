"""Read FASTA files and parse them into sequence records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    length,
    lit,
    posexplode,
    regexp_replace,
    split,
    substr,
    substring_index,
    xxhash64,
)

_ASCII_WHITESPACE = " \t\n\v\f\r"


def load_fasta_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load FASTA files from the given files, folders or globs, one row per file.

    Each file is read whole and is expected to hold about one sequencing plate of samples.
    """
    files = spark.read.text(
        paths if isinstance(paths, str) else list(paths), wholetext=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("fasta_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("fasta_text"),
    )


def parse_fasta_records(files: DataFrame) -> DataFrame:
    """Return one row per record: ``fasta_id``, ``record_no``, ``virus_name`` and ``sequence``.

    Records are numbered from 1. The name is the header line up to the first ``|``. Whitespace is
    removed from the sequence and its case is preserved. Text before a file's first header is
    ignored.
    """
    raw_records = split(concat(lit("\n"), "fasta_text"), "\n>")
    records = files.select(
        "fasta_id", posexplode(raw_records).alias("record_no", "record")
    )
    header = substring_index("record", "\n", 1)
    name = substring_index(header, "|", 1)
    sequence_lines = substr("record", length(header) + 1)
    return records.filter(col("record_no") > 0).select(
        "fasta_id",
        "record_no",
        btrim(name, lit(_ASCII_WHITESPACE)).alias("virus_name"),
        regexp_replace(sequence_lines, r"\s", "").alias("sequence"),
    )
