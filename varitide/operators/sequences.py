"""Validate and enrich sequence records with sample metadata, joined on virus name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    replace,
    struct,
    try_divide,
    when,
)

from varitide.functions.measures import has_multiple_values
from varitide.operators.joins import lookup_join
from varitide.operators.revisions import last_submitted, drop_null_accessions
from varitide.runtime import stage
from varitide.sources.files import WHOLE_FILE_READ_SETTINGS

_COUNTED_BASES = ("N", "GC", "AT")


def _join_metadata_summaries(
    records: DataFrame, samples: DataFrame, *aggs: Column
) -> DataFrame:
    """Left-join metadata aggregates by virus name, aggregating only the few names that match."""
    matched = lookup_join(
        samples, records.select("virus_name").distinct(), ["virus_name"], "semi"
    )
    return lookup_join(
        records, matched.groupBy("virus_name").agg(*aggs), ["virus_name"], "left"
    )


def _count_bases(bases: str) -> Column:
    """Count case-insensitive occurrences of the given bases in the sequence."""
    length = octet_length("sequence")
    literals = map(lit, bases + bases.lower())
    return sum(length - octet_length(replace("sequence", base)) for base in literals)


def check_sequences(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each record's length, N and GC fractions, and whether all metadata lengths match."""
    metrics = records.select(
        "fasta_id",
        "record_no",
        "virus_name",
        F.length("sequence").cast("bigint").alias("measured_length"),
        struct(*[_count_bases(bases).alias(bases) for bases in _COUNTED_BASES]).alias(
            "bases"
        ),
    )
    staged_metrics = stage(metrics, WHOLE_FILE_READ_SETTINGS)
    enriched = _join_metadata_summaries(
        staged_metrics,
        samples,
        F.min("sequence_length").alias("shortest"),
        F.max("sequence_length").alias("longest"),
    )
    length = col("measured_length")
    return enriched.select(
        "fasta_id",
        "record_no",
        "virus_name",
        length,
        try_divide("bases.N", length).alias("n_fraction"),
        try_divide("bases.GC", col("bases.GC") + col("bases.AT")).alias("gc_fraction"),
        ((col("shortest") == length) & (col("longest") == length)).alias(
            "length_agrees"
        ),
    )


def with_metadata(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``package_status`` and a ``metadata`` struct that is populated for ready records.

    A record is ``ready`` if it has a sequence and its name maps to exactly one accession, whose
    latest submitted row provides the metadata. Otherwise it is ``empty``, ``no_metadata`` or
    ``ambiguous``.
    """
    enriched = _join_metadata_summaries(
        records,
        drop_null_accessions(samples),
        has_multiple_values(col("accession_id")).alias("is_ambiguous"),
        last_submitted(samples.columns).alias("latest"),
    )
    status = (
        when(col("sequence") == "", "empty")
        .when(col("is_ambiguous").isNull(), "no_metadata")
        .when(col("is_ambiguous"), "ambiguous")
        .otherwise("ready")
    )
    metadata = struct(*[col("latest")[name].alias(name) for name in samples.columns])
    return enriched.select(
        *records.columns,
        status.alias("package_status"),
        when(status == "ready", metadata).alias("metadata"),
    )
