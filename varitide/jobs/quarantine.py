"""Split a dump into clean and quarantined samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from varitide.operators.validation import rule_summary, with_failed_rules
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.tables import write_table


def quarantine_failures(
    samples: DataFrame, folder: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Validate and write all samples, and return the failure count for each rule.

    Each sample is written to ``<folder>/outcome=clean`` or, with its ``failed_rules``, to
    ``<folder>/outcome=quarantine``. A single write produces both partitions, so every sample is in
    exactly one.
    """
    outcome = when(size("failed_rules") > 0, "quarantine").otherwise("clean")
    validated = with_failed_rules(samples, site).withColumn("outcome", outcome)
    write_table(validated, folder, partition_by=["outcome"])
    return rule_summary(
        samples.sparkSession.read.schema(validated.schema).parquet(folder)
    )
