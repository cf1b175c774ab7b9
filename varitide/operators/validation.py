"""Data quality rules for samples, which downstream analyses assume but do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from varitide.functions.dates import full_date
from varitide.functions.origin import region_code
from varitide.functions.substitutions import is_well_formed
from varitide.operators.joins import lookup_join
from varitide.operators.revisions import duplicate_accessions
from varitide.schema import LENGTH_RANGE
from varitide.site import DEFAULT_SITE, Site


def _failure_conditions(site: Site) -> dict[str, Column]:
    """Map each rule name to its failure condition. A null result counts as a pass."""
    location = col("location_path")
    is_region_missing = region_code(col("virus_name"), location, site).isNull()
    return {
        "no_accession": col("accession_id").isNull(),
        "repeated_accession": col("_repeated").isNotNull(),
        "no_location": location.isNull(),
        "no_lineage": col("pango_lineage").isNull(),
        "no_full_date": full_date(col("collection_date")).isNull(),
        "no_region": location.contains(site.country) & is_region_missing,
        "bad_length": ~col("sequence_length").between(*LENGTH_RANGE),
        "bad_fraction": ~col("n_content").between(0, 1)
        | ~col("gc_content").between(0, 1),
        "bad_substitutions": ~is_well_formed(col("aa_substitutions")),
    }


def with_failed_rules(samples: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``failed_rules``, an array of the failed rule names that is empty for valid samples."""
    duplicates = duplicate_accessions(samples).withColumn("_repeated", lit(True))
    flagged = lookup_join(samples, duplicates, ["accession_id"], "left")
    failures = [
        when(condition, name) for name, condition in _failure_conditions(site).items()
    ]
    return flagged.withColumn("failed_rules", array_compact(array(*failures))).drop(
        "_repeated"
    )


def rule_summary(validated_samples: DataFrame) -> DataFrame:
    """Count the samples failing each rule, plus an ``any`` row for those failing at least one."""
    conditions = {
        name: array_contains("failed_rules", name)
        for name in _failure_conditions(DEFAULT_SITE)
    }
    conditions["any"] = size("failed_rules") > 0
    counts = validated_samples.agg(
        count("*").alias("total_rows"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    summary = counts.unpivot("total_rows", list(conditions), "rule_name", "failed_rows")
    return summary.select("rule_name", "failed_rows", "total_rows")
