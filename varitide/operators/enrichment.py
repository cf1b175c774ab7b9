"""Derived columns used as grouping keys in the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varitide.functions.dates import full_date, month_label, week_label
from varitide.functions.lineages import lineage_cut, lineage_group, variant_cut
from varitide.functions.origin import is_own_lab, region_code
from varitide.runtime import prevent_filter_pushdown
from varitide.schema import DERIVED_COLUMNS, require_columns
from varitide.site import DEFAULT_SITE, Site

# Derived column name -> (input columns, function of those columns and the site config).
_DERIVED_COLUMN_SPECS = {
    "region_code": (("virus_name", "location_path"), region_code),
    "own_lab": (("virus_name",), is_own_lab),
    "collection_month": (("collection_date",), lambda col, _: month_label(col)),
    "collection_week": (
        ("collection_date",),
        lambda col, _: week_label(full_date(col)),
    ),
    "lineage_cut": (("pango_lineage",), lambda col, _: lineage_cut(col)),
    "lineage_group": (
        ("pango_lineage",),
        lambda col, site: lineage_group(col, site.lineage_groups),
    ),
    "variant_cut": (("variant_name",), lambda col, _: variant_cut(col)),
}

ENRICHMENT_INPUTS = tuple(
    dict.fromkeys(
        name for inputs, _ in _DERIVED_COLUMN_SPECS.values() for name in inputs
    )
)


def enrich(samples: DataFrame, *columns: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the given derived columns (default: all) in one projection. Supports streaming input."""
    specs = {name: _DERIVED_COLUMN_SPECS[name] for name in columns or DERIVED_COLUMNS}
    required = [name for inputs, _ in specs.values() for name in inputs]
    require_columns(samples, required, "the enrichment")
    return samples.withColumns(
        {
            name: derive(*map(F.col, inputs), site)
            for name, (inputs, derive) in specs.items()
        }
    )


def add_missing_derived_columns(
    samples: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Add missing derived columns whose inputs are present, leaving existing columns unchanged."""
    present = set(samples.columns)
    missing = [
        name
        for name, (inputs, _) in _DERIVED_COLUMN_SPECS.items()
        if name not in present and present.issuperset(inputs)
    ]
    return enrich(samples, *missing, site=site) if missing else samples


def ensure_columns(samples: DataFrame, *columns: str, needed_by: str) -> DataFrame:
    """Ensure the given columns exist, so analyses accept both raw and enriched input.

    Existing derived columns are used as is, and missing ones are computed for the default site.
    Raises an error if a missing column cannot be derived.
    """
    present = samples.columns
    derivable = [
        name
        for name in dict.fromkeys(columns)
        if name in _DERIVED_COLUMN_SPECS and name not in present
    ]
    require_columns(
        samples, [name for name in columns if name not in derivable], needed_by
    )
    if derivable:
        samples = enrich(samples, *derivable)
    # own_lab is a simple substring match, so filters on it can be pushed down to the scan.
    expensive_cols = [name for name in derivable if name != "own_lab"]
    return (
        prevent_filter_pushdown(samples, *expensive_cols) if expensive_cols else samples
    )


def with_collection_day(samples: DataFrame) -> DataFrame:
    """Parse the collection date into ``day`` and drop samples without a full date."""
    dated = samples.withColumn("day", full_date(F.col("collection_date")))
    return prevent_filter_pushdown(dated, "day").filter(F.col("day").isNotNull())
