"""Find each lineage's typical substitutions and the samples and lineages that deviate from them.

Only samples with a lineage call and at least one substitution are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    size,
    sort_array,
    try_divide,
)

from varitide.functions.lineages import has_lineage_call, parent_name
from varitide.functions.substitutions import has_substitutions, substitution_set
from varitide.operators.frequency import filter_by_frequency
from varitide.operators.joins import lookup_join
from varitide.operators.tallies import Tally
from varitide.runtime import prevent_filter_pushdown, materialize

TYPICAL_SHARE = 0.5


def _filter_profiled_samples(samples: DataFrame) -> DataFrame:
    has_lineage = has_lineage_call(col("pango_lineage"))
    return samples.filter(has_lineage & has_substitutions(col("aa_substitutions")))


def _lineage_tally(samples: DataFrame) -> Tally:
    substitutions = substitution_set(col("aa_substitutions"))
    return Tally.of(_filter_profiled_samples(samples), substitutions, ["pango_lineage"])


def typical_sets(samples: DataFrame, min_frequency: float = TYPICAL_SHARE) -> DataFrame:
    """Return ``lineage_rows`` and a ``typical`` array for each lineage with typical substitutions.

    The array size is at most the lineage's mean substitution count divided by `min_frequency`.
    """
    typical = filter_by_frequency(
        _lineage_tally(samples).within_groups(), min_frequency
    )
    by_lineage = typical.groupBy(
        "pango_lineage", col("group_size").alias("lineage_rows")
    )
    return by_lineage.agg(collect_list("substitution").alias("typical"))


def defining_substitutions(
    samples: DataFrame, min_frequency: float = TYPICAL_SHARE
) -> DataFrame:
    """Return each lineage's typical substitutions with their frequency in all other lineages."""
    tally = _lineage_tally(samples)
    overall_counts = tally.overall().select(
        "substitution", col("hits").alias("all_hits")
    )
    outside_frequency = try_divide(
        col("all_hits") - col("hits"), tally.sample_total() - col("group_size")
    )
    return (
        filter_by_frequency(tally.within_groups(), min_frequency)
        .join(overall_counts, "substitution")
        .select(
            "pango_lineage",
            "substitution",
            col("group_size").alias("lineage_rows"),
            col("hits").alias("carrier_rows"),
            "frequency",
            outside_frequency.alias("outside_frequency"),
        )
    )


def convergent_substitutions(
    samples: DataFrame, min_frequency: float = TYPICAL_SHARE, min_gains: int = 2
) -> DataFrame:
    """Find substitutions that are typical of several lineages but not of their sampled parents."""
    tally = _lineage_tally(samples)
    typical = filter_by_frequency(tally.within_groups(), min_frequency).select(
        "pango_lineage", "substitution", "hits"
    )
    typical = materialize(typical)
    parent_key = col("pango_lineage").alias("parent")
    gains = (
        typical.withColumn("parent", parent_name(col("pango_lineage")))
        .join(tally.groups().select(parent_key), "parent", "semi")
        .join(
            typical.select(parent_key, "substitution"),
            ["parent", "substitution"],
            "anti",
        )
    )
    lineages = array_join(sort_array(collect_list("pango_lineage")), ",")
    return (
        gains.groupBy("substitution")
        .agg(
            count("*").alias("gain_count"),
            lineages.alias("gaining_lineages"),
            F.sum("hits").alias("carrier_rows"),
        )
        .filter(col("gain_count") >= min_gains)
    )


def outlier_samples(
    samples: DataFrame, min_frequency: float = TYPICAL_SHARE, min_distance: int = 10
) -> DataFrame:
    """Find samples at least `min_distance` substitutions away from their lineage's typical set."""
    profiles = typical_sets(samples, min_frequency).drop("lineage_rows")
    eligible = _filter_profiled_samples(samples).select(
        "accession_id", "pango_lineage", "aa_substitutions"
    )
    observed = col("found")
    typical = coalesce("typical", array())
    shared_count = size(array_intersect(observed, typical))
    differences = (
        lookup_join(eligible, profiles, ["pango_lineage"], "left")
        .withColumn("found", substitution_set(col("aa_substitutions")))
        .select(
            "accession_id",
            "pango_lineage",
            size(observed).alias("substitution_count"),
            (size(observed) - shared_count).alias("extra_count"),
            (size(typical) - shared_count).alias("missing_count"),
        )
    )
    differences = prevent_filter_pushdown(differences, "extra_count", "missing_count")
    return differences.filter(col("extra_count") + col("missing_count") >= min_distance)
