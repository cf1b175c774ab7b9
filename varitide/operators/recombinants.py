"""Screen for recombinants: samples that match one lineage before a breakpoint and another after it.

A marker is a substitution typical of a lineage. Each marker is attributed to the lineages that
gained it, so a sample's candidate parents are the few lineages whose gained markers it carries. At
each breakpoint the best left and right parents are chosen independently, without enumerating pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    get,
    inline,
    least,
    length,
    lit,
    max_by,
    nullifzero,
    pandas_udf,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from varitide.functions.lineages import ancestry, normalise_lineage
from varitide.functions.substitutions import extract_gene, position, substitution_list
from varitide.operators.aliases import with_full_lineage
from varitide.operators.components import with_node_ids
from varitide.operators.joins import lookup_join
from varitide.operators.signatures import typical_sets
from varitide.runtime import prevent_filter_pushdown, apply_join_hint

# Viral genes in genome order.
GENE_ORDER = (
    *(f"NSP{number}" for number in range(1, 17)),
    "Spike",
    "NS3",
    "E",
    "M",
    "NS6",
    "NS7a",
    "NS7b",
    "NS8",
    "N",
    "NS9b",
    "NS9c",
    "NS10",
)

_MOSAIC_FIELDS = (
    "left",
    "right",
    "last_left",
    "first_right",
    "left_support",
    "right_support",
    "mosaic_mismatches",
)


def screen_recombinants(
    samples: DataFrame,
    aliases: DataFrame,
    min_support: int = 3,
    min_gain: int = 4,
    min_lineage_rows: int = 5,
) -> DataFrame:
    """Return samples that fit a mosaic of two unrelated lineages clearly better than any single one.

    The breakpoint lies between ``last_left_marker`` and ``first_right_marker``, and is reported at
    the latter. Mismatches count a sample's extra and missing markers relative to the fitted model.
    A lineage and its descendant do not count as two parents, as such a sample is just an
    intermediate. Duplicate samples in the dump are reported once.

    Args:
        min_support: Minimum number of markers each parent must contribute that the other lacks.
            The sample must also have this many markers that its assigned lineage lacks.
        min_gain: Minimum reduction in mismatches from the best single lineage to the mosaic.
        min_lineage_rows: Minimum number of samples for a lineage to qualify as a parent.
    """
    # Normalise names so that a mistyped one is not treated as a separate, unrelated lineage.
    normalised = samples.withColumn(
        "pango_lineage", normalise_lineage(col("pango_lineage"))
    )
    profiles = typical_sets(normalised).where(col("lineage_rows") >= min_lineage_rows)
    parents = apply_join_hint(
        with_full_lineage(profiles, aliases).select(
            col("pango_lineage").alias("parent"),
            coalesce("full_lineage", "pango_lineage").alias("full_lineage"),
            "lineage_rows",
            "typical",
            array_compact(transform("typical", _locus)).alias("loci"),
        )
    )
    gained_markers = apply_join_hint(_gained_markers(parents))
    candidate_samples = _with_candidate_parents(
        _find_suspected_recombinants(samples, parents, gained_markers, min_support),
        parents,
        gained_markers,
    )

    fit_udf = pandas_udf(
        _fit_mosaics, ", ".join(f"`{name}` int" for name in _MOSAIC_FIELDS)
    )
    mosaic = inline(array(fit_udf("markers.locus", "candidates.loci")))
    left = get("candidates", "left")
    right = get("candidates", "right")
    left_prefix, right_prefix = (
        concat(side["full_lineage"], lit(".")) for side in (left, right)
    )
    first_right = get("markers.marker", "first_right")
    return (
        candidate_samples.where(col("single_mismatches") >= min_gain)
        .select("*", mosaic)
        .where(least("left_support", "right_support") >= min_support)
        .where(col("single_mismatches") - col("mosaic_mismatches") >= min_gain)
        .where(
            ~left_prefix.startswith(right_prefix)
            & ~right_prefix.startswith(left_prefix)
        )
        .select(
            "accession_id",
            "pango_lineage",
            left["parent"].alias("left_parent"),
            right["parent"].alias("right_parent"),
            extract_gene(first_right).alias("breakpoint_gene"),
            position(first_right).alias("breakpoint_pos"),
            get("markers.marker", "last_left").alias("last_left_marker"),
            first_right.alias("first_right_marker"),
            "left_support",
            "right_support",
            "mosaic_mismatches",
            "single_mismatches",
        )
    )


def _locus(marker: Column) -> Column:
    """Encode a marker as a numeric ID that sorts in genome order, or null for an unknown gene."""
    gene_index = nullifzero(array_position(lit(list(GENE_ORDER)), extract_gene(marker)))
    return (gene_index * 2**31 + position(marker)) * 2**26 + pmod(
        xxhash64(marker), lit(2**26)
    )


def _gained_markers(parents: DataFrame) -> DataFrame:
    """Return each lineage's markers that its nearest profiled ancestor lacks.

    A lineage with no profiled ancestor keeps all of its markers.
    """
    lineage = col("full_lineage")
    ancestors = parents.select(
        lineage.alias("ancestor"), col("typical").alias("inherited")
    )
    inherited = coalesce(max_by("inherited", length("ancestor")), array())
    return (
        parents.withColumn("prefix", explode(ancestry(lineage)))
        .join(
            ancestors,
            (col("ancestor") == col("prefix")) & (col("prefix") != lineage),
            "left",
        )
        .groupBy("parent")
        .agg(array_except(first("typical"), inherited).alias("gained"))
        .select("parent", explode("gained").alias("marker"))
        .withColumn("locus", _locus(col("marker")))
        .dropna()
    )


def _find_suspected_recombinants(
    samples: DataFrame, parents: DataFrame, gained_markers: DataFrame, min_support: int
) -> DataFrame:
    """Return distinct samples with at least ``min_support`` markers their assigned lineage lacks."""
    raw_substitutions = col("aa_substitutions")
    parent = normalise_lineage(col("pango_lineage")).alias("parent")
    lineage_calls = samples.select(
        "accession_id", "pango_lineage", raw_substitutions, parent
    )
    with_profiles = lookup_join(
        lineage_calls, parents.select("parent", "typical"), ["parent"], "left"
    )
    extra = array_except(
        substitution_list(raw_substitutions), coalesce("typical", array())
    )
    rows = with_profiles.select(
        "accession_id", "pango_lineage", raw_substitutions, extra.alias("extra")
    )
    rows = with_node_ids(
        prevent_filter_pushdown(rows, "extra")
        .where(size("extra") >= min_support)
        .distinct()
    )
    extra_marker_counts = (
        rows.select("node", explode("extra").alias("marker"))
        .join(gained_markers, "marker", "semi")
        .groupBy("node")
        .count()
    )
    return rows.join(
        apply_join_hint(extra_marker_counts.where(col("count") >= min_support)),
        "node",
        "semi",
    )


def _with_candidate_parents(
    samples: DataFrame, parents: DataFrame, gained_markers: DataFrame
) -> DataFrame:
    """Collect each sample's ``markers`` in genome order and the parent ``candidates`` that gained any."""
    sample_columns = ("node", "accession_id", "pango_lineage")
    substitutions = substitution_list(col("aa_substitutions"))
    sample_markers = (
        samples.select(*sample_columns, explode(substitutions).alias("marker"))
        .join(gained_markers, "marker")
        .groupBy(*sample_columns)
        .agg(
            sort_array(collect_set(struct("locus", "marker"))).alias("markers"),
            collect_set("parent").alias("parents"),
        )
    )
    # Sort order breaks ties between equally good parents: fewest markers, then most samples.
    candidate = struct(
        size("loci"), -col("lineage_rows"), "parent", "full_lineage", "loci"
    )
    overlap = size(array_intersect("markers.locus", "loci"))
    return (
        sample_markers.withColumn("parent", explode("parents"))
        .join(parents, "parent")
        .groupBy(*sample_columns)
        .agg(
            first("markers").alias("markers"),
            sort_array(collect_list(candidate)).alias("candidates"),
            F.min(size("markers") + size("loci") - 2 * overlap).alias(
                "single_mismatches"
            ),
        )
    )


def _fit_mosaics(markers: pd.Series, candidates: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_fit_mosaic, markers, candidates), columns=_MOSAIC_FIELDS)


def _fit_mosaic(markers: np.ndarray, profiles: list[np.ndarray]) -> tuple[int, ...]:
    """Return one sample's best breakpoint as `_MOSAIC_FIELDS`, with parents and markers as indices."""
    mismatched_loci = [np.setxor1d(markers, profile) for profile in profiles]
    breakpoints = np.unique(np.concatenate([markers, *mismatched_loci]))
    left_mismatches = np.array(
        [np.searchsorted(loci, breakpoints) for loci in mismatched_loci]
    )
    right_mismatches = (
        np.array([[len(loci)] for loci in mismatched_loci]) - left_mismatches
    )
    mismatches = left_mismatches.min(axis=0) + right_mismatches.min(axis=0)
    best_index = mismatches.argmin()
    left = left_mismatches[:, best_index].argmin()
    right = right_mismatches[:, best_index].argmin()
    in_left = np.isin(markers, profiles[left])
    in_right = np.isin(markers, profiles[right])
    left_support_indices = np.flatnonzero(
        in_left & ~in_right & (markers < breakpoints[best_index])
    )
    right_support_indices = np.flatnonzero(
        in_right & ~in_left & (markers >= breakpoints[best_index])
    )
    return (
        left,
        right,
        left_support_indices.max(initial=0),
        right_support_indices.min(initial=len(markers)),
        len(left_support_indices),
        len(right_support_indices),
        mismatches[best_index],
    )
