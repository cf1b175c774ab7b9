"""Expressions for dotted lineage names and variant descriptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from varitide.functions.globs import matches_any_glob
from varitide.functions.text import extract_first_group
from varitide.site import LINEAGE_GROUPS, RARE_LABEL, UNASSIGNED

Groups = Mapping[str, Sequence[str]]


def lineage_cut(lineage: Column) -> Column:
    """Truncate a lineage to at most two numeric levels: ``B.1.617.2`` gives ``B.1.617``."""
    return extract_first_group(lineage, r"([A-Z]+(?:\.[0-9]+){0,2})")


def _group_labels(lineage: Column, groups: Groups) -> list[Column]:
    return [
        when(matches_any_glob(lineage, globs), label) for label, globs in groups.items()
    ]


def lineage_group(lineage: Column, groups: Groups = LINEAGE_GROUPS) -> Column:
    """Return the label of the first matching group, falling back to the lineage itself."""
    return coalesce(*_group_labels(lineage, groups), lineage)


def has_lineage_call(lineage: Column) -> Column:
    """Check whether the sample has an assigned lineage."""
    return lineage.isNotNull() & (lineage != UNASSIGNED)


def normalise_lineage(lineage: Column) -> Column:
    """Trim and uppercase the lineage; return null if it is unassigned."""
    return nullif(upper(trim(lineage)), lit(UNASSIGNED.upper()))


def class_labels(groups: Groups = LINEAGE_GROUPS) -> list[str]:
    """Return all labels that `lineage_class` can produce."""
    return [*groups, RARE_LABEL]


def lineage_class(lineage: Column, groups: Groups = LINEAGE_GROUPS) -> Column:
    """Return the group label, `RARE_LABEL` if no group matches, or null if unassigned."""
    label = coalesce(*_group_labels(lineage, groups), lit(RARE_LABEL))
    return when(has_lineage_call(lineage), label)


def lineage_prefix(name: Column) -> Column:
    """Return the text before the first dot, which is the part that may be an alias."""
    return substring_index(name, ".", 1)


def lineage_suffix(name: Column) -> Column:
    """Return the text after `lineage_prefix`, including the dot; empty for a name without dots."""
    return substr(name, length(lineage_prefix(name)) + 1)


def parent_name(name: Column) -> Column:
    """Drop the last dot-separated component; return null for a name without dots."""
    return when(name.contains("."), regexp_replace(name, r"\.[^.]*\z", ""))


def ancestry(name: Column) -> Column:
    """Return every dot-delimited prefix of the name, including the full name, shortest first."""
    depths = sequence(lit(1), regexp_count(name, lit(r"\.")) + 1)
    return transform(
        depths, lambda depth: call_function("substring_index", name, lit("."), depth)
    )


def variant_cut(variant: Column) -> Column:
    """Extract the second word of a variant description: ``VOC Omicron GRA`` gives ``Omicron``."""
    return extract_first_group(variant, r"\A[\p{L}\p{N}_]* ([\p{L}\p{N}_]+)")
