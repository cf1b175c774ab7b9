"""Expressions for packed amino-acid substitution lists such as ``(Spike_D614G,NS8_Q27stop)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    substring_index,
    when,
)

from varitide.functions.text import is_full_match, regex_literal

SPIKE = "Spike"

# A substitution is a gene, "_", the old residue (or "ins"), a position and the new residue
# (or "del" or "stop").
_CHANGE_PATTERN = "[A-Za-z]+[0-9]+[A-Za-z]+"
SUBSTITUTION_PATTERN = "[A-Za-z0-9]+_" + _CHANGE_PATTERN


def _extract_all_matches(packed: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(packed, lit("")), lit(pattern), 0)


def substitution_list(packed: Column, gene: str | None = None) -> Column:
    """Parse substitutions, optionally for one gene, keeping order and duplicates; empty for null."""
    if gene is None:
        # Nearly all lists are well formed, and validating then splitting is faster than searching.
        tokens = split(btrim(packed, lit("()")), ",")
        can_split = is_well_formed(packed) & (packed != "()")
        return when(can_split, tokens).otherwise(
            _extract_all_matches(packed, SUBSTITUTION_PATTERN)
        )
    if gene.isascii() and gene.isalpha():
        # A gene name without digits can't start inside another match, so search for it directly.
        return _extract_all_matches(
            packed, f"{gene}_(?<![A-Za-z0-9]{gene}_){_CHANGE_PATTERN}"
        )
    return F.filter(
        _extract_all_matches(packed, SUBSTITUTION_PATTERN),
        lambda x: x.startswith(gene + "_"),
    )


def substitution_set(packed: Column, gene: str | None = None) -> Column:
    """Return the distinct substitutions, optionally for one gene; empty for null."""
    return array_distinct(substitution_list(packed, gene))


def gene_mentions(packed: Column, gene: str = SPIKE) -> Column:
    """Extract every ``<gene>_<change>``, including duplicates.

    Also matches when `gene` is the suffix of a longer gene name.
    """
    return _extract_all_matches(packed, f"{regex_literal(gene)}_{_CHANGE_PATTERN}")


def has_substitutions(packed: Column) -> Column:
    """Check for any substitution. Stops at the first match, so it is a cheap filter."""
    return packed.rlike(SUBSTITUTION_PATTERN)


def is_well_formed(packed: Column) -> Column:
    """Check whether the text is exactly a parenthesised, comma-separated list of substitutions."""
    return is_full_match(
        packed, rf"\((?:{SUBSTITUTION_PATTERN}(?:,{SUBSTITUTION_PATTERN})*+)?\)"
    )


def haplotype(packed: Column, gene: str | None = None) -> Column:
    """Build a canonical string of the distinct substitutions, sorted and comma-separated."""
    return array_join(sort_array(substitution_set(packed, gene)), ",")


def split_haplotype(text: Column) -> Column:
    """Split a non-empty `haplotype` into its substitutions."""
    return split(text, ",")


def extract_gene(substitution: Column) -> Column:
    return substring_index(substitution, "_", 1)


def position(substitution: Column) -> Column:
    """Extract the position as an integer; null on overflow."""
    return regexp_extract(substitution, "_[A-Za-z]*([0-9]+)", 1).try_cast("int")


def new_residue(substitution: Column) -> Column:
    return regexp_extract(substitution, "_[A-Za-z]*[0-9]+([A-Za-z]*)", 1)
