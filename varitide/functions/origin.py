"""Expressions that derive a sample's origin from its virus name and location path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    get,
    lit,
    split,
    transform,
    trim,
    when,
)

from varitide.functions.text import extract_first_group, null_if_empty, regex_literal
from varitide.site import DEFAULT_SITE, Site


def region_code(
    virus_name: Column, location: Column, site: Site = DEFAULT_SITE
) -> Column:
    """Extract the uppercase region code that follows the site's country in the virus name.

    The site's region override takes precedence if the location contains it.
    """
    code = extract_first_group(
        virus_name, regex_literal(site.country) + "/([A-Z]{1,3})-"
    )
    if not site.region_override:
        return code
    return when(
        location.contains(site.region_override), site.region_override
    ).otherwise(code)


def is_own_lab(virus_name: Column, site: Site = DEFAULT_SITE) -> Column:
    """Check whether the virus name contains the site's lab marker; null for a null name."""
    return virus_name.contains(site.lab_marker)


def swab_number(virus_name: Column, site: Site = DEFAULT_SITE) -> Column:
    """Extract the registry sample number that follows the lab marker in own-lab virus names."""
    return extract_first_group(virus_name, regex_literal(site.lab_marker) + "([0-9]+)/")


def country(location: Column) -> Column:
    """Extract the second level of ``Continent / Country / ...``; null if missing or empty."""
    return null_if_empty(trim(get(split(location, "/", 3), 1)))


def place_levels(location: Column, depth: int) -> Column:
    """Split a location path into up to `depth` trimmed levels, stopping before an empty one."""
    levels = F.slice(split(coalesce(location, lit("")), "/"), 1, depth)
    levels = array_append(transform(levels, lambda level: trim(level)), "")
    return F.slice(levels, 1, (array_position(levels, "") - 1).cast("int"))
