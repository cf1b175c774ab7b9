"""Date expressions: strict string parsing, reporting periods and spreadsheet date repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_sub,
    datediff,
    extract,
    lit,
    lpad,
    weekday,
    weekofyear,
    when,
)

from varitide.functions.text import extract_first_group, is_full_match

YEAR_PATTERN = "(?!0000)[0-9]{4}"

# Spreadsheet serial dates count days from this epoch, so an age formatted as a date falls in 1900
# and a birth year in 1905. Integers strictly inside SERIAL_RANGE are treated as serial dates.
SERIAL_EPOCH = "1899-12-30"
AGE_AS_DATE_YEAR = 1900
BIRTH_YEAR_AS_DATE_YEAR = 1905
SERIAL_RANGE = (5000, 50000)


def full_date(text: Column) -> Column:
    """Parse a valid date in exactly ``YYYY-MM-DD`` format; return null for anything else."""
    return when(
        is_full_match(text, YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def month_label(text: Column) -> Column:
    """Extract the first ``YYYY-MM`` without validation, so an invalid day still yields a month."""
    return extract_first_group(text, "([0-9]{4}-[0-9]{2})")


def week_label(day: Column) -> Column:
    """Format a date or timestamp as its ISO week-year and week: 2021-01-03 is ``2020-W53``."""
    year = extract(lit("YEAROFWEEK"), day).cast("string")
    week = weekofyear(day).cast("string")
    return concat(lpad(year, 4, "0"), lit("-W"), lpad(week, 2, "0"))


def week_start(day: Column) -> Column:
    """Return the Monday of the date's ISO week."""
    return date_sub(day, weekday(day))


def _is_integer(text: Column) -> Column:
    return is_full_match(text, r"\+?[0-9]+")


def _is_serial(text: Column) -> Column:
    low, high = SERIAL_RANGE
    return _is_integer(text) & text.try_cast("int").between(low + 1, high - 1)


def repair_sheet_date(text: Column) -> Column:
    """Restore numbers that a spreadsheet formatted as dates, and convert serials to dates."""
    epoch = lit(SERIAL_EPOCH).cast("date")
    parsed_date = full_date(text)
    is_number_as_date = F.year(parsed_date).isin(
        AGE_AS_DATE_YEAR, BIRTH_YEAR_AS_DATE_YEAR
    )
    return (
        when(is_number_as_date, datediff(parsed_date, epoch).cast("string"))
        .when(_is_serial(text), date_add(epoch, text.try_cast("int")).cast("string"))
        .otherwise(text)
    )


def sheet_date_kind(text: Column) -> Column:
    """Classify a raw date cell, indicating how `repair_sheet_date` will handle it."""
    year = F.year(full_date(text))
    return (
        when(text == "", "blank")
        .when(year == AGE_AS_DATE_YEAR, "age_as_date")
        .when(year == BIRTH_YEAR_AS_DATE_YEAR, "year_as_date")
        .when(year.isNotNull(), "date")
        .when(_is_serial(text), "serial")
        .when(_is_integer(text), "number")
        .otherwise("other")
    )


def parse_age(birth_cell: Column) -> Column:
    """Parse the age from a registry birth cell that contains an age instead of a date."""
    return when(is_full_match(birth_cell, "[0-9]{1,3}"), birth_cell.try_cast("int"))


def parse_birth_year(birth_cell: Column) -> Column:
    """Parse the year from a registry birth cell that contains a year or a full date."""
    year_only = when(is_full_match(birth_cell, "[0-9]{4}"), birth_cell.try_cast("int"))
    return coalesce(year_only, F.year(full_date(birth_cell)))


def age_at_sampling(birth_cell: Column, sample_date: Column) -> Column:
    """Return the stated age, falling back to the sampling year minus the birth year."""
    return coalesce(
        parse_age(birth_cell),
        F.year(full_date(sample_date)) - parse_birth_year(birth_cell),
    )
