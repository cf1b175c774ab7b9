"""Sample filters by location, lineage, time and laboratory. All support streaming input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from varitide.functions.globs import matches_any_glob
from varitide.operators.enrichment import ensure_columns

PERIOD_COLUMNS = {
    "day": "collection_date",
    "week": "collection_week",
    "month": "collection_month",
}

_REGEX_SYNTAX = frozenset(r"\.^$*+?{}[]|()")


@dataclass(frozen=True)
class Periods:
    """The time granularity (``day``, ``week`` or ``month``) and bounds of an analysis.

    The bounds are optional and inclusive. They are compared with the period labels as strings, so a
    partial date such as ``2022-03`` is treated as a separate day.
    """

    step: str = "week"
    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        if self.step not in PERIOD_COLUMNS:
            raise ValueError(
                f"the time step must be one of {list(PERIOD_COLUMNS)}: {self.step!r}"
            )

    @property
    def column(self) -> str:
        return PERIOD_COLUMNS[self.step]

    def select(self, samples: DataFrame) -> DataFrame:
        """Filter samples to the time range. Null periods are dropped only if a bound is set."""
        samples = ensure_columns(samples, self.column, needed_by="the time filter")
        if self.start is not None:
            samples = samples.filter(col(self.column) >= self.start)
        if self.end is not None:
            samples = samples.filter(col(self.column) <= self.end)
        return samples


WEEKS = Periods("week")
MONTHS = Periods("month")


def location_matches(patterns: Sequence[str]) -> Column:
    """Check whether the location contains a match for any of the regular expressions."""
    if isinstance(patterns, str):
        raise TypeError(
            f"expected a list of locations, not the single text {patterns!r}"
        )
    location = col("location_path")
    conditions = [
        (
            location.contains(pattern)
            if _REGEX_SYNTAX.isdisjoint(pattern)
            else location.rlike(pattern)
        )
        for pattern in patterns
    ]
    return reduce(or_, conditions)


def lineage_matches(globs: Sequence[str]) -> Column:
    """Check whether the lineage fully matches any of the glob patterns."""
    return matches_any_glob(col("pango_lineage"), globs)


def sample_condition(
    locations: Sequence[str] = (), lineages: Sequence[str] = ()
) -> Column:
    """Combine the location and lineage filters, skipping empty ones. Nulls match neither filter."""
    condition = location_matches(locations) if locations else lit(True)
    return condition & lineage_matches(lineages) if lineages else condition


def select_samples(
    samples: DataFrame, locations: Sequence[str] = (), lineages: Sequence[str] = ()
) -> DataFrame:
    """Return the samples that satisfy `sample_condition`."""
    return samples.filter(sample_condition(locations, lineages))


def selection_counts(samples: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the total sample count and the count matching the condition."""
    return samples.agg(
        count("*").alias("rows_read"), count_if(condition).alias("rows_kept")
    )


def own_samples(samples: DataFrame) -> DataFrame:
    """Return the samples sequenced in-house."""
    return ensure_columns(samples, "own_lab", needed_by="the laboratory filter").filter(
        "own_lab"
    )
