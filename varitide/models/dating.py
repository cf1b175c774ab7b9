"""Estimate a sample's collection date from its lineage, country and substitutions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    explode_outer,
    greatest,
    last_day,
    least,
    lit,
    percentile_approx,
    unix_date,
    var_pop,
    when,
)

from varitide.functions.dates import YEAR_PATTERN, full_date
from varitide.functions.lineages import normalise_lineage
from varitide.functions.origin import country
from varitide.functions.substitutions import substitution_set
from varitide.functions.text import is_full_match
from varitide.operators.enrichment import with_collection_day
from varitide.operators.joins import lookup_join
from varitide.operators.tallies import tally_rows
from varitide.runtime import materialize

# Each feature's variance is smoothed with one pseudo-observation this many days from its mean.
_PRIOR_STDDEV_DAYS = 150
# Higher values give more weight to low-variance features.
_WEIGHT_EXPONENT = 3.0


def _extract_features() -> Column:
    """Build the feature array: the lineage, the country-lineage pair and each substitution."""
    lineage = normalise_lineage(col("pango_lineage"))
    country_lineage = concat(
        lit("in "), country(col("location_path")), lit(" "), lineage
    )
    lineage_features = array(concat(lit("lineage "), lineage), country_lineage)
    return concat(
        array_compact(lineage_features), substitution_set(col("aa_substitutions"))
    )


@dataclass(frozen=True)
class DateModel:
    """Estimates dates as a weighted average of per-feature mean dates, favouring low variance.

    Attributes:
        clues: The training ``mean_day`` and ``weight`` for each feature (``clue``).
        median_day: Fallback estimate for rows with no known features, in days since the Unix epoch.
    """

    clues: DataFrame
    median_day: int

    @classmethod
    def fit(cls, samples: DataFrame) -> DateModel:
        """Fit the model on samples with a full collection date."""
        dated = with_collection_day(samples).withColumn("day", unix_date("day"))
        (quantiles,) = dated.agg(percentile_approx("day", [0.05, 0.5, 0.95])).first()
        p05, median, p95 = quantiles or (0, 0, 0)
        # Exclude outliers, such as a mistyped century, that would skew the means.
        is_plausible = col("day").between(2 * p05 - p95 - 365, 2 * p95 - p05 + 365)
        feature_stats = tally_rows(
            dated.filter(is_plausible),
            _extract_features(),
            mean_day=avg("day"),
            variance=var_pop("day"),
        )
        hits = col("hits")
        smoothed_variance = (hits * col("variance") + _PRIOR_STDDEV_DAYS**2) / (
            hits - 1
        )
        features = feature_stats.filter(
            col("substitution").isNotNull() & (hits > 1)
        ).select(
            col("substitution").alias("clue"),
            "mean_day",
            F.pow(smoothed_variance, -_WEIGHT_EXPONENT).alias("weight"),
        )
        return cls(materialize(features), median)

    def estimate(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``actual_date`` and ``estimated_date`` for rows uniquely identified by `keys`.

        A full date has no effect on the estimate, so the two can be compared. For a partial date,
        the estimate is clamped to that month or year.
        """
        raw_date = col("collection_date")
        weighted_mean = F.sum(col("weight") * col("mean_day")) / F.sum("weight")
        day = coalesce(F.round(weighted_mean).cast("int"), lit(self.median_day))
        exploded = df.select(
            *keys, raw_date, explode_outer(_extract_features()).alias("clue")
        )
        estimates = (
            lookup_join(exploded, self.clues, ["clue"], "left")
            .groupBy(*keys, raw_date)
            .agg(date_from_unix_date(day).alias("guess"))
        )
        month = full_date(concat(raw_date, lit("-01")))
        year = when(is_full_match(raw_date, YEAR_PATTERN), raw_date.try_cast("date"))
        earliest = coalesce(month, year)
        latest = last_day(coalesce(month, add_months(year, 11)))
        return estimates.select(
            *keys,
            full_date(raw_date).alias("actual_date"),
            least(greatest("guess", earliest), latest).alias("estimated_date"),
        )
