"""Short-term forecast of lineage shares per country.

A single multinomial logistic trend is fitted to recent global weekly counts. It is then scaled by
each country's observed-to-expected ratios, with stronger shrinkage toward the global trend for
countries with fewer samples.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    map_from_arrays,
    posexplode,
    when,
    zip_with,
)

from varitide.functions.dates import full_date, week_label
from varitide.functions.lineages import class_labels, lineage_class
from varitide.functions.origin import country
from varitide.runtime import prevent_filter_pushdown, materialize
from varitide.site import DEFAULT_SITE, Site

# Prior standard deviation of a class's weekly change in log-odds.
_SLOPE_PRIOR = 0.15
# Trends flatten over time, so the slope is damped by this factor for each week ahead.
_DAMPING = 0.9
# Exponential decay factor applied to a country's counts per week of age.
_WEEKLY_DECAY = 0.85
# Pseudocount: samples of a class needed for a country's data to weigh as much as the global trend.
_COUNTRY_PRIOR = 20.0


def _samples_with_lineage_class(samples: DataFrame, site: Site) -> DataFrame:
    """Select ``country``, collection ``day`` and ``lineage_class``, dropping rows with nulls."""
    df = samples.select(
        country(col("location_path")).alias("country"),
        full_date(col("collection_date")).alias("day"),
        lineage_class(col("pango_lineage"), site.lineage_groups).alias("lineage_class"),
    )
    return prevent_filter_pushdown(df, *df.columns).dropna()


def forecast_shares(
    samples: DataFrame,
    cutoff_date: date,
    weeks_ahead: int = 4,
    weeks_back: int = 12,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return ``predicted_share`` per country, class and ISO week after the week of `cutoff_date`.

    Samples collected after `cutoff_date` are ignored. Every country in the remaining data gets a
    forecast; those without recent samples fall back to the global forecast.
    """
    labels = class_labels(site.lineage_groups)
    class_ids = range(len(labels))
    labelled = _samples_with_lineage_class(
        samples.filter(col("collection_date") <= str(cutoff_date)), site
    )
    weeks_ago = floor(datediff(lit(cutoff_date), "day") / 7).cast("int")
    weekly = materialize(
        labelled.groupBy(
            "country", when(weeks_ago < weeks_back, weeks_ago).alias("weeks_ago")
        ).agg(
            F.count("*").alias("total"),
            *[
                count_if(col("lineage_class") == labels[k]).alias(f"n{k}")
                for k in class_ids
            ],
        )
    )
    # Safe to collect: the global aggregate has at most `weeks_back` rows, one per week.
    global_counts = np.zeros((weeks_back, len(labels)))
    for week, *counts in (
        weekly.dropna().groupBy("weeks_ago").sum(*weekly.columns[3:]).collect()
    ):
        global_counts[week] = counts
    past_weeks = -np.arange(weeks_back, dtype=float)
    trend = _fit_trend(past_weeks, global_counts)
    fitted = _predict_shares(trend, past_weeks)
    forecast = _predict_shares(
        trend, np.cumsum(_DAMPING ** np.arange(1, weeks_ahead + 1))
    )

    recency_weight = F.pow(_WEEKLY_DECAY, "weeks_ago")
    ratios = []
    for k in class_ids:
        expected = col("total") * get(lit(fitted[:, k].tolist()), "weeks_ago")
        smoothed_observed, smoothed_expected = (
            F.sum(recency_weight * count) + _COUNTRY_PRIOR
            for count in (col(f"n{k}"), expected)
        )
        ratios.append(coalesce(smoothed_observed / smoothed_expected, lit(1.0)))
    country_ratios = weekly.groupBy("country").agg(array(*ratios).alias("levels"))

    weeks = country_ratios.select(
        "*", posexplode(lit(forecast.tolist())).alias("step", "world")
    )
    weeks = weeks.withColumn("odds", zip_with("levels", "world", lambda a, b: a * b))
    class_odds = weeks.select(
        "country",
        week_label(date_add(lit(cutoff_date), 7 * (col("step") + 1))).alias(
            "forecast_week"
        ),
        aggregate("odds", lit(0.0), lambda acc, odds: acc + odds).alias("all_odds"),
        explode(map_from_arrays(lit(labels), "odds")).alias(
            "lineage_class", "own_odds"
        ),
    )
    share = (col("own_odds") / col("all_odds")).alias("predicted_share")
    return class_odds.select("country", "forecast_week", "lineage_class", share)


def _predict_shares(trend: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """Return softmax shares of shape (weeks, classes) from per-class intercepts and slopes."""
    logits = trend[0] + np.outer(weeks, trend[1])
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_trend(weeks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the maximum a posteriori trend using Newton's method with a capped step size."""
    n_classes = counts.shape[1]
    design = np.stack([np.ones(len(weeks)), weeks], axis=1)
    totals = counts.sum(axis=1)
    precision = np.repeat([0.05, _SLOPE_PRIOR**-2], n_classes)
    trend = np.zeros((2, n_classes))
    for _ in range(200):
        shares = _predict_shares(trend, weeks)
        residuals = counts - totals[:, None] * shares
        gradient = (design.T @ residuals).ravel() - precision * trend.ravel()
        neg_hessian = np.diag(precision) + sum(
            total * np.kron(np.outer(row, row), np.diag(share) - np.outer(share, share))
            for total, row, share in zip(totals, design, shares)
        )
        step = np.linalg.solve(neg_hessian, gradient).reshape(2, n_classes)
        step_size = np.abs(design @ step).max()
        trend += step / max(1.0, step_size)
        if step_size < 1e-8:
            break
    return trend
