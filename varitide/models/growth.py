"""Relative growth rates of lineage groups per country."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    datediff,
    exp,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from varitide.functions.dates import full_date
from varitide.functions.origin import country
from varitide.operators.enrichment import ensure_columns
from varitide.operators.frequency import count_samples
from varitide.runtime import apply_join_hint, materialize

_MAX_NEWTON_STEPS = 200


def growth_rates(
    samples: DataFrame, start: date, end: date, min_rows: int = 5
) -> DataFrame:
    """Estimate each group's weekly odds ratio by one-vs-rest logistic regression on the day.

    A (country, group) pair is fitted only if the group and the rest each have at least `min_rows`
    samples and their date ranges overlap, which ensures a finite estimate. Each fit uses only the
    daily counts between `start` and `end`.
    """
    samples = ensure_columns(samples, "lineage_group", needed_by="the growth model")
    df = samples.where(col("collection_date").between(str(start), str(end))).select(
        country(col("location_path")).alias("country"),
        "lineage_group",
        datediff(full_date(col("collection_date")), lit(start)).alias("day"),
    )
    daily_counts = materialize(count_samples(df, *df.columns)).dropna()
    count = col("sample_count")
    series = sort_array(collect_list(struct("day", count)))
    country_stats = (
        daily_counts.groupBy("country", "day")
        .agg(F.sum(count).alias("sample_count"))
        .groupBy("country")
        .agg(F.sum(count).alias("country_rows"), series.alias("everyone"))
    )
    group_stats = daily_counts.groupBy("country", "lineage_group").agg(
        F.sum(count).alias("group_rows"),
        (F.sum(col("day") * count) / F.sum(count)).alias("mean_day"),
        series.alias("members"),
    )
    group_days = col("members.day")
    rest_days = array_except("everyone", "members")["day"]
    overlaps = (array_min(group_days) < array_max(rest_days)) & (
        array_min(rest_days) < array_max(group_days)
    )
    minority_count = least("group_rows", col("country_rows") - col("group_rows"))
    slope = pandas_udf(_fit_daily_slopes, "double")(
        "everyone.day", "everyone.sample_count", "group_rows", "mean_day"
    )
    return (
        group_stats.join(apply_join_hint(country_stats), "country")
        .where((minority_count >= min_rows) & overlaps)
        .select(
            "country",
            "lineage_group",
            "group_rows",
            "country_rows",
            exp(7 * slope).alias("weekly_odds_ratio"),
        )
    )


def _fit_daily_slopes(
    days: pd.Series, totals: pd.Series, members: pd.Series, mean_day: pd.Series
) -> pd.Series:
    return pd.Series(
        map(_fit_daily_slope, days, totals, members, mean_day), dtype=float
    )


def _fit_daily_slope(
    days: np.ndarray, totals: np.ndarray, members: int, mean_day: float
) -> float:
    """Fit the slope by Newton's method with step halving, centring days on the group's mean."""
    design = np.stack([np.ones(len(days)), days - mean_day])
    weights = totals / totals.sum()
    observed = np.array([members / totals.sum(), 0.0])

    def log_likelihood(params: np.ndarray) -> float:
        return observed @ params - weights @ np.logaddexp(0, params @ design)

    coefs = np.array([np.log(members / (totals.sum() - members)), 0.0])
    for _ in range(_MAX_NEWTON_STEPS):
        p_group = np.exp(-np.logaddexp(0, -coefs @ design))
        p_rest = np.exp(-np.logaddexp(0, coefs @ design))
        neg_hessian = (design * weights * p_group * p_rest) @ design.T
        step = np.linalg.lstsq(
            neg_hessian, observed - design @ (weights * p_group), rcond=None
        )[0]
        while log_likelihood(coefs + step) < log_likelihood(coefs) - 1e-13:
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-12:
            break
    return coefs[1]
