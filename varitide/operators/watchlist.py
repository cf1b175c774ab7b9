"""Match lineages against globs from the analysts' watchlist table rather than from parameters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    pandas_udf,
    regexp_extract,
    rlike,
    substring,
)

from varitide.functions.globs import glob_regex
from varitide.operators.filters import MONTHS
from varitide.operators.frequency import count_samples
from varitide.operators.regions import first_occurrence, placed_samples, with_proportion
from varitide.runtime import apply_join_hint, materialize

_PREFIX_LENGTH = 6


def _glob_regexes(globs: pd.Series) -> pd.Series:
    return globs.map(glob_regex)


def match_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join each row to every watchlist entry whose glob fully matches its ``pango_lineage``.

    A matching lineage must start with the glob's literal prefix, so the prefix is used as an
    equi-join key and the full glob is tested on the candidates. `df` may be a streaming DataFrame.
    """
    glob_prefix = regexp_extract("lineage_glob", rf"\A[^*?\[]{{0,{_PREFIX_LENGTH}}}", 0)
    patterns = watchlist.where(col("lineage_glob").isNotNull()).withColumns(
        {
            "_stem": glob_prefix,
            "_regex": pandas_udf(_glob_regexes, "string")("lineage_glob"),
        }
    )
    lineage = col("pango_lineage")
    prefixes = array(
        *[substring(lineage, 1, length) for length in range(_PREFIX_LENGTH + 1)]
    )
    return (
        df.where(lineage.isNotNull())
        .withColumn("_stem", explode(array_distinct(prefixes)))
        .join(apply_join_hint(patterns), "_stem")
        .where(rlike(lineage, col("_regex")))
        .drop("_stem", "_regex")
    )


def watched_lineages(samples: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count samples per watchlist entry and lineage. Unmatched entries get a row with count 0."""
    matches = match_watchlist(count_samples(samples, "pango_lineage"), watchlist)
    matches = matches.select("watch_id", "pango_lineage", "sample_count")
    return watchlist.join(matches, "watch_id", "left").fillna({"sample_count": 0})


def watched_region_proportions(samples: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each label's monthly regional percentage, starting from its first occurrence.

    The samples are scanned once, regardless of the watchlist size.
    """
    month = MONTHS.column
    group_keys = ["region_code", month]
    eligible = placed_samples(samples.where(col("accession_id").isNotNull()), MONTHS)
    counts = materialize(count_samples(eligible, *group_keys, "pango_lineage"))
    volumes = counts.groupBy(*group_keys).agg(
        F.sum("sample_count").alias("sequencing_volume")
    )

    labelled_entries = watchlist.where(col("watch_label").isNotNull())
    lineage_labels = match_watchlist(
        counts.select("pango_lineage").distinct(), labelled_entries
    )
    lineage_labels = apply_join_hint(
        lineage_labels.select("pango_lineage", "watch_label").distinct()
    )
    label_counts = counts.join(lineage_labels, "pango_lineage").groupBy(
        "watch_label", *group_keys
    )
    label_counts = materialize(
        label_counts.agg(F.sum("sample_count").alias("lineage_count"))
    )

    # Month labels have six digits, so the collected set stays small regardless of data volume.
    spans = with_proportion(label_counts.join(volumes, group_keys)).groupBy(
        "watch_label"
    )
    spans = spans.agg(first_occurrence(month).alias("start"))
    spans = spans.withColumn("months", counts.agg(collect_set(month)).scalar())
    label_months = spans.withColumn(month, explode("months")).where(
        col(month) >= col("start")
    )
    regional_counts = (
        volumes.join(label_months.select("watch_label", month), month)
        .join(label_counts, ["watch_label", *group_keys], "left")
        .fillna({"lineage_count": 0})
    )
    return with_proportion(regional_counts)
