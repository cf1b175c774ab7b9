"""Label incoming samples with models trained on the dump, and evaluate the predictions.

Accessions that appear in any update are excluded from training, so the error is measured on
held-out data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff

from varitide.functions.lineages import lineage_class
from varitide.jobs.reports import write_report
from varitide.models.classifier import LineageClassifier
from varitide.models.dating import DateModel
from varitide.operators.revisions import samples_without_updates, non_withdrawal_updates
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.tables import store_table


class LabellingResult(NamedTuple):
    """One prediction per update, and the mean error over evaluable updates (None if none are)."""

    rows: DataFrame
    error: float | None


def _write_and_evaluate(
    predictions: DataFrame, path: str, metric_name: str, error: Column
) -> LabellingResult:
    predictions = store_table(predictions, path)
    mean_error, evaluated_count = predictions.agg(avg(error), count(error)).first()
    write_report(
        predictions.sparkSession,
        path,
        updates_checked=evaluated_count,
        **{metric_name: mean_error},
    )
    return LabellingResult(predictions, mean_error)


def classify_updates(
    samples: DataFrame, updates: DataFrame, path: str, site: Site = DEFAULT_SITE
) -> LabellingResult:
    """Write ``actual_class``, ``predicted_class`` and ``confidence`` per non-withdrawal update."""
    model = LineageClassifier.fit(samples_without_updates(samples, updates), site)
    incoming = non_withdrawal_updates(
        updates, "pango_lineage", "aa_substitutions"
    ).withColumn(
        "actual_class", lineage_class(col("pango_lineage"), site.lineage_groups)
    )
    predictions = model.predict(incoming, ["update_id", "actual_class"])
    is_misclassified = (col("actual_class") != col("predicted_class")).cast("int")
    return _write_and_evaluate(predictions, path, "error_rate", is_misclassified)


def date_updates(samples: DataFrame, updates: DataFrame, path: str) -> LabellingResult:
    """Write ``actual_date`` and ``estimated_date`` per non-withdrawal update."""
    model = DateModel.fit(samples_without_updates(samples, updates))
    incoming = non_withdrawal_updates(
        updates, "collection_date", "pango_lineage", "location_path", "aa_substitutions"
    )
    abs_error_days = F.abs(datediff("estimated_date", "actual_date"))
    return _write_and_evaluate(
        model.estimate(incoming, ["update_id"]), path, "mean_error_days", abs_error_days
    )
