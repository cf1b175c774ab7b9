"""Predict a sample's lineage class from its substitutions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    when,
)

from varitide.functions.lineages import class_labels, lineage_class
from varitide.functions.substitutions import substitution_set
from varitide.operators.joins import lookup_join
from varitide.operators.tallies import tally_rows, with_sample_marker
from varitide.runtime import materialize
from varitide.site import DEFAULT_SITE, Site

# Minimum number of training samples that must carry a substitution for it to be used.
_MIN_CARRIERS = 3
# Higher values give more weight to substitutions with high class purity.
_WEIGHT_EXPONENT = 2.0


@dataclass(frozen=True)
class LineageClassifier:
    """Weighted voting classifier based on each substitution's class distribution in training.

    Lineages inherit substitutions, so ancestral ones are weak predictors and class-specific ones
    are strong predictors. Votes are therefore weighted by class purity. Training is a single
    aggregation, and the model is a lookup table that is joined at prediction time.

    Attributes:
        votes: A weighted vote per label for each ``substitution``. The null substitution applies
            to every sample and holds the class priors.
    """

    labels: list[str]
    votes: DataFrame

    @classmethod
    def fit(cls, samples: DataFrame, site: Site = DEFAULT_SITE) -> LineageClassifier:
        """Fit the classifier on samples with an assigned lineage."""
        labels = class_labels(site.lineage_groups)
        label = lineage_class(col("pango_lineage"), site.lineage_groups)
        labelled = samples.select(
            array_position(lit(labels), label).alias("label_no"), "aa_substitutions"
        ).filter(col("label_no").isNotNull())
        hits = col("hits")
        counts = tally_rows(
            labelled, substitution_set(col("aa_substitutions")), ["label_no"]
        )
        shares = [
            (F.sum(when(col("label_no") == k + 1, hits).otherwise(0)) + 1 / len(labels))
            / (F.sum(hits) + 1)
            for k in range(len(labels))
        ]
        class_distributions = counts.groupBy("substitution").agg(
            F.sum(hits).alias("carriers"), array(*shares).alias("shares")
        )
        is_prior = col("substitution").isNull()
        weight = F.pow(1.01 - array_max("shares"), -_WEIGHT_EXPONENT)
        votes = class_distributions.filter(
            is_prior | (col("carriers") >= _MIN_CARRIERS)
        ).select(
            "substitution",
            *[
                (weight * col("shares")[k]).alias(f"vote_{k}")
                for k in range(len(labels))
            ],
        )
        return cls(labels, materialize(votes))

    def predict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``predicted_class`` and ``confidence`` for rows uniquely identified by `keys`."""
        substitutions = with_sample_marker(substitution_set(col("aa_substitutions")))
        # Substitutions are never empty, so the empty string is a safe sentinel for null join keys.
        exploded = df.select(*keys, explode(substitutions).alias("substitution"))
        join_sides = [
            side.fillna({"substitution": ""}) for side in (exploded, self.votes)
        ]
        row_votes = lookup_join(*join_sides, ["substitution"], "left")
        # Sum scaled integers so that predictions don't depend on floating-point summation order.
        sums = [
            coalesce(F.sum(ceil(col(f"vote_{k}") * 1e6)), lit(1))
            for k in range(len(self.labels))
        ]
        scores = row_votes.groupBy(*keys).agg(
            array(*sums).alias("sums"), sum(sums).alias("all")
        )
        max_score = array_max("sums")
        prediction = element_at(
            lit(self.labels), array_position("sums", max_score).cast("int")
        )
        return scores.select(
            *keys,
            prediction.alias("predicted_class"),
            (max_score / col("all")).alias("confidence"),
        )
