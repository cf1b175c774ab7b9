"""Count substitutions per group of samples, the first step of most substitution analyses.

Each sample also contributes a null sentinel, so the same aggregation computes the group size.
The substitution lists are parsed only once and only map-side partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit

from varitide.runtime import materialize


def with_sample_marker(substitutions: Column) -> Column:
    """Prepend a null sentinel, used to count the sample itself, to its substitutions."""
    return concat(array(lit(None).cast("string")), substitutions)


def tally_rows(
    samples: DataFrame,
    substitutions: Column,
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate ``hits`` and `measures` per group and ``substitution``. Supports streaming input.

    Args:
        substitutions: Non-null array column of each sample's substitutions.
    """
    exploded = samples.withColumn(
        "substitution", explode(with_sample_marker(substitutions))
    )
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    return exploded.groupBy(*by, "substitution").agg(
        count("*").alias("hits"), *extra_aggs
    )


@dataclass(frozen=True)
class Tally:
    """Materialized `tally_rows` output, with derived views for downstream analyses."""

    rows: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        substitutions: Column,
        by: Sequence[str] = (),
        **measures: Column,
    ) -> Tally:
        return cls(materialize(tally_rows(samples, substitutions, by, **measures)), by)

    def counts(self) -> DataFrame:
        """Return the substitution counts, excluding sentinel rows."""
        return self.rows.filter(col("substitution").isNotNull())

    def groups(self) -> DataFrame:
        """Return one row per group with ``group_size`` and the measures over all its samples."""
        groups = self.rows.filter(col("substitution").isNull()).drop("substitution")
        return groups.withColumnRenamed("hits", "group_size")

    def sample_total(self) -> Column:
        """Return the total sample count as a scalar subquery."""
        return self.groups().agg(F.sum("group_size")).scalar()

    def within_groups(self) -> DataFrame:
        """Return `counts` with ``group_size`` and ``frequency``, excluding null-key groups."""
        group_sizes = self.groups().select(*self.by, "group_size")
        joined = self.counts().join(group_sizes, list(self.by))
        return joined.withColumn("frequency", col("hits") / col("group_size"))

    def overall(self) -> DataFrame:
        """Return each substitution's ``hits`` and ``frequency`` across all samples."""
        totals = self.counts().groupBy("substitution").agg(F.sum("hits").alias("hits"))
        return totals.withColumn("frequency", col("hits") / self.sample_total())
