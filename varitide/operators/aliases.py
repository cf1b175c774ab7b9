"""Resolve aliases to recover the lineage tree: ``AY.4`` is short for ``B.1.617.2.4``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, explode, lit, when

from varitide.functions.lineages import ancestry, lineage_prefix, lineage_suffix
from varitide.operators.filters import MONTHS, Periods
from varitide.operators.frequency import count_samples
from varitide.runtime import apply_join_hint, materialize, materialize_with_metric


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Return each alias's full ``expansion`` and ``steps``, both null if its chain has a cycle.

    Each iteration self-joins the chains, doubling the resolved depth (pointer jumping). If an
    iteration resolves no new chain, all remaining chains lead to a cycle.
    """
    target = col("stands_for")
    chains = aliases.filter(target.isNotNull()).select(
        "alias_name", target.alias("expansion"), lit(1).cast("bigint").alias("steps")
    )
    join_condition = lineage_prefix(col("expansion")) == col("next_alias")
    alias_names = chains.select(col("alias_name").alias("next_alias"))
    chains = chains.join(alias_names, join_condition, "left").select(
        *chains.columns, col("next_alias").isNotNull().alias("is_open")
    )
    prev_n_unresolved = None
    while True:
        chains, n_unresolved = materialize_with_metric(chains, count_if("is_open"))
        if n_unresolved in (0, prev_n_unresolved):
            break
        prev_n_unresolved = n_unresolved
        next_chains = chains.toDF(
            "next_alias", "next_expansion", "next_steps", "next_is_open"
        )
        new_expansion = concat("next_expansion", lineage_suffix(col("expansion")))
        chains = chains.join(next_chains, join_condition, "left").select(
            "alias_name",
            coalesce(new_expansion, "expansion").alias("expansion"),
            (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
            coalesce("next_is_open", lit(False)).alias("is_open"),
        )
    resolved_cols = {
        name: when(~col("is_open"), col(name)) for name in ("expansion", "steps")
    }
    return chains.withColumns(resolved_cols).drop("is_open")


def with_full_lineage(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``full_lineage`` and ``alias_steps``. Names without an alias prefix are unchanged."""
    lineage = col("pango_lineage")
    resolved = apply_join_hint(resolve_aliases(aliases))
    unaliased = col("alias_name").isNull()
    expanded = when(unaliased, lineage).otherwise(
        concat("expansion", lineage_suffix(lineage))
    )
    steps = when(unaliased, 0).otherwise(col("steps")).cast("int")
    return df.join(
        resolved, lineage_prefix(lineage) == col("alias_name"), "left"
    ).select(*df.columns, expanded.alias("full_lineage"), steps.alias("alias_steps"))


def expanded_lineages(samples: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each observed lineage with its full name and sample count."""
    counts = count_samples(
        samples.filter(col("pango_lineage").isNotNull()), "pango_lineage"
    )
    expanded = with_full_lineage(counts, aliases)
    return expanded.select(
        "pango_lineage", "full_lineage", "alias_steps", "sample_count"
    )


def descendant_shares(
    samples: DataFrame, aliases: DataFrame, periods: Periods = MONTHS
) -> DataFrame:
    """Return the direct count, subtree count and subtree share per period and lineage tree node."""
    period = periods.column
    dated = periods.select(samples).filter(col(period).isNotNull())
    counts = materialize(count_samples(dated, period, "pango_lineage"))
    totals = counts.groupBy(period).agg(F.sum("sample_count").alias("period_total"))
    sample_lineage = col("own_name")
    direct = when(col("full_lineage") == sample_lineage, col("sample_count")).otherwise(
        0
    )
    subtrees = (
        with_full_lineage(counts, aliases)
        .withColumnRenamed("full_lineage", "own_name")
        .withColumn("full_lineage", explode(ancestry(sample_lineage)))
        .groupBy(period, "full_lineage")
        .agg(
            F.sum(direct).alias("direct_count"),
            F.sum("sample_count").alias("subtree_count"),
        )
    )
    share = col("subtree_count") / col("period_total")
    return subtrees.join(totals, period).withColumn("share", share).drop("period_total")
