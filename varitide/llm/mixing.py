"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source queues its documents in pseudorandom order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target.
Sorting by that time interleaves the sources so that every prefix of the mix has the target
proportions, and the mix is the longest prefix within the budget. All running totals are
range-partitioned, so neither a source nor the list of sources has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from varitide.llm.documents import (
    DOC_KEY,
    key_columns,
    string_or_empty,
    row_number,
    distinct_rows_by_key,
)
from varitide.operators.joins import lookup_join
from varitide.operators.ordering import (
    RunningAggregate,
    row_counter,
    with_running_totals,
)
from varitide.runtime import stage


def _source_join_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts nulls last."""
    source_name = string_or_empty("source").alias("name")
    return struct(col("source").isNull().alias("unnamed"), source_name).alias("queue")


def _word_count() -> Column:
    return regexp_count(string_or_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct().select("source", _source_join_key())
    ranked = with_running_totals(stage(sources), ["queue"], rank=row_counter())
    weight = lit([float(value) for value in weights])[(col("rank") - 1) % len(weights)]
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """The document selection and ordering produced by `plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and source size and ``target``."""
        copy_counts = self.schedule.groupBy("row_no").count()
        n_copies = coalesce("count", lit(0))
        return self.sizes.join(copy_counts, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (n_copies * col("size")).alias("taken"),
            n_copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the selected rows with a 1-based ``mix_position`` and a 0-based ``mix_epoch``.

        Input columns with these two names are replaced; all others are preserved.
        """
        mix_columns = ["mix_position", "mix_epoch"]
        scheduled_docs = distinct_rows_by_key(self.docs, "source").join(
            self.schedule, DOC_KEY
        )
        return scheduled_docs.withColumn(
            "row", col("row").dropFields(*mix_columns)
        ).select("row.*", *mix_columns)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Select and order whole documents so that each ``source`` approximates its target.

    Each source deviates from its target by less than one of its documents, and the mix never
    exceeds the budget. The result is deterministic for a given input and seed, regardless of
    partitioning.

    A null source is treated like any other. Null and empty texts have size 0 and are never
    selected; very long texts are never split. Duplicate rows and rows with null or duplicate ids
    are queued as separate documents. Extra columns are not read, and empty input produces an empty
    mix.

    Args:
        weights: DataFrame of ``source`` and ``weight``. Weights for the same source are summed, and
            sources without a positive weight are excluded.
        budget_share: Word budget of the mix, as a multiple of the input's total word count.
        max_epochs: Maximum number of times a document may be selected. Any resulting shortfall in
            a source is redistributed to the others by weight.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("a mix needs a budget of at least 0 and at least one epoch")
    doc_sizes = stage(
        docs.select(
            "doc_id",
            "source",
            _source_join_key(),
            *key_columns("source"),
            row_number(),
            _word_count().alias("size"),
        )
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stage(sources.join(source_weights, "queue", "left"))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = float(budget_share * (total_words or 0))
    targets = _allocate_targets(sources, budget, float(total_weight or 0), max_epochs)
    sizes = stage(lookup_join(doc_sizes, targets, ["queue"]))
    return MixPlan(
        docs, sizes, stage(_schedule_documents(sizes, budget, max_epochs, seed))
    )


def _allocate_targets(
    sources: DataFrame, budget: float, total_weight: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing any excess over capacity.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a number of words per unit weight for the rest. The maximum of
    these values is the true allocation rate.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    running_totals = with_running_totals(
        sources.filter(weight.isNotNull()),
        [capacity / weight, "queue"],
        supplied=RunningAggregate(capacity),
        weighed=RunningAggregate(weight),
    )
    remaining_words = budget - (col("supplied") - capacity)
    remaining_weight = greatest(total_weight - (col("weighed") - weight), weight)
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(capacity.cast("double"), words_per_weight * coalesce(weight, lit(0)))
    return sources.select("queue", "source_size", target.alias("target"))


def _schedule_documents(
    sizes: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per selected document copy, with its ``mix_position`` and ``mix_epoch``."""
    sort_keys = ["lot", *DOC_KEY, "row_no"]
    eligible_docs = sizes.filter("size > 0 AND target > 0").drop("doc_id", "source")
    eligible_docs = eligible_docs.withColumn("lot", xxhash64("doc_hash", lit(seed)))
    cumulative_words = col("mix_epoch") * col("source_size") + col("queued")
    queue_entries = stage(
        with_running_totals(
            eligible_docs, sort_keys, ["queue"], queued=RunningAggregate(col("size"))
        )
        .withColumn("mix_epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        # Stop each source at its target so it can't use budget left by other sources' long texts.
        .filter(cumulative_words - col("size") < col("target"))
        .select(
            *sort_keys,
            "size",
            "mix_epoch",
            (cumulative_words / col("target")).alias("finish"),
        )
    )
    interleaved = with_running_totals(
        queue_entries,
        ["finish", *sort_keys],
        mixed=RunningAggregate(col("size")),
        mix_position=row_counter(),
    )
    return interleaved.filter(col("mixed") <= budget).select(
        *DOC_KEY, "row_no", "mix_position", "mix_epoch"
    )
