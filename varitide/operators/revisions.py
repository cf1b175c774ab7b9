"""Handle resubmitted, revised and withdrawn samples.

The latest row per accession is selected with an aggregation rather than a window, so each task
reduces a heavily skewed accession to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from varitide.operators.frequency import count_samples
from varitide.operators.joins import lookup_join
from varitide.operators.ordering import runs
from varitide.runtime import materialize

# Updates are applied in this order, regardless of arrival order.
UPDATE_ORDER = ("issued_at", "update_id")


def drop_null_accessions(df: DataFrame) -> DataFrame:
    return df.filter(col("accession_id").isNotNull())


def without_accession(df: DataFrame) -> DataFrame:
    return df.filter(col("accession_id").isNull())


def duplicate_accessions(samples: DataFrame) -> DataFrame:
    """Return the accession IDs that appear in more than one row."""
    counts = count_samples(drop_null_accessions(samples), "accession_id")
    return counts.filter(col("sample_count") > 1).select("accession_id")


def last_submitted(columns: list[str]) -> Column:
    """Build an aggregate selecting the latest submitted row, with other columns as tiebreakers."""
    tiebreakers = [name for name in columns if name != "submission_date"]
    return F.max(struct("submission_date", *tiebreakers))


def deduplicate(samples: DataFrame) -> DataFrame:
    """Keep each accession's `last_submitted` row and add its input row count as ``source_rows``."""
    value_cols = [name for name in samples.columns if name != "accession_id"]
    latest = drop_null_accessions(samples).groupBy("accession_id")
    latest = latest.agg(
        last_submitted(value_cols).alias("kept"), count("*").alias("source_rows")
    )
    latest = latest.select("accession_id", "kept.*", "source_rows")
    return latest.select(*samples.columns, "source_rows")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each accession, including withdrawals."""
    value_cols = [name for name in updates.columns if name != "accession_id"]
    latest_row = max_by(struct(*value_cols), struct(*UPDATE_ORDER)).alias("latest")
    latest = drop_null_accessions(updates).groupBy("accession_id").agg(latest_row)
    return latest.select("accession_id", "latest.*").select(*updates.columns)


def non_withdrawal_updates(updates: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``update_id`` and `columns`, excluding withdrawals."""
    return updates.filter(~col("is_withdrawn")).select("update_id", *columns).distinct()


def samples_without_updates(samples: DataFrame, updates: DataFrame) -> DataFrame:
    """Return samples with a non-null accession and no updates, for use in model training."""
    updated_ids = drop_null_accessions(updates).select("accession_id").distinct()
    return lookup_join(
        drop_null_accessions(samples), updated_ids, ["accession_id"], "anti"
    )


def _lineage_calls(updates: DataFrame) -> DataFrame:
    lineage = when(~col("is_withdrawn"), col("pango_lineage")).alias("pango_lineage")
    return drop_null_accessions(updates).select(
        "accession_id", *UPDATE_ORDER, "is_withdrawn", lineage
    )


def reassignments(samples: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the accessions that the updates added, withdrew, reassigned or left unchanged."""
    new = latest_updates(_lineage_calls(updates)).withColumnRenamed(
        "pango_lineage", "new_lineage"
    )
    new = materialize(new)
    calls = samples.select("accession_id", "submission_date", "pango_lineage")
    old = deduplicate(
        lookup_join(calls, new.select("accession_id"), ["accession_id"], "semi")
    )
    old = old.withColumnRenamed("pango_lineage", "old_lineage")
    in_snapshot = col("source_rows").isNotNull()
    is_withdrawn = col("is_withdrawn")
    change_kind = (
        when(is_withdrawn, "withdrawn")
        .when(~in_snapshot, "added")
        .when(col("old_lineage").eqNullSafe(col("new_lineage")), "unchanged")
        .otherwise("reassigned")
    )
    return (
        new.join(old, "accession_id", "left")
        .filter(in_snapshot | ~is_withdrawn)
        .groupBy(change_kind.alias("change_kind"), "old_lineage", "new_lineage")
        .agg(count("*").alias("accession_count"))
    )


def assignment_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each accession's lineage and withdrawal status."""
    calls = _lineage_calls(updates).distinct()
    versions = runs(
        calls, ["accession_id"], UPDATE_ORDER, ["pango_lineage", "is_withdrawn"]
    )
    return versions.select(
        "accession_id",
        col("run_no").cast("int").alias("version_no"),
        "state.*",
        col("starts_at.issued_at").alias("valid_from"),
        col("next_at.issued_at").alias("valid_to"),
        col("run_length").alias("update_count"),
    )
