"""Incrementally updated tables whose state is independent of update order, batching and replays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from varitide.operators.filters import MONTHS, Periods
from varitide.operators.joins import lookup_join
from varitide.operators.regions import region_counts, with_proportion
from varitide.operators.revisions import (
    UPDATE_ORDER,
    assignment_history,
    latest_updates,
    drop_null_accessions,
    without_accession,
)
from varitide.runtime import run_concurrently
from varitide.schema import SAMPLE_COLUMNS, UPDATE_METADATA_SCHEMA, build_ddl_schema
from varitide.sources.keyed_table import KeyedTable

_UPDATE_METADATA_COLUMNS = ("update_id", "issued_at", "is_withdrawn")


class SampleStore:
    """The current state of every sample: an optional initial dump with updates upserted into it.

    Withdrawals are kept as tombstones so that a late-arriving older update can't undo them.

    Args:
        columns: The sample or derived columns to store. Must include ``accession_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = SAMPLE_COLUMNS
    ):
        self._columns = list(columns)
        schema = f"{build_ddl_schema(columns)}, {UPDATE_METADATA_SCHEMA}"
        self.table = KeyedTable(spark, f"{path}/samples", schema, ["accession_id"])
        self._unusable = KeyedTable(
            spark, f"{path}/without_accession", schema, ["update_id"]
        )

    def load(self, dump: DataFrame) -> None:
        """Initialize from the dump as is. Reloading it is a no-op; a different dump is rejected."""
        self.table.start_from(dump.select(*self._columns))

    def merge(self, updates: DataFrame) -> None:
        """Atomically upsert the updates that are newer than the stored rows."""
        updates = updates.select(*self._columns, *_UPDATE_METADATA_COLUMNS)
        sort_key = struct(*UPDATE_ORDER)
        existing = self.table.read(only=drop_null_accessions(updates)).filter(
            col("update_id").isNotNull()
        )
        existing = existing.select(
            col("accession_id").alias("held_id"), sort_key.alias("held_order")
        )
        is_stale = (col("accession_id") == col("held_id")) & (
            sort_key <= col("held_order")
        )
        newer_updates = latest_updates(updates).join(existing, is_stale, "anti")
        run_concurrently(
            updates.sparkSession,
            [
                partial(self._unusable.merge, without_accession(updates).distinct()),
                partial(self.table.merge, newer_updates),
            ],
        )

    def samples(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return non-withdrawn samples. ``update_id`` and ``issued_at`` are null for dump rows."""
        df = self.table.read(version, only)
        return df.filter(~col("is_withdrawn").eqNullSafe(True)).drop("is_withdrawn")

    def updates_without_accession(self) -> DataFrame:
        """Return the distinct updates quarantined for a missing accession."""
        return self._unusable.read()


class RegionalMetricsStore:
    """Persisted regional percentages, maintained incrementally from a `SampleStore`.

    A refresh counts only the changed accessions, before and after the change, and adds the delta to
    the affected (region, period) cells. The table tracks the store's version, so no change is
    applied twice.
    """

    INPUT_COLUMNS = (
        "accession_id",
        "virus_name",
        "location_path",
        "collection_date",
        "pango_lineage",
    )
    _CHANGE_OF = {"sequencing_volume": "volume_change", "lineage_count": "count_change"}

    def __init__(
        self,
        store: SampleStore,
        path: str,
        lineages: Sequence[str],
        periods: Periods = MONTHS,
    ):
        self._store = store
        self._lineages = lineages
        self._periods = periods
        self._cell = ["region_code", periods.column]
        self._figures = [*self._CHANGE_OF, *self._CHANGE_OF.values()]
        schema = ", ".join(
            [
                build_ddl_schema(self._cell),
                *(f"{name} bigint" for name in self._figures),
            ]
        )
        self._table = KeyedTable(store.table.spark, path, schema, self._cell)

    def refresh(self) -> None:
        """Sync to the store's latest version. The first refresh counts all rows as the baseline."""
        from_version = self._table.version()
        to_version = self._store.table.version()
        if from_version >= to_version:
            return
        if from_version < 0:
            zero_changes = dict.fromkeys(
                self._CHANGE_OF.values(), lit(0).cast("bigint")
            )
            cells = self._counts(self._store.samples(to_version)).withColumns(
                zero_changes
            )
        else:
            cells = self._moved_cells(from_version, to_version)
        self._table.merge(cells, to_version)

    def cells(self) -> DataFrame:
        """Return the current metrics and each count's change from the baseline."""
        has_current_or_baseline_samples = (col("sequencing_volume") > 0) | (
            col("volume_change") < 0
        )
        cells = with_proportion(
            self._table.read().filter(has_current_or_baseline_samples)
        )
        return cells.select(
            *self._cell, *self._CHANGE_OF, "proportion", *self._CHANGE_OF.values()
        )

    def _counts(self, samples: DataFrame) -> DataFrame:
        return region_counts(
            drop_null_accessions(samples), self._lineages, self._periods
        )

    def _moved_cells(self, from_version: int, to_version: int) -> DataFrame:
        changed_keys = self._store.table.changed_keys(from_version, to_version)
        combined_df = self._table.read().withColumn("moved", lit(False))
        for version, sign in ((from_version, -1), (to_version, 1)):
            counts = self._counts(self._store.samples(version, only=changed_keys))
            signed_counts = {name: sign * col(name) for name in self._CHANGE_OF}
            deltas = {
                delta_col: signed_counts[name]
                for name, delta_col in self._CHANGE_OF.items()
            }
            combined_df = combined_df.unionByName(
                counts.withColumns({**signed_counts, **deltas, "moved": lit(True)})
            )
        sums = [F.sum(name).alias(name) for name in self._figures]
        cells = combined_df.groupBy(*self._cell).agg(
            *sums, F.max("moved").alias("moved")
        )
        return cells.filter("moved").drop("moved")


class HistoryStore:
    """SCD Type 2 history of each sample's lineage call, with a validity interval per version.

    The raw calls are stored too. Each batch rebuilds versions only for the accessions it contains,
    using their full call history so that late-arriving updates are ordered correctly.
    """

    _CALL_COLUMNS = ("accession_id", "pango_lineage")
    _VERSIONS_SCHEMA = (
        "accession_id string, version_no int, pango_lineage string, is_withdrawn boolean, "
        "valid_from timestamp, valid_to timestamp, update_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        calls_schema = (
            f"{build_ddl_schema(self._CALL_COLUMNS)}, {UPDATE_METADATA_SCHEMA}"
        )
        self._calls = KeyedTable(spark, f"{path}/calls", calls_schema, ["update_id"])
        self._versions = KeyedTable(
            spark, f"{path}/versions", self._VERSIONS_SCHEMA, ["accession_id"]
        )

    def record(self, updates: DataFrame) -> None:
        """Ingest a batch of updates. If interrupted, retry with the same batch to complete it."""
        calls = drop_null_accessions(updates).select(
            *self._CALL_COLUMNS, *_UPDATE_METADATA_COLUMNS
        )
        self._calls.merge(calls.distinct())
        batch_accessions = calls.select("accession_id").distinct()
        affected_calls = lookup_join(
            self._calls.read(), batch_accessions, ["accession_id"], "semi"
        )
        self._versions.merge(assignment_history(affected_calls))

    def versions(self) -> DataFrame:
        return self._versions.read()
