"""A versioned, merge-on-read Parquet table that supports upserts.

Each version is a directory that becomes visible only after Spark commits it::

    full/table_version=0/      full snapshot
    changes/table_version=1/   delta with all rows for the changed keys

The cost of a merge is therefore proportional to its changes, an interrupted write leaves the
latest version readable, and a replayed version is skipped. Concurrent writers are not supported.
This module never deletes data; `KeyedTable.superseded` lists what a retention policy may remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from varitide.operators.joins import lookup_join
from varitide.schema import quoted
from varitide.sources.files import glob_folder
from varitide.sources.tables import write_table

_FULL, _CHANGES = "full", "changes"
_VERSION_COLUMN = "table_version"
# Matches the default of spark.sql.files.openCostInBytes.
_OPEN_COST_BYTES = 4 * 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which a later version of a key replaces all earlier rows for that key.

    Attributes:
        keys: The key columns. Null is a valid key value, and a key may have multiple rows.
        compact_after: The minimum number of merges before compaction. The table is then compacted
            once reading the deltas costs at least half as much as reading the snapshot. This
            bounds the cost of compaction to a small multiple of the preceding merges.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    compact_after: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version for version, _ in self._commits()), default=-1)

    def is_replay(self, version: int) -> bool:
        """Return whether `version` is the latest commit, which a stream may replay on restart."""
        latest_version = self.version()
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, beyond {version}: "
                "it belongs to another stream, or the stream's checkpoint was reset"
            )
        return version == latest_version

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a version, defaulting to the latest.

        Args:
            only: A DataFrame of keys to read. Other keys are dropped before versions are compared.
        """
        live_commits = self._live_commits(version)
        key_col = struct(*self.keys).alias("_key")
        df = self._rows(live_commits[:1]).select("*", key_col)
        if len(live_commits) > 1:
            changes_df = self._rows(live_commits[1:]).select("*", key_col)
            df = df.unionByName(changes_df)
        if only is not None:
            df = changes_df = lookup_join(
                df, only.select(key_col).distinct(), ["_key"], "semi"
            )
        if len(live_commits) > 1:
            latest_versions_df = changes_df.groupBy("_key").agg(
                F.max(_VERSION_COLUMN).alias("_newest")
            )
            df = lookup_join(df, latest_versions_df, ["_key"], "left")
            df = df.filter(col(_VERSION_COLUMN) == coalesce("_newest", _VERSION_COLUMN))
        return df.drop(_VERSION_COLUMN, "_key", "_newest")

    def changed_keys(self, after: int, until: int) -> DataFrame:
        """Return the distinct keys upserted in the version range ``(after, until]``."""
        delta_commits = [
            (version, kind)
            for version, kind in self._commits()
            if kind == _CHANGES and after < version <= until
        ]
        return self._rows(delta_commits).select(*self.keys).distinct()

    def start_from(self, initial_df: DataFrame) -> None:
        """Commit `initial_df` as version 0, or verify that the existing version 0 matches it."""

        def compute_checksum(df: DataFrame) -> Row:
            row_hash = xxhash64(to_json(struct(*map(quoted, initial_df.columns))))
            return df.agg(count("*"), F.sum(row_hash.cast("decimal(38)"))).first()

        if self.version() < 0:
            self.replace(initial_df)
        elif compute_checksum(initial_df) != compute_checksum(self.read(0)):
            raise ValueError(
                f"{self.path} was started from other rows; use a new folder"
            )

    def replace(self, df: DataFrame) -> None:
        """Commit `df` as a full snapshot at the next version."""
        write_table(df, self._folder(self.version() + 1, _FULL))

    def merge(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert `updates_df`, replacing all existing rows with matching keys.

        Args:
            version: The version to commit, defaulting to the next. Streaming jobs pass their batch
                ID so that replaying a batch after a restart is idempotent.
        """
        if version is None:
            version = self.version() + 1
        elif self.is_replay(version):
            return
        write_table(updates_df, self._folder(version, _CHANGES))
        commits = self._live_commits()
        if len(commits) > self.compact_after and 2 * self._cost(
            commits[1:]
        ) >= self._cost(commits[:1]):
            write_table(self.read(), self._folder(version, _FULL))

    def superseded(self) -> list[str]:
        """List the directories that are no longer needed to read the latest version."""
        live_commits = self._live_commits()
        return [
            self._folder(*commit)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{kind}/{_VERSION_COLUMN}={version}"

    def _cost(self, commits: list[tuple[int, str]]) -> int:
        """Estimate the cost of reading the commits in bytes, including file open overhead."""
        files_per_commit = [
            glob_folder(self.spark, self._folder(*commit), "part-*")
            for commit in commits
        ]
        return sum(
            file.size + _OPEN_COST_BYTES for files in files_per_commit for file in files
        )

    def _rows(self, commits: list[tuple[int, str]]) -> DataFrame:
        """Read commits of the same kind in a single scan, including the version column."""
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_path = f"{self.path}/{commits[0][1]}"
        folders = [self._folder(*commit) for commit in commits]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*folders)
        )

    def _commits(self) -> list[tuple[int, str]]:
        markers = glob_folder(
            self.spark,
            self.path,
            f"{{{_FULL},{_CHANGES}}}/{_VERSION_COLUMN}=*/_SUCCESS",
        )
        folders = (marker.path.split("/")[-3:-1] for marker in markers)
        return sorted((int(name.partition("=")[2]), kind) for kind, name in folders)

    def _live_commits(self, max_version: int | None = None) -> list[tuple[int, str]]:
        """Return the latest snapshot and subsequent deltas, up to `max_version` if given."""
        commits = []
        for version, kind in self._commits():
            if max_version is None or version <= max_version:
                commits = (
                    [(version, kind)] if kind == _FULL else [*commits, (version, kind)]
                )
        return commits
