"""Shared utilities for checkpointing and running streaming jobs and reading their results.

Samples can arrive months late and must still be counted, so no job sets a watermark. State stays
small because it is keyed on reporting dimensions, such as region and week, rather than on samples.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from varitide.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that resumes from its checkpoint when given the same folder.

    ``spark.sql.shuffle.partitions`` permanently sets the state partition count on the first run.

    Attributes:
        current: Reads the result as of the last completed batch, even while the stream is running.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    current: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given interval."""
        return self._started(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._started(availableNow=True).awaitTermination()
        return self.current()

    def _started(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger_options).start()


def commit_batch(table: KeyedTable, rows: DataFrame, batch_no: int) -> None:
    """Merge the output of a stateful stream's batch exactly once."""
    if table.is_replay(batch_no):
        # The batch is already committed, but Spark must still evaluate it to rebuild its state.
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.merge(rows, batch_no)


def build_upsert_job(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    transform_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table, writing only changed rows.

    Args:
        transform_result: Applied to the stored rows on read to produce the job's result.
    """
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        partial(commit_batch, table)
    )
    return StreamJob(
        table.spark, writer, folder, lambda: transform_result(table.read())
    )
