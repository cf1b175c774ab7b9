"""Incremental, exactly-once ingestion of metadata dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, sha2

from varitide.functions.dates import month_label
from varitide.runtime import apply_join_hint, materialize
from varitide.schema import SAMPLE_COLUMNS, build_ddl_schema
from varitide.sources.dumps import scan_dumps
from varitide.sources.keyed_table import KeyedTable
from varitide.sources.tables import write_table
from varitide.streaming.job import StreamJob

_DELIVERY_KEY = ["file_name", "content_sha256"]
_LEDGER_SCHEMA = (
    "file_name string, content_sha256 string, file_id bigint, file_status string, "
    "problem string, rows_read bigint"
)
_RECORDS_SCHEMA = f"file_id bigint, {build_ddl_schema(SAMPLE_COLUMNS)}, other_columns map<string, string>, batch bigint"


class DumpWarehouse:
    """Storage for typed dump records and a ledger of processed deliveries.

    A delivery is identified by file name and content hash. Each batch writes its records before
    its ledger entries, and records become visible only once the batch is committed to the ledger,
    so a failure at any point cannot lose or duplicate rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._ledger = KeyedTable(
            spark, f"{folder}/deliveries", _LEDGER_SCHEMA, _DELIVERY_KEY
        )

    def follow(self, file_stream: DataFrame) -> StreamJob:
        """Build a job that ingests a stream of ``file_id``, ``file_name`` and ``file_bytes``."""
        writer = file_stream.writeStream.foreachBatch(self.load)
        return StreamJob(self._spark, writer, self._folder, self.records)

    def load(self, files_df: DataFrame, batch_no: int) -> None:
        """Load the batch's new deliveries, deduplicating by hash to avoid shuffling file bytes."""
        if self._ledger.is_replay(batch_no):
            return
        incoming = files_df.groupBy(
            "file_name", sha2("file_bytes", 256).alias("content_sha256")
        )
        incoming = incoming.agg(F.min("file_id").alias("file_id"))
        ledger_df = self._ledger.read()
        new_df = apply_join_hint(
            incoming.join(ledger_df.select(*_DELIVERY_KEY), _DELIVERY_KEY, "anti").drop(
                "file_name"
            )
        )
        # Spark can clean up unused checkpoints, so a long-running stream need not accumulate them.
        scan = scan_dumps(files_df.join(new_df, "file_id", "semi"), store=materialize)
        records_df = scan.records().hint("rebalance")
        write_table(records_df, f"{self._folder}/records/batch={batch_no}")
        self._ledger.merge(
            scan.files.join(new_df, "file_id").select(*ledger_df.columns), batch_no
        )

    def deliveries(self) -> DataFrame:
        """Return all processed deliveries with their status and rejection reason, if any."""
        return self._ledger.read()

    def records(self) -> DataFrame:
        """Return the committed records; ``file_id`` identifies each record's delivery."""
        last_committed_batch = self._ledger.version()
        if last_committed_batch < 0:
            return self._spark.createDataFrame([], _RECORDS_SCHEMA)
        records_df = self._spark.read.schema(_RECORDS_SCHEMA).parquet(
            f"{self._folder}/records"
        )
        return records_df.filter(col("batch") <= last_committed_batch)


def summarize_monthly_ingestion(records_df: DataFrame) -> DataFrame:
    """Count records, distinct accessions and distinct deliveries per collection month."""
    month = month_label(col("collection_date")).alias("collection_month")
    return records_df.groupBy(month).agg(
        count("*").alias("row_count"),
        count_distinct("accession_id").alias("accession_count"),
        count_distinct("file_id").alias("delivery_count"),
    )
