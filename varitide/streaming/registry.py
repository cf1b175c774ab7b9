"""Incremental, exactly-once ingestion of workbooks into the common registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, sha2, struct, to_json

from varitide.operators.registry import normalize
from varitide.registry_scheme import STANDARD_SCHEME, RegistryScheme
from varitide.runtime import apply_join_hint, materialize
from varitide.schema import quoted
from varitide.sources.keyed_table import KeyedTable
from varitide.sources.workbooks import scan_workbooks
from varitide.streaming.job import StreamJob

_LEDGER_SCHEMA = (
    "delivery string, workbook_id bigint, source_id string, file_name string, row_count bigint, "
    "problem string"
)
_COUNT_COLUMNS = ("registry_rows", "workbook_rows", "delivery_count")


class LiveRegistry:
    """Storage for distinct records, their initial and delivered row counts, and a delivery ledger.

    A delivery is identified by source, file name and content hash. Each batch commits its records
    before its ledger entries, and both commits are versioned by batch number. After a failure
    between them, the retry finds the same new deliveries, skips the records and commits the ledger.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scheme: RegistryScheme = STANDARD_SCHEME
    ):
        self._spark = spark
        self._folder = folder
        self._scheme = scheme
        fields = ", ".join(f"{quoted(name)}: string" for name in scheme.columns)
        schema = ", ".join(
            [f"record struct<{fields}>", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
        )
        self._records = KeyedTable(spark, f"{folder}/records", schema, ["record"])
        self._ledger = KeyedTable(
            spark, f"{folder}/deliveries", _LEDGER_SCHEMA, ["delivery"]
        )
        self._record = struct(*map(quoted, scheme.columns)).alias("record")

    def start_from(self, registry_df: DataFrame) -> None:
        """Seed the registry with cleaned initial rows. Later calls must supply the same rows."""
        counts_df = registry_df.groupBy(self._record).agg(
            count("*").alias(_COUNT_COLUMNS[0])
        )
        zero = lit(0).cast("bigint")
        self._records.start_from(
            counts_df.withColumns(dict.fromkeys(_COUNT_COLUMNS[1:], zero))
        )

    def follow(self, workbook_stream: DataFrame) -> StreamJob:
        """Build a job that ingests a stream of workbooks with the `scan_workbooks` input schema."""
        writer = workbook_stream.writeStream.foreachBatch(self.load)
        return StreamJob(self._spark, writer, self._folder, self.records)

    def load(self, workbooks_df: DataFrame, batch_no: int) -> None:
        """Increment the per-record counts from the batch's new deliveries."""
        if self._ledger.is_replay(batch_no):
            return
        delivery_key = struct("source_id", "file_name", sha2("file_bytes", 256))
        incoming = workbooks_df.groupBy(
            sha2(to_json(delivery_key), 256).alias("delivery")
        )
        incoming = incoming.agg(F.min("workbook_id").alias("workbook_id"))
        ledger_df = self._ledger.read()
        new_df = apply_join_hint(
            incoming.join(ledger_df.select("delivery"), "delivery", "anti")
        )

        layouts = {name: source.read for name, source in self._scheme.sources.items()}
        scan = scan_workbooks(
            workbooks_df.join(new_df, "workbook_id", "semi"), layouts, materialize
        )
        sheets = {source_id: scan.sheet(source_id) for source_id in layouts}
        normalized_df = normalize(sheets, self._scheme, keep=["workbook_id"])
        count_exprs = [lit(0).cast("bigint"), count("*"), count_distinct("workbook_id")]
        increments_df = materialize(
            normalized_df.groupBy(self._record)
            .agg(*count_exprs)
            .toDF("record", *_COUNT_COLUMNS)
        )
        grouped = increments_df.unionByName(
            self._records.read(only=increments_df)
        ).groupBy("record")
        # Offset by one because version 0 is reserved for the initial snapshot.
        self._records.merge(
            grouped.sum(*_COUNT_COLUMNS).toDF(*increments_df.columns), batch_no + 1
        )
        entries_df = scan.workbooks().join(new_df, "workbook_id")
        self._ledger.merge(entries_df.select(ledger_df.columns), batch_no)

    def deliveries(self) -> DataFrame:
        """Return each delivery with its ``row_count`` or rejection reason (``problem``)."""
        return self._ledger.read()

    def records(self) -> DataFrame:
        return self._records.read().select("record.*", *_COUNT_COLUMNS)
