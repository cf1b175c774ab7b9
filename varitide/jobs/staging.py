"""Stage the enriched dump in a table partitioned by collection month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from varitide.operators.enrichment import enrich
from varitide.schema import DERIVED_COLUMNS, SAMPLE_COLUMNS, build_ddl_schema
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.tables import with_case_sensitive_names, write_table

_PARTITION_COLUMN = "collection_month"


@dataclass(frozen=True)
class MonthPartitionedTable:
    """Enriched samples partitioned by month, so that month filters prune partitions."""

    spark: SparkSession
    path: str
    site: Site = DEFAULT_SITE

    def load(self, samples: DataFrame) -> None:
        """Overwrite the whole table. Samples with a null month go to a separate partition."""
        # Rebalance for even file sizes: small months are coalesced and skewed ones are split.
        enriched = enrich(samples, site=self.site).hint("rebalance", _PARTITION_COLUMN)
        write_table(enriched, self.path, partition_by=[_PARTITION_COLUMN])

    def reload(self, samples: DataFrame, month: str) -> None:
        """Overwrite only the given month's partition with the samples from that month."""
        candidates = samples.filter(col("collection_date").contains(month))
        month_df = enrich(candidates, site=self.site).filter(
            col(_PARTITION_COLUMN) == month
        )
        observation = Observation()
        month_df = with_case_sensitive_names(month_df).hint("rebalance")
        month_df = month_df.observe(observation, count("*").alias("rows"))
        writer = month_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COLUMN)
        # Dynamic overwrite only replaces partitions that receive rows; clear stale data explicitly.
        if not observation.get["rows"] and not self.read(month).isEmpty():
            empty_df = self.spark.createDataFrame(
                [], month_df.drop(_PARTITION_COLUMN).schema
            )
            write_table(empty_df, f"{self.path}/{_PARTITION_COLUMN}={month}")

    def read(self, *months: str) -> DataFrame:
        """Read the given months, or the whole table if none are given."""
        schema = build_ddl_schema([*SAMPLE_COLUMNS, *DERIVED_COLUMNS])
        table = self.spark.read.schema(schema).parquet(self.path)
        return table.filter(col(_PARTITION_COLUMN).isin(*months)) if months else table

    def summary(self) -> DataFrame:
        """Count rows, distinct accessions, own-lab rows and rows with a null week per month."""
        return (
            self.read()
            .groupBy(_PARTITION_COLUMN)
            .agg(
                count("*").alias("row_count"),
                count_distinct("accession_id").alias("accession_count"),
                count_if("own_lab").alias("own_lab_rows"),
                count_if(col("collection_week").isNull()).alias("weekless_rows"),
            )
        )
