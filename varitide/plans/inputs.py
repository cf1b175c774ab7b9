"""Input readers and output path resolution for the standing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators.registry import normalize
from varitide.runtime import make_scratch_path
from varitide.sources.tables import read_table

REGISTRY_TABLES = {
    "gz": "registry_gz",
    "pcr_21-22": "registry_pcr_2122",
    "pcr_22-23": "registry_pcr_2223",
}


def samples(spark: SparkSession, data_dir: str, *, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "sample_metadata", spread=spread)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_updates")


def read_registry_sheets(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read the raw sheets for the given registry sources (all by default)."""
    return {
        source: read_table(spark, data_dir, REGISTRY_TABLES[source])
        for source in sources or REGISTRY_TABLES
    }


def registry(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Read the given registry sources (all by default) into one normalized table."""
    return normalize(read_registry_sheets(spark, data_dir, *sources))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "output")
