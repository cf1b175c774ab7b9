"""Streaming queries. Each processes all available input and returns the stored result.

When rerun with the same ``output``, a query reads only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators.filters import MONTHS
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.plans.lineages import composition_sql
from varitide.plans.regional import region_cells_sql
from varitide.plans.substitutions import timeline_sql
from varitide.schema import DERIVED_COLUMNS
from varitide.sources.tables import read_table, stream_table
from varitide.streaming import analyses
from varitide.streaming.ingest import DumpWarehouse, summarize_monthly_ingestion
from varitide.streaming.registry import LiveRegistry
from varitide.streaming.updates import live_alerts, live_samples


def stream_extract_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter incoming samples by location, enrich them and append them to a stored extract."""
    sample_stream = stream_table(spark, data_dir, "sample_metadata")
    output_dir = f"{inputs.resolve_output_folder(spark, output)}/live_extract"
    extract = analyses.live_extract(
        sample_stream, output_dir, locations=["Russia", "Crimea"]
    ).catch_up()
    base_columns = (
        "accession_id",
        "virus_name",
        "location_path",
        "collection_date",
        "pango_lineage",
    )
    return extract.select(*base_columns, *DERIVED_COLUMNS)


STREAM_EXTRACT_SAMPLES_SQL = f"""
SELECT accession_id, virus_name, location_path, collection_date, pango_lineage, {sql.DERIVED_COLUMN_LIST}
FROM {sql.SAMPLES} WHERE contains(location_path, 'Russia') OR contains(location_path, 'Crimea')
"""


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming dump once and summarize the ingested records by month."""
    warehouse = DumpWarehouse(
        spark, f"{inputs.resolve_output_folder(spark, output)}/dump_warehouse"
    )
    return summarize_monthly_ingestion(
        warehouse.follow(stream_table(spark, data_dir, "dump_files")).catch_up()
    )


def stream_registry_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming workbook into the registry once, reporting overlap with existing data."""
    live_registry = LiveRegistry(
        spark, f"{inputs.resolve_output_folder(spark, output)}/live_registry"
    )
    live_registry.start_from(inputs.registry(spark, data_dir))
    return live_registry.follow(
        stream_table(spark, data_dir, "registry_workbooks")
    ).catch_up()


_STREAMED_LINEAGES = ("BA.1", "BA.1.*")


def stream_region_proportion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly percentage of BA.1 and its sublineages by region."""
    sample_stream = stream_table(spark, data_dir, "sample_metadata")
    output_dir = f"{inputs.resolve_output_folder(spark, output)}/live_region_proportion"
    return analyses.live_region_proportion(
        sample_stream, output_dir, _STREAMED_LINEAGES
    ).catch_up()


STREAM_REGION_PROPORTION_SQL = region_cells_sql("collection_week", _STREAMED_LINEAGES)


def stream_lineage_composition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the monthly lineage composition."""
    sample_stream = stream_table(spark, data_dir, "sample_metadata")
    output_dir = f"{inputs.resolve_output_folder(spark, output)}/live_composition"
    return analyses.live_composition(sample_stream, output_dir, MONTHS).catch_up()


STREAM_LINEAGE_COMPOSITION_SQL = composition_sql("collection_month")


def stream_substitution_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly frequencies of common Spike substitutions."""
    sample_stream = stream_table(spark, data_dir, "sample_metadata")
    output_dir = f"{inputs.resolve_output_folder(spark, output)}/live_timeline"
    return analyses.live_timeline(sample_stream, output_dir).catch_up()


STREAM_SUBSTITUTION_TIMELINE_SQL = timeline_sql("true")


def stream_upsert_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert from the update stream to maintain the latest enriched record for each sample."""
    update_stream = stream_table(spark, data_dir, "sample_updates")
    latest_samples = live_samples(
        update_stream, f"{inputs.resolve_output_folder(spark, output)}/live_samples"
    ).catch_up()
    base_columns = (
        "accession_id",
        "update_id",
        "issued_at",
        "collection_date",
        "pango_lineage",
    )
    return latest_samples.select(*base_columns, *DERIVED_COLUMNS)


STREAM_UPSERT_SAMPLES_SQL = f"""
SELECT accession_id, update_id, issued_at, collection_date, pango_lineage, {sql.DERIVED_COLUMN_LIST}
FROM {sql.enriched(sql.LATEST_UPDATES)} WHERE NOT is_withdrawn
"""


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a watchlist lineage is first reported from a country."""
    update_stream = stream_table(spark, data_dir, "sample_updates")
    watchlist = read_table(spark, data_dir, "lineage_watchlist")
    output_dir = f"{inputs.resolve_output_folder(spark, output)}/live_alerts"
    return (
        live_alerts(update_stream, watchlist, output_dir)
        .catch_up()
        .drop("raised_in_batch")
    )


STREAM_WATCHLIST_ALERTS_SQL = f"""
WITH matches AS (
    SELECT DISTINCT watch_label, country, update_id, issued_at, accession_id, pango_lineage
    FROM {sql.enriched("sample_updates")} JOIN lineage_watchlist ON {sql.WATCHLIST_PREDICATE}
    WHERE NOT is_withdrawn AND watch_label IS NOT NULL AND country IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY watch_label, country) AS match_count FROM matches
QUALIFY row_number() OVER (PARTITION BY watch_label, country ORDER BY issued_at, update_id) = 1
"""
