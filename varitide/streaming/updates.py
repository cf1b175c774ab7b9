"""Streaming jobs that consume the change feed of new, revised and withdrawn samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from varitide.functions.origin import country
from varitide.jobs.stores import SampleStore
from varitide.operators.enrichment import enrich
from varitide.operators.revisions import UPDATE_ORDER
from varitide.operators.watchlist import match_watchlist
from varitide.schema import DERIVED_COLUMNS, SAMPLE_COLUMNS
from varitide.site import DEFAULT_SITE, Site
from varitide.sources.keyed_table import KeyedTable
from varitide.streaming.job import StreamJob, commit_batch

_ALERT_KEY = ["watch_label", "country"]


def live_samples(
    updates_df: DataFrame, folder: str, site: Site = DEFAULT_SITE
) -> StreamJob:
    """Build a job that upserts each sample's latest enriched state into a `SampleStore`.

    The store at ``folder`` may already be seeded from a dump. Replays are idempotent because a
    replayed batch contains no newer updates.
    """
    store = SampleStore(
        updates_df.sparkSession, folder, [*SAMPLE_COLUMNS, *DERIVED_COLUMNS]
    )
    writer = enrich(updates_df, site=site).writeStream.foreachBatch(
        lambda df, _: store.merge(df)
    )
    return StreamJob(updates_df.sparkSession, writer, folder, store.samples)


def live_alerts(
    updates_df: DataFrame, watchlist_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains one alert per watchlist label and country.

    Each alert describes the earliest matching update and is corrected if an earlier one arrives
    late. ``raised_in_batch`` always holds the batch that first stored the alert, so notification
    consumers see each new alert once, even across restarts.
    """
    detail_columns = ["update_id", "issued_at", "accession_id", "pango_lineage"]
    active_df = updates_df.filter(~col("is_withdrawn")).select(
        *detail_columns, country(col("location_path")).alias("country")
    )
    labelled_df = watchlist_df.filter(col("watch_label").isNotNull())
    # Match before deduplicating so that only matching updates are kept in state.
    matches_df = match_watchlist(
        active_df.filter(col("country").isNotNull()), labelled_df
    )
    alerts_df = (
        matches_df.dropDuplicates(["update_id", "watch_label"])
        .groupBy(*_ALERT_KEY)
        .agg(
            min_by(struct(*detail_columns), struct(*UPDATE_ORDER)).alias("first"),
            count("*").alias("match_count"),
        )
        .select(*_ALERT_KEY, "first.*", "match_count")
    )
    schema = alerts_df.withColumn("raised_in_batch", lit(0).cast("bigint")).schema
    table = KeyedTable(updates_df.sparkSession, f"{folder}/alerts", schema, _ALERT_KEY)

    def upsert_alerts(batch_df: DataFrame, batch_no: int) -> None:
        existing_df = table.read().select(*_ALERT_KEY, "raised_in_batch")
        upserts_df = batch_df.join(existing_df, _ALERT_KEY, "left").fillna(
            {"raised_in_batch": batch_no}
        )
        commit_batch(table, upserts_df, batch_no)

    writer = alerts_df.writeStream.outputMode("update").foreachBatch(upsert_alerts)
    return StreamJob(updates_df.sparkSession, writer, folder, table.read)
