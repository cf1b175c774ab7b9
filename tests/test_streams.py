"""Test that streams match an uninterrupted run after restarts, batch replays and late files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward import write_edge_case_tables
from tests.builders import append_table_file, make_dataframe, pack_table, tsv, update
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from varitide.jobs.stores import SampleStore
from varitide.operators.enrichment import enrich
from varitide.operators.filters import MONTHS
from varitide.plans.catalog import standing_queries
from varitide.plans.inputs import REGISTRY_TABLES
from varitide.plans.streams import STREAM_WATCHLIST_ALERTS_SQL
from varitide.sources.dumps import stream_dump_files
from varitide.sources.tables import read_table, stream_table
from varitide.streaming.analyses import live_composition
from varitide.streaming.ingest import DumpWarehouse
from varitide.streaming.updates import live_alerts, live_samples

STREAMED_TABLES = {
    "stream_extract_samples": "sample_metadata",
    "stream_region_proportion": "sample_metadata",
    "stream_lineage_composition": "sample_metadata",
    "stream_substitution_timeline": "sample_metadata",
    "stream_registry_ingest": "registry_workbooks",
    "stream_upsert_samples": "sample_updates",
    "stream_watchlist_alerts": "sample_updates",
    "stream_dump_ingest": "dump_files",
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch's output is written."""
    (commits_dir,) = output_dir.rglob("commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, name, table):
    reference_dir = tmp_path / "whole"
    input_dir = tmp_path / "arrived"
    output_dir = tmp_path / "output"
    write_edge_case_tables(reference_dir)
    for static_table in ("lineage_watchlist", *REGISTRY_TABLES.values()):
        append_table_file(
            input_dir, static_table, brute_force.table(reference_dir, static_table)
        )
    rows = brute_force.table(reference_dir, table)
    query = standing_queries()[name]

    append_table_file(input_dir, table, rows[1::2])
    query.run(spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    append_table_file(input_dir, table, rows[::2])
    result = query.run(spark, str(input_dir), str(output_dir)).toArrow()

    if query.sql:
        assert_matches_sql(result, query.sql, str(reference_dir))
    else:
        getattr(brute_force, f"check_{name}")(collect_rows(result), str(reference_dir))
    if table == "dump_files":
        deliveries = DumpWarehouse(spark, f"{output_dir}/dump_warehouse").deliveries()
        assert deliveries.filter("problem IS NOT NULL").count() == 4


def test_small_batches_are_compacted_without_changing_alerts(spark, tmp_path):
    reference_dir = tmp_path / "whole"
    input_dir = tmp_path / "arrived"
    write_edge_case_tables(reference_dir)
    updates = brute_force.table(reference_dir, "sample_updates")
    for offset in range(19):
        append_table_file(input_dir, "sample_updates", updates[offset::19])
    update_stream = stream_table(
        spark, str(input_dir), "sample_updates", files_per_batch=1
    )
    watchlist = read_table(spark, str(reference_dir), "lineage_watchlist")
    alerts = (
        live_alerts(update_stream, watchlist, str(tmp_path))
        .catch_up()
        .drop("raised_in_batch")
    )
    assert_matches_sql(
        alerts.toArrow(), STREAM_WATCHLIST_ALERTS_SQL, str(reference_dir)
    )
    assert list(tmp_path.glob("alerts/full/*/_SUCCESS"))


def test_dump_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse = DumpWarehouse(spark, str(tmp_path / "warehouse"))
    input_dir.mkdir()
    job = warehouse.follow(stream_dump_files(spark, str(input_dir)))
    assert job.catch_up().isEmpty()
    for name, accession, mtime in (
        ("a.tar.xz", "A", 1.7e9),
        ("much older.tsv", "B", 1.6e9),
    ):
        (input_dir / name).write_bytes(
            pack_table(name, tsv(["Accession ID"], [accession]))
        )
        os.utime(input_dir / name, (mtime, mtime))
        records = job.catch_up()
    assert_same_rows(records.select("accession_id", "batch"), [("A", 0), ("B", 1)])


def test_state_store_uses_configured_partition_count(spark, tmp_path):
    session = spark.newSession()
    num_partitions = spark.sparkContext.defaultParallelism + 3
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    append_table_file(tmp_path, "sample_metadata", [{"pango_lineage": "A"}])
    live_composition(
        stream_table(session, str(tmp_path), "sample_metadata"), str(tmp_path)
    ).catch_up()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == num_partitions


def test_earlier_samples_are_relabelled_when_their_group_crosses_the_cutoff(
    spark, tmp_path
):
    def append_samples(month: str, *lineages: str) -> None:
        rows = [
            {"collection_date": month, "pango_lineage": lineage} for lineage in lineages
        ]
        append_table_file(tmp_path, "sample_metadata", rows)

    def collect_january_labels() -> set[str]:
        query.processAllAvailable()
        rows = job.current().filter("collection_month = '2022-01'").collect()
        return {row.lineage_prepared for row in rows}

    append_samples("2022-01", "A", "A", "B")
    sample_stream = stream_table(spark, str(tmp_path), "sample_metadata")
    job = live_composition(sample_stream, str(tmp_path / "mix"), MONTHS, cutoff=0.5)
    query = job.start(every="100 milliseconds")
    try:
        assert collect_january_labels() == {"A", "Другое"}
        append_samples("2022-02", "B", "B")
        assert collect_january_labels() == {"B", "Другое"}
    finally:
        query.stop()


def test_update_stream_upserts_into_preloaded_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    dump = enrich(
        make_dataframe(
            spark,
            [{"accession_id": accession, "pango_lineage": "B"} for accession in "AB"],
        )
    )
    SampleStore(spark, store_dir, dump.columns).load(dump)
    append_table_file(tmp_path, "sample_updates", [update(1, 1, "A", "XBB.1")])
    current_samples = live_samples(
        stream_table(spark, str(tmp_path), "sample_updates"), store_dir
    ).catch_up()
    assert_same_rows(
        current_samples.select("accession_id", "lineage_group"),
        [("A", "XBB.*"), ("B", "B")],
    )


def test_alert_is_raised_once_and_corrected_by_late_update(spark, tmp_path):
    entry = {"watch_id": 1, "watch_label": "watched", "lineage_glob": "X*"}
    watchlist = make_dataframe(spark, [entry], "lineage_watchlist")

    def process_updates(*updates: dict):
        append_table_file(tmp_path, "sample_updates", updates)
        update_stream = stream_table(spark, str(tmp_path), "sample_updates")
        alerts = live_alerts(
            update_stream, watchlist, str(tmp_path / "alerts")
        ).catch_up()
        return alerts.select("country", "update_id", "match_count", "raised_in_batch")

    first_update = update(1, 5, "A", "XBB", location_path="America / Peru")
    assert_same_rows(process_updates(first_update), [("Peru", 1, 1, 0)])
    late_update = update(2, 1, "B", "XG", location_path="America / Peru")
    other_country_update = update(3, 9, "C", "XBB", location_path="Asia / Laos")
    assert_same_rows(
        process_updates(first_update, late_update, other_country_update),
        [("Peru", 2, 2, 0), ("Laos", 3, 1, 1)],
    )
