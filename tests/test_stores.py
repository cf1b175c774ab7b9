"""Test how stored tables handle late, duplicate and interrupted updates."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import make_dataframe, timestamp_at_hour, update
from tests.compare import assert_same_rows
from varitide.jobs.stores import HistoryStore, RegionalMetricsStore, SampleStore
from varitide.sources.keyed_table import KeyedTable

KEY_VALUE_SCHEMA = "key string, value int"


def feed(spark, *updates: dict):
    return make_dataframe(spark, updates, "sample_updates")


def test_merge_replaces_rows_by_key_and_compaction_preserves_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    assert table.read().isEmpty()
    table.replace(
        spark.createDataFrame(
            [("a", 1), ("a", 2), ("b", 3), (None, 4)], KEY_VALUE_SCHEMA
        )
    )
    table.merge(spark.createDataFrame([("a", 5)], KEY_VALUE_SCHEMA))
    table.merge(
        spark.createDataFrame([(None, 6), ("c", 7), ("c", 7)], KEY_VALUE_SCHEMA)
    )
    table.merge(spark.createDataFrame([("replayed", 0)], KEY_VALUE_SCHEMA), version=2)
    table.merge(spark.createDataFrame([("b", 8)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("b", 8), (None, 6), ("c", 7), ("c", 7)])
    assert_same_rows(table.read(1), [("a", 5), ("b", 3), (None, 4)])
    assert_same_rows(table.changed_keys(1, 3), [(None,), ("b",), ("c",)])
    assert len(table.superseded()) == 3
    with pytest.raises(ValueError, match="checkpoint was reset"):
        table.merge(
            spark.createDataFrame([("from another stream", 0)], KEY_VALUE_SCHEMA),
            version=0,
        )


def test_small_merges_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], compact_after=1)
    table.replace(spark.range(1000, numPartitions=7))
    for merge_count in range(1, 5):
        table.merge(spark.range(1, numPartitions=1))
        assert bool(table.superseded()) == (merge_count == 4)
    assert_same_rows(table.read(only=spark.range(-1, 2)), [(0,), (1,)])


def test_initialised_store_rejects_different_dump(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    dump = [{"accession_id": "A"}, {"virus_name": "B"}]
    store.load(make_dataframe(spark, dump))
    store.load(make_dataframe(spark, dump[::-1]))
    with pytest.raises(ValueError, match="started from other rows"):
        store.load(
            make_dataframe(spark, [{"accession_id": "A"}, {"accession_id": "B"}])
        )


def test_failed_merge_preserves_state_and_can_be_retried(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    store.load(make_dataframe(spark, [{"accession_id": "A", "pango_lineage": "old"}]))
    updates = feed(spark, update(1, 1, "A", "new")).repartition(2)
    with pytest.raises(PySparkException):
        store.merge(
            updates.withColumn(
                "sample_note", raise_error("lost executor").cast("string")
            )
        )
    assert [row.pango_lineage for row in store.samples().collect()] == ["old"]
    store.merge(updates)
    assert [row.pango_lineage for row in store.samples().collect()] == ["new"]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, order):
    dump = [
        {"accession_id": accession, "pango_lineage": "dump"}
        for accession in ("A", "A", "B", "C", "C", None)
    ]
    batches = [
        [
            update(1, 1, "A", "early"),
            update(2, 1, "B", "early"),
            update(3, 1, "D", "withdrawn"),
        ],
        [
            update(4, 1, "A", None),
            update(5, 2, "B", "withdrawn"),
            update(6, 2, "D", "back"),
        ],
    ]
    store = SampleStore(spark, str(tmp_path))
    store.load(make_dataframe(spark, dump))
    for batch_index in order:
        store.merge(feed(spark, *batches[batch_index], update(7, 9, None, "nameless")))
    expected = [
        ("A", None, 4),
        *[("C", "dump", None)] * 2,
        ("D", "back", 6),
        (None, "dump", None),
    ]
    assert_same_rows(
        store.samples().select("accession_id", "pango_lineage", "update_id"), expected
    )
    assert [row.update_id for row in store.updates_without_accession().collect()] == [7]


def test_month_change_updates_regional_metrics_exactly_once(spark, tmp_path):
    def make_collection_fields(month: str) -> dict:
        return {"location_path": "Crimea", "collection_date": month}

    store = SampleStore(
        spark, str(tmp_path / "store"), RegionalMetricsStore.INPUT_COLUMNS
    )
    metrics = RegionalMetricsStore(store, str(tmp_path / "figures"), ["XBB"])
    dump = [
        {
            "accession_id": "A",
            "pango_lineage": "XBB",
            **make_collection_fields("2023-01"),
        },
        {
            "accession_id": "B",
            "pango_lineage": "B.1",
            **make_collection_fields("2022-12"),
        },
    ]
    store.load(make_dataframe(spark, dump))
    metrics.refresh()
    february_fields = make_collection_fields("2023-02")
    updates = update(1, 1, "A", "XBB", **february_fields), update(
        2, 1, "C", "B", **february_fields
    )
    expected = [
        ("Crimea", "2022-12", 1, 0, 0, 0, 0),
        ("Crimea", "2023-01", 0, 0, None, -1, -1),
        ("Crimea", "2023-02", 2, 1, 50, 2, 1),
    ]
    for _ in range(2):
        store.merge(feed(spark, *updates))
        metrics.refresh()
        metrics.refresh()
        assert_same_rows(metrics.cells(), expected)


def test_late_update_splits_existing_history_version(spark, tmp_path):
    history = HistoryStore(spark, str(tmp_path))
    history.record(
        feed(
            spark,
            update(1, 1, "A", "B.1"),
            update(2, 5, "A", "B.1"),
            update(3, 1, "Z", None),
        )
    )
    history.record(
        feed(spark, update(4, 3, "A", "withdrawn"), update(2, 5, "A", "B.1"))
    )
    expected = [
        ("A", 1, "B.1", False, timestamp_at_hour(1), timestamp_at_hour(3), 1),
        ("A", 2, None, True, timestamp_at_hour(3), timestamp_at_hour(5), 1),
        ("A", 3, "B.1", False, timestamp_at_hour(5), None, 1),
        ("Z", 1, None, False, timestamp_at_hour(1), None, 1),
    ]
    assert_same_rows(history.versions(), expected)
