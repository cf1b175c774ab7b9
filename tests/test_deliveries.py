"""Test jobs on directories of synthetic dumps and workbooks, including changed deliveries."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import make_dataframe, pack_table, tsv, workbook
from tests.compare import assert_same_rows, collect_rows
from varitide.jobs.deliveries import analyse_folder, profile_dump_columns
from varitide.jobs.surveillance import RunSettings
from varitide.registry_scheme import RegistryScheme
from varitide.sources.dumps import load_dump_files
from varitide.sources.keyed_table import KeyedTable
from varitide.streaming.registry import LiveRegistry


def make_ward_scheme(**read) -> RegistryScheme:
    source = {"read": {"usecols": ["No."], "sheet_name": "Data", **read}}
    return RegistryScheme.from_mapping(
        {"columns": ["No.", "absent"], "tables": {"ward": source}}
    )


def test_latest_delivery_takes_precedence_across_reruns(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_delivery(name: str, *rows) -> None:
        (input_dir / name).write_bytes(pack_table(name, tsv(*rows)))

    def compute_lineage_counts() -> dict:
        file_order = ["z.tar.xz", "_late.tsv", "0.tsv"]
        result_df = analyse_folder(
            spark, str(input_dir), str(tmp_path), RunSettings(["X"], ["X"]), file_order
        )
        return {label: count for _, _, label, count, _ in collect_rows(result_df)}

    write_delivery(
        "z.tar.xz",
        ["Accession ID", "Pango lineage"],
        ["A", "old"],
        ["B", "old"],
        ["", "old"],
    )
    write_delivery(
        "_late.tsv",
        ["Pango lineage", "x", "Accession ID"],
        ["new", 1, "A"],
        ["new", 1, "A"],
    )
    write_delivery("0.tsv")
    assert compute_lineage_counts() == {"old": 2, "new": 2}
    statuses = pq.read_table(tmp_path / "deliveries").select(
        ["file_name", "file_status"]
    )
    assert dict(collect_rows(statuses)) == {
        "z.tar.xz": "ok",
        "_late.tsv": "ok",
        "0.tsv": "unreadable",
    }
    write_delivery("_late.tsv", ["Accession ID", "Pango lineage"], ["B", "new"])
    write_delivery("added.tsv.gz", ["Accession ID", "Pango lineage"], ["B", "newer"])
    assert compute_lineage_counts() == {"old": 2, "newer": 1}


def test_column_profile_uses_raw_values_and_accepts_arbitrary_headers(spark, tmp_path):
    header = ["Sequence length", "a.b `c`", "a.b `c`", "A.B `C`"]
    rows = (
        [["007", "y", "ignored"]] * 5
        + [["7", "x"]] * 4
        + [["8", "x", "", "NA"], ["NA"]]
    )
    (tmp_path / "a.tsv").write_bytes(tsv(header, *rows))
    (tmp_path / "b.tsv").write_bytes(tsv(["Sequence length", "Host"]))
    (tmp_path / "rejected.tsv").write_bytes(
        tsv(["Sequence length", "Note"], ["long", "x"])
    )
    profiles_df = profile_dump_columns(
        load_dump_files(spark, f"{tmp_path}/*.tsv"), str(tmp_path)
    )
    expected = [
        ("Sequence length", 2, 11, 10, 3, "007", 5 / 11, 2),
        ("a.b `c`", 1, 11, 10, 2, "x", 5 / 11, 2),
        ("A.B `C`", 1, 11, 0, 0, None, None, 0),
        ("Host", 1, 0, 0, 0, None, None, 0),
    ]
    assert_same_rows(profiles_df, expected)
    frequencies = pq.read_table(tmp_path / "frequencies").select(
        ["value", "cum_frequency"]
    )
    cum_counts = {"007": 5, "7": 9, "8": 10, "x": 5, "y": 10}
    assert_same_rows(
        frequencies, [(value, count / 11) for value, count in cum_counts.items()]
    )


@pytest.mark.parametrize(
    "read",
    [{"skiprows": "1:2"}, {"skiprows": [-1]}, {"header": [0, 1]}, {"usecols": "A:C"}],
)
def test_registry_scheme_rejects_unsupported_read_options(read):
    with pytest.raises(ValueError, match=f"read option {next(iter(read))}"):
        make_ward_scheme(**read)


def test_batch_retry_is_idempotent_after_failure_before_ledger_write(
    spark, tmp_path, monkeypatch
):
    def make_batch(*files: tuple[str, bytes]):
        rows = [
            {
                "workbook_id": index,
                "source_id": "ward",
                "file_name": name,
                "file_bytes": content,
            }
            for index, (name, content) in enumerate(files)
        ]
        return make_dataframe(spark, rows, "registry_workbooks")

    def fail_on_ledger_merge(table, *args):
        if table.path.endswith("deliveries"):
            raise KeyboardInterrupt
        original_merge(table, *args)

    original_merge = KeyedTable.merge
    xlsx_bytes = workbook([["title"], ["No."], ["unit"], [1], [2], [2]])
    registry = LiveRegistry(spark, str(tmp_path), make_ward_scheme(skiprows=[0, 2]))
    registry.start_from(
        spark.createDataFrame([("1", None), ("1", "")], ["No.", "absent"])
    )
    first_batch_df = make_batch(
        ("a", xlsx_bytes), ("a", xlsx_bytes), ("broken", b"made up, and no workbook")
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", fail_on_ledger_merge)
        registry.load(first_batch_df, 0)
    registry.load(first_batch_df, 0)
    registry.load(make_batch(("a", xlsx_bytes), ("renamed", xlsx_bytes)), 1)
    expected = [("1", None, 1, 2, 2), ("1", "", 1, 0, 0), ("2", None, 0, 4, 2)]
    assert_same_rows(registry.records(), expected)
    deliveries_df = registry.deliveries().select("file_name", "row_count")
    assert_same_rows(deliveries_df, [("a", 3), ("broken", None), ("renamed", 3)])
