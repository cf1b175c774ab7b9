"""Tests for reading and writing delimited files, compressed dumps and workbooks."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterator
from contextlib import suppress
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import (
    StyledCell,
    make_dataframe,
    pack_table,
    tsv,
    workbook,
    read_output_rows,
)
from tests.compare import assert_same_rows, collect_rows
from varitide.sources import delimited, unpacking
from varitide.sources.delimited import (
    read_delimited,
    rename_to_file_headers,
    write_delimited,
)
from varitide.sources.dumps import load_dump_files, scan_dumps
from varitide.sources.sheets import CORRUPT_WORKBOOK_ERRORS, SheetLayout, read_sheet
from varitide.sources.tables import write_table

NOTES = [
    "a\tb",
    'say "no"',
    '"',
    '""',
    '"quoted"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\nend",
    " edge ",
    "\n",
    " ",
    "a,b",
    "#hash",
    "повтор 🧪",
    "nul\0",
]
TABLE = tsv(
    ["Sequence length", "Accession ID", "Extra"], [29800, "A", "x"], ["NA", "B", "null"]
)
FILE_FORMATS = (
    "tar",
    "tar.gz",
    "tar.xz",
    "tsv.tar.bz2",
    "tar.zst",
    "tsv",
    "csv",
    "tsv.gz",
    "tsv.bz2",
    "tsv.xz",
    "tsv.zip",
    "tsv.zst",
    "tsv.copy",
)


def dumps(spark, files: dict[str, bytes]):
    rows = [
        {"file_id": file_id, "file_name": name, "file_bytes": content}
        for file_id, (name, content) in enumerate(files.items())
    ]
    return make_dataframe(spark, rows, "dump_files")


@pytest.mark.parametrize("compression", [None, "gz", "xz"])
def test_delimited_round_trip_preserves_values(spark, tmp_path, compression):
    typed_values = {
        "sequence_length": 2**32 - 1,
        "is_complete": False,
        "n_content": 1e-4,
    }
    rows = [
        {"accession_id": note, "sample_note": note, **typed_values} for note in NOTES
    ] + [{}]
    samples = make_dataframe(spark, rows).repartition(3)
    path = str(tmp_path / "out")
    for _ in range(2):
        write_delimited(rename_to_file_headers(samples), path, compression=compression)
    output_rows = read_output_rows(path)
    assert sorted(row["Note"] for row in output_rows) == sorted([*NOTES, ""])
    assert {row["Is complete?"] for row in output_rows} == {"False", ""}
    dump_records = (
        scan_dumps(load_dump_files(spark, path)).records().select(*samples.columns)
    )
    assert_same_rows(dump_records, collect_rows(samples))
    assert_same_rows(read_delimited(spark, path), collect_rows(samples))


@pytest.mark.parametrize("compression", [None, "gz", "xz"])
def test_empty_output_has_readable_header(spark, tmp_path, compression):
    empty_df = rename_to_file_headers(
        make_dataframe(spark, [{}]).filter("accession_id = 'A'")
    )
    write_delimited(empty_df, str(tmp_path), compression=compression)
    (file,) = scan_dumps(load_dump_files(spark, str(tmp_path))).audit().collect()
    assert (file.file_status, file.rows_read, file.missing_headers) == ("ok", 0, "")


def test_multi_batch_xz_part_file_is_readable(spark, tmp_path):
    write_delimited(
        spark.range(35_000, numPartitions=1), str(tmp_path), compression="xz"
    )
    assert [int(row["id"]) for row in read_output_rows(tmp_path)] == list(range(35_000))


def test_xz_success_marker_is_written_only_after_parts_are_renamed(
    spark, tmp_path, monkeypatch
):
    write_delimited(spark.range(3), str(tmp_path), compression="xz")
    assert (tmp_path / "_SUCCESS").exists()
    monkeypatch.setattr(
        delimited, "change_part_suffix", mock.Mock(side_effect=KeyboardInterrupt)
    )
    with pytest.raises(KeyboardInterrupt):
        write_delimited(spark.range(3), str(tmp_path), compression="xz")
    assert not (tmp_path / "_SUCCESS").exists()


def test_files_with_different_schemas_are_merged_by_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(TABLE)
    (tmp_path / "b.tsv.gz").write_bytes(
        pack_table("b.gz", tsv(["Accession ID", "Own lab"], ["C", True]))
    )
    samples = read_delimited(spark, str(tmp_path))
    assert samples.columns == ["sequence_length", "accession_id", "Extra", "own_lab"]
    expected = [
        (29800, "A", "x", None),
        (None, "B", None, None),
        (None, "C", None, True),
    ]
    assert_same_rows(samples, expected)
    with pytest.raises(ValueError, match="pango_lineage"):
        read_delimited(spark, str(tmp_path), ["pango_lineage"])


@pytest.mark.parametrize(
    "flaw, reason",
    [
        (b"long\tC\n", "Sequence length can't be read from: long"),
        (b"-5\tC\n", "Sequence length is outside"),
        (b"1\tC\tx\textra\n", "more cells than the header"),
        (b'1\t"C\n2\tD\n', "never closed"),
        (b'1\t"C"D\n', "after its closing quote"),
    ],
)
def test_malformed_row_fails_read_and_is_reported_by_scan(
    spark, tmp_path, flaw, reason
):
    (tmp_path / "a.tsv").write_bytes(TABLE + flaw)
    with pytest.raises(PySparkException, match=reason):
        read_delimited(spark, str(tmp_path), ["accession_id"]).filter(
            "accession_id = 'A'"
        ).count()
    assert (
        reason
        in scan_dumps(load_dump_files(spark, str(tmp_path))).rejected().first().problem
    )


def test_every_input_file_gets_a_status(spark, tmp_path):
    (tmp_path / "late").mkdir()
    valid_names = ["ok+%20.tsv", "_late.tsv", ".hidden.tsv", "late/nested.tsv"]
    for name in [*valid_names, "zero.tsv.gz", "_SUCCESS"]:
        (tmp_path / name).write_bytes(TABLE if name in valid_names else b"")
    files = scan_dumps(load_dump_files(spark, str(tmp_path))).files
    expected = [(name.removeprefix("late/"), "ok", 2) for name in valid_names]
    expected.append(("zero.tsv.gz", "unreadable", None))
    assert_same_rows(files.select("file_name", "file_status", "rows_read"), expected)


@pytest.mark.parametrize(
    "piece_bytes", [30, 2**20], ids=["opened by path", "loaded into rows"]
)
def test_all_file_formats_yield_same_records(spark, tmp_path, piece_bytes):
    for file_format in FILE_FORMATS:
        (tmp_path / f"dump 1.{file_format}").write_bytes(
            pack_table(f"a.{file_format}", TABLE)
        )
    scan = scan_dumps(load_dump_files(spark, str(tmp_path), piece_bytes))
    records = scan.records().select(
        "accession_id", "sequence_length", "other_columns.Extra"
    )
    assert_same_rows(
        records, [("A", 29800, "x"), ("B", None, None)] * len(FILE_FORMATS)
    )
    assert scan.other_headers() == ["Extra"]


def read_cells_in_chunks(table: bytes, split_bytes: int) -> list[tuple] | None:
    """Read a table in splits and return (note, host, virus name) rows, or None if rejected."""
    file = {"file_id": 1, "file_name": "a.tsv", "file_bytes": table}
    probes = [
        unpacking.probe_quoting(file, start, start + split_bytes, "\t")
        for start in range(0, len(table), split_bytes)
    ]
    splits = unpacking.compute_split_ranges(probes, len(table))
    batch = pa.RecordBatch.from_pylist([{**file, "piece": split} for split in splits])
    rows = pa.Table.from_batches(
        unpacking.unpack_files(unpacking.DumpLayout(), [batch])
    )
    records = rows.filter(rows["file_status"].is_null())
    cells = collect_rows(records.select(["sample_note", "host_species", "virus_name"]))
    return None if rows["problem"].drop_null() else cells


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 23, 100, 10_000])
def test_uncompressed_dump_splits_yield_each_record_once(piece_bytes):
    rows = [
        (note, "h", str(n))
        for n, note in enumerate([*NOTES, "pasted:\nx\ty\tz\nend"] * 2)
    ]
    table = b'\xef\xbb\xbf\r\n\n"Note"\tHost\tVirus name\n' + tsv(
        [], *rows, line_end="\r\n"
    )
    table += b'5" tall\n\nno\tline\tend'
    expected = [*rows, ('5" tall', None, None), ("no", "line", "end")]
    assert read_cells_in_chunks(table, piece_bytes) == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(['"', '""', '\t"', '"\n', "\t", "\n", "\r\n", "a", "é"])
    ).map("".join),
    st.integers(1, 60),
    st.integers(1, 60),
)
def test_parsing_matches_stdlib_csv_reader(body, split_bytes, block_bytes):
    try:
        reader = csv.reader(
            io.StringIO(body, newline="\n"), delimiter="\t", strict=True
        )
        expected = [(*cells, *[None] * (3 - len(cells))) for cells in reader if cells]
        expected = expected if all(len(cells) == 3 for cells in expected) else None
    except csv.Error:
        expected = None
    with mock.patch.object(unpacking, "BLOCK_BYTES", block_bytes):
        assert (
            read_cells_in_chunks(
                f"Note\tHost\tVirus name\n{body}".encode(), split_bytes
            )
            == expected
        )


def test_split_dump_is_accepted_or_rejected_atomically(spark, tmp_path):
    table = TABLE + tsv([1, "C", "pasted:\n3\ty\tz\nend"], [2, "D", ""]) * 500
    (tmp_path / "good.tsv").write_bytes(table)
    (tmp_path / "bad.tsv").write_bytes(table + b"many")
    files = load_dump_files(spark, str(tmp_path), piece_bytes=2000)
    assert files.select(spark_partition_id()).distinct().count() > 8
    scan = scan_dumps(files)
    statuses = scan.files.select("file_name", "file_status", "rows_read")
    assert_same_rows(
        statuses, [("good.tsv", "ok", 1002), ("bad.tsv", "unreadable", None)]
    )
    assert scan.records().count() == 1002


def test_invalid_dump_yields_no_records_and_reports_reason(spark):
    # These files are intentionally corrupt.
    unreadable_files = {
        "length.tsv": TABLE + tsv([2**32]),
        "negative.tsv": TABLE + tsv([-1]),
        "padded.tsv": TABLE + tsv([" 1"]),
        "flag.tsv": tsv(["Is complete?"], ["yes"]),
        "fraction.tsv": tsv(["N-Content"], ["1f"]),
        "wide.tsv": TABLE + tsv([1, 2, 3, 4]),
        "open_quote.tsv": TABLE + b'1\t"C',
        "encoding.tsv": TABLE + b"1\t\xff\n",
        "empty.tsv": b"",
        "not_packed.tsv.gz": TABLE,
        "no_end.tar": pack_table("a.tar", TABLE)[:3072],
        "cut_before_member.tar": pack_table("a.tar", TABLE)[:1100],
        **{
            f"cut.{fmt}": pack_table(f"a.{fmt}", TABLE)[:-6]
            for fmt in FILE_FORMATS[1:5] + FILE_FORMATS[7:12]
        },
    }
    other_files = {
        "a.tgz": pack_table("a.tar.gz", TABLE),
        "tsv": TABLE,
        "other.tar.gz": pack_table("a.tar.gz", TABLE, member="export.tsv"),
        "good.tsv": TABLE,
    }
    scan = scan_dumps(
        dumps(spark, unreadable_files | other_files), keep=col("accession_id") == "A"
    )
    rejected = scan.rejected().collect()
    assert {file.file_name: file.file_status for file in rejected} == {
        **dict.fromkeys(unreadable_files, "unreadable"),
        **{
            "a.tgz": "bad_suffix",
            "tsv": "bad_suffix",
            "other.tar.gz": "missing_member",
        },
    }
    assert all(file.problem for file in rejected)
    assert scan.records().count() == 1


def generate_corrupted_copies(content: bytes, count: int = 3000) -> Iterator[bytes]:
    """Yield copies of `content` that are randomly truncated or have a few bytes overwritten."""
    rng = random.Random(6)
    for _ in range(count):
        corrupted = bytearray(content)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        yield (
            bytes(corrupted)
            if rng.random() < 0.8
            else content[: rng.randrange(len(content))]
        )


@pytest.mark.parametrize("packing", FILE_FORMATS)
def test_corrupt_dump_does_not_fail_task(packing):
    name = f"a.{packing}"
    files = [
        {"file_id": 0, "file_name": name, "file_bytes": content}
        for content in generate_corrupted_copies(pack_table(name, TABLE), 500)
    ]
    batches = unpacking.unpack_files(
        unpacking.DumpLayout(), [pa.RecordBatch.from_pylist(files)]
    )
    assert len(pa.Table.from_batches(batches)["file_status"].drop_null()) == len(files)


def test_corrupt_workbook_does_not_fail_task():
    for content in generate_corrupted_copies(
        workbook([["a"], ["text"], [StyledCell(1)]])
    ):
        with suppress(*CORRUPT_WORKBOOK_ERRORS):
            read_sheet(content, SheetLayout(("a",), "Data"))


def test_reads_dump_with_irregular_formatting(spark):
    table = b'\xef\xbb\xbf\r\nNote\tHost\tNote\r\n"a\r\nb"\t\tsecond\r\n\r\nshort\n'
    table += b"x" * 300_000
    records = scan_dumps(dumps(spark, {"a.tsv": table})).records()
    actual = records.select(
        "sample_note", "host_species", col("other_columns")["Note.1"]
    )
    expected = [
        ("a\r\nb", None, "second"),
        ("short", None, None),
        ("x" * 300_000, None, None),
    ]
    assert_same_rows(actual, expected)


def test_malformed_row_after_first_batch_rejects_entire_dump(spark):
    line = tsv([1, "A" * 1000])
    table = TABLE + line * (2 * unpacking.BLOCK_BYTES // 1000)
    files = {
        "good.tsv.gz": pack_table("a.gz", table),
        "bad.tsv.gz": pack_table("a.gz", table + b"many"),
    }
    counts = scan_dumps(dumps(spark, files)).records().groupBy("file_id").count()
    assert collect_rows(counts) == [(0, table.count(b"\n") - 1)]


@pytest.mark.parametrize("shared", [True, False])
def test_sheet_cells_are_read_as_strings(shared):
    cells = {
        " a<b ": " a<b ",
        "line_x000D_end": "line\rend",
        44927.0: "44927",
        0.5: "0.5",
        12345678901234567890: "12345678901234567890",
        True: "True",
        StyledCell(44624.99): "2022-03-04",
        StyledCell(17, style=2): "1900-01-16",
        StyledCell(17, style=3): "17",
        StyledCell(25004001): "25004001",
    }
    content = workbook([["value"], *[[cell] for cell in cells]], shared=shared)
    rows = read_sheet(content, SheetLayout(("value",), "Data"))
    assert [text for _, (text,) in rows] == list(cells.values())


def test_sheet_layout_options():
    rows = [
        ["title"],
        [],
        ["b", "unused", "a"],
        [StyledCell(1), None, 2],
        [],
        [None, "x"],
        [5, 6, 7],
    ]
    content = workbook(rows, in_1904=True)
    layout = SheetLayout(("a", "b"), sheet_name=1, skiprows=1, header=1, nrows=2)
    assert read_sheet(content, layout) == [(4, ["2", "1904-01-02"]), (6, ["", ""])]
    with pytest.raises(ValueError, match="row 1 lacks"):
        read_sheet(content, SheetLayout(("a",), "Data"))
    with pytest.raises(ValueError, match="no sheet 'Other'"):
        read_sheet(content, SheetLayout(("a",), "Other"))


def test_writers_preserve_data_derived_column_names(spark, tmp_path):
    labels = ["BA.2", "ba.2", "B.1.617.2 + AY.*", "`"]
    matrix = spark.createDataFrame([(1, 2, 3, 4)]).toDF(*labels)
    write_table(matrix, str(tmp_path / "table"))
    write_delimited(matrix, str(tmp_path / "text"))
    assert pq.read_table(tmp_path / "table").column_names == labels
    assert read_output_rows(tmp_path / "text") == [dict(zip(labels, "1234"))]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="refusing to write .* over .*notes.txt"):
            write_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"
