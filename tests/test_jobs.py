"""Tests for batch job outputs, reports and rerun behaviour.

All personal data and corrupt files in these tests are synthetic.
"""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    StyledCell,
    make_arrow_table,
    make_example_samples,
    make_dataframe,
    pack_table,
    tsv,
    workbook,
    read_output_rows,
)
from tests.compare import assert_same_rows
from varitide.jobs import surveillance
from varitide.jobs.extract import ExtractOptions, extract_files, extract_table
from varitide.jobs.quarantine import quarantine_failures
from varitide.jobs.registry import MergedRegistry, export_sheets, export_workbook_files
from varitide.jobs.staging import MonthPartitionedTable
from varitide.jobs.submission import build_package
from varitide.registry_scheme import STANDARD_SCHEME, RegistryScheme
from varitide.schema import DERIVED_FIELDS, SAMPLE_FIELDS
from varitide.sources.delimited import read_delimited
from varitide.sources.fasta import load_fasta_files

SCHEME_YAML = """
columns: [source_id, sample_id, full_name, address, birth, sampled_on, result]
fix-dates: [birth, sampled_on]
tables:
  ward:
    read: {sheet_name: Data, usecols: [No., Last, First, City, Street, Born, Taken]}
    concat: {full_name: [Last, First], address: [City, Street]}
    rename: {No.: sample_id, Born: birth, Taken: sampled_on}
"""


@pytest.fixture(scope="module")
def samples(spark):
    return make_dataframe(spark, make_example_samples())


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_extract_from_dumps_keeps_unknown_columns_and_reports_rejections(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    content = tsv(
        ["Location", "Passage", "ISO"], ["Crimea", "cell", "stale"], ["Peru", "egg", ""]
    )
    (input_dir / "a.tar.xz").write_bytes(pack_table("a.tar.xz", content))
    (input_dir / "b.tsv").write_bytes(tsv(["passage", "Location"], ["none", "Russia"]))
    (input_dir / "c.txt").write_bytes(content)
    options = ExtractOptions(["Russia", "Crim.a"], enriched=True, compression="xz")
    extract = extract_files(spark, str(input_dir), str(tmp_path), options)

    assert extract.path == f"{tmp_path}/metadata-{date.today()}.tsv.xz"
    assert (extract.rows_read, extract.rows_kept) == (3, 2)
    rows = read_output_rows(extract.path)
    sample_headers, derived_headers = (
        [field.header for field in fields] for fields in (SAMPLE_FIELDS, DERIVED_FIELDS)
    )
    assert list(rows[0]) == [*sample_headers, "Passage", "passage", *derived_headers]
    actual = sorted((row["ISO"], row["Passage"], row["passage"]) for row in rows)
    assert actual == [("", "", "none"), ("Crimea", "cell", "")]
    (rejected,) = pq.read_table(f"{extract.path}.rejected").to_pylist()
    assert (rejected["file_name"], rejected["file_status"]) == ("c.txt", "bad_suffix")


def test_extract_overwrites_output_but_never_input(spark, samples, tmp_path):
    folder = str(tmp_path / "my extracts")
    extract_table(samples, folder, ExtractOptions(name="x"))
    options = ExtractOptions(lineages=["BA.*"], name="x")
    extract = extract_table(samples, folder, options)
    assert (extract.rows_read, extract.rows_kept) == (8, 4)
    with pytest.raises(ValueError, match="refusing to write"):
        extract_files(spark, extract.path, folder, options)
    with pytest.raises(ValueError, match="refusing to write"):
        extract_table(read_delimited(spark, extract.path), f"{folder}/.", options)
    assert len(read_output_rows(extract.path)) == 4


def test_extract_counts_rows_when_column_names_differ_only_in_case(spark, tmp_path):
    df = spark.range(3).selectExpr("id AS Passage", "id AS passage")
    assert extract_table(df, str(tmp_path), ExtractOptions()).rows_kept == 3


def test_workbooks_are_cleaned_using_yaml_scheme(spark, tmp_path):
    rows = [
        ["No.", "Last", "First", "City", "Street", "Born", "Taken"],
        [1, " Doe ", "A\tB", "North\xa0Town", None, StyledCell(1985), 44927],
        [2, None, None, "X", "Main  St", StyledCell(65), StyledCell(44624.4375)],
    ]
    (tmp_path / "a.xlsx").write_bytes(workbook(rows))
    (tmp_path / "b.xlsx").write_bytes(b"made up, and no workbook")
    (tmp_path / "scheme.yml").write_text(SCHEME_YAML)
    scheme = RegistryScheme.from_file(tmp_path / "scheme.yml")
    export_workbook_files(spark, "ward", f"{tmp_path}/*.xlsx", str(tmp_path), scheme)
    assert [list(row.values()) for row in read_output_rows(tmp_path / "ward.tsv")] == [
        ["ward", "1", "Doe A B", "North Town", "1985", "2023-01-01", ""],
        ["ward", "2", "", "X Main St", "65", "2022-03-04", ""],
    ]
    (rejected,) = pq.read_table(tmp_path / "ward.rejected").to_pylist()
    assert rejected["file_name"] == "b.xlsx" and "zip" in rejected["problem"]


def test_scheme_mismatch_fails_before_writing(spark, tmp_path):
    sheets = {
        "gz": make_dataframe(spark, [{}], "registry_gz"),
        "pcr_21-22": make_dataframe(spark, [{}], "registry_pcr_2122").drop("patient"),
    }
    with pytest.raises(
        ValueError, match=r"pcr_21-22 needs the missing column\(s\) \['patient'\]"
    ):
        export_sheets(sheets, str(tmp_path))
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="unknown read option"):
        RegistryScheme.from_mapping(
            {"columns": [], "tables": {"a": {"read": {"engine": "x"}}}}
        )


def test_registry_merge_is_order_independent_and_idempotent(spark, tmp_path):
    records_by_source = {
        "gz": [
            ("1", "Old Name", "2021-01-01"),
            ("2", "", "2021-01-02"),
            ("б/н", "Nobody", ""),
        ],
        "pcr_22-23": [("1", "Early", "2022-10-01"), ("1", "Late", "2022-11-01")],
    }

    def load_source(
        registry: MergedRegistry, source: str, records: list[tuple]
    ) -> None:
        rows = [
            (source, sample_id, name, "", "", day, "")
            for sample_id, name, day in records
        ]
        registry.load(
            source, spark.createDataFrame(rows, list(STANDARD_SCHEME.columns))
        )

    for load_order in (["gz", "pcr_22-23"], ["pcr_22-23", "gz", "pcr_22-23"]):
        registry = MergedRegistry(spark, str(tmp_path / str(len(load_order))))
        for source in load_order:
            load_source(registry, source, records_by_source[source])
        expected = [
            ("1", "pcr_22-23", "Late", "", "", "2022-11-01", "", 3, 2, True),
            ("2", "gz", "", "", "", "2021-01-02", "", 1, 1, False),
        ]
        assert_same_rows(registry.records(), expected)
    assert pq.read_table(tmp_path / "3/unnumbered/gz")["sample_id"].to_pylist() == [
        "б/н"
    ]
    load_source(registry, "gz", records_by_source["gz"][2:])
    assert_same_rows(registry.records(), [(*expected[0][:7], 2, 1, True)])


def test_only_ready_records_are_packaged(spark, tmp_path):
    (tmp_path / "plate.fasta").write_text(
        ">one|2022\nAC\ngt\n>two\nNN\n>none\nA\n>one\n"
    )
    rows = [
        {
            "virus_name": "one",
            "accession_id": "A",
            "submission_date": "1",
            "host_species": "old",
        },
        {
            "virus_name": "one",
            "accession_id": "A",
            "submission_date": "2",
            "host_species": "new",
        },
        {"virus_name": "two", "accession_id": "B"},
        {"virus_name": "two", "accession_id": "C"},
        {"virus_name": "none"},
    ]
    files = load_fasta_files(spark, str(tmp_path / "plate.fasta"))
    build_package(files, make_dataframe(spark, rows), str(tmp_path))
    (record,) = (
        json.loads(part.read_text()) for part in list_part_files(tmp_path / "package")
    )
    assert (record["accession_id"], record["sequence"]) == ("A", "ACgt")
    assert record["metadata"]["host_species"] == "new"
    held_back = pq.read_table(tmp_path / "held_back").select(
        ["record_no", "package_status"]
    )
    assert_same_rows(held_back, [(2, "ambiguous"), (3, "no_metadata"), (4, "empty")])


def test_every_sample_is_either_clean_or_quarantined(spark, tmp_path):
    quarantine_failures(
        make_dataframe(spark, make_example_samples() + make_example_samples()[:1]),
        str(tmp_path),
    )
    clean = pq.read_table(tmp_path / "outcome=clean")
    assert sorted(clean["accession_id"].to_pylist()) == ["E2", "E3", "E5"]
    quarantined = pq.read_table(tmp_path / "outcome=quarantine").select(
        ["accession_id", "failed_rules"]
    )
    expected = [
        *[("E1", ["repeated_accession"])] * 2,
        ("E4", ["no_full_date"]),
        ("E6", ["no_full_date"]),
        ("E7", ["no_full_date", "no_region"]),
        ("E8", ["no_lineage"]),
    ]
    assert_same_rows(quarantined, expected)


def test_reload_overwrites_only_target_month_partition(spark, samples, tmp_path):
    table = MonthPartitionedTable(spark, str(tmp_path))
    table.load(samples)
    other_files = list_part_files(tmp_path) - list_part_files(
        tmp_path / "collection_month=2022-02"
    )
    table.reload(samples.filter("accession_id IN ('E2', 'E5')"), "2022-02")
    assert other_files < list_part_files(tmp_path)
    assert [row.accession_id for row in table.read("2022-02").collect()] == ["E5"]
    table.reload(samples.filter("accession_id = 'E2'"), "2022-02")
    counts = table.summary().select("collection_month", "row_count")
    assert_same_rows(counts, [("2021-01", 1), ("2022-01", 3), (None, 1)])


RUN_SETTINGS = surveillance.RunSettings(["BA.1*"], ["BA.1*"])


def run_on_table(spark, folder: Path):
    samples = spark.read.parquet(str(folder / "dump.parquet"))
    return surveillance.run_surveillance(samples, str(folder / "run"), RUN_SETTINGS)


def run_on_archive(spark, folder: Path):
    dump_path = str(folder / "dump.tar.xz")
    return surveillance.run_on_dumps(
        spark, dump_path, str(folder / "run"), RUN_SETTINGS
    )


def write_dump(folder: Path, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table("sample_metadata", rows), folder / "dump.parquet")
    lines = [[row.get(field.name) for field in SAMPLE_FIELDS] for row in rows]
    table = tsv([field.header for field in SAMPLE_FIELDS], *lines)
    (folder / "dump.tar.xz").write_bytes(pack_table("dump.tar.xz", table))


@pytest.mark.parametrize("run", [run_on_table, run_on_archive])
def test_interrupted_run_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch, run
):
    def interrupt_stage(*_):
        partial_output_dir.mkdir()
        (partial_output_dir / "part-0").write_text("made up: half a file")
        raise KeyboardInterrupt

    partial_output_dir = tmp_path / "run/substitution_profile"
    write_dump(tmp_path, make_example_samples())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(surveillance, "profile", interrupt_stage)
        run(spark, tmp_path)
    completed_files = list_part_files(tmp_path) - list_part_files(partial_output_dir)

    expected = [
        ("enrich_samples", 8, 5),
        ("region_proportion", 3, 3),
        ("lineage_composition", 7, 8),
        ("substitution_profile", 3, 5),
        ("substitution_timeline", 2, 3),
    ]
    assert_same_rows(run(spark, tmp_path), expected)
    assert completed_files < list_part_files(tmp_path)
    write_dump(tmp_path, make_example_samples() * 2)
    assert run(spark, tmp_path).first().row_count == 16


def test_run_recomputes_for_different_rows_from_same_files(spark, samples, tmp_path):
    def run_and_count_rows(df) -> int:
        return surveillance.run_surveillance(
            df, f"{tmp_path}/run", RUN_SETTINGS
        ).first()[1]

    with pytest.raises(ValueError, match="variant_name"):
        run_and_count_rows(samples.drop("variant_name"))
    assert not list(tmp_path.iterdir())
    write_dump(tmp_path, make_example_samples())
    table = spark.read.parquet(str(tmp_path / "dump.parquet"))
    subsets = [table.filter("accession_id < 'E3'"), table.filter("accession_id < 'E4'")]
    assert list(map(run_and_count_rows, [*subsets, samples, samples.limit(0)])) == [
        2,
        3,
        8,
        0,
    ]
