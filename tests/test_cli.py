"""End-to-end CLI tests that follow an analyst's workflow from a synthetic dump to reports."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_example_samples,
    pack_table,
    tsv,
    workbook,
    read_output_rows,
)
from varitide.cli import main
from varitide.registry_scheme import STANDARD_SCHEME
from varitide.schema import SAMPLE_FIELDS

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, output_dir: Path) -> None:
    main([*command.split(), "--output-dir", str(output_dir)])


@pytest.fixture(scope="module")
def dump(tmp_path_factory) -> Path:
    rows = [
        [row.get(field.name) for field in SAMPLE_FIELDS]
        for row in make_example_samples()
    ]
    path = tmp_path_factory.mktemp("dump") / "dump.tar.xz"
    path.write_bytes(
        pack_table(path.name, tsv([field.header for field in SAMPLE_FIELDS], *rows))
    )
    return path


@pytest.fixture(scope="module")
def extract(spark, dump) -> Path:
    options = "--location Russia --location Crimea --enrich --compress gz --name x"
    run(f"extract {dump} {options}", dump.parent)
    return dump.parent / "x.tsv.gz"


def test_extract_command_filters_dump_and_existing_extract(extract, tmp_path):
    assert len(read_output_rows(extract)) == 7
    run(f"extract {extract} --lineage AY.* --name again", tmp_path)
    assert [
        row["Collection week"] for row in read_output_rows(tmp_path / "again.tsv")
    ] == ["2020-W53"]


def test_deliveries_and_columns_commands(dump, tmp_path):
    run(f"deliveries {dump} --lineage BA.1*", tmp_path)
    assert len(pq.read_table(tmp_path / "lineage_composition")) == 7
    run(f"columns {dump}", tmp_path)
    assert len(read_output_rows(tmp_path / "column_profile.tsv")) == len(SAMPLE_FIELDS)


def test_frequency_command_handles_unknown_columns_and_mixed_compression(tmp_path):
    (tmp_path / "a.tsv").write_bytes(tsv(["Orig. lab", "a`b"], ["x", 1], ["y", 1]))
    (tmp_path / "a.tsv.xz").write_bytes(
        pack_table("a.xz", tsv(["a`b", "Orig. lab"], [1, "y"]))
    )
    options = [
        "--column",
        "Orig. lab",
        "--group-by",
        "a`b",
        "--output-dir",
        str(tmp_path),
    ]
    main(["frequency", f"{tmp_path}/a.*", *options])
    rows = read_output_rows(tmp_path / "frequency.tsv")
    assert {row["Orig. lab"]: row["a`b Orig. lab Count"] for row in rows} == {
        "y": "2",
        "x": "1",
    }


def test_regional_report(extract, tmp_path):
    run(
        f"regions {extract} --lineage BA.1 --step month --clip --own-lab-only --matrix",
        tmp_path,
    )
    assert read_output_rows(tmp_path / "region_matrix.tsv") == [
        {"region_code": "MOW", "2022-01": "0", "2022-02": "0"},
        {"region_code": "SPE", "2022-01": "100", "2022-02": "0"},
    ]


def test_lineage_mix_report(extract, tmp_path):
    run(
        f"mix {extract} --step month --from 2022-01 --cutoff 0.5 --matrix --prepared",
        tmp_path,
    )
    assert list(read_output_rows(tmp_path / "share_matrix.tsv")[0])[1:] == [
        "BA.1.*",
        "Другое",
    ]
    assert len(read_output_rows(tmp_path / "rare_lineages.tsv")) == 2
    labels = [
        row["Pango lineage prepared"]
        for row in read_output_rows(tmp_path / "prepared.csv", ",")
    ]
    assert sorted(labels) == ["BA.1.*"] * 3 + ["Другое"] * 2


def test_substitution_and_frequency_reports(dump, extract, tmp_path):
    run(f"profile {dump} --lineage BA.1", tmp_path)
    profile = read_output_rows(tmp_path / "substitution_profile.tsv")
    assert [row["pos"] for row in profile] == ["69", "214", "614"]
    run(f"timeline {extract} --step day --gene N --cutoff 0.1", tmp_path)
    (row,) = read_output_rows(tmp_path / "substitution_timeline.tsv")
    assert (row["collection_date"], row["substitution"]) == ("2021-01-03", "N_R203M")
    run(f"frequency {extract} --column region_code", tmp_path)
    assert read_output_rows(tmp_path / "frequency.tsv")[0]["region_code Count"] == "4"


def test_surveillance_run_and_package(extract, tmp_path):
    run(f"run {extract} --lineage BA.1*", tmp_path)
    assert pq.read_table(tmp_path / "substitution_profile").num_rows == 3
    (tmp_path / "a.fasta").write_text(
        f">{make_example_samples()[0]['virus_name']}\nACGT\n"
    )
    run(f"package {extract} {tmp_path}/a.fasta", tmp_path)
    assert (
        "".join(part.read_text() for part in tmp_path.glob("package/part-*")).count(
            "ACGT"
        )
        == 1
    )


def test_registry_command(tmp_path):
    headers = STANDARD_SCHEME.source("gz").read.usecols
    (tmp_path / "a.xlsx").write_bytes(
        workbook([headers, [7, "Doe", "J", "X", "Y", 30, 44927]])
    )
    run(f"registry gz {tmp_path}/a.xlsx", tmp_path)
    assert [row["sampled_on"] for row in read_output_rows(tmp_path / "gz.tsv")] == [
        "2023-01-01"
    ]


def test_query_command(data_root, tmp_path):
    run(f"query validate_samples {data_root}/sf0.001", tmp_path)
    assert pq.read_table(tmp_path / "validate_samples.parquet").num_rows == 10
    assert (tmp_path / "validated/outcome=quarantine").is_dir()


def test_missing_lineage_exits_with_usage_error(extract, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"regions {extract}", tmp_path)
    assert "at least one lineage glob" in capsys.readouterr().err
