"""Builders for small test inputs. All samples, people and files in the tests are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import tarfile
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from varitide.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; omitted columns are null."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "sample_metadata"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_table_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never sees a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = data_dir / "arriving"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def timestamp_at_hour(hour_offset: int) -> datetime:
    return datetime(2023, 5, 1, tzinfo=timezone.utc) + timedelta(hours=hour_offset)


def update(
    update_id: int,
    hour_offset: int,
    accession: str | None,
    lineage: str | None,
    **overrides,
) -> dict:
    """Build an update that assigns a lineage; the lineage "withdrawn" marks a withdrawal."""
    return {
        "update_id": update_id,
        "issued_at": timestamp_at_hour(hour_offset),
        "is_withdrawn": lineage == "withdrawn",
        "accession_id": accession,
        "pango_lineage": lineage,
        **overrides,
    }


_EXAMPLE_SAMPLES = """
E1|Russia/SPE-OWN-1|Russia|2021-01-03|AY.122|VOC Delta GK|Spike_D614G,Spike_L452R,N_R203M
E2|Russia/SPE-OWN-2|Russia|2022-01-10|BA.1|VOC Omicron|Spike_D614G,Spike_H69del,Spike_ins214EPE
E3|Russia/SPE-LAB-3|Russia|2022-01-11|BA.1.1.2|VOC Omicron|Spike_D614G,Spike_H69del
E4|Russia/SPE-LAB-4|Russia|2022-01|B.1.617.2|Former VOC Delta|Spike_D614G,NS8_Q27stop
E5|Russia/MOW-OWN-5|Russia / Moscow|2022-02-01|BA.10|-|
E6|Russia/CR-LAB-6|Crimea|2022-02-30|BA.1.1|VOC Omicron|-
E7|Russia/Omsk-LAB-7|Russia / Omsk|2022|Unassigned|-|Spike_D614G
E8|Germany/BY-LAB-8|Germany / Bavaria|2022-02-02|-|-|N_R203K
"""


def make_example_samples() -> list[dict]:
    """Return a sample dataset small enough to verify every analysis by hand."""
    templates = {
        "accession_id": "{}",
        "virus_name": "hCoV-19/{}/2022",
        "location_path": "Europe / {}",
        "collection_date": "{}",
        "pango_lineage": "{}",
        "variant_name": "{}",
        "aa_substitutions": "({})",
    }
    return [
        {
            name: None if cell == "-" else template.format(cell)
            for (name, template), cell in zip(templates.items(), line.split("|"))
        }
        for line in _EXAMPLE_SAMPLES.strip().splitlines()
    ]


def tsv(*rows: Sequence, line_end: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode()


def pack_table(
    file_name: str, table_bytes: bytes, member: str = "metadata.tsv"
) -> bytes:
    """Archive and compress a table by file extension; tar archives get extra members around it."""
    buffer = io.BytesIO()
    if ".tar" in file_name:
        with tarfile.open(fileobj=buffer, mode="w") as archive:
            for member_name, data in (
                ("readme.txt", b"hi"),
                (member, table_bytes),
                ("more.tsv", b"x"),
            ):
                entry = tarfile.TarInfo(member_name)
                entry.size = len(data)
                archive.addfile(entry, io.BytesIO(data))
    elif file_name.endswith(".zip"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(member, table_bytes)
    data = buffer.getvalue() or table_bytes
    if file_name.endswith(".zst"):
        return pa.compress(data, "zstd", asbytes=True)
    codec = {"gz": gzip, "bz2": bz2, "xz": lzma}.get(file_name.rpartition(".")[2])
    return codec.compress(data) if codec else data


def read_output_rows(
    output_dir: str | Path, delimiter: str = "\t"
) -> list[dict[str, str]]:
    """Read the records from a directory of delimited part files without using Spark."""
    rows = []
    for part in sorted(Path(output_dir).glob("part-*")):
        opener = {".gz": gzip.open, ".xz": lzma.open}.get(part.suffix, open)
        with opener(part, "rt", encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter=delimiter)
    return rows


class StyledCell(NamedTuple):
    """A styled numeric cell: 1 is a built-in date, 2 a custom date, 3 a number with a unit."""

    number: float
    style: int = 1


def workbook(
    rows: Sequence[Sequence],
    sheet: str = "Data",
    shared: bool = True,
    in_1904: bool = False,
) -> bytes:
    """Build an .xlsx file with the rows on its second sheet; None cells are omitted."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, StyledCell):
            return f'<c r="{cell_ref}" s="{value.style}"><v>{value.number}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        runs = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        if not shared:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"A{chr(65 + index)}{row_number}", value)
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )
    relationships = {
        "worksheet": ("notes", "table"),
        "styles": ("styles",),
        "sharedStrings": ("sharedStrings",),
    }
    parts = {
        "workbook.xml": (
            f'<workbook xmlns="urn:main" xmlns:r="urn:links"><workbookPr date1904="{in_1904:d}"/>'
            f'<sheets><sheet name="Notes" r:id="notes"/><sheet name="{sheet}" r:id="table"/>'
            "</sheets></workbook>"
        ),
        "_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="{part}" Type="urn:/{rel_type}" Target="{part}.xml"/>'
                for rel_type, part_names in relationships.items()
                for part in part_names
            )
        ),
        "styles.xml": (
            r'<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd\.mm\.yyyy"/>'
            '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
        "sharedStrings.xml": f"<sst>{''.join(shared_strings)}</sst>",
        "notes.xml": "<worksheet><sheetData/></worksheet>",
        "table.xml": f'<worksheet xmlns="urn:main"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
