"""Edge-case data for every table: nulls, duplicates, near matches, ties and hot keys.

All data is synthetic, and the corrupt files are intentional. The first value of each pool is
picked outright a third of the time, so every column has a hot key.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

from tests.builders import (
    StyledCell,
    append_table_file,
    timestamp_at_hour,
    pack_table,
    tsv,
    workbook,
)
from varitide.registry_scheme import STANDARD_SCHEME
from varitide.schema import SAMPLE_FIELDS

DATES = [
    "2022-02-01",
    "2022-01-10",
    "2022-01-02",
    "2021-01-03",
    "2020-12-31",
    "2021-12-27",
    "2022-05-31",
    "2022-06-01",
    "2022-09-01",
    "2022-10-01",
    "2022-12-30",
    "2023-01-15",
    "2023-01-16",
    "2023-03-31",
    "2022-02-30",
    "2021-13-01",
    "2022-03",
    "2022-09",
    "2022",
    "2022-1-5",
    "2022-01-10 ",
    "2022-01-10\n",
    "2022-01-10T10:00",
    "on 2022-02-03",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "٢٠٢٢-٠١-١٠",
    "",
    None,
]
LINEAGES = [
    "BA.5.2",
    "BA.1",
    "BA.1.1",
    "BA.1.2",
    "BA.10",
    "BA.2",
    "BA.5",
    "BQ.1",
    "BQ.1.1",
    "XBB",
    "XBB.1",
    "AY.4",
    "AY",
    "AY.",
    "B.1.617.2",
    "ba.2",
    "BA.1 ",
    "BA.1\n",
    "BAx1",
    "LOOP.1",
    "IN.2",
    "BA.[2",
    "C9.1",
    "Unassigned",
    "Другое",
    "NA",
    ".",
    "",
    None,
]
SUBSTITUTIONS = [
    "Spike_D614G",
    "Spike_D614G",
    "Spike_H69del",
    "Spike_E0614G",
    "Spike_D614A",
    "N_R203K",
    "NS8_Q27stop",
    "Spike_ins214EPE",
    "preSpike_D614G",
    "spike_D614G",
    " Spike_N501Y",
    "Spike_77",
    "Spike_A99999999999B",
    "NS8_Q18*",
    "X_NS7a_A1B",
    "N_A1BSpike_K0N",
    "E_T000I",
]
SAMPLE_POOLS = {
    "accession_id": [
        "HOT",
        *(f"A{number}" for number in range(400)),
        "a1",
        "A1 ",
        "",
        None,
        None,
    ],
    "virus_name": [
        "hCoV-19/Russia/SPE-OWN-1/2022",
        "hCoV-19/Russia/MOW-OWN-2/2022",
        "x/Russia/M-OWN-03/",
        "Russia/ABCD-LAB-4/",
        "Russia/spe-LAB-5/",
        "Russia/Omsk-x Russia/OM-LAB-6/",
        *["hCoV-19/Peru/LI-LAB-7/2022", "hCoV-19/Russia/SPE-LAB-8/2022"] * 4,
        "-OWN-9",
        "",
        None,
    ],
    "location_path": [
        "Europe / Russia / North",
        "Europe/Russia",
        "Europe / Russia / North / Town",
        "Asia/ Peru ",
        "Europe / Crimea",
        "Asia / Perú / ",
        "Europe //Russia",
        "/ Russia",
        "Asia /\tPeru",
        "",
        None,
    ],
    "collection_date": DATES,
    "pango_lineage": LINEAGES,
    "variant_name": [
        "VOC Omicron x",
        " VOC",
        "Вариант неясен",
        "VOC-Delta y",
        "One",
        "a  b",
        None,
    ],
    "sequence_length": [8, 4, 0, -1, 2**32 - 1, 2**32, 29800, None],
    "is_reference": [None, True, False],
    "is_complete": [True, False, None],
    "is_high_coverage": [True, False, None],
    "is_low_coverage": [None, True, False],
    "n_content": [0.0, 0.0001, 0.25, 1.0, 38.5, -0.5, float("nan"), float("inf"), None],
    "gc_content": [0.38, 38.0, None],
    "submission_date": ["2022-02-27", "2022-02-28", *DATES],
    "host_species": ["Human", "N/A", None],
    "patient_age": ["41", "7 months", "#1", None],
    "sample_note": [
        None,
        "a\tb",
        'say "no"',
        "back\\",
        "two\nlines",
        " edge ",
        "再検査 🧪",
        '"',
        ",",
    ],
}
SHEET_POOLS = {
    "number": ["1", "2", " 2\t", "03", "3", "9", "б/н", "1a", "", None],
    "name": [
        "Иванов",
        " Иванов ",
        "ИВАНОВ",
        "Петров",
        "Без имени",
        "a|b",
        "\x1c",
        None,
    ],
    "given": ["Иван", "Ивн", "Пётр\n", None],
    "place": [
        "Град ул. Новая, 1",
        "Град ул.  Новая, 1",
        "Град",
        "Село ул. Старая, 2",
        " ",
        None,
    ],
    "date": [
        "2022-03-04",
        "44624",
        "+044624",
        "1900-03-05",
        "1905-06-07",
        "1985",
        "1985-06-07",
        "17",
        "121",
        "5000",
        "5001",
        "49999",
        "50000",
        "44927.0",
        "-44927",
        "1900-02-29",
        "04.03.2022",
        "9" * 30,
        " 44624　",
        "",
        None,
    ],
    "outcome": ["positive", "POSITIVE ", "negative", "poſitive", "True", None],
    "moment": [
        datetime(2022, 10, 3, 23, 59),
        datetime(1900, 2, 1),
        datetime(2023, 1, 1),
        None,
    ],
    "flag": [True, False, None],
}
SHEETS = {
    "registry_gz": ("gz", "number name given place place date date"),
    "registry_pcr_2122": ("pcr_21-22", "number name place date date outcome"),
    "registry_pcr_2223": (
        "pcr_22-23",
        "number name given given place date moment flag",
    ),
}
ALIASES = {
    "AY": "B.1.617.2",
    "BA": "B.1.1.529",
    "BQ": "BA.5.3",
    "B": None,
    "XBB": None,
    "LOOP": "POOL.1",
    "POOL": "LOOP.2",
    "IN": "LOOP",
    "BA.1": "unused",
    "": "EMPTY",
    **{f"C{number}": f"C{number - 1}.{number}" for number in range(1, 10)},
}
WATCHLIST = [
    ("one", "BA.1"),
    ("one", "BA.1*"),
    ("one", "BA.1*"),
    ("sets", "BA.[!1]*"),
    ("sets", "AY.[1-9]"),
    ("all", "*"),
    ("dots", "*.*.*"),
    ("single", "?"),
    ("typo", "BA.[2"),
    ("typo", "BA.(1|2)"),
    ("empty", ""),
    ("awaited", "QQQ.7*"),
    ("long", "B.1.617.?"),
    ("draft", None),
    (None, "BA.2"),
]
FASTA_TEXTS = [
    ">hCoV-19/Russia/SPE-OWN-1/2022|2022-01-01\nACGT\nacgn\n>only\r\nNN NN\r\n\r\n>only",
    "stray text > here\n>\t control \x0b|a|b\nRYé\n>\nAC>GT\n> only\nGGCC\n",
    "no record at all",
    "",
]


def write_edge_case_tables(data_dir: Path, seed: int = 11) -> None:
    rng = random.Random(seed)

    def pick_skewed(pool: list):
        return pool[0] if rng.random() < 1 / 3 else rng.choice(pool)

    def make_sample() -> dict:
        row = {name: pick_skewed(pool) for name, pool in SAMPLE_POOLS.items()}
        substitutions = ",".join(
            pick_skewed(SUBSTITUTIONS) for _ in range(rng.randrange(6))
        )
        return {
            **row,
            "aa_substitutions": pick_skewed(
                [f"({substitutions})"] * 8 + [substitutions, None]
            ),
        }

    samples = [make_sample() for _ in range(600)]
    samples += [
        *samples[:30],
        {},
        {"accession_id": "X", "virus_name": "only", "sequence_length": 4},
    ]
    append_table_file(data_dir, "sample_metadata", samples[:300])
    append_table_file(data_dir, "sample_metadata", samples[300:])

    updates = [
        {
            **make_sample(),
            "update_id": update_id,
            "issued_at": timestamp_at_hour(rng.randrange(20)),
        }
        | {"is_withdrawn": rng.random() < 0.2}
        for update_id in range(200)
    ]
    append_table_file(data_dir, "sample_updates", updates)
    append_table_file(data_dir, "sample_updates", updates[:40])

    workbooks = []
    for table_name, (source_id, pool_names) in SHEETS.items():
        layout = STANDARD_SCHEME.source(source_id).read
        rows = [
            [pick_skewed(SHEET_POOLS[name]) for name in pool_names.split()]
            for _ in range(120)
        ]
        append_table_file(
            data_dir,
            table_name,
            [dict(zip(layout.usecols, row)) for row in rows + rows[:9]] + [{}],
        )
        cells = [[_as_cell(value) for value in row] for row in rows]
        sheet = [["title"]] * len(layout.skipped_rows()) + [
            layout.usecols,
            *cells,
            [None],
        ]
        workbooks += [
            (source_id, workbook(sheet)),
            (
                source_id,
                workbook([row[::-1] for row in sheet], shared=False, in_1904=True),
            ),
            (source_id, workbook(sheet, sheet="Other")),
            (source_id, workbook([row[1:] for row in sheet])),
            (source_id, workbook(sheet)[:500]),
            (None, workbook(sheet)),
        ]
    append_table_file(
        data_dir,
        "registry_workbooks",
        [
            {
                "workbook_id": i,
                "source_id": source,
                "file_name": "a.xlsx",
                "file_bytes": data,
            }
            for i, (source, data) in enumerate(workbooks)
        ],
    )
    append_table_file(data_dir, "dump_files", _build_dump_files(samples))
    append_table_file(
        data_dir,
        "fasta_files",
        [
            {"fasta_id": i, "file_name": "a", "fasta_text": t}
            for i, t in enumerate(FASTA_TEXTS)
        ],
    )
    append_table_file(
        data_dir,
        "lineage_aliases",
        [{"alias_name": a, "stands_for": b} for a, b in ALIASES.items()],
    )
    append_table_file(
        data_dir,
        "lineage_watchlist",
        [
            {"watch_id": i, "watch_label": label, "lineage_glob": glob}
            for i, (label, glob) in enumerate(WATCHLIST)
        ],
    )


def _as_cell(value):
    if isinstance(value, datetime):
        return StyledCell((value - datetime(1899, 12, 30)).total_seconds() / 86400, 2)
    return {"44624": 44624, "17": StyledCell(17), "\x1c": None}.get(value, value)


def _build_dump_files(samples: list[dict]) -> list[dict]:
    valid_samples = [
        row for row in samples if row.get("sequence_length") not in (-1, 2**32)
    ]
    lines = [[field.header for field in SAMPLE_FIELDS]]
    lines += [
        [row.get(field.name) for field in SAMPLE_FIELDS] for row in valid_samples[:150]
    ]
    base_tsv = tsv(*lines)
    schema_drift_tsv = tsv(
        *[[*line[:2:-1], "Extra"] for line in lines], [], ["short"], line_end="\r\n"
    )
    files = [
        (name, pack_table(name, base_tsv))
        for name in ("a.tar.xz", "a.tar.xz", "a.csv", "a.tsv.zip")
    ]
    files += [
        (name, pack_table(name, schema_drift_tsv))
        for name in ("a.tar.xz", "b.tsv.tar.bz2", "b.tsv.gz")
    ]
    files += [
        ("header.tsv", tsv(lines[0])),
        ("a.tgz", pack_table("a.tar.gz", base_tsv)),
        ("cut.tsv.xz", pack_table("a.tsv.xz", base_tsv)[:-20]),
        ("other.tar", pack_table("a.tar", base_tsv, member="export.tsv")),
        ("late_flaw.tsv", base_tsv + tsv([*lines[1][:7], "about 30 kb"])),
    ]
    return [
        {"file_id": i, "file_name": n, "file_bytes": b}
        for i, (n, b) in enumerate(files)
    ]
