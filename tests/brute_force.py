"""Pure-Python reference checks for queries whose results can't be expressed in SQL.

Each ``check_<query>(rows, data_dir)`` recomputes the result by brute force, independently of the
library's implementation. Model checks return the model's error relative to a naive baseline.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import re
import statistics
import tarfile
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import PurePosixPath
from xml.dom import minidom

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, collect_rows, run_sql
from varitide.functions.cells import NULL_TOKENS
from varitide.plans.catalog import standing_queries
from varitide.registry_scheme import STANDARD_SETTINGS
from varitide.schema import SAMPLE_COLUMNS, SAMPLE_FIELDS

CLASSES = ("BA.1.*", "BA.5.*", "XBB.*", "BQ.1.*", "B.1.617.2 + AY.*", "Другое")
HEADERS = [field.header for field in SAMPLE_FIELDS]
SHEET_EPOCH = date(1899, 12, 30)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def first(pattern: str, text: str | None) -> str | None:
    match = re.search(pattern, text or "")
    return match[1] if match else None


def parse_iso_day(text: str | None) -> date | None:
    try:
        return date.fromisoformat(
            first(r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})\Z", text) or ""
        )
    except ValueError:
        return None


def format_iso_week(day: date | None) -> str | None:
    return day and "{:04d}-W{:02d}".format(*day.isocalendar())


def get_collection_month(row: dict) -> str | None:
    return first("([0-9]{4}-[0-9]{2})", row["collection_date"])


def get_country(row: dict) -> str | None:
    return [*(row["location_path"] or "").split("/"), ""][1].strip(" ") or None


def get_lineage_group(lineage: str | None) -> str | None:
    for family in ("BA.1", "BA.5", "XBB", "BQ.1"):
        if f"{lineage}.".startswith(f"{family}."):
            return f"{family}.*"
    is_delta = lineage == "B.1.617.2" or (lineage or "").startswith("AY.")
    return CLASSES[4] if is_delta else lineage


def class_of(row: dict) -> str | None:
    group = get_lineage_group(row["pango_lineage"])
    return (
        None
        if group in (None, "Unassigned")
        else group if group in CLASSES else CLASSES[-1]
    )


def substitutions_of(row: dict) -> frozenset[str]:
    pattern = "[A-Za-z0-9]+_[A-Za-z]+[0-9]+[A-Za-z]+"
    return frozenset(re.findall(pattern, row["aa_substitutions"] or ""))


def compute_derived_fields(row: dict) -> tuple:
    name = row["virus_name"]
    in_crimea = "Crimea" in (row["location_path"] or "")
    return (
        "Crimea" if in_crimea else first("Russia/([A-Z]{1,3})-", name),
        None if name is None else "-OWN-" in name,
        get_collection_month(row),
        format_iso_week(parse_iso_day(row["collection_date"])),
        first(r"([A-Z]+(\.[0-9]+){0,2})", row["pango_lineage"]),
        get_lineage_group(row["pango_lineage"]),
        first(r"^\w* (\w+)", row["variant_name"]),
    )


def _cast_cell(cell: str | None, kind: str):
    if cell is None or cell in NULL_TOKENS:
        return None
    if kind == "bigint" and not 0 <= int(cell) < 2**32:
        raise ValueError(cell)
    parsers = {
        "string": str,
        "bigint": int,
        "boolean": lambda text: bool(["False", "True"].index(text)),
        "float": lambda text: float(np.float32(text)),
    }
    return parsers[kind](cell)


def read_dump(file: dict, as_text: bool = False) -> tuple[str, list[str], list[dict]]:
    """Parse a dump file in memory and return its status, headers and typed records."""
    suffixes = PurePosixPath(file["file_name"]).suffixes
    content = file["file_bytes"]
    if not {".tar", ".tsv", ".csv"} & set(suffixes):
        return "bad_suffix", [], []
    try:
        if suffixes[-1] == ".zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            (member,) = archive.namelist()
            content = archive.read(member)
        elif codec := {".gz": gzip, ".bz2": bz2, ".xz": lzma}.get(suffixes[-1]):
            content = codec.decompress(content)
        if ".tar" in suffixes:
            archive = tarfile.open(fileobj=io.BytesIO(content))
            if "metadata.tsv" not in archive.getnames():
                return "missing_member", [], []
            content = archive.extractfile("metadata.tsv").read()
        reader = csv.DictReader(
            io.StringIO(content.decode(), newline=""), delimiter="\t"
        )
        raw_rows = list(reader)
        records = [
            {
                field.name: _cast_cell(row.get(field.header), field.type)
                for field in SAMPLE_FIELDS
            }
            for row in raw_rows
        ]
    except (
        ValueError,
        EOFError,
        OSError,
        lzma.LZMAError,
        tarfile.TarError,
        zipfile.BadZipFile,
    ):
        return "unreadable", [], []
    return "ok", reader.fieldnames, raw_rows if as_text else records


def read_dump_records(data_dir: str) -> list[dict]:
    files = table(data_dir, "dump_files")
    return [
        {"file_id": f["file_id"], **record} for f in files for record in read_dump(f)[2]
    ]


def check_scan_dump_files(rows: list[tuple], data_dir: str) -> None:
    columns = ("file_id", *SAMPLE_COLUMNS)
    assert_same_rows(
        rows, [[row[name] for name in columns] for row in read_dump_records(data_dir)]
    )


def check_dump_file_audit(rows: list[tuple], data_dir: str) -> None:
    expected = []
    for file in table(data_dir, "dump_files"):
        status, headers, records = read_dump(file)
        metrics = (
            len(records),
            sum("Russia" in (record["location_path"] or "") for record in records),
            ",".join(sorted(set(HEADERS) - set(headers))),
            ",".join(sorted(set(headers) - set(HEADERS))),
            {"Accession ID", "Pango lineage", "AA Substitutions"} <= set(headers),
        )
        expected.append(
            (file["file_id"], status, *(metrics if status == "ok" else [None] * 5))
        )
    assert_same_rows(rows, expected)


def check_extract_dump_archives(rows: list[tuple], data_dir: str) -> None:
    columns = "file_id accession_id location_path pango_lineage sequence_length is_complete n_content"
    expected = [
        (*[row[name] for name in columns.split()], *compute_derived_fields(row))
        for row in read_dump_records(data_dir)
        if re.search("Russia|Crim.a", row["location_path"] or "")
        and (row["pango_lineage"] or "").startswith(
            ("B.1", "AY.", "BA.1", "BA.2", "BA.5")
        )
    ]
    assert_same_rows(rows, expected)


def check_dump_column_profile(rows: list[tuple], data_dir: str) -> None:
    columns = defaultdict(list)
    for file in table(data_dir, "dump_files"):
        _, headers, raw_rows = read_dump(file, as_text=True)
        for header in headers:
            columns[header].append(
                [_cast_cell(row[header], "string") for row in raw_rows]
            )
    expected = []
    for header, cells_per_file in columns.items():
        counts = Counter(
            cell for cells in cells_per_file for cell in cells if cell is not None
        )
        ranked = sorted(counts, key=lambda value: (-counts[value], value))
        total = sum(map(len, cells_per_file))
        non_null_count = counts.total()
        covered = 0
        top_k = 0
        while 10 * covered < 9 * non_null_count:
            covered = covered + counts[ranked[top_k]]
            top_k = top_k + 1
        mode_stats = (ranked[0], counts[ranked[0]] / total) if ranked else (None, None)
        expected.append(
            (
                header,
                len(cells_per_file),
                total,
                non_null_count,
                len(counts),
                *mode_stats,
                top_k,
            )
        )
    assert_same_rows(rows, expected)


def check_dump_folder_analyses(rows: list[tuple], data_dir: str) -> None:
    records = sorted(read_dump_records(data_dir), key=lambda record: record["file_id"])
    latest_file_ids = {record["accession_id"]: record["file_id"] for record in records}
    latest_records = [
        r
        for r in records
        if not r["accession_id"] or r["file_id"] == latest_file_ids[r["accession_id"]]
    ]
    projections = {
        "region_proportion": "collection_week, region_code, lineage_count, proportion::DOUBLE",
        "lineage_composition": "collection_week, lineage_prepared, sample_count, share",
        "substitution_profile": "lineage_glob, pos || new_residue, occurrences, proportion",
        "substitution_timeline": "collection_week, substitution, occurrences, frequency",
    }
    queries, expected = standing_queries(), []
    with duckdb.connect() as conn:
        conn.register(
            "sample_metadata", make_arrow_table("sample_metadata", latest_records)
        )
        for name, columns in projections.items():
            statement = f"SELECT '{name}', {columns} FROM ({queries[name].sql})"
            expected += conn.sql(statement).fetchall()
    assert_same_rows(rows, expected)


def check_stream_dump_ingest(rows: list[tuple], data_dir: str) -> None:
    unique_files = {
        (f["file_name"], f["file_bytes"]): f for f in table(data_dir, "dump_files")
    }
    ids_by_month = defaultdict(list)
    for file in unique_files.values():
        for record in read_dump(file)[2]:
            ids_by_month[get_collection_month(record)].append(
                (record["accession_id"], file["file_id"])
            )
    expected = [
        (month, len(ids), len({a for a, _ in ids} - {None}), len({f for _, f in ids}))
        for month, ids in ids_by_month.items()
    ]
    assert_same_rows(rows, expected)


def read_workbook(book: dict) -> dict[int, dict[str, str]] | None:
    """Return a workbook's cells keyed by row number and header, or None if it is invalid."""

    def find_elements(part: str, name: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
            name
        )

    def get_text(node, name: str) -> str:
        return "".join(
            part.data for t in node.getElementsByTagName(name) for part in t.childNodes
        )

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr" or not raw_value:
            return get_text(cell, "t")
        if cell_type in ("s", "b"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else str(raw_value == "1")
            )
        if formats[int(cell.getAttribute("s") or 0)] in ("14", "22", "164"):
            return str(epoch + timedelta(int(float(raw_value))))
        return raw_value.removesuffix(".0")

    try:
        read_options = STANDARD_SETTINGS["tables"][book["source_id"]]["read"]
        archive = zipfile.ZipFile(io.BytesIO(book["file_bytes"]))
        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        sheets = {
            s.getAttribute("name"): s for s in find_elements("workbook.xml", "sheet")
        }
        shared_strings = [
            get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
        ]
        formats = [
            x.getAttribute("numFmtId")
            for x in find_elements("styles.xml", "cellXfs")[0].childNodes
        ]
        in_1904 = (
            find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904")
            == "1"
        )
        epoch = date(1904, 1, 1) if in_1904 else SHEET_EPOCH
        grid = defaultdict(dict)
        for cell in find_elements(targets[sheets["Data"].getAttribute("r:id")], "c"):
            column, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            grid[int(row_number)][column] = parse_cell(cell)
        header_row = 3 if book["source_id"] == "pcr_21-22" else 1
        column_by_header = {
            header: column for column, header in grid[header_row].items()
        }
        selected_columns = {
            header: column_by_header[header] for header in read_options["usecols"]
        }
    except (KeyError, zipfile.BadZipFile):
        return None
    return {
        row_number: {
            header: cells.get(column, "") for header, column in selected_columns.items()
        }
        for row_number, cells in grid.items()
        if row_number > header_row and any(cells.values())
    }


def repaired(text: str) -> str:
    if (day := parse_iso_day(text)) and day.year in (1900, 1905):
        return str((day - SHEET_EPOCH).days)
    is_serial = re.fullmatch(r"\+?[0-9]+", text) and int(text) in range(5001, 50000)
    return str(SHEET_EPOCH + timedelta(int(text))) if is_serial else text


def clean_workbook_rows(workbooks: list[dict]) -> list[list]:
    layouts = {
        "gz": "sample_no last_name+first_name city+street born taken",
        "pcr_21-22": "lab_code patient home_address age_or_birth swab_date outcome",
        "pcr_22-23": (
            "specimen surname+given_name+middle_name residence birth_entry sampled_at detected"
        ),
    }
    expected = []
    for book in workbooks:
        for cells in (read_workbook(book) or {}).values():
            values = [
                " ".join(
                    word
                    for header in field_spec.split("+")
                    for word in cells[header].split()
                )
                for field_spec in layouts[book["source_id"]].split()
            ]
            values[3:5] = map(repaired, values[3:5])
            expected.append([book["workbook_id"], book["source_id"], *values, None][:8])
    return expected


def check_extract_registry_workbooks(rows: list[tuple], data_dir: str) -> None:
    assert_same_rows(rows, clean_workbook_rows(table(data_dir, "registry_workbooks")))


def check_stream_registry_ingest(rows: list[tuple], data_dir: str) -> None:
    initial_counts = Counter(
        collect_rows(run_sql(standing_queries()["normalize_registry"].sql, data_dir))
    )
    workbooks = table(data_dir, "registry_workbooks")
    unique_workbooks = {
        (b["source_id"], b["file_name"], b["file_bytes"]): b for b in workbooks
    }
    workbook_ids = defaultdict(list)
    for workbook_id, *record in clean_workbook_rows(list(unique_workbooks.values())):
        workbook_ids[tuple(record)].append(workbook_id)
    expected = [
        (
            *record,
            initial_counts[record],
            len(workbook_ids[record]),
            len(set(workbook_ids[record])),
        )
        for record in {*initial_counts, *workbook_ids}
    ]
    assert_same_rows(rows, expected)


def check_scan_workbooks(rows: list[tuple], data_dir: str) -> None:
    expected = [
        (book["workbook_id"], row_number, header, cell)
        for book in table(data_dir, "registry_workbooks")
        for row_number, cells in (read_workbook(book) or {}).items()
        for header, cell in cells.items()
    ]
    assert_same_rows(rows, expected)


def check_workbook_audit(rows: list[tuple], data_dir: str) -> None:
    sheets = {
        b["workbook_id"]: read_workbook(b)
        for b in table(data_dir, "registry_workbooks")
    }
    assert_same_rows(
        [
            (workbook_id, count, error is not None)
            for workbook_id, _, _, count, error in rows
        ],
        [
            (workbook_id, None if s is None else len(s), s is None)
            for workbook_id, s in sheets.items()
        ],
    )


def check_local_haplotype_clusters(rows: list[tuple], data_dir: str) -> None:
    dates_by_node = defaultdict(list)
    for row in table(data_dir, "sample_metadata"):
        if row["location_path"] is not None and (haplotype := substitutions_of(row)):
            dates_by_node[row["location_path"], haplotype].append(
                parse_iso_day(row["collection_date"])
            )
    adjacency = defaultdict(set)
    for location, haplotype in dates_by_node:
        for neighbour in (
            (location, haplotype - {substitution}) for substitution in haplotype
        ):
            if neighbour in dates_by_node:
                adjacency[neighbour].add((location, haplotype))
                adjacency[location, haplotype].add(neighbour)
    expected = []
    while adjacency:
        cluster, frontier = set(), {next(reversed(adjacency))}
        while frontier:
            cluster |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - cluster
        _, founder, location = min(
            (len(h), ",".join(sorted(h)), loc) for loc, h in cluster
        )
        dates = [day for node in cluster for day in dates_by_node[node]]
        valid_dates = [day for day in dates if day] or [None]
        expected.append(
            (
                location,
                founder,
                len(cluster),
                len(dates),
                min(valid_dates),
                max(valid_dates),
            )
        )
    assert_same_rows(rows, expected)


def check_nearest_outside_sample(rows: list[tuple], data_dir: str) -> float:
    """Check that Jaccard similarities are exact and at least 95% are within 0.03 of the best."""
    haplotypes, internal_ids = defaultdict(frozenset), set()
    for row in table(data_dir, "sample_metadata"):
        haplotypes[row["accession_id"]] |= substitutions_of(row)
        if "-OWN-" in (row["virus_name"] or ""):
            internal_ids.add(row["accession_id"])
    haplotypes = {
        accession: h
        for accession, h in haplotypes.items()
        if accession is not None and h
    }
    candidates = list(
        {h for accession, h in haplotypes.items() if accession not in internal_ids}
    )
    sizes, inverted_index = np.array([len(h) for h in candidates]), defaultdict(list)
    for index, haplotype in enumerate(candidates):
        for substitution in haplotype:
            inverted_index[substitution].append(index)
    inverted_index = {
        substitution: np.array(indexes)
        for substitution, indexes in inverted_index.items()
    }

    assert sorted(row[0] for row in rows) == sorted(internal_ids & set(haplotypes))
    misses = 0
    for accession, count, neighbour, similarity in rows:
        haplotype = haplotypes[accession]
        overlaps = np.zeros(len(candidates), dtype=np.int16)
        for substitution in haplotype & inverted_index.keys():
            overlaps[inverted_index[substitution]] += 1
        assert count == len(haplotype) and (neighbour is None) == (similarity is None)
        if neighbour is not None:
            assert neighbour not in internal_ids
            assert similarity == len(haplotype & haplotypes[neighbour]) / len(
                haplotype | haplotypes[neighbour]
            )
        max_similarity = (overlaps / (sizes + len(haplotype) - overlaps)).max(initial=0)
        misses += max_similarity - (similarity or 0) > 0.03
    assert misses <= 0.05 * len(rows)
    return misses / max(len(rows), 1)


def check_approx_monthly_diversity(rows: list[tuple], data_dir: str) -> None:
    samples_by_month = defaultdict(list)
    for row in table(data_dir, "sample_metadata"):
        samples_by_month[get_collection_month(row)].append(row)
    assert sorted(row[0] for row in rows) == sorted(set(samples_by_month) - {None})
    cumulative_haplotypes = set()
    for month, count, *estimates in sorted(rows):
        haplotypes = set(map(substitutions_of, samples_by_month[month])) - {frozenset()}
        cumulative_haplotypes |= haplotypes
        accessions = {row["accession_id"] for row in samples_by_month[month]} - {None}
        exact_counts = map(
            len,
            (accessions, set().union(*haplotypes), haplotypes, cumulative_haplotypes),
        )
        assert count == len(samples_by_month[month])
        for estimate, exact in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def check_approx_quality_quantiles(rows: list[tuple], data_dir: str) -> None:
    values = defaultdict(list)
    for row in table(data_dir, "sample_metadata"):
        for metric in ("sequence_length", "n_content", "gc_content"):
            if row[metric] is not None and not np.isnan(row[metric]):
                values[get_country(row), metric].append(float(row[metric]))
    percentiles = (5, 25, 50, 75, 95)
    assert_same_rows(
        [row[:3] for row in rows], [(*key, p) for key in values for p in percentiles]
    )
    for country, metric, percentile, count, estimate in rows:
        observed = np.array(values[country, metric])
        assert count == len(observed) and estimate in observed
        assert 100 * (observed < estimate).sum() <= (percentile + 1) * count
        assert 100 * (observed <= estimate).sum() >= (percentile - 1) * count


def check_approx_common_haplotypes(rows: list[tuple], data_dir: str) -> None:
    haplotypes = map(substitutions_of, table(data_dir, "sample_metadata"))
    counts = Counter(
        ",".join(sorted(haplotype)) for haplotype in haplotypes if haplotype
    )
    total = counts.total()
    reported = {row[0] for row in rows}
    assert len(reported) == len(rows)
    assert {name for name, count in counts.items() if 1000 * count >= total} <= reported
    for name, estimate, total_count in rows:
        assert total_count == total
        assert abs(estimate - counts[name]) <= total / 2000 <= counts[name]


def check_lineage_growth_rates(rows: list[tuple], data_dir: str) -> None:
    samples_by_country = defaultdict(list)
    for row in table(data_dir, "sample_metadata"):
        day = parse_iso_day(row["collection_date"])
        group = get_lineage_group(row["pango_lineage"])
        if day and date(2022, 10, 1) <= day <= date(2023, 3, 31) and group is not None:
            samples_by_country[get_country(row)].append(
                ((day - date(2023, 1, 1)).days / 7, group)
            )
    samples_by_country.pop(None, None)
    odds_ratios = {row[:2]: row[4] for row in rows}
    expected = []
    for country, samples in samples_by_country.items():
        weeks, groups = map(np.array, zip(*samples))
        for group in set(groups.tolist()):
            group_weeks = weeks[groups == group]
            other_weeks = weeks[groups != group]
            if min(len(group_weeks), len(other_weeks)) < 5:
                continue
            if (
                group_weeks.min() < other_weeks.max()
                and other_weeks.min() < group_weeks.max()
            ):
                expected.append((country, group, len(group_weeks), len(weeks)))
                # At maximum likelihood, the group's fitted and observed mean times are equal.
                scores = np.log(odds_ratios[country, group]) * weeks
                low = -1e4
                high = 1e4
                for _ in range(70):
                    intercept = (low + high) / 2
                    fitted = np.exp(-np.logaddexp(0, -intercept - scores))
                    low, high = (
                        (intercept, high)
                        if fitted.sum() < len(group_weeks)
                        else (low, intercept)
                    )
                assert (
                    abs(fitted @ weeks / len(group_weeks) - group_weeks.mean()) < 1e-8
                )
    assert_same_rows([row[:4] for row in rows], expected)


def check_lineage_share_forecast(
    rows: list[tuple], data_dir: str, cutoff_date: date = date(2023, 1, 15)
) -> float | None:
    samples = table(data_dir, "sample_metadata")
    observations = [
        (get_country(row), parse_iso_day(row["collection_date"]), class_of(row))
        for row in samples
    ]
    observations = [row for row in observations if None not in row]
    countries = {country for country, day, _ in observations if day <= cutoff_date}
    weeks = [
        format_iso_week(cutoff_date + timedelta(weeks=horizon))
        for horizon in (1, 2, 3, 4)
    ]
    grid = [
        (country, week, label)
        for country in countries
        for week in weeks
        for label in CLASSES
    ]
    assert_same_rows([row[:3] for row in rows], grid)
    forecast = defaultdict(dict)
    for country, week, label, share in rows:
        forecast[country, week][label] = share
    for shares in forecast.values():
        assert min(shares.values()) >= 0 and abs(sum(shares.values()) - 1) < 1e-9

    def brier_score(shares: dict[str, float], actual: str) -> float:
        return sum((shares.get(label, 0) - (label == actual)) ** 2 for label in CLASSES)

    holdout = [
        ((c, format_iso_week(day)), label)
        for c, day, label in observations
        if (c, format_iso_week(day)) in forecast
    ]
    if len(holdout) < 100:
        return None
    recent_counts = Counter(
        label for _, day, label in observations if 0 <= (cutoff_date - day).days < 84
    )
    baseline = {
        label: count / recent_counts.total() for label, count in recent_counts.items()
    }
    model_loss = sum(brier_score(forecast[key], label) for key, label in holdout)
    return model_loss / sum(brier_score(baseline, label) for _, label in holdout)


def check_spike_profile_clusters(rows: list[tuple], data_dir: str) -> float:
    haplotypes = map(substitutions_of, table(data_dir, "sample_metadata"))
    counts = Counter(
        ",".join(sorted(s for s in h if s.startswith("Spike_"))) for h in haplotypes
    )
    del counts[""]
    assert_same_rows([row[:2] for row in rows], counts.items())
    assert {row[2] for row in rows} <= set(range(12))

    def sum_of_squares(members: list[tuple]) -> float:
        substitution_counts = Counter()
        total = sum(row[1] for row in members)
        for profile, count, _ in members:
            substitution_counts.update(dict.fromkeys(profile.split(","), count))
        return sum(
            count * (1 - count / total) for count in substitution_counts.values()
        )

    inertia = sum(
        sum_of_squares([row for row in rows if row[2] == cluster])
        for cluster in range(12)
    )
    return inertia / (sum_of_squares(rows) or 1)


def _split_train_test(data_dir: str) -> tuple[list[dict], dict[int, dict]]:
    """Return the training samples and the held-out updates to predict, keyed by update id."""
    updates = table(data_dir, "sample_updates")
    excluded_ids = {None, *(update["accession_id"] for update in updates)}
    training = [
        r
        for r in table(data_dir, "sample_metadata")
        if r["accession_id"] not in excluded_ids
    ]
    return training, {u["update_id"]: u for u in updates if not u["is_withdrawn"]}


def check_lineage_group_classifier(rows: list[tuple], data_dir: str) -> float | None:
    training, updates = _split_train_test(data_dir)
    assert_same_rows(
        [row[:2] for row in rows], [(i, class_of(u)) for i, u in updates.items()]
    )
    predictions = {}
    for update_id, _, *prediction in rows:
        assert prediction[0] in CLASSES and 0 <= prediction[1] <= 1
        assert (
            predictions.setdefault(updates[update_id]["aa_substitutions"], prediction)
            == prediction
        )
    if not training:
        return None
    majority_class = statistics.mode(filter(None, map(class_of, training)))
    error_count = sum(
        actual not in (None, predicted) for _, actual, predicted, _ in rows
    )
    return error_count / sum(
        actual not in (None, majority_class) for _, actual, _, _ in rows
    )


def check_collection_date_estimate(rows: list[tuple], data_dir: str) -> float | None:
    training, updates = _split_train_test(data_dir)
    raw_dates = {
        update_id: update["collection_date"] for update_id, update in updates.items()
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(i, parse_iso_day(text)) for i, text in raw_dates.items()],
    )
    for update_id, _, estimate in rows:
        text = raw_dates[update_id]
        assert estimate is not None
        if parse_iso_day(f"{text}-01") or parse_iso_day(f"{text}-01-01"):
            assert estimate.isoformat().startswith(text)
    if not training:
        return None
    median = statistics.median_low(
        filter(None, (parse_iso_day(r["collection_date"]) for r in training))
    )
    labelled = [(actual, estimate) for _, actual, estimate in rows if actual]
    return sum(abs(a - e).days for a, e in labelled) / sum(
        abs(a - median).days for a, _ in labelled
    )


def check_recombinant_screen(rows: list[tuple], data_dir: str) -> None:
    """Check each recombinant call against the sample and its parents' consensus substitutions."""
    by_lineage = defaultdict(list)
    by_sample = defaultdict(list)
    for row in table(data_dir, "sample_metadata"):
        if haplotype := substitutions_of(row):
            by_lineage[(row["pango_lineage"] or "").strip(" ").upper()].append(
                haplotype
            )
            by_sample[row["accession_id"], row["pango_lineage"]].append(haplotype)
    consensus = {}
    for parent in {parent for row in rows for parent in row[2:4]}:
        substitution_counts = Counter(
            s for haplotype in by_lineage[parent] for s in haplotype
        )
        consensus[parent] = {
            s
            for s, n in substitution_counts.items()
            if 2 * n >= len(by_lineage[parent])
        }
    for (
        accession,
        lineage,
        left,
        right,
        gene,
        _,
        last_left,
        first_right,
        *counts,
    ) in rows:
        only_left, only_right = (
            consensus[left] - consensus[right],
            consensus[right] - consensus[left],
        )
        assert (
            last_left in only_left
            and first_right in only_right
            and first_right.startswith(f"{gene}_")
        )
        assert min(counts[:2]) >= 3 and counts[3] - counts[2] >= 4
        assert any(
            {last_left, first_right} <= haplotype
            and len(haplotype & only_left) >= counts[0]
            and len(haplotype & only_right) >= counts[1]
            for haplotype in by_sample[accession, lineage]
        )


def check_registry_probable_person_matches(rows: list[tuple], data_dir: str) -> None:
    """Check for one row per entry and match group, and that matched entries also have a match."""
    assert len({(*row[:5], row[8]) for row in rows}) == len(rows)
    match_keys = {row[:5] for row in rows}
    for row in rows:
        assert row[0] != row[4] and 0 < row[-1] <= 1
        assert row[-2] > 1 or (*row[4:8], row[0]) in match_keys
