"""Test standing queries on small synthetic inputs with hand-calculated expected results.

The inputs cover each query's edge cases: ties, exact cutoffs, null keys and 53-week years.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import append_table_file, update
from tests.compare import assert_same_rows
from varitide.plans.catalog import standing_queries
from varitide.sources.tables import TABLE_SCHEMAS

EXAMPLES = {}


def example(build):
    """Register a builder, named after its query, that returns input tables and expected rows."""
    EXAMPLES[build.__name__] = build
    return build


def sample(day=None, lineage=None, region=None, changes=None, **overrides) -> dict:
    return {
        "accession_id": "A",
        "collection_date": day,
        "pango_lineage": lineage,
        "virus_name": region and f"hCoV-19/Russia/{region}-LAB-1/2022",
        "aa_substitutions": changes and f"({changes.replace(' ', ',')})",
        **overrides,
    }


def own(number: int, lineage=None, **overrides) -> dict:
    name = f"hCoV-19/Russia/SPE-OWN-{number}/2022"
    return sample(
        None, lineage, **{"virus_name": name, "accession_id": f"A{number}", **overrides}
    )


def make_swab(number, day=None, outcome=None, **overrides) -> dict:
    return {"lab_code": str(number), "swab_date": day, "outcome": outcome, **overrides}


def samples(*rows: dict, **other_tables) -> dict:
    return {"sample_metadata": rows, **other_tables}


def make_watchlist(*entries: tuple) -> list[dict]:
    return [
        {"watch_id": watch_id, "watch_label": label, "lineage_glob": glob}
        for watch_id, (label, glob) in enumerate(entries)
    ]


@example
def dominant_lineage_by_region():
    rows = [("2022-01", "B"), ("2022-01", "A"), ("2022-01", None), ("2022-01", None)]
    rows += [
        ("2022-02", None),
        ("2022-03", "A"),
        ("2022-04", "XBB"),
        ("2022-04", "XBB.1"),
    ]
    return samples(*[sample(*row, "SPE") for row in rows], sample("2022-01", "B")), [
        ("SPE", "2022-01", "A", 1, 0.25, None, False),
        ("SPE", "2022-03", "A", 1, 1.0, "A", False),
        ("SPE", "2022-04", "XBB.*", 2, 1.0, "A", True),
    ]


@example
def lineage_arrival_by_region():
    rows = [
        ("01-01", None),
        ("01-03", "A"),
        ("01-09", "A"),
        ("01-03", "B"),
        ("01-04", "C"),
    ]
    jan_3, jan_4 = date(2022, 1, 3), date(2022, 1, 4)
    return samples(
        *[sample(f"2022-{day}", "X", region) for day, region in [*rows, ("02-30", "D")]]
    ), [
        ("X", "A", jan_3, date(2022, 1, 9), 2, 2, 1),
        ("X", "B", jan_3, jan_3, 1, 2, 1),
        ("X", "C", jan_4, jan_4, 1, 3, 3),
    ]


@example
def location_volume_rollup():
    return samples(
        sample(None, "X", location_path="E/ R /S/County"),
        sample(None, "Y", location_path="E / / S"),
        sample(None, "Z", location_path="E / R", accession_id=None),
        sample("2022-01"),
    ), [
        (0, "", None, 2, 1, 3),
        (1, "E", None, 2, 1, 3),
        (2, "E / R", None, 1, 1, 2),
        (3, "E / R / S", None, 1, 1, 1),
        (0, "", "2022-01", 1, 1, 0),
    ]


@example
def submission_delay():
    days = [f"2022-01-{day:02}" for day in range(1, 12)] + ["2022-01", None]
    rows = [
        sample("2022-01-02", location_path="E / R", submission_date=day) for day in days
    ]
    return samples(*rows), [("R", "2022-01", 10, 4, 8, 4.5, 9)]


@example
def sequencing_gaps():
    rows = [
        ("2020-12-20", "A"),
        ("2021-01-11", "A"),
        ("2021-01-03", "B"),
        ("2021-03-01", None),
    ]
    return samples(*[sample(day, None, region) for day, region in rows]), [
        ("A", "2020-W52", "2021-W01", 3, False),
        ("B", "2021-W01", "2021-W02", 2, True),
    ]


@example
def own_lab_contribution():
    january_fields = {"collection_date": "2022-01"}
    return samples(
        own(1, **january_fields, is_complete=True, sequence_length=10, n_content=0.5),
        own(
            2,
            **january_fields,
            is_high_coverage=True,
            sequence_length=15,
            n_content=1.0,
        ),
        own(3, **january_fields, is_complete=False, n_content=12.0),
        sample("2022-01", None, "SPE", n_content=float("nan")),
    ), [
        ("SPE", "2022-01", True, 3, 0.75, 1, 1, 12.5, 0.75),
        ("SPE", "2022-01", False, 1, 0.25, 0, 0, None, None),
    ]


@example
def region_proportion_intervals():
    z_squared = 3.841458820694124
    return samples(
        *[sample("2021-01-03", "B", "A")] * 3, sample("2021-01-03", "BA.5", "B")
    ), [
        ("A", "2020-W53", 3, 0, 0.0, 0.0, z_squared / (3 + z_squared)),
        ("B", "2020-W53", 1, 1, 1.0, 1 / (1 + z_squared), 1.0),
    ]


@example
def watchlist_region_proportion():
    # Percentages round half to even: 1/200 gives 0, and 1/8 gives 12.
    rows = [("2022-01", "X.1"), *[("2022-01", "Y")] * 199, ("2022-02", "X.1")]
    rows += [*[("2022-02", "Y")] * 7, ("2022-03", None)]
    entries = make_watchlist(("x", "X*"), ("x", "X.?"), ("never", "Z"), (None, "Y"))
    return samples(*[sample(*row, "A") for row in rows], lineage_watchlist=entries), [
        ("x", "A", "2022-02", 8, 1, 12),
        ("x", "A", "2022-03", 1, 0, 0),
    ]


@example
def rolling_lineage_share():
    rows = [sample("2021-12-31", "X"), sample("2022-01-06"), sample("2022-01-07", "Y")]
    single_sample_days = [
        date(2021, 12, 31),
        *[date(2022, 1, day) for day in range(1, 6)],
    ]
    return samples(*rows), [
        *[(day, "X", 1, 1, 1.0) for day in single_sample_days],
        (date(2022, 1, 6), "X", 1, 2, 0.5),
        (date(2022, 1, 7), "Y", 1, 2, 0.5),
    ]


@example
def composition_backfill():
    return samples(
        sample("2020-12-28", "X", submission_date="2021-01-24"),
        sample("2021-01-03", "X", submission_date="2021-01-25"),
        sample("2021-01-03", None, submission_date="2020-01-01"),
        sample("2021-01-04", "X", submission_date="2021-01"),
    ), [("2020-W53", "X", 1, 2, 0.5, 2 / 3), ("2021-W01", "X", 0, 1, None, 1.0)]


@example
def watchlist_lineage_matches():
    entries = make_watchlist(
        ("a", "B.[!2-9]"), ("b", "B.[1"), (None, "B?1"), ("d", None)
    )
    rows = [
        sample(None, lineage) for lineage in ("B.1", "B.1", "Bx1", "B.2", "b.1", None)
    ]
    return samples(*rows, lineage_watchlist=entries), [
        (0, "a", "B.[!2-9]", "B.1", 2),
        (1, "b", "B.[1", None, 0),
        (2, None, "B?1", "B.1", 2),
        (2, None, "B?1", "Bx1", 1),
        (3, "d", None, None, 0),
    ]


@example
def lineage_descendant_shares():
    aliases = [
        {"alias_name": alias, "stands_for": target}
        for alias, target in [("C", "B.1"), ("L", "L.1")]
    ]
    rows = [
        sample("2022-01", lineage) for lineage in ("C.2", "B.1", "B.10", "L.3", None)
    ]
    return samples(*rows, sample(None, "B"), lineage_aliases=aliases), [
        ("2022-01", "B", 0, 3, 0.6),
        ("2022-01", "B.1", 1, 2, 0.4),
        ("2022-01", "B.1.2", 1, 1, 0.2),
        ("2022-01", "B.10", 1, 1, 0.2),
    ]


@example
def lineage_reassignments():
    dump = [("A", "X"), ("A", "Y"), ("B", None), ("C", "X"), ("never updated", "X")]
    updates = [update(2, 1, "A", "Z"), update(1, 1, "A", "Y"), update(3, 1, "B", None)]
    updates += [
        update(4, 2, "C", "withdrawn"),
        update(5, 1, "C", "Z"),
        update(6, 1, "D", "Z"),
    ]
    updates += [update(7, 1, "E", "withdrawn"), update(8, 1, None, "Z")]
    rows = [
        sample(None, lineage, accession_id=accession) for accession, lineage in dump
    ]
    return samples(*rows, sample_updates=updates), [
        ("reassigned", "Y", "Z", 1),
        ("unchanged", None, None, 1),
        ("withdrawn", "X", None, 1),
        ("added", None, "Z", 1),
    ]


@example
def substitution_long_table():
    changes = "Spike_ins37MHL junk N_A9999999999C Spike_ins37MHL"
    return samples(sample(changes=changes, accession_id=None), sample()), [
        (None, 0, "Spike", "ins", 37, "MHL"),
        (None, 1, "N", "A", None, "C"),
        (None, 2, "Spike", "ins", 37, "MHL"),
    ]


@example
def substitution_catalog():
    return samples(
        sample("2022-01-05", "Y", None, "N_A1C N_A1C", location_path="E / R"),
        sample("2022-01-02", "X", None, "N_A1C", location_path="E/R /S"),
        sample("2021", None, None, "N_A1C E_A2C", location_path="E / "),
        sample(),
    ), [
        ("N_A1C", 3, 0.75, 2, "X", 1, date(2022, 1, 2), date(2022, 1, 5)),
        ("E_A2C", 1, 0.25, 0, None, 0, None, None),
    ]


@example
def cohort_substitution_contrast():
    # Both differences are exactly 1/3, but would compare unequal in floating point.
    rows = [("BQ.1", "N_A1C E_A1C"), ("BQ.1.1", "N_A1C"), ("BQ.1", "N_A1C")]
    rows += [("BA.5", "N_A1C"), ("BA.5.2", "N_A1C"), ("BA.5", None), ("BA.50", "E_A1C")]
    return samples(
        *[sample(None, lineage, None, changes) for lineage, changes in rows]
    ), [
        ("E_A1C", 1, 0, 1 / 3, 0.0, 4.2, 1),
        ("N_A1C", 3, 2, 1.0, 2 / 3, 4.2, 2),
    ]


@example
def substitution_region_proportion():
    return samples(
        sample("2022-01", None, "A", "Spike_A1C Spike_A1C Spike_A2C preSpike_A3C"),
        sample("2022-01", None, "A", "Spike_A1C preSpike_A3C", accession_id=None),
        *[sample("2022-01", None, "A")] * 7,
        *[sample()] * 191,
    ), [("Spike_A1C", "A", "2022-01", 8, 1, 12)]


@example
def emerging_substitutions():
    rows = [
        ("2021-10-01", "E_A1C"),
        ("2021-12-01", "N_A1C N_A2C"),
        ("2021-12-31", None),
    ]
    rows += [("2022-01-01", "N_A1C N_A2C E_A1C"), ("2022-01-31", "N_A1C M_A1C")]
    return samples(*[sample(day, changes=changes) for day, changes in rows]), [
        ("2022-01", "N_A1C", 2, 1.0, 1, 0.5, False),
        ("2022-01", "E_A1C", 1, 0.5, 0, 0.0, False),
        ("2022-01", "M_A1C", 1, 0.5, 0, 0.0, True),
    ]


@example
def substitution_hotspots():
    substitution_lists = ["N_A7del N_G07del N_A7C", "N_A7stop", "N_A9999999999C", None]
    return samples(*[sample(changes=changes) for changes in substitution_lists]), [
        ("N", 7, 2, 0.5, 3, "C", 1, 1)
    ]


@example
def lineage_defining_substitutions():
    rows = [("X", "N_A1C"), ("X", "E_A1C"), ("X", None), ("Unassigned", "N_A1C")]
    rows += [("Y", "N_A1C M_A1C"), ("Y", "M_A1C"), ("Y", "M_A1C")]
    return samples(
        *[sample(None, lineage, None, changes) for lineage, changes in rows]
    ), [
        ("X", "N_A1C", 2, 1, 0.5, 1 / 3),
        ("X", "E_A1C", 2, 1, 0.5, 0.0),
        ("Y", "M_A1C", 3, 3, 1.0, 0.0),
    ]


@example
def convergent_substitutions():
    rows = [
        ("B", "E_A1C"),
        ("B", "M_A1C"),
        ("B.10", "N_A1C E_A1C"),
        ("B.2", "N_A1C E_A1C"),
    ]
    rows += [("B.2", "M_A2C"), ("B.2.1", "N_A1C"), ("C.1", "N_A1C")]
    tables = samples(
        *[sample(None, lineage, None, changes) for lineage, changes in rows]
    )
    return tables, [("N_A1C", 2, "B.10,B.2", 2)]


@example
def lineage_outlier_samples():
    def make_substitutions(gene: str, count: int) -> str:
        return " ".join(f"{gene}_A{position}C" for position in range(count))

    return samples(
        *[sample(None, "X", None, make_substitutions("N", 4))] * 2,
        sample(None, "X", None, make_substitutions("E", 6), accession_id=None),
        sample(None, "X", None, make_substitutions("M", 5)),
    ), [(None, "X", 6, 6, 4)]


@example
def top_spike_haplotypes():
    rows = [
        ("Y", "Spike_B1C Spike_A1C N_A1C"),
        ("X", "Spike_A1C Spike_B1C"),
        ("X", "N_A1C"),
    ]
    rows += [(None, f"Spike_C{position}D") for position in range(10)]
    return samples(
        *[sample("2022-01", lineage, None, changes) for lineage, changes in rows]
    ), [
        ("2022-01", 1, "Spike_A1C,Spike_B1C", 2, 1 / 6, "X"),
        *[("2022-01", n + 2, f"Spike_C{n}D", 1, 1 / 12, None) for n in range(9)],
    ]


@example
def registry_date_audit():
    birth_values = [
        " ",
        "1900-01-31",
        "1905-06-07",
        "1900-02-29",
        "5000",
        "+5001",
        "49999 ",
        "44927.0",
    ]
    counts_by_kind = {
        "blank": 1,
        "age_as_date": 1,
        "year_as_date": 1,
        "other": 2,
        "number": 1,
        "serial": 2,
    }
    return {
        "registry_gz": [
            {"born": birth, "taken": "2022-01-01"} for birth in birth_values
        ]
    }, [
        *[
            ("gz", "birth", kind, count, count / 8)
            for kind, count in counts_by_kind.items()
        ],
        ("gz", "sampled_on", "date", 8, 1.0),
    ]


@example
def registry_sequence_links():
    swabs = [
        make_swab(1, "44624", patient="Doe"),
        make_swab(2, patient="Doe"),
        make_swab(2, patient="DOE"),
    ]
    return samples(
        *[own(1), own(1), own(2), own(3), own(4, accession_id=None)],
        registry_pcr_2122=[*swabs, make_swab("03")],
        registry_gz=[{"sample_no": " 1", "taken": "01.01.2022"}],
    ), [
        ("A1", "1", 2, "gz,pcr_21-22", date(2022, 3, 4), "matched"),
        ("A2", "2", 2, "pcr_21-22", None, "conflicting"),
        ("A3", "3", 0, "", None, "unmatched"),
    ]


@example
def registry_weekly_coverage():
    outcomes = [
        (1, "positive"),
        (1, "positive"),
        (2, "POSITIVE"),
        (3, "negative"),
        (4, None),
    ]
    swabs = [make_swab(number, "2021-01-03", outcome) for number, outcome in outcomes]
    return samples(
        own(1), own(1), own(3), registry_pcr_2122=[*swabs, make_swab(5, "junk")]
    ), [
        ("2020-W53", 4, 2, 0.5, 1, 0.5),
        (None, 1, 0, 0.0, 0, None),
    ]


@example
def lineage_by_age_band():
    birth_values = [
        (1, "17"),
        (1, "2004-12-31"),
        (2, "64"),
        (2, "1958"),
        (3, "121"),
        (4, "120"),
    ]
    swabs = [
        make_swab(number, "2022-01-01", age_or_birth=birth)
        for number, birth in birth_values
    ]
    return samples(
        own(1, "X"), own(2, "XBB.1"), own(3, "X"), own(4), registry_pcr_2122=swabs
    ), [
        ("0-17", "X", 1, 1.0),
        ("18-64", "X", 1, 0.5),
        ("18-64", "XBB.*", 1, 0.5),
        ("unknown", "X", 1, 1.0),
    ]


@example
def registry_reinfections():
    person = {"patient": "Doe", "home_address": "Town 1", "age_or_birth": "1980-01-01"}
    pcr_tests = [
        ("01-01", "positive"),
        ("02-01", "negative"),
        ("04-01", None),
        ("06-29", "positive"),
    ]
    swabs = [
        make_swab(n, f"2022-{day}", outcome, **person)
        for n, (day, outcome) in enumerate(pcr_tests)
    ]
    return samples(own(2, "BA.2"), registry_pcr_2122=swabs), [
        ("Doe|Town 1|1980-01-01", date(2022, 1, 1), date(2022, 4, 1), 90, None, "BA.2")
    ]


@example
def deduplicate_samples():
    return samples(
        {
            "accession_id": "A",
            "submission_date": "2022-9",
            "virus_name": "a",
            "host_species": "x",
        },
        {"accession_id": "A", "submission_date": "2022-9", "virus_name": "b"},
        {"accession_id": "A", "submission_date": "2022-10", "virus_name": "c"},
        {"accession_id": "A", "virus_name": "d"},
        {"virus_name": "e"},
    ), [("A", "b", *[None] * 12, "2022-9", None, None, None, 4)]


@example
def sequence_metadata_check():
    fasta = {"fasta_id": 7, "fasta_text": "x\n> a |1\r\nGcat\r\nNn R-\n>b\n>c\nnn"}
    lengths = [("a", 8), ("a", None), ("b", 0), ("b", 1), ("c", None)]
    rows = [{"virus_name": name, "sequence_length": length} for name, length in lengths]
    return samples(*rows, fasta_files=[fasta]), [
        (7, 1, "a", 8, 0.25, 0.5, True),
        (7, 2, "b", 0, None, None, False),
        (7, 3, "c", 2, 1.0, None, None),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected examples to a thread pool and yield their futures by query name."""
    queries = standing_queries()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        tables, _ = EXAMPLES[name]()
        for table in TABLE_SCHEMAS:
            append_table_file(root / name, table, tables.get(table, []))
        return queries[name].run(spark, str(root / name)).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(name, results):
    assert_same_rows(results[name].result(), EXAMPLES[name]()[1])
