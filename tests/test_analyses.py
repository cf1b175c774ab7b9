"""Test enrichment, filters and the four analyses against hand-computed results on eight samples."""

from __future__ import annotations

import pytest

from tests.builders import make_example_samples, make_dataframe
from tests.compare import assert_same_rows, collect_rows
from varitide.operators import composition, frequency, regions, substitutions
from varitide.operators.enrichment import enrich
from varitide.operators.filters import MONTHS, Periods, own_samples, select_samples
from varitide.operators.matrices import to_cells
from varitide.schema import DERIVED_COLUMNS, SAMPLE_COLUMNS
from varitide.site import Site

DELTA = "B.1.617.2 + AY.*"
OMICRON = "BA.1.*"
RARE = "Другое"


@pytest.fixture(scope="module")
def samples(spark):
    return make_dataframe(spark, make_example_samples())


def collect_accession_ids(df) -> str:
    return " ".join(sorted(row.accession_id for row in df.collect()))


def test_enrich_adds_derived_columns(samples):
    enriched_df = enrich(samples)
    assert enriched_df.columns == [*SAMPLE_COLUMNS, *DERIVED_COLUMNS]
    assert collect_rows(enriched_df.select(*DERIVED_COLUMNS)) == [
        ("SPE", True, "2021-01", "2020-W53", "AY.122", DELTA, "Delta"),
        ("SPE", True, "2022-01", "2022-W02", "BA.1", OMICRON, "Omicron"),
        ("SPE", False, "2022-01", "2022-W02", "BA.1.1", OMICRON, "Omicron"),
        ("SPE", False, "2022-01", None, "B.1.617", DELTA, "VOC"),
        ("MOW", True, "2022-02", "2022-W05", "BA.10", "BA.10", None),
        ("Crimea", False, "2022-02", None, "BA.1.1", OMICRON, "Omicron"),
        (None, False, None, None, "U", "Unassigned", None),
        (None, False, "2022-02", "2022-W05", None, None, None),
    ]


def test_analyses_reuse_columns_enriched_with_custom_site_config(samples):
    site = Site("Germany", "Omsk", "-LAB-", {"first": ["BA.*"], "second": ["B*"]})
    enriched_df = enrich(samples, site=site)
    groups = [row.lineage_group for row in enriched_df.collect()]
    assert groups == [
        "AY.122",
        "first",
        "first",
        "second",
        "first",
        "first",
        "Unassigned",
        None,
    ]
    assert collect_accession_ids(enriched_df.filter("region_code = 'Omsk'")) == "E7"
    result_df = regions.region_proportion(enriched_df, ["*"], MONTHS, own_lab_only=True)
    assert collect_rows(result_df) == [("BY", "2022-02", 1, 0, 0)]


@pytest.mark.parametrize(
    ("locations", "lineages", "kept"),
    [
        (["Moscow", "Germany"], [], "E5 E8"),
        (["M.scow"], [], "E5"),
        (["it's"], [], ""),
        ([], ["BA.1.*"], "E3 E6"),
        (["Russia"], ["BA.1*"], "E2 E3 E5"),
        ([], [], "E1 E2 E3 E4 E5 E6 E7 E8"),
    ],
)
def test_location_and_lineage_filters(samples, locations, lineages, kept):
    assert collect_accession_ids(select_samples(samples, locations, lineages)) == kept


def test_period_bounds_compare_lexicographically(samples):
    assert (
        collect_accession_ids(Periods("day", "2022-01-01", "2022-02").select(samples))
        == "E2 E3"
    )
    assert (
        collect_accession_ids(Periods("week", end="2021-W01").select(samples)) == "E1"
    )
    with pytest.raises(ValueError, match="time step"):
        Periods("year")


def test_own_samples(samples):
    assert collect_accession_ids(own_samples(samples)) == "E1 E2 E5"


def test_frequency_table_is_sorted_and_includes_nulls_in_total(samples):
    assert collect_rows(frequency.frequency_table(samples, "lineage_group")) == [
        (OMICRON, 3, 8, 0.375, 0.375, 1),
        (DELTA, 2, 8, 0.25, 0.625, 2),
        ("BA.10", 1, 8, 0.125, 0.75, 3),
        ("Unassigned", 1, 8, 0.125, 0.875, 4),
    ]


def test_frequency_table_keeps_total_for_all_null_group(samples):
    frequency_df = frequency.frequency_table(samples, "variant_cut", ["region_code"])
    assert collect_rows(frequency_df) == [
        ("Crimea", 1, "Omicron", 1, 1.0, 1.0, 1),
        ("MOW", 1, None, None, None, None, 1),
        ("SPE", 4, "Omicron", 2, 0.5, 0.5, 1),
        ("SPE", 4, "Delta", 1, 0.25, 0.75, 2),
        ("SPE", 4, "VOC", 1, 0.25, 1.0, 3),
    ]
    headers = frequency.with_report_headers(
        frequency_df, "variant_cut", ["region_code"]
    ).columns
    assert headers[1::2] == [
        "region_code Total",
        "region_code variant_cut Count",
        "region_code variant_cut CumFrequency",
    ]


def test_region_proportion_with_clipping_and_matrix(samples):
    expected = [
        ("SPE", "2021-01", 1, 0, 0),
        ("SPE", "2022-01", 3, 2, 67),
        ("MOW", "2022-02", 1, 0, 0),
        ("Crimea", "2022-02", 1, 1, 100),
    ]
    globs = ["BA.1", "BA.1.*"]
    result_df = regions.region_proportion(samples, globs, MONTHS)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        regions.region_proportion(samples, globs, MONTHS, clip=True), expected[1:]
    )
    assert regions.region_proportion(samples, ["XBB"], MONTHS, clip=True).isEmpty()
    matrix_df = regions.proportion_matrix(result_df, MONTHS)
    assert matrix_df.columns == ["region_code", "2021-01", "2022-01", "2022-02"]
    assert collect_rows(matrix_df) == [
        ("Crimea", 0, 0, 100),
        ("MOW", 0, 0, 0),
        ("SPE", 0, 67, 0),
    ]


def test_clipping_does_not_treat_half_percent_as_first_occurrence(spark):
    def make_sample(month: str, lineage: str) -> dict:
        base_fields = {"accession_id": "A", "location_path": "Crimea"}
        return {**base_fields, "collection_date": month, "pango_lineage": lineage}

    rows = [make_sample("2022-01", "B")] * 199 + [
        make_sample("2022-01", "XBB"),
        make_sample("2022-02", "XBB"),
    ]
    result_df = regions.region_proportion(
        make_dataframe(spark, rows), ["XBB"], MONTHS, clip=True
    )
    assert collect_rows(result_df) == [("Crimea", "2022-02", 1, 1, 100)]


def test_lineage_composition_with_matrix_and_rare_groups(samples):
    shares_df = composition.lineage_composition(samples, MONTHS, cutoff=0.25)
    expected = [
        ("2021-01", DELTA, 1, 1.0),
        ("2022-01", OMICRON, 2, 2 / 3),
        ("2022-01", DELTA, 1, 1 / 3),
        ("2022-02", OMICRON, 1, 1 / 3),
        ("2022-02", RARE, 2, 2 / 3),
        (None, RARE, 1, 1.0),
    ]
    assert_same_rows(shares_df, expected)
    matrix_df = composition.share_matrix(shares_df, MONTHS)
    assert matrix_df.columns == ["collection_month", DELTA, OMICRON, RARE]
    assert collect_rows(matrix_df)[0] == ("2021-01", 1.0, 0.0, 0.0)
    assert to_cells(matrix_df, "label", "share").count() == 9
    rare_df = composition.rare_lineages(samples, MONTHS, cutoff=0.25)
    assert collect_rows(rare_df) == [("BA.10", 1, 1), ("Unassigned", 1, 2)]


def test_profile_counts_sample_in_each_cohort_and_repeats_rows_for_duplicate_globs(
    samples,
):
    wildcard_rows = [
        ("BA.1*", 69, "del", 2, 0.5),
        ("BA.1*", 214, "EPE", 1, 0.25),
        ("BA.1*", 614, "G", 2, 0.5),
    ]
    exact_rows = [
        ("BA.1", 69, "del", 1, 1.0),
        ("BA.1", 214, "EPE", 1, 1.0),
        ("BA.1", 614, "G", 1, 1.0),
    ]
    raw_df = samples.select(*substitutions.PROFILE_INPUTS)
    assert_same_rows(
        substitutions.profile(raw_df, ["BA.1*", "BA.1", "BA.1", "Q"]),
        wildcard_rows + 2 * exact_rows,
    )
    assert_same_rows(
        substitutions.profile(raw_df, ["B.*"], gene="NS8"),
        [("B.*", 27, "stop", 1, 1.0)],
    )


def test_timeline_has_inclusive_cutoff_and_is_sorted_by_position(samples):
    assert collect_rows(
        substitutions.timeline(samples, periods=MONTHS, cutoff=0.25)
    ) == [
        ("2022-01", "Spike_H69del", 3, 2, 2 / 3, 69, 1),
        ("2021-01", "Spike_D614G", 1, 1, 1.0, 614, 2),
        ("2022-01", "Spike_D614G", 3, 3, 1.0, 614, 3),
    ]


@pytest.mark.parametrize("analysis", [regions.region_proportion, substitutions.profile])
def test_rejects_empty_glob_list(samples, analysis):
    with pytest.raises(ValueError, match="at least one lineage glob"):
        analysis(samples, [])


@pytest.mark.parametrize(
    ("analysis", "column"),
    [
        (substitutions.profile, "aa_substitutions"),
        (substitutions.timeline, "collection_date"),
        (regions.region_proportion, "accession_id"),
    ],
)
def test_missing_column_error_includes_column_name(samples, analysis, column):
    with pytest.raises(ValueError, match=rf"missing column\(s\) \['{column}'\]"):
        analysis(samples.drop(column), ["*"])
