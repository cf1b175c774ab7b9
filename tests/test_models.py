"""Model tests on synthetic samples with known ground truth, including data leakage checks."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from tests.builders import make_dataframe, update
from tests.compare import assert_same_rows, collect_rows
from varitide.jobs.labelling import classify_updates, date_updates
from varitide.models.clustering import cluster_haplotypes
from varitide.models.forecast import forecast_shares
from varitide.models.growth import growth_rates

SUNDAY = date(2023, 1, 15)


def make_weekly_samples(
    week: int, lineage: str, count: int, country: str = "Peru"
) -> list[dict]:
    day = str(SUNDAY + timedelta(weeks=week))
    row = {
        "location_path": f"X / {country}",
        "collection_date": day,
        "pango_lineage": lineage,
    }
    return [row] * count


def test_growth_rate_is_odds_ratio_and_excludes_separated_groups(spark):
    rows = make_weekly_samples(0, "XBB", 10) + make_weekly_samples(0, "B", 40)
    rows += make_weekly_samples(2, "XBB", 45) + make_weekly_samples(2, "B", 20)
    for week, lineage in ((0, "B"), (1, "B"), (1, "XBB")):
        rows += make_weekly_samples(week, lineage, 9, "Laos")
    rates = growth_rates(
        make_dataframe(spark, [*rows, {}]), date(2022, 10, 1), date(2023, 3, 31)
    )
    assert_same_rows(
        rates, [("Peru", "XBB.*", 55, 115, 3.0), ("Peru", "B", 60, 115, 1 / 3)]
    )


def test_forecast_extrapolates_growth_and_ignores_future_samples(spark):
    rows = make_weekly_samples(-50, "B", 1, "Laos")
    for week in range(-7, 1):
        rows += make_weekly_samples(
            week, "XBB", round(60 * 1.5**week)
        ) + make_weekly_samples(week, "BA.5", 60)
    forecast = collect_rows(forecast_shares(make_dataframe(spark, rows), SUNDAY))
    for country in ("Peru", "Laos"):
        xbb_shares = [
            share
            for c, _, name, share in sorted(forecast)
            if (c, name) == (country, "XBB.*")
        ]
        assert (
            len(xbb_shares) == 4
            and xbb_shares == sorted(xbb_shares)
            and 0.5 < xbb_shares[0] < 0.65
        )
    with_future_df = make_dataframe(
        spark,
        rows
        + make_weekly_samples(1, "BQ.1", 500)
        + make_weekly_samples(1, "B", 1, "Chad"),
    )
    assert_same_rows(forecast_shares(with_future_df, SUNDAY), forecast)


def test_clustering_separates_dissimilar_profiles(spark):
    rows = [
        {
            "aa_substitutions": ",".join(
                f"Spike_A{pos}{residue}" for pos in (*range(20), private_pos)
            )
        }
        for residue in "CDE"
        for private_pos in range(100, 110)
    ]
    clusters = cluster_haplotypes(
        make_dataframe(spark, [*rows, {}]), clusters=3
    ).collect()
    assert len({(row.haplotype[-1], row.cluster_id) for row in clusters}) == 3
    assert len({row.cluster_id for row in clusters}) == 3
    assert [
        row.cluster_id
        for row in cluster_haplotypes(make_dataframe(spark, rows[:1])).collect()
    ] == [0]


@pytest.fixture(scope="module")
def dump(spark):
    def make_rows(
        accession: str | None, lineage: str, substitutions: str, day: str, count: int
    ) -> list[dict]:
        row = {
            "accession_id": accession,
            "pango_lineage": lineage,
            "aa_substitutions": substitutions,
        }
        return [{**row, "collection_date": day}] * count

    training_rows = make_rows("a", "AY.4", "N_A1C,N_A2C", "2021-07-10", 20)
    training_rows += make_rows("b", "XBB", "N_A1C,N_A3C", "2023-02-10", 30)
    # These updated or null-accession samples would bias both models if they leaked into training.
    excluded_groups = [
        make_rows(accession, "BA.1", "N_A2C", "2022-01-01", 500)
        for accession in ("updated", None)
    ]
    return make_dataframe(
        spark, training_rows + excluded_groups[0] + excluded_groups[1]
    )


def test_classifier_uses_only_substitutions(spark, dump, tmp_path):
    update_rows = [
        update(1, 0, "updated", "Unassigned", aa_substitutions="N_A1C,N_A2C,E_A9C"),
        update(2, 0, "c", "AY.4", aa_substitutions="N_A1C,N_A3C"),
        update(3, 0, None, "XBB"),
        update(3, 0, None, "XBB"),
        update(4, 0, "d", "withdrawn"),
    ]
    labelled = classify_updates(
        dump, make_dataframe(spark, update_rows, "sample_updates"), str(tmp_path)
    )
    delta_class = "B.1.617.2 + AY.*"
    expected = [
        (1, None, delta_class),
        (2, delta_class, "XBB.*"),
        (3, "XBB.*", "XBB.*"),
    ]
    assert_same_rows(labelled.rows.drop("confidence"), expected)
    report = json.loads((tmp_path / "_report.json").read_text())
    assert report == {"updates_checked": 2, "error_rate": 0.5}


def test_date_estimates_ignore_full_dates_but_respect_partial_dates(
    spark, dump, tmp_path
):
    estimates = {
        "2021-07-20": date(2021, 7, 10),
        "2021-07": date(2021, 7, 10),
        "2021-02": date(2021, 2, 28),
        "2022": date(2022, 1, 1),
        "2020": date(2020, 12, 31),
        "2021-13": date(2021, 7, 10),
        None: date(2021, 7, 10),
    }
    update_rows = [
        update(
            index,
            0,
            "updated",
            None,
            aa_substitutions="N_A2C",
            collection_date=raw_date,
        )
        for index, raw_date in enumerate(estimates)
    ]
    updates = make_dataframe(
        spark, [*update_rows, update(99, 0, "new", "Q.1")], "sample_updates"
    )
    labelled = date_updates(dump, updates, str(tmp_path))
    expected = [*enumerate(estimates.values()), (99, date(2023, 2, 10))]
    assert_same_rows(labelled.rows.drop("actual_date"), expected)
    assert labelled.error == 10
