"""Test detection of recombinants, neighbours, clusters and co-occurrences in synthetic samples."""

from __future__ import annotations

import logging
import random

import pytest

from tests import brute_force
from tests.builders import append_table_file, make_dataframe
from tests.compare import assert_same_rows, collect_rows
from varitide.operators import neighbours, recombinants
from varitide.operators.haplotypes import cooccurrence, local_clusters
from varitide.operators.sketches import common_haplotypes


def sample(substitutions, **columns) -> dict:
    return {"aa_substitutions": f"({','.join(substitutions)})", **columns}


def test_detects_recombinants_and_excludes_similar_non_recombinants(spark):
    sites = [
        f"{gene}_A{pos}"
        for gene in ("NSP2", "NSP12", "Spike", "N")
        for pos in (5, 40, 300)
    ]
    first, second, extra = ([site + residue for site in sites] for residue in "CDE")
    profiles = {"B.1": first, "B.2": second, "C.1": first + extra, "b.1 ": first}
    rows = [
        sample(profile, pango_lineage=name) for name, profile in profiles.items()
    ] * 10
    candidates = {
        "mosaic": ("B.1", [*first[:7], *second[7:], "E_A1F"]),
        "uncalled": (None, second[:4] + first[4:]),
        "miscalled": ("B.1", second),
        "mixed infection": ("B.1", first + second),
        "scrambled": ("B.1", first[::2] + second[1::2]),
        "on the way to its aliased descendant": ("B.1", first + extra[:6]),
        "poorly covered": ("B.2", second[:5]),
    }
    for name, (lineage, substitutions) in candidates.items():
        rows += [sample(substitutions, accession_id=name, pango_lineage=lineage)]
    aliases = make_dataframe(
        spark, [{"alias_name": "C", "stands_for": "B.1.1"}], "lineage_aliases"
    )
    expected = [
        (
            "mosaic",
            "B.1",
            "B.1",
            "B.2",
            "Spike",
            40,
            "Spike_A5C",
            "Spike_A40D",
            7,
            5,
            0,
            10,
        ),
        (
            "uncalled",
            None,
            "B.2",
            "B.1",
            "NSP12",
            40,
            "NSP12_A5D",
            "NSP12_A40C",
            4,
            8,
            0,
            8,
        ),
    ]
    assert_same_rows(
        recombinants.screen_recombinants(
            make_dataframe(spark, [*rows, rows[30], {}]), aliases
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("passes", "logged"),
    [((2, 400, 400), ["2 bands", "402 bands"]), ((2,), ["2 bands", "hashing misses"])],
    ids=["more bands", "exact join"],
)
def test_failed_audit_expands_neighbour_search(
    spark, tmp_path, monkeypatch, caplog, passes, logged
):
    rng = random.Random(3)
    vocabulary = [f"Spike_A{position}C" for position in range(12)]
    rows = [
        sample(
            rng.sample(vocabulary, 6),
            accession_id=str(n),
            virus_name="-OWN-" * (n < 40),
        )
        for n in range(100)
    ]
    monkeypatch.setattr(neighbours, "_BANDS_PER_PASS", passes)
    monkeypatch.setattr(neighbours, "_AUDITED_SETS", 15)
    with caplog.at_level(logging.INFO, neighbours.__name__):
        actual = collect_rows(
            neighbours.find_nearest_external_neighbours(make_dataframe(spark, rows))
        )
    assert [
        " ".join(message.split()[:2]).strip(":") for message in caplog.messages
    ] == logged
    append_table_file(tmp_path, "sample_metadata", rows)
    brute_force.check_nearest_outside_sample(actual, str(tmp_path))


def test_low_similarity_sets_fall_back_to_exact_join(spark, tmp_path, caplog):
    rng = random.Random(9)
    vocabulary = [f"Spike_A{position}C" for position in range(300)]
    rows = [
        sample(
            rng.sample(vocabulary, 30),
            accession_id=str(n),
            virus_name="-OWN-" * (n < 400),
        )
        for n in range(2000)
    ]
    actual = collect_rows(
        neighbours.find_nearest_external_neighbours(make_dataframe(spark, rows))
    )
    assert "joining on rare substitutions" in caplog.text
    append_table_file(tmp_path, "sample_metadata", rows)
    assert brute_force.check_nearest_outside_sample(actual, str(tmp_path)) == 0


def test_buckets_without_own_lab_samples_are_not_shuffled(spark, monkeypatch):
    profiles = [
        [f"Spike_A{n}C" for n in range(40 * k, 40 * k + 40)] for k in range(500)
    ]
    rows = [sample(profile, accession_id=str(k)) for k, profile in enumerate(profiles)]
    rows += [
        sample(profiles[k][1:], accession_id=f"own {k}", virus_name="-OWN-")
        for k in range(5)
    ]
    emitted_count = spark.sparkContext.accumulator(0)
    original_buckets = neighbours._buckets

    def spy_on_buckets(*args):
        buckets = original_buckets(*args)
        emitted_count.add(len(buckets.flatten()))
        return buckets

    monkeypatch.setattr(neighbours, "_buckets", spy_on_buckets)
    monkeypatch.setattr(neighbours, "_AUDITED_SETS", 1)
    expected = [(f"own {k}", 39, str(k), 39 / 40) for k in range(5)]
    assert_same_rows(
        neighbours.find_nearest_external_neighbours(make_dataframe(spark, rows)),
        expected,
    )
    assert 0 < emitted_count.value < len(profiles) * neighbours._BANDS_PER_PASS[0] / 5


def test_recall_and_false_positives_on_synthetic_recombinants(spark):
    rng = random.Random(10)
    profiles = {
        f"B.{n}": {
            position: f"Spike_A{position}C" for position in rng.sample(range(1200), 25)
        }
        for n in range(12)
    }
    rows, expected_parents = [], {}
    for sample_id in range(2000):
        left, right = rng.sample(sorted(profiles), 2)
        breakpoint_pos = rng.randrange(200, 1000) if sample_id < 100 else 1200
        substitutions = [
            name
            for position, name in profiles[left].items()
            if position < breakpoint_pos
        ]
        substitutions += [
            name
            for position, name in profiles[right].items()
            if position >= breakpoint_pos
        ]
        # Simulate dropout from poor coverage, then add a few private substitutions.
        substitutions = [name for name in substitutions if rng.random() > 0.03]
        substitutions += [
            f"Spike_A{rng.randrange(1200)}{rng.choice('CDE')}" for _ in range(3)
        ]
        rows.append(
            sample(substitutions, accession_id=str(sample_id), pango_lineage=left)
        )
        expected_parents[str(sample_id)] = (left, right) if sample_id < 100 else None
    calls = collect_rows(
        recombinants.screen_recombinants(
            make_dataframe(spark, rows), make_dataframe(spark, [], "lineage_aliases")
        )
    )
    right = sum(expected_parents[call[0]] == call[2:4] for call in calls)
    print(f"recall {right / 100:.2f}, false calls {len(calls) - right}")
    assert right >= 80 and len(calls) - right <= 2


def test_accession_belongs_to_own_lab_if_any_row_matches(spark):
    rows = [
        sample(["N_A1C"], accession_id="own", virus_name="-OWN-"),
        sample(["N_A2C"], accession_id="own", virus_name="-LAB-"),
        sample(["N_A1C", "N_A2C"], accession_id=None),
        sample(["N_A1C", "N_A2C", "N_A3C"], accession_id="outside"),
        sample(["E_A1C"], accession_id="alone", virus_name="-OWN-"),
    ]
    expected = [("own", 2, "outside", 2 / 3), ("alone", 1, None, None)]
    assert_same_rows(
        neighbours.find_nearest_external_neighbours(make_dataframe(spark, rows)),
        expected,
    )


def test_cluster_spans_long_chain_and_excludes_swaps_and_other_locations(spark):
    substitutions = [f"Spike_A{position}C" for position in range(60)]
    rows = [
        sample(substitutions[:length], location_path="here") for length in range(1, 61)
    ]
    rows += [sample([*substitutions[:58], "N_A1C", "N_A2C"], location_path="here")]
    rows += [sample([*substitutions, "N_A1C"], location_path="there")]
    assert collect_rows(local_clusters(make_dataframe(spark, rows))) == [
        ("here", substitutions[0], 60, 60, None, None)
    ]


def test_cooccurrence_when_common_substitutions_exceed_block_size(spark):
    substitutions = [f"Spike_A{position}C" for position in range(1100)]
    pairs = cooccurrence(
        make_dataframe(spark, [sample(substitutions), sample(substitutions[:3]), {}]),
        min_support=0.3,
    )
    counts = (
        pairs.filter("substitution_a < substitution_b").groupBy("pair_count").count()
    )
    assert_same_rows(counts, [(1, 1100 * 1099 // 2 - 3), (2, 3)])


def test_finds_common_haplotypes_when_sketch_overflows(spark, tmp_path):
    rows = [sample([f"N_A{position}C"]) for position in range(98_000)]
    for name, count in {"E_A1C": 1750, "E_A2C": 101, "E_A3C": 100, "E_A4C": 49}.items():
        rows += [sample([name])] * count
    random.Random(4).shuffle(rows)
    append_table_file(tmp_path, "sample_metadata", rows)
    samples = spark.read.parquet(f"{tmp_path}/sample_metadata.parquet")
    brute_force.check_approx_common_haplotypes(
        collect_rows(common_haplotypes(samples)), str(tmp_path)
    )
