"""Tests for code paths specific to large inputs: slicing, multi-level merges and shuffle joins."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.awkward import write_edge_case_tables
from tests.builders import make_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from varitide.operators import components
from varitide.operators.aliases import resolve_aliases
from varitide.operators.components import with_components
from varitide.operators.ordering import (
    RunningAggregate,
    row_counter,
    runs,
    with_running_totals,
)
from varitide.plans.catalog import standing_queries

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_carry_across_slices_of_skewed_group(spark):
    rng = random.Random(1)
    sizes = {"hot": 700, "small": 3, "single": 1, None: 150}
    values = {
        group: [rng.randrange(9) for _ in range(size)] for group, size in sizes.items()
    }
    rows = [
        (group, index, value)
        for group in values
        for index, value in enumerate(values[group])
    ]
    result = with_running_totals(
        spark.createDataFrame(rows, "group string, at int, value int"),
        ["at"],
        ["group"],
        total=RunningAggregate(col("value")),
        row_no=row_counter(),
    )
    expected = [
        (group, index, group_values[index], total, index + 1)
        for group, group_values in values.items()
        for index, total in enumerate(accumulate(group_values))
    ]
    assert_same_rows(result, expected)


def test_runs_are_merged_across_slices(spark):
    rng = random.Random(2)
    states = {
        "steady": ["a"] * 300 + ["b"],
        "restless": [rng.choice(["a", "a", "a", None]) for _ in range(400)],
        "brief": [None],
    }
    rows = [
        (group, index, state)
        for group in states
        for index, state in enumerate(states[group])
    ]
    events = spark.createDataFrame(rows, "group string, at int, value string")
    expected = []
    for group, group_states in states.items():
        start = 0
        for run_no, (state, members) in enumerate(groupby(group_states), 1):
            end = start + len(list(members))
            expected.append(
                (
                    group,
                    run_no,
                    state,
                    end - start,
                    start,
                    end % len(group_states) or None,
                )
            )
            start = end
    actual = runs(events, ["group"], ["at"], ["value"])
    columns = (
        "group",
        "run_no",
        "state.value",
        "run_length",
        "starts_at.at",
        "next_at.at AS next",
    )
    assert_same_rows(actual.selectExpr(*columns), expected)


@pytest.mark.parametrize("links_per_task", [0, 250_000])
def test_connected_components_of_long_chain_star_and_cycle(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", links_per_task)
    chain = [(node, node + 1) for node in range(3000)]
    star = [(-1, node) for node in range(4000, 6000)]
    cycles = [(7000, 7001), (7001, 7002), (7002, 7000), (7001, 7000), (8000, 8000)]
    expected = [
        range(3001),
        [-1, *range(4000, 6000)],
        range(7000, 7003),
        [8000],
        [9000],
    ]
    nodes = spark.createDataFrame(
        [(node,) for members in expected for node in members], "node long"
    )
    edges = spark.createDataFrame(chain + star + cycles, "a long, b long")
    nodes_by_component = defaultdict(set)
    for node, component in with_components(nodes, edges).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, expected)
    )


def test_long_alias_chains_resolve_and_cycles_yield_null(spark):
    targets = {f"A{number}": f"A{number - 1}.{number}" for number in range(1, 151)}
    targets |= {"X": "Y.1", "Y": "Z", "Z": "X.2", "INTO": "X.3", "SELF": "SELF"}
    rows = [
        {"alias_name": alias, "stands_for": target} for alias, target in targets.items()
    ]
    resolved = {
        row[0]: row[1:]
        for row in collect_rows(
            resolve_aliases(make_dataframe(spark, rows, "lineage_aliases"))
        )
    }
    assert resolved["A150"] == (".".join(["A0", *map(str, range(1, 151))]), 150)
    assert {resolved[alias] for alias in ("X", "Y", "Z", "INTO", "SELF")} == {
        (None, None)
    }


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=12)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "approx_monthly_diversity",
        "collection_date_estimate",
        "frequency_grouped",
        "lineage_group_classifier",
        "lineage_assignment_history",
        "lineage_outlier_samples",
        "lineage_reassignments",
        "local_haplotype_clusters",
        "location_volume_rollup",
        "nearest_outside_sample",
        "refresh_region_proportion",
        "registry_person_clusters",
        "registry_reinfections",
        "submission_package",
        "substitution_cooccurrence",
        "upsert_samples",
        "validate_samples",
        "watchlist_region_proportion",
    ],
)
def test_large_input_code_paths_match_reference(spark, awkward_dir, name):
    query = standing_queries()[name]
    result = query.run(spark, awkward_dir).toArrow()
    if query.sql:
        assert_matches_sql(result, query.sql, awkward_dir)
    else:
        getattr(brute_force, f"check_{name}")(collect_rows(result), awkward_dir)
