from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose
from varitide.llm import queries
from varitide.llm.mixing import plan_mix

SCHEMA = "doc_id long, text string, source string"


def weights(spark, **weight_by_source):
    return documents(
        spark, list(weight_by_source.items()), "source string, weight double"
    )


def check_standard_mix(docs_df, shares_df) -> None:
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text", "source").toArrow())
        expected = conn.sql(queries.SOURCE_TARGETS_SQL).fetchall()
    assert_same_rows(
        shares_df.select("doc_id", "size", "source_size", "target"), expected
    )
    rows = shares_df.collect()
    assert sum(row.taken for row in rows) <= 1.5 * sum(row.size for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_every_mix_prefix_has_target_proportions(spark, as_if_large):
    rows = [(n, prose(n, 10), "abcd"[n % 4]) for n in range(1200)]
    mix = plan_mix(
        documents(spark, rows, SCHEMA), weights(spark, a=3, b=2, c=1, d=None), 0.25
    )
    sorted_rows = sorted(
        collect_rows(mix.documents().select("mix_position", "source", "doc_id"))
    )
    assert [row[0] for row in sorted_rows] == list(range(1, 301))
    for length in range(6, 301, 6):
        counts = Counter(source for _, source, _ in sorted_rows[:length])
        assert counts == {"a": length // 2, "b": length // 3, "c": length // 6}
    source_a_ids = [doc_id for _, source, doc_id in sorted_rows if source == "a"]
    assert len(set(source_a_ids)) == 150 and source_a_ids != sorted(source_a_ids)


def test_redistributes_shortfall_until_no_source_exceeds_max_epochs(spark):
    sizes = {"a": 1, "b": 10, "c": 40, "d": 49}
    rows = [(n, "word", source) for source, size in sizes.items() for n in range(size)]
    mix = plan_mix(
        documents(spark, rows, SCHEMA), weights(spark, a=6, b=1, c=1, d=2), 1.0, 2
    )
    targets_df = mix.shares().select("source", "target").distinct()
    assert_same_rows(targets_df, [("a", 2.0), ("b", 20.0), ("c", 26.0), ("d", 52.0)])


def test_mix_handles_edge_cases_and_is_deterministic(spark):
    rows = [
        (*row, [None, "", "B", "a"][n % 4])
        for n, row in enumerate(make_edge_case_rows())
    ]
    rows += [(n, prose(n, 400), "hot") for n in range(100)] * 2 + [
        (1, None, "wordless")
    ]
    docs_df = documents(spark, rows, SCHEMA)
    mix = queries.plan_standard_mix(docs_df)
    check_standard_mix(docs_df, mix.shares())
    assert_same_rows(
        queries.plan_standard_mix(docs_df.repartition(5)).shares(),
        collect_rows(mix.shares()),
    )
    mixed_df = mix.documents()
    assert set(mixed_df.columns) == {*docs_df.columns, "mix_epoch"}
    assert mixed_df.count() == sum(row.copies for row in mix.shares().collect())


def test_empty_input_returns_empty_mix(spark):
    mix = queries.plan_standard_mix(documents(spark, [], SCHEMA))
    assert mix.shares().count() == mix.documents().count() == 0


def test_plan_mix_rejects_zero_max_epochs(spark):
    with pytest.raises(ValueError, match="epoch"):
        plan_mix(documents(spark, [], SCHEMA), weights(spark), max_epochs=0)


def test_source_mix_query_meets_source_targets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    check_standard_mix(
        queries.read_corpus(spark, data_dir), queries.source_mix(spark, data_dir)
    )
