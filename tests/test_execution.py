"""Test job execution: scan pruning, predicate pushdown, shuffles, broadcast limits and retries."""

from __future__ import annotations

import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import make_example_samples, make_dataframe, read_output_rows
from varitide.jobs import extract
from varitide.jobs.extract import ExtractOptions, extract_table
from varitide.jobs.staging import MonthPartitionedTable
from varitide.jobs.submission import build_package
from varitide.operators import regions, substitutions
from varitide.operators.enrichment import enrich
from varitide.operators.filters import Periods, select_samples
from varitide.operators.haplotypes import top_haplotypes
from varitide.operators.joins import lookup_join
from varitide.operators.revisions import deduplicate
from varitide.plans import inputs
from varitide.runtime import BROADCAST_LIMIT_SETTING, apply_join_hint, get_shared_folder
from varitide.sources.keyed_table import KeyedTable


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def samples(spark, data_root):
    return inputs.samples(spark, f"{data_root}/sf0.001")


def steps(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_region_proportion_uses_one_pruned_scan_and_one_shuffle(samples, plan):
    plan_text = plan(regions.region_proportion(samples, ["BA.5*"], own_lab_only=True))
    assert (steps(plan_text).count("Scan"), steps(plan_text).count("Exchange")) == (
        1,
        1,
    )
    assert "aa_substitutions" not in plan_text
    assert "StringContains(virus_name,-OWN-)" in plan_text
    assert not re.search(r"Condition : .*(regexp_extract|RLIKE)", plan_text)


def test_extract_pushes_down_filters_and_avoids_python_udfs(samples, plan):
    plan_text = plan(enrich(select_samples(samples, ["Russia"], ["BA.1", "AY.*"])))
    assert "StringContains(location_path,Russia)" in plan_text
    assert "StringStartsWith(pango_lineage,AY.)" in plan_text
    assert set(steps(plan_text)) <= {"Scan", "ColumnarToRow", "Filter", "Project"}


def test_extract_pushes_down_glob_prefixes(samples, tmp_path, plan):
    options = ExtractOptions(["Russia", "^Asia ?/"], ["BA.1.*", "BA.[!1]", "AY.?"])
    with mock.patch.object(
        extract, "write_delimited", wraps=extract.write_delimited
    ) as write_spy:
        extract_table(samples, str(tmp_path), options)
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan(write_spy.call_args.args[0])
    )
    assert all(
        f"StringStartsWith(pango_lineage,{prefix})" in pushed_filters
        for prefix in ("AY.", "BA.")
    )


def test_build_package_reads_sequences_once(spark, samples, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fasta_df = make_dataframe(
        spark, [{"fasta_id": 1, "fasta_text": ">a\nACGT"}], "fasta_files"
    )
    manifest_df = build_package(
        fasta_df.mapInArrow(count_rows, fasta_df.schema), samples, str(tmp_path)
    )
    assert manifest_df.count() == rows_read.value == 1


def test_keyed_table_filters_by_key_with_broadcast_join_and_no_shuffle(
    spark, tmp_path, plan
):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(1000))
    table.merge(spark.range(500))
    nodes = steps(plan(table.read(only=spark.range(3))))
    assert "BroadcastHashJoin" in nodes and "Exchange" not in nodes


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_balances_skewed_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    skewed_df = session.range(90_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = session.range(45_000).selectExpr("id AS key", "id AS found")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("found"))
        .collect()
    )
    assert joined_df.columns == ["id", "key", "found"]
    assert max(row[1] for row in partition_counts) < 2 * 90_000 / 30
    assert sum(row[1] for row in partition_counts) == 90_000
    assert sum(row[2] for row in partition_counts) == (
        30_000 if hot_key == "NULL" else 60_000
    )


def test_registry_cleaning_avoids_shuffles_and_python_udfs(spark, data_root, plan):
    nodes = set(steps(plan(inputs.registry(spark, f"{data_root}/sf0.001"))))
    assert nodes <= {"Scan", "ColumnarToRow", "Project", "Union"}


def test_hot_keys_are_reduced_before_the_shuffle(samples, plan):
    for df in (deduplicate(samples), substitutions.count_period_mentions(samples)):
        nodes = steps(plan(df))
        assert (
            nodes[nodes.index("Exchange") - 1].endswith("Aggregate")
            and "Window" not in nodes
        )
    nodes = steps(plan(top_haplotypes(samples)))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_analysis_of_monthly_table_prunes_partitions(spark, tmp_path, plan):
    table = MonthPartitionedTable(spark, str(tmp_path))
    table.load(make_dataframe(spark, make_example_samples()))
    plan_text = plan(
        regions.region_proportion(table.read(), ["*"], Periods("month", "2022-02"))
    )
    assert re.search(r"PartitionFilters: .*collection_month#\d+ >= 2022-02", plan_text)


def test_join_hint_broadcasts_based_on_measured_size(spark, samples, plan):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    try:
        narrow_df = apply_join_hint(samples.select("accession_id"))
        wide_df = apply_join_hint(samples.select("accession_id", "aa_substitutions"))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert "BroadcastHashJoin" in steps(plan(samples.join(narrow_df, "accession_id")))
    assert "SortMergeJoin" in steps(plan(samples.join(wide_df, "accession_id")))


@pytest.mark.parametrize("compression", [None, "xz"])
def test_task_retry_does_not_duplicate_rows_or_counts(spark, tmp_path, compression):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up: the executor is lost")

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    result = extract_table(df, str(tmp_path), ExtractOptions(compression=compression))
    assert (result.rows_read, result.rows_kept) == (100_000, 100_000)
    assert sorted(int(row["id"]) for row in read_output_rows(result.path)) == list(
        range(100_000)
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
