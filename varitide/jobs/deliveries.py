"""Jobs that run directly on delivered dumps, regardless of headers or compression format."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    min_by,
)

from varitide.jobs.reports import set_aside
from varitide.jobs.surveillance import RunSettings, build_analyses
from varitide.operators.enrichment import ENRICHMENT_INPUTS, enrich
from varitide.operators.joins import lookup_join
from varitide.operators.ordering import (
    RunningAggregate,
    row_counter,
    with_running_totals,
)
from varitide.operators.revisions import drop_null_accessions
from varitide.operators.substitutions import PROFILE_INPUTS
from varitide.runtime import materialize, run_concurrently, stage
from varitide.schema import SAMPLE_FIELDS
from varitide.sources.dumps import load_dump_files, scan_dumps
from varitide.sources.files import list_files
from varitide.sources.tables import store_table, write_table
from varitide.sources.unpacking import DumpLayout

_ANALYSED_COLUMNS = tuple(dict.fromkeys([*PROFILE_INPUTS, *ENRICHMENT_INPUTS]))


def analyse_deliveries(
    files: DataFrame, folder: str, settings: RunSettings
) -> DataFrame:
    """Write the four analyses for overlapping dumps and return their union in long format.

    For each accession, only records from its latest delivery are used. Records without an
    accession are all kept. Each file's status is written to ``deliveries``. Output from previous
    runs is not reused.

    Args:
        files: See `scan_dumps`. A higher ``file_id`` means a later delivery.
    """
    scan = scan_dumps(files, columns=_ANALYSED_COLUMNS)
    records = scan.records()
    latest_ids = (
        drop_null_accessions(records)
        .groupBy("accession_id")
        .agg(F.max("file_id").alias("last_id"))
    )
    latest_records = lookup_join(records, latest_ids, ["accession_id"], "left").filter(
        col("file_id") == coalesce("last_id", "file_id")
    )
    samples = stage(enrich(latest_records, site=settings.site))

    period_column = settings.periods.column
    change_label = concat("pos", "new_residue")
    columns_by_analysis = {
        "region_proportion": (
            period_column,
            "region_code",
            "lineage_count",
            "proportion",
        ),
        "lineage_composition": (
            period_column,
            "lineage_prepared",
            "sample_count",
            "share",
        ),
        "substitution_profile": (
            "lineage_glob",
            change_label,
            "occurrences",
            "proportion",
        ),
        "substitution_timeline": (
            period_column,
            "substitution",
            "occurrences",
            "frequency",
        ),
    }

    def write_analysis(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        *label_and_count_columns, share_column = columns_by_analysis[name]
        result = store_table(compute(), f"{folder}/{name}")
        return result.select(
            lit(name), *label_and_count_columns, col(share_column).cast("double")
        )

    statuses = scan.files.select(
        "file_id", "file_name", "file_status", "problem", "rows_read"
    )
    analyses = build_analyses(samples, settings)
    write_tasks = [
        partial(write_analysis, name, compute)
        for name, (compute, _) in analyses.items()
    ]
    _, *results = run_concurrently(
        files.sparkSession,
        [partial(write_table, statuses, f"{folder}/deliveries"), *write_tasks],
    )
    output_columns = (
        "analysis_name",
        "group_label",
        "item_label",
        "item_count",
        "item_share",
    )
    return reduce(DataFrame.union, results).toDF(*output_columns)


def analyse_folder(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    settings: RunSettings,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run `analyse_deliveries` on the dumps in `input_dir`.

    Args:
        order: File names in delivery order. Unlisted files are treated as later deliveries,
            ordered by modification time.
    """
    rank_by_name = {name: rank for rank, name in enumerate(order)}
    sorted_files = sorted(
        (
            rank_by_name.get(unquote(file.uri.rpartition("/")[2]), len(order)),
            file.modified,
            file.uri,
        )
        for file in list_files(spark, input_dir)
    )
    id_lookup = {
        "file_uri": pa.array([uri for *_, uri in sorted_files], pa.string()),
        "file_id": pa.array(range(len(sorted_files)), pa.int64()),
    }
    files = load_dump_files(spark, input_dir).drop("file_id")
    files_with_ids = lookup_join(
        files, spark.createDataFrame(pa.table(id_lookup)), ["file_uri"]
    )
    return analyse_deliveries(files_with_ids, folder, settings)


def profile_dump_columns(
    files: DataFrame, folder: str, coverage_percent: int = 90
) -> DataFrame:
    """Profile the completeness, cardinality and top value of each column in the accepted dumps.

    Values are the raw cell text. For duplicate headers, only the first column is used. Value counts
    and frequencies are written to ``frequencies``, and rejected files are listed in ``rejected``.
    ``values_to_cover`` is the number of most frequent values needed to cover `coverage_percent` of
    the non-null cells.
    """
    scan = scan_dumps(files, layout=DumpLayout(keep_repeats=False), as_text=True)
    set_aside(scan.rejected(), f"{folder}/rejected", "rejected dumps")
    column_stats = materialize(
        scan.files.select(explode("headers").alias("header_name"), "rows_read")
        .groupBy("header_name")
        .agg(F.count("*").alias("file_count"), F.sum("rows_read").alias("total_count"))
    )
    known_cells = map_from_arrays(
        lit([field.header for field in SAMPLE_FIELDS]),
        array([field.name for field in SAMPLE_FIELDS]),
    )
    all_cells = map_concat(known_cells, coalesce("other_columns", create_map()))
    values = (
        scan.records().select(explode(all_cells).alias("header_name", "value")).dropna()
    )
    value_counts = values.groupBy("header_name", "value").agg(
        F.count("*").alias("value_count")
    )
    count = col("value_count")
    total = col("total_count")
    ranked = with_running_totals(
        value_counts,
        [count.desc(), "value"],
        ["header_name"],
        rank=row_counter(),
        so_far=RunningAggregate(count),
    )
    non_null_stats = ranked.groupBy("header_name").agg(
        F.sum(count).alias("filled_count"), F.count("*").alias("distinct_count")
    )
    column_stats = materialize(
        column_stats.join(non_null_stats, "header_name", "left").fillna(0)
    )
    frequency_columns = {
        "frequency": count / total,
        "cum_frequency": col("so_far") / total,
    }
    with_totals = lookup_join(
        ranked, column_stats.drop("file_count", "distinct_count"), ["header_name"]
    )
    frequencies = store_table(
        with_totals.withColumns(frequency_columns), f"{folder}/frequencies"
    )

    needed_for_coverage = 100 * (col("so_far") - count) < coverage_percent * col(
        "filled_count"
    )
    top_values = frequencies.filter(needed_for_coverage).groupBy("header_name")
    top_values = top_values.agg(
        min_by("value", "rank").alias("top_value"),
        F.max("frequency").alias("top_frequency"),
        F.count("*").alias("values_to_cover"),
    )
    return column_stats.join(top_values, "header_name", "left").fillna(
        {"values_to_cover": 0}
    )
