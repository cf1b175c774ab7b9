"""Helpers for materializing intermediate results, choosing join hints and writing concurrently.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, octet_length, struct

T = TypeVar("T")

BROADCAST_LIMIT_SETTING = "spark.varitide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_BYTES_PER_FIELD = 16
_STAGING_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session uses a temporary directory and any other session fails.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="varitide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that downstream consumers don't each recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and compute an integer aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"] or 0


def is_underpartitioned(df: DataFrame) -> bool:
    """Check whether a scan or materialized DataFrame has at most one partition per two cores."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(materialized_df: DataFrame) -> DataFrame:
    """Repartition the DataFrame across all cores if it is underpartitioned.

    Use before expensive per-row work: adaptive execution sizes partitions by bytes, not by
    downstream compute cost.
    """
    if not is_underpartitioned(materialized_df):
        return materialized_df
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return materialize(materialized_df.repartition(parallelism))


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind the DataFrame to an isolated copy of its session to override settings for a write."""
    spark = rows.sparkSession
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    rows.toDF(
        *[f"_{index}" for index in range(len(rows.columns))]
    ).createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return isolated_session.table(f"{database}.{view_name}").toDF(*rows.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return Spark's Hadoop FileSystem for the path, along with the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def stage(rows: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Stage a large or wide DataFrame as Parquet, which downstream reads can prune and re-split.

    Upstream shuffle files are released immediately. The staged files are deleted when the
    application exits.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "staged")
    with_settings(rows, {**_STAGING_SETTINGS, **(settings or {})}).write.parquet(path)
    file_system, qualified_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(qualified_path)
    return spark.read.schema(rows.schema).parquet(path)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes.

    The library's setting takes precedence, then Spark's threshold if the user has set it, then
    `DEFAULT_BROADCAST_LIMIT`.
    """
    raw_limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    raw_limit = raw_limit or spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", None
    )
    if not raw_limit:
        return DEFAULT_BROADCAST_LIMIT
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", raw_limit.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def measure_for_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its estimated size fits the broadcast limit."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        rows.columns
    )
    materialized_df, estimated_bytes = materialize_with_metric(rows, F.sum(row_bytes))
    return materialized_df, estimated_bytes <= get_broadcast_limit(rows.sparkSession)


def apply_join_hint(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its estimated size.

    Uses a broadcast join within the broadcast limit. Otherwise uses a sort-merge join, for which
    adaptive execution splits skewed keys across tasks.
    """
    materialized_df, can_broadcast = measure_for_broadcast(rows)
    return materialized_df.hint("broadcast" if can_broadcast else "merge")


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Block filter pushdown on the given columns so their expressions are evaluated only once.

    Spark pushes a filter below a projection by inlining the expressions, which doubles the cost
    of a regular expression. It cannot push a filter below a generator that produces the columns.
    """
    barrier_df = rows.withColumn("_once", explode_outer(array(struct(*columns))))
    return barrier_df.withColumns(
        {name: col(f"_once.{name}") for name in columns}
    ).drop("_once")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
