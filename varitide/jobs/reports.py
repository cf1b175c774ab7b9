"""Report job metrics and quarantine rejected rows so that no data is dropped silently."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from varitide.sources.files import write_bytes
from varitide.sources.tables import with_case_sensitive_names, write_table

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the figures and keep them in the folder as ``_report.json``, which table readers skip."""
    report_json = json.dumps(metrics)
    log.info("%s: %s", folder, report_json)
    write_bytes(spark, f"{folder}/_report.json", report_json.encode())


def set_aside(rows: DataFrame, path: str, what: str) -> int:
    """Quarantine rejected rows at `path`, report their count, and warn if there are any."""
    observation = Observation()
    write_table(
        with_case_sensitive_names(rows).observe(observation, count("*").alias("rows")),
        path,
    )
    row_count = observation.get["rows"]
    write_report(rows.sparkSession, path, rows=row_count)
    if row_count:
        log.warning("%s: %d, listed in %s", what, row_count, path)
    return row_count
