"""Queries that validate the dump, persist it, and apply incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from varitide.jobs.deliveries import analyse_deliveries
from varitide.jobs.quarantine import quarantine_failures
from varitide.jobs.reports import set_aside
from varitide.jobs.staging import MonthPartitionedTable
from varitide.jobs.stores import HistoryStore, RegionalMetricsStore, SampleStore
from varitide.jobs.surveillance import RunSettings, run_surveillance
from varitide.operators import revisions
from varitide.plans import inputs, lineages, regional, substitutions
from varitide.plans import sql_parts as sql
from varitide.sources.tables import read_table

_RUN_SETTINGS = RunSettings(
    regional.FOLLOWED_LINEAGES,
    substitutions.PROFILE_LINEAGES,
    substitutions.TIMELINE_LINEAGES,
)


def _split_into_deliveries(updates: DataFrame) -> list[DataFrame]:
    """Split the updates at the mean ``update_id`` into an earlier and a later delivery."""
    (mean_update_id,) = updates.agg(avg("update_id")).first()
    in_first_delivery = col("update_id") <= (mean_update_id or 0)
    return [updates.filter(in_first_delivery), updates.filter(~in_first_delivery)]


def surveillance_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched dump and the four analyses. Rerun with the same `output` to resume."""
    samples = inputs.samples(spark, data_dir, spread=True)
    return run_surveillance(
        samples, inputs.resolve_output_folder(spark, output), _RUN_SETTINGS
    )


SURVEILLANCE_RUN_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS output_name, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS count_total
FROM ({subquery})
"""
    for name, total_expr, subquery in (
        ("enrich_samples", "count(collection_week)", sql.SAMPLES),
        ("region_proportion", "sum(lineage_count)", regional.REGION_PROPORTION_SQL),
        ("lineage_composition", "sum(sample_count)", lineages.LINEAGE_COMPOSITION_SQL),
        (
            "substitution_profile",
            "sum(occurrences)",
            substitutions.SUBSTITUTION_PROFILE_SQL,
        ),
        (
            "substitution_timeline",
            "sum(occurrences)",
            substitutions.SUBSTITUTION_TIMELINE_SQL,
        ),
    )
)


def dump_folder_analyses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four analyses of overlapping dumps. Later deliveries supersede earlier ones."""
    files = read_table(spark, data_dir, "dump_files", spread=True)
    return analyse_deliveries(
        files, inputs.resolve_output_folder(spark, output), _RUN_SETTINGS
    )


def validate_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the dump into valid and quarantined samples, and count the failures per rule."""
    folder = f"{inputs.resolve_output_folder(spark, output)}/validated"
    return quarantine_failures(inputs.samples(spark, data_dir, spread=True), folder)


VALIDATE_SAMPLES_SQL = rf"""
WITH checked AS (
    SELECT accession_id IS NULL AS no_accession,
        count(accession_id) OVER (PARTITION BY accession_id) > 1 AS repeated_accession,
        location_path IS NULL AS no_location,
        pango_lineage IS NULL AS no_lineage,
        day IS NULL AS no_full_date,
        contains(location_path, 'Russia') AND region_code IS NULL AS no_region,
        sequence_length NOT BETWEEN 0 AND 4294967295 AS bad_length,
        n_content NOT BETWEEN 0 AND 1 OR gc_content NOT BETWEEN 0 AND 1 AS bad_fraction,
        NOT regexp_full_match(
            aa_substitutions, '\((' || {sql.SUBSTITUTION_PATTERN} || '(,' || {sql.SUBSTITUTION_PATTERN} || ')*)?\)'
        ) AS bad_substitutions
    FROM {sql.SAMPLES}
), counts AS (
    SELECT count(nullif(COLUMNS(*), false)), count(*) AS total_rows
    FROM (SELECT *, list_contains([*COLUMNS(*)], true) AS "any" FROM checked)
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE failed_rows)
"""


def stage_samples_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the enriched dump partitioned by month, reload February 2022, and return a summary."""
    samples = inputs.samples(spark, data_dir)
    table = MonthPartitionedTable(
        spark, f"{inputs.resolve_output_folder(spark, output)}/samples_by_month"
    )
    table.load(samples)
    table.reload(samples, "2022-02")
    return table.summary()


STAGE_SAMPLES_BY_MONTH_SQL = f"""
SELECT collection_month, count(*) AS row_count, count(DISTINCT accession_id) AS accession_count,
    count(*) FILTER (own_lab) AS own_lab_rows, count(*) FILTER (day IS NULL) AS weekless_rows
FROM {sql.SAMPLES} GROUP BY 1
"""


def deduplicate_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the most recently submitted row for each accession.

    Rows without an accession are counted and quarantined.
    """
    samples = inputs.samples(spark, data_dir)
    quarantine_path = f"{inputs.resolve_output_folder(spark, output)}/without_accession"
    set_aside(
        revisions.without_accession(samples),
        quarantine_path,
        "samples without an accession",
    )
    return revisions.deduplicate(samples)


DEDUPLICATE_SAMPLES_SQL = """
SELECT *, count(*) OVER (PARTITION BY accession_id) AS source_rows
FROM sample_metadata WHERE accession_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession_id
    ORDER BY submission_date DESC, virus_name DESC, location_path DESC, collection_date DESC,
        pango_lineage DESC, variant_name DESC, aa_substitutions DESC, sequence_length DESC,
        is_reference DESC, is_complete DESC, is_high_coverage DESC, is_low_coverage DESC,
        n_content DESC, gc_content DESC, host_species DESC, patient_age DESC, sample_note DESC) = 1
"""


def upsert_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dump, upsert each delivery of updates, and return the resulting samples."""
    store = SampleStore(
        spark, f"{inputs.resolve_output_folder(spark, output)}/sample_store"
    )
    store.load(inputs.samples(spark, data_dir))
    for delivery in _split_into_deliveries(inputs.read_updates(spark, data_dir)):
        store.merge(delivery)
    return store.samples().drop("issued_at")


UPSERT_SAMPLES_SQL = f"""
SELECT *, NULL::BIGINT AS update_id
FROM sample_metadata ANTI JOIN sample_updates USING (accession_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_withdrawn) FROM {sql.LATEST_UPDATES} WHERE NOT is_withdrawn
"""


def lineage_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that the updates added, withdrew or reassigned to another lineage."""
    return revisions.reassignments(
        inputs.samples(spark, data_dir), inputs.read_updates(spark, data_dir)
    )


LINEAGE_REASSIGNMENTS_SQL = f"""
WITH dump AS (
    FROM sample_metadata QUALIFY row_number() OVER (
        PARTITION BY accession_id ORDER BY submission_date DESC, pango_lineage DESC) = 1
)
SELECT CASE WHEN u.is_withdrawn THEN 'withdrawn' WHEN dump.accession_id IS NULL THEN 'added'
            WHEN dump.pango_lineage IS DISTINCT FROM u.pango_lineage THEN 'reassigned'
            ELSE 'unchanged'
       END AS change_kind,
    dump.pango_lineage AS old_lineage,
    CASE WHEN NOT u.is_withdrawn THEN u.pango_lineage END AS new_lineage,
    count(*) AS accession_count
FROM {sql.LATEST_UPDATES} u LEFT JOIN dump ON dump.accession_id = u.accession_id
WHERE NOT (u.is_withdrawn AND dump.accession_id IS NULL) GROUP BY ALL
"""


def lineage_assignment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each delivery of updates and return the version history of each sample."""
    history = HistoryStore(
        spark, f"{inputs.resolve_output_folder(spark, output)}/lineage_history"
    )
    for delivery in _split_into_deliveries(inputs.read_updates(spark, data_dir)):
        history.record(delivery)
    return history.versions()


LINEAGE_ASSIGNMENT_HISTORY_SQL = """
WITH calls AS (
    SELECT DISTINCT accession_id, issued_at, update_id, is_withdrawn,
        CASE WHEN NOT is_withdrawn THEN pango_lineage END AS lineage
    FROM sample_updates WHERE accession_id IS NOT NULL
), marked AS (
    SELECT *, is_withdrawn IS DISTINCT FROM lag(is_withdrawn) OVER timeline
        OR lineage IS DISTINCT FROM lag(lineage) OVER timeline AS opens
    FROM calls WINDOW timeline AS (PARTITION BY accession_id ORDER BY issued_at, update_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY accession_id ORDER BY issued_at, update_id)::INT
        AS version_no
    FROM marked
)
SELECT accession_id, version_no, lineage AS pango_lineage, is_withdrawn,
    min(issued_at) AS valid_from,
    lead(min(issued_at)) OVER (PARTITION BY accession_id ORDER BY version_no) AS valid_to,
    count(*) AS update_count
FROM numbered GROUP BY 1, 2, 3, 4
"""

_REFRESHED_LINEAGES = ("XBB", "XBB.*")


def refresh_region_proportion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the monthly XBB percentage by region, apply updates, and return metrics with deltas."""
    folder = inputs.resolve_output_folder(spark, output)
    store = SampleStore(
        spark, f"{folder}/placed_samples", RegionalMetricsStore.INPUT_COLUMNS
    )
    metrics_store = RegionalMetricsStore(
        store, f"{folder}/regional_figures", _REFRESHED_LINEAGES
    )
    store.load(inputs.samples(spark, data_dir))
    metrics_store.refresh()
    store.merge(inputs.read_updates(spark, data_dir))
    metrics_store.refresh()
    return metrics_store.cells()


_UPDATED_SAMPLES = sql.enriched(f"({UPSERT_SAMPLES_SQL})")

REFRESH_REGION_PROPORTION_SQL = f"""
SELECT region_code, collection_month, coalesce(n.sequencing_volume, 0) AS sequencing_volume,
    coalesce(n.lineage_count, 0) AS lineage_count, n.proportion,
    coalesce(n.sequencing_volume, 0) - coalesce(o.sequencing_volume, 0) AS volume_change,
    coalesce(n.lineage_count, 0) - coalesce(o.lineage_count, 0) AS count_change
FROM ({regional.region_cells_sql("collection_month", _REFRESHED_LINEAGES)}) o
FULL JOIN ({regional.region_cells_sql("collection_month", _REFRESHED_LINEAGES, _UPDATED_SAMPLES)}) n
USING (region_code, collection_month)
WHERE o.sequencing_volume > 0 OR n.sequencing_volume > 0
"""
