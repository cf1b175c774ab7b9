"""Queries that clean the test registries and link them to each other and to sequenced samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.jobs.registry import MergedRegistry, export_sheets, export_workbooks
from varitide.operators import linkage, people
from varitide.operators.registry import date_audit
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.sources.tables import read_table, write_table


def extract_registry_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize all workbooks to the common schema and write one output per source."""
    workbooks = read_table(spark, data_dir, "registry_workbooks", spread=True)
    return export_workbooks(workbooks, inputs.resolve_output_folder(spark, output))


def normalize_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the three registry sheets to the common schema and write one output per source."""
    return export_sheets(
        inputs.read_registry_sheets(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
    )


NORMALIZE_REGISTRY_SQL = f"SELECT * FROM {sql.REGISTRY}"


def registry_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registry's date cells by value type to show how many can be repaired."""
    return date_audit(inputs.read_registry_sheets(spark, data_dir))


REGISTRY_DATE_AUDIT_SQL = rf"""
WITH cells AS (
    SELECT source_id, unnest(['birth', 'sampled_on']) AS column_name,
        unnest([birth, sampled_on]) AS cell
    FROM {sql.UNREPAIRED_REGISTRY}
)
SELECT source_id, column_name,
    CASE WHEN cell = '' THEN 'blank'
         WHEN year({sql.parse_full_date("cell")}) = 1900 THEN 'age_as_date'
         WHEN year({sql.parse_full_date("cell")}) = 1905 THEN 'year_as_date'
         WHEN {sql.parse_full_date("cell")} IS NOT NULL THEN 'date'
         WHEN NOT regexp_full_match(cell, '\+?[0-9]+') THEN 'other'
         WHEN TRY_CAST(cell AS INT) BETWEEN 5001 AND 49999 THEN 'serial'
         ELSE 'number'
    END AS cell_kind,
    count(*) AS cell_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_id, column_name) AS share
FROM cells GROUP BY 1, 2, 3
"""


def merge_registry_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the registries sequentially into a table with one record per sample ID."""
    merged_registry = MergedRegistry(
        spark, f"{inputs.resolve_output_folder(spark, output)}/merged_registry"
    )
    for source_id in inputs.REGISTRY_TABLES:
        merged_registry.load(source_id, inputs.registry(spark, data_dir, source_id))
    return merged_registry.records()


MERGE_REGISTRY_SOURCES_SQL = f"""
SELECT sample_id, source_id, full_name, address, birth, sampled_on, test_result,
    count(*) OVER sample AS record_count, count(DISTINCT source_id) OVER sample AS source_count,
    count(DISTINCT nullif(full_name, '')) OVER sample > 1 AS name_conflict
FROM {sql.REGISTRY} WHERE regexp_full_match(sample_id, '[0-9]+')
WINDOW sample AS (PARTITION BY sample_id)
QUALIFY row_number() OVER (
    PARTITION BY sample_id
    ORDER BY source_id DESC, sampled_on DESC, full_name DESC, address DESC, birth DESC,
        test_result DESC) = 1
"""


def registry_sequence_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link in-house samples to the registry and label each matched, unmatched or conflicting."""
    return linkage.link_samples_to_registry(
        inputs.samples(spark, data_dir), inputs.registry(spark, data_dir)
    )


_OWN_SAMPLES_WITH_ID = f"""(
    SELECT *, regexp_extract(virus_name, '-OWN-([0-9]+)/', 1) AS sample_id
    FROM {sql.SAMPLES} WHERE sample_id <> ''
)"""

REGISTRY_SEQUENCE_LINKS_SQL = f"""
SELECT accession_id, sample_id, count(source_id) AS record_count,
    coalesce(string_agg(DISTINCT source_id, ',' ORDER BY source_id), '') AS source_ids,
    min({sql.parse_full_date("sampled_on")}) AS first_sampled_on,
    CASE WHEN record_count = 0 THEN 'unmatched'
         WHEN count(DISTINCT nullif(full_name, '')) > 1 THEN 'conflicting' ELSE 'matched'
    END AS link_status
FROM (SELECT DISTINCT accession_id, sample_id FROM {_OWN_SAMPLES_WITH_ID} WHERE accession_id IS NOT NULL)
LEFT JOIN {sql.REGISTRY} USING (sample_id) GROUP BY 1, 2
"""


def registry_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly test counts, positivity rate and the share of positive swabs sequenced."""
    pcr_tests = inputs.registry(spark, data_dir, "pcr_21-22", "pcr_22-23")
    return linkage.weekly_coverage(pcr_tests, inputs.samples(spark, data_dir))


_IS_POSITIVE = (
    "translate(test_result, 'POSITVERU', 'positveru') IN ('positive', 'true')"
)

REGISTRY_WEEKLY_COVERAGE_SQL = f"""
WITH tests AS (
    SELECT DISTINCT *, {_IS_POSITIVE} AS is_positive FROM {sql.REGISTRY} WHERE source_id <> 'gz'
)
SELECT *, sequenced_count / nullif(positive_count, 0) AS sequenced_share FROM (
    SELECT {sql.week(sql.parse_full_date("sampled_on"))} AS sampling_week, count(*) AS test_count,
        count(*) FILTER (is_positive) AS positive_count, positive_count / test_count AS positivity,
        count(*) FILTER (is_positive AND sample_id IN (SELECT sample_id FROM {_OWN_SAMPLES_WITH_ID}))
            AS sequenced_count
    FROM tests GROUP BY 1
)
"""


def lineage_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lineage composition of in-house samples by patient age band."""
    return linkage.lineages_by_age(
        inputs.samples(spark, data_dir), inputs.registry(spark, data_dir)
    )


LINEAGE_BY_AGE_BAND_SQL = f"""
WITH paired AS (
    SELECT accession_id, lineage_group,
        CASE WHEN regexp_full_match(birth, '[0-9]{{1,3}}') THEN TRY_CAST(birth AS INT)
             WHEN regexp_full_match(birth, '[0-9]{{4}}') OR {sql.parse_full_date("birth")} IS NOT NULL
                 THEN year({sql.parse_full_date("sampled_on")}) - TRY_CAST(birth[1:4] AS INT)
        END AS age
    FROM {_OWN_SAMPLES_WITH_ID} JOIN {sql.REGISTRY} USING (sample_id)
    WHERE accession_id IS NOT NULL AND pango_lineage IS NOT NULL
), cells AS (
    SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 64 THEN '18-64'
                WHEN age BETWEEN 65 AND 120 THEN '65-120' ELSE 'unknown'
           END AS age_band,
        lineage_group, count(DISTINCT accession_id) AS sample_count
    FROM paired GROUP BY 1, 2
)
SELECT *, sample_count / sum(sample_count) OVER (PARTITION BY age_band) AS share FROM cells
"""


def registry_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry entries by person (entity resolution) to identify repeat tests."""
    return people.person_clusters(inputs.registry(spark, data_dir))


REGISTRY_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, full_name, address, birth, count(*) AS records,
        nullif(nullif(full_name, ''), 'Без имени') AS n, nullif(address, '') AS a,
        {sql.parse_full_date("birth")} AS b
    FROM {sql.REGISTRY} GROUP BY full_name, address, birth
), links AS (
    SELECT x.entry AS one, y.entry AS other FROM entries x JOIN entries y USING (n, a)
    UNION SELECT x.entry, y.entry FROM entries x JOIN entries y USING (n, b)
    UNION SELECT x.entry, y.entry FROM entries x JOIN entries y USING (a, b)
), reached AS (
    SELECT entry, entry AS member FROM entries
    UNION SELECT entry, other FROM reached JOIN links ON member = one
)
SELECT e.full_name, e.address, e.birth,
    min(m.full_name || '|' || m.address || '|' || m.birth) AS person_key,
    count(*) AS entry_count, sum(m.records)::BIGINT AS record_count
FROM reached r JOIN entries e ON e.entry = r.entry JOIN entries m ON m.entry = r.member
GROUP BY 1, 2, 3
"""


def registry_probable_person_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find probable person matches across registries and write ties to ``match_groups``."""
    match_result = people.probable_matches(inputs.registry(spark, data_dir))
    write_table(
        match_result.members,
        f"{inputs.resolve_output_folder(spark, output)}/match_groups",
    )
    return match_result.matches


def registry_reinfections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reinfections after a gap of at least 90 days, including lineages where known."""
    return linkage.reinfections(
        inputs.registry(spark, data_dir), inputs.samples(spark, data_dir)
    )


REGISTRY_REINFECTIONS_SQL = f"""
WITH infected AS (
    SELECT person_key, {sql.parse_full_date("sampled_on")} AS swabbed_on,
        CASE WHEN count(DISTINCT pango_lineage) = 1 THEN min(pango_lineage) END AS lineage
    FROM {sql.REGISTRY} r
    JOIN ({REGISTRY_PERSON_CLUSTERS_SQL}) USING (full_name, address, birth)
    LEFT JOIN {_OWN_SAMPLES_WITH_ID} s ON s.sample_id = r.sample_id
    WHERE {_IS_POSITIVE} OR s.sample_id IS NOT NULL GROUP BY 1, 2
)
SELECT now.person_key, earlier.swabbed_on AS previous_sampled_on, now.swabbed_on AS sampled_on,
    (now.swabbed_on - earlier.swabbed_on)::INT AS gap_days, earlier.lineage AS previous_lineage,
    now.lineage
FROM infected now
ASOF JOIN infected earlier
    ON now.person_key = earlier.person_key AND now.swabbed_on > earlier.swabbed_on
WHERE gap_days >= 90
"""
