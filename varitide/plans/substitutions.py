"""Queries on amino-acid substitutions and haplotypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators import haplotypes, recombinants, signatures, substitutions
from varitide.operators.neighbours import find_nearest_external_neighbours
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.sources.tables import read_table, store_table

PROFILE_LINEAGES = ("BA.1*", "BA.1.1", "BA.5.*", "XBB*", "AY.*")
TIMELINE_LINEAGES = ("BA.5*", "BA.5.2*", "BQ.1*", "XBB*")


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.samples(spark, data_dir, spread=True)


def substitution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spike substitution frequencies by position and new residue for five lineage globs."""
    return substitutions.profile(_read_samples(spark, data_dir), PROFILE_LINEAGES)


SUBSTITUTION_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{glob}' AS lineage_glob, pos, new_residue, count(accession_id) AS occurrences,
    count(accession_id) / (SELECT count(*) FROM sample_metadata WHERE {sql.matches_any_glob(glob)})
        AS proportion
FROM {sql.PARSED_SUBSTITUTIONS} WHERE {sql.matches_any_glob(glob)} AND gene = 'Spike' AND pos IS NOT NULL GROUP BY 2, 3
""" for glob in PROFILE_LINEAGES)


def substitution_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly frequencies of Spike substitutions common in BA.5, BQ.1 and XBB combined."""
    return substitutions.timeline(_read_samples(spark, data_dir), TIMELINE_LINEAGES)


def timeline_sql(condition: str) -> str:
    return f"""
WITH cohort AS (
    SELECT *, count(*) OVER (PARTITION BY collection_week) AS week_total,
        count(*) OVER () AS cohort_size
    FROM {sql.SAMPLES} WHERE {condition}
), common AS (
    FROM (SELECT accession_id, collection_week, week_total, cohort_size,
              {sql.UNNEST_SPIKE_SUBSTITUTIONS} AS substitution FROM cohort)
    QUALIFY 2 * count(*) OVER (PARTITION BY substitution) >= cohort_size
)
SELECT collection_week, substitution, week_total, count(accession_id) AS occurrences,
    occurrences / week_total AS frequency
FROM common WHERE collection_week IS NOT NULL GROUP BY 1, 2, 3
"""


SUBSTITUTION_TIMELINE_SQL = f"""
SELECT *, TRY_CAST(regexp_extract(substitution, '[0-9]+') AS INT) AS pos,
    row_number() OVER (ORDER BY pos NULLS LAST, substitution, collection_week) AS row_no
FROM ({timeline_sql(sql.matches_any_glob(*TIMELINE_LINEAGES))})
"""


def substitution_long_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode each sample's substitutions into separate rows and store the long-format table."""
    exploded_substitutions = substitutions.unpack_substitutions(
        _read_samples(spark, data_dir)
    )
    return store_table(
        exploded_substitutions,
        f"{inputs.resolve_output_folder(spark, output)}/substitutions",
    )


SUBSTITUTION_LONG_TABLE_SQL = f"""
SELECT accession_id, match_no, gene, old_residue, pos, new_residue FROM {sql.PARSED_SUBSTITUTIONS}
"""


def substitution_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each substitution's frequency, date range, lineages and countries."""
    return substitutions.catalog(_read_samples(spark, data_dir))


SUBSTITUTION_CATALOG_SQL = f"""
WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY substitution, pango_lineage) AS in_lineage
    FROM (SELECT pango_lineage, country, day, unnest(found) AS substitution FROM {sql.SUBSTITUTION_SETS})
)
SELECT substitution, count(*) AS sample_count,
    count(*) / (SELECT count(*) FROM sample_metadata) AS frequency,
    count(DISTINCT pango_lineage) AS distinct_lineages,
    first(pango_lineage ORDER BY in_lineage DESC, pango_lineage)
        FILTER (pango_lineage IS NOT NULL) AS top_lineage,
    count(DISTINCT country) AS distinct_countries, min(day) AS first_date, max(day) AS last_date
FROM carried GROUP BY 1
"""


def cohort_substitution_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank substitutions by absolute frequency difference between the BQ.1 and BA.5 cohorts."""
    return substitutions.compare_cohorts(
        _read_samples(spark, data_dir), ["BQ.1", "BQ.1.*"], ["BA.5", "BA.5.*"]
    )


COHORT_SUBSTITUTION_CONTRAST_SQL = f"""
WITH members AS (
    SELECT found, lineage_group = 'BQ.1.*' AS in_a,
        count(*) FILTER (in_a) OVER () AS size_a, count(*) FILTER (NOT in_a) OVER () AS size_b
    FROM {sql.SUBSTITUTION_SETS} WHERE lineage_group IN ('BQ.1.*', 'BA.5.*')
), counts AS (
    SELECT substitution, size_a, size_b,
        count(*) FILTER (in_a) AS count_a, count(*) FILTER (NOT in_a) AS count_b
    FROM (SELECT *, unnest(found) AS substitution FROM members) GROUP BY ALL
)
SELECT substitution, count_a, count_b, count_a / size_a AS share_a, count_b / size_b AS share_b,
    ((2 * count_a + 1) / (2 * (size_a - count_a) + 1))
        / ((2 * count_b + 1) / (2 * (size_b - count_b) + 1)) AS odds_ratio,
    row_number() OVER (ORDER BY abs(count_a * size_b - count_b * size_a) DESC, substitution)
        AS row_no
FROM counts WHERE size_a > 0 AND size_b > 0
"""


def substitution_region_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly regional percentages of Spike substitutions in at least 1% of all samples."""
    return substitutions.regional_spread(_read_samples(spark, data_dir))


_COMMON_SPIKE_SUBSTITUTIONS = f"""(
    SELECT substitution, count(*) AS carriers
    FROM (SELECT unnest(spike) AS substitution FROM {sql.SUBSTITUTION_SETS})
    GROUP BY 1 HAVING 100 * count(*) >= (SELECT count(*) FROM sample_metadata)
)"""

SUBSTITUTION_REGION_PROPORTION_SQL = f"""
WITH used AS (
    SELECT region_code, collection_month, spike,
        count(*) OVER (PARTITION BY region_code, collection_month) AS sequencing_volume
    FROM {sql.SUBSTITUTION_SETS}
    WHERE accession_id IS NOT NULL AND region_code IS NOT NULL AND collection_month IS NOT NULL
)
SELECT substitution, region_code, collection_month, sequencing_volume, count(*) AS carrier_count,
    {sql.percent("count(*)", "sequencing_volume")} AS proportion
FROM (SELECT *, unnest(spike) AS substitution FROM used) JOIN {_COMMON_SPIKE_SUBSTITUTIONS} USING (substitution)
GROUP BY 1, 2, 3, 4
"""


def emerging_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutions whose frequency at least doubled month over month to 1% or more."""
    return substitutions.emerging(_read_samples(spark, data_dir))


EMERGING_SUBSTITUTIONS_SQL = f"""
WITH used AS (
    SELECT collection_month, 12 * year(day) + month(day) AS month_no, found
    FROM {sql.SUBSTITUTION_SETS} WHERE day IS NOT NULL
), totals AS (
    SELECT month_no, count(*) AS total FROM used GROUP BY 1
), counts AS (
    SELECT collection_month, month_no, substitution, count(*) AS hits,
        month_no = min(month_no) OVER (PARTITION BY substitution) AS is_new
    FROM (SELECT *, unnest(found) AS substitution FROM used) GROUP BY 1, 2, 3
)
SELECT c.collection_month, c.substitution, c.hits AS sample_count, c.hits / t.total AS frequency,
    coalesce(p.hits, 0) AS previous_count, previous_count / pt.total AS previous_frequency, c.is_new
FROM counts c
JOIN totals t ON t.month_no = c.month_no
JOIN totals pt ON pt.month_no = c.month_no - 1
LEFT JOIN counts p ON p.month_no = c.month_no - 1 AND p.substitution = c.substitution
WHERE 100 * c.hits >= t.total AND c.hits * pt.total >= 2 * previous_count * t.total
"""


def substitution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amino-acid variability by gene and position."""
    return substitutions.hotspots(_read_samples(spark, data_dir))


SUBSTITUTION_HOTSPOTS_SQL = f"""
WITH changes AS (
    SELECT *, count(*) OVER (PARTITION BY gene, pos, new_residue) AS carriers
    FROM (SELECT DISTINCT sample_no, gene, pos, new_residue FROM {sql.PARSED_SUBSTITUTIONS})
    WHERE pos IS NOT NULL
)
SELECT gene, pos, count(DISTINCT sample_no) AS changed_rows,
    count(DISTINCT sample_no) / (SELECT count(*) FROM sample_metadata) AS frequency,
    count(DISTINCT new_residue) AS distinct_residues,
    first(new_residue ORDER BY carriers DESC, new_residue) AS top_residue,
    count(*) FILTER (new_residue = 'del') AS deletion_rows,
    count(*) FILTER (new_residue = 'stop') AS stop_rows
FROM changes GROUP BY 1, 2
"""


def lineage_defining_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineage's defining substitutions and their frequency in other lineages."""
    return signatures.defining_substitutions(_read_samples(spark, data_dir))


_PROFILED_SAMPLES = f"(FROM {sql.SUBSTITUTION_SETS} WHERE len(found) > 0 AND pango_lineage <> 'Unassigned')"

LINEAGE_DEFINING_SUBSTITUTIONS_SQL = f"""
WITH used AS (
    SELECT pango_lineage, found, count(*) OVER (PARTITION BY pango_lineage) AS lineage_rows,
        count(*) OVER () AS all_rows
    FROM {_PROFILED_SAMPLES}
)
SELECT pango_lineage, substitution, lineage_rows, count(*) AS carrier_rows,
    count(*) / lineage_rows AS frequency,
    (sum(count(*)) OVER (PARTITION BY substitution) - count(*))
        / nullif(max(all_rows) - lineage_rows, 0) AS outside_frequency
FROM (SELECT *, unnest(found) AS substitution FROM used)
GROUP BY 1, 2, 3 QUALIFY 2 * count(*) >= lineage_rows
"""


def convergent_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutions acquired independently by multiple lineages."""
    return signatures.convergent_substitutions(_read_samples(spark, data_dir))


CONVERGENT_SUBSTITUTIONS_SQL = rf"""
WITH typical AS (
    SELECT *, regexp_replace(pango_lineage, '\.[^.]*$', '') AS parent
    FROM ({LINEAGE_DEFINING_SUBSTITUTIONS_SQL})
)
SELECT substitution, count(*) AS gain_count,
    string_agg(pango_lineage, ',' ORDER BY pango_lineage) AS gaining_lineages,
    sum(carrier_rows)::BIGINT AS carrier_rows
FROM typical child
WHERE parent IN (SELECT pango_lineage FROM {_PROFILED_SAMPLES})
  AND NOT EXISTS (
      FROM typical t WHERE t.pango_lineage = child.parent AND t.substitution = child.substitution)
GROUP BY 1 HAVING count(*) >= 2
"""


def lineage_outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers from each lineage's profile, likely miscalls or low-quality sequences."""
    return signatures.outlier_samples(_read_samples(spark, data_dir))


LINEAGE_OUTLIER_SAMPLES_SQL = f"""
WITH profiles AS (
    SELECT pango_lineage, list(substitution) AS typical
    FROM ({LINEAGE_DEFINING_SUBSTITUTIONS_SQL}) GROUP BY 1
), compared AS (
    SELECT *, len(list_intersect(found, coalesce(typical, []))) AS shared
    FROM {_PROFILED_SAMPLES} LEFT JOIN profiles USING (pango_lineage)
)
SELECT accession_id, pango_lineage, len(found)::INT AS substitution_count,
    (len(found) - shared)::INT AS extra_count,
    (coalesce(len(typical), 0) - shared)::INT AS missing_count
FROM compared WHERE extra_count + missing_count >= 10
"""


def substitution_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of Spike substitutions that co-occur in at least 1% of all samples."""
    return haplotypes.cooccurrence(_read_samples(spark, data_dir))


SUBSTITUTION_COOCCURRENCE_SQL = f"""
WITH kinds AS (
    SELECT row_number() OVER () AS kind, spike, count(*) AS samples FROM {sql.SUBSTITUTION_SETS} GROUP BY spike
), carried AS MATERIALIZED (
    FROM (SELECT kind, samples, unnest(spike) AS substitution FROM kinds)
    JOIN {_COMMON_SPIKE_SUBSTITUTIONS} USING (substitution)
), pairs AS (
    SELECT a.substitution AS substitution_a, b.substitution AS substitution_b,
        sum(a.samples)::BIGINT AS pair_count, a.carriers AS count_a, b.carriers AS count_b
    FROM carried a JOIN carried b ON a.kind = b.kind AND a.substitution < b.substitution
    GROUP BY ALL
)
SELECT *, pair_count / (count_a + count_b - pair_count) AS jaccard,
    pair_count * (SELECT count(*) FROM sample_metadata) / (count_a * count_b) AS lift
FROM pairs WHERE 100 * pair_count >= (SELECT count(*) FROM sample_metadata)
"""


def top_spike_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent Spike haplotypes for each month."""
    return haplotypes.top_haplotypes(_read_samples(spark, data_dir))


TOP_SPIKE_HAPLOTYPES_SQL = f"""
WITH used AS (
    SELECT collection_month, pango_lineage, array_to_string(spike, ',') AS haplotype,
        count(*) OVER (PARTITION BY collection_month, spike, pango_lineage) AS in_lineage
    FROM {sql.SUBSTITUTION_SETS} WHERE collection_month IS NOT NULL AND len(spike) > 0
)
SELECT collection_month,
    row_number() OVER (PARTITION BY collection_month ORDER BY count(*) DESC, haplotype)::INT
        AS row_no,
    haplotype, count(*) AS sample_count,
    count(*) / sum(count(*)) OVER (PARTITION BY collection_month) AS share,
    first(pango_lineage ORDER BY in_lineage DESC, pango_lineage)
        FILTER (pango_lineage IS NOT NULL) AS top_lineage
FROM used GROUP BY collection_month, haplotype QUALIFY row_no <= 10
"""


def local_haplotype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely transmission clusters by linking a location's haplotypes one substitution apart."""
    return haplotypes.local_clusters(_read_samples(spark, data_dir))


def nearest_outside_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a nearest external neighbour for each in-house sample to help trace its origin."""
    return find_nearest_external_neighbours(_read_samples(spark, data_dir))


def recombinant_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for recombinants of two lineages, reporting the likely parents and breakpoint."""
    aliases = read_table(spark, data_dir, "lineage_aliases")
    return recombinants.screen_recombinants(_read_samples(spark, data_dir), aliases)
