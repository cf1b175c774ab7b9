"""Queries for lineage percentages and sequencing coverage by region and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators import composition, coverage, regions
from varitide.operators.filters import Periods
from varitide.operators.watchlist import watched_region_proportions
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.sources.tables import read_table, store_table

FOLLOWED_LINEAGES = ("BA.5", "BA.5.*")


def region_cells_sql(
    period: str, globs: tuple[str, ...], source_sql: str = sql.SAMPLES
) -> str:
    return f"""
SELECT region_code, {period}, count(accession_id) AS sequencing_volume,
    count(accession_id) FILTER ({sql.matches_any_glob(*globs)}) AS lineage_count,
    {sql.percent("lineage_count", "sequencing_volume")} AS proportion
FROM {source_sql} WHERE region_code IS NOT NULL AND {period} IS NOT NULL GROUP BY 1, 2
"""


def region_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequencing volume and BA.5 percentage per region and week."""
    return regions.region_proportion(inputs.samples(spark, data_dir), FOLLOWED_LINEAGES)


REGION_PROPORTION_SQL = region_cells_sql("collection_week", FOLLOWED_LINEAGES)


def region_proportion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% Wilson confidence interval of the BA.5 share per region and week."""
    counts = regions.region_counts(inputs.samples(spark, data_dir), FOLLOWED_LINEAGES)
    return regions.with_wilson_interval(counts)


REGION_PROPORTION_INTERVALS_SQL = f"""
SELECT * EXCLUDE (proportion, n, z, spread),
    (share + z * z / (2 * n) - spread) / (1 + z * z / n) AS share_low,
    (share + z * z / (2 * n) + spread) / (1 + z * z / n) AS share_high
FROM (
    SELECT *, nullif(sequencing_volume, 0) AS n, 1.959963984540054::DOUBLE AS z,
        lineage_count / n AS share,
        z * sqrt(share * (1 - share) / n + z * z / (4 * n * n)) AS spread
    FROM ({REGION_PROPORTION_SQL})
)
"""


def region_proportion_own_lab_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly BQ.1 and XBB percentage of in-house samples, from first occurrence."""
    return regions.region_proportion(
        inputs.samples(spark, data_dir),
        ["BQ.1", "BQ.1.*", "XBB*"],
        Periods("month", "2021-06", "2023-02"),
        clip=True,
        own_lab_only=True,
    )


_OWN_LAB_SAMPLES = f"""(
    FROM {sql.SAMPLES} WHERE own_lab AND collection_month BETWEEN '2021-06' AND '2023-02'
)"""

REGION_PROPORTION_OWN_LAB_CLIPPED_SQL = f"""
FROM ({region_cells_sql("collection_month", ("BQ.1", "BQ.1.*", "XBB*"), _OWN_LAB_SAMPLES)})
QUALIFY max(proportion) OVER (ORDER BY collection_month) > 0
"""


def region_proportion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the BA.5 percentage as a region-by-month matrix for May to October 2022."""
    months = [f"2022-{month:02d}" for month in range(5, 11)]
    periods = Periods("month", months[0], months[-1])
    proportions = regions.region_proportion(
        inputs.samples(spark, data_dir), FOLLOWED_LINEAGES, periods
    )
    matrix = regions.proportion_matrix(proportions, periods, months)
    matrix = matrix.toDF(
        "region_code", *["m" + month.replace("-", "_") for month in months]
    )
    return store_table(
        matrix, f"{inputs.resolve_output_folder(spark, output)}/region_matrix"
    )


_MONTH_COLUMNS = ", ".join(
    f"coalesce(max(proportion) FILTER (collection_month = '2022-{month}'), 0) AS m2022_{month}"
    for month in ("05", "06", "07", "08", "09", "10")
)

REGION_PROPORTION_MATRIX_SQL = f"""
SELECT region_code, {_MONTH_COLUMNS}
FROM ({region_cells_sql("collection_month", FOLLOWED_LINEAGES)})
WHERE collection_month BETWEEN '2022-05' AND '2022-10' GROUP BY region_code
"""


def watchlist_region_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist label's monthly percentage per region, from its first occurrence."""
    watchlist = read_table(spark, data_dir, "lineage_watchlist")
    return watched_region_proportions(inputs.samples(spark, data_dir), watchlist)


WATCHLIST_REGION_PROPORTION_SQL = f"""
WITH used AS (
    SELECT *,
        (SELECT list(watch_label) FROM lineage_watchlist WHERE {sql.WATCHLIST_PREDICATE}) AS labels,
        unnest((SELECT list_distinct(list(watch_label)) FROM lineage_watchlist)) AS watch_label
    FROM {sql.SAMPLES}
    WHERE accession_id IS NOT NULL AND region_code IS NOT NULL AND collection_month IS NOT NULL
), cells AS (
    SELECT watch_label, region_code, collection_month, count(*) AS sequencing_volume,
        count(*) FILTER (list_contains(labels, watch_label)) AS lineage_count,
        {sql.percent("lineage_count", "sequencing_volume")} AS proportion
    FROM used GROUP BY 1, 2, 3
)
FROM cells QUALIFY max(proportion) OVER (PARTITION BY watch_label ORDER BY collection_month) > 0
"""


def dominant_lineage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant lineage group per region and month, and flag when it changes."""
    return composition.dominant_lineages(inputs.samples(spark, data_dir))


DOMINANT_LINEAGE_BY_REGION_SQL = f"""
WITH counts AS (
    SELECT region_code, collection_month, lineage_group, count(*) AS sample_count,
        count(*) / sum(count(*)) OVER (PARTITION BY region_code, collection_month) AS share
    FROM {sql.SAMPLES} WHERE region_code IS NOT NULL AND collection_month IS NOT NULL
    GROUP BY 1, 2, 3
), leaders AS (
    FROM counts WHERE lineage_group IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_code, collection_month ORDER BY sample_count DESC, lineage_group) = 1
)
SELECT *,
    lag(lineage_group) OVER (PARTITION BY region_code ORDER BY collection_month) AS previous_group,
    coalesce(previous_group <> lineage_group, false) AS lead_changed
FROM leaders
"""


def lineage_arrival_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineage's first detection per region and the lag from its first global sample."""
    return composition.regional_arrivals(inputs.samples(spark, data_dir))


LINEAGE_ARRIVAL_BY_REGION_SQL = f"""
WITH used AS (
    SELECT *, min(day) OVER (PARTITION BY pango_lineage) AS world_first
    FROM {sql.SAMPLES} WHERE pango_lineage IS NOT NULL AND day IS NOT NULL
)
SELECT pango_lineage, region_code, min(day) AS first_date, max(day) AS last_date,
    count(*) AS sample_count, min(day - world_first)::INT AS days_after_world,
    rank() OVER (PARTITION BY pango_lineage ORDER BY min(day))::INT AS arrival_rank
FROM used WHERE region_code IS NOT NULL GROUP BY 1, 2
"""


def location_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly volume and distinct lineages by world, continent, country and division."""
    return coverage.volume_rollup(inputs.samples(spark, data_dir, spread=True))


LOCATION_VOLUME_ROLLUP_SQL = f"""
WITH levelled AS (
    SELECT *, unnest([0, 1, 2, 3]) AS place_depth,
        list_transform(string_split(coalesce(location_path, ''), '/'), lambda p: trim(p, ' '))
            AS pieces
    FROM {sql.SAMPLES}
)
SELECT place_depth, coalesce(array_to_string(pieces[1:place_depth], ' / '), '') AS place,
    collection_month, count(accession_id) AS sequencing_volume,
    count(DISTINCT accession_id) AS accession_count,
    count(DISTINCT pango_lineage) AS distinct_lineages
FROM levelled WHERE len(pieces) >= place_depth AND NOT list_contains(pieces[1:place_depth], '')
GROUP BY 1, 2, 3
"""


def submission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the collection-to-submission delay in days per country and month."""
    return coverage.submission_delays(inputs.samples(spark, data_dir))


SUBMISSION_DELAY_SQL = f"""
SELECT country, collection_month, count(*) AS sample_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
    avg(delay) AS mean_days, max(delay) AS max_days
FROM (SELECT *, ({sql.parse_full_date("submission_date")} - day)::INT AS delay FROM {sql.SAMPLES})
WHERE delay >= 0 AND country IS NOT NULL GROUP BY 1, 2
"""


def sequencing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks with no sequenced samples in each region."""
    return coverage.sequencing_gaps(inputs.samples(spark, data_dir))


SEQUENCING_GAPS_SQL = f"""
WITH active AS (
    SELECT DISTINCT region_code, (day - DATE '0001-01-01') // 7 AS week_no
    FROM {sql.SAMPLES} WHERE region_code IS NOT NULL AND day IS NOT NULL
), idle AS (
    SELECT region_code,
        unnest(range(min(week_no), (SELECT max(week_no) FROM active) + 1)) AS week_no
    FROM active GROUP BY region_code
    EXCEPT FROM active
), islands AS (
    SELECT *, DATE '0001-01-01' + 7 * week_no::INT AS monday,
        week_no - row_number() OVER (PARTITION BY region_code ORDER BY week_no) AS island
    FROM idle
)
SELECT region_code, {sql.week("min(monday)")} AS first_week, {sql.week("max(monday)")} AS last_week,
    count(*)::INT AS gap_weeks, max(week_no) = (SELECT max(week_no) FROM active) AS is_ongoing
FROM islands GROUP BY region_code, island
"""


def own_lab_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-house sequencing volume and quality with all other labs, per region and month."""
    return coverage.lab_contribution(inputs.samples(spark, data_dir))


OWN_LAB_CONTRIBUTION_SQL = f"""
SELECT region_code, collection_month, own_lab, count(*) AS sample_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region_code, collection_month) AS share,
    count(*) FILTER (is_complete) AS complete_rows,
    count(*) FILTER (is_high_coverage) AS high_coverage_rows,
    avg(sequence_length) AS mean_length,
    avg(n_content) FILTER (n_content BETWEEN 0 AND 1) AS mean_n_content
FROM {sql.SAMPLES} WHERE region_code IS NOT NULL AND collection_month IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY own_lab IS NOT NULL
"""
