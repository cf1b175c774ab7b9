"""Queries for lineage composition, frequency tables and the lineage hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.operators import aliases, composition
from varitide.operators.filters import MONTHS, Periods
from varitide.operators.frequency import frequency_table
from varitide.operators.matrices import to_cells
from varitide.operators.watchlist import watched_lineages
from varitide.plans import inputs
from varitide.plans import sql_parts as sql
from varitide.sources.tables import read_table, store_table, write_table


def composition_sql(period: str) -> str:
    return f"""
SELECT {period}, lineage_prepared, count(*) AS sample_count,
    count(*) / sum(count(*)) OVER (PARTITION BY {period}) AS share
FROM {sql.prepared(sql.SAMPLES)} GROUP BY 1, 2
"""


def lineage_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly lineage group shares, bucketing groups below 1% of all samples as rare."""
    return composition.lineage_composition(inputs.samples(spark, data_dir))


LINEAGE_COMPOSITION_SQL = composition_sql("collection_week")


def lineage_share_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the month-by-lineage share matrix and return it unpivoted."""
    shares = composition.lineage_composition(inputs.samples(spark, data_dir), MONTHS)
    matrix = composition.share_matrix(shares, MONTHS)
    write_table(matrix, f"{inputs.resolve_output_folder(spark, output)}/share_matrix")
    return to_cells(matrix, "lineage_prepared", "share")


LINEAGE_SHARE_MATRIX_SQL = f"""
WITH shares AS (FROM ({composition_sql("collection_month")}) WHERE collection_month IS NOT NULL),
grid AS (
    SELECT DISTINCT collection_month,
        unnest((SELECT list(DISTINCT lineage_prepared) FROM shares)) AS lineage_prepared
    FROM shares
)
SELECT collection_month, lineage_prepared, coalesce(share, 0) AS share
FROM grid LEFT JOIN shares USING (collection_month, lineage_prepared)
"""


def rare_lineage_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lineage groups bucketed as rare in 2022, ranked by descending sample count."""
    week_range = Periods("week", "2021-W52", "2022-W52")
    rare_counts = composition.rare_lineages(inputs.samples(spark, data_dir), week_range)
    return store_table(
        rare_counts, f"{inputs.resolve_output_folder(spark, output)}/rare_lineages"
    )


RARE_LINEAGE_COUNTS_SQL = f"""
WITH used AS (FROM {sql.SAMPLES} WHERE collection_week BETWEEN '2021-W52' AND '2022-W52')
SELECT lineage_group, count(*) AS sample_count,
    row_number() OVER (ORDER BY count(*) DESC, lineage_group) AS row_no
FROM used WHERE lineage_group IS NOT NULL
GROUP BY 1 HAVING 100 * count(*) < (SELECT count(*) FROM used)
"""


def rolling_lineage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lineage group's daily share over a trailing seven-day window."""
    return composition.rolling_shares(inputs.samples(spark, data_dir))


ROLLING_LINEAGE_SHARE_SQL = f"""
WITH windows AS (
    SELECT lineage_group, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end,
        max(day) OVER () AS last_day
    FROM {sql.SAMPLES} WHERE day IS NOT NULL
)
SELECT window_end, lineage_group, count(*) AS sample_count,
    sum(count(*)) OVER (PARTITION BY window_end)::BIGINT AS window_total,
    sample_count / window_total AS share
FROM windows WHERE window_end <= last_day GROUP BY 1, 2 QUALIFY lineage_group IS NOT NULL
"""


def composition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's lineage shares as of three weeks later with the final shares."""
    return composition.compare_backfilled_shares(inputs.samples(spark, data_dir))


COMPOSITION_BACKFILL_SQL = f"""
WITH counts AS (
    SELECT collection_week, lineage_group,
        count(*) FILTER ({sql.parse_full_date("submission_date")} - day <= 7 - isodow(day) + 21)
            AS early_count,
        count(*) AS final_count
    FROM {sql.SAMPLES} WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT *, early_count / nullif(sum(early_count) OVER weeks, 0) AS early_share,
    final_count / sum(final_count) OVER weeks AS final_share
FROM counts WINDOW weeks AS (PARTITION BY collection_week) QUALIFY lineage_group IS NOT NULL
"""


def frequency_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency table of Pango lineages."""
    return frequency_table(inputs.samples(spark, data_dir), "pango_lineage")


def frequency_sql(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS sample_count, (SELECT count(*) FROM sample_metadata) AS total_count,
    count(*) / (SELECT count(*) FROM sample_metadata) AS frequency,
    sum(count(*)) OVER ranked / (SELECT count(*) FROM sample_metadata) AS cum_frequency,
    row_number() OVER ranked AS row_no
FROM {sql.SAMPLES} WHERE {column} IS NOT NULL GROUP BY 1
WINDOW ranked AS (ORDER BY count(*) DESC, {column})
"""


FREQUENCY_GLOBAL_SQL = frequency_sql("pango_lineage")


def frequency_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency table of short variant names per region and month."""
    samples = inputs.samples(spark, data_dir)
    return frequency_table(samples, "variant_cut", ["region_code", "collection_month"])


def grouped_frequency_sql(column: str, group_by: str) -> str:
    return f"""
WITH totals AS (
    SELECT {group_by}, count(*) AS total_count FROM {sql.SAMPLES}
    WHERE {group_by.replace(",", " IS NOT NULL AND")} IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT {group_by}, {column}, count(*) AS sample_count FROM {sql.SAMPLES}
    WHERE {column} IS NOT NULL GROUP BY ALL
)
SELECT *, sample_count / total_count AS frequency,
    sum(sample_count) OVER ranked / total_count AS cum_frequency, row_number() OVER ranked AS row_no
FROM totals LEFT JOIN counts USING ({group_by})
WINDOW ranked AS (PARTITION BY {group_by} ORDER BY sample_count DESC, {column})
"""


FREQUENCY_GROUPED_SQL = grouped_frequency_sql(
    "variant_cut", "region_code, collection_month"
)


def watchlist_lineage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching lineages and their sample counts for each watchlist entry."""
    watchlist = read_table(spark, data_dir, "lineage_watchlist")
    return watched_lineages(inputs.samples(spark, data_dir), watchlist)


WATCHLIST_LINEAGE_MATCHES_SQL = f"""
SELECT lineage_watchlist.*, pango_lineage, coalesce(samples, 0) AS sample_count
FROM lineage_watchlist
LEFT JOIN (SELECT pango_lineage, count(*) AS samples FROM sample_metadata GROUP BY 1)
ON {sql.WATCHLIST_PREDICATE}
"""


def lineage_alias_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each lineage to its full name by resolving aliases recursively."""
    alias_table = read_table(spark, data_dir, "lineage_aliases")
    return aliases.expanded_lineages(inputs.samples(spark, data_dir), alias_table)


LINEAGE_ALIAS_EXPANSION_SQL = """
WITH RECURSIVE walk AS (
    SELECT pango_lineage, count(*) AS sample_count, pango_lineage AS name, 0 AS steps
    FROM sample_metadata WHERE pango_lineage IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT pango_lineage, sample_count, stands_for || name[length(alias_name) + 1:], steps + 1
    FROM walk JOIN lineage_aliases ON alias_name = split_part(name, '.', 1)
    WHERE stands_for IS NOT NULL AND steps <= (SELECT count(*) FROM lineage_aliases)
), ends AS (
    SELECT *, steps <= (SELECT count(*) FROM lineage_aliases) AS ended FROM walk
    QUALIFY steps = max(steps) OVER (PARTITION BY pango_lineage)
)
SELECT pango_lineage, CASE WHEN ended THEN name END AS full_lineage,
    CASE WHEN ended THEN steps END AS alias_steps, sample_count
FROM ends
"""


def lineage_descendant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lineage's monthly share, rolling up all descendants, including aliased ones."""
    alias_table = read_table(spark, data_dir, "lineage_aliases")
    return aliases.descendant_shares(inputs.samples(spark, data_dir), alias_table)


LINEAGE_DESCENDANT_SHARES_SQL = f"""
WITH named AS (
    SELECT collection_month, string_split(full_lineage, '.') AS parts,
        count(*) OVER (PARTITION BY collection_month) AS month_total
    FROM {sql.SAMPLES} LEFT JOIN ({LINEAGE_ALIAS_EXPANSION_SQL}) USING (pango_lineage)
    WHERE collection_month IS NOT NULL
)
SELECT collection_month, array_to_string(parts[1:depth], '.') AS full_lineage,
    count(*) FILTER (depth = len(parts)) AS direct_count, count(*) AS subtree_count,
    count(*) / max(month_total) AS share
FROM (SELECT *, generate_subscripts(parts, 1) AS depth FROM named) GROUP BY 1, 2
"""
