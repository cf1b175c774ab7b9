"""Intermediate tables of the four analyses, for tracing a reported metric back to its samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from varitide.functions.substitutions import SPIKE, position
from varitide.operators import composition, frequency, regions, substitutions
from varitide.operators.filters import MONTHS, WEEKS, Periods
from varitide.operators.ordering import with_row_numbers
from varitide.operators.tallies import Tally
from varitide.plans import inputs, lineages
from varitide.plans import sql_parts as sql
from varitide.plans.regional import FOLLOWED_LINEAGES, region_cells_sql
from varitide.plans.substitutions import PROFILE_LINEAGES
from varitide.runtime import materialize
from varitide.site import LINEAGE_GROUPS, RARE_LABEL


def join_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sample counts per short variant name, with the weekly totals."""
    samples = inputs.samples(spark, data_dir)
    return frequency.value_frequencies(samples, "variant_cut", ["collection_week"])


JOIN_GROUP_TOTALS_SQL = f"""
SELECT * EXCLUDE (cum_frequency, row_no)
FROM ({lineages.grouped_frequency_sql("variant_cut", "collection_week")})
"""


def filter_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage groups that meet the frequency threshold to be reported individually."""
    group_frequencies = frequency.value_frequencies(
        inputs.samples(spark, data_dir), "lineage_group"
    )
    return frequency.filter_by_frequency(group_frequencies, composition.RARE_CUTOFF)


FILTER_FREQUENT_SQL = f"""
SELECT * EXCLUDE (cum_frequency, row_no) FROM ({lineages.frequency_sql("lineage_group")})
WHERE 100 * sample_count >= total_count
"""


def cumulative_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative frequency of locations, by descending sample count."""
    return frequency.frequency_table(inputs.samples(spark, data_dir), "location_path")


CUMULATIVE_GLOBAL_SQL = lineages.frequency_sql("location_path")


def cumulative_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative frequency of truncated lineages per month, by descending count."""
    samples = inputs.samples(spark, data_dir)
    return frequency.frequency_table(samples, "lineage_cut", ["collection_month"])


CUMULATIVE_GROUPED_SQL = lineages.grouped_frequency_sql(
    "lineage_cut", "collection_month"
)


def sort_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lineage groups within each region by descending sample count."""
    samples = inputs.samples(spark, data_dir)
    return frequency.frequency_table(samples, "lineage_group", ["region_code"])


SORT_FREQUENCIES_SQL = lineages.grouped_frequency_sql("lineage_group", "region_code")


def region_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and BA.5 samples per region and day."""
    samples = inputs.samples(spark, data_dir)
    return regions.region_counts(samples, FOLLOWED_LINEAGES, Periods("day"))


REGION_PERIOD_COUNTS_SQL = f"""
SELECT * EXCLUDE proportion FROM ({region_cells_sql("collection_date", FOLLOWED_LINEAGES)})
"""


def join_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequencing volume and XBB count (0 if absent) per region and month."""
    return regions.region_counts(inputs.samples(spark, data_dir), ["XBB*"], MONTHS)


JOIN_VOLUME_COUNTS_SQL = f"""
SELECT * EXCLUDE proportion FROM ({region_cells_sql("collection_month", ("XBB*",))})
"""


def rounded_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BA.5 percentage per region and month, rounded to an integer."""
    counts = regions.region_counts(
        inputs.samples(spark, data_dir), FOLLOWED_LINEAGES, MONTHS
    )
    return regions.with_proportion(counts)


ROUNDED_PERCENT_SQL = region_cells_sql("collection_month", FOLLOWED_LINEAGES)


def clip_to_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly BA.5 percentage per region, dropping leading all-zero weeks."""
    return regions.region_proportion(
        inputs.samples(spark, data_dir), FOLLOWED_LINEAGES, clip=True
    )


CLIP_TO_FIRST_OCCURRENCE_SQL = f"""
FROM ({region_cells_sql("collection_week", FOLLOWED_LINEAGES)})
QUALIFY max(proportion) OVER (ORDER BY collection_week) > 0
"""


def pivot_region_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the BA.5 percentage into a region-by-month matrix for 2022."""
    months = [f"2022-{month:02d}" for month in range(1, 13)]
    matrix = regions.proportion_matrix(rounded_percent(spark, data_dir), MONTHS, months)
    return matrix.toDF(
        "region_code", *["m" + month.replace("-", "_") for month in months]
    )


_MONTH_COLUMNS_2022 = ", ".join(
    f"coalesce(max(proportion) FILTER (collection_month = '2022-{m:02d}'), 0) AS m2022_{m:02d}"
    for m in range(1, 13)
)

PIVOT_REGION_PROPORTION_SQL = f"""
SELECT region_code, {_MONTH_COLUMNS_2022} FROM ({ROUNDED_PERCENT_SQL}) GROUP BY 1
"""


def bucket_rare_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its lineage group, bucketing rare groups under one label."""
    labeled_samples = composition.pool_rare_lineages(inputs.samples(spark, data_dir))
    return labeled_samples.select("accession_id", "lineage_group", "lineage_prepared")


BUCKET_RARE_LINEAGES_SQL = f"""
SELECT accession_id, lineage_group, lineage_prepared FROM {sql.prepared(sql.SAMPLES)}
"""


def lineage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly lineage composition."""
    return composition.lineage_composition(inputs.samples(spark, data_dir), MONTHS)


LINEAGE_SHARES_SQL = lineages.composition_sql("collection_month")

_FAMILY_COLUMNS = dict(
    zip([*LINEAGE_GROUPS, RARE_LABEL], ["ba1", "ba5", "xbb", "bq1", "delta", "rare"])
)


def pivot_lineage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly shares into columns for the five lineage families and the rare bucket."""
    matrix = composition.share_matrix(
        lineage_shares(spark, data_dir), MONTHS, list(_FAMILY_COLUMNS)
    )
    return matrix.toDF("collection_month", *_FAMILY_COLUMNS.values())


_FAMILY_SHARES = ", ".join(
    f"coalesce(max(share) FILTER (lineage_prepared = '{label}'), 0) AS {name}"
    for label, name in _FAMILY_COLUMNS.items()
)

PIVOT_LINEAGE_SHARES_SQL = f"""
SELECT collection_month, {_FAMILY_SHARES} FROM ({LINEAGE_SHARES_SQL})
WHERE collection_month IS NOT NULL GROUP BY 1
"""


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile cohort membership, with one row per sample and matching cohort."""
    samples = inputs.samples(spark, data_dir).select("accession_id", "pango_lineage")
    return substitutions.with_cohorts(samples, PROFILE_LINEAGES).drop("cohort")


UNION_COHORTS_SQL = " UNION ALL ".join(
    f"SELECT accession_id, pango_lineage, '{glob}' AS lineage_glob FROM sample_metadata "
    f"WHERE {sql.matches_any_glob(glob)}"
    for glob in PROFILE_LINEAGES
)


def explode_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode substitutions and aggregate count and position range by gene and residue change."""
    exploded = substitutions.unpack_substitutions(
        inputs.samples(spark, data_dir, spread=True)
    )
    return exploded.groupBy("gene", "old_residue", "new_residue").agg(
        count("*").alias("occurrences"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )


EXPLODE_SUBSTITUTIONS_SQL = f"""
SELECT gene, old_residue, new_residue, count(*) AS occurrences, min(pos) AS first_pos,
    max(pos) AS last_pos
FROM {sql.PARSED_SUBSTITUTIONS} GROUP BY ALL
"""


def filter_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed substitutions filtered to the Spike gene."""
    exploded = substitutions.unpack_substitutions(
        inputs.samples(spark, data_dir, spread=True), SPIKE
    )
    return exploded.drop("match_no", "gene")


FILTER_GENE_SQL = f"""
SELECT accession_id, old_residue, pos, new_residue FROM {sql.PARSED_SUBSTITUTIONS} WHERE gene = 'Spike'
"""


def substitution_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spike substitution profile of all samples with a lineage, as a single cohort."""
    return substitutions.profile(inputs.samples(spark, data_dir, spread=True), ["*"])


SUBSTITUTION_PROPORTIONS_SQL = f"""
SELECT '*' AS lineage_glob, pos, new_residue, count(accession_id) AS occurrences,
    count(accession_id) / (SELECT count(pango_lineage) FROM sample_metadata) AS proportion
FROM {sql.PARSED_SUBSTITUTIONS} WHERE pango_lineage IS NOT NULL AND gene = 'Spike' AND pos IS NOT NULL
GROUP BY 2, 3
"""

_MENTIONS_SUBQUERY = (
    f"(SELECT *, {sql.UNNEST_SPIKE_SUBSTITUTIONS} AS substitution FROM {sql.SAMPLES})"
)


def explode_spike_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode Spike substitutions into one row per unparsed token."""
    return substitutions.explode_mentions(inputs.samples(spark, data_dir, spread=True))


EXPLODE_SPIKE_TOKENS_SQL = (
    f"SELECT accession_id, substitution FROM {_MENTIONS_SUBQUERY}"
)


def join_sample_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spike substitution occurrence with its sample's collection date and week."""
    samples = WEEKS.select(inputs.samples(spark, data_dir, spread=True))
    return substitutions.explode_mentions(
        samples, keep=["accession_id", "collection_date", WEEKS.column]
    )


JOIN_SAMPLE_SUBSTITUTIONS_SQL = f"""
SELECT accession_id, collection_date, collection_week, substitution FROM {_MENTIONS_SUBQUERY}
"""


def _monthly_mentions(spark: SparkSession, data_dir: str) -> Tally:
    samples = inputs.samples(spark, data_dir, spread=True)
    monthly_counts = substitutions.count_period_mentions(samples, periods=MONTHS)
    return Tally(materialize(monthly_counts), [MONTHS.column])


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Spike substitution's occurrences per sample, used to select frequent ones."""
    return _monthly_mentions(spark, data_dir).overall()


TOKEN_FREQUENCY_SQL = f"""
SELECT substitution, count(*) AS hits,
    count(*) / (SELECT count(*) FROM sample_metadata) AS frequency
FROM {_MENTIONS_SUBQUERY} GROUP BY 1
"""


def token_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each Spike substitution per month, in all samples and in those with an accession ID."""
    return _monthly_mentions(spark, data_dir).counts()


TOKEN_PERIOD_COUNTS_SQL = f"""
SELECT collection_month, substitution, count(*) AS hits, count(accession_id) AS occurrences
FROM {_MENTIONS_SUBQUERY} GROUP BY 1, 2
"""


def semi_join_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts for the Spike substitutions that meet the frequency threshold."""
    tally = _monthly_mentions(spark, data_dir)
    return substitutions.filter_frequent_substitutions(
        tally.counts(), tally, substitutions.TIMELINE_CUTOFF
    )


SEMI_JOIN_FREQUENT_SQL = f"""
FROM ({TOKEN_PERIOD_COUNTS_SQL})
WHERE substitution IN (SELECT substitution FROM ({TOKEN_FREQUENCY_SQL}) WHERE frequency >= 0.5)
"""


def join_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each Spike substitution's monthly count by that month's sample count."""
    return _monthly_mentions(spark, data_dir).within_groups()


JOIN_PERIOD_TOTALS_SQL = f"""
SELECT *, hits / group_size AS frequency FROM ({TOKEN_PERIOD_COUNTS_SQL})
JOIN (SELECT collection_month, count(*) AS group_size FROM {sql.SAMPLES} GROUP BY 1)
USING (collection_month)
"""


def substitution_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Spike substitutions with their numeric positions."""
    tokens = substitutions.explode_mentions(
        inputs.samples(spark, data_dir, spread=True), keep=()
    )
    return tokens.distinct().withColumn("pos", position(col("substitution")))


SUBSTITUTION_POSITION_SQL = f"""
SELECT DISTINCT substitution, TRY_CAST(regexp_extract(substitution, '[0-9]+') AS INT) AS pos
FROM {_MENTIONS_SUBQUERY}
"""


def sort_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the distinct Spike substitutions, ordered by position."""
    positions = substitution_position(spark, data_dir)
    return with_row_numbers(positions, [asc_nulls_last("pos"), "substitution"])


SORT_BY_POSITION_SQL = f"""
SELECT *, row_number() OVER (ORDER BY pos NULLS LAST, substitution) AS row_no
FROM ({SUBSTITUTION_POSITION_SQL})
"""
