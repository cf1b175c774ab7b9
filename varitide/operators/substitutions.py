"""Substitution frequencies by cohort, period, region and position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    lag,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    trunc,
    when,
)

from varitide.functions import substitutions as S
from varitide.functions.dates import full_date
from varitide.functions.globs import matches_glob
from varitide.functions.measures import most_frequent
from varitide.functions.origin import country
from varitide.operators.enrichment import ensure_columns, with_collection_day
from varitide.operators.filters import (
    MONTHS,
    WEEKS,
    Periods,
    lineage_matches,
    select_samples,
)
from varitide.operators.frequency import filter_by_frequency
from varitide.operators.ordering import with_row_numbers
from varitide.operators.regions import with_proportion
from varitide.operators.tallies import Tally, tally_rows
from varitide.runtime import materialize
from varitide.schema import require_columns

TIMELINE_CUTOFF = 0.5
PROFILE_INPUTS = ("accession_id", "pango_lineage", "aa_substitutions")


def unpack_substitutions(
    samples: DataFrame, gene: str | None = None, keep: Sequence[str] = ("accession_id",)
) -> DataFrame:
    """Explode and parse substitutions, optionally for one gene, with a zero-based index."""
    substitutions = S.substitution_list(col("aa_substitutions"), gene)
    exploded = samples.select(
        *keep, posexplode(substitutions).alias("match_no", "substitution")
    )
    # One regex extracts the position digits; the residues are the substrings on either side.
    parsed = exploded.withColumn("change", substring_index("substitution", "_", -1))
    parsed = parsed.withColumn("digits", regexp_extract("change", "[0-9]+", 0))
    return parsed.select(
        *keep,
        "match_no",
        S.extract_gene(col("substitution")).alias("gene"),
        expr("substring_index(change, digits, 1)").alias("old_residue"),
        col("digits").try_cast("int").alias("pos"),
        expr("substring_index(change, digits, -1)").alias("new_residue"),
    )


def explode_mentions(
    samples: DataFrame, gene: str = S.SPIKE, keep: Sequence[str] = ("accession_id",)
) -> DataFrame:
    """Return one row per unparsed substitution mention in the gene, with the `keep` columns."""
    mentions = S.gene_mentions(col("aa_substitutions"), gene)
    return samples.select(*keep, explode(mentions).alias("substitution"))


def with_cohorts(df: DataFrame, lineages: Sequence[str]) -> DataFrame:
    """Emit each row once per matching lineage glob, adding ``cohort`` and ``lineage_glob``."""
    lineage = col("pango_lineage")
    matched_globs = array(
        *[when(matches_glob(lineage, glob), glob) for glob in lineages]
    )
    exploded = df.select("*", posexplode(matched_globs).alias("cohort", "lineage_glob"))
    return exploded.filter(col("lineage_glob").isNotNull())


def profile(
    samples: DataFrame, lineages: Sequence[str], gene: str = S.SPIKE
) -> DataFrame:
    """Compute the frequency of each new residue at each position of the gene, per lineage glob.

    A sample counts in every cohort it matches. ``occurrences`` counts samples with an accession,
    and ``proportion`` divides by the full cohort size. Cohorts are built from per-lineage counts,
    so additional globs add no scans or exploded substitution rows.
    """
    if not lineages:
        raise ValueError("the substitution profile needs at least one lineage glob")
    require_columns(samples, PROFILE_INPUTS, "the substitution profile")
    tally = Tally.of(
        select_samples(samples, lineages=lineages),
        S.substitution_list(col("aa_substitutions"), gene),
        ["pango_lineage"],
        occurrences=count("accession_id"),
    )
    cohort_sizes = with_cohorts(tally.groups(), lineages).groupBy("cohort")
    cohort_sizes = cohort_sizes.agg(F.sum("group_size").alias("cohort_size"))
    substitution = col("substitution")
    change_cols = S.position(substitution).alias("pos"), S.new_residue(
        substitution
    ).alias("new_residue")
    return (
        with_cohorts(tally.counts(), lineages)
        .groupBy("cohort", "lineage_glob", *change_cols)
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(col("pos").isNotNull())
        .join(cohort_sizes, "cohort")
        .withColumn("proportion", col("occurrences") / col("cohort_size"))
        .drop("cohort", "cohort_size")
    )


def count_period_mentions(
    samples: DataFrame,
    lineages: Sequence[str] = (),
    periods: Periods = WEEKS,
    gene: str = S.SPIKE,
) -> DataFrame:
    """Compute the per-period `tally_rows` used to build a timeline. Supports streaming input."""
    require_columns(samples, PROFILE_INPUTS, "the substitution timeline")
    cohort = periods.select(select_samples(samples, lineages=lineages))
    mentions = S.gene_mentions(col("aa_substitutions"), gene)
    return tally_rows(
        cohort, mentions, [periods.column], occurrences=count("accession_id")
    )


def filter_frequent_substitutions(
    df: DataFrame, tally: Tally, cutoff: float
) -> DataFrame:
    """Keep rows whose ``substitution`` has an overall frequency of at least `cutoff` in `tally`."""
    frequent = filter_by_frequency(tally.overall(), cutoff).select("substitution")
    return df.join(frequent, "substitution", "semi").select(*df.columns)


def timeline_from(
    stored_mentions: DataFrame, periods: Periods, cutoff: float
) -> DataFrame:
    """Compute frequencies of common substitutions from stored `count_period_mentions` output."""
    tally = Tally(stored_mentions, [periods.column])
    return filter_frequent_substitutions(tally.within_groups(), tally, cutoff).select(
        periods.column,
        "substitution",
        col("group_size").alias(f"{periods.step}_total"),
        "occurrences",
        (col("occurrences") / col("group_size")).alias("frequency"),
    )


def timeline(
    samples: DataFrame,
    lineages: Sequence[str] = (),
    periods: Periods = WEEKS,
    cutoff: float = TIMELINE_CUTOFF,
    gene: str = S.SPIKE,
) -> DataFrame:
    """Compute per-period frequencies of a cohort's common substitutions, ordered by position.

    Args:
        lineages: Globs that together define one cohort. If empty, all samples are included.
        cutoff: Minimum mentions per sample across the cohort for a substitution to be included.
            Samples without a period count toward this ratio but produce no output rows.
    """
    mention_counts = materialize(
        count_period_mentions(samples, lineages, periods, gene)
    )
    frequencies = timeline_from(mention_counts, periods, cutoff)
    frequencies = frequencies.withColumn("pos", S.position(col("substitution")))
    return with_row_numbers(
        frequencies, [asc_nulls_last("pos"), "substitution", periods.column]
    )


def regional_spread(
    samples: DataFrame,
    periods: Periods = MONTHS,
    cutoff: float = 0.01,
    gene: str = S.SPIKE,
) -> DataFrame:
    """Compute regional percentages for substitutions whose global frequency meets the cutoff."""
    group_keys = ["region_code", periods.column]
    samples = ensure_columns(
        periods.select(samples), "region_code", needed_by="the spread map"
    )
    # Samples missing an accession or region only affect the cutoff, so they share a null-key group.
    is_eligible = col("accession_id").isNotNull() & col("region_code").isNotNull()
    samples = samples.withColumns(
        {name: when(is_eligible, col(name)) for name in group_keys}
    )
    tally = Tally.of(
        samples, S.substitution_set(col("aa_substitutions"), gene), group_keys
    )
    regional_counts = filter_frequent_substitutions(
        tally.within_groups(), tally, cutoff
    ).select(
        "substitution",
        *group_keys,
        col("group_size").alias("sequencing_volume"),
        col("hits").alias("carrier_count"),
    )
    return with_proportion(regional_counts, "carrier_count")


def catalog(samples: DataFrame) -> DataFrame:
    """Summarize each substitution's frequency, date range, and lineage and country counts.

    Separate grouping sets for lineage and country produce far fewer partial aggregates than
    grouping by both columns together.
    """
    exploded = samples.select(
        "pango_lineage",
        country(col("location_path")).alias("country"),
        full_date(col("collection_date")).alias("day"),
        "aa_substitutions",
    ).withColumn("substitution", explode(S.substitution_set(col("aa_substitutions"))))
    grouping_sets = [("substitution", "pango_lineage"), ("substitution", "country")]
    counts = exploded.groupingSets(
        grouping_sets, "substitution", "pango_lineage", "country"
    ).agg(
        count("*").alias("hits"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        (grouping("country") == 1).alias("per_lineage"),
    )
    summary = counts.groupBy("substitution").agg(
        F.sum(when(col("per_lineage"), col("hits"))).alias("sample_count"),
        count("pango_lineage").alias("distinct_lineages"),
        most_frequent(col("pango_lineage"), col("hits")).alias("top_lineage"),
        count("country").alias("distinct_countries"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    frequency = col("sample_count") / samples.agg(count("*")).scalar()
    return summary.select(
        *summary.columns[:2], frequency.alias("frequency"), *summary.columns[2:]
    )


def compare_cohorts(
    samples: DataFrame, cohort_a: Sequence[str], cohort_b: Sequence[str]
) -> DataFrame:
    """Rank substitutions by absolute frequency difference between two cohorts, largest first.

    The odds ratio adds 0.5 to every count to stay finite. Returns no rows if a cohort is empty.
    """
    membership = samples.select(
        "aa_substitutions",
        lineage_matches(cohort_a).alias("in_a"),
        lineage_matches(cohort_b).alias("in_b"),
    )
    tally = Tally.of(
        membership.filter("in_a OR in_b"),
        S.substitution_set(col("aa_substitutions")),
        count_a=count_if("in_a"),
        count_b=count_if("in_b"),
    )
    cohort_sizes = tally.groups().select(struct("count_a", "count_b")).scalar()
    a, b = col("count_a"), col("count_b")
    size_a = col("sizes.count_a")
    size_b = col("sizes.count_b")
    odds_ratio = ((a + 0.5) / (size_a - a + 0.5)) / ((b + 0.5) / (size_b - b + 0.5))
    # Cross-multiply instead of dividing so that equal frequency differences tie exactly.
    scaled_diff = F.abs(a.cast("decimal(18)") * size_b - b.cast("decimal(18)") * size_a)
    comparison = (
        tally.counts()
        .withColumn("sizes", cohort_sizes)
        .filter((size_a > 0) & (size_b > 0))
        .select(
            "substitution",
            a,
            b,
            (a / size_a).alias("share_a"),
            (b / size_b).alias("share_b"),
            odds_ratio.alias("odds_ratio"),
            scaled_diff.alias("gap"),
        )
    )
    return with_row_numbers(comparison, [desc("gap"), "substitution"]).drop("gap")


def emerging(
    samples: DataFrame, min_frequency: float = 0.01, growth_factor: float = 2.0
) -> DataFrame:
    """Find substitutions whose frequency grew by at least `growth_factor` month over month.

    Only samples with a full date count. A month is skipped if the previous calendar month has none.
    """
    dated_samples = with_collection_day(samples).withColumn(
        "month", trunc("day", "month")
    )
    tally = Tally.of(
        dated_samples, S.substitution_set(col("aa_substitutions")), ["month"]
    )
    previous_sizes = tally.groups().select(
        add_months("month", 1).alias("month"), col("group_size").alias("size_before")
    )
    window = Window.partitionBy("substitution").orderBy("month")
    last_seen = lag("month").over(window)
    previous_count = when(
        last_seen == add_months("month", -1), lag("hits").over(window)
    )
    monthly_counts = tally.within_groups().withColumns(
        {
            "previous_count": coalesce(previous_count, lit(0)),
            "is_new": last_seen.isNull(),
        }
    )
    monthly_counts = filter_by_frequency(monthly_counts, min_frequency).join(
        previous_sizes, "month"
    )
    return monthly_counts.select(
        substring(col("month").cast("string"), 1, 7).alias("collection_month"),
        "substitution",
        col("hits").alias("sample_count"),
        "frequency",
        "previous_count",
        (col("previous_count") / col("size_before")).alias("previous_frequency"),
        "is_new",
    ).filter(col("frequency") >= growth_factor * col("previous_frequency"))


def hotspots(samples: DataFrame) -> DataFrame:
    """Count mutated samples and summarize their residues at each position of each gene."""
    # Each sample counts once per change ("Spike_614G") and once per position ("Spike_614"),
    # regardless of the old residue's spelling or zero-padding in the position.
    joined = array_join(S.substitution_list(col("aa_substitutions")), ",")
    keys = regexp_replace(joined, "([^_,]+_)[A-Za-z]+0*([0-9]+)([^,]+)", "$1$2$3,$1$2")
    tally = Tally.of(samples, array_remove(array_distinct(split(keys, ",")), ""))

    key = col("substitution")
    hits = col("hits")
    residue = col("residue")

    def count_with_residue(target: str | None) -> Column:
        return F.sum(when(residue.eqNullSafe(target), hits).otherwise(0))

    sites = (
        tally.counts()
        .withColumn("residue", nullif(S.new_residue(key), lit("")))
        .groupBy(S.extract_gene(key).alias("gene"), S.position(key).alias("pos"))
        .agg(
            count_with_residue(None).alias("changed_rows"),
            count(residue).alias("distinct_residues"),
            most_frequent(residue, hits).alias("top_residue"),
            count_with_residue("del").alias("deletion_rows"),
            count_with_residue("stop").alias("stop_rows"),
        )
        .filter(col("pos").isNotNull())
    )
    frequency = col("changed_rows") / tally.sample_total()
    return sites.select(
        *sites.columns[:3], frequency.alias("frequency"), *sites.columns[3:]
    )
