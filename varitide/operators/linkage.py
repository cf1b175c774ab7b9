"""Record linkage between samples sequenced in-house and the registry, by sample ID.

Either side may have any number of duplicate IDs, so both are deduplicated or aggregated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    sort_array,
    try_divide,
    when,
)

from varitide.functions.dates import age_at_sampling, full_date, week_label
from varitide.functions.measures import has_multiple_values
from varitide.functions.origin import is_own_lab, swab_number
from varitide.functions.text import is_full_match
from varitide.operators.enrichment import enrich
from varitide.operators.joins import lookup_join
from varitide.operators.people import IDENTITY, person_clusters
from varitide.operators.revisions import drop_null_accessions
from varitide.runtime import materialize
from varitide.site import DEFAULT_SITE, Site

AGE_BANDS = ((0, 17), (18, 64), (65, 120))


def _own_samples_with_id(samples: DataFrame, site: Site) -> DataFrame:
    name = col("virus_name")
    own = samples.filter(is_own_lab(name, site)).withColumn(
        "sample_id", swab_number(name, site)
    )
    return own.filter(col("sample_id").isNotNull())


def _is_positive() -> Column:
    return is_full_match(col("test_result"), "(?i)positive|true")


def link_samples_to_registry(
    samples: DataFrame, registry: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Join each in-house sample to a summary of its registry records.

    ``link_status`` is ``unmatched`` if there are no records, ``conflicting`` if they name different
    people, and ``matched`` otherwise.
    """
    name = col("full_name")
    registry_summary = registry.groupBy("sample_id").agg(
        count("*").alias("record_count"),
        array_join(sort_array(collect_set("source_id")), ",").alias("source_ids"),
        F.min(full_date(col("sampled_on"))).alias("first_sampled_on"),
        when(has_multiple_values(when(name != "", name)), "conflicting")
        .otherwise("matched")
        .alias("link_status"),
    )
    sequenced = _own_samples_with_id(drop_null_accessions(samples), site).select(
        "accession_id", "sample_id"
    )
    links = lookup_join(sequenced.distinct(), registry_summary, ["sample_id"], "left")
    links = links.fillna(
        {"record_count": 0, "source_ids": "", "link_status": "unmatched"}
    )
    return links.select("accession_id", *registry_summary.columns)


def weekly_coverage(
    tests: DataFrame, samples: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute test counts, positivity and the share of positives sequenced per sampling week.

    Duplicate rows are counted once.
    """
    sequenced = _own_samples_with_id(samples, site).select(
        "sample_id", lit(True).alias("is_sequenced")
    )
    is_positive = _is_positive()
    positive_count = count_if(is_positive)
    sequenced_count = count_if(is_positive & col("is_sequenced"))
    return (
        lookup_join(tests.distinct(), sequenced.distinct(), ["sample_id"], "left")
        .groupBy(week_label(full_date(col("sampled_on"))).alias("sampling_week"))
        .agg(
            count("*").alias("test_count"),
            positive_count.alias("positive_count"),
            (positive_count / count("*")).alias("positivity"),
            sequenced_count.alias("sequenced_count"),
            try_divide(sequenced_count, positive_count).alias("sequenced_share"),
        )
    )


def lineages_by_age(
    samples: DataFrame,
    registry: DataFrame,
    bands: Sequence[tuple[int, int]] = AGE_BANDS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Compute in-house lineage shares per age band. Conflicting records count in each band."""
    ages = registry.select(
        "sample_id", age_at_sampling(col("birth"), col("sampled_on")).alias("age")
    )
    labels = [
        when(col("age").between(low, high), f"{low}-{high}") for low, high in bands
    ]
    banded = ages.select(
        "sample_id", coalesce(*labels, lit("unknown")).alias("age_band")
    )
    with_lineage = _own_samples_with_id(
        drop_null_accessions(samples).filter(col("pango_lineage").isNotNull()), site
    )
    counts = (
        lookup_join(
            enrich(with_lineage, "lineage_group", site=site),
            banded.distinct(),
            ["sample_id"],
        )
        .groupBy("age_band", "lineage_group")
        .agg(count_distinct("accession_id").alias("sample_count"))
    )
    band_total = F.sum("sample_count").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", col("sample_count") / band_total)


def reinfections(
    registry: DataFrame,
    samples: DataFrame,
    min_gap_days: int = 90,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Find infections at least `min_gap_days` after the same person's previous infection.

    A swab counts as an infection if it tested positive or was sequenced. The lineage is set only if
    all of the person's sequences for that day agree.
    """
    registry = materialize(registry)
    sequenced = _own_samples_with_id(samples, site).groupBy("sample_id")
    sequenced = sequenced.agg(
        lit(True).alias("is_sequenced"),
        F.min("pango_lineage").alias("least"),
        F.max("pango_lineage").alias("greatest"),
    )
    persons = person_clusters(registry).filter(col("record_count") > 1)
    swabs = lookup_join(registry, persons.select(*IDENTITY, "person_key"), IDENTITY)
    infected_days = (
        lookup_join(swabs, sequenced, ["sample_id"], "left")
        .filter(_is_positive() | col("is_sequenced"))
        .groupBy("person_key", full_date(col("sampled_on")).alias("sampled_on"))
        .agg(when(F.min("least") == F.max("greatest"), F.min("least")).alias("lineage"))
    )
    # Each window partition has at most one row per day, regardless of the person's record count.
    person_window = Window.partitionBy("person_key").orderBy("sampled_on")
    return infected_days.select(
        "person_key",
        lag("sampled_on").over(person_window).alias("previous_sampled_on"),
        "sampled_on",
        datediff("sampled_on", lag("sampled_on").over(person_window)).alias("gap_days"),
        lag("lineage").over(person_window).alias("previous_lineage"),
        "lineage",
    ).filter(col("gap_days") >= min_gap_days)
