"""Analyses of haplotypes: the complete sets of substitutions that samples carry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from varitide.functions.dates import full_date
from varitide.functions.measures import most_frequent
from varitide.functions.substitutions import (
    SPIKE,
    haplotype,
    split_haplotype,
    has_substitutions,
)
from varitide.operators.components import with_components, with_node_ids
from varitide.operators.filters import MONTHS, Periods
from varitide.operators.frequency import count_samples
from varitide.runtime import (
    apply_join_hint,
    materialize,
    materialize_with_metric,
    repartition_if_small,
)

# Dense block sizes for the co-occurrence matrix multiplication.
_BLOCK_HAPLOTYPES = 4096
_BLOCK_SUBSTITUTIONS = 1024


def haplotype_counts(
    samples: DataFrame, *keys: str, gene: str | None = None
) -> DataFrame:
    """Count samples by `keys` and ``haplotype``, which is empty if there are no substitutions."""
    haplotype_col = haplotype(col("aa_substitutions"), gene).alias("haplotype")
    return count_samples(samples, *keys, haplotype_col)


def top_haplotypes(
    samples: DataFrame,
    periods: Periods = MONTHS,
    top_n: int = 10,
    gene: str | None = SPIKE,
) -> DataFrame:
    """Return the most frequent haplotypes per period, each with its most frequent lineage."""
    period = periods.column
    count = col("sample_count")
    dated = periods.select(samples).filter(col(period).isNotNull())
    counts = materialize(
        haplotype_counts(dated, period, "pango_lineage", gene=gene)
        .groupBy(period, "haplotype")
        .agg(
            F.sum(count).alias("sample_count"),
            most_frequent(col("pango_lineage"), count).alias("top_lineage"),
        )
    ).filter(col("haplotype") != "")
    totals = counts.groupBy(period).agg(F.sum(count).alias("period_total"))
    # Spark applies the row_number limit within each task before shuffling by period.
    row_number = F.row_number().over(
        Window.partitionBy(period).orderBy(count.desc(), "haplotype")
    )
    top_counts = counts.withColumn("row_no", row_number).filter(col("row_no") <= top_n)
    share = (count / col("period_total")).alias("share")
    return top_counts.join(totals, period).select(
        period, "row_no", "haplotype", count, share, "top_lineage"
    )


def cooccurrence(
    samples: DataFrame, min_support: float = 0.01, gene: str | None = SPIKE
) -> DataFrame:
    """Find substitution pairs that co-occur in at least a `min_support` fraction of all samples.

    Both substitutions in a frequent pair must be frequent individually, which limits the candidates
    to at most the mean list length divided by the support. Haplotypes are pruned to these and
    re-aggregated. Each task then counts pairs with a matrix product instead of enumerating them.
    """
    counts, total = materialize_with_metric(
        haplotype_counts(samples, gene=gene).withColumn(
            "node", monotonically_increasing_id()
        ),
        F.sum("sample_count"),
    )
    exploded = (
        repartition_if_small(counts)
        .filter(col("haplotype") != "")
        .select(
            "node",
            "sample_count",
            explode(split_haplotype(col("haplotype"))).alias("substitution"),
        )
    )
    item_counts = exploded.groupBy("substitution").agg(
        F.sum("sample_count").alias("carriers")
    )
    item_counts = apply_join_hint(
        item_counts.filter(col("carriers") / total >= min_support)
    )
    pruned = (
        exploded.join(item_counts, "substitution", "semi")
        .groupBy("node", "sample_count")
        .agg(sort_array(collect_list("substitution")).alias("common"))
        .groupBy("common")
        .agg(F.sum("sample_count").alias("sample_count"))
    )
    pair_count = col("pair_count")
    count_a = col("count_a")
    count_b = col("count_b")
    return (
        pruned.mapInArrow(
            _pair_counts, "substitution_a string, substitution_b string, part long"
        )
        .groupBy("substitution_a", "substitution_b")
        .agg(F.sum("part").alias("pair_count"))
        .filter(pair_count / total >= min_support)
        .join(item_counts.toDF("substitution_a", "count_a"), "substitution_a")
        .join(item_counts.toDF("substitution_b", "count_b"), "substitution_b")
        .select(
            "substitution_a",
            "substitution_b",
            pair_count,
            count_a,
            count_b,
            (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
            (pair_count * float(total) / (count_a.cast("double") * count_b)).alias(
                "lift"
            ),
        )
    )


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper triangle of X^T W X, for binary haplotype matrix X and counts W."""
    for batch in batches:
        for offset in range(0, len(batch), _BLOCK_HAPLOTYPES):
            block = batch.slice(offset, _BLOCK_HAPLOTYPES)
            encoded = block["common"].flatten().dictionary_encode()
            order = np.argsort(encoded.dictionary.to_numpy(zero_copy_only=False))
            names = encoded.dictionary.take(order)
            rows = np.repeat(
                np.arange(len(block)), block["common"].value_lengths().to_numpy()
            )
            incidence = np.zeros((len(names), len(block)))
            incidence[np.argsort(order)[encoded.indices.to_numpy()], rows] = 1
            weights = block["sample_count"].to_numpy()
            for start in range(0, len(names), _BLOCK_SUBSTITUTIONS):
                weighted = incidence[start : start + _BLOCK_SUBSTITUTIONS] * weights
                counts = np.triu(weighted @ incidence[start:].T, 1).astype(np.int64)
                indices_a, indices_b = np.nonzero(counts)
                yield pa.record_batch(
                    {
                        "substitution_a": names.take(start + indices_a),
                        "substitution_b": names.take(start + indices_b),
                        "part": counts[indices_a, indices_b],
                    }
                )


def _fingerprint(substitutions: Column, salt: int) -> Column:
    """Hash a location and substitution set with XOR, so any element's hash can be XORed out."""
    return aggregate(
        substitutions,
        xxhash64("location_path", lit(salt)),
        lambda acc, substitution: acc.bitwiseXOR(xxhash64(lit(salt), substitution)),
    )


def local_clusters(samples: DataFrame) -> DataFrame:
    """Find connected components of haplotypes per location, linked by one added substitution.

    To avoid pairwise comparison, each haplotype is joined on a 128-bit fingerprint to its subsets
    with one substitution removed. The work scales with the number of listed substitutions, and
    large locations are distributed across all tasks.
    """
    day = full_date(col("collection_date"))
    raw_substitutions = col("aa_substitutions")
    substitutions = split_haplotype(col("haplotype"))
    nodes = with_node_ids(
        samples.filter(
            col("location_path").isNotNull() & has_substitutions(raw_substitutions)
        )
        .groupBy("location_path", haplotype(raw_substitutions).alias("haplotype"))
        .agg(
            F.count("*").alias("sample_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
        .withColumn("members", substitutions)
        .withColumns(
            {f"print_{salt}": _fingerprint(col("members"), salt) for salt in (0, 1)}
        )
        .withColumn("size", size("members"))
        .drop("members")
    )
    subset_fingerprints = [
        col(f"print_{salt}")
        .bitwiseXOR(xxhash64(lit(salt), "member"))
        .alias(f"print_{salt}")
        for salt in (0, 1)
    ]
    probes = nodes.withColumn("member", explode(substitutions))
    probes = probes.select(col("node").alias("a"), *subset_fingerprints)
    targets = apply_join_hint(
        nodes.select(col("node").alias("b"), "print_0", "print_1")
    )
    edges = probes.join(targets, ["print_0", "print_1"]).select("a", "b")
    return (
        with_components(nodes, edges)
        .groupBy("component", "location_path")
        .agg(
            F.min(struct("size", "haplotype"))["haplotype"].alias("founder"),
            F.count("*").alias("haplotype_count"),
            F.sum("sample_count").alias("sample_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(col("haplotype_count") > 1)
        .drop("component")
    )
