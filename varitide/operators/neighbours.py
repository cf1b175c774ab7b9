"""Find the nearest external sample for each in-house sample by Jaccard similarity.

Samples of one lineage share most of their substitutions, so comparing all overlapping pairs would
take quadratic time. The search uses bit-sampling locality-sensitive hashing (LSH) instead (Indyk
and Motwani, 1998). Each band samples a random subset of all substitutions, and sets that agree on
that subset share a bucket. Their remaining substitutions are effectively random, so the best
candidate in a bucket is its most typical external set. Selecting it takes one aggregation
regardless of bucket size, so the cost is linear in the number of samples.

The results are then validated against a brute-force search for a fixed number of in-house sets.
These are sampled with weights proportional to their sample counts, so a set shared by many samples
always gets an exact result. While the miss rate is too high, the search adds bands. If that is not
enough, which only happens for data without cluster structure, it falls back to a join on each
set's rarest substitutions to find any match that beats the current one by more than the tolerance.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from varitide.functions.hashing import splitmix64
from varitide.functions.origin import is_own_lab
from varitide.functions.substitutions import substitution_list
from varitide.operators.components import with_node_ids
from varitide.operators.joins import lookup_join, salted_join
from varitide.operators.revisions import duplicate_accessions, drop_null_accessions
from varitide.operators.sieves import passes, build_hash_filter
from varitide.runtime import apply_join_hint, materialize
from varitide.site import DEFAULT_SITE, Site

log = logging.getLogger(__name__)

# Number of bands in the first pass, followed by the number added after each failed validation.
_BANDS_PER_PASS = (48, 96, 384)
# Fraction of all substitutions sampled by the strictest and the most lenient band.
_BAND_SHARES = (0.6, 0.06)
# Every Nth band uses MinHash, which also finds neighbours for outlier sets.
_MIN_HASH_EVERY = 12
_AUDITED_SETS = 256
# Maximum number of matrix cells per block of sets in the brute-force search.
_SCAN_CELLS = 2**22


def find_nearest_external_neighbours(
    samples: DataFrame,
    tolerance: float = 0.03,
    miss_rate: float = 0.025,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each in-house accession with its ``neighbour_id`` and their exact ``similarity``.

    Both are null if no neighbour is found. An accession's substitutions are the union over all of
    its rows.

    Args:
        tolerance: How far a match may fall below the best similarity before it counts as a miss.
        miss_rate: Maximum fraction of misses allowed during validation.
    """
    merged = materialize(_merge_samples_by_accession(samples, site)).filter(
        F.size("members") > 0
    )
    is_external = ~col("is_own")
    sets = with_node_ids(
        merged.groupBy("members").agg(
            F.min(when(is_external, col("accession_id"))).alias("neighbour_id"),
            count_if(is_external).alias("outside_samples"),
            count_if("is_own").alias("own_samples"),
        )
    )
    targets = sets.filter(col("outside_samples") > 0)
    queries = sets.filter(col("outside_samples") == 0)
    matches = _search_neighbours(queries, targets, tolerance, miss_rate)
    matches = (
        queries.select("node", "members")
        .join(matches.hint("merge"), "node", "left")
        .drop("node")
    )
    # An in-house set that is identical to an external one needs no search.
    identical_sets = targets.filter(col("own_samples") > 0).withColumn(
        "similarity", lit(1.0)
    )
    neighbours = matches.unionByName(identical_sets.select(*matches.columns))
    return lookup_join(merged.filter("is_own"), neighbours, ["members"]).select(
        "accession_id",
        F.size("members").alias("substitution_count"),
        "neighbour_id",
        "similarity",
    )


def _merge_samples_by_accession(samples: DataFrame, site: Site) -> DataFrame:
    """Return one row per accession, with its sorted substitution hashes as ``members``."""
    is_own = coalesce(is_own_lab(col("virus_name"), site), lit(False)).alias("is_own")
    raw_substitutions = col("aa_substitutions")
    hashes = transform(
        substitution_list(raw_substitutions),
        lambda substitution: xxhash64(substitution),
    )
    rows = drop_null_accessions(samples).select(
        "accession_id", is_own, raw_substitutions
    )
    # Explode and re-aggregate only the few accessions that have multiple rows.
    duplicates = duplicate_accessions(samples).withColumn("repeats", lit(True))
    rows = lookup_join(rows, duplicates, ["accession_id"], "left")
    merged_rows = (
        rows.filter("repeats")
        .distinct()
        .withColumn("member", explode_outer(hashes))
        .groupBy("accession_id")
        .agg(F.max("is_own").alias("is_own"), collect_set("member").alias("members"))
    )
    unique_rows = rows.filter(col("repeats").isNull())
    unique_rows = unique_rows.select(
        "accession_id", "is_own", array_distinct(hashes).alias("members")
    )
    return unique_rows.unionByName(merged_rows).withColumn(
        "members", sort_array("members")
    )


def _search_neighbours(
    queries: DataFrame, targets: DataFrame, tolerance: float, miss_rate: float
) -> DataFrame:
    """Return ``node``, ``similarity`` and ``neighbour_id`` for each query that has a neighbour."""
    # Weighted random sampling: take the rows with the smallest -log(random) / weight.
    sampling_key = -F.log(1 - _hash_fraction("members")) / col("own_samples")
    validation_queries = queries.orderBy(sampling_key).take(_AUDITED_SETS)
    exact_results = materialize(
        _select_best_matches(_brute_force_search(validation_queries, targets))
    )
    ground_truth = dict(exact_results.select("node", "similarity").collect())

    matches, first_band = exact_results.limit(0), 0
    for num_bands in _BANDS_PER_PASS:
        bands = range(first_band, first_band + num_bands)
        first_band = first_band + num_bands
        matches = materialize(
            _select_best_matches(matches, _bucket_candidates(queries, targets, bands))
        )
        lsh_results = matches.filter(col("node").isin(list(ground_truth))).collect()
        misses = len(ground_truth) - sum(
            ground_truth[row.node] - row.similarity <= tolerance for row in lsh_results
        )
        log.info(
            "%d bands: %d of %d audited sets missed",
            first_band,
            misses,
            len(validation_queries),
        )
        if misses <= miss_rate * len(validation_queries):
            return _select_best_matches(matches, exact_results)

    log.warning(
        "hashing misses too many neighbours; joining on rare substitutions, which is slow"
    )
    return _select_best_matches(
        matches,
        exact_results,
        _refinement_candidates(queries, targets, matches, tolerance),
    )


def _refinement_candidates(
    queries: DataFrame, targets: DataFrame, matches: DataFrame, tolerance: float
) -> DataFrame:
    """Pair each query with all targets that could beat its match by more than the tolerance.

    Uses prefix filtering: a target with a similarity above the threshold (``bar``) contains more
    than that fraction of the query's members, so it must overlap any subset that holds at least
    ``1 - bar`` of them. Probing with the rarest members yields the fewest candidates.
    """
    size = F.size("members")
    targets = targets.withColumnRenamed("node", "pick")
    postings = targets.select(
        "pick", size.alias("other"), explode("members").alias("member")
    )
    threshold = (coalesce("similarity", lit(0.0)) + tolerance).alias("bar")
    query_members = queries.join(matches.drop("neighbour_id"), "node", "left")
    query_members = query_members.select(
        "node", threshold, size.alias("own"), explode("members").alias("member")
    )
    member_counts = postings.groupBy("member").count()
    with_counts = lookup_join(
        query_members.filter("bar < 1"), member_counts, ["member"], "left"
    )
    by_rarity = sort_array(collect_list(struct("count", "member")))["member"]
    prefix_length = (col("own") - floor(col("own") * col("bar"))).cast("int")
    probes = with_counts.groupBy("node", "bar", "own").agg(
        F.slice(by_rarity, 1, prefix_length).alias("rare")
    )
    probes = probes.select("node", "bar", "own", explode("rare").alias("member"))
    size_filter = least("own", "other") > col("bar") * greatest("own", "other")
    pairs = lookup_join(postings, probes, ["member"]).filter(size_filter)
    return _score_pairs(pairs.select("node", "pick").distinct(), queries, targets)


def _select_best_matches(*candidates: DataFrame) -> DataFrame:
    columns = ("node", "similarity", "neighbour_id")
    all_candidates = reduce(
        DataFrame.unionByName, [df.select(*columns) for df in candidates]
    )
    best = all_candidates.groupBy("node").agg(F.max(struct(*columns[1:])).alias("best"))
    return best.select("node", "best.*").filter(col("similarity") > 0)


def _bucket_candidates(
    queries: DataFrame, targets: DataFrame, bands: range
) -> DataFrame:
    """Score each query's exact ``similarity`` to the top-ranked target in each of its buckets."""
    query_buckets = queries.select("node", _explode_buckets(bands))
    query_counts = materialize(
        query_buckets.groupBy("bucket").agg(count("*").alias("askers"))
    )
    # Few target buckets contain a query, so filter out the rest in the UDF that generates them.
    bucket = _explode_buckets(bands, build_hash_filter(query_counts, "bucket"))
    # Prefer the most frequently sampled set, breaking ties by smallest size.
    rank_score = col("outside_samples") + 1 / (
        F.size("members") + _hash_fraction("members")
    )
    targets = targets.withColumnRenamed("node", "pick")
    target_buckets = targets.withColumn("rank", rank_score).select(
        "pick", "rank", bucket
    )
    top_targets = target_buckets.groupBy("bucket").agg(
        max_by("pick", "rank").alias("pick")
    )
    top_targets = materialize(top_targets.join(query_counts.hint("merge"), "bucket"))
    pairs = salted_join(
        query_buckets, top_targets.hint("merge"), ["bucket"], size="askers"
    )
    return _score_pairs(pairs.select("node", "pick").distinct(), queries, targets)


def _explode_buckets(bands: range, sieve: Broadcast | None = None) -> Column:
    @arrow_udf("array<bigint>")
    def compute_buckets(sets: pa.Array) -> pa.Array:
        return _buckets(bands, sets, sieve)

    return explode_outer(compute_buckets("members")).alias("bucket")


def _score_pairs(pairs: DataFrame, queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each query (``node``) and target (``pick``) pair."""
    overlap = F.size(array_intersect("members", "own"))
    return (
        targets.join(apply_join_hint(pairs), "pick")
        .join(queries.select("node", col("members").alias("own")).hint("merge"), "node")
        .withColumn(
            "similarity", overlap / (F.size("members") + F.size("own") - overlap)
        )
    )


def _hash_fraction(column: str) -> Column:
    """Hash a column to a deterministic value in [0, 1), so that reruns are reproducible."""
    return pmod(xxhash64(column), lit(2**40)) / 2**40


def _flatten_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return sets.flatten().to_numpy(), sets.value_lengths().to_numpy()


def _buckets(bands: range, sets: pa.Array, sieve: Broadcast | None) -> pa.Array:
    """Compute each set's LSH bucket per band, applying the hash filter ``sieve`` if given."""
    members, sizes = _flatten_sets(sets)
    starts = np.cumsum(sizes) - sizes
    unique_members, inverse_indices = np.unique(members, return_inverse=True)
    buckets = []
    for band, fraction in zip(bands, np.geomspace(*_BAND_SHARES, len(bands))):
        hashes = splitmix64(unique_members, band)
        if band % _MIN_HASH_EVERY == 0:
            signature = np.minimum.reduceat(hashes[inverse_indices], starts)
        else:
            sampled_hashes = np.where(
                hashes < np.uint64(fraction * 2**64), hashes, np.uint64(0)
            )
            signature = np.bitwise_xor.reduceat(sampled_hashes[inverse_indices], starts)
        buckets.append(splitmix64(signature, band).view(np.int64))
    buckets = np.stack(buckets, axis=1)
    mask = passes(sieve, buckets) if sieve else np.ones(buckets.shape, bool)
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, buckets[mask])


def _brute_force_search(queries: list[Row], targets: DataFrame) -> DataFrame:
    """Find the exact best match in every target partition for a bounded number of queries."""
    search_fn = partial(
        _search_partition, {query.node: query.members for query in queries}
    )
    targets = targets.select("members", "neighbour_id").filter(lit(bool(queries)))
    return targets.mapInArrow(
        search_fn, "node long, similarity double, neighbour_id string"
    )


def _search_partition(
    queries: dict[int, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_sets = pa.array(list(queries.values()), pa.list_(pa.int64()))
    vocabulary = np.unique(query_sets.flatten())

    def encode_multi_hot(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        members, sizes = _flatten_sets(sets)
        indices = np.searchsorted(vocabulary, members) % len(vocabulary)
        in_vocabulary = vocabulary[indices] == members
        matrix = np.zeros((len(sets), len(vocabulary)), dtype=np.float32)
        matrix[
            np.repeat(np.arange(len(sets)), sizes)[in_vocabulary],
            indices[in_vocabulary],
        ] = 1
        return matrix, sizes

    query_matrix, query_sizes = encode_multi_hot(query_sets)
    best = [(0.0, "")] * len(query_sets)
    block_size = max(_SCAN_CELLS // len(vocabulary), 1)
    for batch in batches:
        for offset in range(0, len(batch), block_size):
            # Break ties by greatest accession, so the result is independent of partitioning.
            block = batch.slice(offset, block_size).sort_by(
                [("neighbour_id", "descending")]
            )
            matrix, sizes = encode_multi_hot(block["members"])
            overlap = matrix @ query_matrix.T
            similarity = overlap / (sizes[:, None] + query_sizes - overlap)
            block_best_ids = (
                block["neighbour_id"].take(similarity.argmax(axis=0)).to_pylist()
            )
            best = list(map(max, best, zip(similarity.max(axis=0), block_best_ids)))
    best_scores, neighbour_ids = zip(*best)
    yield pa.record_batch(
        {
            "node": list(queries),
            "similarity": best_scores,
            "neighbour_id": neighbour_ids,
        }
    )
