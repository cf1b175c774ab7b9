"""Near-duplicate detection using MinHash LSH, star-graph candidates and exact verification.

Documents with identical shingle sets collapse into one node. Each bucket emits one edge from its
centre to every other member, so the candidate count is linear in bucket size, not quadratic. Texts
are partitioned by candidate cluster and shuffled once, then verified on their full shingle sets.
If a bucket is still not fully connected, verification repeats from another centre, so the choice
of centre never causes a missed match.

A cluster too large for one block is split across several, then verified again bucket by bucket,
which connects true near duplicates with linear work. Only members still outside a large bucket's
largest component are compared with the rest of that bucket, using tiled pairwise comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from varitide.llm.arrays import (
    changes,
    iter_chunks,
    iter_grouped_chunks,
    lengths_to_segment_ids,
    find_runs,
)
from varitide.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    to_keyed_docs,
    only,
    row_number,
    document_sort_key,
)
from varitide.llm.minhash import OnePermutationHasher, SimilarityConfig
from varitide.operators.components import with_components
from varitide.operators.joins import salted_join
from varitide.runtime import stage

_SKETCH_SCHEMA = f"doc_id long, {DOC_KEY_SCHEMA}, n_shingles long, digest binary, buckets array<long>"
_SHINGLES_PER_BLOCK_SLOT = 4096
_BLOCKS_PER_TILE = 8


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Group documents into connected components of the near-duplicate graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id), ``kept`` and the
    document key for each row. Exactly one row per group is kept, even with duplicate rows or ids;
    null ids sort last. Null, empty and blank texts never match, and long texts are not truncated.
    Extra columns are ignored, and empty input produces empty output.

    Args:
        block_size: Approximate number of texts verified together; long texts count as several.
            Bounds memory per task and does not affect the results.
    """
    texts = to_keyed_docs(docs)
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    sketches = stage(sketches.select("*", row_number()))
    nodes = stage(
        sketches.groupBy("digest", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(document_sort_key()).alias("first"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(texts, nodes, similarity, block_size)
    members = stage(
        nodes.select("node", "digest", "copies", "first")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    leaders = members.groupBy("component").agg(
        count("*").alias("count"), F.min("first").alias("leader")
    )
    digest_leaders = salted_join(members, stage(leaders), ["component"], size="count")
    digest_leaders = stage(digest_leaders.select("digest", "copies", "leader"))
    leader = when(col("n_shingles") > 0, col("leader")).otherwise(document_sort_key())
    return salted_join(
        sketches.drop("buckets"), digest_leaders, ["digest"], size="copies"
    ).select(
        "doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        (leader["row_no"] == col("row_no")).alias("kept"),
        *DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one document per group that `group_near_duplicates` keeps, with all columns."""
    return only(
        docs,
        stage(group_near_duplicates(docs, similarity).filter("kept").select(DOC_KEY)),
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = OnePermutationHasher(similarity.bands, similarity.band_rows)
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ["doc_id", *DOC_KEY]},
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pa.array(
                    map(hasher.buckets, shingle_sets), pa.list_(pa.int64())
                ),
            }
        )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares an LSH bucket with another."""
    num_slots = ceil(col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT).alias("seats")
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    centres = node_buckets.groupBy("bucket").agg(
        count("*").alias("count"), F.min("node").alias("hub")
    )
    candidates = stage(
        salted_join(
            node_buckets, stage(centres.filter("count > 1")), ["bucket"], size="count"
        )
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), collect_set("hub").alias("hubs"))
        .join(
            nodes.select("node", num_slots, *[f"first.{name}" for name in DOC_KEY]),
            "node",
        )
    )
    candidate_texts = (
        texts.drop("doc_id").dropDuplicates(DOC_KEY).join(candidates, DOC_KEY)
    )
    verify = partial(
        _verify_candidates, similarity, stage(candidate_texts.select("node", "text"))
    )

    edges = candidates.select(
        col("node").alias("a"), explode("hubs").alias("b")
    ).filter("a != b")
    clusters = with_components(candidates.select("node", "seats", "buckets"), edges)
    clusters = stage(
        _assign_blocks(clusters.withColumnRenamed("component", "group"), block_size)
    )
    components = verify(clusters.withColumn("component", col("node")))
    split_clusters = clusters.filter("divided")
    if split_clusters.isEmpty():
        return components

    buckets = split_clusters.select("node", "seats", explode("buckets").alias("group"))
    buckets = stage(_assign_blocks(buckets, block_size)).withColumn(
        "buckets", array("group")
    )
    components = _merged(components, verify(buckets.join(components, "node")))
    tiles = stage(
        _build_comparison_tiles(
            buckets.filter("divided").join(components, "node"), block_size
        )
    )
    return components if tiles.isEmpty() else _merged(components, verify(tiles))


def _node_partition_id(num_partitions: Column | str) -> Column:
    """Return the node's hash partition id within its group."""
    return pmod(xxhash64("node", "group"), num_partitions)


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``group`` into blocks; ``divided`` flags groups that need several."""
    members = stage(members)
    group_sizes = members.groupBy("group").agg(F.sum("seats").alias("size"))
    blocks = ceil(col("size") / block_size)
    return salted_join(members, stage(group_sizes), ["group"], size="size").select(
        *members.columns,
        xxhash64("group", _node_partition_id(blocks)).alias("block"),
        (blocks > 1).alias("divided"),
    )


def _build_comparison_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build blocks pairing each member outside a bucket's largest component with all the others."""
    members = stage(members.drop("block", "divided"))
    tile_size = block_size * _BLOCKS_PER_TILE
    bucket_stats = stage(
        members.groupBy("group", "component")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("group")
        .agg(
            F.sum("seats").alias("size"),
            F.max(struct("seats", "component")).alias("main"),
        )
        .filter("size > main.seats")
    )
    # Minor components take a bucket's lowest partition ids; the main (largest) one takes the rest.
    num_minor_parts = ceil((col("size") - col("main.seats")) / tile_size)
    num_main_parts = ceil(col("main.seats") / tile_size)
    is_minor = col("component") != col("main.component")
    part_id = when(is_minor, _node_partition_id(num_minor_parts)).otherwise(
        num_minor_parts + _node_partition_id(num_main_parts)
    )
    partner_ids = sequence(
        lit(0),
        when(is_minor, num_minor_parts + num_main_parts).otherwise(num_minor_parts) - 1,
    )
    block_id = xxhash64(
        "group", least(part_id, "partner"), greatest(part_id, "partner")
    )
    return (
        salted_join(members, bucket_stats, ["group"], size="size")
        .withColumn("partner", explode(partner_ids))
        .select("node", "component", "buckets", block_id.alias("block"))
    )


def _verify_candidates(
    similarity: SimilarityConfig, texts: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Verify candidate pairs and return the updated ``component`` of each ``node`` per block."""
    # Group by node first so each text is joined once, however many blocks it belongs to.
    blocks_by_node = blocks.groupBy("node", "component").agg(
        collect_list(struct("block", "buckets")).alias("blocks")
    )
    return stage(
        blocks_by_node.join(texts, "node")
        .select("node", "component", "text", inline("blocks"))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_verify_blocks, similarity), "node long, component long")
    )


def _merged(components: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the components that any block has connected."""
    edges = (
        components.toDF("node", "a")
        .join(updates.toDF("node", "b"), "node")
        .filter("a != b")
    )
    members = components.select(
        col("node").alias("member"), col("component").alias("node")
    )
    merged = with_components(members, edges.select("a", "b").distinct())
    return stage(merged.select(col("member").alias("node"), "component"))


def _verify_blocks(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_grouped_chunks(batches, "block", "text"):
        row_indices = lengths_to_segment_ids(
            chunk["buckets"].value_lengths().to_numpy()
        )
        bucket_keys = (
            chunk["buckets"].flatten().to_numpy()
            ^ chunk["block"].to_numpy()[row_indices]
        )
        order = np.argsort(bucket_keys)
        members = row_indices[order].tolist()
        runs = zip(*find_runs(changes(bucket_keys[order])))
        buckets = (
            members[start : start + length] for start, length in runs if length > 1
        )
        shingle_sets = similarity.shingle_sets(chunk["text"])
        components = _merge_components(
            similarity, shingle_sets, chunk["component"].to_pylist(), buckets
        )
        yield pa.record_batch({"node": chunk["node"], "component": components})


def _merge_components(
    similarity: SimilarityConfig,
    shingle_sets: list[np.ndarray],
    components: list[int],
    buckets: Iterable[list[int]],
) -> list[int]:
    """Merge matching components until every pair in each bucket is connected or has been compared.

    Each pass compares one centre with the remaining members. The centre comes from the bucket's
    smallest component, so a single outlier among many duplicates needs only one pass.
    """
    rows_by_component, compared_pairs = {}, set()
    for row, component in enumerate(components):
        rows_by_component.setdefault(component, []).append(row)
    for members in buckets:
        while len(component_counts := Counter(components[row] for row in members)) > 1:
            centre = min(members, key=lambda row: component_counts[components[row]])
            members.remove(centre)
            for row in members:
                pair_key = min(centre, row) * len(shingle_sets) + max(centre, row)
                if components[row] == components[centre] or pair_key in compared_pairs:
                    continue
                compared_pairs.add(pair_key)
                if similarity.links(shingle_sets[centre], shingle_sets[row]):
                    labels = (components[row], components[centre])
                    smaller, larger = sorted(
                        labels, key=lambda label: len(rows_by_component[label])
                    )
                    for member_row in rows_by_component[smaller]:
                        components[member_row] = larger
                    rows_by_component[larger] += rows_by_component.pop(smaller)
    return components
