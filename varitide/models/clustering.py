"""Cluster the circulating haplotypes of one gene without using lineage labels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from varitide.functions.substitutions import SPIKE, split_haplotype
from varitide.operators.haplotypes import haplotype_counts
from varitide.runtime import materialize_with_metric, repartition_if_small

_NUM_FEATURES = 2**12


def cluster_haplotypes(
    samples: DataFrame, clusters: int = 12, gene: str = SPIKE, seed: int = 7
) -> DataFrame:
    """Return each haplotype with its ``sample_count`` and k-means ``cluster_id``.

    Each distinct haplotype is one point, weighted by its sample count. Feature hashing keeps the
    centroids at a fixed size regardless of the number of distinct substitutions.
    """
    is_non_empty = col("haplotype") != ""
    counts, n_haplotypes = materialize_with_metric(
        haplotype_counts(samples, gene=gene), count_if(is_non_empty)
    )
    counts = repartition_if_small(counts).filter(is_non_empty)
    if n_haplotypes < 2 or clusters < 2:
        return counts.withColumn("cluster_id", lit(0))
    hashing_tf = HashingTF(
        inputCol="members", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    vectors = hashing_tf.transform(
        counts.withColumn("members", split_haplotype(col("haplotype")))
    )
    k_means = KMeans(
        k=clusters,
        weightCol="sample_count",
        predictionCol="cluster_id",
        seed=seed,
        tol=0.02,
    )
    return k_means.fit(vectors).transform(vectors).select(*counts.columns, "cluster_id")
