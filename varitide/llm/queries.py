"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from varitide.llm.decontamination import flag_contaminated
from varitide.llm.documents import DOC_KEY
from varitide.llm.exact_duplicates import group_exact_duplicates
from varitide.llm.language_id import fit_language_model, identify_languages
from varitide.llm.main_text import extract_main_text, fit_extractor
from varitide.llm.minhash import SimilarityConfig
from varitide.llm.mixing import MixPlan, plan_mix, assign_round_robin_weights
from varitide.llm.near_duplicates import group_near_duplicates
from varitide.llm.repeated_strings import remove_repeated_strings
from varitide.llm.sentence_spans import remove_repeated_spans
from varitide.llm.token_counts import TokenizerFile, count_tokens
from varitide.runtime import make_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_LENGTH = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length.

    Pass the same `cache_dir` across runs to reuse counts; if omitted, all counts are recomputed.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = TokenizerFile.read(Path(model_dir, TOKENIZER_FILE))
    cache_dir = cache_dir or make_scratch_path(spark, "token-counts")
    over_limit = (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit")
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer, cache_dir)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    return remove_repeated_spans(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and count the benchmark items each matches."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_extractor(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training.

    Documents with a null id are also excluded from training, and their ``held_out`` is null.
    """
    docs = read_corpus(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling 5, 2, 1, up to two epochs."""
    return plan_mix(
        docs,
        assign_round_robin_weights(docs, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return plan_standard_mix(read_corpus(spark, data_dir)).shares()


# DuckDB SQL for the `source_mix` columns that don't depend on the shuffle order.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source,
        coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), resharing(step, per_weight) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5::DOUBLE * sum(source_size) - sum(if(is_dry, 2 * source_size, 0)))
            / sum(if(is_dry, 0, weight))
        FROM (SELECT *, per_weight * weight > 2 * source_size AS is_dry FROM sources)
    )
    FROM resharing WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(per_weight) FROM resharing)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_corpus(spark, data_dir), similarity).drop(
        *DOC_KEY
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document stats and an output hash."""
    return remove_repeated_strings(read_corpus(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation."""
    return group_exact_duplicates(read_corpus(spark, data_dir)).drop(*DOC_KEY)


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW same AS (PARTITION BY normalised)
"""
