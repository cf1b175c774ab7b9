"""Build a training mix from raw documents: language ID, deduplication, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output and the table directory. The four
filter stages drop rows without modifying any column. See `varitide.llm.documents` and each
operator for how nulls, duplicate rows, very long texts, empty tables and extra columns are
handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varitide.llm.decontamination import drop_contaminated
from varitide.llm.exact_duplicates import drop_exact_duplicates
from varitide.llm.language_id import drop_rejected, fit_language_model
from varitide.llm.near_duplicates import drop_near_duplicates
from varitide.llm.queries import read_corpus, plan_standard_mix
from varitide.runtime import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents can pass.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mix: one row per sampled occurrence of a document, with its position."""
    return plan_standard_mix(docs).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
