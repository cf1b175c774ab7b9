"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

Each partition counts its fingerprints in one filter per shard of the fingerprint space. Each
shard's filters are merged in a separate task, so no filter spans the whole corpus and a text with
a billion copies costs one entry per partition. Only texts whose fingerprint occurs more than once
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from varitide.llm.arrays import changes, find_runs
from varitide.llm.documents import (
    DOC_KEY,
    to_keyed_docs,
    only,
    row_number,
    document_sort_key,
)
from varitide.llm.parcels import coalesce_arrays
from varitide.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from varitide.operators.joins import salted_join
from varitide.runtime import stage

# A shard holds about a million fingerprints, and there are at least 64 shards.
_ROW_BITS_PER_SHARD = 20
_FEWEST_SHARD_BITS = 6


def _normalise_whitespace() -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def group_exact_duplicates(docs: DataFrame, extra_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and the document key. Exactly one row per group is kept,
    even with duplicate rows or tied ids: the one with the smallest id, nulls last. Null text is
    treated as empty, and very long texts are compared in full. Extra columns are ignored, and empty
    input returns no rows.

    Args:
        extra_bits: Fingerprint bits beyond those needed to number the rows. About one in
            ``2 ** extra_bits`` unique texts is a false positive that gets compared unnecessarily.
            Does not affect the results.
    """
    keyed_docs = to_keyed_docs(docs)
    sha256 = sha2(_normalise_whitespace(), 256).alias("text_sha256")
    digests = stage(keyed_docs.select("doc_id", *DOC_KEY, row_number(), sha256))
    # Candidates grow with the corpus, so never broadcast them: trial runs use the full-scale plan.
    groups = stage(
        keyed_docs.join(
            _find_duplicate_candidates(digests, extra_bits).hint("merge"), DOC_KEY
        )
        .groupBy(_normalise_whitespace().alias("text"))
        .agg(count("*").alias("copies"), F.min(document_sort_key()).alias("first"))
        .select(sha2("text", 256).alias("text_sha256"), "copies", "first")
    )
    canonical = coalesce("first", document_sort_key())
    return salted_join(digests, groups, ["text_sha256"], "left", size="copies").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
        *DOC_KEY,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `group_exact_duplicates`, with all input columns."""
    return only(
        docs, stage(group_exact_duplicates(docs).filter("kept").select(DOC_KEY))
    )


def _find_duplicate_candidates(digests: DataFrame, extra_bits: int) -> DataFrame:
    """Return the key and minimum ``row_no`` of each document whose fingerprint is not unique."""
    row_bits = digests.count().bit_length()
    shard_bits = max(row_bits - _ROW_BITS_PER_SHARD, _FEWEST_SHARD_BITS)
    total_bits = min(max(row_bits + extra_bits, shard_bits + 1), 63)
    fingerprinted = digests.withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("text_sha256"), 64 - total_bits)
    )
    duplicate_fingerprints = stage(
        fingerprinted.select("fingerprint")
        .mapInArrow(
            partial(_build_filters, total_bits - shard_bits),
            f"shard long, {FILTER_SCHEMA}",
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicate_fingerprints, "fingerprint long, copies long")
    )
    candidates = salted_join(
        fingerprinted,
        duplicate_fingerprints,
        ["fingerprint"],
        "left_semi",
        size="copies",
    )
    return stage(candidates.groupBy(DOC_KEY).agg(F.min("row_no").alias("row_no")))


def _build_filters(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's per-shard quotient filters. The shard id is ``fingerprint >> bits``."""
    for chunk in coalesce_arrays(batch["fingerprint"].to_numpy() for batch in batches):
        fingerprints, counts = np.unique(chunk, return_counts=True)
        shard_ids, filters = fingerprints >> bits, []
        for start, length in zip(*find_runs(changes(shard_ids))):
            shard_slice = slice(start, start + length)
            shard_filter = QuotientFilter.build(
                fingerprints[shard_slice] & (2**bits - 1), counts[shard_slice], bits
            )
            filters.append({"shard": shard_ids[start], **shard_filter._asdict()})
        yield pa.RecordBatch.from_pylist(filters)


def _find_duplicate_fingerprints(shard: pa.Table) -> pa.Table:
    filters = [QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()]
    merged = QuotientFilter.merge(filters)
    fingerprints, counts = merged.entries()
    fingerprints |= shard["shard"][0].as_py() << merged.fingerprint_bits
    return pa.table({"fingerprint": fingerprints, "copies": counts}).filter(counts > 1)
