"""Bloom filters that drop most non-matching rows before a join's shuffle.

A filter has no false negatives and a false positive rate of about 2%. Its size is capped, so the
rate rises beyond roughly 50 million hashes, which affects performance but not correctness.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, shiftrightunsigned

_HASHES_PER_WORD = 6
_MOST_WORDS = 2**23
# A hash's low bits encode four 6-bit positions within a word. The remaining bits select the word.
_LOW_BITS = 24
_BIT_SHIFTS = range(0, _LOW_BITS, 6)


def build_hash_filter(materialized_df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter from non-null, uniformly distributed 64-bit hashes."""
    num_words = min(materialized_df.count() // _HASHES_PER_WORD + 1, _MOST_WORDS)
    word_index = (
        (shiftrightunsigned(column, _LOW_BITS) % num_words).cast("int").alias("place")
    )
    masks = [
        expr(f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))")
        for shift in _BIT_SHIFTS
    ]
    word = bit_or(reduce(Column.bitwiseOR, masks)).alias("word")
    nonzero_words = materialized_df.groupBy(word_index).agg(word).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return materialized_df.sparkSession.sparkContext.broadcast(words)


def passes(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that the Bloom filter might contain."""
    words = bloom_filter.value
    masks = reduce(
        np.bitwise_or, (1 << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS)
    )
    return words[(hashes.view(np.uint64) >> _LOW_BITS) % len(words)] & masks == masks


def apply_hash_filter(
    rows: DataFrame, column: str, bloom_filter: Broadcast
) -> DataFrame:
    """Keep the rows whose hash in `column` might be in the Bloom filter."""

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(bloom_filter, hashes.to_numpy()))

    return rows.filter(might_contain(column))
