"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes only the positions set in a mask, so substitutions at other positions don't
change it. Documents and benchmark items are joined on the seed, and each hit is verified against
the context words stored with it. No document text is shuffled. A short item has a single seed that
hashes all its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
)

from varitide.llm.arrays import changes, iter_chunks, take_columns
from varitide.llm.documents import DOC_KEY, to_keyed_docs, valid_utf8_text, drop_by_keys
from varitide.llm.words import LETTERS_AND_DIGITS, pattern_hashes, tokenize_normalized
from varitide.operators.joins import lookup_join
from varitide.runtime import prevent_filter_pushdown, stage

# The Bloom filter is capped at 32 MiB. As it saturates, more false positives reach the join.
_BLOOM_BITS_PER_SEED = 256
_MAX_BLOOM_BITS = 2**28
_PROBE_SHIFTS = (0, 18, 36)
_SEEDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SeedRule:
    """Overlap criteria and seed masks, validated to detect every qualifying overlap.

    Attributes:
        window: Number of consecutive aligned words in an overlap.
        substitutions: Maximum number of mismatched words in a window.
        shortest_item: Minimum item length, in words, for fuzzy matching. An item too short for the
            window criterion overlaps where all but one of its words match. Items below this minimum
            may be common phrases, so they are only matched exactly and are reported separately.
        masks: ``1`` for a word that a seed hashes, ``0`` for one that it ignores.
    """

    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = (
        "1111011",
        "11001111",
        "11011101",
        "1101000111",
        "111000010011",
        # The only mask that matches an eight-word item with its second word substituted.
        "10111111",
    )

    def __post_init__(self) -> None:
        if any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits the shortest item")
        for length in (self.window, *range(self.shortest_item, self.window)):
            seed_positions = [
                {shift + position for position in positions}
                for positions in self.places
                for shift in range(length - positions[-1])
            ]
            min_matches = min(
                self.window - self.substitutions, length - self.spare_words
            )
            for replaced in combinations(range(length), length - min_matches):
                if not any(seed.isdisjoint(replaced) for seed in seed_positions):
                    raise ValueError(
                        f"no mask finds {length} words with {replaced} replaced"
                    )

    @property
    def spare_words(self) -> int:
        """Mismatches allowed even in the shortest item: 1, or 0 for an exact-match rule."""
        return min(self.substitutions, 1)

    @property
    def places(self) -> list[list[int]]:
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """Word offsets from a seed's start that span all windows containing the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Words are runs of letters and digits, compared case-insensitively. Each row has the document's
    id and key, ``item_id``, ``equal_words`` (the most matching words in any window), and
    ``first_word`` and ``last_word`` (the zero-based document span covered by verified seeds).
    """
    return (
        _find_verified_hits(docs, benchmark, rule, short_lengths=())
        .groupBy("doc_id", *DOC_KEY, "item_id")
        .agg(
            F.max("equal_words").alias("equal_words"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and overlapping item count (``n_items``).

    ``n_short_items`` counts the items shorter than `SeedRule.shortest_item` that appear verbatim in
    the row. These may be common phrases, so they don't count as contamination.

    Null, empty and wordless texts on either side produce no overlaps, nor does an empty table. Long
    texts are not truncated. Duplicate rows and rows with null or duplicate ids each get an output
    row; items with the same id, or a null id, count as one. Extra columns are ignored.
    """
    hits = _find_verified_hits(
        docs, benchmark, rule, short_lengths=range(1, rule.shortest_item)
    )
    items = hits.select(*DOC_KEY, "item_id", "is_short").distinct()
    conditions = {"n_items": ~col("is_short"), "n_short_items": col("is_short")}
    counts = items.groupBy(DOC_KEY).agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    flagged = to_keyed_docs(docs).join(stage(counts), DOC_KEY, "left")
    flagged = flagged.withColumns({name: coalesce(name, lit(0)) for name in conditions})
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *conditions
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return drop_by_keys(
        docs, stage(find_overlaps(docs, benchmark, rule).select(DOC_KEY))
    )


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, rule: SeedRule, short_lengths: Sequence[int]
) -> DataFrame:
    """Return seed hits within an overlap, and exact matches of short items of the given lengths."""
    items = benchmark.select("item_id", valid_utf8_text().alias("text")).distinct()
    is_short = col("is_short")
    n_words = col("n_words")
    item_seeds = _extract_seeds(items, rule, short_lengths, None).drop(
        "first_word", "last_word"
    )
    item_seeds = stage(
        item_seeds.filter(is_short | (n_words >= rule.shortest_item)).distinct()
    )
    if short_lengths:
        # Hash documents only for the short item lengths present in the benchmark.
        short_lengths = [
            n
            for (n,) in item_seeds.filter(is_short).select(n_words).distinct().collect()
        ]
    doc_seeds = _extract_seeds(
        to_keyed_docs(docs), rule, short_lengths, _build_bloom_filter(item_seeds)
    )
    doc_seeds = stage(doc_seeds.drop("n_words", "is_short"))
    hits = lookup_join(
        doc_seeds, item_seeds.withColumnRenamed("context", "item_context"), ["seed"]
    )
    min_overlap = least(
        lit(rule.window - rule.substitutions), n_words - rule.spare_words
    )
    min_matches = when(is_short, n_words).otherwise(min_overlap)
    return _with_matching_word_count(hits, rule).filter(
        col("equal_words") >= min_matches
    )


def _with_matching_word_count(hits: DataFrame, rule: SeedRule) -> DataFrame:
    """Add ``equal_words``, the maximum number of matching words in any window around each hit."""
    match_bitmask = sum(
        when(col("context")[index] == col("item_context")[index], 2**index).otherwise(0)
        for index in range(len(rule.context))
    )
    window_masks = [
        (2**rule.window - 1) << shift for shift in range(1 - rule.context.start)
    ]
    counts = [bit_count(col("agreeing").bitwiseAND(mask)) for mask in window_masks]
    compared = prevent_filter_pushdown(
        hits.withColumn("agreeing", match_bitmask), "agreeing"
    )
    return compared.withColumn("equal_words", array_max(array(counts)))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter so tasks can skip most non-benchmark seeds, with no false negatives."""
    n_bits = min(
        1 << (_BLOOM_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MAX_BLOOM_BITS
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bitset_words = (
        seeds.select(explode(array(probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("index"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("word"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitset_words["index"].to_numpy()] = bitset_words["word"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(sieve: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = (seeds >> shift) & (64 * len(sieve) - 1)
        matches = np.flatnonzero((sieve[bits >> 6] >> (bits & 63)) & 1)
        indices, seeds = indices[matches], seeds[matches]
    return indices


def _extract_seeds(
    texts: DataFrame,
    rule: SeedRule,
    short_lengths: Sequence[int],
    sieve: np.ndarray | None,
) -> DataFrame:
    """Expand ``text`` into one row per seed. ``context`` elements outside the text are null."""
    seed_fields = (
        "seed long, first_word long, last_word long, n_words long, context array<int>"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {seed_fields}, is_short boolean"
    return texts.mapInArrow(partial(_hash_seeds, rule, short_lengths, sieve), schema)


def _hash_seeds(
    rule: SeedRule,
    short_lengths: Sequence[int],
    sieve: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    exact_pattern_id = len(rule.masks)
    patterns = [
        *enumerate(rule.places),
        *[(exact_pattern_id, range(length)) for length in short_lengths],
    ]
    for chunk in iter_chunks(batches, "text"):
        words = tokenize_normalized(chunk["text"], LETTERS_AND_DIGITS)
        hashes = words.hashes()
        passthrough_cols = chunk.drop_columns("text").column_names
        for pattern_id, positions in patterns:
            seeds = pattern_hashes(hashes, positions, pattern_id).view(np.int64)
            if pattern_id != exact_pattern_id:
                candidates = (
                    np.arange(len(seeds))
                    if sieve is None
                    else _probe_bloom_filter(sieve, seeds)
                )
            elif sieve is None:
                candidates = words.offsets[:-1][
                    np.diff(words.offsets) == len(positions)
                ]
            else:
                candidates = _deduplicate_seed_starts(
                    _probe_bloom_filter(sieve, seeds), seeds, words.offsets
                )
            for starts in np.array_split(
                candidates, len(candidates) // _SEEDS_PER_BATCH + 1
            ):
                row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
                text_starts = words.offsets[row_indices]
                text_ends = words.offsets[row_indices + 1]
                output_columns = {
                    **take_columns(chunk, passthrough_cols, row_indices),
                    "seed": seeds[starts],
                    "first_word": starts - text_starts,
                    "last_word": starts - text_starts + positions[-1],
                    "n_words": text_ends - text_starts,
                    "context": _extract_contexts(
                        hashes, starts[:, None] + rule.context, text_starts, text_ends
                    ),
                    "is_short": np.full(len(starts), pattern_id == exact_pattern_id),
                }
                yield pa.record_batch(output_columns).filter(
                    starts + positions[-1] < text_ends
                )


def _deduplicate_seed_starts(
    starts: np.ndarray, seeds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Deduplicate ascending `starts` by text and seed, as repeated exact matches are redundant."""
    starts = starts[np.argsort(seeds[starts], kind="stable")]
    return starts[
        changes(seeds[starts]) | changes(np.searchsorted(offsets, starts, side="right"))
    ]


def _extract_contexts(
    hashes: np.ndarray,
    positions: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> pa.Array:
    out_of_bounds = (positions < text_starts[:, None]) | (
        positions >= text_ends[:, None]
    )
    values = hashes.take(positions, mode="clip").astype(np.int32)
    offsets = np.arange(len(positions) + 1, dtype=np.int32) * positions.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel(), mask=out_of_bounds.ravel())
    )
