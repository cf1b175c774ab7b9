"""Shingling, one-permutation MinHash signatures and LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varitide.functions.hashing import splitmix64
from varitide.llm.arrays import changes, distinct
from varitide.llm.words import pattern_hashes, tokenize_whitespace


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle, after ASCII lowercasing. A shorter
            text forms a single shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to count as near duplicates.
        band_rows: Signature values per band. Higher values reduce false positive candidates.
        miss_rate: Probability that two texts exactly at the threshold share no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingles and bands can't be empty")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**self.band_rows)
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = tokenize_whitespace(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        width = self.shingle_words
        shingles = splitmix64(pattern_hashes(word_hashes, range(width)), 0)
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if 0 < stop - start < width:
                sets.append(
                    splitmix64(
                        pattern_hashes(word_hashes[start:stop], range(stop - start)), 0
                    )
                )
            else:
                sets.append(distinct(shingles[start : max(stop - width + 1, start)]))
        return sets

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, in exact arithmetic."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        n_common = np.count_nonzero(merged[1:] == merged[:-1])
        numerator, denominator = self._ratio
        return (
            n_common > 0
            and int(n_common) * denominator >= (len(merged) - int(n_common)) * numerator
        )


class OnePermutationHasher:
    """Compute MinHash signatures from a single hash per shingle (Li, Owen and Zhang, 2012).

    The hash range is split into bins, and each bin keeps its minimum hash. Empty bins are filled by
    optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own random
    probe sequence, which is the same for all texts.
    """

    def __init__(self, bands: int, band_rows: int) -> None:
        self.shape = (bands, band_rows)
        self.bins = np.arange(bands * band_rows)
        sort_keys = splitmix64(np.arange(len(self.bins) ** 2), 1).reshape(
            len(self.bins), -1
        )
        np.fill_diagonal(sort_keys, 0)
        # Column b of `probes` is bin b's probe sequence, starting at b; `attempts` is its inverse.
        self.probes = np.argsort(sort_keys, axis=0)
        self.attempts = np.argsort(self.probes, axis=0).astype(np.uint16, order="C")
        self.factors = splitmix64(self.bins, 2) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one MinHash value per bin. `shingles` must be non-empty and sorted ascending."""
        bin_ids = ((shingles >> 32) * len(self.bins) >> 32).view(np.int64)
        is_bin_min = changes(bin_ids)
        min_hashes = np.empty(len(self.bins), np.uint64)
        min_hashes[bin_ids[is_bin_min]] = shingles[is_bin_min]
        return min_hashes[
            self.probes[self.attempts[bin_ids[is_bin_min]].min(axis=0), self.bins]
        ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a band-specific LSH bucket key for each band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        keys = (self.signature(shingles) * self.factors).reshape(self.shape).sum(axis=1)
        return keys.view(np.int64)
