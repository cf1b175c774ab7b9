"""Vectorized word tokenization. Expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from varitide.functions.hashing import splitmix64
from varitide.llm.arrays import lengths_to_offsets, concat_ranges

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = LETTERS + r"\p{N}"
# Scripts written without spaces, where each character is treated as a word.
_UNSPACED_SCRIPT_REGEX = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` has vocabulary ids ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash for each word of each text, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode_words(pc.ascii_split_whitespace(texts))


def tokenize_normalized(texts: pa.Array, char_class: str) -> TokenizedTexts:
    """Tokenize into runs of `char_class` after Unicode normalisation and case folding."""
    tokens = tokenize_whitespace(texts)
    folded = pc.utf8_lower(pc.utf8_normalize(tokens.vocabulary, "NFKD"))
    # Sharp s and final sigma don't round-trip through uppercase, so fold them explicitly.
    folded = pc.replace_substring(pc.replace_substring(folded, "ß", "ss"), "ς", "σ")
    folded = pc.replace_substring_regex(folded, _UNSPACED_SCRIPT_REGEX, r" \0 ")
    subtokens = _dictionary_encode_words(
        pc.split_pattern_regex(folded, f"[^{char_class}]+")
    )
    counts = np.diff(subtokens.offsets)[tokens.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[tokens.ids], counts)]
    return TokenizedTexts(
        subtokens.vocabulary, ids, lengths_to_offsets(counts)[tokens.offsets]
    )


def _dictionary_encode_words(token_lists: pa.Array) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def pattern_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Combine the word hashes at the ascending `offsets` of each complete sliding window."""
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset, factor in zip(
        offsets, splitmix64(np.array(offsets), seed) | np.uint64(1)
    ):
        combined += hashes[offset : offset + len(combined)] * factor
    return combined
