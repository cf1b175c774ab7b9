"""Vectorized sentence segmentation for batches of texts.

A sentence ends at a line break, at a CJK sentence terminator, or at terminal punctuation followed
by whitespace, with a few other punctuation marks allowed in between. Each sentence includes its
trailing whitespace, so concatenating the sentences reproduces the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from varitide.llm.arrays import distinct, lengths_to_offsets, concat_ranges

# Sentences with more words, as in transcripts, are split into clauses that count as sentences.
MAX_SENTENCE_LENGTH = 50
_CLAUSE_WINDOW_RADIUS = 2
_MAX_TRAILING_MARKS = 8
_SPACE, _MARK, _STOP, _BREAK = 1, 2, 4, 8
# Higher Unicode planes contain no letters, digits or whitespace.
_CLASSIFIED_CODE_POINTS = 4 * 2**16
# Flags for word and sentence starts, stored in two bits that no code point uses.
_OPENS_WORD, _OPENS_SENTENCE = 1 << 30, 1 << 31


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class. Case folding preserves the class."""
    chars = np.arange(_CLASSIFIED_CODE_POINTS, dtype=np.uint32).view("U1")
    is_word_char = (
        np.strings.isalnum(chars)
        | np.strings.islower(chars)
        | np.strings.isupper(chars)
    )
    char_classes = np.where(is_word_char | (chars == "_"), np.uint8(0), np.uint8(_MARK))
    char_classes[np.strings.isspace(chars)] = _SPACE
    char_classes[list(map(ord, ".!?…"))] |= _STOP
    char_classes[list(map(ord, "。！？\n"))] |= _BREAK
    return char_classes


_CHARACTER_CLASSES = _build_character_classes()


class Sentences:
    """Sentence boundaries for a batch of concatenated texts.

    Attributes:
        joined: The concatenated texts. Sentence ``i`` is ``joined[bounds[i]:bounds[i + 1]]``.
        firsts: Index of each text's first sentence, followed by the total sentence count.
        words_before: Cumulative word count at each of the `bounds`.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.joined = "".join(texts)
        offsets = lengths_to_offsets(list(map(len, texts)))
        # Append a sentinel letter so that every lookahead stays in bounds.
        self._characters = np.frombuffer(
            f"{self.joined}a".encode("utf-32-le"), np.uint32
        )
        char_classes = _CHARACTER_CLASSES.take(self._characters, mode="clip")
        self._visible = char_classes & _SPACE == 0
        self._opens = self._visible.copy()
        self._opens[1:-1] &= ~self._visible[:-2]
        bounds = distinct(np.concatenate([offsets, self._ends(char_classes, offsets)]))
        self._opens[bounds] = self._visible[bounds]
        word_starts = np.flatnonzero(self._opens)
        clause_starts = word_starts[
            self._clause_openers(bounds, np.searchsorted(word_starts, bounds))
        ]
        self.bounds = np.sort(np.concatenate([bounds, clause_starts]))
        self.firsts = np.searchsorted(self.bounds, offsets)
        self.words_before = np.searchsorted(word_starts, self.bounds)

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a whitespace-normalized hash of each sentence span as two 64-bit halves."""
        non_space_idx = np.flatnonzero(self._visible)
        packed = self._characters.take(non_space_idx)
        word_starts = np.flatnonzero(self._opens.take(non_space_idx))
        sentence_starts = word_starts[self.words_before]
        packed[word_starts] |= _OPENS_WORD
        packed[sentence_starts] |= _OPENS_SENTENCE
        span_slices = map(
            slice, sentence_starts[starts].tolist(), sentence_starts[stops].tolist()
        )
        hashes = b"".join(
            map(
                xxhash.xxh3_128_digest, map(memoryview(packed).__getitem__, span_slices)
            )
        )
        # Mix in the sentence count: a leading blank line has no characters here but still counts.
        return np.frombuffer(hashes, np.int64).reshape(-1, 2).T ^ (stops - starts)

    def _ends(self, char_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        terminators = np.flatnonzero(char_classes >= _STOP)
        word_starts = np.flatnonzero(self._opens)
        needs_space = char_classes[terminators] < _BREAK
        lookahead = terminators + 1
        for _ in range(_MAX_TRAILING_MARKS):
            lookahead += needs_space & (char_classes[lookahead] & _MARK > 0)
        has_space = ~self._visible[lookahead]
        ends = np.where(
            has_space, word_starts[np.searchsorted(word_starts, lookahead)], lookahead
        )
        text_ends = offsets[np.searchsorted(offsets, terminators, side="right")]
        return np.minimum(ends, text_ends)[has_space | ~needs_space]

    def _clause_openers(
        self, bounds: np.ndarray, words_before: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the words that start a clause in overlong sentences.

        A word starts a clause if its hash is a local minimum, which holds for about one in five.
        This depends only on nearby words, so a passage is split the same way wherever it occurs.
        All tied minima count, so a run of one repeated word is also split.
        """
        long_sentences = np.flatnonzero(np.diff(words_before) > MAX_SENTENCE_LENGTH)
        if not len(long_sentences):
            return long_sentences
        text = " ".join(self.joined[bounds[i] : bounds[i + 1]] for i in long_sentences)
        words = map(str.encode, text.casefold().split())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        hash_windows = sliding_window_view(hashes, 2 * _CLAUSE_WINDOW_RADIUS + 1)
        is_local_min = hash_windows[:, _CLAUSE_WINDOW_RADIUS] == hash_windows.min(
            axis=1
        )
        lengths = words_before[long_sentences + 1] - words_before[long_sentences]
        window_idx = concat_ranges(
            lengths_to_offsets(lengths)[:-1], lengths - 2 * _CLAUSE_WINDOW_RADIUS
        )
        center_idx = concat_ranges(
            words_before[long_sentences] + _CLAUSE_WINDOW_RADIUS,
            lengths - 2 * _CLAUSE_WINDOW_RADIUS,
        )
        return center_idx[is_local_min[window_idx]]


def split_sentences(text: str) -> list[str]:
    return [
        text[start:stop] for start, stop in pairwise(Sentences([text]).bounds.tolist())
    ]
