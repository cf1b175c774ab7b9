"""Deduplicate text by removing spans of consecutive sentences that have occurred earlier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, struct

from varitide.llm.arrays import (
    changes,
    iter_chunks,
    take_columns,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from varitide.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, to_keyed_docs
from varitide.llm.sentences import Sentences
from varitide.operators.joins import salted_join
from varitide.runtime import stage

_SPAN_HASH_COLUMNS = ["span_high", "span_low"]
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int, span_high long, span_low long"
# Bytes of text per chunk, chosen to keep the arrays in the CPU cache.
_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class SpanRule:
    """Defines which spans of consecutive sentences are compared.

    Attributes:
        sentences: Number of sentences per span.
        min_words: Spans with fewer words could match by chance, so they are extended to this word
            count, once forwards and once backwards.
        long_words: Word count at which a run of fewer sentences also qualifies as a span.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self) -> None:
        if self.sentences < 1:
            raise ValueError("a span needs at least one sentence")

    def spans(
        self, word_counts: np.ndarray, sentence_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return span starts and stops, given the words per sentence and sentences per text."""
        num_sentences = len(word_counts)
        words_before = lengths_to_offsets(word_counts)
        text_ids = lengths_to_segment_ids(sentence_counts)
        forward_starts = np.arange(num_sentences)
        backward_stops = np.arange(num_sentences) + 1
        min_stops = np.searchsorted(
            words_before, words_before[forward_starts] + self.min_words
        )
        max_starts = (
            np.searchsorted(
                words_before,
                words_before[backward_stops] - self.min_words,
                side="right",
            )
            - 1
        )
        candidates = [
            (forward_starts, np.maximum(forward_starts + self.sentences, min_stops)),
            (np.minimum(backward_stops - self.sentences, max_starts), backward_stops),
        ]
        for length in range(1, self.sentences):
            long_starts = np.flatnonzero(
                words_before[length:] - words_before[:-length] >= self.long_words
            )
            candidates.append((long_starts, long_starts + length))
        starts, stops = np.concatenate(candidates, axis=1)
        is_valid = (starts >= 0) & (stops <= num_sentences)
        is_valid[is_valid] = text_ids[starts[is_valid]] == text_ids[stops[is_valid] - 1]
        return np.divmod(
            distinct(starts[is_valid] * (num_sentences + 1) + stops[is_valid]),
            num_sentences + 1,
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence of a span that already occurred in the same or an earlier document.

    Spans are compared by 128-bit hash, ignoring case and spacing, and are evaluated against the
    original input. Text without punctuation is compared by clause; see `varitide.llm.sentences`.

    Null text is treated as empty, and text too short for a span is unchanged. Very long texts are
    processed in full. Rows with the same id and text count as one document and get the same
    result; null ids sort last. Extra columns are ignored, and empty input produces no rows.

    Returns:
        One row per input row with ``doc_id``, the remaining ``text``, ``n_sentences`` and
        ``n_removed``.
    """
    texts = to_keyed_docs(docs)
    all_spans = stage(
        texts.drop("doc_id").mapInArrow(partial(_hash_spans, rule), _SPAN_SCHEMA)
    )
    hashed_spans = all_spans.filter("span_high IS NOT NULL")
    intra_doc_repeats = all_spans.filter("span_high IS NULL")
    position = struct(*DOC_KEY, "start")
    duplicate_hashes = stage(
        hashed_spans.groupBy(_SPAN_HASH_COLUMNS)
        .agg(count("*").alias("copies"), F.min(position).alias("first"))
        .filter("copies > 1")
    )
    removal_ranges = stage(
        salted_join(hashed_spans, duplicate_hashes, _SPAN_HASH_COLUMNS, size="copies")
        .filter(position != col("first"))
        .select(*DOC_KEY, "start", "stop")
        .unionByName(intra_doc_repeats.drop(*_SPAN_HASH_COLUMNS))
        .groupBy(DOC_KEY)
        .agg(collect_set(array("start", "stop")).alias("cuts"))
    )
    texts_with_ranges = texts.join(removal_ranges, DOC_KEY, "left").drop(*DOC_KEY)
    return texts_with_ranges.mapInArrow(
        _remove_sentences, "doc_id long, text string, n_sentences long, n_removed long"
    )


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each span's first occurrence per text with its hash, and repeats with a null hash.

    Repeats within a text are always removed, so they need no comparison with other documents.
    """
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        sentences = Sentences([text.casefold() for text in chunk["text"].to_pylist()])
        sentence_counts = np.diff(sentences.firsts)
        starts, stops = rule.spans(np.diff(sentences.words_before), sentence_counts)
        text_ids = lengths_to_segment_ids(sentence_counts)
        digests = sentences.digests(starts, stops)
        is_first = _is_first_in_text(text_ids[starts], digests)
        repeated_ranges = _merged(
            text_ids[starts[~is_first]], starts[~is_first], stops[~is_first]
        )
        null_digests = [pa.nulls(len(repeated_ranges[0]), pa.int64())] * len(
            _SPAN_HASH_COLUMNS
        )
        parts = [
            (starts[is_first], stops[is_first], digests[:, is_first]),
            (*repeated_ranges, null_digests),
        ]
        for starts, stops, digests in parts:
            rows = text_ids[starts]
            yield pa.record_batch(
                {
                    **take_columns(chunk, DOC_KEY, rows),
                    "start": (starts - sentences.firsts[rows]).astype(np.int32),
                    "stop": (stops - sentences.firsts[rows]).astype(np.int32),
                    **dict(zip(_SPAN_HASH_COLUMNS, digests)),
                }
            )


def _is_first_in_text(rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a mask of first occurrences within each text. Spans must be sorted by position."""
    order = np.lexsort(digests)
    is_first = np.empty(len(rows), bool)
    high, low = digests[:, order]
    is_first[order] = changes(high) | changes(low) | changes(rows[order])
    return is_first


def _merged(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or touch within a text, and return the starts and stops."""
    is_range_start = changes(rows)
    max_stops = np.maximum.accumulate(stops)
    is_range_start[1:] |= starts[1:] > max_stops[:-1]
    first_idx, lengths = find_runs(is_range_start)
    return starts[first_idx], max_stops[first_idx + lengths - 1]


def _remove_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        sentences = Sentences(texts)
        rows = lengths_to_segment_ids(
            chunk["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = chunk["cuts"].flatten().flatten().to_numpy().reshape(-1, 2).T
        is_removed = np.zeros(sentences.firsts[-1], bool)
        is_removed[concat_ranges(sentences.firsts[rows] + starts, stops - starts)] = (
            True
        )
        for row in distinct(rows):
            texts[row] = _join_remaining_sentences(
                sentences, is_removed, *sentences.firsts[row : row + 2]
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": texts,
                "n_sentences": np.diff(sentences.firsts),
                "n_removed": np.diff(lengths_to_offsets(is_removed)[sentences.firsts]),
            }
        )


def _join_remaining_sentences(
    sentences: Sentences, is_removed: np.ndarray, text_start: int, text_stop: int
) -> str:
    """Concatenate the sentences in ``[text_start, text_stop)`` that are not marked for removal."""
    kept_passages = []
    for start, stop in pairwise(
        [
            *(text_start + np.flatnonzero(changes(is_removed[text_start:text_stop]))),
            text_stop,
        ]
    ):
        passage = sentences.joined[sentences.bounds[start] : sentences.bounds[stop]]
        if not is_removed[start]:
            kept_passages.append(passage)
        elif kept_passages and "\n" in passage and not kept_passages[-1].endswith("\n"):
            # Preserve a line break so that removing a passage does not merge separate lines.
            kept_passages[-1] = kept_passages[-1].rstrip() + "\n"
    return "".join(kept_passages)
