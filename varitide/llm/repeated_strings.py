"""Exact substring deduplication using a bucketed suffix array.

A window is the substring of the minimum match length starting at a given byte. Its anchor
(minimizer) is its substring with the smallest hash, so equal windows have equal anchors at equal
offsets, and adjacent windows usually share an anchor. Partitioning by anchor splits the corpus's
suffix array into buckets that tasks can sort independently:

1. Count the anchors. Windows with a unique anchor cannot be duplicates and are filtered out.
2. Shuffle the remaining windows to their anchor's bucket as fragments, which store dozens of
   overlapping windows in little more space than one. Sort them with `suffix_sort` and mark all but
   the first in each group of equal windows as repeats.
3. Salt hot (``crowded``) anchors across several buckets. Windows that survive in those buckets go
   through another pass, with the whole window as the anchor, until no hot anchors remain.

Only the first occurrence of a window has to go through these steps, which cost far more than
processing unique text. Ranges that match an earlier range in full are flagged as known repeats
(``echo``) and bypass them as offsets without content. This covers text with a short period, later
copies of a passage of a few hundred bytes, and later copies of a fragment.

Passages are compared by SHA-256. Other hashes only route windows, which are compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from varitide.functions.hashing import splitmix64
from varitide.llm.arrays import (
    flatten_bytes,
    changes,
    iter_chunks,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from varitide.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, to_keyed_docs
from varitide.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    repartition_by_shard,
    coalesce_arrays,
    pack,
    unpack_shards,
)
from varitide.llm.suffix_sort import (
    WORD_BYTES,
    sort_suffixes,
    word_offsets,
    words_at_every_byte,
)
from varitide.runtime import stage

# A piece is a slice of a document starting at a given offset.
_PIECE = ["doc_rank", "piece"]
_WINDOWS_PER_PIECE = 2**18
# A run of windows sharing an anchor is encoded as a mixed-radix integer with four digits: its start
# in the piece, its window count, the anchor offset in its first window, and the known-repeat flag.
_RUN_DIGITS = (2**29, 2**17, 2**15, 2)
_SIGHTING = np.dtype(
    [(name, np.int64) for name in ("anchor", *_PIECE, "run", "copies")]
)
# A passage is a few consecutive runs. On average, one in this many anchors starts a passage. The
# boundaries are content-defined, so duplicate text is split the same way.
_ANCHORS_PER_PASSAGE = 16
_MOST_RUNS_IN_PASSAGE = 20
_PASSAGE = np.dtype(
    [
        ("digest", np.int64, 4),
        *[(name, np.int64) for name in (*DOC_KEY, "start", "piece", "as_echo")],
        *[(name, np.int64, _MOST_RUNS_IN_PASSAGE) for name in ("anchor", "run")],
    ]
)
_FINDING_SCHEMA = f"{DOC_KEY_SCHEMA}, offset int, stop int, content binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,stop:int>>"
)

# Maximum number of hot anchors to salt across shards, which bounds the broadcast size.
_MOST_DEALT_ANCHORS = 2**20
_RUNS_PER_SHARD = 2**18
_FEWEST_RUNS_PER_SHARD = 2**12
# Windows per batch, chosen to keep the arrays in the CPU cache.
_WINDOWS_AT_A_TIME = 2**16
_POSITION_BITS = np.uint32(2 * _WINDOWS_AT_A_TIME - 1)
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHORT_ODD_FACTOR = np.uint32(0x85EBCA6B)


class _PassConfig(NamedTuple):
    window: int
    anchor_bytes: int
    bucket_size: int
    seed: int = 0
    shards: int = 1

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions per window, and thus the maximum windows per run."""
        return self.window - self.anchor_bytes + 1

    @property
    def fragment(self) -> np.dtype:
        key_fields = [(name, np.int64) for name in ("anchor", *DOC_KEY)]
        width = WORD_BYTES * len(word_offsets(self.choices + self.window - 1))
        run_fields = [("start", np.int32), ("windows", np.int32), ("lead", np.int16)]
        flag_fields = [("crowded", bool), ("echo", bool)]
        return np.dtype(
            [*key_fields, ("content", np.uint8, width), *run_fields, *flag_fields],
            align=True,
        )


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one.
    Matches may overlap, never cross documents, and are evaluated against the original input.

    Null text is treated as empty, and text shorter than the minimum is unchanged. Very long texts
    are processed in full. Rows with the same id and text count as one document and get the same
    result; null ids sort last. Extra columns are ignored, and empty input produces no rows.

    Args:
        bucket_size: Maximum number of fragments sorted together. Bounds task memory and does not
            affect the results.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, the ``kept`` bytes, which may be cut
        inside a multi-byte character, and the maximal ``removed`` byte ranges.
    """
    if not WORD_BYTES <= min_length < _RUN_DIGITS[2] or bucket_size < 2:
        raise ValueError("needs a length from 8 to 32,767 and buckets of at least 2")
    texts = to_keyed_docs(docs).select(
        "doc_id", *DOC_KEY, col("text").cast("binary").alias("content")
    )
    pieces = _pieces(texts, min_length)
    current = _PassConfig(min_length, max(min_length // 3 - 1, WORD_BYTES), bucket_size)
    repeats = []
    while not repeats or not pieces.isEmpty():
        pass_results = _run_pass(
            pieces.withColumn("piece", xxhash64("doc_hash", "offset")), current
        )
        repeats.append(pass_results.filter(col("content").isNull()))
        pieces = pass_results.filter(col("content").isNotNull()).drop("stop")
        current = current._replace(anchor_bytes=min_length, seed=current.seed + 1)
    removal_ranges = (
        reduce(DataFrame.unionByName, repeats).repartition(*DOC_KEY).groupBy(DOC_KEY)
    )
    removal_ranges = stage(
        removal_ranges.agg(
            *[collect_list(bound).alias(bound) for bound in ("offset", "stop")]
        )
    )
    return (
        texts.join(removal_ranges, DOC_KEY, "left")
        .drop(*DOC_KEY)
        .mapInArrow(_remove_byte_ranges, _RESULT_SCHEMA)
    )


def _run_pass(pieces: DataFrame, current: _PassConfig) -> DataFrame:
    """Return repeated ranges (null ``content``) and unresolved ranges that need another pass."""
    num_tasks, num_shards = _choose_task_and_shard_counts(pieces, current)
    current = current._replace(shards=num_shards)
    passages = repartition_by_shard(
        pieces.mapInArrow(partial(_shard_passages, current), SHUFFLE_BLOCK_SCHEMA),
        num_tasks,
    )
    occurrences = passages.mapInArrow(
        partial(_shard_anchor_occurrences, current), SHUFFLE_BLOCK_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in _SIGHTING.names)
    shared_anchors = stage(
        repartition_by_shard(occurrences, num_tasks).mapInArrow(
            _filter_shared_anchors, schema
        )
    )
    hot_anchors = shared_anchors.filter(col("copies") > current.bucket_size).select(
        "anchor", "copies"
    )
    hot_anchors = (
        hot_anchors.orderBy(desc("copies"), "anchor")
        .limit(_MOST_DEALT_ANCHORS)
        .toArrow()
    )
    anchors, counts = (
        column.to_numpy() for column in hot_anchors.sort_by("anchor").columns
    )
    candidate_runs = shared_anchors.groupBy(_PIECE).agg(
        collect_set("run").alias("runs")
    )
    route_fn = partial(_route_fragments, current, anchors, counts)
    fragments = (
        pieces.dropDuplicates(_PIECE)
        .join(candidate_runs, _PIECE)
        .mapInArrow(route_fn, SHUFFLE_BLOCK_SCHEMA)
    )
    sort_fn = partial(_sort_shards, current)
    return stage(
        repartition_by_shard(fragments, num_tasks).mapInArrow(sort_fn, _FINDING_SCHEMA)
    )


def _choose_task_and_shard_counts(
    pieces: DataFrame, current: _PassConfig
) -> tuple[int, int]:
    """Use one task per shuffle partition, or fewer for small inputs, and size shards to fit memory."""
    num_windows = greatest(length("content") - current.window + 1, lit(0))
    estimated_runs = (
        2 * (pieces.agg(F.sum(num_windows)).first()[0] or 0) // (current.choices + 1)
    )
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(shuffle_partitions, estimated_runs // _FEWEST_RUNS_PER_SHARD + 1)
    return num_tasks, num_tasks * (estimated_runs // (num_tasks * _RUNS_PER_SHARD) + 1)


def _shard_passages(
    current: _PassConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate passages locally, then shard first occurrences by digest and repeats by piece."""
    extracted = (
        part
        for chunk in iter_chunks(batches, "content")
        for part in _extract_passages(chunk, current)
    )
    for passages in map(_collapse_duplicate_passages, coalesce_arrays(extracted)):
        is_repeat = passages["run"][:, 0] == passages["as_echo"]
        shard_keys = np.where(is_repeat, passages["piece"], passages["digest"][:, 0])
        yield pack(passages, shard_keys % current.shards)


def _shard_anchor_occurrences(
    current: _PassConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate anchor counts and shard the occurrences.

    One occurrence per anchor carries the partial count to that anchor's shard. The rest have a
    count of 0 and can go to any shard.
    """
    passages = map(_collapse_duplicate_passages, unpack_shards(batches, _PASSAGE))
    for occurrences in coalesce_arrays(map(_get_anchor_occurrences, passages)):
        anchors, first_idx, counts = np.unique(
            occurrences["anchor"], True, return_counts=True
        )
        occurrences["copies"][first_idx] = counts
        shard_keys = (
            occurrences["piece"] + np.arange(len(occurrences)) // _FEWEST_RUNS_PER_SHARD
        )
        shard_keys[first_idx] = anchors
        yield pack(occurrences, shard_keys % current.shards)


def _get_anchor_occurrences(passages: np.ndarray) -> np.ndarray:
    is_used = passages["run"] != 0
    run_counts = is_used.sum(axis=1)
    occurrences = np.zeros(run_counts.sum(), _SIGHTING)
    for name in ("anchor", "run"):
        occurrences[name] = passages[name][is_used]
    for name in _PIECE:
        occurrences[name] = np.repeat(passages[name], run_counts)
    return occurrences


def _collapse_duplicate_passages(passages: np.ndarray) -> np.ndarray:
    """Drop duplicate passages at the same position and collapse each later copy to one repeat run."""
    position_keys = [passages[name] for name in reversed([*DOC_KEY, "start"])]
    order = np.lexsort([*position_keys, passages["digest"][:, 0]])
    is_new_digest = reduce(
        np.logical_or, (changes(word[order]) for word in passages["digest"].T)
    )
    keep_mask = reduce(
        np.logical_or, (changes(key[order]) for key in position_keys), is_new_digest
    )
    passages, is_duplicate = passages.take(order[keep_mask]), ~is_new_digest[keep_mask]
    passages["anchor"][is_duplicate] = passages["run"][is_duplicate] = 0
    passages["run"][is_duplicate, 0] = passages["as_echo"][is_duplicate]
    return passages


def _extract_passages(
    chunk: pa.RecordBatch, current: _PassConfig
) -> Iterator[np.ndarray]:
    data, offsets = flatten_bytes(chunk["content"])
    content = memoryview(data)
    for (
        rows,
        starts,
        window_counts,
        anchor_offsets,
        is_repeat,
        anchors,
    ) in _iter_window_runs(data, offsets, current):
        first_idx, sizes = find_runs(
            changes(rows) | (anchors % _ANCHORS_PER_PASSAGE == 0)
        )
        slots = concat_ranges(0 * first_idx, sizes) % _MOST_RUNS_IN_PASSAGE
        first_idx = np.flatnonzero(slots == 0)
        passage_ids = np.cumsum(slots == 0) - 1
        passages = np.zeros(len(first_idx), _PASSAGE)
        passages["anchor"][passage_ids, slots] = anchors
        digits = (starts - offsets[rows], window_counts, anchor_offsets, is_repeat)
        passages["run"][passage_ids, slots] = np.ravel_multi_index(digits, _RUN_DIGITS)

        rows = rows[first_idx]
        starts = starts[first_idx]
        window_counts = np.add.reduceat(window_counts, first_idx)
        for name in (*DOC_KEY, "piece"):
            passages[name] = chunk[name].to_numpy()[rows]
        starts_in_piece = starts - offsets[rows]
        passages["start"] = chunk["offset"].to_numpy()[rows] + starts_in_piece
        passages["as_echo"] = np.ravel_multi_index(
            (starts_in_piece, window_counts, 0, 1), _RUN_DIGITS
        )
        bounds = zip(
            starts.tolist(), (starts + window_counts + current.window - 1).tolist()
        )
        digests = [
            hashlib.sha256(content[start:stop]).digest() for start, stop in bounds
        ]
        passages["digest"] = np.frombuffer(b"".join(digests), _PASSAGE["digest"])
        yield passages


def _iter_window_runs(
    data: np.ndarray, offsets: np.ndarray, current: _PassConfig
) -> Iterator[tuple]:
    """Yield batches of window runs in input order.

    Each batch is a tuple of arrays: row, start, window count, anchor offset, known-repeat flag and
    anchor hash (0 for known repeats).
    """
    stops = offsets[1:] - current.window + 1
    boundaries = np.concatenate([offsets, stops])
    for base in range(0, len(data) - current.window + 1, _WINDOWS_AT_A_TIME):
        words = words_at_every_byte(
            data[base : base + _WINDOWS_AT_A_TIME + current.window - 1]
        )
        starts, window_counts, anchor_positions = _anchor_runs(
            words, boundaries - base, current
        )
        rows = np.searchsorted(offsets, base + starts, side="right") - 1
        if not (in_bounds := base + starts < stops[rows]).any():
            continue
        rows, starts, window_counts, anchor_positions = (
            values[in_bounds]
            for values in (rows, starts, window_counts, anchor_positions)
        )
        anchors = _anchor_hashes(words, anchor_positions, current)
        # Text with a short period produces one short run per period, all with the same anchor.
        periods = np.diff(anchor_positions, prepend=0) * ~changes(anchors)
        periods[starts - periods < np.maximum(offsets[rows] - base, 0)] = 0
        is_repeat = _is_periodic_repeat(
            words, starts, window_counts + current.window - 1, periods
        )
        emit_idx = np.flatnonzero(~is_repeat | changes(is_repeat))
        window_counts, anchor_offsets, is_repeat = (
            np.add.reduceat(window_counts, emit_idx),
            anchor_positions - starts,
            is_repeat[emit_idx],
        )
        yield rows[emit_idx], base + starts[emit_idx], window_counts, anchor_offsets[
            emit_idx
        ], is_repeat, anchors[emit_idx] * ~is_repeat


def _is_periodic_repeat(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a mask of ranges equal to the bytes one period earlier. Period 0 means not periodic."""
    is_repeat = periods > 0
    starts = starts[is_repeat]
    lengths = lengths[is_repeat]
    periods = periods[is_repeat]
    word_counts = -(-lengths // WORD_BYTES)
    rows = lengths_to_segment_ids(word_counts)
    byte_offsets = np.minimum(
        concat_ranges(0 * word_counts, word_counts) * WORD_BYTES,
        lengths[rows] - WORD_BYTES,
    )
    differs = (
        words[starts[rows] + byte_offsets]
        != words[(starts - periods)[rows] + byte_offsets]
    )
    is_repeat[np.flatnonzero(is_repeat)[rows[differs]]] = False
    return is_repeat


def _anchor_runs(
    words: np.ndarray, boundaries: np.ndarray, current: _PassConfig
) -> tuple[np.ndarray, ...]:
    """Return each window run's start, length and anchor position, splitting runs at `boundaries`."""
    # This hash is computed at every byte and only selects the anchor, so a weak 32-bit one suffices.
    hashes = (words * _ODD_FACTOR >> 32).astype(np.uint32)
    hashes = _sliding_window_reduce(
        hashes, WORD_BYTES, current.anchor_bytes, _combine_hashes_fast
    )
    # Store the position in the low bits so that ties resolve to the leftmost hash.
    tagged_hashes = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint32)
    minimizers = _sliding_window_reduce(tagged_hashes, 1, current.choices, np.minimum)
    is_run_start = changes(minimizers)
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    starts, lengths = find_runs(is_run_start)
    return starts, lengths, (minimizers[starts] & _POSITION_BITS).astype(np.int64)


def _combine_hashes_fast(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * _SHORT_ODD_FACTOR ^ right


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * _ODD_FACTOR + right


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _anchor_hashes(
    words: np.ndarray, positions: np.ndarray, current: _PassConfig
) -> np.ndarray:
    offsets = word_offsets(current.anchor_bytes)
    hashes = (splitmix64(words[positions + offset], current.seed) for offset in offsets)
    return reduce(_combine_hashes, hashes).view(np.int64)


def _filter_shared_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep known repeats and occurrences of non-unique anchors.

    Within a shard, only the first occurrence of each anchor retains its hash and total count.
    """
    for occurrences in unpack_shards(batches, _SIGHTING):
        _, first_idx, anchor_ids = np.unique(
            occurrences["anchor"], True, return_inverse=True
        )
        totals = np.bincount(anchor_ids, occurrences["copies"]).astype(np.int64)
        is_repeat = occurrences["run"] % _RUN_DIGITS[-1] == 1
        is_shared = is_repeat | (occurrences["copies"] == 0) | (totals[anchor_ids] > 1)
        is_first = np.arange(len(occurrences)) == first_idx[anchor_ids]
        columns = {name: occurrences[name] for name in _SIGHTING.names}
        columns["anchor"] = occurrences["anchor"] * is_first
        columns["copies"] = totals[anchor_ids] * is_first
        yield pa.record_batch(columns).filter(is_shared)


def _route_fragments(
    current: _PassConfig,
    crowded: np.ndarray,
    copies: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shard fragments by anchor, salting the hot anchors in `crowded` by fragment position."""
    fragment_arrays = (
        part
        for chunk in iter_chunks(batches, "content")
        for part in _build_fragments(chunk, current)
    )
    for fragments in coalesce_arrays(fragment_arrays):
        shard_keys = fragments["anchor"].copy()
        hot_idx = np.searchsorted(crowded, shard_keys)
        is_hot = fragments["crowded"] = hot_idx < np.searchsorted(
            crowded, shard_keys, side="right"
        )
        salts = splitmix64(
            (fragments["doc_hash"] + fragments["start"])[is_hot], current.seed
        )
        shard_keys[is_hot] += salts.view(np.int64) % (
            copies[hot_idx[is_hot]] // current.bucket_size + 1
        )
        shard_keys = np.where(
            fragments["echo"], fragments["doc_hash"] + fragments["start"], shard_keys
        )
        yield pack(fragments, shard_keys % current.shards)


def _build_fragments(
    chunk: pa.RecordBatch, current: _PassConfig
) -> Iterator[np.ndarray]:
    data, offsets = flatten_bytes(chunk["content"])
    rows = lengths_to_segment_ids(chunk["runs"].value_lengths().to_numpy())
    encoded_runs = chunk["runs"].flatten().to_numpy()
    starts, window_counts, anchor_offsets, is_repeat = np.unravel_index(
        encoded_runs, _RUN_DIGITS
    )
    order = np.argsort(starts := starts + offsets[rows])
    starts, stops, anchor_positions = (
        starts[order],
        (starts + window_counts)[order],
        (starts + anchor_offsets)[order],
    )
    # Duplicate rows may be split into runs differently. Trim overlaps so no window matches itself.
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(stops)[:-1])
    runs = _merge_adjacent_periodic_runs(
        np.stack([rows, starts, stops, anchor_positions, is_repeat[order]])[
            :, starts < stops
        ]
    )

    words, (width,) = words_at_every_byte(data), current.fragment["content"].shape
    contents = sliding_window_view(np.pad(data, (0, width)), width)
    num_batches = len(order) // _WINDOWS_AT_A_TIME + 1
    for rows, starts, stops, anchor_positions, is_repeat in np.array_split(
        runs, num_batches, axis=1
    ):
        fragments = np.zeros(len(rows), current.fragment)
        fragments["anchor"] = _anchor_hashes(words, anchor_positions, current)
        for name in DOC_KEY:
            fragments[name] = chunk[name].to_numpy()[rows]
        fragments["start"] = starts + (chunk["offset"].to_numpy() - offsets[:-1])[rows]
        fragments["windows"], fragments["lead"] = (
            stops - starts,
            anchor_positions - starts,
        )
        fragments["echo"] = is_repeat
        is_used = (
            np.arange(width)
            < ((stops - starts + current.window - 1) * (1 - is_repeat))[:, None]
        )
        fragments["content"] = contents[starts] * is_used
        yield fragments


def _merge_adjacent_periodic_runs(runs: np.ndarray) -> np.ndarray:
    """Merge contiguous known-repeat runs, leaving other runs unchanged."""
    rows, starts, stops, anchor_positions, is_repeat = runs
    is_continuation = (is_repeat[1:] & is_repeat[:-1] == 1) & (starts[1:] == stops[:-1])
    is_start = np.append(True, ~is_continuation)
    is_end = np.append(~is_continuation, True)
    return np.stack(
        [
            rows[is_start],
            starts[is_start],
            stops[is_end],
            anchor_positions[is_start],
            is_repeat[is_start],
        ]
    )


def _sort_shards(
    current: _PassConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each shard by anchor into size-limited buckets and suffix-sort them in batches."""
    for fragments in unpack_shards(batches, current.fragment):
        order = np.lexsort(
            [fragments[name] for name in reversed(["anchor", *DOC_KEY, "start"])]
        )
        order = order[~fragments["echo"][order]]
        is_duplicate = _duplicate_fragment_mask(fragments, order)
        yield _full_fragment_repeats(
            fragments,
            np.append(np.flatnonzero(fragments["echo"]), order[is_duplicate]),
            current.window,
        )
        if not len(order := order[~is_duplicate]):
            continue
        first_idx, sizes = find_runs(changes(fragments["anchor"][order]))
        is_bucket_start = concat_ranges(0 * first_idx, sizes) % current.bucket_size == 0
        is_split = fragments["crowded"][order] | np.repeat(
            sizes > current.bucket_size, sizes
        )
        bucket_starts = np.flatnonzero(is_bucket_start)
        batch_ids = (
            lengths_to_offsets(fragments["windows"][order])[bucket_starts]
            // _WINDOWS_AT_A_TIME
        )
        for batch_slice in starmap(
            slice, pairwise([*bucket_starts[changes(batch_ids)], len(order)])
        ):
            sorted_fragments = fragments.take(order[batch_slice])
            yield _find_repeats(
                sorted_fragments,
                is_bucket_start[batch_slice],
                is_split[batch_slice],
                current.window,
            )


def _duplicate_fragment_mask(fragments: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Flag fragments that equal an earlier one in `order`. The suffix sort catches any missed."""
    words = fragments["content"].view(np.uint64)
    window_counts = fragments["windows"]
    hashes = (words ^ (words >> 29)) @ (splitmix64(np.arange(words.shape[1]), 0) | 1)
    _, first_idx, hash_ids = np.unique(hashes[order], True, return_inverse=True)
    earliest = order[first_idx[hash_ids]]
    is_duplicate = earliest != order
    candidates = order[is_duplicate]
    originals = earliest[is_duplicate]
    are_equal = (window_counts[candidates] == window_counts[originals]) & (
        words[candidates] == words[originals]
    ).all(axis=1)
    is_duplicate[np.flatnonzero(is_duplicate)] = are_equal
    return is_duplicate


def _full_fragment_repeats(
    fragments: np.ndarray, rows: np.ndarray, window_size: int
) -> pa.RecordBatch:
    starts = fragments["start"][rows]
    return pa.record_batch(
        {
            **{name: fragments[name][rows] for name in DOC_KEY},
            "offset": starts,
            "stop": starts + fragments["windows"][rows] + (window_size - 1),
            "content": pa.nulls(len(rows), pa.binary()),
        }
    )


def _find_repeats(
    fragments: np.ndarray,
    is_bucket_start: np.ndarray,
    is_split: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Return repeated and unresolved ranges, given each bucket's fragments in document order.

    If an anchor is split across buckets, the first occurrence in a bucket may not be the first
    globally, so it is returned with its content for the next pass.
    """
    data = fragments["content"].ravel()
    window_counts = fragments["windows"].astype(np.int64)
    suffixes = concat_ranges(
        np.arange(len(fragments)) * fragments["content"].shape[1], window_counts
    )
    # Within a bucket, only windows with the anchor at the same offset can be equal.
    group_keys = concat_ranges(
        np.cumsum(is_bucket_start) * window_size - fragments["lead"], window_counts
    )
    order, is_group_start = sort_suffixes(data, suffixes, group_keys, window_size)
    is_first = np.empty(len(order), bool)
    is_first[order] = is_group_start

    is_run_start = changes(is_first)
    window_offsets = lengths_to_offsets(window_counts)
    is_run_start[window_offsets[:-1]] = True
    run_starts, lengths = find_runs(is_run_start)
    rows = np.searchsorted(window_offsets, run_starts, side="right") - 1
    emit_mask = ~is_first[run_starts] | is_split[rows]
    run_starts, rows, sizes = (
        run_starts[emit_mask],
        rows[emit_mask],
        lengths[emit_mask] + window_size - 1,
    )
    starts = fragments["start"][rows] + run_starts - window_offsets[rows]
    is_unresolved = is_first[run_starts]
    contents = _slice_bytes(
        data,
        suffixes[run_starts][is_unresolved],
        (suffixes[run_starts] + sizes)[is_unresolved],
    )
    return pa.record_batch(
        {
            **{name: fragments[name][rows] for name in DOC_KEY},
            "offset": starts.astype(np.int32),
            "stop": (starts + sizes).astype(np.int32),
            "content": contents.take(
                pa.array(np.cumsum(is_unresolved) - 1, mask=~is_unresolved)
            ),
        }
    )


def _pieces(texts: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded length, with each window in exactly one."""
    last_start = greatest(length("content") - window_size, lit(0))
    offsets = explode(sequence(lit(0), last_start, lit(_WINDOWS_PER_PIECE)))
    content = substring(
        "content", col("offset") + 1, _WINDOWS_PER_PIECE + window_size - 1
    )
    return texts.withColumn("offset", offsets).select(
        *DOC_KEY, "offset", content.alias("content")
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    content = data.tobytes()
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array([content[start:stop] for start, stop in bounds], pa.binary())


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "content"):
        data, offsets = flatten_bytes(chunk["content"])
        rows = lengths_to_segment_ids(
            chunk["stop"].value_lengths().fill_null(0).to_numpy()
        )
        # Leave a one-byte gap between documents so that their ranges are not merged.
        bases = offsets[:-1] + np.arange(len(chunk))
        starts, stops = (
            np.sort(bases[rows] + chunk[bound].flatten().to_numpy())
            for bound in ("offset", "stop")
        )
        is_range_start = starts > np.append(-1, stops)[:-1]
        rows = rows[is_range_start]
        starts = starts[is_range_start] - bases[rows]
        stops = stops[np.roll(is_range_start, -1)] - bases[rows]

        bounds = np.stack([starts, stops], axis=1) + offsets[rows, None]
        segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        range_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        kept_offsets = offsets - lengths_to_offsets(stops - starts)[range_offsets]
        removed_ranges = pa.StructArray.from_arrays(
            [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "kept": _slice_bytes(kept_bytes, kept_offsets[:-1], kept_offsets[1:]),
                "removed": pa.ListArray.from_arrays(
                    range_offsets.astype(np.int32), removed_ranges
                ),
            }
        )
