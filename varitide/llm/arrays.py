"""Utilities for processing Arrow batches with NumPy in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20
_BYTES_PER_ROW = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks containing about `chunk_bytes` bytes of `column`.

    This keeps memory use independent of Spark's batch size. No row is split, and no chunk is empty.
    """
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        chunk_starts = np.flatnonzero(
            changes(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes)
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def iter_grouped_chunks(
    batches: Iterable[pa.RecordBatch],
    group_col: str,
    column: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks`, but keep groups whole. Rows must be sorted by the numeric `group_col`."""
    pending = []
    for chunk in iter_chunks(batches, column, chunk_bytes):
        group_ids = chunk[group_col].to_numpy()
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if (
            last_group_start
            or pending
            and pending[0][group_col][0].as_py() != group_ids[-1]
        ):
            yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
            pending = []
        pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def take_columns(
    batch: pa.RecordBatch, names: Sequence[str], row_indices: np.ndarray
) -> dict:
    """Return the named columns at the given row indices, for building an output batch."""
    return {name: batch[name].take(row_indices) for name in names}


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always True."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]
