"""A counting quotient filter with bulk construction and lossless merging."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from varitide.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

FILTER_SCHEMA = (
    "fingerprint_bits long, remainder_bits long, "
    "occupied binary, run_ends binary, counters binary, slots binary"
)


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints.

    A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, starting at the first free slot at or after
    the home slot. Counts above one are stored after the remainder as variable-length counters.

    Attributes:
        occupied: Bitmap of slots that are the home slot of at least one fingerprint.
        run_ends: Bitmap of slots that end a run. The n-th set bit matches the n-th in `occupied`.
        counters: Bitmap of slots that hold a counter digit rather than a remainder.
    """

    fingerprint_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        """Build a filter from one or more distinct, ascending fingerprints of at most 63 bits."""
        remainder_bits = max(fingerprint_bits - len(fingerprints).bit_length(), 0)
        slot_type = _slot_type(remainder_bits)
        slot_bits = 8 * slot_type.itemsize
        num_digits = sum(
            ((counts - 1) >> shift) > 0 for shift in range(0, 64, slot_bits)
        )
        home_slots = fingerprints >> remainder_bits
        offsets = lengths_to_offsets(1 + num_digits)[:-1]
        starts = offsets + np.maximum.accumulate(home_slots - offsets)
        ends = starts + num_digits

        slots = np.zeros(ends[-1] + 1, slot_type)
        slots[starts] = fingerprints & (2**remainder_bits - 1)
        counter_slots = concat_ranges(starts + 1, num_digits)
        entry_ids = lengths_to_segment_ids(num_digits)
        slots[counter_slots] = (counts[entry_ids] - 1) >> (
            slot_bits * (counter_slots - starts[entry_ids] - 1)
        )

        def to_bitmap(indices: np.ndarray) -> bytes:
            return np.packbits(np.bincount(indices, minlength=len(slots)) > 0).tobytes()

        run_ends = ends[np.roll(changes(home_slots), -1)]
        bitmaps = map(to_bitmap, (home_slots, run_ends, counter_slots))
        return cls(fingerprint_bits, remainder_bits, *bitmaps, slots.tobytes())

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        occupied, run_ends, counters = (
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            for bitmap in (self.occupied, self.run_ends, self.counters)
        )
        slots = np.frombuffer(self.slots, _slot_type(self.remainder_bits))
        home_slots = np.flatnonzero(occupied)
        stops = np.flatnonzero(run_ends) + 1
        starts = np.maximum(home_slots, np.append(0, stops[:-1]))
        used_slots = concat_ranges(starts, stops - starts)
        values = slots[used_slots].astype(np.int64)
        is_counter = counters[used_slots]

        entry_starts, entry_widths = find_runs(~is_counter)
        quotients = np.repeat(home_slots, stops - starts)[entry_starts]
        shifts = (
            np.maximum(concat_ranges(np.full(len(entry_starts), -1), entry_widths), 0)
            * 8
            * slots.itemsize
        )
        counts = 1 + np.add.reduceat((values * is_counter) << shifts, entry_starts)
        return (quotients << self.remainder_bits) | values[entry_starts], counts

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Sum counts across filters of any size. Entries are presorted, so sorting only merges."""
        fingerprints, counts = np.concatenate([qf.entries() for qf in filters], axis=1)
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(changes(fingerprints[order]))
        totals = np.add.reduceat(counts[order], group_starts)
        return cls.build(
            fingerprints[order[group_starts]], totals, filters[0].fingerprint_bits
        )


def _slot_type(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type(2**remainder_bits - 1)
