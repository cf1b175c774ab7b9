"""The hash that tasks apply to whole NumPy arrays of numbers."""

from __future__ import annotations

import numpy as np

# The constants of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_SHIFTS_AND_FACTORS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def splitmix64(numbers: np.ndarray, seed: int) -> np.ndarray:
    """Map 64-bit numbers one to one to random-looking unsigned ones, anew for each seed."""
    mixed = numbers.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT % 2**64)
    for shift, factor in _SHIFTS_AND_FACTORS:
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed
