"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied share a
long prefix, which quicksort would rescan at every level. Each such group is inserted into a blind
trie, where an insertion takes a few bit tests and one comparison. Every step processes all groups
together using array operations.
"""

from __future__ import annotations

import numpy as np

from varitide.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
)

WORD_BYTES = 8
SHALLOW_WORDS = 2
_NO_DIFFERENCE = np.iinfo(np.int64).max


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, so numeric order matches lexicographic order."""
    count = len(data) - WORD_BYTES + 1
    return np.ndarray((count,), ">u8", data, strides=(1,)).astype(np.uint64)


def word_offsets(length: int) -> np.ndarray:
    """Return a string's word offsets. The last word overlaps its predecessor to stay in bounds."""
    return np.minimum(np.arange(0, length, WORD_BYTES), length - WORD_BYTES)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort suffixes of `data` by bucket, then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long, and `depth` must be at least `WORD_BYTES`.

    Returns:
        The suffix array as indices into `starts`, and a mask of the entries that differ from the
        previous entry in their bucket or their first `depth` bytes.
    """
    words = words_at_every_byte(data)
    columns = word_offsets(depth)
    order = np.argsort(buckets, kind="stable")
    is_group_start = changes(buckets[order])
    _multikey_quicksort(words, columns[:SHALLOW_WORDS], starts, order, is_group_start)

    tied = np.flatnonzero(_non_singleton_mask(is_group_start))
    if len(tied) and len(columns) > SHALLOW_WORDS:
        tries = _BlindTries(
            words, columns[SHALLOW_WORDS:], starts[order[tied]], is_group_start[tied]
        )
        ranks = tries.ranks()
        permutation = np.argsort(ranks, kind="stable")
        order[tied], is_group_start[tied] = order[tied[permutation]], changes(
            ranks[permutation]
        )
    return order, is_group_start


def _non_singleton_mask(opens: np.ndarray) -> np.ndarray:
    """Return a mask of elements in groups of two or more, given the group-start mask `opens`."""
    return ~(opens & np.roll(opens, -1))


def _multikey_quicksort(
    words: np.ndarray,
    columns: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    opens: np.ndarray,
) -> None:
    """Refine `order` and the group-start mask `opens` in place by the words at offsets `columns`.

    Each group is partitioned three ways around a pivot word. Only the partition equal to the pivot
    advances to the next word.
    """
    rng = np.random.default_rng(0)
    active = np.flatnonzero(_non_singleton_mask(opens))
    level = np.zeros(len(active), np.int8)
    while len(active):
        group_starts, sizes = find_runs(opens[active])
        suffixes = order[active]
        keys = words[starts[suffixes] + columns[level]]
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * group_starts, sizes) + (keys >= pivots) + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active] = suffixes[permutation]
        opens[active] = is_group_start = changes(partition_ids[permutation])
        level = (level + (keys == pivots))[permutation]
        unfinished = (level < len(columns)) & _non_singleton_mask(is_group_start)
        active = active[unfinished]
        level = level[unfinished]


class _BlindTries:
    """One binary Patricia trie per group of suffixes. A node stores only the bit it branches on.

    `links` holds each trie's root, followed by two children per node. A link is either a node index
    or, for a leaf, the bitwise complement of a suffix index.
    """

    def __init__(
        self,
        words: np.ndarray,
        columns: np.ndarray,
        starts: np.ndarray,
        opens: np.ndarray,
    ) -> None:
        self.words = words
        self.columns = columns
        self.starts = starts
        group_starts, sizes = find_runs(opens)
        self.roots, self.nodes = len(group_starts), 0
        self.links = np.empty(self.roots + 2 * len(starts), np.int64)
        self.links[: self.roots] = ~group_starts
        self.branch_bit = np.empty(len(starts), np.int64)
        self.leaf_of = np.arange(len(starts))
        pending = np.flatnonzero(~opens)
        self._insert(pending, lengths_to_segment_ids(sizes)[pending])

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each suffix's leaf among all leaves."""
        levels = [self.links[: self.roots]]
        while len(nodes := levels[-1][levels[-1] >= 0]):
            levels.append(self.links[self.roots :].reshape(-1, 2)[nodes].ravel())
        # Count the leaves under each link bottom-up, then assign ranks top-down.
        leaf_counts = [np.ones(len(level), np.int64) for level in levels]
        for depth in reversed(range(len(levels) - 1)):
            leaf_counts[depth][levels[depth] >= 0] = (
                leaf_counts[depth + 1][::2] + leaf_counts[depth + 1][1::2]
            )
        ranks = np.empty(len(self.starts), np.int64)
        rank_offsets = lengths_to_offsets(leaf_counts[0])[:-1]
        for level, child_leaf_counts in zip(
            levels, [*leaf_counts[1:], leaf_counts[0][:0]]
        ):
            ranks[~level[level < 0]] = rank_offsets[level < 0]
            rank_offsets = np.repeat(rank_offsets[level >= 0], 2)
            rank_offsets[1::2] += child_leaf_counts[::2]
        return ranks[self.leaf_of]

    def _insert(self, pending: np.ndarray, link_idx: np.ndarray) -> None:
        """Insert each suffix by blind search to a leaf, branching at the first differing bit.

        If several suffixes would branch at the same link, one is inserted and the rest are retried.
        """
        while len(pending):
            leaves = ~self.links[
                self._descend(pending, link_idx, np.full(len(link_idx), _NO_DIFFERENCE))
            ]
            bits = self._first_difference(pending, leaves)
            differs = bits != _NO_DIFFERENCE
            self.leaf_of[pending] = np.where(differs, pending, leaves)
            pending, bits = pending[differs], bits[differs]
            link_idx = self._descend(pending, link_idx[differs], bits)

            links, selected = np.unique(link_idx, return_index=True)
            nodes = self.nodes + np.arange(len(links))
            side = self._bit(pending[selected], bits[selected])
            self.branch_bit[nodes] = bits[selected]
            self.links[self.roots + 2 * nodes + side] = ~pending[selected]
            self.links[self.roots + 2 * nodes + 1 - side] = self.links[links]
            self.links[links] = nodes
            self.nodes += len(nodes)
            pending = np.delete(pending, selected)
            link_idx = np.delete(link_idx, selected)

    def _descend(
        self, suffixes: np.ndarray, link_idx: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Descend from each suffix's link while the node's branch bit is below the suffix's limit."""
        link_idx, active = link_idx.copy(), np.flatnonzero(self.links[link_idx] >= 0)
        while len(
            active := active[
                self.branch_bit[self.links[link_idx[active]]] < bit_limits[active]
            ]
        ):
            nodes = self.links[link_idx[active]]
            side = self._bit(suffixes[active], self.branch_bit[nodes])
            link_idx[active] = self.roots + 2 * nodes + side
            active = active[self.links[link_idx[active]] >= 0]
        return link_idx

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        words = self.words[self.starts[suffixes] + self.columns[bits >> 6]]
        return (words.view(np.int64) >> (63 - (bits & 63))) & 1

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        left = self.starts[suffixes]
        right = self.starts[other_suffixes]
        differs = np.zeros((len(self.columns), len(suffixes)), bool)
        for row, column in zip(differs, self.columns):
            np.not_equal(
                self.words[column:].take(left), self.words[column:].take(right), out=row
            )
        unequal = np.flatnonzero(differs.any(axis=0))
        first_mismatch = differs[:, unequal].argmax(axis=0)
        left_words, right_words = (
            self.words[side[unequal] + self.columns[first_mismatch]]
            for side in (left, right)
        )
        bits = np.full(len(suffixes), _NO_DIFFERENCE)
        bits[unequal] = 64 * first_mismatch + _leading_zeros(left_words ^ right_words)
        return bits


def _leading_zeros(words: np.ndarray) -> np.ndarray:
    # A float64 represents each 32-bit half exactly, and its exponent is that half's bit length.
    high, low = (
        np.frexp(half.astype(np.float64))[1] for half in np.divmod(words, 2**32)
    )
    return 64 - np.where(high > 0, high + 32, low)
