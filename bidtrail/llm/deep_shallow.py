"""Deep-shallow suffix sorting for the buckets assigned to one task.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort partitions suffixes by their leading bytes. It is slow on long common prefixes,
so groups that are still tied at a shallow depth are sorted with blind tries, which skip the common
prefix. Each step is vectorized across all groups.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Quicksort compares this many bytes at a time.
_KEY_BYTES = 8


def compute_suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 24,
) -> np.ndarray:
    """Return each suffix's rank, ordering by bucket and then by the first ``depth`` bytes.

    Suffixes begin at ``starts`` and must be at least ``depth`` bytes long; ``buckets`` must be
    sorted in ascending order. Tied suffixes all get the lowest rank of their group.
    """
    shallow_depth = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    ranks = np.searchsorted(buckets, buckets)
    # Shuffle so that last-write-wins assignments select a random member of each group.
    shuffled = np.random.default_rng(0).permutation(len(starts))
    if shallow_depth:
        _multikey_quicksort(data, starts, ranks, shuffled, shallow_depth)
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    if len(tied) and shallow_depth < depth:
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(tails, ranks[tied]).strings_before()
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    active: np.ndarray,
    shallow_depth: int,
) -> None:
    """Refine ``ranks`` in place by the first ``shallow_depth`` bytes.

    Suffixes of equal rank form a group, which is partitioned into keys less than, equal to and
    greater than a pivot. Only the equal partition advances to its next key.
    """
    keys = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )
    pivots = np.empty(len(ranks), np.uint64)
    rank = ranks[active]
    offset = starts[active]
    stop = starts[active] + shallow_depth
    while len(active):
        key = keys[offset]
        pivots[rank] = key
        pivot = pivots[rank]
        is_equal, is_greater = key == pivot, key > pivot
        lower_partition = 3 * rank
        partition = lower_partition + is_equal + 2 * is_greater
        sizes = np.bincount(partition)
        rank = (
            rank
            + (is_equal | is_greater) * sizes[lower_partition]
            + is_greater * sizes[lower_partition + 1]
        )
        offset = offset + is_equal * _KEY_BYTES
        ranks[active] = rank
        pending = np.flatnonzero((sizes[partition] > 1) & (offset < stop))
        active = active[pending]
        rank = rank[pending]
        offset = offset[pending]
        stop = stop[pending]


class _BlindTries:
    """One binary blind trie per group of equal-length strings.

    A node stores only the position of the bit it branches on. Insertion follows those bits to a
    leaf, compares the new string with that leaf only, and branches at the first differing bit.

    String ``s`` is encoded as leaf ``~s`` and may add internal node ``s``, whose children are in
    slots ``2s`` and ``2s + 1``. The roots are stored after all child slots.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        self._strings = strings
        self._everyone = np.arange(len(strings))
        self._roots = 2 * len(strings) + groups
        self._slots = np.zeros(self._roots.max() + 1, np.int64)
        self._positions = np.zeros(len(strings), np.int64)
        self._slots[self._roots] = ~self._everyone
        pending = self._everyone[self._slots[self._roots] != ~self._everyone]
        while len(pending):
            pending = self._insert(pending)

    def strings_before(self) -> np.ndarray:
        """Return, for each string, the number of smaller strings in its group."""
        levels = list(self._descent(self._everyone))
        visited_slots = np.concatenate([slots for _, slots in levels])
        visit_counts = np.bincount(visited_slots, minlength=len(self._slots))
        ranks = np.zeros(len(self._strings), np.int64)
        for active, slots in levels[1:]:
            ranks[active] += slots % 2 * visit_counts[slots - 1]
        return ranks

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert at most one string per edge and return the ids of the strings to retry."""
        leaves = ~self._slots[self._last_slots(string_ids)]
        differences = self._strings[string_ids] ^ self._strings[leaves]
        byte_index = (differences != 0).argmax(axis=1)
        bits = differences[np.arange(len(string_ids)), byte_index]
        # A duplicate string shares the existing leaf.
        string_ids = string_ids[bits > 0]
        position = (8 * byte_index + 8 - np.frexp(bits)[1])[bits > 0]

        slots = self._last_slots(string_ids, position)
        displaced = self._slots[slots]
        self._slots[slots] = string_ids
        is_inserted = self._slots[slots] == string_ids
        node = string_ids[is_inserted]
        side = self._bit(string_ids[is_inserted], position[is_inserted])
        self._positions[node] = position[is_inserted]
        self._slots[2 * node + side] = ~node
        self._slots[2 * node + 1 - side] = displaced[is_inserted]
        return string_ids[~is_inserted]

    def _last_slots(
        self, string_ids: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> np.ndarray:
        last_slots = np.empty(len(string_ids), np.int64)
        for active, slots in self._descent(string_ids, bit_limits):
            last_slots[active] = slots
        return last_slots

    def _descent(
        self, string_ids: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield active indices and their slots per level. Strings stop at a leaf or bit limit."""
        active = np.arange(len(string_ids))
        slots = self._roots[string_ids]
        while len(active):
            yield active, slots
            nodes = self._slots[slots]
            can_descend = nodes >= 0
            if bit_limits is not None:
                can_descend &= self._positions[nodes] < bit_limits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots = 2 * nodes + self._bit(string_ids[active], self._positions[nodes])

    def _bit(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (self._strings[string_ids, positions >> 3] >> (7 - (positions & 7))) & 1
