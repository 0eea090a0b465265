"""Bit-packed rows for narrow numeric tables, with all of a row's bin indices stored in one 64-bit word.

Tree traversal can then read any column's bin with a bit shift, whereas wider tables need a lookup in the block.
"""

from __future__ import annotations

import numpy as np

from fieldbench.models.binning import N_BINS, Binning

_BITS_PER_BIN = (N_BINS - 1).bit_length()
MAX_COLUMNS = 63 // _BITS_PER_BIN
# Small enough for several arrays of this length to fit in the CPU cache.
_SLICE_ROWS = 2**14
# Drop rows that have reached a leaf once they exceed this fraction of the remaining rows, or after this many steps.
_FINISHED_SHARE, _STEPS_PER_SIFT = 0.15, 3


def can_pack(binning: Binning) -> bool:
    return not binning.levels and binning.width <= MAX_COLUMNS


def pack_bins(bins: np.ndarray) -> np.ndarray:
    words = np.zeros(len(bins), np.int64)
    for column_bins in bins.T[::-1]:
        words <<= _BITS_PER_BIN
        words |= column_bins
    return words


class Frontier:
    """Tracks the current node of each row in one tree's sample of a block.

    A row's slot is the 1-based index of its node among the pending nodes, or 0 if that node is not pending.
    """

    def __init__(
        self, words: np.ndarray, labels: np.ndarray, repeats: np.ndarray
    ) -> None:
        sampled_rows = np.flatnonzero(repeats > 0)
        self._words = words.take(sampled_rows)
        self._slots = np.ones(len(sampled_rows), np.int64)
        self._n_slots = 2
        # Each class uses one 32-bit half of an int64, so a single sum counts both classes.
        self._weights = repeats.take(sampled_rows).astype(np.int64) << (
            labels.take(sampled_rows) << 5
        )

    def counts(self, features: np.ndarray) -> np.ndarray:
        """Return histograms indexed by sampled feature, node, class and bin.

        Only the first pending nodes are included, one per column of ``features``.
        """
        shifts = self._shifts(features)
        counts = np.zeros((len(features), self._n_slots * N_BINS), "<i8")
        for chunk in _row_slices(len(self._slots)):
            words = self._words[chunk]
            slots = self._slots[chunk]
            weights = self._weights[chunk]
            offsets = slots << _BITS_PER_BIN
            for feature_shifts, feature_counts in zip(shifts, counts):
                np.add.at(
                    feature_counts,
                    _cell_indices(
                        words, feature_shifts.take(slots, mode="wrap"), offsets
                    ),
                    weights,
                )
        return (
            counts.view("<i4")
            .reshape(len(features), -1, N_BINS, 2)[:, 1 : features.shape[1] + 1]
            .swapaxes(2, 3)
        )

    def descend(
        self, nodes: np.ndarray, prev_pending: np.ndarray, pending: np.ndarray
    ) -> None:
        """Route rows from the nodes that were pending before a pass to those that are pending after it."""
        slot_by_node = np.zeros(len(nodes), np.int64)
        left_children = nodes["left"][prev_pending]
        slot_by_node[pending] = np.arange(1, len(pending) + 1)
        child_slots = np.zeros((self._n_slots, 2), np.int64)
        child_slots[1:, 0], child_slots[1:, 1] = (
            slot_by_node[left_children],
            slot_by_node[left_children + (left_children != prev_pending)],
        )
        n_bins = np.full((self._n_slots, 2), N_BINS // 2)
        n_bins[1:, 0] = nodes["cut"][prev_pending] + 1
        n_bins[:, 1] = N_BINS - n_bins[:, 0]
        next_slots, (shifts,) = child_slots.repeat(n_bins.ravel()), self._shifts(
            nodes["feature"][prev_pending][None]
        )
        for chunk in _row_slices(len(self._slots)):
            slots = self._slots[chunk]
            cells = _cell_indices(
                self._words[chunk],
                shifts.take(slots, mode="wrap"),
                slots << _BITS_PER_BIN,
            )
            next_slots.take(cells, out=slots, mode="wrap")
        self._n_slots = len(pending) + 1
        if np.count_nonzero(is_active := self._slots > 0) < (1 - _FINISHED_SHARE) * len(
            is_active
        ):
            active_rows = np.flatnonzero(is_active)
            state = (self._words, self._slots, self._weights)
            self._words, self._slots, self._weights = (
                values.take(active_rows, mode="wrap") for values in state
            )

    def _shifts(self, features: np.ndarray) -> np.ndarray:
        shifts = np.zeros((len(features), self._n_slots), np.int64)
        shifts[:, 1 : features.shape[1] + 1] = features * _BITS_PER_BIN
        return shifts


def find_leaves(words: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. A node's right child is at ``left + 1``, and a leaf's ``left`` points to itself."""
    is_internal = nodes["decrease"] > 0
    shifts = nodes["feature"].astype(np.int64) * _BITS_PER_BIN
    # Adding a bin above the split threshold carries into the node index bits, which selects the right child.
    offsets = (
        nodes["left"].astype(np.int64) * N_BINS
        + (N_BINS - 1 - nodes["cut"]) * is_internal
    )
    leaf_ids = np.zeros(len(words), np.int64)
    initial_steps = int(np.count_nonzero(is_internal)).bit_length()
    for chunk in _row_slices(len(words), 2 * _SLICE_ROWS):
        active_rows = slice(None)
        active_words = words[chunk]
        node_ids = leaf_ids[chunk]
        n_steps = initial_steps
        while len(active_words):
            for _ in range(n_steps):
                node_ids = _cell_indices(
                    active_words,
                    shifts.take(node_ids, mode="wrap"),
                    offsets.take(node_ids, mode="wrap"),
                )
                node_ids >>= _BITS_PER_BIN
            leaf_ids[chunk][active_rows], remaining = node_ids, np.flatnonzero(
                is_internal.take(node_ids, mode="wrap")
            )
            active_rows = (
                remaining
                if isinstance(active_rows, slice)
                else active_rows.take(remaining)
            )
            n_steps = _STEPS_PER_SIFT
            active_words = active_words.take(remaining)
            node_ids = node_ids.take(remaining)
    return leaf_ids


def _cell_indices(
    words: np.ndarray, shifts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each row's offset plus the bin extracted at its shift. Overwrites ``shifts`` with the result."""
    cells = np.right_shift(words, shifts, out=shifts)
    cells &= N_BINS - 1
    cells += offsets
    return cells


def _row_slices(n_rows: int, chunk_size: int = _SLICE_ROWS) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
