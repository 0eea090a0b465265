"""Per-task index over a block of binned rows, built once and shared by all trees grown on that block."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from functools import cached_property, lru_cache

import numpy as np

from fieldbench.models.binning import N_BINS, Binning, BinnedBlock

_BITMAP_BYTES = 2**26
# Numeric columns share a joint histogram as long as it has at most this many bin combinations.
N_JOINT_BINS = N_BINS**2
# Rows and histogram cells are processed in chunks that fit in the CPU cache.
SLICE_ROWS = 2**15


class BlockIndex:
    """Routes a block's rows through the upper levels of a tree and builds weighted histograms for all columns."""

    def __init__(self, binning: Binning, block: BinnedBlock) -> None:
        self.binning = binning
        self.block = block
        self.n_rows = len(block.labels)
        self._sizes = [len(edges) + 1 for edges in binning.edges]
        self.groups: list[list[int]] = []
        for col_idx in np.argsort(self._sizes, kind="stable").tolist():
            if (
                not self.groups
                or math.prod(self._sizes[i] for i in [*self.groups[-1], col_idx])
                > N_JOINT_BINS
            ):
                self.groups.append([])
            self.groups[-1].append(col_idx)

    def nodes_after(
        self, nodes: np.ndarray, n_levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bit-encoded path through the first ``n_levels`` levels, and a path-to-node lookup table.

        ``nodes`` has the fields ``feature``, ``cut`` and ``left``. The right child is ``left + 1``, and a leaf's
        ``left`` points to itself. Each node's rows are stored as a bitmap, so a split is cheap, but its cost is the
        same no matter how few rows reach it.
        """
        all_rows = np.packbits(np.ones(self.n_rows, bool))
        branch_bitmaps = np.zeros((n_levels, len(all_rows)), np.uint8)
        path_to_node = np.zeros(2**n_levels, int)
        stack = [(0, 0, 0, all_rows)]
        while stack:
            node, level, path, rows = stack.pop()
            feature, cut, left = (
                int(nodes[name][node]) for name in ("feature", "cut", "left")
            )
            if level == n_levels or left == node:
                path_to_node[path << (n_levels - level)] = node
                continue
            right_rows = rows & self._goes_right(feature, cut)
            branch_bitmaps[level] |= right_rows
            rows ^= right_rows
            stack += [
                (left, level + 1, 2 * path, rows),
                (left + 1, level + 1, 2 * path + 1, right_rows),
            ]
        paths = np.zeros(self.n_rows, np.min_scalar_type(len(path_to_node) - 1))
        for bitmap in branch_bitmaps:
            paths += paths
            paths += np.unpackbits(bitmap, count=self.n_rows)
        return paths, path_to_node

    def lead(
        self,
        row_bitmap: np.ndarray,
        splits: Mapping[int, tuple[int, int, int]],
        targets: Collection[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route ``row_bitmap`` from the root and return the rows that reach ``targets``, with the node each reaches.

        ``splits`` maps each intermediate node to its feature, cut and left child. Targets are identified by a Gray
        code, so each one flips a single bit for all rows that have reached a target so far.
        """
        reached = np.zeros_like(row_bitmap)
        bit_planes = np.zeros((len(targets).bit_length(), len(row_bitmap)), np.uint8)
        stack, visited = [(0, row_bitmap.copy())], []
        while stack:
            node, rows = stack.pop()
            if node in splits:
                feature, cut, left = splits[node]
                right_rows = rows & self._goes_right(feature, cut)
                rows ^= right_rows
                stack += [(left, rows), (left + 1, right_rows)]
            elif node in targets:
                visited.append(node)
                reached |= rows
                bit_planes[(len(visited) & -len(visited)).bit_length() - 1] ^= reached
        codes = np.zeros(self.n_rows, np.min_scalar_type(len(visited)))
        code_to_node = np.zeros(2 ** len(bit_planes), int)
        for plane in bit_planes[::-1]:
            codes += codes
            codes += np.unpackbits(plane, count=self.n_rows)
        gray_codes = np.arange(len(visited) + 1) ^ np.arange(len(visited) + 1) >> 1
        code_to_node[gray_codes[:-1] ^ gray_codes[-1]] = visited
        rows = np.flatnonzero(np.unpackbits(reached, count=self.n_rows).view(bool))
        return rows, code_to_node.take(codes.take(rows, mode="wrap"), mode="wrap")

    def counts(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        n_slots: int,
        weights: np.ndarray | None,
        use_joint_bins: bool,
    ) -> np.ndarray:
        """Return per-slot histograms of ``rows``, concatenated across columns. ``weights=None`` counts each row once.

        A numeric column has ``N_BINS`` cells. A categorical column has one cell for rows that match no level,
        followed by one per indicator.
        """
        cat_sizes = [len(levels) + 1 for levels in self.binning.levels.values()]
        n_numeric = len(self._sizes)
        sizes = (
            [N_JOINT_BINS] * len(self.groups)
            if use_joint_bins
            else [N_BINS] * n_numeric
        ) + cat_sizes
        codes = self._joint_rows if use_joint_bins else self.block.bins
        chunk_size = max(SLICE_ROWS, 2 * n_slots * max(sizes))
        hists = [0] * len(sizes)
        for start in range(0, max(1, len(rows)), chunk_size):
            chunk = slice(start, start + chunk_size)
            chunk_codes = codes.take(rows[chunk], axis=0, mode="wrap")
            offsets = {n: slots[chunk] * n for n in set(sizes)}
            for col_idx, size in enumerate(sizes):
                cells = chunk_codes[:, col_idx].astype(int)
                cells += offsets[size]
                chunk_hist = np.bincount(
                    cells, None if weights is None else weights[chunk], n_slots * size
                )
                hists[col_idx] = (
                    np.add(hists[col_idx], chunk_hist, out=chunk_hist)
                    if start
                    else chunk_hist
                )
        hists = [hist.reshape(n_slots, -1) for hist in hists]
        if use_joint_bins:
            numeric_hists = np.zeros((n_slots, n_numeric * N_BINS))
            for joint_hist, (cells, projection) in zip(hists, self._margins):
                numeric_hists[:, cells] = joint_hist[:, : len(projection)] @ projection
            hists = [numeric_hists, *hists[len(self.groups) :]]
        return np.concatenate(hists, axis=1, dtype=np.int32, casting="unsafe")

    def sums(
        self,
        rows: np.ndarray,
        slots: np.ndarray,
        n_slots: int,
        *weights: np.ndarray | None,
    ) -> np.ndarray:
        """Sum each array in ``weights`` over ``rows``, grouped by slot and cell. A ``None`` entry counts rows.

        There are ``N_BINS`` cells per numeric column, followed by one per indicator.
        """
        numeric_hists = np.zeros((len(weights), n_slots, len(self._sizes), N_BINS))

        def build_histograms(
            codes: np.ndarray, offsets: np.ndarray, size: int
        ) -> np.ndarray:
            cells = offsets + codes.take(rows, mode="wrap")
            return np.stack(
                [np.bincount(cells, w, n_slots * size) for w in weights]
            ).reshape(-1, n_slots, size)

        offsets = slots * N_JOINT_BINS
        for group, (codes, projection) in zip(self.groups, self._joint):
            joint_hist = build_histograms(codes, offsets, N_JOINT_BINS).reshape(
                -1, N_JOINT_BINS
            )[:, : len(projection)]
            numeric_hists[:, :, group] = (joint_hist @ projection).reshape(
                len(weights), n_slots, len(group), N_BINS
            )
        cat_sizes = enumerate(
            (len(levels) + 1 for levels in self.binning.levels.values()),
            start=len(self._sizes),
        )
        cat_hists = [
            build_histograms(self._columns[i], slots * size, size)[:, :, 1:]
            for i, size in cat_sizes
        ]
        return np.concatenate(
            [numeric_hists.reshape(len(weights), n_slots, -1), *cat_hists], axis=2
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        bins = self.block.bins
        if bins.flags.f_contiguous:
            return bins.T
        columns = np.empty(bins.shape[::-1], bins.dtype)
        chunk_size = SLICE_ROWS // 8
        for start in range(0, self.n_rows, chunk_size):
            columns[:, start : start + chunk_size] = bins[start : start + chunk_size].T
        return columns

    @cached_property
    def _goes_right(self) -> Callable[[int, int], np.ndarray]:
        columns, binning = self._columns, self.binning

        @lru_cache(8 * _BITMAP_BYTES // max(1, self.n_rows))
        def build_bitmap(feature: int, cut: int) -> np.ndarray:
            bins = columns[binning.column_of[feature]]
            level = binning.level_of[feature]
            return np.packbits(bins == level if level else bins > cut)

        return build_bitmap

    @cached_property
    def _joint(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each column group, the joint bin of every row and a 0/1 matrix mapping joint bins to column bins."""
        return [
            (
                self._codes(group, slice(None)),
                np.hstack([np.eye(N_BINS)[bins] for bins in self._combinations(group)]),
            )
            for group in self.groups
        ]

    @cached_property
    def _joint_rows(self) -> np.ndarray:
        """Row-major matrix of each row's joint bin per column group, followed by its bin per categorical column."""
        n_numeric = len(self._sizes)
        chunk_size = SLICE_ROWS // 2
        width = len(self.groups) + len(self.binning.levels)
        codes = np.empty(
            (self.n_rows, width), np.promote_types(np.uint16, self.binning.dtype)
        )
        for start in range(0, self.n_rows, chunk_size):
            rows = slice(start, start + chunk_size)
            joint_codes = [self._codes(group, rows) for group in self.groups]
            for col_idx, col_codes in enumerate(
                [*joint_codes, *self._columns[n_numeric:, rows]]
            ):
                codes[rows, col_idx] = col_codes
        return codes

    @cached_property
    def _margins(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each column group, the histogram cells it can populate and a 0/1 matrix mapping joint bins to them."""
        marginals = []
        for group in self.groups:
            cells = np.concatenate(
                [
                    col_idx * N_BINS + np.arange(self._sizes[col_idx])
                    for col_idx in group
                ]
            )
            one_hot = [
                np.eye(self._sizes[col_idx])[bins]
                for col_idx, bins in zip(group, self._combinations(group))
            ]
            marginals.append((cells, np.hstack(one_hot)))
        return marginals

    def _codes(self, group: list[int], rows: slice) -> np.ndarray:
        codes = self._columns[group[0], rows].astype(np.uint16)
        for col_idx in group[1:]:
            codes *= self._sizes[col_idx]
            codes += self._columns[col_idx, rows].astype(np.uint16)
        return codes

    def _combinations(self, group: list[int]) -> np.ndarray:
        """Decode every joint bin of a column group into its per-column bins."""
        sizes = np.array([self._sizes[col_idx] for col_idx in group])
        return (
            np.arange(sizes.prod())
            // (sizes.prod() // sizes.cumprod())[:, None]
            % sizes[:, None]
        )
