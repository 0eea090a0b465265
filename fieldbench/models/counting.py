"""Level-wise, histogram-based tree training for large tables.

Each level is one Spark job. A task builds class histograms by node, feature and bin for one block and a subset of the
trees. The histograms are shuffled by tree and summed, and only the best splits are collected to the driver. Bootstrap
samples are regenerated from their seeds, so no per-row, per-tree state is stored.

Large nodes get a full histogram over all features, which is cached for one level. Only the smaller child then has to
be scanned, and its sibling is derived by histogram subtraction. As a result, most rows are skipped on most levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fieldbench.models import packed_rows
from fieldbench.models.binning import N_BINS, Binning, BinnedBlock
from fieldbench.models.block_index import N_JOINT_BINS, SLICE_ROWS, BlockIndex
from fieldbench.models.trees import (
    FLAT_NODE_SCHEMA,
    StoppingCriteria,
    select_best_first_splits,
    save_nodes,
)
from fieldbench.runtime import create_small_table

# Maximum histogram cells per tree in one pass. Wider levels take several passes.
CELLS_PER_PASS = 2**23
# Maximum histogram cells that a task's trees cache for their next pass. A single tree gets at most a sixteenth.
_MAX_CACHED_CELLS = 2**22
_STEPS_PER_COMPACTION = 2
# Approximate training rows, summed over its trees, for a task that grows and scores complete trees.
_ROWS_PER_TRIAL = 2**25
# Use bitmap routing for this many of the largest nodes, and for any node with at least this fraction of the rows.
# Row-by-row traversal is faster below those nodes.
_BITMAP_NODES, _BITMAP_SHARE = 127, 1 / 250
# Indexing a block costs as much as building histograms for several trees, so halve the number of tasks when each
# would get fewer trees than this.
_TREES_PER_TASK = 8
# Per-node overhead of joint histograms, expressed as an equivalent number of rows.
_JOINT_NODE_COST = 4 * N_JOINT_BINS
# A full histogram pays off when the ratio of all columns to the columns of the sampled features is at most this,
# with and without sibling subtraction respectively.
_COLUMNS_WITH_SIBLING, _COLUMNS_ALONE = 10, 2
# Lookup table from a 16-bit random number to a row's bootstrap count, which follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_MIN_IN_BAG_DRAW = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))
# Bins up to and including ``cut`` go to child ``left``, the rest to ``left + 1``. A leaf's ``left`` points to itself.
_SPLIT_FIELDS = [("feature", "i4"), ("cut", "u1"), ("decrease", "f8")]
_NODE_DTYPE = np.dtype(
    [
        *_SPLIT_FIELDS,
        ("left", "i4"),
        ("parent", "i4"),
        ("depth", "u1"),
        ("sizes", "i8", 2),
    ]
)
_BEST_SPLIT_DTYPE = np.dtype([*_SPLIT_FIELDS, ("sides", "i8", (2, 2))])
# Multiplying by this matrix computes cumulative sums over the bins faster than ``cumsum``.
_CUMSUM_MATRIX = np.triu(np.ones((N_BINS, N_BINS)))


class _HistogramCache(NamedTuple):
    """Sorted node indices (``places``) and their histograms (``counts``) by class and ``BlockIndex.counts`` cell."""

    places: np.ndarray = np.zeros(0, int)
    counts: np.ndarray = np.zeros((0, 2, 1), np.int32)


class Tree(NamedTuple):
    """A tree's ``nodes`` (root first), pending node IDs (``waiting``) and cached parent histograms (``known``)."""

    number: int
    nodes: np.ndarray
    waiting: np.ndarray
    known: _HistogramCache = _HistogramCache()


class _Splits(NamedTuple):
    """The ``best`` split for each node in a pass, and the histograms worth caching (``known``)."""

    best: np.ndarray
    known: _HistogramCache = _HistogramCache()


class _HistogramPlan(NamedTuple):
    """Describes how a pass computes the histogram of each node.

    Nodes flagged ``is_whole`` get a full histogram; the others cover only their sampled features. A full histogram is
    either that of one of the ``sources`` or, if ``is_rest``, the parent's minus the source's. Among the nodes whose
    children may be split (``may_grow``), the ``n_kept`` largest are cached for the next pass.
    """

    is_whole: np.ndarray
    sources: np.ndarray
    source_of: np.ndarray
    is_rest: np.ndarray
    parents: np.ndarray
    may_grow: np.ndarray
    n_kept: int


class _TreeSample(NamedTuple):
    """Bitmap of a tree's in-bag rows in a block. When bootstrapping, ``draws`` holds one random number per row."""

    bitmap: np.ndarray
    draws: np.ndarray | None


class _RowAssignments(NamedTuple):
    """Row indices within a block, and the node each row is currently assigned to."""

    rows: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class TreeGrower:
    """Grows each tree far enough to cover every set of stopping criteria in ``rules``."""

    binning: Binning
    rules: Sequence[StoppingCriteria]
    features_per_split: int
    min_leaf: int
    bootstrap: bool
    positive_weight: float
    seed: int

    def grow(self, blocks: RDD[BinnedBlock], tree_numbers: Sequence[int]) -> list[Tree]:
        """Grow the trees with the given numbers. The result does not depend on how trees are assigned to tasks."""
        sc = blocks.context
        n_blocks = blocks.getNumPartitions()
        n_cores = blocks.context.defaultParallelism
        trees = {number: _init_tree(number) for number in tree_numbers}
        while active_trees := [tree for tree in trees.values() if len(tree.waiting)]:
            has_few_trees = (
                n_blocks > 1
                and len(active_trees) * n_blocks < 2 * _TREES_PER_TASK * n_cores
            )
            n_groups = min(
                len(active_trees),
                math.ceil(n_cores / n_blocks / (2 if has_few_trees else 1)),
            )
            if n_blocks == 1:
                groups = sc.parallelize(
                    [active_trees[i::n_groups] for i in range(n_groups)], n_groups
                )
                trees.update(
                    blocks.cartesian(groups)
                    .flatMap(lambda task: self._finish(*task))
                    .collect()
                )
            else:
                splits = self._next_splits(blocks, active_trees, n_groups)
                trees.update(
                    {
                        number: self._extend(trees[number], tree_splits)
                        for number, tree_splits in splits
                    }
                )
        return list(trees.values())

    @contextmanager
    def trying(
        self,
        blocks: RDD[BinnedBlock],
        n_rows: int,
        tree_numbers: range,
        validation_blocks: RDD[BinnedBlock],
    ) -> Iterator[RDD[tuple[BinnedBlock, np.ndarray]]]:
        """Grow trees and yield the validation blocks with class 1 probabilities by row and rule, summed over trees.

        If both datasets are a single block, each tree is scored in the task that grew it and is never collected. The
        validation block then appears once per task, with the sums for that task's trees. The assignment of trees to
        tasks depends only on the numbers of rows and trees.
        """
        sc = blocks.context
        if blocks.getNumPartitions() == validation_blocks.getNumPartitions() == 1:
            n_groups = min(
                len(tree_numbers),
                math.ceil(len(tree_numbers) * n_rows / _ROWS_PER_TRIAL),
            )
            groups = sc.parallelize(
                [tree_numbers[i::n_groups] for i in range(n_groups)], n_groups
            )
            yield blocks.cartesian(validation_blocks).cartesian(groups).map(
                lambda task: self._try(*task[0], task[1])
            )
            return
        broadcast_trees = sc.broadcast(self.grow(blocks, tree_numbers))
        try:
            yield validation_blocks.map(
                lambda block: (
                    block,
                    self._share_sums(block.bins, broadcast_trees.value),
                )
            )
        finally:
            broadcast_trees.destroy()

    def save(
        self,
        spark: SparkSession,
        trees: Sequence[Tree],
        rule: StoppingCriteria,
        folder: str,
    ) -> None:
        """Prune consecutively numbered trees and save them as an MLlib-compatible ensemble."""

        def prune_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield self._pruned(
                    row["number"], np.frombuffer(row["nodes"], _NODE_DTYPE), rule
                )

        trees_df = create_small_table(
            spark,
            [(tree.number, tree.nodes.tobytes()) for tree in trees],
            "number int, nodes binary",
        )
        nodes_df = trees_df.coalesce(1).mapInArrow(
            prune_trees, from_arrow_schema(FLAT_NODE_SCHEMA)
        )
        save_nodes(
            nodes_df, folder, trees[0].number, len(trees), len(self.binning.column_of)
        )

    def _next_splits(
        self, blocks: RDD[BinnedBlock], trees: Sequence[Tree], n_groups: int
    ) -> list[tuple[int, _Splits]]:
        """One pass over several blocks. The trees are broadcast, so that they are not sent once per block."""
        sc = blocks.context
        broadcasts = [sc.broadcast(trees[i::n_groups]) for i in range(n_groups)]
        try:
            tasks = blocks.cartesian(sc.parallelize(range(n_groups), n_groups))
            partial_hists = tasks.flatMap(
                lambda task: self._count_block(task[0], broadcasts[task[1]].value)
            )
            hists_by_tree = partial_hists.groupByKey(
                min(len(trees), blocks.getNumPartitions()), lambda key: key[0]
            )
            splits_rdd = hists_by_tree.map(self._add_and_split)
            splits = splits_rdd.collect()
            splits_rdd.cleanShuffleDependencies()
            return splits
        finally:
            for broadcast in broadcasts:
                broadcast.destroy()

    def _try(
        self, block: BinnedBlock, validation_block: BinnedBlock, tree_numbers: range
    ) -> tuple[BinnedBlock, np.ndarray]:
        grown_trees = self._finish(block, list(map(_init_tree, tree_numbers)))
        return validation_block, self._share_sums(
            validation_block.bins, (tree for _, tree in grown_trees)
        )

    def _share_sums(self, bins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
        index = BlockIndex(
            self.binning, BinnedBlock(0, bins, np.zeros(len(bins), np.uint8))
        )
        prob_sums = np.zeros((len(bins), len(self.rules)))
        all_rows = np.packbits(np.ones(len(bins), bool))
        packed_bins = (
            packed_rows.pack_bins(bins) if packed_rows.can_pack(self.binning) else None
        )
        for tree in trees:
            if packed_bins is None:
                leaves = self._locate(
                    index,
                    tree.nodes,
                    all_rows,
                    np.flatnonzero(tree.nodes["decrease"] == 0),
                ).nodes
            else:
                leaves = packed_rows.find_leaves(packed_bins, tree.nodes)
            node_probs = np.column_stack(
                [self._shares(tree.nodes, rule) for rule in self.rules]
            )
            prob_sums += node_probs.take(leaves, axis=0, mode="wrap")
        return prob_sums

    def _finish(
        self, block: BinnedBlock, trees: Sequence[Tree]
    ) -> Iterator[tuple[int, Tree]]:
        """Grow trees to completion within one task, since a single block's histograms need no aggregation.

        Once a tree is too large for bitmap routing, its row assignments are carried over between levels.
        """
        index = BlockIndex(self.binning, block)
        path_cache = {}
        if self.bootstrap and packed_rows.can_pack(self.binning):
            yield from self._finish_packed(index, trees)
            return
        for tree in trees:
            sample = self._sample(index, tree.number)
            assignments = None
            while len(tree.waiting):
                plan = self._plan(tree, _MAX_CACHED_CELLS)
                features = self._draw(*self._next_nodes(tree))
                if assignments is not None:
                    descend = self._router(tree.nodes, tree.nodes["decrease"] > 0)
                    assignments = assignments._replace(
                        nodes=descend(
                            block.bins.ravel(),
                            assignments.rows * self.binning.width,
                            assignments.nodes,
                        )
                    )
                    assignments = _drop_finished_rows(
                        assignments, len(tree.nodes), np.r_[tree.waiting, plan.sources]
                    )
                elif len(tree.nodes) > 2 * _BITMAP_NODES + 1:
                    assignments = self._locate(
                        index,
                        tree.nodes,
                        sample.bitmap,
                        np.r_[tree.waiting, plan.sources],
                    )
                counts = self._count(
                    index, tree, plan, features, sample, path_cache, assignments
                )
                tree = self._extend(tree, self._judge(plan, features, counts, 1))
            yield tree.number, tree

    def _finish_packed(
        self, index: BlockIndex, trees: Sequence[Tree]
    ) -> Iterator[tuple[int, Tree]]:
        """Grow the same trees as ``_finish`` from packed rows, building histograms for the sampled features only."""
        packed_bins = packed_rows.pack_bins(index.block.bins)
        for tree in trees:
            repeats = _look_up(
                _BOOTSTRAP_COUNTS, self._sample(index, tree.number).draws
            )
            frontier = packed_rows.Frontier(packed_bins, index.block.labels, repeats)
            while len(prev_waiting := tree.waiting):
                features = self._draw(*self._next_nodes(tree))
                tree = self._extend(
                    tree, self._best_splits(frontier.counts(features), features)
                )
                if len(tree.waiting):
                    frontier.descend(tree.nodes, prev_waiting, tree.waiting)
            yield tree.number, tree

    def _count_block(
        self, block: BinnedBlock, trees: Sequence[Tree]
    ) -> Iterator[tuple[tuple, tuple]]:
        """Yield a sparse histogram per tree: a bitmap of nonzero cells and their counts. Block 0 adds the plan."""
        index = BlockIndex(self.binning, block)
        path_cache = {}
        for tree in trees:
            # Skip sibling subtraction when the sample fits in one chunk, since scanning it is already cheap.
            tree = (
                tree
                if tree.nodes["sizes"][0].sum() > SLICE_ROWS
                else tree._replace(known=_HistogramCache())
            )
            key = self._next_nodes(tree)
            plan = self._plan(tree, _MAX_CACHED_CELLS // max(16, len(trees)))
            counts = self._count(
                index,
                tree,
                plan,
                self._draw(*key),
                self._sample(index, tree.number),
                path_cache,
            )
            is_nonzero = counts > 0
            nonzero_counts = counts.compress(is_nonzero).astype(
                np.min_scalar_type(counts.max())
            )
            yield key, (
                np.packbits(is_nonzero),
                nonzero_counts,
                None if block.number else plan,
            )

    def _add_and_split(
        self, group: tuple[tuple, Iterable[tuple]]
    ) -> tuple[int, _Splits]:
        (key, partial_hists), counts, plan, n_blocks = group, None, None, 0
        for bitmap, nonzero_counts, block_plan in partial_hists:
            counts = np.zeros(8 * len(bitmap), np.int64) if counts is None else counts
            counts[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += nonzero_counts
            plan, n_blocks = plan or block_plan, n_blocks + 1
        return key[0], self._judge(plan, self._draw(*key), counts, n_blocks)

    def _next_nodes(self, tree: Tree) -> tuple[int, int, int]:
        """Return the tree number, the first node of its next pass and the number of nodes in that pass."""
        node_cells = max(
            self.features_per_split * 2 * N_BINS, len(self.binning.column_of)
        )
        return (
            tree.number,
            int(tree.waiting[0]),
            min(len(tree.waiting), max(1, CELLS_PER_PASS // node_cells)),
        )

    def _draw(self, number: int, first_node: int, n_nodes: int) -> np.ndarray:
        """Sample the candidate split features, returning one column per node."""
        n_features = len(self.binning.column_of)
        n_sampled = self.features_per_split
        if n_sampled >= n_features:
            return np.repeat(np.arange(n_features)[:, None], n_nodes, axis=1)
        sort_keys = self._chance(0, number, first_node).random((n_nodes, n_features))
        sampled = sort_keys.argpartition(n_sampled, axis=1)[:, :n_sampled]
        return np.take_along_axis(
            sampled, np.take_along_axis(sort_keys, sampled, 1).argsort(axis=1), 1
        ).T

    @cached_property
    def _first_cells(self) -> np.ndarray:
        """Start offset of each column in the ``BlockIndex.counts`` layout, followed by the total number of cells."""
        cat_sizes = [len(levels) + 1 for levels in self.binning.levels.values()]
        return np.cumsum([0, *[N_BINS] * len(self.binning.edges), *cat_sizes])

    def _plan(self, tree: Tree, max_cached_cells: int) -> _HistogramPlan:
        """Plan the tree's next pass, which may cache up to ``max_cached_cells`` cells for the following one."""
        binning = self.binning
        nodes = tree.nodes
        node_ids = tree.waiting[: self._next_nodes(tree)[2]]
        n_scans = self.features_per_split * len(binning.edges) / len(
            binning.column_of
        ) + len(binning.levels)
        parents = nodes["parent"][node_ids]
        left_ids = nodes["left"][parents]
        is_cached = np.isin(parents, tree.known.places, kind="table")
        is_full = is_cached | (
            binning.width
            <= np.where(node_ids, _COLUMNS_ALONE, _COLUMNS_WITH_SIBLING) * n_scans
        )
        cached_left_ids = left_ids[is_cached]
        sources = node_ids.copy()
        sizes = [nodes["sizes"][cached_left_ids + side].sum(axis=1) for side in (0, 1)]
        sources[is_cached] = cached_left_ids + (sizes[1] < sizes[0])
        is_derived = sources != node_ids
        return _HistogramPlan(
            is_full,
            *np.unique(sources[is_full], return_inverse=True),
            is_derived[is_full],
            tree.known.counts[np.searchsorted(tree.known.places, parents[is_derived])],
            nodes["depth"][node_ids[is_full]] + 1
            < max(rule.max_depth for rule in self.rules),
            max_cached_cells // (2 * int(self._first_cells[-1])),
        )

    def _sample(self, index: BlockIndex, number: int) -> _TreeSample:
        if not self.bootstrap:
            return _TreeSample(np.packbits(np.ones(index.n_rows, bool)), None)
        random_bits = self._chance(
            1, number, index.block.number
        ).bit_generator.random_raw(index.n_rows // 4 + 1)
        draws = random_bits.view(np.uint16)[: index.n_rows]
        return _TreeSample(np.packbits(draws >= _MIN_IN_BAG_DRAW), draws)

    def _chance(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([*stream_key, self.seed % 2**64])

    def _router(
        self, nodes: np.ndarray, is_active: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that moves rows at active nodes down one level and leaves other rows in place."""
        left_ids = np.where(is_active, nodes["left"], np.arange(len(nodes)))
        features = nodes["feature"].astype(int)
        columns = self.binning.column_of[features]
        levels = self.binning.level_of[features]
        max_bin = np.iinfo(levels.dtype).max
        lower_bounds = np.where(
            is_active, np.where(levels > 0, levels - 1, nodes["cut"]), max_bin
        )
        upper_bounds = np.where(levels > 0, levels, max_bin)

        def descend(
            bins: np.ndarray, offsets: np.ndarray, places: np.ndarray
        ) -> np.ndarray:
            values = _look_up(bins, offsets + _look_up(columns, places))
            goes_right = values > _look_up(lower_bounds, places)
            if self.binning.levels:
                goes_right &= values <= _look_up(upper_bounds, places)
            return _look_up(left_ids, places) + goes_right

        return descend

    def _locate(
        self,
        index: BlockIndex,
        nodes: np.ndarray,
        row_bitmap: np.ndarray,
        wanted: np.ndarray,
    ) -> _RowAssignments:
        """Find the rows in ``row_bitmap`` that reach the ``wanted`` leaves. May also return rows at other nodes."""
        is_on_path = _ancestor_mask(nodes, wanted)
        is_ancestor = is_on_path & (nodes["decrease"] > 0)
        ancestors = np.flatnonzero(is_ancestor)
        sizes = nodes["sizes"][ancestors, 0] + nodes["sizes"][ancestors, 1]
        n_large = np.count_nonzero(sizes >= _BITMAP_SHARE * nodes["sizes"][0].sum())
        bitmap_nodes = ancestors[
            np.argsort(-sizes, kind="stable")[: max(_BITMAP_NODES, n_large)]
        ]
        splits = dict(
            zip(
                bitmap_nodes.tolist(),
                nodes[["feature", "cut", "left"]][bitmap_nodes].tolist(),
            )
        )
        reachable = np.r_[
            0, nodes["left"][bitmap_nodes], nodes["left"][bitmap_nodes] + 1
        ]
        rows, node_ids = index.lead(
            row_bitmap,
            splits,
            set(reachable[is_on_path[reachable]].tolist()) - set(splits),
        )
        if len(ancestors) > len(bitmap_nodes):
            descend = self._router(nodes, is_ancestor)
            bins = index.block.bins.ravel()
            unresolved = np.flatnonzero(_look_up(is_ancestor, node_ids))
            for chunk in np.split(
                unresolved, range(SLICE_ROWS, len(unresolved), SLICE_ROWS)
            ):
                while len(chunk):
                    offsets = _look_up(rows, chunk) * self.binning.width
                    chunk_nodes = _look_up(node_ids, chunk)
                    for _ in range(_STEPS_PER_COMPACTION):
                        chunk_nodes = descend(bins, offsets, chunk_nodes)
                    node_ids[chunk] = chunk_nodes
                    chunk = _look_up(
                        chunk, np.flatnonzero(_look_up(is_ancestor, chunk_nodes))
                    )
        return _RowAssignments(rows, node_ids)

    def _count(
        self,
        index: BlockIndex,
        tree: Tree,
        plan: _HistogramPlan,
        features: np.ndarray,
        sample: _TreeSample,
        path_cache: dict[frozenset, np.ndarray],
        assignments: _RowAssignments | None = None,
    ) -> np.ndarray:
        """Build a block's histograms for one pass, as a flat vector that can be summed across blocks.

        The output of ``_count_drawn`` comes first, followed by the full histograms of ``plan.sources``. Without
        bootstrapping, nodes with the same path conditions have the same rows in every tree, so their histograms are
        memoized in ``path_cache``.
        """
        full_hists = np.zeros((len(plan.sources), 2, self._first_cells[-1]), np.int32)
        is_uncached, paths = np.ones(len(full_hists), bool), []
        if not self.bootstrap and len(full_hists) <= _BITMAP_NODES:
            paths = [
                _path_conditions(tree.nodes, node) for node in plan.sources.tolist()
            ]
        for i, path in enumerate(paths):
            if path in path_cache:
                full_hists[i], is_uncached[i] = path_cache[path], False
        subset_nodes = tree.waiting[: len(plan.is_whole)][~plan.is_whole]
        sources = plan.sources[is_uncached]
        if assignments is None and len(subset_nodes) + len(sources):
            assignments = self._locate(
                index, tree.nodes, sample.bitmap, np.r_[subset_nodes, sources]
            )

        def select_rows(
            wanted: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
            """Return the rows at ``wanted`` nodes, their slots (2 * index in ``wanted`` + class) and bootstrap counts."""
            node_to_slot = np.full(len(tree.nodes), -1)
            node_to_slot[wanted] = 2 * np.arange(len(wanted))
            rows = assignments.rows
            slots = _look_up(node_to_slot, assignments.nodes)
            if not (is_selected := slots >= 0).all():
                selected = np.flatnonzero(is_selected)
                rows = _look_up(rows, selected)
                slots = _look_up(slots, selected)
            slots += _look_up(index.block.labels, rows)
            repeats = (
                _look_up(_BOOTSTRAP_COUNTS, _look_up(sample.draws, rows)).astype(float)
                if self.bootstrap
                else None
            )
            return rows, slots, repeats

        if len(sources):
            rows, slots, repeats = select_rows(sources)
            joint_cost = len(index.groups) * (
                len(rows) + len(sources) * _JOINT_NODE_COST
            )
            use_joint_bins = joint_cost < len(self.binning.edges) * len(rows)
            full_hists[is_uncached] = index.counts(
                rows, slots, 2 * len(sources), repeats, use_joint_bins
            ).reshape(len(sources), 2, -1)
        if (len(path_cache) + len(paths)) * 2 * self._first_cells[
            -1
        ] <= 2 * _MAX_CACHED_CELLS:
            path_cache.update(
                {
                    path: hist.copy()
                    for path, hist in zip(paths, full_hists)
                    if path not in path_cache
                }
            )
        if not len(subset_nodes):
            return full_hists.ravel()
        (rows, slots, repeats), features = (
            select_rows(subset_nodes),
            features[:, ~plan.is_whole],
        )
        chunk_size = max(SLICE_ROWS, 8 * N_BINS * len(subset_nodes))
        counts = 0
        for start in range(0, max(1, len(rows)), chunk_size):
            chunk = (
                values if values is None else values[start : start + chunk_size]
                for values in (rows, slots, repeats)
            )
            counts += self._count_drawn(index.block, features, *chunk)
        return np.concatenate([counts, full_hists.ravel()])

    def _count_drawn(
        self,
        block: BinnedBlock,
        features: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        repeats: np.ndarray | None,
    ) -> np.ndarray:
        """Build the three count arrays that ``_choose`` takes for the sampled features, flattened and concatenated.

        Each categorical column is scanned once, regardless of how many of its indicators were sampled.
        """
        bins = block.bins.ravel()
        offsets = rows * self.binning.width
        is_numeric = features < len(self.binning.edges)
        n_nodes = features.shape[1]
        columns = self.binning.column_of[features]
        indicator_counts = np.zeros((*features.shape, 2))
        for cat_col in np.flatnonzero(np.bincount(columns[~is_numeric])).tolist():
            size = int(self._first_cells[cat_col + 1] - self._first_cells[cat_col])
            level_counts = np.bincount(
                slots * size + _look_up(bins[cat_col:], offsets),
                repeats,
                2 * n_nodes * size,
            )
            draw_idx, node_idx = np.nonzero(columns == cat_col)
            levels = self.binning.level_of[features[draw_idx, node_idx]]
            indicator_counts[draw_idx, node_idx] = level_counts.reshape(
                n_nodes, 2, size
            )[node_idx, :, levels]
        totals = (
            None if is_numeric[0].all() else np.bincount(slots, repeats, 2 * n_nodes)
        )

        order = np.argsort(~is_numeric, axis=0, kind="stable")
        n_numeric_draws = is_numeric.sum(axis=0)
        numeric_hists = np.empty((n_numeric_draws.sum(), 2, N_BINS), np.int32)
        output_idx = is_numeric.cumsum().reshape(order.shape) - 1
        node_idx = np.arange(n_nodes)
        cells = slots * N_BINS
        row_nodes = slots >> 1
        for i in range(n_numeric_draws.max()):
            if not (has_more := n_numeric_draws[node_idx] > i).all():
                remaining = np.flatnonzero(_look_up(has_more, row_nodes))
                node_idx = node_idx[has_more]
                row_nodes = _look_up(
                    has_more.cumsum() - 1, _look_up(row_nodes, remaining)
                )
                offsets = _look_up(offsets, remaining)
                cells = (_look_up(cells, remaining) & N_BINS) + row_nodes * (2 * N_BINS)
                repeats = repeats if repeats is None else _look_up(repeats, remaining)
            draw_idx = order[i, node_idx]
            values = _look_up(
                bins, offsets + _look_up(features[draw_idx, node_idx], row_nodes)
            )
            hist = np.bincount(cells + values, repeats, len(node_idx) * 2 * N_BINS)
            numeric_hists[output_idx[draw_idx, node_idx]] = hist.reshape(-1, 2, N_BINS)
        totals = numeric_hists[:n_nodes].sum(axis=2) if totals is None else totals
        return np.concatenate(
            [numeric_hists, indicator_counts[~is_numeric], totals],
            axis=None,
            dtype=np.int32,
            casting="unsafe",
        )

    def _judge(
        self,
        plan: _HistogramPlan,
        features: np.ndarray,
        counts: np.ndarray,
        n_blocks: int,
    ) -> _Splits:
        """Select the best splits and the histograms to cache, given the output of ``_count`` summed over all blocks."""
        best = np.zeros(features.shape[1], _BEST_SPLIT_DTYPE)
        sampled = features[:, ~plan.is_whole]
        n_cells = self._first_cells[-1]
        n_numeric_draws = np.count_nonzero(sampled < len(self.binning.edges))
        sizes = [
            N_BINS * n_numeric_draws,
            sampled.size - n_numeric_draws,
            sampled.shape[1],
            n_cells * len(plan.sources),
        ]
        numeric_hists, indicator_counts, totals, full_hists, _ = np.split(
            counts, 2 * np.cumsum(sizes)
        )
        if sampled.size:
            by_class = (
                numeric_hists.reshape(-1, 2, N_BINS),
                indicator_counts.reshape(-1, 2),
                totals.reshape(-1, 2),
            )
            best[~plan.is_whole] = self._choose(*by_class, sampled)
        if not len(full_hists):
            return _Splits(best)
        full_hists = full_hists.reshape(-1, 2, n_cells)[plan.source_of]
        sampled = features[:, plan.is_whole]
        if plan.is_rest.any():
            full_hists[plan.is_rest] = plan.parents - full_hists[plan.is_rest]
        best[plan.is_whole] = splits = self._best_splits(
            self._by_drawn_feature(full_hists, sampled), sampled
        ).best

        # Cache only large nodes: in every block, each histogram cell costs about as much as scanning one row.
        n_rows = splits["sides"].sum(axis=(1, 2)) * (
            plan.may_grow & (splits["decrease"] > 0)
        )
        cache_idx = np.flatnonzero(n_rows >= n_cells * n_blocks)
        cache_idx = np.sort(
            cache_idx[np.argsort(-n_rows[cache_idx], kind="stable")[: plan.n_kept]]
        )
        cached_hists = full_hists[cache_idx].astype(
            np.int32 if n_rows.max() < 2**31 else np.int64, copy=False
        )
        return _Splits(
            best,
            _HistogramCache(np.flatnonzero(plan.is_whole)[cache_idx], cached_hists),
        )

    def _by_drawn_feature(
        self, full_hists: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Extract counts by sampled feature, node, class and bin from full histograms."""
        binning = self.binning
        n_numeric = len(self.binning.edges)
        numeric_hists = full_hists[:, :, : n_numeric * N_BINS].reshape(
            len(full_hists), 2, n_numeric, N_BINS
        )
        if not binning.levels:
            return numeric_hists[np.arange(len(full_hists)), :, features]
        counts = np.zeros((*features.shape, 2, N_BINS), full_hists.dtype)
        totals = full_hists[:, :, : self._first_cells[1]].sum(axis=2)
        draw_idx, node_idx = np.nonzero(features < n_numeric)
        counts[draw_idx, node_idx] = numeric_hists[
            node_idx, :, features[draw_idx, node_idx]
        ]
        draw_idx, node_idx = np.nonzero(features >= n_numeric)
        indicator_counts = full_hists[
            node_idx,
            :,
            (self._first_cells[binning.column_of] + binning.level_of)[
                features[draw_idx, node_idx]
            ],
        ]
        counts[draw_idx, node_idx, :, 0], counts[draw_idx, node_idx, :, 1] = (
            totals[node_idx] - indicator_counts,
            indicator_counts,
        )
        return counts

    def _best_splits(self, counts: np.ndarray, features: np.ndarray) -> _Splits:
        """Select each node's best split from counts by sampled feature, node, class and bin."""
        is_numeric = features < len(self.binning.edges)
        return _Splits(
            self._choose(
                counts[is_numeric],
                counts[..., 1][~is_numeric],
                counts[0].sum(axis=2),
                features,
            )
        )

    def _choose(
        self,
        numeric_hists: np.ndarray,
        indicator_counts: np.ndarray,
        totals: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Return the split with the largest decrease in weighted squared error for each node.

        The decrease is half the decrease in Gini impurity, or 0 if no split improves the node. All counts are per
        class: ``numeric_hists`` holds the histograms of the sampled numeric features, ``indicator_counts`` the rows
        where each sampled indicator is set, and ``totals`` all rows of each node. Sampled features follow the order
        of the flattened ``features``.
        """
        is_numeric = features < len(self.binning.edges)
        totals = totals.T.astype(float)
        weight = self.positive_weight
        gains = np.zeros(features.size)
        cuts = np.zeros(features.size, np.uint8)
        left_counts = np.zeros((2, features.size))
        indices = np.flatnonzero(is_numeric)
        n_nodes = features.shape[1]
        chunk_size = SLICE_ROWS // (4 * N_BINS)
        for start in range(0, len(indices), chunk_size):
            chunk = indices[start : start + chunk_size]
            left = numeric_hists[start : start + chunk_size].swapaxes(0, 1)
            left = left.astype(float, order="C") @ _CUMSUM_MATRIX
            cut_gains = self._gains(left, left[:, :, -1:] - left)
            draw_idx = np.arange(len(chunk))
            best = cut_gains.argmax(axis=1)
            gains[chunk], cuts[chunk], left_counts[:, chunk] = (
                cut_gains[draw_idx, best],
                best,
                left[:, draw_idx, best],
            )
        if len(indices := np.flatnonzero(~is_numeric)):
            right = indicator_counts.T.astype(float, order="C")
            left_counts[:, indices] = left = totals[:, indices % n_nodes] - right
            gains[indices] = self._gains(left, right)
        splits = np.zeros(n_nodes, _BEST_SPLIT_DTYPE)
        best = gains.reshape(features.shape).argmax(axis=0)
        best = best * n_nodes + np.arange(n_nodes)
        splits["feature"], splits["cut"] = features.ravel()[best], cuts[best]
        splits["decrease"] = (
            gains[best]
            * weight**2
            / np.maximum(totals[0] + weight * totals[1], np.finfo(float).tiny)
        )
        splits["sides"] = np.stack(
            [left_counts[:, best].T, (totals - left_counts[:, best]).T], axis=1
        )
        return splits

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute a score for ranking a node's candidate splits from the class counts on each side."""
        weights = (left[0] + self.positive_weight * left[1]) * (
            right[0] + self.positive_weight * right[1]
        )
        is_valid = np.minimum(left[0] + left[1], right[0] + right[1]) >= self.min_leaf
        return (
            (left[1] * right[0] - left[0] * right[1]) ** 2
            * is_valid
            / np.maximum(weights, np.finfo(float).tiny)
        )

    def _extend(self, tree: Tree, found: _Splits) -> Tree:
        """Apply the splits to the first pending nodes, then keep pending only the nodes that some rule could split."""
        splits = found.best
        cache = found.known._replace(places=tree.waiting[found.known.places])
        has_split = splits["decrease"] > 0
        n_existing = len(tree.nodes)
        parents = tree.waiting[: len(splits)][has_split]
        children = n_existing + np.arange(2 * has_split.sum())
        nodes = np.concatenate([tree.nodes, np.zeros(len(children), _NODE_DTYPE)])
        nodes["sizes"][tree.waiting[: len(splits)]] = splits["sides"].sum(axis=1)
        for name, _ in _SPLIT_FIELDS:
            nodes[name][parents] = splits[name][has_split]
        nodes["left"][parents], new_nodes = children[::2], nodes[n_existing:]
        new_nodes["left"], new_nodes["parent"], new_nodes["depth"] = (
            children,
            parents.repeat(2),
            nodes["depth"][parents].repeat(2) + 1,
        )
        new_nodes["sizes"] = splits["sides"][has_split].reshape(-1, 2)

        waiting = np.concatenate([tree.waiting[len(splits) :], children])
        (negatives, positives), depths, is_eligible = (
            nodes["sizes"][waiting].T,
            nodes["depth"][waiting],
            False,
        )
        for rule in self.rules:
            is_retained = (
                _is_split(nodes, rule)[nodes["parent"][waiting]]
                if rule.max_leaves
                else True
            )
            is_eligible |= (
                is_retained
                & (negatives + positives >= rule.min_split)
                & (depths < rule.max_depth)
            )
        can_split = (
            (negatives > 0)
            & (positives > 0)
            & (negatives + positives >= 2 * self.min_leaf)
        )
        waiting = waiting[is_eligible & can_split]
        return Tree(
            tree.number, nodes, waiting, cache if len(waiting) else _HistogramCache()
        )

    def _shares(self, nodes: np.ndarray, rule: StoppingCriteria) -> np.ndarray:
        """For each node, return the weighted class 1 probability of the deepest node on its path left after pruning."""
        retained_ids = np.where(
            _is_split(nodes, rule)[nodes["parent"]],
            np.arange(len(nodes)),
            nodes["parent"],
        )
        for _ in range(int(nodes["depth"].max()).bit_length()):
            retained_ids = retained_ids.take(retained_ids)
        weighted_positives = nodes["sizes"][:, 1] * self.positive_weight
        return (weighted_positives / (nodes["sizes"][:, 0] + weighted_positives)).take(
            retained_ids
        )

    def _pruned(
        self, number: int, nodes: np.ndarray, rule: StoppingCriteria
    ) -> pa.RecordBatch:
        """Prune a tree according to ``rule`` and return the remaining nodes as a ``FLAT_NODE_SCHEMA`` batch."""
        is_split = _is_split(nodes, rule)
        original_ids = np.arange(len(nodes))
        is_retained = is_split[nodes["parent"]] | (original_ids == 0)
        new_ids = np.cumsum(is_retained) - 1
        retained = nodes[is_retained]
        is_leaf = ~is_split[is_retained]
        thresholds = np.zeros(len(retained))
        weighted_positives = retained["sizes"][:, 1] * float(self.positive_weight)
        thresholds[~is_leaf] = [
            self.binning.threshold(*split)
            for split in retained[~is_leaf][["feature", "cut"]].tolist()
        ]
        columns = {
            "tree_no": np.full(len(retained), number),
            "id": new_ids[is_retained],
            "parent_id": pa.array(
                new_ids[retained["parent"]], mask=retained["depth"] == 0
            ),
            "is_left": pa.array(
                nodes["left"][retained["parent"]] == original_ids[is_retained],
                mask=retained["depth"] == 0,
            ),
            "depth": retained["depth"].copy(),
            "n_rows": retained["sizes"].sum(axis=1),
            "weight": retained["sizes"][:, 0] + weighted_positives,
            "label_sum": weighted_positives,
            "decrease": pa.array(retained["decrease"].copy(), mask=is_leaf),
            "left": np.where(is_leaf, -1, new_ids[retained["left"]]),
            "right": np.where(is_leaf, -1, new_ids[retained["left"]] + 1),
            "feature": np.where(is_leaf, -1, retained["feature"]),
            "threshold": pa.array(thresholds, mask=is_leaf),
        }
        return pa.record_batch(columns).cast(FLAT_NODE_SCHEMA)


def _init_tree(number: int) -> Tree:
    return Tree(number, np.zeros(1, _NODE_DTYPE), np.zeros(1, int))


def _is_split(nodes: np.ndarray, rule: StoppingCriteria) -> np.ndarray:
    has_min_rows = nodes["sizes"][:, 0] + nodes["sizes"][:, 1] >= rule.min_split
    can_split = (
        (nodes["decrease"] > 0) & has_min_rows & (nodes["depth"] < rule.max_depth)
    )
    if not rule.max_leaves:
        return can_split
    return select_best_first_splits(
        can_split,
        [0],
        nodes["left"][:, None] + [0, 1],
        nodes["decrease"],
        rule.max_leaves - 1,
    )


def _ancestor_mask(nodes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``wanted`` nodes and all their ancestors."""
    is_on_path = np.zeros(len(nodes), bool)
    parents = nodes["parent"].astype(int)
    while len(wanted):
        is_on_path[wanted], wanted = True, parents[wanted]
        wanted = wanted[~is_on_path[wanted]]
    return is_on_path


def _path_conditions(nodes: np.ndarray, node: int) -> frozenset[tuple[int, int, bool]]:
    """Return ``(feature, cut, is_left)`` for every split on the path from the root to ``node``."""
    path, parents, features, cuts, left_ids = [], *(
        nodes[name] for name in ("parent", "feature", "cut", "left")
    )
    while node:
        child, node = node, parents.item(node)
        path.append(
            (features.item(node), cuts.item(node), child == left_ids.item(node))
        )
    return frozenset(path)


def _drop_finished_rows(
    assignments: _RowAssignments, n_nodes: int, active_nodes: np.ndarray
) -> _RowAssignments:
    """Filter out rows in finished branches, unless there are too few to justify the copy."""
    is_active = np.zeros(n_nodes, bool)
    is_active[active_nodes] = True
    row_mask = _look_up(is_active, assignments.nodes)
    if np.count_nonzero(row_mask) > 0.9 * len(row_mask):
        return assignments
    rows = np.flatnonzero(row_mask)
    return _RowAssignments(*(_look_up(values, rows) for values in assignments))


def _look_up(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Faster equivalent of ``table[places]`` for indices that are known to be in bounds."""
    return table.take(places, mode="wrap")
