"""Tests that the histograms used to grow trees on large tables match naive counts and need little work per row."""

from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest

from fieldbench.models import counting
from fieldbench.models.binning import N_BINS, Binning, BinnedBlock
from fieldbench.models.counting import TreeGrower, Tree
from fieldbench.models.trees import StoppingCriteria


def make_noisy_block(
    n_rows: int, bin_counts: list[int], level_counts: tuple[int, ...] = ()
) -> tuple[Binning, BinnedBlock]:
    rng = np.random.default_rng(3)
    levels = {
        f"text_{i}": [str(n) for n in range(count)]
        for i, count in enumerate(level_counts)
    }
    binning = Binning([np.arange(size - 1) + 0.5 for size in bin_counts], levels)
    columns = [
        rng.integers(size, size=n_rows)
        for size in [*bin_counts, *(count + 1 for count in level_counts)]
    ]
    log_odds = sum(bins / max(1, bins.max()) - 0.5 for bins in columns) * 3
    labels = (rng.logistic(size=n_rows) < log_odds).astype(np.uint8)
    return binning, BinnedBlock(
        0, np.column_stack(columns).astype(binning.dtype), labels
    )


def make_grower(
    binning: Binning,
    max_features: int,
    criteria: StoppingCriteria,
    bootstrap: bool = True,
) -> TreeGrower:
    return TreeGrower(binning, [criteria], max_features, 1, bootstrap, 2.5, 7)


def roots(n_trees: int) -> list[Tree]:
    return [
        Tree(tree_no, np.zeros(1, counting._NODE_DTYPE), np.zeros(1, int))
        for tree_no in range(n_trees)
    ]


def run_grower_pass(
    grower: TreeGrower, block: BinnedBlock, trees: list[Tree]
) -> list[Tree]:
    """What a job over several blocks does, on one."""
    splits = dict(
        grower._add_and_split((key, [partial]))
        for key, partial in grower._count_block(block, trees)
    )
    return [grower._extend(tree, splits[tree.number]) for tree in trees]


def run_reference_pass(grower: TreeGrower, block: BinnedBlock, tree: Tree) -> Tree:
    """Run one training pass naively, using a dense column per feature and a list of row indices per node."""
    binning = grower.binning
    n_rows = len(block.labels)
    values = block.bins[:, binning.column_of]
    values = np.where(binning.level_of > 0, values == binning.level_of, values)
    draws = grower._chance(1, tree.number, block.number).integers(
        2**16, size=n_rows, dtype=np.uint16
    )
    weights = counting._BOOTSTRAP_COUNTS[draws] if grower.bootstrap else np.ones(n_rows)
    rows_by_node = {0: np.arange(n_rows)}
    for node_idx, node in enumerate(tree.nodes):
        if node["decrease"] > 0:
            rows = rows_by_node[node_idx]
            is_left = values[rows, node["feature"]] <= node["cut"]
            rows_by_node[node["left"]], rows_by_node[node["left"] + 1] = (
                rows[is_left],
                rows[~is_left],
            )
    features = grower._draw(*grower._next_nodes(tree))
    counts = np.zeros((*features.shape, 2, N_BINS))
    for (draw_idx, pending_idx), feature in np.ndenumerate(features):
        rows = rows_by_node[tree.waiting[pending_idx]]
        np.add.at(
            counts[draw_idx, pending_idx],
            (block.labels[rows], values[rows, feature]),
            weights[rows],
        )
    return grower._extend(tree, grower._best_splits(counts, features))


def grow_reference_tree(grower: TreeGrower, block: BinnedBlock, tree: Tree) -> Tree:
    while len(tree.waiting):
        tree = run_reference_pass(grower, block, tree)
    return tree


def assert_trees_equal(actual: Tree, expected: Tree) -> None:
    assert (
        len(expected.nodes) > 1 and actual.nodes.tobytes() == expected.nodes.tobytes()
    )


@contextmanager
def counting_look_ups():
    """Yield a list that records the number of indices passed to each ``_look_up`` call."""
    lookup_sizes = []
    original_look_up = counting._look_up

    def record_look_up(table, indices):
        lookup_sizes.append(len(indices))
        return original_look_up(table, indices)

    with mock.patch.object(counting, "_look_up", record_look_up):
        yield lookup_sizes


def test_upper_levels_of_many_trees_avoid_per_row_traversal():
    binning, block = make_noisy_block(20_003, [32, 32, 32, 32, 32, 7, 2, 1])
    grower = make_grower(binning, 3, StoppingCriteria(10, 2, None))
    trees = roots(8)
    lookup_totals = []
    for _ in range(10):
        with counting_look_ups() as lookup_sizes:
            trees = run_grower_pass(grower, block, trees)
        lookup_totals.append(sum(lookup_sizes))
    assert max(lookup_totals[1:8]) <= lookup_totals[1]
    assert_trees_equal(trees[5], grow_reference_tree(grower, block, roots(8)[5]))


@pytest.mark.parametrize("bootstrap", [True, False])
def test_many_sampled_features_avoid_one_scan_per_feature(bootstrap):
    binning, block = make_noisy_block(200_001, [2, 3, 4, 2, 1] * 6 + [32])
    grower, (root,) = make_grower(
        binning, 27, StoppingCriteria(5, 2, 7), bootstrap
    ), roots(1)
    with counting_look_ups() as lookup_sizes:
        ((_, local_tree),) = grower._finish(block, [root])
    assert sum(lookup_sizes) < 27 * 2 * len(block.labels)
    multi_pass_tree = root
    while len(multi_pass_tree.waiting):
        (multi_pass_tree,) = run_grower_pass(grower, block, [multi_pass_tree])
    expected = grow_reference_tree(grower, block, root)
    assert_trees_equal(local_tree, expected)
    assert_trees_equal(multi_pass_tree, expected)


def test_siblings_counted_in_different_passes_keep_their_rows(monkeypatch):
    monkeypatch.setattr(counting, "CELLS_PER_PASS", 3 * 9 * 2 * N_BINS)
    monkeypatch.setattr(counting, "_JOINT_NODE_COST", 0)
    binning, block = make_noisy_block(5_000, [2, 3, 4, 2, 5] * 2)
    grower, (root,) = make_grower(binning, 9, StoppingCriteria(8, 200, None)), roots(1)
    ((_, tree),) = grower._finish(block, [root])
    assert_trees_equal(tree, grow_reference_tree(grower, block, root))


def test_one_hot_features_of_same_column_share_one_scan():
    binning, block = make_noisy_block(10_000, [32, 32, 5], (3, 300))
    with counting_look_ups() as lookup_sizes:
        run_grower_pass(
            make_grower(binning, 60, StoppingCriteria(12, 2, None)), block, roots(1)
        )
    assert sum(lookup_sizes) < 20 * len(block.labels)


@pytest.mark.parametrize("n_trees", [1, 8])
@pytest.mark.parametrize("sizes", [[32, 32, 5], []], ids=["with numbers", "only texts"])
def test_deep_trees_on_one_hot_features_match_reference(sizes, n_trees):
    binning, block = make_noisy_block(3_000, sizes, (3, 0, 40, 300))
    grower, trees = make_grower(binning, 18, StoppingCriteria(14, 2, None)), roots(
        n_trees
    )
    expected = grow_reference_tree(grower, block, trees[0])
    assert_trees_equal(next(grower._finish(block, trees))[1], expected)
    while len(trees[0].waiting):
        trees = run_grower_pass(
            grower, block, [tree for tree in trees if len(tree.waiting)]
        )
    assert_trees_equal(trees[0], expected)


@pytest.mark.parametrize("level_counts", [(), (3, 40)], ids=["numbers", "with texts"])
def test_only_smaller_child_of_large_node_is_counted(level_counts):
    binning, block = make_noisy_block(60_000, [32, 32, 32, 9, 2], level_counts)
    grower, (root,) = make_grower(binning, 2, StoppingCriteria(7, 2, None)), roots(1)
    (tree,) = run_grower_pass(grower, block, [root])
    with counting_look_ups() as lookup_sizes:
        run_grower_pass(grower, block, [tree])
    assert max(lookup_sizes) < 0.35 * len(block.labels)
    assert sum(lookup_sizes) < 2 * len(block.labels)
    while len(tree.waiting):
        (tree,) = run_grower_pass(grower, block, [tree])
    assert_trees_equal(tree, grow_reference_tree(grower, block, root))


def test_histograms_from_multiple_blocks_combine_with_parent_histograms():
    binning, block = make_noisy_block(90_000, [32, 32, 32, 9, 2], (5,))
    sub_blocks = [
        BinnedBlock(n, block.bins[n::3].copy(), block.labels[n::3].copy())
        for n in (2, 0, 1)
    ]
    grower, (root,) = make_grower(
        binning, 2, StoppingCriteria(9, 2, None), bootstrap=False
    ), roots(1)
    tree = root
    while len(tree.waiting):
        keys, partials = zip(
            *(next(grower._count_block(sub_block, [tree])) for sub_block in sub_blocks)
        )
        tree = grower._extend(tree, grower._add_and_split((keys[0], partials))[1])
    assert_trees_equal(tree, grow_reference_tree(grower, block, root))


def test_trees_without_bootstrap_reuse_histograms_of_identical_nodes():
    binning, block = make_noisy_block(20_000, [32, 32, 9, 4, 2])
    grower = make_grower(binning, 5, StoppingCriteria(4, 2, None), bootstrap=False)
    lookup_totals = []
    for n_trees in (1, 5):
        with counting_look_ups() as lookup_sizes:
            fitted_trees = dict(grower._finish(block, roots(n_trees)))
        lookup_totals.append(sum(lookup_sizes))
    assert lookup_totals[1] == lookup_totals[0]
    assert_trees_equal(fitted_trees[4], grow_reference_tree(grower, block, roots(5)[4]))


def test_deep_tree_scores_rows_with_their_leaf_probabilities():
    binning, block = make_noisy_block(4_000, [32, 32, 32, 9], (6,))
    grower = make_grower(binning, 3, StoppingCriteria(30, 2, None))
    ((_, tree),) = grower._finish(block, roots(1))
    values = block.bins[:, binning.column_of]
    values, node_indices = np.where(
        binning.level_of > 0, values == binning.level_of, values
    ), np.zeros(len(values), int)
    for _ in range(30):
        nodes = tree.nodes[node_indices]
        node_indices = nodes["left"] + (
            (values[np.arange(len(nodes)), nodes["feature"]] > nodes["cut"])
            & (nodes["decrease"] > 0)
        )
    negatives, positives = tree.nodes["sizes"][node_indices].T
    assert len(tree.nodes) > 1_000
    probabilities = grower._share_sums(block.bins, [tree])[:, 0]
    assert probabilities == pytest.approx(
        2.5 * positives / (negatives + 2.5 * positives)
    )
