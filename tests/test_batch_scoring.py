"""Tests for scoring large batches, where bitmaps route rows through the upper levels of each tree."""

from unittest import mock

import numpy as np
import pyarrow as pa

from fieldbench.models import trees


def make_random_tree(rng: np.random.Generator, max_depth: int) -> trees._ScoringTree:
    nodes, depths = [], [0]
    for node_idx, depth in enumerate(depths):
        left_offset = (
            len(depths) - node_idx
            if depth < max_depth and (depth < 2 or rng.random() < 0.8)
            else 0
        )
        depths += [depth + 1] * 2 * bool(left_offset)
        nodes.append(
            (
                rng.integers(4),
                rng.integers(10),
                left_offset,
                left_offset + bool(left_offset),
                depth,
                rng.random(),
            )
        )
    return trees._ScoringTree.of(*map(np.array, zip(*nodes)))


def test_bitmaps_reduce_traversal_steps_without_changing_scores():
    rng = np.random.default_rng(5)
    scoring_trees = [make_random_tree(rng, depth) for depth in (0, 3, 10)]
    values = rng.integers(10, size=(70_001, 4)) * 1.0
    expected = np.zeros(len(values))
    for tree in scoring_trees:
        node_indices = np.zeros(len(values), int)
        for _ in range(tree.depth):
            is_right = (
                values[np.arange(len(values)), tree.features[node_indices]]
                > tree.thresholds[node_indices]
            )
            node_indices = tree.children[2 * node_indices + is_right]
        expected += tree.predictions[node_indices]
    with mock.patch.object(
        trees._ScoringTree, "step", autospec=True, side_effect=trees._ScoringTree.step
    ) as mock_step:
        assert (
            trees._sum_predictions(scoring_trees, values).tolist() == expected.tolist()
        )
    assert sum(len(call.args[3]) for call in mock_step.call_args_list) <= 3 * len(
        values
    )


def test_coalesce_batches_preserves_order_and_bounds_matrix_size(monkeypatch):
    monkeypatch.setattr(trees, "_VALUES_PER_SCORING", 8)
    rows = pa.array([[n, -n] for n in range(7)], pa.list_(pa.float64()))
    matrices = list(trees._coalesce_batches([rows[:2], rows[2:2], rows[2:5], rows[5:]]))
    assert (
        list(map(len, matrices)) == [5, 2]
        and np.concatenate(matrices).tolist() == rows.to_pylist()
    )
