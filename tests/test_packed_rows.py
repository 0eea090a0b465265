"""Tests for trees on a few numeric columns, where the bin indices are packed into each row."""

import numpy as np
import pytest

from fieldbench.models import counting, packed_rows
from fieldbench.models.binning import N_BINS
from fieldbench.models.counting import TreeGrower
from fieldbench.models.trees import StoppingCriteria
from tests.test_counting import (
    assert_trees_equal,
    counting_look_ups,
    make_noisy_block,
    grow_reference_tree,
    roots,
)


@pytest.mark.parametrize(
    "rules",
    [
        [StoppingCriteria(30, 50, None), StoppingCriteria(6, 2, None)],
        [StoppingCriteria(9, 2, 20)],
    ],
    ids=str,
)
@pytest.mark.parametrize("nodes_per_pass", [3, 10_000])
def test_packed_rows_match_reference_tree_without_per_level_lookups(
    monkeypatch, rules, nodes_per_pass
):
    monkeypatch.setattr(counting, "CELLS_PER_PASS", nodes_per_pass * 4 * 2 * N_BINS)
    binning, block = make_noisy_block(
        30_000, [1, 2, 7, *[32] * (packed_rows.MAX_COLUMNS - 3)]
    )
    grower, (root,) = TreeGrower(binning, rules, 4, 20, True, 2.5, 7), roots(1)
    with counting_look_ups() as lookup_sizes:
        ((_, tree),) = grower._finish(block, [root])
    assert sum(lookup_sizes) <= len(block.labels)
    assert_trees_equal(tree, grow_reference_tree(grower, block, root))


@pytest.mark.parametrize("min_leaf", [1, 10**6], ids=["deep", "only a root"])
def test_find_leaves_matches_reference_traversal(min_leaf):
    binning, block = make_noisy_block(40_000, [32] * packed_rows.MAX_COLUMNS)
    ((_, tree),) = TreeGrower(
        binning, [StoppingCriteria(30, 2, None)], 3, min_leaf, True, 1.0, 7
    )._finish(block, roots(1))
    node_indices = np.zeros(len(block.bins), int)
    for _ in range(30):
        nodes = tree.nodes[node_indices]
        node_indices = nodes["left"] + (
            (block.bins[np.arange(len(nodes)), nodes["feature"]] > nodes["cut"])
            & (nodes["decrease"] > 0)
        )
    assert (
        packed_rows.find_leaves(packed_rows.pack_bins(block.bins), tree.nodes).tolist()
        == node_indices.tolist()
    )
