import numpy as np
import pytest

from fieldbench.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    sequence_costs,
)
from tests.support import assert_rows_equal, collect_tuples

COSTS = {4: 5, 8: 9, 16: 20}


def test_assigns_items_to_best_fit_bin_across_capacities():
    assert best_fit_decreasing([13, 6, 5, 3, 3, 2], COSTS) == (
        [0, 1, 2, 2, 0, 1],
        [0, 0, 0, 5, 13, 6],
        [16, 8, 8],
    )


def test_opens_cheapest_bin_then_shrinks_to_fit():
    assert best_fit_decreasing([3, 3, 3], COSTS) == ([0, 0, 1], [0, 3, 0], [8, 4])
    assert best_fit_decreasing([3, 3, 3], {4: 4, 16: 32}) == (
        [0, 1, 2],
        [0, 0, 0],
        [4, 4, 4],
    )
    assert best_fit_decreasing([6, 6, 6], {6: 9, 10: 10})[2] == [6, 6, 6]


@pytest.mark.parametrize("seed", range(10))
def test_best_fit_matches_linear_scan(seed):
    sizes = sorted(
        np.random.default_rng(seed).integers(1, 17, 80).tolist(), reverse=True
    )
    capacities, loads, last_used, bins, offsets = [], [], [], [], []
    for item, size in enumerate(sizes):
        candidates = [
            (capacity - load, -last_used[n], n)
            for n, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        *_, best_bin = min(
            (entry for entry in candidates if entry[0] >= size), default=[len(loads)]
        )
        if best_bin == len(loads):
            cost_per_token = {
                capacity: cost / min(capacity, sum(sizes[item:]))
                for capacity, cost in COSTS.items()
                if capacity >= size
            }
            capacities.append(min(cost_per_token, key=cost_per_token.get))
            loads, last_used = [*loads, 0], [*last_used, 0]
        bins.append(best_bin)
        offsets.append(loads[best_bin])
        loads[best_bin], last_used[best_bin] = loads[best_bin] + size, item
    final_capacities = [
        min((capacity for capacity in COSTS if capacity >= load), key=COSTS.get)
        for load in loads
    ]
    assert best_fit_decreasing(sizes, COSTS) == (bins, offsets, final_capacities)


def test_packs_every_token_once_with_low_padding(spark, like_a_cluster):
    lengths = np.random.default_rng(0).lognormal(6, 1.2, 3000).astype(int) + 1
    docs_df = spark.createDataFrame(
        enumerate(lengths.tolist()), "doc_id bigint, n_tokens bigint"
    )
    costs = sequence_costs([512, 2048, 4096])
    packed_df = pack_documents(docs_df, costs, shard_pieces=700)
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), costs, shard_pieces=700),
        collect_tuples(packed_df),
    )
    chunks = packed_df.toPandas()
    for doc_id, group in chunks.sort_values("token_start").groupby("doc_id"):
        assert group.token_start.tolist() == list(range(0, lengths[doc_id], 4096))
        assert group.n_tokens.sum() == lengths[doc_id]
    for _, group in chunks.sort_values("sequence_offset").groupby("sequence_id"):
        assert (group.sequence_offset == group.n_tokens.cumsum() - group.n_tokens).all()
        assert set(group.sequence_tokens) == {group.n_tokens.sum()}
        assert set(group.sequence_length) == {
            min(size for size in costs if size >= group.n_tokens.sum())
        }
    assert chunks.doc_id.nunique() == 3000
    assert (
        lengths.sum()
        > 0.98 * chunks.drop_duplicates("sequence_id").sequence_length.sum()
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [(1, None), (2, 0), (3, -1), (None, 3), (4, 5), (4, 5)]
    docs_df = spark.createDataFrame(
        [(*row, 7, 7) for row in rows],
        "doc_id int, n_tokens int, length int, sequence_id int",
    )
    unassigned_rows = [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    assert_rows_equal(
        pack_documents(docs_df, COSTS),
        [(4, 0, 5, 0, 0, 8, 8), (None, 0, 3, 0, 5, 8, 8), *unassigned_rows],
    )
    assert pack_documents(docs_df.limit(0), COSTS).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(docs_df, {})


def test_assembles_token_ids_into_sequences(spark):
    tokens_df = spark.createDataFrame(
        [(1, list(range(19))), (2, [7] * 5), (3, [])],
        "doc_id bigint, token_ids array<int>",
    )
    placements_df = pack_documents(
        tokens_df.selectExpr("doc_id", "size(token_ids) AS n_tokens"), COSTS
    )
    expected = [
        (0, 16, list(range(16)), [1], [0]),
        (1, 8, [7] * 5 + [16, 17, 18], [2, 1], [0, 5]),
    ]
    assert_rows_equal(assemble_sequences(placements_df, tokens_df), expected)
