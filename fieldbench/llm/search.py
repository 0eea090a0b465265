"""Exact top-k maximum inner product search, using branch and bound on a ball tree per shard (Ram and Gray, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fieldbench.functions.columns import column
from fieldbench.llm.tables import checkpoint_and_release

# The cumulative number of shards searched per query grows by this factor each round.
ROUND_GROWTH_FACTOR = 8

LEAF_SIZE = 256
# Relative padding on each node's radius, so that floating-point error can never prune a valid result.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, as ``query_id, rank, vec_id, score``.

    Vectors are hash-partitioned into shards of about ``shard_rows`` and queries into blocks of about ``block_rows``.
    Each task builds one shard's ball tree and searches it for one block. A query starts at the shard its id hashes to
    and searches more shards each round, carrying forward its kth best score. Later shards prune on that score and
    return only better results, so a query emits a small multiple of ``k`` rows per round instead of ``k`` per shard.

    Scores are exact longs if both inputs hold integers, and doubles otherwise. Ties are broken by the smaller id, and
    a query with fewer than ``k`` candidates returns all of them. ``exclude_own`` excludes matches on the query's id.
    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically largest vector. Shorter vectors are zero-padded. The result is empty if either
    input is empty. Other columns are ignored.
    """
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, vectors)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, vectors = (
        checkpoint_and_release(_prepare_vectors(df, id_col, vector_col, sql_type))
        for df in (queries, vectors)
    )
    n_queries = queries.count()
    n_vectors = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1, math.ceil(n_vectors / shard_rows), min(parallelism, n_vectors // LEAF_SIZE)
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard,
            block,
            k,
            exclude_own,
            np.int64 if sql_type == "bigint" else np.float64,
        )

    shard_id = F.pmod(F.xxhash64("id"), F.lit(n_shards))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = None
    for start, stop in _iter_search_rounds(n_shards):
        n_blocks = max(1, math.ceil(n_queries * (stop - start) / n_shards / block_rows))
        block_id = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n_blocks))
        shard_tiles = F.sequence(shard_id * n_blocks, (shard_id + 1) * n_blocks - 1)
        target_shards = F.sequence(shard_id + start, shard_id + stop - 1)
        query_tiles = F.transform(
            target_shards, lambda shard: shard % n_shards * n_blocks + block_id
        )
        shards, blocks = (
            df.withColumn("tile", F.explode(tiles)).repartition(
                min(n_shards * n_blocks, 64 * parallelism), "tile"
            )
            for df, tiles in (
                (vectors, shard_tiles),
                (_with_kth_result(queries, top_k, k, sql_type), query_tiles),
            )
        )
        cogrouped = shards.groupBy("tile").cogroup(blocks.groupBy("tile"))
        candidates = cogrouped.applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {sql_type}"
        )
        candidates = (
            candidates if top_k is None else candidates.unionByName(top_k.drop("rank"))
        )
        top_k = checkpoint_and_release(
            candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= k
            )
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, sql_type: str
) -> DataFrame:
    rows = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast(f"array<{sql_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        rows.filter(F.col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _iter_search_rounds(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield each round's ``[start, stop)`` offsets from a query's initial shard, covering every shard exactly once."""
    start, stop = 0, 1
    while start < n_shards:
        yield start, min(stop, n_shards)
        start, stop = stop, stop * ROUND_GROWTH_FACTOR


def _with_kth_result(
    queries: DataFrame, top_k: DataFrame | None, k: int, sql_type: str
) -> DataFrame:
    """Add the score and id of each query's current kth result, or nulls if it has fewer than ``k`` results."""
    if top_k is None:
        return queries.withColumns(
            {
                "kth_score": F.lit(None).cast(sql_type),
                "kth_id": F.lit(None).cast("bigint"),
            }
        )
    kth_results = (
        top_k.filter(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("id", "kth_score", "kth_id")
    )
    return queries.join(kth_results.hint("merge"), "id", "left")


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own: bool, dtype: type
) -> pa.Table:
    if not (shard.num_rows and block.num_rows):
        return pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": dtype([]),
            }
        )
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    query_ids = block["id"].to_numpy()
    int64_info = np.iinfo(np.int64)
    search = BallTreeSearch(
        _to_matrix(block["vector"], n_dims, dtype),
        query_ids if exclude_own else None,
        block["kth_score"]
        .fill_null(int64_info.min if dtype is np.int64 else -math.inf)
        .to_numpy(),
        block["kth_id"].fill_null(int64_info.max).to_numpy(),
        k,
    ).run(_to_matrix(shard["vector"], n_dims, dtype), shard["id"].to_numpy())
    match_idx = np.nonzero(search.is_found)
    return pa.table(
        {
            "query_id": query_ids[match_idx[0]],
            "vec_id": search.ids[match_idx],
            "score": search.scores[match_idx],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class BallTreeNode:
    """Bounding ball of a subset of points. Large nodes split at the median along the axis between two distant pivots."""

    def __init__(self, points: np.ndarray, members: np.ndarray) -> None:
        node_points = points[members].astype(np.float64)
        self.members = members
        self.centre = node_points.mean(axis=0)
        self.halves = ()
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = (
            distances.max() * (1 + _BOUND_TOLERANCE)
            + np.linalg.norm(self.centre) * _BOUND_TOLERANCE
        )
        if len(members) > LEAF_SIZE:
            left_pivot = node_points[distances.argmax()]
            right_pivot = node_points[
                np.linalg.norm(node_points - left_pivot, axis=1).argmax()
            ]
            sorted_members = members[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ]
            self.halves = tuple(
                BallTreeNode(points, half) for half in np.array_split(sorted_members, 2)
            )


class BallTreeSearch:
    """Batched ball tree search for a block of queries, where each query keeps its own traversal order.

    ``scores`` and ``ids`` hold each query's current top ``k``, best first. They are initialised with ``k`` copies of
    the previous kth result; ``is_found`` distinguishes matches in this shard from those placeholders.
    """

    def __init__(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._own_ids = excluded_ids
        self._lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.ids = np.repeat(kth_ids[:, None], k, axis=1)
        self.is_found = np.zeros(self.ids.shape, bool)
        self.n_products = 0

    def run(self, points: np.ndarray, point_ids: np.ndarray) -> BallTreeSearch:
        def visit(node: BallTreeNode, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[~(bounds < self.scores[active, -1])]
            if len(active) and not node.halves:
                self._offer(active, points[node.members], point_ids[node.members])
            elif len(active):
                left, right = node.halves
                left_bounds = self._upper_bounds(left, active)
                right_bounds = self._upper_bounds(right, active)
                left_first = left_bounds >= right_bounds
                visit(left, active[left_first], left_bounds[left_first])
                visit(right, active, right_bounds)
                visit(left, active[~left_first], left_bounds[~left_first])

        root = BallTreeNode(points, np.argsort(point_ids))
        all_queries = np.arange(len(self._queries))
        visit(root, all_queries, self._upper_bounds(root, all_queries))
        return self

    def _upper_bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self._queries[active] @ node.centre + self._lengths[active] * node.radius

    def _offer(
        self, active: np.ndarray, points: np.ndarray, point_ids: np.ndarray
    ) -> None:
        """Merge a leaf's points into the top-k results of the active queries."""
        products = inner_products(self._queries[active], points)
        self.n_products += products.size
        kth_scores = self.scores[active, -1:]
        kth_ids = self.ids[active, -1:]
        is_better = (products > kth_scores) | (products == kth_scores) & (
            point_ids < kth_ids
        )
        if self._own_ids is not None:
            is_better &= point_ids != self._own_ids[active, None]
        rows, columns = np.nonzero(is_better)
        improved = np.unique(active[rows])
        k = self.ids.shape[1]

        query_idx = np.concatenate([np.repeat(improved, k), active[rows]])
        scores = np.concatenate(
            [self.scores[improved].ravel(), products[rows, columns]]
        )
        ids = np.concatenate([self.ids[improved].ravel(), point_ids[columns]])
        is_found = np.concatenate(
            [self.is_found[improved].ravel(), np.ones(len(rows), bool)]
        )
        ascending_order = np.lexsort((~ids, scores, query_idx))
        top_k_idx = ascending_order[
            np.searchsorted(query_idx[ascending_order], improved, "right")[:, None]
            - 1
            - np.arange(k)
        ]
        self.scores[improved], self.ids[improved], self.is_found[improved] = (
            scores[top_k_idx],
            ids[top_k_idx],
            is_found[top_k_idx],
        )


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute all query-point inner products. Integer results are exact and saturate at the int64 limits."""
    left = queries.astype(np.float64, copy=False)
    right = points.astype(np.float64, copy=False)
    if queries.dtype.kind == "f":
        return left @ right.T
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ points.astype(object).T,
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)
