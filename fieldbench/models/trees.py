"""Read, prune and save the nodes of MLlib tree ensembles as DataFrames. Pruning runs on the executors.

MLlib saves an ensemble as a folder containing ``metadata``, ``treesMetadata`` and ``data``, which has one Parquet row
per node. Node IDs start at 0 in each tree, with parents before children. Leaves use -1 for their children and feature.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbench.runtime import create_small_table
from fieldbench.sources.files import Folder, escape_glob_path

_VALUES_PER_SCORING = 2**21
_BITMAP_BYTES = 2**25
_SLICE = 2**14
# Bitmap traversal covers at most this many levels, and only those where the batch has this many rows per node.
_BITMAP_LEVELS, _ROWS_PER_BITMAP_NODE = 8, 1_000
_SPLIT_TYPE = "struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
# MLlib's two columns, followed by the columns added by pruning, which MLlib ignores.
_SAVED_NODES_SCHEMA = f"""
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: {_SPLIT_TYPE}>,
    tree_no int, parent_id int, is_left boolean, depth int"""
_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
# Schema of nodes before saving. Leaves use -1 for their children and feature, and null for decrease and threshold.
FLAT_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("tree_no", "id", "parent_id"), pa.int32()),
        **{"is_left": pa.bool_(), "depth": pa.int32(), "n_rows": pa.int64()},
        **dict.fromkeys(("weight", "label_sum", "decrease"), pa.float64()),
        **dict.fromkeys(("left", "right", "feature"), pa.int32()),
        "threshold": pa.float64(),
    }
)


class StoppingCriteria(NamedTuple):
    """Limits on tree growth. If ``max_leaves`` is set, splits are selected in best-first order."""

    max_depth: int
    min_split: int
    max_leaves: int | None


def read_nodes(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the nodes of saved regression tree ensembles, flattening ``nodeData`` into columns.

    Adds the total ``weight`` of each node's rows, their weighted ``label_sum``, and the ``decrease`` in weighted
    squared error from its split. Values at or below ``threshold`` (0.5 for a binary feature) go to ``leftChild``
    unless ``is_flipped`` is true. ``tree_no``, ``parent_id``, ``is_left`` and ``depth`` are only set for pruned trees.
    """
    raw_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
        *[f"{escape_glob_path(folder)}/data" for folder in folders]
    )
    weight = F.col("impurityStats")[0]
    label_sum = F.col("impurityStats")[1]
    is_binary = F.col("split.numCategories") > 0
    split_value = F.get("split.leftCategoriesOrThreshold", 0)
    derived_cols = {
        "weight": weight,
        "label_sum": label_sum,
        "decrease": F.when(F.col("leftChild") >= 0, F.col("gain") * weight).otherwise(
            0.0
        ),
        "threshold": F.when(is_binary, 0.5).otherwise(split_value),
        "is_flipped": is_binary & (split_value == 1),
    }
    return raw_df.select("*", "nodeData.*").drop("nodeData").withColumns(derived_cols)


def save_pruned(
    spark: SparkSession,
    source: str,
    target: str,
    rule: StoppingCriteria,
    first_tree: int,
) -> None:
    """Prune the ensemble in ``source`` and save it in MLlib format. ``tree_no`` starts at ``first_tree``."""
    nodes = read_nodes(spark, [source])
    pruned_df = _run_in_single_task(
        nodes, lambda tree_index: tree_index.pruned(rule), nodes.schema
    )
    is_internal = F.col("leftChild") >= 0
    leaf_split = F.struct(F.lit(-1), F.array(), F.lit(-1)).cast(_SPLIT_TYPE)
    node_data = F.struct(
        "id",
        F.coalesce(F.try_divide("label_sum", "weight"), F.lit(0.5)).alias("prediction"),
        *("impurity", "impurityStats", "rawCount"),
        F.when(is_internal, F.col("gain")).otherwise(-1.0).alias("gain"),
        *("leftChild", "rightChild"),
        F.when(is_internal, F.col("split")).otherwise(leaf_split).alias("split"),
    )
    position_cols = (
        (F.col("treeID") + first_tree).alias("tree_no"),
        "parent_id",
        "is_left",
        "depth",
    )
    pruned_df.select(
        "treeID", node_data.alias("nodeData"), *position_cols
    ).write.parquet(f"{target}/data")
    for name in ("metadata", "treesMetadata"):
        Folder(spark, source).copy(name, Folder(spark, target))


def save_nodes(
    nodes: DataFrame, target: str, first_tree: int, n_trees: int, n_features: int
) -> None:
    """Save ``FLAT_NODE_SCHEMA`` rows of consecutive trees for a 0/1 label, in the same layout as ``save_pruned``."""
    spark = nodes.sparkSession
    positive_rate = F.col("label_sum") / F.col("weight")
    node_data = F.struct(
        "id",
        positive_rate.alias("prediction"),
        (positive_rate * (1 - positive_rate)).alias("impurity"),
        F.array("weight", "label_sum", "label_sum").alias("impurityStats"),
        F.col("n_rows").alias("rawCount"),
        F.coalesce(F.col("decrease") / F.col("weight"), F.lit(-1.0)).alias("gain"),
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        F.struct("feature", F.array_compact(F.array("threshold")), F.lit(-1))
        .cast(_SPLIT_TYPE)
        .alias("split"),
    )
    tree_id = (F.col("tree_no") - first_tree).alias("treeID")
    position_cols = ("tree_no", "parent_id", "is_left", "depth")
    nodes.select(tree_id, node_data.alias("nodeData"), *position_cols).write.parquet(
        f"{target}/data"
    )

    def build_metadata(model_class: str, **params: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{model_class}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        model_fields = {
            "uid": model_class,
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        return json.dumps(header | model_fields | {"numFeatures": n_features, **params})

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    trees_df = create_small_table(
        spark, [(n, tree_metadata, 1.0) for n in range(n_trees)], _SAVED_TREES_SCHEMA
    )
    trees_df.coalesce(1).write.parquet(f"{target}/treesMetadata")
    forest_df = create_small_table(
        spark,
        [(build_metadata("RandomForestRegressionModel", numTrees=n_trees),)],
        "value string",
    )
    forest_df.coalesce(1).write.text(f"{target}/metadata")


def sum_tree_predictions(
    spark: SparkSession,
    folders: Sequence[str],
    features: Column,
    as_rows: Callable[[pa.Array], pa.Array] | None = None,
) -> Column:
    """Sum the predictions of saved, pruned trees for a feature array column. The tree nodes are broadcast.

    Each batch is scored one tree at a time, so that the tree stays in the CPU cache. If given, ``as_rows`` converts
    each batch of ``features`` into feature arrays.
    """
    is_internal = F.col("leftChild") >= 0
    node_id = F.col("id")
    left_offset, right_offset = (
        F.when(is_internal, F.col(name) - node_id).otherwise(0)
        for name in ("leftChild", "rightChild")
    )
    scoring_cols = {
        "feature": F.greatest("split.featureIndex", F.lit(0)),
        "threshold": F.coalesce("threshold", F.lit(0.0)),
        "to_low": F.when(F.col("is_flipped"), right_offset).otherwise(left_offset),
        "to_high": F.when(F.col("is_flipped"), left_offset).otherwise(right_offset),
    }
    names = [*scoring_cols, "depth", "prediction"]
    nodes = (
        read_nodes(spark, folders)
        .withColumns(scoring_cols)
        .select("tree_no", "id", *names)
        .toArrow()
    )
    nodes = nodes.sort_by([("tree_no", "ascending"), ("id", "ascending")])
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    broadcast_trees = spark.sparkContext.broadcast(
        list(zip(*[np.split(nodes[name].to_numpy(), roots[1:]) for name in names]))
    )

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [_ScoringTree.of(*tree_arrays) for tree_arrays in broadcast_trees.value]
        for values in _coalesce_batches(map(as_rows, batches) if as_rows else batches):
            yield pa.array(_sum_predictions(trees, values))

    return score_batches(features)


class _ScoringTree(NamedTuple):
    """Array-based tree for scoring. ``children`` has two entries per node, low side first; leaves point to themselves."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    depth: int
    predictions: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> _ScoringTree:
        feature, threshold, low_offset, high_offset, depth, prediction = columns
        children = (
            np.column_stack([low_offset, high_offset]) + np.arange(len(depth))[:, None]
        ).ravel()
        return cls(
            feature.astype(int), threshold, children, int(depth.max()), prediction
        )

    def upper_places(
        self,
        get_split_bitmap: Callable[[int, float], np.ndarray],
        n_rows: int,
        n_levels: int,
    ) -> np.ndarray:
        """Return the node each row reaches after ``n_levels`` levels, tracking each node's rows as a bitmap.

        ``get_split_bitmap`` returns the bitmap of rows whose feature value exceeds a threshold.
        """
        all_rows = np.full((n_rows + 7) // 8, 255, np.uint8)
        branch_bits = np.zeros((n_levels, len(all_rows)), np.uint8)
        node_by_path = np.zeros(2**n_levels, int)
        stack = [(0, 0, 0, all_rows)]
        level_bitmaps = list(branch_bits)
        while stack:
            node, level, path, rows = stack.pop()
            if level == n_levels or (low_child := self.children.item(2 * node)) == node:
                node_by_path[path << (n_levels - level)] = node
                continue
            high_rows = rows & get_split_bitmap(
                self.features.item(node), self.thresholds.item(node)
            )
            level_bitmaps[level] |= high_rows
            rows ^= high_rows
            stack.append((low_child, level + 1, 2 * path, rows))
            stack.append(
                (self.children.item(2 * node + 1), level + 1, 2 * path + 1, high_rows)
            )
        paths = np.zeros(n_rows, np.uint8)
        for bitmap in branch_bits:
            paths += paths
            paths += np.unpackbits(bitmap, count=n_rows)
        return node_by_path.take(paths, mode="wrap")

    def step(
        self, values: np.ndarray, starts: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Advance each row one level from its node in ``places``. ``starts`` are row offsets into the flat ``values``."""
        feature_values = values.take(
            starts + self.features.take(places, mode="wrap"), mode="wrap"
        )
        return self.children.take(
            places
            + places
            + (feature_values > self.thresholds.take(places, mode="wrap")),
            mode="wrap",
        )


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    """Buffer batches of equal-length arrays, yielding a matrix at ``_VALUES_PER_SCORING`` values and at the end."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch.flatten().to_numpy().reshape(len(batch), -1))
        if sum(matrix.size for matrix in buffer) >= _VALUES_PER_SCORING:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _sum_predictions(trees: Sequence[_ScoringTree], values: np.ndarray) -> np.ndarray:
    """Sum the tree predictions per row. Upper levels use bitmaps cached per feature and threshold across trees."""
    (n_rows, n_features), columns, sums = (
        values.shape,
        np.ascontiguousarray(values.T),
        np.zeros(len(values)),
    )
    n_levels = min(_BITMAP_LEVELS, (n_rows // _ROWS_PER_BITMAP_NODE).bit_length())

    @lru_cache(8 * _BITMAP_BYTES // n_rows)
    def get_split_bitmap(feature: int, threshold: float) -> np.ndarray:
        return np.packbits(columns[feature] > threshold)

    row_offsets = np.arange(_SLICE) * n_features
    for tree in trees:
        upper_node_ids = tree.upper_places(
            get_split_bitmap, n_rows, min(n_levels, tree.depth)
        )
        for start in range(0, n_rows, _SLICE):
            node_ids = upper_node_ids[start : start + _SLICE]
            chunk = values[start : start + _SLICE].ravel()
            for _ in range(tree.depth - n_levels):
                node_ids = tree.step(chunk, row_offsets[: len(node_ids)], node_ids)
            sums[start : start + _SLICE] += tree.predictions.take(node_ids, mode="wrap")
    return sums


def select_best_first_splits(
    is_splittable: np.ndarray,
    roots: Iterable[int],
    children: np.ndarray,
    decreases: np.ndarray,
    n_splits: int,
) -> np.ndarray:
    """Return a mask of up to ``n_splits`` nodes per tree, always splitting the candidate with the largest decrease."""
    is_split = np.zeros(len(is_splittable), bool)
    for root in roots:
        candidates = [(-decreases[root], root)] if is_splittable[root] else []
        for _ in range(n_splits):
            if not candidates:
                break
            _, best = heapq.heappop(candidates)
            is_split[best] = True
            for child in children[best][is_splittable[children[best]]]:
                heapq.heappush(candidates, (-decreases[child], child))
    return is_split


def needs_deeper_trees(
    spark: SparkSession, folder: str, rules: Sequence[StoppingCriteria], depth: int
) -> bool:
    """Return whether any rule might split a node it retains at ``depth``, the depth limit of the saved trees."""
    deeper_rules = [rule for rule in rules if rule.max_depth > depth]

    def check_rules(tree_index: _TreeIndex) -> pa.Table:
        return pa.table(
            {
                "is_needed": [
                    any(tree_index.might_split(rule, depth) for rule in deeper_rules)
                ]
            }
        )

    return (
        bool(deeper_rules)
        and _run_in_single_task(
            read_nodes(spark, [folder]), check_rules, "is_needed boolean"
        ).collect()[0][0]
    )


def _run_in_single_task(
    nodes: DataFrame, func: Callable[[_TreeIndex], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the nodes of one fitted model. The node count is bounded, so a single task is enough."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(_TreeIndex(pa.Table.from_batches(batches))).to_batches()

    return nodes.coalesce(1).mapInArrow(process_partition, schema)


class _TreeIndex:
    """Sorted ``read_nodes`` rows, with the row indices of each node's root, parent and children."""

    def __init__(self, nodes: pa.Table) -> None:
        self._nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        self._roots = np.arange(len(nodes)) - self._column("id")
        self._is_inner = self._column("leftChild") >= 0
        self._children = self._roots[:, None] + np.column_stack(
            [self._column("leftChild"), self._column("rightChild")]
        )
        self._parents = np.full(len(nodes), -1)
        self._depths = np.zeros(len(nodes), np.int32)
        frontier = np.unique(self._roots)
        while len(frontier := frontier[self._is_inner[frontier]]):
            self._parents[self._children[frontier]] = frontier[:, None]
            self._depths[self._children[frontier]] = self._depths[frontier, None] + 1
            frontier = self._children[frontier].ravel()

    def pruned(self, rule: StoppingCriteria) -> pa.Table:
        """Return the nodes retained by ``rule``, renumbered and with ``parent_id``, ``is_left`` and ``depth`` set."""
        is_retained, is_split = self._decide(rule)
        n_retained = np.cumsum(is_retained)
        is_root = self._parents < 0
        new_ids = n_retained - n_retained[self._roots]
        is_first_child = self._children[self._parents, 0] == np.arange(len(is_retained))
        updated_cols = {
            "id": new_ids,
            "leftChild": np.where(is_split, new_ids[self._children[:, 0]], -1),
            "rightChild": np.where(is_split, new_ids[self._children[:, 1]], -1),
            "parent_id": pa.array(new_ids[self._parents], mask=is_root),
            "is_left": pa.array(
                is_first_child != self._column("is_flipped")[self._parents],
                mask=is_root,
            ),
            "depth": self._depths,
        }
        columns = {
            name: updated_cols.get(name, self._nodes[name])
            for name in self._nodes.column_names
        }
        return pa.table(columns).cast(self._nodes.schema).filter(is_retained)

    def might_split(self, rule: StoppingCriteria, depth: int) -> bool:
        is_splittable = (self._column("impurity") > 0) & (
            self._column("rawCount") >= rule.min_split
        )
        return bool(
            self._decide(rule)[0][is_splittable & (self._depths == depth)].any()
        )

    def _decide(self, rule: StoppingCriteria) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the nodes that ``rule`` retains and the nodes that it splits."""
        is_split = (
            self._is_inner
            & (self._column("rawCount") >= rule.min_split)
            & (self._depths < rule.max_depth)
        )
        if rule.max_leaves:
            roots = np.flatnonzero(self._parents < 0)
            is_split = select_best_first_splits(
                is_split,
                roots,
                self._children,
                self._column("decrease"),
                rule.max_leaves - 1,
            )
        return (self._parents < 0) | is_split[self._parents], is_split

    def _column(self, name: str) -> np.ndarray:
        return self._nodes[name].to_numpy()
