"""Random forests for binary labels, trained in batches of trees, saved to files and scored on the executors.

Forests use MLlib regression trees. For a 0/1 label, variance is half the Gini impurity, so they choose the same splits
as classification trees. MLlib's classification trees, however, merge leaves with the same majority class and so lose
the class probabilities. MLlib has no maximum leaf count or minimum split size, so both are enforced by post-pruning.

MLlib keeps all trees of a fit on the driver, so each fit is kept small, then saved and released immediately. The
executors then read the saved nodes as a table to prune and explain the trees.

MLlib also stores one value per row and tree, and one per row and one-hot indicator, which is too expensive for large
tables. Those use histogram-based training with the same split rules (see ``counting``) and the same storage format.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.vectors import total
from fieldbench.models import trees
from fieldbench.models.counting import TreeGrower
from fieldbench.models.features import FEATURES, LABEL, FeatureSpace, TrainingSet
from fieldbench.runtime import (
    run_in_parallel,
    new_run_dir,
    generate_run_name,
    create_small_table,
    ensure_min_partitions,
    checkpoint_columnar,
)
from fieldbench.sources.files import Folder, escape_glob_path

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# Node budget that determines the number of trees per fit. Every fit has at least one tree.
NODES_PER_FIT = 250_000
# Minimum row count for histogram-based training. Its nodes use less memory, so each fit has a larger node budget.
COUNTED_FROM_ROWS = 20_000
NODES_PER_HISTOGRAM_FIT = 4_000_000
# Maximum nodes broadcast per scoring pass, unless a single fit has more. Larger forests take several passes.
NODES_PER_PASS = 1_000_000
# MLlib routes each row through all trees in turn, which is slow once the nodes no longer fit in the CPU cache.
# Such passes use batch scoring instead, unless there are too many features to convert the rows to dense arrays.
NODES_IN_CACHE, _MAX_DENSE_FEATURES = 200_000, 500
# The whole fit is retrained if any of its trees needs more depth, so cap the tree count of fits that may be retried.
TREES_PER_UNCERTAIN_FIT = 48
# Routing a row to its node takes MLlib about as long as aggregating that row for this many features.
_ROUTING_COST = 20
_FITS_SIDE_BY_SIDE = 8
_MIN_TREES_PER_FIT = 4
_LEVELS_PER_RETRY = 4
# Every training pass re-reads and re-indexes all blocks, so use fewer, larger fits when there are multiple blocks.
_BLOCK_FIT_CONCURRENCY = 2
_STABLE_ROWS_PER_LEAF = 1_000
_MANIFEST = "forest.json"
NODE_SCHEMA = """
    tree_no int, node_id bigint, parent_id bigint, is_left boolean, depth int, feature string, threshold double,
    negatives bigint, positives bigint, impurity double"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Row limits include bootstrap duplicates; None means only ``MAX_DEPTH`` applies.

    ``max_features`` is 'sqrt' (or 'auto'), 'all' or a fraction such as '0.4'. With ``max_leaves``, a tree keeps
    the splits that best-first growth would choose. ``positive_weight`` is the weight of class 1 relative to class 0.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    max_leaves: int | None = None
    max_features: str = "sqrt"
    bootstrap: bool = True
    positive_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        limits = (
            self.n_trees,
            self.max_depth,
            self.min_leaf,
            self.min_split,
            self.max_leaves,
            self.positive_weight,
        )
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(f"Sizes, limits and weights must be positive: {self}")

    @property
    def stop_rule(self) -> trees.StoppingCriteria:
        max_depth = min(
            MAX_DEPTH, self.max_depth or MAX_DEPTH, (self.max_leaves or math.inf) - 1
        )
        return trees.StoppingCriteria(max_depth, self.min_split, self.max_leaves)

    def likely_depth(self, n_rows: int) -> int:
        """Estimate the initial training depth. This is only an optimisation: ``grow`` retries deeper if needed.

        A tree limited by ``max_leaves`` rarely exceeds twice the depth of a balanced tree. With many rows per leaf and
        many candidate features, few splits are chosen by chance, so the tree stays even closer to balanced.
        """
        if not self.max_leaves:
            return self.stop_rule.max_depth
        balanced_depth = self.max_leaves.bit_length()
        is_stable = (
            n_rows >= _STABLE_ROWS_PER_LEAF * self.max_leaves
            and self.growth().max_features != "sqrt"
        )
        return min(
            self.stop_rule.max_depth,
            balanced_depth + (_LEVELS_PER_RETRY if is_stable else balanced_depth + 1),
        )

    def features_per_split(self, n_features: int) -> int:
        if self.max_features in ("sqrt", "auto"):
            return math.isqrt(n_features)
        fraction = 1.0 if self.max_features == "all" else float(self.max_features)
        return max(1, int(fraction * n_features))

    def growth(self) -> ForestSettings:
        """Return a copy with the tree count and stopping criteria reset. Forests with equal copies can share a fit."""
        max_features = "sqrt" if self.max_features == "auto" else self.max_features
        return replace(
            self,
            n_trees=1,
            max_depth=None,
            min_split=2,
            max_leaves=None,
            max_features=max_features,
        )


class FitPlan(NamedTuple):
    """A range of trees trained together for all ``wanted`` settings, which must have the same ``growth``."""

    first_tree: int
    n_trees: int
    wanted: tuple[ForestSettings, ...]

    def likely_depth(self, n_rows: int) -> int:
        return max(settings.likely_depth(n_rows) for settings in self.wanted)

    def cost(self, n_rows: int, n_features: int) -> int:
        """Return a rough estimate of relative training time, for comparing fits."""
        cost_per_visit = _ROUTING_COST + self.wanted[0].features_per_split(n_features)
        return self.n_trees * self.likely_depth(n_rows) * n_rows * cost_per_visit

    @property
    def tree_numbers(self) -> range:
        return range(self.first_tree, self.first_tree + self.n_trees)

    def grower(self, training: TrainingSet) -> TreeGrower:
        shared = self.wanted[0]
        stop_rules = [settings.stop_rule for settings in self.wanted]
        n_split_features = shared.features_per_split(len(training.space.names))
        return TreeGrower(
            training.binning,
            stop_rules,
            n_split_features,
            shared.min_leaf,
            shared.bootstrap,
            shared.positive_weight,
            shared.seed,
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest stored in ``folder``. A forest trained on empty data has no ``parts`` and predicts no rows.

    ``parts`` maps each subfolder (an MLlib model with one fit's pruned trees) to an upper bound on its node count.
    """

    spark: SparkSession
    folder: str
    settings: ForestSettings
    space: FeatureSpace
    ids: Sequence[str]
    parts: dict[str, int]
    class_sizes: Sequence[int] = ()

    @classmethod
    def is_saved(cls, spark: SparkSession, folder: str) -> bool:
        return Folder(spark, folder).exists(_MANIFEST)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        """Load a forest saved by ``fit_forest`` in this or an earlier session."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"{folder} holds no finished forest.")
        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST))
        settings = ForestSettings(**manifest["settings"])
        space = FeatureSpace(**manifest["space"])
        return cls(
            spark,
            folder,
            settings,
            space,
            manifest["ids"],
            manifest["parts"],
            manifest.get("class_sizes", ()),
        )

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score a batch or streaming DataFrame.

        Returns the id and ``keep`` columns plus ``probability``, the weighted fraction of class 1 averaged over trees.
        """
        keep_cols = [*self.ids, *keep]
        if not self.parts:
            return df.select(
                *map(column, keep_cols), F.lit(None).cast("double").alias("probability")
            ).limit(0)
        space = self.space
        is_dense = len(self.space.names) <= _MAX_DENSE_FEATURES
        # Forests trained on large tables tend to score large tables, where vector assembly costs more than inference.
        if (
            skip_vectors := is_dense
            and uses_histogram_training(self.class_sizes)
            and not space.levels
        ):
            scored_df = ensure_min_partitions(df).select(
                *map(column, keep_cols), F.struct(*space.doubles()).alias(FEATURES)
            )
        else:
            scored_df = space.vectorise(ensure_min_partitions(df), keep_cols)
        scored_df = scored_df.withColumn("_total", F.lit(0.0))
        for pass_index, (folders, n_nodes) in enumerate(self._passes()):
            scored_df = (
                ensure_min_partitions(checkpoint_columnar(scored_df))
                if pass_index and not scored_df.isStreaming
                else scored_df
            )
            if skip_vectors:
                probability_sum = trees.sum_tree_predictions(
                    self.spark, folders, F.col(FEATURES), space.as_rows
                )
                scored_df = scored_df.withColumn("_sums", F.array(probability_sum))
            elif n_nodes > NODES_IN_CACHE and is_dense:
                probability_sum = trees.sum_tree_predictions(
                    self.spark, folders, vector_to_array(F.col(FEATURES))
                )
                scored_df = scored_df.withColumn("_sums", F.array(probability_sum))
            else:
                scored_df = with_probability_sums(scored_df, folders, "_sums")
            scored_df = scored_df.withColumn(
                "_total", F.col("_total") + total(F.col("_sums"))
            ).drop("_sums")
        return scored_df.select(
            *map(column, keep_cols),
            (F.col("_total") / self.settings.n_trees).alias("probability"),
        )

    def nodes(self) -> DataFrame:
        """Return one row per node, matching ``NODE_SCHEMA``. Values <= the threshold go left; the root has id 0."""
        if not self.parts:
            return create_small_table(self.spark, [], NODE_SCHEMA)
        features = [
            (position, name, self.space.cuts.get(name))
            for position, name in enumerate(self.space.names)
        ]
        features = create_small_table(
            self.spark, features, "position int, feature string, cut double"
        )
        nodes_df = self._saved_nodes().join(
            features, F.col("split.featureIndex") == F.col("position"), "left"
        )
        positive_rate = F.coalesce(F.try_divide("label_sum", "weight"), F.lit(0.0))
        return nodes_df.select(
            "tree_no",
            F.col("id").cast("bigint").alias("node_id"),
            F.col("parent_id").cast("bigint"),
            *("is_left", "depth", "feature"),
            F.coalesce("cut", "threshold").alias("threshold"),
            F.round(F.col("weight") - F.col("label_sum"))
            .cast("bigint")
            .alias("negatives"),
            F.round(F.col("label_sum") / self.settings.positive_weight)
            .cast("bigint")
            .alias("positives"),
            (2 * positive_rate * (1 - positive_rate)).alias("impurity"),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total Gini impurity decrease, or all zeros if no tree splits."""
        decreases = {}
        if self.parts:
            decreases = dict(
                self._saved_nodes()
                .groupBy("split.featureIndex")
                .sum("decrease")
                .collect()
            )
        total_decrease = sum(decreases.values()) or 1.0
        return {
            name: decreases.get(position, 0.0) / total_decrease
            for position, name in enumerate(self.space.names)
        }

    def _saved_nodes(self) -> DataFrame:
        return trees.read_nodes(
            self.spark, [f"{self.folder}/{name}" for name in self.parts]
        )

    def _passes(self) -> Iterator[tuple[list[str], int]]:
        folders, remaining_capacity = [], NODES_PER_PASS
        for name, n_nodes in self.parts.items():
            if folders and n_nodes > remaining_capacity:
                yield folders, NODES_PER_PASS - remaining_capacity
                folders, remaining_capacity = [], NODES_PER_PASS
            folders.append(f"{self.folder}/{name}")
            remaining_capacity -= n_nodes
        yield folders, NODES_PER_PASS - remaining_capacity


def fit_forest(
    training: TrainingSet, settings: ForestSettings, folder: str | None = None
) -> Forest:
    """Fit a forest and save it with its settings, features and fill values to ``folder`` (default: a new folder).

    The result is deterministic regardless of how the input rows are ordered or partitioned.
    """
    spark = training.spark
    folder = folder or new_run_dir(spark, "forest")
    attempt_id = generate_run_name()
    if Forest.is_saved(spark, folder):
        raise FileExistsError(f"{folder} already holds a forest.")
    # A single fit leaves the cluster idle between passes, so run several concurrently.
    use_histograms = uses_histogram_training(training.class_sizes)
    stem = f"trees-{attempt_id}/from-"
    max_concurrency = (
        _BLOCK_FIT_CONCURRENCY
        if use_histograms and training.blocks.getNumPartitions() > 1
        else _FITS_SIDE_BY_SIDE
    )
    fits_per_wave = min(max_concurrency, max(1, settings.n_trees // _MIN_TREES_PER_FIT))
    fits = (
        plan_fits(
            [settings],
            training.class_sizes,
            fits_per_wave,
            use_histograms,
            max_concurrency,
        )
        if training.n_rows
        else []
    )
    fit_parts = partial(
        _fit_histogram_parts if use_histograms else _fit_mllib_parts,
        training,
        f"{folder}/{stem}",
    )
    results = run_in_parallel(
        spark, [partial(fit_parts, fit) for fit in fits], max_concurrency
    )
    parts = {
        f"{stem}{first_tree}": n_nodes
        for result in results
        for first_tree, n_nodes in result.items()
    }
    manifest = {
        "settings": asdict(settings),
        "space": asdict(training.space),
        "ids": training.ids,
    }
    manifest |= {"parts": parts, "class_sizes": training.class_sizes}
    Folder(spark, folder).publish(_MANIFEST, json.dumps(manifest, indent=1))
    return Forest.load(spark, folder)


def uses_histogram_training(class_sizes: Sequence[int]) -> bool:
    """Return whether the training set is large enough to use histogram-based training instead of MLlib."""
    return sum(class_sizes) >= COUNTED_FROM_ROWS


def plan_fits(
    wanted: Sequence[ForestSettings],
    class_sizes: Sequence[int],
    fits_per_wave: int = 1,
    use_histograms: bool = False,
    max_concurrency: int = _FITS_SIDE_BY_SIDE,
) -> list[FitPlan]:
    """Split the training of all ``wanted`` forests into small fits, given the row counts of the two classes.

    Settings with the same ``growth`` share trees, and each range of trees is grown only as deep as its settings need.
    The number of fits per range is a multiple of ``fits_per_wave``, capped at one fit per tree. A lower
    ``max_concurrency`` allows larger fits.
    """
    fits = []
    nodes_per_fit = (
        (NODES_PER_HISTOGRAM_FIT if use_histograms else NODES_PER_FIT)
        * _FITS_SIDE_BY_SIDE
        // max_concurrency
    )
    for growth in dict.fromkeys(settings.growth() for settings in wanted):
        group = [
            settings
            for settings in dict.fromkeys(wanted)
            if settings.growth() == growth
        ]
        for start, stop in pairwise(
            sorted({0, *(settings.n_trees for settings in group)})
        ):
            range_settings = tuple(
                settings for settings in group if settings.n_trees >= stop
            )
            depth = max(
                settings.likely_depth(sum(class_sizes)) for settings in range_settings
            )
            # Even on noisy data, isolating a minority-class row takes only a few nodes.
            nodes_per_tree = min(
                2 ** (depth + 1),
                2 * sum(class_sizes) // growth.min_leaf + 1,
                5 * min(class_sizes) + 1,
            )
            n_waves = math.ceil(
                (stop - start) * nodes_per_tree / nodes_per_fit / fits_per_wave
            )
            if not use_histograms and any(
                settings.stop_rule.max_depth > depth for settings in range_settings
            ):
                n_waves = max(
                    n_waves,
                    math.ceil((stop - start) / TREES_PER_UNCERTAIN_FIT / fits_per_wave),
                )
            n_fits = min(stop - start, n_waves * fits_per_wave)
            bounds = [start + (stop - start) * i // n_fits for i in range(n_fits + 1)]
            fits += [
                FitPlan(first, end - first, range_settings)
                for first, end in pairwise(bounds)
            ]
    return fits


def grow(training: TrainingSet, fit: FitPlan, folders: Sequence[str]) -> int:
    """Run a fit and save pruned trees to one folder per entry in ``fit.wanted``. Return the unpruned node count.

    Each level can double the node count, so training exceeds the estimated depth only if a pruned tree requires it.
    """
    spark = training.spark
    stop_rules = [settings.stop_rule for settings in fit.wanted]
    depth = fit.likely_depth(training.n_rows)
    while True:
        unpruned_folder = new_run_dir(spark, "grown_trees")
        n_nodes = _fit_and_save(training, fit, depth, unpruned_folder)
        if not trees.needs_deeper_trees(spark, unpruned_folder, stop_rules, depth):
            break
        depth = min(
            depth + _LEVELS_PER_RETRY, max(rule.max_depth for rule in stop_rules)
        )
    for rule, folder in zip(stop_rules, folders):
        trees.save_pruned(spark, unpruned_folder, folder, rule, fit.first_tree)
    return n_nodes


def with_probability_sums(
    vectors_df: DataFrame, folders: Sequence[str], output_col: str
) -> DataFrame:
    """Add an array column with the sum of the trees' class 1 probabilities for each saved part."""
    spark = vectors_df.sparkSession
    models = run_in_parallel(
        spark,
        [
            partial(_LightweightForestModel.saved_in, spark, folder)
            for folder in folders
        ],
    )
    scored_df = PipelineModel(
        [model.setPredictionCol(f"_mean_{i}") for i, model in enumerate(models)]
    ).transform(vectors_df)
    sums = F.array(
        *[F.col(model.getPredictionCol()) * model.getNumTrees for model in models]
    )
    return scored_df.select(*map(column, vectors_df.columns), sums.alias(output_col))


def forest_shape(nodes: DataFrame) -> DataFrame:
    """Return one row with the tree count, mean (rounded down) and maximum node count, and mean and maximum depth."""
    tree_stats_df = nodes.groupBy("tree_no").agg(
        F.count("*").alias("n_nodes"), F.max("depth").alias("depth")
    )
    return tree_stats_df.agg(
        F.count("*").alias("n_trees"),
        F.floor(F.avg("n_nodes")).alias("mean_nodes"),
        F.max("n_nodes").alias("max_nodes"),
        F.avg("depth").alias("mean_depth"),
        F.max("depth").alias("max_depth"),
    )


class _LightweightForestModel(RandomForestRegressionModel):
    """An MLlib forest model that avoids eagerly creating a Python wrapper for each tree.

    PySpark discovers a model's params by reading every attribute that is not a plain property. That includes the
    cached ``trees``, which makes many JVM calls per tree, all while holding the GIL.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees

    @classmethod
    def saved_in(cls, spark: SparkSession, folder: str) -> _LightweightForestModel:
        return cls(
            spark._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel.load(
                escape_glob_path(folder)
            )
        )


class _LightweightForestEstimator(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _LightweightForestModel:
        return _LightweightForestModel(java_model)


def _fit_mllib_parts(training: TrainingSet, stem: str, fit: FitPlan) -> dict[int, int]:
    """Train and save a single-configuration fit with MLlib.

    Returns a mapping from each part's first tree number (appended to ``stem``) to an upper bound on its node count.
    """
    n_nodes = grow(training, fit, [f"{stem}{fit.first_tree}"])
    max_leaves = fit.wanted[0].max_leaves
    return {
        fit.first_tree: (
            min(n_nodes, 2 * max_leaves * fit.n_trees) if max_leaves else n_nodes
        )
    }


def _fit_histogram_parts(
    training: TrainingSet, stem: str, fit: FitPlan
) -> dict[int, int]:
    """Train and save a fit using histograms, returning the same mapping as ``_fit_mllib_parts``.

    MLlib loads each part in full, so parts have the same node budget as an MLlib fit.
    """
    grower = fit.grower(training)
    parts = []
    remaining_capacity = 0
    for tree in grower.grow(training.blocks, fit.tree_numbers):
        if len(tree.nodes) > remaining_capacity:
            parts.append([])
            remaining_capacity = NODES_PER_FIT
        parts[-1].append(tree)
        remaining_capacity -= len(tree.nodes)
    spark = training.spark
    rule = fit.wanted[0].stop_rule
    run_in_parallel(
        spark,
        [
            partial(grower.save, spark, part, rule, f"{stem}{part[0].number}")
            for part in parts
        ],
    )
    return {part[0].number: sum(len(tree.nodes) for tree in part) for part in parts}


def _fit_and_save(training: TrainingSet, fit: FitPlan, depth: int, folder: str) -> int:
    settings = fit.wanted[0]
    estimator = _LightweightForestEstimator(
        numTrees=fit.n_trees,
        maxDepth=depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=str(
            settings.features_per_split(len(training.space.names))
        ),
        bootstrap=settings.bootstrap,
        seed=settings.seed + (fit.first_tree << 32),
        weightCol="weight",
        maxMemoryInMB=96,
        cacheNodeIds=True,
    )
    weight = F.when(F.col(LABEL) == 1, settings.positive_weight).otherwise(1.0)
    model = estimator.fit(training.rows.withColumn("weight", weight))
    model.save(folder)
    return model.totalNumNodes
