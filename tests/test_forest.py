import heapq
import re
import shutil
from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fieldbench.models import forest as forests
from fieldbench.models.features import FeatureSpace, TrainingSet
from fieldbench.models.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    forest_shape,
    plan_fits,
)
from fieldbench.models.trees import read_nodes
from tests.support import (
    assert_rows_equal,
    counting_fits,
    pairwise_auc,
    collect_stream,
    collect_tuples,
)

FEATURE_NAMES = ["signal", "helper", "flag", "noise", "constant"]
FEATURE_SPACE = FeatureSpace(FEATURE_NAMES)
SINGLE_TREE_SETTINGS = ForestSettings(n_trees=1, max_features="all", bootstrap=False)


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    rng, n = np.random.default_rng(3), 3000
    columns = {
        name: rng.integers(0, size, n)
        for name, size in zip(FEATURE_NAMES, (20, 7, 2, 30, 1))
    }
    log_odds = (columns["signal"] - 10) / 3 + (columns["helper"] - 3) * columns["flag"]
    return pd.DataFrame(
        {"id": range(n), **columns, "y": (rng.logistic(size=n) < log_odds).astype(int)}
    )


@pytest.fixture(scope="module")
def table(spark, cases):
    return spark.createDataFrame(cases)


def fit_test_forest(
    df, settings: ForestSettings, feature_space: FeatureSpace = FEATURE_SPACE
):
    return fit_forest(TrainingSet.of(df, feature_space, "y", ["id"]), settings)


def reference_best_first_scores(
    cases: pd.DataFrame, settings: ForestSettings
) -> pd.Series:
    """Return each row's leaf probability from a single tree grown best-first with an exhaustive split search."""
    weights = cases.y.map({0: 1.0, 1: settings.positive_weight})

    def positive_rate(rows):
        return (weights[rows] * cases.y[rows]).sum() / weights[rows].sum()

    def impurity(rows):
        return weights[rows].sum() * 2 * positive_rate(rows) * (1 - positive_rate(rows))

    probabilities = pd.Series(0.0, cases.index)
    split_heap = []
    tiebreak = count()

    def add_leaf(rows, depth):
        probabilities[rows] = positive_rate(rows)
        if len(rows) < settings.min_split or depth == settings.max_depth:
            return
        masks = [
            cases[name][rows] <= value
            for name in FEATURE_NAMES
            for value in sorted(set(cases[name][rows]))
        ]
        splits = [
            (rows[mask], rows[~mask])
            for mask in masks
            if settings.min_leaf <= min(mask.sum(), (~mask).sum())
        ]
        if splits:
            best = min(splits, key=lambda children: sum(map(impurity, children)))
            heapq.heappush(
                split_heap,
                (
                    sum(map(impurity, best)) - impurity(rows),
                    next(tiebreak),
                    best,
                    depth + 1,
                ),
            )

    add_leaf(cases.index, 0)
    for _ in range((settings.max_leaves or len(cases)) - 1):
        if split_heap:
            _, _, children, depth = heapq.heappop(split_heap)
            for child_rows in children:
                add_leaf(child_rows, depth)
    return probabilities


@pytest.mark.parametrize(
    "limits",
    [
        {"max_depth": 3},
        {"min_leaf": 150, "positive_weight": 2.5},
        {"min_split": 700},
        {"min_split": 3001},
        {"max_leaves": 9},
        {"max_leaves": 12, "max_depth": 4},
    ],
    ids=str,
)
def test_single_tree_matches_exhaustive_search(table, cases, limits):
    settings = replace(SINGLE_TREE_SETTINGS, **limits)
    forest = fit_test_forest(table, settings)
    assert_rows_equal(
        forest.predict(table), reference_best_first_scores(cases, settings).items()
    )


def test_unbalanced_tree_grows_as_deep_as_max_leaves_allows(spark):
    signal = np.repeat(np.arange(16), (1.6 ** np.arange(16)).astype(int) + 2)
    pdf = pd.DataFrame(
        {
            "id": range(len(signal)),
            **dict.fromkeys(FEATURE_NAMES, 0),
            "signal": signal,
            "y": signal % 2,
        }
    )
    settings = replace(SINGLE_TREE_SETTINGS, max_leaves=13)
    df = spark.createDataFrame(pdf)
    forest = fit_test_forest(df, settings)
    assert collect_tuples(forest_shape(forest.nodes()).select("max_depth")) == [(12,)]
    assert_rows_equal(
        forest.predict(df), reference_best_first_scores(pdf, settings).items()
    )


@pytest.mark.parametrize(
    "limits",
    [{"max_depth": 4, "min_leaf": 5}, {"max_leaves": 6, "max_features": "0.8"}],
    ids=str,
)
def test_forest_is_independent_of_partitioning(table, like_a_cluster, limits):
    settings = ForestSettings(n_trees=6, positive_weight=2.5, seed=7, **limits)
    baseline = fit_test_forest(table, settings)
    repartitioned = fit_test_forest(table.repartition(5, "noise"), settings)
    assert_rows_equal(
        repartitioned.nodes(), collect_tuples(baseline.nodes()), tolerance=0
    )
    assert_rows_equal(
        repartitioned.predict(table),
        collect_tuples(baseline.predict(table)),
        tolerance=0,
    )


def test_node_table_is_consistent_with_predictions(table, cases):
    forest = fit_test_forest(
        table, ForestSettings(n_trees=8, max_leaves=15, min_leaf=4)
    )
    nodes = forest.nodes().collect()
    children = {(node.tree_no, node.parent_id, node.is_left): node for node in nodes}
    for node in nodes:
        size = node.negatives + node.positives
        assert size >= 4
        assert node.impurity == pytest.approx(
            1 - (node.negatives / size) ** 2 - (node.positives / size) ** 2
        )
        if node.feature:
            siblings = [
                children[node.tree_no, node.node_id, is_left]
                for is_left in (True, False)
            ]
            assert [child.depth for child in siblings] == [node.depth + 1] * 2
            assert sum(child.negatives for child in siblings) == node.negatives
            assert sum(child.positives for child in siblings) == node.positives

    def predict_tree(tree_no, row):
        node = children[tree_no, None, None]
        while node.feature:
            node = children[tree_no, node.node_id, row[node.feature] <= node.threshold]
        return node.positives / (node.negatives + node.positives)

    expected = [
        (row["id"], np.mean([predict_tree(n, row) for n in range(8)]))
        for row in cases.to_dict("records")
    ]
    assert_rows_equal(forest.predict(table), expected)
    # A tree can stop short of max_leaves if all features sampled for a node are constant within that node.
    assert collect_tuples(
        forest_shape(forest.nodes()).select("n_trees", "mean_nodes", "max_nodes")
    ) == [(8, len(nodes) // 8, 29)]
    bootstrap_sizes = [
        node.negatives + node.positives for node in nodes if node.depth == 0
    ]
    assert len(set(bootstrap_sizes)) > 1 and np.mean(bootstrap_sizes) == pytest.approx(
        len(cases), rel=0.03
    )


def test_forest_generalises_to_held_out_rows(table):
    forest = fit_test_forest(
        table.where("id < 2000"), ForestSettings(n_trees=60, min_leaf=10)
    )
    _, labels, scores = zip(
        *collect_tuples(forest.predict(table.where("id >= 2000"), keep=["y"]))
    )
    importances = forest.importances()
    assert pairwise_auc(labels, scores) > 0.86
    assert (
        max(importances, key=importances.get) == "signal"
        and importances["constant"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)


def test_learns_categorical_features_and_scores_stream(spark, tmp_path):
    rows = [(n, "north" if n % 2 else "south", n % 2) for n in range(60)]
    train_df = spark.createDataFrame(rows, "id long, region string, y int")
    forest = fit_test_forest(
        train_df,
        ForestSettings(n_trees=20),
        FeatureSpace.learn(train_df, [], ["region"]),
    )
    input_df = spark.createDataFrame(
        enumerate(["north", "south", "unseen", None]), "id long, region string"
    )
    input_df.write.parquet(str(tmp_path / "in"))
    scores = dict(
        collect_stream(
            forest.predict(
                spark.readStream.schema(input_df.schema).parquet(str(tmp_path / "in"))
            )
        )
    )
    assert (scores[0], scores[1]) == (1, 0) and 0 < scores[2] == scores[3] < 1


def test_splits_on_rare_flag_in_large_table(spark):
    is_rare = F.col("id") % 45_000 == 7
    columns = {
        "noise": F.col("id") % 31,
        "flag": F.when(is_rare, 2).otherwise(9),
        "y": is_rare.cast("int"),
    }
    forest = fit_test_forest(
        spark.range(900_000).withColumns(columns),
        SINGLE_TREE_SETTINGS,
        FeatureSpace(["noise", "flag"]),
    )
    assert forest.importances() == {"noise": 0, "flag": 1}
    expected = [
        (None, "flag", 5.5, 899_980, 20),
        (True, None, None, 0, 20),
        (False, None, None, 899_980, 0),
    ]
    assert_rows_equal(
        forest.nodes().select(
            "is_left", "feature", "threshold", "negatives", "positives"
        ),
        expected,
    )


def test_handles_single_class_and_empty_input(table):
    forest = fit_test_forest(table.where("y = 1"), ForestSettings(n_trees=3))
    assert set(forest.importances().values()) == {0}
    assert collect_tuples(forest.predict(table).select("probability").distinct()) == [
        (1.0,)
    ]
    assert forest.predict(table.where("id < 0")).count() == 0
    untrained = fit_test_forest(table.where("id < 0"), SINGLE_TREE_SETTINGS)
    assert untrained.predict(table).count() == untrained.nodes().count() == 0


def test_shared_fit_respects_tree_count_and_depth_of_each_setting(
    spark, table, cases, tmp_path
):
    candidates = (
        replace(SINGLE_TREE_SETTINGS, max_depth=2),
        replace(SINGLE_TREE_SETTINGS, n_trees=3, max_depth=3),
    )
    training = TrainingSet.of(table, FEATURE_SPACE, "y", ["id"])
    model_dirs = [str(tmp_path / name) for name in "ab"]
    shared_fit, extra_fit = plan_fits(candidates, training.class_sizes)
    assert (shared_fit, extra_fit) == ((0, 1, candidates), (1, 2, candidates[1:]))
    forests.grow(training, shared_fit, model_dirs)
    assert [read_nodes(spark, [model_dir]).count() for model_dir in model_dirs] == [
        7,
        15,
    ]
    expected = zip(
        *(reference_best_first_scores(cases, settings) for settings in candidates)
    )
    sums_df = forests.with_probability_sums(
        training.space.vectorise(table, ["id"]), model_dirs, "sums"
    )
    assert_rows_equal(sums_df.select("id", "sums"), enumerate(map(list, expected)))


def test_plan_fits_bounds_fit_size_for_large_row_counts():
    shallow = ForestSettings(n_trees=1_000, max_depth=6)
    deep = ForestSettings(n_trees=400, min_split=50)
    fits = plan_fits([shallow, deep], class_sizes=(10**9, 10**9))
    assert [fit.n_trees for fit in fits if deep in fit.wanted] == [1] * 400
    assert fits[400:] == [(400, 600, (shallow,))]


def test_plan_fits_uses_fewer_trees_per_fit_when_refit_is_possible():
    settings = ForestSettings(n_trees=100, max_leaves=30, max_features="0.5")
    assert [
        fit.n_trees for fit in plan_fits([settings], class_sizes=(10**6, 10**6))
    ] == [33, 33, 34]
    assert [
        fit.n_trees
        for fit in plan_fits(
            [replace(settings, max_depth=5)], class_sizes=(10**6, 10**6)
        )
    ] == [100]


def test_multi_pass_scoring_matches_single_pass_across_multiple_fits(
    table, monkeypatch
):
    monkeypatch.setattr(forests, "NODES_PER_FIT", 40)
    with counting_fits() as fits:
        forest = fit_test_forest(table, ForestSettings(n_trees=7, max_depth=3))
    assert sorted(fits) == [2, 2, 3] and {
        n for (n,) in collect_tuples(forest.nodes().select("tree_no"))
    } == set(range(7))
    single_pass_scores = collect_tuples(forest.predict(table))
    monkeypatch.setattr(forests, "NODES_PER_PASS", 1)
    assert_rows_equal(forest.predict(table), single_pass_scores)


def test_saved_forest_is_relocatable_and_scores_without_python_udfs(
    spark, table, tmp_path, capsys
):
    feature_space = FeatureSpace(FEATURE_NAMES, fills={"signal": 4.0})
    settings = ForestSettings(n_trees=5, max_leaves=9)
    with_nulls_df = table.withColumn("signal", F.nullif("signal", F.lit(4)))
    training = TrainingSet.of(with_nulls_df, feature_space, "y", ["id"])
    expected = collect_tuples(
        fit_forest(training, settings, str(tmp_path / "model")).predict(table)
    )
    with pytest.raises(FileExistsError):
        fit_forest(training, settings, str(tmp_path / "model"))

    loaded = Forest.load(
        spark, str(shutil.move(tmp_path / "model", tmp_path / "moved [1]"))
    )
    scored_df = loaded.predict(with_nulls_df.drop("y"))
    scored_df.explain()
    assert loaded.settings == settings and not re.search(
        "Python|InArrow|InPandas", capsys.readouterr().out
    )
    assert_rows_equal(scored_df, expected, tolerance=0)
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, str(tmp_path / "model"))
