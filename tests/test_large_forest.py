"""Tests for histogram-based forest training on large tables. Lowered thresholds force small tables onto this path."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbench.models import binning, counting
from fieldbench.models import forest as forests
from fieldbench.models.features import FeatureSpace, TrainingSet
from fieldbench.models.forest import ForestSettings
from tests.support import assert_rows_equal, counting_fits, collect_tuples
from tests.test_forest import (
    FEATURE_NAMES,
    SINGLE_TREE_SETTINGS,
    reference_best_first_scores,
    fit_test_forest,
)


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    rng, n_rows = np.random.default_rng(4), 3000
    columns = {
        name: rng.integers(0, cardinality, n_rows)
        for name, cardinality in zip(FEATURE_NAMES, (20, 7, 2, 30, 1))
    }
    log_odds = (columns["signal"] - 10) / 3 + (columns["helper"] - 3) * columns["flag"]
    return pd.DataFrame(
        {
            "id": range(n_rows),
            **columns,
            "y": (rng.logistic(size=n_rows) < log_odds).astype(int),
        }
    )


@pytest.fixture(scope="module")
def table(spark, cases):
    return spark.createDataFrame(cases)


@pytest.fixture(params=[3000, 1000], ids=["one block", "several blocks"])
def as_if_large(request, monkeypatch):
    monkeypatch.setattr(forests, "COUNTED_FROM_ROWS", 1)
    monkeypatch.setattr(binning, "BLOCK_ROWS", request.param)


def large_table(spark):
    columns = {
        name: F.pmod(F.hash("id", F.lit(name)), F.lit(1000)) for name in FEATURE_NAMES
    }
    return (
        spark.range(50_000)
        .withColumns(columns)
        .withColumn("y", (F.col("signal") > 700).cast("int"))
    )


def test_large_table_fit_uses_all_rows_without_per_fit_copies(spark):
    df = large_table(spark)
    with counting_fits() as fits:
        forest = fit_test_forest(df, replace(SINGLE_TREE_SETTINGS, max_depth=2))
    n_positive = df.where("y = 1").count()
    root_df = (
        forest.nodes().where("depth = 0").select("feature", "negatives", "positives")
    )
    assert not fits and collect_tuples(root_df) == [
        ("signal", 50_000 - n_positive, n_positive)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {"min_leaf": 150, "min_split": 400, "positive_weight": 2.5},
        {"max_leaves": 12, "max_depth": 4},
    ],
    ids=str,
)
def test_histogram_tree_matches_exhaustive_search(
    table, cases, as_if_large, monkeypatch, limits
):
    monkeypatch.setattr(
        counting, "CELLS_PER_PASS", 3 * len(FEATURE_NAMES) * 2 * binning.N_BINS
    )
    settings = replace(SINGLE_TREE_SETTINGS, **limits)
    assert_rows_equal(
        fit_test_forest(table, settings).predict(table),
        reference_best_first_scores(cases, settings).items(),
    )


def test_histogram_forest_is_invariant_to_partitioning_and_fit_batching(
    table, cases, as_if_large, monkeypatch
):
    settings = ForestSettings(n_trees=4, max_depth=3, min_leaf=5, seed=7)
    baseline_forest = fit_test_forest(table, settings)
    monkeypatch.setattr(forests, "NODES_PER_FIT", 20)
    repartitioned_forest = fit_test_forest(table.repartition(5, "noise"), settings)
    assert len(repartitioned_forest.parts) > len(baseline_forest.parts)
    assert_rows_equal(
        repartitioned_forest.nodes(),
        collect_tuples(baseline_forest.nodes()),
        tolerance=0,
    )
    bootstrap_sizes = [
        root.negatives + root.positives
        for root in baseline_forest.nodes().where("depth = 0").collect()
    ]
    assert len(set(bootstrap_sizes)) == 4 and np.mean(bootstrap_sizes) == pytest.approx(
        len(cases), rel=0.03
    )


def test_frequent_value_occupies_a_single_quantile_bin():
    sample = np.r_[np.zeros(10_000), np.arange(1, 311)]
    assert np.bincount(
        np.searchsorted(binning.quantile_edges(sample), sample)
    ).tolist() == [10_000, *[10] * 31]


def test_batch_scoring_matches_row_wise_scoring(table, monkeypatch):
    forest = fit_test_forest(
        table, ForestSettings(n_trees=6, max_depth=5, positive_weight=2.5)
    )
    row_wise_scores = collect_tuples(forest.predict(table))
    monkeypatch.setattr(forests, "NODES_IN_CACHE", 0)
    assert_rows_equal(forest.predict(table), row_wise_scores, tolerance=1e-14)


def test_large_table_feature_importances_use_histograms(spark):
    df = (
        large_table(spark)
        .withColumn("flag", F.col("flag") % 2)
        .withColumn("y", F.col("flag"))
    )
    with counting_fits() as fits:
        importances = fit_test_forest(
            df, replace(SINGLE_TREE_SETTINGS, max_depth=2)
        ).importances()
    assert not fits and importances == pytest.approx(
        {name: float(name == "flag") for name in FEATURE_NAMES}
    )


def test_large_table_one_hot_importances_use_histograms(spark):
    team = F.format_string("t%02d", F.col("id") % 40)
    df = large_table(spark).withColumns(
        {"team": team, "y": (team == "t07").cast("int")}
    )
    training_set = TrainingSet.of(
        df, FeatureSpace.learn(df, FEATURE_NAMES, ["team"]), "y", ["id"]
    )
    with counting_fits() as fits:
        importances = forests.fit_forest(
            training_set, replace(SINGLE_TREE_SETTINGS, max_depth=2)
        ).importances()
    assert not fits and importances["team_t07"] == pytest.approx(1)
