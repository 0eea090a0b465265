"""Tests that a forest trained on a large table scores columns directly, without assembling feature vectors."""

import math
from dataclasses import replace
from unittest import mock

from pyspark.sql import functions as F

from fieldbench.models import forest as forests
from fieldbench.models.features import FeatureSpace, TrainingSet
from fieldbench.models.forest import Forest, ForestSettings, fit_forest
from tests.support import assert_rows_equal, collect_tuples
from tests.test_forest import FEATURE_NAMES
from tests.test_large_forest import large_table


def test_saved_forest_skips_vectorisation_and_matches_vector_scoring(
    spark, tmp_path, monkeypatch
):
    df = large_table(spark).withColumn("flag", F.col("flag") % 2 * 7)
    df = df.withColumn(
        "y", (F.col("signal") + 60 * F.col("flag") > F.col("id") % 1500).cast("int")
    )
    training = TrainingSet.of(
        df, FeatureSpace(FEATURE_NAMES, fills={"signal": 400.0}), "y", ["id"]
    )
    monkeypatch.setattr(forests, "NODES_PER_FIT", 70)
    fit_forest(training, ForestSettings(n_trees=4, max_depth=4), str(tmp_path))
    edge_values = F.get(
        F.array(
            F.lit(None), F.lit(math.nan), F.lit(math.inf), F.lit(-math.inf), "signal"
        ),
        F.col("id") % 5,
    )
    input_df = df.filter("id < 500").withColumn("signal", edge_values)
    forest = Forest.load(spark, str(tmp_path))
    with mock.patch.object(
        FeatureSpace, "vectorise", side_effect=AssertionError("Vectors were made.")
    ):
        single_pass_scores = collect_tuples(forest.predict(input_df))
        monkeypatch.setattr(forests, "NODES_PER_PASS", 70)
        assert_rows_equal(forest.predict(input_df), single_pass_scores, tolerance=1e-14)
    assert_rows_equal(
        replace(forest, class_sizes=()).predict(input_df),
        single_pass_scores,
        tolerance=1e-14,
    )
