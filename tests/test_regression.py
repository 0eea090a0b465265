import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fieldbench.models.linear import LinearModel, coefficient_table, fit_linear
from fieldbench.models.logistic import (
    fit_logistic,
    fit_logistic_per_series,
    probability,
)
from tests.support import fit_reference_logistic, collect_tuples


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 500))
    label = (rng.logistic(size=500) < 2 * a - b).astype(int)
    return pd.DataFrame(
        {
            "a": a,
            "b.c": b,
            "target": 3 + 2 * a - 5 * b + rng.normal(size=500),
            "label": label,
        }
    )


def test_fit_linear_is_numerically_stable_with_large_offset(spark, points):
    expected = np.linalg.lstsq(
        np.c_[np.ones(500), points[["a", "b.c"]]], points.target
    )[0]
    shifted_df = spark.createDataFrame(points.assign(a=points.a + 1e7))
    model = fit_linear(shifted_df, ["a", "b.c"], "target")
    assert list(model.coefficients.values()) == pytest.approx(expected[1:], rel=1e-8)
    assert shifted_df.agg(F.avg(F.col("target") - model.prediction())).first()[
        0
    ] == pytest.approx(0, abs=1e-6)


def test_fit_linear_returns_none_when_rank_deficient(spark, points):
    df = spark.createDataFrame(
        points.assign(same=0.1, mixed=points.a - 3 * points["b.c"])
    )
    assert fit_linear(df, ["a", "same"], "target") is None
    assert fit_linear(df, ["a", "b.c", "mixed"], "target") is None
    assert fit_linear(df.limit(2), ["a", "b.c"], "target") is None
    assert fit_linear(df.limit(0), ["a"], "target") is None
    assert fit_linear(df.limit(3), ["a", "b.c"], "target").n_rows == 3


def test_model_round_trips_through_coefficient_table(spark):
    model = LinearModel(1.5, {"small": 0.1, "b": -2.0, "a": 2.0}, 9)
    coefficients_df = coefficient_table(spark, model)
    assert dict(collect_tuples(coefficients_df.select("term", "magnitude_rank"))) == {
        "intercept": None,
        "a": 1,
        "b": 2,
        "small": 3,
    }
    assert LinearModel.from_table(coefficients_df) == model
    assert LinearModel.from_table(coefficient_table(spark, None)) is None


def test_fit_logistic_matches_mllib(spark, points):
    df = spark.createDataFrame(points)
    model = fit_logistic(df, ["a", "b.c"], "label", positive_weight=2.5)
    features_df = df.withColumns(
        {
            "features": array_to_vector(F.array("a", "`b.c`")),
            "w": 1 + 1.5 * F.col("label"),
        }
    )
    reg_param = 1 / (1 + 1.5 * points.label).sum()
    mllib_model = LogisticRegression(
        weightCol="w", regParam=reg_param, standardization=False, tol=1e-12
    ).fit(features_df)
    actual = [model.intercept, *model.coefficients.values()]
    assert actual == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-6
    )


def test_fit_logistic_handles_separable_data_in_many_partitions(spark):
    x = np.array([[-300.0], [-2.0], [1.0], [500.0]])
    labels = np.array([0, 0, 1, 1])
    df = spark.createDataFrame(
        pd.DataFrame({"x": x[:, 0], "label": labels})
    ).repartition(40)
    model = fit_logistic(df, ["x"], "label")
    assert [model.intercept, model.coefficients["x"]] == pytest.approx(
        fit_reference_logistic(x, labels), abs=1e-8
    )
    assert all(0 <= p <= 1 for (p,) in collect_tuples(df.select(probability(model))))


def test_fit_logistic_requires_both_labels(spark, points):
    with pytest.raises(ValueError, match="both labels"):
        fit_logistic(spark.createDataFrame(points).where("label = 1"), ["a"], "label")


def test_single_class_series_are_skipped_and_constant_features_get_zero_coefficient(
    spark,
):
    rows = [(1, 0.1, float(day), day % 2) for day in range(9)] + [
        (2, 0.1, float(day), 1) for day in range(9)
    ]
    df = spark.createDataFrame(rows, "series int, same double, day double, label int")
    fits = fit_logistic_per_series(df, "series", ["same", "day"], "label").collect()
    assert {(row.series, row.n_train) for row in fits} == {(1, 9)}
    assert {row.term: row.coefficient for row in fits}["same"] == 0


def test_failed_series_fit_does_not_affect_other_series(spark):
    rows = [(series, float(day), day % 2) for series in (1, 2) for day in range(9)] + [
        (2, np.inf, 1)
    ]
    df = spark.createDataFrame(rows, "series int, x double, label int")
    fits = fit_logistic_per_series(df, "series", ["x"], "label").collect()
    assert {(row.series, row.coefficient is None) for row in fits} == {
        (1, False),
        (2, True),
    }
