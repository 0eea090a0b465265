"""L2-regularised logistic regression. The objective is half the sum of the squared coefficients plus ``c`` times the
weighted log loss; the intercept is not penalised.

With a few numeric columns, Newton's method converges to ten digits in about ten iterations of one pass each. Wide,
sparse features use MLlib, whose quasi-Newton solver needs many more passes but no Hessian.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column, quoted
from fieldbench.models.features import FEATURES, TrainingSet
from fieldbench.models.linear import INTERCEPT, LinearModel
from fieldbench.runtime import ensure_min_partitions

MAX_ITERATIONS = 1000
# Convergence is quadratic, so the remaining error is about the square of the last step size.
_STEP_TOLERANCE = 1e-5
_FAN_IN = 32


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    positive_weight: float = 1.0,
    c: float = 1.0,
) -> LinearModel:
    """Fit the log odds of a 0/1 label. The input must have no missing values, and features should be scaled first."""
    if not c > 0:
        raise ValueError("The inverse penalty strength must be positive.")
    train_df = (
        ensure_min_partitions(df)
        .select(_as_array(features), F.col(label).alias("label"))
        .persist()
    )
    try:
        ((n_rows, n_positive),) = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).collect()
        if not 0 < n_positive < n_rows:
            raise ValueError("Logistic regression needs both labels.")
        n_partitions = train_df.rdd.getNumPartitions()

        def aggregate_derivatives(theta: np.ndarray) -> np.ndarray:
            def compute_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
                return _compute_derivatives(
                    _as_matrix(batch["x"]),
                    batch["label"].to_numpy(),
                    positive_weight,
                    theta,
                )

            return c * sum_over_batches(
                train_df, compute_batch_derivatives, n_partitions
            )

        initial_theta = np.r_[
            math.log(positive_weight * n_positive / (n_rows - n_positive)),
            np.zeros(len(features)),
        ]
        intercept, *coefficients = minimise_newton(
            aggregate_derivatives, initial_theta
        ).tolist()
    finally:
        train_df.unpersist()
    return LinearModel(intercept, dict(zip(features, coefficients)), n_rows)


def probability(
    model: LinearModel, feature_expr: Callable[[str], Column] = column
) -> Column:
    return 1 / (1 + F.exp(-model.prediction(feature_expr)))


def fit_sparse_logistic(
    training: TrainingSet, feature_indices: Sequence[int]
) -> PipelineModel:
    """Fit an unweighted model on the selected features. The last pipeline stage is the MLlib model."""
    slicer = VectorSlicer(
        inputCol=FEATURES, outputCol="chosen", indices=list(map(int, feature_indices))
    )
    estimator = LogisticRegression(
        featuresCol="chosen",
        regParam=1 / training.n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    return Pipeline(stages=[slicer, estimator]).fit(training.rows)


def fit_logistic_per_series(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    positive_weight: float = 1.0,
) -> DataFrame:
    """Fit one model per daily series that contains both classes, standardising features within each series.

    Returns ``key``, ``term``, ``coefficient`` and ``n_train``. Series length is bounded by the date range (see
    ``DailySeries``), so each series is fitted in a single task and the table is scanned once, not once per iteration.
    A series with an infinite value has no optimum; it gets null coefficients without affecting the others.
    """
    terms = [INTERCEPT, *features]

    def fit_series(series: pa.Table) -> pa.Table:
        x = _standardise(_as_matrix(series["x"].combine_chunks()))
        labels = series[label].to_numpy()
        if labels.min() == labels.max():
            theta = []
        elif np.isfinite(x).all():
            theta = minimise_newton(
                partial(_compute_derivatives, x, labels, positive_weight),
                np.zeros(len(terms)),
            )
        else:
            theta = [None] * len(terms)
        return pa.table(
            {
                key: series[key][:1],
                "theta": pa.array([theta], pa.list_(pa.float64())),
                "n_train": [len(x)],
            }
        )

    schema = f"{key} {dict(df.dtypes)[key]}, theta array<double>, n_train bigint"
    models_df = (
        df.select(key, label, _as_array(features))
        .groupBy(key)
        .applyInArrow(fit_series, schema)
    )
    coefficients_df = models_df.select(
        key, "n_train", F.posexplode("theta").alias("position", "coefficient")
    )
    return coefficients_df.select(
        key, F.get(F.lit(terms), "position").alias("term"), "coefficient", "n_train"
    )


def _as_array(features: Sequence[str]) -> Column:
    return F.array(*map(quoted, features)).cast("array<double>").alias("x")


def _as_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _compute_derivatives(
    x: np.ndarray, labels: np.ndarray, positive_weight: float, theta: np.ndarray
) -> np.ndarray:
    """Return a batch's loss, gradient and Hessian at ``theta`` (intercept first) as one flat, summable vector."""
    design = np.column_stack([np.ones(len(labels)), x])
    weights = np.where(labels == 1, positive_weight, 1.0)
    margin = design @ theta
    softplus = np.logaddexp(0, margin)
    error = weights * (np.exp(margin - softplus) - labels)
    curvature = weights * np.exp(margin - 2 * softplus)
    hessian = np.multiply(design.T, curvature, order="C") @ design
    return np.concatenate(
        [[weights @ (softplus - labels * margin)], error @ design, hessian.ravel()]
    )


def minimise_newton(
    derivatives_fn: Callable[[np.ndarray], np.ndarray], initial_theta: np.ndarray
) -> np.ndarray:
    """Minimise the L2-penalised loss with Newton's method, halving any step that increases the loss."""
    n_params = len(initial_theta)
    penalty = np.r_[0.0, np.ones(n_params - 1)]
    theta = initial_theta
    step = np.zeros(n_params)
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = theta - step
        (loss,), gradient, hessian = np.split(
            derivatives_fn(candidate), [1, n_params + 1]
        )
        loss += penalty @ candidate**2 / 2
        if not math.isfinite(loss):
            raise ValueError(
                "Logistic regression needs finite features and 0/1 labels."
            )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        theta, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian.reshape(n_params, n_params) + np.diag(penalty),
            gradient + penalty * theta,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return theta - step
    raise ArithmeticError("Logistic regression did not converge.")


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], n_partitions: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches by tree aggregation, so no process receives more than ``_FAN_IN`` sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if np.ndim(total):
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums_df = df.mapInArrow(sum_partition, "total binary")
    if n_partitions <= _FAN_IN:
        return sum(np.frombuffer(row.total) for row in partial_sums_df.collect())
    n_reducers = math.ceil(n_partitions / _FAN_IN)
    return sum_over_batches(
        partial_sums_df.repartition(n_reducers), _sum_partial_totals, n_reducers
    )


def _sum_partial_totals(batch: pa.RecordBatch) -> np.ndarray:
    return sum(map(np.frombuffer, batch["total"].to_pylist()))


def _standardise(x: np.ndarray) -> np.ndarray:
    """Return column-wise z-scores. Constant columns become 0."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.divide(
            x - x.mean(axis=0),
            x.std(axis=0),
            out=np.zeros_like(x),
            where=x.min(axis=0) != x.max(axis=0),
        )
