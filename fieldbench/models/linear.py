"""Ordinary least squares regression computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.numeric import sum_columns
from fieldbench.runtime import collect_bounded, create_small_table

COEFFICIENT_SCHEMA = (
    "term string, coefficient double, magnitude_rank int, n_rows bigint"
)
INTERCEPT = "intercept"
MAX_TERMS = 10_000
# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per column, fitted on ``n_rows`` rows."""

    intercept: float
    coefficients: Mapping[str, float]
    n_rows: int

    def prediction(self, feature_expr: Callable[[str], Column] = column) -> Column:
        """Return the prediction as a native expression, which scores batch and streaming data inside the JVM."""
        return sum_columns(
            [
                F.lit(self.intercept),
                *(
                    feature_expr(name) * value
                    for name, value in self.coefficients.items()
                ),
            ]
        )

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> LinearModel | None:
        """Rebuild a model from the output of ``coefficient_table``, or return None if it is empty."""
        terms = sorted(
            collect_bounded(coefficients_df, MAX_TERMS, "model terms"),
            key=lambda row: row.magnitude_rank or 0,
        )
        if not terms:
            return None
        intercept, *features = terms
        return cls(
            intercept.coefficient,
            {row.term: row.coefficient for row in features},
            intercept.n_rows,
        )


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the intercept and the coefficients ranked by absolute value, or no rows if ``model`` is None."""
    if model is None:
        return create_small_table(spark, [], COEFFICIENT_SCHEMA)
    ranked = sorted(
        model.coefficients.items(), key=lambda term: (-abs(term[1]), term[0])
    )
    rows = [
        (name, value, rank, model.n_rows)
        for rank, (name, value) in enumerate(ranked, start=1)
    ]
    return create_small_table(
        spark,
        [(INTERCEPT, model.intercept, None, model.n_rows), *rows],
        COEFFICIENT_SCHEMA,
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit an unregularised linear regression with an intercept. Return None if there is no unique solution.

    The input must have no missing values. The normal equations are built from covariances rather than raw products.
    Otherwise a feature such as longitude, whose spread is tiny relative to its mean, would lose most of its precision.
    """
    variables = [column(name).cast("double") for name in (*features, target)]
    variable = F.col("_variable")
    summary = (
        df.select(
            "*", F.posexplode(F.array(*variables)).alias("_position", "_variable")
        )
        .groupBy("_position")
        .agg(
            F.count("*"),
            F.avg(variable),
            F.min(variable) < F.max(variable),
            F.array(*[F.covar_pop(variable, other) for other in variables]),
        )
        .collect()
    )
    if not summary:
        return None
    _, counts, means, has_variance, covariances = map(np.array, zip(*sorted(summary)))
    if not (has_variance[:-1].all() and np.isfinite(covariances).all()):
        return None

    stddevs = np.sqrt(np.diag(covariances)[:-1])
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, covariances[:-1, -1] / stddevs) / stddevs
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]),
        dict(zip(features, slopes.tolist())),
        int(counts[0]),
    )
