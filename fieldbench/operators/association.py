"""Covariance, correlation and trend lines for column pairs, computed over rows where both values are present."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.numeric import clamp, number, population_variance
from fieldbench.operators.prepare import nan_to_null


def pair_moments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pairs`` and the means, population variances and covariance of the complete pairs in each group."""
    x_col, y_col = number(x), number(y)
    pairs_df = df.select(
        *by,
        F.when(y_col.isNotNull(), x_col).alias("_x"),
        F.when(x_col.isNotNull(), y_col).alias("_y"),
    )
    x_col, y_col = F.col("_x"), F.col("_y")
    var_x = population_variance(x_col)
    var_y = population_variance(y_col)
    cov = F.when((var_x == 0) | (var_y == 0), 0.0).otherwise(F.covar_pop(x_col, y_col))
    return pairs_df.groupBy(*by).agg(
        F.count(x_col).alias("n_pairs"),
        F.avg(x_col).alias("mean_x"),
        F.avg(y_col).alias("mean_y"),
        var_x.alias("var_x"),
        var_y.alias("var_y"),
        cov.alias("cov"),
    )


def _correlation() -> Column:
    """Compute the Pearson correlation from ``pair_moments`` output; null if either column is constant."""
    return clamp(F.try_divide("cov", F.sqrt("var_x") * F.sqrt("var_y")), -1.0, 1.0)


def covariance(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the population variances, sample covariance and correlation for each group with complete pairs.

    ``scaled_correlation`` divides the sample covariance by population standard deviations, so it may exceed 1.
    """
    bessel_correction = F.try_divide("n_pairs", F.col("n_pairs") - 1)
    moments_df = pair_moments(df, x, y, by).filter(F.col("n_pairs") > 0)
    return moments_df.select(
        *by,
        "n_pairs",
        "var_x",
        "var_y",
        (F.col("cov") * bessel_correction).alias("covariance"),
        _correlation().alias("correlation"),
        (_correlation() * bessel_correction).alias("scaled_correlation"),
    )


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute the correlation matrix of ``columns`` in long format, ranking them by correlation with ``target``."""
    # An all-null row adds no pairs, but ensures every matrix cell gets an output row even if the input is empty.
    padded_df = nan_to_null(df, columns).unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), True
    )
    column_pairs = list(combinations_with_replacement(columns, 2))
    cols_by_name = {name: column(name) for name in columns}
    cells = [
        F.struct(
            F.lit(index).alias("cell"),
            cols_by_name[a].alias("x"),
            cols_by_name[b].alias("y"),
        )
        for index, (a, b) in enumerate(column_pairs)
    ]
    moments_df = pair_moments(
        padded_df.select(F.inline(F.array(*cells))), "x", "y", ["cell"]
    )

    a, b = (F.get(F.lit(list(names)), "cell") for names in zip(*column_pairs))
    symmetric_pairs = F.array_distinct(
        F.array(
            F.struct(a.alias("measure_a"), b.alias("measure_b")),
            F.struct(b.alias("measure_a"), a.alias("measure_b")),
        )
    )
    correlation = F.when((a == b) & (F.col("var_x") > 0), 1.0).otherwise(_correlation())
    matrix_df = moments_df.select(
        F.inline(symmetric_pairs), "n_pairs", correlation.alias("correlation")
    )
    rank_window = Window.partitionBy("measure_b").orderBy(
        F.desc_nulls_last("correlation"), "measure_a"
    )
    return matrix_df.withColumn(
        "target_rank",
        F.when(F.col("measure_b") == target, F.row_number().over(rank_window)),
    )


def trend_lines(
    df: DataFrame, predictors: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least squares line for ``target`` per group and predictor. The fit is null unless the predictor varies."""
    predictor_structs = [
        F.struct(F.lit(name).alias("predictor"), number(name).alias("_predictor"))
        for name in predictors
    ]
    pairs_df = df.select(*by, column(target), F.inline(F.array(*predictor_structs)))
    slope = F.try_divide("cov", "var_x")
    r2 = F.when(F.col("var_x") > 0, F.coalesce(F.pow(_correlation(), 2), F.lit(1.0)))
    return pair_moments(pairs_df, "_predictor", target, [*by, "predictor"]).select(
        *by,
        "predictor",
        "n_pairs",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r2.alias("r2"),
    )
