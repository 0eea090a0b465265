"""Distributions of numeric columns: exact percentiles, summary statistics, histograms and fitted normal curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.numeric import normal_pdf, population_variance
from fieldbench.functions.vectors import linspace, arange
from fieldbench.operators.ordering import RangePartitionedWindow
from fieldbench.operators.profile import VALUE, add_missing_column_rows, melt

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9


def percentiles(
    df: DataFrame, value_col: str, pcts: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and the exact, linearly interpolated ``pct_value`` per group and ``pct`` (0 to 100).

    Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This function counts
    and sorts them across the cluster, then aggregates only the two values adjacent to each requested position.
    """
    counts_df = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    window = RangePartitionedWindow(counts_df, by, [F.col(value_col)])
    running_count = F.col("running_count")
    n_values = F.col("total_count")
    position = F.col("pct") / 100 * (n_values - 1)
    neighbours_df = (
        window.running_totals(window.rows, ["count"])
        .withColumn("pct", F.explode(F.lit([float(pct) for pct in pcts])))
        .filter(
            (F.floor(position) < running_count)
            & (F.ceil(position) >= running_count - F.col("count"))
        )
    )
    lower = F.min(value_col)
    upper = F.max(value_col)
    fraction = F.first(position - F.floor(position))
    interpolated = F.when(lower == upper, lower).otherwise(
        lower + fraction * (upper - lower)
    )
    return neighbours_df.groupBy(*by, "pct").agg(
        F.first(n_values).alias("n_values"), interpolated.alias("pct_value")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    values_df = melt(df, columns, "measure_name")
    x = F.col(VALUE)
    n_values = F.count("*")
    stddev = F.sqrt(population_variance(x) * F.try_divide(n_values, n_values - 1))
    summary_df = values_df.groupBy("measure_name").agg(
        n_values.alias("n_values"),
        F.avg(x).alias("mean"),
        stddev.alias("std_sample"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )
    pcts = (25, 50, 75)
    quartiles_df = (
        percentiles(values_df, VALUE, pcts, ["measure_name"])
        .groupBy("measure_name")
        .agg(
            *[
                F.max(F.when(F.col("pct") == pct, F.col("pct_value"))).alias(f"q{pct}")
                for pct in pcts
            ]
        )
    )
    stats_df = summary_df.join(quartiles_df, "measure_name").select(
        "measure_name",
        "n_values",
        "mean",
        "std_sample",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    )
    return add_missing_column_rows(stats_df, columns, "measure_name", ["n_values"])


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index of a value between ``low`` and ``high``. The last bin includes its upper edge."""
    start, stop = _histogram_range(low, high)
    index = F.floor(
        F.try_divide(bins * (value - start), stop - start) + _EDGE_TOLERANCE
    )
    return F.least(index, F.lit(bins - 1)).cast("int")


def bin_edge(bin_no: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the lower edge of bin ``bin_no``."""
    start, stop = _histogram_range(low, high)
    return start + bin_no * (stop - start) / bins


def _histogram_range(low: Column, high: Column) -> tuple[Column, Column]:
    """Return the histogram bounds, padded by 0.5 on each side if ``low`` equals ``high``."""
    margin = F.when(low == high, 0.5).otherwise(0.0)
    return low - margin, high + margin


def histogram(values_df: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Count values in equal-width bins per group, including empty bins. Each row needs a ``value`` and its group's
    min and max as ``low`` and ``high``. Returns ``bin_no``, ``bin_start``, ``bin_end`` and ``n_values``.
    """
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    bin_counts_df = values_df.groupBy(
        *by, low, high, bin_index(F.col(VALUE), low, high, bins).alias("bin_no")
    ).count()
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin_no", "count")))
    groups_df = bin_counts_df.groupBy(*by, low, high).agg(counts_by_bin.alias("counts"))
    return groups_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        bin_no,
        bin_edge(bin_no, low, high, bins).alias("bin_start"),
        bin_edge(bin_no + 1, low, high, bins).alias("bin_end"),
        F.coalesce(F.col("counts")[bin_no], F.lit(0)).alias("n_values"),
    )


def column_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a ``histogram`` of each column over its own range, skipping columns with no values."""
    values_df = melt(df, columns, "measure_name")
    bounds_df = values_df.groupBy("measure_name").agg(
        F.min(VALUE).alias("low"), F.max(VALUE).alias("high")
    )
    return histogram(
        values_df.join(F.broadcast(bounds_df), "measure_name"), ["measure_name"], bins
    )


def normal_density_curves(
    df: DataFrame, columns: Sequence[str], reach: float, step: float, span_points: int
) -> DataFrame:
    """Fit a normal distribution to each non-constant column and evaluate its density on two grids.

    The 'step' grid covers z-scores from ``-reach`` up to but excluding ``reach``, in increments of ``step``.
    The 'span' grid has ``span_points`` evenly spaced points from the minimum to the maximum.
    """
    x = F.col(VALUE)
    mean = F.col("mean")
    stddev = F.col("deviation")
    fits_df = (
        melt(df, columns, "measure_name")
        .groupBy("measure_name")
        .agg(
            F.avg(x).alias("mean"),
            F.sqrt(population_variance(x)).alias("deviation"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
        .filter(stddev > 0)
    )
    z_scores = arange(F.lit(-reach), F.lit(reach), F.lit(step))
    grids = F.array(
        F.struct(
            F.lit("step").alias("grid"),
            F.transform(z_scores, lambda z: mean + stddev * z).alias("points"),
        ),
        F.struct(
            F.lit("span").alias("grid"),
            linspace(F.col("low"), F.col("high"), span_points).alias("points"),
        ),
    )
    fit_cols = ["measure_name", "mean", "deviation"]
    points_df = fits_df.select(*fit_cols, F.inline(grids)).select(
        *fit_cols, "grid", F.posexplode("points").alias("point_no", "x")
    )
    density = normal_pdf(F.col("x"), mean, stddev)
    return points_df.select(
        "measure_name", "grid", "point_no", "x", density.alias("density")
    )
