"""Data profiling: missing and distinct counts, duplicate rows, value frequencies and moments.

Multi-column statistics run on the long format produced by ``melt``. This keeps the query plan small regardless
of table width, and partial aggregation reduces the row count again before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column, quoted
from fieldbench.functions.numeric import population_variance
from fieldbench.operators.ordering import RangePartitionedWindow
from fieldbench.operators.prepare import nan_to_null
from fieldbench.runtime import create_small_table

VALUE = "value"


def melt(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_columns``, ``name_column`` and ``value``, dropping nulls and NaNs."""
    long_df = nan_to_null(df, columns).unpivot(
        list(id_columns), list(map(quoted, columns)), name_column, VALUE
    )
    return long_df.filter(F.col(VALUE).isNotNull())


def add_missing_column_rows(
    summary_df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Add a summary row for each column with no values, with ``count_columns`` set to 0 and other statistics null."""
    all_columns_df = create_small_table(
        summary_df.sparkSession, [(name,) for name in columns], f"{name_column} string"
    )
    return all_columns_df.join(summary_df, name_column, "left").fillna(
        0, list(count_columns)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and exact row, non-missing, missing and distinct counts."""
    indices_by_type = defaultdict(list)
    for index, (_, data_type) in enumerate(df.dtypes):
        indices_by_type[data_type].append(index)
    # Pack same-typed columns into one array to preserve their type; each scan reads only the columns it needs.
    frequency_dfs = [
        _value_frequencies(df, indices, data_type)
        for data_type, indices in indices_by_type.items()
    ]
    counts_df = (
        reduce(DataFrame.unionByName, frequency_dfs)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("is_present"), F.col("count"))).alias("n_present"),
            F.sum(F.when(~F.col("is_present"), F.col("count"))).alias("n_missing"),
            F.count_if("is_present").alias("n_distinct"),
        )
    )
    schema_rows = [
        (name, index + 1, data_type)
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    schema_df = create_small_table(
        df.sparkSession,
        schema_rows,
        "column_name string, column_no int, data_type string",
    )
    return (
        schema_df.join(counts_df, "column_no", "left")
        .fillna(0)
        .select(*schema_df.columns, *counts_df.columns[1:])
    )


def _value_frequencies(
    df: DataFrame, column_indices: Sequence[int], data_type: str
) -> DataFrame:
    exploded_df = df.select(
        F.posexplode(F.array(*[quoted(df.columns[index]) for index in column_indices]))
    )
    value = (
        F.nanvl("col", F.lit(None))
        if data_type in ("float", "double")
        else F.col("col")
    )
    frequencies_df = exploded_df.groupBy("pos", value.alias(VALUE)).count()
    column_no = F.get(F.lit([index + 1 for index in column_indices]), "pos")
    return frequencies_df.select(
        column_no.alias("column_no"),
        F.col(VALUE).isNotNull().alias("is_present"),
        "count",
    )


def approximate_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-missing count, approximate distinct count and approximate quartiles of each numeric column.

    Runs in one pass and shuffles only the HLL and KLL sketches, which are merged in two stages. Distinct counts
    have a standard error below 0.7%. Quartiles are actual column values, with a rank error of at most a few
    hundredths of a percent.
    """

    def build_sketches(value: Column) -> Column:
        hll_sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
        return F.struct(
            hll_sketch.alias("distinct"),
            F.kll_sketch_agg_double(value, 12_000).alias("ranks"),
        )

    n_merge_groups = df.sparkSession.sparkContext.defaultParallelism
    kll_sketch = F.kll_merge_agg_double("ranks")
    summary_df = (
        nan_to_null(df, columns)
        .withColumn("_merger", F.spark_partition_id() % n_merge_groups)
        .groupBy("_merger")
        .agg(
            F.array(*[build_sketches(column(name)) for name in columns]).alias(
                "sketches"
            )
        )
        .select(
            F.inline(
                F.arrays_zip(F.lit(list(columns)).alias("column_name"), "sketches")
            )
        )
        .select(
            "column_name",
            "sketches.*",
            F.kll_sketch_get_n_double("sketches.ranks").alias("n_present"),
        )
        .filter(F.col("n_present") > 0)
        .groupBy("column_name")
        .agg(
            F.sum("n_present").alias("n_present"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
            *[
                F.kll_sketch_get_quantile_double(kll_sketch, F.lit(pct / 100)).alias(
                    f"q{pct}"
                )
                for pct in (25, 50, 75)
            ],
        )
    )
    return add_missing_column_rows(
        summary_df, columns, "column_name", ["n_present", "approx_distinct"]
    )


def count_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, distinct and duplicate rows. The first occurrence of a row does not count as a duplicate."""
    row_counts_df = df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    n_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    n_distinct = F.count("*")
    return row_counts_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct_rows"),
        (n_rows - n_distinct).alias("n_duplicates"),
    )


def value_counts(df: DataFrame, value_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, share and frequency rank of each non-null value per group. Lower values rank first on ties."""
    window = RangePartitionedWindow(
        _frequencies(df, value_column, by), by, [F.desc("n_rows"), F.asc(value_column)]
    )
    ranked_df = window.running_totals(
        window.rows.withColumn("values", F.lit(1)), ["n_rows", "values"]
    )
    share = F.col("n_rows") / F.col("total_n_rows")
    return ranked_df.select(
        *by,
        value_column,
        "n_rows",
        share.alias("row_share"),
        F.col("running_values").alias("frequency_rank"),
    )


def modes(df: DataFrame, value_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's mode (ignoring nulls, smallest on ties), its count and the total non-null count."""
    most_frequent = F.min(F.struct((-F.col("n_rows")).alias("rarity"), value_column))
    frequencies_df = _frequencies(df, value_column, by)
    return frequencies_df.groupBy(*by).agg(
        most_frequent[value_column].alias("mode_value"),
        F.max("n_rows").alias("n_mode"),
        F.sum("n_rows").alias("n_values"),
    )


def _frequencies(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*by, value_column)
        .agg(F.count("*").alias("n_rows"))
    )


def moments(df: DataFrame, value_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics of the non-null values in each group.

    Returns the count, sum, mean, min, max, population variance and standard deviation, harmonic mean and non-zero
    flags. The harmonic mean is null if any value is negative, and otherwise 0 if any value is 0.
    """
    x = F.col(value_column)
    variance = population_variance(x)
    harmonic_mean = F.try_divide(F.count(x), F.sum(F.try_divide(F.lit(1.0), x)))
    return df.groupBy(*by).agg(
        F.count(x).alias("n_values"),
        F.sum(x).alias("total"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        variance.alias("variance_pop"),
        F.sqrt(variance).alias("std_pop"),
        F.when(F.min(x) > 0, harmonic_mean)
        .when(F.min(x) == 0, 0.0)
        .alias("harmonic_mean"),
        F.bool_and(x != 0).alias("all_nonzero"),
        F.bool_or(x != 0).alias("any_nonzero"),
    )
