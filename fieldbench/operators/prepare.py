"""Feature preprocessing: selection, cleaning, encoding, scaling and imputation.

Statistics are aggregated to a single row, collected to the driver and applied as literals, so no join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldbench.functions.columns import column, quoted
from fieldbench.functions.numeric import number
from fieldbench.runtime import collect_bounded

# Cardinality is capped because a model stores one parameter per category level on every executor.
MAX_LEVELS = 5_000_000
_PROBE_ROWS = 500


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace NaN with null."""
    return df.withColumns({name: number(name) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``."""
    return df.dropna(subset=list(map(quoted, columns)))


def label_from_code(source_col: str, label_map: Mapping[object, int]) -> Column:
    """Map the code in ``source_col`` to its label, or to null if it is not in ``label_map``."""
    return F.coalesce(
        *[
            F.when(column(source_col) == code, label)
            for code, label in label_map.items()
        ]
    )


def recode_label(
    df: DataFrame, source_col: str, label_map: Mapping[object, int]
) -> DataFrame:
    """Add ``label`` by mapping the codes in ``source_col``, and drop rows with unmapped codes."""
    return df.filter(column(source_col).isin(*label_map)).withColumn(
        "label", label_from_code(source_col, label_map)
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], *aggregates: Callable[[Column], Column]
) -> dict[str, list[float | None]]:
    """Compute ``aggregates`` for each column in a single pass, ignoring null and NaN."""
    agg_exprs = [
        F.array(*[aggregate(column(name)) for aggregate in aggregates])
        for name in columns
    ]
    return (
        dict(zip(columns, nan_to_null(df, columns).select(*agg_exprs).collect()[0]))
        if columns
        else {}
    )


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(value - offset) / unit``, with parameters fitted on training data."""

    offsets: Mapping[str, float]
    units: Mapping[str, float]

    @classmethod
    def standard(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a z-score scaler using the mean and population standard deviation (1 for a constant column)."""
        offsets, scales = {}, {}
        stats = column_statistics(train_df, columns, F.min, F.max, F.avg, F.stddev_pop)
        for name, (low, high, mean, stddev) in stats.items():
            offsets[name], scales[name] = (
                (low or 0.0, 1.0) if low == high else (mean, stddev)
            )
        return cls(offsets, scales)

    @classmethod
    def unit_range(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a min-max scaler to the range [0, 1]. A constant column scales to 0."""
        bounds = column_statistics(train_df, columns, F.min, F.max)
        return cls(
            {name: low or 0.0 for name, (low, _) in bounds.items()},
            {
                name: 1.0 if low == high else high - low
                for name, (low, high) in bounds.items()
            },
        )

    def scaled(self, name: str) -> Column:
        return (number(name) - self.offsets[name]) / self.units[name]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.offsets})


def compute_training_means(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's mean, ignoring null and NaN, or None if all its values are missing."""
    stats = column_statistics(train_df, columns, F.avg)
    return {name: mean for name, (mean,) in stats.items()}


def impute(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the columns in ``fill_values`` to double and replace null and NaN with each column's fill value."""
    return df.withColumns(
        {
            name: F.coalesce(number(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def collect_category_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct non-null values of each string column, sorted by code point."""
    level_rows = sorted(
        collect_bounded(_distinct_levels(df, columns), MAX_LEVELS, "category levels")
    )
    return {
        name: [row.level for row in level_rows if row.place == index]
        for index, name in enumerate(columns)
    }


def level_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the distinct non-null values of each string column."""
    counts = dict(_distinct_levels(df, columns).groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(columns)}


def find_binary_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the numeric ``columns`` that have exactly two distinct finite values, mapped to their midpoint.

    A third value usually appears in the first few rows and rules a column out. Only the rest are scanned in full.
    """
    sample_rows = df.select(*map(number, columns)).take(_PROBE_ROWS) if columns else []
    columns = [
        name
        for index, name in enumerate(columns)
        if len({row[index] for row in sample_rows} - {None}) <= 2
    ]
    bounds = column_statistics(df, columns, F.min, F.max).items()
    candidates = {
        name: (low, high)
        for name, (low, high) in bounds
        if low != high and math.isfinite(high - low)
    }
    third_value_checks = [
        F.bool_or((column(name) > low) & (column(name) < high))
        for name, (low, high) in candidates.items()
    ]
    results = df.agg(*third_value_checks).collect()[0] if candidates else ()
    return {
        name: low / 2 + high / 2
        for (name, (low, high)), has_third in zip(candidates.items(), results)
        if not has_third
    }


def one_hot_encode_long(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    numeric_cols: Sequence[str],
    n_levels: Mapping[str, int],
) -> DataFrame:
    """One-hot encode into sparse long format, supporting any number of levels (see ``level_counts``).

    Input rows must have no missing values. Each yields one ``feature`` row per numeric column and per active
    indicator, with its ``raw_value`` and its min-max ``scaled_value``.
    """
    scaler = Scaler.unit_range(df, numeric_cols)
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            number(name).alias("raw_value"),
            scaler.scaled(name).alias("scaled_value"),
        )
        for name in numeric_cols
    ]
    for name, count in n_levels.items():
        # An indicator is constant, and therefore scales to 0, if and only if its column has a single level.
        feature_name = F.concat(F.lit(f"{name}_"), column(name))
        feature_structs.append(
            F.struct(
                feature_name.alias("feature"),
                F.lit(1.0).alias("raw_value"),
                F.lit(float(count > 1)).alias("scaled_value"),
            )
        )
    return df.select(*passthrough_cols, F.inline(F.array(*feature_structs)))


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = F.array(*map(column, columns)).cast("array<string>")
    return df.select(F.posexplode(values).alias("place", "level")).dropna().distinct()
