"""Momentum features for tick-level time series, which have one row per event and can be arbitrarily long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.numeric import finite_or_null
from fieldbench.operators.timeseries import (
    MOMENTUM_COLUMNS,
    SLICE_ROWS,
    DailySeries,
    apply_sliced_windows,
)
from fieldbench.sources.files import escape_glob_path

CHANGE_LAG_ROWS = 7


def event_value_momentum(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute per-tick returns, rolling means, value changes and next-tick direction for each event type.

    All events belong to a few types, so each series is split into slices to avoid oversized window partitions. Rows
    are deduplicated, events without a timestamp are dropped, and null or non-finite values are forward-filled.
    """
    events = spark.read.parquet(f"{escape_glob_path(data_dir)}/events.parquet").dropna(
        subset="ts"
    )
    ticks = events.select(
        "event_type", "ts", "event_id", finite_or_null(F.col("value")).alias("value")
    ).distinct()

    def compute_features(df: DataFrame, series: DailySeries) -> DataFrame:
        feature_exprs = {
            "value_change": series.diff(F.col("value"), CHANGE_LAG_ROWS),
            "has_changed": series.change_flag(F.col("value")),
            "next_up": series.next_direction(F.col("ret")),
        }
        feature_cols = [column.alias(name) for name, column in feature_exprs.items()]
        return series.with_momentum(df, "last_value").select(
            *series.columns, "last_value", *MOMENTUM_COLUMNS, *feature_cols
        )

    input_df = ticks.withColumn("last_value", F.col("value"))
    order_cols = ["ts", "event_id", "value"]
    return apply_sliced_windows(
        input_df,
        ["event_type"],
        order_cols,
        compute_features,
        fill=["last_value"],
        slice_rows=slice_rows,
    )
