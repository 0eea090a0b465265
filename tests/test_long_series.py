import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldbench.operators.timeseries import apply_sliced_windows
from fieldbench.plans import gas, ticks, ticks_sql
from tests.support import NAN, assert_matches_sql, assert_rows_equal, collect_tuples


def test_sliced_hub_features_match_unsliced(spark, damaged_data, like_a_cluster):
    expected = collect_tuples(
        gas.gas_direction_features(spark, damaged_data, drop_last=True)
    )
    assert_rows_equal(
        gas.gas_direction_features(spark, damaged_data, drop_last=True, slice_rows=25),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("slice_rows", [3, 64])
def test_momentum_handles_nulls_ties_and_duplicates_across_slices(
    spark, tmp_path, like_a_cluster, slice_rows
):
    rng = random.Random(1)
    start = datetime.datetime(2024, 3, 10)
    rows = [
        {
            "event_id": n // 2,
            "ts": start + datetime.timedelta(seconds=n // 5) if n % 97 else None,
            "event_type": rng.choice(["hot"] * 8 + ["cold", None]),
            "value": (
                None
                if n < 30 or 300 < n < 900
                else rng.choice([None, NAN, 0.0, 1.0, 1.0, rng.random()])
            ),
        }
        for n in range(1_200)
    ]
    pq.write_table(
        pa.Table.from_pylist(rng.sample(rows, len(rows)) + rows[:50]),
        tmp_path / "events.parquet",
    )
    assert_matches_sql(
        ticks.event_value_momentum(spark, tmp_path, slice_rows),
        tmp_path,
        ticks_sql.VALUE_MOMENTUM_SQL,
    )


def test_window_size_is_bounded_by_slice_plus_overlap(spark):
    def add_lag_count(df, series):
        return df.withColumn(
            "n_before",
            sum(series.lagged(F.lit(1), n).isNotNull().cast("int") for n in (110, 111)),
        )

    lag_counts_df = apply_sliced_windows(
        spark.range(5_000), [], ["id"], add_lag_count, rows_before=11, slice_rows=100
    )
    assert collect_tuples(lag_counts_df.agg(F.count("*"), F.max("n_before"))) == [
        (5_000, 1)
    ]


def test_momentum_matches_reference_sql(spark, sample_data):
    assert_matches_sql(
        ticks.event_value_momentum(spark, sample_data),
        sample_data,
        ticks_sql.VALUE_MOMENTUM_SQL,
    )
