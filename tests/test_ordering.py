import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldbench.operators.distribution import percentiles
from fieldbench.operators.ordering import (
    RangePartitionedWindow,
    compute_key_ranges,
    find_keys_at_ranks,
    get_latest_records,
    rank_rows,
    top_k,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a skewed DataFrame in which two thirds of the rows have a null group key."""
    group = F.when(F.col("id") % 3 == 0, F.col("id") % 50)
    return spark.range(6000).select(
        "id", group.alias("group"), (F.xxhash64("id") % 100).alias("value")
    )


def test_range_partitioned_window_matches_native_window(skewed):
    order = [F.desc("value"), F.asc("id")]
    range_window = RangePartitionedWindow(skewed, ["group"], order)
    window = Window.partitionBy("group").orderBy(*order)
    df = range_window.following(
        range_window.running_totals(
            range_window.positions(range_window.rows, "place"), ["value"]
        ),
        ["id"],
    )
    native_cols = [
        F.row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("group")),
    ]
    assert_rows_equal(
        range_window.finish(df),
        collect_tuples(skewed.select("*", *native_cols, F.lead("id").over(window))),
    )


def test_skewed_group_is_spread_across_partitions(skewed):
    range_window = RangePartitionedWindow(skewed, ["group"], [F.asc("id")])
    assert (
        max(
            size
            for _, size in collect_tuples(
                range_window.rows.groupBy(F.spark_partition_id()).count()
            )
        )
        < 6000 / 4
    )


def test_rank_rows_without_grouping(skewed):
    assert_rows_equal(
        rank_rows(skewed.select("id"), [F.desc("id")], "place"),
        [(n, 6000 - n) for n in range(6000)],
    )


@pytest.mark.parametrize("k", [3, 1500])
@pytest.mark.parametrize("by", [[], ["group"]], ids=str)
def test_top_k(skewed, k, by):
    order = [F.desc("value"), F.asc("id")]
    ranked_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert_rows_equal(
        top_k(skewed, order, k, "place", by),
        collect_tuples(ranked_df.where(F.col("place") <= k)),
    )


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    versions_df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (1, 2, None)], "key int, version int, note string"
    )
    assert collect_tuples(get_latest_records(versions_df, ["key"], ["version"])) == [
        (1, 2, None)
    ]


def test_find_keys_at_ranks_handles_clustered_and_extreme_keys(spark):
    rng = random.Random(0)
    mixed_magnitude_keys = [rng.getrandbits(n % 62 + 1) for n in range(900)]
    keys = sorted(
        [-(2**63), 2**63 - 1, *[7] * 500, *range(5000), *mixed_magnitude_keys]
    )
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    global_group = F.lit(None)
    key = F.col("key")
    ranks = [1, 2, 300, 3001, 6000, len(keys)]
    ranges = compute_key_ranges(df, global_group, key)
    assert find_keys_at_ranks(
        df, global_group, key, ranges, [(None, rank) for rank in ranks]
    ) == [keys[rank - 1] for rank in ranks]
    with pytest.raises(ValueError, match="no row at"):
        find_keys_at_ranks(df, global_group, key, ranges, [(None, len(keys) + 1)])


def test_percentiles_match_numpy(skewed):
    pcts = [0, 2.5, 50, 84, 100]
    groups = skewed.fillna(-1).toPandas().groupby("group")
    expected = [
        (key, float(p), len(group), np.percentile(group.value, p))
        for key, group in groups
        for p in pcts
    ]
    assert_rows_equal(
        percentiles(skewed, "value", pcts, ["group"]).fillna(-1), expected
    )
