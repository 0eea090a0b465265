import pytest
from pyspark.sql import functions as F

from fieldbench.operators import skew
from fieldbench.runtime import checkpoint
from tests.support import assert_rows_equal, largest_join_keys


@pytest.fixture
def at_scale(like_a_cluster, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [
        ("-1", False),
        ("500", False),
        ("500b", False),
        ("1k", False),
        ("4KB", True),
        ("1m", True),
    ],
)
def test_can_broadcast_respects_broadcast_threshold(spark, threshold, fits):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert skew.can_broadcast(spark.range(100)) is fits
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_is_salted_across_partitions_without_losing_rows(spark, at_scale):
    keys = ["hot"] * 400 + ["cold", "cold", "unlisted", None]
    df = spark.createDataFrame(list(enumerate(keys)), "id bigint, key string")
    groups_df = checkpoint(
        df.where(F.col("key") != "unlisted")
        .groupBy("key")
        .agg(F.count("*").alias("size"))
    )
    joined_df = skew.join_skewed_groups(df, groups_df, "key", ["id"], "left")
    assert_rows_equal(
        joined_df,
        [(key, n, {"hot": 400, "cold": 2}.get(key)) for n, key in enumerate(keys)],
    )
    partition_ids = joined_df.select(
        "size", F.spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < len(keys) / 3


@pytest.mark.parametrize(
    ("how", "bitmap_words"), [("inner", 2**20), ("inner", 1), ("left", 2**20)]
)
def test_unmatched_hot_key_does_not_skew_join(
    spark, at_scale, monkeypatch, how, bitmap_words
):
    monkeypatch.setattr(skew, "BITMAP_WORDS", bitmap_words)
    df = spark.range(3_000).select("id", F.least("id", F.lit(100)).alias("key"))
    groups_df = checkpoint(
        spark.range(100).select(F.col("id").alias("key"), F.lit(1).alias("size"))
    )
    with largest_join_keys() as key_counts:
        joined_df = skew.join_skewed_groups(
            df, groups_df, "key", ["id"], how, is_partial=True
        )
    assert_rows_equal(
        joined_df,
        [
            (min(n, 100), n, 1 if n < 100 else None)
            for n in range(100 if how == "inner" else 3_000)
        ],
    )
    assert 0 < max(key_counts) < 20


@pytest.mark.parametrize(
    "bitmap_words", [1, 2, 2**20], ids=["no bitmap", "crowded bitmap", "sparse bitmap"]
)
def test_join_as_struct_matches_plain_join(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(skew, "BITMAP_WORDS", bitmap_words)
    ids = [*range(-50, 250), 3, None]
    lookup_ids = range(0, 300, 3)
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    lookup_df = spark.createDataFrame(
        [(n, -n) for n in lookup_ids], "id bigint, value bigint"
    )
    expected = [(n, -n if n in lookup_ids else None) for n in ids]
    assert_rows_equal(
        skew.join_as_struct(df, F.col("id"), lookup_df, "found").select(
            "id", "found.value"
        ),
        expected,
    )
    matched_df = skew.join_as_struct(
        df, F.col("id"), lookup_df, "found", "inner"
    ).select("id", "found.value")
    assert_rows_equal(matched_df, [row for row in expected if row[1] is not None])
