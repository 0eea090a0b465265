import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldbench.operators import splits
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "n_rows, share, n_test",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (50_001, 0.3, 15_001)],
)
def test_split_sizes_are_exact(spark, n_rows, share, n_test):
    assert (
        splits.random_split(spark.range(n_rows), ["id"], share, seed=1)
        .filter(splits.in_split("test"))
        .count()
        == n_test
    )


def test_stratified_split_uses_largest_remainder_allocation(spark):
    df = spark.createDataFrame(
        list(enumerate(["a"] * 11 + ["b"] * 6 + [None] * 3)), "id int, label string"
    )
    test_df = splits.random_split(df, ["id"], 0.3, seed=1, stratify="label").filter(
        splits.in_split("test")
    )
    assert Counter(row.label for row in test_df.collect()) == {"a": 3, "b": 2, None: 1}


def test_sample_is_deterministic_per_seed_regardless_of_partitioning(spark):
    def collect_sample(df, seed, n=100):
        return set(collect_tuples(splits.sample_n(df, ["id"], n, seed)))

    ids_df = spark.range(3000)
    assert collect_sample(ids_df, 1) == collect_sample(
        ids_df.orderBy(F.desc("id")).repartition(7), 1
    )
    assert (
        len(collect_sample(ids_df, 1)) == 100
        and len(collect_sample(ids_df, 1) & collect_sample(ids_df, 2)) < 20
    )
    assert len(collect_sample(ids_df, 1, n=5000)) == 3000 and not collect_sample(
        ids_df, 1, n=0
    )


@pytest.mark.parametrize(
    "labels, folds",
    [("1", "0"), ("10", "01"), ("1111000", "0012012"), ("0100100", "0001212")],
)
def test_stratified_fold_sizes_are_allocated_round_robin(spark, labels, folds):
    df = spark.createDataFrame(
        [(10 * n - 20, int(label)) for n, label in enumerate(labels)],
        "id long, label int",
    )
    assigned_rows = (
        splits.assign_stratified_folds(df, "id", "label", 3).orderBy("id").collect()
    )
    assert "".join(str(row.fold) for row in assigned_rows) == folds


def test_pooled_folds_count_distinct_days(spark):
    days = [datetime.date(2021, 1, 2 * n + 1) for n in range(13)]
    df = spark.createDataFrame([(day,) for day in days + days[:1] * 40], "day date")
    assert splits.get_pooled_fold_starts(df, "day", 5) == days[3::2]
    assert (
        splits.get_pooled_fold_starts(df.filter(F.col("day") < days[5]), "day", 5) == []
    )
