"""Exact-size samples, train/test splits and cross-validation folds.

Random samples and splits rank rows by a hash of their unique IDs and find the cutoff hash. The result is a
row-level predicate that needs no shuffle and is deterministic regardless of row order, partitioning or retries.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.draws import RandomColumnGenerator
from fieldbench.functions.numeric import sum_columns, flag
from fieldbench.operators.ordering import (
    KeyRange,
    in_stratum,
    compute_key_ranges,
    find_keys_at_ranks,
)

SPLIT = "data_split"


def in_split(name: str) -> Column:
    """Return a predicate that selects the rows of the named split."""
    return F.col(SPLIT) == name


def class_sizes(
    df: DataFrame, label_column: str, conditions: Sequence[Column]
) -> list[tuple[int, int]]:
    """Count the rows with label 0 and label 1 for each condition in a single pass."""
    counts = [
        F.array(
            *[
                F.count_if(condition & (F.col(label_column) == value))
                for value in (0, 1)
            ]
        )
        for condition in conditions
    ]
    return [tuple(sizes) for sizes in df.agg(*counts).collect()[0]]


def sample_n(df: DataFrame, id_columns: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer than ``n``."""
    key = RandomColumnGenerator(id_columns, seed).key("sample")
    single_stratum = F.lit(True)
    ranges = compute_key_ranges(df, single_stratum, key)
    sample_sizes = {name: min(n, key_range.count) for name, key_range in ranges.items()}
    return df.filter(_is_sampled(df, single_stratum, key, ranges, sample_sizes))


def random_split(
    df: DataFrame,
    id_columns: Sequence[str],
    test_share: float,
    seed: int,
    stratify: str | None = None,
) -> DataFrame:
    """Add ``data_split``: 'test' for exactly ``ceil(test_share * n)`` random rows, 'train' for the rest.

    If ``stratify`` is set, test rows are allocated across that column's classes by the largest remainder method.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1.")
    key = RandomColumnGenerator(id_columns, seed).key("split")
    stratum = F.col(stratify) if stratify else F.lit(True)
    ranges = compute_key_ranges(df, stratum, key)
    n_rows = sum(key_range.count for key_range in ranges.values())
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    test_sizes = {
        name: n_test * key_range.count // n_rows for name, key_range in ranges.items()
    }
    strata_by_remainder = sorted(
        ranges, key=lambda name: (-(n_test * ranges[name].count % n_rows), str(name))
    )
    for name in strata_by_remainder[: n_test - sum(test_sizes.values())]:
        test_sizes[name] += 1
    return df.withColumn(
        SPLIT,
        F.when(_is_sampled(df, stratum, key, ranges, test_sizes), "test").otherwise(
            "train"
        ),
    )


def time_split(df: DataFrame, time_column: str, cutoff: datetime.date) -> DataFrame:
    """Add ``data_split``: 'train' before ``cutoff`` and 'test' on or after it."""
    return df.withColumn(
        SPLIT,
        F.when(F.col(time_column) < cutoff, "train").when(
            F.col(time_column) >= cutoff, "test"
        ),
    )


def split_summary(
    df: DataFrame, time_column: str, label_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, date range and class balance of the train and test sets of a time-based split."""
    n_rows, n_up = F.count("*"), F.sum(label_column)
    return df.groupBy(*by, SPLIT).agg(
        n_rows.alias("n_rows"),
        F.min(time_column).alias("first_date"),
        F.max(time_column).alias("last_date"),
        n_up.alias("n_up"),
        (n_up / n_rows).alias("up_share"),
        (1 - n_up / n_rows).alias("down_share"),
    )


def assign_stratified_folds(
    df: DataFrame, id_column: str, label_column: str, k: int
) -> DataFrame:
    """Add ``fold`` by splitting each class, ordered by integer ID, into ``k`` contiguous blocks of near-equal size.

    Fold sizes are allocated round-robin, taking the classes in order of first appearance, so they differ by at
    most one, both overall and per class.
    """
    stratum = F.col(label_column)
    key = F.col(id_column)
    ranges = compute_key_ranges(df, stratum, key)
    fold_starts, n_assigned = [], 0
    for name, key_range in sorted(ranges.items(), key=lambda item: item[1].low):
        fold_sizes = [
            len(range((fold - n_assigned) % k, key_range.count, k))
            for fold in range(k - 1)
        ]
        fold_starts += [
            (name, offset + 1)
            for offset in accumulate(fold_sizes)
            if offset < key_range.count
        ]
        n_assigned += key_range.count
    start_ids = find_keys_at_ranks(df, stratum, key, ranges, fold_starts)
    boundary_conditions = [
        in_stratum(stratum, name) & (key >= start)
        for (name, _), start in zip(fold_starts, start_ids)
    ]
    return df.withColumn(
        "fold", sum_columns([F.lit(0), *map(flag, boundary_conditions)])
    )


def expanding_folds(
    df: DataFrame, keys: Sequence[str], date_column: str, k: int
) -> DataFrame:
    """Return the train and test sizes and date ranges of ``k`` expanding-window folds for each daily series.

    Each of the last ``k`` blocks of ``floor(n / (k + 1))`` rows is a test set, with all earlier rows as its
    training set. Series that are too short produce no folds.
    """
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(date_column))
    n_rows = F.count("*").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    blocks_from_end = F.floor(
        F.try_divide(F.row_number().over(desc_window) - 1, F.floor(n_rows / (k + 1)))
    )
    blocks_df = (
        df.withColumn("_run", k - 1 - blocks_from_end)
        .filter(F.col("_run").isNotNull())
        .groupBy(*keys, F.greatest("_run", F.lit(-1)).cast("int").alias("fold"))
        .agg(
            F.count("*").alias("n_test"),
            F.min(date_column).alias("test_start"),
            F.max(date_column).alias("test_end"),
        )
    )
    train_window = (
        Window.partitionBy(*keys)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks_df.select(
        *keys,
        "fold",
        F.sum("n_test").over(train_window).alias("n_train"),
        "n_test",
        F.min("test_start").over(train_window).alias("train_start"),
        F.max("test_end").over(train_window).alias("train_end"),
        "test_start",
        "test_end",
    ).filter(F.col("fold") >= 0)


def get_pooled_fold_starts(
    df: DataFrame, date_column: str, k: int
) -> list[datetime.date]:
    """Return the first validation date of each of ``k`` expanding-window folds over the distinct dates in ``df``.

    Splitting on date boundaries keeps all rows for a date in the same set, across all series. Returns no folds
    if there are too few dates.
    """
    dates_df = df.select(date_column).distinct()
    single_stratum = F.lit(True)
    key = F.unix_date(date_column)
    ranges = compute_key_ranges(dates_df, single_stratum, key)
    n_days = sum(key_range.count for key_range in ranges.values())
    fold_size = n_days // (k + 1)
    target_ranks = [
        (True, n_days - (k - fold) * fold_size + 1) for fold in range(k) if fold_size
    ]
    epoch = datetime.date(1970, 1, 1)
    return [
        epoch + datetime.timedelta(days=start)
        for start in find_keys_at_ranks(
            dates_df, single_stratum, key, ranges, target_ranks
        )
    ]


def _is_sampled(
    df: DataFrame,
    stratum: Column,
    key: Column,
    ranges: Mapping[Hashable, KeyRange],
    sample_sizes: Mapping[Hashable, int],
) -> Column:
    """Return a predicate that selects the rows with the lowest keys in each stratum, up to its sample size."""
    target_ranks = [(name, size) for name, size in sample_sizes.items() if size > 0]
    is_sampled = F.lit(False)
    for (name, _), cutoff_key in zip(
        target_ranks, find_keys_at_ranks(df, stratum, key, ranges, target_ranks)
    ):
        is_sampled |= in_stratum(stratum, name) & (key <= cutoff_key)
    return is_sampled
