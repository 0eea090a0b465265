"""Skew-tolerant ranks, running totals and order statistics for groups of any size.

A standard window processes each group in a single task. These operators avoid that, so one group may hold
most of the table.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.operators.relational import join_null_safe
from fieldbench.runtime import checkpoint, collect_bounded

MAX_STRATA = 64
_BUCKET_BITS = 12
_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_whole"


class RangePartitionedWindow:
    """Window functions over a DataFrame range-partitioned by ``(by, order)``, for very large groups.

    Each window is evaluated within a partition (slice), then corrected using the group's other partitions. Only
    groups that span a boundary need this, so there are at most twice as many corrections as partitions and they
    are broadcast. Range boundaries are sampled; the checkpoint ensures every consumer sees the same partitions.

    ``rows`` may be filtered or given extra columns before it is passed to the methods. ``order`` must have no ties.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str], order: Sequence[Column]
    ) -> None:
        partitioned_df = df.repartitionByRange(*by, *order)
        self.rows = checkpoint(
            partitioned_df.withColumns(
                {_SLICE_COLUMN: F.spark_partition_id(), _GLOBAL_GROUP_COLUMN: F.lit(0)}
            )
        )
        self._by = list(by) or [_GLOBAL_GROUP_COLUMN]
        self._is_split = self.rows.rdd.getNumPartitions() > 1
        self._inside = Window.partitionBy(_SLICE_COLUMN, *self._by).orderBy(*order)
        self._across = Window.partitionBy(*self._by).orderBy(_SLICE_COLUMN)

    def running_totals(self, df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
        """Add per-group ``running_<name>`` (including the current row) and ``total_<name>`` for each amount column."""
        running_window = self._inside.rowsBetween(Window.unboundedPreceding, 0)
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        local_sums, offsets = {}, {}
        for name in amount_cols:
            local_sums[f"running_{name}"] = F.sum(name).over(running_window)
            local_sums[f"total_{name}"] = F.sum(name).over(
                self._inside.rowsBetween(*unbounded_frame)
            )
            offsets[f"running_{name}"] = F.sum(name).over(self._across) - F.col(name)
            offsets[f"total_{name}"] = F.sum(name).over(
                self._across.rowsBetween(*unbounded_frame)
            ) - F.col(name)
        subtotals_df = df.groupBy(_SLICE_COLUMN, *self._by).agg(
            *[F.sum(name).alias(name) for name in amount_cols]
        )
        return self._corrected(
            df.withColumns(local_sums), subtotals_df, offsets, _add_offset
        )

    def positions(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, the 1-based row number within each group."""
        numbered_df = df.withColumn(
            output_col, F.row_number().over(self._inside).cast("bigint")
        )
        offset = F.sum("count").over(self._across) - F.col("count")
        return self._corrected(
            numbered_df,
            df.groupBy(_SLICE_COLUMN, *self._by).count(),
            {output_col: offset},
            _add_offset,
        )

    def following(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next_<name>``, each column's lead value (null in a group's last row). Columns must be non-null."""
        lead_df = df.withColumns(
            {f"next_{name}": F.lead(name).over(self._inside) for name in columns}
        )
        first_rows_df = df.withColumn(
            "_place", F.row_number().over(self._inside)
        ).filter(F.col("_place") == 1)
        next_partition_values = {
            f"next_{name}": F.lead(name).over(self._across) for name in columns
        }
        return self._corrected(
            lead_df, first_rows_df, next_partition_values, F.coalesce
        )

    def forward_filled(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the group's last non-null value."""
        running_window = self._inside.rowsBetween(Window.unboundedPreceding, 0)
        filled_df = df.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in columns
            }
        )
        last_rows_df = filled_df.withColumn(
            "_is_last", F.lead(F.lit(False), 1, True).over(self._inside)
        ).filter(F.col("_is_last"))
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        carry_values = {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in columns
        }
        return self._corrected(filled_df, last_rows_df, carry_values, F.coalesce)

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        return df.drop(_SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)

    def _corrected(
        self,
        df: DataFrame,
        summary_df: DataFrame,
        corrections: Mapping[str, Column],
        combine,
    ) -> DataFrame:
        if not self._is_split:
            return df
        join_keys = [_SLICE_COLUMN, *self._by]
        carry_cols = [
            expr.alias(f"_carry_{name}") for name, expr in corrections.items()
        ]
        n_partitions = F.count("*").over(Window.partitionBy(*self._by))
        carry_df = summary_df.select(
            *join_keys, *carry_cols, n_partitions.alias("_slices")
        ).filter(F.col("_slices") > 1)
        joined_df = join_null_safe(
            df, F.broadcast(carry_df.drop("_slices")), join_keys, "left"
        )
        corrected_cols = {
            name: combine(F.col(name), F.col(f"_carry_{name}")) for name in corrections
        }
        return joined_df.withColumns(corrected_cols).drop(
            *[f"_carry_{name}" for name in corrections]
        )


def _add_offset(local: Column, elsewhere: Column) -> Column:
    return local + F.coalesce(elsewhere, F.lit(0))


def rank_rows(
    df: DataFrame, order: Sequence[Column], rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number in ``order``, within each ``by`` group or over all rows."""
    window = RangePartitionedWindow(df, by, order)
    return window.finish(window.positions(window.rows, rank_col))


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with their 1-based rank in ``rank_col``.

    For ``k`` up to the window group limit threshold, Spark keeps only ``k`` rows per group in each input partition
    before the shuffle, so skewed groups cost nothing extra. Larger ``k`` falls back to range-partitioned ranking.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if by and k <= group_limit_threshold:
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = rank_rows(
            df if by else df.orderBy(*order).limit(k), order, rank_col, by
        )
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Rows with the same key and version must be exact duplicates."""
    version = (
        F.struct(*version_cols) if len(version_cols) > 1 else F.col(version_cols[0])
    )
    latest_values = [
        F.max_by(column(name), version).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*map(column, df.columns))


@dataclass(frozen=True)
class KeyRange:
    """A range of ``count`` rows with keys from ``low`` to ``high``, inclusive."""

    count: int
    low: int
    high: int


def in_stratum(stratum: Column, value: Hashable) -> Column:
    return (
        stratum.isNull() if value is None else stratum.isNotNull() & stratum.isin(value)
    )


def compute_key_ranges(
    df: DataFrame, stratum: Column, key: Column
) -> dict[Hashable, KeyRange]:
    """Collect the row count and integer ``key`` range of each stratum, for a few strata such as label classes."""
    summary_df = df.groupBy(stratum.alias("stratum")).agg(
        F.count("*"), F.min(key), F.max(key)
    )
    return {
        value: KeyRange(*stats)
        for value, *stats in collect_bounded(summary_df, MAX_STRATA, "strata")
    }


def find_keys_at_ranks(
    df: DataFrame,
    stratum: Column,
    key: Column,
    ranges: Mapping[Hashable, KeyRange],
    targets: Sequence[tuple[Hashable, int]],
) -> list[int]:
    """Return the key at each ``(stratum, rank)`` target, where ranks are 1-based in ascending key order.

    Each pass counts the rows in 4,096 buckets of the remaining range and narrows the search to one bucket. Only
    counts are shuffled, and 64-bit keys take at most six passes; the rows are never sorted.
    """
    searches = [_RankSearch(value, rank, ranges[value]) for value, rank in targets]
    while pending := [search for search in searches if search.answer is None]:
        bucket_exprs = [
            F.when(
                search.covers(stratum, key),
                F.struct(
                    F.lit(index).alias("search"),
                    search.bucket(key).alias("bucket"),
                    key.alias("key"),
                ),
            )
            for index, search in enumerate(pending)
        ]
        candidates_df = df.select(F.inline(F.array(*bucket_exprs))).filter(
            F.col("search").isNotNull()
        )
        histogram = (
            candidates_df.groupBy("search", "bucket")
            .agg(F.count("*"), F.min("key"), F.max("key"))
            .toArrow()
        )
        sorted_buckets = sorted(zip(*histogram.to_pydict().values()))
        for index, search in enumerate(pending):
            search.narrow(
                [
                    KeyRange(*stats)
                    for search_index, _, *stats in sorted_buckets
                    if search_index == index
                ]
            )
    return [search.answer for search in searches]


@dataclass
class _RankSearch:
    """State of a search for the key at rank ``position`` among a stratum's keys in the range ``within``."""

    stratum: Hashable
    position: int
    within: KeyRange

    @property
    def answer(self) -> int | None:
        if self.position == 1 or self.within.low == self.within.high:
            return self.within.low
        return self.within.high if self.position == self.within.count else None

    def covers(self, stratum: Column, key: Column) -> Column:
        return in_stratum(stratum, self.stratum) & key.between(
            self.within.low, self.within.high
        )

    def bucket(self, key: Column) -> Column:
        width_bits = (self.within.high - self.within.low).bit_length()
        return F.shiftright(key.cast("bigint"), max(width_bits - _BUCKET_BITS, 0))

    def narrow(self, buckets: Sequence[KeyRange]) -> None:
        for bucket in buckets:
            if 1 <= self.position <= bucket.count:
                self.within = bucket
                return
            self.position -= bucket.count
        raise ValueError(
            f"Stratum {self.stratum!r} has no row at the position asked for."
        )
