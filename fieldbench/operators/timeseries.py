"""Returns, lags and rolling means for daily and arbitrarily long time series. Offsets are in rows, not days."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.numeric import binarize
from fieldbench.operators.ordering import RangePartitionedWindow

MOMENTUM_SPANS = (3, 5, 10)
MOMENTUM_COLUMNS = ["ret", "ret_1", *(f"ret_{span}" for span in MOMENTUM_SPANS)]
SLICE_ROWS = 100_000


class DailySeries:
    """Window expressions over a table with one row per series and day. They all share one shuffle and sort.

    Each window partition holds at most 366 rows per year, however often a day was delivered. Deduplicate revised
    and repeated records first with ``ordering.get_latest_records``, an aggregation that distributes a hot series
    by day. For series of unbounded length, use these expressions through ``apply_sliced_windows``.
    """

    def __init__(
        self, keys: Sequence[str], date_column: str, *tie_breakers: str
    ) -> None:
        self.columns = [*keys, date_column, *tie_breakers]
        self._window = Window.partitionBy(*keys).orderBy(date_column, *tie_breakers)

    def lagged(self, value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self._window)

    def forward_filled(self, value: Column) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return F.last(value, ignorenulls=True).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def diff(self, value: Column, offset: int = 1) -> Column:
        return value - self.lagged(value, offset)

    def pct_change(self, value: Column) -> Column:
        """Return the relative change from the previous row, or null if the previous value is absent, null or 0."""
        return F.try_divide(value, self.lagged(value)) - 1

    def rolling_mean(self, value: Column, window_size: int) -> Column:
        """Return the mean of the last ``window_size`` values, including the current one, or null if any is missing."""
        frame = self._window.rowsBetween(1 - window_size, 0)
        return F.when(
            F.count(value).over(frame) == window_size,
            F.sum(value).over(frame) / window_size,
        )

    def change_flag(self, value: Column) -> Column:
        """Return 1 if the value differs from the previous row's or either is missing, otherwise 0."""
        return F.when(value == self.lagged(value), 0).otherwise(1)

    def next_direction(self, change: Column) -> Column:
        """Return 1 if the next row's ``change`` is positive, otherwise 0 (including for the last row)."""
        return binarize(F.lead(change).over(self._window), 0, inclusive=False)

    def is_last(self) -> Column:
        """Return whether the row is the last in its series, meaning its next direction is not yet known."""
        return F.lead(F.lit(False), 1, True).over(self._window)

    def with_momentum(self, df: DataFrame, price_column: str) -> DataFrame:
        """Add ``filled_price`` and ``MOMENTUM_COLUMNS``: the return, lagged return and rolling mean returns."""
        ret = F.col("ret")
        rolling_means = {
            f"ret_{span}": self.rolling_mean(ret, span) for span in MOMENTUM_SPANS
        }
        return (
            df.withColumn("filled_price", self.forward_filled(F.col(price_column)))
            .withColumn("ret", self.pct_change(F.col("filled_price")))
            .withColumns({"ret_1": self.lagged(ret), **rolling_means})
        )


def apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_func: Callable[[DataFrame, DailySeries], DataFrame],
    fill: Sequence[str] = (),
    rows_before: int = max(MOMENTUM_SPANS),
    rows_after: int = 1,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Evaluate ``window_func(df, DailySeries(keys, *order_by))`` without shuffling a whole series to one task.

    Each series is split into slices of ``slice_rows`` rows. Slices are padded with ``rows_before`` and ``rows_after``
    overlapping rows to cover the lookback and lookahead of ``window_func``, and the padding is dropped afterwards.
    ``order_by`` must have no ties, and ``window_func`` must preserve the columns in ``DailySeries.columns``.

    Only forward fill has an unbounded lookback, so the ``fill`` columns are forward-filled before slicing.
    """
    window = RangePartitionedWindow(df, keys, list(map(F.col, order_by)))
    numbered_df = window.positions(window.rows, "_position")
    numbered_df = window.finish(
        window.forward_filled(numbered_df, fill) if fill else numbered_df
    )

    def get_slice_index(offset: int) -> Column:
        return F.floor(
            F.greatest(F.col("_position") - 1 + offset, F.lit(0)) / slice_rows
        )

    padded_df = numbered_df.withColumn(
        "_part",
        F.explode(
            F.sequence(get_slice_index(-rows_after), get_slice_index(rows_before))
        ),
    )
    sliced_df = padded_df.withColumn(
        "_is_own", F.col("_part") == get_slice_index(0)
    ).drop("_position")
    result_df = window_func(
        sliced_df, DailySeries([*keys, "_part"], *order_by, "_is_own")
    )
    return result_df.filter(F.col("_is_own")).drop("_part", "_is_own")
