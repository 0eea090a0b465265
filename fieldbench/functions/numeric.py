"""Numeric column expressions that represent missing values consistently as null."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbench.functions.columns import column


def number(name: str) -> Column:
    """Cast the named column to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(column(name).cast("double"), F.lit(None))


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def binarize(
    value: Column, threshold: float | Column, inclusive: bool = True
) -> Column:
    """Return 1 if ``value >= threshold`` (``>`` if not ``inclusive``), else 0. Null and NaN map to 0."""
    return flag(
        ~F.isnan(value) & (value >= threshold if inclusive else value > threshold)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = sum_columns(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.try_divide(total, sum_columns(flag(value.isNotNull()) for value in values))


def floor_divmod(value: Column, divisor: float) -> tuple[Column, Column]:
    """Return the floored quotient and the remainder, which has the sign of the divisor."""
    quotient = F.floor(value / divisor)
    return quotient, value - quotient * float(divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_significant(value: Column, digits: int) -> Column:
    """Round to ``digits`` significant digits, so values that differ only by floating-point error compare equal."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{digits - 1}e", value).cast("double")
    )


def normal_pdf(x: Column, mean: Column, stddev: Column) -> Column:
    z = (x - mean) / stddev
    return F.exp(-z * z / 2) / (stddev * math.sqrt(2 * math.pi))


def population_variance(value: Column) -> Column:
    """Aggregate like ``var_pop``, but return exactly 0 for constant input.

    Plain ``var_pop`` can pick up floating-point error when partial aggregates are merged.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
