"""Arithmetic, statistics and element updates for ``array<double>`` columns. Indices are zero-based."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbench.functions.columns import bind
from fieldbench.functions.numeric import finite_or_null, is_finite


def is_valid_vector(vector: Column) -> Column:
    """Check that the array is non-empty and contains only finite numbers. Never returns null."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, is_finite), F.lit(False))


def positions(count: Column) -> Column:
    """Return the indices in ``[0, count)``. Empty when ``count`` is 0, where ``sequence`` would count down."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def arange(start: Column, stop: Column, step: Column) -> Column:
    """Return values from ``start`` (inclusive) to ``stop`` (exclusive) in increments of ``step``."""
    count = F.ceil((stop - start) / step).cast("int")
    return F.transform(positions(count), lambda i: start + i * step)


def linspace(start: Column, stop: Column, count: int) -> Column:
    """Return ``count`` evenly spaced values from ``start`` to ``stop``, inclusive."""
    return F.transform(
        positions(F.lit(count)),
        lambda i: start + (stop - start) * (i / max(count - 1, 1)),
    )


def zip_elements(
    a: Column, b: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Combine two vectors element-wise with ``func``. Non-finite results become null."""
    return F.zip_with(a, b, lambda x, y: finite_or_null(func(x, y)))


def map_elements(vector: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every element. Non-finite results become null."""
    return F.transform(vector, lambda x: finite_or_null(func(x)))


def total(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def mean(vector: Column) -> Column:
    return F.try_divide(total(vector), F.size(vector))


def population_stddev(vector: Column) -> Column:
    """Return the population standard deviation."""
    return bind(
        mean(vector),
        lambda m: F.sqrt(mean(F.transform(vector, lambda x: (x - m) * (x - m)))),
    )


def median(vector: Column) -> Column:
    lower = F.shiftright(F.size(vector) - 1, 1)
    upper = F.shiftright(F.size(vector), 1)
    return bind(
        F.sort_array(vector),
        lambda ordered: F.get(ordered, lower) / 2 + F.get(ordered, upper) / 2,
    )


def nonzero_indices(vector: Column) -> Column:
    return F.filter(positions(F.size(vector)), lambda i: F.get(vector, i) != 0)


def argmin(vector: Column) -> Column:
    """Return the index of the first occurrence of the minimum."""
    return F.array_position(vector, F.array_min(vector)).cast("int") - 1


def dot(a: Column, b: Column) -> Column:
    return total(F.zip_with(a, b, lambda x, y: x * y))


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(total(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def cross_product(a: Column, b: Column) -> Column:
    """Return the right-handed cross product, or null unless both vectors have three elements."""
    components = [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return F.when((F.size(a) == 3) & (F.size(b) == 3), F.array(*components))


def vector_sum(vectors: Column) -> Column:
    """Return the element-wise sum of a non-empty array of equal-length vectors."""

    def add(acc: Column, vector: Column) -> Column:
        return F.zip_with(acc, vector, lambda x, y: x + y)

    return bind(
        vectors,
        lambda terms: F.aggregate(F.slice(terms, 2, F.size(terms)), terms[0], add),
    )


def vector_matrix_product(vector: Column, matrix: Column) -> Column:
    """Multiply a row vector by a matrix, given as an array with one row per vector element."""

    def dot_with_column(j: Column) -> Column:
        return total(F.zip_with(vector, matrix, lambda x, row: x * F.get(row, j)))

    return F.transform(positions(F.size(matrix[0])), dot_with_column)


def take_last(vector: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(vector, F.greatest(F.size(vector) - count + 1, F.lit(1)), count)


def replace_at(vector: Column, index: Column, value: float) -> Column:
    return F.transform(vector, lambda x, i: F.when(i == index, value).otherwise(x))


def remove_at(vector: Column, index: Column) -> Column:
    return F.filter(vector, lambda _, i: i != index)


def sort_by(vector: Column, key: Callable[[Column], Column]) -> Column:
    """Sort in ascending order by ``key``. The sort is stable."""
    keyed = F.transform(
        vector,
        lambda x, i: F.struct(key(x).alias("key"), i.alias("i"), x.alias("cell")),
    )
    return F.sort_array(keyed)["cell"]
