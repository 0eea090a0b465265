"""Helpers for building and updating map columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbench.functions.columns import column


def columns_to_map(column_names: Sequence[str]) -> Column:
    """Build a map from column name to value, omitting null values."""
    map_col = F.map_from_arrays(
        F.lit(list(column_names)), F.array(*map(column, column_names))
    )
    return F.map_filter(map_col, lambda _, value: value.isNotNull())


def map_remove_key(map_col: Column, key: Column) -> Column:
    return F.map_filter(map_col, lambda entry_key, _: ~entry_key.eqNullSafe(key))


def map_put(map_col: Column, key: Column, value: Column) -> Column:
    """Add or replace an entry. A null key or value leaves the map unchanged."""
    updated = F.map_concat(map_remove_key(map_col, key), F.create_map(key, value))
    return F.when(key.isNotNull() & value.isNotNull(), updated).otherwise(map_col)


def map_argmin(map_col: Column) -> Column:
    """Return the key with the smallest value, or null for an empty map. Ties resolve to the smallest key."""
    value_key_pairs = F.arrays_zip(
        F.map_values(map_col).alias("value"), F.map_keys(map_col).alias("key")
    )
    return F.array_min(value_key_pairs)["key"]
