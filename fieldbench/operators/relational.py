"""Lookups, membership tests, alignment and set comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.runtime import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
NUM_SALTS = 64

# Membership predicate for each set operation, given whether an element is in the first and second sets.
SET_OPERATIONS = {
    "union": lambda first, second: first | second,
    "intersection": lambda first, second: first & second,
    "dropped": lambda first, second: first & ~second,
    "added": lambda first, second: ~first & second,
    "symmetric": lambda first, second: first != second,
}


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    broadcast_threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Apply ``join_null_safe`` to a possibly skewed DataFrame and a lookup table with few rows per key.

    The lookup table is broadcast if its measured size is within the threshold. Otherwise it is replicated
    ``NUM_SALTS`` times and ``df`` is salted by a hash of ``row_id``, spreading each hot key over that many tasks.
    """
    ((n_bytes,),) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()
    if (n_bytes or 0) <= broadcast_threshold_bytes:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(NUM_SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    ).hint("merge")
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
    found: str,
    row_id: str,
) -> DataFrame:
    """Add the columns named in ``defaults`` from ``lookup_df``, plus a match flag named by ``found``.

    ``lookup_df`` must have unique keys. Defaults apply only to unmatched keys; nulls in matched rows are preserved.
    """
    entries_df = lookup_df.select(
        *keys, F.lit(True).alias(found), *map(column, defaults)
    )
    is_found = F.col(found).isNotNull()
    values = {
        name: F.when(is_found, column(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return broadcast_or_salted_join(df, entries_df, keys, row_id, "left").withColumns(
        {found: is_found, **values}
    )


def add_membership_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], found: str, row_id: str
) -> DataFrame:
    """Add a flag named by ``found`` indicating whether the row's keys exist in ``other``, using null-safe equality."""
    return lookup(
        df, checkpoint(other.select(*keys).distinct()), keys, {}, found, row_id
    )


def align_sources(
    df: DataFrame,
    id_columns: Sequence[str],
    source_column: str,
    sources: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Pivot values from several sources into one row per ID, equivalent to a full outer join in one shuffle.

    Adds ``has_<source>`` and ``<source>_<value_column>`` for each source. Duplicate IDs within a source must have
    the same value.
    """
    aggregations = []
    for source in sources:
        is_from_source = F.col(source_column) == source
        aggregations.append(F.bool_or(is_from_source).alias(f"has_{source}"))
        aggregations.append(
            F.max(F.when(is_from_source, column(value_column))).alias(
                f"{source}_{value_column}"
            )
        )
    return (
        df.filter(F.col(source_column).isin(*sources))
        .groupBy(*id_columns)
        .agg(*aggregations)
    )


def compare_sets(
    df: DataFrame, member_columns: Sequence[str], in_first: Column
) -> DataFrame:
    """Compute all ``SET_OPERATIONS`` between the members of rows matching ``in_first`` and those of the other rows.

    Returns one row per ``set_operation`` and member, with the member's ``n_rows``. All operations share one shuffle.
    """
    members_df = df.groupBy(*member_columns).agg(
        F.bool_or(in_first).alias("_first"),
        F.bool_or(~in_first).alias("_second"),
        F.count("*").alias("n_rows"),
    )
    labels = [
        F.when(predicate(F.col("_first"), F.col("_second")), name)
        for name, predicate in SET_OPERATIONS.items()
    ]
    return members_df.select(
        F.explode(F.array_compact(F.array(*labels))).alias("set_operation"),
        *member_columns,
        "n_rows",
    )


def join_within_budget(
    left: DataFrame,
    right: DataFrame,
    left_cost: str,
    right_cost: str,
    budget: float,
    n_buckets: int = 32,
) -> DataFrame:
    """Return the pairs of left and right rows whose costs sum to at most ``budget``.

    Right rows are bucketed by cost and each left row joins only the buckets within its remaining budget, so the
    work scales with the output size rather than the Cartesian product. With so few buckets every join key is hot,
    so the join uses ``broadcast_or_salted_join``.
    """
    bucket_width = max(abs(budget), 1) / n_buckets

    def bucketize(cost: Column) -> Column:
        return F.greatest(
            F.lit(0), F.least(F.floor(cost / bucket_width), F.lit(n_buckets + 1))
        )

    candidate_buckets = F.sequence(F.lit(0), bucketize(budget - F.col(left_cost)))
    probe_df = left.select(
        "*",
        F.xxhash64(*left.columns).alias("_row"),
        F.explode(candidate_buckets).alias("_band"),
    )
    pairs_df = broadcast_or_salted_join(
        probe_df,
        right.withColumn("_band", bucketize(F.col(right_cost))),
        ["_band"],
        row_id="_row",
    )
    return pairs_df.filter(F.col(left_cost) + F.col(right_cost) <= budget).drop(
        "_row", "_band"
    )
