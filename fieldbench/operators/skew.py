"""Joins for skewed tables, where a single key may account for a large share of the rows."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column

ROWS_PER_SALT = 1_000
# Salt only the largest groups to bound the hot key list. Any other group holds under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000
# Maximum size, in 64-bit words, of the Bloom filter bitmap that ``join_as_struct`` broadcasts.
BITMAP_WORDS = 2**20
# Per-row overhead in a broadcast table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 8
# Byte multipliers for the unit suffixes in Spark size settings.
_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def can_broadcast(df: DataFrame) -> bool:
    """Whether a stored table, as measured, is within ``spark.sql.autoBroadcastJoinThreshold``.

    A negative threshold turns broadcasts off, and then the table is not read.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        "(-?[0-9]+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    max_bytes = int(amount) * _UNIT_BYTES[unit]
    if max_bytes < 0:
        return False
    ((n_bytes,),) = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).collect()
    return (n_bytes or 0) <= max_bytes


def join_as_struct(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    struct_name: str,
    how: str = "left",
) -> DataFrame:
    """Add the row of the materialized ``lookup_df`` whose first column equals ``key`` as the struct ``struct_name``.

    Intended for left or inner joins of wide rows on an unskewed key, such as an ID. A Bloom filter on the lookup
    keys lets rows that cannot match skip the shuffle, unless there are enough keys to saturate the filter.
    """
    lookup_key = column(lookup_df.columns[0])
    key = key.cast(lookup_df.schema[0].dataType)
    key_alias = temp_column_name()
    entries_df = lookup_df.select(
        lookup_key.alias(key_alias), F.struct("*").alias(struct_name)
    ).hint("shuffle_hash")
    candidates_df, unmatched_df = _split_by_bloom_filter(df, key, lookup_df, lookup_key)
    joined_df = candidates_df.join(entries_df, key == F.col(key_alias), how).drop(
        key_alias
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.union(unmatched_df.withColumn(struct_name, F.lit(None)))
    )


def join_skewed_groups(
    rows: DataFrame,
    groups_df: DataFrame,
    key: str,
    salt_columns: list[str],
    how: str = "inner",
    is_partial: bool = False,
) -> DataFrame:
    """Join ``rows`` to the materialized ``groups_df``, whose ``size`` column holds each group's row count.

    ``groups_df`` is broadcast if it is small. Otherwise the entries for each hot key are replicated once per
    ``ROWS_PER_SALT`` rows, and ``rows`` is salted by a hash of ``salt_columns``. Null keys never match.

    Set ``is_partial`` if hot keys may be missing from ``groups_df``. Group sizes are then computed from ``rows``,
    and for inner joins a Bloom filter drops most non-matching rows before the shuffle.
    """
    if can_broadcast(groups_df):
        return rows.join(F.broadcast(groups_df), key, how)
    if is_partial and how == "inner":
        rows, _ = _split_by_bloom_filter(rows, F.col(key), groups_df, F.col(key))
    sizes_df = (
        rows.groupBy(key).agg(F.count("*").alias("size")) if is_partial else groups_df
    )
    hot_keys_df = sizes_df.filter(F.col("size") > ROWS_PER_SALT).select(
        key, F.ceil(F.col("size") / ROWS_PER_SALT).alias("_n")
    )
    hot_keys_df = F.broadcast(
        hot_keys_df.distinct().orderBy(F.desc("_n"), key).limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_n", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), n_salts)
    )
    replicated_df = groups_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_n")
        .join(replicated_df.drop("_n").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def _split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key definitely is not."""
    if lookup_df.count() > 64 * BITMAP_WORDS:
        return df, df.limit(0)
    word_column = temp_column_name()
    bits_column = temp_column_name()
    bitmap_df = lookup_df.groupBy(_bloom_word_index(lookup_key).alias(word_column)).agg(
        F.bit_or(_bloom_bit_mask(lookup_key)).alias(bits_column)
    )
    probed_df = df.join(
        F.broadcast(bitmap_df), _bloom_word_index(key) == F.col(word_column), "left"
    ).drop(word_column)
    may_match = (
        F.coalesce(F.col(bits_column), F.lit(0)).bitwiseAND(_bloom_bit_mask(key)) != 0
    )
    return probed_df.filter(may_match).drop(bits_column), probed_df.filter(
        ~may_match
    ).drop(bits_column)


def _bloom_word_index(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 6) % BITMAP_WORDS


def _bloom_bit_mask(key: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
