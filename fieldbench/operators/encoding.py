"""One-hot encoding into sparse vectors, for high-cardinality string columns whose levels don't fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbench.functions.columns import column
from fieldbench.functions.numeric import number
from fieldbench.operators.ordering import rank_rows
from fieldbench.operators.skew import join_skewed_groups
from fieldbench.sources.files import escape_glob_path

LEVEL_SCHEMA = "column_name string, level string, position bigint, n_rows bigint"


@dataclass(frozen=True)
class LevelDictionary:
    """A persisted lookup table of ``levels`` in ``LEVEL_SCHEMA``, which is joined to the input and never collected.

    Positions are zero-based and follow the given column order, then each column's levels in code point order.
    """

    levels: DataFrame

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], folder: str
    ) -> LevelDictionary:
        """Index the distinct non-null values of ``columns`` and write the dictionary to ``folder``."""
        exploded_df = df.select(
            F.posexplode(_to_string_array(columns)).alias("place", "level")
        )
        counts_df = (
            exploded_df.dropna()
            .groupBy("place", "level")
            .agg(F.count("*").alias("n_rows"))
        )
        ranked_df = rank_rows(counts_df, [F.col("place"), F.col("level")], "rank")
        name = F.get(F.lit(list(columns)), "place")
        position = F.col("rank") - 1
        ranked_df.select(
            name.alias("column_name"), "level", position.alias("position"), "n_rows"
        ).write.parquet(folder)
        return cls.load(df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LevelDictionary:
        return cls(spark.read.schema(LEVEL_SCHEMA).parquet(escape_glob_path(folder)))

    def encode(
        self, df: DataFrame, keep: Sequence[str], numeric: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns and a sparse MLlib ``features`` vector: the indicators, then ``numeric`` columns.

        Null or unseen levels encode as all zeros, and missing numeric values as NaN. Each column is joined
        separately. Low-cardinality columns need no shuffle; otherwise, skewed keys are salted using the ``keep``
        columns, which should therefore uniquely identify each row.
        """
        n_levels = dict(self.levels.groupBy("column_name").count().collect())
        n_indicators = sum(n_levels.values())
        numeric_values = [F.coalesce(number(name), F.lit(math.nan)) for name in numeric]
        numeric_entries = [
            _sparse_entry(F.lit(position), value)
            for position, value in enumerate(numeric_values, n_indicators)
        ]
        encoded_df = df.select(
            F.struct(*map(column, keep)).alias("kept"),
            _to_string_array(n_levels).alias("values"),
            F.array(*numeric_entries)
            .cast("array<struct<position: int, value: double>>")
            .alias("entries"),
        )
        for index, name in enumerate(n_levels):
            # Wrap the join key in a struct so that null is treated as a regular key and is also salted if skewed.
            lookup_df = self.levels.filter(F.col("column_name") == name).select(
                F.struct("level").alias("key"), "position"
            )
            keyed_df = encoded_df.withColumn(
                "key", F.struct(F.col("values")[index].alias("level"))
            )
            joined_df = join_skewed_groups(
                keyed_df, lookup_df, "key", ["kept"], "left", is_partial=True
            )
            entries = F.array_append(
                "entries", _sparse_entry(F.col("position"), F.lit(1.0))
            )
            encoded_df = joined_df.select("kept", "values", entries.alias("entries"))
        entries = F.sort_array(
            F.filter(
                "entries",
                lambda entry: entry["position"].isNotNull() & (entry["value"] != 0),
            )
        )
        return encoded_df.select(
            "kept.*",
            _sparse_vector(n_indicators + len(numeric), entries).alias("features"),
        )


def _to_string_array(columns: Iterable[str]) -> Column:
    return F.array(*[column(name).cast("string") for name in columns])


def _sparse_entry(position: Column, value: Column) -> Column:
    return F.struct(position.cast("int").alias("position"), value.alias("value"))


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector (type 0) via a JSON round trip, since Spark cannot cast a struct to a vector."""
    header = F.lit(0).alias("type"), F.lit(size).cast("int").alias("size")
    vector = F.struct(
        *header, entries["position"].alias("indices"), entries["value"].alias("values")
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]
