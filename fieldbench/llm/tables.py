"""Checkpointing and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.operators.skew import temp_column_name
from fieldbench.runtime import checkpoint


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then let the executors clean up its upstream shuffle files."""
    result = checkpoint(df)
    df.rdd.cleanShuffleDependencies()
    return result


def with_struct_fields(df: DataFrame, struct: Column, **aliases: str) -> DataFrame:
    """Evaluate ``struct`` once and add its fields as columns, renamed per ``aliases`` and overwriting existing ones."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = {
        aliases.get(name, name): F.col(temp_col)[name]
        for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)
