"""Tests for columnar checkpoints, which materialise a DataFrame for repeated reads."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from fieldbench.runtime import checkpoint_columnar
from tests.support import assert_rows_equal, collect_tuples


def test_columnar_checkpoint_preserves_schema_and_rows(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, None, "x"), (2, 0.5, None)],
        "`a.b` int, `c d` double, e string",
    )
    assert (
        checkpoint_columnar(df).dtypes == df.dtypes
        and checkpoint_columnar(df.limit(0)).dtypes == df.dtypes
    )
    assert_rows_equal(checkpoint_columnar(df), collect_tuples(df))


def test_columnar_checkpoint_is_compressed(spark):
    df = spark.range(100_000).select(
        *[(F.col("id") % n / 7).alias(f"x{n}") for n in range(2, 12)]
    )
    n_bytes = sum(
        Path(urlparse(uri).path).stat().st_size
        for uri in checkpoint_columnar(df).inputFiles()
    )
    assert 0 < n_bytes < 100_000 * 10
