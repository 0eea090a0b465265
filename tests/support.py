"""Test helpers for building small input tables and comparing results."""

import math
import threading
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbench.sources.tables import SCHEMAS

NAN = float("nan")


@contextmanager
def cluster_like(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def largest_join_keys():
    """Yield a list that records the maximum left-side row count per (join key, salt) for each salted join."""
    max_key_counts, original_join = [], DataFrame.join

    def instrumented_join(df, other, on=None, how=None):
        if isinstance(on, list) and isinstance(on[-1], str) and on[-1] == "_salt":
            max_key_counts.append(
                df.groupBy(*on).count().agg(F.max("count")).first()[0] or 0
            )
        return original_join(df, other, on, how)

    with mock.patch.object(DataFrame, "join", instrumented_join):
        yield max_key_counts


@contextmanager
def counting_fits(stop_after: float = math.inf):
    """Yield a list of tree counts, one per random forest fit. Fits beyond ``stop_after`` raise InterruptedError."""
    tree_counts = []
    original_fit = RandomForestRegressor.fit

    def instrumented_fit(estimator, df):
        with lock:
            if len(tree_counts) >= stop_after:
                raise InterruptedError
            tree_counts.append(estimator.getNumTrees())
        return original_fit(estimator, df)

    lock = threading.Lock()
    with mock.patch.object(RandomForestRegressor, "fit", instrumented_fit):
        yield tree_counts


def append_to_tables(data_dir, **tables) -> str:
    """Append a Parquet file to each named table. Rows are dicts; omitted columns are written as null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_parquet_rows(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_table_rows(data_dir, name) -> list[dict]:
    return read_parquet_rows(Path(data_dir) / f"{name}.parquet")


def run_sql(data_dir, sql) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df) -> list[tuple]:
    return list(zip(*df.toArrow().to_pydict().values()))


def collect_stream(stream_df) -> list[tuple]:
    """Run a streaming query over all available input and return its output rows."""
    query_name = f"streamed_{uuid.uuid4().hex}"
    stream_df.writeStream.format("memory").queryName(query_name).trigger(
        availableNow=True
    ).start().awaitTermination()
    return collect_tuples(stream_df.sparkSession.table(query_name))


def assert_rows_equal(df, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def fit_reference_logistic(x, labels, positive_weight=1.0, c=1.0) -> np.ndarray:
    """Fit ridge logistic regression by IRLS with step size 0.5 and return the intercept and coefficients."""
    design = np.c_[np.ones(len(x)), x]
    weights = np.where(labels == 1, positive_weight, 1.0)
    ridge = np.diag([0.0] + [1 / c] * x.shape[1])
    theta = np.zeros(design.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(design @ theta / 2)) / 2
        gradient = design.T @ (weights * (p - labels)) + ridge @ theta
        theta -= (
            np.linalg.solve(
                (design.T * (weights * p * (1 - p))) @ design + ridge, gradient
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return theta


def _sort_key(row):
    """Sort by exact-valued columns first, so floating-point noise cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    return (
        exact_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(actual, wanted, tolerance) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, wanted)
        )
    if isinstance(actual, float) and isinstance(wanted, (float, int)):
        return math.isclose(actual, wanted, rel_tol=tolerance, abs_tol=tolerance)
    return actual == wanted
