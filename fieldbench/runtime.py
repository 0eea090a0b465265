"""Spark runtime utilities: shared storage, checkpointing, size checks and parallel actions."""

from __future__ import annotations

import logging
import re
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbench.sources.files import escape_glob_path

log = logging.getLogger(__name__)

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="fieldbench-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_run_name() -> str:
    """Return a unique run name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory, for runs with no explicit output directory."""
    run_dir = f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{generate_run_name()}"
    log.info("%s writes to %s", job_name, run_dir)
    return run_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_columnar(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but stored as compressed Parquet, for large tables that are read many times.

    Partitioning and row order are not preserved.
    """
    spark = df.sparkSession
    path = new_run_dir(df.sparkSession, "stored")
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    renamed_df.write.parquet(path, compression="zstd")
    return (
        spark.read.schema(renamed_df.schema)
        .parquet(escape_glob_path(path))
        .toDF(*df.columns)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism so that expensive per-row work uses every core.

    Streaming DataFrames and scans with enough partitions are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.select().rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, skipping config keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_PARALLEL_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            # On failure, cancel any actions that have not started yet.
            pool.shutdown(cancel_futures=True)


def once(action: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe memoized wrapper, so that concurrent callers share a single run of ``action``."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper
