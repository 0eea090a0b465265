"""Read saved web pages as DataFrames and classify the fetches in a crawl log by outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.operators.relational import broadcast_or_salted_join
from fieldbench.runtime import ensure_min_partitions
from fieldbench.sources.files import read_landing_files

FETCH_OUTCOMES = ("no_response", "http_error", "empty", "usable")
_FIRST_ERROR_STATUS = 400


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 ``.html`` files under ``path`` for extraction, using each relative path as the ``url``."""
    html = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    return read_landing_files(spark, path, "*.html").select(
        F.col("file_path").alias("url"), html.alias("html")
    )


def read_saved_fetches(path: str, sites_df: DataFrame) -> DataFrame:
    """Read pages saved as ``<path>/<crawler>/<host>/<rest>`` into the ``fetched_pages`` schema.

    Each file becomes a successful fetch of ``https://<host>/<rest>`` at the file's modification time. ``page_id`` is a
    hash of the relative path, and ``site_id`` is looked up in ``sites_df`` by ``site_host``.
    """
    file_path = F.col("file_path")
    html = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    fetches_df = read_landing_files(sites_df.sparkSession, path).select(
        F.xxhash64(file_path).alias("page_id"),
        F.substring_index(file_path, "/", 1).alias("crawler"),
        F.get(F.split(file_path, "/"), 1).alias("site_host"),
        F.regexp_replace(file_path, r"\A[^/]*/", "https://").alias("url"),
        F.col("arrived_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        html.alias("html"),
    )
    hosts_df = (
        sites_df.dropna(subset="site_host")
        .groupBy("site_host")
        .agg(F.min("site_id").alias("site_id"))
    )
    return broadcast_or_salted_join(
        fetches_df, hosts_df, ["site_host"], row_id="page_id", how="left"
    ).drop("site_host")


def fetch_outcome() -> Column:
    """Classify each fetch as one of ``FETCH_OUTCOMES``."""
    return (
        F.when(_is_usable(), "usable")
        .when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= _FIRST_ERROR_STATUS, "http_error")
        .otherwise("empty")
    )


def filter_usable_pages(fetches_df: DataFrame) -> DataFrame:
    """Return successful fetches with a non-empty body, repartitioned if needed to parse on all cores."""
    return ensure_min_partitions(fetches_df.filter(_is_usable()))


def failed_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the fetches that scrapers skip, with the reason in ``outcome``."""
    outcomes_df = fetches_df.select(
        "page_id", "url", "fetched_at", "http_status", fetch_outcome().alias("outcome")
    )
    return outcomes_df.filter(F.col("outcome") != "usable")


def _is_usable() -> Column:
    return (F.col("http_status") < _FIRST_ERROR_STATUS) & (F.col("html") != "")
