"""Jobs over the crawl log and stored documents: fetch reporting, text extraction and search, and article archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import text, urls
from fieldbench.operators.extraction import extract_articles
from fieldbench.operators.ordering import get_latest_records
from fieldbench.runtime import new_run_dir, generate_run_name, ensure_min_partitions
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.pages import (
    FETCH_OUTCOMES,
    failed_fetches,
    fetch_outcome,
    read_saved_pages,
    filter_usable_pages,
)
from fieldbench.sources.tables import SCHEMAS
from fieldbench.sources.upsert import UpsertTable

ARCHIVE_HOST = "archive.example"
ARCHIVE_SNAPSHOT = "20141202"
ARTICLE_HOSTS = ("stories.example", ARCHIVE_HOST)
FETCH_ORDER = ["fetched_at", "page_id"]
_ARTICLE_SCHEMA = "url string, page_id bigint, fetched_at timestamp_ntz, slug string, n_paragraphs int, article_text string"


def page_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by outcome, and URLs with no usable fetch, per crawler and host."""
    fetches = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    url_counts = fetches.groupBy("crawler", "url").agg(
        F.count("*").alias("n_fetches"),
        *[
            F.count_if(fetch_outcome() == outcome).alias(f"n_{outcome}")
            for outcome in FETCH_OUTCOMES
        ],
    )
    return url_counts.groupBy("crawler", urls.host(F.col("url")).alias("url_host")).agg(
        F.sum("n_fetches").alias("n_fetches"),
        *[F.sum(f"n_{outcome}").alias(f"n_{outcome}") for outcome in FETCH_OUTCOMES],
        F.count_if(F.col("n_usable") == 0).alias("n_urls_lost"),
    )


def page_url_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled URL with its fetch count, whether the article job allows it, and its web archive URL."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    url = F.col("url")
    return crawl_log.groupBy(url).agg(
        F.count("*").alias("n_fetches"),
        urls.has_allowed_host(url, ARTICLE_HOSTS).alias("article_allowed"),
        urls.to_archive_url(url, ARCHIVE_HOST, ARCHIVE_SNAPSHOT).alias("archive_url"),
    )


def page_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each stored page and return the text before and after whitespace normalisation."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    pages = ensure_min_partitions(crawl_log)
    stripped = pages.select(
        "page_id", text.strip_tags(F.col("html")).alias("stripped_text")
    )
    return stripped.withColumn("clean_text", text.clean_text(F.col("stripped_text")))


def web_page_articles(
    spark: SparkSession, data_dir: str, saved_pages: str = ""
) -> DataFrame:
    """Extract article paragraphs from each page in the ``pages`` table, or the ``saved_pages`` directory if given.

    A null URL or body is treated as empty.
    """
    if saved_pages:
        pages = read_saved_pages(spark, saved_pages)
    else:
        pages = spark.read.schema(SCHEMAS["pages"]).parquet(
            f"{escape_glob_path(data_dir)}/pages.parquet"
        )
    return extract_articles(ensure_min_partitions(pages))


def article_table(spark: SparkSession, archive_dir: str) -> UpsertTable:
    """Return the archive's article table, keyed by URL."""
    return UpsertTable(
        spark, f"{archive_dir}/articles", _ARTICLE_SCHEMA, ["url"], FETCH_ORDER
    )


def article_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the article text from the latest usable fetch of each allowed URL, and return the archive.

    Rerunning with the same ``output_dir`` updates articles that have a newer fetch and leaves the rest unchanged.
    Each run writes its rejected URLs and failed fetches to its own directory under ``runs``.
    """
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "article")
    is_allowed = urls.has_allowed_host(F.col("url"), ARTICLE_HOSTS)
    pages = filter_usable_pages(fetches.filter(is_allowed)).select(
        "url", "page_id", "fetched_at", "html"
    )
    articles = extract_articles(
        pages.withColumn("slug", urls.extract_slug(F.col("url")))
    )

    output_dir = output_dir or new_run_dir(spark, "article_archive")
    archive = article_table(spark, output_dir)
    run_dir = f"{output_dir}/runs/{generate_run_name()}"
    archive.upsert(get_latest_records(articles, ["url"], FETCH_ORDER))
    fetches.filter(~is_allowed).select("url").distinct().write.parquet(
        f"{run_dir}/rejected_urls"
    )
    failed_fetches(fetches.filter(is_allowed)).write.parquet(
        f"{run_dir}/failed_fetches"
    )
    return archive.read().drop("fetched_at")


def document_text_search(
    spark: SparkSession, data_dir: str, needle: str = "in"
) -> DataFrame:
    """Return the match count and first index of ``needle``, word statistics and text slices for each document."""
    documents = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{escape_glob_path(data_dir)}/documents.parquet"
    )
    body, words = F.col("body"), F.col("words")
    output_cols = [
        F.length(body).alias("text_length"),
        text.count_occurrences(body, needle).alias("n_matches"),
        (F.instr(body, needle) - 1).alias("first_match"),
        body.contains(needle).alias("has_match"),
        F.size(words).alias("n_words"),
        F.array_join(F.reverse(words), " ").alias("reversed_words"),
        text.longest_string(words).alias("longest_word"),
        F.size(F.filter(words, lambda word: word == F.reverse(word))).alias(
            "n_palindromes"
        ),
        text.stepped_slice(body, start=5, step=4).alias("stepped_slice"),
        F.when(body != "", F.ascii(body)).alias("first_code_point"),
    ]
    documents = ensure_min_partitions(documents).withColumn(
        "body", text.null_to_empty(F.col("text"))
    )
    return documents.withColumn("words", text.split_words(body)).select(
        "doc_id", *output_cols
    )
