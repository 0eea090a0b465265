"""End-to-end crawl job: extract reviews, deals and articles from saved pages and report per-page status."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import urls
from fieldbench.operators import deals
from fieldbench.operators.extraction import (
    extract_articles,
    extract_restaurants,
    extract_shops,
    flatten_reviews,
)
from fieldbench.operators.ordering import get_latest_records
from fieldbench.plans.offers import rank_products
from fieldbench.plans.pages import ARTICLE_HOSTS, FETCH_ORDER
from fieldbench.plans.reviews import select_export_columns
from fieldbench.runtime import checkpoint, run_in_parallel, new_run_dir
from fieldbench.sources.delimited import CSV_DIALECT
from fieldbench.sources.files import escape_glob_path, rename_part_files
from fieldbench.sources.pages import (
    fetch_outcome,
    read_saved_fetches,
    filter_usable_pages,
)
from fieldbench.sources.tables import SCHEMAS


def crawl_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_pages: str = "",
    as_of: str = "",
) -> DataFrame:
    """Write the review CSV, the deal report and the articles, and return the status of every fetched page.

    A page's outcome is 'failed' if its fetch is unusable, 'rejected' if no scraper accepts it, 'no_records' if it
    yields no records, and 'extracted' otherwise. ``n_records`` counts the extracted products, reviews or paragraphs,
    and ``n_published`` counts those written to an output. Pages are read from the ``saved_pages`` directory if given
    (see ``read_saved_fetches``). ``as_of`` is the deal report's ISO timestamp and defaults to the current time.
    """
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    keywords = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{escape_glob_path(data_dir)}/deal_keywords.parquet"
    )
    if saved_pages:
        fetches = read_saved_fetches(saved_pages, sites)
    else:
        fetches = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
            f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
        )

    output_dir = output_dir or new_run_dir(spark, "crawl_harvest")
    crawler = F.col("crawler")
    tasks = [
        partial(
            _process_shop_pages,
            fetches.filter(crawler == "shop"),
            sites,
            keywords,
            output_dir,
            as_of,
        ),
        partial(_process_review_pages, fetches.filter(crawler == "review"), output_dir),
        partial(
            _process_article_pages, fetches.filter(crawler == "article"), output_dir
        ),
    ]
    record_counts = reduce(DataFrame.union, run_in_parallel(spark, tasks))

    outcome = (
        F.when(F.col("fetch") != "usable", "failed")
        .when(F.col("n_records").isNull(), "rejected")
        .when(F.col("n_records") == 0, "no_records")
        .otherwise("extracted")
    )
    pages = fetches.select("page_id", "crawler", "url", fetch_outcome().alias("fetch"))
    page_status = (
        pages.join(record_counts, "page_id", "left")
        .withColumn("outcome", outcome)
        .fillna(0)
    )
    page_status = page_status.select(
        "page_id", "crawler", "url", "outcome", "n_records", "n_published"
    )
    page_status.write.parquet(f"{output_dir}/pages")
    return spark.read.schema(page_status.schema).parquet(
        f"{escape_glob_path(output_dir)}/pages"
    )


def _process_shop_pages(
    fetches: DataFrame,
    sites: DataFrame,
    keywords: DataFrame,
    output_dir: str,
    as_of: str,
) -> DataFrame:
    shops = checkpoint(
        extract_shops(
            filter_usable_pages(fetches).select("site_id", "url", *FETCH_ORDER, "html"),
            sites,
        )
    )
    ranked = checkpoint(rank_products(shops, keywords, by=[]))
    report_keys = sites.sparkSession.range(1).toDF("report")
    sections = deals.build_report_sections(
        ranked.withColumn("report", F.lit(0)), report_keys, keywords, "page_id"
    )
    report = deals.render_report_pages(sections, "report", F.lit("Deals"), as_of)
    report.select("page").coalesce(1).write.text(f"{output_dir}/deals")
    rename_part_files(sites.sparkSession, f"{output_dir}/deals", "report.html")

    published_counts = ranked.groupBy("page_id").agg(
        F.count_distinct("block_no").cast("int").alias("n_published")
    )
    counts = shops.select("page_id", F.size("products").alias("n_records")).join(
        published_counts, "page_id", "left"
    )
    return counts.select("page_id", "n_records", "n_published")


def _process_review_pages(fetches: DataFrame, output_dir: str) -> DataFrame:
    restaurants = checkpoint(
        extract_restaurants(filter_usable_pages(fetches).select("page_id", "html"))
    )
    reviews = select_export_columns(flatten_reviews(restaurants, keep_empty=False))
    reviews.write.options(**CSV_DIALECT).csv(f"{output_dir}/reviews")
    return restaurants.select(
        "page_id",
        F.size("reviews").alias("n_records"),
        F.size("reviews").alias("n_published"),
    )


def _process_article_pages(fetches: DataFrame, output_dir: str) -> DataFrame:
    allowed_fetches = fetches.filter(urls.has_allowed_host(F.col("url"), ARTICLE_HOSTS))
    pages = filter_usable_pages(allowed_fetches).select("url", *FETCH_ORDER, "html")
    articles = checkpoint(
        extract_articles(pages.withColumn("slug", urls.extract_slug(F.col("url"))))
    )
    latest_articles = get_latest_records(articles, ["url"], FETCH_ORDER)
    latest_articles.write.parquet(f"{output_dir}/articles")
    published = fetches.sparkSession.read.schema(latest_articles.schema).parquet(
        f"{escape_glob_path(output_dir)}/articles"
    )
    counts = articles.join(
        published.select("page_id", F.col("n_paragraphs").alias("n_published")),
        "page_id",
        "left",
    )
    return counts.select(
        "page_id", F.col("n_paragraphs").alias("n_records"), "n_published"
    )
