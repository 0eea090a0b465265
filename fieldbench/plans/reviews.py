"""Jobs that extract restaurants and their reviews from crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import vectors
from fieldbench.functions.text import UNSIGNED_DECIMAL, is_full_match
from fieldbench.operators.extraction import extract_restaurants, flatten_reviews
from fieldbench.operators.ordering import get_latest_records
from fieldbench.runtime import checkpoint, new_run_dir
from fieldbench.sources.delimited import CSV_DIALECT
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.pages import failed_fetches, filter_usable_pages
from fieldbench.sources.tables import SCHEMAS

# Maps each exported column to its CSV header.
CSV_HEADERS = {
    "restaurant_name": "Restaurant_Name",
    "total_reviews": "Total_Reviews",
    "review_text": "Review_Text",
    "reviewer": "Reviewer",
    "rating": "Rating",
}


def extract_review_rows(fetches: DataFrame, keep_empty: bool) -> DataFrame:
    """Return one row per review on the usable pages, with its page ID, position on the page and export columns."""
    reviews = flatten_reviews(
        extract_restaurants(filter_usable_pages(fetches)), keep_empty
    )
    return reviews.select("page_id", "review_no", *CSV_HEADERS)


def select_export_columns(reviews: DataFrame) -> DataFrame:
    """Select the five export columns and rename them to their CSV headers."""
    return reviews.select(*CSV_HEADERS).withColumnsRenamed(CSV_HEADERS)


def review_business_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the restaurant name and displayed review count from each page."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "review")
    restaurants = extract_restaurants(filter_usable_pages(fetches))
    return restaurants.select("page_id", "url", "restaurant_name", "total_reviews")


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text, author and rating from the first review blocks of each page."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "review")
    reviews = extract_review_rows(fetches, keep_empty=False)
    return reviews.drop("restaurant_name", "total_reviews")


def review_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant's reviews and ratings from its latest page.

    Reviews are deduplicated by text and rating because nested blocks can repeat them.
    """
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    text_rating_pairs = F.transform(
        "reviews",
        lambda review: F.struct(
            review["review_text"].alias("text"), review["rating"].alias("rating")
        ),
    )
    numeric_ratings = F.filter(
        F.col("opinions")["rating"],
        lambda rating: is_full_match(rating, UNSIGNED_DECIMAL),
    )
    summary_cols = [
        F.size("opinions").cast("bigint").alias("n_reviews"),
        F.size("ratings").cast("bigint").alias("n_rated"),
        vectors.mean(F.col("ratings")).alias("mean_rating"),
        F.array_min("ratings").alias("min_rating"),
        F.array_max("ratings").alias("max_rating"),
    ]
    version_cols = ["fetched_at", "page_id"]
    fetches = crawl_log.filter(F.col("crawler") == "review")
    restaurants = extract_restaurants(filter_usable_pages(fetches))
    page_summaries = (
        restaurants.withColumn("opinions", F.array_distinct(text_rating_pairs))
        .withColumn("ratings", numeric_ratings.cast("array<double>"))
        .select("url", *version_cols, "restaurant_name", "total_reviews", *summary_cols)
    )
    return get_latest_records(page_summaries, ["url"], version_cols).drop(*version_cols)


def review_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reviews to CSV and failed fetches to Parquet. A page with no reviews gets one blank review row."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "review")
    reviews = checkpoint(extract_review_rows(fetches, keep_empty=True))

    output_dir = output_dir or new_run_dir(spark, "review_csv_export")
    select_export_columns(reviews).write.options(**CSV_DIALECT).csv(
        f"{output_dir}/reviews"
    )
    failed_fetches(fetches).write.parquet(f"{output_dir}/failed_fetches")
    return reviews
