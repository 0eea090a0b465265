"""Jobs that find the cheapest coffee and meat deals in scraped offers and fetched shop pages."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import text
from fieldbench.operators import deals, relational
from fieldbench.operators.encoding import LevelDictionary
from fieldbench.operators.extraction import extract_shops, flatten_products
from fieldbench.operators.ordering import top_k
from fieldbench.runtime import checkpoint, new_run_dir
from fieldbench.sources.files import escape_glob_path, rename_part_files
from fieldbench.sources.pages import failed_fetches, filter_usable_pages
from fieldbench.sources.tables import SCHEMAS

OFFER_ARRIVAL_ORDER = ["scraped_at", "offer_id"]
SECOND_WEEK_START = datetime.date(2024, 3, 11)
BUDGET_CENTS = 4000
ENCODED_COLUMNS = ["business_name", "product_name", "product_url"]
_DEAL_COLUMNS = "business_name product_name price quantity unit_price delivery_cost total_cost product_url".split()


def offers_to_deals(offers: DataFrame) -> DataFrame:
    """Compute unit prices for offers with a parseable price and quantity. Does not deduplicate."""
    return deals.compute_deal_prices(deals.parse_offers(offers))


def rank_products(
    shops: DataFrame, keywords: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the cheapest products from the extracted shop pages, ranked within each ``by`` group and category."""
    products = flatten_products(shops).select(
        "*", F.lit(0.0).alias("delivery_cost"), F.col("url").alias("source_url")
    )
    categorised = deals.categorise_deals(deals.compute_deal_prices(products), keywords)
    return deals.rank_cheapest_deals(
        categorised, ["fetched_at", "page_id", "block_no"], by
    )


def watch_prices(offers: DataFrame, terms: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the deal count, shop count and cheapest deal for each ``term`` in the watch list."""
    priced = offers_to_deals(offers.drop("product_url", "source_url").distinct())
    results = deals.summarise_watch_terms(priced, terms, OFFER_ARRIVAL_ORDER).select(
        "term",
        "n_deals",
        "n_sites",
        F.col("best.offer_id").alias("best_offer_id"),
        F.col("best.unit_price").alias("best_unit_price"),
    )
    results.write.parquet(f"{output_dir}/watch_results")
    return offers.sparkSession.read.schema(results.schema).parquet(
        f"{escape_glob_path(output_dir)}/watch_results"
    )


def offer_price_watch(
    spark: SparkSession, data_dir: str, terms_path: str, output_dir: str | None = None
) -> DataFrame:
    """Run the price watch end to end: match any number of search terms against all deals and write the results.

    ``terms_path`` is a Parquet table with a ``term`` column. Terms are matched literally against lower-cased names.
    """
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    terms = spark.read.parquet(escape_glob_path(terms_path))
    return watch_prices(
        raw_offers, terms, output_dir or new_run_dir(spark, "offer_price_watch")
    )


def offer_one_hot_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each deal's shop, product, URL and quantity as a sparse vector, with its unit price, for price models.

    Levels are kept in a table because they grow with new products. Writes ``levels`` and the MLlib ``vectors``.
    """
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    priced = checkpoint(offers_to_deals(raw_offers.distinct()))
    output_dir = output_dir or new_run_dir(spark, "offer_one_hot_features")
    dictionary = LevelDictionary.learn(priced, ENCODED_COLUMNS, f"{output_dir}/levels")
    vectors = dictionary.encode(
        priced, keep=["offer_id", "unit_price"], numeric=["quantity"]
    )
    vectors.write.parquet(f"{output_dir}/vectors")
    vectors = spark.read.schema(vectors.schema).parquet(
        f"{escape_glob_path(output_dir)}/vectors"
    )
    aliases = {"size": "n_features", "indices": "positions", "values": "feature_values"}
    return vectors.select(
        "offer_id",
        "unit_price",
        *[F.unwrap_udt("features")[field].alias(aliases[field]) for field in aliases],
    )


def offer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deal record per parseable offer, with unit price and total cost."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    truncated_ts = F.substring_index(F.col("scraped_at").cast("string"), ".", 1)
    priced = offers_to_deals(raw_offers.distinct())
    return priced.select(
        "offer_id",
        "site_id",
        *_DEAL_COLUMNS,
        truncated_ts.alias("scraped_date"),
        "source_url",
    )


def offer_top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers with the lowest unit price in each keyword category."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    keywords = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{escape_glob_path(data_dir)}/deal_keywords.parquet"
    )
    offers = raw_offers.drop("site_id", "product_url", "source_url").distinct()
    categorised = deals.categorise_deals(offers_to_deals(offers), keywords)
    output_cols = [
        "offer_id",
        "business_name",
        "product_name",
        "price",
        "quantity",
        "unit_price",
        "total_cost",
    ]
    return deals.rank_cheapest_deals(categorised, OFFER_ARRIVAL_ORDER).select(
        "category", "deal_rank", *output_cols
    )


def offer_site_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, as_of: str = ""
) -> DataFrame:
    """Build an HTML table of the cheapest deals per listed shop and category, and write one dated page per shop."""
    keywords = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{escape_glob_path(data_dir)}/deal_keywords.parquet"
    )
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    categorised = deals.categorise_deals(
        offers_to_deals(raw_offers.distinct()), keywords
    )
    ranked = deals.rank_cheapest_deals(categorised, OFFER_ARRIVAL_ORDER, by=["site_id"])
    sections = checkpoint(
        deals.build_report_sections(
            ranked, sites.select("site_id"), keywords, "offer_id"
        )
    )
    pages = deals.render_report_pages(
        sections, "site_id", F.format_string("Deals of shop %d", "site_id"), as_of
    )

    output_dir = output_dir or new_run_dir(spark, "offer_site_reports")
    pages.repartition(spark.sparkContext.defaultParallelism).write.partitionBy(
        "site_id"
    ).text(f"{output_dir}/reports")
    rename_part_files(spark, f"{output_dir}/reports", "report.html")
    return sections.withColumnRenamed("deal_ids", "offer_ids")


def offer_budget_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each coffee shop's cheapest offer with each meat shop's, keeping the baskets within budget."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    priced = offers_to_deals(raw_offers).filter(F.col("price") > 0)
    costs = priced.select(
        "site_id", "offer_id", F.rint(F.round("total_cost", 2) * 100).alias("cents")
    )
    cheapest = top_k(
        costs, [F.asc("cents"), F.asc("offer_id")], 1, "place", ["site_id"]
    )
    site_kinds = sites.select("site_id", "site_kind")
    best_offers = checkpoint(cheapest.join(site_kinds, "site_id"))

    def select_offers_by_kind(kind: str) -> DataFrame:
        prefixed_cols = [
            F.col(name).alias(f"{kind}_{name}")
            for name in ("site_id", "offer_id", "cents")
        ]
        return best_offers.filter(F.col("site_kind") == kind).select(*prefixed_cols)

    coffee = select_offers_by_kind("coffee")
    meat = select_offers_by_kind("meat")
    baskets = relational.join_within_budget(
        coffee, meat, "coffee_cents", "meat_cents", BUDGET_CENTS
    )
    cost = ((F.col("coffee_cents") + F.col("meat_cents")) / 100).alias("basket_cost")
    return baskets.select(
        "coffee_site_id", "meat_site_id", "coffee_offer_id", "meat_offer_id", cost
    )


def offer_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each offer's shop town ('unlisted' for unknown shops) and flag whether the shop has stored pages."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    offers = raw_offers.select("offer_id", "site_id").distinct()
    fetches = crawl_log.filter(F.col("crawler") == "shop")
    defaults = {"home_town": "unlisted"}
    enriched = relational.lookup(
        offers, sites, ["site_id"], defaults, found="is_listed", row_id="offer_id"
    )
    flagged = relational.add_membership_flag(
        enriched, fetches, ["site_id"], found="has_pages", row_id="offer_id"
    )
    return flagged.select("offer_id", "site_id", "is_listed", "home_town", "has_pages")


def offer_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two weeks' product sets: union, intersection, dropped, added and symmetric difference."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    in_first_week = F.col("scraped_at").cast("date") < SECOND_WEEK_START
    return relational.compare_sets(
        raw_offers, ["site_id", "product_name"], in_first_week
    )


def offer_name_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case, trim, replace and padding variants of each product name, for matching and display."""
    raw_offers = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{escape_glob_path(data_dir)}/scraped_offers.parquet"
    )
    name = F.col("product_name")
    names = raw_offers.select("offer_id", name).dropna().distinct()
    return names.select(
        "offer_id",
        F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"),
        text.title_case(name).alias("title_name"),
        text.swap_ascii_case(name).alias("swapped_name"),
        F.btrim(name, F.lit(" !")).alias("stripped_name"),
        text.replace_all(name, "in", "out").alias("replaced_all"),
        text.replace_first(name, "in", "out").alias("replaced_first"),
        text.pad_right(name, 40).alias("padded_name"),
        F.concat_ws("\n", name, F.repeat(F.lit("="), F.length(name))).alias(
            "underlined_name"
        ),
    )


def shop_product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, price, quantity and URL of each product block on the shop pages, using per-site rules."""
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "shop")
    pages = filter_usable_pages(fetches)
    products = flatten_products(extract_shops(pages, sites))
    return products.select(
        "page_id",
        "block_no",
        "site_id",
        "product_name",
        "price",
        "quantity",
        "product_url",
    )


def deal_finder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coffee_only: bool = False,
    meat_only: bool = False,
    as_of: str = "",
) -> DataFrame:
    """Run the deal finder end to end: rank each day's cheapest deals per category from that day's shop pages.

    ``coffee_only`` and ``meat_only`` filter the shops; all categories are still searched. Writes one HTML report
    per day, dated ``as_of``, along with the failed fetches and the pages where no product block matched.
    """
    sites = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
        f"{escape_glob_path(data_dir)}/shop_sites.parquet"
    )
    keywords = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{escape_glob_path(data_dir)}/deal_keywords.parquet"
    )
    crawl_log = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{escape_glob_path(data_dir)}/fetched_pages.parquet"
    )
    fetches = crawl_log.filter(F.col("crawler") == "shop").withColumn(
        "run_date", F.col("fetched_at").cast("date")
    )
    for kind, is_excluded in (("meat", coffee_only), ("coffee", meat_only)):
        if is_excluded:
            excluded_sites = sites.filter(F.col("site_kind") == kind).select("site_id")
            fetches = relational.broadcast_or_salted_join(
                fetches, excluded_sites, ["site_id"], row_id="page_id", how="left_anti"
            )
    pages = filter_usable_pages(fetches).select(
        "page_id", "site_id", "url", "fetched_at", "run_date", "html"
    )
    shops = checkpoint(extract_shops(pages, sites))
    ranked = checkpoint(rank_products(shops, keywords, by=["run_date"]))

    sections = deals.build_report_sections(
        ranked, fetches.select("run_date").distinct(), keywords, "page_id"
    )
    reports = deals.render_report_pages(
        sections, "run_date", F.concat(F.lit("Deals of "), "run_date"), as_of
    )
    unmatched_pages = shops.filter(F.col("n_blocks") == 0).select(
        "page_id", "site_id", "url"
    )

    output_dir = output_dir or new_run_dir(spark, "deal_finder")
    n_partitions = spark.sparkContext.defaultParallelism
    reports.repartition(n_partitions).write.partitionBy("run_date").text(
        f"{output_dir}/reports"
    )
    rename_part_files(spark, f"{output_dir}/reports", "report.html")
    failed_fetches(fetches).write.parquet(f"{output_dir}/failed_fetches")
    unmatched_pages.write.parquet(f"{output_dir}/pages_without_blocks")
    return ranked.select(
        "run_date",
        "category",
        "deal_rank",
        "page_id",
        "block_no",
        *_DEAL_COLUMNS,
        "source_url",
    )
