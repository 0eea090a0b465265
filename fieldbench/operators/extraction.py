"""Extract articles, restaurant reviews and shop products from a DataFrame of pages with an ``html`` column.

Each page is parsed once, in the task that reads it, and the extraction rules are column expressions over the
parsed page. All operators also support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions import text
from fieldbench.functions.columns import bind
from fieldbench.functions.markup import (
    get_attribute,
    get_descendants,
    element_matcher,
    first,
    parse_html,
    parse_selector,
    selector_matcher,
    get_text_nodes,
    get_text,
)
from fieldbench.operators.relational import broadcast_or_salted_join

REVIEWS_PER_PAGE = 10
# A paragraph without review markup is treated as review text only if it is longer than this.
MAX_CAPTION_LENGTH = 50
PRICE_MARKER = "$"
_REVIEW_ATTRIBUTES = ("lang", "property", "itemprop", "content", "title", "aria-label")


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with ``n_paragraphs`` and ``article_text`` (a URL line followed by the paragraphs)."""
    page = F.col("page")
    paragraphs = F.transform(
        F.filter(page["elements"], element_matcher("p")),
        lambda node: get_text(page, node),
    )
    body = F.concat_ws(
        "\n\n",
        F.concat(F.lit("url: "), text.null_to_empty(F.col("url"))),
        "paragraphs",
        F.lit(""),
    )
    return (
        pages_df.withColumn("page", parse_html(text.null_to_empty(F.col("html"))))
        .withColumn("paragraphs", paragraphs)
        .withColumns({"n_paragraphs": F.size("paragraphs"), "article_text": body})
        .drop("html", "page", "paragraphs")
    )


def extract_restaurants(
    pages_df: DataFrame, review_limit: int = REVIEWS_PER_PAGE
) -> DataFrame:
    """Replace ``html`` with ``restaurant_name``, the page's reported ``total_reviews`` and a ``reviews`` array.

    The first ``review_limit`` review blocks are numbered before those without text are dropped. Nested
    blocks also match, so the output may contain duplicate reviews.
    """
    page = F.col("page")
    nodes = page["elements"]
    heading = get_text(
        page, first(nodes, element_matcher("h1", with_class="biz-page-title"))
    )
    og_title = get_attribute(
        first(nodes, element_matcher("meta", property="og:title")), "content"
    )
    review_count_text = get_text(
        page, first(nodes, element_matcher("span", with_class="review-count"))
    )
    blocks = F.slice(
        F.filter(nodes, element_matcher("div", class_containing="review")),
        1,
        review_limit,
    )
    block_descendants = F.transform(blocks, lambda block: get_descendants(page, block))
    reviews = F.transform(
        block_descendants,
        lambda descendants, index: _extract_review(page, descendants, index + 1),
    )
    fields = {
        "restaurant_name": text.first_non_empty(
            text.clean_text(heading), text.clean_text(og_title)
        ),
        "total_reviews": text.first_count(review_count_text),
        "reviews": F.filter(reviews, lambda review: review["review_text"] != ""),
    }
    parsed_df = pages_df.withColumn(
        "page", parse_html(F.col("html"), _REVIEW_ATTRIBUTES)
    )
    return parsed_df.withColumns(fields).drop("html", "page")


def _extract_review(page: Column, descendants: Column, review_no: Column) -> Column:
    def get_clean_text(node: Column) -> Column:
        return text.clean_text(get_text(page, node))

    body = first(
        descendants,
        element_matcher("p", lang="en"),
        element_matcher("p", class_containing="review-content"),
        lambda node: (node["tag"] == "p")
        & (F.length(get_clean_text(node)) > MAX_CAPTION_LENGTH),
    )
    author = first(
        descendants,
        element_matcher("a", with_class="user-display-name"),
        element_matcher("a", class_containing="user"),
    )
    star_label_node = first(
        descendants, lambda node: get_attribute(node, "aria-label").rlike("(?i)star")
    )
    rating = text.first_non_empty(
        get_attribute(
            first(descendants, element_matcher("meta", itemprop="ratingValue")),
            "content",
        ),
        text.star_rating(
            get_attribute(
                first(descendants, element_matcher("div", class_containing="rating")),
                "title",
            )
        ),
        text.extract_first_decimal(get_attribute(star_label_node, "aria-label")),
    )
    return F.struct(
        review_no.alias("review_no"),
        get_clean_text(body).alias("review_text"),
        get_clean_text(author).alias("reviewer"),
        rating.alias("rating"),
    )


def flatten_reviews(restaurants_df: DataFrame, keep_empty: bool) -> DataFrame:
    """Return one row per review. With ``keep_empty``, a page without reviews gets a blank one with ``review_no`` 0."""
    reviews_df = _explode_records(restaurants_df, "reviews")
    defaults = {"review_no": 0, "review_text": "", "reviewer": "", "rating": ""}
    return (
        reviews_df.fillna(defaults)
        if keep_empty
        else reviews_df.dropna(subset="review_no")
    )


def flatten_products(shops_df: DataFrame) -> DataFrame:
    return _explode_records(shops_df, "products").dropna(subset="block_no")


def _explode_records(pages_df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into rows.

    Uses ``inline_outer`` because for ``inline`` Spark infers a filter that evaluates the extraction two more times.
    """
    return pages_df.select("*", F.inline_outer(array_col)).drop(array_col)


def extract_shops(pages_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return pages of listed sites, replacing ``html`` with ``business_name``, ``n_blocks`` and a ``products`` array.

    ``sites_df`` holds each site's selectors and markers. A block is a product if it has a name and, where the
    site requires one, a price. An unparseable price defaults to 0, and an unparseable or zero quantity to 1.
    """
    rules_df = sites_df.select(
        "site_id",
        "business_name",
        "price_required",
        "own_link",
        *[
            parse_selector(F.col(name)).alias(name)
            for name in ("block_selector", "name_selector", "price_selector")
        ],
        F.lower("name_marker").alias("name_marker"),
        F.transform("quantity_markers", F.lower).alias("quantity_markers"),
    )

    page = F.col("page")
    products = F.transform(
        "blocks", lambda block, index: _extract_product(page, block, index + 1)
    )
    return (
        broadcast_or_salted_join(pages_df, rules_df, ["site_id"], row_id="page_id")
        .withColumn("page", parse_html(F.col("html"), ["href"]))
        .withColumn(
            "blocks",
            F.filter(page["elements"], selector_matcher(F.col("block_selector"))),
        )
        .select(
            *[name for name in pages_df.columns if name != "html"],
            "business_name",
            F.size("blocks").alias("n_blocks"),
            F.array_compact(products).alias("products"),
        )
    )


def _extract_product(page: Column, block: Column, block_no: Column) -> Column:
    descendants = get_descendants(page, block)
    text_nodes = get_text_nodes(page, block)
    name_selector = F.col("name_selector")
    price_selector = F.col("price_selector")

    def has_quantity_marker(node: Column) -> Column:
        return F.exists(
            "quantity_markers", lambda marker: F.lower(node).contains(marker)
        )

    name_by_marker = first(
        text_nodes, lambda node: F.lower(node).contains(F.col("name_marker"))
    )
    name_parts = F.transform(
        get_text_nodes(page, first(descendants, selector_matcher(name_selector))),
        text.trim_white_space,
    )
    price_by_marker = first(text_nodes, lambda node: node.contains(PRICE_MARKER))
    price_by_selector = get_text(
        page, first(descendants, selector_matcher(price_selector))
    )
    name = F.when(
        name_selector.isNull(), text.trim_white_space(name_by_marker)
    ).otherwise(F.array_join(name_parts, ""))
    raw_fields = F.struct(
        name.alias("name"),
        F.when(price_selector.isNull(), price_by_marker)
        .otherwise(price_by_selector)
        .alias("price"),
        text.parse_amount(first(text_nodes, has_quantity_marker)).alias("quantity"),
        F.when(
            F.col("own_link"),
            get_attribute(first(descendants, element_matcher("a")), "href"),
        ).alias("link"),
    )

    def build_product(raw: Column) -> Column:
        is_product = raw["name"].isNotNull() & (
            raw["price"].isNotNull() | ~F.col("price_required")
        )
        fields = F.struct(
            block_no.alias("block_no"),
            raw["name"].alias("product_name"),
            F.coalesce(text.parse_amount(raw["price"]), F.lit(0.0)).alias("price"),
            F.when(raw["quantity"] != 0, raw["quantity"])
            .otherwise(1.0)
            .alias("quantity"),
            F.coalesce(raw["link"], F.col("url")).alias("product_url"),
        )
        return F.when(is_product, fields)

    return bind(raw_fields, build_product)
