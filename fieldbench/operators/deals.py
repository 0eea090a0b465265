"""Transform scraped offers into ranked deals and HTML reports."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions import rendering
from fieldbench.functions.numeric import number
from fieldbench.functions.rendering import render_link, escape_html, money, tag
from fieldbench.functions.text import parse_amount
from fieldbench.operators.ordering import top_k
from fieldbench.operators.substrings import match_terms
from fieldbench.runtime import checkpoint, collect_bounded

MAX_DEALS_PER_CATEGORY = 30
MAX_INLINE_KEYWORDS = 500
MAX_REPORT_CATEGORIES = 10_000
NO_DEALS_HTML = "<p>No deals found.</p>"


def parse_offers(offers_df: DataFrame) -> DataFrame:
    """Replace ``price_text`` and ``quantity_text`` with numeric ``price`` and ``quantity``, null if unparseable."""
    amounts = F.struct(
        parse_amount(F.col("price_text")).alias("price"),
        parse_amount(F.col("quantity_text")).alias("quantity"),
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse the text again.
    return offers_df.select("*", F.inline(F.array(amounts))).drop(
        "price_text", "quantity_text"
    )


def compute_deal_prices(offers_df: DataFrame) -> DataFrame:
    """Keep offers with a price and a non-zero quantity, and add ``unit_price`` and ``total_cost``."""
    price = F.col("price")
    delivery = F.coalesce(number("delivery_cost"), F.lit(0.0))
    cost_cols = {
        "unit_price": F.try_divide(price, "quantity"),
        "delivery_cost": delivery,
        "total_cost": price + delivery,
    }
    return offers_df.filter(price.isNotNull() & (F.col("quantity") != 0)).withColumns(
        cost_cols
    )


def categorise_deals(
    deals_df: DataFrame, keywords_df: DataFrame, inline_limit: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """Return one row per deal and ``category`` with a keyword in the deal's product or business name.

    Duplicate deals are preserved. Up to ``inline_limit`` keywords are inlined into the query plan. Longer lists
    are indexed and have no size limit.
    """
    keyword_rows = keywords_df.select("category", "keyword").take(inline_limit + 1)
    if len(keyword_rows) > inline_limit:
        return match_terms(
            deals_df, _search_columns(), keywords_df, "keyword", "category"
        )

    patterns_by_category = defaultdict(list)
    for category, keyword in keyword_rows:
        patterns_by_category[category].append(re.escape(keyword))
    product, business = _search_columns()
    matches = [
        F.when(
            product.rlike("|".join(patterns)) | business.rlike("|".join(patterns)),
            category,
        )
        for category, patterns in patterns_by_category.items()
    ]
    return deals_df.withColumn(
        "category", F.explode(F.array(*matches).cast("array<string>"))
    ).dropna(subset="category")


def _search_columns() -> list[Column]:
    return [F.lower("product_name"), F.lower("business_name")]


def summarise_watch_terms(
    deals_df: DataFrame, terms_df: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """For each distinct watch list ``term``, aggregate the deals whose lowercase product or business name contains it.

    Returns ``n_deals``, ``n_sites`` and the struct ``best``: the lowest ``unit_price`` and its earliest
    ``tiebreak_cols`` values. Unmatched terms get zero counts and a null ``best``. Null terms are dropped.
    """
    distinct_terms_df = checkpoint(terms_df.select("term").dropna().distinct())
    aggs = F.sum("n_deals").alias("n_deals"), F.min("best").alias("best")
    per_deal_df = deals_df.withColumns(
        {"n_deals": F.lit(1), "best": F.struct("unit_price", *tiebreak_cols)}
    )
    per_product_df = checkpoint(
        per_deal_df.groupBy("site_id", "product_name", "business_name").agg(*aggs)
    )
    per_site_df = (
        match_terms(
            per_product_df, _search_columns(), distinct_terms_df, "term", "term"
        )
        .groupBy("term", "site_id")
        .agg(*aggs)
    )
    per_term_df = per_site_df.groupBy("term").agg(
        *aggs, F.count("site_id").alias("n_sites")
    )
    return distinct_terms_df.join(per_term_df, "term", "left").na.fill(
        0, ["n_deals", "n_sites"]
    )


def rank_cheapest_deals(
    categorised_df: DataFrame,
    tiebreak_cols: Sequence[str],
    by: Sequence[str] = (),
    limit: int = MAX_DEALS_PER_CATEGORY,
) -> DataFrame:
    """Return the ``limit`` deals with the lowest unit price per group and category, with their ``deal_rank``.

    Ties are broken by ``tiebreak_cols`` in ascending order.
    """
    sort_cols = [F.col(name) for name in ("unit_price", *tiebreak_cols)]
    return top_k(categorised_df, sort_cols, limit, "deal_rank", [*by, "category"])


def _table_cells() -> dict[str, Column]:
    """Map each report column heading to the expression for its cell content."""
    return {
        "Business": escape_html(F.col("business_name")),
        "Product": escape_html(F.col("product_name")),
        "Price": money(F.col("price")),
        "Qty": rendering.format_decimal(F.col("quantity")),
        "Unit Price": money(F.col("unit_price")),
        "Delivery": money(F.col("delivery_cost")),
        "Total": money(F.col("total_cost")),
        "Link": render_link("Product", F.col("product_url")),
        "Source": render_link("Site", F.col("source_url")),
    }


def build_report_sections(
    ranked_df: DataFrame,
    reports_df: DataFrame,
    keywords_df: DataFrame,
    deal_id_col: str,
) -> DataFrame:
    """Build one row per report and category, with ``n_deals``, ``deal_ids`` and the rendered ``report_html``.

    ``reports_df`` holds the keys of the reports to build. ``ranked_df`` is the output of ``rank_cheapest_deals``
    grouped by those keys.
    """
    keys = [*reports_df.columns, "category"]
    cells = _table_cells()
    row_html = tag("tr", *[tag("td", content) for content in cells.values()])
    entry = F.struct(
        "deal_rank", F.col(deal_id_col).alias("deal_id"), row_html.alias("html")
    )
    deal_lists_df = ranked_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("deals")
    )

    category_rows = collect_bounded(
        keywords_df.select("category").distinct(),
        MAX_REPORT_CATEGORIES,
        "report categories",
    )
    categories = F.lit([category for (category,) in category_rows]).cast(
        "array<string>"
    )
    sections_df = reports_df.withColumn("category", F.explode(categories)).join(
        deal_lists_df, keys, "left"
    )

    deals = F.coalesce("deals", F.array())
    header_row = tag("tr", *[tag("th", F.lit(heading)) for heading in cells])
    table = F.when(F.size(deals) == 0, NO_DEALS_HTML).otherwise(
        tag("table", header_row, F.array_join(deals["html"], ""))
    )
    html = F.concat(tag("h2", escape_html(F.col("category"))), table)
    return sections_df.select(
        *keys,
        F.size(deals).alias("n_deals"),
        deals["deal_id"].alias("deal_ids"),
        html.alias("report_html"),
    )


def render_report_pages(
    sections_df: DataFrame, key: str, title: Column, as_of: str = ""
) -> DataFrame:
    """Render one complete HTML ``page`` per ``key``, with sections sorted by category and a timestamp footer.

    ``as_of`` is an ISO 8601 timestamp, treated as UTC unless it has an offset. It defaults to the current time.
    """
    report_time = (
        datetime.datetime.fromisoformat(as_of)
        if as_of
        else datetime.datetime.now(datetime.UTC)
    )
    footer = f"\n<p>Generated at {report_time.astimezone(datetime.UTC) if report_time.tzinfo else report_time:%Y-%m-%d %H:%M:%S} UTC</p>"
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("category", "report_html")))[
            "report_html"
        ],
        "\n",
    )
    return sections_df.groupBy(key).agg(
        rendering.render_document(title, F.concat(body, F.lit(footer))).alias("page")
    )
