"""DuckDB SQL equivalents of the offer jobs with no HTML I/O. Queries expect views named after the input tables."""

from fieldbench.plans.common_sql import WHITESPACE_PATTERN, present


def _parse_amount_sql(text_expr: str) -> str:
    # Strip currency markers, units and the thousands separator, in this order.
    for token in ("$", "CAD", "USD", "kg", "lb", "lbs", "oz", "g", ","):
        text_expr = f"replace({text_expr}, '{token}', '')"
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({text_expr}, '^{WHITESPACE_PATTERN}*({number_pattern}){WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"


PRICED_OFFERS_SQL = f"""
SELECT offer_id, site_id, business_name, product_name, price, quantity, price / quantity AS unit_price,
    delivery AS delivery_cost, price + delivery AS total_cost, product_url,
    strftime(scraped_at, '%Y-%m-%d %H:%M:%S') AS scraped_date, source_url, scraped_at
FROM (
    SELECT DISTINCT *, {_parse_amount_sql("price_text")} AS price, {_parse_amount_sql("quantity_text")} AS quantity,
        coalesce({present("delivery_cost")}, 0) AS delivery
    FROM scraped_offers
)
WHERE isfinite(price) AND isfinite(quantity) AND quantity <> 0
"""

NORMALIZED_OFFERS_SQL = f"SELECT * EXCLUDE (scraped_at) FROM ({PRICED_OFFERS_SQL})"

CATEGORISED_DEALS_SQL = f"""
SELECT DISTINCT category, deal.*
FROM ({PRICED_OFFERS_SQL}) AS deal
JOIN deal_keywords ON contains(lower(product_name), keyword) OR contains(lower(business_name), keyword)
"""

TOP_DEALS_SQL = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY unit_price, scraped_at, offer_id)::INTEGER AS deal_rank,
    offer_id, business_name, product_name, price, quantity, unit_price, total_cost
FROM ({CATEGORISED_DEALS_SQL})
QUALIFY deal_rank <= 30
"""

BUDGET_BASKETS_SQL = f"""
WITH best AS (
    SELECT site_id, site_kind, offer_id, round(total_cost * 100) AS cents
    FROM ({PRICED_OFFERS_SQL}) JOIN shop_sites USING (site_id)
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY cents, offer_id) = 1
)
SELECT coffee.site_id AS coffee_site_id, meat.site_id AS meat_site_id, coffee.offer_id AS coffee_offer_id,
    meat.offer_id AS meat_offer_id, (coffee.cents + meat.cents) / 100 AS basket_cost
FROM best AS coffee JOIN best AS meat ON coffee.cents + meat.cents <= 4000
WHERE coffee.site_kind = 'coffee' AND meat.site_kind = 'meat'
"""

SITE_LOOKUP_SQL = """
SELECT DISTINCT offer_id, offer.site_id, site.site_id IS NOT NULL AS is_listed,
    if(is_listed, site.home_town, 'unlisted') AS home_town,
    EXISTS (
        SELECT 1 FROM fetched_pages AS page
        WHERE crawler = 'shop' AND page.site_id IS NOT DISTINCT FROM offer.site_id
    ) AS has_pages
FROM scraped_offers AS offer LEFT JOIN shop_sites AS site ON site.site_id = offer.site_id
"""

CATALOG_CHANGES_SQL = """
WITH a AS (
    SELECT site_id, product_name FROM scraped_offers WHERE scraped_at < TIMESTAMP '2024-03-11'
), b AS (
    SELECT site_id, product_name FROM scraped_offers WHERE scraped_at >= TIMESTAMP '2024-03-11'
), members AS (
    SELECT 'union' AS set_operation, * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersection', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'dropped', * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'added', * FROM (FROM b EXCEPT FROM a)
    UNION ALL SELECT 'symmetric', * FROM ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
)
SELECT members.*, count(*) AS n_rows
FROM members JOIN scraped_offers AS offer
    ON offer.site_id IS NOT DISTINCT FROM members.site_id
    AND offer.product_name IS NOT DISTINCT FROM members.product_name
GROUP BY ALL
"""

# Requires an additional watch_list view with a term column.
PRICE_WATCH_SQL = f"""
SELECT term, count(offer_id) AS n_deals, count(DISTINCT site_id) AS n_sites,
    first(offer_id ORDER BY unit_price, scraped_at, offer_id) AS best_offer_id, min(unit_price) AS best_unit_price
FROM (SELECT DISTINCT term FROM watch_list WHERE term IS NOT NULL)
LEFT JOIN (SELECT *, lower(product_name) AS product, lower(business_name) AS business FROM ({PRICED_OFFERS_SQL}))
    ON contains(product, term) OR contains(business, term)
GROUP BY term
"""

ONE_HOT_FEATURES_SQL = f"""
WITH deals AS ({PRICED_OFFERS_SQL}), cells AS (
    SELECT offer_id, dense_rank() OVER (ORDER BY place, level) - 1 AS position, 1.0::DOUBLE AS value
    FROM (
        SELECT offer_id, unnest([1, 2, 3]) AS place, unnest([business_name, product_name, product_url]) AS level
        FROM deals
    )
    WHERE level IS NOT NULL
), entries AS (
    FROM cells UNION ALL SELECT offer_id, (SELECT count(DISTINCT position) FROM cells), quantity FROM deals
)
SELECT offer_id, unit_price, max(position)::INTEGER + 1 AS n_features,
    list(position::INTEGER ORDER BY position) AS positions, list(value ORDER BY position) AS feature_values
FROM deals JOIN entries USING (offer_id) GROUP BY ALL
"""
