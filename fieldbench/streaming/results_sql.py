"""DuckDB reference queries for the final output of the streaming jobs, over views named after the input tables."""

from fieldbench.plans.gas_sql import MARKET_WITH_MOMENTUM_SQL
from fieldbench.plans.offers_sql import CATEGORISED_DEALS_SQL
from fieldbench.plans.scores_sql import USABLE_CASES_SQL, confusion_count_columns

MOMENTUM_SQL = f"""
SELECT hub_id, trade_date, filled_price, ret, ret_1, ret_3, ret_5, ret_10 FROM ({MARKET_WITH_MOMENTUM_SQL})
"""

DAILY_TOP_DEALS_SQL = f"""
SELECT scraped_at::DATE AS offer_date, category,
    row_number() OVER (
        PARTITION BY offer_date, category ORDER BY unit_price, scraped_at, offer_id
    )::INTEGER AS deal_rank,
    offer_id, product_name, unit_price, total_cost
FROM ({CATEGORISED_DEALS_SQL})
QUALIFY deal_rank <= 30
"""

DAILY_METRICS_SQL = f"""
SELECT model_name, scored_at::DATE AS score_date, {confusion_count_columns("0.5")},
    (tn + tp) / count(*) AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_up
FROM ({USABLE_CASES_SQL})
GROUP BY model_name, score_date
"""
