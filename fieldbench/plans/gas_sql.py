"""DuckDB SQL equivalents of the gas feature jobs. Queries read from views named after the source tables."""

from fieldbench.plans.common_sql import present
from fieldbench.plans.gas import FEATURES
from fieldbench.sources.tables import GAS_MEASURES

CURRENT_MARKET_SQL = f"""
SELECT hub_id, trade_date, loaded_at, {", ".join(f"{present(name)} AS {name}" for name in GAS_MEASURES)}
FROM gas_market
QUALIFY row_number() OVER (PARTITION BY hub_id, trade_date ORDER BY loaded_at DESC) = 1
"""

_HUB_WINDOW = "WINDOW hub AS (PARTITION BY hub_id ORDER BY trade_date)"


def _rolling_mean_return_sql(window_size: int) -> str:
    return f"({' + '.join(f'lag(ret, {offset}) OVER hub' for offset in range(window_size))}) / {window_size}"


MARKET_WITH_MOMENTUM_SQL = f"""
WITH filled AS (
    SELECT *, last_value(spot_price IGNORE NULLS) OVER hub AS filled_price
    FROM ({CURRENT_MARKET_SQL}) {_HUB_WINDOW}
), changes AS (
    SELECT *, filled_price / nullif(lag(filled_price) OVER hub, 0) - 1 AS ret FROM filled {_HUB_WINDOW}
)
SELECT *, lag(ret) OVER hub AS ret_1, {_rolling_mean_return_sql(3)} AS ret_3,
    {_rolling_mean_return_sql(5)} AS ret_5, {_rolling_mean_return_sql(10)} AS ret_10
FROM changes {_HUB_WINDOW}
"""

DIRECTION_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT hub_id, trade_date, storage_bcf, ret,
        contract_2_price - contract_1_price AS curve_spread,
        storage_bcf - lag(storage_bcf, 7) OVER hub AS storage_change,
        list_avg([hdd_north, hdd_south, hdd_east, hdd_west]) AS hdd_total,
        list_avg([cdd_north, cdd_south, cdd_east, cdd_west]) AS cdd_total,
        hdd_total - cdd_total AS net_weather,
        ret_1, ret_3, ret_5, ret_10,
        CASE WHEN storage_bcf = lag(storage_bcf) OVER hub THEN 0 ELSE 1 END AS storage_update,
        CASE WHEN lead(ret) OVER hub > 0 THEN 1 ELSE 0 END AS price_up
    FROM ({MARKET_WITH_MOMENTUM_SQL}) {_HUB_WINDOW}
) WHERE COLUMNS(*) IS NOT NULL
"""

TIME_SPLIT_SUMMARY_SQL = f"""
SELECT hub_id, CASE WHEN trade_date < DATE '2022-01-01' THEN 'train' ELSE 'test' END AS data_split,
    count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
    sum(price_up)::BIGINT AS n_up, avg(price_up) AS up_share, 1 - avg(price_up) AS down_share
FROM ({DIRECTION_FEATURES_SQL})
GROUP BY ALL
"""


def _z_score_sql(name: str) -> str:
    mean, stddev = (
        f"{agg_func}({name}) FILTER (data_split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop")
    )
    return (
        f"({name} - coalesce({mean}, 0)) / coalesce(nullif({stddev}, 0), 1) AS {name}"
    )


STANDARDISED_FEATURES_SQL = f"""
SELECT hub_id, trade_date, data_split, {", ".join(map(_z_score_sql, FEATURES))}, price_up
FROM (SELECT *, if(trade_date < DATE '2022-01-01', 'train', 'test') AS data_split FROM ({DIRECTION_FEATURES_SQL}))
"""

EXPANDING_FOLDS_SQL = f"""
WITH placed AS (
    SELECT hub_id, trade_date, row_number() OVER hub - 1 AS place, count(*) OVER (PARTITION BY hub_id) AS n
    FROM ({DIRECTION_FEATURES_SQL}) WHERE trade_date < DATE '2022-01-01' {_HUB_WINDOW}
), roles AS (
    SELECT *, n - (5 - fold) * (n // 6) AS first_tested, place < first_tested AS trains,
        place >= first_tested AND place < first_tested + n // 6 AS tests
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM placed WHERE n >= 6)
)
SELECT hub_id, fold, count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test,
    min(trade_date) FILTER (trains) AS train_start, max(trade_date) FILTER (trains) AS train_end,
    min(trade_date) FILTER (tests) AS test_start, max(trade_date) FILTER (tests) AS test_end
FROM roles
GROUP BY ALL
"""
