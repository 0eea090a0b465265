"""DuckDB SQL equivalents of the house profiling jobs, over views named after the tables."""

from fieldbench.plans.common_sql import present
from fieldbench.plans.houses import MEASURES, TREND_PREDICTORS


def _unpivot_sql(columns: list[str], name_column: str, value_column: str) -> str:
    """Build the SELECT expressions that unpivot ``columns`` into one name/value row per column."""
    value_exprs = ", ".join(map(present, columns))
    return (
        f"unnest({columns}) AS {name_column}, unnest([{value_exprs}]) AS {value_column}"
    )


_MEASURE_VALUES_SQL = (
    f"SELECT {_unpivot_sql(MEASURES, 'measure_name', 'v')} FROM house_prices"
)
_DISTINCT_HOUSES_SQL = "SELECT DISTINCT * FROM house_prices"

DESCRIBE_SQL = f"""
SELECT measure_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std_sample, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value
FROM (SELECT unnest({MEASURES}) AS measure_name) LEFT JOIN ({_MEASURE_VALUES_SQL}) USING (measure_name)
GROUP BY ALL
"""

DUPLICATE_COUNT_SQL = """
SELECT district, count(*) AS n_rows, count(DISTINCT sale) AS n_distinct_rows,
    n_rows - n_distinct_rows AS n_duplicates
FROM house_prices AS sale
GROUP BY district
"""

CORRELATIONS_SQL = f"""
WITH pairs AS (
    SELECT measure_a, a, {_unpivot_sql(MEASURES, "measure_b", "b")}
    FROM (SELECT *, {_unpivot_sql(MEASURES, "measure_a", "a")} FROM house_prices)
), found AS (
    SELECT measure_a, measure_b, count(*) AS n,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT measure_a, unnest({MEASURES}) AS measure_b FROM (SELECT unnest({MEASURES}) AS measure_a)
)
SELECT measure_a, measure_b, coalesce(n, 0) AS n_pairs, correlation,
    CASE WHEN measure_b = 'unit_price' THEN
        row_number() OVER (PARTITION BY measure_b ORDER BY correlation DESC NULLS LAST, measure_a)::INTEGER
    END AS target_rank
FROM cells LEFT JOIN found USING (measure_a, measure_b)
"""

HISTOGRAMS_SQL = f"""
WITH present AS (
    SELECT * FROM ({_MEASURE_VALUES_SQL}) WHERE v IS NOT NULL
), ranges AS (
    SELECT measure_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM present GROUP BY ALL
), counts AS (
    SELECT measure_name, least(49, floor(50 * (v - lo) / (hi - lo) + 1e-9))::INTEGER AS bin_no, count(*) AS n
    FROM present JOIN ranges USING (measure_name) GROUP BY ALL
)
SELECT measure_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(50))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (measure_name, bin_no)
"""

DENSITY_GRID_SQL = f"""
WITH fits AS (
    SELECT measure_name, avg(v) AS mean, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi
    FROM ({_MEASURE_VALUES_SQL}) GROUP BY ALL HAVING lo < hi
), points AS (
    SELECT *, 'step' AS grid, mean + sd * (-3 + point_no / 1000) AS x
    FROM (SELECT *, unnest(range(6000))::INTEGER AS point_no FROM fits)
    UNION ALL
    SELECT *, 'span', lo + (hi - lo) * point_no / 255
    FROM (SELECT *, unnest(range(256))::INTEGER AS point_no FROM fits)
)
SELECT measure_name, grid, point_no, x, exp(-pow((x - mean) / sd, 2) / 2) / (sd * sqrt(2 * pi())) AS density
FROM points
"""

COVARIANCE_SQL = f"""
SELECT district, count(*) AS n_pairs, var_pop(x) AS var_distance, var_pop(y) AS var_price,
    covar_samp(x, y) AS covariance,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN covariance / (stddev_pop(x) * stddev_pop(y)) END AS scaled_correlation
FROM (SELECT district, {present("station_distance")} AS x, {present("unit_price")} AS y FROM ({_DISTINCT_HOUSES_SQL}))
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY district
"""

TREND_LINES_SQL = f"""
WITH pairs AS (
    SELECT district, {present("unit_price")} AS y, {_unpivot_sql(TREND_PREDICTORS, "predictor", "x")}
    FROM ({_DISTINCT_HOUSES_SQL})
), fits AS (
    SELECT district, predictor, count(x + y) AS n_pairs,
        count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AS x_varies,
        count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS y_varies,
        regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS explained
    FROM pairs GROUP BY ALL
)
SELECT district, predictor, n_pairs, if(x_varies, b, NULL) AS slope, if(x_varies, a, NULL) AS intercept,
    if(x_varies, if(y_varies, explained, 1), NULL) AS r2
FROM fits
"""

DERIVED_MEASURES_SQL = f"""
SELECT house_id, floor((age - 20) / 10)::BIGINT AS decade_offset,
    age - 20 - 10 * decade_offset AS years_into_decade, abs(age - 20) AS age_gap, age * age AS age_squared,
    CASE WHEN distance > 0 THEN ln(distance) END AS log_distance,
    CASE WHEN distance >= 0 THEN sqrt(distance) END AS root_distance,
    round_even({present("unit_price")}, 0) AS rounded_price,
    CASE WHEN age < 5 THEN 'new' WHEN age < 30 THEN 'mid' WHEN age >= 30 THEN 'old' END AS age_class,
    coalesce(distance < 500 AND store_count >= 5, false) AS convenient
FROM (SELECT *, {present("house_age")} AS age, {present("station_distance")} AS distance FROM ({_DISTINCT_HOUSES_SQL}))
"""
