"""DuckDB SQL equivalents of the exact survey profiling and preprocessing jobs, over views named after the tables."""

from fieldbench.plans.common_sql import present
from fieldbench.plans.health import MEASURE_COLUMNS, FEATURES, QUESTION_COLUMNS


def _unpivot_non_null_sql(columns: list[str], name_column: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT state_code, unnest({columns}) AS {name_column}, unnest([{", ".join(map(present, columns))}]) AS v
        FROM health_survey
    ) WHERE v IS NOT NULL"""


_COLUMN_TYPES = {
    "respondent_id": "bigint",
    "state_code": "int",
    "interview_date": "string",
    "interviewer_note": "string",
    "survey_year": "int",
    **dict.fromkeys(QUESTION_COLUMNS, "double"),
}


def _column_profile_sql(position: int, name: str, data_type: str) -> str:
    value_expr = present(name) if data_type == "double" else name
    return f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS n_rows,
        count({value_expr}) AS n_present, n_rows - n_present AS n_missing, count(DISTINCT {value_expr}) AS n_distinct
    FROM health_survey"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(i, *column) for i, column in enumerate(_COLUMN_TYPES.items(), 1)
)

VALUE_COUNTS_SQL = f"""
SELECT column_name, answer, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS row_share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, answer) AS frequency_rank
FROM (
    SELECT column_name, v AS answer, count(*) AS n_rows
    FROM ({_unpivot_non_null_sql(QUESTION_COLUMNS, "column_name")}) GROUP BY ALL
)
"""

STATE_MODES_SQL = f"""
SELECT state_code, column_name, v AS mode_value, n AS n_mode,
    sum(n) OVER (PARTITION BY state_code, column_name)::BIGINT AS n_values
FROM (SELECT *, count(*) AS n FROM ({_unpivot_non_null_sql(QUESTION_COLUMNS, "column_name")}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY state_code, column_name ORDER BY n DESC, v) = 1
"""

STATE_MOMENTS_SQL = f"""
SELECT state_code, measure_name, count(*) AS n_values, sum(v) AS total, avg(v) AS mean, min(v) AS min_value,
    max(v) AS max_value, var_pop(v) AS variance_pop, stddev_pop(v) AS std_pop,
    CASE WHEN bool_or(v < 0) THEN NULL WHEN bool_or(v = 0) THEN 0 ELSE count(*) / sum(1 / nullif(v, 0)) END
        AS harmonic_mean,
    bool_and(v <> 0) AS all_nonzero, bool_or(v <> 0) AS any_nonzero
FROM ({_unpivot_non_null_sql(MEASURE_COLUMNS, "measure_name")})
GROUP BY ALL
"""

STATE_PERCENTILES_SQL = f"""
SELECT state_code, measure_name, unnest([2.5, 16, 50, 84, 90, 97.5])::DOUBLE AS pct, count(*) AS n_values,
    unnest(quantile_cont(v, [0.025, 0.16, 0.5, 0.84, 0.9, 0.975])) AS pct_value
FROM ({_unpivot_non_null_sql(["bmi", "sample_weight"], "measure_name")})
GROUP BY state_code, measure_name
"""

_LABELLED_SQL = "SELECT *, (rfhlth = 1)::INTEGER AS label FROM health_survey WHERE rfhlth IN (0, 1, 2)"

STRATIFIED_FOLDS_SQL = f"""
WITH respondents AS (
    SELECT respondent_id, label, min(respondent_id) OVER (PARTITION BY label) AS first_id,
        row_number() OVER (PARTITION BY label ORDER BY respondent_id) AS place
    FROM ({_LABELLED_SQL})
), dealt AS (
    SELECT label, ((row_number() OVER (ORDER BY first_id) - 1) % 3)::INTEGER AS fold FROM respondents
), places AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt
)
SELECT respondent_id, label, fold FROM respondents JOIN places USING (label, place)
"""


def _impute_mean_sql(name: str) -> str:
    value_expr = present(name)
    return f"coalesce({value_expr}, avg({value_expr}) FILTER (data_split = 'train') OVER ()) AS {name}"


MEAN_IMPUTE_SQL = f"""
SELECT respondent_id, label, data_split, {", ".join(map(_impute_mean_sql, FEATURES))}
FROM (SELECT *, if(survey_year = max(survey_year) OVER (), 'new', 'train') AS data_split FROM ({_LABELLED_SQL}))
"""
