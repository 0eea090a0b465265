"""DuckDB SQL equivalents of the player jobs that do not train a model. Queries read views named after the tables."""

from fieldbench.plans.players import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from fieldbench.sources.tables import PLAYER_SKILLS

# Dense feature matrix, with explicit zeros for the one-hot features.
_SCALED_MATRIX_SQL = f"""
WITH complete AS (
    SELECT *, (overall >= 87)::INTEGER AS label FROM player_ratings
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ["overall", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES])}
), stored AS (
    SELECT player_id, unnest(range({len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)})) AS column_no,
        unnest({NUMERIC_FEATURES} || [{", ".join(f"'{name}_' || {name}" for name in CATEGORICAL_FEATURES)}]) AS feature,
        unnest([{", ".join(NUMERIC_FEATURES + ["1"] * len(CATEGORICAL_FEATURES))}])::DOUBLE AS raw_value
    FROM complete
), dense AS (
    SELECT player_id, label, column_no, feature, raw_value, coalesce(raw_value, 0) AS x
    FROM (
        SELECT player_id, label,
            unnest((SELECT list(DISTINCT struct_pack(column_no, feature)) FROM stored), recursive := true)
        FROM complete
    ) LEFT JOIN stored USING (player_id, column_no, feature)
)
SELECT *, coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS scaled_value,
    avg(x) OVER own AS mean, avg(x) OVER (PARTITION BY feature, label) AS class_mean
FROM dense
WINDOW own AS (PARTITION BY feature)
"""

FEATURE_MATRIX_SQL = f"""
SELECT player_id, feature, label, raw_value, scaled_value FROM ({_SCALED_MATRIX_SQL}) WHERE raw_value IS NOT NULL
"""


def _feature_selection_sql(score_expr: str) -> str:
    return f"""
    SELECT feature, score,
        row_number() OVER (
            ORDER BY printf('%.8e', score)::DOUBLE DESC NULLS LAST, column_no DESC, feature DESC
        ) <= 20 AS selected
    FROM (
        SELECT feature, column_no, {score_expr} AS score FROM ({_SCALED_MATRIX_SQL})
        GROUP BY feature, column_no HAVING count(DISTINCT label) = 2
    )"""


def _chi_square_term_sql(label: int) -> str:
    expected = f"(avg((label = {label})::INTEGER) * sum(scaled_value))"
    return f"pow(sum(scaled_value) FILTER (label = {label}) - {expected}, 2) / nullif({expected}, 0)"


PEARSON_SELECTION_SQL = _feature_selection_sql(
    "if(min(x) = max(x), 0, abs(corr(x, label)))"
)
CHI_SQUARE_SELECTION_SQL = _feature_selection_sql(
    f"{_chi_square_term_sql(0)} + {_chi_square_term_sql(1)}"
)
ANOVA_SELECTION_SQL = _feature_selection_sql(
    "sum(pow(class_mean - mean, 2)) * (count(*) - 2) / nullif(sum(pow(x - class_mean, 2)), 0)"
)

FILTER_VOTE_REPORT_SQL = f"""
WITH tally AS (
    SELECT feature, count(*) FILTER (selected)::INTEGER AS votes
    FROM ({PEARSON_SELECTION_SQL} UNION ALL {CHI_SQUARE_SELECTION_SQL} UNION ALL {ANOVA_SELECTION_SQL})
    GROUP BY feature
), ranked AS (
    SELECT row_number() OVER (ORDER BY votes DESC, feature DESC)::INTEGER AS vote_rank, * FROM tally
)
SELECT *, lpad(vote_rank::VARCHAR, 2, ' ') || '. ' || rpad(feature, greatest(40, length(feature))::INTEGER, ' ')
    || ' (Score: ' || votes || ')' AS report_line
FROM ranked WHERE vote_rank <= 20
"""

_RANK_ORDER_SQL = (
    "ORDER BY overall DESC NULLS LAST, reactions DESC NULLS LAST, player_id"
)

GLOBAL_RANK_SQL = f"""
SELECT player_id, overall, nationality, row_number() OVER ({_RANK_ORDER_SQL}) AS world_rank,
    row_number() OVER (PARTITION BY nationality {_RANK_ORDER_SQL}) AS nation_rank
FROM player_ratings
"""

TOP_BY_NATIONALITY_SQL = """
SELECT nationality, field_position,
    row_number() OVER (
        PARTITION BY nationality, field_position ORDER BY overall DESC, player_id
    )::INTEGER AS top_rank,
    player_id, player_name, overall
FROM player_ratings
WHERE overall IS NOT NULL
QUALIFY top_rank <= 5
"""

NATIONALITY_STATS_SQL = """
SELECT nationality, count(overall) AS n_values, avg(overall) AS mean, min(overall) AS min_value,
    max(overall) AS max_value
FROM player_ratings
GROUP BY nationality
"""

_SKILL_ENTRIES_SQL = ", ".join(
    f"struct_pack(rating := {name}, skill := '{name}')" for name in PLAYER_SKILLS
)

SKILL_MAPS_SQL = f"""
WITH edited AS (
    SELECT *, [e FOR e IN [{_SKILL_ENTRIES_SQL}] IF e.rating IS NOT NULL] AS entries,
        list_sort([e FOR e IN entries IF e.skill <> 'aggression']) AS weakest_first,
        list_transform(weakest_first, lambda e, i: struct_pack(skill := e.skill, rating := if(i = 1, 100, e.rating)))
            || [struct_pack(skill := 'overall', rating := overall)] AS trained,
        list_sort([e FOR e IN trained IF e.rating >= 75]) AS strong
    FROM player_ratings
)
SELECT player_id, len(entries)::INTEGER AS n_skills, volleys IS NOT NULL AS has_volleys,
    coalesce(finishing, 0) AS finishing_or_zero, [e.skill FOR e IN strong] AS strong_skills,
    [e.rating / 100 FOR e IN strong] AS strong_values
FROM edited
"""
