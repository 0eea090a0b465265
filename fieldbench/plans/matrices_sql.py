"""DuckDB SQL equivalents of the vector and matrix jobs. Queries expect views named after the input tables."""

_IS_VECTOR_SQL = "coalesce(len(cells) > 0 AND len([x FOR x IN cells IF isfinite(x)]) = len(cells), false)"
_VECTORS_SQL = f"SELECT DISTINCT * FROM matrix_rows WHERE {_IS_VECTOR_SQL}"

_VECTOR_PAIRS_SQL = f"""
SELECT pair_id, row_no, l.cells AS a, r.cells AS b, list_zip(l.cells, r.cells) AS zipped
FROM ({_VECTORS_SQL}) AS l JOIN ({_VECTORS_SQL}) AS r USING (pair_id, row_no)
WHERE l.operand = 'a' AND r.operand = 'b' AND len(l.cells) = len(r.cells)
"""


def _elementwise_sql(expression: str) -> str:
    return f"[if(isfinite(x), x, NULL) FOR x IN [try({expression}) FOR z IN zipped]]"


VECTOR_ARITHMETIC_SQL = f"""
SELECT pair_id, row_no, {_elementwise_sql("z[1] + z[2]")} AS sums, {_elementwise_sql("z[1] - z[2]")} AS differences,
    {_elementwise_sql("z[1] * z[2]")} AS products, {_elementwise_sql("z[1] / z[2]")} AS quotients,
    {_elementwise_sql("pow(z[1], z[2])")} AS powers, {_elementwise_sql("4 * z[1]")} AS scaled,
    {_elementwise_sql("sqrt(z[1])")} AS roots
FROM ({_VECTOR_PAIRS_SQL})
"""

VECTOR_PRODUCTS_SQL = f"""
SELECT pair_id, row_no, len(a)::INTEGER AS n_cells, list_dot_product(a, b) AS dot_product,
    list_distance(a, b) AS distance,
    CASE WHEN len(a) = 3 THEN [a[2] * b[3] - a[3] * b[2], a[3] * b[1] - a[1] * b[3], a[1] * b[2] - a[2] * b[1]]
    END AS cross_product
FROM ({_VECTOR_PAIRS_SQL})
"""

VECTOR_STATS_SQL = f"""
SELECT pair_id, operand, row_no, len(cells)::INTEGER AS n_cells, list_sum(cells) AS total,
    list_avg(cells) AS mean, list_stddev_pop(cells) AS std_pop, list_min(cells) AS min_value,
    list_max(cells) AS max_value, list_median(cells) AS median_value,
    list_bool_and([x <> 0 FOR x IN cells]) AS all_nonzero, list_bool_or([x <> 0 FOR x IN cells]) AS any_nonzero,
    [i::INTEGER FOR i IN range(len(cells)) IF cells[i + 1] <> 0] AS nonzero_positions
FROM ({_VECTORS_SQL})
"""

LIST_EDITS_SQL = f"""
SELECT pair_id, operand, row_no, cells[-1] AS last_cell, cells[greatest(len(cells) - 2, 1):] AS last_three,
    list_position(cells, list_min(cells)) - 1 AS min_position,
    cells[:min_position] || [100] || cells[min_position + 2:] AS min_replaced,
    cells[:min_position] || cells[min_position + 2:] AS min_removed,
    [0] || cells || [list_sum(cells)] AS framed, cells || list_reverse(cells) AS mirrored,
    [z[3] FOR z IN list_sort(list_transform(cells, lambda x, i: (abs(x), i, x)))] AS by_magnitude,
    [x * x FOR x IN cells IF x > 0] AS positive_squares
FROM ({_VECTORS_SQL})
"""

REINDEX_SQL = f"""
WITH regular AS (
    SELECT *, len(cells) AS w FROM ({_VECTORS_SQL}) WHERE row_no >= 0
    QUALIFY count(DISTINCT w) OVER (PARTITION BY pair_id, operand) = 1
), entries AS (
    SELECT pair_id, operand, w, row_no AS r, unnest(range(w)) AS c, unnest(cells) AS cell_value FROM regular
)
SELECT pair_id, operand, 'transpose' AS operation, c AS i, r AS j, cell_value FROM entries
UNION ALL SELECT pair_id, operand, 'top_left', r, c, cell_value FROM entries WHERE r < 2 AND c < 2
UNION ALL SELECT pair_id, operand, 'lower_right', r - 1, c - 1, cell_value FROM entries WHERE r >= 1 AND c >= 1
UNION ALL SELECT pair_id, operand, 'reshape', (r * w + c) // 5, (r * w + c) % 5, cell_value FROM entries
UNION ALL SELECT pair_id, operand, 'diagonal', c, c, cell_value FROM entries WHERE r = 0
"""

MULTIPLY_SQL = f"""
WITH sound AS (
    SELECT pair_id, list(cells ORDER BY row_no) AS b
    FROM (SELECT DISTINCT * FROM matrix_rows WHERE operand = 'b')
    GROUP BY pair_id
    HAVING bool_and({_IS_VECTOR_SQL}) AND count(DISTINCT len(cells)) = 1
        AND list(row_no ORDER BY row_no) = range(count(*))
)
SELECT pair_id, row_no,
    [list_dot_product(cells, [b_row[j + 1] FOR b_row IN b]) FOR j IN range(len(b[1]))] AS product_cells
FROM ({_VECTORS_SQL}) JOIN sound USING (pair_id)
WHERE operand = 'a' AND len(cells) = len(b)
"""
