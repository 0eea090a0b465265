import math
from collections import defaultdict

import numpy as np

from fieldbench.operators.matrices import multiply
from fieldbench.plans import matrices
from fieldbench.plans.matrices_sql import MULTIPLY_SQL
from fieldbench.sources.tables import SCHEMAS
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    append_to_tables,
    read_table_rows,
    collect_tuples,
)


def matrix(pair_id, operand, rows, row_numbers=None) -> list[dict]:
    numbered_rows = zip(row_numbers or range(len(rows)), rows)
    return [
        {"pair_id": pair_id, "operand": operand, "row_no": row_no, "cells": cells}
        for row_no, cells in numbered_rows
    ]


def test_inverses_match_numpy(spark, data):
    rows_by_matrix, expected = defaultdict(dict), []
    for row in read_table_rows(data, "matrix_rows"):
        rows_by_matrix[row["pair_id"], row["operand"]][row["row_no"]] = (
            row["cells"] or []
        )
    for key, rows in rows_by_matrix.items():
        size = len(rows)
        if (
            size not in (2, 3)
            or sorted(rows) != list(range(size))
            or {len(r) for r in rows.values()} != {size}
        ):
            continue
        square_matrix = np.array([rows[row_no] for row_no in range(size)], float)
        if not np.isfinite(square_matrix).all():
            continue
        if (
            abs(np.linalg.det(square_matrix))
            <= 1e-12 * np.linalg.norm(square_matrix, axis=1).prod()
        ):
            expected.append((*key, size, 0.0, True, None))
        else:
            expected.append(
                (
                    *key,
                    size,
                    np.linalg.det(square_matrix),
                    False,
                    np.linalg.inv(square_matrix).ravel().tolist(),
                )
            )
    assert_rows_equal(matrices.matrix_inverse(spark, data), expected)


def test_only_complete_square_matrices_are_inverted(spark, tmp_path):
    rows = [
        *matrix(1, "a", [[4, 7], [2, 6]]) * 2,
        *matrix(2, "a", [[0.1, 0.2], [0.3, 0.6]]),
        *matrix(3, "a", [[1, 0], [0, 1], None]),
        *matrix(4, "a", [[1, 0], [0, 1]], [0, 2]),
        *matrix(5, "a", [[1, 0, 0], [0, 1, 0]]),
        *matrix(6, "a", [[1, 0], [0, math.inf]]),
    ]
    expected = [
        (1, "a", 2, 10.0, False, [0.6, -0.7, -0.2, 0.4]),
        (2, "a", 2, 0.0, True, None),
    ]
    assert_rows_equal(
        matrices.matrix_inverse(spark, append_to_tables(tmp_path, matrix_rows=rows)),
        expected,
    )


def test_multiply_with_small_blocks_matches_reference_sql(spark, data, like_a_cluster):
    df = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{data}/matrix_rows.parquet"
    )
    assert_matches_sql(multiply(df, band_rows=2, stripe_rows=3), data, MULTIPLY_SQL)


def test_multiply_requires_complete_right_operand(spark, tmp_path):
    rows = [
        row
        for pair_id in range(5)
        for row in matrix(pair_id, "a", [[1, 2], [1], [NAN, 1]], [7, 8, 9])
    ]
    rows += matrix(0, "b", [[1, 0, 2], [0, 1, 3]]) * 2
    rows += matrix(1, "b", [[1], [1], []]) + matrix(2, "b", [[1], [1]], [0, 2**62])
    rows += matrix(3, "b", [[1], [1], [1]], [-1, 0, 1]) + matrix(4, "b", [[1], [None]])
    assert collect_tuples(
        matrices.matrix_multiply(spark, append_to_tables(tmp_path, matrix_rows=rows))
    ) == [(0, 7, [1, 2, 8])]


def test_non_finite_results_are_null(spark, tmp_path):
    rows = matrix(1, "a", [[0, -8, 1e308]]) + matrix(1, "b", [[0, 0.5, 2]])
    (result,) = matrices.vector_arithmetic(
        spark, append_to_tables(tmp_path, matrix_rows=rows)
    ).collect()
    assert result.quotients == [None, -16, 5e307] and result.powers == [1, None, None]
    assert result.scaled == [0, -32, None] and result.roots == [0, None, 1e154]
