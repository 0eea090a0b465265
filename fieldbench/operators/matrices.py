"""Operators on matrices stored by row: ``pair_id``, ``operand`` ('a' or 'b'), ``row_no`` and ``cells``.

The input may contain duplicate rows, and invalid vectors (see ``is_valid_vector``) are dropped. A matrix may
have any number of rows: joins are salted by stripe (a range of rows), so no single task receives all of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.numeric import sum_columns
from fieldbench.functions.vectors import (
    is_valid_vector,
    positions,
    vector_matrix_product,
    vector_sum,
)

MATRIX_KEY = ["pair_id", "operand"]
STRIPE_ROWS = 4096
MAX_STRIPES = 4096
BAND_ROWS = 128
SINGULARITY_TOLERANCE = 1e-12


def get_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_vector(F.col("cells"))).dropDuplicates(
        [*MATRIX_KEY, "row_no"]
    )


def join_vector_pairs(df: DataFrame) -> DataFrame:
    """Return vectors ``a`` and ``b`` for each pair and row number where both exist and have equal length."""
    operands = [
        F.first(F.when(_is_operand(name), F.col("cells")), ignorenulls=True).alias(name)
        for name in "ab"
    ]
    pairs_df = (
        df.filter(is_valid_vector(F.col("cells")))
        .groupBy("pair_id", "row_no")
        .agg(*operands)
    )
    return pairs_df.filter(F.array_size("a") == F.array_size("b"))


def explode_cells(df: DataFrame) -> DataFrame:
    """Return each ``cell_value`` with its row ``r``, column ``c`` and matrix ``width``, skipping ragged matrices."""
    vectors_df = get_valid_vectors(df.filter(F.col("row_no") >= 0))
    vectors_df = vectors_df.withColumns(
        {"width": F.size("cells"), "stripe": _stripe_salt(STRIPE_ROWS)}
    )
    shapes_df = vectors_df.groupBy(*MATRIX_KEY).agg(
        (F.min("width") < F.max("width")).alias("is_ragged"),
        F.collect_set("stripe").alias("stripes"),
    )
    ragged_df = shapes_df.filter(F.col("is_ragged")).select(
        *MATRIX_KEY, F.explode("stripes").alias("stripe")
    )
    valid_df = vectors_df.join(ragged_df, [*MATRIX_KEY, "stripe"], "left_anti")
    return valid_df.select(
        *MATRIX_KEY,
        "width",
        F.col("row_no").alias("r"),
        F.posexplode("cells").alias("c", "cell_value"),
    )


def transpose_index() -> Column:
    """Return each cell's index in the transposed matrix.

    Like the index functions below, this maps a cell from ``explode_cells`` to its target index. A null index
    drops the cell.
    """
    return _cell_index(F.col("c"), F.col("r"))


def slice_index(row_slice: slice, col_slice: slice) -> Column:
    """Return each cell's index within the submatrix given by non-negative bounds, or null if it lies outside."""
    in_bounds = F.lit(True)
    for index, bounds in ((F.col("r"), row_slice), (F.col("c"), col_slice)):
        in_bounds &= index >= (bounds.start or 0)
        if bounds.stop is not None:
            in_bounds &= index < bounds.stop
    return F.when(
        in_bounds,
        _cell_index(
            F.col("r") - (row_slice.start or 0), F.col("c") - (col_slice.start or 0)
        ),
    )


def reshape_index(n_columns: int) -> Column:
    """Return each cell's index after a row-major reshape to ``n_columns`` columns."""
    flat_index = F.col("r") * F.col("width") + F.col("c")
    return _cell_index(_int_div(flat_index, n_columns), flat_index % n_columns)


def diagonal_index() -> Column:
    return F.when(F.col("r") == 0, _cell_index(F.col("c"), F.col("c")))


def reindex(cells_df: DataFrame, **index_exprs: Column) -> DataFrame:
    """Return one row per named ``operation`` and retained cell, with its target row ``i`` and column ``j``."""
    targets = F.array(
        *[
            F.struct(F.lit(name).alias("operation"), index.alias("place"))
            for name, index in index_exprs.items()
        ]
    )
    reindexed_df = cells_df.select(*MATRIX_KEY, F.inline(targets), "cell_value").filter(
        F.col("place").isNotNull()
    )
    return reindexed_df.select(*MATRIX_KEY, "operation", "place.*", "cell_value")


def multiply(
    df: DataFrame, band_rows: int = BAND_ROWS, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Compute each pair's matrix product a @ b, for every row of a whose length matches a complete b.

    Uses block multiplication: b is split into bands of rows and a's vectors into matching segments. Each band is
    replicated once per stripe of a and joined to those segments, and the partial products are summed per row.
    """
    band = F.col("band")
    n_bands = F.ceil(F.col("inner") / band_rows).cast("int")
    segments_df = (
        get_valid_vectors(df.filter(_is_operand("a")))
        .withColumns({"inner": F.size("cells"), "stripe": _stripe_salt(stripe_rows)})
        .withColumn("band", F.explode(positions(n_bands)))
        .withColumn("cells", F.slice("cells", band * band_rows + 1, band_rows))
    )
    bands_df = (
        df.filter(_is_operand("b") & is_valid_vector(F.col("cells")))
        .groupBy("pair_id", _int_div(F.col("row_no"), band_rows).alias("band"))
        .agg(
            F.sort_array(F.collect_set(F.struct("row_no", "cells")))["cells"].alias(
                "block"
            )
        )
    )
    # Spark estimates an array's size as one element, so without merge hints it would broadcast blocks of any size.
    blocks_df = (
        _right_operand_shapes(df, stripe_rows)
        .withColumn("band", F.explode(positions(n_bands)))
        .join(bands_df.hint("merge"), ["pair_id", "band"])
        .filter(
            F.size("block")
            == F.least(F.lit(band_rows), F.col("inner") - band * band_rows)
        )
        .select(
            "pair_id", "inner", "band", F.explode("stripes").alias("stripe"), "block"
        )
    )
    partial_product = F.struct(
        band.alias("band"),
        vector_matrix_product(F.col("cells"), F.col("block")).alias("cells"),
    )
    return (
        segments_df.join(
            blocks_df.hint("merge"), ["pair_id", "inner", "band", "stripe"]
        )
        .groupBy("pair_id", "row_no", "inner")
        .agg(F.collect_list(partial_product).alias("partials"))
        .filter(F.size("partials") == n_bands)
        .select(
            "pair_id",
            "row_no",
            vector_sum(F.sort_array("partials")["cells"]).alias("product_cells"),
        )
    )


def _right_operand_shapes(df: DataFrame, stripe_rows: int) -> DataFrame:
    """Return b's row count (``inner``) and a's ``stripes`` for pairs whose b starts at row 0 and has uniform width."""
    row_no = F.when(_is_operand("b"), F.col("row_no"))
    width = F.when(_is_operand("b"), F.size("cells"))
    may_be_complete = (
        (F.min(row_no) == 0)
        & (F.max(row_no) < F.count(row_no))
        & (F.min(width) == F.max(width))
    )
    shapes_df = df.groupBy("pair_id").agg(
        F.when(may_be_complete, F.max(row_no) + 1).try_cast("int").alias("inner"),
        F.collect_set(F.when(_is_operand("a"), _stripe_salt(stripe_rows))).alias(
            "stripes"
        ),
    )
    return shapes_df.filter(F.col("inner").isNotNull())


def invert_small_matrices(df: DataFrame) -> DataFrame:
    """Compute the determinant and row-major inverse of every complete 2x2 and 3x3 matrix using cofactors.

    A matrix is treated as singular if its determinant is negligible relative to the product of its row norms.
    """
    row_no, width = F.col("row_no"), F.size("cells")
    indices = list(product(range(3), repeat=2))
    is_valid_row = (
        width.isin(2, 3)
        & row_no.between(0, width - 1)
        & is_valid_vector(F.col("cells"))
    )
    pivoted_df = df.groupBy(*MATRIX_KEY).agg(
        F.max(width).alias("side"),
        (F.bool_and(is_valid_row) & (F.min(width) == F.max(width))).alias("is_square"),
        *[
            F.max(F.when(row_no == r, F.get("cells", c))).alias(f"m{r}{c}")
            for r, c in indices
        ],
    )
    is_2x2 = F.col("side") == 2
    has_all_rows = (
        F.col("m00").isNotNull()
        & F.col("m10").isNotNull()
        & (is_2x2 | F.col("m20").isNotNull())
    )
    # Padding a 2x2 matrix with the identity preserves its determinant and inverse, so the 3x3 formula covers both.
    square_df = pivoted_df.filter(F.col("is_square") & has_all_rows).fillna(
        {f"m{r}{c}": float(r == c) for r, c in indices}
    )

    def entry(r: int, c: int) -> Column:
        return F.col(f"m{r % 3}{c % 3}")

    def cofactor(r: int, c: int) -> Column:
        return entry(r + 1, c + 1) * entry(r + 2, c + 2) - entry(r + 1, c + 2) * entry(
            r + 2, c + 1
        )

    def inverse(n: int) -> Column:
        return F.array(
            *[
                F.try_divide(cofactor(c, r), "determinant")
                for r, c in product(range(n), repeat=2)
            ]
        )

    row_norms = [
        F.hypot(F.hypot(entry(r, 0), entry(r, 1)), entry(r, 2)) for r in range(3)
    ]
    is_singular = F.abs("determinant") <= SINGULARITY_TOLERANCE * reduce(mul, row_norms)
    return square_df.withColumn(
        "determinant", sum_columns(entry(0, c) * cofactor(0, c) for c in range(3))
    ).select(
        *MATRIX_KEY,
        "side",
        F.when(is_singular, 0.0).otherwise(F.col("determinant")).alias("determinant"),
        is_singular.alias("is_singular"),
        F.when(is_singular, None)
        .when(is_2x2, inverse(2))
        .otherwise(inverse(3))
        .alias("inverse_cells"),
    )


def _is_operand(operand: str) -> Column:
    return F.col("operand") == operand


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _stripe_salt(stripe_rows: int) -> Column:
    """Return a join salt that is 0 for every row of a short matrix, so only tall matrices incur salting overhead."""
    return F.pmod(_int_div(F.col("row_no"), stripe_rows), F.lit(MAX_STRIPES))


def _cell_index(i: Column, j: Column) -> Column:
    return F.struct(i.cast("bigint").alias("i"), j.cast("bigint").alias("j"))
