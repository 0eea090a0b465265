"""Linear algebra jobs over the stored vector and matrix pairs."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import vectors
from fieldbench.operators import matrices
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.tables import SCHEMAS

_VECTOR_KEY = [*matrices.MATRIX_KEY, "row_no"]


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute element-wise arithmetic on each vector pair, plus scalar operations on the first vector."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    a, b = F.col("a"), F.col("b")
    return matrices.join_vector_pairs(rows).select(
        "pair_id",
        "row_no",
        vectors.zip_elements(a, b, operator.add).alias("sums"),
        vectors.zip_elements(a, b, operator.sub).alias("differences"),
        vectors.zip_elements(a, b, operator.mul).alias("products"),
        vectors.zip_elements(a, b, F.try_divide).alias("quotients"),
        vectors.zip_elements(a, b, F.pow).alias("powers"),
        vectors.map_elements(a, lambda x: 4 * x).alias("scaled"),
        vectors.map_elements(a, F.sqrt).alias("roots"),
    )


def vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product, Euclidean distance and cross product (3D only) of each vector pair."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    a, b = F.col("a"), F.col("b")
    return matrices.join_vector_pairs(rows).select(
        "pair_id",
        "row_no",
        F.size(a).alias("n_cells"),
        vectors.dot(a, b).alias("dot_product"),
        vectors.euclidean_distance(a, b).alias("distance"),
        vectors.cross_product(a, b).alias("cross_product"),
    )


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and non-zero checks for each vector."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    cells = F.col("cells")
    return matrices.get_valid_vectors(rows).select(
        *_VECTOR_KEY,
        F.size(cells).alias("n_cells"),
        vectors.total(cells).alias("total"),
        vectors.mean(cells).alias("mean"),
        vectors.population_stddev(cells).alias("std_pop"),
        F.array_min(cells).alias("min_value"),
        F.array_max(cells).alias("max_value"),
        vectors.median(cells).alias("median_value"),
        F.forall(cells, lambda x: x != 0).alias("all_nonzero"),
        F.exists(cells, lambda x: x != 0).alias("any_nonzero"),
        vectors.nonzero_indices(cells).alias("nonzero_positions"),
    )


def vector_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply list operations to each vector: indexing, editing, sorting, mapping and filtering."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    cells = F.col("cells")
    min_index = F.col("min_position")
    edit_cols = [
        F.element_at(cells, -1).alias("last_cell"),
        vectors.take_last(cells, 3).alias("last_three"),
        min_index.alias("min_position"),
        vectors.replace_at(cells, min_index, 100.0).alias("min_replaced"),
        vectors.remove_at(cells, min_index).alias("min_removed"),
        F.array_append(F.array_prepend(cells, 0.0), vectors.total(cells)).alias(
            "framed"
        ),
        F.concat(cells, F.reverse(cells)).alias("mirrored"),
        vectors.sort_by(cells, F.abs).alias("by_magnitude"),
        F.transform(F.filter(cells, lambda x: x > 0), lambda x: x * x).alias(
            "positive_squares"
        ),
    ]
    valid_vectors = matrices.get_valid_vectors(rows)
    return valid_vectors.withColumn("min_position", vectors.argmin(cells)).select(
        *_VECTOR_KEY, *edit_cols
    )


def matrix_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transpose, slices, five-column reshape and diagonal form of each matrix, one row per cell."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    return matrices.reindex(
        matrices.explode_cells(rows),
        transpose=matrices.transpose_index(),
        top_left=matrices.slice_index(slice(2), slice(2)),
        lower_right=matrices.slice_index(slice(1, None), slice(1, None)),
        reshape=matrices.reshape_index(5),
        diagonal=matrices.diagonal_index(),
    )


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each pair of matrices, returning one record per row of the product."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    return matrices.multiply(rows)


def matrix_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the determinant and inverse of each 2x2 and 3x3 matrix."""
    rows = spark.read.schema(SCHEMAS["matrix_rows"]).parquet(
        f"{escape_glob_path(data_dir)}/matrix_rows.parquet"
    )
    return matrices.invert_small_matrices(rows)
