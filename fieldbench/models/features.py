"""Ordered model features and their encoding as MLlib vectors or binned blocks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.models.binning import Binning, BinnedBlock, quantile_edges
from fieldbench.operators.prepare import (
    collect_category_levels,
    impute,
    numeric_columns,
    find_binary_columns,
)
from fieldbench.operators.splits import class_sizes
from fieldbench.runtime import checkpoint, once

FEATURES, LABEL = "features", "label"
# MLlib rejects infinite values. Clipping to these bounds is equivalent for tree models.
_MAX_MAGNITUDE = 1e300
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 200_000
_THRESHOLD_SAMPLE_ROWS = 40_000


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout: the ``numeric`` columns, followed by one-hot indicators for the categorical ``levels``.

    Numeric columns listed in ``cuts`` are binarised to 1 above the threshold and 0 otherwise. ``fills`` maps columns
    to the values imputed for null and NaN.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cuts: Mapping[str, float] = field(default_factory=dict)
    fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def learn(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureSpace:
        """Infer the feature space from ``df``. Numeric columns are never one-hot encoded, even if categorical."""
        extra_numeric = [name for name in categorical if name in numeric_columns(df)]
        return cls(
            [*numeric, *extra_numeric],
            collect_category_levels(
                df, [name for name in categorical if name not in extra_numeric]
            ),
        )

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(f"{name}_{level}" for name in self.levels for level in self.levels[name]),
        ]

    def vectorise(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``FEATURES`` vector, which is sparse when that is more compact.

        Numeric columns without a fill value must have no missing values. Null or unseen categories encode as all zeros.
        """
        categorical_cols = [name for name in self.levels if self.levels[name]]
        numeric_cols, value_cols, index_cols, one_hot_cols = (
            [f"_{kind}_{i}" for i in range(len(names))]
            for kind, names in (
                ("number", self.numeric),
                ("value", categorical_cols),
                ("code", categorical_cols),
                ("flags", categorical_cols),
            )
        )
        # Prefix the values because MLlib names each indicator after its value and rejects empty names.
        prefixed = [
            F.concat(F.lit("="), column(name)).alias(alias)
            for name, alias in zip(categorical_cols, value_cols)
        ]
        encoded_df = impute(df, self.fills).select(
            *map(column, keep_cols),
            *map(self._number, self.numeric, numeric_cols),
            *prefixed,
        )
        if categorical_cols:
            labels = [
                [f"={level}" for level in self.levels[name]]
                for name in categorical_cols
            ]
            for col_labels, value_col, index_col in zip(labels, value_cols, index_cols):
                encoded_df = StringIndexerModel.from_labels(
                    col_labels, value_col, index_col, handleInvalid="keep"
                ).transform(encoded_df)
            encoded_df = (
                OneHotEncoder(
                    inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
                )
                .fit(encoded_df)
                .transform(encoded_df)
            )
        vectors_df = VectorAssembler(
            inputCols=numeric_cols + one_hot_cols, outputCol=FEATURES
        ).transform(encoded_df)
        return vectors_df.select(*map(column, keep_cols), FEATURES)

    def numbers(self) -> list[Column]:
        """Return the numeric feature expressions. Missing values must already be imputed."""
        return [
            self._number(name, f"_number_{i}") for i, name in enumerate(self.numeric)
        ]

    def doubles(self) -> list[Column]:
        """Return the numeric columns cast to double, as ``as_feature`` expects."""
        return [
            column(name).cast("double").alias(f"_number_{i}")
            for i, name in enumerate(self.numeric)
        ]

    def as_feature(self, index: int, values: pa.Array) -> np.ndarray:
        """Impute one numeric column and apply the same transformation as ``numbers``, using NumPy.

        On a wide table this is much faster than one expression per column, which the JVM recompiles for every fold.
        """
        name = self.numeric[index]
        x = values.to_numpy(zero_copy_only=False)
        if (fill_value := self.fills.get(name)) is None and values.null_count:
            raise ValueError("Numbers without a fill must be present.")
        # Spark treats NaN as greater than any other number.
        x = np.where(np.isnan(x), math.inf if fill_value is None else fill_value, x)
        return (
            (x > self.cuts[name]).astype(float)
            if name in self.cuts
            else x.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        )

    def as_rows(self, doubles: pa.StructArray) -> pa.Array:
        """Convert a struct of the ``doubles`` columns to one numeric feature array per row."""
        features = np.array(
            [self.as_feature(i, values) for i, values in enumerate(doubles.flatten())]
        )
        return pa.FixedSizeListArray.from_arrays(features.T.ravel(), len(features))

    def _number(self, name: str, alias: str) -> Column:
        value = column(name).cast("double")
        if name in self.cuts:
            return (
                (value > self.cuts[name])
                .cast("double")
                .alias(alias, metadata={"ml_attr": {"type": "binary"}})
            )
        return (
            F.when(value > _MAX_MAGNITUDE, _MAX_MAGNITUDE)
            .when(value < -_MAX_MAGNITUDE, -_MAX_MAGNITUDE)
            .otherwise(value)
            .alias(alias)
        )


class TrainingSet:
    """Training data, materialised lazily as feature vectors or binned blocks."""

    def __init__(
        self,
        df: DataFrame,
        space: FeatureSpace,
        label: str,
        ids: Sequence[str],
        sizes: tuple[int, int],
        n_tasks: int,
    ) -> None:
        self.spark = df.sparkSession
        self.space = space
        self.ids = ids
        self.class_sizes = sizes
        self.n_rows = sum(sizes)
        self._df = df
        self._label = label
        self._n_tasks = n_tasks
        self._rows, self._binning, self._blocks = map(
            once, (self._store_rows, self._learn_bins, self._store_blocks)
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        space: FeatureSpace,
        label: str,
        ids: Sequence[str],
        n_tasks: int = 1,
    ) -> TrainingSet:
        """Build a training set from rows with unique ``ids`` and a 0/1 label.

        ``df`` is scanned several times, so checkpoint it if it is expensive to compute.

        Split thresholds come from a sample, which could miss a rare flag. Two-valued features are therefore marked
        as binary, so they need no threshold. Row sampling is position-based, so partitioning and sort order depend
        only on the ids and row count, which makes the model reproducible across clusters.

        Partitions are large because each one sends statistics for every tree node. Set ``n_tasks`` to request up to
        that many smaller partitions when there are too few concurrent fits to keep the cores busy.
        """
        (sizes,) = class_sizes(df, label, [F.lit(True)])
        space = replace(
            space, cuts=find_binary_columns(impute(df, space.fills), space.numeric)
        )
        return cls(df, space, label, ids, sizes, n_tasks)

    @property
    def rows(self) -> DataFrame:
        """The training DataFrame, with ``FEATURES`` and ``LABEL`` columns."""
        return self._rows()

    @property
    def binning(self) -> Binning:
        return self._binning()

    @property
    def blocks(self) -> RDD[BinnedBlock]:
        return self._blocks()

    def blocks_of(self, df: DataFrame, n_rows: int) -> RDD[BinnedBlock]:
        """Bin any labelled DataFrame with the training set's bin edges and store it as blocks."""
        bins = self.binning.bins(self.space.doubles(), self.space.as_feature)
        binned_df = df.select(*map(column, [*self.ids, self._label]), bins)
        return self.binning.blocks(binned_df, self._label, self.ids, n_rows)

    def _store_rows(self) -> DataFrame:
        parallelism = min(self._n_tasks, self.n_rows // _MIN_PARTITION_ROWS)
        n_partitions = max(1, parallelism, math.ceil(self.n_rows / _MAX_PARTITION_ROWS))
        partitioned_df = self._df.repartition(
            n_partitions, *self.ids
        ).sortWithinPartitions(*self.ids)
        vectors_df = self.space.vectorise(partitioned_df, [self._label])
        return checkpoint(
            vectors_df.select(FEATURES, column(self._label).cast("double").alias(LABEL))
        )

    def _learn_bins(self) -> Binning:
        is_sampled = (
            F.xxhash64(*map(column, self.ids))
            % math.ceil(self.n_rows / _THRESHOLD_SAMPLE_ROWS)
            == 0
        )
        sample = self._df.filter(is_sampled).select(*self.space.doubles()).toArrow()
        edges = [
            (
                np.array([0.5])
                if name in self.space.cuts
                else quantile_edges(self.space.as_feature(i, sample[i]))
            )
            for i, name in enumerate(self.space.numeric)
        ]
        return Binning(edges, self.space.levels)

    def _store_blocks(self) -> RDD[BinnedBlock]:
        return self.blocks_of(self._df, self.n_rows)
