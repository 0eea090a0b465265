"""Feature binning for tree models: one small integer bin index per column, stored in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.runtime import get_shared_dir

N_BINS = 32
BINS_COL = "_bins"
BLOCK_ROWS, BLOCK_BYTES = 2**20, 2**25


class BinnedBlock(NamedTuple):
    number: int
    bins: np.ndarray
    labels: np.ndarray


class Binning:
    """Map numeric values to the number of ``edges`` below them, and categories to their 1-based index in ``levels``.

    A categorical column is stored as a single column, however many one-hot features it has. For each feature,
    ``column_of`` holds its column index and ``level_of`` the level that sets its indicator (0 for numeric features).
    """

    def __init__(
        self, edges: Sequence[np.ndarray], levels: Mapping[str, Sequence[str]]
    ) -> None:
        self.edges, self.levels = edges, levels
        n_levels = [len(col_levels) for col_levels in levels.values()]
        self.dtype = np.min_scalar_type(max([N_BINS, *n_levels]))
        self.width = len(edges) + len(n_levels)
        self.column_of = np.repeat(np.arange(self.width), [1] * len(edges) + n_levels)
        self.level_of = np.concatenate(
            [np.zeros(len(edges)), *(np.arange(n) + 1 for n in n_levels)]
        ).astype(self.dtype)

    def threshold(self, feature: int, split_bin: int) -> float:
        """Return the split threshold: the largest feature value that falls in bins up to ``split_bin`` inclusive."""
        return self.edges[feature][split_bin] if feature < len(self.edges) else 0.5

    def bins(
        self,
        numeric_cols: Sequence[Column],
        to_feature: Callable[[int, pa.Array], np.ndarray],
    ) -> Column:
        """Pack each row's bin indices into ``BINS_COL``. ``to_feature(index, values)`` preprocesses numeric columns."""

        @F.arrow_udf("binary")
        def bin_rows(*values: pa.Array) -> pa.Array:
            rows = np.empty((len(values[0]), self.width), self.dtype)
            for col_index, edges in enumerate(self.edges):
                rows[:, col_index] = np.searchsorted(
                    edges, to_feature(col_index, values[col_index])
                )
            for col_index, levels in enumerate(
                self.levels.values(), start=len(self.edges)
            ):
                rows[:, col_index] = encode_levels(values[col_index], levels) + 1
            row_type = pa.binary(self.width * rows.itemsize)
            return pa.Array.from_buffers(
                row_type, len(rows), [None, pa.py_buffer(rows)]
            ).cast(pa.binary())

        return bin_rows(
            *numeric_cols, *[column(name).cast("string") for name in self.levels]
        ).alias(BINS_COL)

    def matrix(self, bins: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(bins.to_numpy(zero_copy_only=False)), self.dtype
        ).reshape(-1, self.width)

    def blocks(
        self, binned: DataFrame, label: str, ids: Sequence[str], n_rows: int
    ) -> RDD[BinnedBlock]:
        """Checkpoint rows with ``BINS_COL`` as one block per partition. Layout depends only on ids and row count."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [
                (self.matrix(batch[0]).tobytes(), batch[1].to_numpy().tobytes())
                for batch in batches
            ]
            yield pa.record_batch(
                [[b"".join(part[n] for part in parts)] for n in (0, 1)],
                ["bins", "labels"],
            )

        def unpack(partition_id: int, rows: Iterator[Row]) -> Iterator[BinnedBlock]:
            for bins, labels in rows:
                matrix = np.frombuffer(bins, self.dtype).reshape(-1, self.width)
                yield BinnedBlock(partition_id, matrix, np.frombuffer(labels, np.uint8))

        n_blocks = math.ceil(
            max(
                n_rows / BLOCK_ROWS,
                n_rows * self.width * self.dtype.itemsize / BLOCK_BYTES,
            )
        )
        partitioned = binned.repartition(n_blocks, *ids).sortWithinPartitions(
            *ids, BINS_COL, column(label)
        )
        packed = partitioned.select(BINS_COL, column(label).cast("tinyint")).mapInArrow(
            pack, "bins binary, labels binary"
        )
        blocks = packed.rdd.mapPartitionsWithIndex(unpack).persist()
        get_shared_dir(binned.sparkSession)
        blocks.checkpoint()
        blocks.count()
        packed.rdd.cleanShuffleDependencies()
        return blocks.unpersist()


def encode_levels(texts: pa.Array, levels: Sequence[str]) -> np.ndarray:
    """Return each value's index in ``levels``, or -1 if it is null or unknown."""
    return pc.index_in(texts, pa.array(levels, texts.type)).fill_null(-1).to_numpy()


def quantile_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values as bin edges, limited to ``N_BINS`` roughly equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    cum_counts = np.cumsum(counts)[:-1]
    if len(values) <= N_BINS:
        return midpoints
    edge_indices, start, n_binned = [], 0, 0
    for n_bins in range(N_BINS, 1, -1):
        if start < len(cum_counts):
            edge_indices.append(
                start
                + np.abs(
                    cum_counts[start:] - n_binned - (len(sample) - n_binned) / n_bins
                ).argmin()
            )
            start = edge_indices[-1] + 1
            n_binned = cum_counts[edge_indices[-1]]
    return midpoints[edge_indices]
