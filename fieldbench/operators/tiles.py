"""Tiled processing of images that are too large for a single table cell or task.

Images are stored as square tiles, and a geometric transform computes each output tile independently. Each output tile
depends on a bounding box of source pixels, which overlaps those of its neighbours. A join crops that box from the
source tiles, and a task resamples it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions import resampling
from fieldbench.functions.vectors import positions
from fieldbench.runtime import checkpoint

# ``height`` and ``width`` refer to the full image. Intensities are row-major. Bottom and right edge tiles may be smaller.
TILE_SCHEMA = "image_id bigint, height int, width int, tile_row int, tile_column int, intensities array<double>"
_TILE_KEY = ["image_id", "height", "width", "tile_row", "tile_column"]
_BOX_COLUMNS = ["top", "left", "bottom", "right"]
_SOURCE_SHAPE_COLUMNS = ["source_height", "source_width"]

# Shapes and corners are (row, column) arrays. A bounding box spans ``start`` (inclusive) to ``stop`` (exclusive).
Pair = np.ndarray


class TileTransform(Protocol):
    def shape(self, source_shape: Pair) -> Pair:
        """Return the output shape for an image of shape ``source_shape``."""

    def source_box(
        self, source_shape: Pair, start: Pair, stop: Pair
    ) -> tuple[Pair, Pair]:
        """Return the non-empty bounding box of source pixels needed to compute an output region."""

    def sample(
        self, pixels: np.ndarray, source_shape: Pair, start: Pair, stop: Pair
    ) -> np.ndarray:
        """Compute an output region from the ``pixels`` in its ``source_box``."""


@dataclass(frozen=True)
class Warp:
    """Apply ``resampling.warp_affine`` with the matrix, offset and shape ``mapping`` returns for the source shape."""

    mapping: Callable[[Pair], tuple[np.ndarray, np.ndarray, tuple[int, int]]]

    def shape(self, source_shape: Pair) -> Pair:
        return np.array(self.mapping(source_shape)[2])

    def source_box(
        self, source_shape: Pair, start: Pair, stop: Pair
    ) -> tuple[Pair, Pair]:
        matrix, offset, _ = self.mapping(source_shape)
        corners = np.floor(
            np.array(list(product(*zip(start, stop - 1)))) @ matrix.T + offset
        ).astype(int)
        return corners.min(axis=0).clip(0, source_shape - 1), (
            corners.max(axis=0) + 2
        ).clip(1, source_shape)

    def sample(
        self, pixels: np.ndarray, source_shape: Pair, start: Pair, stop: Pair
    ) -> np.ndarray:
        matrix, offset, _ = self.mapping(source_shape)
        source_start, _ = self.source_box(source_shape, start, stop)
        return resampling.warp_affine(
            pixels, matrix, matrix @ start + offset - source_start, stop - start
        )


def shear(factor: float) -> Warp:
    return Warp(lambda source_shape: resampling.shear_transform(source_shape, factor))


def rotate(degrees: float) -> Warp:
    return Warp(
        lambda source_shape: resampling.rotation_transform(source_shape, degrees)
    )


def crop_centre(fraction: float) -> Warp:
    def build_crop_transform(
        source_shape: Pair,
    ) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
        output_shape = (source_shape * fraction).astype(int)
        return np.eye(2), (source_shape - output_shape) // 2, tuple(output_shape)

    return Warp(build_crop_transform)


@dataclass(frozen=True)
class Rescale:
    """Tiled version of ``resampling.rescale``.

    A tile's source box grows as ``factor`` decreases, so split heavy downscaling into several steps.
    """

    factor: float

    def shape(self, source_shape: Pair) -> Pair:
        return np.rint(source_shape * self.factor).astype(int).clip(1)

    def source_box(
        self, source_shape: Pair, start: Pair, stop: Pair
    ) -> tuple[Pair, Pair]:
        rows, columns = (
            indices for indices, _ in self._taps(source_shape, start, stop)
        )
        return (
            np.array([rows.min(), columns.min()]),
            np.array([rows.max(), columns.max()]) + 1,
        )

    def sample(
        self, pixels: np.ndarray, source_shape: Pair, start: Pair, stop: Pair
    ) -> np.ndarray:
        for indices, weights in self._taps(source_shape, start, stop):
            pixels = sum(
                pixels[index] * weight[:, None]
                for index, weight in zip(indices - indices.min(), weights)
            ).T
        return pixels

    def _taps(
        self, source_shape: Pair, start: Pair, stop: Pair
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return map(
            resampling.resizing_taps,
            source_shape,
            self.shape(source_shape),
            map(np.arange, start, stop),
        )


@dataclass(frozen=True)
class TiledImages:
    """Materialized ``tiles`` in ``TILE_SCHEMA``, with side length ``tile_size``. No image may have missing tiles."""

    tiles: DataFrame
    tile_size: int

    @classmethod
    def cut(cls, images_df: DataFrame, tile_size: int) -> TiledImages:
        """Split normalised images, stored one per row, into tiles."""

        def build_tile_row(row: Column) -> Column:
            def build_tile(column: Column) -> Column:
                top, left = row * tile_size, column * tile_size
                box = (
                    top,
                    left,
                    F.least(top + tile_size, "height"),
                    F.least(left + tile_size, "width"),
                )
                return F.struct(row, column, _crop_intensities(F.col("width"), *box))

            return F.transform(_tile_indices("width", tile_size), build_tile)

        # The explode is an optimizer barrier: it stops the intensities expression being inlined into the functions above.
        barrier_df = images_df.withColumn(
            "intensities", F.explode(F.array("intensities"))
        )
        tiles = F.inline(
            F.flatten(F.transform(_tile_indices("height", tile_size), build_tile_row))
        )
        return cls(
            checkpoint(
                barrier_df.select(*_TILE_KEY[:3], tiles).toDF(*_TILE_KEY, "intensities")
            ),
            tile_size,
        )

    def transform(self, step: TileTransform) -> TiledImages:
        """Apply a transform to every image. Images whose output is empty produce no tiles."""
        tile_size, (top, left, bottom, right) = self.tile_size, map(F.col, _BOX_COLUMNS)

        def explode_tile_range(start: Column, stop: Column) -> Column:
            return F.explode(
                F.sequence(
                    (start / tile_size).cast("int"),
                    ((stop - 1) / tile_size).cast("int"),
                )
            )

        requests_df = self._requests(step).withColumn(
            "row", explode_tile_range(top, bottom)
        )
        requests_df = requests_df.withColumn("column", explode_tile_range(left, right))
        source_df = self.tiles.select(
            "image_id", "tile_row", "tile_column", "intensities"
        )
        source_df = source_df.toDF("image_id", "row", "column", "intensities")
        y = F.col("row") * tile_size
        x = F.col("column") * tile_size
        overlap = (
            F.greatest(top, y),
            F.greatest(left, x),
            F.least(bottom, y + tile_size),
            F.least(right, x + tile_size),
        )
        crop_box = [edge - origin for edge, origin in zip(overlap, (y, x, y, x))]
        patches_df = source_df.join(
            requests_df.hint("shuffle_hash"), ["image_id", "row", "column"]
        ).select(
            *_TILE_KEY,
            *_SOURCE_SHAPE_COLUMNS,
            F.array(
                *[
                    edge - origin
                    for edge, origin in zip(overlap, (top, left, top, left))
                ]
            ).alias("place"),
            _crop_intensities(
                F.least(F.lit(tile_size), F.col("source_width") - x), *crop_box
            ).alias("intensities"),
        )

        def resample_tile(patches: pa.Table) -> pa.Table:
            output_shape, tile_index, source_shape = np.array(
                [
                    patches[name][0].as_py()
                    for name in _TILE_KEY[1:] + _SOURCE_SHAPE_COLUMNS
                ]
            ).reshape(3, 2)
            start = tile_index * tile_size
            stop = np.minimum((tile_index + 1) * tile_size, output_shape)
            source_start, source_stop = step.source_box(source_shape, start, stop)
            pixels = np.zeros(source_stop - source_start)
            for (top, left, bottom, right), patch in zip(
                patches["place"].to_pylist(), patches["intensities"]
            ):
                pixels[top:bottom, left:right] = patch.values.to_numpy().reshape(
                    bottom - top, right - left
                )
            result = step.sample(pixels, source_shape, start, stop)
            return patches.select(_TILE_KEY)[:1].append_column(
                "intensities", pa.array([result.ravel()])
            )

        return TiledImages(
            checkpoint(
                patches_df.groupBy(_TILE_KEY).applyInArrow(resample_tile, TILE_SCHEMA)
            ),
            tile_size,
        )

    def _requests(self, step: TileTransform) -> DataFrame:
        """Return one row per output tile, with the source image shape and the source bounding box it needs."""
        tile_size = self.tile_size

        @F.arrow_udf("array<int>")
        def compute_output_shape(source_shapes: pa.Array) -> pa.Array:
            return pa.array(
                [
                    step.shape(np.array(shape)).tolist()
                    for shape in source_shapes.to_pylist()
                ],
                source_shapes.type,
            )

        @F.arrow_udf("array<int>")
        def compute_source_box(tiles: pa.Array) -> pa.Array:
            boxes = [
                np.concatenate(
                    step.source_box(
                        source_shape,
                        tile_index * tile_size,
                        np.minimum((tile_index + 1) * tile_size, output_shape),
                    )
                ).tolist()
                for output_shape, tile_index, source_shape in tiles.flatten()
                .to_numpy()
                .astype(int)
                .reshape(-1, 3, 2)
            ]
            return pa.array(boxes, tiles.type)

        def unpack_array(df: DataFrame, values: Column, names: list[str]) -> DataFrame:
            columns = {name: F.col("_values")[i] for i, name in enumerate(names)}
            return df.withColumn("_values", values).withColumns(columns).drop("_values")

        images_df = (
            self.tiles.select("image_id", "height", "width")
            .distinct()
            .toDF("image_id", *_SOURCE_SHAPE_COLUMNS)
        )
        images_df = unpack_array(
            images_df,
            compute_output_shape(F.array(*_SOURCE_SHAPE_COLUMNS)),
            ["height", "width"],
        )
        tile_rows_df = images_df.withColumn(
            "tile_row", F.explode(_tile_indices("height", tile_size))
        )
        tile_columns = F.explode(_tile_indices("width", tile_size))
        tiles_df = tile_rows_df.repartition("image_id", "tile_row").withColumn(
            "tile_column", tile_columns
        )
        return checkpoint(
            unpack_array(
                tiles_df,
                compute_source_box(F.array(*_TILE_KEY[1:], *_SOURCE_SHAPE_COLUMNS)),
                _BOX_COLUMNS,
            )
        )


def _tile_indices(dimension_column: str, tile_size: int) -> Column:
    return positions(F.ceil(F.col(dimension_column) / tile_size).cast("int"))


def _crop_intensities(
    width: Column, top: Column, left: Column, bottom: Column, right: Column
) -> Column:
    """Crop a bounding box from the row-major ``intensities`` array, whose rows have length ``width``."""
    rows = F.sequence(top, bottom - 1)
    return F.flatten(
        F.transform(
            rows,
            lambda row: F.slice("intensities", row * width + left + 1, right - left),
        )
    )
