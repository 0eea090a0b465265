"""Operators on greyscale images, one per row: ``image_id``, ``height``, ``width`` and a row-major value array.

Raw images have ``pixels`` from 0 to 255; normalised images have ``intensities`` from 0 to 1. Each image is
transformed in the task that reads it, so none of the transforms requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import bind
from fieldbench.operators.distribution import bin_edge, bin_index

ToneCurve = Callable[[Column], Column]
GeometryStep = Callable[[np.ndarray], np.ndarray]

MAX_PIXEL_VALUE = 255
_NORMALISED_SCHEMA = "image_id bigint, height int, width int, intensities array<double>"
_PIXELS_PER_BATCH = 4_000_000


def _validation_error() -> Column:
    """Return the error code of the first check a raw image fails, or null if it is valid."""
    height = F.col("height")
    width = F.col("width")
    pixels = F.col("pixels")
    checks = {
        "bad_size": (height > 0) & (width > 0),
        "wrong_pixel_count": F.size(pixels) == height.cast("bigint") * width,
        "bad_pixel": F.forall(pixels, lambda pixel: pixel.between(0, MAX_PIXEL_VALUE)),
    }
    return F.coalesce(
        *[
            F.when(~is_valid.eqNullSafe(True), error_code)
            for error_code, is_valid in checks.items()
        ]
    )


def invalid_images(raw_df: DataFrame) -> DataFrame:
    return raw_df.select("image_id", _validation_error().alias("fault")).filter(
        F.col("fault").isNotNull()
    )


def normalise(raw_df: DataFrame) -> DataFrame:
    """Drop invalid images and scale ``pixels`` to ``intensities`` in [0, 1]."""
    intensities = F.transform("pixels", lambda pixel: pixel / MAX_PIXEL_VALUE)
    return raw_df.filter(_validation_error().isNull()).select(
        "image_id", "height", "width", intensities.alias("intensities")
    )


def transform_geometry(images_df: DataFrame, *steps: GeometryStep) -> DataFrame:
    """Apply steps from ``functions.resampling`` to every normalised image in a single ``mapInArrow`` pass."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_pixels = [], 0
            for image_id, height, width, intensities in zip(*batch.columns):
                image = intensities.values.to_numpy().reshape(
                    height.as_py(), width.as_py()
                )
                for step in steps:
                    image = step(image)
                buffer.append((image_id.as_py(), *image.shape, image.ravel()))
                n_pixels += image.size
                if n_pixels >= _PIXELS_PER_BATCH:
                    yield pa.record_batch(list(map(list, zip(*buffer))), batch.schema)
                    buffer, n_pixels = [], 0
            if buffer:
                yield pa.record_batch(list(map(list, zip(*buffer))), batch.schema)

    return images_df.select("image_id", "height", "width", "intensities").mapInArrow(
        transform_batches, _NORMALISED_SCHEMA
    )


def shift(images_df: DataFrame, rows: int, columns: int) -> DataFrame:
    """Translate every normalised image up and left by whole pixels, padding with black. No resampling is needed."""
    height = F.col("height")
    width = F.col("width")
    intensities = F.col("intensities")

    def get_source_pixel(_: Column, index: Column) -> Column:
        y = F.floor(index / width) + rows
        x = index % width + columns
        in_bounds = y.between(0, height - 1) & x.between(0, width - 1)
        return F.when(
            in_bounds, F.get(intensities, index + rows * width + columns)
        ).otherwise(0.0)

    # The explode stops the optimizer from inlining the normalisation into the lambda, where it would run per pixel.
    barrier_df = images_df.select(
        "image_id",
        "height",
        "width",
        F.explode(F.array(intensities)).alias("intensities"),
    )
    return barrier_df.withColumn(
        "intensities", F.transform(intensities, get_source_pixel)
    )


def gamma_curve(exponent: float) -> ToneCurve:
    """Return a gamma correction curve. An exponent above 1 darkens the image and one below 1 brightens it."""
    return (
        F.sqrt
        if exponent == 0.5
        else lambda intensity: F.pow(intensity, float(exponent))
    )


def log_curve(gain: float = 1.0) -> ToneCurve:
    """Return a logarithmic curve that brightens dark tones. With a gain of 1, black and white are unchanged."""
    return lambda intensity: gain * F.log2(1 + intensity)


def apply_tone_curves(
    images_df: DataFrame, curves: Mapping[str, ToneCurve]
) -> DataFrame:
    """Return one row per normalised image and curve (named in ``variant``), with the new intensities and range."""
    variants = [
        F.struct(
            F.lit(name).alias("variant"),
            F.transform("intensities", curve).alias("toned"),
        )
        for name, curve in curves.items()
    ]
    variants_df = images_df.select(
        "image_id", F.inline(F.array(*variants)), "height", "width"
    )
    return variants_df.select(
        "image_id",
        "variant",
        "height",
        "width",
        F.array_min("toned").alias("min_intensity"),
        F.array_max("toned").alias("max_intensity"),
        F.col("toned").alias("intensities"),
    )


def intensity_histograms(variants_df: DataFrame, bins: int) -> DataFrame:
    """Compute a histogram for each row of ``apply_tone_curves`` output over its own range, without a shuffle."""
    low = F.col("min_intensity")
    high = F.col("max_intensity")
    bin_no = F.col("bin_no")

    def count_runs(indices: Column) -> Column:
        """Run-length encode sorted bin indices into a map from bin index to count."""
        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(indices)),
            lambda n: ~indices[n - 1].eqNullSafe(F.get(indices, n)),
        )

        def to_count_map(ends: Column) -> Column:
            lengths = F.transform(
                ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
            )
            return F.map_from_arrays(
                F.transform(ends, lambda end: indices[end - 1]), lengths
            )

        return bind(run_ends, to_count_map)

    def fill_empty_bins(counts: Column) -> Column:
        return F.transform(
            F.lit(list(range(bins))),
            lambda n: F.coalesce(counts[n], F.lit(0)).cast("bigint"),
        )

    bin_indices = F.sort_array(
        F.transform("intensities", lambda value: bin_index(value, low, high, bins))
    )
    bin_counts = F.posexplode(
        bind(bind(bin_indices, count_runs), fill_empty_bins)
    ).alias("bin_no", "n_pixels")
    bins_df = variants_df.select("image_id", "variant", low, high, bin_counts)
    return bins_df.select(
        "image_id",
        "variant",
        bin_no,
        bin_edge(bin_no, low, high, bins).alias("bin_start"),
        "n_pixels",
    )
