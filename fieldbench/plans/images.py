"""Geometric and intensity transforms of greyscale images. Jobs that write whole images also report invalid inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldbench.functions import resampling
from fieldbench.operators import images, tiles
from fieldbench.runtime import new_run_dir, ensure_min_partitions
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.tables import SCHEMAS

TONE_CURVES = {
    "original": lambda intensity: intensity,
    "gamma_2": images.gamma_curve(2),
    "gamma_half": images.gamma_curve(0.5),
    "log": images.log_curve(),
}
HISTOGRAM_BINS = 50


def image_shear_rescale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shear each image horizontally and downscale it to half size with anti-aliasing."""
    raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{escape_glob_path(data_dir)}/grey_images.parquet"
    )
    steps = [
        partial(resampling.shear, factor=0.2),
        partial(resampling.rescale, factor=0.5),
    ]
    sheared = images.transform_geometry(
        images.normalise(ensure_min_partitions(raw_images)), *steps
    )

    output_dir = output_dir or new_run_dir(spark, "image_shear_rescale")
    sheared.write.parquet(f"{output_dir}/images")
    images.invalid_images(raw_images).write.parquet(f"{output_dir}/invalid_images")
    return spark.read.schema(sheared.schema).parquet(
        f"{escape_glob_path(output_dir)}/images"
    )


def image_translate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Translate each image up by 10 rows and left by 5 columns, padding with black."""
    raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{escape_glob_path(data_dir)}/grey_images.parquet"
    )
    translated = images.shift(
        images.normalise(ensure_min_partitions(raw_images)), rows=10, columns=5
    )

    output_dir = output_dir or new_run_dir(spark, "image_translate")
    translated.write.parquet(f"{output_dir}/images")
    images.invalid_images(raw_images).write.parquet(f"{output_dir}/invalid_images")
    return spark.read.schema(translated.schema).parquet(
        f"{escape_glob_path(output_dir)}/images"
    )


def image_rotate_rescale_crop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rotate each image 45 degrees clockwise, upscale it by 1.2x and centre-crop it to half size."""
    raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{escape_glob_path(data_dir)}/grey_images.parquet"
    )
    steps = [
        partial(resampling.rotate, degrees=-45),
        partial(resampling.rescale, factor=1.2),
        partial(resampling.crop_centre, fraction=0.5),
    ]
    cropped = images.transform_geometry(
        images.normalise(ensure_min_partitions(raw_images)), *steps
    )

    output_dir = output_dir or new_run_dir(spark, "image_rotate_rescale_crop")
    cropped.write.parquet(f"{output_dir}/images")
    images.invalid_images(raw_images).write.parquet(f"{output_dir}/invalid_images")
    return spark.read.schema(cropped.schema).parquet(
        f"{escape_glob_path(output_dir)}/images"
    )


def image_tiled_rotation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiles_path: str = "",
    tile_size: int = 256,
) -> DataFrame:
    """Run a tiled version of ``image_rotate_rescale_crop``, for images too large for a single task.

    Reads tiles from ``tiles_path`` if given, otherwise tiles the valid input images. Writes the output tiles.
    """
    if tiles_path:
        tiled = tiles.TiledImages(
            spark.read.schema(tiles.TILE_SCHEMA).parquet(escape_glob_path(tiles_path)),
            tile_size,
        )
    else:
        raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
            f"{escape_glob_path(data_dir)}/grey_images.parquet"
        )
        tiled = tiles.TiledImages.cut(
            images.normalise(ensure_min_partitions(raw_images)), tile_size
        )
    for step in (tiles.rotate(-45), tiles.Rescale(1.2), tiles.crop_centre(0.5)):
        tiled = tiled.transform(step)

    output_dir = output_dir or new_run_dir(spark, "image_tiled_rotation")
    tiled.tiles.write.parquet(f"{output_dir}/tiles")
    return spark.read.schema(tiles.TILE_SCHEMA).parquet(
        f"{escape_glob_path(output_dir)}/tiles"
    )


def image_intensity_transforms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``TONE_CURVES`` to each image: identity, gamma 2 (darker), gamma 0.5 (brighter) and log transform."""
    raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{escape_glob_path(data_dir)}/grey_images.parquet"
    )
    transformed = images.apply_tone_curves(
        images.normalise(ensure_min_partitions(raw_images)), TONE_CURVES
    )

    output_dir = output_dir or new_run_dir(spark, "image_intensity_transforms")
    transformed.write.parquet(f"{output_dir}/images")
    images.invalid_images(raw_images).write.parquet(f"{output_dir}/invalid_images")
    return spark.read.schema(transformed.schema).parquet(
        f"{escape_glob_path(output_dir)}/images"
    )


def image_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an intensity histogram for each image under each of the ``TONE_CURVES``."""
    raw_images = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{escape_glob_path(data_dir)}/grey_images.parquet"
    )
    normalised = images.normalise(ensure_min_partitions(raw_images))
    return images.intensity_histograms(
        images.apply_tone_curves(normalised, TONE_CURVES), HISTOGRAM_BINS
    )
