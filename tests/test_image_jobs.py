import math
import re

import numpy as np
import pytest

from fieldbench.functions import resampling
from fieldbench.operators.images import normalise, shift
from fieldbench.plans import images
from fieldbench.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, append_to_tables, read_parquet_rows

SHAPES = [(1, 1), (1, 6), (7, 1), (2, 2), (3, 5), (12, 9), (15, 22)]


@pytest.fixture(scope="module")
def pictures() -> list[np.ndarray]:
    return [
        np.random.default_rng(seed).integers(0, 256, shape)
        for seed, shape in enumerate(SHAPES)
    ]


@pytest.fixture(scope="module")
def gallery(spark, pictures, tmp_path_factory) -> str:
    rows = [
        (image_id, *image.shape, image.ravel().tolist())
        for image_id, image in enumerate(pictures)
    ]
    rows += [
        (-1, None, 1, [0]),
        (-2, 0, 0, []),
        (-3, 65536, 65536, []),
        (-4, 1, 1, None),
        (-5, 1, 2, [0, None]),
    ]
    rows += [(-6, 1, 1, [256]), (-7, -1, -1, [3])]
    records = [
        dict(zip(("image_id", "height", "width", "pixels"), row)) for row in rows
    ]
    return append_to_tables(tmp_path_factory.mktemp("gallery"), grey_images=records)


def interpolate_bilinear(image, y, x) -> float:
    """Return the normalised intensity at (y, x), weighting each pixel by its distance along both axes."""
    pixels = np.ndenumerate(image / 255)
    return sum(
        max(0, 1 - abs(y - row)) * max(0, 1 - abs(x - column)) * value
        for (row, column), value in pixels
    )


def get_mirrored_pixel(line, i) -> float:
    while len(line) > 1 and not 0 <= i < len(line):
        i = -i if i < 0 else 2 * (len(line) - 1) - i
    return line[i if len(line) > 1 else 0]


def resized(line, length) -> list[float]:
    step = len(line) / length
    if (sigma := (step - 1) / 2) > 0:
        radius = math.floor(4 * sigma + 0.5)
        kernel = {
            d: math.exp(-d * d / (2 * sigma * sigma))
            for d in range(-radius, radius + 1)
        }
        total_weight = sum(kernel.values())
        line = [
            sum(w * get_mirrored_pixel(line, i + d) for d, w in kernel.items())
            / total_weight
            for i in range(len(line))
        ]
    positions = [divmod((i + 0.5) * step - 0.5, 1) for i in range(length)]
    return [
        (1 - fraction) * get_mirrored_pixel(line, int(index))
        + fraction * get_mirrored_pixel(line, int(index) + 1)
        for index, fraction in positions
    ]


def reference_resize(image, height, width) -> np.ndarray:
    return np.apply_along_axis(
        resized, 1, np.apply_along_axis(resized, 0, image, height), width
    )


def test_shear_and_rescale_match_reference(spark, gallery, pictures, tmp_path):
    expected = []
    for image_id, image in enumerate(pictures):
        height, width = image.shape
        sheared = [
            [interpolate_bilinear(image, y, x + 0.2 * y) for x in range(width)]
            for y in range(height)
        ]
        downscaled = reference_resize(
            np.array(sheared), max(1, round(height / 2)), max(1, round(width / 2))
        )
        expected.append((image_id, *downscaled.shape, downscaled.ravel().tolist()))
    assert_rows_equal(
        images.image_shear_rescale(spark, gallery, str(tmp_path)), expected, 1e-12
    )
    assert len(read_parquet_rows(tmp_path / "images")) == len(pictures)
    assert sorted(
        row["image_id"] for row in read_parquet_rows(tmp_path / "invalid_images")
    ) == list(range(-7, 0))


def test_rotate_rescale_and_crop_match_reference(spark, gallery, pictures):
    expected, sin_45 = [], math.sqrt(0.5)
    for image_id, image in enumerate(pictures):
        centre, coords = (len(image) - 1) / 2, range(
            round(sin_45 * (sum(image.shape) - 2) + 1)
        )
        rotated = [
            [
                interpolate_bilinear(
                    image, sin_45 * (y - x) + centre, sin_45 * (y + x) - centre
                )
                for x in coords
            ]
            for y in coords
        ]
        scaled_size = round(1.2 * len(coords))
        crop_slice = slice(
            (scaled_size - scaled_size // 2) // 2,
            (scaled_size - scaled_size // 2) // 2 + scaled_size // 2,
        )
        cropped = reference_resize(np.array(rotated), scaled_size, scaled_size)[
            crop_slice, crop_slice
        ]
        expected.append((image_id, *cropped.shape, cropped.ravel().tolist()))
    assert_rows_equal(images.image_rotate_rescale_crop(spark, gallery), expected, 1e-12)


def test_90_degree_rotation_matches_numpy(pictures):
    assert np.allclose(resampling.rotate(pictures[-1], 90), np.rot90(pictures[-1]))


def test_centre_crop_rounds_down():
    image = np.arange(49).reshape(7, 7)
    assert np.array_equal(resampling.crop_centre(image, 0.5), image[2:5, 2:5])


def test_shift_and_histogram_plans_avoid_python_udfs_and_hash_shuffles(
    spark, sample_data, capsys
):
    images_df = spark.read.schema(SCHEMAS["grey_images"]).parquet(
        f"{sample_data}/grey_images.parquet"
    )
    shift(normalise(images_df), rows=10, columns=5).explain()
    images.image_histograms(spark, sample_data).explain()
    assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)
