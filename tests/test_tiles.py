from functools import partial

import numpy as np
import pytest

from fieldbench.functions import resampling
from fieldbench.operators import tiles
from fieldbench.plans import images
from tests.support import collect_tuples

STEPS = {
    "shear": (tiles.shear(0.2), partial(resampling.shear, factor=0.2)),
    "rotate": (tiles.rotate(30), partial(resampling.rotate, degrees=30)),
    "shrink": (tiles.Rescale(0.3), partial(resampling.rescale, factor=0.3)),
}


def reassemble_tiles(tiles_df, tile_size: int) -> dict[int, np.ndarray]:
    images_by_id = {}
    for image_id, height, width, row, column, intensities in collect_tuples(tiles_df):
        image = images_by_id.setdefault(image_id, np.full((height, width), np.nan))
        tile_view = image[row * tile_size :, column * tile_size :][
            :tile_size, :tile_size
        ]
        assert np.isnan(tile_view).all()
        tile_view[:] = np.reshape(intensities, tile_view.shape)
    return images_by_id


@pytest.fixture(scope="module")
def pictures() -> dict[int, np.ndarray]:
    shapes = [(1, 1), (1, 20), (8, 8), (9, 17), (61, 45)]
    return {
        image_id: np.random.default_rng(image_id).random(shape)
        for image_id, shape in enumerate(shapes)
    }


@pytest.fixture(scope="module")
def tiled(spark, pictures) -> tiles.TiledImages:
    rows = [
        (image_id, *image.shape, image.ravel().tolist())
        for image_id, image in pictures.items()
    ]
    schema = "image_id bigint, height int, width int, intensities array<double>"
    return tiles.TiledImages.cut(spark.createDataFrame(rows, schema), tile_size=8)


@pytest.mark.parametrize("name", STEPS)
def test_tiled_transform_matches_full_image_transform(tiled, pictures, name):
    step, reference_fn = STEPS[name]
    actual = reassemble_tiles(tiled.transform(step).tiles, tiled.tile_size)
    for image_id, image in pictures.items():
        np.testing.assert_allclose(
            actual[image_id], reference_fn(image), atol=1e-12, strict=True
        )


def test_tiled_rotation_matches_full_image_job(spark, damaged_data):
    actual = reassemble_tiles(
        images.image_tiled_rotation(spark, damaged_data, tile_size=16), 16
    )
    expected = [
        row
        for row in collect_tuples(images.image_rotate_rescale_crop(spark, damaged_data))
        if row[3]
    ]
    assert len(actual) == len(expected) > 0
    for image_id, height, width, intensities in expected:
        np.testing.assert_allclose(
            actual[image_id],
            np.reshape(intensities, (height, width)),
            atol=1e-12,
            strict=True,
        )


def test_tiled_rotation_handles_empty_input(spark, empty_data):
    assert images.image_tiled_rotation(spark, empty_data).collect() == []
