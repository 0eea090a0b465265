"""NumPy geometric transforms for a single grayscale image, run on executors by ``operators.images``.

Coordinates are (row, column), with pixel centres at integer coordinates.
"""

from __future__ import annotations

import math

import numpy as np


def warp_affine(
    image: np.ndarray, matrix: np.ndarray, offset: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Apply an affine warp with bilinear interpolation and zero padding.

    Output pixel ``p`` samples the input at ``matrix @ p + offset``.
    """
    height, width = image.shape
    padded = np.zeros((height + 3, width + 3))
    padded[1 : height + 1, 1 : width + 1] = image
    rows = np.arange(shape[0])[:, None]
    columns = np.arange(shape[1])
    y = (matrix[0][0] * rows + matrix[0][1] * columns + offset[0]).clip(-1, height) + 1
    x = (matrix[1][0] * rows + matrix[1][1] * columns + offset[1]).clip(-1, width) + 1
    top, left = y.astype(np.intp), x.astype(np.intp)
    upper = _lerp(padded[top, left], padded[top, left + 1], x - left)
    lower = _lerp(padded[top + 1, left], padded[top + 1, left + 1], x - left)
    return _lerp(upper, lower, y - top)


def shear(image: np.ndarray, factor: float) -> np.ndarray:
    """Shear horizontally, shifting each row left by ``factor`` times its index."""
    return warp_affine(image, *shear_transform(image.shape, factor))


def shear_transform(
    shape: tuple[int, int], factor: float
) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Return the ``warp_affine`` matrix, offset and output shape for shearing an image of the given shape."""
    return np.array([[1, 0], [factor, 1]]), np.zeros(2), shape


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate anticlockwise about the centre, expanding the canvas to fit the whole image."""
    return warp_affine(image, *rotation_transform(image.shape, degrees))


def rotation_transform(
    shape: tuple[int, int], degrees: float
) -> tuple[np.ndarray, np.ndarray, tuple[int, int]]:
    """Return the ``warp_affine`` matrix, offset and output shape for rotating an image of the given shape."""
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    matrix = np.array([[cos, sin], [-sin, cos]])
    centre = (np.array(shape) - 1) / 2
    new_centre = np.abs(matrix) @ centre
    height, width = (round(2 * half_extent + 1) for half_extent in new_centre)
    return matrix, centre - matrix @ new_centre, (height, width)


def rescale(image: np.ndarray, factor: float) -> np.ndarray:
    """Scale both axes by ``factor``, to a minimum of one pixel. Blurs before downsampling to prevent aliasing."""
    for _ in range(2):
        image = _resize_rows(image, max(round(len(image) * factor), 1)).T
    return image


def crop_centre(image: np.ndarray, fraction: float) -> np.ndarray:
    """Crop to the central ``fraction`` of each axis. Sizes are rounded down, so the result may be empty."""
    height, width = (int(length * fraction) for length in image.shape)
    top = (image.shape[0] - height) // 2
    left = (image.shape[1] - width) // 2
    return image[top : top + height, left : left + width]


def resizing_taps(
    length: int, new_length: int, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter taps (source indices and weights) equivalent to ``rescale`` along one axis.

    Both arrays have one column per output index in ``wanted``.
    """
    step = length / new_length
    kernel = _gaussian_kernel((step - 1) / 2) if step > 1 else np.ones(1)
    floor_indices, frac = np.divmod((wanted + 0.5) * step - 0.5, 1)
    centres = _reflect_indices(
        np.array([floor_indices, floor_indices + 1], np.intp), length
    )
    indices = _reflect_indices(
        np.add.outer(np.arange(len(kernel)) - len(kernel) // 2, centres), length
    )
    return indices.reshape(-1, len(wanted)), np.multiply.outer(
        kernel, [1 - frac, frac]
    ).reshape(-1, len(wanted))


def _resize_rows(image: np.ndarray, n_rows: int) -> np.ndarray:
    step = len(image) / n_rows
    if step > 1:
        image = _blur_rows(image, sigma=(step - 1) / 2)
    source_y = (np.arange(n_rows) + 0.5) * step - 0.5
    top = np.floor(source_y).astype(np.intp)
    return _lerp(
        _take_reflected_rows(image, top),
        _take_reflected_rows(image, top + 1),
        (source_y - top)[:, None],
    )


def _gaussian_kernel(sigma: float) -> np.ndarray:
    """Return a normalized Gaussian kernel truncated at four standard deviations."""
    radius = int(4 * sigma + 0.5)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return weights / weights.sum()


def _blur_rows(image: np.ndarray, sigma: float) -> np.ndarray:
    weights = _gaussian_kernel(sigma)
    padded = _take_reflected_rows(
        image, np.arange(len(image) + len(weights) - 1) - len(weights) // 2
    )
    return sum(weight * padded[i : i + len(image)] for i, weight in enumerate(weights))


def _reflect_indices(indices: np.ndarray, length: int) -> np.ndarray:
    """Reflect out-of-bounds indices back into range without repeating the edge pixel."""
    period = max(2 * (length - 1), 1)
    return np.minimum(indices % period, period - indices % period)


def _take_reflected_rows(image: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    return image[_reflect_indices(row_indices, len(image))]


def _lerp(a: np.ndarray, b: np.ndarray, t: np.ndarray) -> np.ndarray:
    return a + (b - a) * t
