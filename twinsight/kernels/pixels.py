"""Exact integer arithmetic on ``[row, column, channel]`` uint8 images, single or batched."""

from functools import lru_cache

import numpy as np

# ITU-R BT.601 luma weights of red, green and blue, in thousandths.
LUMA_WEIGHTS = (299, 587, 114)

# A decoded RGBA image has to fit in one binary value, which Spark limits to 2 GB.
MAX_PIXELS = 500_000_000


class ImageTooLargeError(Exception):
    """Raised when a file is complete but has more than ``MAX_PIXELS`` pixels."""


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize bilinearly, widening the triangle filter when downsampling and rounding half up."""
    *batch_dims, old_height, old_width, channels = image.shape
    if (old_height, old_width) == (height, width):
        return image
    y_weights = _triangle_filter_weights(old_height, height)
    x_weights = _triangle_filter_weights(old_width, width)
    rows = (y_weights @ image.reshape(*batch_dims, old_height, -1)).reshape(
        *batch_dims, -1, old_width, channels
    )
    totals = np.outer(
        y_weights.sum(axis=1).astype(np.int64), x_weights.sum(axis=1).astype(np.int64)
    )
    exact_dtype = np.float64 if 255 * int(totals.max()) < 2**53 else np.int64
    sums = (
        x_weights.astype(exact_dtype, copy=False) @ rows.astype(exact_dtype, copy=False)
    ).astype(np.int64)
    return ((2 * sums + totals[..., None]) // (2 * totals[..., None])).astype(np.uint8)


def to_rgba(image: np.ndarray) -> np.ndarray:
    """Convert to RGBA, replicating grey across RGB and defaulting alpha to opaque."""
    if image.shape[-1] == 4:
        return image
    rgba = np.full((*image.shape[:-1], 4), 255, np.uint8)
    rgba[..., :3] = image
    return rgba


def to_grey(image: np.ndarray) -> np.ndarray:
    """Convert to a single luma channel, ignoring alpha."""
    if image.shape[-1] == 1:
        return image
    scaled_luma = sum(
        image[..., c] * np.uint32(weight) for c, weight in enumerate(LUMA_WEIGHTS)
    )
    return ((scaled_luma + 500) // 1000).astype(np.uint8)[..., None]


def to_shape(image: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    """Resize, then convert to greyscale, RGB or RGBA to match ``shape``."""
    image = resize(image, *shape[:2])
    channels = shape[2]
    return to_grey(image) if channels == 1 else to_rgba(image)[..., :channels]


def to_tensor(image: np.ndarray, divisor: float) -> np.ndarray:
    """Flatten to float32 in channel, row, column (CHW) order and divide by ``divisor``."""
    channels_first = np.moveaxis(image, -1, -3).reshape(*image.shape[:-3], -1)
    return np.divide(channels_first, divisor, dtype=np.float32)


@lru_cache(maxsize=128)
def _triangle_filter_weights(source: int, target: int) -> np.ndarray:
    """Return integer-valued ``[output, input]`` filter weights for one axis."""
    inputs = (2 * np.arange(source) + 1) * target
    outputs = (2 * np.arange(target) + 1) * source
    return np.maximum(0.0, 2 * max(source, target) - np.abs(inputs - outputs[:, None]))
