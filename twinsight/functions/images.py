"""Functions over image rows and encoded files.

An image row has ``height``, ``width``, ``channels`` and ``pixels``: unsigned bytes by row, column
and channel (grey, RGB or RGBA). Functions without a column argument read those four columns, and
those that touch pixels expect well-formed rows.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    expr,
    lit,
    startswith,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from twinsight.arrow import (
    batch_udf,
    to_binary_array,
    binary_to_matrix,
    matrix_to_list_array,
)
from twinsight.functions import ColumnOrName
from twinsight.kernels import jpeg, png
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE
from twinsight.kernels.decoding import DECODERS, decode_images, validate_image
from twinsight.kernels.network import SAMPLE_DIVISOR
from twinsight.kernels.pixels import resize, to_grey, to_rgba, to_shape, to_tensor

Shape = tuple[int, int, int]

MODEL_SHAPE = DEFAULT_ARCHITECTURE.input_shape
IMAGE_COLUMNS = ("height", "width", "channels", "pixels")

# Names one of ``DECODERS`` for the whole application, so that all executors decode alike.
DECODER_CONF_KEY = "spark.twinsight.decoder"

_DECODE_STATUS_SCHEMA = (
    "file_format: string, height: int, width: int, channels: int, fault: string"
)


def is_well_formed() -> Column:
    """Positive sizes, 1, 3 or 4 channels and exactly that many bytes. Never null."""
    return expr(
        "(height >= 1 AND width >= 1 AND channels IN (1, 3, 4)"
        " AND length(pixels) = double(height) * width * channels) IS TRUE"
    )


def has_model_shape(shape: Shape = MODEL_SHAPE) -> Column:
    """Whether the declared shape is the network's. Never null."""
    return expr("height <=> {} AND width <=> {} AND channels <=> {}".format(*shape))


def fits_model(shape: Shape = MODEL_SHAPE) -> Column:
    """Whether the network can take the image as it is. Never null."""
    return has_model_shape(shape) & is_well_formed()


def has_image_signature(content: ColumnOrName) -> Column:
    """Whether a file has the signature and end marker of a JPEG, or of a PNG with a sound header.

    The marker may lie anywhere, since other bytes can follow a complete image.
    """

    def field(start: int, length: int = 1) -> Column:
        return substring(content, start + 1, length)

    def is_among(start: int, values: Iterable[int]) -> Column:
        return field(start).isin([bytes([value]) for value in values])

    def is_framed(signature: bytes, marker: bytes) -> Column:
        return startswith(content, lit(signature)) & contains(content, lit(marker))

    has_size = (field(16, 4) != bytes(4)) & (field(20, 4) != bytes(4))
    has_samples = is_among(24, (1, 2, 4, 8, 16)) & is_among(25, png.SAMPLES_PER_PIXEL)
    # A header that is not the first chunk is left for the decoder to find.
    is_sound = (field(12, 4) != b"IHDR") | (
        has_size & has_samples & is_among(28, png.INTERLACE_PASSES)
    )
    return (is_framed(png.SIGNATURE, b"IEND") & is_sound) | is_framed(
        jpeg.SIGNATURE, jpeg.ENDING
    )


def verdict(content: ColumnOrName) -> Column:
    """A struct of the ``file_format`` and shape of a complete PNG or JPEG, or else the ``fault``.

    The fault is ``undecodable``, or ``too_large`` for an image that no row could hold. No pixel is
    rebuilt, and the bytes do not come back from the task.
    """

    def judge_files(files: list) -> list:
        return [tuple(validate_image(data)) for data in files]

    return _make_file_udf(judge_files, _DECODE_STATUS_SCHEMA)(content)


def decode(content: ColumnOrName, shape: Shape | None = None) -> Column:
    """The fields of ``verdict``, with ``pixels`` and their ``mean_level``.

    The image is brought to ``shape``, if one is given, in the same step, so full-size pixels never
    leave the task.
    """
    decoder = _get_decoder()
    normalise = shape and _make_normaliser(shape)

    def describe(found, image) -> tuple:
        if found.fault:
            return *found, None, None
        image = normalise(image) if normalise else image
        return found.file_format, *image.shape, None, image.tobytes(), image.mean()

    def decode_files(files: list) -> list:
        return [describe(*decoded) for decoded in decode_images(files, decoder)]

    return _make_file_udf(
        decode_files, f"{_DECODE_STATUS_SCHEMA}, pixels: binary, mean_level: double"
    )(content)


def normalised_png(content: ColumnOrName) -> Column:
    """The source's ``file_format`` and ``content`` as a network-sized RGBA PNG, or ``fault``."""
    decoder = _get_decoder()
    normalise = _make_normaliser(MODEL_SHAPE)

    def convert_files(files: list) -> list:
        return [
            (
                found.file_format,
                None if found.fault else png.encode(normalise(image)),
                found.fault,
            )
            for found, image in decode_images(files, decoder)
        ]

    fields = "file_format: string, content: binary, fault: string"
    return _make_file_udf(convert_files, fields)(content)


def pixel_digest() -> Column:
    """MD5 of ``pixels``; null if ``file_format`` is JPEG, on which decoders differ slightly."""
    return expr("CASE WHEN file_format = 'png' THEN md5(pixels) END")


def resized_pixels(height: int, width: int) -> Column:
    """Pixels after a bilinear resize that does not keep the aspect ratio."""
    has_size = expr(f"height = {height} AND width = {width}")
    return _transform_pixels_unless(
        has_size, lambda images: resize(images, height, width)
    )


def rgba_pixels() -> Column:
    return _transform_pixels_unless(expr("channels = 4"), to_rgba)


def grey_pixels() -> Column:
    return _transform_pixels_unless(expr("channels = 1"), to_grey)


def normalised_pixels(shape: Shape = MODEL_SHAPE) -> Column:
    """Pixels resized for a network, then made grey, RGB or RGBA as it needs."""
    return _transform_pixels_unless(has_model_shape(shape), _make_normaliser(shape))


def tensor(divisor: float = SAMPLE_DIVISOR) -> Column:
    """Flat floats by channel, row and column, each sample divided by ``divisor``."""
    return _make_image_stack_udf(
        lambda images: matrix_to_list_array(to_tensor(images, divisor)), "array<float>"
    )


def packed_tensor(pixels: ColumnOrName) -> Column:
    """The ``tensor`` of pixels that fit the network, as little-endian 32-bit floats in one value.

    Parquet writes and reads that as a block, many times faster than an array of 4,096 elements.
    """
    columns = (*map(lit, MODEL_SHAPE), pixels)
    return _make_image_stack_udf(
        lambda x: to_binary_array(to_tensor(x, SAMPLE_DIVISOR)), "binary", columns
    )


def _get_decoder() -> str:
    decoder = SparkContext.getOrCreate().getConf().get(DECODER_CONF_KEY, DECODERS[0])
    if decoder not in DECODERS:
        raise ValueError(f"{DECODER_CONF_KEY} must be one of {DECODERS}")
    return decoder


def _transform_pixels_unless(is_done: Column, change: Callable) -> Column:
    """Changed pixels. Those that need no change stay in the JVM."""
    columns = (*IMAGE_COLUMNS[:3], when(~is_done, col("pixels")))
    changed = _make_image_stack_udf(
        lambda images: to_binary_array(change(images)), "binary", columns
    )
    return coalesce(changed, "pixels")


def _make_file_udf(
    describe: Callable[[list], list], fields: str
) -> Callable[..., Column]:
    """Apply ``describe`` to batches of files. What cannot be an image reaches it as None."""
    result_type = to_arrow_type(DataType.fromDDL(f"struct<{fields}>"))

    def over_batch(contents: pa.Array) -> pa.Array:
        return pa.array(describe(contents.to_pylist()), result_type)

    over_batch.__name__ = describe.__name__
    # Marked so, a costly function is not copied into a filter on its result.
    described = batch_udf(over_batch, f"struct<{fields}>").asNondeterministic()

    def screened(content: ColumnOrName) -> Column:
        content = col(content) if isinstance(content, str) else content
        return described(when(has_image_signature(content), content))

    return screened


def _make_image_stack_udf(
    change: Callable[[np.ndarray], pa.Array], returns: str, columns=IMAGE_COLUMNS
):
    """Apply ``change`` once to all of a batch's images of one shape. Null pixels give null."""
    result_type = to_arrow_type(DataType.fromDDL(returns))

    def change_stacks(*image_columns: pa.Array) -> pa.Array:
        *sizes, pixels = image_columns
        present = np.flatnonzero(pixels.is_valid())
        declared = np.column_stack([size.take(present) for size in sizes])
        shapes, kinds = np.unique(declared, axis=0, return_inverse=True)
        changed = [
            change(
                binary_to_matrix(pixels.take(present[kinds == kind])).reshape(
                    -1, *shape
                )
            )
            for kind, shape in enumerate(shapes)
        ]
        places = np.full(len(pixels), len(present))
        places[present[np.argsort(kinds, kind="stable")]] = np.arange(len(present))
        stacks = [stack.cast(result_type) for stack in changed]
        return pa.concat_arrays([*stacks, pa.nulls(1, result_type)]).take(places)

    return batch_udf(change_stacks, returns)(*columns)


def _make_normaliser(shape: Shape) -> Callable[[np.ndarray], np.ndarray]:
    if shape[2] not in (1, 3, 4):
        raise ValueError(f"no image fits a model of {shape[2]} channels")
    return partial(to_shape, shape=shape)
