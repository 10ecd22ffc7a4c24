"""Image decoding, validation, resizing, and channel and tensor conversion.

The image transformations are all narrow, so they need no shuffle and also work on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, split, when

from twinsight.functions import images as pixels
from twinsight.functions.images import MODEL_SHAPE, Shape, fits_model, is_well_formed
from twinsight.functions.names import SPLITS, has_depth
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.network import IMAGE_SIZE, SAMPLE_DIVISOR
from twinsight.operators.joins import sparse_join
from twinsight.session import checkpoint


def decode_files(files: DataFrame, shape: Shape | None = None) -> DataFrame:
    """Decode ``content`` into format, shape, pixels and mean intensity, or set ``fault`` on error."""
    return _replace_content_column(files, pixels.decode("content", shape))


def validate_files(files: DataFrame) -> DataFrame:
    """Validate files like ``decode_files``, but skip the costly pixels and mean intensity."""
    return _replace_content_column(files, pixels.verdict("content"))


def decode_class_tree(files: DataFrame) -> DataFrame:
    """Decode and label the files at ``split/class/name`` paths, dropping invalid images."""
    return decode_files(_with_path_labels(files)).filter("fault IS NULL").drop("fault")


def validate_training_tree(files: DataFrame) -> DataFrame:
    """Return ``path``, ``split``, ``class_key`` and a rejection ``reason`` (null for usable files)."""
    reason = coalesce(
        when(~(has_depth("path", 3) & col("split").isin(*SPLITS)), "misplaced"),
        "fault",
        when(~pixels.has_model_shape(), "bad_shape"),
    )
    validated_df = validate_files(_with_path_labels(files))
    return validated_df.select("path", "split", "class_key", reason.alias("reason"))


def find_rejected_files(files: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Validate only the files missing from ``decoded_df`` and return their fault as ``reason``."""
    missing_paths = checkpoint(
        files.select("path").join(decoded_df, "path", "left_anti")
    )
    validated_df = validate_files(sparse_join(files, missing_paths, "path", "semi"))
    return validated_df.selectExpr("path", "fault AS reason")


def get_common_shape(images: DataFrame) -> Shape | None:
    """Return the shape shared by all images, or None if there are none. Raise if shapes differ."""
    shapes = list(
        map(tuple, images.select("height", "width", "channels").distinct().take(2))
    )
    if len(shapes) > 1:
        raise ValueError(
            f"the images differ in shape, such as {shapes[0]} and {shapes[1]}"
        )
    return shapes[0] if shapes else None


def malformed(images: DataFrame) -> DataFrame:
    """Return the id, declared shape and rejection reason of each malformed image."""
    return _with_rejection_reason(images.filter(~is_well_formed()))


def find_incompatible_images(
    images: DataFrame, architecture: Architecture = DEFAULT_ARCHITECTURE
) -> DataFrame:
    """Return the id, declared shape and reason for images that ``prepare_for_model`` cannot adapt."""
    if architecture != DEFAULT_ARCHITECTURE:
        return malformed(images)
    return _with_rejection_reason(images.filter(~fits_model()))


def resize(
    images: DataFrame, height: int = IMAGE_SIZE, width: int = IMAGE_SIZE
) -> DataFrame:
    """Resize images, preserving their channels and dropping malformed rows."""
    if min(height, width) < 1:
        raise ValueError("height and width must be at least 1")
    return _replace_pixels(
        images, pixels.resized_pixels(height, width), height=height, width=width
    )


def with_rgba(images: DataFrame) -> DataFrame:
    """Convert images to four-channel RGBA, dropping malformed rows."""
    return _replace_pixels(images, pixels.rgba_pixels(), channels=4)


def with_grayscale(images: DataFrame) -> DataFrame:
    """Convert images to a single luma channel, dropping malformed rows."""
    return _replace_pixels(images, pixels.grey_pixels(), channels=1)


def normalise(images: DataFrame, shape: Shape = MODEL_SHAPE) -> DataFrame:
    """Resize and convert channels to match ``shape`` in one pass, dropping malformed rows."""
    dimensions = dict(zip(("height", "width", "channels"), shape))
    return _replace_pixels(images, pixels.normalised_pixels(shape), **dimensions)


def prepare_for_model(images: DataFrame, architecture: Architecture) -> DataFrame:
    """Prepare an image table as input for ``architecture``.

    Image tables are already preprocessed for the default architecture, so in that case they are
    returned unchanged and an image of any other shape is considered invalid. For other
    architectures, all well-formed images are normalised to the input shape.
    """
    return (
        images
        if architecture == DEFAULT_ARCHITECTURE
        else normalise(images, architecture.input_shape)
    )


def with_tensor(images: DataFrame, divisor: float = SAMPLE_DIVISOR) -> DataFrame:
    """Add a scaled, channel-first ``tensor`` and its ``shape``, dropping malformed rows."""
    columns = {
        "shape": array("channels", "height", "width"),
        "tensor": pixels.tensor(divisor),
    }
    return images.filter(is_well_formed()).withColumns(columns)


def _replace_content_column(files: DataFrame, image_struct: Column) -> DataFrame:
    other_cols = [name for name in files.columns if name != "content"]
    return files.select(*other_cols, image_struct.alias("image")).select(
        *other_cols, "image.*"
    )


def _with_path_labels(files: DataFrame) -> DataFrame:
    segments = split("path", "/")
    return files.select(
        "path",
        get(segments, 0).alias("split"),
        get(segments, 1).alias("class_key"),
        get(segments, 2).alias("file_name"),
        when(has_depth("path", 3), col("content")).alias("content"),
    )


def _replace_pixels(images: DataFrame, new_pixels, **shape: int) -> DataFrame:
    shape_cols = {name: lit(size) for name, size in shape.items()}
    return images.filter(is_well_formed()).withColumns(
        {**shape_cols, "pixels": new_pixels}
    )


def _with_rejection_reason(images: DataFrame) -> DataFrame:
    reason = when(is_well_formed(), "bad_shape").otherwise("malformed")
    return images.select(
        "image_id", "height", "width", "channels", reason.alias("reason")
    )
