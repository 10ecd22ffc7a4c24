"""Column functions that derive a file's class label, split and output path from its relative path."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    instr,
    left,
    length,
    lit,
    octet_length,
    regexp_substr,
    rlike,
    sha2,
    split,
    startswith,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from twinsight.functions import ColumnOrName

SPLITS = ("train", "test")

# Default source collection for the test split. Jobs can override it.
HELD_OUT_COLLECTION = "set-c-cards"

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def base_name(path: ColumnOrName) -> Column:
    """Return the text after the last ``/``."""
    return substring_index(path, "/", -1)


def extract_class_label(path: ColumnOrName) -> Column:
    """Extract the base name's first run of ASCII digits as a string: ``set-2/007.png`` gives ``007``."""
    return regexp_substr(base_name(path), lit("[0-9]+"))


def assign_split(path: ColumnOrName, held_out: str = HELD_OUT_COLLECTION) -> Column:
    """Return ``test`` for files in the held-out collection and ``train`` for all others."""
    return when(startswith(path, lit(f"{held_out}/")), "test").otherwise("train")


def flatten_path(path: ColumnOrName) -> Column:
    """Flatten a path to a file name that keeps its source tag: ``set-a/3.png`` gives ``a$3.png``."""
    return translate(substr(path, instr(path, "-") + 1), "/", "$")


def build_split_path(path: ColumnOrName, held_out: str = HELD_OUT_COLLECTION) -> Column:
    """Return ``split/class/name``, or null for a file without a class label."""
    slash = lit("/")
    return concat(
        assign_split(path, held_out),
        slash,
        extract_class_label(path),
        slash,
        flatten_path(path),
    )


def to_png_path(path: ColumnOrName) -> Column:
    """Replace everything from the base name's first dot with ``.png``, or append it if there is no dot."""
    name = base_name(path)
    folder = left(path, length(path) - length(name))
    return concat(folder, substring_index(name, ".", 1), lit(".png"))


def has_depth(path: ColumnOrName, n_segments: int) -> Column:
    """Check whether the path consists of exactly ``n_segments`` non-empty segments."""
    return rlike(path, lit(r"\A" + "/".join(["[^/]+"] * n_segments) + r"\z"))


def sanitize_path(path: ColumnOrName, escape_indexes: Column | None = None) -> Column:
    """Escape the unsafe segments of ``path`` so that it can be written under an output directory.

    Paths come from input data. A segment is replaced by ``%`` and its SHA-256 if it is not a valid
    file name, if it allows path traversal, or if its zero-based index is in ``escape_indexes``.
    """

    def sanitize_segment(segment: Column, index: Column) -> Column:
        needs_escape = segment.isin("", ".", "..") | segment.contains("\0")
        needs_escape |= octet_length(segment) > MAX_NAME_BYTES
        if escape_indexes is not None:
            needs_escape |= array_contains(escape_indexes, index)
        return when(needs_escape, concat(lit("%"), sha2(segment, 256))).otherwise(
            segment
        )

    return array_join(transform(split(path, "/"), sanitize_segment), "/")
