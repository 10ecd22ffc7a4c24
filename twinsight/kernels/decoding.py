"""Validate and decode batches of image files, selecting the codec by each file's magic bytes."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from importlib import import_module
from typing import NamedTuple

import numpy as np

from twinsight.kernels import jpeg, png
from twinsight.kernels.pixels import ImageTooLargeError

DECODERS = ("builtin", "pillow")

# Number of samples to buffer so that PNG files can be unfiltered together in one batch.
DECODE_BATCH_SAMPLES = 8 << 20

_CODECS = {"png": png, "jpeg": jpeg}
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    struct.error,
    zlib.error,
)


class Verdict(NamedTuple):
    """A file's format and image shape, or the ``fault`` that prevents it from being decoded."""

    file_format: str | None = None
    height: int | None = None
    width: int | None = None
    channels: int | None = None
    fault: str | None = None


def validate_image(content: bytes | None) -> Verdict:
    """Return the status that ``decode_images`` would report, without reconstructing any pixels."""
    return _parse(content)[0]


def decode_images(
    contents: Iterable[bytes | None], decoder: str = "builtin"
) -> Iterator[tuple[Verdict, np.ndarray | None]]:
    """Yield each file's status and its ``[row, column, channel]`` samples, or None if decoding fails."""
    batch, n_samples = [], 0
    for content in contents:
        batch.append(
            (decoder == "pillow" and _decode_with_pillow(content)) or _parse(content)
        )
        status = batch[-1][0]
        n_samples += (
            0 if status.fault else status.height * status.width * status.channels
        )
        if n_samples >= DECODE_BATCH_SAMPLES:
            yield from _reconstruct_images(batch)
            batch, n_samples = [], 0
    yield from _reconstruct_images(batch)


def _parse(
    content: bytes | None,
) -> tuple[Verdict, png.ParsedPng | jpeg.ParsedJpeg | None]:
    for file_format, codec in _CODECS.items():
        if content and content.startswith(codec.SIGNATURE):
            try:
                parsed = codec.parse(content)
                return Verdict(file_format, *parsed.shape), parsed
            except ImageTooLargeError:
                return Verdict(fault="too_large"), None
            except _CORRUPT_FILE_ERRORS:
                break
    return Verdict(fault="undecodable"), None


def _reconstruct_images(
    files: list[tuple],
) -> Iterator[tuple[Verdict, np.ndarray | None]]:
    png_images = iter(
        png.rebuild(
            [parsed for _, parsed in files if isinstance(parsed, png.ParsedPng)]
        )
    )
    for status, parsed in files:
        if isinstance(parsed, png.ParsedPng):
            yield status, next(png_images)
        else:
            yield status, (
                jpeg.rebuild(parsed) if isinstance(parsed, jpeg.ParsedJpeg) else parsed
            )


def _decode_with_pillow(content: bytes | None) -> tuple[Verdict, np.ndarray] | None:
    """Decode plain grey, RGB and RGBA files with Pillow as a fast path. Return None for any other file."""
    pillow = import_module("PIL.Image")
    for file_format, codec in _CODECS.items():
        if (
            content
            and content.startswith(codec.SIGNATURE)
            and content.endswith(codec.ENDING)
        ):
            with suppress(
                OSError,
                SyntaxError,
                pillow.DecompressionBombError,
                *_CORRUPT_FILE_ERRORS
            ):
                pil_image = pillow.open(io.BytesIO(content))
                if pil_image.mode in ("L", "RGB", "RGBA"):
                    samples = np.frombuffer(pil_image.tobytes(), np.uint8)
                    image = samples.reshape(pil_image.height, pil_image.width, -1)
                    return Verdict(file_format, *image.shape), image
    return None
