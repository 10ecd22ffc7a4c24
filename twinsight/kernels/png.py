"""PNG decoder and encoder (ISO/IEC 15948)."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from twinsight.kernels.pixels import MAX_PIXELS, ImageTooLargeError

SIGNATURE = b"\x89PNG\r\n\x1a\n"
ENDING = b"IEND\xae\x42\x60\x82"

# Colour types, their samples per pixel, and scanline filter types.
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
SAMPLES_PER_PIXEL = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}
SUB, UP, AVERAGE, PAETH = 1, 2, 3, 4

# First row, first column, row step and column step of each pass, by interlace method.
INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


class Scanlines(NamedTuple):
    """The per-scanline filter types and ``[line, pixel, byte]`` values of one interlace pass."""

    kinds: np.ndarray
    values: np.ndarray


class ParsedPng(NamedTuple):
    """A validated PNG, decompressed but still filtered.

    ``passes`` is keyed by the tuples in ``INTERLACE_PASSES``.
    """

    shape: tuple[int, int, int]
    depth: int
    colour: int
    palette: np.ndarray | None
    passes: dict[tuple, Scanlines]


def encode(rgba: np.ndarray) -> bytes:
    """Encode an image as an 8-bit RGBA PNG."""
    height, width, _ = rgba.shape
    lines = np.hstack([np.zeros((height, 1), np.uint8), rgba.reshape(height, -1)])
    header = struct.pack(">IIBBBBB", width, height, 8, RGBA, 0, 0, 0)
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in (
            b"IHDR" + header,
            b"IDAT" + zlib.compress(lines.tobytes()),
            b"IEND",
        )
    )


def decode(content: bytes) -> np.ndarray:
    """Decode a PNG to greyscale, RGB or RGBA samples, raising if it is invalid or truncated."""
    return rebuild([parse(content)])[0]


def parse(content: bytes) -> ParsedPng:
    """Parse and fully validate a PNG. Invalid input raises here rather than in ``rebuild``."""
    chunks = _read_chunks(content)
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width * height or depth not in (1, 2, 4, 8, 16):
        raise ValueError("impossible PNG header")
    if width * height > MAX_PIXELS:
        raise ImageTooLargeError
    pixel_bits = depth * SAMPLES_PER_PIXEL[colour_type]
    passes = {}
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    for grid in INTERLACE_PASSES[interlace]:
        rows = len(range(grid[0], height, grid[2]))
        columns = len(range(grid[1], width, grid[3]))
        if rows and columns:
            line_bytes = 1 + (columns * pixel_bits + 7) // 8
            decompressed = bytearray(
                decompressor.decompress(compressed, rows * line_bytes)
            )
            lines = np.frombuffer(decompressed, np.uint8).reshape(rows, line_bytes)
            if lines[:, 0].max() > PAETH:
                raise ValueError("unknown PNG filter")
            passes[grid] = Scanlines(
                lines[:, 0], lines[:, 1:].reshape(rows, -1, pixel_bits // 8 or 1)
            )
            compressed = decompressor.unconsumed_tail

    palette = None
    channels = 4 if colour_type == GREY_ALPHA else SAMPLES_PER_PIXEL[colour_type]
    if colour_type == PALETTE:
        palette = _read_palette(chunks)
        channels = palette.shape[1]
    return ParsedPng((height, width, channels), depth, colour_type, palette, passes)


def rebuild(files: Sequence[ParsedPng]) -> list[np.ndarray]:
    """Return each file's samples. Scanlines are unfiltered in place, in batches of similar size."""
    size_buckets = defaultdict(list)
    for lines in (
        lines for file in files for lines in file.passes.values() if lines.kinds.any()
    ):
        rows, columns, pixel_bytes = lines.values.shape
        size_class = [max(size - 1, 31).bit_length() for size in (rows, columns)]
        size_buckets[*size_class, pixel_bytes].append(lines)
    for batch in size_buckets.values():
        _unfilter(batch)
    return list(map(_samples, files))


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks = defaultdict(bytearray)
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("damaged PNG chunk")
        chunks[chunk_type] += content[start + 8 : end]
        start = end + 4
    return chunks


def _read_palette(chunks: dict[bytes, bytearray]) -> np.ndarray:
    """Return a 256-colour palette, padding missing entries with black as other decoders do."""
    if not chunks[b"PLTE"] or len(chunks[b"PLTE"]) % 3:
        raise ValueError("damaged PNG palette")
    colours = np.frombuffer(chunks[b"PLTE"].ljust(768, b"\0"), np.uint8, 768).reshape(
        -1, 3
    )
    if b"tRNS" not in chunks:
        return colours
    alpha = np.frombuffer(chunks[b"tRNS"].ljust(256, b"\xff"), np.uint8, 256)
    return np.column_stack([colours, alpha])


def _unfilter(batch: Sequence[Scanlines]) -> None:
    """Reverse the scanline filters in place.

    A pixel depends only on those to its left and above, so each anti-diagonal is processed in one
    vectorised step across all images in the batch.
    """
    height, width, pixel_bytes = np.max(
        [lines.values.shape for lines in batch], axis=0
    ).tolist()
    padded = np.zeros((height + 1, width + 1, len(batch), pixel_bytes), np.int16)
    filter_types = np.zeros((height + 1, len(batch), pixel_bytes), np.uint8)
    regions = [
        np.s_[1 : 1 + len(lines.kinds), 1 : 1 + lines.values.shape[1]]
        for lines in batch
    ]
    for i, (lines, (rows, columns)) in enumerate(zip(batch, regions)):
        padded[rows, columns, i], filter_types[rows, i] = (
            lines.values,
            lines.kinds[:, None],
        )

    pixels = padded.reshape((height + 1) * (width + 1), -1)
    filter_masks = np.int16(
        filter_types.reshape(height + 1, -1)
        == np.c_[[SUB, UP, AVERAGE, PAETH]][..., None]
    )
    for diagonal in range(2, height + width + 1):
        top = max(1, diagonal - width)
        bottom = min(height, diagonal - 1)
        start, stop = top * width + diagonal, bottom * width + diagonal + 1
        neighbours = (
            pixels[start - n : stop - n : width] for n in (1, width + 1, width + 2)
        )
        left, up, up_left = map(np.ascontiguousarray, neighbours)
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = up_left + (up - up_left) * (dist_up <= dist_up_left)
        paeth += (left - paeth) * (dist_left <= np.minimum(dist_up, dist_up_left))
        is_sub, is_up, is_average, is_paeth = filter_masks[:, top : bottom + 1]
        predictor = (
            left * is_sub
            + up * is_up
            + (left + up >> 1) * is_average
            + paeth * is_paeth
        )
        pixels[start:stop:width] = predictor + pixels[start:stop:width] & 255

    for i, (lines, (rows, columns)) in enumerate(zip(batch, regions)):
        lines.values[...] = padded[rows, columns, i]


def _samples(file: ParsedPng) -> np.ndarray:
    image = np.empty((*file.shape[:2], SAMPLES_PER_PIXEL[file.colour]), np.uint8)
    for (row, column, row_step, column_step), lines in file.passes.items():
        subimage = image[row::row_step, column::column_step]
        samples = _unpack_samples(lines.values.reshape(len(subimage), -1), file.depth)
        subimage[:] = samples[:, : subimage[0].size].reshape(subimage.shape)
    if file.colour == PALETTE:
        return file.palette[image[..., 0]]
    if file.colour == GREY_ALPHA:
        return image[..., [0, 0, 0, 1]]
    return image * (255 // (2**file.depth - 1)) if file.depth < 8 else image


def _unpack_samples(rows: np.ndarray, depth: int) -> np.ndarray:
    if depth >= 8:
        return rows[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth)
    return ((rows[..., None] >> shifts) & (2**depth - 1)).reshape(len(rows), -1)
