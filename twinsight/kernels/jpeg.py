"""Baseline and progressive JPEG decoder (ITU-T T.81).

Spark's image data source only reads files, so it cannot decode bytes stored in a table column.
"""

import re
import struct
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from math import ceil
from typing import NamedTuple

import numpy as np

from twinsight.kernels.pixels import MAX_PIXELS, ImageTooLargeError

SIGNATURE = b"\xff\xd8\xff"
ENDING = b"\xff\xd9"

# Every 8x8 block takes at least one bit, so a header that declares more than this is corrupt.
MAX_PIXELS_PER_BYTE = 512

# Segment markers.
SOF_MARKERS = (0xC0, 0xC1, 0xC2)
HUFFMAN = 0xC4
END = 0xD9
SCAN = 0xDA
QUANTISERS = 0xDB
RESTART_INTERVAL = 0xDD
ADOBE = 0xEE

# Colour conversion matrix from Y, Cb and Cr (rows) to red, green and blue (columns).
YCC_TO_RGB = np.array([[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]])

_MARKER_PATTERN = re.compile(rb"\xff([^\x00\xd0-\xd7\xff])")
_RESTART_PATTERN = re.compile(rb"\xff[\xd0-\xd7]")
_ZIGZAG = sorted(
    product(range(8), repeat=2), key=lambda pos: (sum(pos), pos[1 - sum(pos) % 2])
)
_DCT_MATRIX = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
_DCT_MATRIX[0] /= np.sqrt(2)
_DCT_BASIS = np.array(
    [np.outer(_DCT_MATRIX[row], _DCT_MATRIX[column]).ravel() for row, column in _ZIGZAG]
)


@dataclass
class _Component:
    """A colour component's sampling factors, block size in pixels and DCT coefficients."""

    down: int
    across: int
    block_size: tuple[int, int]
    columns: int
    quantiser: int
    values: array


class ParsedJpeg(NamedTuple):
    """A validated JPEG, holding the DCT coefficients and quantisation table of each component."""

    shape: tuple[int, int, int]
    planes: list[tuple[_Component, np.ndarray]]
    is_ycc: bool


def decode(content: bytes) -> np.ndarray:
    """Decode a JPEG to greyscale or RGB samples, raising if it is invalid or truncated."""
    return rebuild(parse(content))


def parse(content: bytes) -> ParsedJpeg:
    """Parse and fully validate a JPEG. Invalid input raises here rather than in ``rebuild``."""
    quant_tables, huffman_tables, components, scanned_ids = {}, {}, {}, set()
    size = None
    restart_interval = 0
    transform = None
    position = 2
    while (match := _MARKER_PATTERN.search(content, position)) and (
        marker := match[1][0]
    ) != END:
        position = match.end() + struct.unpack_from(">H", content, match.end())[0]
        body = content[match.end() + 2 : position]
        while marker == QUANTISERS and body:
            steps = np.frombuffer(body, ">u2" if body[0] >> 4 else "u1", 64, 1)
            quant_tables[body[0] & 15], body = (
                steps.astype(float),
                body[1 + steps.nbytes :],
            )
        while marker == HUFFMAN and body:
            end = 17 + sum(body[1:17])
            huffman_tables[body[0]], body = (
                _build_huffman_table(body[1:17], body[17:end]),
                body[end:],
            )
        if marker in SOF_MARKERS:
            size, components = _parse_frame_header(body, content)
        elif marker == RESTART_INTERVAL:
            (restart_interval,) = struct.unpack(">H", body)
        elif marker == ADOBE and body.startswith(b"Adobe"):
            transform = body[11]
        elif marker == SCAN and (end := _MARKER_PATTERN.search(content, position)):
            _decode_scan(
                body,
                content[position : end.start()],
                size,
                components,
                huffman_tables,
                restart_interval,
            )
            scanned_ids.update(body[1:-3:2])
    if not match or len(components) not in (1, 3, 4) or scanned_ids != set(components):
        raise ValueError("incomplete JPEG")
    if transform is None:
        transform = len(components) == 3 and bytes(components) != b"RGB"
    planes = [
        (component, quant_tables[component.quantiser])
        for component in components.values()
    ]
    return ParsedJpeg((*size, min(len(components), 3)), planes, bool(transform))


def rebuild(file: ParsedJpeg) -> np.ndarray:
    image = np.dstack(
        [_samples(component, steps, file.shape[:2]) for component, steps in file.planes]
    )
    if file.is_ycc and len(file.planes) > 1:
        image[..., :3] = ((image[..., :3] - (0, 128, 128)) @ YCC_TO_RGB).clip(0, 255)
    if len(file.planes) == 4:
        image = (
            (255 - image[..., :3] if file.is_ycc else image[..., :3])
            * image[..., 3:]
            / 255
        )
    return (image + 0.5).astype(np.uint8)


def _parse_frame_header(
    body: bytes, content: bytes
) -> tuple[tuple[int, int], dict[int, _Component]]:
    precision, height, width = struct.unpack_from(">BHH", body)
    sampling_factors = [divmod(packed, 16) for packed in body[7::3]]
    is_plausible = 0 < height * width <= MAX_PIXELS_PER_BYTE * len(content)
    if precision != 8 or not is_plausible or min(map(min, sampling_factors)) < 1:
        raise ValueError("impossible JPEG frame")
    if height * width > MAX_PIXELS:
        raise (
            ImageTooLargeError
            if content.endswith(ENDING)
            else ValueError("incomplete JPEG")
        )
    mcu_width, mcu_height = (8 * max(axis) for axis in zip(*sampling_factors))
    if any(
        mcu_width % h_factor or mcu_height % v_factor
        for h_factor, v_factor in sampling_factors
    ):
        raise ValueError("impossible JPEG sampling")
    components = {}
    for component_id, (h_factor, v_factor), quant_id in zip(
        body[6::3], sampling_factors, body[8::3]
    ):
        rows = ceil(height / mcu_height) * v_factor
        columns = ceil(width / mcu_width) * h_factor
        block_size = mcu_height // v_factor, mcu_width // h_factor
        values = array("h", bytes(128 * rows * columns))
        components[component_id] = _Component(
            v_factor, h_factor, block_size, columns, quant_id, values
        )
    return (height, width), components


def _decode_scan(
    header, data, size, components, huffman_tables, restart_interval
) -> None:
    """Decode one scan, updating the coefficients of its components in place."""
    scan_components = [
        (components[component_id], table_ids)
        for component_id, table_ids in zip(header[1:-3:2], header[2:-3:2])
    ]
    band_start, band_end, (is_refinement, shift) = (
        header[-3],
        header[-2],
        divmod(header[-1], 16),
    )
    mcu_shapes = (
        [(component.down, component.across) for component, _ in scan_components]
        if scan_components[1:]
        else [(1, 1)]
    )
    block_size = scan_components[0][0].block_size
    rows, columns = (
        ceil(size[axis] / block_size[axis] / mcu_shapes[0][axis]) for axis in (0, 1)
    )
    segments = _RESTART_PATTERN.split(data)
    restart_interval = restart_interval or rows * columns
    for mcu in range(rows * columns):
        if mcu % restart_interval == 0:
            reader = _BitReader(segments[mcu // restart_interval])
            dc_predictors = [0] * len(scan_components)
            read_band = reader.refine_band if is_refinement else reader.read_band
        row, column = divmod(mcu, columns)
        for i, ((component, table_ids), (v_factor, h_factor)) in enumerate(
            zip(scan_components, mcu_shapes)
        ):
            for y, x in product(range(v_factor), range(h_factor)):
                offset = 64 * (
                    (row * v_factor + y) * component.columns + column * h_factor + x
                )
                if band_start == 0 and is_refinement:
                    component.values[offset] |= reader.take(1) << shift
                elif band_start == 0:
                    dc_predictors[i] += reader.signed(
                        reader.symbol(huffman_tables[table_ids >> 4])[1]
                    )
                    component.values[offset] = dc_predictors[i] << shift
                if band_end:
                    ac_table = huffman_tables[16 + table_ids % 16]
                    read_band(
                        ac_table,
                        component.values,
                        offset + max(band_start, 1),
                        offset + band_end,
                        1 << shift,
                    )


def _samples(
    component: _Component, steps: np.ndarray, size: tuple[int, int]
) -> np.ndarray:
    blocks = np.asarray(component.values).reshape(-1, 64) * steps @ _DCT_BASIS
    samples = (
        blocks.reshape(-1, component.columns, 8, 8)
        .swapaxes(1, 2)
        .reshape(-1, 8 * component.columns)
    )
    upsample_idx = [
        np.arange(extent) * 8 // block
        for extent, block in zip(size, component.block_size)
    ]
    return np.floor(samples + 128.5).clip(0, 255)[np.ix_(*upsample_idx)]


@lru_cache(maxsize=32)
def _build_huffman_table(
    counts: bytes, symbols: bytes
) -> list[tuple[int, tuple[int, int]]]:
    """Build a lookup table from the next 16 bits to (code length, (zero run, bit count))."""
    lengths = [length for length, count in enumerate(counts, 1) for _ in range(count)]
    table = []
    for length, symbol in zip(lengths, symbols[:256], strict=True):
        table += [(length, divmod(symbol, 16))] * (1 << 16 - length)
    return table


class _BitReader:
    """Reads one entropy-coded segment. Reading past its end raises ``IndexError``."""

    def __init__(self, segment: bytes):
        data = segment.replace(b"\xff\x00", b"\xff")
        self.words = np.ndarray(
            len(data) + 1, ">u4", data + bytes(4), strides=1
        ).tolist()
        self.position = self.empty_bands = 0

    def take(self, count: int) -> int:
        start, self.position = self.position, self.position + count
        return self.words[start >> 3] >> (32 - count - start % 8) & ((1 << count) - 1)

    def signed(self, count: int) -> int:
        value = self.take(count)
        return value if 2 * value >> count else value + 1 - (1 << count)

    def symbol(self, table: list) -> tuple[int, int]:
        start = self.position
        length, symbol = table[self.words[start >> 3] >> (16 - start % 8) & 0xFFFF]
        self.position = start + length
        return symbol

    def read_band(self, table, values, offset: int, last: int, scale: int) -> None:
        """Decode a band of AC coefficients. This hot path inlines ``symbol`` and ``signed``."""
        words = self.words
        position = self.position
        end = -1 if self.empty_bands else last
        while offset <= end:
            length, (zero_run, count) = table[
                words[position >> 3] >> (16 - (position & 7)) & 0xFFFF
            ]
            position += length
            if count:
                mask = (1 << count) - 1
                value = words[position >> 3] >> (32 - count - (position & 7)) & mask
                values[offset + zero_run] = (
                    value if 2 * value > mask else value - mask
                ) * scale
                position += count
            elif zero_run < 15:
                self.position = position
                self.empty_bands = (1 << zero_run) + self.take(zero_run) - 1
                return
            offset += zero_run + 1
        self.position, self.empty_bands = position, max(0, self.empty_bands - 1)

    def refine_band(self, table, values, offset: int, last: int, scale: int) -> None:
        zero_run, new_value = -1, 0
        for index in range(offset, last + 1):
            if zero_run < 0 and not self.empty_bands:
                zero_run, count = self.symbol(table)
                new_value = self.signed(count) * scale
                if not count and zero_run < 15:
                    self.empty_bands = (1 << zero_run) + self.take(zero_run)
            if values[index]:
                values[index] += self.take(1) * (scale if values[index] > 0 else -scale)
            elif not self.empty_bands:
                values[index], zero_run = 0 if zero_run else new_value, zero_run - 1
        self.empty_bands = max(0, self.empty_bands - 1)
