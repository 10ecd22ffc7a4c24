"""Fused unpadded convolution, ReLU and average pooling, implemented as matrix multiplications.

Feature maps are laid out as ``[row, column, channel, image]``. A layer processes a small block of
images at a time from input to pooled output, so that its large intermediate maps stay in CPU cache.
Sliding windows are overlapping strided views, copied for at most one frequency at a time.
"""

import threading
from abc import ABC, abstractmethod
from functools import cache
from math import ceil, prod, sqrt

import numpy as np
from numpy.lib.stride_tricks import as_strided

from twinsight.kernels.architecture import ConvLayerSpec

# A block's image axis spans as many cache lines as keep its maps within BLOCK_BYTES, and at least one.
CACHE_LINE_BYTES = 64
BLOCK_BYTES = 640 * 2**10

# Narrower tiles would copy each input column too often.
MIN_TILE_COLUMNS = 4


class BufferPool(threading.local):
    """Thread-local scratch buffers shared by all blocks, each valid until its name is reused.

    Allocating megabytes for every mini-batch would cost as much in page faults as the arithmetic
    itself.
    """

    def __init__(self):
        self._memory, self._views = {}, {}

    def empty(self, name: str, shape: tuple, dtype) -> np.ndarray:
        """Return an uninitialised buffer. Rows are an odd number of cache lines apart to avoid conflict misses."""
        if (name, shape, dtype) not in self._views:
            row_bytes = prod(shape[1:]) * np.dtype(dtype).itemsize
            size = (
                shape[0] * (ceil(row_bytes / CACHE_LINE_BYTES) | 1) * CACHE_LINE_BYTES
            )
            if len(self._memory.get(name, ())) < size:
                memory = np.empty(size + CACHE_LINE_BYTES, np.uint8)
                self._memory[name] = memory[-memory.ctypes.data % CACHE_LINE_BYTES :]
                self._views.clear()
            rows = self._memory[name][:size].reshape(shape[0], -1)[:, :row_bytes]
            self._views[name, shape, dtype] = rows.view(dtype).reshape(shape)
        return self._views[name, shape, dtype]

    def windows(self, name: str, values: np.ndarray, *window_args: int) -> np.ndarray:
        """Return a cached ``_sliding_windows`` view. ``values`` must start where the buffer ``name`` does."""
        key = name, values.shape, values.strides, values.dtype, window_args
        if key not in self._views:
            self._views[key] = _sliding_windows(values, *window_args)
        return self._views[key]

    def matmul(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Multiply ``left`` by each matrix in ``right``, writing to the buffer ``name``."""
        product = self.empty(name, (len(right), len(left), right.shape[2]), right.dtype)
        return np.matmul(left, right, out=product)

    def mix_rows(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Multiply ``left`` by the 3-D array ``right`` along its first axis, writing to the buffer ``name``."""
        product = self.empty(name, (len(left), *right.shape[1:]), right.dtype)
        np.matmul(left, right.swapaxes(0, 1), out=product.swapaxes(0, 1))
        return product


# Buffers persist across tasks. "even" and "odd" are ping-pong buffers: each step reads one and writes the other.
_BUFFER_POOL = BufferPool()


def relu_mask(activations: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Return where ReLU is active, with a tolerance so that FFT-style rounding of an exact 0 stays inactive."""
    return np.greater(activations, 256 * np.finfo(activations.dtype).eps, out=out)


def to_input_maps(
    pixels: np.ndarray, shape: tuple, divisor: float, dtype
) -> np.ndarray:
    """Convert a block of ``[image, sample]`` bytes to input maps for a layer's next ``forward`` call.

    The bytes are transposed before the cast to floats, which minimises memory traffic.
    """
    samples = _BUFFER_POOL.empty("even", (1, *pixels.T.shape), pixels.dtype)
    samples[0] = pixels.T
    maps = _BUFFER_POOL.empty("odd", (*shape, len(pixels)), dtype)
    scale = np.ones((), dtype) / divisor
    return np.multiply(samples.reshape(maps.shape), scale, out=maps, dtype=dtype)


class Convolution(ABC):
    """Base layer with ``[output, input, row, column]`` filters, for maps of ``size`` rows and columns.

    Before pooling, outputs are laid out as ``[row, column in tile and channel, tile and image]``.
    """

    def __init__(
        self,
        filters: np.ndarray,
        layer: ConvLayerSpec,
        size: tuple[int, int],
        tile_width: int,
    ):
        self._outputs, self._inputs, self._kernel, _ = filters.shape
        self._rows, self._columns = (length - self._kernel + 1 for length in size)
        self._dtype, self._tile, self._n_tiles = (
            filters.dtype,
            tile_width,
            self._columns // tile_width,
        )
        self._down = _avg_pool_matrix(layer, self._rows, self._dtype)
        self._across = _avg_pool_matrix(layer, self._columns, self._dtype)
        map_size = max(
            prod(size) * self._inputs, self._rows * self._columns * self._outputs
        )
        self._block = (
            max(1, BLOCK_BYTES // (map_size * CACHE_LINE_BYTES))
            * CACHE_LINE_BYTES
            // filters.itemsize
        )

    def blocks(self, n_images: int) -> list[slice]:
        """Return a slice for each block of images that is processed together."""
        return [
            slice(start, start + self._block)
            for start in range(0, n_images, self._block)
        ]

    def forward(
        self, maps: np.ndarray, pooled: np.ndarray, name: str | None = None
    ) -> tuple:
        """Fill ``pooled`` and return the state for ``backward``, which is valid until ``name`` is reused."""
        inputs, outputs = self._convolve(maps, f"inputs {name}")
        is_active = name and relu_mask(
            outputs, _BUFFER_POOL.empty(f"active {name}", outputs.shape, bool)
        )
        # np.maximum is much faster against an array of zeros than against a scalar.
        np.maximum(outputs, np.zeros(outputs.shape[1:], self._dtype), out=outputs)
        self._pool(outputs, pooled)
        return inputs, is_active

    def backward(
        self, saved: tuple, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate a block's pooled gradients. Return its partial sum for ``gradients`` and output gradients."""
        inputs, is_active = saved
        grads = self._output_slopes(grads, is_active.view(np.uint8))
        return self._products(inputs, grads), grads

    @abstractmethod
    def gradients(self, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter and bias gradients, given the total of all blocks' partial sums."""

    @abstractmethod
    def _convolve(self, maps: np.ndarray, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the input windows for ``_products``, stored in the buffer ``name``, and the outputs."""

    @abstractmethod
    def _products(self, inputs: np.ndarray, grads: np.ndarray) -> np.ndarray:
        """Multiply the input windows by their output gradients and sum over the block."""

    def _pool(self, outputs: np.ndarray, pooled: np.ndarray) -> None:
        tiles = _BUFFER_POOL.mix_rows("even", self._down, outputs)
        tiles = tiles.reshape(len(tiles), self._tile, self._outputs, self._n_tiles, -1)
        rows = tiles.transpose(0, 2, 3, 1, 4).reshape(
            len(tiles), self._outputs, self._columns, -1
        )
        np.matmul(self._across, rows, out=pooled.swapaxes(1, 2))

    def _output_slopes(self, grads: np.ndarray, is_active: np.ndarray) -> np.ndarray:
        tiles = _BUFFER_POOL.empty(
            "even", (len(grads), *is_active.shape[1:]), self._dtype
        )
        column_unpool = self._across.T.reshape(
            self._n_tiles, self._tile, 1, -1
        ).transpose(1, 2, 0, 3)
        by_tile = tiles.reshape(
            len(grads), self._tile, self._outputs, self._n_tiles, -1
        )
        np.matmul(
            np.ascontiguousarray(column_unpool),
            grads.swapaxes(1, 2)[:, None],
            out=by_tile,
        )
        grads = _BUFFER_POOL.mix_rows("odd", self._down.T, tiles)
        grads *= is_active
        return grads


class FourierConvolution(Convolution):
    """Convolution for large filters: a Fourier transform vertically and a sliding window horizontally.

    2x2 pooling that exactly halves the maps uses direct addition, as its matrices are mostly zeros.
    """

    def __init__(
        self,
        filters: np.ndarray,
        bias: np.ndarray,
        layer: ConvLayerSpec,
        size: tuple[int, int],
    ):
        super().__init__(filters, layer, size, 1)
        self._basis, self._shifts = _fourier_basis(size[0], self._kernel, self._dtype)
        self._n_waves = len(self._basis) // 2
        self._root = sqrt(size[0])
        freq_filters = self._shifts @ filters.transpose(2, 0, 3, 1).reshape(
            self._kernel, -1
        )
        freq_filters = freq_filters.reshape(
            len(self._basis), 2, -1, self._inputs
        ).swapaxes(1, 2)
        self._mixing = freq_filters.reshape(self._n_waves, 1, 2 * self._outputs, -1)
        self._constant = bias[:, None] * self._root
        self._halves = (
            layer.pool == layer.stride == 2 and self._rows % 2 == self._columns % 2 == 0
        )

    def gradients(self, total):
        products = total[: -self._outputs]
        bias_grad = total[-self._outputs :]
        parts = products.reshape(
            self._n_waves, self._kernel, 2, self._inputs, 2, self._outputs
        )
        filter_grad = self._shifts.T @ parts.transpose(0, 4, 2, 1, 3, 5).reshape(
            len(self._shifts), -1
        )
        filter_grad = filter_grad.reshape(
            self._kernel, self._kernel, self._inputs, self._outputs
        )
        return filter_grad.transpose(3, 2, 0, 1), bias_grad

    def _convolve(self, maps, name):
        (n_rows, n_columns, _, n_images), n_freqs, n_values = (
            maps.shape,
            self._n_waves,
            2 * self._inputs,
        )
        inputs = _BUFFER_POOL.empty(
            name, (n_freqs, n_columns, 2, self._inputs * n_images), self._dtype
        )
        by_part = self._basis.reshape(n_freqs, 2, n_rows).swapaxes(0, 1)
        by_column = maps.reshape(n_rows, n_columns, 1, -1).transpose(1, 2, 0, 3)
        np.matmul(by_part, by_column, out=inputs.transpose(1, 2, 0, 3))
        by_freq = inputs.reshape(n_freqs, -1, n_images)
        windows = _BUFFER_POOL.windows(
            name, by_freq, 1, self._kernel * n_values, n_values
        )
        spectrum = self._spectrum(n_images)
        by_column = spectrum.reshape(n_freqs, -1, self._columns, n_images).swapaxes(
            1, 2
        )
        np.matmul(self._mixing, windows, out=by_column)
        spectrum[0] += self._constant
        outputs = _BUFFER_POOL.mix_rows("odd", self._basis[:, : self._rows].T, spectrum)
        return windows, outputs

    def _products(self, inputs, grads):
        """Copy each frequency's windows first, which is cheaper than a narrow matmul per filter column."""
        n_freqs, n_columns, n_values, n_images = inputs.shape
        spectrum = self._spectrum(n_images)
        np.matmul(
            self._basis[:, : self._rows],
            grads.swapaxes(0, 1),
            out=spectrum.swapaxes(0, 1),
        )
        patches = _BUFFER_POOL.empty(
            "odd", (n_values, n_columns * n_images), self._dtype
        )
        patch_view = _pack_last_axis(
            patches.reshape(n_values, n_columns, n_images).swapaxes(0, 1)
        )
        products = []
        for windows, freq_grads in zip(
            _pack_last_axis(inputs), spectrum.reshape(n_freqs, 2 * self._outputs, -1)
        ):
            patch_view[...] = windows
            products.append(patches @ freq_grads.T)
        return np.concatenate(
            [*products, self._root * spectrum[0].sum(axis=1)], axis=None
        )

    def _pool(self, outputs, pooled):
        if not self._halves:
            return super()._pool(outputs, pooled)
        rows = _BUFFER_POOL.empty(
            "even", (len(pooled), *outputs.shape[1:]), self._dtype
        )
        np.add(outputs[::2], outputs[1::2], out=rows)
        left, right = column_pairs = _BUFFER_POOL.empty(
            "odd", (2, *pooled.shape), self._dtype
        )
        _copy_packed(self._sides(rows), column_pairs)
        left += right
        left *= 0.25
        _copy_packed(left, pooled)

    def _output_slopes(self, grads, is_active):
        if not self._halves:
            return super()._output_slopes(grads, is_active)
        rows = _BUFFER_POOL.empty(
            "even", (len(grads), 1, *is_active.shape[1:]), self._dtype
        )
        _copy_packed(np.ascontiguousarray(grads, self._dtype) * 0.25, self._sides(rows))
        output_grads = _BUFFER_POOL.empty("odd", is_active.shape, self._dtype)
        paired_shape = len(rows), 2, *is_active.shape[1:]
        np.multiply(
            is_active.reshape(paired_shape),
            rows,
            out=output_grads.reshape(paired_shape),
        )
        return output_grads

    def _sides(self, rows: np.ndarray) -> np.ndarray:
        """Split pooled rows into even and odd columns, each laid out like the pooled maps."""
        columns = rows.reshape(len(rows), self._outputs, self._columns // 2, 2, -1)
        return columns.transpose(3, 0, 2, 1, 4)

    def _spectrum(self, n_images: int) -> np.ndarray:
        shape = len(self._basis) * self._outputs, self._columns * n_images
        return _BUFFER_POOL.empty("even", shape, self._dtype).reshape(
            -1, self._outputs, shape[1]
        )


class BandedConvolution(Convolution):
    """Convolution for small filters: one band matrix maps a window of input rows to a tile of output columns."""

    def __init__(
        self,
        filters: np.ndarray,
        bias: np.ndarray,
        layer: ConvLayerSpec,
        size: tuple[int, int],
    ):
        n_columns = size[1] - layer.kernel + 1
        tile_width = next(
            (n for n in range(MIN_TILE_COLUMNS, n_columns) if n_columns % n == 0),
            n_columns,
        )
        super().__init__(filters, layer, size, tile_width)
        # Each input row of a tile ends in a constant 1, so that the matmul also adds the bias.
        self._span = tile_width + self._kernel - 1
        self._values = self._span * self._inputs + 1
        self._band = np.zeros(
            (tile_width, self._outputs, self._kernel, self._values), self._dtype
        )
        by_row = filters.transpose(0, 2, 3, 1).reshape(self._outputs, self._kernel, -1)
        for filter_view in self._diagonal(self._band):
            filter_view[...] = by_row
        self._band[:, :, 0, -1] = bias

    def gradients(self, total):
        band_grad = total.reshape(self._band.shape)
        filter_grad = sum(self._diagonal(band_grad)).reshape(
            self._outputs, self._kernel, self._kernel, -1
        )
        return filter_grad.transpose(0, 3, 1, 2), band_grad[:, :, 0, -1].sum(axis=0)

    def input_gradient(self, grads: np.ndarray, target: np.ndarray) -> None:
        """Fill ``target`` with the gradients of a block's input maps, given its output gradients."""
        padding, (_, n_values, width) = self._kernel - 1, grads.shape
        padded = _BUFFER_POOL.empty(
            "even", ((self._rows + 2 * padding) * n_values, width), self._dtype
        )
        padded[...] = 0
        padded.reshape(-1, n_values, width)[padding : padding + self._rows] = grads
        flipped_band = (
            self._band[:, :, ::-1, :-1]
            .transpose(2, 0, 1, 3)
            .reshape(-1, self._values - 1)
        )
        windows = _BUFFER_POOL.windows(
            "even", padded, 0, self._kernel * n_values, n_values
        )
        tiles = _BUFFER_POOL.matmul("odd", flipped_band.T, windows)
        tiles = tiles.reshape(len(tiles), self._span, self._inputs, self._n_tiles, -1)
        target[:, : self._span], target[:, self._span :] = tiles[:, :, :, 0], 0
        for tile in range(1, self._n_tiles):
            target[:, tile * self._tile :][:, : self._span] += tiles[:, :, :, tile]

    def _convolve(self, maps, name):
        n_rows, _, n_channels, n_images = maps.shape
        inputs = _BUFFER_POOL.empty(
            name, (n_rows * self._values, self._n_tiles * n_images), self._dtype
        )
        rows = inputs.reshape(n_rows, self._values, -1)
        tiles = rows[:, :-1].reshape(
            n_rows, self._span, n_channels, self._n_tiles, n_images
        )
        _copy_packed(
            _sliding_windows(maps, 1, self._span, self._tile).transpose(0, 2, 3, 1, 4),
            tiles,
        )
        rows[:, -1] = 1
        windows = _BUFFER_POOL.windows(
            name, inputs, 0, self._kernel * self._values, self._values
        )
        band = self._band.reshape(self._tile * self._outputs, -1)
        return windows, _BUFFER_POOL.matmul("odd", band, windows)

    def _products(self, inputs, grads):
        products = _BUFFER_POOL.empty(
            "even", (*grads.shape[:2], inputs.shape[1]), self._dtype
        )
        return np.matmul(grads, inputs.swapaxes(1, 2), out=products).sum(axis=0)

    def _diagonal(self, band: np.ndarray) -> list[np.ndarray]:
        """Return a view of the filter weights in the band matrix for each column of a tile."""
        step = self._inputs
        length = self._kernel * self._inputs
        return [
            weights[:, :, column * step :][:, :, :length]
            for column, weights in enumerate(band)
        ]


def _copy_packed(source: np.ndarray, target: np.ndarray) -> None:
    _pack_last_axis(target)[...] = _pack_last_axis(source)


def _pack_last_axis(values: np.ndarray) -> np.ndarray:
    """View the short, contiguous last axis as a single element to avoid NumPy's inner-loop overhead."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")


def _sliding_windows(
    values: np.ndarray, axis: int, length: int, step: int
) -> np.ndarray:
    """Return a strided view that splits ``axis`` into windows ``step`` apart and the offset within each."""
    shape = list(values.shape)
    strides = list(values.strides)
    shape[axis : axis + 1] = (shape[axis] - length) // step + 1, length
    strides.insert(axis, step * strides[axis])
    return as_strided(values, shape, strides)


@cache
def _avg_pool_matrix(layer: ConvLayerSpec, size: int, dtype: np.dtype) -> np.ndarray:
    """Build the ``[output, input]`` matrix for average pooling along one axis."""
    offsets = (
        np.arange(size) - np.arange(0, size - layer.pool + 1, layer.stride)[:, None]
    )
    return (((offsets >= 0) & (offsets < layer.pool)) / layer.pool).astype(dtype)


@cache
def _fourier_basis(
    size: int, kernel: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Build an orthonormal basis of cosine/sine pairs, and each pair's phase shift for every filter row.

    The DC component has no sine term. If ``size`` is even, the Nyquist component fills that slot.
    """
    angles = 2 * np.pi / size * np.outer(np.arange((size + 1) // 2), np.arange(size))
    basis = np.stack([np.cos(angles), np.sin(angles)], axis=1) * sqrt(2 / size)
    basis[0] = np.array(
        [np.ones(size), (-1) ** np.arange(size) * (size % 2 == 0)]
    ) / sqrt(size)
    shifts = [
        basis @ np.roll(basis, -row, axis=2).swapaxes(1, 2) for row in range(kernel)
    ]
    shifts = np.stack(shifts, axis=3).reshape(-1, kernel)
    return basis.reshape(-1, size).astype(dtype), shifts.astype(dtype)
