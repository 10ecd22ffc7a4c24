"""Brute-force reference implementations for the tests. They share no code with the library."""

import re
from collections import defaultdict
from functools import cache
from hashlib import md5, sha256

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from py4j.protocol import Py4JJavaError

from tests.tables import Dataset, image_to_array, fits, has_valid_embedding


class JavaImageCodec:
    """Wrapper around the JVM's ImageIO codecs, used as an independent PNG and JPEG reference."""

    def __init__(self, spark):
        self._java = spark._jvm.java
        self._io = spark._jvm.javax.imageio
        self._read, self._stream = (
            self._io.ImageIO.read,
            self._java.io.ByteArrayInputStream,
        )

    @cache
    def decode(self, content: bytes | None) -> np.ndarray | None:
        if not content or not content.endswith((b"IEND\xaeB`\x82", b"\xff\xd9")):
            return None
        try:
            image = self._read(self._stream(content))
        except Py4JJavaError:
            return None
        height = image.getHeight()
        width = image.getWidth()
        colour_model = image.getColorModel()
        samples = image.getRaster().getDataElements(0, 0, width, height, None)
        samples = np.frombuffer(samples, np.uint8).reshape(height, width, -1)
        if colour_model.getClass().getSimpleName() == "IndexColorModel":
            argb = np.array(
                [colour_model.getRGB(n) for n in range(int(samples.max()) + 1)], ">i4"
            )
            palette = np.roll(argb.view(np.uint8).reshape(-1, 4), -1, axis=1)
            return palette[samples[..., 0], : 4 if b"tRNS" in content else 3]
        return samples[..., [0, 0, 0, 1]] if samples.shape[2] == 2 else samples

    def recode(
        self, content: bytes, file_format: str, progressive: bool, kind: str = ""
    ) -> bytes:
        """Re-encode an image as ``file_format``, optionally changing its ``BufferedImage`` type."""
        image = self._read(self._stream(content))
        if kind:
            image_class = self._java.awt.image.BufferedImage
            width = image.getWidth()
            height = image.getHeight()
            pixels = image.getRGB(0, 0, width, height, None, 0, width)
            image = image_class(width, height, getattr(image_class, kind))
            image.setRGB(0, 0, width, height, pixels, 0, width)
        writer = self._io.ImageIO.getImageWritersByFormatName(file_format).next()
        options = writer.getDefaultWriteParam()
        output = self._java.io.ByteArrayOutputStream()
        options.setProgressiveMode(int(progressive))
        stream = self._io.stream.MemoryCacheImageOutputStream(output)
        writer.setOutput(stream)
        writer.write(None, self._io.IIOImage(image, None, None), options)
        stream.close()
        return bytes(output.toByteArray())


def digest(content) -> str | None:
    return None if content is None else md5(bytes(content)).hexdigest()


def is_png(content: bytes) -> bool:
    return content.startswith(b"\x89PNG")


def class_of(path: str | None) -> str | None:
    digits = re.search("[0-9]+", (path or "").split("/")[-1])
    return digits and digits[0]


def get_split(path: str) -> str:
    return "test" if path.startswith("set-c-cards/") else "train"


def routed_path(path: str) -> str:
    return (
        f"{get_split(path)}/{class_of(path)}/{path.split('-', 1)[-1].replace('/', '$')}"
    )


def png_path(path: str) -> str:
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{name.partition('.')[0]}.png"


def sanitize_path(path: str) -> str:
    """Replace each path segment that is not a valid file name with ``%`` and its SHA-256 digest."""
    segments = path.split("/")
    for index, segment in enumerate(segments):
        if segment in ("", ".", "..") or "\0" in segment or len(segment.encode()) > 255:
            segments[index] = "%" + sha256(segment.encode()).hexdigest()
    return "/".join(segments)


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    y_weights = _axis_weights(len(image), height)
    x_weights = _axis_weights(image.shape[1], width)
    weighted_sums = np.einsum(
        "px,oxc->opc", x_weights, np.einsum("oy,yxc->oxc", y_weights, image)
    )
    total_weights = np.outer(y_weights.sum(axis=1), x_weights.sum(axis=1))[..., None]
    return ((2 * weighted_sums + total_weights) // (2 * total_weights)).astype(np.uint8)


@cache
def _axis_weights(n: int, m: int) -> np.ndarray:
    distances = [
        [abs((2 * i + 1) * m - (2 * o + 1) * n) for i in range(n)] for o in range(m)
    ]
    return (2 * max(n, m) - np.array(distances)).clip(0)


def to_rgba(image: np.ndarray) -> np.ndarray:
    colour = image.repeat(3, axis=2) if image.shape[2] == 1 else image
    return np.dstack([colour, np.full(image.shape[:2], 255, np.uint8)])[..., :4]


def normalise_image(image: np.ndarray) -> np.ndarray:
    return to_rgba(resize(image, 32, 32))


def weights_from_rows(
    rows: list[dict], run: str | None = None, epoch: int | None = None
) -> dict:
    selected = [
        row
        for row in rows
        if run in (None, row["run"]) and epoch in (None, row["epoch"])
    ]
    return {row["name"]: np.reshape(row["data"], row["shape"]) for row in selected}


def sigmoid(values):
    return np.exp(-np.logaddexp(0, -values))


def pooled(
    weights: dict, layer: int, feature_maps: np.ndarray, pool=2, stride=2
) -> np.ndarray:
    """Apply convolution, ReLU and mean pooling to one image's ``[channel, row, column]`` maps."""
    filters = weights[f"conv{layer}_w"]
    bias = weights[f"conv{layer}_b"]
    windows = sliding_window_view(feature_maps, filters.shape[2:], axis=(1, 2))
    activations = (
        np.tensordot(filters, windows, ([1, 2, 3], [0, 3, 4])) + bias[:, None, None]
    ).clip(0)
    patches = sliding_window_view(activations, (pool, pool), axis=(1, 2))
    return patches[:, ::stride, ::stride].mean(axis=(3, 4))


def normalised(weights: dict, layer: int, feature_maps: np.ndarray) -> np.ndarray:
    if "bn1_gamma" not in weights:
        return feature_maps
    bn_params = ("gamma", "beta", "mean", "var")
    gamma, beta, mean, variance = (
        weights[f"bn{layer}_{name}"][:, None, None] for name in bn_params
    )
    return gamma * (feature_maps - mean) / np.sqrt(variance + 0.001) + beta


def encode(weights: dict, image: np.ndarray, pooling=((2, 2), (2, 2))) -> np.ndarray:
    feature_maps = image.transpose(2, 0, 1) / 225
    for layer, window in enumerate(pooling, 1):
        feature_maps = normalised(
            weights, layer, pooled(weights, layer, feature_maps, *window)
        )
    return sigmoid(weights["dense_w"] @ feature_maps.ravel() + weights["dense_b"])


def score(weights: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sigmoid(np.abs(left - right) @ weights["head_w"].T + weights["head_b"])


def pair_loss(weights: dict, scores: np.ndarray, label: int) -> float:
    if "bn1_gamma" in weights:
        return np.log(np.exp(scores).sum()) - scores[label]
    return -np.log(scores.clip(1e-7)[label] / scores.clip(1e-7).sum())


def evaluate(weights: dict, samples: list[tuple], **sizes) -> tuple:
    """Return the count, mean loss and accuracy for (left image, right image, label) samples."""
    if not samples:
        return 0, None, None
    results = []
    for left, right, label in samples:
        scores = score(
            weights, encode(weights, left, **sizes), encode(weights, right, **sizes)
        )
        results.append(
            (pair_loss(weights, scores, label), (scores[1] > scores[0]) == label)
        )
    return len(samples), *np.mean(results, axis=0).tolist()


def run_adam(
    gradient_fn, initial_params: np.ndarray, steps: int, learning_rate: float
) -> list[np.ndarray]:
    """Return the initial parameters followed by the parameters after each Adam update."""
    history, moment1, moment2 = [initial_params], 0, 0
    for step in range(1, steps + 1):
        gradient = gradient_fn(history[-1])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8
        history.append(history[-1] - learning_rate * moment1 / (1 - 0.9**step) / scale)
    return history


def get_model_shaped_images(data: Dataset) -> dict[int, np.ndarray]:
    return {row["image_id"]: image_to_array(row) for row in data["images"] if fits(row)}


def get_valid_embeddings(
    data: Dataset, split: str | None = None
) -> dict[int, np.ndarray]:
    rows = [
        row for row in data["image_vectors"] if split is None or row["split"] == split
    ]
    return {
        row["image_id"]: np.array(row["embedding"])
        for row in rows
        if has_valid_embedding(row)
    }


def get_pair_samples(
    data: Dataset, split: str, inputs_by_id: dict | None = None
) -> list[tuple]:
    inputs_by_id = (
        get_model_shaped_images(data) if inputs_by_id is None else inputs_by_id
    )
    return [
        (inputs_by_id[pair["left_id"]], inputs_by_id[pair["right_id"]], pair["label"])
        for pair in data["image_pairs"]
        if pair["split"] == split and is_valid_pair(pair, inputs_by_id)
    ]


def is_valid_pair(pair: dict, inputs_by_id: dict) -> bool:
    return (
        pair["label"] in (0, 1)
        and pair["left_id"] in inputs_by_id
        and pair["right_id"] in inputs_by_id
    )


def find_nearest_neighbors(
    query: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int, weights=1
) -> list:
    """Return (id, weighted L1 distance) of the ``k`` nearest points, breaking ties by lowest id."""
    distances = (np.abs(points - query) * weights).sum(axis=1) if len(ids) else ids
    top_k = np.lexsort((ids, distances))[:k]
    return list(zip(ids[top_k].tolist(), distances[top_k].tolist()))


def find_connected_components(nodes, edges) -> list[dict]:
    adjacency = group_rows(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    rows, visited = [], set()
    for root in sorted(nodes):
        component = [] if root in visited else [root]
        visited.add(root)
        for node in component:
            unvisited = {
                neighbour for _, neighbour in adjacency.get(node, ())
            } - visited
            visited |= unvisited
            component += unvisited
        rows += [
            {"image_id": node, "group_id": root, "group_size": len(component)}
            for node in component
        ]
    return rows
