"""Siamese network architecture: input shape, convolutional layers and embedding size."""

import json
from dataclasses import asdict, astuple, dataclass
from math import prod


@dataclass(frozen=True)
class ConvLayerSpec:
    """An unpadded convolution with ``filters`` square kernels, ReLU and ``pool`` x ``pool`` average pooling."""

    filters: int
    kernel: int
    pool: int = 2
    stride: int = 2

    def output_size(self, size: int) -> int:
        return (size - self.kernel + 1 - self.pool) // self.stride + 1


@dataclass(frozen=True)
class Architecture:
    height: int = 32
    width: int = 32
    channels: int = 4
    layers: tuple[ConvLayerSpec, ...] = (ConvLayerSpec(8, 9), ConvLayerSpec(2, 5))
    encoding: int = 64

    def __post_init__(self):
        sizes = [size for layer in self.layers for size in astuple(layer)]
        if not sizes or min(*self.input_shape, *sizes, self.encoding) < 1:
            raise ValueError(
                "a network needs a layer, and all its sizes must be positive"
            )
        if min(map(min, self.map_sizes())) < 1:
            raise ValueError(
                f"{self.layers} do not fit images of {self.height}x{self.width}"
            )

    @property
    def input_shape(self) -> tuple[int, int, int]:
        return self.height, self.width, self.channels

    def map_sizes(self) -> list[tuple[int, int]]:
        """Return the height and width of the input, followed by those of each layer's output."""
        sizes = [(self.height, self.width)]
        for layer in self.layers:
            sizes.append(tuple(map(layer.output_size, sizes[-1])))
        return sizes

    def head_shapes(self) -> dict[str, tuple]:
        return {"head_w": (2, self.encoding), "head_b": (2,)}

    def shapes(self, batch_norm: bool) -> dict[str, tuple]:
        """Return the shape of every tensor, keyed by name."""
        conv_shapes = {}
        norm_shapes = {}
        in_channels = self.channels
        for index, layer in enumerate(self.layers, 1):
            conv_shapes[f"conv{index}_w"] = (
                layer.filters,
                in_channels,
                layer.kernel,
                layer.kernel,
            )
            conv_shapes[f"conv{index}_b"] = (layer.filters,)
            for param in ("gamma", "beta", "mean", "var") if batch_norm else ():
                norm_shapes[f"bn{index}_{param}"] = (layer.filters,)
            in_channels = layer.filters
        n_features = in_channels * prod(self.map_sizes()[-1])
        dense_shapes = {
            "dense_w": (self.encoding, n_features),
            "dense_b": (self.encoding,),
        }
        return conv_shapes | dense_shapes | self.head_shapes() | norm_shapes

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Architecture":
        config = json.loads(text)
        return cls(
            **config
            | {"layers": tuple(ConvLayerSpec(**layer) for layer in config["layers"])}
        )


DEFAULT_ARCHITECTURE = Architecture()
