"""Test dataset builders and result comparison helpers. All rows built here are synthetic."""

import struct
import zlib
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from math import prod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from twinsight.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 10, 23, 30, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")


class Dataset:
    """A directory of Parquet tables, each accessible by name as a list of dicts."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.dir}/{name}.parquet")

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def write_dataset(folder: Path, like: Dataset, **tables: Iterable[tuple]) -> Dataset:
    """Write a dataset with the given rows, the model weights of ``like``, and other tables empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = like.table(name)
        if name in tables or name != "model_weights":
            rows = tables.get(name, ())
            records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
            table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return Dataset(folder)


def copy_dataset_with(folder: Path, like: Dataset, **tables: list[dict]) -> Dataset:
    """Copy ``like``, replacing the rows of the given tables."""
    rows = {name: tables.get(name, like[name]) for name in SCHEMAS}
    return write_dataset(
        folder, like, **{n: [tuple(r.values()) for r in rows[n]] for n in rows}
    )


def empty_dataset(folder: Path, like: Dataset) -> Dataset:
    return write_dataset(folder, like)


def quirky_dataset(folder: Path, like: Dataset) -> Dataset:
    """Write small edge-case tables with nulls, duplicates, ties, extreme values and unusual names."""
    rng = np.random.default_rng(7)

    def pick(*options):
        return options[rng.integers(len(options))]

    ids = [-(2**63), -5, 0, 2**63 - 1, *range(1, 57)]
    labels = [
        (pick("train", "train", "train", "test", "test", "Train", None), class_key)
        for class_key in (
            pick("7", "7", "007", "7 ", "", "é", None, f"only {id_}") for id_ in ids
        )
    ]
    images = [(32, 32, 4, row["pixels"]) for row in like["images"] if fits(row)][:44]
    images += [
        images[0],
        (1, 1, 1, b"\x80"),
        (2, 70, 3, rng.bytes(420)),
        (64, 64, 1, bytes(4096)),
    ]
    images += [
        (32, 32, 4, None),
        (32, 32, 4, b"short"),
        (None, 32, 4, bytes(4096)),
        (0, 0, 1, b""),
    ]
    images += [
        (-1, -1, 1, b"x"),
        (2, 2, 2, bytes(8)),
        (2**31 - 1, 2**31 - 1, 4, b"four"),
    ]
    images += [(65536, 65536, 1, b""), (32, 32, 4, bytes(4096))]
    vectors = [
        row["embedding"] for row in like["image_vectors"] if has_valid_embedding(row)
    ][:38]
    vectors += [vectors[0]] * 9 + [
        [0.0] * 64,
        [-0.0] * 64,
        [-40.0] * 64,
        None,
        [],
        [0.5] * 63,
    ]
    vectors += [[0.5] * 63 + [value] for value in (None, NAN, INFINITY, -INFINITY)]

    def random_id():
        return pick(ids[4], *[pick(None, 999, *ids)] * 3)

    def random_score():
        return pick(
            0.0, 1.0, 0.5, 0.5, 0.25, *rng.random(2), pick(None, NAN, 1.5, -0.1)
        )

    def random_label():
        return pick(0, 0, 0, 1, 1, 1, pick(None, 2, -1))

    def random_time(hours):
        return START_TIME + timedelta(minutes=30 * int(rng.integers(2 * hours)))

    raw_files = _make_edge_case_files(rng, _RAW_PATHS, any_size=True)
    arrivals = [
        (n, pick(None, "", "gone/1.png", *_RAW_PATHS), random_time(2))
        for n in range(90)
    ]
    arrivals.append((90, "a day without classes", START_TIME - timedelta(days=3)))
    scores = [
        (
            n,
            pick("a", "a", "A", "", "x/y=1", "unlisted"),
            pick(1, 2, 3),
            int(rng.integers(-3, 30)),
        )
        + (
            pick("train", "train", "test", "test", "spare"),
            random_id(),
            random_id(),
            random_label(),
        )
        + (random_score(), random_score(), random_time(4))
        for n in range(600)
    ]
    scores.append((600, "a", 4, 40, "test", 1, 2, 1, NAN, NAN, START_TIME))
    presets = {
        "a": "plain",
        "A": "regularized",
        "": "plain",
        "x/y=1": "other",
        "idle": "plain",
    }
    return write_dataset(
        folder,
        like,
        raw_files=raw_files,
        tree_files=_make_edge_case_files(rng, _TREE_PATHS, any_size=False),
        file_arrivals=arrivals + arrivals[::7],
        images=[
            (id_, *label, *image) for id_, label, image in zip(ids, labels, images)
        ],
        image_vectors=[
            (id_, *label, vector) for id_, label, vector in zip(ids, labels, vectors)
        ],
        embeddings=[
            (id_, vector, pick(0, 1, 2, -3, None)) for id_, vector in zip(ids, vectors)
        ],
        image_pairs=[
            (
                n - 3,
                pick("train", "train", "test", pick("", None)),
                random_id(),
                random_id(),
                random_label(),
            )
            for n in range(150)
        ],
        oneshot_trials=[(pick(1, 2, 3), random_id(), random_id()) for _ in range(400)],
        pair_scores=scores + scores[::9],
        training_runs=[
            (run, preset, *[None] * 5, START_TIME) for run, preset in presets.items()
        ],
        pair_sets=[
            (
                n,
                pick("train", "train", "test", pick("Test", None)),
                random_label(),
                *pick(*images),
            )
            + pick(*images)[3:]
            for n in range(120)
        ],
    )


_RAW_PATHS = [
    *(
        "set-a/3.png",
        "set-a/3.jpg",
        "set-a/3.v2.png",
        "old-a/3.png",
        "set-a/007.png",
        "set-a/7",
    ),
    *(
        "set-c-cards/9-over.png",
        "set-c-cards/9.png",
        "set-c-cards/3.png",
        "Set-c-cards/9.png",
    ),
    *(
        "plain/9-over.png",
        "plain/x.png",
        "plain/１２.png",
        "plain/._4.png",
        "plain/.5",
        "plain/_6",
    ),
    *(
        "set-a/8 é+[b]%20:*.png",
        "set-a/8\U0001f600.png",
        "set-a/8￮.png",
        "set-a/8\n.png",
    ),
    *(
        "set-a/deep/er/4.png",
        "12.png",
        "/13.png",
        "a//14.png",
        "../15.png",
        "plain/16-",
        "b/17-..",
    ),
    *(
        "set-a/18" + "x" * 300 + ".png",
        "set-a/19.gz",
        "set-a/19.png/2.png",
        "set-a/",
        "",
    ),
    *(f"set-b/{n}.png" for n in range(20, 24)),
    "set-a/3.z",
]
_TREE_PATHS = [
    *(
        f"train/{name}/{n}.png"
        for name in ("7", "007", "A", "a", " ")
        for n in range(3)
    ),
    *(
        "train/1/_only.png",
        "test/7/a.png",
        "test/7/b.png",
        "test/8/.a.png",
        "spare/7/a.png",
    ),
    *(
        "train/a.png",
        "train/7/old/a.png",
        "train//a.png",
        "/7/a.png",
        "train/7/",
        "Train/7/a.png",
    ),
    "train/7/!small.png",
    *(f"train/7/!{n}.png" for n in range(5)),
]


def _make_edge_case_files(rng, paths: Sequence[str], any_size: bool) -> list[tuple]:
    """Build file rows containing random PNGs. The last five files are deliberately corrupt."""
    contents = []
    for path in paths[:-5]:
        random_shape = (*rng.integers(1, 50, 2), rng.choice([1, 3, 4]))
        shape = random_shape if any_size or "small" in path else (32, 32, 4)
        contents.append(make_png(rng.integers(0, 256, shape, np.uint8)))
    contents += [None, b"", b"not a picture", contents[0][:-12], b"\xff\xd8\xff\xd9"]
    return [
        (
            path,
            START_TIME + timedelta(days=int(rng.integers(10))),
            len(content or b""),
            content,
        )
        for path, content in zip(paths, contents, strict=True)
    ]


def make_png(image: np.ndarray, filters: Sequence[int] = (0, 1, 2, 3, 4)) -> bytes:
    """Encode an 8-bit PNG, cycling through the given filter types for each scanline."""
    height, width, channels = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, up, upper_left = neighbours = np.array(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = (
        np.abs(left + up - upper_left - neighbours).argmin(axis=0).choose(neighbours)
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    filter_types = np.resize(filters, height).tolist()
    scanlines = b"".join(
        bytes([filter_type])
        + (image[y] - predictors[filter_type][y]).astype(np.uint8).tobytes()
        for y, filter_type in enumerate(filter_types)
    )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND"]
    framed = [
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def is_well_formed(image: dict) -> bool:
    height, width, channels = shape = image["height"], image["width"], image["channels"]
    if None in (*shape, image["pixels"]):
        return False
    return (
        min(height, width) > 0
        and channels in (1, 3, 4)
        and len(image["pixels"]) == prod(shape)
    )


def fits(image: dict) -> bool:
    return is_well_formed(image) and image_to_array(image).shape == (32, 32, 4)


def image_to_array(image: dict) -> np.ndarray:
    shape = image["height"], image["width"], image["channels"]
    return np.frombuffer(image["pixels"], np.uint8).reshape(shape)


def has_valid_embedding(row: dict) -> bool:
    values = np.array(row["embedding"] or [], float)
    return len(values) == 64 and bool(np.isfinite(values).all())


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(folder: Path) -> list[dict]:
    """Read the latest version of a job's Parquet output table without Spark."""
    versions = sorted(
        folder.rglob("version=*"), key=lambda path: int(path.name.split("=")[1])
    )
    latest_dirs = {path.parent: path for path in versions}.values() or [folder]
    files = [file for path in latest_dirs for file in sorted(path.glob("*.parquet"))]
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict], tolerance=1e-9
):
    """Assert that the rows match in any order, comparing floats to within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if _is_float(value) and actual_row[name] is not None:
                assert np.allclose(actual_row[name], value, tolerance, tolerance), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def _is_float(value) -> bool:
    if isinstance(value, list | np.ndarray):
        return len(value) > 0 and _is_float(value[0])
    return isinstance(value, float | np.floating)


def _sort_key(row: dict) -> list[str]:
    values = (row[name] for name in sorted(row) if not _is_float(row[name]))
    return [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in values
    ]
