"""Read and write model checkpoints in the ``model_weights`` schema: one row per tensor.

Networks with a non-default architecture store it in an additional ``architecture`` column.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from math import prod
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.network import Weights
from twinsight.storage import Folder

# Maximum number of checkpoints loaded and sent to tasks at a time.
MAX_CHECKPOINTS_PER_GROUP = 32

MAX_EPOCH = 999_999_999

_WEIGHTS_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "epoch": pa.int32(),
        "name": pa.string(),
        "shape": pa.list_(pa.int32()),
        "data": pa.list_(pa.float64()),
    }
)


class Model(NamedTuple):
    weights: Weights
    architecture: Architecture


def load_model(weights_df: DataFrame, run: str, epoch: int) -> Model:
    """Load a full model, with or without batch normalisation, and validate its tensors."""
    rows = _collect_tensor_rows(
        weights_df.filter((col("run") == run) & (col("epoch") == epoch))
    )
    return model_from_rows(rows, f"{run!r} epoch {epoch}")


def iter_model_groups(
    weights_df: DataFrame, runs: Iterable[str]
) -> Iterator[dict[tuple, Model]]:
    """Yield the runs' models, keyed by (run, epoch), in bounded groups sharing an architecture."""
    key_col = struct("run", "epoch")
    runs_df = weights_df.filter(col("run").isin(*runs))
    keys = runs_df.select("run", "epoch").distinct().orderBy("run", "epoch").collect()
    for start in range(0, len(keys), MAX_CHECKPOINTS_PER_GROUP):
        group_keys, rows_by_key = keys[
            start : start + MAX_CHECKPOINTS_PER_GROUP
        ], defaultdict(list)
        min_key, max_key = (
            struct(*map(lit, bound)) for bound in (group_keys[0], group_keys[-1])
        )
        for row in _collect_tensor_rows(
            runs_df.filter((key_col >= min_key) & (key_col <= max_key))
        ):
            rows_by_key[row["run"], row["epoch"]].append(row)
        models_by_architecture = defaultdict(dict)
        for key in sorted(rows_by_key):
            model = model_from_rows(rows_by_key[key], str(key))
            models_by_architecture[model.architecture][key] = model
        yield from models_by_architecture.values()


def load_head(weights_df: DataFrame, run: str) -> Weights:
    """Load the head weights from a run's latest checkpoint."""
    shapes = DEFAULT_ARCHITECTURE.head_shapes()
    head_df = weights_df.filter((col("run") == run) & col("name").isin(*shapes))
    rows = _collect_tensor_rows(head_df.orderBy(desc("epoch")).limit(len(shapes) + 1))
    return _parse_and_validate_weights(
        [row for row in rows if row["epoch"] == rows[0]["epoch"]], shapes, repr(run)
    )


def model_from_rows(rows: list[dict], label: str) -> Model:
    architecture_json = rows[0].get("architecture") if rows else None
    architecture = (
        Architecture.from_json(architecture_json)
        if architecture_json
        else DEFAULT_ARCHITECTURE
    )
    has_batch_norm = any(row["name"].startswith("bn") for row in rows)
    return Model(
        _parse_and_validate_weights(rows, architecture.shapes(has_batch_norm), label),
        architecture,
    )


def save_weights(
    weights: Weights,
    table_folder: str,
    run: str,
    epoch: int,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
) -> None:
    """Write a checkpoint to a weights table, overwriting any with the same run and epoch."""
    rows = [
        {
            "run": run,
            "epoch": epoch,
            "name": name,
            "shape": tensor.shape,
            "data": tensor.ravel(),
        }
        for name, tensor in weights.items()
    ]
    table = pa.Table.from_pylist(rows, _WEIGHTS_SCHEMA)
    if architecture != DEFAULT_ARCHITECTURE:
        table = table.append_column(
            "architecture", pa.repeat(architecture.to_json(), len(rows))
        )
    Folder(table_folder).write_table(epoch_file_name(run, epoch), table)


def epoch_file_name(run: str, epoch: int) -> str:
    """Return the Parquet file name for a run and epoch. Within a run, names sort by epoch."""
    return f"run-{quote(run, safe='')}@{epoch:09d}.parquet"


def _collect_tensor_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _parse_and_validate_weights(
    rows: list[dict], shapes: Mapping[str, tuple], label: str
) -> Weights:
    names = sorted(row["name"] for row in rows)
    if not names:
        raise ValueError(f"there is no checkpoint {label}")
    if names != sorted(shapes):
        raise ValueError(
            f"checkpoint {label} has tensors {names}, expected {sorted(shapes)}"
        )
    rows_by_name = {row["name"]: row for row in rows}
    weights = {}
    for name, shape in shapes.items():
        values = np.array(rows_by_name[name]["data"], np.float64)
        if tuple(rows_by_name[name]["shape"]) != shape or values.size != prod(shape):
            raise ValueError(
                f"tensor {name} of checkpoint {label} does not have shape {shape}"
            )
        if not np.isfinite(values).all() or (
            name.endswith("_var") and values.min() < 0
        ):
            raise ValueError(
                f"tensor {name} of checkpoint {label} holds impossible values"
            )
        weights[name] = values.reshape(shape)
    return weights
