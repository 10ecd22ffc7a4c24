"""SparkSession setup, shared storage paths, and utilities for running Spark actions."""

import io
import logging
import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsight.storage import Folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Applied only to keys that are not already set on the session.
SESSION_DEFAULTS = {
    # Image rows are wide, so keep Parquet reader and Arrow batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Image rows also compress well, so even a small shuffle benefits from several partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger methods, which makes vector arithmetic ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_BASE_SESSION_CONFIG = {
    "spark.app.name": "twinsight",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

_contexts_with_package = weakref.WeakSet()
_package_upload_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping | None = None
) -> SparkSession:
    """Get or create a session with the web UI disabled. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.config(
        map={**_BASE_SESSION_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``SESSION_DEFAULTS`` without overriding values set by the user."""
    for key in _get_unset_keys(spark, SESSION_DEFAULTS):
        spark.conf.set(key, SESSION_DEFAULTS[key])


@contextmanager
def temporary_defaults(spark: SparkSession, defaults: Mapping) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    unset_keys = _get_unset_keys(spark, defaults)
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if conf_dir and (
        current_dir is None
        or f"{os.path.normpath(urlsplit(conf_dir).path)}/" not in current_dir
    ):
        sc.setCheckpointDir(conf_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinsight-"))
    return sc.getCheckpointDir()


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return a fully qualified URI that Spark and task code resolve to the same location."""
    location = os.fspath(location)
    if urlsplit(location).scheme:
        return location
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"{location!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + location


def resolve_job_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a job's output folder: ``out_dir`` if given, else a new path in the shared folder."""
    folder = qualify_location(
        spark,
        out_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}",
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the shuffle partition count, at least one per core.

    In local mode with shuffle partitions unset, use one task per core instead of Spark's 200.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and _get_unset_keys(spark, [SHUFFLE_PARTITIONS_KEY]):
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, or ``parallelism`` under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return parallelism(spark)
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as one per epoch or per parameter."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package() -> None:
    """Zip this package and distribute it to the Python workers, once per application."""
    sc = SparkContext.getOrCreate()
    with _package_upload_lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        folder, name = (
            get_shared_folder(SparkSession.active()),
            f"twinsight-{uuid.uuid4().hex}.zip",
        )
        Folder(folder).write(name, buffer.getvalue())
        sc.addPyFile(quote(f"{folder}/{name}", safe="/:@"))
        _contexts_with_package.add(sc)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_unset_keys(spark: SparkSession, keys: Iterable[str]) -> list[str]:
    return [key for key in keys if spark.conf.get(key, None) is None]
