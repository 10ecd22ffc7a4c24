"""List object store folders from an inventory report.

An object store lists each folder sequentially, so a single task must hold the result. An inventory
is a Parquet table of all objects, delivered on a schedule, that can be scanned in parallel.

Data files from all deliveries share one folder, and only a delivery's manifest identifies its files.
An inventory location is therefore either the folder of dated manifests or a plain Parquet table.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import md5
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from twinsight.session import qualify_location
from twinsight.storage import Folder, extract_path

# S3 Inventory schema. The last two columns are present only for versioned buckets.
INVENTORY_SCHEMA = (
    "key string, size bigint, last_modified_date timestamp, is_latest boolean,"
    " is_delete_marker boolean"
)

# S3's names for a delivery's folder, manifest and manifest checksum. The checksum is written last.
_DELIVERY_FOLDER_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d-\d\dZ")
_MANIFEST_FILE = "manifest.json"
_CHECKSUM_FILE = "manifest.checksum"


class InventoryDelivery(NamedTuple):
    name: str
    files: list[str]


def latest_delivery(spark: SparkSession, inventory: str) -> InventoryDelivery | None:
    """The newest delivery that has arrived whole; None if ``inventory`` is a plain table."""
    location = qualify_location(spark, inventory)
    if location.endswith(".parquet"):
        return None
    folder = Folder(location)
    bucket = location.removesuffix(extract_path(location))
    delivery_names = sorted(
        filter(_DELIVERY_FOLDER_PATTERN.fullmatch, folder.names()), reverse=True
    )
    for name in delivery_names:
        if manifest := _read_complete_manifest(folder, name):
            if manifest["fileFormat"] != "Parquet":
                raise ValueError(
                    f"{inventory} must be in Parquet, not {manifest['fileFormat']}"
                )
            return InventoryDelivery(
                name, [f"{bucket}/{file['key']}" for file in manifest["files"]]
            )
    if delivery_names:
        raise FileNotFoundError(f"no delivery in {inventory} has arrived whole")
    return None


def list_inventory(
    spark: SparkSession,
    inventory: str,
    root: str,
    folders: Sequence[str],
    recursive: bool = True,
) -> DataFrame:
    """List files like ``list_folders``, as of the latest ``inventory`` of the bucket of ``root``.

    This requires no shuffle, and the folder prefix filters are pushed down to the scan.
    """
    root_prefix = _as_prefix(extract_path(root))
    prefixes = [root_prefix + _as_prefix(folder) for folder in folders]

    def matches_any_prefix(predicate: Callable[[str], Column]) -> Column:
        return reduce(or_, map(predicate, prefixes), lit(False))

    def is_direct_child(prefix: str) -> Column:
        relative_key = substr("key", lit(len(prefix) + 1))
        return col("key").startswith(prefix) & ~relative_key.contains("/")

    delivery = latest_delivery(spark, inventory)
    paths = delivery.files if delivery else [inventory]
    objects_df = spark.read.schema(INVENTORY_SCHEMA).parquet(*paths)
    files_df = objects_df.filter(
        "is_latest IS NOT FALSE AND is_delete_marker IS NOT TRUE"
    )
    files_df = files_df.filter(matches_any_prefix(col("key").startswith))
    if not recursive:
        files_df = files_df.filter(matches_any_prefix(is_direct_child))
    return files_df.filter("NOT endswith(key, '/')").selectExpr(
        f"substr(key, {len(root_prefix) + 1}) AS path",
        "last_modified_date AS modified_at",
        "size AS length",
    )


def _read_complete_manifest(folder: Folder, name: str) -> dict | None:
    if not folder.exists(f"{name}/{_CHECKSUM_FILE}"):
        return None
    manifest, checksum = (
        folder.read(f"{name}/{file}") for file in (_MANIFEST_FILE, _CHECKSUM_FILE)
    )
    checksum_matches = (
        md5(manifest, usedforsecurity=False).hexdigest().encode() == checksum.strip()
    )
    return json.loads(manifest) if checksum_matches else None


def _as_prefix(folder: str) -> str:
    return "" if folder.strip("/") in ("", ".") else f"{folder.strip('/')}/"
