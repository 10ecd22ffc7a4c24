"""Test that jobs track inventory deliveries. All manifests used here are synthetic."""

import json
import time
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.tables import START_TIME, assert_same_rows, collect_rows
from twinsight.plans import files, pairs
from twinsight.sources.folders import list_folders
from twinsight.streaming import watch
from twinsight.streaming.files import FileDeliveries

INVENTORY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "size": pa.int64(),
        "last_modified_date": pa.timestamp("ms", "UTC"),
    }
)


def to_object_key(path: Path) -> str:
    return str(path).lstrip("/")


def write_inventory_delivery(
    inventory: Path, day: int, objects: list[Path], file_format="Parquet"
) -> Path:
    """Write a delivery with two data files (none if ``objects`` is empty) and return its checksum path."""
    delivery_dir = inventory / f"2024-03-{day:02}T01-00Z"
    part_files = []
    for folder in (delivery_dir, inventory / "data"):
        folder.mkdir(parents=True, exist_ok=True)
    for part_index in range(2 if objects else 0):
        rows = [
            (to_object_key(path), path.stat().st_size, START_TIME)
            for path in objects[part_index::2]
        ]
        table = pa.Table.from_pylist(
            [dict(zip(INVENTORY_SCHEMA.names, row)) for row in rows], INVENTORY_SCHEMA
        )
        part_files.append(inventory / "data" / f"{day}-{part_index}.parquet")
        pq.write_table(table, part_files[-1])
    manifest = json.dumps(
        {
            "fileFormat": file_format,
            "files": [{"key": to_object_key(p)} for p in part_files],
        }
    )
    (delivery_dir / "manifest.json").write_text(manifest)
    (delivery_dir / "manifest.checksum").write_text(
        md5(manifest.encode()).hexdigest() + "\n"
    )
    return delivery_dir / "manifest.checksum"


@pytest.fixture
def objects(tmp_path) -> list[Path]:
    (tmp_path / "inbox/set-a").mkdir(parents=True)
    paths = [tmp_path / "inbox/set-a" / name for name in (".1.png", "2.png", "_3.png")]
    for path in paths:
        path.write_text(path.name)
    return paths


def list_inventory_paths(spark, tmp_path, inventory="inventory") -> list[str]:
    listing_df = list_folders(
        spark, str(tmp_path / "inbox/set-a"), inventory=str(tmp_path / inventory)
    )
    return sorted(row["path"] for row in listing_df.collect())


def test_uses_only_latest_complete_delivery(spark, tmp_path, objects):
    inventory = tmp_path / "inventory"
    write_inventory_delivery(inventory, 1, objects[:2])
    write_inventory_delivery(inventory, 2, objects[1:])
    write_inventory_delivery(inventory, 3, objects).write_text("cut off")
    write_inventory_delivery(inventory, 4, objects).unlink()
    assert list_inventory_paths(spark, tmp_path) == ["2.png", "_3.png"]
    assert list_inventory_paths(spark, tmp_path, "inventory/data/1-0.parquet") == [
        ".1.png"
    ]
    write_inventory_delivery(inventory, 5, [])
    assert list_inventory_paths(spark, tmp_path) == []


def test_rejects_incomplete_or_unsupported_inventories(spark, tmp_path, objects):
    write_inventory_delivery(tmp_path / "inventory", 1, objects).unlink()
    with pytest.raises(FileNotFoundError, match="arrived whole"):
        list_inventory_paths(spark, tmp_path)
    write_inventory_delivery(tmp_path / "inventory", 2, objects, "CSV")
    with pytest.raises(ValueError, match="not CSV"):
        list_inventory_paths(spark, tmp_path)


def test_running_stream_reads_each_delivery_once(spark, tmp_path, objects, monkeypatch):
    inventory = tmp_path / "inventory"
    job = FileDeliveries(f"file:{tmp_path}/job")
    call_counts = {"list_folders": 0, "latest_delivery": 0}

    def count_calls(name: str) -> None:
        original = getattr(watch, name)

        def spy(*args, **kwargs):
            call_counts[name] += 1
            return original(*args, **kwargs)

        monkeypatch.setattr(watch, name, spy)

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition() and time.monotonic() < deadline:
            time.sleep(0.1)

    for name in call_counts:
        count_calls(name)
    write_inventory_delivery(inventory, 1, objects[:1])
    watch_args = str(tmp_path / "inbox"), ["set-a"], job.folder, "200 milliseconds"
    with watch.watched_folders(spark, *watch_args, inventory=str(inventory)) as stream:
        query = job.start(stream, "200 milliseconds")
        wait_until(
            lambda: job.deliveries.last_batch() == 0
            and call_counts["latest_delivery"] > 3
        )
        write_inventory_delivery(inventory, 2, objects)
        wait_until(lambda: job.result(spark).count() == len(objects))
        query.stop()
    actual = sorted(job.result(spark).select("path", "content_md5").collect())
    assert actual == [
        (f"set-a/{path.name}", md5(path.read_bytes()).hexdigest()) for path in objects
    ]
    assert call_counts["list_folders"] == 2


def test_pairs_are_sampled_from_current_generation(spark, small, tmp_path):
    files.convert_images(spark, small.dir, tmp_path / "small")
    files.write_class_tree(
        spark, str(tmp_path / "small/normalised"), tmp_path / "routed", ["."]
    )
    generation_files = [
        path for path in tmp_path.glob("*/generations/**/*") if path.is_file()
    ]
    write_inventory_delivery(tmp_path / "inventory", 1, generation_files)

    tree_dir = str(tmp_path / "routed/classes")
    inventory = str(tmp_path / "inventory")
    expected = collect_rows(pairs.build_pair_sets(spark, tree_dir, folders=["."]))
    actual_df = pairs.build_pair_sets(
        spark, tree_dir, folders=["."], inventory=inventory
    )
    assert expected
    assert_same_rows(actual_df, expected)
