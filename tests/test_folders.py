"""Test that jobs return the same results for directory sources and file tables."""

import time

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import lit

from tests import brute_force as slow
from tests.tables import (
    START_TIME,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    read_table_rows,
    write_dataset,
)
from twinsight import storage
from twinsight.functions.names import sanitize_path
from twinsight.plans import files, inference, pairs, streams, training
from twinsight.session import create_small_df
from twinsight.sources.inventory import INVENTORY_SCHEMA
from twinsight.streaming.files import FileDeliveries
from twinsight.streaming.watch import watched_folders

# Paths that Spark's built-in file sources would skip or fail to read.
EDGE_CASE_PATHS = [
    "set-a/._5.png",
    "set-a/_6.png",
    "set-a/8 é+[b]%20*.png",
    "set-a/x.png/y/9.gz",
]
EDGE_CASE_PATHS += ["set-a/_8.png", "set-a/.9.png", "set-a/_sub/11.png"]


@pytest.fixture(scope="module")
def on_disk(small, tmp_path_factory):
    """Write a dataset to ``tables`` and extract its files to ``raw_files`` and ``tree_files``."""
    root = tmp_path_factory.mktemp("with-dash and space")
    tables = {}
    for name in ("raw_files", "tree_files"):
        contents = {row["path"]: row["content"] or b"" for row in small[name]}
        contents |= dict.fromkeys(
            EDGE_CASE_PATHS, next(filter(slow.is_png, contents.values()))
        )
        contents["set-a/10-empty.png"] = b""
        tables[name] = [
            (path, START_TIME, len(content), content)
            for path, content in contents.items()
        ]
        for path, content in contents.items():
            (root / name / path).parent.mkdir(parents=True, exist_ok=True)
            (root / name / path).write_bytes(content)
    write_dataset(root / "tables", small, **tables)
    return root


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (files.read_images, "raw_files"),
        (files.convert_images, "raw_files"),
        (files.write_class_tree, "raw_files"),
        (streams.stream_files, "raw_files"),
        (files.read_class_tree, "tree_files"),
        (pairs.build_pair_sets, "tree_files"),
    ],
)
def test_folder_source_matches_table_source(spark, on_disk, job, source):
    table_df = job(spark, str(on_disk / "tables")).drop("batch_no")
    folder_df = job(spark, str(on_disk / source), folders=["."]).drop("batch_no")
    assert_same_rows(folder_df, collect_rows(table_df))


def test_listing_is_flat_and_complete(spark, on_disk):
    folders = [path.name for path in (on_disk / "raw_files").iterdir() if path.is_dir()]
    listing_df = files.list_files(spark, str(on_disk / "raw_files"), folders)
    assert_same_rows(
        listing_df, collect_rows(files.list_files(spark, str(on_disk / "tables")))
    )


def test_streaming_folder_routing_matches_batch(spark, on_disk, tmp_path):
    source = str(on_disk / "raw_files")
    folders = ["set-a", "set-a/x.png", "set-c-cards"]
    streams.stream_route(spark, source, tmp_path / "stream", folders)
    files.write_class_tree(spark, source, tmp_path / "batch", folders)
    assert (
        read_files_recursively(tmp_path / "stream/classes")
        == read_files_recursively(tmp_path / "batch/classes")
        != {}
    )


def test_folder_stream_processes_all_files(spark, on_disk, tmp_path):
    table_output = tmp_path / "table"
    folder_output = tmp_path / "folders"
    expected = collect_rows(
        streams.stream_normalize_route(spark, str(on_disk / "tables"), table_output)
    )
    actual_df = streams.stream_normalize_route(
        spark, str(on_disk / "raw_files"), folder_output, ["."]
    )
    assert_same_rows(actual_df, expected)
    assert set(EDGE_CASE_PATHS) <= {row["path"] for row in expected}
    quarantined = read_table_rows(folder_output / "quarantine")
    assert_same_rows(quarantined, read_table_rows(table_output / "quarantine"))
    assert {"path": "set-a/10-empty.png", "reason": "undecodable"} in quarantined


def test_running_stream_discovers_new_files(spark, on_disk, tmp_path):
    image_bytes = (on_disk / "raw_files/set-a/_8.png").read_bytes()
    inbox = tmp_path / "inbox"
    (inbox / "set-a").mkdir(parents=True)
    job = FileDeliveries(f"file:{tmp_path}/job")

    def wait_for_ingested_paths(n_batches: int) -> list[str]:
        deadline = time.monotonic() + 120
        while (
            job.deliveries.last_batch() < n_batches - 1 and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return sorted(row["path"] for row in job.result(spark).collect())

    for count, name in enumerate([".9.png", "_8.png"], 1):
        (inbox / name).write_bytes(image_bytes)
        with watched_folders(
            spark, str(inbox), ["set-a"], job.folder, "1 second"
        ) as stream:
            query = job.start(stream, "1 second")
            (inbox / "set-a" / name).hardlink_to(inbox / name)
            ingested_paths = wait_for_ingested_paths(count)
            query.stop()
        assert ingested_paths == ["set-a/.9.png", "set-a/_8.png"][:count]


def test_inventory_matches_directory_listing(
    spark, on_disk, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(storage, "_connect", lambda *_: (LocalFileSystem(), ""))
    root = on_disk / "raw_files"
    inventory = str(tmp_path / "inventory")
    prefix = str(root).lstrip("/")
    contents = read_files_recursively(root)
    rows = [
        (f"{prefix}/{path}", len(content), START_TIME, None, None)
        for path, content in contents.items()
    ]
    rows += [
        (prefix + key, 0, START_TIME, True, False) for key in ("/set-a/", "2/set-a/1")
    ]
    rows += [
        (f"{prefix}/set-a/gone", 1, START_TIME, is_latest, is_latest)
        for is_latest in (True, False)
    ]
    create_small_df(spark, rows, INVENTORY_SCHEMA).repartition(4).write.parquet(
        inventory
    )

    folders = ["set-a", "set-a/x.png/", "plain"]
    listing_df = files.list_files(spark, f"s3a://bucket/{prefix}", folders, inventory)
    assert_same_rows(
        listing_df, collect_rows(files.list_files(spark, str(root), folders))
    )
    listing_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(key" in plan and "Exchange" not in plan
    decoded_df = files.read_images(spark, str(root), folders=["."], inventory=inventory)
    assert_same_rows(
        decoded_df, collect_rows(files.read_images(spark, str(on_disk / "tables")))
    )


@pytest.mark.parametrize(
    "job", [streams.stream_files, streams.stream_route, streams.stream_normalize_route]
)
def test_stream_processes_successive_inventories(spark, on_disk, tmp_path, job):
    root = on_disk / "raw_files"
    keys = [str(root / "set-a" / name).lstrip("/") for name in ("_6.png", "_8.png")]
    size = (root / "set-a/_6.png").stat().st_size
    for day in (1, 2):
        rows = [(key, size, START_TIME, None, None) for key in keys[:day]]
        inventory = str(tmp_path / f"inventory-{day}")
        create_small_df(spark, rows, INVENTORY_SCHEMA).write.parquet(inventory)
        result_df = job(
            spark, str(root), tmp_path / "job", ["set-a"], inventory=inventory
        )
        assert result_df.count() == day


@pytest.mark.parametrize(
    "path", ["../x", "/etc/x", "a/../../x", "a/", "a/\0", "a/" + "é" * 200]
)
def test_sanitize_path_prevents_path_traversal(spark, tmp_path, path):
    target = (
        tmp_path / spark.range(1).select(sanitize_path(lit(path))).first()[0]
    ).resolve()
    assert len(target.relative_to(tmp_path).parts) == len(path.split("/"))
    target.parent.mkdir(parents=True)
    target.touch()


def test_end_to_end_training_and_inference_on_folders(spark, on_disk, tmp_path):
    source_dir = str(on_disk / "raw_files")
    tree_dir = str(on_disk / "tree_files")
    pair_sets_dir = str(tmp_path / "sets")
    model_dir = str(tmp_path / "model")
    n_train = (
        pairs.build_pair_sets(spark, tree_dir, pair_sets_dir, ["."])
        .filter("split = 'train'")
        .count()
    )
    (epoch_metrics,) = training.train_plain(
        spark, pair_sets_dir, model_dir, stored_sets=True, epochs=1
    ).collect()
    assert epoch_metrics["train_pairs"] == n_train

    model_kwargs = {"model_dir": model_dir, "run": "plain", "epoch": 1}
    expected = collect_rows(
        inference.identify_files(spark, str(on_disk / "tables"), **model_kwargs)
    )
    actual_df = inference.identify_files(
        spark, source_dir, folders=["."], tree_dir=tree_dir, **model_kwargs
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("location", ["s3a://bucket/a b", "hdfs://bucket/a b/"])
def test_remote_locations(tmp_path, monkeypatch, location):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(
        storage, "_connect", lambda _, authority: (remote_fs, authority)
    )
    folder = storage.Folder(location)
    folder.write("7/x.gz", b"content")
    assert read_files_recursively(tmp_path) == {"bucket/a b/7/x.gz": b"content"}
    assert [entry.base_name for page in folder.pages("7", 10) for entry in page] == [
        "x.gz"
    ]
