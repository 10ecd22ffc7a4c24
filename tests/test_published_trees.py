"""Test that a published tree matches the output of the last completed run, using synthetic images."""

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import (
    START_TIME,
    read_files_recursively,
    make_png,
    read_table_rows,
    write_dataset,
)
from twinsight import storage
from twinsight.operators import trees
from twinsight.plans import files
from twinsight.session import create_small_df
from twinsight.sources.generations import PublishedTree, resolve_published_location
from twinsight.sources.tables import FILE_SCHEMA

DARK, GREY, LIGHT = (
    make_png(np.full((2, 2, 1), level, np.uint8)) for level in (0, 128, 255)
)
INITIAL_SOURCES = {
    "a/1": DARK,
    "a/2": DARK,
    "x-b/3": DARK,
    "y-b/3": GREY,
    "a/4": DARK,
    "a/none": DARK,
}
UPDATED_SOURCES = {
    "a/1": DARK,
    "x-b/3": DARK,
    "a/4": LIGHT,
    "a/5": GREY,
    "a/6": b"junk",
}
INITIAL_TREE = {
    "train/1/a$1": DARK,
    "train/2/a$2": DARK,
    "train/3/b$3": GREY,
    "train/4/a$4": DARK,
}
UPDATED_TREE = {
    "train/1/a$1": DARK,
    "train/3/b$3": DARK,
    "train/4/a$4": LIGHT,
    "train/5/a$5": GREY,
}
EXPECTED_CHANGES = [
    ("train/1/a$1", "a/1", "a/1", "kept", slow.digest(DARK)),
    ("train/2/a$2", "a/2", None, "removed", None),
    ("train/3/b$3", "y-b/3", "x-b/3", "replaced", slow.digest(DARK)),
    ("train/4/a$4", "a/4", "a/4", "replaced", slow.digest(LIGHT)),
    ("train/5/a$5", None, "a/5", "added", slow.digest(GREY)),
]


def make_file_rows(sources: dict) -> list[tuple]:
    return [
        (path, START_TIME, len(content), content) for path, content in sources.items()
    ]


def run_sync(spark, output_dir, sources: dict) -> list[tuple]:
    files_df = create_small_df(spark, make_file_rows(sources), FILE_SCHEMA)
    return sorted(map(tuple, trees.sync_files(files_df, str(output_dir)).collect()))


def stop(*_):
    raise OSError("stopped on purpose")


def test_sync_applies_source_changes(spark, tmp_path):
    assert {row[3] for row in run_sync(spark, tmp_path, INITIAL_SOURCES)} == {"added"}
    tree = tmp_path / "classes"
    first_generation = (tmp_path / "classes").resolve()
    assert run_sync(spark, tmp_path, UPDATED_SOURCES) == EXPECTED_CHANGES
    assert (
        sorted(tuple(row.values()) for row in read_table_rows(tmp_path / "changes"))
        == EXPECTED_CHANGES
    )
    assert read_table_rows(tmp_path / "quarantine") == [
        {"path": "a/6", "reason": "undecodable"}
    ]
    assert (read_files_recursively(first_generation), read_files_recursively(tree)) == (
        INITIAL_TREE,
        UPDATED_TREE,
    )
    assert sorted(class_dir.name for class_dir in (tree / "train").iterdir()) == [
        "1",
        "3",
        "4",
        "5",
    ]
    assert (tree / "train/1/a$1").samefile(first_generation / "train/1/a$1")

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "generations").rglob("*")
        }

    mtimes_before = get_mtimes()
    assert {row[3] for row in run_sync(spark, tmp_path, UPDATED_SOURCES)} == {"kept"}
    assert get_mtimes() == mtimes_before
    assert {row[3] for row in run_sync(spark, tmp_path, {})} == {"removed"}
    assert list(tree.iterdir()) == []


def test_sync_repairs_corrupted_tree(spark, tmp_path, nothing_is_small):
    run_sync(spark, tmp_path, INITIAL_SOURCES)
    (tmp_path / "classes/train/1/a$1").write_bytes(b"damaged on purpose")
    (tmp_path / "classes/train/1/stray").write_bytes(DARK)
    run_sync(spark, tmp_path, INITIAL_SOURCES)
    assert read_files_recursively(tmp_path / "classes") == INITIAL_TREE


def test_failed_sync_rolls_back_and_interrupted_publish_recovers(
    spark, tmp_path, monkeypatch
):
    def fail_after_writing(batches):
        list(batches)
        raise RuntimeError("lost on purpose")

    def failing_write_files(*args, original_write=trees.write_files):
        written_df = original_write(*args)
        return written_df.mapInArrow(fail_after_writing, written_df.schema)

    run_sync(spark, tmp_path, INITIAL_SOURCES)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(trees, "write_files", failing_write_files)
        run_sync(spark, tmp_path, UPDATED_SOURCES)
    assert read_files_recursively(tmp_path / "classes") == INITIAL_TREE

    generations = set((tmp_path / "generations").iterdir())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(PublishedTree, "commit", stop)
        run_sync(spark, tmp_path, UPDATED_SOURCES)
    assert set((tmp_path / "generations").iterdir()) == generations
    assert trees.read_report(spark, str(tmp_path), "classes").count() == len(
        INITIAL_SOURCES
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(storage.Folder, "link", stop)
        run_sync(spark, tmp_path, UPDATED_SOURCES)
    assert (
        sorted(tuple(row.values()) for row in read_table_rows(tmp_path / "changes"))
        == EXPECTED_CHANGES
    )
    assert read_files_recursively(tmp_path / "classes") == INITIAL_TREE
    run_sync(spark, tmp_path, UPDATED_SOURCES)
    assert read_files_recursively(tmp_path / "classes") == UPDATED_TREE


@pytest.mark.parametrize(
    ("job", "tree"),
    [(files.convert_images, "normalised"), (files.write_class_tree, "classes")],
)
def test_rerun_with_fewer_sources_removes_stale_files(
    spark, small, tmp_path, job, tree
):
    for sources in (INITIAL_SOURCES, {"a/4": GREY}):
        data = write_dataset(
            tmp_path / "data", small, raw_files=make_file_rows(sources)
        )
        written = job(spark, data.dir, tmp_path).filter("status = 'written'").collect()
        assert sorted(read_files_recursively(tmp_path / tree)) == sorted(
            row["out_path"] for row in written
        )


def test_directory_sync_round_trips_without_symlinks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage.Folder, "link", lambda *_: None)
    (tmp_path / "in/a").mkdir(parents=True)
    (tmp_path / "in/a/_1").write_bytes(DARK)
    (change,) = files.sync_class_tree(
        spark, str(tmp_path / "in"), tmp_path, ["a"]
    ).collect()
    assert (change["outcome"], (tmp_path / "classes").exists()) == ("added", False)
    (image,) = files.read_class_tree(
        spark, str(tmp_path / "classes"), folders=["."]
    ).collect()
    assert image["path"] == change["out_path"] == "train/1/a$_1"


def test_sync_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "classes").mkdir()
    with pytest.raises(FileExistsError):
        run_sync(spark, tmp_path, INITIAL_SOURCES)
    assert resolve_published_location(str(tmp_path / "classes")) == str(
        tmp_path / "classes"
    )
