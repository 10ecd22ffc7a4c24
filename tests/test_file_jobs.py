"""Test file decoding, conversion and routing against JVM codecs and plain Python references."""

import re
from datetime import UTC, datetime
from operator import itemgetter

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import (
    image_to_array,
    assert_same_rows,
    read_files_recursively,
    make_png,
    collect_rows,
    read_table_rows,
    write_dataset,
)
from twinsight.plans import files, streams

JPEG_LEVEL_TOLERANCE = 0.5


def get_decodable_files(data, java, table="raw_files") -> dict[str, bytes]:
    contents = {row["path"]: row["content"] for row in data[table]}
    return {
        path: content
        for path, content in contents.items()
        if java.decode(content) is not None
    }


def get_sorted_paths(rows) -> list[str]:
    return sorted(row["path"] for row in rows)


def assert_image_metadata(row, image, content):
    is_lossless = slow.is_png(content)
    assert abs(row["mean_level"] - image.mean()) <= (
        0 if is_lossless else JPEG_LEVEL_TOLERANCE
    )
    assert row["pixel_md5"] == (slow.digest(image.tobytes()) if is_lossless else None)


def test_read_images(spark, data, java, tmp_path):
    valid_files = get_decodable_files(data, java)
    rows = collect_rows(files.read_images(spark, data.dir, tmp_path))
    assert get_sorted_paths(rows) == get_sorted_paths(data["raw_files"])
    for row in rows:
        if content := valid_files.get(row.pop("path")):
            assert row["file_format"] == ("png" if slow.is_png(content) else "jpeg")
            assert (row["height"], row["width"], row["channels"]) == java.decode(
                content
            ).shape
            assert_image_metadata(row, java.decode(content), content)
        else:
            assert set(row.values()) == {None}
    assert get_sorted_paths(read_table_rows(tmp_path / "images")) == sorted(valid_files)
    assert len(read_table_rows(tmp_path / "quarantine")) == len(rows) - len(valid_files)


def test_read_class_tree(spark, data, java, tmp_path):
    valid_files = get_decodable_files(data, java, "tree_files")
    expected_paths = [
        path for path in valid_files if path.count("/") == 2 and all(path.split("/"))
    ]
    rows = collect_rows(files.read_class_tree(spark, data.dir, tmp_path))
    assert get_sorted_paths(rows) == sorted(expected_paths)
    for row in rows:
        assert [row["split"], row["class_key"], row["file_name"]] == row["path"].split(
            "/"
        )
        assert (
            image_to_array(row).tolist()
            == java.decode(valid_files[row["path"]]).tolist()
        )
    assert get_sorted_paths(
        rows + read_table_rows(tmp_path / "quarantine")
    ) == get_sorted_paths(data["tree_files"])


def test_convert_images(spark, data, java, tmp_path):
    valid_files = get_decodable_files(data, java)
    deduped_paths = {
        max(paths) for paths in slow.group_rows(valid_files, slow.png_path).values()
    }
    rows = collect_rows(files.convert_images(spark, data.dir, tmp_path))
    output_files = read_files_recursively(tmp_path / "normalised")
    assert get_sorted_paths(rows) == get_sorted_paths(data["raw_files"])
    assert len(output_files) == len(deduped_paths)
    stored_paths = {
        row["path"]: row["stored_path"] for row in read_table_rows(tmp_path / "report")
    }
    renamed_paths = {
        path
        for path in deduped_paths
        if stored_paths[path] != slow.sanitize_path(slow.png_path(path))
    }
    assert renamed_paths < {"set-a/19.gz", "set-a/19.png/2.png"}
    for row in rows:
        path = row["path"]
        assert row["out_path"] == (slow.png_path(path) if path in valid_files else None)
        if path in deduped_paths:
            output_image = java.decode(output_files[stored_paths[path]])
            assert (row["status"], output_image.shape) == ("written", (32, 32, 4))
            assert_image_metadata(row, output_image, valid_files[path])
            assert_image_metadata(
                row,
                slow.normalise_image(java.decode(valid_files[path])),
                valid_files[path],
            )
        else:
            assert row["status"] == (
                "overwritten" if path in valid_files else "undecodable"
            )
            assert row["mean_level"] is row["pixel_md5"] is None
    assert get_sorted_paths(read_table_rows(tmp_path / "clashes")) == sorted(
        set(valid_files) - deduped_paths
    )
    assert len(read_table_rows(tmp_path / "quarantine")) == len(rows) - len(valid_files)


def test_convert_new_files(spark, data, java, tmp_path):
    valid_files = get_decodable_files(data, java)
    cutoff = datetime(2024, 3, 15, tzinfo=UTC)
    initial_paths = {
        row["path"] for row in data["raw_files"] if row["modified_at"] < cutoff
    }

    def get_expected_outcome(paths):
        return (
            "kept"
            if max(paths) in initial_paths
            else "replaced" if initial_paths & set(paths) else "inserted"
        )

    expected = [
        dict(
            out_path=out_path,
            source_path=max(paths),
            n_sources=len(paths),
            outcome=get_expected_outcome(paths),
        )
        for out_path, paths in slow.group_rows(valid_files, slow.png_path).items()
    ]
    incremental_dir = tmp_path / "grown"
    full_dir = tmp_path / "whole"
    assert_same_rows(
        files.convert_new_files(spark, data.dir, incremental_dir), expected
    )
    files.convert_images(spark, data.dir, full_dir)
    assert read_files_recursively(
        incremental_dir / "normalised"
    ) == read_files_recursively(full_dir / "normalised")

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in incremental_dir.rglob("*")
    }
    rerun_df = files.convert_new_files(spark, data.dir, incremental_dir)
    assert_same_rows(rerun_df, [row | {"outcome": "kept"} for row in expected])
    assert {
        path: path.stat().st_mtime_ns for path in incremental_dir.rglob("*")
    } == mtimes_before
    assert len(read_table_rows(incremental_dir / "quarantine")) == len(
        data["raw_files"]
    ) - len(valid_files)


def write_dated_files(folder, like, day_by_path: dict[str, int]):
    """Write a dataset with one synthetic image per path, modified on the given day of March 2024."""
    png_bytes = make_png(np.zeros((2, 2, 3), np.uint8))
    rows = [
        (path, datetime(2024, 3, day, tzinfo=UTC), 1, png_bytes)
        for path, day in day_by_path.items()
    ]
    return write_dataset(folder, like, raw_files=rows)


@pytest.mark.parametrize("job", [files.convert_images, files.convert_new_files])
def test_renames_only_on_file_directory_collision(spark, small, tmp_path, job):
    day_by_path = {
        "set-a/x.png/12.png": 1,
        "b/1.jpg": 1,
        "b/1.png/2.png": 20,
        "c/3": 20,
        "c/3.png/4": 1,
    }
    job(spark, write_dated_files(tmp_path / "data", small, day_by_path).dir, tmp_path)
    assert slow.is_png((tmp_path / "normalised/set-a/x.png/12.png").read_bytes())
    names = {
        re.sub("%[0-9a-f]{64}", "%", name)
        for name in read_files_recursively(tmp_path / "normalised")
    }
    assert names == {
        "set-a/x.png/12.png",
        "b/1.png",
        "b/%/2.png",
        "c/%",
        "c/3.png/4.png",
    }


def test_rerun_removes_stale_files_from_class_tree(spark, small, tmp_path):
    for name in "1231":
        data = write_dated_files(tmp_path / "data", small, {name: 1})
        files.write_class_tree(spark, data.dir, tmp_path)
        assert list(read_files_recursively(tmp_path / "classes")) == [
            f"train/{name}/{name}"
        ]


def test_write_class_tree(spark, data, java, tmp_path):
    valid_files = {
        path: content
        for path, content in get_decodable_files(data, java).items()
        if slow.class_of(path)
    }
    deduped_paths = {
        max(paths) for paths in slow.group_rows(valid_files, slow.routed_path).values()
    }

    def get_expected_status(path):
        if path in valid_files:
            return "written" if path in deduped_paths else "overwritten"
        return "undecodable" if slow.class_of(path) else "no_class"

    expected = [
        {
            "path": path,
            "class_key": slow.class_of(path),
            "status": get_expected_status(path),
            "out_path": slow.routed_path(path) if path in valid_files else None,
            "content_md5": (
                slow.digest(valid_files[path]) if path in deduped_paths else None
            ),
        }
        for path in get_sorted_paths(data["raw_files"])
    ]
    expected_files = {
        slow.sanitize_path(slow.routed_path(path)): valid_files[path]
        for path in deduped_paths
    }
    for _ in range(2):
        assert_same_rows(files.write_class_tree(spark, data.dir, tmp_path), expected)
        assert read_files_recursively(tmp_path / "classes") == expected_files


def test_stream_files(spark, data, tmp_path):
    rows = collect_rows(streams.stream_files(spark, data.dir, tmp_path))
    assert_same_rows(streams.stream_files(spark, data.dir, tmp_path), rows)
    batches = slow.group_rows(rows, lambda row: row.pop("batch_no"))
    assert sorted(batches) == list(range(len(batches)))
    assert all(len(batch) <= len(rows) // 17 + 1 for batch in batches.values())
    expected = [
        {
            "path": row["path"],
            "length": row["length"],
            "content_md5": slow.digest(row["content"]),
        }
        for row in data["raw_files"]
    ]
    assert_same_rows(rows, expected)


def test_stream_route(spark, data, java, tmp_path):
    valid_files = {
        path: content
        for path, content in get_decodable_files(data, java).items()
        if slow.class_of(path)
    }
    arrivals = sorted(
        data["file_arrivals"], key=itemgetter("announced_at", "arrival_id")
    )
    latest_arrivals = {
        slow.routed_path(row["path"]): row
        for row in arrivals
        if row["path"] in valid_files
    }
    expected = [
        {
            "out_path": out_path,
            "split": slow.get_split(row["path"]),
            "class_key": slow.class_of(row["path"]),
            "source_path": row["path"],
            "arrival_id": row["arrival_id"],
            "content_md5": slow.digest(valid_files[row["path"]]),
        }
        for out_path, row in latest_arrivals.items()
    ]
    assert_same_rows(streams.stream_route(spark, data.dir, tmp_path), expected)
    expected_files = {
        slow.sanitize_path(out_path): valid_files[row["path"]]
        for out_path, row in latest_arrivals.items()
    }
    assert read_files_recursively(tmp_path / "classes") == expected_files
    assert {row["out_path"] for row in read_table_rows(tmp_path / "reports")} == set(
        latest_arrivals
    )
    quarantined = {
        row["arrival_id"] for row in read_table_rows(tmp_path / "quarantine")
    }
    assert quarantined == {
        row["arrival_id"] for row in arrivals if row["path"] not in valid_files
    }


def test_stream_normalize_route(spark, data, java, tmp_path):
    valid_files = {
        path: content
        for path, content in get_decodable_files(data, java).items()
        if slow.class_of(path)
    }
    rows = collect_rows(streams.stream_normalize_route(spark, data.dir, tmp_path))
    assert get_sorted_paths(rows) == sorted(valid_files)
    for row in rows:
        path = row["path"]
        assert (row["split"], row["class_key"]) == (
            slow.get_split(path),
            slow.class_of(path),
        )
        assert_image_metadata(
            row, slow.normalise_image(java.decode(valid_files[path])), valid_files[path]
        )
    assert get_sorted_paths(
        rows + read_table_rows(tmp_path / "quarantine")
    ) == get_sorted_paths(data["raw_files"])


def test_approx_arrival_counts(spark, data):
    arrivals = [row for row in data["file_arrivals"] if row["path"] is not None]
    arrivals_by_day = slow.group_rows(arrivals, lambda row: row["announced_at"].date())
    rows = collect_rows(files.approx_arrival_counts(spark, data.dir))
    assert sorted(row["arrival_day"] for row in rows) == sorted(arrivals_by_day)
    cumulative_paths = set()
    for row in sorted(rows, key=lambda row: row["arrival_day"]):
        daily_paths = {
            arrival["path"] for arrival in arrivals_by_day[row["arrival_day"]]
        }
        cumulative_paths |= daily_paths
        assert row["n_deliveries"] == len(arrivals_by_day[row["arrival_day"]])
        for paths, col_template in (
            (daily_paths, "n_{}"),
            (cumulative_paths, "{}_to_date"),
        ):
            classes = set(map(slow.class_of, paths)) - {None}
            assert row[col_template.format("paths")] == pytest.approx(
                len(paths), rel=0.05, abs=1
            )
            assert row[col_template.format("classes")] == pytest.approx(
                len(classes), rel=0.05, abs=1
            )
