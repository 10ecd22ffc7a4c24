"""Test that mid-task failures and cache loss do not affect results."""

import pytest
from pyspark import TaskContext

from tests.tables import assert_same_rows, read_files_recursively, collect_rows
from twinsight.operators import trees
from twinsight.plans import files


def fail_first_task_attempts(df):
    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_after_first_batch, df.schema)


@pytest.mark.parametrize(
    ("job", "tree"),
    [(files.convert_images, "normalised"), (files.write_class_tree, "classes")],
)
def test_file_writes_are_idempotent_on_task_retry(
    spark, small, tmp_path, monkeypatch, job, tree
):
    expected = collect_rows(job(spark, small.dir, tmp_path / "calm"))
    write_files = trees.write_files
    monkeypatch.setattr(
        trees, "write_files", lambda *args: fail_first_task_attempts(write_files(*args))
    )
    assert_same_rows(job(spark, small.dir, tmp_path / "retried"), expected)
    assert read_files_recursively(
        tmp_path / "retried" / tree
    ) == read_files_recursively(tmp_path / "calm" / tree)
