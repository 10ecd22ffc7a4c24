"""Tests for the shared checkpoint directory, the CLI and physical query plans."""

import re
from types import SimpleNamespace

import pytest

from tests.tables import assert_same_rows, collect_rows, read_table_rows
from twinsight.__main__ import main
from twinsight.plans.registry import JOBS
from twinsight.session import (
    CHECKPOINT_DIR_KEY,
    qualify_location,
    get_shared_folder,
    temporary_defaults,
)


class StubContext:
    def __init__(self, master, checkpoint_dir=None):
        self.master, self._folder = master, checkpoint_dir

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, checkpoint_dir):
        self._folder = f"{checkpoint_dir}/application"


def make_stub_session(context, conf):
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("earlier", [None, "file:/elsewhere/application"])
def test_shared_folder_uses_configured_checkpoint_dir(earlier):
    session = make_stub_session(
        StubContext("yarn", earlier), {CHECKPOINT_DIR_KEY: "hdfs://a/shared"}
    )
    assert get_shared_folder(session) == "hdfs://a/shared/application"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_stub_session(StubContext("yarn"), {}))


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_stub_session(StubContext("local[2]"), {})).startswith(
        str(tmp_path)
    )


def test_locations_are_made_absolute(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    assert qualify_location(spark, "out") == f"file:{tmp_path}/out"
    assert qualify_location(spark, "hdfs://a/out") == "hdfs://a/out"


def test_large_arrow_types_do_not_change_results(spark, small):
    expected = collect_rows(JOBS["identify_files"](spark, small.dir))
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": True}
    ):
        assert_same_rows(JOBS["identify_files"](spark, small.dir), expected)


def test_cli_runs_job_and_writes_result(spark, small, tmp_path):
    options = ["--quotas", '{"train": [3, 0], "test": [2, 0]}', "--seed", "4"]
    main(
        [
            "sample_classes",
            small.dir,
            *options,
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert len(read_table_rows(tmp_path / "result")) == 5


@pytest.mark.parametrize("option", [["--quotas", "[1]"], ["--conf", "no value"]])
def test_cli_reports_invalid_option(capsys, option):
    with pytest.raises(SystemExit):
        main(["sample_classes", "tables", *option])
    assert f"{option[0]}: expected" in capsys.readouterr().err


def get_explain_output(spark, dataset, capsys, job_name) -> str:
    JOBS[job_name](spark, dataset.dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["list_files", "reconcile_arrivals", "pair_capacity", "unseen_class_accuracy"],
)
def test_reports_prune_binary_columns(spark, small, capsys, name):
    schemas = re.findall(
        "ReadSchema: .*", get_explain_output(spark, small, capsys, name)
    )
    assert schemas and not any("binary" in schema for schema in schemas)


def test_split_filter_is_pushed_down(spark, small, capsys):
    plan = get_explain_output(spark, small, capsys, "pair_accuracy")
    assert re.search(r"PushedFilters: .*EqualTo\(split,test\)", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, small, capsys):
    assert "row_number(), 20, Partial" in get_explain_output(
        spark, small, capsys, "worst_pairs"
    )


@pytest.mark.parametrize(
    "name", ["pair_distance", "score_pairs", "one_shot_recognition"]
)
def test_scoring_stays_in_the_jvm(spark, small, capsys, name):
    plan = get_explain_output(spark, small, capsys, name)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|lambda", plan)
