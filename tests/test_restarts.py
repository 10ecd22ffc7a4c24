"""Test that restarts and micro-batch boundaries do not affect results, and reruns overwrite cleanly."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.tables import (
    START_TIME,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    write_dataset,
)
from twinsight.plans import evaluation, pairs, streams
from twinsight.session import create_small_df
from twinsight.sources.batches import KeyedTable
from twinsight.streaming.files import (
    ArrivalReport,
    FileDeliveries,
    ImageIngest,
    FileRouter,
)
from twinsight.streaming.images import Embedder, PositivePairSampler
from twinsight.streaming.scores import HourlyMetrics, LatestScores, PairScorer

ALTERNATE_BATCHING = {"n_batches": 1}


def fail_once_before_commit(monkeypatch, job_class, fail_at: int) -> list[int]:
    """Inject a failure after a batch is written but before Spark commits it. Return processed batch IDs."""
    original_process = job_class.process
    processed_batches = []

    def failing_process(job, batch_df, batch_no):
        original_process(job, batch_df, batch_no)
        processed_batches.append(batch_no)
        if len(processed_batches) == fail_at + 1:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(job_class, "process", failing_process)
    return processed_batches


@pytest.mark.parametrize(
    ("job", "job_class", "unbroken_options"),
    [
        (streams.stream_route, FileRouter, ALTERNATE_BATCHING),
        (streams.stream_report, ArrivalReport, ALTERNATE_BATCHING),
        (streams.stream_normalize_route, ImageIngest, ALTERNATE_BATCHING),
        (streams.stream_positive_pairs, PositivePairSampler, ALTERNATE_BATCHING),
        (streams.stream_embed_images, Embedder, ALTERNATE_BATCHING),
        (streams.stream_score_pairs, PairScorer, ALTERNATE_BATCHING),
        (streams.stream_training_metrics, HourlyMetrics, ALTERNATE_BATCHING),
        (streams.stream_latest_scores, LatestScores, ALTERNATE_BATCHING),
    ],
)
def test_batch_replay_is_idempotent(
    spark, small, tmp_path, monkeypatch, job, job_class, unbroken_options
):
    baseline_dir = tmp_path / "unbroken"
    restarted_dir = tmp_path / "broken"
    expected = collect_rows(job(spark, small.dir, baseline_dir, **unbroken_options))
    processed_batches = fail_once_before_commit(monkeypatch, job_class, 1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        job(spark, small.dir, restarted_dir)
    assert_same_rows(job(spark, small.dir, restarted_dir), expected)
    assert processed_batches == [0, 1, 1, 2]
    assert read_files_recursively(restarted_dir / "classes") == read_files_recursively(
        baseline_dir / "classes"
    )


def test_files_are_delivered_exactly_once_across_restart(
    spark, small, tmp_path, monkeypatch
):
    fail_once_before_commit(monkeypatch, FileDeliveries, 1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        streams.stream_files(spark, small.dir, tmp_path, n_bucket=3)
    rows = collect_rows(streams.stream_files(spark, small.dir, tmp_path, n_bucket=3))
    assert sorted(row["path"] for row in rows) == sorted(
        row["path"] for row in small["raw_files"]
    )


@pytest.mark.parametrize("n_files", [1, 4])
def test_rerun_processes_new_arrivals(spark, tmp_path, n_files):
    columns = [
        "id AS arrival_id",
        "'a/7.png' AS path",
        "timestamp_seconds(id) AS announced_at",
    ]
    for start, expected_totals in ((0, (8, 8)), (4, (16, 12))):
        arrivals_df = spark.range(start, start + 8, 1, n_files).selectExpr(*columns)
        arrivals_df.write.parquet(f"{tmp_path}/file_arrivals.parquet", mode="append")
        (row,) = streams.stream_report(spark, str(tmp_path), tmp_path / "out").collect()
        assert (row["n_deliveries"], row["n_arrivals"]) == expected_totals
    assert (tmp_path / "out/replay").exists() == (n_files == 1)


def test_keyed_table_upserts_across_snapshots_and_ignores_partial_writes(
    spark, tmp_path
):
    schema, expected = "key int, moment int, value int", {}
    table = KeyedTable(
        str(tmp_path), "table", schema, ["key"], ["moment"], snapshot_every=2
    )
    for batch_no, event_time in enumerate([3, 1, 3, 5, 4]):
        previous_rows = sorted(expected.values())
        rows = [(0, event_time, batch_no), (batch_no + 1, 0, 0)]
        table.upsert(create_small_df(spark, rows, schema), batch_no)
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in rows}
        assert sorted(table.read(spark, before=batch_no).collect()) == previous_rows
    partial_batch_dir = tmp_path / "table/changes/batch_no=5/version=0"
    partial_batch_dir.mkdir(parents=True)
    (partial_batch_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert sorted(table.read(spark).collect()) == sorted(expected.values())


def test_overwriting_run_metrics_preserves_other_runs(spark, small, tmp_path):
    def record_metrics(name, run_epochs):
        score_rows = [
            (n, *key, 1, "test", 1, 2, 1, 0.2, 0.9, START_TIME)
            for n, key in enumerate(run_epochs)
        ]
        runs = [(run, run, *[None] * 5, START_TIME) for run in ("plain", "regularized")]
        data = write_dataset(
            tmp_path / name, small, pair_scores=score_rows, training_runs=runs
        )
        metrics_df = evaluation.training_metrics(spark, data.dir, tmp_path / "out")
        return sorted(
            metrics_df.filter("tag = 'loss'").select("run", "epoch", "value").collect()
        )

    record_metrics("first", [("plain", 1), ("plain", 2), ("regularized", 1)])
    assert record_metrics("second", [("plain", 3)]) == [
        ("plain", 3, pytest.approx(0.200671, abs=1e-6)),
        ("regularized", 1, pytest.approx(0.403186, abs=1e-6)),
    ]


def test_rerun_with_new_input_writes_both_splits(spark, small, tmp_path):
    tables = {
        name: [tuple(row.values()) for row in small[name]]
        for name in ("images", "image_pairs")
    }
    tables["image_pairs"] = tables["image_pairs"][::2]
    subset = write_dataset(tmp_path / "fewer", small, **tables)
    pairs.pair_store(spark, subset.dir, tmp_path / "out")
    rerun_df = pairs.pair_store(spark, small.dir, tmp_path / "out")
    assert_same_rows(rerun_df, collect_rows(pairs.pair_store(spark, small.dir)))
