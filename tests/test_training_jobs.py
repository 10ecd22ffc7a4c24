"""Test that training improves the model and that saved weights reproduce the reported metrics."""

from collections import Counter
from itertools import product
from math import comb
from operator import itemgetter

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import (
    image_to_array,
    assert_same_rows,
    read_files_recursively,
    fits,
    is_well_formed,
    collect_rows,
    read_table_rows,
    write_dataset,
)
from twinsight.kernels.network import Network, flatten, unflatten
from twinsight.plans import evaluation, inference, streams, training

MIN_PAIRS_TO_LEARN = 1000
GET_TEST_METRICS = itemgetter("test_pairs", "test_loss", "test_accuracy")
GET_SCORES = itemgetter("score_0", "score_1")


def read_published_weights(model_dir) -> dict:
    return slow.weights_from_rows(read_table_rows(model_dir / "model_weights.parquet"))


def get_epoch_kwargs(data) -> dict:
    """Return kwargs that limit epochs if the dataset is too small to learn from, else no overrides."""
    return {"epochs": 3} if len(data["image_pairs"]) < MIN_PAIRS_TO_LEARN else {}


def expected_epochs(data) -> range:
    return range(1, get_epoch_kwargs(data).get("epochs", 64) + 1)


def as_sample(row: dict) -> tuple:
    pixel_arrays = (
        np.frombuffer(row[column], np.uint8)
        for column in ("left_pixels", "right_pixels")
    )
    return *(pixels.reshape(32, 32, 4) for pixels in pixel_arrays), row["label"]


def assert_epoch_results(rows, data, output_dir):
    train = slow.get_pair_samples(data, "train")
    test = slow.get_pair_samples(data, "test")
    assert [row["epoch"] for row in rows] == list(range(1, 65))
    assert {(row["train_pairs"], row["test_pairs"]) for row in rows} == {
        (len(train), len(test))
    }
    assert (
        rows[-1]["test_accuracy"]
        == slow.evaluate(read_published_weights(output_dir), test)[2]
    )
    curves = slow.group_rows(
        read_table_rows(output_dir / "metrics"), itemgetter("split", "tag")
    )
    for split, tag in (("train", "loss"), ("test", "accuracy")):
        recorded = sorted(
            map(itemgetter("epoch", "value"), curves.get((split, tag), []))
        )
        reported = map(itemgetter("epoch", f"{split}_{tag}"), rows)
        assert recorded == [
            (epoch, value) for epoch, value in reported if value is not None
        ]
    images = slow.get_model_shaped_images(data)
    invalid_ids = {
        pair["pair_id"]
        for pair in data["image_pairs"]
        if not slow.is_valid_pair(pair, images)
    }
    assert {
        row["pair_id"] for row in read_table_rows(output_dir / "rejected_pairs")
    } == invalid_ids


def test_train_plain(spark, data, tmp_path):
    rows = collect_rows(training.train_plain(spark, data.dir, tmp_path))
    assert_epoch_results(rows, data, tmp_path)
    if rows[0]["train_pairs"] >= MIN_PAIRS_TO_LEARN:
        assert 0 <= rows[-1]["train_loss"] < rows[0]["train_loss"]
        assert rows[-1]["test_accuracy"] >= 0.72


def test_train_regularized(spark, data, tmp_path):
    rows = collect_rows(training.train_regularized(spark, data.dir, tmp_path))
    assert_epoch_results(rows, data, tmp_path)
    assert all(0.313 < row["train_loss"] < 1.314 for row in rows if row["train_pairs"])
    if rows[0]["train_pairs"] >= MIN_PAIRS_TO_LEARN:
        assert rows[-1]["train_loss"] < min(0.68, rows[0]["train_loss"])


def test_train_from_pair_sets(spark, data, tmp_path):
    def is_valid_record(row):
        has_valid_images = all(
            fits(row | {"pixels": row[f"{side}_pixels"]}) for side in ("left", "right")
        )
        return (
            row["split"] in ("train", "test")
            and row["label"] in (0, 1)
            and has_valid_images
        )

    valid_by_split = slow.group_rows(
        filter(is_valid_record, data["pair_sets"]), itemgetter("split")
    )
    n_train = len(valid_by_split.get("train", []))
    test = list(map(as_sample, valid_by_split.get("test", [])))
    result = collect_rows(
        training.train_from_pair_sets(
            spark, data.dir, tmp_path, **get_epoch_kwargs(data)
        )
    )
    runs = slow.group_rows(result, itemgetter("preset"))
    assert set(runs) == ({"plain", "regularized"} if n_train else set())
    for preset, rows in runs.items():
        pair_counts = list(map(itemgetter("epoch", "train_pairs", "test_pairs"), rows))
        assert pair_counts == [
            (epoch, n_train, len(test)) for epoch in expected_epochs(data)
        ]
        weights = slow.weights_from_rows(
            read_table_rows(tmp_path / "model_weights.parquet"), preset
        )
        assert rows[-1]["test_accuracy"] == slow.evaluate(weights, test)[2]
        if n_train >= MIN_PAIRS_TO_LEARN:
            assert rows[-1]["train_loss"] < min(0.68, rows[0]["train_loss"])
    if n_train >= MIN_PAIRS_TO_LEARN / 2:
        assert runs["plain"][-1]["test_accuracy"] >= 0.7
    rejected_ids = sorted(
        row["pair_id"] for row in read_table_rows(tmp_path / "rejected_pairs")
    )
    assert rejected_ids == sorted(
        row["record_id"] for row in data["pair_sets"] if not is_valid_record(row)
    )


def get_grey_images(data, height, width) -> dict:
    def to_greyscale(image):
        luma = (slow.to_rgba(image)[..., :3] @ [299, 587, 114] + 500) // 1000
        return luma[..., None].astype(np.uint8)

    valid_rows = filter(is_well_formed, data["images"])
    return {
        row["image_id"]: to_greyscale(slow.resize(image_to_array(row), height, width))
        for row in valid_rows
    }


def test_train_custom_network(spark, data):
    train, test = (
        slow.get_pair_samples(data, s, get_grey_images(data, 40, 40))
        for s in ("train", "test")
    )
    rows = collect_rows(
        training.train_custom_network(spark, data.dir, **get_epoch_kwargs(data))
    )
    assert bool(rows) == bool(train)
    if train:
        weights = {row["name"]: np.reshape(row["data"], row["shape"]) for row in rows}
        shapes = [
            weights[f"{layer}_w"].shape for layer in ("conv1", "conv2", "dense", "head")
        ]
        assert (len(rows), shapes) == (
            8,
            [(6, 1, 5, 5), (4, 6, 4, 4), (48, 64), (2, 48)],
        )
        expected = slow.evaluate(weights, test, pooling=((3, 3), (3, 2)))
        assert rows[0]["train_pairs"] == len(train)
        assert GET_TEST_METRICS(rows[0]) == pytest.approx(expected)
    if len(train) >= MIN_PAIRS_TO_LEARN:
        assert rows[0]["test_accuracy"] >= 0.72


def test_custom_network_infers_input_shape_and_verifies_pairs(spark, small, tmp_path):
    images = get_grey_images(small, 20, 26)
    pairs = [tuple(p.values()) for p in small["image_pairs"]]
    rows = [
        (image_id, None, None, *image.shape, image.tobytes())
        for image_id, image in images.items()
    ]
    data = write_dataset(tmp_path / "data", small, images=rows, image_pairs=pairs)
    architecture = {
        "size": [],
        "kernels": [3, 3],
        "pools": [2, 2],
        "strides": [2, 2],
        "encoding": 10,
    }
    options = {"preset": "regularized", "epochs": 2, **architecture}
    training.train_custom_network(spark, data.dir, tmp_path, **options)

    scored_df = inference.verify_pairs(
        spark, data.dir, model_dir=tmp_path, run="custom", epoch=2
    )
    scores = {row[0]: row[1:3] for row in scored_df.collect()}
    weights = read_published_weights(tmp_path)
    for pair in (
        pair for pair in data["image_pairs"] if slow.is_valid_pair(pair, images)
    ):
        embeddings = (
            slow.encode(weights, images[pair[side]]) for side in ("left_id", "right_id")
        )
        assert scores[pair["pair_id"]] == pytest.approx(
            slow.score(weights, *embeddings)
        )
    with pytest.raises(ValueError, match="do not fit"):
        training.train_custom_network(spark, data.dir, size=[12, 12])


def test_train_with_score_log(spark, data, tmp_path):
    images = slow.get_model_shaped_images(data)
    pairs = [p for p in data["image_pairs"] if p["split"] in ("train", "test")]
    pairs = {
        pair["pair_id"]: pair for pair in pairs if slow.is_valid_pair(pair, images)
    }
    rows = collect_rows(
        training.train_with_score_log(
            spark, data.dir, tmp_path, **get_epoch_kwargs(data)
        )
    )
    epochs = expected_epochs(data)
    assert sorted(map(itemgetter("epoch", "pair_id"), rows)) == sorted(
        product(epochs, pairs)
    )
    assert len({row["score_id"] for row in rows}) == len(rows)
    assert all(row.items() >= pairs[row["pair_id"]].items() for row in rows)
    if not rows:
        return

    epoch_rows = slow.group_rows(rows, itemgetter("split", "epoch"))
    weights = read_published_weights(tmp_path)
    n_steps = 0
    for epoch in epochs:
        batch_sizes = Counter(row["step"] for row in epoch_rows["train", epoch])
        assert sorted(batch_sizes) == list(
            range(n_steps + 1, n_steps + len(batch_sizes) + 1)
        )
        n_steps += len(batch_sizes)
        assert max(batch_sizes.values()) <= 32 and {
            r["step"] for r in epoch_rows["test", epoch]
        } == {n_steps}
    for row in epoch_rows["test", epochs[-1]]:
        embeddings = (
            slow.encode(weights, images[row[side]]) for side in ("left_id", "right_id")
        )
        assert GET_SCORES(row) == pytest.approx(
            slow.score(weights, *embeddings), abs=1e-9
        )
    if len(epoch_rows["train", 1]) >= MIN_PAIRS_TO_LEARN:
        loss_df = (
            evaluation.pair_loss(spark, tmp_path)
            .filter("split = 'train'")
            .orderBy("epoch")
        )
        first_loss, *_, last_loss = (row["sparse_loss"] for row in loss_df.collect())
        accuracy = {
            r["epoch"]: r["accuracy"]
            for r in read_table_rows(tmp_path / "pair_accuracy")
        }
        assert last_loss < first_loss and accuracy[64] >= 0.72


def test_score_logs_feed_reports_and_are_overwritten_per_run(spark, small, tmp_path):
    for run, preset, epochs in [
        ("a", "plain", 3),
        ("b", "regularized", 1),
        ("a", "plain", 2),
    ]:
        training.train_with_score_log(
            spark, small.dir, tmp_path, run, preset, epochs, exchanges=2
        )
    accuracy = collect_rows(evaluation.pair_accuracy(spark, tmp_path))
    assert sorted(map(itemgetter("run", "epoch"), accuracy)) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
    ]
    steps = collect_rows(evaluation.step_loss_curve(spark, tmp_path))
    assert sum(row["n_pairs"] for row in steps) == 3 * len(
        slow.get_pair_samples(small, "train")
    )
    assert_same_rows(read_table_rows(tmp_path / "step_loss_curve"), steps)
    score_ids = [row["score_id"] for row in read_table_rows(tmp_path / "pair_scores")]
    assert len(score_ids) == len(set(score_ids))


def test_resume_training(spark, data, tmp_path):
    train = slow.get_pair_samples(data, "train")
    test = slow.get_pair_samples(data, "test")
    rows = collect_rows(training.resume_training(spark, data.dir, tmp_path))
    initial_weights = slow.weights_from_rows(data["model_weights"], "plain-base", 4)
    expected_pairs_seen = [(epoch, (epoch - 4) * len(train)) for epoch in range(4, 9)]
    assert list(map(itemgetter("epoch", "pairs_seen"), rows)) == expected_pairs_seen
    assert GET_TEST_METRICS(rows[0]) == pytest.approx(
        slow.evaluate(initial_weights, test)
    )
    assert GET_TEST_METRICS(rows[-1]) == pytest.approx(
        slow.evaluate(read_published_weights(tmp_path), test)
    )
    assert_same_rows(training.resume_training(spark, data.dir, stops=[8]), rows)
    if len(train) >= MIN_PAIRS_TO_LEARN:
        assert rows[-1]["test_accuracy"] >= rows[0]["test_accuracy"] - 0.1


def test_sweep_settings(spark, data, tmp_path):
    rows = collect_rows(training.sweep_settings(spark, data.dir, tmp_path))
    get_hyperparams = itemgetter("learning_rate", "dropout_rate")
    assert sorted(map(get_hyperparams, rows)) == [
        (0.001, 0),
        (0.001, 0.75),
        (0.01, 0),
        (0.01, 0.75),
    ]
    (best,) = [row for row in rows if row["is_best"]]
    assert best == min(
        rows, key=lambda row: (-(row["test_accuracy"] or 0), get_hyperparams(row))
    )
    test = slow.get_pair_samples(data, "test")
    assert GET_TEST_METRICS(best) == pytest.approx(
        slow.evaluate(read_published_weights(tmp_path), test)
    )
    if best["train_pairs"] >= MIN_PAIRS_TO_LEARN:
        assert best["test_accuracy"] >= 0.7
        assert len({row["run"] for row in read_table_rows(tmp_path / "metrics")}) == 4

    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "progress").iterdir()
    }
    assert_same_rows(training.sweep_settings(spark, data.dir, tmp_path), rows)
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_stream_fine_tune(spark, data, tmp_path):
    train = slow.get_pair_samples(data, "train")
    test = slow.get_pair_samples(data, "test")
    before, after = collect_rows(streams.stream_fine_tune(spark, data.dir, tmp_path))
    weight_rows = read_table_rows(tmp_path / "epoch_weights")
    final_weights = slow.weights_from_rows(
        weight_rows, epoch=max(row["epoch"] for row in weight_rows)
    )
    initial_weights = slow.weights_from_rows(data["model_weights"], "plain-base", 1)
    assert (before["stage"], before["pairs_learned"]) == ("before", 0)
    assert (after["stage"], after["pairs_learned"]) == ("after", len(train))
    assert GET_TEST_METRICS(before) == pytest.approx(
        slow.evaluate(initial_weights, test)
    )
    assert GET_TEST_METRICS(after) == pytest.approx(slow.evaluate(final_weights, test))
    if len(train) >= MIN_PAIRS_TO_LEARN:
        assert after["test_loss"] < before["test_loss"]


def test_fine_tune_full_batch(spark, data, tmp_path):
    samples = slow.get_pair_samples(data, "train")
    losses = []
    initial_weights = slow.weights_from_rows(data["model_weights"], "plain-base", 1)

    def compute_gradient(flat_weights):
        network = Network(unflatten(flat_weights, initial_weights))
        total = 0
        for offset in range(0, len(samples), 25):
            left, right, labels = map(np.array, zip(*samples[offset : offset + 25]))
            inputs = left.reshape(-1, 4096), right.reshape(-1, 4096)
            loss, gradients, *_ = network.gradients(*inputs, labels)
            total += np.append(loss, flatten(gradients, initial_weights)) / len(samples)
        losses.append(total[0])
        return total[1:]

    result_df = training.fine_tune_full_batch(spark, data.dir, tmp_path)
    if samples:
        slow.run_adam(
            compute_gradient, flatten(initial_weights, initial_weights), 6, 0.001
        )
        assert slow.evaluate(read_published_weights(tmp_path), samples)[
            1
        ] == pytest.approx(losses[5])
    expected = [
        dict(step=n, n_pairs=len(samples), loss=loss) for n, loss in enumerate(losses)
    ]
    assert_same_rows(result_df, expected)


def test_fit_head(spark, data, tmp_path):
    samples = slow.get_pair_samples(data, "train", slow.get_valid_embeddings(data))
    inputs = np.array([[*abs(left - right), 1] for left, right, _ in samples])
    targets = np.eye(2)[[label for _, _, label in samples]]

    def compute_gradient(head):
        scores = slow.sigmoid(inputs @ head.T)
        probs = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        weight_decay = 1e-6 * head * (np.arange(65) < 64)
        return ((probs - targets) * scores * (1 - scores)).T @ inputs / len(
            samples
        ) + weight_decay

    head = slow.run_adam(
        compute_gradient, np.zeros((2, 65)), 64 if samples else 0, 0.05
    )[-1]
    expected = [
        dict(output_no=k, input_no=n, weight=w) for (k, n), w in np.ndenumerate(head)
    ]
    assert_same_rows(training.fit_head(spark, data.dir, tmp_path), expected)
    assert np.allclose(read_published_weights(tmp_path)["head_w"], head[:, :64])


def test_files_to_model(spark, data, small, java, tmp_path):
    decodable_paths = [
        row["path"]
        for row in data["raw_files"]
        if java.decode(row["content"]) is not None
    ]
    routed_paths = {
        slow.routed_path(path)
        for path in map(slow.png_path, decodable_paths)
        if slow.class_of(path)
    }
    rows = collect_rows(training.files_to_model(spark, data.dir, tmp_path))
    expected = []
    for split, paths in slow.group_rows(
        routed_paths, lambda path: path.split("/")[0]
    ).items():
        n_classes = len({path.split("/")[1] for path in paths})
        samples = list(
            map(as_sample, read_table_rows(tmp_path / f"pair/pair_sets/split={split}"))
        )
        _, loss, accuracy = slow.evaluate(read_published_weights(tmp_path), samples)
        expected.append(
            {
                "split": split,
                "n_images": len(paths),
                "n_classes": n_classes,
                "positives": sum(label for _, _, label in samples),
                "negatives": min(700 if split == "train" else 223, comb(n_classes, 2)),
                "loss": loss,
                "accuracy": accuracy,
            }
        )
    assert_same_rows(rows, expected, tolerance=1e-6)
    assert len(read_files_recursively(tmp_path / "route/classes")) == len(routed_paths)

    stage_dirs = [
        tmp_path / stage for stage in ("convert", "route", "pair", "progress")
    ]
    mtimes = {
        path: path.stat().st_mtime_ns
        for stage_dir in stage_dirs
        for path in stage_dir.rglob("*")
    }
    assert_same_rows(training.files_to_model(spark, data.dir, tmp_path), rows)
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
    with pytest.raises(ValueError, match="began as"):
        training.files_to_model(spark, small.dir, tmp_path)
