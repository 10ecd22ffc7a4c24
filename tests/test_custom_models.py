"""Test that saved models with custom architectures work in every job that takes a model."""

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import assert_same_rows, collect_rows
from tests.test_training_jobs import get_grey_images, read_published_weights
from twinsight.kernels.architecture import Architecture, ConvLayerSpec
from twinsight.kernels.network import random_weights
from twinsight.plans import inference, streams, training
from twinsight.plans.models import publish_weights

POOLING_CONFIG = {"pooling": ((3, 3), (3, 2))}


@pytest.fixture(scope="module")
def model_dir(spark, small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("custom")
    training.train_custom_network(
        spark, small.dir, folder, preset="regularized", epochs=2
    )
    return folder


@pytest.fixture(scope="module")
def custom(model_dir) -> dict:
    return {"model_dir": str(model_dir), "run": "custom", "epoch": 2}


@pytest.fixture(scope="module")
def images(small) -> dict:
    return get_grey_images(small, 40, 40)


def test_validates_checkpoints_with_mixed_architectures(
    spark, small, model_dir, images, tmp_path
):
    standard_weights = slow.weights_from_rows(small["model_weights"], "plain-base", 4)
    architecture = Architecture(
        40, 40, 1, (ConvLayerSpec(6, 5, 3, 3), ConvLayerSpec(4, 4, 3, 2)), 48
    )
    publish_weights(standard_weights, str(tmp_path), "mixed", 1)
    publish_weights(
        read_published_weights(model_dir), str(tmp_path), "mixed", 2, architecture
    )
    expected_metrics = [
        slow.evaluate(standard_weights, slow.get_pair_samples(small, "test")),
        slow.evaluate(
            read_published_weights(model_dir),
            slow.get_pair_samples(small, "test", images),
            **POOLING_CONFIG
        ),
    ]
    result = inference.validate_checkpoints(spark, small.dir, str(tmp_path), ["mixed"])
    assert [row[2:] for row in sorted(result.collect())] == list(
        map(pytest.approx, expected_metrics)
    )


def test_full_batch_fine_tuning_saves_statistics(
    spark, small, custom, images, tmp_path
):
    result = training.fine_tune_full_batch(
        spark, small.dir, tmp_path, **custom, steps=2
    )
    initial_loss, _, final_loss = (row["loss"] for row in result.collect())
    train = slow.get_pair_samples(small, "train", images)
    assert (
        initial_loss
        > final_loss
        == pytest.approx(
            slow.evaluate(read_published_weights(tmp_path), train, **POOLING_CONFIG)[1]
        )
    )


@pytest.mark.parametrize("job", [inference.embed_images, streams.stream_embed_images])
def test_embeds_images_of_any_shape(spark, small, model_dir, custom, images, job):
    weights = read_published_weights(model_dir)
    expected = [
        {
            "image_id": image_id,
            "embedding": slow.encode(weights, image, **POOLING_CONFIG),
        }
        for image_id, image in images.items()
    ]
    assert_same_rows(
        job(spark, small.dir, **custom).select("image_id", "embedding"), expected
    )


def test_identifies_files_with_custom_model(spark, small, java, model_dir, custom):
    rows = collect_rows(inference.identify_files(spark, small.dir, **custom))
    weights = read_published_weights(model_dir)
    contents = {
        row["path"]: row["content"] for row in small["raw_files"] + small["tree_files"]
    }

    def embed_file(path):
        grey = slow.to_rgba(slow.resize(java.decode(contents[path]), 40, 40)) @ [
            299,
            587,
            114,
            0,
        ]
        return slow.encode(weights, (grey[..., None] + 500) // 1000, **POOLING_CONFIG)

    support_embeddings = {
        row["support_path"]: embed_file(row["support_path"]) for row in rows
    }
    for row in (row for row in rows if slow.is_png(contents[row["path"]])):
        scores = {
            p: slow.score(weights, embed_file(row["path"]), v)[1]
            for p, v in support_embeddings.items()
        }
        assert row["score_1"] == pytest.approx(scores[row["support_path"]])
        assert row["score_1"] == pytest.approx(max(scores.values()))
    assert rows


def test_rejects_incompatible_models(spark, small, tmp_path):
    two_channel_arch = Architecture(channels=2)
    weights = random_weights(np.random.default_rng(0), False, two_channel_arch)
    publish_weights(weights, str(tmp_path), "odd", 1, two_channel_arch)
    publish_weights(weights, str(tmp_path), "odd", 2, Architecture(channels=3))
    for epoch, error_message in [(1, "no image fits"), (2, "does not have shape")]:
        with pytest.raises(ValueError, match=error_message):
            training.reuse_custom_model(
                spark, small.dir, None, str(tmp_path), "odd", epoch
            )
