"""Test inference jobs against direct convolution and brute-force search."""

from operator import itemgetter

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import (
    image_to_array,
    assert_same_rows,
    fits,
    is_well_formed,
    collect_rows,
    read_table_rows,
)
from twinsight.plans import inference, streams
from twinsight.plans.models import publish_weights


def model(data, run="reg-base", epoch=4) -> dict:
    return slow.weights_from_rows(data["model_weights"], run, epoch)


def stacked(vectors: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(vectors)), np.array(list(vectors.values()))


def exact_neighbors(data) -> dict[int, list[tuple]]:
    candidates = stacked(slow.get_valid_embeddings(data, "train"))
    queries = slow.get_valid_embeddings(data, "test")
    return {
        image_id: slow.find_nearest_neighbors(vector, *candidates, 5)
        for image_id, vector in queries.items()
    }


def test_embed_images(spark, data, tmp_path):
    weights = model(data)
    images = slow.get_model_shaped_images(data)
    expected = [
        {"image_id": id_, "embedding": slow.encode(weights, images[id_])}
        for id_ in images
    ]
    assert_same_rows(inference.embed_images(spark, data.dir, tmp_path), expected)
    assert len(read_table_rows(tmp_path / "quarantine")) == len(data["images"]) - len(
        images
    )


def test_stream_embed_images(spark, data, tmp_path):
    weights = model(data, "plain-base")
    expected = [
        {name: row[name] for name in ("image_id", "split", "class_key")}
        | {"embedding": slow.encode(weights, slow.normalise_image(image_to_array(row)))}
        for row in data["images"]
        if is_well_formed(row)
    ]
    assert_same_rows(streams.stream_embed_images(spark, data.dir, tmp_path), expected)
    assert len(read_table_rows(tmp_path / "quarantine")) == len(data["images"]) - len(
        expected
    )


def test_verify_pairs(spark, data):
    weights, expected = model(data), []
    vectors = {
        id_: slow.encode(weights, image)
        for id_, image in slow.get_model_shaped_images(data).items()
    }
    for pair in data["image_pairs"]:
        row = {
            "pair_id": pair["pair_id"],
            "score_0": None,
            "score_1": None,
            "prediction": None,
        }
        left, right = pair["left_id"], pair["right_id"]
        if left in vectors and right in vectors:
            mismatch_score, match_score = slow.score(
                weights, vectors[left], vectors[right]
            )
            row.update(
                score_0=mismatch_score,
                score_1=match_score,
                prediction=int(match_score > mismatch_score),
            )
        expected.append(row)
    assert_same_rows(inference.verify_pairs(spark, data.dir), expected)


def test_validate_checkpoints(spark, data):
    columns = ["run", "epoch", "n_pairs", "loss", "accuracy"]
    samples = slow.get_pair_samples(data, "test")
    expected = [
        dict(
            zip(columns, (run, epoch, *slow.evaluate(model(data, run, epoch), samples)))
        )
        for run in ("reg-base", "plain-base")
        for epoch in (1, 2, 3, 4)
    ]
    assert_same_rows(inference.validate_checkpoints(spark, data.dir), expected)


def test_batch_norm_statistics(spark, data, tmp_path):
    weights, expected = model(data), []
    images = [
        image_to_array(row)
        for row in data["images"]
        if fits(row) and row["split"] == "train"
    ]
    feature_maps = [image.transpose(2, 0, 1) / 225 for image in images]
    for layer in (1, 2) if images else ():
        feature_maps = np.array(
            [slow.pooled(weights, layer, image) for image in feature_maps]
        )
        means = weights[f"bn{layer}_mean"] = feature_maps.mean(axis=(0, 2, 3))
        variances = weights[f"bn{layer}_var"] = feature_maps.var(axis=(0, 2, 3))
        expected += [
            dict(
                layer=layer,
                channel=channel,
                n_values=feature_maps[:, channel].size,
                mean=mean,
                variance=variance,
            )
            for channel, (mean, variance) in enumerate(zip(means, variances))
        ]
        feature_maps = slow.normalised(weights, layer, feature_maps)
    assert_same_rows(
        inference.batch_norm_statistics(spark, data.dir, tmp_path), expected
    )
    saved_weights = slow.weights_from_rows(
        read_table_rows(tmp_path / "model_weights.parquet")
    )
    assert saved_weights.keys() == weights.keys()
    assert all(np.allclose(saved_weights[name], weights[name]) for name in weights)


def test_nearest_images(spark, data):
    expected = [
        {
            "image_id": image_id,
            "neighbor_rank": rank,
            "neighbor_id": neighbor_id,
            "l1": l1,
        }
        for image_id, neighbors in exact_neighbors(data).items()
        for rank, (neighbor_id, l1) in enumerate(neighbors, 1)
    ]
    assert_same_rows(inference.nearest_images(spark, data.dir), expected)


def test_approx_nearest_images(spark, data):
    vectors, hits = slow.get_valid_embeddings(data), 0
    rows = collect_rows(inference.approx_nearest_images(spark, data.dir))
    rows.sort(key=itemgetter("l1", "neighbor_id"))
    rows_by_image_id = slow.group_rows(rows, itemgetter("image_id"))
    for image_id, true_neighbors in exact_neighbors(data).items():
        neighbor_rows = rows_by_image_id.pop(image_id, [])
        assert [row["neighbor_rank"] for row in neighbor_rows] == list(
            range(1, len(true_neighbors) + 1)
        )
        assert len({row["neighbor_id"] for row in neighbor_rows}) == len(true_neighbors)
        for row in neighbor_rows:
            diff = vectors[image_id] - vectors[row["neighbor_id"]]
            assert row["l1"] == pytest.approx(abs(diff).sum())
            hits += row["l1"] <= true_neighbors[-1][1] + 1e-9
    assert not rows_by_image_id
    assert hits >= 0.9 * len(rows)


def test_one_shot_classify(spark, data):
    class_by_id = {row["image_id"]: row["class_key"] for row in data["image_vectors"]}
    train_vectors = slow.get_valid_embeddings(data, "train")
    ids_by_class = slow.group_rows(
        [id_ for id_ in train_vectors if class_by_id[id_] is not None], class_by_id.get
    )
    support_set = stacked(
        {min(ids): train_vectors[min(ids)] for ids in ids_by_class.values()}
    )

    def is_correct(true_class, predicted_class):
        return None if true_class is None else true_class == predicted_class

    expected = [
        {
            "image_id": image_id,
            "support_id": support_id,
            "predicted_class": class_by_id[support_id],
            "l1": l1,
            "correct": is_correct(class_by_id[image_id], class_by_id[support_id]),
        }
        for image_id, vector in slow.get_valid_embeddings(data, "test").items()
        for support_id, l1 in slow.find_nearest_neighbors(vector, *support_set, 1)
    ]
    assert_same_rows(inference.one_shot_classify(spark, data.dir), expected)


def test_identify_files(spark, data, java, tmp_path):
    weights = model(data)
    tree_images = {
        row["path"]: java.decode(row["content"]) for row in data["tree_files"]
    }
    candidates = [
        path for path, image in tree_images.items() if np.shape(image) == (32, 32, 4)
    ]
    candidates = [
        p
        for p in candidates
        if p.startswith("train/") and p.count("/") == 2 and all(p.split("/"))
    ]
    support_paths = [
        min(group)
        for group in slow.group_rows(
            candidates, lambda path: path.split("/")[1]
        ).values()
    ]
    support_vectors = np.array(
        [slow.encode(weights, tree_images[path]) for path in support_paths]
    )
    contents = {row["path"]: row["content"] for row in data["raw_files"]}
    decodable_paths = [
        path for path, content in contents.items() if java.decode(content) is not None
    ]

    rows = collect_rows(inference.identify_files(spark, data.dir, tmp_path))
    assert sorted(row["path"] for row in rows) == sorted(
        decodable_paths if support_paths else []
    )
    for row in rows:
        content = contents[row["path"]]
        vector = slow.encode(weights, slow.normalise_image(java.decode(content)))
        scores = slow.score(weights, vector, support_vectors)[:, 1]
        best_score = pytest.approx(
            scores.max(), abs=1e-9 if slow.is_png(content) else 0.01
        )
        assert scores[support_paths.index(row["support_path"])] == best_score
        assert row["score_1"] == best_score
        assert row["predicted_class"] == row["support_path"].split("/")[1]
        assert row["n_classes"] == len(support_paths)
    assert len(read_table_rows(tmp_path / "quarantine")) == len(contents) - len(
        decodable_paths
    )


def test_match_groups(spark, data):
    head = model(data, "vector-head", 1)
    vectors = slow.get_valid_embeddings(data)
    id_pairs = map(itemgetter("left_id", "right_id"), data["image_pairs"])
    valid_pairs = [
        (left, right)
        for left, right in id_pairs
        if left in vectors and right in vectors
    ]
    edges = [
        (a, b)
        for a, b in valid_pairs
        if slow.score(head, vectors[a], vectors[b]).argmax() == 1
    ]
    assert_same_rows(
        inference.match_groups(spark, data.dir),
        slow.find_connected_components(vectors, edges),
    )


def test_approx_all_pairs_rates(spark, data):
    head, expected = model(data, "vector-head", 1), {}
    class_by_id = {row["image_id"]: row["class_key"] for row in data["image_vectors"]}
    for split in ("train", "test"):
        valid_vectors = slow.get_valid_embeddings(data, split)
        ids, vectors = stacked(
            {
                id_: valid_vectors[id_]
                for id_ in valid_vectors
                if class_by_id[id_] is not None
            }
        )
        classes = np.array([hash(class_by_id[id_]) for id_ in ids])
        confusion_counts = np.zeros(4, int)
        for i in range(len(ids)):
            matches = slow.score(head, vectors[i], vectors[:i]).argmax(axis=1)
            confusion_counts += np.bincount(
                2 * (classes[:i] == classes[i]) + matches, minlength=4
            )
        for label, (non_matches, matches) in enumerate(
            confusion_counts.reshape(2, 2).tolist()
        ):
            if total := non_matches + matches:
                expected[split, label] = (
                    total,
                    pytest.approx(matches / total, abs=0.01),
                )
    rows = inference.approx_all_pairs_rates(spark, data.dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_approx_distance_quantiles(spark, data):
    vectors = slow.get_valid_embeddings(data)
    rows = collect_rows(inference.approx_distance_quantiles(spark, data.dir))
    rows_by_group = slow.group_rows(
        sorted(rows, key=itemgetter("l1", "pct")), itemgetter("split", "label")
    )
    for split in ("train", "test"):
        samples_by_label = slow.group_rows(
            slow.get_pair_samples(data, split, vectors), itemgetter(2)
        )
        for label, samples in samples_by_label.items():
            distances = np.sort([abs(left - right).sum() for left, right, _ in samples])
            quantile_rows, rank_tolerance = (
                rows_by_group.pop((split, label)),
                0.005 * len(samples) + 1,
            )
            assert [row["pct"] for row in quantile_rows] == [1, 5, 25, 50, 75, 95, 99]
            for row in quantile_rows:
                n_below, n_at_or_below = distances.searchsorted(
                    [row["l1"] - 1e-9, row["l1"] + 1e-9]
                )
                assert row["n_pairs"] == len(samples) and n_below < n_at_or_below
                assert (
                    n_below + 1 - rank_tolerance
                    <= len(samples) * row["pct"] / 100
                    <= n_at_or_below + rank_tolerance
                )
    assert not rows_by_group


def test_validates_many_checkpoints(spark, small, tmp_path):
    checkpoints = [model(small, epoch=n) for n in (1, 2, 3)]
    test_samples = slow.get_pair_samples(small, "test")
    for epoch in range(200):
        publish_weights(checkpoints[epoch % 3], str(tmp_path), "long", epoch)
    expected_metrics = [slow.evaluate(weights, test_samples) for weights in checkpoints]
    rows = sorted(
        inference.validate_checkpoints(spark, small.dir, tmp_path, ["long"]).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx((n, *expected_metrics[n % 3])) for n in range(200)
    ]
