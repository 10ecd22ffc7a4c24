"""Test image transformation jobs against reference implementations."""

import numpy as np

from tests import brute_force as slow
from tests.tables import (
    image_to_array,
    assert_same_rows,
    is_well_formed,
    read_table_rows,
)
from twinsight.plans import images


def get_well_formed_images(data) -> dict[int, np.ndarray]:
    return {
        row["image_id"]: image_to_array(row)
        for row in data["images"]
        if is_well_formed(row)
    }


def expected_transformed_rows(data, transform) -> list[dict]:
    columns = ["image_id", "height", "width", "channels", "pixels"]
    transformed = {
        image_id: transform(image)
        for image_id, image in get_well_formed_images(data).items()
    }
    return [
        dict(zip(columns, (id_, *image.shape, image.tobytes())))
        for id_, image in transformed.items()
    ]


def test_resize_images(spark, data, tmp_path):
    expected = expected_transformed_rows(data, lambda image: slow.resize(image, 32, 32))
    assert_same_rows(images.resize_images(spark, data.dir, tmp_path), expected)
    assert len(read_table_rows(tmp_path / "quarantine")) == len(data["images"]) - len(
        expected
    )


def test_resize_to_custom_size(spark, small):
    expected = expected_transformed_rows(small, lambda image: slow.resize(image, 5, 41))
    assert_same_rows(
        images.resize_images(spark, small.dir, height=5, width=41), expected
    )


def test_to_grayscale(spark, data):
    def compute_luma(image):
        red, green, blue, _ = np.dsplit(slow.to_rgba(image).astype(int), 4)
        return ((299 * red + 587 * green + 114 * blue + 500) // 1000).astype(np.uint8)

    assert_same_rows(
        images.to_grayscale(spark, data.dir),
        expected_transformed_rows(data, compute_luma),
    )


def test_to_tensor(spark, data):
    expected = get_well_formed_images(data)
    result = images.to_tensor(spark, data.dir).toArrow()
    assert sorted(result["image_id"].to_pylist()) == sorted(expected)
    for image_id, shape, tensor in zip(*result.columns):
        channels_first = expected[image_id.as_py()].transpose(2, 0, 1)
        assert shape.as_py() == list(channels_first.shape)
        assert np.allclose(
            tensor.values, channels_first.ravel() / 225, rtol=1e-7, atol=0
        )
