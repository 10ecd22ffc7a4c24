"""Test PNG and JPEG decoding on synthetic images, including deliberately corrupted files."""

import struct
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force as slow
from tests.tables import (
    START_TIME,
    read_files_recursively,
    make_png,
    read_table_rows,
    write_dataset,
)
from twinsight.functions.images import DECODER_CONF_KEY, _make_file_udf, decode, verdict
from twinsight.kernels import decoding, jpeg, pixels, png
from twinsight.plans import files, streams
from twinsight.session import create_small_df

SIZES = st.integers(1, 40)
IMAGES = arrays(np.uint8, st.tuples(SIZES, SIZES, st.sampled_from([1, 3, 4])))


def make_synthetic_photo(height: int, width: int, channels: int) -> np.ndarray:
    """Generate a photo-like image with smooth colour gradients and luminance noise."""
    y, x, channel = np.indices((height, width, channels))
    noise = np.random.default_rng(0).normal(0, 12, (height, width, 1))
    return (
        (128 + 70 * np.sin(y / 17 + x / 23 + channel) + noise)
        .clip(0, 255)
        .astype(np.uint8)
    )


@settings(deadline=None)
@given(IMAGES, st.lists(st.integers(0, 4), min_size=1, max_size=6))
def test_png_decode_reverses_filters(image, filters):
    assert np.array_equal(png.decode(make_png(image, filters)), image)


@settings(deadline=None)
@given(IMAGES)
def test_png_round_trip(image):
    assert np.array_equal(
        png.decode(png.encode(pixels.to_rgba(image))), slow.to_rgba(image)
    )


def test_greyscale_png_preserves_alpha():
    assert png.decode(make_png(np.uint8([[[100, 40]]]))).tolist() == [
        [[100, 100, 100, 40]]
    ]


@pytest.mark.parametrize("shape", [(1, 1, 3), (3, 2, 1), (21, 13, 4)])
def test_interlaced_png(java, shape):
    content = java.recode(
        make_png(make_synthetic_photo(*shape)), "png", progressive=True
    )
    assert content[28] == 1
    assert np.array_equal(png.decode(content), make_synthetic_photo(*shape))


@pytest.mark.parametrize(
    ("kind", "depth"), [("TYPE_BYTE_BINARY", 1), ("TYPE_USHORT_GRAY", 16)]
)
def test_png_with_other_bit_depths(java, kind, depth):
    image = np.uint8(make_synthetic_photo(9, 11, 1) > 160) * 255
    content = java.recode(make_png(image), "png", progressive=False, kind=kind)
    assert content[24] == depth
    assert np.array_equal(png.decode(content), image)


@pytest.mark.parametrize(
    "shape", [(1, 1, 3), (8, 8, 1), (37, 50, 1), (33, 17, 3), (64, 90, 3)]
)
def test_jpeg_matches_jvm_decoder(java, shape):
    source = make_png(make_synthetic_photo(*shape))
    baseline, progressive = (
        java.recode(source, "jpeg", mode) for mode in (False, True)
    )
    errors = np.abs(jpeg.decode(baseline).astype(int) - java.decode(baseline))
    assert errors.shape == shape
    assert errors.max() <= 1 if shape[2] == 1 else errors.mean() < 1.5
    assert b"\xff\xc2" in progressive
    assert np.array_equal(jpeg.decode(progressive), jpeg.decode(baseline))


def test_jpeg_restart_markers(java):
    block = java.recode(
        make_png(make_synthetic_photo(8, 8, 1)), "jpeg", progressive=False
    )
    sof_offset = block.index(b"\xff\xc0")
    sos_offset = block.index(b"\xff\xda")
    double_width_header = (
        block[: sof_offset + 7] + b"\x00\x10" + block[sof_offset + 9 : sos_offset]
    )
    dri_segment = b"\xff\xdd\x00\x04\x00\x01"
    content = (
        double_width_header
        + dri_segment
        + block[sos_offset:-2]
        + b"\xff\xd0"
        + block[sos_offset + 10 :]
    )
    assert np.array_equal(jpeg.decode(content), np.hstack([jpeg.decode(block)] * 2))


def test_pillow_is_opt_in_and_falls_back_to_builtin_decoder(monkeypatch):
    image = make_synthetic_photo(4, 5, 3)
    open_calls = []

    def fake_open(file):
        open_calls.append(file.read())
        if len(open_calls) == 1:
            return SimpleNamespace(mode="RGB", height=4, width=5, tobytes=image.tobytes)
        raise OSError("refused on purpose")

    fake_pillow = SimpleNamespace(open=fake_open, DecompressionBombError=MemoryError)
    monkeypatch.setattr(decoding, "import_module", lambda _: fake_pillow)
    contents = [make_png(image), make_png(image), make_png(image)[:-12]]
    (_, pillow_image), (_, fallback_image), truncated_result = decoding.decode_images(
        contents, "pillow"
    )
    assert np.array_equal(pillow_image, image) and np.array_equal(fallback_image, image)
    assert truncated_result == (decoding.Verdict(fault="undecodable"), None)
    list(decoding.decode_images(contents))
    assert len(open_calls) == 2


def test_rejects_invalid_decoder_config(spark, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "getConf", lambda: {DECODER_CONF_KEY: "fastest"}
    )
    with pytest.raises(ValueError):
        decode("content")


@settings(deadline=None, max_examples=30)
@given(st.lists(IMAGES, max_size=8))
def test_decodes_batch_of_mixed_size_images(images):
    decoded = decoding.decode_images(map(make_png, images))
    assert [image.tolist() for _, image in decoded] == [
        image.tolist() for image in images
    ]


def test_oversized_image_is_routed_but_not_decoded(spark, small, tmp_path):
    # Synthetic file whose header declares 30,000 x 30,000 pixels.
    header = b"IHDR" + struct.pack(">IIBBBBB", 30_000, 30_000, 8, 0, 0, 0, 0)
    content = make_png(make_synthetic_photo(1, 1, 1))
    content = (
        content[:12] + header + struct.pack(">I", zlib.crc32(header)) + content[33:]
    )
    rows = [("1.png", START_TIME, 1, content), ("2.png", START_TIME, 1, content[:-5])]
    arrivals = [(1, "1.png", START_TIME), (2, "2.png", START_TIME)]
    data = write_dataset(
        tmp_path / "data", small, raw_files=rows, file_arrivals=arrivals
    )
    files.read_images(spark, data.dir, tmp_path)
    reasons = {
        row["path"]: row["reason"] for row in read_table_rows(tmp_path / "quarantine")
    }
    assert reasons == {"1.png": "too_large", "2.png": "undecodable"}
    for route in (files.write_class_tree, streams.stream_route):
        route(spark, data.dir, tmp_path / route.__name__)
        assert read_files_recursively(tmp_path / route.__name__ / "classes") == {
            "train/1/1.png": content
        }


@pytest.mark.parametrize("channels", [1, 3])
def test_pillow_matches_builtin_decoder(java, channels):
    pytest.importorskip("PIL")
    source = make_png(make_synthetic_photo(40, 50, channels))
    jpeg_bytes = java.recode(source, "jpeg", progressive=False)
    (_, lossless), (_, lossy) = decoding.decode_images([source, jpeg_bytes], "pillow")
    assert np.array_equal(lossless, png.decode(source))
    assert np.abs(lossy.astype(int) - jpeg.decode(jpeg_bytes)).mean() < 1.5


def test_corrupt_files_do_not_fail_job(spark, java):
    rng = np.random.default_rng(0)
    source = make_png(make_synthetic_photo(12, 20, 3))
    intact_files = [
        source,
        java.recode(source, "jpeg", False),
        java.recode(source, "jpeg", True),
    ]
    rows = [("whole", content) for content in intact_files]
    for content in intact_files:
        rows += [("cut", content[:length]) for length in range(len(content))]
        for offset in list(range(len(content))) * 3:
            rows.append(
                ("garbled", content[:offset] + rng.bytes(1) + content[offset + 1 :])
            )
    df = create_small_df(spark, rows, "kind string, content binary")
    results = df.select("kind", decode("content"), verdict("content")).collect()
    accepted = [
        kind for kind, image, _ in results if image["pixels"] and kind != "garbled"
    ]
    assert accepted == ["whole"] * 3
    assert all(image[: len(status)] == tuple(status) for _, image, status in results)


def test_jvm_prefilter_keeps_invalid_files_out_of_udf(spark, java):
    def flag_received(contents):
        return [(content is not None,) for content in contents]

    # Synthetic files: intact, padded, missing the signature or end marker, and with invalid headers.
    source = make_png(make_synthetic_photo(4, 5, 3))
    jpeg_bytes = java.recode(source, "jpeg", False)
    valid_files = [source, jpeg_bytes, source + b"padding", jpeg_bytes + b"padding"]
    invalid_files = [
        None,
        b"",
        b"text",
        source[1:],
        jpeg_bytes[1:],
        source[:-12],
        jpeg_bytes[:-2],
    ]
    for offset, value in {19: 0, 23: 0, 24: 3, 25: 5, 28: 2}.items():
        invalid_files.append(source[:offset] + bytes([value]) + source[offset + 1 :])
    df = create_small_df(
        spark, enumerate(valid_files + invalid_files), "id int, content binary"
    )
    sent_col = _make_file_udf(flag_received, "sent: boolean")("content")["sent"]
    rows = sorted(df.select("id", sent_col, decode("content")["fault"]).collect())
    expected = [(True, None)] * len(valid_files) + [(False, "undecodable")] * len(
        invalid_files
    )
    assert [row[1:] for row in rows] == expected


def test_validation_does_not_reconstruct_pixels(java, monkeypatch):
    source = make_png(make_synthetic_photo(12, 20, 3))
    for codec, content in ((png, source), (jpeg, java.recode(source, "jpeg", False))):
        monkeypatch.delattr(codec, "rebuild")
        assert decoding.validate_image(content)[1:] == (12, 20, 3, None)


@settings(deadline=None)
@given(IMAGES, SIZES, SIZES)
def test_resize_matches_reference(image, height, width):
    assert np.array_equal(
        pixels.resize(image, height, width), slow.resize(image, height, width)
    )


def test_pixel_operations_match_known_values():
    def make_pixel_row(*values):
        return np.uint8(values).reshape(1, -1, 1)

    assert pixels.resize(make_pixel_row(0, 100), 1, 4).ravel().tolist() == [
        0,
        25,
        75,
        100,
    ]
    assert pixels.resize(make_pixel_row(0, 70, 140, 210), 1, 2).ravel().tolist() == [
        50,
        160,
    ]
    primaries = np.uint8([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]])
    assert pixels.to_grey(primaries).ravel().tolist() == [76, 150, 29, 255]
    tensor = pixels.to_tensor(np.uint8([[[0, 45, 90], [135, 225, 255]]]), 225)
    assert tensor == pytest.approx([0, 0.6, 0.2, 1.0, 0.4, 255 / 225])
