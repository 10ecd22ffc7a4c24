"""Tests that chunked, batched token counts match the tokenizer libraries' counts on whole texts."""

import base64
import os
import tracemalloc
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import corpora
from twinsight.llm import queries, token_counts
from twinsight.llm.kernels.encoders import TokenizerFile, encoder_of
from twinsight.llm.token_counts import (
    SPLIT_PATTERN,
    count_tokens,
    read_tokenizer,
    compute_token_counts,
)

TOKENIZER_FILENAMES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
]

# Synthetic fragments that tokenizers handle differently: whitespace variants, punctuation, accents and special tokens.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\u2003",
        "\u3000",
        "▁",
        "\u200b",
        "\0",
        "\x85",
    ),
    *(
        "the",
        "The",
        "a",
        "'s",
        "'ll",
        "'",
        "12",
        ".",
        ",",
        "-",
        "à",
        "e\u0301",
        "Σ",
        "日本",
        "😀",
    ),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "</w>"),
]


@cache
def file_of(name: str) -> TokenizerFile:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return TokenizerFile(path.suffix, path.read_bytes(), SPLIT_PATTERN)


@cache
def whole_count(name: str):
    suffix, content, pattern = file_of(name)
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    if suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.mark.parametrize("name", TOKENIZER_FILENAMES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    ),
    st.sampled_from([1, 2, 5, 1000]),
    st.sampled_from([1, 3, 20]),
)
def test_chunking_and_batching_preserve_counts(name, texts, segment_chars, chunk_bytes):
    text_array = pa.array(texts, "string")
    encoder = encoder_of(file_of(name))
    for chunk_size in (chunk_bytes, token_counts.CHUNK_BYTES):
        actual = compute_token_counts(
            text_array, encoder, 16, segment_chars, chunk_size
        )
        assert actual.tolist() == list(map(whole_count(name), texts))


def test_peak_memory_stays_below_size_of_long_text():
    text = corpora.generate_text(0, 300_000)
    encoder = encoder_of(file_of(TOKENIZER_FILENAMES[0]))
    texts = pa.array([text])
    tracemalloc.start()
    actual = compute_token_counts(texts, encoder, 8000, 500, stretch_bytes=32 << 10)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual.tolist() == [whole_count(TOKENIZER_FILENAMES[0])(text)]
        and peak_bytes < len(text) / 2
    )


@pytest.mark.parametrize("name", TOKENIZER_FILENAMES)
def test_texts_without_spaces_are_encoded_in_bounded_batches(name, monkeypatch):
    rng = Random(0)
    encoder = encoder_of(file_of(name))
    batch_sizes = []
    texts = [
        base64.b64encode(rng.randbytes(90_000)).decode(),
        "日本語の文。" * 9000,
        "short",
    ]
    original_encode = encoder.encode

    def encode_spy(batch):
        batch_sizes.append(sum(len(segment.encode()) for segment in batch))
        return original_encode(batch)

    monkeypatch.setattr(encoder, "encode", encode_spy)
    actual = compute_token_counts(
        pa.array(texts), encoder, batch_bytes=8000, segment_chars=500
    )
    assert actual.tolist() == list(map(whole_count(name), texts))
    assert 7000 < max(batch_sizes) < 16_000


def test_multi_word_tokens_are_not_split():
    tokens = [bytes([byte]) for byte in range(256)] + [b"of", b"of ", b"of a"]
    content = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for rank, t in enumerate(tokens)
    )
    encoder = encoder_of(TokenizerFile(".tiktoken", content, r"[\s\S]+"))
    assert compute_token_counts(
        pa.array(["of a of a", "x of b"]), encoder, 100, 2
    ).tolist() == [3, 4]


@pytest.mark.parametrize("name", TOKENIZER_FILENAMES)
def test_handles_edge_case_rows(spark, name):
    rows = corpora.add_edge_case_rows(
        [(1, "a <s> b <|endoftext|>", "a"), (2, "x" * 40_000, "a")]
    )
    docs_df = corpora.frame(spark, rows).withColumn("n_tokens", lit("mine"))
    result_df = count_tokens(docs_df, read_tokenizer(spark, name))
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(text.encode()), whole_count(name)(text)) for doc_id, text in texts
    ]
    actual = result_df.select("doc_id", "n_bytes", "n_tokens").collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    corpora.assert_preserves_columns(result_df)


def test_invalid_utf8_is_counted_with_replacement_characters(spark):
    # The byte 0xFF is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(unhex('6120FF62')) AS text")
    actual = (
        count_tokens(docs_df, read_tokenizer(spark, TOKENIZER_FILENAMES[0]))
        .drop("text")
        .first()
    )
    assert tuple(actual) == (4, whole_count(TOKENIZER_FILENAMES[0])("a \ufffdb"))


def test_rejects_unsupported_or_oversized_tokenizer_files(spark, monkeypatch):
    with pytest.raises(ValueError, match="must end in"):
        read_tokenizer(spark, "README.md")
    monkeypatch.setattr(token_counts, "MAX_FILE_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        read_tokenizer(spark, TOKENIZER_FILENAMES[0], os.environ["TOKENIZER_DIR"])


def test_report_matches_reference(spark, corpus_dir):
    reference_count = whole_count(TOKENIZER_FILENAMES[0])
    expected = []
    for doc in corpora.table(corpus_dir, "documents"):
        n_tokens = reference_count(doc["text"])
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert sorted(queries.token_counts(spark, corpus_dir).collect()) == sorted(expected)
