"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks. A bidirectional LSTM reads their tag paths and
hashed words, so each block is classified in the context of the whole page.

No manual labels are needed. The labeller is trained on a bounded sample, using the pages whose
markup identifies the article, plus synthetic pages generated from the sample's words.
"""

from collections.abc import Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length, pmod

from twinsight.arrow import batch_udf
from twinsight.functions.draws import random_key
from twinsight.llm.columns import text_or_empty
from twinsight.llm.kernels.arrays import lengths_to_offsets, chunk_by_size
from twinsight.llm.kernels.batches import byte_lengths
from twinsight.llm.kernels.block_features import N_FEATURES, extract_block_features
from twinsight.llm.kernels.html_blocks import (
    SIDE_ZONES,
    TAG_BITS,
    ZONE_BITS,
    Block,
    parse_leaf_blocks,
)
from twinsight.llm.kernels.lstm import Labeller, train
from twinsight.llm.page_layouts import generate_synthetic_page
from twinsight.llm.stop_words import STOP_WORDS
from twinsight.session import apply_defaults

EMBEDDING_WIDTH = 32
HIDDEN_UNITS = 16

# Default number of synthetic training pages and of weight updates.
DEFAULT_SYNTHETIC_PAGES = 2000
DEFAULT_TRAINING_STEPS = 600

# Bytes of HTML per inference batch.
BLOCK_BYTES = 1 << 20

_BOILERPLATE_ZONES = SIDE_ZONES - ZONE_BITS["header"]


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 200,
    max_sample_bytes: int = 256 << 10,
    n_synthetic_pages: int = DEFAULT_SYNTHETIC_PAGES,
    steps: int = DEFAULT_TRAINING_STEPS,
    seed: int = 0,
) -> Labeller:
    """Train a labeller on up to ``sample_pages`` distinct pages of at most ``max_sample_bytes``.

    The sample is augmented with ``n_synthetic_pages`` generated pages, which are sufficient if the
    input is empty or no page marks up its article. The model depends on the rows and ``seed``, but
    not on the partitioning.
    """
    sample_key = random_key(seed, "labeller", "html")
    sample = (
        pages.select(text_or_empty("html").alias("html"))
        .filter(pmod(sample_key, max(pages.count(), 1)) < 2 * sample_pages)
        .filter(octet_length("html") <= max_sample_bytes)
        .distinct()
        .orderBy(sample_key)
        .take(sample_pages)
    )
    return train_labeller(
        [row["html"] for row in sample], n_synthetic_pages, steps, seed
    )


def train_labeller(
    sample: Sequence[str], n_synthetic_pages: int, steps: int, seed: int
) -> Labeller:
    """Train a labeller on in-memory HTML pages. See ``fit_block_labeller``."""
    parsed_pages = [parse_leaf_blocks(html) for html in sample]
    words = [
        word for page in parsed_pages for block in page for word in block.text.split()
    ]
    words += STOP_WORDS * 4
    page_rng = Random(seed)
    model_rng = np.random.default_rng(seed)
    labelled = [
        (page, labels)
        for page in parsed_pages
        if 1 in (labels := _infer_labels_from_markup(page))
    ]
    labelled += [
        generate_synthetic_page(words, page_rng) for _ in range(n_synthetic_pages)
    ]

    pages, labels = zip(*(example for example in labelled if example[0]), strict=True)
    features = np.split(
        extract_block_features(pages), lengths_to_offsets(list(map(len, pages)))[1:-1]
    )
    examples = [
        (x, np.array(y, np.float32)) for x, y in zip(features, labels, strict=True)
    ]
    initial_model = Labeller.random(
        N_FEATURES, EMBEDDING_WIDTH, HIDDEN_UNITS, model_rng
    )
    return train(initial_model, examples, model_rng, steps)


def extract_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Add a ``text`` column containing the article blocks of ``html``, one per line.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. Scripts, styles, controls and hidden elements are always excluded. Pages are parsed in
    full, even if very long or malformed. A null or empty page, or one without an article, yields an
    empty string. Duplicate rows get the same result, and empty input returns no rows. Other columns
    pass through, but an existing ``text`` column is replaced.
    """
    apply_defaults(pages.sparkSession)

    def extract_batch(html: pa.Array) -> pa.Array:
        chunks = (
            html[rows].to_pylist()
            for rows in chunk_by_size(byte_lengths(html), BLOCK_BYTES)
        )
        return pa.array(
            [
                text
                for chunk in chunks
                for text in extract_texts_locally(chunk, labeller)
            ],
            "string",
        )

    utf8_html = make_valid_utf8(text_or_empty("html"))
    return pages.withColumn("text", batch_udf(extract_batch, "string")(utf8_html))


def extract_texts_locally(html: Sequence[str], labeller: Labeller) -> list[str]:
    """Extract the main text of in-memory HTML pages. See ``extract_main_text``."""
    pages = [parse_leaf_blocks(page) for page in html]
    logits = labeller.logits(
        extract_block_features(pages), np.array(list(map(len, pages)))
    )
    is_main = iter((logits > 0).tolist())
    return [
        "\n".join([block.text for block in page if next(is_main)]) for page in pages
    ]


def _infer_labels_from_markup(page: Sequence[Block]) -> list[float]:
    """Label blocks 1 inside the article (falling back to the main region) and 0 outside it.

    Blocks inside it that are also in a boilerplate zone are ambiguous and left unlabelled (NaN).
    """
    masks = (
        bits[zone] for zone in ("article", "main") for bits in (TAG_BITS, ZONE_BITS)
    )
    content_mask = next(
        (mask for mask in masks if any(block.path & mask for block in page)), 0
    )
    return [
        (
            0
            if not block.path & content_mask
            else np.nan if block.path & _BOILERPLATE_ZONES else 1
        )
        for block in page
    ]
