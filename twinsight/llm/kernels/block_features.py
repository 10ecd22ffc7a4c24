"""Per-block input features for the labeller: tag path, hashed words and structural statistics."""

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

from twinsight.llm.kernels.arrays import lengths_to_run_ids
from twinsight.llm.kernels.html_blocks import TAG_BITS, ZONE_BITS, Block, Region
from twinsight.llm.kernels.words import ALPHANUMERIC_TABLE, split_words

WORD_BUCKETS = 64
N_STRUCTURE_FEATURES = 8
N_EXTENT_FEATURES = 7
N_FEATURES = (
    len(TAG_BITS)
    + 3 * len(ZONE_BITS)
    + WORD_BUCKETS
    + N_STRUCTURE_FEATURES
    + N_EXTENT_FEATURES
    + 1
)

_HEADING_MASK = sum(TAG_BITS[f"h{level}"] for level in range(1, 7))


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return an ``(n_blocks, N_FEATURES)`` matrix for the concatenated blocks of all pages."""
    blocks = [block for page in pages for block in page]
    words, word_counts = split_words(
        pa.array([block.text for block in blocks], pa.large_string()),
        ALPHANUMERIC_TABLE,
    )
    structure = np.array(
        [row for page in pages for row in _structure_features(page)]
    ).reshape(-1, N_STRUCTURE_FEATURES)
    extents = np.array(
        [row for page in pages for row in _extent_features(page)]
    ).reshape(-1, N_EXTENT_FEATURES)
    columns = [
        _bits([block.path for block in blocks], len(ZONE_BITS) + len(TAG_BITS)),
        _bits([block.zone for block in blocks], len(ZONE_BITS)),
        _bits(
            [block.side.zones if block.side else 0 for block in blocks], len(ZONE_BITS)
        ),
        _hashed_word_features(words, word_counts),
        structure,
        extents,
        np.tanh(np.log1p(word_counts) / 4)[:, None],
    ]
    return np.hstack(columns, dtype=np.float32, casting="unsafe")


def _bits(bitmasks: list[int], width: int) -> np.ndarray:
    return np.array(bitmasks, np.int64)[:, None] >> np.arange(width) & 1


def _hashed_word_features(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each block's words per hash bucket, damped for very short blocks."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    buckets = np.fromiter(map(zlib.crc32, vocabulary), np.int64) % WORD_BUCKETS
    flat_indices = (
        lengths_to_run_ids(word_counts) * WORD_BUCKETS
        + buckets[encoded.indices.to_numpy()]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return bucket_counts / (word_counts[:, None] + 4)


def _structure_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute each block's DOM position and the fraction of the page's non-link text near it."""
    if not page:
        return []
    weights = [len(block.text) * (1 - block.link_share) for block in page]
    parents = [block.container.parent or block.container for block in page]
    child_weights = defaultdict(float)
    two_level_weights = defaultdict(float)
    for parent, weight in zip(parents, weights, strict=True):
        child_weights[parent] += weight
        two_level_weights[parent] += weight
        two_level_weights[parent.parent] += weight
    total_weight = sum(weights) + 1
    top_parent = max(child_weights, key=child_weights.get)
    top_parent_indices = range(len(page))[top_parent.first : top_parent.end]

    features, prev_depth = [], 0
    for index, (block, parent) in enumerate(zip(page, parents, strict=True)):
        features.append(
            (
                block.link_share,
                block.text[-1] in ".!?",
                weights[index] / total_weight,
                child_weights[parent] / total_weight,
                two_level_weights[parent.parent] / total_weight,
                index in top_parent_indices,
                min(prev_depth - block.joint, 4) / 4,
                min(block.container.depth - block.joint, 4) / 4,
            )
        )
        prev_depth = block.container.depth
    return features


def _extent_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute how much of the page and the enclosing story each block's ``side`` element covers.

    An element that contains the headline or the entire story is not a sidebar, whatever its name.
    If the story also has ordinary prose outside the element, the name is most likely accurate.
    """

    def prefix_sums(values) -> list[float]:
        return [0, *accumulate(values)]

    def region_sum(sums: list[float], region: Region) -> float:
        return sums[-1 if region.end is None else region.end] - sums[region.first]

    prose_sums = prefix_sums(
        len(b.text) * (1 - b.link_share) * (not b.path & _HEADING_MASK) for b in page
    )
    headline_sums = prefix_sums(bool(block.path & TAG_BITS["h1"]) for block in page)
    article_start = next(
        (i for i, block in enumerate(page) if block.path & ZONE_BITS["article"]), -1
    )
    prose_blocks_by_side = defaultdict(list)
    for index in np.flatnonzero(np.diff(prose_sums)).tolist():
        prose_blocks_by_side[page[index].side].append(index)

    def has_sibling_prose(side: Region) -> bool:
        end = side.story.end or len(page)
        siblings = prose_blocks_by_side[side.side]
        return bisect_left(siblings, side.story.first) < bisect_left(siblings, end)

    @cache
    def compute_extents(side: Region | None) -> tuple[float, ...]:
        if side is None:
            return (0,) * N_EXTENT_FEATURES
        side_prose = region_sum(prose_sums, side)
        story_prose = side.story and region_sum(prose_sums, side.story)
        page_share = side_prose / (prose_sums[-1] + 1)
        story_share = side_prose / story_prose if story_prose else 0
        has_article_start = article_start in range(len(page))[side.first : side.end]
        coverage = (
            page_share,
            story_share,
            story_share > 0.98,
            region_sum(headline_sums, side) > 0,
            has_article_start,
        )
        return 1, *coverage, bool(side.story) and has_sibling_prose(side)

    return [compute_extents(block.side) for block in page]
