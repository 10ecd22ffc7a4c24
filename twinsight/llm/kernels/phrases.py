"""Extract phrases from a block of text, as hash tags for mining and as strings for exact counting.

A tag holds the phrase's slice of the hash space in its upper 32 bits, and 32 more bits of the hash
in its lower half. Tag collisions can only overestimate a phrase's frequency.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinsight.llm.kernels.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from twinsight.llm.kernels.batches import flatten_bytes
from twinsight.llm.kernels.suffix_tree import (
    range_partition_ids,
    hash_ngrams,
    hash_tokens,
)
from twinsight.llm.kernels.words import split_words

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_DELIMITERS_TO_NEWLINES = bytes.maketrans(
    PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS)
)
_WORD_SEPARATORS = re.escape(b" \t" + PHRASE_DELIMITERS)


def split_overlapping_chunks(
    text: pa.Buffer, size: int, max_words: int
) -> Iterator[tuple[bytes, int]]:
    """Yield word-aligned chunks of about ``size`` bytes, each with its number of overlap words.

    The overlap repeats the first words of the next chunk, as many as are needed to complete any
    phrase that starts in this one.
    """
    boundary_pattern = re.compile(rb"[%s]|\Z" % _WORD_SEPARATORS)
    overlap_pattern = re.compile(
        rb"(?:[ \t]++[^%s]+){0,%d}" % (_WORD_SEPARATORS, max_words - 1)
    )
    view, start = memoryview(text), 0
    while start < len(view):
        end = boundary_pattern.search(view, start + size).start()
        overlap_words = overlap_pattern.match(view, end)[0].split()
        yield b" ".join([view[start:end], *overlap_words]), len(overlap_words)
        start = end


def pack_block(
    langs: pa.Array, texts: pa.Array, n_overlap: int = 0
) -> tuple[bytes, int]:
    """Serialize non-null texts to compressed Arrow IPC and return it with the word count.

    Each row holds the dictionary-encoded words of one clause. The last ``n_overlap`` words are
    counted in another block, so here they can end a phrase but not start one.
    """
    data, offsets = flatten_bytes(texts)
    buffers = map(
        pa.py_buffer, (offsets, data.tobytes().translate(_DELIMITERS_TO_NEWLINES))
    )
    clauses = pc.split_pattern(
        pa.LargeStringArray.from_buffers(len(texts), *buffers), "\n"
    )
    words, counts = split_words(clauses.flatten())
    lang = langs.dictionary_encode().take(clauses.value_parent_indices())
    encoded = pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), words.dictionary_encode()
    )
    batch = pa.record_batch(
        {"lang": lang, "words": encoded}, metadata={"borrowed": str(n_overlap)}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes(), len(words) - n_overlap


class TokenBlock:
    """A deserialized block with each word's dictionary code and language.

    ``room`` is the maximum length of a phrase that starts at each word.
    """

    def __init__(self, packed: pa.Buffer):
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batch = pa.ipc.open_stream(packed, options=options).read_next_batch()
        (lang, clauses), n_overlap = batch.columns, int(
            batch.schema.metadata[b"borrowed"]
        )
        offsets = clauses.offsets.to_numpy()
        words = clauses.flatten()
        clause_ids = lengths_to_run_ids(np.diff(offsets))
        self.langs = lang.dictionary
        self.lang = lang.indices.to_numpy()[clause_ids]
        self.vocabulary = words.dictionary
        self.codes = words.indices.to_numpy()
        self.room = offsets[clause_ids + 1] - np.arange(len(clause_ids))
        self.room[len(clause_ids) - n_overlap :] = 0

    def tags(self, max_words: int, n_slices: int, most: int) -> np.ndarray:
        """Return sorted tags for phrases of up to ``max_words`` words, at most ``most`` of each."""
        word_hashes = hash_tokens(self.vocabulary)[self.codes]
        hashes = hash_tokens(self.langs)[self.lang]
        tags_by_length = []
        for offset in range(min(max_words, len(word_hashes))):
            hashes = hash_ngrams(
                hashes[: len(word_hashes) - offset], word_hashes[offset:]
            )
            tags_by_length.append(
                _keys_to_tags(hashes[self.room[: len(hashes)] > offset], n_slices)
            )
        return cap_occurrences(tags_by_length, most)

    def count(
        self, candidates: np.ndarray, max_words: int, n_slices: int
    ) -> Iterator[dict]:
        """Yield exact counts, by length, of the phrases whose tag is in the sorted ``candidates``.

        Phrases are grouped by their words rather than their hashes, and only candidates are
        extended by another word. The empty phrase is yielded first and counts once per word.
        """
        positions = np.flatnonzero(self.room)
        phrase_ids = self.lang[positions].astype(np.int64)
        word_counts = np.bincount(phrase_ids, minlength=len(self.langs))
        yield {
            "lang": self.langs,
            "phrase": [""] * len(word_counts),
            "count": word_counts,
        }
        word_hashes = hash_tokens(self.vocabulary)
        hashes = hash_tokens(self.langs)
        langs = self.langs
        phrases = None
        space = pa.scalar(" ", self.vocabulary.type)
        for length in range(1, max_words + 1):
            ngram_keys = (
                phrase_ids * len(word_hashes) + self.codes[positions + length - 1]
            )
            phrase_ids, unique_keys = pd.factorize(ngram_keys)
            prefix_ids, last_codes = np.divmod(unique_keys, len(word_hashes))
            hashes = hash_ngrams(hashes[prefix_ids], word_hashes[last_codes])
            is_candidate = isin_sorted(_keys_to_tags(hashes, n_slices), candidates)
            hashes = hashes[is_candidate]
            prefix_ids = prefix_ids[is_candidate]
            words = self.vocabulary.take(last_codes[is_candidate])
            if phrases is not None:
                words = pc.binary_join_element_wise(
                    phrases.take(prefix_ids), words, space
                )
            langs = langs.take(prefix_ids)
            phrases = words
            counts = np.bincount(phrase_ids)[is_candidate]
            yield {"lang": langs, "phrase": phrases.cast(pa.string()), "count": counts}
            can_extend = is_candidate[phrase_ids] & (self.room[positions] > length)
            positions = positions[can_extend]
            phrase_ids = (np.cumsum(is_candidate) - 1)[phrase_ids[can_extend]]


def cap_occurrences(parts: list[np.ndarray], most: int) -> np.ndarray:
    """Merge and sort values, keeping at most ``most`` of each: enough to test that threshold."""
    values = np.concatenate(parts)
    values.sort()
    return np.concatenate(
        [values[:most], values[most:][values[most:] != values[:-most]]]
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    is_member = np.zeros(len(values), bool)
    order = np.argsort(values)
    if len(sorted_values):
        positions = np.searchsorted(sorted_values, values[order])
        is_member[order] = sorted_values.take(positions, mode="clip") == values[order]
    return is_member


def pack_tags_by_slice(tags: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group sorted tags by slice, packing their lower 32 bits into one binary value per slice."""
    slices, sizes = distinct(tags >> 32)
    offsets = np.int32(lengths_to_offsets(sizes) * 4)
    low_bits = tags.astype(np.uint32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(low_bits)]
    return slices, pa.Array.from_buffers(pa.binary(), len(slices), buffers)


def unpack_tags(slices: pa.Array, low_bits: pa.Array) -> np.ndarray:
    """Rebuild the tags packed by ``pack_tags_by_slice``."""
    data, offsets = flatten_bytes(low_bits)
    return np.repeat(slices.to_numpy() << 32, np.diff(offsets) // 4) | data.view(
        np.uint32
    )


def _keys_to_tags(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return range_partition_ids(keys, n_slices) << 32 | keys & 0xFFFFFFFF
