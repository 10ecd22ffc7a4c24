"""A common interface to public tokenizers, with detection of safe split points in a text.

If two bytes are never adjacent in any vocabulary token, no token can span them, so the text on
either side can be encoded independently. The segment after a split is encoded with a one-character
prefix, whose tokens are then subtracted, so that it is not treated as the start of a text.
"""

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib import import_module
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from twinsight.llm.kernels.words import LOWERCASE_TABLE

SPACE = ord(" ")

# Placeholder for the preceding text when splitting at a space.
DUMMY_PREFIX = "a"

# Characters encoded on each side of a split to validate it, and candidate splits tried per segment.
PROBE_CHARS = 64
PROBES_PER_SEGMENT = 16

# The metaspace character, which represents a space in vocabularies that are not byte-level.
_SPACE_MARK = "▁"

EncodeFunction = Callable[[list[str]], Iterable[list[int]]]


class TokenizerFile(NamedTuple):
    """A vocabulary file. ``.tiktoken`` files need ``split_pattern`` to be supplied separately."""

    suffix: str
    content: bytes
    split_pattern: str


class Encoder:
    """A tokenizer wrapper that finds safe split points.

    ``encode`` adds no special tokens. ``token_bytes`` holds the byte strings that tokens can match.
    """

    def __init__(self, encode: EncodeFunction, token_bytes: Iterable[bytes]):
        pairs = np.array(
            [pair for token in token_bytes for pair in pairwise(token)], np.uint8
        )
        adjacent = np.zeros((256, 256), bool)
        lowercase = list(LOWERCASE_TABLE)
        adjacent[*pairs.reshape(-1, 2).T] = True
        self.encode = encode
        self._apart = ~(adjacent | adjacent[np.ix_(lowercase, lowercase)])
        # Never split after whitespace: its tokenization depends on what follows.
        self._apart[: SPACE + 1] = False
        splits_on_spaces = self._apart[SPACE + 1 : 128, SPACE].all()
        self._splits_words = splits_on_spaces and self._confirms(
            f"One, {DUMMY_PREFIX}", "  two three"
        )

    def word_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the safe split offsets before spaces, or none if tokens can span several words."""
        spaces = np.flatnonzero(data[1:] == SPACE) + 1
        return spaces[self._apart[data[spaces - 1], SPACE] & self._splits_words]

    def segments(self, text: str, size: int) -> Iterator[tuple[str, int]]:
        """Yield segments of about ``size`` characters, each with a sign for its token counts.

        The sign is 1 to add the tokens and -1 to subtract them. A segment keeps growing until a
        safe split point is found.
        """
        start = 0
        for offset in range(size, len(text), size):
            if split := self._safe_cut(text, offset, offset + size):
                yield from [(text[start:split], 1), (text[split - 1], -1)]
                start = split - 1
        yield text[start:], 1

    def _safe_cut(self, text: str, start: int, end: int) -> int | None:
        data = np.frombuffer(text[start - 1 : end].encode(), np.uint8)
        char_starts = np.flatnonzero(data >> 6 != 0b10)[1:]
        candidates = start + np.flatnonzero(
            self._apart[data[char_starts - 1], data[char_starts]]
        )
        for split in candidates[:PROBES_PER_SEGMENT].tolist():
            if self._confirms(
                text[max(split - PROBE_CHARS, 0) : split],
                text[split : split + PROBE_CHARS],
            ):
                return split
        return None

    def _confirms(self, left: str, right: str) -> bool:
        """Check that splitting between ``left`` and ``right`` leaves the token IDs unchanged.

        The vocabulary alone is not enough, as a tokenizer may also add end-of-word markers.
        """
        full_ids, left_ids, prefix_ids, right_ids = self.encode(
            [left + right, left, left[-1], left[-1] + right]
        )
        return (
            right_ids[: len(prefix_ids)] == prefix_ids
            and full_ids == left_ids + right_ids[len(prefix_ids) :]
        )


@lru_cache(maxsize=4)
def encoder_of(file: TokenizerFile) -> Encoder:
    """Load an encoder, cached per process. Backends run single-threaded, as a task has one core."""
    return LOADERS_BY_EXTENSION[file.suffix](file)


def _load_sentencepiece(file: TokenizerFile) -> Encoder:
    model = import_module("sentencepiece").SentencePieceProcessor(
        model_proto=file.content
    )
    pieces = (
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not model.is_byte(piece_id)
    )
    return Encoder(
        lambda texts: model.encode(texts, num_threads=1), _metaspace_token_bytes(pieces)
    )


def _load_huggingface(file: TokenizerFile) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = import_module("tokenizers").Tokenizer.from_buffer(file.content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        )

    tokens = model.get_vocab(with_added_tokens=False)
    is_byte_level = "ByteLevel" in json.dumps(json.loads(file.content)["pre_tokenizer"])
    token_bytes = list(
        _byte_level_token_bytes(tokens)
        if is_byte_level
        else _metaspace_token_bytes(tokens)
    )
    for added_token in model.get_added_tokens_decoder().values():
        token_bytes.append(added_token.content.encode() + b" " * added_token.rstrip)
    return Encoder(encode, token_bytes)


def _load_tiktoken(file: TokenizerFile) -> Encoder:
    lines = map(bytes.split, file.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    model = import_module("tiktoken").Encoding(
        "ranks", pat_str=file.split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(lambda texts: map(model.encode_ordinary, texts), ranks)


def _metaspace_token_bytes(tokens: Iterable[str]) -> Iterator[bytes]:
    """Yield the tokens' character bigrams as UTF-8. A metaspace can match a space or itself."""
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        variants = ({char, char.replace(_SPACE_MARK, " ")} for char in pair)
        yield from ("".join(chars).encode() for chars in product(*variants))


def _byte_level_token_bytes(tokens: Iterable[str]) -> Iterator[bytes]:
    """Decode byte-level tokens to raw bytes.

    Visible Latin-1 characters map to themselves; the other bytes are numbered from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    return (
        token.translate(byte_decoder).encode("latin-1", "ignore") for token in tokens
    )


LOADERS_BY_EXTENSION = {
    ".model": _load_sentencepiece,
    ".json": _load_huggingface,
    ".tiktoken": _load_tiktoken,
}
