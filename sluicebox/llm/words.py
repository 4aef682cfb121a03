"""Vectorized tokenization and word hashing for text batches, with no per-word Python objects."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    GOLDEN_RATIO_64,
    combine,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _LINE_FEED = b" \n"


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


# Split on ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
# Split on any non-alphanumeric ASCII character.
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class HashedWords(NamedTuple):
    """64-bit word hashes, with offsets marking the text or line boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> HashedWords:
    """Tokenize each text into hashed words. Null text produces no words."""
    return _split_and_hash_words(*_concat_with_newlines(texts), translation_table)


def split_lines(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Return the hashed words of each line and the offsets that group the lines by text."""
    data, text_offsets = _concat_with_newlines(texts)
    line_offsets = np.append(0, np.flatnonzero(data == _LINE_FEED) + 1)
    return _split_and_hash_words(data, line_offsets, WHITESPACE_TABLE), np.searchsorted(
        line_offsets, text_offsets
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each complete sliding window of ``window_size`` words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    ngram_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_windows]
    return ngram_hashes


def _concat_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and their offsets within it."""
    data, offsets = from_binary(texts)
    return np.insert(data, offsets[1:], _LINE_FEED), offsets + np.arange(len(offsets))


def _split_and_hash_words(
    data: np.ndarray, offsets: np.ndarray, translation_table: bytes
) -> HashedWords:
    normalized = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    word_boundaries = np.flatnonzero(np.diff(normalized != _SPACE, prepend=False))
    starts = word_boundaries[::2].copy()
    hashes = _hash_spans(normalized, starts, word_boundaries[1::2] - starts)
    return HashedWords(hashes, np.searchsorted(starts, offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in a single block."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return combine(
            uint64_view[positions]
            << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64),
            remaining_bytes,
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_block_counts)[:-1])
    )
    return hashes
