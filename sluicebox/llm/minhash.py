"""Shingling, b-bit MinHash signatures and key generation for multi-index Hamming search."""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    ELEMENT_BITS,
    GOLDEN_RATIO_64,
    combine,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    to_binary,
)
from sluicebox.llm.words import split_words, window_hashes

_MAX_CHUNK_LENGTH = 12


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, and the row offsets.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    words = split_words(texts)
    padded = np.insert(
        words.hashes, np.repeat(words.offsets[1:], width - 1), GOLDEN_RATIO_64
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(
        words.offsets[:-1] + np.arange(len(texts)) * (width - 1), counts
    )
    shingles = mix64(window_hashes(padded, width)[starts]) >> (64 - ELEMENT_BITS)
    return sorted_unique_per_row(shingles, lengths_to_offsets(counts))


@dataclass(frozen=True)
class Signatures:
    """A b-bit MinHash scheme with ``chunks * chunk_length`` symbols of ``bits`` bits each.

    If two signatures are within Hamming distance ``radius``, at least one chunk differs in at most
    ``errors`` symbols (Norouzi, Punjani and Fleet, 2012). Masking every combination of ``errors``
    symbols in each chunk therefore guarantees that they share an index key.
    """

    chunks: int
    chunk_length: int
    errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if not (
            self.chunks > 0
            and 0 <= self.errors < self.chunk_length
            and 0 < self.bits <= 16
        ):
            raise ValueError(
                "chunks must be longer than their errors, and symbols 1 to 16 bits"
            )

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float = 1e-5, bits: int = 8
    ) -> "Signatures":
        """Return the shortest scheme with a false negative rate <= ``miss_rate`` at ``threshold``.

        For more than a billion documents, set ``bits`` above 8 to avoid random key collisions.
        """
        p_mismatch = (1 - threshold) * (1 - 2**-bits)
        chunk_length = max(int(1 / max(p_mismatch, 1 / _MAX_CHUNK_LENGTH)), 2)
        for chunks in itertools.count(1):
            scheme = cls(chunks, chunk_length, 1, bits)
            recall = sum(
                math.comb(scheme.length, n)
                * p_mismatch**n
                * (1 - p_mismatch) ** (scheme.length - n)
                for n in range(scheme.radius + 1)
            )
            if 1 - recall <= miss_rate:
                return scheme

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the signature of each shingle set as a binary column."""
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles32 = shingles.astype(np.uint32)
        multipliers = mix64(np.arange(1, self.length + 1)).astype(np.uint32) | 1
        min_hashes = np.zeros((len(offsets) - 1, self.length), np.uint64)
        permuted = shingles32.copy()
        for i, multiplier in enumerate(multipliers):
            np.multiply(shingles32, multiplier, out=permuted)
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, offsets[non_empty])
        symbols = (mix64(min_hashes) >> (64 - self.bits)).astype(self._symbol_type)
        return to_binary(symbols.ravel(), np.arange(len(offsets)) * self.length)

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        return (
            from_binary(signatures)[0].view(self._symbol_type).reshape(-1, self.length)
        )

    def keys(self, signatures: pa.Array) -> np.ndarray:
        """Return a row of keys per signature, one per chunk and combination of masked symbols."""
        hashes = combine(
            self.symbols(signatures).astype(np.uint64), np.arange(1, self.length + 1)
        )
        hashes = hashes.reshape(len(signatures), self.chunks, self.chunk_length)
        combinations = itertools.combinations(
            range(self.chunk_length), self.chunk_length - self.errors
        )
        return np.hstack(
            [hashes[:, :, list(unmasked)].sum(axis=2) for unmasked in combinations]
        ).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(left != right, axis=1) <= self.radius

    @property
    def _symbol_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)
