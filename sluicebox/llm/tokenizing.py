"""Tokenization with ``tokenizers`` and ``sentencepiece`` files, matching those libraries' ids exactly.

Encoding dominates the cost, and most words in a batch are duplicates. When a tokenizer is known to
encode words independently, each distinct word is encoded only once per batch.
"""

import hashlib
import importlib.metadata
import itertools
import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from sluicebox.llm.arrays import from_binary, lengths_to_offsets, to_binary

# Larger batches benefit more from word deduplication.
ENCODE_BATCH_BYTES = 12 << 20

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORDS_PER_CALL = 128

# Serialized normalizer and pre-tokenizer configs of two common tokenizer families: byte-level BPE
# that keeps the space before a word, and lowercasing BPE that drops whitespace.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_SPACE_PRESERVING_CONFIG = [None, {**_BYTE_LEVEL_CONFIG, "use_regex": True}]
_SPACE_DROPPING_CONFIG = [
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
]


class Tokenizer:
    """A tokenizer file, read on the driver and broadcast to the executors.

    ``path`` may be relative to the ``TOKENIZER_DIR`` directory. No BOS, EOS or other special token
    is added, truncation and padding are disabled, and special tokens inside a text get the library's
    default handling. ``version`` is a digest of the file contents and the library version.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        content = file.read_bytes()
        self._library = _LIBRARIES[file.suffix]
        library_version = (
            f"{self._library} {importlib.metadata.version(self._library)}\n"
        )
        self.version = hashlib.sha256(library_version.encode() + content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def load(self) -> Encoder:
        """Return an encoder from non-null texts to token ids and offsets. Call this inside a task."""
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._content.value
            )
            return _make_batch_encoder(processor.encode)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if normalize_words := _get_word_normalizer(json.loads(self._content.value)):
            return lambda texts: _encode_by_word(texts, tokenizer, normalize_words)
        return _make_batch_encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )


def _make_batch_encoder(encode: Callable[[str], Sequence[int]]) -> Encoder:
    def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(encode(text.as_py()), np.uint32) for text in texts]
        return np.concatenate(ids), lengths_to_offsets([len(row) for row in ids])

    return encode_batch


def _get_word_normalizer(config: dict) -> Callable[[pa.Array], pa.Array] | None:
    """Return a normalizer for ASCII-letter words, or None if words can't be encoded independently."""
    added_tokens_safe = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )
    if not added_tokens_safe or config["model"].get("dropout"):
        return None
    preprocessing = [config["normalizer"], config["pre_tokenizer"]]
    if preprocessing == _SPACE_PRESERVING_CONFIG:
        return lambda words: pc.replace_substring(words, " ", "Ġ")
    if preprocessing == _SPACE_DROPPING_CONFIG:
        return lambda words: pc.ascii_lower(pc.ascii_ltrim(words, " "))
    return None


def _encode_by_word(
    texts: pa.Array,
    tokenizer: tokenizers.Tokenizer,
    normalize_words: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = from_binary(texts)
    split_points = _find_safe_split_points(data, text_offsets)
    words = to_binary(data, split_points).view(pa.string()).dictionary_encode()
    is_ascii_word = pc.match_substring_regex(words.dictionary, "^ ?[A-Za-z]+$")

    ids = []
    lengths = []
    tokenize = tokenizer.model.tokenize
    for word in normalize_words(words.dictionary.filter(is_ascii_word)).to_numpy(
        zero_copy_only=False
    ):
        tokens = tokenize(word)
        ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    other_words = words.dictionary.filter(pc.invert(is_ascii_word)).to_numpy(
        zero_copy_only=False
    )
    for batch in itertools.batched(other_words, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        ).tolist()

    encoded = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), np.array(ids, np.uint32)
    )
    inverse_order = np.argsort(
        np.argsort(~is_ascii_word.to_numpy(zero_copy_only=False), kind="stable")
    )
    ids_per_word = encoded.take(inverse_order).take(words.indices)
    offsets = ids_per_word.offsets.to_numpy()[
        np.searchsorted(split_points, text_offsets)
    ]
    return ids_per_word.values.to_numpy(), offsets


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span in either supported tokenizer family.

    Besides text boundaries, these fall before a space not preceded by whitespace, and between an
    ASCII letter and a period or comma. In UTF-8, non-ASCII whitespace starts with the byte C2, E1,
    E2 or E3.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    lowercased = data[before_punct] | 0x20
    is_split[before_punct[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1] = (
        True
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
