"""Represent lines as word sets, sorted by ascending corpus frequency."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.llm import parcels
from sluicebox.llm.arrays import (
    ELEMENT_BITS,
    offsets_to_row_indices,
    concat_ranges,
    sorted_unique_per_row,
)
from sluicebox.llm.frames import Columns, map_partitions
from sluicebox.llm.words import split_lines, split_words

# A token packs a word's frequency level (high bits) and hash (low bits), so rare words sort first.
_LEVEL_BITS, _LEVELS_PER_DOUBLING = 6, 1.5
_HASH_BITS = ELEMENT_BITS - _LEVEL_BITS
_CELLS_PER_SHARD = 1 << 18

LINE_BITS = 32


class LineSets(NamedTuple):
    """Token sets for lines that contain at least one word.

    A ``place`` packs the text version (high bits) and the line number (low bits).
    """

    doc_ids: np.ndarray
    places: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


class WordFrequencySketch:
    """Approximate corpus word frequencies, stored in a table of ``2 ** cell_bits`` bytes.

    Words that hash to the same cell share their combined count. This only affects performance: the
    join is exact as long as all tasks use the same token order.
    """

    def __init__(self, texts: DataFrame, cell_bits: int):
        self._shift = shift = 64 - cell_bits

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(1 << cell_bits, np.int64)
            for batch in batches:
                np.add.at(
                    counts,
                    (split_words(batch["text"]).hashes >> shift).view(np.int64),
                    1,
                )
            cells = np.flatnonzero(counts)
            yield parcels.partition_by_shard(
                cells // _CELLS_PER_SHARD,
                lambda indices: [cells[indices], counts[cells[indices]]],
            )

        partial_counts = map_partitions(
            texts.select("text"), count_words, parcels.PARCEL_SCHEMA
        )
        shards = parcels.map_shards(
            partial_counts, _levels, "start long, words long, levels binary"
        )
        levels = np.zeros(max(1 << cell_bits, _CELLS_PER_SHARD), np.uint8)
        self.words = 0
        for start, word_count, shard_levels in shards.collect():
            levels[start : start + _CELLS_PER_SHARD] = np.frombuffer(
                shard_levels, np.uint8
            )
            self.words += word_count
        self._levels = texts.sparkSession.sparkContext.broadcast(levels)

    def line_sets(self, batch: pa.RecordBatch) -> LineSets:
        """Build line sets from a batch of ``doc_id``, ``version`` and ``text`` on an executor."""
        words, line_offsets = split_lines(batch["text"])
        levels = self._levels.value[(words.hashes >> self._shift).view(np.int64)]
        tokens = levels.astype(np.uint64) << _HASH_BITS | words.hashes & (
            (1 << _HASH_BITS) - 1
        )
        tokens, offsets = sorted_unique_per_row(tokens, words.offsets)
        row_indices = offsets_to_row_indices(line_offsets)
        line_numbers = concat_ranges(0, np.diff(line_offsets))
        places = batch["version"].to_numpy()[row_indices] << LINE_BITS | line_numbers
        non_empty = np.flatnonzero(words.counts)
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        offsets = np.append(offsets[non_empty], len(tokens))
        return LineSets(
            doc_ids[non_empty], places[non_empty], tokens.view(np.int64), offsets
        )


def frequency_upper_bound(tokens: np.ndarray) -> np.ndarray:
    """Return an upper bound on the corpus frequency of each token's word."""
    bounds = np.exp2(np.arange(1, (1 << _LEVEL_BITS) + 1) / _LEVELS_PER_DOUBLING)
    return bounds.astype(np.int64)[tokens >> _HASH_BITS]


def _levels(shard: int, received: Iterator[parcels.Parcel]) -> Columns:
    start = shard * _CELLS_PER_SHARD
    totals = np.zeros(_CELLS_PER_SHARD, np.int64)
    for cells, counts in received:
        totals[cells - start] += counts
    levels = np.log2(np.maximum(totals, 1)) * _LEVELS_PER_DOUBLING
    levels = np.minimum(levels, (1 << _LEVEL_BITS) - 1).astype(np.uint8)
    return {"start": [start], "words": [totals.sum()], "levels": [levels.tobytes()]}
