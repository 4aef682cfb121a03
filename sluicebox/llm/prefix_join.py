"""Candidate generation for an exact set-similarity join of lines (Xiao, Wang, Lin and Yu, 2008).

Similar sets share a token in their *prefixes*, the rarest few tokens of each set. Each line emits
one entry per prefix token, and only entries with the same token are compared. Pairs are filtered
by set size, token position and parity sketch. The Hamming distance between two sketches is a lower
bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). None of these
filters produces false negatives.
"""

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from sluicebox.llm import parcels
from sluicebox.llm.arrays import (
    combine,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_offsets,
    is_run_start,
)
from sluicebox.llm.frames import Columns
from sluicebox.llm.line_sets import LineSets, frequency_upper_bound

# Per-entry result of a shard search. `copy` marks a line with the same token set as an earlier line.
# `partner_*` identifies the earliest line that passed the filters. An `open` entry may have further
# candidates, all of which are among the `listed` entries with the same token.
SEARCH_RESULT_SCHEMA = """
    doc_id long, place long, copy boolean, partner_id long, partner_place long,
    open boolean, listed boolean, token long, size long, position long, sketch long
"""

# An entry's search stops after this many candidates, and all entries of its token are marked open.
_MAX_PARTNERS_CHECKED = 32
_TOKENS_PER_CELL, _MOST_CELLS = 80, 64
_TOKEN_BITS, _SIZE_BITS, _DIGEST_BITS = 32, 20, 11


def build_prefix_entries(
    lines: LineSets, threshold: Fraction, num_shards: int, slice_size: int
) -> Columns:
    """Build the lines' prefix entries and partition them by shard.

    Tokens that may have more than ``slice_size`` entries are salted to limit skew.
    """
    sizes = np.diff(lines.offsets)
    digests = reduce_rows(np.add, mix64(lines.tokens), lines.offsets)
    cell_counts = _cell_counts(sizes)
    sketches = _build_sketches(lines)
    cell_starts = lengths_to_offsets(cell_counts)

    # Duplicates within the batch skip comparison: each emits one size-0 entry that flags it as such.
    order = np.lexsort((lines.places, lines.doc_ids, digests))
    sizes[order[~is_run_start(digests[order])]] = 0
    prefix_lengths = sizes + (-sizes * threshold.numerator // threshold.denominator) + 1
    # A duplicate input row yields the same line again, which must not match itself.
    prefix_lengths[order[~is_run_start(lines.doc_ids[order], lines.places[order])]] = 0
    line_idx = offsets_to_row_indices(lengths_to_offsets(prefix_lengths))
    positions = concat_ranges(0, prefix_lengths)
    tokens = lines.tokens[lines.offsets[line_idx] + positions]

    num_slices = np.where(
        sizes[line_idx] > 0, -(-frequency_upper_bound(tokens) // slice_size), num_shards
    )
    salts = (combine(lines.places, lines.doc_ids) >> 1).view(np.int64)
    shard_ids = combine(tokens, salts[line_idx] % num_slices) % np.uint64(num_shards)

    def build_payload(indices: np.ndarray) -> parcels.Parcel:
        rows = line_idx[indices]
        return [
            *(column[rows] for column in (lines.doc_ids, lines.places, digests, sizes)),
            tokens[indices] & ((1 << _TOKEN_BITS) - 1),
            positions[indices],
            num_slices[indices] > 1,
            sketches[
                concat_ranges(
                    cell_starts[rows], np.where(sizes[rows] > 0, cell_counts[rows], 1)
                )
            ],
        ]

    return parcels.partition_by_shard(shard_ids, build_payload)


def search_shard(payloads: Iterable[parcels.Parcel], threshold: Fraction) -> Columns:
    """Find a shard's duplicates and candidates: at most one ``SEARCH_RESULT_SCHEMA`` row per entry."""
    entries = _ShardEntries(parcels.concat_parcels(payloads), threshold)
    distinct, duplicates = entries.without_copies()
    partners, earlier_counts, has_candidate, truncated = entries.compare(distinct)

    group_offsets = run_offsets(entries.tokens[distinct])

    def any_in_group(flags: np.ndarray) -> np.ndarray:
        return np.repeat(
            reduce_rows(np.logical_or, flags, group_offsets), np.diff(group_offsets)
        )

    incomplete = any_in_group(truncated) | (entries.sliced[distinct] > 0)
    is_open = incomplete | (earlier_counts > 1)
    is_listed = incomplete | has_candidate & any_in_group(is_open)
    reported = np.flatnonzero(is_listed | (earlier_counts > 0))
    rows = np.append(distinct[reported], duplicates)

    def select_and_pad(values: np.ndarray) -> np.ndarray:
        return np.append(values[reported], np.zeros(len(duplicates), values.dtype))

    partner = select_and_pad(partners)
    no_partner = select_and_pad(earlier_counts) == 0
    return {
        "doc_id": entries.doc_ids[rows],
        "place": entries.places[rows],
        "copy": np.arange(len(rows)) >= len(reported),
        "partner_id": pa.array(entries.doc_ids[partner], mask=no_partner),
        "partner_place": pa.array(entries.places[partner], mask=no_partner),
        "open": select_and_pad(is_open),
        "listed": select_and_pad(is_listed),
        "token": entries.tokens[rows],
        "size": entries.sizes[rows],
        "position": entries.positions[rows],
        "sketch": entries.folded[rows].view(np.int64),
    }


def _cell_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of 64-bit cells per sketch, a power of two that grows with the set size."""
    min_cells = np.clip(-(-sizes // _TOKENS_PER_CELL), 1, _MOST_CELLS)
    return 1 << np.ceil(np.log2(min_cells)).astype(np.int64)


def _build_sketches(lines: LineSets) -> np.ndarray:
    """Build each line's parity sketch by flipping one bit per token."""
    sizes = np.diff(lines.offsets)
    num_bits = 64 * _cell_counts(sizes)
    bit_indices = np.repeat(lengths_to_offsets(num_bits)[:-1], sizes) + (
        lines.tokens & np.repeat(num_bits - 1, sizes)
    )
    parities = np.bincount(bit_indices, minlength=num_bits.sum()).astype(np.uint8) & 1
    return np.packbits(parities, bitorder="little").view("<u8")


class _ShardEntries:
    """The prefix entries of one shard, indexed in document and line order."""

    def __init__(self, columns: parcels.Parcel, threshold: Fraction):
        doc_ids, places, digests, sizes, tokens, positions, sliced, sketches = columns
        order = np.lexsort((positions, places, doc_ids))
        order = order[is_run_start(doc_ids[order], places[order], positions[order])]
        self.doc_ids = doc_ids[order]
        self.places = places[order]
        self.digests = digests[order]
        self.sizes = sizes[order]
        self.tokens = tokens[order]
        self.positions = positions[order]
        self.sliced = sliced[order]
        self.sketches = sketches.view(np.uint64)
        cell_offsets = lengths_to_offsets(_cell_counts(sizes))
        self.cell_starts = cell_offsets[order]
        self.cells = np.diff(cell_offsets)[order]
        self.folded = reduce_rows(np.bitwise_xor, self.sketches, cell_offsets)[order]
        self.part = threshold.numerator
        self.whole = threshold.denominator

    def without_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Split the entry indices into distinct entries and exact duplicates.

        Returns the first entry of each set per token, sorted by token and size, and one entry for
        each duplicate line.
        """
        tiebreak = self.digests & ((1 << _DIGEST_BITS) - 1)
        order = np.argsort(self._key(self.tokens, self.sizes) | tiebreak, kind="stable")
        dedup_keys = (
            self.tokens,
            self.sizes,
            self.positions,
            self.digests,
            self.folded,
        )
        is_first = is_run_start(*(column[order] for column in dedup_keys)) & (
            self.sizes[order] > 0
        )
        return order[is_first], order[~is_first & (self.positions[order] == 0)]

    def compare(self, entries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find candidate pairs among ``entries``, which must be sorted by token and size.

        Returns, per entry, its earliest candidate, the number of earlier candidates found, whether
        it is in any candidate pair, and whether its search stopped at the candidate limit.
        """
        tokens = self.tokens[entries]
        sizes = self.sizes[entries]
        folded = self.folded[entries]
        partners = entries.copy()
        earlier_counts = np.zeros(len(entries), np.int64)
        pair_counts = np.zeros(len(entries), np.int64)
        truncated = np.zeros(len(entries), bool)
        max_partner_size = self._largest_partner(entries)
        distance_budget = (
            sizes * (self.whole - self.part) / (self.whole + self.part) + 1e-6
        )

        def compare_pairs(small: np.ndarray, large: np.ndarray) -> None:
            max_distance = distance_budget[small] + distance_budget[large]
            passed = np.flatnonzero(
                np.bitwise_count(folded[small] ^ folded[large]) <= max_distance
            )
            passed = passed[sizes[small[passed]] <= max_partner_size[large[passed]]]
            if len(passed):
                distances = self._distances(
                    entries[small[passed]], entries[large[passed]]
                )
                passed = passed[distances <= max_distance[passed]]
                for current, other in (
                    (small[passed], large[passed]),
                    (large[passed], small[passed]),
                ):
                    np.minimum.at(partners, current, entries[other])
                    np.add.at(
                        earlier_counts,
                        current,
                        (entries[other] < entries[current]).astype(np.int64),
                    )
                    np.add.at(pair_counts, current, 1)

        # Compare each entry with the larger ones after it, up to its length and position bound.
        keys = self._key(tokens, sizes)
        ends = np.searchsorted(keys, self._key(tokens, max_partner_size), "right")
        active, step = np.arange(len(entries)), 1
        while len(active := active[active + step < ends[active]]):
            compare_pairs(active, active + step)
            if step % _MAX_PARTNERS_CHECKED == 0:
                truncated[active] = pair_counts[active] >= _MAX_PARTNERS_CHECKED
                active = active[~truncated[active]]
            step += 1

        # In truncated token groups, try the earliest line: it is most likely to resolve all the rest.
        hot_entries = np.flatnonzero(
            (pair_counts > 0) & np.isin(tokens, tokens[truncated])
        )
        hot_entries = hot_entries[
            np.lexsort((entries[hot_entries], tokens[hot_entries]))
        ]
        group_offsets = run_offsets(tokens[hot_entries])
        earliest = np.repeat(hot_entries[group_offsets[:-1]], np.diff(group_offsets))
        compare_pairs(
            np.minimum(hot_entries, earliest), np.maximum(hot_entries, earliest)
        )
        return partners, earlier_counts, pair_counts > 0, truncated

    def _largest_partner(self, entries: np.ndarray) -> np.ndarray:
        """Return the maximum candidate set size allowed by the length and position filters.

        If this is the first token two sets share, they can only overlap from this position on.
        """
        max_overlap = self.sizes[entries] - self.positions[entries]
        return max_overlap * (self.whole + self.part) // self.part - self.sizes[entries]

    def _distances(self, small: np.ndarray, large: np.ndarray) -> np.ndarray:
        """Return sketch Hamming distances, XOR-folding the wider sketch to the narrower width."""
        small_widths = self.cells[small]
        large_widths = self.cells[large]
        offsets = lengths_to_offsets(small_widths)
        cells = self.sketches[concat_ranges(self.cell_starts[small], small_widths)]
        targets = np.repeat(offsets[:-1], large_widths) + (
            concat_ranges(0, large_widths) & np.repeat(small_widths - 1, large_widths)
        )
        np.bitwise_xor.at(
            cells,
            targets,
            self.sketches[concat_ranges(self.cell_starts[large], large_widths)],
        )
        return reduce_rows(np.add, np.bitwise_count(cells).astype(np.int64), offsets)

    @staticmethod
    def _key(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            tokens << _SIZE_BITS | np.clip(sizes, 0, (1 << _SIZE_BITS) - 1)
        ) << _DIGEST_BITS
