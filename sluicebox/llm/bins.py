"""Bin packing for one bounded shard: best-fit decreasing, then a swap-based local search.

A bin is a list of item sizes. Sets of sizes are stored as integer bitsets.
"""

import bisect
import heapq
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect.bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(position)
        bins[bin_id].append(size)
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    return bins


def consolidate_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until the bin count is minimal or no exchange helps.

    An exchange swaps one or two items for up to two others, shifting load from an emptier bin to a
    fuller one. Each exchange increases the sum of squared loads, which guarantees termination and
    concentrates the free space in fewer bins until they are empty.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the unprocessed bins. Return whether any item moved."""
    loads = [sum(items) for items in bins]
    index = _ExchangeIndex()
    moved = False
    for bin_id, items in enumerate(bins):
        index.offer(bin_id, items)
    heap = sorted((-load, bin_id) for bin_id, load in enumerate(loads))
    while heap:
        neg_load, target = heapq.heappop(heap)
        if -neg_load != loads[target] or not neg_load:
            continue
        index.offer(target, [])
        while exchange := _find_best_exchange(
            bins[target], capacity - loads[target], index.totals
        ):
            total_in, total_out = exchange
            source = min(
                index.holders[total_in], key=lambda bin_id: (loads[bin_id], bin_id)
            )
            outgoing = _pop_items_with_total(total_out, bins[target])
            incoming = _pop_items_with_total(total_in, bins[source])
            bins[target] += incoming
            bins[source] += outgoing
            loads[target], loads[source] = sum(bins[target]), sum(bins[source])
            index.offer(source, bins[source])
            heapq.heappush(heap, (-loads[source], source))
            moved = True
    return moved


def _totals(items: Bin) -> set[int]:
    """Return all subset sums of one or two items."""
    counts = Counter(items)
    doubled_sizes = (2 * size for size, count in counts.items() if count > 1)
    return {*counts, *doubled_sizes, *map(sum, itertools.combinations(counts, 2))}


def _find_best_exchange(
    items: Bin, free_space: int, available_totals: int
) -> tuple[int, int] | None:
    """Return the (incoming, outgoing) totals that fill the most free space, or None if none fit.

    The outgoing total is 0 for a one-way move.
    """
    outgoing_totals = sum(1 << total for total in _totals(items)) | 1
    for gain in range(free_space, 0, -1):
        if candidates := (outgoing_totals << gain) & available_totals:
            total_in = candidates.bit_length() - 1
            return total_in, total_in - gain
    return None


def _pop_items_with_total(total: int, items: Bin) -> Bin:
    seen = {0}
    for size in items:
        if total - size in seen:
            selected = [item for item in (size, total - size) if item]
            for item in selected:
                items.remove(item)
            return selected
        seen.add(size)
    return []


class _ExchangeIndex:
    """Inverted index from one- or two-item totals to the unprocessed bins that can supply them."""

    def __init__(self):
        self.totals = 0
        self.holders = defaultdict(set)
        self._offers = defaultdict(set)

    def offer(self, bin_id: int, items: Bin) -> None:
        """Replace a bin's indexed totals with those of ``items``."""
        new_totals = _totals(items)
        for total in new_totals ^ self._offers[bin_id]:
            bin_ids = self.holders[total]
            if bin_ids <= {bin_id}:
                self.totals ^= 1 << total
            bin_ids ^= {bin_id}
        self._offers[bin_id] = new_totals
