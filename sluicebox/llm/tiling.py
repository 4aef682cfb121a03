"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# None marks a token that is unmatchable or already covered by a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common substring, down to ``min_length`` tokens.

    Tiles never overlap on either side. Ties are broken by earliest position in the item, then in
    the text. The search starts with a large window and halves it on each pass.
    """
    item, text, tiles = list(item), list(text), []
    window_size = max(len(item) // 2, min_length)
    while True:
        tiles += _mark_tiles(
            item,
            text,
            list(_find_maximal_matches(item, text, window_size)),
            window_size,
        )
        if window_size == min_length:
            return sorted(tiles)
        window_size = max(window_size // 2, min_length)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window that contains no None."""
    base_power = pow(_BASE, window_size, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - window_size] * base_power if run_length > window_size else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= window_size:
            yield end - window_size + 1, window_hash


def _find_maximal_matches(
    item: Tokens, text: Tokens, window_size: int
) -> Iterator[Tile]:
    def tokens_match(i: int, t: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= t < len(text)
        return in_bounds and item[i] is not None and item[i] == text[t]

    starts_by_hash = defaultdict(list)
    for i, window_hash in _rolling_hashes(item, window_size):
        starts_by_hash[window_hash].append(i)
    for t, window_hash in _rolling_hashes(text, window_size) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if not tokens_match(i - 1, t - 1):
                length = next(
                    n for n in itertools.count() if not tokens_match(i + n, t + n)
                )
                if length >= window_size:
                    yield Tile(i, t, length)


def _mark_tiles(
    item: Tokens, text: Tokens, matches: list[Tile], window_size: int
) -> Iterator[Tile]:
    """Mark and yield tiles longest first, requeuing the unmarked parts of overlapped matches."""
    heap = sorted((-length, i, t) for i, t, length in matches)
    while heap:
        neg_length, i, t = heapq.heappop(heap)
        length = -neg_length
        unmarked = [
            item[i + n] is not None and text[t + n] is not None for n in range(length)
        ]
        if all(unmarked):
            item[i : i + length] = text[t : t + length] = [None] * length
            yield Tile(i, t, length)
            continue
        for is_unmarked, run in itertools.groupby(range(length), unmarked.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= window_size:
                heapq.heappush(heap, (-len(offsets), i + offsets[0], t + offsets[0]))
