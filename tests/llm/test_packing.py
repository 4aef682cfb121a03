import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.bins import best_fit_decreasing, consolidate_bins
from sluicebox.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tests.llm import plain
from tests.llm.test_token_counts import WORDS, load_reference_encoder
from tests.support import to_multiset


def sequence_lengths(packed_pieces, capacity):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    lengths = {}
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=60)
    | st.lists(st.integers(4, 10), max_size=60)
)
def test_consolidation_preserves_items_and_never_degrades_packing(sizes):
    before = best_fit_decreasing(sizes, 20)
    after = consolidate_bins(before, 20)
    assert sorted(itertools.chain(*after)) == sorted(sizes)
    assert all(0 < sum(items) <= 20 for items in after) and len(after) <= len(before)
    assert sum(sum(items) ** 2 for items in after) >= sum(
        sum(items) ** 2 for items in before
    )


@pytest.mark.parametrize(
    "sizes, capacity", [([4, 4, 3, 3, 3, 3], 10), ([3, 3, 2, 2, 2, 2], 7)]
)
def test_consolidation_uses_fewer_bins_than_best_fit(sizes, capacity):
    bins = best_fit_decreasing(sizes, capacity)
    assert (len(bins), len(consolidate_bins(bins, capacity))) == (3, 2)


def test_packed_sequences_preserve_all_tokens(corpus):
    encode = load_reference_encoder(WORDS)
    capacity = 64
    docs = [(n, plain.generate_text(n, n)) for n in range(1, 40)] + [
        (40, plain.generate_text(0, 5000))
    ]
    docs += [(41, None), (42, ""), (None, "no id"), *[(43, "twice")] * 2]
    docs += [(44, "a " * 63), (45, "a " * 64)]
    packed_df = pack_pieces(
        tokenize_pieces(corpus(docs), WORDS, capacity, 1), capacity, shard_pieces=100
    )
    pieces = packed_df.collect()

    tokens = [(doc_id, [*encode(text or ""), 1]) for doc_id, text in docs]
    assert to_multiset(
        (*piece[:4], tuple(np.frombuffer(piece.ids, "<u4"))) for piece in pieces
    ) == to_multiset(
        (doc_id, index, index * capacity, len(chunk), chunk)
        for doc_id, ids in tokens
        for index, chunk in enumerate(itertools.batched(ids, capacity))
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == len(sequence_lengths(pieces, capacity))
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_sharded_packing_of_duplicate_rows_is_near_optimal(frame):
    piece_lengths = random.Random(0).choices(range(1, 30), k=4000)
    pieces_df = frame(
        "length long, offset string, lot int",
        [(length, "x", 0) for length in piece_lengths],
    )
    packed_lengths = sequence_lengths(
        pack_pieces(pieces_df, 100, shard_pieces=200).collect(), 100
    )
    assert sum(packed_lengths) == sum(piece_lengths) > 100 * (len(packed_lengths) - 2)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(frame, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(frame("length long", [(length,)]), 10)
