import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import parcels
from sluicebox.llm.arrays import lengths_to_offsets, sorted_unique_per_row
from sluicebox.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    split_lines,
    split_words,
)
from tests.llm import plain

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aaaaAb1É.\0  \t\n\x0b😀", max_size=60), max_size=6
)


@hypothesis_settings
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(texts):
    for char_table, reference_split in (
        (WHITESPACE_TABLE, plain.lower_words),
        (ALPHANUMERIC_TABLE, plain.alphanumeric_words),
    ):
        actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], char_table)
        assert actual.counts.tolist() == [len(reference_split(text)) for text in texts]
        words = [word for text in texts for word in reference_split(text)]
        assert (
            len(set(zip(words, actual.hashes)))
            == len(set(words))
            == len(set(actual.hashes))
        )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


@hypothesis_settings
@given(texts)
def test_splits_lines_on_line_feeds(texts):
    words, offsets = split_lines(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(words.counts, offsets[1:])[:-1]]
    assert actual == [
        [len(plain.words(line)) for line in (t or "").split("\n")] for t in texts
    ]


def test_sorted_unique_per_row_preserves_row_boundaries_in_large_batches():
    rows = [[7, 3, 7]] * 300 + [[]] * 255 + [[7]] + [[]] * 255 + [[7]]
    elements = np.array(sum(rows, []), np.uint64)
    lengths = [len(row) for row in rows]
    values, offsets = sorted_unique_per_row(elements, lengths_to_offsets(lengths))
    actual = [part.tolist() for part in np.split(values, offsets[1:-1])]
    assert actual == [sorted(set(row)) for row in rows]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_partition_by_shard_preserves_values_and_order(records):
    shards, values = np.array(records, np.int64).reshape(-1, 2).T
    partitioned = parcels.partition_by_shard(
        shards, lambda indices: [values[indices], indices[:0]]
    )
    actual = {
        s: parcels.deserialize_parcel(parcel)[0].tolist()
        for s, parcel in zip(*partitioned.values())
    }
    assert actual == {shard: [v for s, v in records if s == shard] for shard in shards}
