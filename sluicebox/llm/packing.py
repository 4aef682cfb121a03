"""Pack documents into fixed-length training sequences, splitting only those that are too long."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluicebox.execution import checkpoint_with_metrics
from sluicebox.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from sluicebox.llm.bins import best_fit_decreasing, consolidate_bins
from sluicebox.llm.frames import Columns, map_partitions, select_texts
from sluicebox.llm.tokenizing import ENCODE_BATCH_BYTES, Tokenizer


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null id are processed like any other row.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = tokenizer.load()
        for batch in batches:
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary(ids.astype("<u4", copy=False), piece_offsets),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        select_texts(docs), tokenize_and_split, schema, ENCODE_BATCH_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 10_000
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Pieces are randomly partitioned into shards of about ``shard_pieces``, each packed using best
    fit and local search. This concentrates a shard's unused capacity in its least full sequence, so
    those sequences are repacked together. Offsets are contiguous from 0, and pieces of equal length
    are interchangeable.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Other columns are
    preserved, except that any existing ``sequence_id`` or ``offset`` is replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # The generated id distinguishes identical rows. It is nondeterministic, so checkpoint it first.
    shard_key = xxhash64(monotonically_increasing_id()).alias("lot")
    pending, metrics = checkpoint_with_metrics(
        pieces.select(struct("*").alias("piece"), "length", shard_key),
        count=count("*"),
        fitting=count_if(col("length").between(1, capacity)),
    )
    if metrics["fitting"] < metrics["count"]:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    num_shards = max(math.ceil(metrics["count"] / shard_pieces), 1)
    packed = _pack_shards(pending, range(num_shards), capacity, shard_pieces)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``length``, ``doc_ids`` and ``ids``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        )
    )


def _pack_shards(
    pending: DataFrame, shard_ids: range, capacity: int, shard_pieces: int
) -> DataFrame:
    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _place(shard.drop_columns("shard"), key[0].as_py() << 32, capacity)

    new_fields = StructType.fromDDL("sequence_id long, offset long, leftover boolean")
    sharded = pending.withColumn(
        "shard", pmod("lot", lit(len(shard_ids))) + shard_ids.start
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, StructType([*pending.schema, *new_fields])
    )
    if len(shard_ids) == 1:
        return packed
    packed, metrics = checkpoint_with_metrics(packed, count=count_if("leftover"))
    num_repack_shards = math.ceil(metrics["count"] / shard_pieces)
    if not 0 < num_repack_shards < len(shard_ids):
        return packed
    leftovers = packed.filter("leftover").select(*pending.columns)
    repacked = _pack_shards(
        leftovers,
        range(shard_ids.stop, shard_ids.stop + num_repack_shards),
        capacity,
        shard_pieces,
    )
    return packed.filter("NOT leftover").unionByName(repacked)


def _place(shard: pa.Table, first_sequence_id: int, capacity: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("lot", "ascending")])
    bins = consolidate_bins(
        best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
    )
    bins.sort(key=sum)
    lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_indices = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    new_columns = {
        "sequence_id": first_sequence_id + bin_indices,
        "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]],
        "leftover": (bin_indices == 0) & (sum(bins[0]) < capacity),
    }
    length_order = np.argsort(lengths, kind="stable")
    for name, values in new_columns.items():
        shard = shard.append_column(name, pa.array(values[length_order]))
    return shard
