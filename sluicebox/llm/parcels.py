"""Shuffle millions of small integer records as a few compressed rows.

Spark's per-row shuffle overhead exceeds the cost of processing a word in NumPy. Each task therefore
serializes all its records for a shard into one binary payload, a *parcel*, for Spark to shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sluicebox.llm.arrays import run_offsets
from sluicebox.llm.frames import Columns, make_batch_builder

PARCEL_SCHEMA = "shard long, parcel binary"

Parcel = Sequence[np.ndarray]


def partition_by_shard(
    shard_ids: np.ndarray, build_parcel: Callable[[np.ndarray], Parcel]
) -> Columns:
    """Build one ``PARCEL_SCHEMA`` row per shard.

    ``build_parcel`` receives the indices of each shard's records in ascending order.
    """
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shard_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    parcels = [
        _serialize_parcel(build_parcel(order[start:end]), compressor)
        for start, end in zip(offsets, offsets[1:])
    ]
    return {"shard": shard_ids[order[offsets[:-1]]].astype(np.int64), "parcel": parcels}


def partition_columns_by_shard(shard_ids: np.ndarray, columns: Parcel) -> Columns:
    return partition_by_shard(
        shard_ids, lambda indices: [column[indices] for column in columns]
    )


def deserialize_parcel(parcel: bytes) -> list[np.ndarray]:
    """Decode a parcel into columns of signed 64-bit integers."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel), np.uint8
    )
    columns = []
    while len(data):
        byte_width, length = data[:16].view(np.int64).tolist()
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte_index, plane in enumerate(
            data[16 : 16 + byte_width * length].reshape(byte_width, length)
        ):
            value_bytes[:, byte_index] = plane
        columns.append(value_bytes.view("<i8").ravel())
        data = data[16 + byte_width * length :]
    return columns


def concat_parcels(parcels: Iterable[Parcel]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parcels)]


def map_shards(
    parcels: DataFrame, func: Callable[[int, Iterator[Parcel]], Columns], schema: str
) -> DataFrame:
    """Call ``func`` with each shard's id and a lazy iterator over its deserialized parcels."""
    to_batch = make_batch_builder(schema)

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        deserialized = (
            deserialize_parcel(parcel.as_py())
            for batch in batches
            for parcel in batch["parcel"]
        )
        yield to_batch(func(key[0].as_py(), deserialized))

    return parcels.groupBy("shard").applyInArrow(process_shard, schema)


def _serialize_parcel(columns: Parcel, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each column one byte plane at a time, omitting all-zero high-order planes."""
    stream, blocks = compressor.compressobj(), []
    for column in columns:
        values = column.astype("<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        blocks.append(
            stream.compress(np.array([byte_width, len(values)], np.int64).tobytes())
        )
        for byte_index in range(byte_width):
            blocks.append(
                stream.compress(
                    np.ascontiguousarray(values.view(np.uint8)[byte_index::8])
                )
            )
            blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*blocks, stream.flush()])
