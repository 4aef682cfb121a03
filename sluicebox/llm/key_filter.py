"""A fixed-size Bloom filter for map-side filtering before an exact join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from sluicebox.llm.arrays import mix64
from sluicebox.llm.frames import Columns, map_batches

# Four million 64-bit cells, regardless of the key count. Above about 50 million keys the false
# positive rate keeps rising, which hurts performance but does not affect results.
_CELL_BITS = 22


class BloomFilter:
    """Tests membership in a ``bigint`` column, with no false negatives and few false positives."""

    def __init__(self, rows: DataFrame, column: str):
        def hash_keys(batch: pa.RecordBatch) -> Columns:
            cells, masks = _cells_and_masks(batch[column].to_numpy())
            return {"cell": cells, "bits": masks}

        key_masks = map_batches(
            rows.select(column).dropna(), hash_keys, "cell long, bits long"
        )
        cell_masks = key_masks.groupBy("cell").agg(bit_or("bits")).toArrow()
        sc = rows.sparkSession.sparkContext
        self._filled = sc.broadcast(
            [values.to_numpy() for values in cell_masks.columns]
        )

    def load(self) -> Callable[[np.ndarray], np.ndarray]:
        """Load the broadcast filter inside a task and return a vectorized membership test."""
        bitset = np.zeros(1 << _CELL_BITS, np.int64)
        bitset.put(*self._filled.value)

        def might_contain(keys: np.ndarray) -> np.ndarray:
            cells, masks = _cells_and_masks(keys)
            return bitset[cells] & masks == masks

        return might_contain


def _cells_and_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and the mask of its three bits in that cell."""
    hashes = mix64(keys)
    cells = (hashes >> (64 - _CELL_BITS)).view(np.int64)
    hashes = hashes.view(np.int64)
    return cells, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (
        hashes >> 12 & 63
    )
