"""DataFrame helpers for selecting corpus columns, mapping Arrow batches and filtering by key."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.execution import checkpoint
from sluicebox.operators.joins import equi_join

Columns = Mapping[str, Any]

# Identifies rows even when ids are duplicated or null; rows with the same id and text share a key.
ROW_KEY_COLUMNS = ["doc_id", "version"]
BATCH_BYTES = 2 << 20


def select_and_cast(df: DataFrame, **types: str) -> DataFrame:
    """Select and cast the named columns. If a name is duplicated, use its first occurrence."""
    renamed = _rename_by_position(df)
    return renamed.select(
        *[_first(df, name).cast(dtype).alias(name) for name, dtype in types.items()]
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return select_and_cast(docs, doc_id="long", text="string").fillna({"text": ""})


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY_COLUMNS`` and ``text``, replacing null text with an empty string."""
    return select_texts(docs).withColumn("version", _text_version_hash(col("text")))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY_COLUMNS``, renaming the input columns ``c0``, ``c1``... to avoid collisions."""
    doc_id = _first(docs, "doc_id").cast("long")
    text = _first(docs, "text").cast("string")
    return _rename_by_position(docs).withColumns(
        {"doc_id": doc_id, "version": _text_version_hash(text)}
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``ROW_KEY_COLUMNS``, preserving the input columns."""
    remaining = equi_join(
        with_row_key(docs),
        keys.select(*ROW_KEY_COLUMNS),
        ROW_KEY_COLUMNS,
        "left_anti",
        nulls_match=True,
    )
    return remaining.drop(*ROW_KEY_COLUMNS).toDF(*docs.columns)


def checkpoint_and_release(df: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files, which are no longer needed.

    Partitions much smaller than ``task_rows`` are coalesced in the result.
    """
    observation = Observation()
    observed = df.observe(observation, count("*").alias("rows"))
    checkpointed = checkpoint(observed)
    observed.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed.coalesce(observation.get["rows"] // task_rows + 1)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to non-empty Arrow batches of about ``batch_bytes``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, for a function that needs per-partition setup or aggregation."""
    to_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(to_batch, func(_resize_batches(batches, batch_bytes)))

    return df.mapInArrow(process_partition, schema)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named arrays or lists to a record batch with ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _resize_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in _split_batch(batch, target_bytes // 4):
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"c{position}" for position in range(len(df.columns))])


def _first(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(f"no column {name} among {df.columns}")
    return col(f"c{df.columns.index(name)}")


def _text_version_hash(text: Column) -> Column:
    """Return a 31-bit hash of the text."""
    return shiftrightunsigned(xxhash64(coalesce(text, lit(""))), 33)
