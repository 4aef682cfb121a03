"""Cached token counting, so that no text is encoded twice by the same tokenizer."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
)

from sluicebox.execution import checkpoint_with_metrics, materialize
from sluicebox.llm.frames import Columns, map_partitions, select_texts
from sluicebox.llm.tokenizing import ENCODE_BATCH_BYTES, Tokenizer
from sluicebox.operators.joins import can_broadcast, lookup, estimate_size_bytes
from sluicebox.sources import files

_COUNTS_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full text.

    Counts are cached as Parquet in ``cache_dir``, keyed by the tokenizer version and the digest of
    the normalized text. Only distinct uncached texts are encoded, and their counts are appended
    before this function returns. Interrupted or concurrent runs leave the cache usable.

    Null text is treated as empty. Duplicate rows and rows with null ids each produce an output row.
    Empty input gives empty output.

    Args:
        normalize: Transforms texts before hashing and counting, for a corpus that will be
            normalized the same way before training. By default, texts are counted unchanged.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer(spark, tokenizer_path)
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.version}"
    files.make_folder(spark, partition_dir)

    texts = select_texts(docs)
    if normalize:
        texts = texts.withColumn("text", coalesce(normalize(col("text")), lit("")))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, "digest"))

    cache_misses = (
        digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_dir), "digest", "left_anti")
    )
    cache_misses, metrics = checkpoint_with_metrics(
        cache_misses, size=estimate_size_bytes(cache_misses)
    )
    if metrics["size"]:
        counts = _encode_and_count(
            _get_uncached_texts(cache_misses, metrics["size"], texts), tokenizer
        )
        counts.write.mode("append").parquet(partition_dir)
    return lookup(
        digests, _read_cached_counts(spark, partition_dir).distinct(), ["digest"]
    ).drop("digest")


def _read_cached_counts(spark: SparkSession, partition_dir: str) -> DataFrame:
    return spark.read.schema(_COUNTS_SCHEMA).parquet(partition_dir)


def _get_uncached_texts(
    cache_misses: DataFrame, size_bytes: int, texts: DataFrame
) -> DataFrame:
    """Return one text per uncached digest, deduplicating before the only shuffle of text data."""
    if can_broadcast(texts.sparkSession, size_bytes):
        texts = texts.join(broadcast(cache_misses), "digest", "left_semi")
    return (
        texts.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(cache_misses, "digest")
    )


def _encode_and_count(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = tokenizer.load()
        for batch in batches:
            yield {
                "digest": batch["digest"],
                "n_tokens": np.diff(encode(batch["text"])[1]),
            }

    return map_partitions(
        texts, count_partition_tokens, _COUNTS_SCHEMA, ENCODE_BATCH_BYTES
    )
