"""Score texts with a corpus-wide n-gram language model, sharded across Elias-Fano tries.

Smoothing merges weighted counts of all orders into the add-one unigram p(w). For trigrams:

    p(w | u v) = (p(w) + a c(v w) + b c(u v w)) / (1 + a c(v) + b c(u v))

The numerator depends only on n-grams ending in w, as does the denominator of the next word. Each
node stores the ratio of the two, and the log ratios sum to the log probability of a text (as in
Heafield, Koehn and Lavie, 2012). Each token therefore needs one lookup in one shard: Spark shuffles
tokens to their shards, and a task only loads the shard it is currently querying.
"""

import functools
import itertools
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from sluicebox.execution import get_shuffle_partitions, create_small_df
from sluicebox.llm import parcels
from sluicebox.llm.arrays import (
    combine,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from sluicebox.llm.frames import (
    Columns,
    select_keyed_texts,
    map_batches,
    map_partitions,
    checkpoint_and_release,
    select_texts,
)
from sluicebox.llm.key_filter import BloomFilter
from sluicebox.llm.ngram_trie import TrieLevel, Trie, write_trie
from sluicebox.llm.words import split_words
from sluicebox.sources import files
from sluicebox.workspace import scratch_path

# Log probabilities are quantized to integer multiples of this step.
QUANTIZATION_STEP = 1 / 64

# End-of-text token, also used as start padding. The most frequent words take the next ids by rank.
_END_TOKEN = 0
_HEAD_WORDS = (1 << 16) - 1
# In contexts, other words are hashed into an id range this many times the vocabulary size.
_ID_SPARSITY = 64
_NULL_ID_SENTINEL = -(1 << 63)
_BATCH_BYTES = 6 << 20
# Unigram scores are summed as integer multiples of this step, so summation order doesn't matter.
_FINE_QUANTIZATION_STEP = 2.0**-32
_TEXTS_PER_SHARD = 200_000

_METADATA_SCHEMA = """
    weights array<double>, tokens long, vocabulary long, shards long,
    head_words array<long>, head_counts array<long>, tries string
"""


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata needed by every task: totals, most frequent words and the trie directory.

    ``tokens`` and ``vocabulary`` are the total and distinct training token counts.
    ``head_counts`` starts with the count of the end token, which is the number of texts.
    """

    weights: Sequence[float]
    tokens: int
    vocabulary: int
    shards: int
    head_words: np.ndarray
    head_counts: np.ndarray
    tries: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the latest complete model that :func:`train_language_model` wrote to ``folder``."""
        metadata = spark.read.parquet(f"{folder}/description").first().asDict()
        arrays = {
            name: np.array(metadata[name], np.int64)
            for name in ("head_words", "head_counts")
        }
        return cls(**{**metadata, **arrays})

    def ngrams(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-gram columns (each token, then its preceding words) and the text offsets."""
        words = split_words(texts)
        hashes = words.hashes.view(np.int64)
        ranks = (
            pc.index_in(hashes, pa.array(self.head_words)).fill_null(-1).to_numpy() + 1
        )
        codes = np.where(ranks > 0, ranks, (words.hashes >> 2).view(np.int64) | 1 << 62)
        codes = np.insert(codes, words.offsets[1:], _END_TOKEN)
        offsets = lengths_to_offsets(words.counts + 1)
        ids = codes.copy()
        rare_indices = np.flatnonzero(codes > _HEAD_WORDS)
        ids[rare_indices] = (
            _HEAD_WORDS
            + 1
            + codes[rare_indices] % (_ID_SPARSITY * (self.vocabulary + 1))
        )
        positions = concat_ranges(0, np.diff(offsets))
        lags = range(1, len(self.weights) + 1)
        return [
            codes,
            *(np.where(positions < lag, _END_TOKEN, np.roll(ids, lag)) for lag in lags),
        ], offsets

    def shards_of(self, words: np.ndarray, previous_words: np.ndarray) -> np.ndarray:
        """Assign shards by word hash, salting frequent words with the previous word to avoid skew."""
        return combine(
            mix64(words), previous_words * (words <= _HEAD_WORDS)
        ) % np.uint64(self.shards)

    def unigram_counts(self, words: np.ndarray, shard_counts: np.ndarray) -> np.ndarray:
        return np.where(
            words <= _HEAD_WORDS,
            self.head_counts.take(words, mode="clip"),
            shard_counts,
        )

    def unigram_terms(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's numerator and the next word's denominator when no context matches.

        An end token has no successor, so it takes the denominator of its text's first word.
        """
        weights = np.where(words == _END_TOKEN, sum(self.weights), self.weights[0])
        return (counts + 1) / (self.tokens + self.vocabulary + 1), 1 + weights * counts

    def path(self, shard: int) -> str:
        return f"{self.tries}/shard-{shard}.arrow"


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    weights: Sequence[float] = (0.001, 0.01),
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Count every n-gram in the full texts and write them as tries to a shared ``folder``.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    Null text is treated as empty, duplicate rows count each time, and ids are ignored. A model
    trained on no texts gives every token probability 1. Without ``folder``, the model only lasts
    for the lifetime of the application.

    Args:
        weights: Weight of one occurrence of a bigram, a trigram and so on, relative to the unigram
            distribution. The model's order is ``len(weights) + 1``.
        shard_tokens: Approximate number of tokens per trie. A task builds each trie in memory.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("give a positive weight for each order from 2 on")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    folder = folder or scratch_path(spark)
    num_tokens, vocab_size, head_words, head_counts = _count_words(texts)
    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    trie_dir = files.make_folder(spark, f"{folder}/tries-{uuid.uuid4().hex[:12]}")
    fields = (
        list(map(float, weights)),
        num_tokens,
        vocab_size,
        num_shards,
        head_words,
        head_counts,
        trie_dir,
    )
    model = LanguageModel(*fields)
    order = len(weights) + 1

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        ngrams, _ = model.ngrams(batch["text"])
        ngram_counts = _sum_by_key([*ngrams, np.ones(len(ngrams[0]), np.int64)], order)
        return parcels.partition_columns_by_shard(
            model.shards_of(*ngram_counts[:2]), ngram_counts
        )

    def create_empty_parcels(batch: pa.RecordBatch) -> Columns:
        return parcels.partition_by_shard(
            batch["id"].to_numpy(), lambda indices: [indices[:0]] * (order + 1)
        )

    def build_shard(shard: int, partial_counts: Iterator[parcels.Parcel]) -> Columns:
        _build_trie(
            model,
            shard,
            _sum_by_key_incrementally(partial_counts, order, 2 * shard_tokens),
        )
        return {"shard": [shard]}

    # Write a file for every shard, so a missing file always means an error, not an empty shard.
    counts_df = map_batches(texts, count_ngrams, parcels.PARCEL_SCHEMA, _BATCH_BYTES)
    counts_df = counts_df.union(
        map_batches(
            spark.range(num_shards).coalesce(1),
            create_empty_parcels,
            parcels.PARCEL_SCHEMA,
        )
    )
    checkpoint_and_release(parcels.map_shards(counts_df, build_shard, "shard long"))
    metadata_df = create_small_df(spark, [fields], _METADATA_SCHEMA)
    files.replace_output(metadata_df, f"{folder}/description", "parquet")
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Both scores are the log10 probability of the whole text: ``base_score`` under the add-one
    unigram model, and ``score`` under the n-gram model, accurate to half a ``QUANTIZATION_STEP``
    per token. A token is known if it was seen in training. Null or empty text is scored as a single
    end token. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """

    def generate_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        may_be_duplicate = duplicate_id_filter.load()
        for batch in batches:
            # Unique ids need no version, which would otherwise be shuffled to every shard and back.
            doc_ids = batch["doc_id"].to_numpy()
            yield build_queries(
                batch["text"],
                [doc_ids, batch["version"].to_numpy() * may_be_duplicate(doc_ids)],
            )

    def build_queries(texts: pa.Array, keys: Sequence[np.ndarray]) -> Columns:
        ngrams, offsets = model.ngrams(texts)
        rows = offsets_to_row_indices(offsets)

        def build_parcel(indices: np.ndarray) -> parcels.Parcel:
            run_bounds = run_offsets(rows[indices])
            source_rows = rows[indices[run_bounds[:-1]]]
            return [
                *(key[source_rows] for key in keys),
                np.diff(run_bounds),
                *(column[indices] for column in ngrams),
            ]

        return parcels.partition_by_shard(model.shards_of(*ngrams[:2]), build_parcel)

    def execute_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            query_rows = zip(batch["shard"].to_pylist(), batch["parcel"].to_pylist())
            partial_sums = parcels.concat_parcels(
                _look_up_ngrams(
                    model,
                    shard,
                    parcels.concat_parcels(
                        parcels.deserialize_parcel(row[1]) for row in group
                    ),
                )
                for shard, group in itertools.groupby(query_rows, lambda row: row[0])
            )
            key_hashes = combine(mix64(partial_sums[0]), partial_sums[1])
            yield parcels.partition_columns_by_shard(
                key_hashes % np.uint64(num_text_shards), partial_sums
            )

    texts = select_keyed_texts(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(_NULL_ID_SENTINEL))
    )
    num_text_shards = max(
        texts.count() // _TEXTS_PER_SHARD, get_shuffle_partitions(docs.sparkSession)
    )
    duplicate_id_filter = BloomFilter(
        texts.groupBy("doc_id").count().filter("count > 1"), "doc_id"
    )
    queries_df = map_partitions(
        texts, generate_queries, parcels.PARCEL_SCHEMA, _BATCH_BYTES
    )
    # Any task can open any trie, so a skewed shard's queries can be split across partitions.
    rebalanced_df = queries_df.hint("rebalance", "shard").sortWithinPartitions("shard")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return parcels.map_shards(
        map_partitions(rebalanced_df, execute_queries, parcels.PARCEL_SCHEMA),
        _compute_scores,
        schema,
    )


def _compute_scores(shard: int, answers: Iterator[parcels.Parcel]) -> Columns:
    doc_ids, _, row_counts, *sums = _sum_by_key(
        _sum_by_key_incrementally(answers, 2, 3 * _TEXTS_PER_SHARD), 2
    )
    # Duplicate rows were summed together. Each has one end token, which gives the row count.
    token_counts, unknown_counts, unigram_costs, ngram_costs = (
        np.repeat(total // row_counts, row_counts) for total in sums
    )
    doc_ids = np.repeat(doc_ids, row_counts)
    return {
        "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL),
        "n_tokens": token_counts,
        "n_known": token_counts - unknown_counts,
        "base_score": -unigram_costs * _FINE_QUANTIZATION_STEP,
        "score": np.minimum(-ngram_costs, 0) * QUANTIZATION_STEP,
    }


def _count_words(texts: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Return the token count, vocabulary size, and the most frequent words with their counts."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, counts = np.unique(split_words(batch["text"]).hashes, return_counts=True)
        is_end_token = np.arange(len(words) + 1) == len(words)
        words = pa.array(np.append(words.view(np.int64), 0), mask=is_end_token)
        return {"word": words, "count": np.append(counts, len(batch))}

    partial_counts_df = map_batches(
        texts, count_batch, "word long, count long", 2 * _BATCH_BYTES
    )
    counts_df = checkpoint_and_release(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size, num_end_tokens = counts_df.selectExpr(
        "sum(count)", "count(*)", "sum(count) FILTER (WHERE word IS NULL)"
    ).first()
    top_words = (
        counts_df.dropna().orderBy(desc("count"), "word").limit(_HEAD_WORDS).toArrow()
    )
    head_counts = np.append(num_end_tokens or 0, top_words["count"].to_numpy())
    return num_tokens or 0, vocab_size, top_words["word"].to_numpy(), head_counts


def _sum_by_key(columns: parcels.Parcel, keys: int) -> parcels.Parcel:
    """Group by the first ``keys`` columns and sum the remaining columns."""
    sort_order = np.argsort(
        functools.reduce(combine, columns[1:keys], mix64(columns[0]))
    )
    columns = [column[sort_order] for column in columns]
    group_starts = run_offsets(*columns[:keys])[:-1]
    sums = [np.add.reduceat(column, group_starts) for column in columns[keys:]]
    return [column[group_starts] for column in columns[:keys]] + sums


def _sum_by_key_incrementally(
    input_parcels: Iterator[parcels.Parcel], keys: int, max_pending_rows: int
) -> parcels.Parcel:
    """Merge parcels, summing by key once new rows exceed ``max_pending_rows`` to limit memory use."""
    buffer, pending_rows = [], 0
    for parcel in input_parcels:
        buffer.append(parcel)
        pending_rows += len(parcel[0])
        if pending_rows > max_pending_rows:
            buffer = [_sum_by_key(parcels.concat_parcels(buffer), keys)]
            pending_rows = 0
    return parcels.concat_parcels(buffer)


def _build_trie(model: LanguageModel, shard: int, ngram_counts: parcels.Parcel) -> None:
    words, *contexts, counts = ngram_counts
    roots, nodes = np.unique(words, return_inverse=True)
    root_counts = model.unigram_counts(
        roots, np.bincount(nodes, counts).astype(np.int64)
    )
    numerators, denominators = model.unigram_terms(roots, root_counts)
    has_successor, levels = roots != _END_TOKEN, []
    for context, weight, next_weight in zip(
        contexts, model.weights, [*model.weights[1:], 0]
    ):
        radix = context.max(initial=0) + 1
        children, nodes = np.unique(nodes * radix + context, return_inverse=True)
        parents, ids = np.divmod(children, radix)
        occurrences = np.bincount(nodes, counts)
        has_successor = has_successor[parents]
        numerators = numerators[parents] + weight * occurrences
        denominators = denominators[parents] + next_weight * occurrences * has_successor
        levels.append(
            TrieLevel(parents, ids, _quantize_log_ratios(numerators / denominators))
        )
    write_trie(model.path(shard), roots, root_counts, levels)


def _look_up_ngrams(
    model: LanguageModel, shard: int, queries: parcels.Parcel
) -> parcels.Parcel:
    """Look up n-grams in a shard and aggregate over each run of tokens from the same text.

    Returns the text's key; its end, total and unknown token counts; and its unigram and n-gram
    costs (quantized negative log scores).
    """
    doc_ids, versions, run_lengths, *ngrams = queries
    trie = Trie(model.path(shard))
    sort_order = np.argsort(ngrams[0])
    words, *contexts = (column[sort_order] for column in ngrams)
    roots, counts = trie.find_roots(words)
    counts = model.unigram_counts(words, counts)
    numerators, denominators = model.unigram_terms(words, counts)
    quantized_scores = trie.descend(
        roots, contexts, _quantize_log_ratios(numerators / denominators)
    )
    run_ids = offsets_to_row_indices(lengths_to_offsets(run_lengths))[sort_order]
    metrics = (
        words == _END_TOKEN,
        None,
        counts == 0,
        -np.log10(numerators) / _FINE_QUANTIZATION_STEP,
        -quantized_scores,
    )
    return [
        doc_ids,
        versions,
        *(np.rint(np.bincount(run_ids, metric)).astype(np.int64) for metric in metrics),
    ]


def _quantize_log_ratios(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(ratios) / QUANTIZATION_STEP).astype(np.int64)
