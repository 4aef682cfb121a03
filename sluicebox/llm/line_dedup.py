"""Corpus-wide deduplication of exact and near-duplicate lines.

A single earlier match is enough to remove a line, so verification runs in two passes. Each line is
first checked against its most likely candidates, and only unmatched lines are checked against the
rest. A cluster of near-duplicates therefore needs a linear rather than quadratic number of pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
)

from sluicebox.execution import materialize, get_shuffle_partitions
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.llm import parcels
from sluicebox.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from sluicebox.llm.frames import (
    ROW_KEY_COLUMNS,
    Columns,
    with_row_key,
    select_keyed_texts,
    map_batches,
    map_partitions,
    select_and_cast,
    checkpoint_and_release,
)
from sluicebox.llm.key_filter import BloomFilter
from sluicebox.llm.line_sets import LINE_BITS, WordFrequencySketch
from sluicebox.llm.prefix_join import (
    SEARCH_RESULT_SCHEMA,
    build_prefix_entries,
    search_shard,
)
from sluicebox.operators.joins import JoinKeyHistogram, equi_join, lookup

_LINE_KEY = ["doc_id", "place"]
_PARTNER_KEY = ["partner_id", "partner_place"]
_WORDS_PER_SHARD = 1_000_000


def find_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    slice_size: int = 100_000,
    cell_bits: int = 22,
) -> DataFrame:
    """Return each affected document's key and its zero-based duplicate line numbers as ``removed``.

    Text is split into lines on line feeds, and lines into words on ASCII whitespace, with A-Z
    lowercased. A line is a duplicate if its word set has a Jaccard similarity of at least
    ``threshold`` with that of any earlier line, even one that is itself a duplicate. Lines are
    ordered by ``doc_id``, then by line number.

    Lines without words and rows with a null id never match. Different texts with the same id are
    ordered by their hash. Rows with the same id and text are treated as one document.

    Args:
        slice_size: Approximate maximum number of lines a task receives for a single word.
        cell_bits: Sets the size of the broadcast word frequency table to ``2 ** cell_bits`` bytes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator()
    texts = select_keyed_texts(docs).dropna()
    frequencies = WordFrequencySketch(texts, cell_bits)
    num_shards = max(
        math.ceil(frequencies.words / _WORDS_PER_SHARD),
        get_shuffle_partitions(docs.sparkSession),
    )

    def index_batch(batch: pa.RecordBatch) -> Columns:
        return build_prefix_entries(
            frequencies.line_sets(batch), ratio, num_shards, slice_size
        )

    entries = map_batches(
        texts, index_batch, parcels.PARCEL_SCHEMA, batch_bytes=6 << 20
    )
    search_results = checkpoint_and_release(
        parcels.map_shards(
            entries,
            lambda _, received: search_shard(received, ratio),
            SEARCH_RESULT_SCHEMA,
        )
    )
    top_candidates = checkpoint_and_release(
        search_results.select(*_LINE_KEY, *_PARTNER_KEY).dropna().distinct()
    )
    postings = materialize(
        search_results.filter("listed").drop("copy", "listed", *_PARTNER_KEY)
    )
    candidate_keys = top_candidates.select(*_LINE_KEY).union(
        top_candidates.select(*_PARTNER_KEY)
    )
    required_keys = postings.select(*_LINE_KEY).union(candidate_keys)
    token_sets, size_bytes = _materialize_with_size(
        _build_token_sets(required_keys, texts, frequencies)
    )

    exact_duplicates = search_results.filter("copy").select(*_LINE_KEY)
    duplicates = checkpoint_and_release(
        exact_duplicates.union(
            _verify_candidates(top_candidates, token_sets, size_bytes, ratio)
        )
    )
    remaining_candidates = checkpoint_and_release(
        _find_remaining_candidates(postings, duplicates, ratio)
    )
    duplicates = duplicates.union(
        _verify_candidates(remaining_candidates, token_sets, size_bytes, ratio)
    )
    version = shiftright("place", LINE_BITS).alias("version")
    line_number = col("place").bitwiseAND((1 << LINE_BITS) - 1).cast("int")
    line_numbers = sort_array(collect_set(line_number)).alias("removed")
    return checkpoint_and_release(
        duplicates.groupBy("doc_id", version).agg(line_numbers)
    )


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from each row's text and report which were removed.

    Returns ``doc_id``, the deduplicated ``text``, the original ``n_lines``, ``n_removed`` and
    ``removed``. See :func:`find_repeated_lines` for the matching rules.

    Null text stays null and has zero lines. A text becomes empty if all its lines are removed.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    rewritten = _rewrite_texts(
        select_and_cast(docs, doc_id="long", text="string"), options
    )
    return rewritten.selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed)) AS n_removed", "removed"
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines as in :func:`dedup_lines`, preserving all input columns.

    Rows left without words are dropped, unless they had no words to begin with.
    """
    rewritten = _rewrite_texts(docs, options).filter(
        (size("removed") == 0) | col("worded")
    )
    text_index = docs.columns.index("text")
    column_names = [
        "text" if i == text_index else f"c{i}" for i in range(len(docs.columns))
    ]
    return rewritten.select(*column_names).toDF(*docs.columns)


def _rewrite_texts(docs: DataFrame, options: dict) -> DataFrame:
    joined = equi_join(
        with_row_key(docs),
        find_repeated_lines(docs, **options),
        ROW_KEY_COLUMNS,
        "left",
    )
    lines = split(col(f"c{docs.columns.index('text')}").cast("string"), "\n")
    line_numbers = sequence(lit(0), array_size("lines") - 1)
    retained_lines = transform(
        array_except(line_numbers, "removed"), lambda i: get("lines", i)
    )
    # Exploding a single-element array stops Spark from recomputing lines and text at every use.
    return (
        joined.withColumn("removed", coalesce("removed", array()))
        .withColumn("lines", explode(array(lines)))
        .withColumn("text", explode(array(array_join(retained_lines, "\n"))))
        .withColumn("n_lines", coalesce(array_size("lines"), lit(0)).cast("long"))
        .withColumn("worded", col("text").rlike(r"\S"))
    )


def _build_token_sets(
    line_keys: DataFrame, texts: DataFrame, frequencies: WordFrequencySketch
) -> DataFrame:
    """Compute ``tokens`` for the given lines, plus any Bloom filter false positives."""
    keys = line_keys.distinct().selectExpr(
        "explode(array(doc_id, doc_id ^ place)) AS key"
    )
    bloom_filter = BloomFilter(keys, "key")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        might_contain = bloom_filter.load()
        for batch in batches:
            sets = frequencies.line_sets(
                batch.filter(might_contain(batch["doc_id"].to_numpy()))
            )
            selected = np.flatnonzero(might_contain(sets.doc_ids ^ sets.places))
            sizes = np.diff(sets.offsets)[selected]
            tokens = to_list_array(
                sets.tokens[concat_ranges(sets.offsets[selected], sizes)],
                lengths_to_offsets(sizes),
            )
            yield {
                "doc_id": sets.doc_ids[selected],
                "place": sets.places[selected],
                "tokens": tokens,
            }

    return map_partitions(
        texts, tokenize_partition, "doc_id long, place long, tokens array<long>"
    )


def _materialize_with_size(token_sets: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the token sets to shared storage and estimate their in-memory size in bytes."""
    observation = Observation()
    size_bytes = sum_or_zero(expr("8L * size(tokens) + 48"))
    return (
        materialize(token_sets.observe(observation, size_bytes.alias("size"))),
        observation.get["size"],
    )


def _find_remaining_candidates(
    postings: DataFrame, duplicates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return candidate pairs for the ``open`` postings of lines not yet marked as duplicates.

    Pairs must pass both the positional filter and the bitmap filter.
    """
    unmatched = (
        postings.filter("open").join(duplicates, _LINE_KEY, "left_anti").drop("open")
    )
    partners = postings.selectExpr(
        "token",
        "doc_id AS partner_id",
        "place AS partner_place",
        "struct(size, position, sketch) AS other",
    )
    numerator = ratio.numerator
    denominator = ratio.denominator
    pairs = lookup(partners, unmatched, ["token"], "inner", derived=True).filter(
        f"""(partner_id < doc_id OR partner_id = doc_id AND partner_place < place)
        AND least(size - position, other.size - other.position) * {denominator + numerator}
            >= (size + other.size) * {numerator}
        AND bit_count(sketch ^ other.sketch) * {denominator + numerator}L
            <= (size + other.size) * {denominator - numerator}"""
    )
    return pairs.select(*_LINE_KEY, *_PARTNER_KEY).distinct()


def _verify_candidates(
    pairs: DataFrame, token_sets: DataFrame, size_bytes: int, ratio: Fraction
) -> DataFrame:
    """Return the line key of each pair whose full token sets meet the Jaccard threshold.

    Both join keys are skewed: the earliest line in a cluster is the partner of all the others, and
    a line just below the threshold for a cluster is paired with every member.
    """
    token_sets = token_sets.dropDuplicates(_LINE_KEY)
    histogram = JoinKeyHistogram(pairs, _LINE_KEY, _PARTNER_KEY)
    with_tokens = lookup(
        pairs, token_sets, _LINE_KEY, "inner", size=size_bytes, counts=histogram
    )
    joined = lookup(
        with_tokens,
        token_sets.toDF(*_PARTNER_KEY, "others"),
        _PARTNER_KEY,
        "inner",
        size=size_bytes,
        counts=histogram,
    )
    overlap = size(array_intersect("tokens", "others")).cast("long")
    total_size = (size("tokens") + size("others")).cast("long")
    is_similar = (
        overlap * (ratio.denominator + ratio.numerator) >= total_size * ratio.numerator
    )
    return joined.filter(is_similar).select(*_LINE_KEY)
