"""Detect benchmark contamination in documents, even when passages are reordered.

Documents and benchmark items are joined on *seeds* (word n-gram hashes). Candidate pairs that share
enough seeds are verified with greedy string tiling, and an item counts as leaked if its coverage
meets the threshold. Tiles consist of matching seeds, so the task that scans a document emits only
the words covered by a candidate seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sluicebox.execution import checkpoint, materialize
from sluicebox.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from sluicebox.llm.frames import (
    ROW_KEY_COLUMNS,
    Columns,
    select_keyed_texts,
    map_batches,
    map_partitions,
    select_and_cast,
    drop_rows_by_key,
)
from sluicebox.llm.key_filter import BloomFilter
from sluicebox.llm.tiling import greedy_string_tiling
from sluicebox.llm.words import (
    ALPHANUMERIC_TABLE,
    HashedWords,
    split_words,
    window_hashes,
)
from sluicebox.operators.joins import equi_join, lookup

MIN_MATCH, MIN_COVERAGE = 4, 0.5

_LEAKS_SCHEMA = """
    doc_id long, version long, item_id long, coverage double,
    tiles array<struct<item_word long, doc_word long, length long>>
"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find every benchmark item (``item_id``, ``text``) that has leaked into each document.

    Matching ignores case and ASCII punctuation. A tile is a shared run of at least ``min_match``
    words, and ``coverage`` is the fraction of the item's words covered by tiles. Returns the
    document key, ``item_id``, ``coverage`` and ``tiles``, with zero-based word positions.

    On either side, null text and text shorter than ``min_match`` words never match. Rows are
    deduplicated by id and text; null ids are treated like any other id.
    """
    return _find_excerpts_and_leaks(docs, benchmark, min_match, min_coverage)[1]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` per row, based on :func:`find_leaks`.

    ``coverage``, ``item_id`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. Clean rows get zero coverage and nulls. If the benchmark is empty, all
    rows are clean.
    """
    excerpts_df, leaks_df = _find_excerpts_and_leaks(
        docs, benchmark, min_match, min_coverage
    )
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    summary_df = leaks_df.groupBy(*ROW_KEY_COLUMNS).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return equi_join(
        excerpts_df.select(*ROW_KEY_COLUMNS),
        summary_df,
        ROW_KEY_COLUMNS,
        "left",
        nulls_match=True,
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.coverage, 0) AS coverage",
        "best.item_id",
        "best.tiles",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_leaks` reports as contaminated, preserving all columns."""
    return drop_rows_by_key(docs, find_leaks(docs, benchmark, **options))


def _find_excerpts_and_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return an excerpt for every input row, along with the detected leaks."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = checkpoint(_tokenize_benchmark(benchmark, min_match))
    seeds_df = items_df.select("item", posexplode("seeds").alias("position", "seed"))
    excerpts_df = materialize(
        _extract_excerpts(docs, BloomFilter(seeds_df, "seed"), min_match)
    )

    candidates_df = excerpts_df.filter("size(seeds) > 0")
    doc_seeds_df = candidates_df.select(
        *ROW_KEY_COLUMNS, explode(array_distinct("seeds")).alias("seed")
    )
    seed_index_df = _build_seed_index(seeds_df, min_match, min_coverage)
    pairs_df = (
        lookup(doc_seeds_df, seed_index_df, ["seed"], "inner", derived=True)
        .groupBy(*ROW_KEY_COLUMNS, "item")
        .agg(expr("sum(reach) >= max(lacking) AS enough"))
        .filter("enough")
    )
    passages_df = candidates_df.select(*ROW_KEY_COLUMNS, "places", "words").distinct()
    pairs_df = checkpoint(
        equi_join(pairs_df, passages_df, ROW_KEY_COLUMNS, "inner", nulls_match=True)
    )
    pairs_df = lookup(pairs_df, items_df.drop("seeds"), ["item"], "inner")
    scored_df = map_batches(
        pairs_df, lambda batch: _compute_tiles(batch, min_match), _LEAKS_SCHEMA
    )
    return excerpts_df, scored_df.filter(col("coverage") >= min_coverage)


def _extract_seeds(
    texts: pa.Array, ngram_size: int
) -> tuple[HashedWords, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the hashed words, seed start positions and seed hashes."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - ngram_size + 1, 0)
    )
    return words, starts, window_hashes(words.hashes, ngram_size)[starts]


def _tokenize_benchmark(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words, starts, seeds = _extract_seeds(batch["text"], ngram_size)
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "item_words": to_list_array(*words),
            "seeds": to_list_array(seeds, np.searchsorted(starts, words.offsets)),
        }

    items_df = select_and_cast(benchmark, item_id="long", text="string").distinct()
    items_df = items_df.withColumn("item", xxhash64("item_id", "text"))
    schema = "item long, item_id long, item_words array<long>, seeds array<long>"
    return map_batches(items_df, tokenize_batch, schema)


def _extract_excerpts(
    docs: DataFrame, seed_filter: BloomFilter, ngram_size: int
) -> DataFrame:
    """Extract each row's seeds that pass the benchmark Bloom filter, and the words they cover."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        might_contain = seed_filter.load()
        for batch in batches:
            words, starts, seeds = _extract_seeds(batch["text"], ngram_size)
            hits = np.flatnonzero(might_contain(seeds))
            positions = np.unique(starts[hits, None] + np.arange(ngram_size))
            counts = np.diff(np.searchsorted(positions, words.offsets))
            doc_positions = positions - np.repeat(words.offsets[:-1], counts)
            yield {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "seeds": to_list_array(
                    seeds[hits], np.searchsorted(starts[hits], words.offsets)
                ),
                "places": to_list_array(doc_positions, lengths_to_offsets(counts)),
                "words": to_list_array(
                    words.hashes[positions], lengths_to_offsets(counts)
                ),
            }

    schema = "doc_id long, version long, seeds array<long>, places array<long>, words array<long>"
    return map_partitions(select_keyed_texts(docs), process_partition, schema)


def _build_seed_index(
    seeds_df: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Build the inverted index from seeds to benchmark items for the candidate join.

    A common phrase would join every document containing it to every item containing it. To avoid
    that, each item's most frequent seeds are pruned and assumed to match, provided they cannot
    meet the coverage threshold on their own.

    ``reach`` is an upper bound on the number of item words a seed covers, and ``lacking`` is the
    number of words that must still be covered after counting the pruned seeds.
    """
    frequencies_df = seeds_df.groupBy("seed").agg(count("*").alias("spread"))
    sorted_seeds = sort_array(collect_list(struct("position", "seed", "spread"))).alias(
        "seeds"
    )
    item_seeds_df = (
        lookup(seeds_df, frequencies_df, ["seed"]).groupBy("item").agg(sorted_seeds)
    )
    word_count = size("seeds") + ngram_size - 1

    def max_seed_frequency(word_idx):
        start = greatest(word_idx - ngram_size + 1, lit(0))
        return array_max(F.slice("seeds", start + 1, word_idx - start + 1)["spread"])

    item_stats_df = item_seeds_df.withColumns(
        {
            "by_word": transform(sequence(lit(0), word_count - 1), max_seed_frequency),
            "needed": greatest(floor(word_count * min_coverage), lit(1)).cast("int"),
        }
    )
    frequency_cutoff = expr("explode(array(sort_array(by_word, false)[needed - 1]))")
    with_cutoff_df = item_stats_df.withColumn("cut", frequency_cutoff)
    return (
        with_cutoff_df.withColumn(
            "lacking", expr("needed - size(filter(by_word, spread -> spread > cut))")
        )
        .select("item", "lacking", "cut", inline("seeds"))
        .filter("spread <= cut")
        .groupBy("seed", "item", "lacking")
        .agg((count("*") * ngram_size).alias("reach"))
    )


def _compute_tiles(pairs: pa.RecordBatch, min_match: int) -> Columns:
    coverages, all_tiles = [], []
    for item_words, positions, doc_words in zip(
        pairs["item_words"], pairs["places"], pairs["words"]
    ):
        positions = positions.values.to_numpy()
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt = np.insert(doc_words.values.to_numpy().astype(object), gaps, None)
        positions = np.insert(positions, gaps, -1)
        tiles = greedy_string_tiling(item_words.as_py(), excerpt, min_match)
        coverages.append(sum(tile.length for tile in tiles) / len(item_words))
        all_tiles.append(
            [
                (item_start, positions[excerpt_start], length)
                for item_start, excerpt_start, length in tiles
            ]
        )
    keys = {name: pairs[name] for name in (*ROW_KEY_COLUMNS, "item_id")}
    return {**keys, "coverage": coverages, "tiles": all_tiles}
