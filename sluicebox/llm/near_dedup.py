"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Identical shingle sets are deduplicated first. The join then links signatures within the Hamming
radius into candidate groups. Only those candidates are re-read to verify links on the full sets.
"""

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from sluicebox.execution import materialize
from sluicebox.llm.arrays import (
    combine,
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    to_list_array,
)
from sluicebox.llm.frames import (
    ROW_KEY_COLUMNS,
    Columns,
    with_row_key,
    map_batches,
    map_partitions,
    checkpoint_and_release,
    select_texts,
)
from sluicebox.llm.key_filter import BloomFilter
from sluicebox.llm.linking import (
    PairPredicate,
    find_connected_components,
    link_within_groups,
)
from sluicebox.llm.minhash import Signatures, shingle_sets
from sluicebox.operators.joins import lookup

# This many shingles count as the weight of one signature, which bounds memory use per tile.
_SHINGLES_PER_WEIGHT = 500
_SET_KEY = ["digest", "signature"]


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    signatures: Signatures | None = None,
    block: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented by its distinct ``width``-word shingles; a shorter text forms a single
    shingle. Words are split on ASCII whitespace, with A-Z lowercased. Documents are linked if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and only that document is marked ``kept``.

    There are no false positives. A link is missed only if its signatures are outside the Hamming
    radius. With the default ``signatures``, this affects at most 1 in 100,000 pairs at the
    threshold, and far fewer above it.

    Null, empty and blank texts are never linked. Neither are rows with a null id, which get a null
    component and are kept. Rows that share an id are treated as one document that can be linked
    through any of its texts, but each still gets an output row. ``block`` is the approximate number
    of documents a task compares at a time.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    scheme = signatures or Signatures.for_similarity(threshold)
    texts = select_texts(docs)
    sketches = materialize(_compute_signatures(texts, width, scheme))

    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    aggregations = [F.min("doc_id").alias("id"), count("*").alias("copies")]
    distinct_sets = checkpoint_and_release(
        linkable.groupBy(*_SET_KEY).agg(*aggregations), task_rows=8_000
    )
    exact_duplicates = lookup(
        linkable, distinct_sets.filter("copies > 1"), _SET_KEY, "inner"
    )
    exact_duplicates = exact_duplicates.selectExpr(
        "doc_id AS high", "id AS low"
    ).filter("high > low")

    candidates = _find_candidate_groups(
        distinct_sets.select("id", "signature"), scheme, block
    )
    matcher = functools.partial(
        _make_similarity_predicate, scheme, Fraction(threshold).limit_denominator()
    )
    links = link_within_groups(
        _with_shingle_sets(candidates, texts, width, scheme), matcher, block
    )

    roots = find_connected_components(
        links.unionByName(exact_duplicates)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by :func:`group_near_duplicates`, preserving all columns.

    If several rows share the retained id, the text hash breaks the tie. Rows with a null id are
    always kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    keyed_docs = with_row_key(docs)
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    # Rank before joining so that each task shuffles at most one row per id.
    unique_docs = (
        keyed_docs.filter("doc_id IS NOT NULL")
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )
    flagged = unique_docs.join(
        duplicate_ids.withColumn("copy", lit(True)), "doc_id", "left"
    )
    deduplicated = (
        flagged.filter("copy IS NULL")
        .drop("copy")
        .unionByName(keyed_docs.filter("doc_id IS NULL"))
    )
    return deduplicated.drop(*ROW_KEY_COLUMNS).toDF(*docs.columns)


def _compute_signatures(texts: DataFrame, width: int, scheme: Signatures) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": reduce_rows(np.add, mix64(shingles), offsets).view(np.int64),
            "signature": scheme.sign(shingles, offsets),
        }

    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest long, signature binary",
    )


def _find_candidate_groups(
    signatures: DataFrame, scheme: Signatures, block: int
) -> DataFrame:
    """Return ``group`` and ``id`` for each set within the Hamming radius of another set."""
    # Most keys belong to a single set, so shuffle only the keys to find those that are shared.
    key_counts = _build_index_keys(signatures, scheme).groupBy("group").count()
    shared_keys = checkpoint_and_release(key_counts.filter("count > 1").select("group"))
    candidate_keys = _build_index_keys(
        signatures, scheme, BloomFilter(shared_keys, "group")
    )
    buckets = lookup(candidate_keys, shared_keys, ["group"], "left_semi").join(
        signatures, "id"
    )
    buckets = checkpoint_and_release(buckets.withColumn("weight", lit(1)))
    edges = link_within_groups(
        buckets, functools.partial(_make_signature_predicate, scheme), block
    )
    members = find_connected_components(edges).selectExpr(
        "root AS group", "explode(array(node, root)) AS id"
    )
    return checkpoint_and_release(members.distinct())


def _build_index_keys(
    signatures: DataFrame, scheme: Signatures, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        might_contain = (
            bloom_filter.load()
            if bloom_filter
            else lambda keys: np.ones(keys.shape, bool)
        )
        for batch in batches:
            keys = scheme.keys(batch["signature"])
            rows, columns = np.nonzero(might_contain(keys))
            yield {"group": keys[rows, columns], "id": batch["id"].take(rows)}

    return map_partitions(
        signatures, enumerate_keys, "group long, id long", batch_bytes=1 << 18
    )


def _with_shingle_sets(
    members: DataFrame, texts: DataFrame, width: int, scheme: Signatures
) -> DataFrame:
    bloom_filter = BloomFilter(members, "id")

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        might_contain = bloom_filter.load()
        for batch in batches:
            batch = batch.filter(might_contain(batch["doc_id"].to_numpy()))
            shingles, offsets = shingle_sets(batch["text"], width)
            yield {
                "id": batch["doc_id"],
                "weight": 1 + np.diff(offsets) // _SHINGLES_PER_WEIGHT,
                "signature": scheme.sign(shingles, offsets),
                "shingles": to_list_array(shingles, offsets),
            }

    schema = "id long, weight long, signature binary, shingles array<long>"
    sets = map_partitions(texts.dropna(), shingle_partition, schema).filter(
        "size(shingles) > 0"
    )
    return checkpoint_and_release(sets.distinct().join(members, "id"), task_rows=2_000)


def _make_signature_predicate(
    scheme: Signatures, rows: pa.RecordBatch, tile: np.ndarray
) -> PairPredicate:
    symbols = scheme.symbols(rows["signature"])
    return lambda left, right: scheme.are_close(symbols[left], symbols[right])


def _make_similarity_predicate(
    scheme: Signatures, threshold: Fraction, rows: pa.RecordBatch, tile: np.ndarray
) -> PairPredicate:
    are_close = _make_signature_predicate(scheme, rows, tile)
    shingles, offsets = from_list_array(rows["shingles"])
    sizes = np.diff(offsets)
    # Assign shingle ids per tile so that a single mask can cover the pivot rows of all tiles.
    unique_shingles, shingle_ids = np.unique(
        combine(shingles, np.repeat(tile, sizes)), return_inverse=True
    )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matched = are_close(left, right)
        left, right = left[matched], right[matched]
        pivots = np.unique(left)
        in_pivot = np.zeros(len(unique_shingles), bool)
        in_pivot[shingle_ids[concat_ranges(offsets[pivots], sizes[pivots])]] = True
        hits = in_pivot[shingle_ids[concat_ranges(offsets[right], sizes[right])]]
        intersection = reduce_rows(np.add, hits, lengths_to_offsets(sizes[right]))
        union = sizes[left] + sizes[right] - intersection
        matched[matched] = (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        return matched

    return are_similar
