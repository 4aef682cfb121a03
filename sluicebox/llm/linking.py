"""Find connected components within groups from a pairwise predicate, without enumerating pairs.

Each task searches a *tile*, a subset of rows with bounded total weight, and emits only a spanning
forest. An oversized group is split into slices that share a few anchor rows, which connects a
cluster of near-duplicates in linear time. Only members left outside the largest component are then
compared with all other members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from sluicebox.execution import checkpoint_with_metrics
from sluicebox.functions.draws import hash_bucket
from sluicebox.llm.arrays import run_offsets, is_run_start
from sluicebox.llm.frames import (
    Columns,
    map_batches,
    map_partitions,
    checkpoint_and_release,
)
from sluicebox.operators.components import find_roots
from sluicebox.operators.joins import lookup, estimate_size_bytes

# Evaluates pairs of row indices. Within one call, all pairs in a tile share the same first row.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a batch, given each row's tile index.
Matcher = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

_NUM_ANCHORS = 4
_EDGES_PER_TASK = 500_000


def link_within_groups(members: DataFrame, matcher: Matcher, block: int) -> DataFrame:
    """Return ``(high, low)`` edges with the same connectivity as all matching pairs within groups.

    ``members`` is read multiple times. It must contain ``group``, ``id``, ``weight`` and any
    columns the matcher needs. The total weight of a tile is at most about ``2 * block``.
    """
    num_slices = ceil(F.sum("weight") / block).alias("slices")
    large_groups = members.groupBy("group").agg(num_slices).filter("slices > 1")
    large_groups, metrics = checkpoint_with_metrics(
        large_groups, size=estimate_size_bytes(large_groups)
    )
    with_slices = lookup(members, large_groups, ["group"], size=metrics["size"])
    small_group_tiles = with_slices.filter("slices IS NULL").withColumn(
        "tile", col("group")
    )
    links = _search_tiles(small_group_tiles, matcher)
    if metrics["size"]:
        large_group_members = checkpoint_and_release(
            with_slices.filter("slices IS NOT NULL"), 10 * block
        )
        slice_links = checkpoint_and_release(
            _search_tiles(
                _build_anchored_slices(large_group_members), matcher, "follower"
            )
        )
        remaining_links = _search_tiles(
            _build_unlinked_tiles(large_group_members, slice_links, block), matcher
        )
        links = links.unionByName(slice_links).unionByName(remaining_links)
    edges = links.selectExpr("greatest(id, leader) AS high", "least(id, leader) AS low")
    return edges.distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Contract each task's edges into star graphs, then run :func:`find_roots` on the result."""

    def contract_edges(batch: pa.RecordBatch) -> Columns:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_child = nodes[roots] != nodes
        return {"high": nodes[is_child], "low": nodes[roots[is_child]]}

    partitioned_edges = checkpoint_and_release(edges, _EDGES_PER_TASK)
    return find_roots(
        map_batches(
            partitioned_edges,
            contract_edges,
            "high long, low long",
            16 * _EDGES_PER_TASK,
        )
    )


def _build_anchored_slices(members: DataFrame) -> DataFrame:
    """Hash each member to one slice and copy its group's anchors to the start of every slice."""
    buckets = members.groupBy("group", hash_bucket(_NUM_ANCHORS, col("id")))
    anchors = buckets.agg(min_by(struct("*"), "id").alias("anchor")).select("anchor.*")
    anchors = anchors.withColumn("slice", expr("explode(sequence(0, slices - 1))"))
    sliced_members = members.withColumn("slice", hash_bucket(col("slices"), col("id")))
    return (
        anchors.withColumn("follower", lit(False))
        .unionByName(sliced_members.withColumn("follower", lit(True)))
        .withColumn("tile", xxhash64("group", "slice"))
    )


def _build_unlinked_tiles(
    members: DataFrame, links: DataFrame, block: int
) -> DataFrame:
    """Build tiles that pair members outside a group's largest component with all other members."""
    component_sizes = links.groupBy("group", "leader").count()
    largest = component_sizes.groupBy("group").agg(
        expr("max((count, leader)).leader AS leader")
    )
    main_component = lookup(
        links, largest, ["group", "leader"], "left_semi", derived=True
    )
    main_component = main_component.selectExpr(
        "group", "explode(array(id, leader)) AS id", "true AS settled"
    )
    flagged = checkpoint_and_release(
        members.join(main_component.distinct(), ["group", "id"], "left"), 10 * block
    )

    def count_blocks(condition: str):
        return ceil(expr(f"sum(if({condition}, weight, 0))") / block)

    block_counts = flagged.groupBy("group").agg(
        count_blocks("settled IS NULL").alias("strays"),
        count_blocks("settled").alias("others"),
    )
    # Members outside the largest component take a group's first blocks; those inside take the rest.
    block_index = when(
        col("settled"), col("strays") + hash_bucket(col("others"), col("id"))
    )
    return (
        lookup(
            flagged, block_counts.filter("strays > 0"), ["group"], "inner", derived=True
        )
        .withColumn("own", block_index.otherwise(hash_bucket(col("strays"), col("id"))))
        .withColumn(
            "met", expr("explode(sequence(0, strays - 1 + if(settled, 0, others)))")
        )
        .filter("met != own")
        .withColumn(
            "tile", xxhash64("group", least("own", "met"), greatest("own", "met"))
        )
    )


def _search_tiles(tiles: DataFrame, matcher: Matcher, *sort_columns: str) -> DataFrame:
    """Return ``group``, ``id`` and ``leader`` for rows linked to an earlier row in their tile."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = np.cumsum(is_run_start(batch["tile"].to_numpy())) - 1
            ids = batch["id"].to_numpy()
            leaders = ids[_find_component_leaders(tile_ids, matcher(batch, tile_ids))]
            non_leaders = np.flatnonzero(leaders != ids)
            yield {
                "group": batch["group"].take(non_leaders),
                "id": ids[non_leaders],
                "leader": leaders[non_leaders],
            }

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", *sort_columns, "id"
    )
    return map_partitions(
        sorted_tiles, search_partition, "group long, id long, leader long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if last_tile_start := run_offsets(batch["tile"].to_numpy())[-2]:
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_leaders(
    tile_ids: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Return the index of the first row in each row's component, traversing all tiles at once.

    Each iteration compares one visited row per tile with only the unvisited rows in that
    tile.
    """
    leaders = np.arange(len(tile_ids))
    pivots = np.zeros(tile_ids[-1] + 1, np.int64)
    unvisited, frontier = leaders.copy(), leaders[:0]
    while len(unvisited):
        # A tile with an empty frontier starts a new component at its first unvisited row.
        first_unvisited = unvisited[is_run_start(tile_ids[unvisited])]
        frontier = frontier[np.isin(tile_ids[frontier], tile_ids[first_unvisited])]
        pivots[tile_ids[first_unvisited]] = first_unvisited
        pivots[tile_ids[frontier]] = frontier
        frontier = frontier[pivots[tile_ids[frontier]] != frontier]
        unvisited = unvisited[pivots[tile_ids[unvisited]] != unvisited]

        row_pivots = pivots[tile_ids[unvisited]]
        matched = predicate(row_pivots, unvisited)
        leaders[unvisited[matched]] = leaders[row_pivots[matched]]
        frontier = np.append(frontier, unvisited[matched])
        unvisited = unvisited[~matched]
    return leaders
