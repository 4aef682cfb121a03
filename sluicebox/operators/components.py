"""Connected components of rows that are transitively linked by shared keys.

Uses hooking and pointer jumping: each node hooks onto its smallest neighbour, the resulting trees
are flattened, and the algorithm recurses on their roots. There are O(log n) levels of O(log n)
joins each. The edge set only shrinks, and completed components drop out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, expr, least

from sluicebox.execution import checkpoint, checkpoint_with_metrics
from sluicebox.operators.joins import lookup, estimate_size_bytes


def link_rows(rows: DataFrame, id_column: str, keys: Sequence[str]) -> DataFrame:
    """Group rows that are transitively connected by equal, non-null keys.

    Returns ``id_column``, which must be unique, with ``group_id`` (the smallest ID in the group)
    and ``group_size``. A row links only to the smallest ID sharing each key, not to every match.
    """
    linked_df = rows.select(id_column, *keys)
    for key in keys:
        min_ids_df = rows.groupBy(key).agg(F.min(id_column).alias(f"_first_{key}"))
        linked_df = checkpoint(
            lookup(linked_df, min_ids_df, [key], derived=True).drop(key)
        )
    min_id_columns = [f"_first_{key}" for key in keys]
    linked_df = linked_df.withColumn("node", least(id_column, *min_id_columns))

    # A row connects two groups only if its keys map to different minimum IDs.
    edges_df = linked_df.select(
        explode(array(*min_id_columns)).alias("high"), col("node").alias("low")
    )
    resolved_df = _replace_with_roots(
        linked_df, "node", find_roots(edges_df.filter("high > low"))
    )
    components_df = checkpoint(
        resolved_df.select(id_column, col("node").alias("group_id"))
    )
    group_sizes_df = components_df.groupBy("group_id").count().filter("count > 1")
    joined_df = lookup(components_df, group_sizes_df, ["group_id"], derived=True)
    return joined_df.selectExpr(
        id_column, "group_id", "coalesce(count, 1L) AS group_size"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds ``(high, low)`` pairs with high > low. Roots have no output row of their own.
    """
    parents_df = edges.groupBy(col("high").alias("node")).agg(
        expr("min(low) AS root"), expr("max(low) > min(low) AS forks")
    )
    parents_df, metrics = checkpoint_with_metrics(
        parents_df, size=estimate_size_bytes(parents_df), forks=count_if("forks")
    )
    roots_df = flatten_forest(parents_df.drop("forks"), metrics["size"])
    if not metrics["forks"]:
        return roots_df

    for endpoint in ("high", "low"):
        edges = _replace_with_roots(edges, endpoint, roots_df, metrics["size"])
    cross_tree_edges_df = edges.filter("high != low").selectExpr(
        "greatest(high, low) AS high", "least(high, low) AS low"
    )
    merged_roots_df = find_roots(checkpoint(cross_tree_edges_df.distinct()))
    return checkpoint(
        _replace_with_roots(roots_df, "root", merged_roots_df).unionByName(
            merged_roots_df
        )
    )


def flatten_forest(parents: DataFrame, size: int) -> DataFrame:
    """Resolve each ``node`` to its tree's ``root`` by pointer jumping, halving the depth per join."""
    while size:
        updated_df = _replace_with_roots(
            parents.withColumn("before", col("root")), "root", parents, size
        )
        updated_df, metrics = checkpoint_with_metrics(
            updated_df, moved=expr("count_if(root != before)")
        )
        if not metrics["moved"]:
            break
        parents = updated_df.drop("before")
    return parents


def _replace_with_roots(
    rows: DataFrame, column: str, roots_df: DataFrame, size: int | None = None
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    labels_df = roots_df.selectExpr(f"node AS {column}", "root AS _label")
    labelled_df = lookup(rows, labels_df, [column], size=size)
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
