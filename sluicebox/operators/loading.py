"""Inserts and upserts that enforce relational database constraints.

Each operator materializes its output before modifying the target table. A lazily evaluated
comparison against the target would give a different result after the write.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from sluicebox.errors import DataQualityError
from sluicebox.execution import checkpoint, materialize
from sluicebox.functions.text import quote_identifier
from sluicebox.operators.checks import find_duplicate_keys
from sluicebox.operators.joins import equi_join
from sluicebox.operators.ranking import first_per_key, last_per_key, add_row_numbers
from sluicebox.sources import catalog
from sluicebox.spec import TableSpec

log = logging.getLogger(__name__)

_LAST_ID_PROPERTY = "sluicebox.last_id"


@dataclass(frozen=True)
class LoadAudit:
    rows_read: int
    rows_inserted: int


def filter_new_rows(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not among the unique keys of ``target_df``. Null keys never match.

    Both sides come directly from a shuffle, so adaptive query execution can split skewed partitions.
    Null keys are the most likely source of skew, so those rows bypass the join.
    """
    has_null_key = expr(" OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys))
    unmatched_df = equi_join(
        df.filter(~has_null_key), target_df.select(*keys), keys, "left_anti"
    )
    return unmatched_df.union(df.filter(has_null_key))


def append_new_rows(df: DataFrame, table: str, keys: Sequence[str]) -> int:
    """Append rows whose key is not in the table. Rerunning completes an interrupted append."""
    target_df = catalog.read_table(df.sparkSession, table)
    return catalog.append_rows(filter_new_rows(df, target_df, keys), table)


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df``, or raise ``DataQualityError`` if it contains duplicate keys."""
    if duplicate := find_duplicate_keys(df, [key]).first():
        raise DataQualityError(
            f"{key} {duplicate[key]} occurs {duplicate['occurrences']} times"
        )
    return df


def load_incrementally(df: DataFrame, table: str, key: str) -> LoadAudit:
    """Append a typed batch's new rows, all or nothing. Existing keys are skipped, never updated.

    Raises:
        DataQualityError: A new key is duplicated within the batch.
    """
    new_df = materialize(
        filter_new_rows(df, catalog.read_table(df.sparkSession, table), [key])
    )
    audit = LoadAudit(
        df.count(), catalog.append_rows(require_unique(new_df, key), table)
    )
    log.info("%s: %s", table, audit)
    return audit


def drop_key_conflicts(
    df: DataFrame, target_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each ``key`` not in ``target_df``, plus all rows with a null key."""
    deduplicated_df = first_per_key(df.filter(col(key).isNotNull()), [key], order_by)
    new_df = deduplicated_df.join(target_df.select(key).distinct(), key, "left_anti")
    return checkpoint(df.filter(col(key).isNull()).unionByName(new_df))


def last_id(spark: SparkSession, table: str, key: str) -> int:
    """Return the highest ID the table has ever contained, or 0 if there is none."""
    current_max = catalog.read_table(spark, table).agg(F.max(key)).first()[0]
    high_water_mark = catalog.get_table_property(spark, table, _LAST_ID_PROPERTY)
    return max(
        (int(value) for value in (current_max, high_water_mark) if value is not None),
        default=0,
    )


def insert_with_ids(
    df: DataFrame,
    table: str,
    key: str,
    order_by: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
    run_id: str | None = None,
) -> int:
    """Append rows with the next consecutive IDs in ``order_by`` order and return the row count.

    ``defaults`` fill in columns missing from ``df``. Sort columns need not exist in the table.
    The append is atomic for readers, and is a no-op if ``run_id`` has already been loaded.
    """
    spark = df.sparkSession
    numbered_df = add_row_numbers(
        df, order_by, key, start=last_id(spark, table, key) + 1
    )
    default_columns = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    sort_only_columns = set(order_by) - set(spark.table(table).columns)
    output_df = numbered_df.withColumns(default_columns).drop(*sort_only_columns)
    return catalog.append_once(output_df, table, run_id or uuid.uuid4().hex)


def truncate_preserving_id_sequence(spark: SparkSession, table: str, key: str) -> None:
    """Truncate a table, saving its high-water mark so :func:`insert_with_ids` never reuses an ID."""
    catalog.set_table_property(
        spark, table, _LAST_ID_PROPERTY, str(last_id(spark, table, key))
    )
    catalog.truncate_table(spark, table)


def upsert(
    df: DataFrame, table: str, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest row per key and return the merged table with an ``outcome`` column.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. A failed merge leaves the table intact.
    """
    values = struct(*spec.value_names)
    target_df = catalog.read_table(df.sparkSession, table).select(
        spec.key, values.alias("stored")
    )
    source_df = last_per_key(df, [spec.key], order_by).select(
        spec.key, values.alias("sent")
    )
    merged_df = target_df.join(source_df, spec.key, "full").selectExpr(
        spec.key,
        "coalesce(sent, stored) AS current",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN sent IS NULL OR sent <=> stored THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
    return catalog.replace_rows(
        merged_df.select(spec.key, "current.*", "outcome"), table
    )
