"""Persistent aggregate tables that each micro-batch updates immediately and exactly once."""

import hashlib
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, percentile_approx

from sluicebox.execution import checkpoint_with_metrics
from sluicebox.sources import catalog, files
from sluicebox.spec import ColumnSpec, TableSpec

RANGE_START = "range_start"

_LOWEST_KEY = -(1 << 63)
_OWNER_PROPERTY = "sluicebox.kept_in"


@dataclass(frozen=True)
class RunningAggregateTable:
    """Merges each epoch's partial aggregates into a small ``table``, versioned in ``folder``.

    Each version is named after the last epoch it includes, so pointing the table at it commits the
    data and the progress atomically, and replayed epochs are skipped.

    Attributes:
        combine: Reduces rows with the table's schema to one row per key.
    """

    table: str
    folder: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, updates_df: DataFrame, epoch_id: int) -> None:
        spark = updates_df.sparkSession
        if epoch_id > self._published(spark):
            union_df = catalog.read_table(spark, self.table).unionByName(updates_df)
            catalog.replace_rows(
                self.combine(union_df), self.table, f"{self.folder}/through-{epoch_id}"
            )

    def _published(self, spark: SparkSession) -> int:
        location = catalog.get_table_location(spark, self.table)
        version_match = re.search(r"/through-(\d+)/?$", location)
        if version_match and not files.exists(spark, self.folder + version_match[0]):
            raise ValueError(f"{self.table} is kept by another stream, in {location}")
        return int(version_match[1]) if version_match else -1


@dataclass(frozen=True)
class RangePartitionedTable:
    """Like :class:`RunningAggregateTable`, for tables with a high-cardinality integer key.

    The table is range partitioned by key, and each epoch reads and rewrites only the affected
    partitions. Partitions are split when they exceed ``range_rows``. An epoch writes all of its
    partitions before publishing any, so an interrupted publish recovers by publishing the rest.
    """

    table: str
    spec: TableSpec
    folder: str
    combine: Callable[[DataFrame], DataFrame]
    range_rows: int

    def create(self, spark: SparkSession) -> None:
        """Create the table if it doesn't exist, and verify that no other stream owns it."""
        columns = (*self.spec.columns, ColumnSpec(RANGE_START, "bigint"))
        catalog.create_table(
            spark, self.table, TableSpec(columns, self.spec.key, RANGE_START)
        )
        # Hash the path, since Spark redacts property values that contain words such as "url".
        path_hash = hashlib.sha256(
            files.make_folder(spark, self.folder).encode()
        ).hexdigest()
        owner = catalog.get_table_property(spark, self.table, _OWNER_PROPERTY)
        if owner is None:
            # Restore partitions from storage in case the catalog was lost or isn't persistent.
            for epoch_id in files.list_numbered(spark, self.folder, "epoch"):
                if files.is_complete(spark, self._path(epoch_id)):
                    self._publish(spark, epoch_id)
            catalog.set_table_property(spark, self.table, _OWNER_PROPERTY, path_hash)
        elif owner != path_hash:
            raise ValueError(
                f"{self.table} is kept by another stream than that in {self.folder}"
            )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all partitions whose range covers a key in ``keys_df``."""
        return self._read(keys_df, self._starts(keys_df.sparkSession))

    def add(self, updates_df: DataFrame, epoch_id: int) -> None:
        """Merge ``updates_df`` into the table. The DataFrame is evaluated twice."""
        spark = updates_df.sparkSession
        epoch_dir = self._path(epoch_id)
        if not files.is_complete(spark, epoch_dir):
            range_starts = self._starts(spark)
            merged_df = self.combine(
                self._read(updates_df, range_starts).unionByName(updates_df)
            )
            merged_df, metrics = checkpoint_with_metrics(merged_df, rows=count("*"))
            if metrics["rows"] > self.range_rows:
                range_starts = sorted(
                    {*range_starts, *self._splits(merged_df, range_starts)}
                )
            with_range_df = merged_df.withColumn(
                RANGE_START, self._range_of(range_starts)
            )
            rebalanced_df = with_range_df.hint("rebalance", RANGE_START)
            files.replace_output(rebalanced_df, epoch_dir, "parquet", [RANGE_START])
            files.mark_complete(spark, epoch_dir)
        self._publish(spark, epoch_id)

    def _starts(self, spark: SparkSession) -> list[int]:
        return sorted({_LOWEST_KEY, *catalog.list_partition_values(spark, self.table)})

    def _read(self, keys_df: DataFrame, range_starts: Sequence[int]) -> DataFrame:
        existing_df = catalog.read_table(keys_df.sparkSession, self.table)
        if len(range_starts) > 1:
            affected_ranges = keys_df.agg(
                collect_set(self._range_of(range_starts))
            ).first()[0]
            existing_df = existing_df.filter(col(RANGE_START).isin(affected_ranges))
        return existing_df.drop(RANGE_START)

    def _range_of(self, range_starts: Sequence[int]) -> Column:
        """Binary search the ascending ``range_starts`` for the largest one at or below the key."""
        starts_sql = f"array({', '.join(f'{start}L' for start in range_starts)})"
        step_sizes = [
            1 << power for power in reversed(range(len(range_starts).bit_length()))
        ]
        next_index_sql = (
            f"if(get({starts_sql}, at + step) <= {self.spec.key}, at + step, at)"
        )
        return expr(
            f"{starts_sql}[aggregate(array({str(step_sizes)[1:-1]}), 0, (at, step) -> {next_index_sql})]"
        )

    def _splits(self, merged_df: DataFrame, range_starts: Sequence[int]) -> list[int]:
        """Return split points that divide oversized partitions into roughly half-full ones."""
        keys_df = merged_df.select(
            self.spec.key, self._range_of(range_starts).alias(RANGE_START)
        )
        range_stats_df = keys_df.groupBy(RANGE_START).agg(
            count("*").alias("rows"), F.min(self.spec.key)
        )
        oversized_ranges = range_stats_df.filter(
            col("rows") > self.range_rows
        ).collect()
        if not oversized_ranges:
            return []
        oversized_starts, row_counts, min_keys = zip(*oversized_ranges)
        num_ranges = math.ceil(2 * sum(row_counts) / self.range_rows)
        fractions = [index / num_ranges for index in range(1, num_ranges)]
        quantiles = percentile_approx(
            self.spec.key, fractions, max(10 * num_ranges, 1000)
        )
        # Keep every resulting partition non-empty, so each is written and the original is replaced.
        split_points = (
            keys_df.filter(col(RANGE_START).isin(*oversized_starts))
            .agg(quantiles)
            .first()[0]
        )
        return [key for key in split_points if key not in min_keys]

    def _publish(self, spark: SparkSession, epoch_id: int) -> None:
        epoch_dir = self._path(epoch_id)
        for start in reversed(files.list_numbered(spark, epoch_dir, RANGE_START)):
            partition_dir = f"{epoch_dir}/{RANGE_START}={start}"
            catalog.point_partition_at(
                spark, self.table, RANGE_START, start, partition_dir
            )

    def _path(self, epoch_id: int) -> str:
        return f"{self.folder}/epoch={epoch_id}"
