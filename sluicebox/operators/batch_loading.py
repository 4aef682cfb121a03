"""Bulk batch loading, with the same result as loading each batch atomically in sequence.

Batches are evaluated in name order. A batch is ``invalid`` if it has an invalid row, and
``duplicate_key`` if it has duplicates of a key that is not in the table at that point. Otherwise it
is ``loaded`` and its new keys are inserted. Looping over the batches would scan the table once per
batch; this approach takes a fixed number of passes.
"""

import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    when,
)

from sluicebox.errors import DataQualityError
from sluicebox.execution import checkpoint_with_metrics, materialize
from sluicebox.operators.checks import find_duplicate_keys
from sluicebox.operators.components import flatten_forest
from sluicebox.operators.joins import lookup, estimate_size_bytes
from sluicebox.operators.loading import append_new_rows, filter_new_rows
from sluicebox.operators.ranking import first_per_key
from sluicebox.sources import catalog, files
from sluicebox.spec import TableSpec

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_file"
AUDIT_SCHEMA = f"{BATCH_COLUMN} string, outcome string, rows_read long, rows_inserted long, cause string"
_FINGERPRINT_COLUMNS = ["file_count", "bytes"]


@dataclass(frozen=True)
class BatchLoader:
    """Loads batches into ``table``, keeping a write-ahead log in ``folder`` for recovery.

    A run has three steps: :meth:`plan` persists the rows to insert and the audit records,
    :meth:`apply` appends the rows, and :meth:`record` marks the run complete. The plan is persisted
    first because it can't be recomputed from a partially loaded table: a key inserted by a later
    batch would mask a duplicate-key violation in an earlier one.
    """

    spark: SparkSession
    table: str
    spec: TableSpec
    folder: str

    def plan(self, staged_df: DataFrame, listing_df: DataFrame | None = None) -> int:
        """Determine the outcome of each unrecorded batch and return the run ID.

        Args:
            staged_df: Conformed and materialized rows, with ``batch_file`` and ``bad_column``.
            listing_df: The ``file_count`` and ``bytes`` to record for each batch. A batch listed
                here is audited even if it has no rows.
        """
        key, run_id = self.spec.key, self.next_run()
        batches_df = self._summarize(staged_df, listing_df)
        batches_df, metrics = checkpoint_with_metrics(
            batches_df,
            size=estimate_size_bytes(batches_df),
            low=F.min("low"),
            high=F.max("high"),
        )
        invalid_batches_df = batches_df.filter("bad_column IS NOT NULL").select(
            BATCH_COLUMN
        )
        source_df = staged_df.select(BATCH_COLUMN, *self.spec.names)
        valid_df = lookup(
            source_df,
            invalid_batches_df,
            [BATCH_COLUMN],
            "left_anti",
            size=metrics["size"],
        )
        target_df = catalog.read_table(self.spark, self.table)
        pruned_target_df = target_df.filter(
            col(key).between(metrics["low"], metrics["high"])
        )
        new_rows_df = materialize(
            filter_new_rows(valid_df.filter(isnotnull(key)), pruned_target_df, [key])
        )

        rejected_batches_df = find_batches_with_duplicate_keys(new_rows_df, key)
        accepted_df = lookup(
            new_rows_df,
            rejected_batches_df.select(BATCH_COLUMN),
            [BATCH_COLUMN],
            "left_anti",
            size=metrics["size"],
        )
        inserts_df = materialize(
            first_per_key(accepted_df, [key], [BATCH_COLUMN]),
            self._path(run_id, "rows"),
        )
        outcomes_df = batches_df.join(rejected_batches_df, BATCH_COLUMN, "left")
        audit_df = outcomes_df.join(
            inserts_df.groupBy(BATCH_COLUMN).count(), BATCH_COLUMN, "left"
        ).selectExpr(
            BATCH_COLUMN,
            "nvl2(bad_column, 'invalid', nvl2(repeated_key, 'duplicate_key', 'loaded')) AS outcome",
            "rows_read",
            "coalesce(count, 0L) AS rows_inserted",
            f"coalesce('bad value for ' || bad_column, 'repeats {key} ' || repeated_key) AS cause",
            *_FINGERPRINT_COLUMNS,
        )
        files.replace_output(audit_df, self._path(run_id, "audit"), "parquet")
        files.mark_complete(self.spark, self._path(run_id, "audit"))
        return run_id

    def apply(self, run_id: int) -> None:
        """Append the rows of a newly planned run to the table."""
        inserted_count = catalog.append_rows(
            self._rows([run_id]).drop(BATCH_COLUMN), self.table
        )
        log.info("%s: run %d inserted %d rows", self.table, run_id, inserted_count)

    def record(self, run_id: int) -> None:
        files.mark_complete(self.spark, self._path(run_id))

    def recover(self) -> None:
        """Complete a planned but unrecorded run, appending any rows that are still missing."""
        run_id = self.next_run()
        if files.is_complete(self.spark, self._path(run_id, "audit")):
            inserted_count = append_new_rows(
                self._rows([run_id]).drop(BATCH_COLUMN), self.table, [self.spec.key]
            )
            log.warning(
                "%s: resumed run %d, which still lacked %d rows",
                self.table,
                run_id,
                inserted_count,
            )
            self.record(run_id)

    def next_run(self) -> int:
        """Return the next run ID, which equals the number of recorded runs."""
        last_run_id = max(
            files.list_numbered(self.spark, self.folder, "run"), default=0
        )
        return (
            last_run_id + 1
            if files.is_complete(self.spark, self._path(last_run_id))
            else last_run_id
        )

    def unrecorded(self, listing_df: DataFrame) -> DataFrame | None:
        """Return the listed batches that are committed but unrecorded, or None if there are none.

        Raises:
            DataQualityError: A batch's files have changed since it was recorded.
        """
        pending_df, _ = find_pending_batches(
            listing_df, self._records(range(self.next_run()))
        )
        return pending_df

    def audit(self, run_id: int | None = None) -> DataFrame:
        """Return the outcome and row counts of all recorded batches, or those of one planned run.

        For a rejected batch, ``cause`` reports one of its errors.
        """
        run_ids = range(self.next_run()) if run_id is None else [run_id]
        return self._records(run_ids).drop(*_FINGERPRINT_COLUMNS)

    def origins(self) -> DataFrame:
        """Return every key inserted by a recorded run, with its source batch."""
        return self._rows(range(self.next_run())).select(self.spec.key, BATCH_COLUMN)

    def _summarize(
        self, staged_df: DataFrame, listing_df: DataFrame | None
    ) -> DataFrame:
        """Compute each batch's row count, first ``bad_column`` by name, key range and fingerprint."""
        key = self.spec.key
        stats_df = staged_df.groupBy(BATCH_COLUMN, "bad_column").agg(
            count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
        )
        stats_df = stats_df.withColumns(
            dict.fromkeys(_FINGERPRINT_COLUMNS, lit(None).cast("long"))
        )
        if listing_df is not None:
            stats_df = stats_df.unionByName(
                listing_df.select(BATCH_COLUMN, *_FINGERPRINT_COLUMNS),
                allowMissingColumns=True,
            )
        return stats_df.groupBy(BATCH_COLUMN).agg(
            expr("coalesce(sum(rows), 0) AS rows_read"),
            *[F.min(name).alias(name) for name in ("bad_column", "low")],
            *[F.max(name).alias(name) for name in ("high", *_FINGERPRINT_COLUMNS)],
        )

    def _records(self, run_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{AUDIT_SCHEMA}, file_count long, bytes long")
        return reader.parquet(*[self._path(run_id, "audit") for run_id in run_ids])

    def _rows(self, run_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.spark.table(self.table).schema.toDDL()}, {BATCH_COLUMN} string"
        return self.spark.read.schema(schema).parquet(
            *[self._path(run_id, "rows") for run_id in run_ids]
        )

    def _path(self, run_id: int, *subpaths: str) -> str:
        return "/".join([self.folder, f"run={run_id}", *subpaths])


def find_pending_batches(
    listing_df: DataFrame, recorded_df: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the committed batches not in ``recorded_df`` (or None) and the uncommitted count.

    Raises:
        DataQualityError: The ``file_count`` or ``bytes`` of a recorded batch have changed.
    """
    fingerprint = struct(*_FINGERPRINT_COLUMNS)
    joined_df = listing_df.join(
        recorded_df.select(BATCH_COLUMN, fingerprint.alias("recorded")),
        BATCH_COLUMN,
        "left",
    )
    is_new = isnull("recorded")
    is_changed = isnotnull("recorded.bytes") & (col("recorded") != fingerprint)
    new_or_changed_df, metrics = checkpoint_with_metrics(
        joined_df.filter(is_new | is_changed),
        changed=F.min(when(~is_new, col(BATCH_COLUMN))),
        ready=count_if("committed"),
        unfinished=count_if(~col("committed")),
    )
    if metrics["changed"] is not None:
        raise DataQualityError(
            f"{metrics['changed']} has changed since it was recorded"
        )
    log.info("%(ready)d new batches are committed, and %(unfinished)d not yet", metrics)
    pending_df = new_or_changed_df.filter("committed").select(
        BATCH_COLUMN, *_FINGERPRINT_COLUMNS
    )
    return pending_df if metrics["ready"] else None, metrics["unfinished"]


def find_batches_with_duplicate_keys(new_rows_df: DataFrame, key: str) -> DataFrame:
    """Find batches with duplicate keys that no earlier batch loads.

    Each batch is returned with its smallest ``repeated_key``. ``new_rows_df`` holds the rows of
    valid batches whose key is not in the table. Only keys duplicated within some batch affect the
    result, and these are aggregated to one row per batch and key.
    """
    batch_keys_df = new_rows_df.select(BATCH_COLUMN, key)
    duplicate_keys_df = (
        find_duplicate_keys(batch_keys_df, [BATCH_COLUMN, key]).select(key).distinct()
    )
    conflicts = lookup(
        batch_keys_df, duplicate_keys_df, [key], "left_semi", derived=True
    ).groupBy(BATCH_COLUMN, key)
    conflicts = conflicts.agg(expr("count(*) > 1 AS repeated"))

    # A batch without duplicates always loads, which resolves all later conflicts on its keys.
    flagged_df = conflicts.withColumn(
        "risky", some("repeated").over(Window.partitionBy(BATCH_COLUMN))
    )
    is_unresolved = every("risky").over(Window.partitionBy(key).orderBy(BATCH_COLUMN))
    return _resolve_batch_conflicts(
        flagged_df.withColumn("open", is_unresolved)
        .filter("open")
        .drop("open", "risky"),
        key,
    )


def _resolve_batch_conflicts(conflicts_df: DataFrame, key: str) -> DataFrame:
    """Reject batches with duplicate keys that no earlier batch loads, iterating to a fixed point.

    A duplicate is allowed if an earlier batch loads the key, and the first batch to load it must
    contain it exactly once. ``suppliers`` counts these candidate source batches. Every batch is
    initially assumed to load. Rejecting a key's only source cascades to the batches that depend on
    it, and these dependency chains are resolved by pointer jumping. Each iteration revisits only
    the keys that still have both a duplicate and an earlier candidate source.
    """
    key_window = Window.partitionBy(key).orderBy(BATCH_COLUMN)
    source_batch = when(~col("repeated"), col(BATCH_COLUMN))
    is_duplicate_with_source = col("repeated") & (col("suppliers") > 0)
    is_violation = col("repeated") & (col("suppliers") == 0)
    violation_dfs = []
    while True:
        source_counts_df = conflicts_df.withColumns(
            {
                "suppliers": count(source_batch).over(key_window),
                "latest": F.max(source_batch).over(key_window),
            }
        )
        source_counts_df = source_counts_df.withColumn(
            "open", some(is_duplicate_with_source).over(Window.partitionBy(key))
        )
        source_counts_df, metrics = checkpoint_with_metrics(
            source_counts_df.withColumn(
                "fails", some(is_violation).over(Window.partitionBy(BATCH_COLUMN))
            ),
            lost_suppliers=expr("count_if(fails AND open AND NOT repeated)"),
        )
        violation_dfs.append(
            source_counts_df.filter(is_violation).select(BATCH_COLUMN, key)
        )
        if not metrics["lost_suppliers"]:
            violations_df = functools.reduce(lambda a, b: a.union(b), violation_dfs)
            return violations_df.groupBy(BATCH_COLUMN).agg(
                F.min(key).alias("repeated_key")
            )
        # Traversing dependency chains only pays off once one rejection has caused another.
        if len(violation_dfs) > 1:
            rejected_batches_df = _find_cascading_rejections(
                source_counts_df
            ).withColumn("fails", lit(True))
            source_counts_df = (
                source_counts_df.drop("fails")
                .join(rejected_batches_df, BATCH_COLUMN, "left")
                .fillna(False, ["fails"])
            )
        unresolved_df = source_counts_df.filter(
            "open AND suppliers > 0 AND (repeated OR NOT fails)"
        )
        conflicts_df = unresolved_df.select(BATCH_COLUMN, key, "repeated")


def _find_cascading_rejections(source_counts_df: DataFrame) -> DataFrame:
    """Find batches with a duplicate key that has no source, and their single-source dependents."""
    batches = source_counts_df.filter("repeated").groupBy(
        col(BATCH_COLUMN).alias("node")
    )
    batches = batches.agg(
        expr("some(suppliers = 0) AS fails"),
        expr("max(if(suppliers = 1, latest, NULL)) AS root"),
    )
    batches, metrics = checkpoint_with_metrics(
        batches, size=estimate_size_bytes(batches)
    )
    rejected_df = batches.filter("fails").select("node")
    dependents_df = batches.filter("NOT fails AND root IS NOT NULL").drop("fails")
    cascaded_df = flatten_forest(dependents_df, metrics["size"]).join(
        rejected_df.toDF("root"), "root", "left_semi"
    )
    return rejected_df.union(cascaded_df.select("node")).toDF(BATCH_COLUMN)
