"""Ingest order batches from the landing directory, loading each one atomically."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, struct

from sluicebox.errors import DataQualityError
from sluicebox.execution import run_concurrently, materialize, create_small_df
from sluicebox.operators.batch_loading import BatchLoader
from sluicebox.operators.checks import CheckResult, verdict
from sluicebox.operators.joins import lookup
from sluicebox.operators.loading import LoadAudit, load_incrementally
from sluicebox.plans.orders.generate import generate_orders
from sluicebox.plans.orders.inspection import write_profile
from sluicebox.plans.orders.model import (
    DELIVERY_ORDER,
    MINIMUM_AMOUNT,
    ORDERS,
    stage_orders,
)
from sluicebox.plans.quality.suite import check_orders_table
from sluicebox.sources import catalog, landing
from sluicebox.sources.delimited import archive_csv
from sluicebox.workspace import scratch_path

log = logging.getLogger(__name__)


def ingest_orders(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    journal_dir: str | None = None,
    expected: Collection[str] = (),
) -> DataFrame:
    """Profile and load the batches in ``landing_dir`` that are not yet recorded in the journal.

    Returns the audit of all batches so far. Rerunning after an interruption at any point produces
    the same table as an uninterrupted run. A batch that is still being written is deferred to a
    later run, and one that changes after it was recorded raises ``DataQualityError``.

    Args:
        journal_dir: Directory for the audit and each run's profile. Defaults to
            ``_journal/<table>`` under ``landing_dir``. A rejected batch is retried only if it is
            resubmitted under a new name.
        expected: Required batch names. Raises ``FileNotFoundError`` if any is missing.
    """
    landed = landing.list_batches(spark, landing_dir)
    if expected:
        required = create_small_df(spark, zip(expected), "batch_file string")
        if missing := required.join(
            landed.filter("committed"), "batch_file", "left_anti"
        ).first():
            raise FileNotFoundError(f"{landing_dir} lacks {missing.batch_file}")

    loader = prepare_order_loader(
        spark, table, journal_dir or f"{landing_dir}/_journal/{table}"
    )
    if (pending := loader.unrecorded(landed)) is not None:
        staged = stage_landed_batches(spark, landing_dir, pending)
        profile_dir = f"{loader.folder}/profiles/run={loader.next_run()}"
        run, _ = run_concurrently(
            spark,
            lambda: loader.plan(staged, pending),
            lambda: _write_staged_profile(staged, profile_dir),
        )
        loader.apply(run)
        loader.record(run)
    return loader.audit()


def dry_run_load(batches: DataFrame, table: str) -> DataFrame:
    """Return the audit that loading ``batches`` would produce, without modifying the table."""
    spark = batches.sparkSession
    loader = BatchLoader(spark, table, ORDERS, scratch_path(spark))
    return loader.audit(loader.plan(materialize(stage_orders(batches))))


def load_batch_file(
    spark: SparkSession, path: str, table: str, profile_dir: str | None = None
) -> LoadAudit:
    """Insert the rows of a single batch whose keys are not yet in the table. Idempotent.

    Raises:
        FileNotFoundError: The batch does not exist.
        DataQualityError: The batch has an invalid row or a duplicate new key. Nothing is inserted.
    """
    catalog.create_table(spark, table, ORDERS)
    staged = stage_landed_batches(spark, path)

    def validate_and_load() -> LoadAudit:
        if row := staged.filter("bad_column IS NOT NULL").first():
            raise DataQualityError(
                f"{path}: bad value for {row['bad_column']} in {row['sent']}"
            )
        return load_incrementally(staged.select(*ORDERS.names), table, ORDERS.key)

    if profile_dir is None:
        return validate_and_load()
    return run_concurrently(
        spark, validate_and_load, lambda: _write_staged_profile(staged, profile_dir)
    )[0]


def generate_and_load(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    run_at: datetime,
    landing_dir: str,
    table: str,
) -> tuple[str, LoadAudit]:
    """Generate a batch in ``landing_dir``, profile and load it, and return its path and audit."""
    path = archive_csv(
        generate_orders(spark, num_rows, seed, run_at), landing_dir, "orders", run_at
    )
    profile_dir = f"{landing_dir}/_profiles/{path.rpartition('/')[2]}"
    return path, load_batch_file(spark, path, table, profile_dir)


def load_and_check(
    batches: DataFrame, table: str, journal_dir: str
) -> tuple[DataFrame, list[CheckResult]]:
    """Load batches, run the data quality suite, and trace low amounts to their source batch.

    Returns a verdict per ``origin`` and the suite's results. Rows not inserted by a journaled run
    have the origin ``ledger``.
    """
    spark = batches.sparkSession
    loader = prepare_order_loader(spark, table, journal_dir)
    pending = lookup(
        batches, loader.audit().select("batch_file"), ["batch_file"], "left_anti"
    )
    run = loader.plan(materialize(stage_orders(pending)))
    loader.apply(run)
    loader.record(run)
    results = check_orders_table(spark, table)

    with_lineage = spark.table(table).join(loader.origins(), ORDERS.key, "left")
    origin_counts = with_lineage.groupBy(
        expr("coalesce(batch_file, 'ledger') AS origin")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("amount") < MINIMUM_AMOUNT).alias("low_amounts"),
    )
    return origin_counts.withColumn("verdict", verdict("low_amounts")), results


def prepare_order_loader(
    spark: SparkSession, table: str, journal_dir: str
) -> BatchLoader:
    """Create the table if needed, recover any interrupted run, and return the loader."""
    catalog.create_table(spark, table, ORDERS)
    loader = BatchLoader(spark, table, ORDERS, journal_dir)
    loader.recover()
    return loader


def stage_landed_batches(
    spark: SparkSession, path: str, batch_filter: DataFrame | None = None
) -> DataFrame:
    """Parse and materialize landed batches as typed columns, keeping the raw values in ``sent``."""
    raw = landing.read_batches(spark, path, ORDERS.names, batch_filter)
    return materialize(stage_orders(raw.withColumn("sent", struct(*ORDERS.names))))


def read_mixed_schema_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed batches as strings, including legacy files without the ``status`` column."""
    legacy_columns = [name for name in ORDERS.names if name != "status"]
    return landing.read_mixed_layouts(
        spark, landing_dir, [legacy_columns, ORDERS.names]
    )


def _write_staged_profile(staged: DataFrame, profile_dir: str) -> None:
    write_profile(staged.select(*DELIVERY_ORDER, "sent.*"), profile_dir, ["line_no"])
