"""Order version history (SCD Type 2), capturing the updates that the insert-only load ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sluicebox.errors import DataQualityError
from sluicebox.execution import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    create_small_df,
)
from sluicebox.operators.conform import split_conformed
from sluicebox.operators.joins import lookup
from sluicebox.operators.ranking import add_row_numbers, running_total
from sluicebox.plans.orders.model import DELIVERY_ORDER, ORDERS, stage_orders
from sluicebox.sources import catalog, files
from sluicebox.spec import TableSpec

HISTORY = TableSpec.of(
    "order_id bigint",
    "version_no bigint",
    "order_ts timestamp_ntz",
    "customer_id bigint",
    "amount decimal(12,2)",
    "status string",
    "from_batch string",
    "until_batch string",
)

# Stored inside each table version's directory, so one location swap commits both the rows and the
# list of applied batches.
_APPLIED_BATCHES_PATH = "_applied/batches"


def update_order_history(
    batches: DataFrame, orders_table: str, table: str, quarantine: str
) -> DataFrame:
    """Apply new batches to the order history in ``table`` and return the updated history.

    The history is initialized from ``orders_table``. A valid row creates a version if its order is
    new or any value differs from the latest version. Invalid rows are appended to ``quarantine``.
    Previously applied batches are skipped, and a failed run leaves the history unchanged.

    Raises:
        DataQualityError: A new batch's name sorts before that of an already applied batch.
    """
    spark = batches.sparkSession
    null_batch_exprs = [f"string(NULL) AS {bound}_batch" for bound in ("from", "until")]
    orders = catalog.read_table(spark, orders_table)
    first_versions = orders.selectExpr("*", "1L AS version_no", *null_batch_exprs)
    history = catalog.read_table(
        spark, catalog.initialize_table(first_versions, table, HISTORY)
    )
    applied = applied_batches(spark, table)
    batches = lookup(batches, applied, ["batch_file"], "left_anti")

    staged = materialize(stage_orders(batches, keep_source=True))
    batch_files = staged.select("batch_file").distinct()
    batch_files, metrics = checkpoint_with_metrics(
        batch_files, first=F.min("batch_file")
    )
    if metrics["first"] is None:
        return history
    if later_batch := applied.filter(col("batch_file") > metrics["first"]).first():
        raise DataQualityError(
            f"{metrics['first']} comes too late, after {later_batch.batch_file}"
        )
    validated = split_conformed(staged)
    validated.add_to_quarantine(quarantine, DELIVERY_ORDER)

    version_dir = catalog.new_version_path(spark, table)
    _with_new_versions(history, validated.accepted).write.parquet(version_dir)
    applied.union(batch_files).write.parquet(f"{version_dir}/{_APPLIED_BATCHES_PATH}")
    catalog.point_at(spark, table, version_dir)
    return spark.table(table)


def applied_batches(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``batch_file`` of every batch already applied to the history in ``table``."""
    empty = create_small_df(spark, [], "batch_file string")
    if not spark.catalog.tableExists(table):
        return empty
    path = f"{catalog.get_table_location(spark, table)}/{_APPLIED_BATCHES_PATH}"
    return (
        spark.read.schema(empty.schema).parquet(path)
        if files.exists(spark, path)
        else empty
    )


def _with_new_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``history`` with new versions added and superseded versions closed.

    Adjacent rows are compared by a self-join on row number, so no order has to fit in one task.
    """
    updated_ids = updates.select("order_id").distinct()
    current = history.filter("until_batch IS NULL")
    unaffected = current.join(updated_ids, "order_id", "left_anti")
    affected = current.join(updated_ids, "order_id", "left_semi").selectExpr(
        *ORDERS.names, "from_batch", "bigint(NULL) AS line_no", "version_no AS step"
    )
    new_df = updates.selectExpr(
        *ORDERS.names, "batch_file AS from_batch", "line_no", "1L AS step"
    )
    df = add_row_numbers(
        affected.unionByName(new_df), ["order_id", "from_batch", "line_no"], "place"
    )

    values = struct(*ORDERS.names)
    previous = df.select((col("place") + 1).alias("place"), values.alias("before"))
    has_changed = ~values.eqNullSafe(col("before"))
    changes = checkpoint(df.join(previous, "place", "left").filter(has_changed))
    versions = running_total(
        changes.drop("before"), ["order_id"], ["place"], "step", "version_no"
    )
    versions = checkpoint(versions.select(*HISTORY.names[:-1]))
    end_batches = versions.filter("version_no > 1").selectExpr(
        "order_id", "version_no - 1 AS version_no", "from_batch AS until_batch"
    )
    merged = versions.join(end_batches, ["order_id", "version_no"], "left")
    return (
        history.filter("until_batch IS NOT NULL")
        .unionByName(unaffected)
        .unionByName(merged)
    )
