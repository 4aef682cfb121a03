"""Order jobs that run on a dataset's ``order_batches`` and ``order_ledger`` tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.execution import run_concurrently
from sluicebox.functions import times
from sluicebox.operators.loading import filter_new_rows
from sluicebox.operators.sketches import approx_describe
from sluicebox.operators.time_layouts import infer_and_parse_timestamps
from sluicebox.plans.orders import exports, history, ingest, inspection, merging
from sluicebox.plans.orders.model import DELIVERY_ORDER, ORDERS, stage_orders
from sluicebox.sources import catalog, files
from sluicebox.sources.datasets import read_dataset, run_sql
from sluicebox.sources.delimited import CsvFormat, export_csv
from sluicebox.sources.landing import land_batches
from sluicebox.workspace import Workspace

# Round the mean using integer division, because round(avg(amount), 2) would round twice.
REVENUE_BY_STATUS = """
SELECT status,
       count(*) AS order_count,
       sum(amount) AS revenue,
       CAST(
           ((abs(sum(amount)) * 200 + count(*)) div (2 * count(*)))
           * if(sum(amount) < 0, -0.01, 0.01) AS decimal(12,2)
       ) AS mean_amount
FROM order_ledger
GROUP BY status
"""


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_batches")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_ledger")


def ensure_ledger_table(work: Workspace, data_dir: str) -> str:
    """Initialize the workspace's orders table from the ledger if needed and return its name."""
    return catalog.initialize_table(
        read_ledger(work.spark, data_dir), work.table("orders"), ORDERS
    )


def land_dataset(work: Workspace, data_dir: str) -> tuple[str, str]:
    """Write the dataset's batches to the landing folder as CSV, unless already landed.

    Returns the folder and the table name from :func:`ensure_ledger_table`.
    """
    spark = work.spark
    folder = work.path("order_batches")

    def land_if_needed() -> None:
        if not files.is_complete(spark, folder):
            land_batches(read_batches(spark, data_dir), folder)
            files.mark_complete(spark, folder)

    return (
        folder,
        run_concurrently(
            spark, lambda: ensure_ledger_table(work, data_dir), land_if_needed
        )[0],
    )


def orders_ingest(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Land, profile and load the batches, and return one audit row per batch."""
    folder, table = land_dataset(work or Workspace.scratch(spark), data_dir)
    return ingest.ingest_orders(spark, folder, table).drop("cause")


def refused_batches(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Dry-run the load and return the batches it would reject, with the reason for each."""
    table = ensure_ledger_table(work or Workspace.scratch(spark), data_dir)
    audit = ingest.dry_run_load(read_batches(spark, data_dir), table)
    return audit.filter("outcome != 'loaded'").drop("rows_inserted")


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that are full duplicates of an earlier batch."""
    return inspection.find_duplicate_batches(read_batches(spark, data_dir))


def orders_generate_and_load(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    seed: int = 42,
    run_at: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run a load test: generate a batch the size of the ledger, load it, then retry the load."""
    work = work or Workspace.scratch(spark)
    num_rows = read_ledger(spark, data_dir).count()
    table = work.table("generated_orders")
    path, _ = ingest.generate_and_load(
        spark, num_rows, seed, run_at, work.path("generated"), table
    )
    ingest.load_batch_file(spark, path, table)
    return spark.table(table)


def orders_load_then_check(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Load the batches, validate the table, and return a verdict for the ledger and each batch."""
    work = work or Workspace.scratch(spark)
    batches = read_batches(spark, data_dir)
    table = ensure_ledger_table(work, data_dir)
    verdicts, _ = ingest.load_and_check(batches, table, work.path("order_journal"))
    return verdicts


def orders_load_quarantine(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Load the batches, quarantining invalid rows, and return row outcome counts per batch."""
    work = work or Workspace.scratch(spark)
    batches = read_batches(spark, data_dir)
    table = ensure_ledger_table(work, data_dir)
    return merging.load_with_quarantine(batches, table, work.path("invalid_orders"))


def orders_upsert(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Upsert the latest record for each order and return the resulting orders table."""
    work = work or Workspace.scratch(spark)
    batches = read_batches(spark, data_dir)
    table = ensure_ledger_table(work, data_dir)
    return merging.upsert_latest_orders(batches, table, work.path("invalid_orders"))


def order_change_history(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Return every order version (SCD Type 2) with the batches that opened and closed it."""
    work = work or Workspace.scratch(spark)
    tables = ensure_ledger_table(work, data_dir), work.table("order_history")
    batches = read_batches(spark, data_dir)
    return history.update_order_history(batches, *tables, work.path("invalid_orders"))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivered orders that differ from their ledger records."""
    return merging.find_changed_orders(
        read_batches(spark, data_dir), read_ledger(spark, data_dir)
    )


def unseen_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch rows whose order ID is not in the ledger."""
    return filter_new_rows(
        read_batches(spark, data_dir), read_ledger(spark, data_dir), [ORDERS.key]
    )


def stage_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast batch rows to the target schema and record which column, if any, fails validation."""
    return stage_orders(read_batches(spark, data_dir))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each batch."""
    return inspection.preview_batches(read_batches(spark, data_dir)).drop("place")


def batch_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the numeric columns of each batch."""
    return inspection.describe_batches(read_batches(spark, data_dir))


def batch_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order timestamps in each batch."""
    return inspection.time_ranges(read_batches(spark, data_dir))


def parse_timestamp_guessed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps using the format inferred from each batch's first value."""
    raw_df = read_batches(spark, data_dir).select(*DELIVERY_ORDER, "order_ts")
    return infer_and_parse_timestamps(
        raw_df, "order_ts", "batch_file", "line_no", "parsed_ts"
    )


def partner_times_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner export timestamps using the format inferred from each file's first value."""
    raw_df = read_dataset(spark, data_dir, "partner_times")
    return infer_and_parse_timestamps(
        raw_df, "order_ts", "batch_file", "line_no", "parsed_ts"
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger timestamp as a compact string, ISO 8601 and epoch milliseconds."""
    order_ts = col("order_ts")
    return read_ledger(spark, data_dir).select(
        "order_id",
        times.compact_stamp(order_ts).alias("compact_stamp"),
        times.format_utc(order_ts).alias("iso_text"),
        times.epoch_millis(order_ts).alias("epoch_ms"),
    )


def batch_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule per batch."""
    return inspection.score_batches(read_batches(spark, data_dir))


def batch_review_route(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Route each batch to processing, manual review or rejection, and return the routes."""
    work = work or Workspace.scratch(spark)
    return inspection.route_batches(read_batches(spark, data_dir), work.path("review"))


def csv_sink_delimited(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    separator: str = ";",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Export the ledger as CSV with the given separator and encoding, and read it back."""
    path = (work or Workspace.scratch(spark)).path("ledger.csv")
    return export_csv(
        read_ledger(spark, data_dir), path, CsvFormat(separator, encoding)
    )


def sorted_orders_export(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Export the ledger newest first and read it back with row numbers in file order."""
    path = (work or Workspace.scratch(spark)).path("ledger_newest_first.csv")
    ledger = read_ledger(spark, data_dir)
    exports.export_newest_first(ledger, path)
    return exports.read_in_file_order(spark, path, ledger.schema)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger's numeric columns in a single scan, using approximate quartiles."""
    return approx_describe(read_ledger(spark, data_dir))


def sql_query_source(
    spark: SparkSession, data_dir: str, query: str = REVENUE_BY_STATUS
) -> DataFrame:
    """Run a SQL query that can reference the ledger as ``order_ledger``."""
    return run_sql(spark, query, {"order_ledger": read_ledger(spark, data_dir)})
