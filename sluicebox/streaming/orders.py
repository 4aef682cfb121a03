"""Streaming jobs for order batches: ingestion, status tracking and hourly totals.

Orders are never evicted, so state is unbounded. It is organized by ``order_id`` range, and each
micro-batch reads and writes only the ranges that contain its orders.
"""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from sluicebox.execution import checkpoint, run_concurrently, materialize
from sluicebox.functions.times import start_of_hour
from sluicebox.operators.batch_loading import find_pending_batches
from sluicebox.operators.conform import split_conformed
from sluicebox.operators.key_ranges import filter_by_key_ranges
from sluicebox.operators.loading import append_new_rows, filter_new_rows
from sluicebox.operators.ranking import first_per_key
from sluicebox.plans.orders.model import DELIVERY_ORDER, ORDERS, stage_orders
from sluicebox.sources import catalog, files, landing
from sluicebox.spec import TableSpec
from sluicebox.streaming.runner import run_stream
from sluicebox.streaming.running_table import (
    RANGE_START,
    RangePartitionedTable,
    RunningAggregateTable,
)

RANGE_ROWS = 250_000

_INGESTED_BATCHES_SCHEMA = "batch_file string, file_count long, bytes long, step int"

# Each status is stored with its source batch and line number, so batches may arrive out of order.
ORDER_STATUS = TableSpec.of(
    "order_id bigint",
    "deliveries bigint",
    "first_status string",
    "current_status string",
    "last_batch_file string",
    "first_status_line struct<batch_file:string,line_no:bigint>",
    "current_status_line struct<batch_file:string,line_no:bigint>",
    key="order_id",
)

# The record that each order currently contributes to the hourly totals.
COUNTED_ORDERS = TableSpec.of(
    "order_id bigint",
    "sent struct<batch_file:string,line_no:bigint,hour_start:timestamp_ntz,amount:decimal(12,2)>",
    key="order_id",
)

HOURLY_TOTALS = TableSpec.of(
    "hour_start timestamp_ntz",
    "order_count bigint",
    "revenue decimal(22,2)",
    key="hour_start",
)


def ingest_continuously(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    state_dir: str,
    every: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the first valid row of each new order, as batches land in name order.

    The unit of ingestion is the committed batch: a new file triggers loading of its entire batch
    and any with an earlier name, regardless of micro-batch boundaries. Invalid rows are written to
    ``quarantine`` in ``state_dir``. Returns all orders that the stream has appended, each with its
    ``batch_file``.
    """
    catalog.create_table(spark, table, ORDERS)
    ingestor = _BatchIngestor(spark, landing_dir, table, state_dir)

    def process_micro_batch(batch_names_df: DataFrame, epoch_id: int) -> None:
        ingestor.take(batch_names_df.agg(F.max("batch_file")).first()[0])

    stream_df = landing.stream_batch_names(spark, landing_dir, files_per_trigger)
    run_stream(
        stream_df,
        process_micro_batch,
        state_dir,
        every,
        meanwhile=ingestor.take_overdue,
    )
    if every is None:
        ingestor.take_overdue()
    return ingestor.appended()


class _BatchIngestor:
    """Ingests whole batches in numbered steps, persisting each step before writing to the table."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, table: str, state_dir: str
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.table = table
        self.folder = state_dir
        self._lock, self._overdue = threading.Lock(), True
        for subdir in ("appended", "taken"):
            files.make_folder(spark, f"{state_dir}/{subdir}")

    def take(self, max_batch_name: str | None = None) -> None:
        """Ingest new committed batches, up to and including ``max_batch_name`` if given."""
        with self._lock:
            step, landed_df = self._next_step(), landing.list_batches(
                self.spark, self.landing_dir
            )
            if max_batch_name is not None:
                is_ready = col("committed") & (col("batch_file") <= max_batch_name)
                landed_df = landed_df.withColumn("committed", is_ready)
            reader = self.spark.read.schema(_INGESTED_BATCHES_SCHEMA)
            ingested_df = reader.parquet(f"{self.folder}/taken").filter(
                col("step") < step
            )
            pending_df, self._overdue = find_pending_batches(landed_df, ingested_df)
            if pending_df is not None:
                self._load(pending_df, step)

    def take_overdue(self) -> None:
        """Ingest batches committed after their last file appeared, which the stream can't detect."""
        if self._overdue:
            self.take()

    def appended(self) -> DataFrame:
        table_ddl = catalog.read_table(self.spark, self.table).schema.toDDL()
        schema = f"{table_ddl}, batch_file string"
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/appended")
            .drop("step")
        )

    def _next_step(self) -> int:
        """Return the next step number, first recovering a persisted but unfinished last step."""
        last_step = max(
            files.list_numbered(self.spark, f"{self.folder}/taken", "step"), default=0
        )
        if not files.is_complete(self.spark, self._path("taken", last_step)):
            return last_step
        if not files.is_complete(
            self.spark, staged_path := self._path("appended", last_step)
        ):
            # Replay the staged rows: any already in the table would look like duplicates on reload.
            staged_df = self.spark.read.parquet(staged_path).drop("batch_file")
            append_new_rows(staged_df, self.table, [ORDERS.key])
            files.mark_complete(self.spark, staged_path)
        return last_step + 1

    def _load(self, batches_df: DataFrame, step: int) -> None:
        # Reuse these two directories for every step, so a long-running stream doesn't fill storage.
        lines_dir = f"{self.folder}/staging/lines"
        rows_dir = f"{self.folder}/staging/rows"
        raw_df = landing.read_batches(
            self.spark, self.landing_dir, ORDERS.names, batches_df, lines_dir
        )
        conformed = split_conformed(
            materialize(stage_orders(raw_df, keep_source=True), rows_dir)
        )
        valid_df = conformed.accepted.select(*ORDERS.names, *DELIVERY_ORDER).dropna(
            subset=ORDERS.key
        )

        def stage_new_orders() -> DataFrame:
            existing_df = filter_by_key_ranges(
                catalog.read_table(self.spark, self.table), valid_df, ORDERS.key
            )
            new_rows_df = filter_new_rows(valid_df, existing_df, [ORDERS.key])
            deduplicated_df = first_per_key(
                new_rows_df, [ORDERS.key], DELIVERY_ORDER
            ).drop("line_no")
            sorted_df = deduplicated_df.sortWithinPartitions(ORDERS.key)
            return materialize(sorted_df, self._path("appended", step))

        new_orders_df, *_ = run_concurrently(
            self.spark,
            stage_new_orders,
            lambda: conformed.quarantine(self._path("quarantine", step)),
            lambda: files.replace_output(
                batches_df, self._path("taken", step), "parquet"
            ),
        )
        files.mark_complete(self.spark, self._path("taken", step))
        catalog.append_rows(new_orders_df.drop("batch_file"), self.table)
        files.mark_complete(self.spark, self._path("appended", step))

    def _path(self, subdir: str, step: int) -> str:
        return f"{self.folder}/{subdir}/step={step}"


def track_status(
    deliveries: DataFrame,
    table: str,
    state_dir: str,
    every: str | None = None,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Upsert a stream of batch rows into ``table``, one row per order; return the current statuses.

    Each micro-batch is visible in the table once it completes. The table is range partitioned, with
    at most about ``range_rows`` orders per partition.
    """
    spark = deliveries.sparkSession
    status_dir = f"{state_dir}/statuses"
    status_table = RangePartitionedTable(
        table, ORDER_STATUS, status_dir, _merge_statuses, range_rows
    )
    status_table.create(spark)

    def process_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        status_table.add(rows, epoch_id)
        # Micro-batches run in their own session, so refresh the caller's stale file listing.
        spark.catalog.refreshTable(table)

    source_line_sql = "if(status != '', struct(batch_file, line_no), NULL)"
    updates_df = deliveries.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "1L AS deliveries",
        "status AS first_status",
        "status AS current_status",
        "batch_file AS last_batch_file",
        f"{source_line_sql} AS first_status_line",
        f"{source_line_sql} AS current_status_line",
    )
    run_stream(updates_df, process_micro_batch, state_dir, every)
    return spark.table(table).drop(
        "first_status_line", "current_status_line", RANGE_START
    )


def aggregate_hourly_totals(
    deliveries: DataFrame,
    table: str,
    state_dir: str,
    every: str | None = None,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Maintain order count and revenue per hour of ``order_ts`` in ``table``, and return it.

    Each order is counted once, using its first valid row. If an earlier row arrives out of order,
    the previous contribution is retracted from its hour. The counted rows are stored in
    ``<table>_counted``.
    """
    spark = deliveries.sparkSession
    catalog.create_table(spark, table, HOURLY_TOTALS)
    totals_table = RunningAggregateTable(
        table, f"{state_dir}/totals", _merge_hourly_totals
    )
    counted_table = RangePartitionedTable(
        f"{table}_counted",
        COUNTED_ORDERS,
        f"{state_dir}/counted",
        _get_earliest_rows,
        range_rows,
    )
    counted_table.create(spark)

    def process_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        incoming_df = checkpoint(_get_earliest_rows(rows).filter("sent IS NOT NULL"))
        previous_df = counted_table.near(incoming_df).withColumnRenamed(
            "sent", "replaced"
        )
        joined_df = incoming_df.join(previous_df, "order_id", "left")
        deltas_df = joined_df.filter("replaced IS NULL OR sent < replaced").selectExpr(
            """stack(2, sent.hour_start, 1L, sent.amount,
                        replaced.hour_start, -1L, -replaced.amount)
               AS (hour_start, order_count, revenue)"""
        )
        # Update the totals first: the deltas depend on the counted rows from before this epoch.
        totals_table.add(deltas_df.filter("hour_start IS NOT NULL"), epoch_id)
        counted_table.add(incoming_df, epoch_id)

    hour_start = start_of_hour(col("order_ts")).alias("hour_start")
    valid_record = when(
        isnull("bad_column"), struct(*DELIVERY_ORDER, hour_start, "amount")
    ).alias("sent")
    run_stream(
        stage_orders(deliveries).select("order_id", valid_record),
        process_micro_batch,
        state_dir,
        every,
    )
    return catalog.read_table(spark, table)


def _get_earliest_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("sent").alias("sent"))


def _merge_statuses(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("min_by(first_status, first_status_line) AS first_status"),
        expr("max_by(current_status, current_status_line) AS current_status"),
        expr("max(last_batch_file) AS last_batch_file"),
        expr("min(first_status_line) AS first_status_line"),
        expr("max(current_status_line) AS current_status_line"),
    )


def _merge_hourly_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("hour_start").agg(
        expr("sum(order_count) AS order_count"),
        expr("CAST(sum(revenue) AS decimal(22,2)) AS revenue"),
    )
    return totals_df.filter("order_count > 0")
