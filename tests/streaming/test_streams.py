"""Tests for streaming jobs across multiple micro-batches, including recovery from crashes."""

import contextlib
import os
import time
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from sluicebox.operators.conform import nullify_empty_strings
from sluicebox.operators.screening import ValidationSplit
from sluicebox.plans.orders.queries import land_dataset
from sluicebox.plans.sales.model import Sales
from sluicebox.plans.sales.queries import read_sales
from sluicebox.plans.sales.sql import JOINED_CTE
from sluicebox.sources import catalog, files
from sluicebox.streaming import orders, sales, sql
from tests.support import (
    assert_matches_sql,
    to_multiset,
    capture_metrics,
    run_duckdb,
    inject_crash,
    write_file,
)

parametrize_crash_timing = pytest.mark.parametrize(
    "after", [False, True], ids=["before", "after"]
)


@pytest.fixture
def arrivals(spark, awkward_dataset, tmp_path):
    """Return a function that streams a table in four micro-batches, ignoring row order."""

    def stream_table(table):
        arrow_table = pq.read_table(f"{awkward_dataset}/{table}.parquet")
        folder = tmp_path / "arrivals"
        folder.mkdir()
        for i in range(4):
            pq.write_table(
                arrow_table.take(list(range(i, len(arrow_table), 4))),
                folder / f"{i}.parquet",
            )
        reader = spark.readStream.schema(spark.read.parquet(str(folder)).schema)
        return reader.option("maxFilesPerTrigger", 1).parquet(str(folder))

    return stream_table


@pytest.mark.parametrize(
    "owner, step, after",
    [
        (ValidationSplit, "quarantine", True),
        (catalog, "append_rows", False),
        (catalog, "append_rows", True),
    ],
    ids=["while planning", "before the append", "after the append"],
)
def test_ingestion_recovers_from_crash(
    spark, work, awkward_dataset, tmp_path, owner, step, after
):
    folder, table = land_dataset(work, awkward_dataset)
    # The batches arrive in name order, a month apart.
    parts = sorted(
        tmp_path.glob("*/batch=*/part-*"), key=lambda part: unquote(part.parent.name)
    )
    for month, part in enumerate(parts):
        os.utime(part, (month * 30 * 86_400,) * 2)

    def run_stream():
        return orders.ingest_continuously(
            spark, folder, table, work.path("state"), None, 15
        )

    with inject_crash(owner, step, call=2, after=after):
        run_stream()
    assert_matches_sql(run_stream(), sql.APPENDED_ORDERS, awkward_dataset)
    all_orders_sql = f"FROM order_ledger UNION ALL SELECT {sql.ORDER_COLUMNS} FROM ({sql.APPENDED_ORDERS})"
    assert_matches_sql(spark.table(table), all_orders_sql, awkward_dataset)
    invalid_rows = run_duckdb(
        f"WITH {sql.STAGED_CTE} FROM staged WHERE bad_column > ''", awkward_dataset
    )
    assert (
        spark.read.parquet(work.path("state/quarantine")).count()
        == invalid_rows.num_rows
    )


def make_order_line(order_id, status="NEW", amount="5"):
    return f"{order_id},2025-01-01 10:00:00,7,{amount},{status}"


@pytest.mark.parametrize("files_per_trigger", [1, None])
def test_batch_is_ingested_in_full_and_only_after_commit(
    spark, work, tmp_path, files_per_trigger
):
    parts = [
        [make_order_line(1, "FIRST"), make_order_line(2)],
        [make_order_line(1), make_order_line(3, amount="x")],
    ]
    for i, lines in enumerate(parts):
        part = write_file(tmp_path / f"in/orders_1/part-{i}", "header", *lines)
        os.utime(part, (1000 - 100 * i,) * 2)

    def run_stream():
        locations = work.path("in"), work.table("orders"), work.path("state")
        appended_df = orders.ingest_continuously(
            spark, *locations, None, files_per_trigger
        )
        return to_multiset(appended_df.select("order_id", "status"))

    if files_per_trigger is None:
        assert not run_stream()
    write_file(tmp_path / "in/orders_1/_SUCCESS")
    assert run_stream() == to_multiset([(1, "FIRST"), (2, "NEW")])
    assert to_multiset(
        spark.read.parquet(work.path("state/quarantine")).select("line_no")
    ) == to_multiset([(4,)])


@pytest.mark.parametrize(
    "owner, step, call",
    [(files, "mark_complete", 2), (catalog, "point_partition_at", 5)],
    ids=["while writing", "while switching"],
)
def test_status_tracking_recovers_from_crash(
    work, awkward_dataset, arrivals, owner, step, call
):
    stream_df = arrivals("order_batches")

    def run_stream():
        return orders.track_status(
            stream_df, work.table("status"), work.root, range_rows=12
        )

    with inject_crash(owner, step, call=call):
        run_stream()
    run_stream()
    assert_matches_sql(run_stream(), sql.ORDER_STATUSES, awkward_dataset)


def land_batch(spark, folder, batch_name, order_ids):
    """Append a batch of orders to a folder and return a streaming DataFrame over that folder."""
    batch_df = spark.range(order_ids.start, order_ids.stop, 1, 1).selectExpr(
        f"'{batch_name}' AS batch_file",
        "id AS line_no",
        "id AS order_id",
        "'2025-01-01 10:00:00' AS order_ts",
        "7L AS customer_id",
        "'5' AS amount",
        f"'{batch_name}' AS status",
    )
    batch_df.write.parquet(folder, mode="append")
    return spark.readStream.schema(batch_df.schema).parquet(folder)


@contextlib.contextmanager
def running_stream(spark, job, *arguments):
    """Run a stream until the block exits; yield a function that waits for it to catch up."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, *arguments, "1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            # Wait twice: the first call may return based on a listing taken before the file landed.
            yield lambda: (query.processAllAvailable(), query.processAllAvailable())
        finally:
            query.stop()
    future.result()


def test_running_stream_updates_statuses_after_each_micro_batch(spark, work):
    stream_df = land_batch(spark, work.path("in"), "a", range(0, 2))
    table = work.table("status")
    with running_stream(
        spark, orders.track_status, stream_df, table, work.path("state")
    ) as wait:
        for batch_name, order_ids, expected in [
            ("b", range(1, 3), "abb"),
            ("c", range(2, 4), "abcc"),
        ]:
            land_batch(spark, work.path("in"), batch_name, order_ids)
            wait()
            status_df = spark.table(table).select("order_id", "current_status")
            assert to_multiset(status_df) == to_multiset(enumerate(expected))


@pytest.mark.parametrize("job", [orders.track_status, orders.aggregate_hourly_totals])
def test_micro_batch_io_stays_bounded_as_history_grows(spark, work, job):
    def measure_batch_io(batch_name, order_ids):
        stream_df = land_batch(spark, work.path("in"), batch_name, order_ids)
        with capture_metrics(spark) as metrics:
            job(stream_df, work.table("kept"), work.path("state"), range_rows=1000)
        return metrics.read + metrics.written

    measure_batch_io("a", range(1200))
    baseline_io = measure_batch_io("b", range(100, 110))
    measure_batch_io("c", range(1200, 12_000))
    assert measure_batch_io("d", range(9000, 9010)) < 1.5 * baseline_io


def test_small_batch_avoids_full_scan_of_orders_table(spark, work, tmp_path):
    def measure_batch_io(batch_name, order_ids):
        write_file(
            tmp_path / "in" / batch_name, "header", *map(make_order_line, order_ids)
        )
        with capture_metrics(spark) as metrics:
            locations = work.path("in"), work.table("orders"), work.path("state")
            orders.ingest_continuously(spark, *locations)
        return metrics.read + metrics.written

    measure_batch_io("1.csv", range(10, 10_000))
    assert measure_batch_io("2.csv", [1, 2, 20_000]) < 200
    assert spark.table(work.table("orders")).count() == 9993


@parametrize_crash_timing
def test_hourly_totals_recover_from_crash(work, awkward_dataset, arrivals, after):
    stream_df = arrivals("order_batches")
    table = work.table("hourly")
    with inject_crash(catalog, "point_at", call=3, after=after):
        orders.aggregate_hourly_totals(stream_df, table, work.root)
    totals_df = orders.aggregate_hourly_totals(stream_df, table, work.root)
    assert_matches_sql(totals_df, sql.HOURLY_TOTALS, awkward_dataset)


@parametrize_crash_timing
def test_quality_monitoring_recovers_from_crash(work, awkward_dataset, arrivals, after):
    stream_df = arrivals("shop_orders")
    table = work.table("quality")
    with inject_crash(catalog, "point_at", call=3, after=after):
        sales.monitor_quality(stream_df, table, work.root)
    failure_counts_df = sales.monitor_quality(stream_df, table, work.root)
    assert_matches_sql(failure_counts_df, sql.DAILY_FAILURES, awkward_dataset)


@parametrize_crash_timing
def test_enrichment_recovers_from_crash(spark, work, awkward_dataset, arrivals, after):
    static_inputs = read_sales(spark, awkward_dataset)
    inputs = Sales(
        nullify_empty_strings(arrivals("shop_orders")),
        static_inputs.customers,
        static_inputs.products,
    )
    enriched_table = work.table("enriched")
    monthly_table = work.table("monthly")
    with inject_crash(catalog, "point_at", call=3, after=after):
        sales.enrich_continuously(inputs, enriched_table, monthly_table, work.root)
    monthly_df = sales.enrich_continuously(
        inputs, enriched_table, monthly_table, work.root
    )
    assert_matches_sql(monthly_df, sql.MONTHLY_SALES, awkward_dataset)
    enriched_df = spark.table(enriched_table).drop("epoch")
    assert_matches_sql(enriched_df, f"WITH {JOINED_CTE} FROM joined", awkward_dataset)


def test_table_rejects_stream_with_different_state_folder(work, arrivals):
    stream_df = arrivals("order_batches")
    table = work.table("status")
    orders.track_status(stream_df, table, work.path("first"))
    with pytest.raises(Exception, match="another stream"):
        orders.track_status(stream_df, table, work.path("second"))


def test_running_stream_ingests_batches_until_stopped(spark, work, tmp_path):
    (tmp_path / "in").mkdir()
    job_args = spark, work.path("in"), work.table("orders"), work.path("state")
    with running_stream(spark, orders.ingest_continuously, *job_args) as wait:
        for batch_name, *order_ids in [("1.csv", 1, 2), ("2.csv", 2, 3)]:
            staged_path = write_file(
                tmp_path / batch_name, "header", *map(make_order_line, order_ids)
            )
            os.rename(staged_path, tmp_path / "in" / batch_name)
            wait()
    appended_df = orders.ingest_continuously(*job_args).select("order_id", "batch_file")
    assert to_multiset(appended_df) == to_multiset(
        [(1, "1.csv"), (2, "1.csv"), (3, "2.csv")]
    )
