import gzip
import json
from datetime import datetime, timedelta

import pytest

from sluicebox.errors import DataQualityError
from sluicebox.operators.batch_loading import BatchLoader
from sluicebox.operators.loading import LoadAudit
from sluicebox.plans.orders import (
    exports,
    history,
    ingest,
    inspection,
    merging,
    queries,
    sql,
)
from sluicebox.plans.orders.model import stage_orders_strictly
from sluicebox.sources import catalog
from tests.support import (
    assert_matches_sql,
    to_multiset,
    dataset_path,
    run_duckdb,
    override_conf,
    inject_crash,
    read_output_text,
    write_file,
)

HEADER = "order_id,order_ts,customer_id,amount,status"


def order(order_id, amount="5", status="NEW"):
    return f"{order_id},2025-01-01 10:00:00+03:00,7,{amount},{status}"


def stored(spark, table):
    return dict(spark.table(table).select("order_id", "status").collect())


def read_json_lines(directory):
    return [json.loads(line) for line in read_output_text(directory).splitlines()]


def test_ingest_profiles_and_loads_each_batch_in_landing_dir(spark, work, tmp_path):
    landing_dir = tmp_path / "in"
    table = work.table("orders")
    write_file(
        landing_dir / "1.csv",
        HEADER,
        *[order(n, status='""') for n in (9, 8, 7, 6, 5, 4)],
    )
    write_file(landing_dir / "2.csv", HEADER, order(3), order(9, amount=""))
    write_file(landing_dir / "3.csv", HEADER, order(3), order(2) + ",extra")
    write_file(landing_dir / "4.csv", HEADER)
    expected_audit = [
        ("1.csv", "loaded", 6, 6, None),
        ("2.csv", "invalid", 2, 0, "bad value for amount"),
        ("3.csv", "invalid", 2, 0, "bad value for the record"),
        ("4.csv", "loaded", 0, 0, None),
    ]
    assert to_multiset(
        ingest.ingest_orders(spark, str(landing_dir), table)
    ) == to_multiset(expected_audit)

    profile_dir = landing_dir / "_journal" / table / "profiles" / "run=0"
    first_profile = {
        section: [
            row
            for row in read_json_lines(profile_dir / section)
            if row["batch_file"] == "1.csv"
        ]
        for section in ("preview", "statistics", "time_range")
    }
    preview = {row["place"]: row["order_id"] for row in first_profile["preview"]}
    assert preview == dict(enumerate("98765", 1))
    assert {row["column_name"]: row["q25"] for row in first_profile["statistics"]}[
        "order_id"
    ] == 5.25
    assert first_profile["time_range"][0]["latest_iso"] == "2025-01-01T07:00:00+00:00"

    write_file(landing_dir / "5.csv", HEADER, order(9), order(9), order(3, status=""))
    for _ in range(2):
        audit = ingest.ingest_orders(spark, str(landing_dir), table)
        assert to_multiset(audit) == to_multiset(
            [*expected_audit, ("5.csv", "loaded", 3, 1, None)]
        )
    assert stored(spark, table) == {3: None} | dict.fromkeys(range(4, 10), "")


def test_batch_is_pending_until_committed_then_immutable(work, tmp_path):
    def run_ingest():
        return to_multiset(
            ingest.ingest_orders(work.spark, work.path("in"), work.table("orders"))
        )

    batch_dir = tmp_path / "in/orders_1"
    (batch_dir / "_temporary").mkdir(parents=True)
    assert not run_ingest()
    write_file(batch_dir / "part-0", HEADER, order(1))
    (batch_dir / "_temporary").rmdir()
    assert not run_ingest()
    write_file(batch_dir / "part-1", HEADER, order(2))
    write_file(batch_dir / "_SUCCESS")
    assert run_ingest() == to_multiset([("orders_1", "loaded", 2, 2, None)])
    write_file(batch_dir / "part-2", HEADER, order(3))
    with pytest.raises(DataQualityError, match="orders_1 has changed"):
        run_ingest()


def test_unclosed_quote_or_empty_line_invalidates_batch(spark, work, tmp_path):
    write_file(
        tmp_path / "in/1.csv", HEADER, order(1), order(2, status='"NEW'), order(3)
    )
    write_file(tmp_path / "in/2.csv", HEADER, order(4), "", order(5))
    write_file(tmp_path / "in/3.csv", HEADER, order(6, status='"ON\n\nHOLD"'), order(7))
    audit = ingest.ingest_orders(spark, work.path("in"), work.table("orders")).drop(
        "cause"
    )
    assert to_multiset(audit) == to_multiset(
        [
            ("1.csv", "invalid", 3, 0),
            ("2.csv", "invalid", 3, 0),
            ("3.csv", "loaded", 2, 2),
        ]
    )
    assert stored(spark, work.table("orders")) == {6: "ON\n\nHOLD", 7: "NEW"}


def test_rerun_over_thousands_of_batches_reads_only_new_files(spark, work, tmp_path):
    (tmp_path / "in").mkdir()
    initial_files = [
        tmp_path / f"in/{order_id:05}.csv.gz" for order_id in range(1, 3001)
    ]
    for order_id, file in enumerate(initial_files, 1):
        file.write_bytes(gzip.compress(f"{HEADER}\n{order(order_id)}\n".encode()))
    with override_conf(spark, {"spark.sql.files.openCostInBytes": "1000"}):
        ingest.ingest_orders(spark, work.path("in"), work.table("orders"))
        # Corrupt the ingested files without changing their size, so any re-read fails.
        for file in initial_files:
            file.write_bytes(b"x" * file.stat().st_size)
        for order_id in (0, 3001):
            write_file(
                tmp_path / f"in/{order_id:05}.csv", HEADER, order(order_id), order(7)
            )
        audit = ingest.ingest_orders(spark, work.path("in"), work.table("orders"))
    assert to_multiset(audit.select("outcome", "rows_inserted")) == {
        ("loaded", 1): 3002
    }


def test_incremental_history_matches_full_build_after_crash_and_reruns(
    spark, work, awkward_dataset
):
    batches = queries.read_batches(spark, awkward_dataset)
    table = work.table("history")

    def update_history(df):
        ledger = queries.ensure_ledger_table(work, awkward_dataset)
        return history.update_order_history(df, ledger, table, work.path("invalid"))

    before_crash = to_multiset(
        update_history(batches.filter("batch_file < 'orders_15'"))
    )
    with inject_crash(catalog, "point_at"):
        update_history(batches)
    assert to_multiset(catalog.read_table(spark, table)) == before_crash
    for _ in range(2):
        assert_matches_sql(update_history(batches), sql.ORDER_VERSIONS, awkward_dataset)
    invalid = run_duckdb(
        f"WITH {sql.STAGED_CTE} FROM staged WHERE bad_column > ''", awkward_dataset
    )
    assert spark.read.parquet(work.path("invalid")).count() == invalid.num_rows
    with pytest.raises(DataQualityError, match="comes too late"):
        update_history(
            batches.selectExpr(
                "'0' || batch_file AS batch_file", "* EXCEPT (batch_file)"
            )
        )


def test_missing_directory_or_batch_raises(spark, work):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_orders(spark, work.path("absent"), work.table("orders"))
    with pytest.raises(FileNotFoundError, match="due.csv"):
        ingest.ingest_orders(
            spark, work.root, work.table("orders"), expected=["due.csv"]
        )


@pytest.mark.parametrize("step", ["apply", "record"])
def test_load_resumes_after_crash(spark, work, tmp_path, step):
    table = work.table("orders")
    write_file(tmp_path / "in/1.csv", HEADER, order(1), order(1), order(2))
    write_file(tmp_path / "in/2.csv", HEADER, order(1, status="second"))
    with inject_crash(BatchLoader, step):
        ingest.ingest_orders(spark, work.path("in"), table)
    audit = ingest.ingest_orders(spark, work.path("in"), table)
    assert to_multiset(audit) == to_multiset(
        [
            ("1.csv", "duplicate_key", 3, 0, "repeats order_id 1"),
            ("2.csv", "loaded", 1, 1, None),
        ]
    )
    assert to_multiset(spark.table(table).select("order_id", "status")) == to_multiset(
        [(1, "second")]
    )


@pytest.mark.parametrize(
    "line", [order(2, "abc"), order(2, status="x" * 51), "2,,7", order(1)]
)
def test_single_batch_load_is_atomic(spark, work, tmp_path, line):
    path = write_file(tmp_path / "batch.csv", HEADER, order(1), line)
    with pytest.raises(DataQualityError):
        ingest.load_batch_file(spark, path, work.table("orders"))
    assert spark.table(work.table("orders")).isEmpty()


def test_generated_orders_satisfy_constraints(spark, work, tmp_path):
    count = run_duckdb("FROM order_ledger", dataset_path("sf0.01")).num_rows
    orders = queries.orders_generate_and_load(
        spark, dataset_path("sf0.01"), work
    ).orderBy("order_id")
    rows = orders.collect()
    assert [row[:2] for row in rows] == [
        (1767225600000 + n, datetime(2026, 1, 1) - timedelta(seconds=n))
        for n in range(count)
    ]
    customer_ids, amounts, statuses = zip(*(row[2:] for row in rows))
    assert (min(customer_ids), max(customer_ids)) == (1, 1000)
    assert 10 <= min(amounts) < 11 and 499 < max(amounts) <= 500
    assert set(statuses) == {"NEW", "PROCESSING", "COMPLETED"}

    batch_dir = tmp_path / "generated/orders_20260101_000000"
    assert read_output_text(batch_dir).startswith(
        f"{HEADER}\n1767225600000,2026-01-01 00:00:00+00:00,"
    )
    assert (
        len(
            read_json_lines(
                tmp_path / "generated/_profiles" / batch_dir.name / "preview"
            )
        )
        == 5
    )
    retry_audit = ingest.load_batch_file(
        spark, str(batch_dir), work.table("generated_orders")
    )
    assert retry_audit == LoadAudit(count, 0)


@pytest.mark.parametrize(
    "load", [merging.load_with_quarantine, merging.upsert_latest_orders]
)
def test_row_level_loads_are_idempotent(spark, work, awkward_dataset, load):
    batches = queries.read_batches(spark, awkward_dataset)
    table = queries.ensure_ledger_table(work, awkward_dataset)
    quarantine_path = work.path("invalid")
    load(batches, table, quarantine_path)
    first_run = to_multiset(spark.table(table)), to_multiset(
        spark.read.parquet(quarantine_path)
    )
    load(batches, table, quarantine_path)
    assert (
        to_multiset(spark.table(table)),
        to_multiset(spark.read.parquet(quarantine_path)),
    ) == first_run
    assert first_run[1] and {row[:-1] for row in first_run[1]} <= set(
        to_multiset(batches)
    )


def test_load_and_check_returns_quality_check_results(spark, work, awkward_dataset):
    batches = queries.read_batches(spark, awkward_dataset)
    table = work.table("orders")
    _, results = ingest.load_and_check(batches, table, work.path("journal"))
    assert [result.status for result in results] == ["passed"] * 4 + ["failed"]


def test_strict_staging_fails_on_any_bad_row(spark, awkward_dataset):
    batches = queries.read_batches(spark, awkward_dataset)
    assert stage_orders_strictly(batches.filter("batch_file = 'orders_00.csv'")).count()
    with pytest.raises(DataQualityError, match="bad value for"):
        stage_orders_strictly(batches)


def test_batches_are_copied_unchanged_to_their_routes(frame, tmp_path):
    rows = [
        ("a", "1.0"),
        ("a", "-5"),
        ("b", "1"),
        ("b", ""),
        ("c", " 1.00000000000000000001"),
    ]
    batches = frame("batch_file string, amount string", rows)
    routes = inspection.route_batches(batches, str(tmp_path))
    assert dict(routes.select("batch_file", "route").collect()) == {
        "a": "reject",
        "b": "manual_review",
        "c": "process",
    }
    review_lines = set(
        read_output_text(tmp_path / "rows/route=manual_review").splitlines()
    )
    assert review_lines == {"batch_file,amount", "b,1", 'b,""'}


def test_export_is_globally_sorted_across_part_files(spark, tmp_path):
    ledger = queries.read_ledger(spark, dataset_path("sf0.001"))
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exports.export_newest_first(ledger, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 8
    actual = exports.read_in_file_order(spark, str(tmp_path), ledger.schema).orderBy(
        "row_no"
    )
    expected = ledger.orderBy(ledger.order_ts.desc(), "order_id")
    assert actual.select("order_id").collect() == expected.select("order_id").collect()
