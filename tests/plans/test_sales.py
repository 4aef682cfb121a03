"""Tests for the sales pipeline. All shop and customer data, including emails, is synthetic."""

from unittest import mock

import pytest

from sluicebox.errors import DataQualityError, SchemaMismatchError
from sluicebox.plans.quality.routing import route_inputs
from sluicebox.plans.sales import enrichment, job, metrics, queries
from sluicebox.plans.sales.model import INPUT_SCHEMAS, Sales
from tests.support import (
    to_multiset,
    dataset_path,
    capture_metrics,
    get_physical_plan,
    override_conf,
    read_output_text,
    write_file,
)

ORDERS = [
    "order_id,customer_id,product_id,amount,order_date",
    "1,1,10,900,2025-03-01",
    "2,2,11,500,2025-03-02",
    "3,3,11,450,2025-04-01",
    "4,9,12,20,",
    *["5,1,12,1,2025-04-02"] * 3,
    "6,1,12,560,2025-04-03",
]
CUSTOMERS = [
    "customer_id,name,email,join_date",
    "1,Ida,i@x.test,",
    "2,Ole,,",
    "3,Ole,,2021-01-01",
]
PRODUCTS = [
    "product_id,product_name,category,base_price",
    "10,Kiln,Tools,900",
    "11,Loom,Tools,500",
]


@pytest.fixture
def run(spark, work, tmp_path):
    def run_job(orders=ORDERS, customers=CUSTOMERS, strict=False):
        for name, lines in zip(INPUT_SCHEMAS, (orders, customers, PRODUCTS)):
            write_file(tmp_path / "in" / f"{name}.csv", *lines)
        table = work.table("sales")
        return job.run_sales_job(
            spark, work.path("in"), work.path("out"), table, strict
        )

    return run_job


def test_job_writes_all_outputs_and_overwrites_on_rerun(spark, work, run):
    run()
    bad_orders = [",1,10,5,", "7,1,10,0,", "8,1,10,5,2025-02-30", "9,1,10,five,"]
    sales_metrics = run([*ORDERS, *bad_orders], [*CUSTOMERS, "9,,,"])

    assert to_multiset(sales_metrics) == to_multiset(
        [(8, 2433, 304.125, 4, "Ida", 1463, 3, 8, "Loom", 950)]
    )
    assert spark.table(work.table("sales")).count() == 8
    assert (
        spark.read.csv(work.path("out/extracted/orders.csv"), header=True).count() == 12
    )
    assert (
        spark.read.csv(work.path("out/extracted/customers.csv"), header=True).count()
        == 4
    )
    enriched = spark.read.csv(work.path("out/enriched.csv"), header=True)
    assert (enriched.count(), len(enriched.columns)) == (8, 13)
    quarantined = spark.read.parquet(work.path("out/quarantine/orders"))
    assert dict(quarantined.select("order_id", "reject_reason").collect()) == {
        None: "failed: order_id is present",
        7: "failed: amount is at least 1",
        8: "failed: order_date is a date",
        9: "failed: the record is readable",
    }
    assert spark.read.parquet(work.path("out/quarantine/customers")).count() == 1

    summary = read_output_text(work.path("out/summary_report.txt")).splitlines()
    assert (len(summary), summary[4], summary[7]) == (13, "Средний чек: $304.12", "")
    assert read_output_text(work.path("out/detail_report.txt")).split("\n\n")[1:] == [
        "Крупнейшие заказы:\n1: 900 (2025-03-01, Ida, Kiln)\n6: 560 (2025-04-03, Ida, )\n"
        "2: 500 (2025-03-02, Ole, Loom)",
        "Заказы по месяцам:\n2025-03: 2\n2025-04: 5",
        "Средняя сумма заказа по клиентам:\nIda: 292.60\nOle: 475.00\n",
    ]


def test_empty_input_fails_job_before_load(spark, work, run):
    with pytest.raises(DataQualityError, match="orders has rows"):
        run(orders=ORDERS[:1])
    assert not spark.catalog.tableExists(work.table("sales"))


def test_strict_run_reports_customer_failure_before_order_failure(run):
    with pytest.raises(DataQualityError, match="name is present"):
        run([*ORDERS, ",,,,"], [*CUSTOMERS, "9,,,"], strict=True)


def test_failed_strict_load_leaves_no_output_or_table_version(run, tmp_path):
    with pytest.raises(DataQualityError, match="bad value for amount"):
        run([*ORDERS, "7,1,10,100000000,"], strict=True)
    assert {path.parent.name for path in tmp_path.rglob("*") if path.is_file()} == {
        "in"
    }


def test_columns_resolve_by_name_and_missing_column_preserves_output(spark, work, run):
    def reorder_and_add_column(lines, extra_column):
        extra_fields = [extra_column, *["x"] * len(lines)]
        return [
            ",".join([field, *reversed(line.split(","))])
            for line, field in zip(lines, extra_fields)
        ]

    sales_metrics = run(
        reorder_and_add_column(ORDERS, "name"),
        reorder_and_add_column(CUSTOMERS, "origin"),
    )
    assert to_multiset(sales_metrics) == to_multiset(
        [(8, 2433, 304.125, 4, "Ida", 1463, 3, 8, "Loom", 950)]
    )
    enriched = read_output_text(work.path("out/enriched.csv"))
    assert (
        "amount,order_date,name_orders,name,email,join_date,origin,product_name"
        in enriched
    )
    routes = route_inputs(spark, work.path("in"), work.path("routed"))
    assert [route.qualifying_rows for route in routes.collect()] == [3, 5, None]

    with pytest.raises(SchemaMismatchError, match="has no column order_date"):
        run([line.rpartition(",")[0] for line in ORDERS])
    assert read_output_text(work.path("out/enriched.csv")) == enriched


def test_each_order_is_shuffled_once_per_join(spark):
    sales = queries.read_sales(spark, dataset_path("sf0.1"))
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_metrics(spark) as job_metrics:
        row_count = enrichment.enrich_orders(sales).count()
    # The margin covers the dimension tables and key counts, which don't scale with order volume.
    assert 1.9 * row_count < job_metrics.shuffled < 2.4 * row_count


def test_job_scans_input_fewer_than_ten_times(spark):
    sales = queries.read_sales(spark, dataset_path("sf0.01"))
    with capture_metrics(spark) as job_metrics:
        queries.sales_report(spark, dataset_path("sf0.01")).collect()
    assert job_metrics.read < 10 * sum(df.count() for df in vars(sales).values())


def test_enriched_rows_are_written_only_to_export_and_table(spark, work, run):
    orders = [ORDERS[0], *[f"{order_id},1,10,5,2025-03-01" for order_id in range(100)]]
    with capture_metrics(spark) as job_metrics:
        run(orders, [CUSTOMERS[0], *[CUSTOMERS[1]] * 100])
    table = spark.table(work.table("sales"))
    assert table.count() == 10_000
    assert 20_000 < job_metrics.written < 21_000
    assert all(path.endswith(".zstd.parquet") for path in table.inputFiles())


def test_enriched_rows_are_read_back_only_once(spark, run):
    orders = [ORDERS[0], *[f"{order_id},1,10,5,2025-03-01" for order_id in range(1000)]]
    orders += [f"{order_id},2,10,{order_id}," for order_id in range(1000, 1030)]
    with capture_metrics(spark) as job_metrics:
        run(orders, [*CUSTOMERS, *[CUSTOMERS[1]] * 99])
    assert 100_000 < job_metrics.read < 150_000


@pytest.mark.parametrize(
    "orders, largest",
    [
        ([",1,10,5,"], []),
        (["1,9,12,5,"], ["1: 5 (, , )"]),
        (
            ["1,1,10,2,", "1,1,10,7,", "1,1,10,7,", "1,1,10,3,0001-01-01"],
            [*["1: 7 (, Ida, Kiln)"] * 2, "1: 3 (0001-01-01, Ida, Kiln)"],
        ),
        (
            [
                *[f"{order_id},2,11,8," for order_id in range(30)],
                "40,4,10,9,",
                "41,1,10,100000000,",
            ],
            [
                "41: 100000000 (, Ida, Kiln)",
                "40: 9 (, Una, Kiln)",
                "0: 8 (, Ole, Loom)",
            ],
        ),
        (
            [*[f"{order_id},1,10,{10**12}," for order_id in range(30)], "40,1,10,5,"],
            [f"{order_id}: {10**12} (, Ida, Kiln)" for order_id in range(3)],
        ),
    ],
    ids=["none", "unmatched", "one id", "ties and misfits", "misfits only"],
)
def test_top_orders_include_duplicates_and_rows_violating_table_schema(
    work, run, orders, largest
):
    run([ORDERS[0], *orders], [*CUSTOMERS, "4,Una,,never"])
    section = read_output_text(work.path("out/detail_report.txt")).split("\n\n")[1]
    assert section.splitlines()[1:] == largest


def test_table_preserves_customer_names_verbatim(spark, work, run):
    names = [" Ida ", 'O"le, \\', "a\nb", "a\r\nb", "#\0", "null", " ", '""']
    quoted = ['"' + name.replace('"', '""') + '"' for name in names]
    customers = [f"{customer_id},{name},,,x" for customer_id, name in enumerate(quoted)]
    orders = [f"1,{customer_id},10,5," for customer_id in range(len(names))]
    run([ORDERS[0], *orders], [f"{CUSTOMERS[0]},Tel. no", *customers])
    actual = spark.table(work.table("sales")).select("customer_id", "name")
    assert to_multiset(actual) == to_multiset(enumerate(names))


def test_input_validation_raises_on_first_failed_check(frame):
    customers = frame(INPUT_SCHEMAS["customers"], [(1, " ", None, None)])
    orders = frame(
        INPUT_SCHEMAS["orders"], [(1, 1, 1, 1, None), (2, 1, None, None, None)]
    )
    job.require_valid_inputs(customers, orders.limit(1))
    with pytest.raises(DataQualityError, match="product_id is present"):
        job.require_valid_inputs(customers, orders)


def test_strict_export_fails_on_unparseable_date(
    spark, awkward_dataset, work, tmp_path
):
    sales = queries.read_sales(spark, awkward_dataset)
    with pytest.raises(DataQualityError, match="order_date is a date"):
        enrichment.export_enriched(
            sales, work.path("out"), work.path("undated"), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_metrics_avoid_join_fan_out_on_duplicate_keys(spark):
    base_df = spark.range(100_000)
    id_exprs = [f"1L AS {name}_id" for name in ("order", "customer", "product")]
    sales = Sales(
        orders=base_df.selectExpr(
            *id_exprs, "2L AS amount", "'2025-01-01' AS order_date"
        ),
        customers=base_df.selectExpr("1L AS customer_id", "'Ida' AS name"),
        products=base_df.selectExpr("1L AS product_id", "'Kiln' AS product_name"),
    )
    sales_metrics = metrics.sales_metrics(metrics.aggregate_sales(sales)).first()
    assert (sales_metrics.total_orders, sales_metrics.top_customer_spending) == (
        10**15,
        2 * 10**15,
    )
    stages = enrichment.reconcile_stages(sales).collect()
    assert [stage.row_count for stage in stages] == [10**5, 10**10, 10**15]
    assert metrics.get_top_orders(sales).count() == 3


def test_customer_spending_prunes_unused_columns(spark):
    with mock.patch.object(
        metrics, "checkpoint", wraps=metrics.checkpoint
    ) as checkpoint_spy:
        spending = queries.customer_spending(spark, dataset_path("sf0.001"))
    assert "struct<customer_id:bigint,amount:bigint>" in get_physical_plan(
        *checkpoint_spy.call_args.args
    )
    assert "struct<customer_id:bigint,name:string>" in get_physical_plan(spending)
