import pytest

from sluicebox.cli import main
from sluicebox.plans.sales.model import INPUT_SCHEMAS
from sluicebox.plans.sales.queries import read_shop
from sluicebox.sources.delimited import write_csv
from tests.support import dataset_path, read_output_text, write_file


@pytest.fixture
def run(work):
    work.table("any")
    placeholders = {
        "dir": work.root,
        "db": work.database,
        "data": dataset_path("sf0.001"),
    }
    return lambda command: main(command.format(**placeholders).split())


def test_order_commands_end_to_end(spark, work, run):
    assert run("check-orders {db}.orders") == 1
    assert (
        run("generate-orders 50 {dir}/in {db}.generated --at 2026-01-01T03:00+03:00")
        == 0
    )
    assert run("load-orders {dir}/in {db}.orders") == 0
    assert run("stream-orders {dir}/in {db}.streamed {dir}/state") == 0
    assert run("check-orders {db}.orders") == 0
    assert run("order-history {dir}/in {db}.orders {db}.history {dir}/invalid") == 0
    assert run("back-up {dir}/backups {db}.orders {db}.history") == 0
    assert run("restore {dir}/backups {db}.orders {db}.history") == 0
    for table in ("generated", "orders", "streamed", "history"):
        assert spark.table(work.table(table)).count() == 50


def test_staff_commands(work, run):
    assert run("staff {dir}/people.csv {dir}/out") == 1
    assert run("generate-staff 50 {dir}/people.csv") == 0
    assert run("staff {dir}/people.csv {dir}/out --strict") == 0
    assert "Всего записей: 50\n" in read_output_text(work.path("out/summary.txt"))


def test_sales_commands(spark, work, run):
    for name in INPUT_SCHEMAS:
        write_csv(
            read_shop(spark, dataset_path("sf0.001"), name), work.path(f"in/{name}.csv")
        )
    assert run("route {dir}/in {dir}/routed") == 0
    assert run("sales {dir}/in {dir}/out {db}.sales --strict") == 1


def test_student_school_and_passenger_commands(tmp_path, run):
    assert (
        run("load-students {data}/student_signups.parquet {db}.roster {dir}/long") == 0
    )
    assert run("report-students {db}.roster {dir}/report") == 0
    assert run("load-school {data} {db} {dir}/rejected") == 0
    write_file(tmp_path / "manifest.csv", "Pclass,Name,Sex", "1,Ida,f")
    assert run("pivot {dir}/manifest.csv {db}.passengers {db}.pivot {dir}/broken") == 0


def test_query_command_runs_named_query(spark, work, run):
    assert run("query sales.top_orders {data} {dir}/top") == 0
    assert spark.read.parquet(work.path("top")).count() == 3
