"""Tests for input routing. The files are synthetic, with some deliberately malformed lines."""

import pytest

from sluicebox.plans.quality.routing import route_inputs
from tests.support import to_multiset, capture_metrics, write_file

HEADER = "_file,order_date,amount,product_id,customer_id,order_id"


@pytest.fixture
def route(spark, work, tmp_path):
    """Provide a function that routes orders and returns their total and qualifying row counts."""

    def route_orders(*orders, end="\n"):
        write_file(
            tmp_path / "in/customers.csv", "customer_id,name,email,join_date", "1,Ida,,"
        )
        write_file(tmp_path / "in/orders.csv", HEADER, *orders, end=end)
        return route_inputs(spark, work.path("in"), work.path("out")).collect()[1][2:]

    return route_orders


@pytest.mark.parametrize("amount, qualifying, passes", [(5, 1000, 2), (1, 0, 1)])
def test_row_counts_require_no_extra_scan(spark, route, amount, qualifying, passes):
    with capture_metrics(spark) as routing_metrics:
        counts = route(*[f"web,,{amount},1,1,{order_id}" for order_id in range(1000)])
    assert counts == (1000, qualifying)
    assert routing_metrics.read // 1000 == passes


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ["web", '"a,b"', '"a\nweb,,5,1,1,1\nb"'])
def test_counts_csv_records_not_lines(spark, work, route, note, end):
    orders = [*[f"{note},,5,1,1,1"] * 2, "", ",,,,,", ',,"",1,1,2', ',,"1",1,1,3']
    assert route(*orders, end=end) == (5, 4)
    actual = spark.read.parquet(work.path("out/orders.parquet")).select(
        "order_id", "amount"
    )
    assert to_multiset(actual) == to_multiset(
        [(1, 5), (1, 5), (None, None), (2, None), (3, 1)]
    )


@pytest.mark.parametrize(
    "record", ["web,,5,1,one,1", "web,,5", '"web,,5,1,1,1', HEADER]
)
def test_malformed_record_raises_and_preserves_existing_output(
    spark, work, route, record
):
    route("web,,5,1,1,7")
    with pytest.raises(Exception, match="unreadable record"):
        route("web,,5,1,1,8", record)
    actual = spark.read.parquet(work.path("out/orders.parquet"))
    assert to_multiset(actual.select("order_id")) == to_multiset([(7,)])
