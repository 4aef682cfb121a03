"""Summary and detail sales reports. Downstream consumers rely on the summary's exact wording."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from sluicebox.execution import checkpoint, run_concurrently, create_small_df
from sluicebox.functions.numbers import format_fixed
from sluicebox.functions.text import fill_template
from sluicebox.operators.combine import union_with_label
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.plans.sales import metrics
from sluicebox.sources.reports import write_metrics_report, write_lines

SEPARATOR_LINE = "=" * 30

SUMMARY_LINES = (
    "Отчет по заказам клиентов",
    SEPARATOR_LINE,
    "Всего заказов: {total_orders}",
    "Общая выручка: ${total_revenue}",
    "Средний чек: ${avg_order_value}",
    "Уникальных клиентов: {unique_customers}",
    "Лучший клиент: {top_customer} (${top_customer_spending})",
    "",
    "Отчет по товарам",
    SEPARATOR_LINE,
    "Уникальных товаров: {unique_products}",
    "Всего товаров продана: {total_products}",
    "Самый дорогой товар: {top_product} (${top_product_revenue})",
)

DETAIL_TITLE = "Детальный отчет по заказам клиентов"
DETAIL_HEADINGS = {
    "top_orders": "Крупнейшие заказы:",
    "monthly_orders": "Заказы по месяцам:",
    "customer_means": "Средняя сумма заказа по клиентам:",
}


def write_summary_report(sales_metrics: DataFrame, path: str) -> DataFrame:
    """Write the row of :func:`metrics.sales_metrics` as labelled lines, and return them."""
    formatted_df = sales_metrics.fillna(
        0, ["top_customer_spending", "top_product_revenue"]
    )
    formatted_df = formatted_df.withColumn(
        "avg_order_value", format_fixed(col("avg_order_value"))
    )
    return write_metrics_report(formatted_df, SUMMARY_LINES, path)


def write_detail_report(
    totals: metrics.SalesTotals, top_orders_df: DataFrame, path: str
) -> DataFrame:
    """Write the top orders, monthly order counts and mean order amount per customer.

    Returns the body lines, without headings, numbered within each ``section``.
    """
    spark = top_orders_df.sparkSession
    sections = run_concurrently(
        spark,
        lambda: _top_order_lines(top_orders_df),
        lambda: _month_lines(totals.by_day),
        lambda: _customer_lines(totals.by_name),
    )
    body_df = union_with_label(
        dict(zip(DETAIL_HEADINGS, sections, strict=True)), "section"
    )
    heading_rows = [("title", -1, DETAIL_TITLE), ("title", 0, SEPARATOR_LINE)]
    for section, heading in DETAIL_HEADINGS.items():
        heading_rows += [(section, -1, ""), (section, 0, heading)]
    headings_df = create_small_df(
        spark, heading_rows, "section string, line_no long, line string"
    )
    section_no = array_position(lit(["title", *DETAIL_HEADINGS]), col("section"))
    lines_df = body_df.unionByName(headings_df, allowMissingColumns=True)
    write_lines(lines_df, path, [section_no, "line_no"])
    return body_df


def _top_order_lines(top_orders_df: DataFrame) -> DataFrame:
    numbered_df = checkpoint(top_orders_df).withColumnRenamed("place", "line_no")
    template = "{order_id}: {amount} ({order_date}, {name}, {product_name})"
    return _format_section(numbered_df, "order_id", "amount", template)


def _month_lines(daily_totals: DataFrame) -> DataFrame:
    monthly_df = metrics.roll_up_to_months(daily_totals).drop("revenue")
    numbered_df = add_row_numbers(monthly_df, ["order_month"], "line_no")
    return _format_section(
        numbered_df, "order_month", "order_count", "{order_month}: {order_count}"
    )


def _customer_lines(customer_totals: DataFrame) -> DataFrame:
    means_df = metrics.with_mean_amount(customer_totals)
    numbered_df = add_row_numbers(
        means_df.select("name", "mean_amount"), ["name"], "line_no"
    )
    formatted_df = numbered_df.withColumn("printed", format_fixed(col("mean_amount")))
    return _format_section(formatted_df, "name", "mean_amount", "{name}: {printed}")


def _format_section(
    df: DataFrame, label_col: str, value_col: str, template: str
) -> DataFrame:
    return df.select(
        col("line_no").cast("long"),
        col(label_col).cast("string").alias("label"),
        col(value_col).cast("double").alias("figure"),
        fill_template(template).alias("line"),
    )
