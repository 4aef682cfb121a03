"""Exports of the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from sluicebox.operators.ranking import sort_for_write
from sluicebox.sources import lines
from sluicebox.sources.delimited import read_export, write_csv


def export_newest_first(orders: DataFrame, path: str) -> int:
    """Write orders as CSV, sorted newest first across files in name order; return the row count."""
    return write_csv(sort_for_write(orders, [desc("order_ts"), "order_id"]), path)


def read_in_file_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export and add ``row_no``, the 1-based position of each row across its files."""
    numbered = lines.add_batch_row_numbers(
        lines.with_file_metadata(read_export(spark, path, schema)), "row_no"
    )
    return numbered.select("row_no", *schema.names)
