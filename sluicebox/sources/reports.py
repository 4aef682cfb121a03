"""Text and JSON reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode
from pyspark.sql.types import StructType

from sluicebox.execution import checkpoint
from sluicebox.functions.text import fill_template
from sluicebox.operators.ranking import sort_for_write
from sluicebox.sources.files import replace_output


def write_metrics_report(
    metrics_df: DataFrame, templates: Sequence[str], path: str
) -> DataFrame:
    """Overwrite a UTF-8 report from a single row of metrics, one line per ``{column}`` template.

    Returns the ``(line_no, line)`` rows that were written.
    """
    rendered = posexplode(array(*map(fill_template, templates))).alias("index", "line")
    lines_df = checkpoint(
        metrics_df.select(rendered).selectExpr("index + 1 AS line_no", "line")
    )
    replace_output(lines_df.select("line"), path, "text")
    return lines_df


def write_lines(
    lines_df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite a UTF-8 report of any length with the ``line`` column, sorted by ``order_by``.

    A large report spans several part files; reading them in name order preserves the sort order.
    """
    replace_output(sort_for_write(lines_df, order_by).select("line"), path, "text")


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite the output as JSON Lines, writing null fields explicitly."""
    replace_output(df, path, "json", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")
