"""Reports on the student table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit

from sluicebox.execution import checkpoint_with_metrics, create_small_df
from sluicebox.functions.numbers import format_fixed, rounded_mean
from sluicebox.functions.text import fill_template
from sluicebox.sources import catalog
from sluicebox.sources.delimited import CsvFormat, export_csv
from sluicebox.sources.reports import write_lines

# Downstream consumers match these labels exactly: the first has a trailing space, and the second
# starts with a Latin C.
HEAD_COUNT_LABEL = "Количество студентов "
MEAN_AGE_LABEL = "Cредний возраст"


def export_summary_metrics(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Export the count of non-null names and the mean age as ``total;values``; return the rows."""
    metrics_df = catalog.read_table(spark, table).agg(
        count("name").cast("double").alias(HEAD_COUNT_LABEL),
        rounded_mean("age").cast("double").alias(MEAN_AGE_LABEL),
    )
    unpivoted_df = metrics_df.unpivot(
        [], [HEAD_COUNT_LABEL, MEAN_AGE_LABEL], "total", "values"
    )
    return export_csv(unpivoted_df, path, CsvFormat(separator=";"))


def report_age_distribution(students: DataFrame, path: str) -> DataFrame:
    """Write the student count, mean age and one line per age; return each age's count and share."""
    counts_df, totals = checkpoint_with_metrics(
        students.groupBy("age").agg(count("*").alias("student_count")),
        students=expr("coalesce(sum(student_count), 0)"),
        mean_age=expr(
            "try_divide(sum(age * student_count), sum(nvl2(age, student_count, 0)))"
        ),
    )
    distribution_df = counts_df.withColumn(
        "share", col("student_count") / totals["students"]
    )

    mean_age = "unknown" if totals["mean_age"] is None else f"{totals['mean_age']:.2f}"
    header_rows = [(1, f"Students: {totals['students']}"), (2, f"Mean age: {mean_age}")]
    header_df = create_small_df(
        students.sparkSession, header_rows, "part int, line string"
    )
    formatted_df = distribution_df.select(
        "*",
        expr("nvl(string(age), 'unknown') AS shown"),
        format_fixed(col("share") * 100).alias("percent"),
    )
    line = fill_template("Age {shown}: {student_count} ({percent}%)").alias("line")
    body_df = formatted_df.select(lit(3).alias("part"), "age", line)
    lines_df = body_df.unionByName(header_df, allowMissingColumns=True)
    write_lines(lines_df, path, ["part", asc_nulls_last("age")])
    return distribution_df
