"""School queries over a dataset's ``students``, ``courses`` and ``enrollments``."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.combine import union_with_label
from sluicebox.plans.school import reports
from sluicebox.plans.school.database import TABLES, load_school
from sluicebox.sources.datasets import read_dataset
from sluicebox.workspace import Workspace


def school_database_load(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Run the load twice to simulate a retry; return the first run's audit and final row counts."""
    work = work or Workspace.scratch(spark)
    sources = {name: read_dataset(spark, data_dir, name) for name in TABLES}
    tables = {name: work.table(name) for name in TABLES}
    audit_df = load_school(sources, work.database, work.path("rejected_school_rows"))
    load_school(sources, work.database, work.path("rejected_school_rows"))
    row_counts = {
        name: spark.table(table).groupBy().count() for name, table in tables.items()
    }
    return audit_df.join(
        union_with_label(row_counts, "table_name").toDF("table_name", "rows_stored"),
        "table_name",
    )


def course_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollment, student and grade counts per course."""
    tables = (
        read_dataset(spark, data_dir, name) for name in ("courses", "enrollments")
    )
    return reports.grades_by_course(*tables)


def student_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolled course count and total credits per student."""
    names = ("students", "enrollments", "courses")
    return reports.credits_by_student(
        *(read_dataset(spark, data_dir, name) for name in names)
    )
