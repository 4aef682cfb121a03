"""Student queries over a dataset's ``student_roster`` and ``student_signups``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans.students import reports, roster
from sluicebox.plans.students.duplicates import group_duplicate_signups
from sluicebox.sources import catalog
from sluicebox.sources.datasets import read_dataset
from sluicebox.sources.jdbc import Database
from sluicebox.workspace import Workspace


def student_age_distribution(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write the age distribution report and return the student count and share per age."""
    path = (work or Workspace.scratch(spark)).path("student_ages.txt")
    return reports.report_age_distribution(
        read_dataset(spark, data_dir, "student_roster"), path
    )


def student_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each signup to a group of signups from the same person."""
    return group_duplicate_signups(_read_signups(spark, data_dir))


def _read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "student_signups")
