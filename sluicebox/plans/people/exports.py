"""Export staff data partitioned by department, and compare the CSV and JSON branch outputs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count_if,
    json_object_keys,
    lit,
    md5,
    when,
)
from pyspark.sql.types import StructType

from sluicebox.execution import run_concurrently, create_small_df
from sluicebox.operators.checks import CheckResult, log_results
from sluicebox.operators.combine import multiset_diff
from sluicebox.plans.people.model import PEOPLE_SCHEMA
from sluicebox.sources import files
from sluicebox.sources.delimited import (
    DEFAULT_CSV_FORMAT,
    read_csv,
    read_export,
    schema_from_header,
)
from sluicebox.sources.reports import read_json


def write_departments(people: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV output partitioned by department.

    Rows without a department share one partition. There is no shuffle, so a large department is
    written in parallel by every task that holds its rows.
    """
    _write_by_department(people, folder, "static")


def rewrite_department(people: DataFrame, folder: str, department: str) -> None:
    """Overwrite one department's partition from ``people``, leaving the others untouched."""
    _write_by_department(
        people.filter(col("department") == department), folder, "dynamic"
    )


def read_departments(
    spark: SparkSession, folder: str, only: str | None = None
) -> DataFrame:
    """Read all departments, or use partition pruning to read just the one named by ``only``."""
    df = read_export(spark, folder, PEOPLE_SCHEMA)
    if only is not None:
        df = df.filter(col("output") == _output_name(lit(only)))
    return df.drop("output")


def _write_by_department(people: DataFrame, folder: str, overwrite_mode: str) -> None:
    output_df = people.withColumn("output", _output_name(col("department")))
    options = {
        "partitionOverwriteMode": overwrite_mode,
        **DEFAULT_CSV_FORMAT.write_options(),
    }
    files.replace_output(output_df, folder, "csv", ["output"], **options)


def _output_name(department: Column) -> Column:
    # Hashing gives a valid folder name on any storage system, regardless of length, case or script.
    return when(department != "", concat(lit("d"), md5(department))).otherwise(
        "unassigned"
    )


@dataclass(frozen=True)
class BranchComparison:
    """Check results for both branches, and the rows whose counts differ between them."""

    checks: list[CheckResult]
    differences: DataFrame


def compare_branches(
    spark: SparkSession, csv_path: str, json_path: str
) -> BranchComparison:
    """Compare the staff data written by the CSV and JSON branches.

    An output that is missing, is empty or lacks a column is reported and treated as having no rows.
    """
    (csv_checks, csv_df), (json_checks, json_df) = run_concurrently(
        spark,
        lambda: _read_branch(spark, "csv", csv_path),
        lambda: _read_branch(spark, "json", json_path),
    )
    log_results("staff branches", csv_checks + json_checks)
    differences = multiset_diff({"csv_rows": csv_df, "json_rows": json_df})
    return BranchComparison(csv_checks + json_checks, differences)


def _read_branch(
    spark: SparkSession, fmt: str, path: str
) -> tuple[list[CheckResult], DataFrame]:
    empty_df = create_small_df(spark, [], PEOPLE_SCHEMA)
    check_names = [f"{fmt} output exists", f"{fmt} has rows", f"{fmt} has all columns"]
    if not files.exists(spark, path):
        return list(map(CheckResult, check_names, [1, None, None])), empty_df
    expected_columns = StructType.fromDDL(PEOPLE_SCHEMA).names
    if fmt == "csv":
        df = read_csv(spark, path, schema_from_header(spark, path, PEOPLE_SCHEMA))
        is_empty = df.isEmpty()
        num_missing_columns = len(set(expected_columns) - set(df.columns))
    else:
        # JSON has no header. Nulls are written explicitly, so every record must contain every key.
        records = spark.read.text(path).filter("trim(value) != ''")
        keys_df = records.select(json_object_keys("value").alias("keys"))
        count_exprs = [
            count_if(array_contains("keys", name)) for name in expected_columns
        ]
        total, *key_counts = keys_df.agg(F.count("*"), *count_exprs).first()
        df = read_json(spark, path, PEOPLE_SCHEMA)
        is_empty = total == 0
        num_missing_columns = sum(count < total for count in key_counts)
    results = list(
        map(CheckResult, check_names, [0, int(is_empty), num_missing_columns])
    )
    return results, empty_df if num_missing_columns else df.select(*expected_columns)
