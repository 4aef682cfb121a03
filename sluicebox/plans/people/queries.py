"""Staff jobs that run on a dataset's ``people`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sluicebox.execution import run_concurrently, create_small_df
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.operators import checks
from sluicebox.operators.profile import most_frequent_values
from sluicebox.plans.people import anomalies, exports, summary
from sluicebox.plans.people.generate import generate_staff
from sluicebox.plans.people.job import run_people_job
from sluicebox.plans.people.model import PEOPLE_CHECKS, categorize
from sluicebox.sources.datasets import read_dataset
from sluicebox.sources.delimited import export_csv, write_csv
from sluicebox.sources.reports import read_json, write_json
from sluicebox.workspace import Workspace


def people_summary(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Land the staff data as CSV, run the full pipeline and return its summary."""
    work = work or Workspace.scratch(spark)
    write_csv(_read_people(spark, data_dir), work.path("people.csv"))
    return run_people_job(spark, work.path("people.csv"), work.path("staff"))


def people_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten staff data quality checks and mark the one that would abort a strict run."""
    results = checks.run_checks(_read_people(spark, data_dir), PEOPLE_CHECKS)
    return create_small_df(
        spark, checks.to_gate_rows(results), f"check_no int, {checks.GATE_SCHEMA}"
    )


def people_transform(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Add the band and city columns to all staff records and export them as CSV."""
    work = work or Workspace.scratch(spark)
    return export_csv(
        categorize(_read_people(spark, data_dir)), work.path("processed.csv")
    )


def people_summary_text(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write a summary report of all rows, without validation, and return its lines."""
    work = work or Workspace.scratch(spark)
    statistics = summary.summarize(categorize(_read_people(spark, data_dir)))
    return summary.write_summary(statistics, work.path("summary.txt"))


def top_k_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common cities, names, occupations, education levels and departments."""
    columns = ["city", "name", "occupations", "education_level", "department"]
    return most_frequent_values(categorize(_read_people(spark, data_dir)), columns)


def salary_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary statistics for each age band."""
    return summary.salaries_by_age(categorize(_read_people(spark, data_dir)))


def department_stats_json(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write per-department statistics to a JSON report and read it back."""
    path = (work or Workspace.scratch(spark)).path("departments.json")
    statistics = summary.department_statistics(_read_people(spark, data_dir))
    write_json(statistics, path)
    return read_json(spark, path, statistics.schema)


def department_files(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write staff data partitioned by department and return the row count and salary sum of each.

    The largest department's partition is rewritten to simulate a retry.
    """
    folder = (work or Workspace.scratch(spark)).path("departments")
    people = _read_people(spark, data_dir)
    largest_department, _ = run_concurrently(
        spark,
        most_frequent_values(people, ["department"], count=1).first,
        lambda: exports.write_departments(people, folder),
    )
    if largest_department is not None:
        exports.rewrite_department(people, folder, largest_department["top_value"])
    grouped = exports.read_departments(spark, folder).groupBy("department")
    return grouped.agg(
        count("*").alias("row_count"), sum_or_zero("salary").alias("salary_sum")
    )


def experienced_people_export(
    spark: SparkSession, data_dir: str, work: Workspace | None = None, years: int = 3
) -> DataFrame:
    """Export staff with more than ``years`` years of experience as CSV."""
    work = work or Workspace.scratch(spark)
    experienced_df = _read_people(spark, data_dir).filter(
        col("experience_years") > years
    )
    return export_csv(experienced_df, work.path("experienced.csv"))


def people_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate ID, impossible experience or a salary outlier."""
    return anomalies.flag_anomalies(_read_people(spark, data_dir))


def salary_model_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual salaries with those predicted from age and experience, flagging outliers."""
    scored_df, _ = anomalies.flag_salary_outliers(_read_people(spark, data_dir))
    return scored_df


def generate_people(
    spark: SparkSession, data_dir: str, work: Workspace | None = None, seed: int = 42
) -> DataFrame:
    """Generate synthetic staff data with the same row count as the source and export it as CSV."""
    work = work or Workspace.scratch(spark)
    synthetic_df = generate_staff(spark, _read_people(spark, data_dir).count(), seed)
    return export_csv(synthetic_df, work.path("generated_people.csv"))


def csv_json_compare(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Return the rows that differ between a CSV round trip and a JSON round trip."""
    work = work or Workspace.scratch(spark)
    people = _read_people(spark, data_dir)
    csv_path = work.path("people.csv")
    json_path = work.path("people.json")
    run_concurrently(
        spark,
        lambda: write_csv(people, csv_path),
        lambda: write_json(people, json_path),
    )
    return exports.compare_branches(spark, csv_path, json_path).differences


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "people")
