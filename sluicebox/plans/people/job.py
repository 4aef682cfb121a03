"""End-to-end staff pipeline, from the CSV input to the processed output and its summary."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.execution import checkpoint, run_concurrently
from sluicebox.operators import checks
from sluicebox.plans.people.model import PEOPLE_CHECKS, PEOPLE_SCHEMA, categorize
from sluicebox.plans.people.summary import summarize, write_summary
from sluicebox.sources.delimited import read_csv, schema_from_header, write_csv


def run_people_job(
    spark: SparkSession, source: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Run the staff pipeline and return its summary row. A rerun overwrites all outputs.

    Args:
        source: Path to a CSV file or folder with header rows. Extra columns are passed through.
        output_dir: Destination for ``processed.csv``, ``summary.txt`` and ``quarantine``.
        strict: Raise on the first failed check instead of quarantining invalid rows. An empty file
            or a missing column always fails the job.
    """
    schema = schema_from_header(spark, source, PEOPLE_SCHEMA)
    people = read_csv(spark, source, schema, mark_malformed=True)
    validation = checks.validate_input(people, PEOPLE_CHECKS, strict)
    processed_df = categorize(validation.accepted)

    def publish_summary() -> DataFrame:
        summary = checkpoint(summarize(processed_df))
        write_summary(summary, f"{output_dir}/summary.txt")
        return summary

    summary, num_rejected, _ = run_concurrently(
        spark,
        publish_summary,
        lambda: validation.quarantine(f"{output_dir}/quarantine"),
        lambda: write_csv(processed_df, f"{output_dir}/processed.csv"),
    )
    return summary.selectExpr(
        "total_records",
        f"{num_rejected}L AS rejected_records",
        "* EXCEPT (total_records)",
    )


def require_valid_people(people: DataFrame) -> None:
    """Validate the staff data and raise ``DataQualityError`` for the first failed check."""
    checks.raise_on_failure(checks.run_checks(people, PEOPLE_CHECKS), first_only=True)
