"""Detect anomalies in staff records that range checks do not catch."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sluicebox.execution import run_concurrently
from sluicebox.operators.checks import find_duplicate_keys, split_by_checks
from sluicebox.operators.joins import lookup
from sluicebox.operators.profile import compute_iqr_bounds
from sluicebox.operators.regression import LinearFit, fit_least_squares
from sluicebox.plans.people.model import RANGE_CHECKS, MIN_WORKING_AGE

log = logging.getLogger(__name__)


def flag_anomalies(people: DataFrame) -> DataFrame:
    """Return rows with a duplicate ID, more experience than the age allows, or a salary outlier."""
    df = people.select("id", "age", "salary", "experience_years")
    iqr_bounds, counted_df = run_concurrently(
        people.sparkSession,
        lambda: compute_iqr_bounds(df, "salary"),
        lambda: lookup(df, find_duplicate_keys(df, ["id"]), ["id"], derived=True),
    )
    flags = {
        "repeated_id": col("occurrences").isNotNull(),
        "impossible_experience": col("experience_years") > col("age") - MIN_WORKING_AGE,
        "salary_outlier": (
            ~col("salary").between(*iqr_bounds) if iqr_bounds else lit(False)
        ),
    }
    flagged_df = counted_df.withColumns(flags).fillna(False, list(flags))
    return flagged_df.filter(" OR ".join(flags)).drop("occurrences")


def flag_salary_outliers(
    people: DataFrame, rmse_multiplier: float = 3.0
) -> tuple[DataFrame, LinearFit]:
    """Regress salary on age and experience; flag residuals beyond ``rmse_multiplier`` * RMSE.

    Rows that fail the range checks are excluded. Returns the scored rows and the fitted model.
    """
    df = people.select("id", "age", "experience_years", "salary")
    valid_df = split_by_checks(df, RANGE_CHECKS).accepted
    fit = fit_least_squares(valid_df, ["age", "experience_years"], "salary")
    # Use a minimum threshold so floating-point noise is not flagged when the fit is perfect.
    threshold = max(rmse_multiplier * fit.rms_error, 1.0)
    log.info("salary model: %s; anomalous beyond %.2f", fit, threshold)
    scored_df = valid_df.withColumn("expected_salary", fit.predict())
    abs_residual = F.abs(col("salary") - col("expected_salary"))
    return scored_df.withColumn("anomalous", abs_residual > threshold), fit
