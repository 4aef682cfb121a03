"""Predict survival using logistic regression with target-encoded sex and class.

The survival rate per sex and class captures their interaction and handles arbitrary category
values. The regression adjusts that rate for age and fare.
"""

import logging
import operator

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    when,
)

from sluicebox.execution import checkpoint_with_metrics
from sluicebox.functions.numbers import clamp
from sluicebox.functions.parsing import parse_double
from sluicebox.operators.joins import lookup

log = logging.getLogger(__name__)

# Pseudo-count that smooths the rates of small (sex, class) groups towards the overall rate.
PRIOR_PASSENGERS = 4

# Missing ages and fares are imputed as 0, each with a missing-value indicator feature.
FEATURES = (
    "ln(rate / (1 - rate))",
    "coalesce(Age, 0D)",
    "double(coalesce(Age < 13, false))",
    "double(Age IS NULL)",
    "coalesce(Fare, 0D)",
    "double(Fare IS NULL)",
)


def predict_survival(passengers: DataFrame, held_out: Column) -> DataFrame:
    """Add ``survived``, ``held_out`` and the survival ``probability`` to string-typed records.

    Trains on labelled records outside the holdout set and logs the mean squared error on the
    holdout set. The five raw input columns used by the model are not returned.
    """
    label = parse_double(col("Survived"))
    records = passengers.withColumns(
        {
            "survived": when(label.isin(0, 1), label.cast("int")),
            "held_out": held_out,
            "Pclass": parse_double(col("Pclass")),
            "Age": clamp(parse_double(col("Age")), 0, 100),
            "Fare": log1p(clamp(parse_double(col("Fare")), 0, 10_000)),
        }
    )
    is_train = col("survived").isNotNull() & ~col("held_out")
    records, totals = checkpoint_with_metrics(
        records,
        trained=count_if(is_train),
        survivors=count_if(is_train & (col("survived") == 1)),
    )
    overall_rate = (totals["survivors"] + 0.5) / (totals["trained"] + 1)
    rate = (F.sum("survived") + PRIOR_PASSENGERS * overall_rate) / (
        count("*") + PRIOR_PASSENGERS
    )
    group_rates = (
        records.filter(is_train).groupBy("Sex", "Pclass").agg(rate.alias("rate"))
    )
    encoded_df = lookup(
        records, group_rates, ["Sex", "Pclass"], nulls_match=True, derived=True
    )
    encoded_df = encoded_df.fillna(overall_rate, ["rate"])

    has_both_outcomes = 0 < totals["survivors"] < totals["trained"]
    probability = (
        _fit_survival_model(encoded_df.filter(is_train))
        if has_both_outcomes
        else col("rate")
    )
    scored_df, metrics = checkpoint_with_metrics(
        encoded_df.withColumn("probability", probability).drop(
            "Pclass", "Sex", "Age", "Fare", "rate"
        ),
        error=expr("avg(if(held_out, pow(probability - survived, 2), NULL))"),
    )
    log.info(
        "survival model: mean squared error %s on held-out passengers", metrics["error"]
    )
    return scored_df


def _fit_survival_model(train_df: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, so scoring is only a projection."""
    features = [expr(feature) for feature in FEATURES]
    features_df = train_df.select(
        array_to_vector(array(*features)).alias("features"), "survived"
    )
    estimator = LogisticRegression(
        labelCol="survived", regParam=1e-3, maxIter=30, tol=1e-4
    )
    model = estimator.fit(features_df)
    terms = map(operator.mul, features, model.coefficients.toArray().tolist())
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
