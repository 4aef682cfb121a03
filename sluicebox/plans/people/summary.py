"""Summary statistics for the people dataset. Expects the output of :func:`model.categorize`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    format_string,
    lit,
    zip_with,
)

from sluicebox.execution import checkpoint
from sluicebox.functions.numbers import format_fixed
from sluicebox.operators.combine import concat_columns
from sluicebox.sources.reports import write_metrics_report

BAND_COUNTS = {
    "high_salary_count": "salary_category = 'High'",
    "medium_salary_count": "salary_category = 'Medium'",
    "low_salary_count": "salary_category = 'Low'",
    "young_count": "age_category = 'Young'",
    "middle_aged_count": "age_category = 'Middle-aged'",
    "senior_count": "age_category = 'Senior'",
}

# Downstream consumers of the summary file depend on this exact Russian wording.
SUMMARY_LINES = (
    "Сводка по обработанным данным:",
    "Всего записей: {total_records}",
    "Средняя зарплата: {avg_salary} рублей",
    "Средний возраст: {avg_age} лет",
    "Высокая зарплата: {high_salary_count} чел.",
    "Средняя зарплата: {medium_salary_count} чел.",
    "Низкая зарплата: {low_salary_count} чел.",
    "Молодые (до 30): {young_count} чел.",
    "Среднего возраста (30-49): {middle_aged_count} чел.",
    "Пожилые (50+): {senior_count} чел.",
    "Уникальных городов: {unique_cities}",
    "Топ-5 городов: {{{top_cities}}}",
)


def summarize(processed: DataFrame, num_cities: int = 5) -> DataFrame:
    """Return one row with the headcount, averages, category counts and top cities with counts.

    The input is scanned once: the overall metrics and the ranking both use per-city aggregates.
    """
    agg_exprs = ["count(*) AS people"]
    for name in ("salary", "age"):
        agg_exprs += [f"sum({name}) AS {name}_sum", f"count({name}) AS {name}_count"]
    agg_exprs += [
        f"count_if({condition}) AS {name}" for name, condition in BAND_COUNTS.items()
    ]
    by_city = checkpoint(processed.groupBy("city").agg(*map(expr, agg_exprs)))
    overall = by_city.selectExpr(
        "coalesce(sum(people), 0) AS total_records",
        "try_divide(sum(salary_sum), sum(salary_count)) AS avg_salary",
        "try_divide(sum(age_sum), sum(age_count)) AS avg_age",
        *[f"coalesce(sum({name}), 0) AS {name}" for name in BAND_COUNTS],
        "count(city) AS unique_cities",
    )
    top_cities = (
        by_city.filter("city IS NOT NULL")
        .orderBy(desc("people"), "city")
        .limit(num_cities)
    )
    ranking = top_cities.selectExpr(
        "sort_array(collect_list(struct(-people, city, people))) AS top"
    )
    top_city_arrays = ranking.selectExpr(
        "top.city AS top_cities", "top.people AS top_city_counts"
    )
    return concat_columns(overall, top_city_arrays)


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`summarize` as a text report and return its lines."""

    def format_mean(name: str) -> Column:
        return coalesce(format_fixed(col(name)), lit("nan"))

    city_entries = zip_with(
        "top_cities",
        "top_city_counts",
        lambda city, count: format_string("'%s': %s", city, count),
    )
    formatted = summary.withColumns(
        {
            "avg_salary": format_mean("avg_salary"),
            "avg_age": format_mean("avg_age"),
            "top_cities": array_join(city_entries, ", "),
        }
    )
    return write_metrics_report(formatted, SUMMARY_LINES, path)


def salaries_by_age(processed: DataFrame) -> DataFrame:
    """Return the headcount, salary statistics and salary category counts per age category."""
    category_counts = [
        count_if(col("salary_category") == category).alias(f"{category.lower()}_count")
        for category in ("High", "Medium", "Low")
    ]
    return processed.groupBy("age_category").agg(
        *_salary_aggregates(), *category_counts
    )


def department_statistics(people: DataFrame) -> DataFrame:
    """Return the headcount and salary, age and experience statistics per named department."""
    by_department = people.filter("department != ''").groupBy("department")
    means = [
        avg("age").alias("mean_age"),
        avg("experience_years").alias("mean_experience"),
    ]
    return by_department.agg(*_salary_aggregates(), *means)


def _salary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("headcount"),
        avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ]
