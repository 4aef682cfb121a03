"""Schema, data quality checks and derived categories for staff data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.functions.numbers import bucket_by_upper_bound, bucket_by_lower_bound
from sluicebox.functions.text import first_word
from sluicebox.operators.checks import HasColumn, HasRows, has_text, in_range

PEOPLE_SCHEMA = (
    "id long, name string, age long, salary long, occupations string, address string, "
    "education_level string, department string, experience_years long"
)

# Earliest age at which employment can start, so experience cannot exceed age minus this value.
MIN_WORKING_AGE = 17

RANGE_CHECKS = (
    in_range("age", 16, 100),
    in_range("salary", 20_000, 150_000),
    in_range("experience_years", 0, 48),
)

PEOPLE_CHECKS = (
    HasRows("the file has rows"),
    HasColumn("the name column exists", "name"),
    HasColumn("the address column exists", "address"),
    has_text("name"),
    has_text("address"),
    has_text("education_level"),
    has_text("department"),
    *RANGE_CHECKS,
)


def categorize(people: DataFrame) -> DataFrame:
    """Add the salary, age and experience bands and the city.

    Null values fall into the last band. The city is the first word of the address, so multi-word
    city names are truncated.
    """
    salary = col("salary")
    age = col("age")
    experience = col("experience_years")
    return people.withColumns(
        {
            "salary_category": bucket_by_lower_bound(
                salary, {"High": 70_000, "Medium": 50_000}, "Low"
            ),
            "city": first_word(col("address")),
            "age_category": bucket_by_upper_bound(
                age, {"Young": 30, "Middle-aged": 50}, "Senior"
            ),
            "experienced_person": bucket_by_upper_bound(
                experience, {"Junior": 3, "Middle": 7}, "Senior"
            ),
        }
    )
