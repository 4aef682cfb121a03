"""Enrollment reports. Enrollments are aggregated before joining to the entity being reported on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sluicebox.operators.joins import lookup

LETTER_GRADES = ("A", "B", "C", "D", "F")


def grades_by_course(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count enrollments, distinct students and each grade per course, including empty courses."""
    conditions = {
        f"grade_{letter.lower()}": f"grade = '{letter}'" for letter in LETTER_GRADES
    }
    conditions |= {
        "ungraded": "grade IS NULL",
        "other_grades": f"grade NOT IN {LETTER_GRADES}",
    }
    counts_df = enrollments.groupBy("course_id").agg(
        expr("count(*) AS enrollment_count"),
        expr("count(DISTINCT student_id) AS student_count"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
    )
    return (
        courses.select("course_id", "course_name")
        .join(counts_df, "course_id", "left")
        .fillna(0)
    )


def credits_by_student(
    students: DataFrame, enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the course count, total credits and latest enrollment date for every student.

    Enrollments with no matching course are ignored, and a repeated course counts once.
    """
    matched_df = lookup(
        enrollments, courses.select("course_id", "credits"), ["course_id"], "inner"
    )
    student_courses_df = matched_df.groupBy("student_id", "course_id", "credits").agg(
        F.max("enrollment_date").alias("enrolled")
    )
    totals_df = student_courses_df.groupBy("student_id").agg(
        count("*").alias("course_count"),
        F.sum("credits").alias("total_credits"),
        F.max("enrolled").alias("last_enrolled"),
    )
    names_df = students.select("student_id", "first_name", "last_name")
    return names_df.join(totals_df, "student_id", "left").fillna(
        0, ["course_count", "total_credits"]
    )
