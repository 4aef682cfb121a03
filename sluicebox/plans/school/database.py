"""Create and load the school tables, enforcing length, primary key and foreign key constraints."""

from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame

from sluicebox.execution import map_concurrently, create_small_df
from sluicebox.operators.constraints import load_with_constraints
from sluicebox.spec import TableSpec

TABLES = {
    "students": TableSpec.of(
        "student_id bigint not null",
        "first_name varchar(50)",
        "last_name varchar(50)",
        "email varchar(100)",
        "enrollment_date date",
        "grade int",
        key="student_id",
    ),
    "courses": TableSpec.of(
        "course_id bigint not null",
        "course_name varchar(100)",
        "instructor varchar(100)",
        "credits int",
        key="course_id",
    ),
    "enrollments": TableSpec.of(
        "enrollment_id bigint not null",
        "student_id bigint",
        "course_id bigint",
        "enrollment_date date",
        # Avoid char(1), which would pad an empty string with a space.
        "grade varchar(1)",
        key="enrollment_id",
    ),
}


def load_school(
    sources: Mapping[str, DataFrame],
    database: str,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Create and load the :data:`TABLES` in ``database``, parents first; return counts per table.

    A rejected student or course orphans its enrollments. Existing IDs are skipped, so the job is
    safe to retry after a failure. With ``strict``, a rejected row fails its table's load instead.
    """
    spark = sources["students"].sparkSession

    def load_table(name: str, **foreign_keys: str) -> tuple:
        table = f"{database}.{name}"
        quarantine_path = f"{quarantine_dir}/{name}"
        df, spec = sources[name], TABLES[name]
        return name, *astuple(
            load_with_constraints(
                df, table, spec, quarantine_path, foreign_keys, strict
            )
        )

    audits = list(map_concurrently(spark, ["students", "courses"], load_table).values())
    audits.append(
        load_table(
            "enrollments",
            student_id=f"{database}.students",
            course_id=f"{database}.courses",
        )
    )
    schema = "table_name string, rows_read long, too_long long, orphans long, rows_loaded long"
    return create_small_df(spark, audits, schema)
