"""Tests for the people pipelines. All personal data is synthetic."""

import numpy as np
import pytest

from sluicebox.errors import DataQualityError
from sluicebox.plans.people import exports, queries
from sluicebox.plans.people.anomalies import flag_salary_outliers
from sluicebox.plans.people.generate import FEMALE_NAMES, generate_staff
from sluicebox.plans.people.job import require_valid_people, run_people_job
from sluicebox.plans.people.model import PEOPLE_SCHEMA
from sluicebox.sources.delimited import write_csv
from sluicebox.sources.reports import write_json
from tests.support import (
    to_multiset,
    dataset_path,
    run_duckdb,
    override_conf,
    read_output_text,
    write_file,
)

HEADER = (
    "id,name,age,salary,occupations,address,education_level,department,experience_years"
)
VALID_LINE = '1,Ida,30,70000,,"Old\nTown 1",School,Shop,3'
UNDERAGE_LINE = "2,Ole,15,70000,,Bay 2,School,Shop,0"


def test_job_writes_all_outputs_and_overwrites_on_rerun(spark, tmp_path):
    source = write_file(tmp_path / "people.csv", HEADER, VALID_LINE, UNDERAGE_LINE)
    for _ in range(2):
        summary = run_people_job(spark, source, str(tmp_path / "out"))
    assert summary.first()[:] == (1, 1, 70000, 30, 1, 0, 0, 0, 1, 0, 1, ["Old"], [1])
    assert read_output_text(tmp_path / "out/processed.csv") == (
        f"{HEADER},salary_category,city,age_category,experienced_person\n"
        f"{VALID_LINE},High,Old,Middle-aged,Middle\n"
    )
    assert read_output_text(tmp_path / "out/summary.txt").endswith(
        "Топ-5 городов: {'Old': 1}\n"
    )
    quarantined = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "id", "reject_reason"
    )
    assert to_multiset(quarantined) == to_multiset([(2, "failed: age is 16 to 100")])


@pytest.mark.parametrize(
    "lines, strict, check",
    [
        ([], False, "the file has rows"),
        ([HEADER], False, "the file has rows"),
        (
            [HEADER.replace("address", "home"), VALID_LINE],
            False,
            "the address column exists",
        ),
        ([HEADER, VALID_LINE, UNDERAGE_LINE], True, "age is 16 to 100"),
    ],
)
def test_job_fails_on_invalid_input_without_writing_output(
    spark, tmp_path, lines, strict, check
):
    source = write_file(tmp_path / "people.csv", *lines)
    with pytest.raises(DataQualityError, match=check):
        run_people_job(spark, source, str(tmp_path / "out"), strict)
    assert not (tmp_path / "out").exists()


def test_rewrite_department_overwrites_only_target_partition(spark, frame, tmp_path):
    def make_staff(salary):
        departments = ["Цех/1", "цех/1", None, ""]
        return frame(
            PEOPLE_SCHEMA, [(1, "A", 30, salary, "", "", "", d, 1) for d in departments]
        )

    exports.write_departments(make_staff(10), str(tmp_path))
    files_before = set(tmp_path.glob("*/part-*"))
    exports.rewrite_department(make_staff(99), str(tmp_path), "Цех/1")
    assert len(files_before - set(tmp_path.glob("*/part-*"))) == 1
    actual = exports.read_departments(spark, str(tmp_path)).select(
        "department", "salary"
    )
    assert to_multiset(actual) == to_multiset(
        [("Цех/1", 99), ("цех/1", 10), (None, 10), (None, 10)]
    )
    assert exports.read_departments(spark, str(tmp_path), only="цех/1").count() == 1


def test_compare_branches_reports_missing_output_or_columns(spark, work):
    def compare_outputs():
        comparison = exports.compare_branches(
            spark, work.path("csv"), work.path("json")
        )
        failed_checks = [
            check.name for check in comparison.checks if check.status == "failed"
        ]
        return failed_checks, comparison.differences.count()

    people = generate_staff(spark, 5, seed=1)
    write_csv(people, work.path("csv"))
    assert compare_outputs() == (["json output exists"], 5)
    write_json(people.drop("age"), work.path("json"))
    assert compare_outputs() == (["json has all columns"], 5)
    write_json(people, work.path("json"))
    assert compare_outputs() == ([], 0)
    with open(work.path("json/part-99999.json"), "w") as last_part:
        last_part.write('{"id": 6}\n')
    assert compare_outputs() == (["json has all columns"], 5)


def test_generated_people_satisfy_constraints(spark):
    generated = queries.generate_people(spark, dataset_path("sf0.01"))
    require_valid_people(generated)
    people = generated.toPandas()
    count = run_duckdb("FROM people", dataset_path("sf0.01")).num_rows
    assert sorted(people.id) == list(range(1, count + 1))
    assert people.notna().all(axis=None) and people.department.nunique() == 7
    assert set(people.age) == set(range(18, 66))
    assert people.experience_years.between(1, people.age - 17).all()
    assert (
        people.name.str.split().str[0].isin(FEMALE_NAMES) == (people.id % 3 == 0)
    ).all()
    assert people.salary.between(30_000, 150_000).all()
    offsets = (people.salary - 1200 * people.age)[people.salary > 30_000]
    assert -5000 <= offsets.min() < -4500 and 9500 < offsets.max() <= 9999
    assert offsets.groupby(people.name).nunique().max() == 1


def test_generated_people_are_independent_of_partitioning(spark):
    expected = to_multiset(generate_staff(spark, 100, seed=7))
    with override_conf(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        assert to_multiset(generate_staff(spark, 100, seed=7)) == expected


def assert_matches_least_squares(scored):
    pdf = scored.toPandas()
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf.age, pdf.experience_years])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, pdf.salary, rcond=None)[0]
    errors = abs(pdf.salary - fitted)
    assert pdf.expected_salary.to_numpy() == pytest.approx(fitted, rel=1e-9)
    assert (pdf.anomalous == (errors > max(3 * np.sqrt((errors**2).mean()), 1))).all()


def test_salary_model_matches_least_squares_on_full_datasets(
    spark, awkward_dataset, empty_dataset
):
    valid_rows_sql = """FROM people WHERE age BETWEEN 16 AND 100 AND salary BETWEEN 20000 AND 150000
              AND experience_years BETWEEN 0 AND 48"""
    for data_dir in (dataset_path("sf0.01"), awkward_dataset):
        scored = queries.salary_model_anomalies(spark, data_dir)
        assert scored.count() == run_duckdb(valid_rows_sql, data_dir).num_rows
        assert_matches_least_squares(scored)
    assert queries.salary_model_anomalies(spark, empty_dataset).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [
        [(30, 5, 40_000)],
        [(30, years, 40_000 + years**2) for years in range(9)],
        [(age, age - 18, 30_000 + age**2) for age in range(20, 60)],
        [(age, age % 7, 1000 * age + 13 * (age % 7)) for age in range(20, 90)],
    ],
    ids=["one row", "constant age", "collinear", "perfect fit"],
)
def test_salary_model_matches_least_squares_on_degenerate_inputs(frame, rows):
    people = frame("age long, experience_years long, salary long", rows).selectExpr(
        "0 AS id", "*"
    )
    assert_matches_least_squares(flag_salary_outliers(people)[0])
