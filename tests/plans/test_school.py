import pytest

from sluicebox.errors import DataQualityError
from sluicebox.plans.school import sql
from sluicebox.plans.school.database import TABLES, load_school
from sluicebox.sources import catalog
from sluicebox.sources.datasets import read_dataset
from tests.support import run_duckdb, inject_crash


@pytest.fixture
def load(spark, work, awkward_dataset):
    sources = {name: read_dataset(spark, awkward_dataset, name) for name in TABLES}
    work.table("students")
    return lambda **options: load_school(
        sources, work.database, work.path("rejected"), **options
    )


def test_load_resumes_after_crash(spark, work, awkward_dataset, load):
    with inject_crash(catalog, "append_rows", call=2):
        load()
    load()
    for expected in run_duckdb(sql.LOAD_COUNTS, awkward_dataset).to_pylist():
        name = expected["table_name"]
        assert spark.table(work.table(name)).count() == expected["rows_loaded"]
        rejected = spark.read.parquet(work.path(f"rejected/{name}"))
        assert rejected.count() == expected["too_long"] + expected["orphans"]


def test_strict_load_leaves_table_empty_on_invalid_row(spark, work, load):
    with pytest.raises(DataQualityError):
        load(strict=True)
    assert spark.table(work.table("students")).isEmpty()
