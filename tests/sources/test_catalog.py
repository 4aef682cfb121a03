import pytest

from sluicebox.errors import SchemaMismatchError
from sluicebox.sources import catalog
from sluicebox.sources.datasets import run_sql
from sluicebox.spec import TableSpec
from sluicebox.workspace import Workspace
from tests.support import to_multiset, inject_crash

GRADES = TableSpec.of("id bigint", "grade char(1)")
ROWS = [(1, "A"), (2, None)]


@pytest.fixture
def table(frame, work):
    return catalog.initialize_table(
        frame("id long, grade string", ROWS), work.table("grades"), GRADES
    )


def test_create_and_initialize_skip_existing_table(spark, table):
    catalog.create_table(spark, table, TableSpec.of("other int"))
    catalog.initialize_table(spark.table(table).limit(1), table, GRADES)
    assert to_multiset(spark.table(table)) == to_multiset(ROWS)


def test_append_matches_columns_by_name(spark, frame, table):
    assert catalog.append_rows(frame("grade string, id long", [("B", 3)]), table) == 1
    assert catalog.append_rows(frame("id long", [(4,)]), table) == 1
    with pytest.raises(SchemaMismatchError, match="email"):
        catalog.append_rows(frame("id long, email string", [(5, "")]), table)
    assert to_multiset(spark.table(table)) == to_multiset([*ROWS, (3, "B"), (4, None)])


def test_replace_table_from_itself_does_not_affect_existing_readers(spark, work, table):
    original_df = spark.table(table)
    catalog.replace_table(
        original_df.filter("grade IS NOT NULL").select("grade"), table
    )
    assert to_multiset(spark.table(table)) == to_multiset([("A",)])
    assert to_multiset(original_df) == to_multiset(ROWS)
    assert [entry.name for entry in spark.catalog.listTables(work.database)] == [
        "grades"
    ]


@pytest.mark.parametrize("replace", [catalog.replace_table, catalog.replace_rows])
def test_failed_write_preserves_existing_rows(spark, table, replace):
    failing_df = spark.table(table).filter("id = 1 OR raise_error('on purpose')")
    with pytest.raises(Exception, match="on purpose"):
        replace(failing_df, table)
    assert to_multiset(catalog.read_table(spark, table)) == to_multiset(ROWS)


def test_failed_table_swap_rolls_back(spark, table):
    with inject_crash(catalog, "_rename", call=2):
        catalog.replace_table(spark.range(3), table)
    assert to_multiset(spark.table(table)) == to_multiset(ROWS)


def test_replace_managed_table_preserves_old_data_files(spark, work):
    table = work.table("managed")
    spark.range(2).write.saveAsTable(table)
    catalog.replace_table(spark.range(5), table)
    tables = spark.catalog.listTables(work.database)
    assert sorted(spark.table(work.table(entry.name)).count() for entry in tables) == [
        2,
        5,
    ]


def test_replace_rows_rejects_type_mismatch(frame, table):
    with pytest.raises(SchemaMismatchError):
        catalog.replace_rows(frame("id int, grade string", ROWS), table)


def test_added_columns_are_null_in_existing_rows(spark, table):
    evolved_spec = TableSpec.of("id bigint", "grade char(1)", "note varchar(3)")
    assert catalog.add_missing_columns(spark, table, evolved_spec) == ["note"]
    assert catalog.add_missing_columns(spark, table, evolved_spec) == []
    assert to_multiset(spark.table(table)) == to_multiset((*row, None) for row in ROWS)


def test_table_location_supports_paths_that_need_escaping(spark, frame, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path / "my data"), Workspace.scratch(spark).database
    )
    table = catalog.initialize_table(
        frame("id long, grade string", ROWS), workspace.table("grades"), GRADES
    )
    catalog.replace_rows(spark.table(table).filter("id = 1"), table)
    assert to_multiset(spark.table(table)) == to_multiset(ROWS[:1])
    assert [path.name for path in tmp_path.iterdir()] == ["my data"]


def test_run_sql_resolves_tables_views_and_parameters(spark, table):
    query = f"SELECT grade FROM {table} JOIN wanted USING (id) WHERE id < :bound"
    assert to_multiset(
        run_sql(spark, query, {"wanted": spark.range(9)}, {"bound": 2})
    ) == to_multiset([("A",)])
    assert not spark.catalog.tableExists("wanted")


def test_run_sql_preserves_existing_temp_views(spark):
    spark.range(1).createTempView("mine")
    assert run_sql(spark, "SELECT * FROM mine", {"mine": spark.range(5)}).count() == 5
    assert spark.table("mine").count() == 1
    spark.catalog.dropTempView("mine")


@pytest.mark.parametrize("ending", [";\n", " -- a comment"])
def test_run_sql_preserves_ctes_and_ordering(spark, ending):
    query = (
        "WITH own AS (SELECT id FROM given) SELECT id, '{}' FROM own ORDER BY id DESC"
        + ending
    )
    rows = run_sql(spark, query, {"given": spark.range(30)}).collect()
    assert rows == [(i, "{}") for i in reversed(range(30))]
