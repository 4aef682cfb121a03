import pytest
from pyspark.sql.functions import lit

from sluicebox.errors import DataQualityError, SchemaMismatchError
from sluicebox.operators import constraints, loading
from sluicebox.operators.conform import validate_for_table
from sluicebox.sources import catalog
from sluicebox.spec import TableSpec
from tests.support import to_multiset

SPEC = TableSpec.of("id bigint not null", "note varchar(3)", key="id")
SCHEMA = "id long, note string"
EXISTING_ROWS = [(1, "old"), (2, "old")]


@pytest.fixture
def table(frame, work):
    return catalog.initialize_table(
        frame(SCHEMA, EXISTING_ROWS), work.table("notes"), SPEC
    )


def test_rejected_rows_preserve_original_values(frame):
    rows = [(" 1", "abc", 1), ("x", "long", 2), ("2", "abc ", 3)]
    raw_df = frame("id string, note string, line int", rows)
    result = validate_for_table(raw_df, SPEC)
    assert to_multiset(result.accepted) == to_multiset([(1, "abc", 1)])
    assert to_multiset(result.rejected) == to_multiset(
        [("x", "long", 2, "bad value for id"), ("2", "abc ", 3, "bad value for note")]
    )
    with pytest.raises(SchemaMismatchError, match="note"):
        validate_for_table(raw_df.drop("note"), SPEC)


def test_incremental_load_skips_existing_keys_even_if_duplicated(spark, frame, table):
    batch_df = frame(SCHEMA, [(2, "new"), (2, "new"), (3, "new")])
    assert loading.load_incrementally(batch_df, table, "id") == loading.LoadAudit(3, 1)
    assert loading.load_incrementally(batch_df, table, "id") == loading.LoadAudit(3, 0)
    assert to_multiset(spark.table(table)) == to_multiset([*EXISTING_ROWS, (3, "new")])


def test_duplicate_new_key_fails_entire_load(spark, frame, table):
    with pytest.raises(DataQualityError, match="id 3 occurs 2 times"):
        loading.load_incrementally(
            frame(SCHEMA, [(3, "a"), (3, "a"), (4, "b")]), table, "id"
        )
    assert to_multiset(spark.table(table)) == to_multiset(EXISTING_ROWS)


def test_id_sequence_continues_across_loads_and_truncation(spark, frame, table):
    batch_df = frame("turn int, note string", [(9, "b"), (4, "a")])
    loading.insert_with_ids(batch_df, table, "id", ["turn"], {"note": lit("-")})
    assert to_multiset(spark.table(table)) == to_multiset(
        [*EXISTING_ROWS, (3, "a"), (4, "b")]
    )
    for _ in range(2):
        loading.truncate_preserving_id_sequence(spark, table, "id")
    loading.insert_with_ids(
        batch_df.drop("note"), table, "id", ["turn"], {"note": lit("-")}
    )
    assert to_multiset(spark.table(table)) == to_multiset([(5, "-"), (6, "-")])


def test_upsert_keeps_latest_row_and_is_idempotent(spark, frame, table):
    updates_df = frame(
        f"{SCHEMA}, turn int", [(2, "new", 1), (2, None, 2), (3, None, 1)]
    )
    expected = [(1, "old", "unchanged"), (2, None, "updated"), (3, None, "inserted")]
    assert to_multiset(
        loading.upsert(updates_df, table, SPEC, ["turn"])
    ) == to_multiset(expected)
    rerun_df = loading.upsert(updates_df, table, SPEC, ["turn"])
    assert to_multiset(rerun_df.select("outcome")) == {("unchanged",): 3}
    assert to_multiset(spark.table(table)) == to_multiset(row[:2] for row in expected)


def test_constraints_reject_schema_and_foreign_key_violations(
    spark, frame, work, table
):
    spec = TableSpec.of("no int not null", "id bigint", key="no")
    df = frame("no string, id long", [("1", 1), ("2", None), ("3", 7), ("x", 7)])
    child_table = work.table("child")
    rejected_path = work.path("rejected")
    with pytest.raises(DataQualityError):
        constraints.load_with_constraints(
            df, child_table, spec, rejected_path, {"id": table}, strict=True
        )
    assert spark.table(child_table).isEmpty()

    for expected_inserts in (2, 0):
        audit = constraints.load_with_constraints(
            df, child_table, spec, rejected_path, {"id": table}
        )
        assert audit == constraints.ConstraintAudit(4, 1, 1, expected_inserts)
    assert to_multiset(spark.table(child_table)) == to_multiset([(1, 1), (2, None)])
    expected_rejects = to_multiset(
        [("3", 7, "unknown id"), ("x", 7, "bad value for no")]
    )
    assert to_multiset(spark.read.parquet(rejected_path)) == expected_rejects

    with pytest.raises(DataQualityError, match="no 5 occurs 2 times"):
        duplicates_df = frame("no int, id long", [(5, 1), (5, 2)])
        constraints.load_with_constraints(
            duplicates_df, child_table, spec, rejected_path
        )


def test_failed_strict_overwrite_leaves_table_unchanged(spark, frame, work, table):
    df = frame(SCHEMA, [(7, "ok"), (8, "too long")])
    rejected_path = work.path("misfits")
    with pytest.raises(DataQualityError, match="bad value for note"):
        constraints.overwrite_with_valid_rows(
            df, table, SPEC, rejected_path, strict=True
        )
    assert to_multiset(spark.table(table)) == to_multiset(EXISTING_ROWS)
    assert constraints.overwrite_with_valid_rows(df, table, SPEC, rejected_path) == 1
    catalog.append_rows(frame(SCHEMA, [(9, "")]), table)
    assert to_multiset(spark.table(table)) == to_multiset([(7, "ok"), (9, "")])
    assert to_multiset(spark.read.parquet(rejected_path)) == to_multiset(
        [(8, "too long", "bad value for note")]
    )
