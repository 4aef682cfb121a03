import pytest

from sluicebox.errors import DataQualityError
from sluicebox.operators.pivot import pivot_count
from tests.support import to_multiset, override_conf


def test_returns_zero_for_null_values_and_null_for_missing_rows(frame):
    rows = [
        ("f", 10, "a"),
        ("f", 2, None),
        ("m", 10, "b"),
        (None, 1, "c"),
        ("x", None, "d"),
    ]
    pivot_df = pivot_count(
        frame("sex string, class int, name string", rows), "sex", "class", "name"
    )
    assert pivot_df.columns == ["sex", "2", "10"]
    assert to_multiset(pivot_df) == to_multiset([("f", 0, 1), ("m", None, 1)])


def test_resolves_case_insensitive_column_name_collisions(frame, work):
    df = frame("k string, c string", [("x", "A"), ("x", "a"), ("x", "a"), ("x", "K")])
    pivot_df = pivot_count(df, "k", "c", "c")
    pivot_df.write.parquet(work.path("pivot"))
    assert pivot_df.first().asDict() == {"k": "x", "A": 1, "K_": 1, "a_": 2}


def test_exceeding_pivot_max_values_raises(spark):
    df = spark.range(4).selectExpr("0 AS k", "id")
    with override_conf(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        DataQualityError
    ):
        pivot_count(df, "k", "id", "id")
