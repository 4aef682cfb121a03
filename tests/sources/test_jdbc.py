"""These tests use the in-memory Derby database that ships with Spark; it opens no port."""

from unittest import mock

import pytest

from sluicebox.errors import DataQualityError
from sluicebox.sources import jdbc
from sluicebox.sources.jdbc import Database
from tests.support import to_multiset


@pytest.fixture
def database(spark):
    return Database.from_session(spark)


def test_replace_table_overwrites_schema(spark, frame, database):
    database.replace_table(spark.range(3), "things")
    rows = [(1, ""), (None, None), (90, " Ёж ")]
    assert database.replace_table(frame("no long, label string", rows), "things") == 3
    result_df = database.read_table(spark, "things", split_by="no")
    assert to_multiset(result_df) == to_multiset(rows)
    assert result_df.rdd.getNumPartitions() == database.max_connections


@pytest.mark.parametrize(
    "in_utc, stored_as", [(True, "timestamp_ntz"), (False, "string")]
)
def test_timestamp_ntz_is_not_shifted_by_jvm_time_zone(
    spark, database, in_utc, stored_as
):
    timestamps_df = spark.sql("SELECT TIMESTAMP_NTZ'2024-07-01 05:30:00.000001' AS t")
    with mock.patch.object(jdbc, "_jvm_is_in_utc", return_value=in_utc):
        database.replace_table(timestamps_df, "times")
    result_df = database.read_table(spark, "times")
    assert result_df.dtypes == [("t", stored_as)]
    assert to_multiset(result_df.selectExpr("CAST(t AS timestamp_ntz)")) == to_multiset(
        timestamps_df
    )


def test_query_executes_sql_in_database(spark, database):
    database.replace_table(spark.range(5), "numbers")
    assert to_multiset(
        database.query(spark, 'SELECT SUM("id") AS total FROM numbers')
    ) == to_multiset([(10,)])


def test_table_is_rewritten_when_task_retry_duplicates_rows(spark, frame, database):
    inflated_count_df = frame("n int", [(4,)])
    correct_count_df = frame("n int", [(3,)])
    with mock.patch.object(
        Database, "query", side_effect=[inflated_count_df, correct_count_df]
    ):
        assert database.replace_table(spark.range(3), "numbers") == 3
    with mock.patch.object(Database, "query", return_value=inflated_count_df):
        with pytest.raises(DataQualityError):
            database.replace_table(spark.range(3), "numbers", attempts=2)
