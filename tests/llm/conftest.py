import pytest

from tests.support import override_conf


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory for (doc_id, text) DataFrames with extra columns to test name collisions."""
    extra_columns = [
        "version",
        "id",
        "c0",
        "TEXT",
        "score",
        "score",
        "kept",
        "length",
        "a.b",
        "lines",
    ]

    def build_corpus(rows):
        docs_df = frame("doc_id long, text string", rows).coalesce(2)
        wide_df = docs_df.selectExpr("'x'", "*", *["'x'"] * (len(extra_columns) - 1))
        return wide_df.toDF(extra_columns[0], "doc_id", "text", *extra_columns[1:])

    return build_corpus
