"""Read and query datasets: folders with one ``<table>.parquet`` file or folder per table."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_dataset(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, table: str, bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read a table's files as a stream, in micro-batches of about ``bytes_per_trigger`` bytes."""
    reader = spark.readStream.schema(read_dataset(spark, data_dir, table).schema)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_trigger).parquet(pattern)


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query against catalog tables and ``views``, binding its ``:name`` parameters."""
    if views:
        # Use CTEs so that the view names are scoped to this query rather than the session.
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        query = f"WITH {ctes} ({escaped_query}\n)"
    return spark.sql(query, dict(parameters or {}), **(views or {}))
