"""Helpers for jobs that run multiple Spark actions."""

import functools
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.sources.files import replace_output
from sluicebox.workspace import scratch_path, shared_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Best for results that are read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def materialize(
    rows: DataFrame, path: str | None = None, by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    Best for wide data with several consumers that benefit from column pruning. ``by`` is an
    optional low-cardinality partition column, which enables partition pruning.
    """
    path = path or scratch_path(rows.sparkSession)
    replace_output(rows, path, "parquet", [by] if by else [])
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the row count without a second pass."""
    observation = Observation()
    write(rows.observe(observation, expr("count(*) AS rows")))
    return observation.get["rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in argument order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Any]
) -> dict:
    """Apply ``action`` to each name via :func:`run_concurrently` and return the results by name."""
    results = run_concurrently(
        spark, *[functools.partial(action, name) for name in names]
    )
    return dict(zip(names, results, strict=True))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. check results or audit counts, without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
