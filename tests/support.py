"""Helpers shared by the tests."""

import contextlib
import io
import itertools
import json
import math
import os
import tempfile
from collections import Counter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_type


def dataset_path(name):
    """Return the path of the named dataset in ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_text(folder):
    """Return the contents of a folder's part files, concatenated in name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def write_file(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


class ExecutionMetrics:
    """Executed plan operators and job, task and row counts for a block of Spark code."""

    def __init__(self):
        self.operators = set()
        self.jobs = self.tasks = self.read = self.written = self.shuffled = (
            self.largest_read
        ) = 0
        self.largest_fetch = 0

    def note(self, event):
        self.jobs += event["Event"] == "SparkListenerJobStart"
        self.tasks += event["Event"] == "SparkListenerTaskEnd"
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            self.operators.add(node["nodeName"].strip())
            nodes += node["children"]
        if metrics := event.get("Task Metrics"):
            self.read += metrics["Input Metrics"]["Records Read"]
            self.written += metrics["Output Metrics"]["Records Written"]
            self.shuffled += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            self.largest_read = max(
                self.largest_read, metrics["Input Metrics"]["Records Read"]
            )
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.largest_fetch = max(self.largest_fetch, shuffle_records_read)


@contextlib.contextmanager
def capture_metrics(spark):
    """Yield :class:`ExecutionMetrics`, populated on exit from an event log scoped to the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = ExecutionMetrics()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.rolling.enabled", "false")
        listener_args = (
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        scheduler = jvm.org.apache.spark.scheduler
        listener = scheduler.EventLoggingListener(
            *listener_args, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty(120_000)
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with pa.input_stream(next(Path(log_dir).glob("work*")), "zstd") as events:
            for line in io.TextIOWrapper(events, "utf-8"):
                metrics.note(json.loads(line))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in recovery tests."""


@contextlib.contextmanager
def inject_crash(owner, name, call=1, after=False):
    """Raise :class:`SimulatedCrash` on the nth call to a function, before or after it executes."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(owner, name, crash_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextlib.contextmanager
def override_conf(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_duckdb(sql, data_dir):
    """Run SQL over a dataset's tables in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB result, with a tolerance for doubles."""
    expected = run_duckdb(sql, data_dir)
    types = [
        from_arrow_type(field.type, prefer_timestamp_ntz=True)
        for field in expected.schema
    ]
    assert df.dtypes == [
        (n, t.simpleString()) for n, t in zip(expected.column_names, types)
    ]
    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
