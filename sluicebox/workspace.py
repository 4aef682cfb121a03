"""Storage locations for job files, tables and intermediate results.

Everything is stored on shared storage, so no work is lost when an executor fails.
"""

import functools
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import SparkSession

from sluicebox.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sluicebox-")
    if active_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path on shared storage, retained until the application exits."""
    return f"{_scratch_root(spark.sparkContext, shared_folder(spark))}/{uuid.uuid4().hex[:12]}"


@functools.cache
def _scratch_root(context: SparkContext, shared: str) -> str:
    return files.make_temporary_folder(context, shared)


@dataclass(frozen=True)
class Workspace:
    """A directory for a job's files and a catalog database for its tables."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty temporary workspace for a single trial run."""
        return cls(spark, scratch_path(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified table name, creating the database if it does not exist."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": self.path("tables")},
        )
        return f"{self.database}.{name}"
