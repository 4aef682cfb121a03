"""File system utilities.

All calls use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

import re
import threading
import uuid
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 4
_listing_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(path)


def read_recursive(
    spark: SparkSession, path: str, file_format: str, **options: Any
) -> DataFrame:
    """Recursively read all files under ``path``.

    Spark launches one listing task per subfolder, which costs far more than listing a few files.
    Listing parallelism is capped at a few tasks per core unless the session sets its own limit.
    """
    require_exists(spark, path)
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **options)
    # The limit is session-wide; lock so other threads don't mistake this override for user config.
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
            cores = spark.sparkContext.defaultParallelism
            spark.conf.set(
                _LISTING_PARALLELISM_SETTING, _LISTING_TASKS_PER_CORE * cores
            )
            try:
                return reader.load(path)
            finally:
                spark.conf.unset(_LISTING_PARALLELISM_SETTING)
    return reader.load(path)


def replace_output(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write ``rows`` to ``path``, overwriting any previous output.

    Spark's overwrite mode clears the target folder. To prevent data loss from a mistyped path,
    this raises ``FileExistsError`` if the folder has anything that doesn't look like Spark output.
    """
    for name in list_names(rows.sparkSession, path):
        if not re.match(r"part-\d|\w+=", name):
            raise FileExistsError(f"{path} is no earlier output, since it holds {name}")
    writer = rows.write.options(**{"partitionOverwriteMode": "static", **options})
    writer.save(path, file_format, "overwrite", list(partition_by) or None)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, excluding hidden ones Spark ignores."""
    fs, hadoop_path = _resolve(spark.sparkContext, folder)
    paths = (
        _extract_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    names = (path.rpartition("/")[2] for path in paths)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_folders_containing(
    spark: SparkSession, parent: str, pattern: str
) -> list[str]:
    """Return the names of subfolders of ``parent`` with an entry matching the glob ``pattern``."""
    escaped_parent = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", parent)
    fs, glob_path = _resolve(spark.sparkContext, f"{escaped_parent}/*/{pattern}")
    return [
        path.split("/")[-2] for path in _extract_paths(spark, fs.globStatus(glob_path))
    ]


def list_numbered(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Return the values of N from a folder's ``key=N`` subfolders, in ascending order."""
    split_names = (name.partition("=") for name in list_names(spark, folder))
    return sorted(int(number) for prefix, _, number in split_names if prefix == key)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve(spark.sparkContext, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a folder to ``target``, which must not exist. The rename is atomic on file systems."""
    fs, source_path = _resolve(spark.sparkContext, folder)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve(spark.sparkContext, target)[1]
    ):
        raise OSError(f"{folder} could not be moved to {target}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_COMPLETE`` marker file, since clusters may disable Spark's ``_SUCCESS`` marker."""
    fs, marker_path = _resolve(spark.sparkContext, f"{folder}/_COMPLETE")
    fs.create(marker_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_COMPLETE")


def make_temporary_folder(sc: SparkContext, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted on exit."""
    folder = f"{parent.rstrip('/')}/sluicebox-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(sc, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array in bulk to avoid one Py4J call per file."""
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def _resolve(sc: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
