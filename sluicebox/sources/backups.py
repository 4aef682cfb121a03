"""Create timestamped CSV backups of catalog tables, and validate and restore them.

A backup is a ``backup_yyyyMMdd_HHmmss`` folder with one CSV output (with headers) per table and a
manifest of columns, types, row counts and checksums. Backups not marked complete are ignored.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from sluicebox.errors import DataQualityError
from sluicebox.execution import map_concurrently, create_small_df
from sluicebox.functions.times import to_utc
from sluicebox.sources import catalog, files
from sluicebox.sources.delimited import CsvFormat, read_export, write_csv
from sluicebox.sources.reports import read_json, write_json
from sluicebox.spec import ColumnSpec, TableSpec

log = logging.getLogger(__name__)

_FORMAT = CsvFormat(keep_empty_text=True)
_MANIFEST_SCHEMA = """
    name string, columns array<string>, types array<string>,
    file_count long, row_count long, checksum string
"""


def back_up(
    spark: SparkSession, tables: Sequence[str], folder: str, run_at: datetime
) -> str:
    """Back up the tables under their unqualified names and return the backup path.

    Earlier backups are retained. A retry finishes an incomplete backup and is a no-op for a
    complete one.
    """
    path = f"{folder}/backup_{to_utc(run_at):%Y%m%d_%H%M%S}"
    source_tables = {table.rpartition(".")[2]: table for table in tables}
    if len(source_tables) < len(tables):
        raise ValueError(f"the tables of one backup need different names: {tables}")
    if files.is_complete(spark, path):
        return path

    def back_up_table(name: str) -> tuple:
        columns = catalog.get_table_spec(spark, source_tables[name]).columns
        observation = Observation()
        df = catalog.read_table(spark, source_tables[name]).observe(
            observation, _checksum()
        )
        row_count = write_csv(df, f"{path}/{name}.csv", _FORMAT)
        names_and_types = [column.name for column in columns], [
            column.sql_type for column in columns
        ]
        file_count = len(files.list_names(spark, f"{path}/{name}.csv"))
        return (
            name,
            *names_and_types,
            file_count,
            row_count,
            observation.get["checksum"],
        )

    manifest_df = create_small_df(
        spark,
        map_concurrently(spark, source_tables, back_up_table).values(),
        _MANIFEST_SCHEMA,
    )
    write_json(manifest_df.coalesce(1), f"{path}/manifest.json")
    files.mark_complete(spark, path)
    return path


def find_latest_backup(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete backup."""
    for name in reversed(files.list_names(spark, folder)):
        path = f"{folder}/{name}"
        if re.fullmatch(r"backup_\d{8}_\d{6}", name) and files.is_complete(spark, path):
            return path
    raise FileNotFoundError(f"{folder} holds no complete backup")


def restore(spark: SparkSession, folder: str, tables: Mapping[str, str]) -> str:
    """Restore the latest complete backup and return its path.

    ``tables`` maps names in the backup to target tables. Missing tables are created; existing
    tables have their rows replaced.

    Raises:
        DataQualityError: A table is missing from the backup, or its file count, row count or
            checksum differs from the manifest. Raised before any table is written.
    """
    path = find_latest_backup(spark, folder)
    entries = read_json(spark, f"{path}/manifest.json", _MANIFEST_SCHEMA).collect()
    manifest = {entry.name: entry for entry in entries}
    if missing_tables := sorted(set(tables) - set(manifest)):
        raise DataQualityError(f"{path} has no table {', '.join(missing_tables)}")
    verified_dfs = map_concurrently(
        spark, tables, lambda name: _read_and_verify(spark, path, manifest[name])
    )

    def restore_table(name: str) -> None:
        if spark.catalog.tableExists(tables[name]):
            catalog.replace_rows(verified_dfs[name], tables[name])
        else:
            catalog.initialize_table(
                verified_dfs[name], tables[name], _to_table_spec(manifest[name])
            )

    map_concurrently(spark, tables, restore_table)
    log.info("%s restored from %s", ", ".join(tables.values()), path)
    return path


def _read_and_verify(spark: SparkSession, backup_path: str, entry: Row) -> DataFrame:
    csv_path = f"{backup_path}/{entry.name}.csv"
    if (file_count := len(files.list_names(spark, csv_path))) != entry.file_count:
        raise DataQualityError(
            f"{csv_path} has {file_count} files instead of {entry.file_count}"
        )
    # Spark readers reject CHAR/VARCHAR, so read them as STRING. The restored table keeps the lengths.
    schema = re.sub(r"` (?:var)?char\(\d+\)", "` string", _to_table_spec(entry).ddl)
    df = read_export(spark, csv_path, schema, _FORMAT, mode="PERMISSIVE")
    row_count, checksum = df.agg(count("*"), _checksum()).first()
    if row_count != entry.row_count:
        raise DataQualityError(
            f"{csv_path} has {row_count} rows instead of {entry.row_count}"
        )
    if checksum != entry.checksum:
        raise DataQualityError(f"{csv_path} holds other values than were saved")
    return df


def _to_table_spec(entry: Row) -> TableSpec:
    return TableSpec(tuple(map(ColumnSpec, entry.columns, entry.types)))


def _checksum() -> Column:
    """Return an order-independent checksum: the sum of the row hashes."""
    row_json = to_json(struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    hash_sum = F.sum(xxhash64(row_json, struct("*")).cast("decimal(28,0)"))
    return hash_sum.cast("string").alias("checksum")
