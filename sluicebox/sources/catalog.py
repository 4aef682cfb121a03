"""Manage Parquet tables in the Spark catalog so that failed writes leave existing data readable.

Parquet has no transactions, and an overwrite deletes the old data before writing the new. This
module instead writes to a new folder and switches the table location once the write completes. A
table can therefore be rewritten from itself, and running queries finish on the version they
started with. Earlier versions stay on disk until the storage retention policy removes them.

Assumes a single writer per table. Table names must be trusted SQL identifiers, never from data.
"""

import logging
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.errors import SchemaMismatchError
from sluicebox.execution import write_and_count, materialize
from sluicebox.functions.text import quote_identifier
from sluicebox.sources import files
from sluicebox.spec import ColumnSpec, TableSpec

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, picking up changes made by other sessions."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table(spark: SparkSession, table: str, spec: TableSpec) -> None:
    """Create an empty table if it does not already exist."""
    if not spark.catalog.tableExists(table):
        folder = new_version_path(spark, table)
        files.make_folder(spark, folder)
        _create_external_table(spark, table, spec, folder)


def append_rows(rows: DataFrame, table: str) -> int:
    """Append rows, matching columns by name, and return the row count.

    Missing columns are filled with null; extra columns raise ``SchemaMismatchError``.
    """
    return write_and_count(
        _align_to_table(rows, table), lambda df: df.write.insertInto(table)
    )


def append_once(rows: DataFrame, table: str, run: str) -> int:
    """Append rows like :func:`append_rows`, but atomically and idempotently per ``run``.

    The rows must be castable to the table's types. They are written to a staging folder, and moving
    it into the table location both publishes the rows and commits the run. The move is atomic on a
    file system; on an object store without atomic rename, files become visible one at a time.
    """
    spark = rows.sparkSession
    if has_appended(spark, table, run):
        return 0
    journal_path = _journal(spark, table, run)
    attempt_path = f"{journal_path}/attempt={len(files.list_numbered(spark, journal_path, 'attempt'))}"
    cast_columns = [
        col(quote_identifier(name)).cast(sql_type)
        for name, sql_type in spark.table(table).dtypes
    ]
    aligned_df = _align_to_table(rows, table).select(*cast_columns)
    row_count = write_and_count(
        aligned_df, lambda df: df.write.parquet(f"{attempt_path}/rows")
    )
    spark.sql(
        f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')"
    )
    table_location = files.make_folder(spark, get_table_location(spark, table))
    files.mark_complete(spark, attempt_path)
    files.move_folder(
        spark, f"{attempt_path}/rows", f"{table_location}/load-{uuid.uuid4().hex[:12]}"
    )
    spark.catalog.refreshTable(table)
    return row_count


def has_appended(spark: SparkSession, table: str, run: str) -> bool:
    """Return whether :func:`append_once` has committed this run."""
    journal_path = _journal(spark, table, run)
    last_attempt_path = f"{journal_path}/attempt={max(files.list_numbered(spark, journal_path, 'attempt'), default=0)}"
    return files.is_complete(spark, last_attempt_path) and not files.exists(
        spark, f"{last_attempt_path}/rows"
    )


def initialize_table(rows: DataFrame, table: str, spec: TableSpec) -> str:
    """Create a table from ``rows``, which must match ``spec``, and return its name.

    No-op if the table exists. A new table is registered only after its data is written.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        folder = new_version_path(spark, table)
        rows.select(*map(quote_identifier, spec.names)).write.parquet(folder)
        _create_external_table(spark, table, spec, folder)
    return table


def replace_partition(
    rows: DataFrame, table: str, column: str, value: int
) -> DataFrame:
    """Overwrite the partition ``column = value`` with ``rows`` and return its contents."""
    spark = rows.sparkSession
    partition = f"{table} PARTITION ({column} = {value:d})"
    spark.sql(f"INSERT OVERWRITE {partition} BY NAME SELECT * FROM {{rows}}", rows=rows)
    return read_table(spark, table).filter(col(column) == value)


def replace_rows(rows: DataFrame, table: str, folder: str | None = None) -> DataFrame:
    """Atomically replace all rows of an unpartitioned table and return the rows as written.

    The rows must include the table's columns with matching types. Extra columns, such as a merge
    outcome, are kept in the files and the returned DataFrame but are not visible through the table.
    """
    spark = rows.sparkSession
    validate_table_schema(rows, table)
    folder = folder or new_version_path(spark, table)
    written_df = materialize(rows, folder)
    point_at(spark, table, folder)
    return written_df


def validate_table_schema(rows: DataFrame, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``rows`` has every table column with a matching type."""
    if missing_columns := sorted(
        set(rows.sparkSession.table(table).dtypes) - set(rows.dtypes)
    ):
        raise SchemaMismatchError(
            f"the new rows of {table} lack the columns {missing_columns}"
        )


def truncate_table(spark: SparkSession, table: str) -> None:
    """Truncate an unpartitioned table, keeping its schema and properties."""
    point_at(spark, table, new_version_path(spark, table))


def replace_table(rows: DataFrame, table: str) -> None:
    """Create or replace a table, including its schema. ``rows`` may be derived from that table."""
    spark = rows.sparkSession
    suffix = uuid.uuid4().hex[:12]
    staging_table = f"{table}_incoming_{suffix}"
    old_table = f"{table}_retired_{suffix}"
    rows.write.saveAsTable(
        staging_table, format="parquet", path=new_version_path(spark, table)
    )
    if not spark.catalog.tableExists(table):
        _rename(spark, staging_table, table)
        return
    _rename(spark, table, old_table)
    try:
        _rename(spark, staging_table, table)
    except Exception:
        _rename(spark, old_table, table)
        raise
    if spark.catalog.getTable(old_table).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {old_table}")
    else:
        log.warning(
            "%s was a managed table; it is kept, with its files, as %s",
            table,
            old_table,
        )


def add_missing_columns(spark: SparkSession, table: str, spec: TableSpec) -> list[str]:
    """Add the columns in ``spec`` that are missing from the table and return their names.

    No files are rewritten; the new columns are null for existing rows.
    """
    table_columns = spark.table(table).columns
    missing_spec = TableSpec(
        tuple(column for column in spec.columns if column.name not in table_columns)
    )
    if missing_spec.columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({missing_spec.ddl})")
    return missing_spec.names


def get_table_location(spark: SparkSession, table: str) -> str:
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return metadata_df.filter(col("col_name") == "Location").tail(1)[0]["data_type"]


def get_table_spec(spark: SparkSession, table: str) -> TableSpec:
    """Return the table's columns and declared types, including CHAR/VARCHAR lengths."""
    columns = spark.catalog.listColumns(table)
    return TableSpec(
        tuple(ColumnSpec(column.name, column.dataType) for column in columns)
    )


def list_partition_values(spark: SparkSession, table: str) -> list[int]:
    """Return the partition values of a table partitioned by a single integer column."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [int(name.partition("=")[2]) for (name,) in partitions]


def get_table_property(spark: SparkSession, table: str, key: str) -> str | None:
    property_row = (
        spark.sql(f"SHOW TBLPROPERTIES {table}").filter(col("key") == key).first()
    )
    return property_row["value"] if property_row else None


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (? = ?)", [key, value])


def new_version_path(spark: SparkSession, table: str) -> str:
    """Return a unique path for the table's next version, under its database location."""
    return f"{_sibling_path(spark, table, 'versions')}/{uuid.uuid4().hex[:12]}"


def point_at(spark: SparkSession, table: str, folder: str) -> None:
    """Set an unpartitioned table's location to ``folder``, creating the folder if needed."""
    files.make_folder(spark, folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", {"folder": folder})
    spark.catalog.refreshTable(table)


def point_partition_at(
    spark: SparkSession, table: str, column: str, value: int, folder: str
) -> None:
    """Set the location of partition ``column = value`` to ``folder``, adding it if needed."""
    partition = f"PARTITION ({column} = '{value:d}')"
    sql_args = {"folder": folder}
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION :folder", sql_args
    )
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION :folder", sql_args)


def _align_to_table(rows: DataFrame, table: str) -> DataFrame:
    input_columns = rows.columns
    table_columns = rows.sparkSession.table(table).columns
    if extra_columns := [name for name in input_columns if name not in table_columns]:
        raise SchemaMismatchError(f"{table} has no column {', '.join(extra_columns)}")
    return rows.selectExpr(
        *[
            (
                quote_identifier(name)
                if name in input_columns
                else f"NULL AS {quote_identifier(name)}"
            )
            for name in table_columns
        ]
    )


def _sibling_path(spark: SparkSession, table: str, suffix: str) -> str:
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{name}.{suffix}"


def _journal(spark: SparkSession, table: str, run: str) -> str:
    return f"{_sibling_path(spark, table.lower(), 'loads')}/run={quote(run, safe='')}"


def _create_external_table(
    spark: SparkSession, table: str, spec: TableSpec, folder: str
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({spec.partitioned_by})" if spec.partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl}) USING parquet {partition_clause} LOCATION :folder",
        {"folder": folder},
    )


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")
