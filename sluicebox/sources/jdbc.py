"""Read and write tables in an external relational database in parallel over JDBC."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from sluicebox.errors import DataQualityError
from sluicebox.workspace import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.sluicebox.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` takes Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the Spark session.

        In local mode, this defaults to a new in-memory Derby database. It needs no server but is
        visible only to this JVM, so clusters must configure an external database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def query(self, spark: SparkSession, text: str) -> DataFrame:
        """Run a SQL query in the database and return the result."""
        return self._reader(spark).load(query=text)

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, with one connection per range partition of integer column ``split_by``."""
        unpartitioned_df = self._reader(spark).load(dbtable=table)
        if split_by is None:
            return unpartitioned_df
        lower_bound, upper_bound = self._bounds(spark, table, split_by)
        if lower_bound is None:
            return unpartitioned_df
        return self._reader(spark).load(
            dbtable=table,
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.max_connections,
        )

    def replace_table(self, rows: DataFrame, table: str, attempts: int = 3) -> int:
        """Overwrite a table, including its schema, with ``rows`` and return the row count.

        Tasks commit independently, so a task retried after its commit inserts duplicates. The row
        count is checked after each write, and the table is rewritten on a mismatch.

        JDBC converts TIMESTAMP_NTZ values through the JVM time zone, which shifts them and collapses
        the repeated hour when DST ends. They are stored as strings unless that zone is UTC.
        """
        expected_count = rows.count()
        writer = (
            _with_safe_times(rows)
            .write.format("jdbc")
            .options(
                url=self.url,
                dbtable=table,
                numPartitions=self.max_connections,
                batchsize=10_000,
            )
        )
        for _ in range(attempts):
            writer.options(**self.options).save(mode="overwrite")
            count_df = self.query(
                rows.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )
            actual_count = count_df.select(col("n").cast("long")).first()[0]
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise DataQualityError(
            f"{table} does not hold the {expected_count} rows that were written"
        )

    def _bounds(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int | None, int | None]:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        quoted_column = quote + column + quote
        bounds_query = f"SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}"
        return tuple(self.query(spark, bounds_query).first())

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})


def _with_safe_times(rows: DataFrame) -> DataFrame:
    ntz_columns = [
        name for name, sql_type in rows.dtypes if sql_type == "timestamp_ntz"
    ]
    if not ntz_columns or _jvm_is_in_utc(rows.sparkSession):
        return rows
    log.warning(
        "storing %s as text; start Spark with -Duser.timezone=UTC to keep the type",
        ntz_columns,
    )
    return rows.withColumns({name: col(name).cast("string") for name in ntz_columns})


def _jvm_is_in_utc(spark: SparkSession) -> bool:
    return spark._jvm.java.time.ZoneId.systemDefault().normalized().getId() == "Z"
