"""Load tables while enforcing schema, primary key and foreign key constraints."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, isnull

from sluicebox.execution import checkpoint_with_metrics
from sluicebox.functions.numbers import first_matching_label
from sluicebox.operators.conform import conform_to_schema, split_conformed
from sluicebox.operators.joins import JoinKeyHistogram, lookup
from sluicebox.operators.loading import require_unique
from sluicebox.operators.screening import ValidationSplit, split_rejected_rows
from sluicebox.sources import catalog, files
from sluicebox.spec import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConstraintAudit:
    rows_read: int
    misfits: int
    orphans: int
    rows_inserted: int


def load_with_constraints(
    df: DataFrame,
    table: str,
    spec: TableSpec,
    quarantine: str,
    foreign_keys: Mapping[str, str] | None = None,
    strict: bool = False,
) -> ConstraintAudit:
    """Append rows that satisfy the table's constraints, skipping existing primary keys.

    ``foreign_keys`` maps columns to their parent tables. Rows that fail schema validation are
    counted in ``misfits``. Of the remaining rows, those with a non-null foreign key missing from
    its parent table are counted in ``orphans``. Both are written to ``quarantine``.

    Raises:
        DataQualityError: A new key is duplicated or, with ``strict``, a row would be quarantined.
            No rows are inserted.
    """
    spark, foreign_keys = df.sparkSession, foreign_keys or {}
    catalog.create_table(spark, table, spec)
    flagged_df = conform_to_schema(df.select(*spec.names), spec, keep_source=True)
    tables_by_key = {**foreign_keys, spec.key: table}
    key_histogram = JoinKeyHistogram(
        flagged_df, *[[column] for column in tables_by_key]
    )
    for column, lookup_table in tables_by_key.items():
        keys_df = catalog.read_table(spark, lookup_table).selectExpr(
            column, f"true AS _known_{column}"
        )
        flagged_df = lookup(flagged_df, keys_df, [column], counts=key_histogram)

    orphan_sql = "{0} IS NOT NULL AND _known_{0} IS NULL"
    fk_error = first_matching_label(
        {f"unknown {name}": expr(orphan_sql.format(name)) for name in foreign_keys}
    )
    matches_schema = col("bad_column").isNull()
    is_new = col(f"_known_{spec.key}").isNull()
    flagged_df, metrics = checkpoint_with_metrics(
        flagged_df,
        rows_read=count("*"),
        misfits=count("bad_column"),
        orphans=count_if(matches_schema & fk_error.isNotNull()),
        rows_inserted=count_if(matches_schema & fk_error.isNull() & is_new),
    )
    schema_split = split_conformed(flagged_df)
    fk_split = split_rejected_rows(
        schema_split.accepted.withColumn("reject_reason", fk_error)
    )
    rejected_df = schema_split.rejected.unionByName(
        _cast_like(fk_split.rejected, schema_split.rejected)
    )
    validation = ValidationSplit(
        fk_split.accepted, rejected_df.select(*spec.names, "reject_reason")
    )
    validation.quarantine(quarantine, strict)
    if metrics["rows_inserted"]:
        new_df = validation.accepted.filter(is_new).select(*spec.names)
        catalog.append_rows(require_unique(new_df, spec.key), table)
    audit = ConstraintAudit(**metrics)
    log.info("%s: %s", table, audit)
    return audit


def overwrite_with_valid_rows(
    df: DataFrame, table: str, spec: TableSpec, quarantine: str, strict: bool = False
) -> int:
    """Overwrite the table with the rows that conform to ``spec`` and return their count.

    Invalid rows go to ``quarantine`` or, with ``strict``, raise before anything is written. A single
    write partitions the rows by validity, and the table is then pointed at the valid partition.
    """
    spark = df.sparkSession
    staged_df = conform_to_schema(df.select(*spec.names), spec, keep_source=True)
    observation = Observation()
    if strict:
        split_conformed(staged_df).require_clean()
    version_path = catalog.new_version_path(spark, table)
    flagged_df = staged_df.withColumn("fits", isnull("bad_column"))
    observed_df = flagged_df.observe(observation, count_if("fits").alias("fitting"))
    observed_df.write.partitionBy("fits").parquet(version_path, compression="zstd")
    files.make_folder(spark, f"{version_path}/fits=false")
    invalid_df = spark.read.schema(staged_df.schema).parquet(
        f"{version_path}/fits=false"
    )
    split_conformed(invalid_df).quarantine(quarantine)
    catalog.create_table(spark, table, spec)
    catalog.validate_table_schema(staged_df, table)
    catalog.point_at(spark, table, f"{version_path}/fits=true")
    loaded_count = observation.get["fitting"]
    log.info("%s now holds %d rows", table, loaded_count)
    return loaded_count


def _cast_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Cast columns back to the source types in ``reference_df``, which may be strings."""
    return df.selectExpr(
        *[f"CAST({name} AS {sql_type})" for name, sql_type in reference_df.dtypes]
    )
