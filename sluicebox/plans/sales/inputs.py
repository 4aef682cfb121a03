"""Read the sales input files, allowing any column order and extra columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sluicebox.errors import SchemaMismatchError
from sluicebox.functions.text import quote_identifier
from sluicebox.plans.sales.model import INPUT_SCHEMAS
from sluicebox.sources.delimited import (
    inspect_lines,
    parse_records,
    read_records,
    schema_from_header,
)

INPUT_COLUMNS = {
    name: [column.split()[0] for column in schema.split(",")]
    for name, schema in INPUT_SCHEMAS.items()
}

# Column names used by the job. Extra columns that collide with these are renamed.
_RESERVED_COLUMNS = {"total_spent", "order_month", "malformed", "reject_reason"}.union(
    *INPUT_COLUMNS.values()
)


@dataclass(frozen=True)
class SalesInput:
    """An input file's header-derived schema, raw records and any precomputed row counts."""

    name: str
    schema: StructType
    records: DataFrame
    counts: Mapping[str, int]

    def rows(self, mark_malformed: bool = False) -> DataFrame:
        """Parse the records: expected columns in canonical order, then extra columns as strings.

        Extra columns with reserved names are suffixed with the input name, e.g. ``amount_products``.
        """
        expected_columns = INPUT_COLUMNS[self.name]

        def rename_if_reserved(field: StructField) -> StructField:
            has_collision = (
                field.name not in expected_columns
                and field.name.lower() in _RESERVED_COLUMNS
            )
            return (
                StructField(f"{field.name}_{self.name}", field.dataType)
                if has_collision
                else field
            )

        schema = StructType(list(map(rename_if_reserved, self.schema)))
        parsed = parse_records(self.records, schema, mark_malformed=mark_malformed)
        return parsed.select(
            *map(quote_identifier, dict.fromkeys([*expected_columns, *parsed.columns]))
        )

    def count(self, conditions: Sequence[str]) -> list[int]:
        """Count the rows matching each SQL condition, scanning only if a count isn't precomputed."""
        if all(condition in self.counts for condition in conditions):
            return [self.counts[condition] for condition in conditions]
        count_exprs = [f"count_if({condition})" for condition in conditions]
        return list(self.rows().selectExpr(*count_exprs).first())


def open_input(
    spark: SparkSession, input_dir: str, name: str, conditions: Sequence[str] = ()
) -> SalesInput:
    """Open ``<name>.csv``, or raise ``SchemaMismatchError`` listing its missing columns.

    The scan that checks the file layout also counts the rows matching each of ``conditions``,
    which are SQL predicates on the expected columns.
    """
    path = f"{input_dir}/{name}.csv"
    expected_schema = INPUT_SCHEMAS[name]
    schema = schema_from_header(spark, path, expected_schema)
    if missing := [
        column for column in INPUT_COLUMNS[name] if column not in schema.names
    ]:
        raise SchemaMismatchError(f"{path} has no column {', '.join(missing)}")
    inspection = inspect_lines(
        spark, path, schema.names, known=expected_schema, conditions=conditions
    )
    records = read_records(spark, path, schema.names, inspection=inspection)
    return SalesInput(name, schema, records, inspection.counts)
