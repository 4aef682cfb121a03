"""Cast staging data to a table's declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, when

from sluicebox.errors import SchemaMismatchError
from sluicebox.functions import parsing
from sluicebox.operators.screening import ValidationSplit
from sluicebox.spec import ColumnSpec, TableSpec


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching a plain CSV round trip."""
    return df.selectExpr(
        *[
            f"nullif(`{name}`, '') AS `{name}`" if sql_type == "string" else f"`{name}`"
            for name, sql_type in df.dtypes
        ]
    )


def conform_to_schema(
    df: DataFrame,
    spec: TableSpec,
    keep_source: bool = False,
    malformed: Column | None = None,
) -> DataFrame:
    """Cast the columns in ``spec`` and record each row's first invalid column in ``bad_column``.

    Values that fail conversion or exceed the maximum length become null and are never truncated.
    A column is invalid if its value was nulled this way, or if it is required and null. Columns
    outside ``spec`` pass through unchanged, and key constraints are not checked.

    Args:
        keep_source: Keep invalid rows' raw values in a ``source`` struct for :func:`split_conformed`.
        malformed: Predicate for malformed records. Their ``bad_column`` is set to ``the record``.
    """
    source_types = dict(df.dtypes)
    if missing := [name for name in spec.names if name not in source_types]:
        raise SchemaMismatchError(f"the rows have no column {', '.join(missing)}")
    converted_df = df.withColumns(
        {
            f"_typed_{column.name}": convert_column(column, source_types[column.name])
            for column in spec.columns
        }
    )
    failure_cases = " ".join(
        f"WHEN {_conversion_failed_sql(column)} THEN '{column.name}'"
        for column in spec.columns
    )
    bad_column = expr(f"CASE {failure_cases} END")
    if malformed is not None:
        bad_column = when(malformed, "the record").otherwise(bad_column)
    flagged_df = converted_df.withColumn("bad_column", bad_column)
    typed_exprs = {name: f"`_typed_{name}` AS `{name}`" for name in spec.names}
    output_exprs = [typed_exprs.get(name, f"`{name}`") for name in source_types]
    raw_columns = ", ".join(f"`{name}`" for name in spec.names)
    source_exprs = (
        [f"if(bad_column IS NULL, NULL, struct({raw_columns})) AS source"]
        if keep_source
        else []
    )
    return flagged_df.selectExpr(*output_exprs, "bad_column", *source_exprs)


def split_conformed(staged_df: DataFrame) -> ValidationSplit:
    """Split ``conform_to_schema(..., keep_source=True)`` output into typed rows and raw rejects."""
    converted_columns = staged_df.schema["source"].dataType.names
    columns = [
        name for name in staged_df.columns if name not in ("bad_column", "source")
    ]
    raw_exprs = [
        f"source.`{name}`" if name in converted_columns else f"`{name}`"
        for name in columns
    ]
    reason_expr = "'bad value for ' || bad_column AS reject_reason"
    return ValidationSplit(
        accepted=staged_df.filter("bad_column IS NULL").drop("bad_column", "source"),
        rejected=staged_df.filter("bad_column IS NOT NULL").selectExpr(
            *raw_exprs, reason_expr
        ),
    )


def validate_for_table(df: DataFrame, spec: TableSpec) -> ValidationSplit:
    """Validate against ``spec``, returning typed valid rows and unmodified rejected rows."""
    return split_conformed(conform_to_schema(df, spec, keep_source=True))


def convert_column(column: ColumnSpec, source_type: str = "string") -> Column:
    """Convert a column to its declared type, returning null for invalid values."""
    value = col(f"`{column.name}`")
    if column.max_length is not None:
        text = value.cast("string")
        return when(length(text) <= column.max_length, text)
    if source_type == "string":
        match column.family:
            case "tinyint" | "smallint" | "int" | "bigint":
                return parsing.parse_integer(value, column.sql_type)
            case "decimal" | "double":
                return parsing.parse_number(value, column.sql_type)
            case "date":
                return parsing.parse_date(value)
            case "timestamp_ntz":
                return parsing.parse_timestamp_ntz(value)
    return value if source_type == column.sql_type else value.try_cast(column.sql_type)


def _conversion_failed_sql(column: ColumnSpec) -> str:
    is_null_sql = f"`_typed_{column.name}` IS NULL"
    return (
        is_null_sql
        if column.required
        else f"{is_null_sql} AND `{column.name}` IS NOT NULL"
    )
