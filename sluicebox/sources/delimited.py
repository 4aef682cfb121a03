"""Read and write CSV files with headers so that data round-trips losslessly.

Spark's defaults escape with backslashes, trim whitespace, truncate timestamps to milliseconds and
split records at quoted line breaks. :class:`CsvFormat` uses the standard convention instead: quotes
are doubled and all other characters are preserved.

Use :func:`read_csv` for external files, which may be very large or malformed. This library's own
outputs are well-formed part files of bounded size, so :func:`read_export` uses Spark's CSV reader.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from sluicebox.errors import SchemaMismatchError
from sluicebox.execution import write_and_count
from sluicebox.functions.text import empty_to_null
from sluicebox.functions.times import to_utc
from sluicebox.sources import files, lines

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, and a single write task may hold any share of a table.
# Capping the rows per part file keeps read tasks small regardless of table size.
MAX_ROWS_PER_FILE = 500_000

# A null marker of Unicode noncharacters, absent from real data, so "" is read as an empty string.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1\ufdd2"


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options.

    Attributes:
        keep_empty_text: Write empty strings as ``""`` and preserve them on read. Otherwise they
            are written as empty fields and read as null.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    keep_empty_text: bool = False

    def write_options(self) -> dict[str, str | bool | int]:
        return {
            **self._shared_options(),
            "maxRecordsPerFile": MAX_ROWS_PER_FILE,
            "emptyValue": '""' if self.keep_empty_text else "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }

    def read_options(self) -> dict[str, str | bool]:
        return {
            **self._shared_options(),
            "nullValue": _UNUSED_NULL_MARKER if self.keep_empty_text else "",
            "multiLine": True,
            # Left unset, this defaults to NUL, and NUL characters next to quotes are dropped.
            "charToEscapeQuoteEscaping": '"',
        }

    def _shared_options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
        }


DEFAULT_CSV_FORMAT = CsvFormat()


@dataclass(frozen=True)
class CsvInspection:
    """The raw lines of the input files and the results of a single pass over them.

    Attributes:
        irregular: Whether any record spans multiple lines or matches the header. If not (the
            common case), records can be parsed directly from the scanned lines.
        counts: The number of records matching each requested condition. Empty if the files are
            irregular or a record is malformed, since line-based counts are then unreliable.
    """

    scanned: DataFrame
    irregular: bool
    counts: Mapping[str, int]


def write_csv(
    rows: DataFrame, path: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> int:
    """Overwrite ``path`` with size-limited CSV part files with headers; return the row count."""
    options = csv_format.write_options()
    row_count = write_and_count(
        rows, lambda df: files.replace_output(df, path, "csv", **options)
    )
    log.info("%d rows written to %s", row_count, path)
    return row_count


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    mark_malformed: bool = False,
) -> DataFrame:
    """Read CSV files with a known schema using :func:`read_records` and :func:`parse_records`."""
    records_df = read_records(spark, path, _as_struct(schema).names, csv_format)
    return parse_records(records_df, schema, csv_format, mark_malformed)


def inspect_lines(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    known: StructType | str | None = None,
    conditions: Sequence[str] = (),
) -> CsvInspection:
    """Validate the structure of the input files and count matching records in a single pass.

    Args:
        known: Schema of the header columns that are typed or referenced by ``conditions``.
        conditions: SQL predicates on the ``known`` columns. Matching records are counted for each.

    Raises:
        SchemaMismatchError: A file doesn't start with the expected ``header``.
    """
    lines_df = lines.scan_lines(spark, path, csv_format.encoding)
    line = col("line_text")
    text = lines.strip_carriage_return(line)
    separator = csv_format.separator
    flagged_df = lines_df.select(
        "_file",
        "_split",
        monotonically_increasing_id().alias("_place"),
        _is_header(text, header, separator).alias("_is_header"),
        lines.has_unclosed_quote(line, separator).alias("_opens"),
        text.alias("line_text"),
    )
    predicates = []
    if conditions:
        known_types = {field.name: field.dataType for field in _as_struct(known)}
        field_types = [known_types.get(name, StringType()) for name in header]
        values, is_valid = _cast_fields(field_types, csv_format)
        typed_columns = {
            name: value for name, value in zip(header, values) if name in known_types
        }
        flagged_df = lines.with_field_columns(
            flagged_df, len(header), separator
        ).withColumns(typed_columns)
        is_record = ~col("_is_header") & (line != "")
        predicates = [
            is_record & predicate for predicate in (~is_valid, *map(F.expr, conditions))
        ]

    bad_header_file, irregular, *predicate_counts = _collect_line_stats(
        flagged_df, predicates
    )
    if bad_header_file:
        raise SchemaMismatchError(
            f"{bad_header_file} does not start with the header {', '.join(header)}"
        )
    malformed_count, *match_counts = predicate_counts or [0]
    counts = (
        {}
        if irregular or malformed_count
        else dict(zip(conditions, match_counts, strict=True))
    )
    return CsvInspection(lines_df, bool(irregular), counts)


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    inspection: CsvInspection | None = None,
) -> DataFrame:
    """Return the raw ``line_text`` of every data record, skipping empty lines.

    Args:
        inspection: The result of :func:`inspect_lines` for these files, if already computed.

    Raises:
        SchemaMismatchError: A file doesn't start with the expected ``header``.
    """
    inspection = inspection or inspect_lines(spark, path, header, csv_format)
    text = lines.strip_carriage_return(col("line_text"))
    separator = csv_format.separator
    if not inspection.irregular:
        is_record = ~_is_header(text, header, separator) & (text != "")
        return inspection.scanned.filter(is_record).select(text.alias("line_text"))
    records_df = lines.assemble_records(inspection.scanned, separator)
    return records_df.filter("line_no > 0 AND line_text != ''").select("line_text")


def parse_records(
    records_df: DataFrame,
    schema: StructType | str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    mark_malformed: bool = False,
) -> DataFrame:
    """Parse each ``line_text`` into the columns of ``schema``.

    A record with invalid quoting, the wrong field count or an uncastable value fails the query.
    With ``mark_malformed``, its raw text is returned in an extra ``malformed`` column instead.
    """
    columns = _as_struct(schema).fields
    values, is_valid = _cast_fields([column.dataType for column in columns], csv_format)
    fields_df = lines.with_field_columns(records_df, len(columns), csv_format.separator)
    typed_columns = [value.alias(column.name) for value, column in zip(values, columns)]
    malformed_text = when(~is_valid, col("line_text"))
    if mark_malformed:
        return fields_df.select(*typed_columns, malformed_text.alias("malformed"))
    # The inline generator stops Spark from duplicating every cast in the filter. Without it, one
    # generated method is too large for the JVM to compile and parsing is several times slower.
    parsed_df = fields_df.select(
        *typed_columns, malformed_text.alias("_unsound")
    ).select(inline(array(struct("*"))))
    assert_valid_expr = (
        "assert_true(_unsound IS NULL, 'unreadable record: ' || _unsound) IS NULL"
    )
    return parsed_df.filter(assert_valid_expr).drop("_unsound")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read :func:`write_csv` output without splitting files. A header mismatch fails the query."""
    files.require_exists(spark, path)
    reader = spark.read.options(enforceSchema=False, **csv_format.read_options())
    return reader.csv(path, schema, mode=mode)


def schema_from_header(
    spark: SparkSession,
    path: str,
    known: StructType | str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> StructType:
    """Build a schema from the header, taking types from ``known`` and defaulting to string.

    Falls back to the ``known`` columns if the file is empty.
    """
    files.require_exists(spark, path)
    known_types = {field.name: field.dataType for field in _as_struct(known)}
    header = spark.read.options(**csv_format.read_options()).csv(path).columns or list(
        known_types
    )
    return StructType(
        [StructField(name, known_types.get(name, StringType())) for name in header]
    )


def export_csv(
    rows: DataFrame, path: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Write rows as CSV and return a DataFrame that reads the output back."""
    write_csv(rows, path, csv_format)
    return read_export(rows.sparkSession, path, rows.schema, csv_format)


def extract_csv(
    spark: SparkSession, source_path: str, target_path: str, known: StructType | str
) -> int:
    """Copy raw, unvalidated records with all columns to a landing zone; return the row count."""
    header = schema_from_header(spark, source_path, known).names
    return write_records(read_records(spark, source_path, header), header, target_path)


def write_records(records_df: DataFrame, header: Sequence[str], path: str) -> int:
    """Overwrite ``path`` with each ``line_text`` verbatim, adding a header to every part file."""
    escaped_names = (name.replace('"', '""') for name in header)
    quoted_names = (
        f'"{name}"' if set(name) & set(',"\n') else name for name in escaped_names
    )
    header_line = lit(",".join(quoted_names))
    # The lower 33 bits of monotonically_increasing_id() are the row index within the partition.
    is_first_in_file = (
        monotonically_increasing_id() % (1 << 33) % MAX_ROWS_PER_FILE == 0
    )

    def write(rows: DataFrame) -> None:
        text_df = rows.select(
            concat_ws("\n", when(is_first_in_file, header_line), "line_text")
        )
        files.replace_output(text_df, path, "text", maxRecordsPerFile=MAX_ROWS_PER_FILE)

    if not (row_count := write_and_count(records_df, write)):
        files.replace_output(
            records_df.sparkSession.range(0, 1, 1, 1).select(header_line), path, "text"
        )
    log.info("%d rows copied to %s", row_count, path)
    return row_count


def archive_csv(rows: DataFrame, folder: str, prefix: str, run_at: datetime) -> str:
    """Write rows to ``<prefix>_yyyyMMdd_HHmmss``, timestamped in UTC, and return the path.

    Archives from other runs are retained; a retry overwrites its own archive.
    """
    path = f"{folder}/{prefix}_{to_utc(run_at):%Y%m%d_%H%M%S}"
    write_csv(rows, path)
    files.mark_complete(rows.sparkSession, path)
    return path


def _collect_line_stats(flagged_df: DataFrame, predicates: Sequence[Column]) -> Row:
    """Return a file with a bad header (if any), the irregular flag and a count per predicate."""
    count_exprs = {
        f"count_{index}": count_if(predicate)
        for index, predicate in enumerate(predicates)
    }
    split_stats_df = flagged_df.groupBy("_file", "_split").agg(
        F.expr("min(_place) <=> min(if(_is_header, _place, NULL)) AS led"),
        F.expr("count_if(_is_header) AS headers"),
        F.expr("some(_opens) AS opens"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    return split_stats_df.selectExpr(
        "min(_file) FILTER (WHERE _split = 0 AND NOT led)",
        "some(opens OR headers > if(_split = 0, 1, 0))",
        *[f"coalesce(sum({name}), 0)" for name in count_exprs],
    ).first()


def _is_header(text: Column, header: Sequence[str], separator: str) -> Column:
    return replace(text, lit('"')) == separator.join(header).replace('"', "")


def _cast_fields(
    field_types: Sequence[DataType], csv_format: CsvFormat
) -> tuple[list[Column], Column]:
    """Cast the fields from :func:`lines.with_field_columns`; return them and a validity flag."""
    fields = [col(f"_field_{index}") for index in range(len(field_types))]
    fields = fields if csv_format.keep_empty_text else list(map(empty_to_null, fields))
    values = [
        field.try_cast(data_type) for field, data_type in zip(fields, field_types)
    ]
    is_valid = col("_width").eqNullSafe(len(field_types))
    for field, value, data_type in zip(fields, values, field_types):
        if data_type != StringType():
            is_valid &= field.isNull() | value.isNotNull()
    return values, is_valid


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
