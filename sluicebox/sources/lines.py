"""Parse CSV files into records and fields, in parallel across input splits.

Spark's CSV reader needs one task per file to preserve quoted line breaks. It also silently repairs
invalid quoting and drops empty lines. This module scans files as text, which is splittable at any
size. A line that ends inside a quoted field is merged with the following lines if they close that
field correctly. Otherwise it becomes a single malformed record and no other line is affected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    explode,
    get,
    greatest,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    when,
)

from sluicebox.execution import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    get_shuffle_partitions,
)
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.functions.parsing import matches
from sluicebox.functions.text import empty_to_null
from sluicebox.operators.joins import (
    can_broadcast,
    lookup,
    estimate_size_bytes,
    partition_count_for_size,
)
from sluicebox.sources import files
from sluicebox.sources.batch_names import extract_batch_name

# A quote left open for more lines than this is treated as malformed. Otherwise two stray quotes far
# apart would merge everything between them into one record.
MAX_RECORD_LINES = 100_000

# Blocks of lines are hash partitioned; several blocks per task give less skew than one.
_BLOCKS_PER_TASK = 16
# Upper bound on the bytes per row for the numeric metadata of one line, span or split.
_LINE_METADATA_BYTES = 64

_SPLIT_KEYS = ["_file", "_split"]
_BLOCK_KEYS = ["_file_id", "_block"]
# All quantifiers are possessive, to avoid backtracking and stack overflows on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class _SplitStats:
    """One metadata row per input split, the byte ``size`` of those rows, and overall totals."""

    rows: DataFrame
    size: int
    count: int
    lines: int
    quoted_lines: int
    open_lines: int
    text_bytes: int


def scan_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read all files under ``path`` as ``line_text`` rows with their ``_file`` and ``_split``.

    Filtering on ``_file`` prunes the other files without opening them.
    """
    if "\n".encode(encoding) != b"\n":
        raise ValueError(f"files in {encoding} can't be split at their line feeds")
    text = col("value")
    if encoding.upper() != "UTF-8":
        text = decode(text.cast("binary"), encoding)
    scan_df = files.read_recursive(spark, path, "text", lineSep="\n")
    return with_file_metadata(scan_df).select(*_SPLIT_KEYS, text.alias("line_text"))


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path and split start offset to a file scan."""
    metadata_fields = {
        "_file": "_metadata.file_path",
        "_split": "_metadata.file_block_start",
    }
    return scan_df.withColumns(
        {name: col(field) for name, field in metadata_fields.items()}
    )


def add_batch_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers per batch to :func:`with_file_metadata` output, without a shuffle."""
    staged_df = _materialize_with_row_ids(rows)
    joined_df = lookup(
        staged_df,
        _compute_split_offsets(staged_df, header_lines=0),
        _SPLIT_KEYS,
        derived=True,
    )
    numbered_df = joined_df.select(
        *rows.columns, (col("_row") + col("_in_batch")).alias(name)
    )
    return numbered_df.drop(*_SPLIT_KEYS)


def assemble_records(
    lines: DataFrame, separator: str = ",", staging: str | None = None
) -> DataFrame:
    """Build ``(batch_file, _file, line_no, line_text)`` records from :func:`scan_lines` output.

    ``line_no`` is 0 for each file's header. For other records it is the 1-based position of their
    first line among the batch's data lines. Lines are materialized once, in ``staging`` or else in
    scratch space. Only the lines of multiline records are shuffled, provided their line numbers fit
    in a broadcast. Otherwise all lines are shuffled once, with a partition count based on size.
    """
    text = col("line_text")
    metadata_cols = {
        "_opens": has_unclosed_quote(text, separator),
        "_has_quote": text.contains('"'),
        "_bytes": octet_length(text),
    }
    staged_df = _materialize_with_row_ids(lines.withColumns(metadata_cols), staging)
    split_stats = _compute_split_stats(staged_df)
    numbered_df = lookup(
        staged_df, split_stats.rows, _SPLIT_KEYS, size=split_stats.size
    ).select(
        "batch_file",
        "_file",
        "_file_id",
        F.expr("_row + _in_file AS _line"),
        F.expr("if(_row + _in_file = 0, 0, _row + _in_batch) AS line_no"),
        text,
    )
    if split_stats.open_lines:
        numbered_df = _merge_multiline_records(
            numbered_df,
            _find_multiline_spans(staged_df, split_stats, separator),
            split_stats,
        )
    record = strip_carriage_return(text).alias("line_text")
    return numbered_df.select("batch_file", "_file", "line_no", record)


def drop_headers(records_df: DataFrame) -> DataFrame:
    """Drop headers without parsing them, unless they contain data due to CR-only line endings."""
    return records_df.filter((col("line_no") > 0) | col("line_text").contains("\r"))


def has_unclosed_quote(line: Column, separator: str = ",") -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    sep_re, field_re = _build_csv_patterns(separator)
    return line.contains('"') & matches(
        line, f'(?:{field_re}{sep_re})*+"{_INSIDE_QUOTES}'
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a record into fields, preserving their quotes. Return null if quoting is invalid."""
    sep_re, field_re = _build_csv_patterns(separator)
    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(terminated_line, lit(f"({field_re}){sep_re}"), 1)
    has_valid_quoting = matches(line, f"{field_re}(?:{sep_re}{field_re})*+")
    return when(~line.contains('"'), split(line, sep_re)).when(
        has_valid_quoting, fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null only if it is unquoted."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(empty_to_null(field))


def with_field_columns(
    records_df: DataFrame, num_fields: int, separator: str = ","
) -> DataFrame:
    """Add unquoted ``_field_<n>`` columns and the field count ``_width`` (null on bad quoting)."""
    raw_fields = split_fields(col("line_text"), separator)
    # The generator blocks predicate pushdown, which would split the line again for every filter.
    parsed_df = records_df.withColumn("_quoted", explode(array(raw_fields)))
    fields = {
        f"_field_{index}": unquote_field(get("_quoted", index))
        for index in range(num_fields)
    }
    return parsed_df.withColumns({**fields, "_width": array_size("_quoted")}).drop(
        "_quoted"
    )


def _build_csv_patterns(separator: str) -> tuple[str, str]:
    """Return regex patterns for the separator and for a single field."""
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(f"{separator!r} can't separate fields")
    sep_re = "\\" + separator
    return sep_re, f'(?>"{_INSIDE_QUOTES}"|[^{sep_re}"]*+)'


def _materialize_with_row_ids(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``_row`` IDs, consecutive within each split, since a rescan could change them."""
    return materialize(rows.withColumn("_row", monotonically_increasing_id()), path)


def _compute_split_offsets(
    staged_df: DataFrame, header_lines: int, *extra_aggs: Column
) -> DataFrame:
    """Compute per-split offsets from ``_row`` to its file position and batch data line number."""
    splits_df = staged_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines"), *extra_aggs
    )
    first_row = col("_first")
    line_count = col("_lines")
    data_lines = line_count - when(col("_split") == 0, header_lines).otherwise(0)
    batch_window = Window.partitionBy("batch_file").orderBy(*_SPLIT_KEYS)
    file_window = Window.partitionBy("batch_file", "_file").orderBy("_split")
    return (
        splits_df.withColumn("batch_file", extract_batch_name(col("_file")))
        .withColumn(
            "_in_batch",
            F.sum(data_lines).over(batch_window) - line_count - first_row + 1,
        )
        .withColumn(
            "_in_file", F.sum(line_count).over(file_window) - line_count - first_row
        )
        .drop("_first", "_lines")
    )


def _compute_split_stats(staged_df: DataFrame) -> _SplitStats:
    """Compute split offsets and totals for files with headers, plus ``_split_id`` and ``_file_id``.

    A file's path is often longer than its lines, so sorts and shuffles use these surrogate keys.
    """
    aggregates = {
        "lines": F.count("*"),
        "quoted_lines": count_if("_has_quote"),
        "open_lines": count_if("_opens"),
        "text_bytes": F.sum("_bytes"),
    }
    agg_cols = [expr.alias(name) for name, expr in aggregates.items()]
    splits_df = _compute_split_offsets(
        staged_df, 1, F.min("_row").alias("_split_id"), *agg_cols
    )
    file_id = F.min("_split_id").over(Window.partitionBy("batch_file", "_file"))
    splits_df = splits_df.withColumn("_file_id", file_id)
    totals = {name: sum_or_zero(name) for name in aggregates}
    size_bytes = estimate_size_bytes(splits_df.drop(*aggregates))
    splits_df, metrics = checkpoint_with_metrics(
        splits_df, size=size_bytes, count=F.count("*"), **totals
    )
    return _SplitStats(splits_df.drop(*aggregates), **metrics)


def _find_multiline_spans(
    staged_df: DataFrame, split_stats: _SplitStats, separator: str
) -> DataFrame:
    """Return the ``_file_id`` and the ``_start`` and ``_end`` lines of each multiline record.

    Most lines leave the parser's quote state (inside or outside quotes) unchanged. Of the rest, a
    line that can both close and open a field toggles the state, and any other sets it. A whole
    split behaves the same way, so state is propagated within each split, then across a file's few
    splits.
    """
    text, (sep_re, field_re) = col("line_text"), _build_csv_patterns(separator)
    continuation = concat(lit('"'), text)
    closes_record = matches(continuation, rf"{field_re}(?:{sep_re}{field_re})*+\r?")
    events_df = staged_df.filter(
        col("_has_quote") & ~has_unclosed_quote(continuation, separator)
    )
    events_df = events_df.select(
        *_SPLIT_KEYS, "_row", "_opens", closes_record.alias("_closes")
    )
    events_df = lookup(
        events_df, split_stats.rows, _SPLIT_KEYS, size=split_stats.size
    ).selectExpr(
        "_split_id",
        "_row",
        "_closes",
        "int(_opens AND _closes) AS _flips",
        "if(_opens AND _closes, NULL, int(_opens)) AS _sets",
    )
    if num_partitions := partition_count_for_size(
        staged_df.sparkSession, split_stats.quoted_lines * _LINE_METADATA_BYTES
    ):
        events_df = events_df.repartition(num_partitions, "_split_id")
    events_df = checkpoint(
        _propagate_quote_state(events_df, ["_split_id"], "_row", col("_row"))
    )

    state_after = "coalesce(_sets, _base + _flipped + _flips)"
    end_states_df = events_df.groupBy("_split_id").agg(
        F.expr("max(_row) AS _row"),
        F.expr("sum(_flips) AS _flips"),
        F.expr(f"max_by({state_after}, _row) AS _sets"),
    )
    split_events_df = split_stats.rows.join(end_states_df, "_split_id", "left").fillna(
        0, "_flips"
    )
    start_states_df = _propagate_quote_state(
        split_events_df, ["_file_id"], "_split", F.expr("_row + _in_file")
    ).selectExpr(
        "_split_id",
        "_file_id",
        "_in_file",
        "coalesce(_base, 0) + _flipped AS _entered",
        "_previous AS _pending",
    )
    closing_df = events_df.filter("_closes")
    closing_df = lookup(
        closing_df,
        start_states_df,
        ["_split_id"],
        size=split_stats.count * _LINE_METADATA_BYTES,
    )
    spans_df = closing_df.filter(
        "pmod(coalesce(_base, _entered) + _flipped, 2) = 1"
    ).selectExpr(
        "_file_id",
        "coalesce(_previous + _in_file, _pending) AS _start",
        "_row + _in_file AS _end",
    )
    return spans_df.filter(col("_end") - col("_start") < MAX_RECORD_LINES)


def _propagate_quote_state(
    events_df: DataFrame, partition_by: list[str], order_by: str, place: Column
) -> DataFrame:
    """Add the incoming quote state and ``_previous`` event position within each window partition.

    The state is the parity of ``_base + _flipped``. ``_base`` is null until an event sets it.
    """
    preceding = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggles_df = events_df.withColumn(
        "_flipped", coalesce(F.sum("_flips").over(preceding), lit(0))
    )
    ffill_cols = {"_base": F.expr("_sets - _flipped - _flips"), "_previous": place}
    return toggles_df.withColumns(
        {
            name: last(value, ignorenulls=True).over(preceding)
            for name, value in ffill_cols.items()
        }
    )


def _merge_multiline_records(
    lines: DataFrame, spans_df: DataFrame, split_stats: _SplitStats
) -> DataFrame:
    """Merge the lines of each span into one record, keeping other lines as individual records."""
    span_line_count = sum_or_zero(F.expr("_end - _start + 1"))
    spans_df, metrics = checkpoint_with_metrics(spans_df, lines=span_line_count)
    if can_broadcast(lines.sparkSession, metrics["lines"] * _LINE_METADATA_BYTES):
        span_lines_df = spans_df.selectExpr(
            "_file_id", "_end", "explode(sequence(_start, _end)) AS _line"
        )
        joined_df = lines.join(broadcast(span_lines_df), ["_file_id", "_line"], "left")
        merged_df = _concatenate_lines(
            joined_df.filter("_end IS NOT NULL"), ["batch_file", "_file"]
        )
        return (
            joined_df.filter("_end IS NULL").select(*merged_df.columns).union(merged_df)
        )
    merged_df = _concatenate_lines(
        _partition_by_block(lines, spans_df, split_stats), _BLOCK_KEYS
    )
    file_names_df = split_stats.rows.filter("_split_id = _file_id").select(
        "_file_id", "batch_file", "_file"
    )
    return lookup(merged_df, file_names_df, ["_file_id"], size=split_stats.size)


def _partition_by_block(
    lines: DataFrame, spans_df: DataFrame, split_stats: _SplitStats
) -> DataFrame:
    """Partition lines into blocks aligned to record boundaries, and add each record's ``_end``."""
    spark = lines.sparkSession
    num_partitions = partition_count_for_size(
        spark, split_stats.text_bytes + split_stats.lines * _LINE_METADATA_BYTES
    )
    block_size = (
        split_stats.lines
        // (_BLOCKS_PER_TASK * (num_partitions or get_shuffle_partitions(spark)))
        + 1
    )
    spans_df = spans_df.withColumn("_block", F.expr(f"_start div {block_size}"))
    lines = lines.drop("batch_file", "_file").withColumn(
        "_block", F.expr(f"_line div {block_size}")
    )

    # At most one record crosses into a block; reassign its lines to the block where it starts.
    cross_block_df = spans_df.filter(f"_end div {block_size} > _block").selectExpr(
        "_file_id",
        "_block AS _home",
        "_end",
        f"explode(sequence(_block + 1, _end div {block_size})) AS _block",
    )
    lines = lookup(
        lines,
        cross_block_df,
        _BLOCK_KEYS,
        size=split_stats.lines // block_size * _LINE_METADATA_BYTES,
    )
    lines = lines.withColumn("_block", F.expr("if(_line <= _end, _home, _block)"))

    # Each span sorts just before its first line, so a running max propagates its end to its lines.
    span_starts_df = spans_df.withColumnRenamed("_start", "_line")
    combined_df = lines.drop("_home", "_end").unionByName(
        span_starts_df, allowMissingColumns=True
    )
    if num_partitions:
        combined_df = combined_df.repartition(num_partitions, *_BLOCK_KEYS)
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        "_line", asc_nulls_last("_end")
    )
    max_end = F.max("_end").over(block_window.rowsBetween(Window.unboundedPreceding, 0))
    return combined_df.withColumn("_end", greatest(max_end, "_line")).filter(
        "line_no IS NOT NULL"
    )


def _concatenate_lines(lines: DataFrame, group_keys: list[str]) -> DataFrame:
    """Concatenate lines with the same ``group_keys`` and ``_end`` into one record."""
    sorted_lines = sort_array(collect_list(struct("_line", "line_text")))["line_text"]
    return lines.groupBy(*group_keys, "_end").agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_lines, "\n").alias("line_text"),
    )
