"""Landing directories: CSV batches with headers, read in a single scan and identified by name.

A batch is a single file, a directory of ``part-*`` files, or a ``batch=<name>`` partition written
by :func:`land_batches`. Its part files, sorted by name, form one sequence of lines, so a batch of
any size can be written and read in parallel.

A batch is available once it is committed. Single files and ``batch=`` partitions must be moved into
place atomically. Any other directory is committed by a ``_SUCCESS`` or ``_COMPLETE`` marker file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bitmap_construct_agg,
    coalesce,
    col,
    conv,
    exists,
    expr,
    get,
    getbit,
    lit,
    nullif,
    shiftright,
    size,
    substr,
    transform,
    when,
)

from sluicebox.errors import SchemaMismatchError
from sluicebox.execution import (
    checkpoint_with_metrics,
    get_shuffle_partitions,
    create_small_df,
)
from sluicebox.functions.draws import hash_bucket
from sluicebox.operators.joins import lookup, estimate_size_bytes
from sluicebox.operators.ranking import sort_for_write
from sluicebox.sources import files, lines
from sluicebox.sources.batch_names import (
    FOLDER_PREFIX,
    extract_batch_name,
    extract_entry_name,
)
from sluicebox.sources.delimited import CsvFormat

BATCH_CSV = CsvFormat(keep_empty_text=True)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BITMAP_BITS = 1 << 15


def land_batches(df: DataFrame, folder: str) -> None:
    """Write one batch per ``batch_file``, sorted by ``line_no``, leaving other batches intact."""
    # Set the partition count explicitly, or Spark coalesces many small files into one write task.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    renamed_df = df.withColumnRenamed("batch_file", "batch")
    writer = (
        sort_for_write(renamed_df, ["batch", "line_no"], num_partitions)
        .drop("line_no")
        .write
    )
    writer.options(partitionOverwriteMode="dynamic", **BATCH_CSV.write_options())
    writer.partitionBy("batch").csv(folder, mode="overwrite")


def list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-empty ``batch_file`` with its ``file_count``, ``bytes`` and ``committed``."""
    files.require_exists(spark, folder)
    # Check markers before listing files, so a committed directory is listed with all of its parts.
    committed = files.list_folders_containing(spark, folder, "{_SUCCESS,_COMPLETE}")
    in_progress = files.list_folders_containing(spark, folder, "_temporary")
    commit_status = dict.fromkeys(committed, True) | dict.fromkeys(in_progress, False)
    markers_df = create_small_df(
        spark, commit_status.items(), "entry string, finished boolean"
    )

    files_df = files.read_recursive(spark, folder, "binaryFile")
    file_path = col("_metadata.file_path")
    name_cols = extract_batch_name(file_path).alias("batch_file"), extract_entry_name(
        file_path
    ).alias("entry")
    by_batch = files_df.select(*name_cols, "length", "_metadata.file_name").groupBy(
        "batch_file"
    )
    batch_stats_df = by_batch.agg(
        expr("count(*) AS file_count"),
        expr("sum(length) AS bytes"),
        expr("max(entry) AS entry"),
        expr(
            f"every(entry = file_name OR startswith(entry, '{FOLDER_PREFIX}')) AS moved_whole"
        ),
    )
    return batch_stats_df.join(markers_df, "entry", "left").selectExpr(
        "batch_file",
        "file_count",
        "bytes",
        "coalesce(finished, moved_whole) AS committed",
    )


def stream_batch_names(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the ``batch_file`` of each new file without opening the file."""
    files.require_exists(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # The default maxFileAge silently skips files more than a week older than the newest one.
    reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_trigger is not None:
        reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).select(
        extract_batch_name(col("_metadata.file_path")).alias("batch_file")
    )


def read_batches(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    only: DataFrame | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Read a landing directory or a single batch, mapping fields by position to string ``columns``.

    Each record also gets ``batch_file``, ``line_no`` and ``malformed``, which holds the raw record
    if it is empty, has invalid quoting or has the wrong field count. If ``only`` is given, the read
    is limited to the batches in its ``batch_file`` column. Lines are materialized in ``staging``.
    """
    lines_df = lines.scan_lines(spark, path)
    if only is not None:
        prefilter, size_bytes = _build_batch_prefilter(
            only, extract_batch_name(col("_file"))
        )
        records_df = lines.assemble_records(lines_df.filter(prefilter), staging=staging)
        records_df = lookup(
            records_df,
            only.select("batch_file"),
            ["batch_file"],
            "left_semi",
            size=size_bytes,
        )
    else:
        records_df = lines.assemble_records(lines_df, staging=staging)
    value_cols = [
        col(f"_field_{index}").alias(name) for index, name in enumerate(columns)
    ]
    is_valid = expr(f"_width <=> {len(columns)} AND line_text != '' AND line_no > 0")
    malformed = when(~is_valid, col("line_text")).alias("malformed")
    parsed_df = lines.with_field_columns(lines.drop_headers(records_df), len(columns))
    return parsed_df.select("batch_file", "line_no", *value_cols, malformed)


def read_mixed_layouts(
    spark: SparkSession, folder: str, layouts: Sequence[Sequence[str]]
) -> DataFrame:
    """Read batches whose header matches any of ``layouts`` into the union of their string columns.

    Missing columns and empty fields are null. Each row also gets ``batch_file`` and
    ``header_columns``, its file's column count. An unknown header raises ``SchemaMismatchError``,
    and a record that doesn't match its header fails the query that reads it.
    """
    records_df = lines.assemble_records(lines.scan_lines(spark, folder))
    header = transform(lines.split_fields(col("line_text")), lines.unquote_field)
    is_known = array_contains(lit([list(layout) for layout in layouts]), col("header"))
    headers_df, metrics = checkpoint_with_metrics(
        records_df.filter("line_no = 0").select("_file", header.alias("header")),
        unknown=F.min(when(~is_known.eqNullSafe(True), col("_file"))),
    )
    if metrics["unknown"]:
        raise SchemaMismatchError(
            f"{metrics['unknown']} has none of the headers {layouts}"
        )

    def resolve_column(name: str) -> Column:
        positions = sorted(
            {list(layout).index(name) for layout in layouts if name in layout}
        )
        fields = [
            when(get("header", pos) == name, col(f"_field_{pos}")) for pos in positions
        ]
        return nullif(coalesce(*fields), lit("")).alias(name)

    data_df = lookup(
        records_df.filter("line_no > 0 AND line_text != ''"), headers_df, ["_file"]
    )
    width_check = "assert_true(_width <=> size(header), 'unreadable record: ' || line_text) IS NULL"
    column_names = dict.fromkeys(name for layout in layouts for name in layout)
    parsed_df = lines.with_field_columns(data_df, max(map(len, layouts))).filter(
        width_check
    )
    return parsed_df.select(
        "batch_file",
        size("header").alias("header_columns"),
        *map(resolve_column, column_names),
    )


def _build_batch_prefilter(
    batches_df: DataFrame, batch_name: Column
) -> tuple[Column, int]:
    """Return a fixed-size membership predicate for the batch names, and their estimated byte size.

    Spark applies the predicate during file listing. It checks the min/max range of the names and a
    hash bitmap, so false positives are possible but false negatives are not.
    """
    names_df = batches_df.select("batch_file")
    bitmap = bitmap_construct_agg(hash_bucket(_BITMAP_BITS, "batch_file"))
    min_name, max_name, bitmap, size_bytes = names_df.agg(
        F.min("batch_file"), F.max("batch_file"), bitmap, estimate_size_bytes(names_df)
    ).first()

    def might_contain(name: Column) -> Column:
        bit = hash_bucket(_BITMAP_BITS, name).cast("int")
        byte = conv(F.hex(substr(lit(bitmap), shiftright(bit, 3) + 1, lit(1))), 16, 10)
        return name.between(min_name, max_name) & (
            getbit(byte.cast("int"), bit % 8) == 1
        )

    # Bind the name as a lambda argument so it is evaluated once rather than at every reference.
    return exists(array(batch_name), might_contain), size_bytes
