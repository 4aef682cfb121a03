"""Skew-aware joins that keep partitions balanced in the presence of hot keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a
shuffle. It can't when one side is aggregated on the join key, and it never splits the right side of
an outer join. These joins compare input sizes with the session's broadcast limit and choose one of
three strategies, all of which give the same result:

* The lookup side fits: broadcast it.
* Only the fact keys fit, as when joining a batch to a large table: broadcast the keys and prefilter
  the lookup side with a semi join before the shuffle.
* Neither fits: shuffle both sides and salt the hot keys.

Chained joins share one :class:`JoinKeyHistogram` of their base table, so no join has to be executed
just to collect statistics.
"""

import functools
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from sluicebox.execution import checkpoint_with_metrics, get_shuffle_partitions
from sluicebox.functions.draws import hash_bucket
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.functions.text import quote_identifier

# Salted keys are hash partitioned, so many salts per partition give a more even distribution.
_SALTS_PER_PARTITION = 8
_MIN_SALTS = 1 << 10
_MIN_BUCKETS = 1 << 13

# Spark's broadcast threshold targets compressed file sizes; rows are several times larger in memory.
_ESTIMATED_COMPRESSION_RATIO = 4

# The fact side may come from another join, so its variable-length fields use a fixed size estimate.
_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType
_ESTIMATED_FIELD_BYTES = 24


class JoinKeyHistogram:
    """Distribution of fact rows across hash buckets for each join key (a list of columns).

    All keys are counted lazily in a single pass. The histogram's size scales with the partition
    count rather than the data volume. Callers that have already aggregated the facts can skip the
    scan by passing ``tallies``: one DataFrame per key, containing its values and their ``count``.
    """

    def __init__(
        self, facts: DataFrame, *keys: Sequence[str], tallies: Sequence[DataFrame] = ()
    ):
        self.facts = facts
        self._keys = [list(key) for key in keys]
        self._tallies = tallies
        self._buckets = max(
            _salt_count(get_shuffle_partitions(facts.sparkSession)), _MIN_BUCKETS
        )

    def bucket(self, key: Sequence[str]) -> Column:
        # Equal numbers of different types hash differently, so cast both sides to the fact key types.
        typed_keys = [
            col(name).try_cast(sql_type)
            for name, sql_type in self.facts.select(*key).dtypes
        ]
        return hash_bucket(self._buckets, *typed_keys).alias("_bucket")

    def rows(self) -> int:
        return self._counted[1]["rows"] // len(self._keys)

    def size(self, key: Sequence[str]) -> int:
        return self._counted[1][f"size_{self._keys.index(list(key))}"]

    def hot_buckets(self, key: Sequence[str], num_partitions: int) -> DataFrame:
        histogram_df = self._counted[0]
        buckets_df = histogram_df.where(
            col("key") == self._keys.index(list(key))
        ).select("_bucket", "count")
        # With too few buckets per partition, every bucket would be flagged as skewed.
        num_partitions = min(num_partitions, self._buckets // _SALTS_PER_PARTITION)
        return _find_skewed_groups(buckets_df, self.rows(), "_salts", num_partitions)

    @functools.cached_property
    def _counted(self) -> tuple[DataFrame, dict[str, int]]:
        entries = [
            struct(
                lit(index).alias("key"),
                self.bucket(key),
                _estimate_row_size(self.facts.select(*key)),
            )
            for index, key in enumerate(self._keys)
        ]
        if self._tallies:
            per_key_dfs = [
                counts_df.select(entry.alias("entry"), "count").select(
                    "entry.*", "count"
                )
                for counts_df, entry in zip(self._tallies, entries, strict=True)
            ]
            bucketed_df = functools.reduce(lambda a, b: a.union(b), per_key_dfs)
            count = F.sum("count")
            size = expr("sum(size * count)")
        else:
            bucketed_df = self.facts.select(inline(array(*entries)))
            count, size = F.count("*"), F.sum("size")
        histogram_df = bucketed_df.groupBy("key", "_bucket").agg(
            count.alias("count"), size.alias("size")
        )
        size_metrics = {
            f"size_{index}": sum_or_zero(when(col("key") == index, col("size")))
            for index in range(len(self._keys))
        }
        return checkpoint_with_metrics(
            histogram_df, rows=sum_or_zero("count"), **size_metrics
        )


def lookup(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    derived: bool = False,
    size: int | None = None,
    counts: JoinKeyHistogram | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to ``side``, a lookup table with few rows per key.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Use null-safe equality for the join keys.
        derived: Checkpoint ``side`` while measuring it. Use when it is expensive to recompute.
        size: Precomputed :func:`estimate_size_bytes` of ``side``, or an upper bound on it.
        counts: Histogram of the base table behind ``facts``. Must include ``keys`` as a join key.
    """
    if derived:
        side, metrics = checkpoint_with_metrics(side, size=estimate_size_bytes(side))
        size = metrics["size"]
    elif size is None:
        size = (
            _estimate_large_table_size(side)
            or side.agg(estimate_size_bytes(side)).first()[0]
        )
    if size <= _get_join_memory_limit(side.sparkSession):
        return equi_join(facts, broadcast(side), keys, how, nulls_match)
    counts = counts or JoinKeyHistogram(facts, keys)
    return _salted_join(facts, side, size, keys, counts, how, nulls_match)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    counts: JoinKeyHistogram | None = None,
    duplicates_df: DataFrame | None = None,
) -> DataFrame:
    """Left join a dimension to the facts with pandas-style merge semantics.

    Unmatched fact rows are kept, null keys match, duplicate dimension keys fan out their fact rows,
    and overlapping non-key columns get the suffixes ``_x`` and ``_y``. Either side may be skewed,
    and the partition count grows with the input to keep task sizes bounded. See :func:`lookup` for
    ``counts``. ``duplicates_df`` optionally supplies the duplicate dimension keys and their counts,
    if the caller has already computed them.
    """
    if shared_columns := (set(facts.columns) & set(dimension.columns)) - {key}:
        facts = facts.withColumnsRenamed({name: f"{name}_x" for name in shared_columns})
        dimension = dimension.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_columns}
        )
    if size := _estimate_large_table_size(dimension):
        row_count = dimension.count()
    else:
        row_count, size = dimension.agg(
            F.count("*"), estimate_size_bytes(dimension)
        ).first()
    if size <= _get_join_memory_limit(dimension.sparkSession):
        return equi_join(facts, broadcast(dimension), [key], "left", nulls_match=True)

    counts = counts or JoinKeyHistogram(facts, [key])
    tasks = _estimate_join_partitions(facts, size, [key], counts)
    num_partitions = tasks or get_shuffle_partitions(facts.sparkSession)
    # Salt skewed dimension keys and replicate the matching fact rows across every salt value.
    key_counts_df = (
        dimension.groupBy(key).count()
        if duplicates_df is None
        else duplicates_df.toDF(key, "count")
    )
    skewed_keys_df = _find_skewed_groups(
        key_counts_df, row_count, "_pieces", num_partitions
    )
    skewed_keys_df, metrics = checkpoint_with_metrics(skewed_keys_df, keys=F.count("*"))
    if not metrics["keys"]:
        return _salted_join(
            facts, dimension, size, [key], counts, "left", True, tasks=tasks
        )
    salt_columns = {
        "_piece": _deterministic_salt("_pieces", dimension, [key]),
        "_found": lit(True),
    }
    dimension = equi_join(
        dimension, broadcast(skewed_keys_df), [key], "left", nulls_match=True
    )
    dimension = dimension.withColumns(salt_columns).drop("_pieces")
    facts = equi_join(facts, broadcast(skewed_keys_df), [key], "left", nulls_match=True)
    facts = facts.withColumn("_piece", _explode_salts("_pieces"))
    joined_df = _salted_join(
        facts, dimension, size, [key], counts, "left", True, ["_piece"], tasks
    )
    # A skewed key always has a match, so an unmatched replica only means its salt value was unused.
    return joined_df.where("_found OR _pieces IS NULL").drop(
        "_pieces", "_piece", "_found"
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns in their original positions."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    conditions = [
        f"{quote_identifier(key)} {operator} {quote_identifier(alias)}"
        for key, alias in aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size in bytes, which file sizes don't reflect."""
    return sum_or_zero(_estimate_row_size(df))


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size``, from :func:`estimate_size_bytes`, is within the broadcast limit."""
    return size <= _get_join_memory_limit(spark)


def partition_count_for_size(spark: SparkSession, size: int) -> int | None:
    """Return a partition count that meets the advisory partition size, or None if ``size`` is small.

    AQE coalesces partitions by compressed size and never adds partitions to an unskewed shuffle,
    so without an explicit count, partition size grows with the table.
    """
    advisory_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    num_partitions = math.ceil(size / advisory_bytes)
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return None
    return max(num_partitions, get_shuffle_partitions(spark))


def _estimate_row_size(df: DataFrame) -> Column:
    terms = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES):
            terms.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return expr(" + ".join(terms)).alias("size")


def _estimate_large_table_size(side: DataFrame) -> int | None:
    """Estimate an unfiltered table's in-memory size if its file size alone rules out a broadcast."""
    node = plan = side._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return None
    file_size = int(plan.stats().sizeInBytes())
    return (
        file_size * _ESTIMATED_COMPRESSION_RATIO
        if file_size > _get_join_memory_limit(side.sparkSession)
        else None
    )


def _estimate_join_partitions(
    facts: DataFrame, side_size: int, keys: Sequence[str], counts: JoinKeyHistogram
) -> int | None:
    """Return :func:`partition_count_for_size` for both sides combined, or None for a small join."""
    spark = facts.sparkSession
    if can_broadcast(spark, counts.size(keys)):
        return None
    num_varlen_fields = sum(
        isinstance(field.dataType, _VARIABLE_LENGTH_TYPES) for field in facts.schema
    )
    size = (
        counts.rows()
        * (8 * (len(facts.columns) + 1) + _ESTIMATED_FIELD_BYTES * num_varlen_fields)
        + side_size
    )
    return partition_count_for_size(spark, size)


def _salted_join(
    facts: DataFrame,
    side: DataFrame,
    size: int,
    keys: Sequence[str],
    counts: JoinKeyHistogram,
    how: str,
    nulls_match: bool,
    extra_keys: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle join on the keys plus a salt, which is 0 for keys outside hot buckets.

    Only ``side`` rows in hot buckets are replicated. Null-safe joins repartition to ``tasks`` if set.
    """
    spark = facts.sparkSession
    bucket = counts.bucket(keys)
    num_partitions = tasks or get_shuffle_partitions(spark)
    if counts.size(keys) <= _get_join_memory_limit(spark):
        fact_keys_df = broadcast(counts.facts.select(*keys))
        side = equi_join(side, fact_keys_df, keys, "left_semi", nulls_match)
    hot_buckets_df = broadcast(counts.hot_buckets(keys, num_partitions))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = equi_join(
            df.select("*", bucket), hot_buckets_df, ["_bucket"], "left"
        )
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    facts = add_salt(facts, _deterministic_salt("_salts", facts, keys))
    side = add_salt(side, _explode_salts("_salts"))
    if size / num_partitions <= _get_join_memory_limit(spark):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting the facts.
        side = side.hint("shuffle_hash")
    join_keys = [*keys, *extra_keys, "_salt"]
    if tasks and nulls_match:
        return _repartition_and_join(facts, side, join_keys, how, tasks).drop("_salt")
    return equi_join(facts, side, join_keys, how, nulls_match).drop("_salt")


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Run the equivalent of a null-safe :func:`equi_join` with ``tasks`` partitions.

    Nulls compare equal inside structs, so one expression serves as both partitioning key and join
    key. Joining on ``<=>`` would trigger a second shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    # Key types must match exactly, including nullability, or the join adds an implicit cast.
    key_type = left.select(*keys).union(right.select(*keys)).schema.toNullable()
    left_key = struct(*keys).cast(key_type)
    right_key = struct(*aliases.values()).cast(key_type)
    right = right.withColumnsRenamed(aliases).repartition(tasks, right_key)
    return (
        left.repartition(tasks, left_key)
        .join(right, left_key == right_key, how)
        .drop(*aliases.values())
    )


def _find_skewed_groups(
    counts: DataFrame, total_rows: int, output_col: str, num_partitions: int
) -> DataFrame:
    """Return groups larger than half an average partition, with the number of salts each needs.

    There are at most two such groups per partition, so the result is safe to broadcast.
    """
    count = col("count")
    num_salts = least(
        ceil(count * (_salt_count(num_partitions) / max(total_rows, 1))), count
    ).cast("int")
    skewed_df = counts.where(count > total_rows / (2 * num_partitions))
    return skewed_df.withColumn(output_col, num_salts).drop("count")


def _deterministic_salt(
    num_salts_col: str, df: DataFrame, keys: Sequence[str]
) -> Column:
    """Return a per-row salt that is stable across task retries; a random salt could lose rows.

    Hashes up to two numeric non-key columns, plus the input partition ID to spread duplicate rows.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    hash_columns = [
        quote_identifier(name) for name in numeric_columns if name not in keys
    ][:2]
    return hash_bucket(
        coalesce(num_salts_col, lit(1)), spark_partition_id(), *hash_columns
    ).cast("int")


def _explode_salts(num_salts_col: str) -> Column:
    return expr(f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))")


def _salt_count(num_partitions: int) -> int:
    return max(_SALTS_PER_PARTITION * num_partitions, _MIN_SALTS)


def _get_join_memory_limit(spark: SparkSession) -> int:
    """Return the per-task join memory limit in bytes; negative if broadcasting is disabled."""
    return (
        _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
        * _ESTIMATED_COMPRESSION_RATIO
    )


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    setting = spark.conf.get(conf_key)
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
