"""Data-quality checks.

Checks count violations rather than raising; use :func:`raise_on_failure` to turn failures into an
error. Violating rows stay in a DataFrame regardless of their number. Checks that run together on a
table execute as a single query, in which the row-level checks share one scan.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnan, isnotnull, lit, when

from sluicebox.errors import DataQualityError
from sluicebox.execution import checkpoint_with_metrics, materialize
from sluicebox.functions.numbers import first_matching_label, sum_or_zero
from sluicebox.functions.text import is_null_or_empty
from sluicebox.operators.combine import union_with_label
from sluicebox.operators.joins import lookup
from sluicebox.operators.screening import ValidationSplit, split_rejected_rows
from sluicebox.sources.catalog import read_table
from sluicebox.spec import ColumnSpec, TableSpec

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
GATE_SCHEMA = "check_name string, violations bigint, status string, stops_job boolean"


@dataclass(frozen=True)
class Check:
    """Base class for a named data-quality rule on a table."""

    name: str

    def needs(self) -> tuple[str, ...]:
        """Return the required columns. The check fails if any is missing."""
        return ()

    def violations(self, df: DataFrame) -> Column | int:
        """Return the violation count as an aggregate over ``df``, or an int if no scan is needed."""
        raise NotImplementedError

    def offenders(self, df: DataFrame) -> DataFrame | None:
        """Return the violating rows or keys, or None if the check can't list them."""
        return None


@dataclass(frozen=True)
class HasRows(Check):
    """Checks that the table has at least one row."""

    def violations(self, df: DataFrame) -> Column:
        return expr("if(count(*) = 0, 1, 0)")


@dataclass(frozen=True)
class HasColumn(Check):
    """Checks that a column with exactly this name exists."""

    column: str

    def violations(self, df: DataFrame) -> int:
        return int(self.column not in df.columns)


@dataclass(frozen=True)
class HasSchema(Check):
    """Checks that column names, order and types match ``spec``, ignoring precision and length."""

    spec: TableSpec

    def violations(self, df: DataFrame) -> int:
        actual_schema = [
            (name, ColumnSpec(name, sql_type).family) for name, sql_type in df.dtypes
        ]
        return int(
            actual_schema
            != [(column.name, column.family) for column in self.spec.columns]
        )


@dataclass(frozen=True)
class RowCheck(Check):
    """Checks that no value of ``column`` matches ``is_bad``. A null predicate result passes."""

    column: str
    is_bad: Callable[[Column], Column]

    def needs(self) -> tuple[str, ...]:
        return (self.column,)

    def violated(self) -> Column:
        return self.is_bad(col(self.column))

    def violations(self, df: DataFrame) -> Column:
        return count_if(self.violated())

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.filter(self.violated())


@dataclass(frozen=True)
class UniqueKey(Check):
    """Checks that ``column`` is unique. Each duplicated value, including null, is one violation."""

    column: str

    def needs(self) -> tuple[str, ...]:
        return (self.column,)

    def violations(self, df: DataFrame) -> Column:
        return self.offenders(df).agg(F.count("*")).scalar()

    def offenders(self, df: DataFrame) -> DataFrame:
        return find_duplicate_keys(df, [self.column])


@dataclass(frozen=True)
class ForeignKey(Check):
    """Checks that every non-null ``column`` value exists in the parent column of the same name.

    Each orphan row is one violation.
    """

    column: str
    parent: DataFrame

    def needs(self) -> tuple[str, ...]:
        return (self.column,)

    def violations(self, df: DataFrame) -> Column:
        return self.offenders(df).agg(sum_or_zero("child_rows")).scalar()

    def offenders(self, df: DataFrame) -> DataFrame:
        return find_orphan_keys(df, self.parent, self.column)


def not_null(column: str) -> RowCheck:
    return RowCheck(f"{column} is present", column, lambda value: value.isNull())


def has_text(column: str) -> RowCheck:
    """Build a check that values are neither null nor empty."""
    return RowCheck(f"{column} is present", column, is_null_or_empty)


def in_range(column: str, min_value: float, max_value: float) -> RowCheck:
    """Build an inclusive range check from ``min_value`` to ``max_value``. Null and NaN fail."""
    name = f"{column} is {min_value} to {max_value}"
    return RowCheck(
        name,
        column,
        lambda value: value.isNull() | ~value.between(min_value, max_value),
    )


def at_least(column: str, min_value: float) -> RowCheck:
    """Build a check that values are at least ``min_value``.

    Null and NaN fail. NaN is tested explicitly because Spark sorts it above every number.
    """
    name = f"{column} is at least {min_value}"
    return RowCheck(
        name, column, lambda value: value.isNull() | isnan(value) | (value < min_value)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``occurrences``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key_value``. ``distinct_rows`` is 1 if its rows are identical."""
    duplicate_keys_df = find_duplicate_keys(df, [key]).select(key)
    duplicates_df = lookup(
        df, duplicate_keys_df, [key], "left_semi", nulls_match=True, derived=True
    )
    row_counts_df = duplicates_df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies")
    )
    return row_counts_df.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("occurrences"), F.count("*").alias("distinct_rows")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null child keys missing from the parent, with their ``child_rows`` counts."""
    child_keys_df = (
        child_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("child_rows"))
    )
    orphans_df = child_keys_df.join(parent_df.select(key).distinct(), key, "left_anti")
    return orphans_df.withColumnRenamed(key, "missing_key")


@dataclass(frozen=True)
class CheckResult:
    """The outcome of one check; ``violations`` is None if it was skipped."""

    name: str
    violations: int | None
    offenders: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def status(self) -> str:
        if self.violations is None:
            return SKIPPED
        return FAILED if self.violations else PASSED


def run_checks(df: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    """Run every check on the full DataFrame without stopping on failure."""
    columns = set(df.columns)
    counts = [
        check.violations(df) if columns >= set(check.needs()) else None
        for check in checks
    ]
    if agg_exprs := [count for count in counts if isinstance(count, Column)]:
        agg_values = iter(df.agg(*agg_exprs).first())
        counts = [
            next(agg_values) if isinstance(count, Column) else count for count in counts
        ]

    def build_result(check: Check, count: int | None) -> CheckResult:
        if count is None:
            return CheckResult(check.name, 1)
        return CheckResult(
            check.name, count, check.offenders(df if count else df.limit(0))
        )

    return list(map(build_result, checks, counts))


def run_suite(
    spark: SparkSession,
    table: str,
    stages: Sequence[Sequence[Check]],
    fail_fast: bool = True,
) -> list[CheckResult]:
    """Check that a table exists, then run each stage of checks. The table is not modified.

    With ``fail_fast``, all stages after a failing stage are skipped. Otherwise nothing is skipped,
    and every check fails if the table is missing.
    """
    checks = [check for stage in stages for check in stage]
    if not spark.catalog.tableExists(table):
        missing_table_results = [
            CheckResult(check.name, None if fail_fast else 1) for check in checks
        ]
        return [CheckResult("table_exists", 1), *missing_table_results]
    df = read_table(spark, table)
    results = [CheckResult("table_exists", 0)]
    for stage in stages if fail_fast else [checks]:
        if get_failures(results):
            results += [CheckResult(check.name, None) for check in stage]
        else:
            results += run_checks(df, stage)
    return results


def split_by_checks(df: DataFrame, checks: Iterable[RowCheck]) -> ValidationSplit:
    """Split rows into accepted and rejected, using the first failed check as the reject reason."""
    return split_rejected_rows(
        df.withColumn("reject_reason", _first_failure_reason(checks))
    )


def validate_input(
    df: DataFrame, checks: Sequence[Check], strict: bool = False
) -> ValidationSplit:
    """Materialize a job's input to Parquet in one read, quarantining rows that fail a row check.

    Records that the reader flagged as ``malformed`` are also quarantined, with their raw text.

    Raises:
        DataQualityError: A check fails that quarantining rows can't resolve, or any check fails
            with ``strict``. The error names the first failure.
    """
    columns = df.columns
    if "malformed" in columns:
        checks = [RowCheck("the record is readable", "malformed", isnotnull), *checks]
    quarantine_checks = [
        c
        for c in checks
        if not strict and isinstance(c, RowCheck) and c.column in columns
    ]
    flagged_df = df.withColumn(
        "reject_reason", _first_failure_reason(quarantine_checks)
    )
    flagged_df = flagged_df.withColumn("_rejected", isnotnull("reject_reason"))
    staged_df = materialize(flagged_df, by="_rejected")

    fatal_checks = [check for check in checks if check not in quarantine_checks]
    # A partitioned write creates files only for non-empty partitions, so any file implies rows.
    if staged_df.inputFiles():
        fatal_checks = [
            check for check in fatal_checks if not isinstance(check, HasRows)
        ]
    raise_on_failure(
        run_checks(staged_df.drop("reject_reason", "_rejected"), fatal_checks),
        first_only=True,
    )
    accepted_df = staged_df.filter("NOT _rejected").drop(
        "_rejected", "reject_reason", "malformed"
    )
    return ValidationSplit(accepted_df, staged_df.filter("_rejected").drop("_rejected"))


def collect_violations(
    violations_by_rule: Mapping[str, DataFrame],
    label_column: str,
    weight: Column | None = None,
) -> tuple[DataFrame, list[CheckResult]]:
    """Union the violating rows of several rules and compute each rule's result in the same pass.

    Each row counts as ``weight`` violations (1 by default).
    """
    weight = lit(1) if weight is None else weight
    agg_exprs = {
        name: sum_or_zero(when(col(label_column) == name, weight))
        for name in violations_by_rule
    }
    violations_df, counts = checkpoint_with_metrics(
        union_with_label(violations_by_rule, label_column), **agg_exprs
    )
    return violations_df, [
        CheckResult(name, counts[name]) for name in violations_by_rule
    ]


def get_failures(results: Iterable[CheckResult]) -> list[CheckResult]:
    return [result for result in results if result.status == FAILED]


def summarize_results(results: Iterable[CheckResult]) -> CheckResult:
    """Return the overall result of a run, counting one violation per failed check."""
    return CheckResult("summary", len(get_failures(results)))


def raise_on_failure(results: Iterable[CheckResult], first_only: bool = False) -> None:
    """If any check failed, raise a ``DataQualityError`` naming all failures, or only the first."""
    failures = get_failures(results)[: 1 if first_only else None]
    if failures:
        details = "; ".join(
            f"{result.name} ({result.violations} violations)" for result in failures
        )
        raise DataQualityError(f"failed: {details}")


def to_gate_rows(results: Sequence[CheckResult]) -> list[tuple]:
    """Return numbered :data:`GATE_SCHEMA` rows, with ``stops_job`` set on the first failure."""
    first_failure = next(iter(get_failures(results)), None)
    return [
        (
            position,
            result.name,
            result.violations,
            result.status,
            result is first_failure,
        )
        for position, result in enumerate(results, 1)
    ]


def log_results(subject: str, results: Iterable[CheckResult]) -> None:
    for result in results:
        level = logging.WARNING if result.status == FAILED else logging.INFO
        detail = f", {result.violations} violations" if result.violations else ""
        log.log(level, "%s: %s: %s%s", subject, result.name, result.status, detail)


def verdict(*violation_columns: str) -> Column:
    """Return a status column: ``passed`` if all violation counts are 0, otherwise ``failed``."""
    return expr(f"if({' + '.join(violation_columns)} = 0, '{PASSED}', '{FAILED}')")


def _first_failure_reason(checks: Iterable[RowCheck]) -> Column:
    return first_matching_label(
        {f"failed: {check.name}": check.violated() for check in checks}
    )
