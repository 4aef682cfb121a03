import math

import pytest

from sluicebox.errors import DataQualityError
from sluicebox.operators import checks
from sluicebox.operators.checks import (
    ForeignKey,
    HasColumn,
    HasRows,
    HasSchema,
    RowCheck,
    UniqueKey,
)
from sluicebox.spec import TableSpec
from tests.support import to_multiset


@pytest.fixture
def rows(frame):
    values = [
        (1, " ", 5.0),
        (1, "", None),
        (None, None, math.nan),
        (None, "d", 0.0),
        (9, "e", 1.0),
    ]
    return frame("id long, name string, amount double", values)


def test_each_check_type_counts_violations(frame, rows):
    expected = {
        HasRows("rows"): 0,
        HasColumn("exact case", "Name"): 1,
        HasSchema(
            "any length", TableSpec.of("id bigint", "name varchar(9)", "amount double")
        ): 0,
        HasSchema(
            "order matters", TableSpec.of("name string", "id bigint", "amount double")
        ): 1,
        HasSchema(
            "types matter", TableSpec.of("id int", "name string", "amount double")
        ): 1,
        checks.not_null("id"): 2,
        checks.has_text("name"): 2,
        checks.in_range("amount", 0, 1): 3,
        checks.at_least("amount", 1): 3,
        RowCheck("null passes", "amount", lambda amount: amount < 1): 1,
        UniqueKey("null is a value", "id"): 2,
        ForeignKey("null passes too", "id", frame("id long", [(9,), (9,), (None,)])): 2,
        checks.not_null("absent"): 1,
    }
    results = checks.run_checks(rows, list(expected))
    assert {r.name: r.violations for r in results} == {
        c.name: n for c, n in expected.items()
    }


def test_failed_checks_report_violating_rows(rows):
    failed, passed = checks.run_checks(rows, [UniqueKey("key", "id"), HasRows("rows")])
    assert to_multiset(failed.offenders) == to_multiset([(1, 2), (None, 2)])
    assert (passed.status, passed.offenders) == ("passed", None)


def test_raise_on_failure_reports_all_failures_or_first_only(rows):
    rules = [HasRows("rows"), checks.not_null("id"), checks.has_text("name")]
    results = checks.run_checks(rows, rules)
    with pytest.raises(DataQualityError, match="id is present.*name is present"):
        checks.raise_on_failure(results)
    with pytest.raises(
        DataQualityError, match=r"failed: id is present \(2 violations\)$"
    ):
        checks.raise_on_failure(results, first_only=True)
    checks.raise_on_failure(results[:1])


def test_validate_input_rejects_rows_with_first_failure_reason(rows):
    result = checks.validate_input(
        rows, [HasRows("rows"), checks.not_null("id"), checks.has_text("name")]
    )
    assert to_multiset(result.accepted) == to_multiset([(1, " ", 5.0), (9, "e", 1.0)])
    reasons = to_multiset(result.rejected.select("reject_reason"))
    assert reasons == {("failed: id is present",): 2, ("failed: name is present",): 1}


def test_validate_input_raises_on_missing_column_or_strict_violation(rows):
    with pytest.raises(DataQualityError, match="absent is present"):
        checks.validate_input(rows, [checks.not_null("absent")])
    with pytest.raises(DataQualityError, match="id is present"):
        checks.validate_input(rows, [checks.not_null("id")], strict=True)


def test_validate_input_preserves_existing_reason_column(frame):
    df = frame("id int, reason string", [(1, "kept"), (None, "also kept")])
    result = checks.validate_input(df, [checks.not_null("id")])
    assert to_multiset(result.accepted) == to_multiset([(1, "kept")])
    assert to_multiset(result.rejected) == to_multiset(
        [(None, "also kept", "failed: id is present")]
    )
