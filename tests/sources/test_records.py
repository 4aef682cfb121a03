"""Tests for CSV field parsing and type inference. The malformed lines are synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import transform
from sluicebox.operators.inference import with_inferred_types
from sluicebox.sources.lines import split_fields, unquote_field
from tests.support import to_multiset


def parse_fields(line):
    return transform(split_fields(line), unquote_field)


@examples(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('aя", \\\n', min_size=1), min_size=1), min_size=1, max_size=30
    )
)
def test_parses_stdlib_csv_writer_output(evaluate, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(parse_fields, buffer.getvalue().split("\r\n")[:-1]) == rows


def test_only_unquoted_empty_fields_are_null(evaluate):
    assert evaluate(parse_fields, [',"",']) == [[None, "", None]]


def test_malformed_quoting_returns_null(evaluate):
    assert evaluate(parse_fields, ['a"b', '"a"b', '"a', ' "a"', '"a""']) == [None] * 5


def test_long_fields_do_not_cause_stack_overflow(evaluate):
    assert evaluate(parse_fields, ['"' + 'a""' * 100_000 + '",b']) == [
        ['a"' * 100_000, "b"]
    ]


def test_types_are_inferred_from_every_value(frame):
    raw_df = frame(
        "whole string, huge string, `re.al` string, word string, none string",
        [
            (" -1 ", "1", "1", "1", None),
            ("+2", "9223372036854775808", "2e0", "2 kg", None),
        ],
    )
    typed_df = with_inferred_types(raw_df)
    assert typed_df.columns == raw_df.columns
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert to_multiset(typed_df) == to_multiset(
        [(-1, 1, 1, "1", None), (2, 2.0**63, 2, "2 kg", None)]
    )
