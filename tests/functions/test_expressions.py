from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sluicebox.functions import numbers, text, times
from sluicebox.functions.draws import DeterministicRandom
from tests.support import to_multiset, override_conf


def test_first_word_splits_on_any_whitespace(evaluate):
    addresses = ["  Old Town", "St.\u00a0Ives", "\tA,\nb", " \u2003", "", None]
    assert evaluate(text.first_word, addresses) == [
        "Old",
        "St.",
        "A,",
        None,
        None,
        None,
    ]


def test_ascii_lower_preserves_non_ascii_characters(evaluate):
    assert evaluate(text.ascii_lower, ["AbC", "ÉЖZ", None]) == ["abc", "ÉЖz", None]


def test_fill_template_preserves_braces_and_percent_and_renders_null_as_empty(frame):
    result_df = frame("a int, b string", [(5, None)]).select(
        text.fill_template("{{{a}%}} [{b}]")
    )
    assert result_df.first()[0] == "{5%} []"


def test_clamp_preserves_null(evaluate):
    assert evaluate(lambda v: numbers.clamp(v, 1, 3), [0, 2, 9, None], "int") == [
        1,
        2,
        3,
        None,
    ]


@examples(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**12), 10**12).map(lambda n: n / 1000), max_size=50))
def test_format_fixed_matches_python_formatting(evaluate, values):
    values += [304.125, 2.675, 0.005, -0.001]
    assert evaluate(numbers.format_fixed, values, "double") == [
        f"{v:.2f}" for v in values
    ]


@pytest.mark.parametrize(
    "values", [[21] * 200 + [22], [1] + [0] * 7, [-1] + [0] * 7, [2**31 - 1] * 3]
)
def test_rounded_mean_avoids_double_rounding(frame, values):
    expected = (Decimal(sum(values)) / len(values)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    assert (
        frame("n int", zip([*values, None])).agg(numbers.rounded_mean("n")).first()[0]
        == expected
    )


def test_timestamp_ntz_is_unaffected_by_dst_gap(spark, evaluate):
    gap_timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 120000),
    ]
    moscow_time = datetime(2024, 3, 10, 5, 30, tzinfo=timezone(timedelta(hours=3)))
    with override_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate(times.start_of_hour, gap_timestamps, "timestamp_ntz")
        formatted = evaluate(times.format_utc, gap_timestamps, "timestamp_ntz")
        literal = (
            spark.range(1).select(times.timestamp_ntz_literal(moscow_time)).first()[0]
        )
    assert hours == [datetime(2024, 3, 10, 2)] * 2
    assert formatted == [
        "2024-03-10T02:30:00+00:00",
        "2024-03-10T02:30:00.120000+00:00",
    ]
    assert literal == gap_timestamps[0]


def test_random_values_are_uniform_independent_and_partition_invariant(spark):
    def generate_df(seed, num_partitions):
        rng = DeterministicRandom(col("id"), seed)
        columns = rng.integer("a", 1, 3), rng.choice("b", "xy")
        return spark.range(0, 6000, 1, num_partitions).select("id", *columns)

    assert (
        to_multiset(generate_df(1, 1))
        == to_multiset(generate_df(1, 7))
        != to_multiset(generate_df(2, 1))
    )
    pair_counts = to_multiset(generate_df(1, 4).drop("id"))
    assert set(pair_counts) == {
        (number, letter) for number in (1, 2, 3) for letter in "xy"
    }
    assert all(900 < count < 1100 for count in pair_counts.values())
