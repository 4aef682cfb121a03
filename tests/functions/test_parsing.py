from datetime import date, datetime
from decimal import Decimal

from sluicebox.functions import parsing
from tests.awkward import INVALID_AMOUNTS, INVALID_TIMESTAMPS


def test_date_parsing_requires_valid_full_iso_dates(evaluate):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        None,
        "",
        "2025-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "2024-01-31\n",
        "2024-01-31T0",
    ]
    assert evaluate(parsing.parse_date, valid) == list(valid.values())
    assert set(evaluate(parsing.parse_date, invalid)) == {None}
    assert evaluate(parsing.parse_month, ["2024-02-29", "2024-02-30"]) == [
        "2024-02",
        None,
    ]
    assert evaluate(parsing.is_invalid_date, [None, "2024-02-29", "soon"]) == [
        False,
        False,
        True,
    ]


def test_ntz_parsing_ignores_offset_and_utc_parsing_applies_it(evaluate):
    texts = ["2024-01-01 01:00:00.123456+03:00", "2024-01-01T01:00:00.123456-00:30"]
    assert (
        evaluate(parsing.parse_timestamp_ntz, texts)
        == [datetime(2024, 1, 1, 1, 0, 0, 123456)] * 2
    )
    assert evaluate(parsing.parse_timestamp_utc, [*texts, "2024-01-01T01:00:00Z"]) == [
        datetime(2023, 12, 31, 22, 0, 0, 123456),
        datetime(2024, 1, 1, 1, 30, 0, 123456),
        datetime(2024, 1, 1, 1),
    ]


def test_invalid_timestamps_parse_to_null(evaluate):
    assert set(evaluate(parsing.parse_timestamp_ntz, INVALID_TIMESTAMPS)) == {None}
    assert set(
        evaluate(parsing.parse_timestamp_utc, [*INVALID_TIMESTAMPS, "+ab:cd"])
    ) == {None}


def test_parse_number_rounds_half_away_from_zero_and_rejects_invalid_amounts(evaluate):
    def parse_amount(text):
        return parsing.parse_number(text, "decimal(12,2)")

    rounded = evaluate(
        parse_amount,
        [" +0.005 ", "-0.005", "0.00499999999999999999999", "9999999999.994"],
    )
    assert rounded == [
        Decimal(text) for text in ("0.01", "-0.01", "0", "9999999999.99")
    ]
    assert set(evaluate(parse_amount, INVALID_AMOUNTS)) == {None}


def test_parses_integers_and_doubles(evaluate):
    texts = [" -7 ", "9223372036854775808", "1.0", ".5", "5e-1", "1d", "Infinity"]
    assert evaluate(parsing.parse_integer, texts) == [-7, *[None] * 6]
    assert evaluate(parsing.parse_double, texts) == [
        -7,
        2.0**63,
        1,
        0.5,
        0.5,
        None,
        None,
    ]
