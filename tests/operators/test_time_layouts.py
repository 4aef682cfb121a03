from datetime import UTC, datetime

import dateutil.parser

from sluicebox.operators.time_layouts import infer_and_parse_timestamps
from sluicebox.plans.orders.queries import (
    parse_timestamp_guessed_format,
    partner_times_parsed,
)
from tests.support import to_multiset, dataset_path, run_duckdb

# For each format: one file's input strings in line order, mapped to their expected timestamps.
CASES_BY_FORMAT = {
    "yyyy-MM-dd HH:mm:ss.SXXX": {
        "2024-01-02 03:04:05.5+03:00": datetime(2024, 1, 2, 0, 4, 5, 500000),
        "2024-01-02 03:04:05.123456789Z": datetime(2024, 1, 2, 3, 4, 5, 123456),
        "2024-01-02 03:04:05": None,
    },
    "yyyy-MM-dd'T'HH:mm:ss": {
        None: None,
        "########": None,
        "0000-00-00T00:00:00": None,
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    },
    "MM/dd/yyyy": {"01/02/2024": datetime(2024, 1, 2), "13/02/2024": None},
    "dd/MM/yyyy": {
        "13/02/2024": datetime(2024, 2, 13),
        "01/02/2024": datetime(2024, 2, 1),
    },
    "dd.MM.yyyy HH:mm": {
        "31.12.2024 23:59": datetime(2024, 12, 31, 23, 59),
        "31.12.2024": None,
    },
    "MM/dd/yyyy HH:mm": {
        "1/2/2024 10:00": datetime(2024, 1, 2, 10),
        "1/2/2024 24:00": None,
    },
    "MM-dd-yyyy": {"02-01-2024": datetime(2024, 2, 1), "02-30-2024": None},
    "dd MMM yyyy": {
        "2 Jan 2024": datetime(2024, 1, 2),
        "30 SEPTEMBER 2024": datetime(2024, 9, 30),
    },
    "MM/dd/yyyy hh:mm a": {
        "01/02/2024 03:04 PM": datetime(2024, 1, 2, 15, 4),
        "01/02/2024 12:04 AM": datetime(2024, 1, 2, 0, 4),
        "01/02/2024 12:04 pm": datetime(2024, 1, 2, 12, 4),
        "01/02/2024 13:04 PM": None,
    },
    "yyyy-MM-dd HH:mm:ssXX": {"2024-01-02 10:00:00+0330": datetime(2024, 1, 2, 6, 30)},
    "yyyy-MM-dd HH:mm:ssX": {"2024-01-02 10:00:00-03": datetime(2024, 1, 2, 13)},
    None: {"soon": None, "": None},
}


def test_infers_format_per_file_from_first_timestamp(frame):
    expected = [
        (file, line, text, fmt, parsed)
        for file, (fmt, cases) in enumerate(CASES_BY_FORMAT.items())
        for line, (text, parsed) in enumerate(cases.items())
    ]
    df = frame(
        "file int, line int, text string", [row[:3] for row in reversed(expected)]
    )
    assert to_multiset(
        infer_and_parse_timestamps(df, "text", "file", "line", "parsed")
    ) == to_multiset(expected)


def test_sample_batch_timestamps_match_fromisoformat(spark):
    rows = parse_timestamp_guessed_format(spark, dataset_path("sf0.001")).collect()
    assert (
        len(rows) == run_duckdb("FROM order_batches", dataset_path("sf0.001")).num_rows
    )
    parsed = [row for row in rows if row.parsed_ts]
    assert len(parsed) > 0.8 * len(rows)
    for row in parsed:
        expected = datetime.fromisoformat(row.order_ts)
        assert row.parsed_ts.replace(tzinfo=UTC) == expected.replace(
            tzinfo=expected.tzinfo or UTC
        )


def test_partner_export_timestamps_match_dateutil(spark):
    df = partner_times_parsed(spark, dataset_path("sf0.01"))
    parsed = df.filter("year(parsed_ts) BETWEEN 1000 AND 9998").collect()
    assert len(parsed) > 0.7 * df.count()
    for row in parsed:
        expected = dateutil.parser.parse(
            row.order_ts, dayfirst=row.layout.startswith("dd")
        )
        assert row.parsed_ts.replace(tzinfo=UTC) == expected.replace(
            tzinfo=expected.tzinfo or UTC
        )
