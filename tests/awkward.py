"""Small edge-case datasets for the input tables.

All names, addresses, emails and phone numbers are synthetic test data, and the text is
intentionally corrupted.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import dataset_path

TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "Ann",
        "ann",
        " Ann ",
        "Ёж",
        "e\u0301",
        "é",
        "\uff5e",
        "😀",
    ),
    *('"', '""', 'a "b", c', "a;b", "back\\", '\\"', "two\nlines", "cr\rlf\r\n"),
    *("#x", "100%", "a/b"),
    *(
        "\u00a0Old\u2003Town",
        "\tO'Hare 5",
        "{x}",
        "\x00",
        "я" * 100,
        "x" * 101,
        "😀" * 50,
        "y" * 51,
    ),
]
DATES = [
    *(
        None,
        "",
        "2024-01-31",
        "2024-02-29",
        "2024-02-03",
        "2025-12-01",
        "0001-01-01",
        "9999-12-31",
    ),
    *(
        "1582-10-10",
        "2025-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        " 2024-01-31",
        "2024-01-31\n",
    ),
    *("2024-01-31T00", "٢٠٢٤-٠١-٣١", "12024-01-01"),
]
VALID_TIMESTAMPS = [
    *(
        "2024-03-10 02:30:00",
        "2024-03-10T02:59:59.5Z",
        "2024-11-03 01:30:00.000001-15:59",
    ),
    *(
        "2024-01-01 00:00:00.120000+03:00",
        "1500-03-01 10:00:00-00:30",
        "2024-02-29T23:59:59.000",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2023-02-29 10:00:00",
    ),
    *(
        "2024-01-01 10:00:00 ",
        "2024-01-01 10:00:00\n",
        "2024-01-01 10:00:00.1234567",
        "now",
    ),
    *("2024-01-01 10:00:00+16:00", "2024-01-01 10:00:00+0300", "0000-01-01 10:00:00"),
]
VALID_AMOUNTS = [
    "1",
    "1.00",
    " 1.01 ",
    "+0.005",
    "0.004",
    "-0.005",
    "-0",
    "007.5",
    "9999999999.994",
]
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "1e3",
    ".5",
    "5.",
    "1,5",
    "NaN",
    "\t1",
    "1\n",
    "9999999999.995",
    "٣",
]
STATUSES = [None, "", "NEW", "new ", 'a;"b",\nc', "😀" * 50, "NULL"]
DATETIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
]
EMAILS = [
    None,
    "",
    " ",
    "NONE@campus.example ",
    "É@x.test",
    "é@x.test",
    "\ta0@x.test",
    "m" * 101,
]
PHONES = [None, "", "n/a", "+999 000000000", "٣٣", "1" * 15, "1" * 16]
VALID_LINES = [
    *(
        "1,1,Ann,female,30,7.255",
        '0,3,"Poe, ""Al""",male,,8',
        '"1"," 2 ","",male,"4.5",',
    ),
    *(
        ",,,,,",
        "0,+3, Bo\\ ,Male,1,2",
        "1,03,NA,female ,2,3",
        '1,2,"two\r\nlines",female,5,6',
    ),
    *("0,2,,nobody,1,1", "1,4,Cy,female,1,1", '0,1,"' + 'a""' * 3000 + '",male,1,1'),
]
INVALID_LINES = [
    *(
        "",
        " ",
        "1,1",
        "1,1,A,male,1,1,",
        '1,1,A"b,male,1,1',
        '1,1,"Ab"c,male,1,1',
        '1,"open',
    ),
    *(
        'NA,"N/A",null,male,#N/A N/A,""',
        "2,1.0,Di,male,1e1,.5",
        "1,1,Ed,male,1,99999999.995",
    ),
    *("Survived,Pclass,Name,Sex,Age,Fare", "1,pclass,Flo,female,1,9223372036854775808"),
]


def write_edge_case_dataset(folder, seed=0):
    rng = random.Random(seed)

    def generate_rows(count, *pools):
        rows = [[rng.choice(pool) for pool in pools] for _ in range(count)]
        return rows + rng.sample(rows, count // 5)

    def generate_keyed_rows(count, *pools):
        return [
            [3 * index - 5, *row]
            for index, row in enumerate(generate_rows(count, *pools))
        ]

    ids = [None, *range(-1, 14)]
    amounts = [
        None,
        -7,
        0,
        1,
        2,
        305,
        99_999_999,
        100_000_000,
        100_000_000,
        -100_000_000,
    ]
    ages = [None, 15, 16, 29, 30, 49, 50, 100, 101]
    salaries = [None, 19_999, 20_000, 49_999, 50_000, 69_999, 70_000, 150_000, 900_000]
    experience = [None, -1, 0, 2, 3, 4, 6, 7, 48, 49]
    email_templates = ("a{}@x.test", "a{}@x.test ", "A{}@x.test", "A{}@x.test ")
    emails = EMAILS + [
        template.format(n) for template in email_templates for n in range(25)
    ]
    phones = PHONES + [
        template.format(n) for template in ("+7({})", "7-{}") for n in range(60)
    ]
    timestamps = [None, *DATETIMES]
    dates = [None, date(2024, 9, 1), date(1, 1, 1), date(2025, 2, 3)]
    foreign_keys = [None, *range(-5, 60)]
    prices = [
        Decimal(text) for text in ("-0.01", "0.00", "0.01", "1.00", "9999999999.99")
    ]

    _write_tables(
        folder,
        shop_orders=generate_rows(
            300, [None, *range(60)], [*ids, 99], [*ids, 99], amounts, DATES
        ),
        shop_customers=generate_rows(30, ids, TEXTS, TEXTS, DATES),
        shop_products=generate_rows(25, ids, TEXTS, TEXTS, amounts),
        people=generate_rows(
            400,
            [None, *range(600)],
            TEXTS,
            ages,
            salaries,
            TEXTS,
            TEXTS,
            TEXTS,
            TEXTS,
            experience,
        ),
        order_ledger=generate_keyed_rows(30, DATETIMES, [1, 2], prices, STATUSES),
        order_batches=_generate_batches(rng),
        student_roster=generate_keyed_rows(
            40,
            _filter_by_max_length(100, TEXTS),
            ages,
            timestamps,
            _filter_by_max_length(100, emails),
            _filter_by_max_length(15, phones),
            timestamps,
        ),
        student_signups=generate_keyed_rows(
            60, TEXTS, ages, emails, phones, timestamps
        ),
        students=generate_keyed_rows(20, TEXTS, TEXTS, TEXTS, dates, ages),
        courses=generate_keyed_rows(20, TEXTS, TEXTS, [None, 0, 3, 6]),
        enrollments=generate_keyed_rows(
            400,
            foreign_keys,
            foreign_keys,
            dates,
            [None, "", " ", *"ABCDFbА😀", "A+", "A "],
        ),
        passenger_lines=_generate_manifests(rng),
    )


def write_empty_dataset(folder):
    tables = (
        "shop_orders shop_customers shop_products people order_ledger order_batches student_roster "
        "student_signups students courses enrollments passenger_lines"
    )
    _write_tables(folder, **dict.fromkeys(tables.split(), []))


def _filter_by_max_length(max_length, texts):
    return [text for text in texts if len(text or "") <= max_length]


def _generate_batches(rng):
    """Generate small batches with overlapping ID ranges, so outcomes depend on earlier batches."""
    names = [f"orders_{n:02}.csv" for n in range(30)] + [
        "a b+c%41.csv",
        "x/y=z:1",
        "_пачка.csv",
    ]
    invalid_fields = [(2, None), (4, None), (6, "x" * 51)]
    invalid_fields += [(3, text) for text in INVALID_TIMESTAMPS] + [
        (5, text) for text in INVALID_AMOUNTS
    ]

    def generate_line(name, line_no, order_id):
        pools = (VALID_TIMESTAMPS, [1, 2], VALID_AMOUNTS, STATUSES)
        return [name, line_no, order_id, *map(rng.choice, pools)]

    lines = [
        generate_line(name, 1 + 7 * index, rng.randrange(batch_index, batch_index + 8))
        for batch_index, name in enumerate(names)
        for index in range(rng.randint(1, 6))
    ]
    for index, (column, value) in enumerate(invalid_fields):
        lines.append(
            generate_line(
                f"orders_{index % 4:02}_flawed.csv", index + 1, rng.randrange(40)
            )
        )
        lines[-1][column] = value
    lines.append(["orders_blank.csv", 1, None, None, None, None, None])
    lines += [
        ["orders_again.csv", 99 - line_no, *rest]
        for name, line_no, *rest in lines
        if name == names[5]
    ]
    rng.shuffle(lines)
    return lines


def _generate_manifests(rng):
    files = {"sound 1.csv": VALID_LINES * 2, "sound/2.csv": VALID_LINES[:3]}
    files |= {
        f"unsound_{n}.csv": [VALID_LINES[0], line]
        for n, line in enumerate(INVALID_LINES)
    }
    lines = [
        [name, 3 * index, text]
        for name in files
        for index, text in enumerate(files[name], 1)
    ]
    rng.shuffle(lines)
    return lines


def _write_tables(folder, **tables):
    for name, rows in tables.items():
        schema = pq.read_schema(
            f"{dataset_path('sf0.001')}/{name}.parquet"
        ).remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
