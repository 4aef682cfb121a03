import itertools
import re
from datetime import datetime
from decimal import Decimal

import pytest

from sluicebox.sources import delimited, files
from sluicebox.sources.delimited import CsvFormat
from sluicebox.sources.reports import write_lines
from tests.support import (
    to_multiset,
    capture_metrics,
    override_conf,
    read_output_text,
    write_file,
)

# Synthetic edge cases: every short combination of characters that CSV treats specially.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in range(4)
    for chars in itertools.product('a",;\n\r \\#\0\ufeff', repeat=length)
]


@pytest.mark.parametrize(
    "csv_format", [CsvFormat(), CsvFormat(";", keep_empty_text=True)]
)
def test_round_trip_preserves_special_characters(frame, work, csv_format):
    rows = [(text, text) for text in [None, *EDGE_CASE_STRINGS]]
    exported_df = delimited.export_csv(
        frame("a string, b string", rows), work.path("out"), csv_format
    )
    expected = (
        rows
        if csv_format.keep_empty_text
        else [(a or None, b or None) for a, b in rows]
    )
    assert to_multiset(exported_df) == to_multiset(expected)
    parsed_df = delimited.read_csv(
        work.spark, work.path("out"), exported_df.schema, csv_format
    )
    assert to_multiset(parsed_df) == to_multiset(expected)


def test_strict_parser_codegen_fits_jit_method_size_limit(spark, tmp_path, capsys):
    write_file(tmp_path / "numbers.csv", "a,b,c,d,e", "1,2,3,4,5")
    schema = ", ".join(f"{name} long" for name in "abcde")
    df = delimited.read_csv(spark, str(tmp_path / "numbers.csv"), schema)
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000
    assert to_multiset(df) == to_multiset([(1, 2, 3, 4, 5)])


def test_write_csv_uses_standard_formatting_and_quoting(frame, work):
    row = (datetime(2024, 1, 2, 3, 4, 5, 6), Decimal("7.50"), ' a;"b" ', None)
    df = frame("at timestamp_ntz, amount decimal(5,2), note string, none int", [row])
    for _ in range(2):
        assert delimited.write_csv(df, work.path("out"), CsvFormat(";")) == 1
    expected = 'at;amount;note;none\n2024-01-02 03:04:05.000006;7.50;" a;""b"" ";\n'
    assert read_output_text(work.path("out")) == expected


@pytest.mark.parametrize("encoding", ["windows-1251", "UTF-16"])
def test_export_csv_supports_non_utf8_encodings(frame, tmp_path, encoding):
    df = frame("id int, city string", [(1, "Тверь")])
    exported_df = delimited.export_csv(
        df, str(tmp_path / "out"), CsvFormat(encoding=encoding)
    )
    assert to_multiset(exported_df) == to_multiset(df)
    assert "Тверь" in next(tmp_path.glob("out/part-*")).read_bytes().decode(encoding)


def test_read_csv_supports_windows_line_endings(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "\ufeffid,name", "1,Ann", "2,", end="\r\n")
    df = delimited.read_csv(spark, path, "id int, name string")
    assert to_multiset(df) == to_multiset([(1, "Ann"), (2, None)])


@pytest.mark.parametrize(
    "lines, complaint",
    [
        (["name,id", "1,2"], "does not start with the header"),
        (["1,2", "id,name"], "does not start with the header"),
        (["id,name", "one,Ann"], "unreadable record: one,Ann"),
        (["id,name", '1,"Ann'], "unreadable record"),
    ],
)
def test_read_csv_rejects_invalid_header_type_or_quoting(
    spark, tmp_path, lines, complaint
):
    path = write_file(tmp_path / "in.csv", *lines)
    with pytest.raises(Exception, match=complaint):
        delimited.read_csv(spark, path, "id int, name string").count()


def test_read_csv_keeps_record_identical_to_header(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "a,b", "1,2", "a,b")
    df = delimited.read_csv(spark, path, "a string, b string")
    assert to_multiset(df) == to_multiset([("1", "2"), ("a", "b")])


def test_read_csv_supports_legacy_encoding(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        'id;city\n1;"Старая\nРусса"\n'.encode("windows-1251")
    )
    csv_format = CsvFormat(";", "windows-1251")
    df = delimited.read_csv(
        spark, str(tmp_path / "in.csv"), "id int, city string", csv_format
    )
    assert to_multiset(df) == to_multiset([(1, "Старая\nРусса")])


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_read_csv_splits_large_file_across_tasks(spark, tmp_path, note):
    path = write_file(
        tmp_path / "in.csv", "id,note", *[f"{n},{note}" for n in range(4000)]
    )
    with override_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "8000"}
    ), capture_metrics(spark) as metrics:
        actual = to_multiset(delimited.read_csv(spark, path, "id int, note string"))
    assert actual == to_multiset((n, note.strip('"')) for n in range(4000))
    assert metrics.largest_read < 2000


def test_extract_csv_preserves_raw_records(spark, tmp_path):
    lines = [
        "email,id,name",
        "j@x.test,1,Doe, Jane",
        "2",
        ',3,"open',
        '"",4,"two\nlines"',
    ]
    source_path = write_file(tmp_path / "in.csv", *lines)
    target_path = str(tmp_path / "copy")
    assert (
        delimited.extract_csv(spark, source_path, target_path, "id int, name string")
        == 4
    )
    parts = [part.read_text() for part in tmp_path.glob("copy/part-*")]
    assert all(part.startswith(f"{lines[0]}\n") for part in parts)
    assert set("".join(parts).splitlines()) == set("\n".join(lines).splitlines())


def test_write_csv_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    for i in range(5000):
        (tmp_path / ("thesis.txt" if i == 3333 else f"part-{i:05}")).touch()
    with pytest.raises(FileExistsError, match="thesis.txt"):
        delimited.write_csv(spark.range(1), str(tmp_path))


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "notes.txt", "keep")
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            delimited.write_csv(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep\n"


def test_read_csv_raises_on_missing_file(spark, work):
    with pytest.raises(FileNotFoundError):
        delimited.read_csv(spark, work.path("absent.csv"), "id int")


def test_schema_from_header_allows_reordered_and_extra_columns(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "extra,id", "007,1")
    schema = delimited.schema_from_header(spark, path, "id int, age int")
    assert to_multiset(delimited.read_csv(spark, path, schema)) == to_multiset(
        [("007", 1)]
    )


def test_rerun_overwrites_only_its_own_archive(spark, work):
    for row_count, run_time in [
        (1, "2026-01-01T02:30:00+03:00"),
        (2, "2026-01-02"),
        (3, "2026-01-02"),
    ]:
        delimited.archive_csv(
            spark.range(row_count), work.root, "ids", datetime.fromisoformat(run_time)
        )
    row_counts = {
        name: delimited.read_csv(spark, work.path(name), "id long").count()
        for name in files.list_names(spark, work.root)
    }
    assert row_counts == {"ids_20251231_233000": 1, "ids_20260102_000000": 3}


def test_write_lines_preserves_order_across_part_files(spark, tmp_path):
    lines_df = spark.range(500).selectExpr(
        "499 - id AS line_no", "string(499 - id) AS line"
    )
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_lines(lines_df, str(tmp_path / "report"), ["line_no"])
    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert read_output_text(tmp_path / "report").split() == [str(i) for i in range(500)]


@pytest.mark.parametrize(
    "write",
    [
        delimited.write_csv,
        lambda df, path: delimited.write_records(df, df.columns, path),
    ],
    ids=["rows", "records"],
)
def test_single_partition_output_is_read_with_bounded_rows_per_task(spark, work, write):
    df = spark.range(0, 1_100_000, 1, 1).selectExpr("string(id) AS line_text")
    assert write(df, work.path("out")) == 1_100_000
    with override_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), capture_metrics(spark) as metrics:
        exported_df = delimited.read_export(spark, work.path("out"), "line_text long")
        totals = exported_df.selectExpr("count(*)", "sum(line_text)").first()
    assert totals == (1_100_000, sum(range(1_100_000)))
    assert metrics.largest_read == 500_000
