"""Tests for CSV record assembly. The input lines are synthetic; most are deliberately malformed."""

import random
import re

import pytest

from sluicebox.sources import lines
from tests.support import to_multiset, capture_metrics, override_conf, write_file

QUOTED = '"(?:[^"]|"")*+'
FIELD = f'(?:{QUOTED}"|[^,"]*)'

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def parse_sequentially(raw_lines):
    """Yield each record's starting line number and text, as a line-by-line reference parser."""

    def has_unclosed_quote(text):
        return re.fullmatch(f"(?:{FIELD},)*{QUOTED}", text)

    start = 0
    while start < len(raw_lines):
        end = start + 1
        while end < len(raw_lines) and has_unclosed_quote(
            "\n".join(raw_lines[start:end])
        ):
            end += 1
        if not re.fullmatch(f"{FIELD}(?:,{FIELD})*", "\n".join(raw_lines[start:end])):
            end = start + 1
        yield start, "\n".join(raw_lines[start:end])
        start = end


def read_assembled_records(spark, folder, split_bytes):
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return to_multiset(
            lines.assemble_records(lines.scan_lines(spark, str(folder))).drop("_file")
        )


def test_record_assembly_is_independent_of_split_boundaries(
    spark, tmp_path, either_join
):
    rng = random.Random(0)
    lines_by_file = {
        "noise": ["".join(rng.choices('a,""', k=rng.randrange(5))) for _ in range(200)],
        # Each quote could open or close a field; only parsing from the file start determines which.
        "even": ["h", *['"'] * 100],
        "odd": ["h", '"a', *['"'] * 100],
        "long": ["h", '1,"a', *["plain"] * 40, 'z",2'],
    }
    for name, raw_lines in lines_by_file.items():
        write_file(tmp_path / name, *raw_lines)
    expected = [
        (name, *record)
        for name, raw_lines in lines_by_file.items()
        for record in parse_sequentially(raw_lines)
    ]
    assert read_assembled_records(spark, tmp_path, 75) == to_multiset(expected)


def test_stray_quotes_do_not_merge_lines_beyond_record_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "MAX_RECORD_LINES", 3)
    write_file(tmp_path / "f", "h", '"a', "b", "c", 'd"', '"e', "f", 'g"')
    records = {text for *_, text in read_assembled_records(spark, tmp_path, 1000)}
    assert records == {"h", '"a', "b", "c", 'd"', '"e\nf\ng"'}


@pytest.mark.parametrize("count", [1000, 4000])
def test_shuffle_read_per_task_stays_bounded_as_file_grows(spark, tmp_path, count):
    records = [f'{i},"' + "a\n" * 19 + 'z"' for i in range(count)]
    write_file(tmp_path / "f", "id,note", *records)
    with override_conf(spark, SMALL_PARTITIONS_CONF), capture_metrics(spark) as metrics:
        actual = read_assembled_records(spark, tmp_path, 30_000)
    expected = [("f", 20 * i + 1, text) for i, text in enumerate(records)]
    assert actual == to_multiset([("f", 0, "id,note"), *expected])
    assert metrics.largest_fetch < 5000
    assert metrics.shuffled < 1.3 * 20 * count


def test_partitioning_preserves_long_duplicate_and_empty_records(spark, tmp_path):
    raw_lines = [
        "h",
        "",
        *['1,"a', "", '"'] * 200,
        '2,"',
        *[""] * 2000,
        '"',
        ",",
        '3,"open',
        "4,z",
    ]
    for name in ("one", "two"):
        write_file(tmp_path / name, *raw_lines)
    write_file(tmp_path / "empty")
    expected = [
        (name, *record)
        for record in parse_sequentially(raw_lines)
        for name in ("one", "two")
    ]
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        assert read_assembled_records(spark, tmp_path, 1000) == to_multiset(expected)
