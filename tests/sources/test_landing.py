import pytest

from sluicebox.errors import SchemaMismatchError
from sluicebox.sources import landing, lines
from tests.support import to_multiset, capture_metrics, override_conf, write_file

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_numbered_records(spark, folder, columns, **options):
    return landing.read_batches(spark, str(folder), columns, **options).drop(
        "malformed"
    )


def test_landing_preserves_batch_names_nulls_and_empty_strings(spark, frame, work):
    names = ["plain.csv", "a b+c%41", "x/y=z:1", "_пачка", "batch=1", ""]
    rows = [(name, 1, None, "") for name in names]
    batches_df = frame("batch_file string, line_no long, a string, b string", rows)
    landing.land_batches(batches_df, work.path("in"))
    listing_df = landing.list_batches(spark, work.path("in"))
    assert to_multiset(listing_df.select("batch_file", "committed")) == to_multiset(
        (name, True) for name in names
    )
    assert to_multiset(
        read_numbered_records(spark, work.path("in"), ["a", "b"], only=listing_df)
    ) == to_multiset(rows)


def test_large_batch_is_split_into_ordered_part_files(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "'big' AS batch_file", "id * 7 % 3000 + 1 AS line_no"
    )
    df = df.selectExpr("*", "string(line_no) AS a", "'x' AS b")
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        landing.land_batches(df, str(tmp_path))
    assert len(list(tmp_path.glob("batch=big/part-*"))) == 8
    assert to_multiset(
        read_numbered_records(spark, tmp_path, ["a", "b"])
    ) == to_multiset(df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_file(tmp_path / "big 1.csv", "a", *map(str, range(1, 2001)))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_numbered_records(spark, tmp_path, ["a"])
    assert to_multiset(df) == to_multiset(
        ("big 1.csv", line_no, str(line_no)) for line_no in range(1, 2001)
    )


def test_empty_lines_bad_quoting_and_wrong_field_counts_are_flagged_malformed(
    spark, tmp_path
):
    write_file(tmp_path / "one.csv", "a,b", "1,2", "3", "4,5,6", "", '7,"8', "9,10")
    rows = (
        landing.read_batches(spark, str(tmp_path), ["a", "b"])
        .orderBy("line_no")
        .collect()
    )
    assert [row.malformed for row in rows] == [None, "3", "4,5,6", "", '7,"8', None]


def test_file_with_cr_line_endings_is_flagged_malformed(spark, tmp_path):
    write_file(tmp_path / "old.csv", "a", "1", "2", end="\r")
    [record] = landing.read_batches(spark, str(tmp_path), ["a"]).collect()
    assert record.malformed == "a\r1\r2"


def test_only_requested_batches_are_opened(spark, frame, tmp_path):
    requested_batches = ["a.csv", "z.csv"]
    for name in requested_batches:
        write_file(tmp_path / name, "a", "1")
    write_file(
        tmp_path / "other.csv.gz", "made-up text that fails as gzip if it is ever read"
    )
    df = read_numbered_records(
        spark, tmp_path, ["a"], only=frame("batch_file string", zip(requested_batches))
    )
    assert to_multiset(df) == to_multiset((name, 1, "1") for name in requested_batches)


def test_list_batches_reports_folder_commit_status(spark, tmp_path):
    for name in ("done", "uploading", "rewriting"):
        write_file(tmp_path / name / "part-0", "a", "1")
    for marker in (
        "done/_SUCCESS",
        "rewriting/_SUCCESS",
        "rewriting/_temporary/0",
        "new/_SUCCESS",
    ):
        write_file(tmp_path / marker)
    assert to_multiset(landing.list_batches(spark, str(tmp_path))) == to_multiset(
        [("done", 1, 4, True), ("uploading", 1, 4, False), ("rewriting", 1, 4, False)]
    )


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    write_file(tmp_path / "old.csv", "b,a", "1,2", "b,a")
    write_file(tmp_path / "new.csv", "a,b,c", "3,4,5")
    df = landing.read_mixed_layouts(spark, str(tmp_path), ["abc", "ba"])
    old_layout_rows = [("old.csv", 2, "2", "1", None), ("old.csv", 2, "a", "b", None)]
    assert to_multiset(df) == to_multiset(
        [*old_layout_rows, ("new.csv", 3, "3", "4", "5")]
    )


@pytest.mark.parametrize("header", ["a", "b,a", "a,b,c,d", "a,B"])
def test_unknown_header_raises_schema_mismatch(spark, tmp_path, header):
    write_file(tmp_path / "stray.csv", header)
    with pytest.raises(SchemaMismatchError, match="stray.csv"):
        landing.read_mixed_layouts(spark, str(tmp_path), ["ab", "abc"])


@pytest.mark.parametrize("read", [landing.list_batches, lines.scan_lines])
def test_listing_parallelism_is_capped_unless_configured(spark, tmp_path, read):
    cores = spark.sparkContext.defaultParallelism
    batch_count = 8 * cores + 40
    for i in range(batch_count):
        write_file(tmp_path / f"batch={i}" / "part-0", "a")
    with capture_metrics(spark) as metrics:
        df = read(spark, str(tmp_path))
    assert metrics.tasks <= 4 * cores
    assert df.count() == batch_count
    assert spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None

    with override_conf(
        spark, {LISTING_PARALLELISM_SETTING: str(5 * cores)}
    ), capture_metrics(spark) as metrics:
        read(spark, str(tmp_path))
        assert spark.conf.get(LISTING_PARALLELISM_SETTING) == str(5 * cores)
    assert metrics.tasks == 5 * cores
