"""Tests for reading CSV files from a landing folder on disk. The malformed files are synthetic."""

import csv
import io
import random
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import BASE_DATE, HEADER, at, day, write_daily_file
from tests.compare import assert_rows_equal, collect_sorted_rows
from towerlake import Landing
from towerlake.operators import bronze
from towerlake.quality import files
from towerlake.schemas import REQUIRED_COLUMNS
from towerlake.sources import csv_records
from towerlake.sources.folders import Folder


def read_bronze_rows(spark, source_dir):
    landing = Landing.from_folder(spark, str(source_dir))
    return bronze.parse_bronze_rows(
        landing.lines, bronze.select_delivered_files(landing.files)
    )


@contextmanager
def splits_of(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_daily_file(
        tmp_path,
        BASE_DATE,
        '1,"West ""B"", rural",100, -70 ,NA',
        "2,,200",
        "3,N,300,-70,3,surplus",
        HEADER,
    )
    reordered_header = '\ufeff"data_volume_mb",Region,tower_id,region,timestamp,signal_strength,tower_id\r'
    write_daily_file(
        tmp_path, day(1), '4.10,other,4,"",400,-70,9\r', "\r", header=reordered_header
    )
    write_daily_file(tmp_path, day(2), "5,500", header="tower_id,timestamp")

    assert_rows_equal(
        read_bronze_rows(spark, tmp_path).select(
            "processing_date", *REQUIRED_COLUMNS, "malformed", "extra_columns"
        ),
        [
            (BASE_DATE, "1", 'West "B", rural', "100", " -70 ", "NA", False, None),
            (BASE_DATE, "2", None, "200", None, None, True, None),
            (BASE_DATE, "3", "N", "300", "-70", "3", True, None),
            (BASE_DATE, *REQUIRED_COLUMNS, False, None),
            (day(1), "4", None, "400", "-70", "4.10", False, [("Region", "other")]),
            (day(2), "5", None, "500", None, None, False, None),
        ],
    )


def test_handles_lf_crlf_and_cr_line_endings_and_blank_lines_before_header(
    spark, tmp_path
):
    for offset, ending in enumerate(["\n", "\r\n", "\r"]):
        text = ending.join(["", " ", HEADER, "1,N,1,-70,1", "2,N,2,-70,2"])
        write_daily_file(tmp_path, day(offset)).write_bytes(text.encode())
    bronze_df = read_bronze_rows(spark, tmp_path).select(
        "processing_date", "data_volume_mb"
    )
    assert_rows_equal(
        bronze_df,
        [(day(offset), volume) for offset in range(3) for volume in ("1", "2")],
    )


def test_extra_columns_allow_arbitrary_names(spark, tmp_path):
    write_daily_file(
        tmp_path, BASE_DATE, "1,N,1,-70,1,a,b", header=f'{HEADER},"x.`y`",source_file'
    )
    assert_rows_equal(
        bronze.explode_extra_columns(read_bronze_rows(spark, tmp_path), "tower_id"),
        [("1", "x.`y`", "a"), ("1", "source_file", "b")],
    )


def test_listing_distinguishes_empty_from_missing_and_ignores_unrelated_files(
    spark, tmp_path
):
    write_daily_file(tmp_path, BASE_DATE)
    write_daily_file(tmp_path, day(1)).write_bytes(b"")
    write_daily_file(tmp_path, day(2), header="tower_id,Region")
    (tmp_path / "notes [old].txt").write_text("not readings")
    (tmp_path / "archive").mkdir()

    landing = Landing.from_folder(spark, str(tmp_path))
    assert landing.files.count() == 4
    assert_rows_equal(
        bronze.classify_daily_files(landing.files).select("processing_date", "status"),
        [(BASE_DATE, "usable"), (day(1), "empty"), (day(2), "bad_schema")],
    )
    assert (
        Landing.from_folder(spark, str(tmp_path), [BASE_DATE, day(9)]).files.count()
        == 1
    )
    assert Landing.from_folder(spark, str(tmp_path / "absent")).lines.count() == 0


def test_source_order_is_preserved_across_input_splits(spark, tmp_path):
    row_count = 6_000
    for batch_date in (BASE_DATE, day(1)):
        write_daily_file(
            tmp_path, batch_date, *(f"{i},North,{i},-70,1" for i in range(row_count))
        )
    with splits_of(spark, "16k"):
        bronze_df = read_bronze_rows(spark, tmp_path).select(
            "processing_date", "source_order", "tower_id", spark_partition_id()
        )
    rows = sorted(bronze_df.collect())
    assert len({partition_id for *_, partition_id in rows}) > 10
    assert [int(row.tower_id) for row in rows] == [*range(row_count), *range(row_count)]
    assert [row.source_order for row in rows] == [*range(1, row_count + 1)] * 2


def test_counts_malformed_lines_in_landing_folder(spark, tmp_path):
    write_daily_file(
        tmp_path,
        BASE_DATE,
        '1,"a,b",1,1,1',
        "",
        " \t\r",
        "1,2",
        "1,N,1,1,1,",
        f"\ufeff{HEADER}\r",
    )
    write_daily_file(tmp_path, day(1))
    report_df = files.count_malformed_lines(Landing.from_folder(spark, str(tmp_path)))
    assert_rows_equal(
        report_df, [(BASE_DATE, 6, 2, 1, 1, 1, 4), (day(1), 0, 0, 0, 0, 0, None)]
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_match_csv_module_across_split_boundaries(
    spark, tmp_path, ending
):
    rng = random.Random(3)
    buffer = io.StringIO(newline="")
    fragments = [
        "x",
        "x" * 30,
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        '",\n',
        '\n"',
        "1,N,1,1,1,a\n" * 20,
    ]
    writer = csv.writer(buffer, lineterminator=ending)
    writer.writerow([*REQUIRED_COLUMNS, "two\nlines"])
    for i in range(400):
        writer.writerow(
            [
                i,
                "".join(rng.choices(fragments, k=i % 3)),
                1,
                1,
                1,
                "".join(rng.choices(fragments, k=4)),
            ]
        )
        buffer.write(f'{i},6" dish,1,1,1,plain{ending}' * (i % 9 == 0))
    write_daily_file(tmp_path, BASE_DATE).write_bytes(buffer.getvalue().encode())
    write_daily_file(tmp_path, day(1), '7,"N",1,1,1')
    _, *records = csv.reader(io.StringIO(buffer.getvalue(), newline=""))

    with splits_of(spark, "700"):
        bronze_df = read_bronze_rows(spark, tmp_path)
    expected = [
        (BASE_DATE, source_order, record[0], record[1] or None, record[5], False)
        for source_order, record in enumerate(records, 1)
    ]
    extra_value = col("extra_columns")["two\nlines"]
    actual_df = bronze_df.select(
        "processing_date",
        "source_order",
        "tower_id",
        "region",
        extra_value,
        "malformed",
    )
    assert_rows_equal(actual_df, [*expected, (day(1), 1, "7", "N", None, False)])


@pytest.mark.parametrize("split_bytes", ["1m", "128m"])
def test_long_headers_and_records_are_not_truncated(spark, tmp_path, split_bytes):
    reading = ["1", "North", "100", "-70", "5"]
    csv_rows_by_date = {
        BASE_DATE: [
            [*REQUIRED_COLUMNS, "remark"],
            [*reading, ('say "x",' + "y" * 10_000 + "\n") * 3_000],
            [*reading, "z"],
        ],
        day(1): [
            [*REQUIRED_COLUMNS, 'a "long",\nname' * 22_000],
            [*reading, "x"],
            [*reading, "y"],
        ],
        day(2): [["n" * 300_000, *REQUIRED_COLUMNS], ["x", *reading]],
        day(3): [["é,\n" * 400_000, *REQUIRED_COLUMNS], ["x,", *reading]],
    }
    expected = []
    for (batch_date, (header, *records)), ending in zip(
        csv_rows_by_date.items(), ["\n", "\r\n", "\r", "\r"], strict=True
    ):
        with write_daily_file(tmp_path, batch_date).open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator=ending).writerows([header, *records])
        (extra_column,) = set(header) - set(REQUIRED_COLUMNS)
        expected += [
            (
                batch_date,
                n,
                *reading,
                [(extra_column, record[header.index(extra_column)])],
            )
            for n, record in enumerate(records, 1)
        ]
    with splits_of(spark, split_bytes):
        bronze_df = read_bronze_rows(spark, tmp_path)
    rows_match = (
        collect_sorted_rows(
            bronze_df.select(
                "processing_date", "source_order", *REQUIRED_COLUMNS, "extra_columns"
            )
        )
        == expected
    )
    assert rows_match


@pytest.mark.parametrize("first_look", range(1, 9))
def test_read_header_is_independent_of_initial_read_size(
    spark, tmp_path, monkeypatch, first_look
):
    monkeypatch.setattr(csv_records, "FIRST_LOOK_BYTES", first_look)
    cases = {
        '\ufeff"é""\r",b\r\n1': ('"é""\r",b', 1, "\n"),
        ' \r\r"a\n",6" b\r1\r': ('"a\n",6" b', 3, "\r"),
        "\r\n\r\nabc": ("abc", 3, "\n"),
        "\ufeff \n\t\r\n ": None,
    }
    for text, expected_header in cases.items():
        (tmp_path / "file").write_bytes(text.encode())
        assert (
            csv_records.read_header(Folder(spark, str(tmp_path)), "file")
            == expected_header
        )


def test_unclosed_quote_in_header_does_not_load_entire_file(
    spark, tmp_path, monkeypatch
):
    read_sizes, original_head = [], Folder.head
    monkeypatch.setattr(
        Folder,
        "head",
        lambda folder, name, size: read_sizes.append(size)
        or original_head(folder, name, size),
    )
    write_daily_file(
        tmp_path,
        BASE_DATE,
        *["1,North,1,-70,5" + " " * 1_000] * 9_000,
        header=f'{HEADER},"remark',
    )
    assert_rows_equal(
        Landing.from_folder(spark, str(tmp_path)).files.select("unreadable"),
        [("ends inside a quoted field",)],
    )
    assert max(read_sizes) == csv_records.TRUSTED_HEADER_BYTES


def test_encoding_validation_and_line_count_share_one_scan(
    spark, tmp_path, monkeypatch
):
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    lines = ["1,North,1,-70,5"] * 700 + ['2,"Süd\nWest",1,-70,5'] * 300
    write_daily_file(tmp_path, BASE_DATE).write_bytes(
        "\n".join([HEADER, *lines]).encode("latin-1")
    )
    with splits_of(spark, "2k"):
        landing = Landing.from_folder(spark, str(tmp_path))
    assert len(collected_dfs) == 1 and not landing.lines.inputFiles()
    assert_rows_equal(
        landing.files.select("unreadable"), [("line 702 is not valid UTF-8",)]
    )


def test_file_that_fails_to_open_is_marked_unreadable(spark, tmp_path, monkeypatch):
    original_head = Folder.head
    monkeypatch.setattr(
        Folder,
        "head",
        lambda folder, name, size: original_head(
            folder, name.replace("03", "gone"), size
        ),
    )
    for batch_date in (BASE_DATE, day(1)):
        write_daily_file(tmp_path, batch_date, "1,North,1,-70,5")
    files_df = bronze.classify_daily_files(
        Landing.from_folder(spark, str(tmp_path)).files
    )
    assert_rows_equal(
        files_df.select("status", col("unreadable").contains("FileNotFound")),
        [("unreadable", True), ("usable", None)],
    )
