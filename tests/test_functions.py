"""Tests for column expressions against Python reference implementations. The invalid values are synthetic."""

import csv
import io
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import utc_time
from tests.compare import assert_rows_equal
from towerlake.functions import csv_lines, naming, utc, values
from towerlake.sources.scratch import create_small_df

FINITE_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ASCII_WHITESPACE = " \t\n\v\f\r"

NUMERIC_STRINGS = [
    "101",
    "101.0",
    "+101",
    "-101",
    "1e3",
    "1E+3",
    "100e-2",
    "5.",
    ".5",
    ".5e1",
    "0",
    "-0",
    "-0.0",
    "0e999999999",
    "007",
    " 12\t",
    "\n12\r",
    "0" * 50 + "9",
    "9." + "0" * 60,
    "1" + "0" * 40 + "e-38",
    "101.5",
    "1e-999999999",
    "1.00000000000000000000000001",
    "0.99999999999999999999",
    "0.9999999999999999999",
    "1e999",
    "1e18",
    "1e19",
    "9223372036854775807",
    "9223372036854775807.0",
    "9223372036854775808",
    "-9223372036854775808",
    "-9223372036854775809",
    "9007199254740993",
    "922337203685477580.7e1",
    "inf",
    "-Infinity",
    "+INF",
    "infinit",
    "NaN",
    "3.5f",
    "1d",
    "0x1F",
    "0x1p3",
    "1_000",
    "1,5",
    "1 2",
    "--1",
    "e5",
    ".",
    "1e",
    "",
    " ",
    "\x0112",
    "\xa012",
    "１２",
    "−5",
    "T5",
    "9" * 5_000,
    "1" * 5_000 + "x",
    None,
]


def apply(spark, column_func, inputs, data_type="string"):
    df = create_small_df(spark, enumerate(inputs), f"position int, text {data_type}")
    # Force a shuffle so the expression is evaluated by generated code rather than by the optimizer.
    results = df.repartition(2).select("position", column_func(col("text"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.position)]


def random_numeric_strings(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices("0001159..ee+- ", k=rng.randint(1, 7)))
        for _ in range(count)
    ]


def reference_parse_long(text):
    if text is None or not re.fullmatch(
        FINITE_NUMBER_PATTERN, text := text.strip(ASCII_WHITESPACE)
    ):
        return None
    number = Decimal(text)
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def reference_parse_double(text):
    pattern = rf"{FINITE_NUMBER_PATTERN}|(?i:[+-]?inf(inity)?)"
    return (
        float(text)
        if text is not None and re.fullmatch(pattern, text.strip(ASCII_WHITESPACE))
        else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_parse_exactly_and_invalid_values_are_null(spark, ansi):
    inputs = NUMERIC_STRINGS + random_numeric_strings(3_000)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        longs = apply(spark, values.to_whole, inputs)
        doubles = apply(spark, values.to_double, inputs)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert dict(zip(inputs, longs, strict=True)) == {
        text: reference_parse_long(text) for text in inputs
    }
    assert dict(zip(inputs, doubles, strict=True)) == {
        text: reference_parse_double(text) for text in inputs
    }


def test_negative_zero_is_normalized(spark):
    assert [
        str(number) for number in apply(spark, values.to_double, ["-0", "-0.00"])
    ] == ["0.0", "0.0"]


def test_regions_are_uppercased_and_trimmed_unless_missing(spark):
    regions = {
        "North": "NORTH",
        " south ": "SOUTH",
        "East\t": "EAST",
        " west\xa0": "WEST",
        "Süd": "SÜD",
        "straße": "STRASSE",
        "North East": "NORTH EAST",
        "  ": "",
        " NA": "NA",
        "none": "NONE",
        "na": "NA",
        None: "NONE",
        "": "NONE",
        "N/A": "NONE",
        "<NA>": "NONE",
        "x" * 3_000: "X" * 3_000,
    }
    assert apply(spark, values.to_region, regions) == list(regions.values())


def test_event_time_is_utc_including_before_1970_and_null_when_out_of_range(spark):
    in_range = [0, -1, -86_401, 1_762_473_599, 9_223_372_036, -9_223_372_036]
    out_of_range = [
        9_223_372_037,
        -9_223_372_037,
        1_762_473_600_000,
        2**63 - 1,
        -(2**63),
    ]
    epochs_df = create_small_df(
        spark, [(epoch,) for epoch in in_range + out_of_range], "epoch bigint"
    )
    event_time = utc.to_event_time(col("epoch"))
    assert_rows_equal(
        epochs_df.select(
            "epoch",
            event_time.alias("time"),
            utc.utc_date(event_time),
            utc.utc_hour(event_time),
        ),
        [
            (epoch, utc_time(epoch), utc_time(epoch).date(), utc_time(epoch).hour)
            for epoch in in_range
        ]
        + [(epoch, None, None, None) for epoch in out_of_range],
    )


def test_run_date_parsing_matches_between_spark_and_python(spark):
    valid_dates = {
        "2024-04-06": date(2024, 4, 6),
        "2024-4-6": date(2024, 4, 6),
        "20240229": date(2024, 2, 29),
    }
    invalid_dates = [
        "20230229",
        "2024-02-30",
        "2024-04",
        " 2024-04-06",
        "2024-04-06\n",
        "2024-04-06T02",
        "00000101",
        "2024046",
        "２０２４０４０６",
        "yesterday",
        "",
    ]
    assert apply(spark, naming.to_run_date, [*valid_dates, *invalid_dates, None]) == [
        *valid_dates.values(),
        *[None] * 12,
    ]
    assert {text: naming.parse_run_date(text) for text in valid_dates} == valid_dates
    for text in invalid_dates:
        with pytest.raises(ValueError):
            naming.parse_run_date(text)


def test_file_date_requires_exact_daily_file_name(spark):
    names = [
        "network_metrics_20240431.csv",
        "network_metrics_20240406.csv\n",
        "old/network_metrics_20240406.csv",
        "network_metrics_20240406_csv",
        "Network_Metrics_20240406.CSV",
        "network_metrics_20240406.csv",
    ]
    assert apply(spark, naming.file_date, names) == [None] * 5 + [date(2024, 4, 6)]
    assert apply(spark, naming.has_daily_name, names) == [
        naming.is_daily_file_name(name) for name in names
    ]
    assert apply(spark, naming.daily_file_name, [date(2024, 4, 6)], "date") == [
        names[-1]
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('ab ,"\\\n北', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(1_000)
    ]
    records.append(['"' * 20_000, "," * 20_000])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix(rng.choice(["\n", "\r\n"]))

    assert (
        apply(
            spark, csv_lines.split_fields, [to_csv_line(record) for record in records]
        )
        == records
    )


def test_header_names_strip_bom_and_quotes_but_keep_whitespace(spark):
    headers = ['\ufeff"a",b\r', "a, b,", " \t\r", "\ufeff", None]
    assert apply(spark, csv_lines.header_names, headers) == [
        ["a", "b"],
        ["a", " b", ""],
        [],
        [],
        [],
    ]
