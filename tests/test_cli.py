"""End-to-end CLI tests, from source files to reports."""

import json

import pytest

from tests.builders import BASE_DATE, at, day, write_daily_file
from tests.compare import assert_rows_equal
from towerlake.cli import main


@pytest.fixture
def towerlake(spark, lake, tmp_path):
    source_dir = tmp_path / "source"
    write_daily_file(
        source_dir, BASE_DATE, f"1,North,{at()},-70,1024", f"2,North,{at()},65,1024"
    )
    write_daily_file(source_dir, day(1), f"1,North,{at(1)},-70,512")

    def run_cli(command, *args):
        needs_source = command not in (
            "reprocess",
            "status",
            "recover",
            "compact",
            "paths",
            "unused",
            "breakdown",
        )
        path_args = ["--lake", lake.root.path] + [
            "--source",
            str(source_dir),
        ] * needs_source
        return main([command, *path_args, *map(str, args)], spark)

    return run_cli


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_run_backfill_reprocess_and_query(spark, lake, towerlake, capsys, tmp_path):
    assert towerlake("run", "20251103") == 0
    row_counts = {"bronze": 2, "silver": 1, "gold_hourly": 1, "gold_daily": 1}
    assert read_json_output(capsys) == [{"date": str(BASE_DATE), "rows": row_counts}]

    assert towerlake("backfill", BASE_DATE, day(2)) == 1
    assert [
        (line["date"], line.get("failed")) for line in read_json_output(capsys)
    ] == [
        (str(day(1)), None),
        (str(day(2)), "missing at validate"),
    ]

    assert towerlake("reprocess", "--max-signal", 100, BASE_DATE) == 0
    assert (
        towerlake("resume")
        == towerlake("status")
        == towerlake("recover")
        == towerlake("compact")
        == 0
    )

    capsys.readouterr()
    assert towerlake("paths", "silver", BASE_DATE) == towerlake("unused") == 0
    assert capsys.readouterr().out.splitlines() == lake.silver.paths([BASE_DATE])
    assert towerlake("unused", "--grace-hours", 0) == 0
    assert f"{lake.silver.location}/_data/write=" in capsys.readouterr().out
    assert towerlake("breakdown", "firmware", BASE_DATE) == 0
    assert "|NONE    |2048.0" in capsys.readouterr().out

    output_path = str(tmp_path / "trend")
    assert (
        main(
            [
                "query",
                "region_traffic_trend",
                "--data",
                lake.root.path,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    north_df = (
        spark.read.parquet(output_path)
        .filter("region = 'NORTH'")
        .select("date", "running_gb")
    )
    assert_rows_equal(north_df, [(BASE_DATE, 2.0), (day(1), 2.5)])


def test_gate_fails_only_on_critical_checks_and_loads_nothing(lake, towerlake):
    assert towerlake("gate", BASE_DATE) == 0
    assert towerlake("gate", BASE_DATE, day(2)) == 1
    assert lake.bronze.partitions() == []


def test_watch_loads_files_from_landing_folder(lake, towerlake):
    assert towerlake("watch") == 0
    assert lake.gold_daily.partitions() == [BASE_DATE, day(1)]


def test_invalid_date_is_usage_error(towerlake):
    with pytest.raises(SystemExit):
        towerlake("run", "03/11/2025")
